"""Behavioural segmentation of shops."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, get, lit

from tallyback.functions.money import MART_TOTAL_TYPE, sum_or_zero
from tallyback.learning.history import History
from tallyback.workspace import materialize

_FEATURE_EXPRS = (
    "ln(total_amount)",
    "ln(payout_count)",
    "active_months",
    "months_since_last",
)


def shop_segments(
    payouts: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster shops with k-means on standardized monetary value, frequency, regularity and recency.

    Segments are numbered from 0 in ascending order of their centroid's monetary value.
    """
    history = History.of(payouts)
    shops = materialize(
        history.months.groupBy("affiliate_id").agg(
            sum_or_zero("amount", MART_TOTAL_TYPE).alias("total_amount"),
            F.sum("payouts").alias("payout_count"),
            count("*").alias("active_months"),
            (history.last - F.max("month")).alias("months_since_last"),
        )
    )
    feature_stats = shops.selectExpr(
        *(f"array(avg({expr}), stddev_pop({expr}))" for expr in _FEATURE_EXPRS)
    ).first()
    standardized = [
        (F.expr(expr) - mean) / stddev
        for expr, (mean, stddev) in zip(_FEATURE_EXPRS, feature_stats)
        if stddev and stddev > 1e-12
    ]
    # MLlib's k-means fails if k exceeds the number of distinct points.
    num_clusters = (
        shops.selectExpr(*_FEATURE_EXPRS).distinct().limit(num_segments).count()
    )
    if num_clusters < 2 or not standardized:
        return shops.withColumn("segment", lit(0))

    shop_features = shops.withColumn("features", array_to_vector(array(*standardized)))
    model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=0.01).fit(shop_features)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(shop_features).select(
        *shops.columns, get(segment_ids, "prediction").alias("segment")
    )
