"""Track silent-shop findings as cases that open when a shop stops reporting and close when it resumes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, collect_set, expr, inline

from tallyback.functions.months import (
    month_literal,
    month_number,
    month_of_number,
    to_month_number,
)
from tallyback.operators.rows import create_literal_df
from tallyback.sources.versioned import VersionedTable
from tallyback.workspace import materialize, release_materialized

_SCHEMA = (
    "affiliate_id bigint, listed boolean, active array<int>,"
    " cases array<struct<opened: int, resolved: int, silent_months: int>>"
)


class SilentCaseStore:
    """Stores one case for each run of consecutive months in which a roster shop has no rebate lines.

    Each shop has one row holding its cases and active months, so a late-arriving line can shorten,
    split or remove any historical case. The row with a null ``affiliate_id`` holds the months of
    lines without a shop, which still count toward the overall month range.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = VersionedTable(spark, folder, _SCHEMA, ["affiliate_id"])

    def catch_up(
        self, shop_months: DataFrame, roster: DataFrame, latest_month: str | None
    ) -> None:
        """Merge the shop-months up to ``latest_month`` and upsert the changed shops as a new version.

        The merge is idempotent, so ``shop_months`` may cover the latest deliveries or the full history.
        ``roster`` must be the complete current roster.
        """
        incoming = shop_months.filter(
            col("rebate_month") <= month_literal(latest_month)
        )
        if incoming.isEmpty():
            return
        existing = self._table.read()
        updates = [
            incoming.select(
                "affiliate_id", month_number("rebate_month").alias("month")
            ),
            create_literal_df(
                existing.sparkSession,
                [{"month": to_month_number(latest_month)}],
                "month int",
            ),
            roster.filter("affiliate_id IS NOT NULL").selectExpr(
                "affiliate_id", "true AS listed"
            ),
        ]
        combined = existing.selectExpr(
            "affiliate_id", "struct(listed, active, cases) AS before"
        )
        for update_df in updates:
            combined = combined.unionByName(update_df, allowMissingColumns=True)
        shops = materialize(
            combined.groupBy("affiliate_id")
            .agg(
                expr("count(listed) > 0 AS listed"),
                collect_set("month").alias("active"),
                F.max("before").alias("before"),
            )
            .withColumn(
                "active",
                expr(
                    "sort_array(array_union(active, coalesce(before.active, array())))"
                ),
            )
        )
        min_month, max_month = shops.agg(
            F.min(array_min("active")), F.max(array_max("active"))
        ).first()
        current = shops.withColumn("cases", _find_activity_gaps(min_month, max_month))
        changed = current.filter(
            "struct(listed, active, cases) IS DISTINCT FROM before"
        )
        if not changed.isEmpty():
            self._table.upsert(self._table.next_version(), changed.drop("before"))
        release_materialized(shops)

    def versions(self) -> list[int]:
        return self._table.versions()

    def read(self) -> DataFrame:
        return (
            self._table.read()
            .select("affiliate_id", inline("cases"))
            .select(
                "affiliate_id",
                month_of_number("opened").alias("opened_month"),
                month_of_number("resolved").alias("resolved_month"),
                "silent_months",
                expr("if(resolved IS NULL, 'open', 'resolved') AS status"),
            )
        )


def _find_activity_gaps(min_month: int, max_month: int) -> Column:
    """Derive a roster shop's cases from the gaps in its active months, without enumerating inactive months."""
    gaps = f"""zip_with(array_prepend(active, {min_month - 1}), active, (seen, back) ->
        struct(seen + 1 AS opened, back AS resolved, coalesce(back, {max_month + 1}) - seen - 1 AS silent_months))"""
    return expr(f"filter({gaps}, gap -> listed AND gap.silent_months > 0)")
