"""Imputation of missing gross sales on rebate lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from tallyback.functions.months import month_literal
from tallyback.learning.norms import PeerBaseline, build_line_features
from tallyback.plans.gold import latest_month
from tallyback.policy import DEFAULT_POLICY, Policy

_PAID_SHARE_BASELINE = PeerBaseline(
    "log_paid_share",
    ("contract_rate", "program", "partner_id"),
    step=0.001,
    min_examples=5,
)


def gross_sales_imputation(
    rebates: DataFrame, roster: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate gross sales as the rebate divided by the effective rate of similar lines.

    Bonus programs and underpaying suppliers deviate from the contracted rate, so the deviation is
    learned per rate, program and supplier. Lines with reported sales in the latest month are held out
    of training and also estimated, so that accuracy can be evaluated.
    """
    lines = build_line_features(rebates, roster, policy)
    is_latest = coalesce(
        col("rebate_month") == month_literal(latest_month(lines)), lit(False)
    )
    is_reported = expr("coalesce(gross_sales > 0, false)")
    credit_lines = lines.filter("net_amount > 0").withColumn(
        "is_holdout", is_reported & is_latest
    )
    baselines = _PAID_SHARE_BASELINE.learn(
        credit_lines.filter(is_reported & ~is_latest)
    )
    lines_to_impute = credit_lines.filter("gross_sales IS NULL OR is_holdout")
    return _PAID_SHARE_BASELINE.apply(lines_to_impute, baselines).selectExpr(
        "transaction_id",
        "affiliate_id",
        "partner_id",
        "rebate_month",
        "memo",
        "net_amount",
        "gross_sales",
        "is_holdout",
        "double(net_amount) / contract_rate / exp(coalesce(centre, 0)) AS estimated_gross",
    )
