"""Anomaly scores for rebate lines that pass rule-based checks but are outliers in their peer groups."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, lit

from tallyback.learning.norms import PeerBaseline, build_line_features
from tallyback.policy import DEFAULT_POLICY, Policy
from tallyback.workspace import run_concurrently


@dataclass(frozen=True)
class _PeerComparison:
    """A peer baseline to score lines against, with a lower bound on its spread.

    Many groups pay exactly one rate. Without the bound, a one-cent difference would be an extreme outlier.
    """

    name: str
    norm: PeerBaseline
    min_spread: float


_RATE_BASELINE = partial(PeerBaseline, "log_paid_share", step=0.001, min_examples=12)
_AMOUNT_BASELINE = partial(PeerBaseline, "log_amount", step=0.05, min_examples=12)
_PEER_COMPARISONS = (
    _PeerComparison(
        "rate", _RATE_BASELINE(("contract_rate", "program", "partner_id")), 0.1
    ),
    _PeerComparison("shop_amount", _AMOUNT_BASELINE(("program", "affiliate_id")), 0.75),
    _PeerComparison(
        "supplier_amount", _AMOUNT_BASELINE(("program", "partner_id")), 0.75
    ),
)


def rebate_anomaly_scores(
    rebates: DataFrame,
    roster: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    threshold: float = 4.0,
) -> DataFrame:
    """Score each line against its peer groups using robust z-scores.

    The paid rate is compared within partner, program and contract rate. The amount is compared within
    affiliate and program, and within partner and program. Baselines use medians and quartiles so that
    outliers do not skew them. ``anomaly_score`` is the largest absolute value of the three signed
    deviations, and ``reason`` names that comparison if the score exceeds ``threshold``. A line with no
    amount to compare scores 0.
    """
    lines = build_line_features(rebates, roster, policy)
    baselines = run_concurrently(
        lines.sparkSession,
        (partial(comparison.norm.learn, lines) for comparison in _PEER_COMPARISONS),
    )
    for comparison, baseline in zip(_PEER_COMPARISONS, baselines):
        z_score = (col(comparison.norm.value) - col("centre")) / greatest(
            "spread", lit(comparison.min_spread)
        )
        with_deviation = comparison.norm.apply(lines, baseline).withColumn(
            f"{comparison.name}_deviation", z_score
        )
        lines = with_deviation.drop("centre", "spread")

    abs_deviations = {
        comparison.name: f"abs({comparison.name}_deviation)"
        for comparison in _PEER_COMPARISONS
    }
    reason_cases = " ".join(
        f"WHEN {abs_deviation} THEN '{name}'"
        for name, abs_deviation in abs_deviations.items()
    )
    scored = lines.withColumn(
        "anomaly_score", expr(f"greatest({', '.join(abs_deviations.values())}, 0)")
    )
    return scored.selectExpr(
        "transaction_id",
        "affiliate_id",
        "partner_id",
        "rebate_month",
        "memo",
        "net_amount",
        "gross_sales",
        "bad_data_flag",
        *(f"{comparison.name}_deviation" for comparison in _PEER_COMPARISONS),
        "anomaly_score",
        f"anomaly_score > {threshold} AS is_anomaly",
        f"if(anomaly_score > {threshold}, CASE anomaly_score {reason_cases} END, NULL) AS reason",
    )
