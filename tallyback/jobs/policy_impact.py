"""What-if analysis of alternative rates and thresholds, computed from the silver tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from tallyback.jobs.monitoring import read_silver
from tallyback.operators.rows import union_all
from tallyback.plans import findings, gold, leakage, supplier_audit
from tallyback.policy import DEFAULT_POLICY, Policy
from tallyback.workspace import materialize_concurrently, run_concurrently

_KEY_TYPES = {
    "affiliate_id": "bigint",
    "partner_id": "bigint",
    "rebate_month": "string",
}


def policy_impact(
    spark: SparkSession,
    silver_dir: str,
    policy: Policy,
    baseline: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return findings ``raised``, ``cleared`` or ``repriced`` by ``policy`` versus ``baseline``. Modifies no tables."""
    rebates, roster, _, _ = read_silver(spark, silver_dir)
    affiliate_months, partner_months, roster = materialize_concurrently(
        gold.shop_months(rebates).drop("distinct_partner_count"),
        gold.filter_keyed_partner_months(gold.aggregate_partner_months(rebates)).drop(
            "distinct_affiliate_count"
        ),
        roster,
    )

    def compute_findings(scenario_policy: Policy, scenario: str) -> DataFrame:
        reconciled = gold.rebate_reconciliation(rebates, roster, scenario_policy)
        incomplete_feeds = gold.partner_feed_health(
            partner_months, scenario_policy
        ).filter("NOT is_complete_feed")
        finding_dfs = [
            _normalize_findings(
                "decline_flags",
                gold.decline_flags(
                    affiliate_months, roster, latest_month, scenario_policy
                ),
                "latest_amount",
            ),
            _normalize_findings(
                "volume_outliers",
                findings.volume_outliers(affiliate_months, scenario_policy),
                "total_rebate_amount",
            ),
            _normalize_findings(
                "underpayment_claims",
                supplier_audit.amounts_owed(reconciled),
                "gap_total",
            ),
            _normalize_findings(
                "tier_mismatches",
                leakage.tier_mismatches(rebates, roster, scenario_policy),
                "gap_total",
            ),
            _normalize_findings(
                "partner_feed_health", incomplete_feeds, "total_rebate_amount"
            ),
        ]
        return union_all(finding_dfs).withColumn("side", lit(scenario))

    latest_month = gold.latest_month(affiliate_months)
    scenarios = {"default_amount": baseline, "policy_amount": policy}
    all_findings = union_all(
        run_concurrently(
            spark, (partial(compute_findings, p, name) for name, p in scenarios.items())
        )
    )
    change_type = expr(
        """CASE WHEN default_amount IS NULL THEN 'raised' WHEN policy_amount IS NULL THEN 'cleared'
                ELSE 'repriced' END AS change_type"""
    )
    return (
        all_findings.groupBy("finding", *_KEY_TYPES)
        .agg(
            *(
                F.max(when(col("side") == scenario, col("amount"))).alias(scenario)
                for scenario in scenarios
            )
        )
        .filter("default_amount IS DISTINCT FROM policy_amount")
        .select("finding", *_KEY_TYPES, change_type, *scenarios)
    )


def _normalize_findings(
    finding_type: str, df: DataFrame, amount_column: str
) -> DataFrame:
    key_exprs = (
        name if name in df.columns else f"cast(NULL AS {dtype}) AS {name}"
        for name, dtype in _KEY_TYPES.items()
    )
    return df.selectExpr(
        f"'{finding_type}' AS finding",
        *key_exprs,
        f"cast({amount_column} AS decimal(38,10)) AS amount",
    )
