"""Program tier history per affiliate (SCD Type 2), for reconciling lines at the rate in effect on their date."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    expr,
    lag,
    lead,
    struct,
    when,
)

from tallyback.functions.money import tier_rate, sum_or_zero
from tallyback.operators.joins import lookup_join
from tallyback.plans.feeds import conform_affiliate_feeds
from tallyback.policy import DEFAULT_POLICY, Policy
from tallyback.sources.versioned import VersionedTable
from tallyback.workspace import materialize

_VERSION_KEYS = ["affiliate_id", "valid_from"]
_TIER_UPDATES_SCHEMA = "affiliate_id bigint, valid_from timestamp_ntz, file_id bigint, record_no bigint, program_tier bigint"
_PERIODS_SCHEMA = "affiliate_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, program_tier bigint"


class TierHistory:
    """One row per affiliate and tier validity period. Null bounds are open-ended; ``valid_to`` is exclusive.

    Tier updates are stored too, including those that leave the tier unchanged. This makes applying
    deliveries idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._settings = VersionedTable(
            spark, f"{folder}/settings", _TIER_UPDATES_SCHEMA, _VERSION_KEYS
        )
        self._periods = VersionedTable(
            spark, f"{folder}/periods", _PERIODS_SCHEMA, _VERSION_KEYS
        )

    def start(self, roster: DataFrame) -> None:
        """Seed the tiers in effect before any delivery from a standardized roster, unless already seeded."""
        null_metadata = (
            "cast(NULL AS timestamp_ntz) valid_from",
            "bigint(NULL) file_id",
            "bigint(NULL) record_no",
        )
        affiliates = roster.filter("affiliate_id IS NOT NULL")
        self._settings.replace(
            0, affiliates.selectExpr("affiliate_id", *null_metadata, "program_tier")
        )

    def apply(self, files: DataFrame) -> None:
        """Upsert tiers, including nulls, from roster files that have a tier column, effective at ``received_at``."""
        # Each record also emits an initial null-tier row for its affiliate. A seeded tier takes precedence.
        tier_updates = (
            conform_affiliate_feeds(files)
            .filter("affiliate_id IS NOT NULL")
            .withColumn(
                "setting",
                expr(
                    "struct(received_at AS valid_from, file_id, record_no, program_tier)"
                ),
            )
            .withColumn(
                "setting",
                when(array_contains("carried", "program_tier"), col("setting")),
            )
            .selectExpr("affiliate_id", "inline(array(NULL, setting))")
        )
        changes = materialize(_deduplicate_tier_updates(tier_updates))
        version = self._settings.next_version()
        self._settings.upsert(
            version,
            _deduplicate_tier_updates(
                changes.unionByName(self._settings.read(only=changes))
            ),
        )

        history_window = Window.partitionBy("affiliate_id").orderBy("valid_from")
        periods = (
            self._settings.read()
            .withColumn("tier_before", lag("program_tier").over(history_window))
            .filter("valid_from IS NULL OR program_tier IS DISTINCT FROM tier_before")
            .select(
                *_VERSION_KEYS,
                lead("valid_from").over(history_window).alias("valid_to"),
                "program_tier",
            )
        )
        self._periods.replace(version, periods)

    def read(self) -> DataFrame:
        return self._periods.read()

    def reconcile(
        self, rebates: DataFrame, policy: Policy = DEFAULT_POLICY
    ) -> DataFrame:
        """Return each period's expected rebate total at its tier rate, its actual total, and the difference."""
        periods = self.read()
        daily_totals = (
            rebates.dropna(
                subset=["affiliate_id", "rebate_date", "gross_sales", "net_amount"]
            )
            .groupBy("affiliate_id", "rebate_date")
            .agg(
                count("*").alias("lines"),
                F.sum("gross_sales").alias("sold"),
                F.sum("net_amount").alias("paid"),
            )
        )
        matched = lookup_join(daily_totals, periods, ["affiliate_id"], "inner").filter(
            "(valid_from <= rebate_date AND rebate_date < valid_to) IS NOT FALSE"
        )
        # Limit precision so that multiplying by a rate stays within 38 digits, beyond which Spark would round.
        sales_total, paid_total = (
            sum_or_zero(name, "decimal(32,8)") for name in ("sold", "paid")
        )
        expected_total = sales_total * tier_rate("program_tier", policy)
        return (
            matched.unionByName(periods, allowMissingColumns=True)
            .groupBy(*periods.columns)
            .agg(
                sum_or_zero("lines", "bigint").alias("line_count"),
                expected_total.cast("decimal(38,10)").alias("expected_total"),
                sum_or_zero("paid").alias("actual_total"),
                (expected_total - paid_total).cast("decimal(38,10)").alias("gap_total"),
            )
        )


def _deduplicate_tier_updates(updates: DataFrame) -> DataFrame:
    latest_update = F.max(struct("file_id", "record_no", "program_tier")).alias("last")
    return (
        updates.groupBy(*_VERSION_KEYS)
        .agg(latest_update)
        .select(*_VERSION_KEYS, "last.*")
    )
