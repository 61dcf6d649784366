"""The shop-month summary, restated in place when late or resent lines arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from tallyback.functions.text import quoted
from tallyback.operators.joins import lookup_join, null_safe_filter_join
from tallyback.plans import gold
from tallyback.plans.silver import CheckedLines, with_months
from tallyback.plans.standardize import standardize_rebate
from tallyback.sources.versioned import VersionedTable
from tallyback.workspace import materialize

_KEYS = ["affiliate_id", "rebate_month"]
_SCHEMA = (
    "affiliate_id bigint, unified_parent_id bigint, rebate_month string, affiliate_name string,"
    " transaction_count bigint, total_rebate_amount decimal(38,8), avg_rebate_amount double,"
    " distinct_partner_count bigint"
)


class SummaryStore:
    """Stores silver rebate lines and their summary. Summary version n covers the lines up to version n."""

    def __init__(self, spark: SparkSession, folder: str):
        self._lines_folder = f"{folder}/silver_rebate"
        self._summary = VersionedTable(
            spark, f"{folder}/affiliate_monthly_summary", _SCHEMA, _KEYS
        )

    def apply(self, delivery: CheckedLines, roster: DataFrame) -> int:
        """Insert new lines, recompute the affected shop-months, and return the current version.

        Lines that already exist are ignored. If a previous call failed between writing the lines
        and writing the summary, those lines are also included in this update.
        """
        incoming = with_months(delivery.distinct())
        lines_table = VersionedTable(
            incoming.sparkSession,
            self._lines_folder,
            ", ".join(
                f"{quoted(name)} {data_type}" for name, data_type in incoming.dtypes
            ),
            keys=sorted(incoming.columns),
            bucketed=True,
            insert_only=True,
            sort_by="rebate_month",
        )
        self._store_new_lines(lines_table, incoming)
        version = lines_table.next_version() - 1
        summary_version = self._summary.next_version() - 1
        if summary_version < 0:
            self._summary.replace(
                version,
                _build_monthly_summary(standardize_rebate(lines_table.read()), roster),
            )
        elif summary_version < version:
            new_lines = lines_table.changes_after(summary_version)
            affected_keys = standardize_rebate(new_lines).select(*_KEYS).distinct()
            candidates = standardize_rebate(
                _filter_to_affected_months(lines_table.read(), new_lines)
            )
            self._summary.upsert(
                version,
                _build_monthly_summary(
                    lookup_join(candidates, affected_keys, _KEYS, "inner"), roster
                ),
            )
        return version

    @staticmethod
    def _store_new_lines(lines_table: VersionedTable, incoming: DataFrame) -> None:
        if lines_table.versions():
            incoming = materialize(incoming)
            existing = _filter_to_affected_months(
                lines_table.read(only=incoming), incoming
            )
            incoming = materialize(
                null_safe_filter_join(incoming, existing, lines_table.keys, "anti")
            )
            if incoming.isEmpty():
                return
        lines_table.upsert(lines_table.next_version(), incoming)

    def read(self) -> DataFrame:
        return self._summary.read()

    def restatements(self, since: int) -> DataFrame:
        """Return the shop-months that gained lines after version ``since``, with old and new counts and totals."""
        changes = self._summary.changes_after(since)
        old, new = (
            self._summary.read(version, only=changes).selectExpr(
                *_KEYS,
                f"transaction_count AS {prefix}_count",
                f"total_rebate_amount AS {prefix}_total",
            )
            for prefix, version in (("old", since), ("new", None))
        )
        return new.join(old, _KEYS, "left").selectExpr(
            *_KEYS,
            "if(old_count IS NULL, 'inserted', 'restated') AS change_type",
            "old_count",
            "new_count",
            "old_total",
            "new_total",
        )


def _build_monthly_summary(rebates: DataFrame, roster: DataFrame) -> DataFrame:
    return gold.affiliate_monthly_summary(gold.shop_months(rebates), roster)


def _filter_to_affected_months(existing: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Keep the rows whose month is null or appears in ``new_lines``.

    Filtering on literals lets the scan skip all other months. The list is safe to collect because
    it has at most one entry per calendar month.
    """
    months = new_lines.agg(collect_set("rebate_month")).first()[0]
    return existing.filter(
        col("rebate_month").isNull() | col("rebate_month").isin(months)
    )
