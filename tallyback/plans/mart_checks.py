"""Data quality checks for the warehouse sources and mart models.

``tables`` maps each source and model name to its DataFrame. All checks share a single aggregation.
Checks on line and claim keys share one scan of the staged transactions, which avoids shuffling the
memo column or deduplicating rows.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
    unhex,
)

from tallyback.functions.keys import surrogate_key
from tallyback.functions.text import to_sql_literals
from tallyback.operators import checks as table_checks
from tallyback.operators.rows import union_all

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check:
    """A data quality check on one table. For a composite key, ``column`` is a comma-separated list."""

    kind: str
    table: str
    column: str
    parent: str | None = None

    def violations(self, tables: Tables) -> DataFrame:
        """Return this check's violations for troubleshooting."""
        df = tables[self.table]
        match self.kind:
            case "not_null":
                return table_checks.check_not_null(df, self.column)
            case "unique":
                return table_checks.check_unique(df, self.column)
            case "unique_combination":
                return table_checks.check_unique_combination(df, self.column.split(","))
            case "relationship":
                parent_df = tables[self.parent]
                return table_checks.check_relationship(
                    df, self.column, parent_df, self.column
                )
            case "detector_alive":
                return table_checks.check_any_flagged(df, self.column)
        raise ValueError(f"Unknown kind of check: {self.kind}")

    def labels(self) -> list[Column]:
        return [
            expr(f"'{self.table}' AS table_name"),
            expr(f"'{self.column}' AS column_name"),
        ]


CHECKS = (
    Check("not_null", "source_rebates", "transaction_id"),
    Check("not_null", "source_affiliates", "affiliate_id"),
    Check("not_null", "source_partners", "partner_id"),
    Check("not_null", "stg_transactions", "transaction_id"),
    Check("not_null", "stg_transactions", "affiliate_id"),
    Check("unique_combination", "stg_transactions", "transaction_id,partner_id,memo"),
    Check(
        "relationship", "stg_transactions", "affiliate_id", parent="source_affiliates"
    ),
    Check("not_null", "stg_affiliates", "affiliate_id"),
    Check("unique", "stg_affiliates", "affiliate_id"),
    Check("not_null", "stg_partners", "partner_id"),
    Check("unique", "stg_partners", "partner_id"),
    Check("not_null", "int_rebates", "unique_key"),
    Check("unique", "int_rebates", "unique_key"),
    Check("not_null", "int_affiliates", "affiliate_id"),
    Check("unique", "int_affiliates", "affiliate_id"),
    Check("not_null", "int_partners", "partner_id"),
    Check("unique", "int_partners", "partner_id"),
    Check("not_null", "dim_partners", "partner_id"),
    Check("unique", "dim_partners", "partner_id"),
    Check("not_null", "fact_rebate_payouts", "rebate_payout_id"),
    Check("unique", "fact_rebate_payouts", "rebate_payout_id"),
    Check("not_null", "fact_rebate_payouts", "affiliate_id"),
    Check("not_null", "fact_rebate_payouts", "partner_id"),
    Check("relationship", "fact_rebate_payouts", "partner_id", parent="dim_partners"),
    Check("not_null", "mart_affiliate_summary", "affiliate_id"),
    Check("unique", "mart_affiliate_summary", "affiliate_id"),
    Check("detector_alive", "mart_affiliate_summary", "is_silent_shop"),
)


def filter_checks_by_kind(kind: str, checks: Sequence[Check] = CHECKS) -> list[Check]:
    return [check for check in checks if check.kind == kind]


def count_nulls(tables: Tables, checks: Sequence[Check] = CHECKS) -> DataFrame:
    """Return ``null_rows`` and ``table_rows`` for each required column that contains nulls.

    Each table is scanned once, or skipped if all of its required columns are non-nullable.
    """
    checks_by_table = defaultdict(list)
    for check in filter_checks_by_kind("not_null", checks):
        checks_by_table[check.table].append(check)
    null_flags = union_all(
        _explode_required_columns(tables[name], group)
        for name, group in checks_by_table.items()
    )
    counts = null_flags.groupBy("table_name", "column_name").agg(
        count_if("is_null").alias("null_rows"), count("*").alias("table_rows")
    )
    return counts.filter("null_rows > 0")


def _explode_required_columns(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    null_flags = (
        struct(*check.labels(), isnull(check.column).alias("is_null"))
        for check in checks
    )
    has_nullable_column = any(df.schema[check.column].nullable for check in checks)
    return df.filter(lit(has_nullable_column)).select(inline(array(*null_flags)))


def find_duplicate_keys(tables: Tables) -> DataFrame:
    """Return duplicate key values with their ``row_count``.

    Payouts are the claims without an exception, so one aggregation over claims covers both tables.
    """
    claim_key_counts = (
        tables["int_rebates"]
        .groupBy(col("unique_key").alias("key_value"))
        .agg(count("*").alias("claims"), expr("count_if(NOT is_exception) AS payouts"))
        .selectExpr(
            "key_value",
            """stack(2, 'int_rebates', 'unique_key', claims, 'fact_rebate_payouts', 'rebate_payout_id', payouts)
               AS (table_name, column_name, row_count)""",
        )
    )
    keys = union_all(
        tables[check.table].select(
            *check.labels(), expr(f"string({check.column}) AS key_value")
        )
        for check in filter_checks_by_kind("unique")
        if check.table not in ("int_rebates", "fact_rebate_payouts")
    )
    dimension_duplicates = table_checks.check_unique_combination(
        keys.filter("key_value IS NOT NULL"), keys.columns
    )
    return dimension_duplicates.unionByName(claim_key_counts.filter("row_count > 1"))


def find_orphan_keys(tables: Tables, checks: Sequence[Check] = CHECKS) -> DataFrame:
    """Return foreign key values missing from their parent table, with their ``row_count``."""
    return union_all(
        check.violations(tables).select(
            *check.labels(), expr(f"string({check.column}) AS key_value"), "row_count"
        )
        for check in filter_checks_by_kind("relationship", checks)
    )


class _CheckSpec(NamedTuple):
    """SQL expressions for evaluating a check against one table.

    Rows matching ``when`` are grouped by ``keys``. A group passes if any row satisfies ``clears``.
    ``rows`` is each row's weight in the group's row count.
    """

    table: str
    when: str = "true"
    keys: Sequence[str] = ()
    clears: str = "false"
    rows: str = "1"


def _aggregate_line_keys(staged: DataFrame) -> DataFrame:
    """Count ``lines`` per transaction, partner and memo, and flag keys that have ``several_claims``.

    Distinct combinations collide on a surrogate key only if their components contain nulls or hyphens,
    and the component lengths distinguish them. At most one combination per key satisfies ``is_plain``.
    Its lines are counted in the key-level row, so only the other combinations need separate rows.
    """
    lines = staged.select(
        unhex(surrogate_key("transaction_id", "partner_id", "memo")).alias(
            "unique_key"
        ),
        expr("""shiftleft(bigint(coalesce(octet_length(transaction_id) + 1, 0)), 32)
               | shiftleft(bigint(coalesce(octet_length(partner_id) + 1, 0)), 1)
               | bigint(memo IS NULL) AS lengths"""),
        expr(
            "(transaction_id IS NOT NULL AND NOT contains(partner_id || memo, '-')) IS TRUE AS is_plain"
        ),
        "net_amount",
    )
    exploded = lines.selectExpr(
        "*", "explode(if(is_plain, array(NULL), array(NULL, lengths))) AS combination"
    )
    claims_differ = """min(lengths) < max(lengths) OR min(net_amount) < max(net_amount)
                OR count(net_amount) NOT IN (0, count(*))"""
    return exploded.groupBy("unique_key", "combination").agg(
        expr("count_if(is_plain OR combination IS NOT NULL) AS lines"),
        expr(f"combination IS NULL AND ({claims_differ}) AS several_claims"),
    )


# Pack a hex ID into binary to halve its size. Keep the original string only if it does not round-trip.
_PACKED_PAYOUT_ID = [
    "unhex(rebate_payout_id)",
    "nullif(rebate_payout_id, lower(hex(unhex(rebate_payout_id))))",
]

_LINE_CHECK_SPECS = {
    ("unique_combination", "stg_transactions"): _CheckSpec(
        "line_keys", "lines > 1", ["unique_key", "combination"], rows="lines"
    ),
    ("unique", "int_rebates"): _CheckSpec(
        "line_keys", "several_claims", ["unique_key"], rows="2"
    ),
    ("not_null", "int_rebates"): _CheckSpec("line_keys", "unique_key IS NULL"),
    ("unique", "fact_rebate_payouts"): _CheckSpec(
        "fact_rebate_payouts", "rebate_payout_id IS NOT NULL", _PACKED_PAYOUT_ID
    ),
}


def _evidence(check: Check) -> list[_CheckSpec]:
    if (check.kind, check.table) in _LINE_CHECK_SPECS:
        return [_LINE_CHECK_SPECS[check.kind, check.table]]
    key_spec = _CheckSpec(check.table, f"{check.column} IS NOT NULL", [check.column])
    return {
        "not_null": [_CheckSpec(check.table, f"{check.column} IS NULL")],
        "unique": [key_spec],
        "unique_combination": [_CheckSpec(check.table, keys=check.column.split(","))],
        "relationship": [
            key_spec,
            key_spec._replace(table=check.parent, clears="true"),
        ],
        "detector_alive": [_CheckSpec(check.table, clears=check.column)],
    }[check.kind]


def _aggregate_check_groups(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Aggregate all checks together, returning ``check_no``, ``rows`` and ``cleared`` per group."""
    max_key_count = max(len(spec.keys) for check in checks for spec in _evidence(check))
    keys = [f"key_{index}" for index in range(max_key_count)]
    structs_by_table = defaultdict(list)
    for check_no, check in enumerate(checks):
        for table, row_filter, columns, pass_condition, weight in _evidence(check):
            padded = zip_longest(keys, columns, fillvalue="NULL")
            key_exprs = (f"binary(string({value})) AS {key}" for key, value in padded)
            fields = [
                f"{check_no} AS check_no",
                f"{row_filter} AS matters",
                f"{pass_condition} AS clears",
                *key_exprs,
            ]
            structs_by_table[table].append(
                f"struct({', '.join(fields)}, bigint({weight}) AS rows)"
            )
    if "line_keys" in structs_by_table:
        tables = {
            **tables,
            "line_keys": _aggregate_line_keys(tables["stg_transactions"]),
        }
    check_rows = union_all(
        tables[name].selectExpr(f"inline(array({', '.join(structs)}))")
        for name, structs in structs_by_table.items()
    )
    groups = check_rows.filter("matters").groupBy("check_no", *keys)
    return groups.agg(
        F.sum("rows").alias("rows"), (count_if("clears") > 0).alias("cleared")
    )


def contract_report(tables: Tables, checks: Sequence[Check] = CHECKS) -> DataFrame:
    """Return one row per check with its ``failures`` count, including checks that pass."""

    def lookup_check_attr(attribute: str) -> Column:
        return expr(
            f"array({to_sql_literals(getattr(check, attribute) for check in checks)})[check_no]"
        )

    kind = lookup_check_attr("kind")
    failures = (
        F.when(col("cleared"), 0)
        .when(
            kind.isin("unique", "unique_combination"), (col("rows") > 1).cast("bigint")
        )
        .when(kind == "detector_alive", 1)
        .otherwise(col("rows"))
    )
    group_failures = _aggregate_check_groups(tables, checks).select(
        "check_no", failures.alias("failures")
    )
    check_numbers = group_failures.sparkSession.range(len(checks), numPartitions=1)
    zero_counts = check_numbers.selectExpr("int(id) AS check_no", "0 AS failures")
    report = (
        group_failures.unionByName(zero_counts)
        .groupBy("check_no")
        .agg(F.sum("failures").alias("failures"))
    )
    return report.select(
        kind.alias("check_name"),
        lookup_check_attr("table").alias("table_name"),
        lookup_check_attr("column").alias("column_name"),
        "failures",
        (col("failures") == 0).alias("passed"),
    )
