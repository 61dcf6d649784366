"""Row-level data quality rules: flag failing rows and record each failure in an exception ledger."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from tallyback.functions.text import to_sql_literals


@dataclass(frozen=True)
class Rule:
    """A data quality rule. A row fails if the SQL predicate ``fails`` is true; a null result passes."""

    error_type: str
    severity: str
    field: str
    fails: str = "true"


def _fails_any(rules: Sequence[Rule]) -> Column:
    predicates = " OR ".join(f"({rule.fails})" for rule in rules) or "false"
    return expr(f"coalesce({predicates}, false)")


def flag_failures(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a non-null ``bad_data_flag`` marking rows that fail any rule. No rows are dropped."""
    return df.withColumn("bad_data_flag", _fails_any(rules))


def build_exception_ledger(
    df: DataFrame,
    rules: Sequence[Rule],
    source: str,
    row_id: Column,
    detected_at: Column,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one open ledger entry per row and failed rule, with ``passthrough_columns`` first."""
    result_structs = ", ".join(
        f"struct(({rule.fails}) AS failed, {to_sql_literals([rule.error_type, rule.severity, rule.field])})"
        for rule in rules
    )
    result_schema = (
        "struct<failed boolean, error_type string, severity string, field string>"
    )
    failures = df.filter(_fails_any(rules)).select(
        *passthrough_columns,
        row_id.alias("row_id"),
        lit(source).alias("source"),
        expr(f"inline(cast(array({result_structs}) AS array<{result_schema}>))"),
        detected_at.alias("detected_at"),
        lit("open").alias("status"),
    )
    return failures.filter("failed").drop("failed")
