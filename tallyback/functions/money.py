"""Monetary arithmetic. Sums use decimals, so results do not depend on how rows are partitioned."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tallyback.functions.text import quoted
from tallyback.policy import DEFAULT_POLICY, Policy

MONITORING_TOTAL_TYPE = "decimal(38,8)"
MART_TOTAL_TYPE = "decimal(28,2)"


def sum_or_zero(
    name: str, data_type: str = MONITORING_TOTAL_TYPE, where: str | None = None
) -> Column:
    """Sum a column over the rows matching ``where``, returning 0 if there are no non-null values."""
    value = (
        quoted(name) if where is None else f"CASE WHEN {where} THEN {quoted(name)} END"
    )
    return expr(f"cast(coalesce(sum({value}), 0) AS {data_type})")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two columns as doubles, returning null for a zero denominator."""
    return expr(
        f"try_divide(double({quoted(numerator)}), double({quoted(denominator)}))"
    )


def is_below_share_of_mean(
    value: str, share: Decimal, total: str, count: str
) -> Column:
    """Check ``value < share * total / count`` without rounding. Returns false if count is 0.

    Spark reduces the scale of high-precision decimal products, so the comparison uses scaled integers.
    """
    numerator, denominator = Decimal(str(share)).as_integer_ratio()
    scaled_value, scaled_total = (
        f"cast(cast({quoted(name)} AS {MONITORING_TOTAL_TYPE}) * 100000000 AS decimal(38,0))"
        for name in (value, total)
    )
    return expr(
        f"""{quoted(count)} > 0
            AND {scaled_value} * {quoted(count)} * {denominator} < {scaled_total} * {numerator}"""
    )


def tier_rate(name: str, policy: Policy = DEFAULT_POLICY) -> Column:
    """Return the contracted rate for a program tier as an exact decimal."""
    when_clauses = " ".join(
        f"WHEN {tier} THEN {rate}" for tier, rate in policy.tier_rates.items()
    )
    default = policy.default_rate
    return expr(
        f"CASE {quoted(name)} {when_clauses} ELSE {default} END"
        if when_clauses
        else str(default)
    )
