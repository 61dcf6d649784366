"""Baselines for rebate lines, learned from the most specific peer group with enough examples."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    ln,
    percentile,
    posexplode,
    rint,
    struct,
    try_divide,
    xxhash64,
)

from tallyback.functions.text import lower_case
from tallyback.operators.joins import lookup_join
from tallyback.plans.gold import with_contract_rate
from tallyback.policy import Policy
from tallyback.workspace import materialize

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def build_line_features(
    rebates: DataFrame, roster: DataFrame, policy: Policy
) -> DataFrame:
    """Add model features to rebate lines. The result is materialized because each model reads it twice.

    ``program`` is a case-insensitive hash of the memo. ``log_paid_share`` is the log ratio of the paid
    rate to the contracted rate: 0 when they are equal, and null when the amounts are missing or invalid.
    """
    lines_with_rate = with_contract_rate(
        rebates.drop("tran_date", "rebate_date"), roster, policy
    )
    amount, sales, rate = (
        col(name).cast("double")
        for name in ("net_amount", "gross_sales", "contract_rate")
    )
    features = {
        "contract_rate": rate,
        "program": xxhash64(lower_case("memo")),
        "log_amount": ln(F.abs(amount)).cast("float"),
        "log_paid_share": ln(try_divide(amount, sales * rate)).cast("float"),
    }
    return materialize(lines_with_rate.withColumns(features).drop("program_tier"))


@dataclass(frozen=True)
class PeerBaseline:
    """Hierarchical peer-group baseline for a log-scale column.

    Attributes:
        value: the column to model.
        hierarchy: the grouping columns, most general first. A line whose group is too small falls
            back to the parent group, and ultimately to the global baseline.
        step: the histogram bin width. Binning bounds a group's histogram size regardless of its row
            count, and makes the result independent of row order.
        min_examples: the minimum number of lines per group.
    """

    value: str
    hierarchy: Sequence[str]
    step: float
    min_examples: int

    def learn(self, examples: DataFrame) -> DataFrame:
        """Compute and materialize the median (``centre``) and IQR-based ``spread`` of each ``peer_group``."""
        histograms = (
            examples.filter(col(self.value).isNotNull())
            .groupBy(*self.hierarchy, rint(col(self.value) / self.step).alias("steps"))
            .count()
            .select(
                "steps",
                "count",
                posexplode(array(*self._groups())).alias("depth", "peer_group"),
            )
        )
        quartiles = percentile("steps", [0.25, 0.5, 0.75], col("count"))
        return materialize(
            histograms.groupBy("peer_group", "depth")
            .agg(
                F.sum("count").alias("examples"),
                (quartiles[1] * self.step).alias("centre"),
                ((quartiles[2] - quartiles[0]) * self.step / _NORMAL_IQR).alias(
                    "spread"
                ),
            )
            .filter((col("depth") == 0) | (col("examples") >= self.min_examples))
        )

    def apply(self, lines: DataFrame, baselines: DataFrame) -> DataFrame:
        """Add ``centre`` and ``spread`` from each line's most specific baseline, or null if there is none."""
        aliases = {name: f"narrower_{name}" for name in ("centre", "spread")}
        global_baseline = (
            baselines.filter("depth = 0").select(struct(*aliases)).scalar()
        )
        lines = (
            lines.withColumn("overall", global_baseline)
            .select("*", "overall.*")
            .drop("overall")
        )
        for depth, group_key in enumerate(self._groups()[1:], 1):
            level_baselines = baselines.filter(col("depth") == depth).select(
                "peer_group", *aliases
            )
            keyed_lines = lines.withColumn("peer_group", group_key)
            lines = (
                lookup_join(
                    keyed_lines,
                    level_baselines.withColumnsRenamed(aliases),
                    ["peer_group"],
                )
                .withColumns(
                    {name: coalesce(alias, name) for name, alias in aliases.items()}
                )
                .drop("peer_group", *aliases.values())
            )
        return lines

    def _groups(self) -> list[Column]:
        """Return a hashed group key for each hierarchy level, from global to most specific."""
        depths = range(len(self.hierarchy) + 1)
        return [xxhash64(lit(depth), *self.hierarchy[:depth]) for depth in depths]
