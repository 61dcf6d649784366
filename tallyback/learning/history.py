"""Monthly payout history used to train the shop models."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lead

from tallyback.workspace import materialize


@dataclass(frozen=True)
class History:
    """Payouts as ``(affiliate_id, month, payouts, amount, dollars)``, with months as consecutive numbers.

    ``amount`` is exact, for reporting; ``dollars`` is the same as a double, for the models' arithmetic.
    """

    months: DataFrame
    first: int
    last: int

    @classmethod
    def of(cls, payouts: DataFrame) -> "History":
        monthly_payouts = materialize(
            payouts.filter("affiliate_id IS NOT NULL AND transaction_date IS NOT NULL")
            .groupBy(
                "affiliate_id",
                expr("transaction_year * 12 + transaction_month - 1 AS month"),
            )
            .agg(count("*").alias("payouts"), F.sum("rebate_amount").alias("amount"))
            .withColumn("dollars", col("amount").cast("double"))
        )
        first_month, last_month = monthly_payouts.agg(
            F.min("month"), F.max("month")
        ).first()
        return cls(monthly_payouts, first_month or 0, last_month or 0)

    def every_month(self) -> DataFrame:
        """Return one row per shop and month, from the shop's first month to the latest in the dataset.

        Metrics are null for months with no payouts.
        """
        span_end = lead("month", default=self.last + 1).over(
            Window.partitionBy("affiliate_id").orderBy("month")
        )
        spans = self.months.withColumn("until", span_end).withColumnRenamed(
            "month", "active"
        )
        metric_exprs = (
            f"if(month = active, {name}, NULL) AS {name}"
            for name in ("payouts", "amount", "dollars")
        )
        return spans.selectExpr(
            "*", "explode(sequence(active, until - 1)) AS month"
        ).selectExpr("affiliate_id", "month", *metric_exprs)

    @staticmethod
    def quiet_months() -> Column:
        """Return the number of months since the shop's previous payout month, for use on ``every_month``."""
        return col("month") - over_month_window(
            F.max(expr("if(payouts > 0, month, NULL)"))
        )


def over_month_window(
    aggregate: Column, start: int = Window.unboundedPreceding, end: int = -1
) -> Column:
    """Apply ``aggregate`` over a per-shop window of ``History.every_month``, by default all preceding months."""
    return aggregate.over(
        Window.partitionBy("affiliate_id").orderBy("month").rowsBetween(start, end)
    )
