"""Monthly recurring revenue in the months ahead, from what is known at a cutoff."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantscope.functions.expressions import as_date, yyyy_mm
from tenantscope.operators.timeline import monthly_mrr
from tenantscope.sources.tables import Portfolio

#: Cutoff (a month's last day) and months ahead: the forecast, and a test on months that are known by now.
FORECAST, TEST = ("2025-01-31", 12), ("2024-07-31", 6)
#: The trend is the mean monthly change over half a year, so one unusual month does not set it.
TREND_MONTHS = 6


def known_at(p: Portfolio, cutoff: str) -> Portfolio:
    """The portfolio as it was known at the end of ``cutoff``.

    Leases started and enrollments made later are absent; later activations,
    cancellations and move-outs have not happened yet.
    """
    day = as_date(cutoff)
    absent = lambda column: F.coalesce(F.col(column) > day, F.lit(False))
    so_far = lambda *columns: {column: F.when(F.col(column) <= day, F.col(column)) for column in columns}
    return Portfolio(p.properties, p.leases.where(~absent("lease_start_date")).withColumns(so_far("move_out_date")),
                     p.enrollments.where(~absent("enrollment_date")).withColumns(so_far("activation_date", "cancellation_date")))


def _month(cutoff: str, months):
    return yyyy_mm(F.add_months(as_date(cutoff), months))


def mrr_forecast(p: Portfolio, periods=(FORECAST, TEST)) -> DataFrame:
    """MRR for the months after each cutoff: the last figure, carried on by its recent trend.

    One row per cutoff and month, never below 0.
    """
    def one(cutoff: str, months: int) -> DataFrame:
        at = lambda back: F.max(F.when(F.col("year_month") == _month(cutoff, -back), F.col("mrr")))
        ends = monthly_mrr(known_at(p, cutoff), cutoff).agg(at(0).alias("last"), at(TREND_MONTHS).alias("earlier"))
        trend = F.coalesce((F.col("last") - F.col("earlier")) / TREND_MONTHS, F.lit(0.0))
        ahead = F.col("ahead")
        return (ends.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(months))))
                .select(as_date(cutoff).alias("cutoff"), _month(cutoff, ahead).alias("year_month"),
                        F.greatest(F.lit(0.0), F.coalesce("last", F.lit(0)) + trend * ahead).alias("mrr")))
    return reduce(DataFrame.unionByName, [one(*period) for period in periods])


def forecast_error(p: Portfolio, forecast: DataFrame, cutoff: str = TEST[0], as_of: str = FORECAST[0]) -> DataFrame:
    """Mean absolute error of the forecast from ``cutoff``, and that of repeating the last known figure."""
    actual = monthly_mrr(p, as_of).select("year_month", F.col("mrr").alias("actual"))
    last = actual.where(F.col("year_month") == _month(cutoff, 0)).select("actual").scalar()
    error = lambda guess: F.avg(F.abs(guess - F.col("actual")))
    return (forecast.where(F.col("cutoff") == as_date(cutoff)).join(actual, "year_month")
            .withColumn("last", last)
            .agg(F.count(F.lit(1)).alias("months"), error(F.col("mrr")).alias("forecast_error"), error(F.col("last")).alias("repeat_error")))
