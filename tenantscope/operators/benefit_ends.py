"""How benefits end: residents cancel them, or leave and take them along."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantscope.functions.expressions import as_date, ratio
from tenantscope.operators.cleanse import enrollment_cleanse, latest_per_key
from tenantscope.sources.tables import Portfolio

AS_OF = "2025-01-31"


def benefit_end_causes(p: Portfolio, as_of: str = AS_OF, horizon: int = 360, step: int = 30) -> DataFrame:
    """Per benefit type and day since activation: percent cancelled, ended by a move-out, and still running.

    The two causes compete: who moves out cannot cancel any more.  Each day's ends count by the share of benefits
    that still ran (the Aalen-Johansen estimate), so benefits activated lately are used for as long as they are known.

    Taken are the trusted enrollments, with the last lease row of their resident.  A benefit
    activated after the move-out is left out.  On one day, the move-out is the cause.

    Benefits are counted per type and day, so what is ordered grows with the days, not with the data.
    """
    a = as_date(as_of)
    benefits = enrollment_cleanse(p.enrollments, p.leases)[0].where(F.col("activation_date") <= a)
    moves = latest_per_key(p.leases, "resident_id", ["resident_id", "move_out_date"]).drop("_pos").hint("rebalance")
    out, cancelled = F.col("move_out_date"), F.col("cancellation_date")
    end = F.least(out, cancelled)  # leaves out NULLs
    ended = F.coalesce(end <= a, F.lit(False))
    moved = F.coalesce(out <= F.coalesce(cancelled, out), F.lit(False))
    daily = (benefits.join(moves, "resident_id").where(out.isNull() | (F.col("activation_date") <= out))
             .groupBy("benefit_type", F.datediff(F.when(ended, end).otherwise(a), "activation_date").alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(ended & ~moved).alias("c"), F.count_if(ended & moved).alias("m")))
    of_type = Window.partitionBy("benefit_type").orderBy("day")
    running = F.sum("n").over(of_type.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    survived = F.coalesce(F.product("stayed").over(of_type.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0))
    weighted = (daily.withColumn("r", running).withColumn("stayed", 1 - ratio(F.col("c") + F.col("m"), F.col("r"))).withColumn("s", survived))
    days = F.explode(F.sequence(F.lit(0), F.lit(horizon), F.lit(step)))
    upto = lambda cause: 100 * F.sum(F.when(F.col("day") <= F.col("since"), F.col("s") * ratio(F.col(cause), F.col("r"))).otherwise(0.0))
    return (weighted.withColumn("since", days).groupBy("benefit_type", F.col("since").cast("long").alias("days_since_activation"))
            .agg(upto("c").alias("cancelled_pct"), upto("m").alias("moved_out_pct"))
            .withColumn("running_pct", 100 - F.col("cancelled_pct") - F.col("moved_out_pct")).orderBy("benefit_type", "days_since_activation"))
