"""Month-by-month views rebuilt from lease and enrollment dates.

A naive rebuild would copy every lease into every month it spans, multiplying
the data by the number of months.  Here each row contributes a +1 where its
interval of months starts and a -1 where it ends; deltas are summed per month
(partial aggregation) and a running sum over the months gives the level.  The
work is linear in the rows, and only the month grid is ordered.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantscope.functions.expressions import as_date, pct
from tenantscope.sources.tables import Portfolio

AS_OF = "2025-01-31"
FIRST_MONTH = "2022-07-01"


def _month_count(first_month: str, as_of: str) -> int:
    f = dt.date.fromisoformat(first_month)
    a = dt.date.fromisoformat(as_of)
    return (a.year - f.year) * 12 + a.month - f.month + 1


def month_index(d: Column, first_month: str = FIRST_MONTH) -> Column:
    """Months from ``first_month`` to the month of ``d`` (negative before it)."""
    f = dt.date.fromisoformat(first_month)
    return ((F.year(d) - f.year) * 12 + F.month(d) - f.month).cast("long")


def _month_grid(spark, n: int, first_month: str) -> DataFrame:
    first = as_date(first_month)
    return spark.range(n).select(
        F.col("id").alias("i"),
        F.date_format(F.add_months(first, F.col("id").cast("int")), "yyyy-MM").alias("year_month"))


def _interval_deltas(lo: Column, hi: Column, n: int, weights: dict[str, Column]) -> Column:
    """+w at max(lo, 0) and -w at hi for the interval [lo, hi) clipped to [0, n)."""
    start = F.greatest(lo, F.lit(0))
    valid = (start < n) & (hi.isNull() | (hi > start))
    plus = F.struct(start.alias("i"), *[w.alias(k) for k, w in weights.items()])
    minus = F.struct(hi.alias("i"), *[(-w).alias(k) for k, w in weights.items()])
    arr = F.when(valid & hi.isNotNull() & (hi < n), F.array(plus, minus)) \
        .when(valid, F.array(plus))
    return F.explode(arr)


def monthly_active_units(p: Portfolio, as_of: str = AS_OF, first_month: str = FIRST_MONTH) -> DataFrame:
    """Active leases per property at each month end from ``first_month`` to as_of's month."""
    n = _month_count(first_month, as_of)
    lo = month_index(F.col("lease_start_date"), first_month)
    hi = month_index(F.col("move_out_date"), first_month)
    deltas = (p.leases.where(F.col("lease_start_date").isNotNull())
              .select("property_id", _interval_deltas(lo, hi, n, {"d": F.lit(1)}).alias("x"))
              .groupBy("property_id", F.col("x.i").alias("i")).agg(F.sum("x.d").alias("d")))
    # Every property with a lease gets its fixed-length row of months.
    full = deltas.select("property_id").distinct().select(
        "property_id", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias("i"))
    full = full.withColumn("year_month", F.date_format(
        F.add_months(as_date(first_month), F.col("i").cast("int")), "yyyy-MM"))
    w = Window.partitionBy("property_id").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    d = deltas.select(F.col("property_id").alias("_pid"), F.col("i").alias("_i"), "d")
    on = full["property_id"].eqNullSafe(d["_pid"]) & (full["i"] == d["_i"])
    level = (full.join(d, on, "left").drop("_pid", "_i")
             .withColumn("active_leases", F.sum(F.coalesce(F.col("d"), F.lit(0))).over(w)))
    return (level.where(F.col("active_leases") > 0)
            .select("property_id", "year_month", F.col("active_leases").cast("long"))
            .orderBy("property_id", "year_month"))


MONTHLY_ACTIVE_UNITS_SQL = """
with m as (select (date '2022-07-01' + to_months(i::int) + interval 1 month - interval 1 day)::date as e
           from range(0, 31) t(i))
select r.property_id, strftime(m.e, '%Y-%m') as year_month, count(*) as active_leases
from m join resident_leases r on r.lease_start_date <= m.e and (r.move_out_date is null or r.move_out_date > m.e)
group by 1, 2
"""


def monthly_churn_rate(p: Portfolio, as_of: str = AS_OF, first_month: str = FIRST_MONTH) -> DataFrame:
    """Move-outs in each month among lease rows in place on its first day."""
    n = _month_count(first_month, as_of)
    s = month_index(F.col("lease_start_date"), first_month)
    o = month_index(F.col("move_out_date"), first_month)
    # In place on the first day of month i for i in [s + 1, o]; a move-out counts at o.
    in_place = _interval_deltas(s + 1, o + 1, n, {"d": F.lit(1)})
    rows = p.leases.where(F.col("lease_start_date").isNotNull())
    deltas = rows.select(in_place.alias("x")).groupBy(F.col("x.i").alias("i")).agg(F.sum("x.d").alias("d"))
    outs = (rows.where((o >= F.greatest(s + 1, F.lit(0))) & (o < n))
            .groupBy(o.alias("i")).agg(F.count(F.lit(1)).alias("move_outs")))
    grid = _month_grid(p.leases.sparkSession, n, first_month)
    w = Window.orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    res = (grid.join(deltas, "i", "left").join(outs, "i", "left")
           .withColumn("in_place", F.sum(F.coalesce(F.col("d"), F.lit(0))).over(w).cast("long"))
           .withColumn("move_outs", F.coalesce(F.col("move_outs"), F.lit(0)).cast("long")))
    return res.select("year_month", "in_place", "move_outs",
                      pct(F.col("move_outs"), F.col("in_place"), 2).alias("churn_rate_pct")).orderBy("year_month")


MONTHLY_CHURN_RATE_SQL = """
with m as (select (date '2022-07-01' + to_months(i::int))::date as f from range(0, 31) t(i))
select strftime(m.f, '%Y-%m') as year_month,
       count(r.lease_start_date) as in_place,
       count(*) filter (where r.move_out_date >= m.f and r.move_out_date < m.f + interval 1 month) as move_outs,
       round((count(*) filter (where r.move_out_date >= m.f and r.move_out_date < m.f + interval 1 month))::double
             / nullif(count(r.lease_start_date), 0) * 100, 2) as churn_rate_pct
from m left join resident_leases r
  on r.lease_start_date < m.f and (r.move_out_date is null or r.move_out_date >= m.f)
group by m.f order by 1
"""


def monthly_mrr(p: Portfolio, as_of: str = AS_OF, first_month: str = FIRST_MONTH) -> DataFrame:
    """MRR as it stood at each month end, rebuilt from enrollment and lease dates.

    Enrollments reduce to (resident, activation month, cancellation month)
    counts and fee sums, leases to (resident, start month, move-out month)
    counts; a resident with a very large number of enrollments becomes at most
    a few hundred rows before the join, so the join is skew-free.
    """
    n = _month_count(first_month, as_of)
    e = (p.enrollments.where(F.col("resident_id").isNotNull() & F.col("activation_date").isNotNull())
         .groupBy("resident_id",
                  month_index(F.col("activation_date"), first_month).alias("ea"),
                  month_index(F.col("cancellation_date"), first_month).alias("ec"))
         .agg(F.count(F.lit(1)).alias("ne"), F.coalesce(F.sum("monthly_fee"), F.lit(0)).alias("fee")))
    r = (p.leases.where(F.col("resident_id").isNotNull() & F.col("lease_start_date").isNotNull())
         .groupBy("resident_id",
                  month_index(F.col("lease_start_date"), first_month).alias("rs"),
                  month_index(F.col("move_out_date"), first_month).alias("ro"))
         .agg(F.count(F.lit(1)).alias("nr")))
    j = e.join(r, "resident_id")
    lo = F.greatest(F.col("ea"), F.col("rs"))
    hi = F.least(F.col("ec"), F.col("ro"))  # least ignores NULLs; NULL only when both are NULL
    deltas = (j.select(_interval_deltas(lo, hi, n, {"c": F.col("ne") * F.col("nr"),
                                                     "f": F.col("fee") * F.col("nr")}).alias("x"))
              .groupBy(F.col("x.i").alias("i"))
              .agg(F.sum("x.c").alias("c"), F.sum("x.f").alias("f")))
    grid = _month_grid(p.leases.sparkSession, n, first_month)
    w = Window.orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    res = grid.join(deltas, "i", "left").select(
        "i", "year_month",
        F.sum(F.coalesce(F.col("c"), F.lit(0))).over(w).cast("long").alias("billable_enrollments"),
        F.sum(F.coalesce(F.col("f"), F.lit(0))).over(w).cast("long").alias("mrr"))
    return res.drop("i").orderBy("year_month")


MONTHLY_MRR_SQL = """
with m as (select (date '2022-07-01' + to_months(i::int) + interval 1 month - interval 1 day)::date as e
           from range(0, 31) t(i)),
p as (select e.activation_date, e.cancellation_date, e.monthly_fee, r.lease_start_date, r.move_out_date
      from benefit_enrollments e join resident_leases r on e.resident_id = r.resident_id)
select strftime(m.e, '%Y-%m') as year_month, count(p.activation_date) as billable_enrollments,
       coalesce(sum(p.monthly_fee), 0)::bigint as mrr
from m left join p on p.activation_date <= m.e and (p.cancellation_date is null or p.cancellation_date > m.e)
  and p.lease_start_date <= m.e and (p.move_out_date is null or p.move_out_date > m.e)
group by m.e order by 1
"""


def monthly_mrr_bridge(p: Portfolio, as_of: str = AS_OF, first_month: str = FIRST_MONTH) -> DataFrame:
    """How MRR moved each month: opening, new, cancelled, moved out, closing.

    A billable pair (activated enrollment and lease row of the same resident)
    counts at a month end from the month of its later start (activation, lease
    start) until the month of its earlier end (cancellation, move-out).  Each
    pair adds its fee to ``new_mrr`` in its first month, or to the opening of
    the first month if it started earlier, and takes it away in the month it
    stops counting: ``cancelled_mrr`` when the cancellation ends it (also when
    the move-out falls in the same month), otherwise ``moved_out_mrr``.
    ``closing_mrr`` equals ``monthly_mrr``; ``opening_mrr`` is the previous
    month's close.

    Pairs reduce to per-resident month keys before the join, as in
    ``monthly_mrr``; each pair then yields at most two events, summed per month.
    """
    n = _month_count(first_month, as_of)
    e = (p.enrollments.where(F.col("resident_id").isNotNull() & F.col("activation_date").isNotNull())
         .groupBy("resident_id",
                  month_index(F.col("activation_date"), first_month).alias("ea"),
                  month_index(F.col("cancellation_date"), first_month).alias("ec"))
         .agg(F.coalesce(F.sum("monthly_fee"), F.lit(0)).alias("fee")))
    r = (p.leases.where(F.col("resident_id").isNotNull() & F.col("lease_start_date").isNotNull())
         .groupBy("resident_id",
                  month_index(F.col("lease_start_date"), first_month).alias("rs"),
                  month_index(F.col("move_out_date"), first_month).alias("ro"))
         .agg(F.count(F.lit(1)).alias("nr")))
    lo = F.greatest(F.col("ea"), F.col("rs"))
    hi = F.least(F.col("ec"), F.col("ro"))  # NULL only while neither has happened
    fee = F.col("fee") * F.col("nr")
    zero = F.lit(0).cast("long")

    def event(i, new, cancelled, moved_out):
        return F.struct(i.alias("i"), new.alias("new"), cancelled.alias("cancelled"), moved_out.alias("moved_out"))

    # Month -1 stands for "before the first month": its new amount is the opening.
    starts = F.when((lo <= n - 1) & (hi.isNull() | (hi > F.greatest(lo, F.lit(-1)))),
                    event(F.greatest(lo, F.lit(-1)), fee, zero, zero))
    by_cancel = F.col("ec").isNotNull() & (F.col("ec") == hi)
    ends = F.when(hi.isNotNull() & (hi >= 0) & (hi <= n - 1) & (hi > lo),
                  event(hi, zero, F.when(by_cancel, fee).otherwise(zero), F.when(by_cancel, zero).otherwise(fee)))
    events = (e.join(r, "resident_id")
              .select(F.explode(F.filter(F.array(starts, ends), lambda x: x.isNotNull())).alias("x"))
              .groupBy(F.col("x.i").alias("i"))
              .agg(F.sum("x.new").alias("new"), F.sum("x.cancelled").alias("cancelled"),
                   F.sum("x.moved_out").alias("moved_out")))
    spark = p.leases.sparkSession
    first = as_date(first_month)
    grid = spark.range(-1, n).select(
        F.col("id").alias("i"),
        F.date_format(F.add_months(first, F.col("id").cast("int")), "yyyy-MM").alias("year_month"))
    w = Window.orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    j = grid.join(events, "i", "left").select(
        "i", "year_month",
        *[F.coalesce(F.col(c), zero).cast("long").alias(c) for c in ("new", "cancelled", "moved_out")])
    net = F.col("new_mrr") - F.col("cancelled_mrr") - F.col("moved_out_mrr")
    res = (j.select("i", "year_month", F.col("new").alias("new_mrr"), F.col("cancelled").alias("cancelled_mrr"),
                    F.col("moved_out").alias("moved_out_mrr"))
           .withColumn("closing_mrr", F.sum(net).over(w).cast("long")))
    return (res.where(F.col("i") >= 0)
            .select("year_month", (F.col("closing_mrr") - net).cast("long").alias("opening_mrr"),
                    "new_mrr", "cancelled_mrr", "moved_out_mrr", "closing_mrr")
            .orderBy("year_month"))


MONTHLY_MRR_BRIDGE_SQL = """
with m as (select (date '2022-07-01' + to_months(i::int) + interval 1 month - interval 1 day)::date as e,
                  (date '2022-07-01' + to_months(i::int) - interval 1 day)::date as prev_e
           from range(0, 31) t(i)),
p as (select e.activation_date, e.cancellation_date, coalesce(e.monthly_fee, 0) as fee,
             r.lease_start_date, r.move_out_date
      from benefit_enrollments e join resident_leases r on e.resident_id = r.resident_id
      where e.activation_date is not null and r.lease_start_date is not null),
b as (select m.e, p.cancellation_date, p.fee,
             (p.activation_date <= m.e and (p.cancellation_date is null or p.cancellation_date > m.e)
              and p.lease_start_date <= m.e and (p.move_out_date is null or p.move_out_date > m.e)) as now_on,
             (p.activation_date <= m.prev_e and (p.cancellation_date is null or p.cancellation_date > m.prev_e)
              and p.lease_start_date <= m.prev_e and (p.move_out_date is null or p.move_out_date > m.prev_e)) as was_on
      from m, p)
select strftime(m.e, '%Y-%m') as year_month,
       coalesce(sum(b.fee) filter (where b.was_on), 0)::bigint as opening_mrr,
       coalesce(sum(b.fee) filter (where b.now_on and not b.was_on), 0)::bigint as new_mrr,
       coalesce(sum(b.fee) filter (where b.was_on and not b.now_on and b.cancellation_date <= m.e), 0)::bigint
         as cancelled_mrr,
       coalesce(sum(b.fee) filter (where b.was_on and not b.now_on
                                   and (b.cancellation_date is null or b.cancellation_date > m.e)), 0)::bigint
         as moved_out_mrr,
       coalesce(sum(b.fee) filter (where b.now_on), 0)::bigint as closing_mrr
from m left join b on b.e = m.e group by m.e order by 1
"""


def monthly_resident_flow(p: Portfolio, as_of: str = AS_OF, first_month: str = FIRST_MONTH) -> DataFrame:
    """Move-ins, move-outs and net change per calendar month; empty months kept."""
    n = _month_count(first_month, as_of)
    ins = (p.leases.select(month_index(F.col("lease_start_date"), first_month).alias("i"))
           .where(F.col("i").between(0, n - 1)).groupBy("i").agg(F.count(F.lit(1)).alias("move_ins")))
    outs = (p.leases.select(month_index(F.col("move_out_date"), first_month).alias("i"))
            .where(F.col("i").between(0, n - 1)).groupBy("i").agg(F.count(F.lit(1)).alias("move_outs")))
    grid = _month_grid(p.leases.sparkSession, n, first_month)
    res = grid.join(ins, "i", "left").join(outs, "i", "left").select(
        "i", "year_month",
        F.coalesce(F.col("move_ins"), F.lit(0)).cast("long").alias("move_ins"),
        F.coalesce(F.col("move_outs"), F.lit(0)).cast("long").alias("move_outs"))
    return res.withColumn("net_change", F.col("move_ins") - F.col("move_outs")).drop("i").orderBy("year_month")


MONTHLY_RESIDENT_FLOW_SQL = """
with m as (select (date '2022-07-01' + to_months(i::int))::date as f from range(0, 31) t(i))
select year_month, move_ins, move_outs, move_ins - move_outs as net_change from (
  select strftime(m.f, '%Y-%m') as year_month,
         (select count(*) from resident_leases where date_trunc('month', lease_start_date) = m.f) as move_ins,
         (select count(*) from resident_leases where date_trunc('month', move_out_date) = m.f) as move_outs
  from m) order by 1
"""
