"""Cohort retention, cohort churn, survival curves and the Kaplan-Meier estimate.

A lease row's cohort is the first day of its lease-start month.  Tenure ``m``
counts calendar-month boundaries from start to move-out (Jan 31 to Feb 1 is 1).
Retained at month k means no move-out, or a move-out with m >= k; there is no
censoring, except in ``kaplan_meier_survival``.  ``as_of`` replaces the clock so
results are reproducible; it selects cohorts and never rewinds anyone's state.

Cohort cut-offs are stated as bounds on ``lease_start_date`` itself, so Parquet
row-group statistics can skip data, which a filter on ``trunc(start)`` cannot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantscope.functions.expressions import (
    as_date,
    cohort_month,
    count_if,
    days_between,
    is_active,
    month_diff,
    pct,
    yyyy_mm,
)
from tenantscope.operators.facts import property_rollup
from tenantscope.sources.tables import Portfolio

AS_OF = "2025-01-31"
RETENTION_MONTHS = (1, 3, 6, 9, 12)
CHURN_MONTHS = (3, 6, 12)
PERIODS = (
    ("Year 1 (Jul 22 - Jun 23)", "2022-07-01", "2023-06-30"),
    ("Year 2 (Jul 23 - Jun 24)", "2023-07-01", "2024-06-30"),
)


def _tenure() -> F.Column:
    return month_diff("lease_start_date", "move_out_date")


def retained_at(k: int) -> F.Column:
    return is_active() | (_tenure() >= k)


def _mature(as_of: str, months: int = 12) -> F.Column:
    """Cohort first day on or before ``as_of`` minus ``months`` calendar months."""
    return F.col("lease_start_date") <= F.last_day(F.add_months(as_date(as_of), -months))


def cohort_retention(p: Portfolio, as_of: str = AS_OF, months=RETENTION_MONTHS) -> DataFrame:
    """Percent of each monthly cohort (before as_of's month) retained at each k."""
    rows = p.leases.where(F.col("lease_start_date") < F.trunc(as_date(as_of), "month"))
    agg = rows.groupBy(cohort_month().alias("_cohort")).agg(
        F.count(F.lit(1)).alias("cohort_size"),
        *[count_if(retained_at(k)).alias(f"_r{k}") for k in months],
    )
    return agg.select(
        yyyy_mm(F.col("_cohort")).alias("cohort"), "cohort_size",
        *[pct(F.col(f"_r{k}"), F.col("cohort_size")).alias(f"retention_m{k}") for k in months],
    ).orderBy("cohort")


def cohort_churn(p: Portfolio, as_of: str = AS_OF, months=CHURN_MONTHS) -> DataFrame:
    """Percent of each mature cohort that moved out before month k."""
    rows = p.leases.where(_mature(as_of))
    agg = rows.groupBy(cohort_month().alias("_cohort")).agg(
        F.count(F.lit(1)).alias("cohort_size"),
        *[count_if(F.col("move_out_date").isNotNull() & (_tenure() < k)).alias(f"_c{k}")
          for k in months],
    )
    return agg.select(
        yyyy_mm(F.col("_cohort")).alias("cohort"), "cohort_size",
        *[pct(F.col(f"_c{k}"), F.col("cohort_size")).alias(f"churn_by_m{k}") for k in months],
    ).orderBy("cohort")


COHORT_CHURN_SQL = """
with c as (
  select date_trunc('month', lease_start_date)::date as cohort, move_out_date,
         (year(move_out_date) - year(lease_start_date)) * 12 + month(move_out_date) - month(lease_start_date) as m
  from resident_leases where lease_start_date is not null)
select strftime(cohort, '%Y-%m') as cohort, count(*) as cohort_size,
       round((count(*) filter (where m < 3))::double / count(*) * 100, 1) as churn_by_m3,
       round((count(*) filter (where m < 6))::double / count(*) * 100, 1) as churn_by_m6,
       round((count(*) filter (where m < 12))::double / count(*) * 100, 1) as churn_by_m12
from c where cohort <= (date '2025-01-31' - interval 12 month)::date group by c.cohort order by 1
"""


def retention_by_city(p: Portfolio, as_of: str = AS_OF, months=(6, 12)) -> DataFrame:
    """Month-6 and month-12 retention per city over mature cohorts, best month 12 first."""
    leases = p.leases.where(_mature(as_of))
    lease_side = (leases.where(F.col("property_id").isNotNull()).groupBy("property_id")
                  .agg(F.count(F.lit(1)).alias("n"),
                       *[count_if(retained_at(k)).alias(f"_r{k}") for k in months]))
    joined = lease_side.join(property_rollup(p.properties, "city"), "property_id")
    w = F.col("p_rows")
    agg = joined.groupBy("city").agg(
        F.sum(F.col("n") * w).alias("total_residents"),
        *[F.sum(F.col(f"_r{k}") * w).alias(f"_r{k}") for k in months])
    return agg.select(
        "city", "total_residents",
        *[pct(F.col(f"_r{k}"), F.col("total_residents")).alias(f"retention_m{k}") for k in months],
    ).orderBy(F.desc(f"retention_m{months[-1]}"), "city")


RETENTION_BY_CITY_SQL = """
with c as (
  select p.city, r.move_out_date,
         (year(r.move_out_date) - year(r.lease_start_date)) * 12 + month(r.move_out_date) - month(r.lease_start_date) as m
  from resident_leases r join rental_properties p on r.property_id = p.property_id
  where date_trunc('month', r.lease_start_date)::date <= (date '2025-01-31' - interval 12 month)::date)
select city, count(*) as total_residents,
       round((count(*) filter (where move_out_date is null or m >= 6))::double / count(*) * 100, 1) as retention_m6,
       round((count(*) filter (where move_out_date is null or m >= 12))::double / count(*) * 100, 1) as retention_m12
from c group by 1 order by retention_m12 desc
"""


def retention_by_period(p: Portfolio, periods=PERIODS, months=(3, 6)) -> DataFrame:
    """Month-3 and month-6 retention of fixed cohort periods; other rows dropped."""
    label = F.lit(None).cast("string")
    for name, lo, hi in reversed(periods):
        label = F.when(F.col("lease_start_date").between(as_date(lo), as_date(hi)), F.lit(name)).otherwise(label)
    lo_all = min(lo for _, lo, _ in periods)
    hi_all = max(hi for _, _, hi in periods)
    rows = (p.leases.where(F.col("lease_start_date").between(as_date(lo_all), as_date(hi_all)))
            .withColumn("period", label).where(F.col("period").isNotNull()))
    agg = rows.groupBy("period").agg(
        F.count(F.lit(1)).alias("cohort_size"),
        *[count_if(retained_at(k)).alias(f"_r{k}") for k in months])
    return agg.select(
        "period", "cohort_size",
        *[pct(F.col(f"_r{k}"), F.col("cohort_size")).alias(f"retention_m{k}") for k in months],
    ).orderBy("period")


RETENTION_BY_PERIOD_SQL = """
with c as (
  select case when date_trunc('month', lease_start_date)::date between date '2022-07-01' and date '2023-06-30'
              then 'Year 1 (Jul 22 - Jun 23)'
              when date_trunc('month', lease_start_date)::date between date '2023-07-01' and date '2024-06-30'
              then 'Year 2 (Jul 23 - Jun 24)' end as period, move_out_date,
         (year(move_out_date) - year(lease_start_date)) * 12 + month(move_out_date) - month(lease_start_date) as m
  from resident_leases)
select period, count(*) as cohort_size,
       round((count(*) filter (where move_out_date is null or m >= 3))::double / count(*) * 100, 1) as retention_m3,
       round((count(*) filter (where move_out_date is null or m >= 6))::double / count(*) * 100, 1) as retention_m6
from c where period is not null group by 1 order by 1
"""


def survival_curve(p: Portfolio, as_of: str = AS_OF, horizon: int = 365, step: int = 30) -> DataFrame:
    """Share of leases at least ``horizon`` days old still in place at t = 0, step, ...

    One pass computes every point of the grid as a conditional count; the grid
    is then unpivoted, so no row is replicated per grid point.
    """
    grid = list(range(0, horizon + 1, step))
    rows = p.leases.where(F.col("lease_start_date") <= F.date_sub(as_date(as_of), horizon))
    d = days_between("lease_start_date", "move_out_date")
    agg = rows.agg(F.count(F.lit(1)).alias("total"),
                   *[count_if(is_active() | (d > t)).alias(f"_s{t}") for t in grid])
    points = F.explode(F.array(*[
        F.struct(F.lit(t).cast("long").alias("t"), F.col(f"_s{t}").alias("s")) for t in grid]))
    return (agg.where(F.col("total") > 0)
            .select("total", points.alias("p"))
            .select(F.col("p.t").alias("days_since_lease_start"),
                    F.col("total").alias("total_residents"),
                    F.col("p.s").alias("still_active"),
                    pct(F.col("p.s"), F.col("total")).alias("retention_pct"))
            .orderBy("days_since_lease_start"))


SURVIVAL_CURVE_SQL = """
with e as (
  select date_diff('day', lease_start_date, move_out_date) as d, move_out_date
  from resident_leases where lease_start_date <= (date '2025-01-31' - interval 365 day)::date),
g as (select unnest(generate_series(0, 360, 30)) as t)
select g.t::bigint as days_since_lease_start, count(*) as total_residents,
       count(*) filter (where e.move_out_date is null or e.d > g.t) as still_active,
       round((count(*) filter (where e.move_out_date is null or e.d > g.t))::double / count(*) * 100, 1) as retention_pct
from g, e group by g.t order by 1
"""


def kaplan_meier_survival(p: Portfolio, as_of: str = AS_OF) -> DataFrame:
    """Product-limit survival of leases by days since start, censored at ``as_of``.

    Rows reduce to (day, events, exits) counts; the number of distinct days is
    bounded by the calendar span of the data, not by its size, so the ordered
    running sums and products run over a few thousand rows at most.
    """
    a = as_date(as_of)
    rows = p.leases.where(F.col("lease_start_date").isNotNull() & (F.col("lease_start_date") <= a)
                          & (F.col("move_out_date").isNull()
                             | (F.col("move_out_date") >= F.col("lease_start_date"))))
    event = F.col("move_out_date").isNotNull() & (F.col("move_out_date") <= a)
    time = F.when(event, days_between("lease_start_date", "move_out_date")) \
        .otherwise(F.datediff(a, F.col("lease_start_date")).cast("long"))
    per_day = rows.groupBy(time.alias("t")).agg(
        F.count(F.lit(1)).alias("exits"), count_if(event).alias("move_outs"))
    desc = Window.orderBy(F.desc("t")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    asc = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    risk = per_day.withColumn("at_risk", F.sum("exits").over(desc)).where(F.col("move_outs") > 0)
    factor = F.lit(1.0) - F.col("move_outs") / F.col("at_risk")
    km = risk.withColumn("survival", F.product(factor).over(asc))
    return km.select(F.col("t").alias("days_since_lease_start"), "at_risk", "move_outs",
                     "survival").orderBy("days_since_lease_start")


KAPLAN_MEIER_SURVIVAL_SQL = """
with r as (
  select case when move_out_date is not null and move_out_date <= date '2025-01-31'
              then date_diff('day', lease_start_date, move_out_date)
              else date_diff('day', lease_start_date, date '2025-01-31') end as t,
         move_out_date is not null and move_out_date <= date '2025-01-31' as ev
  from resident_leases
  where lease_start_date is not null and lease_start_date <= date '2025-01-31'
    and not coalesce(move_out_date < lease_start_date, false)),
d as (select t, count(*) filter (where ev) as move_outs from r group by t having count(*) filter (where ev) > 0),
k as (select d.t, (select count(*) from r where r.t >= d.t) as at_risk, d.move_outs from d)
select t::bigint as days_since_lease_start, at_risk, move_outs,
       exp(sum(ln(1 - move_outs::double / at_risk)) over (order by t)) as survival
from k order by t
"""


def cohort_retention_matrix(p: Portfolio, as_of: str = AS_OF) -> DataFrame:
    """Retention triangle: each cohort's retained percent at every month offset so far.

    Rows reduce to (cohort, tenure) counts first.  The triangle is bounded by
    the number of months in the data squared, independent of the row count.
    """
    a = as_date(as_of)
    last = F.trunc(a, "month")
    rows = p.leases.where(F.col("lease_start_date") < F.add_months(last, 1))
    hist = rows.groupBy(cohort_month().alias("_cohort"),
                        F.when(F.col("move_out_date").isNotNull(), _tenure()).alias("m")) \
        .agg(F.count(F.lit(1)).alias("n"))
    sizes = hist.groupBy("_cohort").agg(F.sum("n").alias("cohort_size"))
    grid = sizes.select("_cohort", "cohort_size", F.explode(
        F.sequence(F.lit(0).cast("long"), month_diff(F.col("_cohort"), last))).alias("month_offset"))
    churned = hist.where(F.col("m").isNotNull()).select("_cohort", "m", "n")
    j = grid.join(churned, "_cohort", "left")
    agg = j.groupBy("_cohort", "month_offset", "cohort_size").agg(
        F.coalesce(F.sum(F.when(F.col("m") < F.col("month_offset"), F.col("n"))), F.lit(0)).alias("_gone"))
    return agg.select(
        yyyy_mm(F.col("_cohort")).alias("cohort"),
        F.col("month_offset").cast("long").alias("month_offset"),
        F.col("cohort_size").cast("long").alias("cohort_size"),
        (F.col("cohort_size") - F.col("_gone")).cast("long").alias("retained"),
    ).withColumn("retention_pct", pct(F.col("retained"), F.col("cohort_size"))) \
        .orderBy("cohort", "month_offset")


COHORT_RETENTION_MATRIX_SQL = """
with c as (
  select date_trunc('month', lease_start_date)::date as cohort, move_out_date,
         (year(move_out_date) - year(lease_start_date)) * 12 + month(move_out_date) - month(lease_start_date) as m
  from resident_leases where lease_start_date is not null and date_trunc('month', lease_start_date)::date <= date '2025-01-01'),
k as (select distinct cohort, unnest(generate_series(0, (year(date '2025-01-01') - year(cohort)) * 12
                                        + month(date '2025-01-01') - month(cohort))) as month_offset from c)
select strftime(k.cohort, '%Y-%m') as cohort, k.month_offset::bigint as month_offset, count(*) as cohort_size,
       count(*) filter (where c.move_out_date is null or c.m >= k.month_offset) as retained,
       round((count(*) filter (where c.move_out_date is null or c.m >= k.month_offset))::double / count(*) * 100, 1) as retention_pct
from k join c on k.cohort = c.cohort group by k.cohort, k.month_offset order by 1, 2
"""
