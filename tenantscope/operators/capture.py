"""Since when a site records fewer activations: a fault has a date, a habit has none."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantscope.functions.expressions import as_date, count_if, ratio, yyyy_mm
from tenantscope.sources.tables import Portfolio

AS_OF = "2025-01-31"


def _fit(missing: Column, n: Column) -> Column:
    """Log-likelihood of ``missing`` among ``n`` at their own share."""
    part = lambda k: F.when(k > 0, k * F.log(ratio(k, n))).otherwise(0.0)
    return part(missing) + part(n - missing)


def capture_break_date(p: Portfolio, as_of: str = AS_OF, settled_days: int = 90) -> DataFrame:
    """For each property, the month from which more enrollments have no activation.

    Counts are over enrollment x lease pairs, repeats multiplying, made ``settled_days`` before ``as_of`` or
    earlier, as later ones may still be activated.  Every month splits a property's enrollments in
    two.  The one where two shares of missing activations explain them best, compared with
    one share throughout, is the break; ``gain`` says by how much, in log-likelihood.  Some gain
    comes by chance: below about 5 it is no evidence.

    A property without a rise has NULLs.  Leases without a property are a group.
    """
    month = F.trunc("enrollment_date", "month").alias("month")
    enrolled = (p.enrollments.where(F.col("resident_id").isNotNull() & (F.col("enrollment_date") <= F.date_sub(as_date(as_of), settled_days)))
                .groupBy("resident_id", month).agg(F.count(F.lit(1)).alias("n"), count_if(F.col("activation_date").isNull()).alias("m")))
    leases = (p.leases.where(F.col("resident_id").isNotNull()).groupBy("resident_id", "property_id").agg(F.count(F.lit(1)).alias("k")))
    months = (enrolled.join(leases, "resident_id").groupBy("property_id", "month")
              .agg(F.sum(F.col("n") * F.col("k")).alias("n"), F.sum(F.col("m") * F.col("k")).alias("m")))
    site = Window.partitionBy("property_id")
    earlier = site.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    split = months.select("property_id", "month", *[F.sum(c).over(earlier).alias(f"{c}_before") for c in ("n", "m")],
                          *[F.sum(c).over(site).alias(f"{c}_all") for c in ("n", "m")])
    n, m = F.col("n_all") - F.col("n_before"), F.col("m_all") - F.col("m_before")
    before, after = ratio(F.col("m_before"), F.col("n_before")), ratio(m, n)
    gains = split.select("property_id", "month", (before * 100).alias("before"), (after * 100).alias("after"), F.when(
        after > before, _fit(F.col("m_before"), F.col("n_before")) + _fit(m, n) - _fit(F.col("m_all"), F.col("n_all"))).alias("gain"))
    best = gains.withColumn("best", F.max("gain").over(site)).groupBy("property_id").agg(
        F.min_by(F.struct("month", "before", "after", "gain"), F.when(F.col("gain") >= F.col("best") - 1e-9, F.col("month"))).alias("found"))
    return best.select("property_id", yyyy_mm(F.col("found.month")).alias("break_month"), F.col("found.before").alias("missing_before_pct"),
                       F.col("found.after").alias("missing_after_pct"), "found.gain").orderBy(F.desc_nulls_last("gain"), "property_id")


CAPTURE_BREAK_DATE_SQL = """
with x as (select r.property_id, strftime(e.enrollment_date, '%Y-%m') as b, (e.activation_date is null)::int as miss
           from benefit_enrollments e join resident_leases r on e.resident_id = r.resident_id where e.enrollment_date <= date '2025-01-31' - 90),
s as (select m.property_id, m.b, count(*) filter (where x.b < m.b) as n1, sum(miss) filter (where x.b < m.b) as m1,
             count(*) filter (where x.b >= m.b) as n2, sum(miss) filter (where x.b >= m.b) as m2
      from (select distinct property_id, b from x) m join x on x.property_id is not distinct from m.property_id group by 1, 2),
l as (select *, list_transform([[m1, n1], [m2, n2], [m1 + m2, n1 + n2]], lambda v: case when v[1] > 0 then v[1] * ln(v[1]::double / v[2]) else 0 end
             + case when v[2] > v[1] then (v[2] - v[1]) * ln(1 - v[1]::double / v[2]) else 0 end) as f
      from s where n1 > 0 and m2::double / n2 > m1::double / n1),
g as (select *, f[1] + f[2] - f[3] as gain from l),
k as (select * from g qualify gain >= max(gain) over (partition by property_id) - 1e-9),
w as (select * from k qualify row_number() over (partition by property_id order by b) = 1)
select a.property_id, w.b, w.m1 * 100.0::double / w.n1, w.m2 * 100.0::double / w.n2, w.gain
from (select distinct property_id from x) a left join w on a.property_id is not distinct from w.property_id
"""


def enrollments_without_activation(p: Portfolio, as_of: str = AS_OF, settled_days: int = 90) -> DataFrame:
    """Each site's enrollments that were never activated, as cases for its team to look into.

    One row per enrollment row and property of its resident.
    """
    sites = p.leases.where(F.col("resident_id").isNotNull()).select("resident_id", "property_id").distinct().hint("rebalance")
    return (p.enrollments.where(F.col("activation_date").isNull() & (F.col("enrollment_date") <= F.date_sub(as_date(as_of), settled_days)))
            .join(sites, "resident_id").select("property_id", "enrollment_date", "enrollment_id", "resident_id", "benefit_type"))
