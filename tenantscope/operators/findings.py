"""Headline findings: the value of closing a market's churn gap, and the brief
that gathers the figures quoted in the written analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantscope.functions.expressions import ratio, round_half_away
from tenantscope.operators.facts import attach_row, lease_property_pairs, with_totals
from tenantscope.operators.headlines import BRIEF_FIGURES, CITY, SITE, headline_figures
from tenantscope.operators.metrics import DEFAULT_EXCLUDE, executive_summary
from tenantscope.sources.tables import Portfolio


def retention_impact(p: Portfolio, exclude=DEFAULT_EXCLUDE) -> DataFrame:
    """Residents and CARR kept if each city's churn fell to the rate of the rest.

    x = max(0, own rate - rest rate) * residents; CARR kept is x times CARR per
    active unit, both taken from the executive summary.
    """
    pairs = lease_property_pairs(p.leases, p.properties, ["city"])
    counts = with_totals(pairs.select("city", F.col("churned").alias("c"), F.col("pairs").alias("n")),
                         _C=F.sum("c"), _N=F.sum("n"))
    rest = ratio(F.col("_C") - F.col("c"), F.col("_N") - F.col("n"))
    x = F.when(rest.isNotNull(),
               F.greatest(F.lit(0.0), ratio(F.col("c"), F.col("n")) - rest) * F.col("n"))
    summary = executive_summary(p, exclude).select("carr", "active_units")
    j = attach_row(counts.withColumn("_x", x), summary)
    carr_kept = F.when(F.col("active_units") != 0, F.col("_x") * F.col("carr") / F.col("active_units"))
    return j.select(
        "city",
        round_half_away(F.col("_x"), 0).alias("residents_retained"),
        round_half_away(carr_kept, 0).alias("carr_preserved"),
    ).orderBy(F.desc_nulls_last("residents_retained"), "city")


RETENTION_IMPACT_SQL = """
with g as (
  select p.city, count(*) filter (where r.move_out_date is not null) as c, count(*) as n
  from resident_leases r join rental_properties p on r.property_id = p.property_id group by 1),
t as (select sum(c) as cc, sum(n) as nn from g),
m as (
  select sum(e.monthly_fee)::bigint * 12 as carr
  from benefit_enrollments e join resident_leases r on e.resident_id = r.resident_id
  where e.activation_date is not null and e.cancellation_date is null and r.move_out_date is null),
a as (select count(*) filter (where move_out_date is null) as active_units from resident_leases),
x as (select city, case when nn - n <> 0 then greatest(0, c::double / n - (cc - c)::double / (nn - n)) * n end as x
      from g, t)
select city, round(x, 0) as residents_retained,
       round(case when a.active_units <> 0 then x * m.carr / a.active_units end, 0) as carr_preserved
from x, m, a order by residents_retained desc
"""

def findings_brief(p: Portfolio, city: str = CITY, site: str = SITE) -> DataFrame:
    """Nine headline figures about ``city`` and ``site``, each a double (NULL when its source row is absent)."""
    return headline_figures(p, BRIEF_FIGURES, city, site)
