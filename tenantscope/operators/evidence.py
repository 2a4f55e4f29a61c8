"""How far the churn findings can be trusted: like compared with like, the worst
groups of residents, the certainty of a market's gap, and rates of small properties.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantscope.functions.beta import beta_quantile, fit_beta_binomial
from tenantscope.functions.expressions import as_date, count_if, days_between, is_churned, pct, ratio
from tenantscope.operators.approx import _wilson
from tenantscope.operators.churn import churn_lift_by_city, lease_term_months, rent_band
from tenantscope.operators.cleanse import latest_per_key
from tenantscope.operators.facts import enrollment_rollup, lease_property_pairs
from tenantscope.sources.schemas import LEASE_COLUMNS, PROPERTY_COLUMNS
from tenantscope.sources.tables import Portfolio

AS_OF = "2025-01-31"


def year_old_residents(p: Portfolio, as_of: str = AS_OF) -> DataFrame:
    """The last lease row of each resident that started a year before ``as_of`` or earlier, with what is known of it.

    City and manager come from the last row of its property, NULL where that is unknown.
    ``moved_out_after`` counts days from the start, NULL while the resident stays.
    """
    leases = latest_per_key(p.leases, "resident_id", LEASE_COLUMNS).where(F.col("lease_start_date") <= F.date_sub(as_date(as_of), 365))
    places = latest_per_key(p.properties, "property_id", PROPERTY_COLUMNS).select("property_id", "city", "property_manager_name")
    return leases.join(places.hint("rebalance"), "property_id", "left").select(
        "resident_id", "lease_start_date", "city", "property_manager_name", rent_band().alias("rent_band"),
        lease_term_months().alias("term_months"), days_between("lease_start_date", "move_out_date").alias("moved_out_after"))


def early_activation_effect(p: Portfolio, as_of: str = AS_OF, early_days: int = 7, settled_days: int = 90) -> DataFrame:
    """Churn of early against late activators, for all of them and among residents who are otherwise alike.

    Who leaves soon has little time to activate, so groups are formed by what happened in the first
    ``settled_days``, among those still there.  Churn is a move-out within a year of the start.
    Alike are residents with equal numbers of enrollments, lease terms, rent bands and cities.
    Row 'alike' weighs the early ones like the late ones they stand beside: the difference that
    is left does not come from those attributes.

    The four attributes cut the residents into strata, which are counted before anything is compared.
    """
    residents = year_old_residents(p, as_of).where(F.col("moved_out_after").isNull() | (F.col("moved_out_after") > settled_days))
    by_day = (p.enrollments.where(F.col("resident_id").isNotNull()).groupBy("resident_id", "enrollment_date", "activation_date")
              .agg(F.count(F.lit(1)).alias("n")))
    until = F.date_add("lease_start_date", settled_days)
    found = (by_day.join(residents.select("resident_id", "lease_start_date"), "resident_id").where(F.col("enrollment_date") <= until)
             .groupBy("resident_id").agg(F.sum("n").alias("enrollments"), F.min(F.when(
                 F.col("activation_date") <= until, days_between("enrollment_date", "activation_date"))).alias("fastest"))
             .where(F.col("fastest").isNotNull()))
    early, left = F.col("fastest") <= early_days, F.coalesce(F.col("moved_out_after") <= 365, F.lit(False))
    strata = residents.join(found, "resident_id").groupBy("enrollments", "term_months", "rent_band", "city").agg(
        count_if(early).alias("early"), count_if(~early).alias("late"), count_if(early & left).alias("early_left"), count_if(~early & left).alias("late_left"))
    both = (F.col("early") > 0) & (F.col("late") > 0)
    percent = lambda n, d: ratio(n, d) * 100
    total = lambda column, where: F.coalesce(F.sum(F.when(where, F.col(column))), F.lit(0))

    def row(name, where, early_churn):
        late = percent(total("late_left", where), total("late", where))
        return F.struct(F.lit(name).alias("comparison"), total("early", where).alias("early_residents"), total("late", where).alias("late_residents"),
                        early_churn.alias("early_churn_pct"), late.alias("late_churn_pct"), (late - early_churn).alias("difference_points"))

    everyone = F.lit(True)
    beside = F.sum(F.when(both, F.col("late") * ratio(F.col("early_left"), F.col("early"))))
    rows = F.array(row("all", everyone, percent(total("early_left", everyone), total("early", everyone))),
                   row("alike", both, percent(beside, total("late", both))))
    return strata.agg(rows.alias("rows")).select(F.inline("rows"))


EARLY_ACTIVATION_EFFECT_SQL = """
with l as (select * from (select *, row_number() over () as pos from resident_leases) where resident_id is not null
           qualify row_number() over (partition by resident_id order by pos desc) = 1),
p as (select * from (select *, row_number() over () as pos from rental_properties) where property_id is not null
      qualify row_number() over (partition by property_id order by pos desc) = 1),
r as (select l.resident_id, l.lease_start_date as s, coalesce(l.move_out_date - l.lease_start_date <= 365, false) as gone,
             round((l.lease_end_date - l.lease_start_date) / 30) as term, l.rent_amount // 250 as band, p.city
      from l left join p on l.property_id = p.property_id
      where l.lease_start_date <= date '2025-01-31' - 365 and (l.move_out_date is null or l.move_out_date - l.lease_start_date > 90)),
g as (select r.resident_id, any_value(gone) as gone, any_value(term) as term, any_value(band) as band, any_value(city) as city, count(*) as k,
             min(e.activation_date - e.enrollment_date) filter (where e.activation_date <= s + 90) as lag
      from r join benefit_enrollments e on e.resident_id = r.resident_id and e.enrollment_date <= s + 90
      group by 1 having lag is not null),
m as (select a.resident_id, avg(b.gone::int) * 100 as beside from g a join g b
      on a.lag > 7 and b.lag <= 7 and a.k = b.k and a.term is not distinct from b.term and a.band is not distinct from b.band
      and a.city is not distinct from b.city group by 1),
n as (select distinct b.resident_id, b.gone from g a join g b
      on a.lag > 7 and b.lag <= 7 and a.k = b.k and a.term is not distinct from b.term and a.band is not distinct from b.band
      and a.city is not distinct from b.city),
t as (select 'all' as comparison, count(*) filter (where lag <= 7) as e, count(*) filter (where lag > 7) as l,
             avg(gone::int) filter (where lag <= 7) * 100 as ec, avg(gone::int) filter (where lag > 7) * 100 as lc from g
      union all
      select 'alike', (select count(*) from n), count(*), avg(beside), avg(gone::int) * 100 from m join g using (resident_id))
select comparison, e, l, ec, lc, lc - ec from t
"""


ATTRIBUTES = ("city", "property_manager_name", "rent_band", "term_months", "activation_speed")


def churn_segment_search(p: Portfolio, as_of: str = AS_OF, min_residents: int = 50, n: int = 10) -> DataFrame:
    """The groups of residents with the worst churn, over all combinations of five attributes.

    A segment fixes one or more attributes; the others are NULL in its row.  It is listed if
    it churns more than all residents and than every wider segment that fixes only some of its
    values, so each attribute adds something.  Segments are ranked by the lower end of the
    95% Wilson interval, which keeps small lucky ones back; ties for the last place all stay.

    Residents are counted per combination first.  Small segments are dropped before
    they are compared, as anything within them is smaller still.
    """
    fastest = enrollment_rollup(p.enrollments).select("resident_id", "e_fastest_lag")
    speed = F.when(F.col("e_fastest_lag") <= 7, "early").when(F.col("e_fastest_lag").isNotNull(), "late").otherwise("never")
    counted = (year_old_residents(p, as_of).join(fastest, "resident_id", "left").withColumn("activation_speed", speed)
               .groupBy(*ATTRIBUTES).agg(F.count(F.lit(1)).alias("residents"), count_if(F.col("moved_out_after") <= 365).alias("churned")))
    bits = {name: 1 << i for i, name in enumerate(ATTRIBUTES)}
    fixed = sum(((1 - F.grouping(name).cast("int")) * bit for name, bit in bits.items()), F.lit(0))
    known = lambda mask: sum((F.when(F.col(name).isNotNull(), F.lit(bit)).otherwise(0) for name, bit in bits.items()), F.lit(0)) == mask
    segments = (counted.cube(*ATTRIBUTES).agg(F.sum("residents").alias("residents"), F.sum("churned").alias("churned"), fixed.alias("fixed"))
                .where((F.col("residents") >= min_residents) & known(F.col("fixed")))
                .withColumn("share", ratio(F.col("churned"), F.col("residents"))))
    # Each segment looks up all wider ones, everyone (mask 0) included.
    key = lambda mask: F.to_json(F.struct(*[F.when(mask.bitwiseAND(F.lit(bit)) > 0, F.col(name)).alias(name) for name, bit in bits.items()]))
    masks = F.filter(F.sequence(F.lit(0), F.lit((1 << len(bits)) - 1)), lambda m: (m.bitwiseAND(F.col("fixed")) == m) & (m != F.col("fixed")))
    widest = segments.select(key(F.col("fixed")).alias("wider"), F.col("share").alias("wider_share")).hint("rebalance")
    worst = (segments.where("fixed > 0").withColumn("mask", F.explode(masks)).withColumn("wider", key(F.col("mask")))
             .join(widest, "wider").groupBy(*ATTRIBUTES, "residents", "churned", "share").agg(F.max("wider_share").alias("wider_share"))
             .where("share > wider_share"))
    low, _ = _wilson(F.col("churned").cast("double"), F.col("residents").cast("double"), 1.96)
    ranked = worst.select(*ATTRIBUTES, "residents", "churned", (low * 100).alias("churn_low_pct"))
    last = ranked.orderBy(F.desc("churn_low_pct")).limit(n).agg(F.min("churn_low_pct")).scalar()
    return ranked.where(F.col("churn_low_pct") >= last).orderBy(F.desc("churn_low_pct"), *ATTRIBUTES)


#: Properties whose draws one task makes at once.
PROPERTIES_AT_ONCE = 4096


def churn_gap_interval(p: Portfolio, replicates: int = 2000, seed: int = 11) -> DataFrame:
    """Each city's churn lift with a 95% interval, from drawing the properties anew.

    Residents of one property share its manager and building, so properties are drawn, not leases.
    A replicate draws as many as there are, with replacement.  All replicates are
    made in one pass over counts per property: first how many draws fall to
    each block of properties, then which ones within a block.

    The same seed gives the same draws.  The ends are NULL for a city without a lift in any replicate.
    """
    counts = lease_property_pairs(p.leases, p.properties, ["city"], group_by=["property_id", "city"]).select("property_id", "city", "churned", "pairs")
    total = counts.select(F.count_distinct("property_id")).scalar()
    blocks = counts.select("*", F.pmod(F.xxhash64("property_id"), F.floor(total / PROPERTIES_AT_ONCE) + 1).alias("block"))
    sizes = [tuple(r) for r in blocks.groupBy("block").agg(F.count_distinct("property_id")).orderBy("block").collect()]

    def draw(table: pa.Table) -> pa.Table:
        places = {block: i for i, (block, _) in enumerate(sizes)}
        size = np.array([n for _, n in sizes])
        block = table["block"][0].as_py()
        draws = np.random.default_rng(seed).multinomial(size.sum(), size / size.sum(), replicates)[:, places[block]]
        ids, owner = np.unique(np.array(table["property_id"].to_pylist(), object), return_inverse=True)
        times = np.random.default_rng([seed, places[block]]).multinomial(draws, np.full(len(ids), 1 / len(ids)))
        names, city = np.unique(np.array(["=" + c if c is not None else "" for c in table["city"].to_pylist()], object), return_inverse=True)
        sums = {}
        for column in ("churned", "pairs"):
            per_property = np.zeros((len(ids), len(names)), np.int64)
            np.add.at(per_property, (owner, city), table[column].to_numpy())
            sums[column] = (times @ per_property).ravel()
        return pa.table({"replicate": np.repeat(np.arange(replicates), len(names)),
                         "city": pa.array([name[1:] if name else None for name in names] * replicates, pa.string()), **sums})

    drawn = (blocks.groupBy("block").applyInArrow(draw, "replicate long, city string, churned long, pairs long")
             .groupBy("replicate", "city").agg(F.sum("churned").alias("c"), F.sum("pairs").alias("n")))
    everywhere = Window.partitionBy("replicate")
    rest = ratio(F.sum("c").over(everywhere) - F.col("c"), F.sum("n").over(everywhere) - F.col("n"))
    lifts = drawn.withColumn("rest", rest).withColumn("lift", F.when(F.col("rest") != 0, (ratio(F.col("c"), F.col("n")) / F.col("rest") - 1) * 100))
    ends = lifts.groupBy(F.col("city").alias("name")).agg(F.percentile("lift", F.array(F.lit(0.025), F.lit(0.975))).alias("ends"))
    lift = churn_lift_by_city(p).select("city", "relative_lift_pct")
    return (lift.join(ends, F.col("city").eqNullSafe(F.col("name")), "left")
            .select("city", "relative_lift_pct", F.col("ends")[0].alias("ci_low_pct"), F.col("ends")[1].alias("ci_high_pct"))
            .orderBy(F.desc("relative_lift_pct"), "city"))


def property_churn_adjusted(p: Portfolio) -> DataFrame:
    """Churn of each property, drawn towards the portfolio's the less it rests on, worst first.

    The true rates of properties are taken to follow one beta distribution, fitted to all of them.
    ``adjusted_churn_pct`` is a property's expected true rate given its leases, and
    ``low_churn_pct`` what that rate exceeds with 95% probability.  So small
    properties need no minimum size to be ranked beside large ones.

    The fit needs only how often each number of leases occurs, which is all that reaches the
    driver.  If properties differ no more than by chance, all have the pooled rate.
    """
    leases = p.leases.where(F.col("property_id").isNotNull()).groupBy("property_id").agg(
        F.count(F.lit(1)).alias("residents"), count_if(is_churned()).alias("churned"))
    known = p.properties.where(F.col("property_id").isNotNull()).select("property_id").distinct()
    counts = leases.join(known, "property_id")
    values = F.array(*[F.struct(F.lit(kind).alias("kind"), F.expr(value).alias("value"))
                       for kind, value in (("left", "churned"), ("stayed", "residents - churned"), ("all", "residents"))])
    seen: dict[str, dict[int, int]] = {"left": {}, "stayed": {}, "all": {}}
    for r in counts.select(F.inline(values)).groupBy("kind", "value").count().collect():
        seen[r.kind][r.value] = r["count"]
    fitted = fit_beta_binomial(seen["left"], seen["stayed"], seen["all"])
    if fitted:
        a, b = (F.lit(value) for value in fitted)
        adjusted = 100 * (a + F.col("churned")) / (a + b + F.col("residents"))
        low = 100 * F.arrow_udf(lambda x, y: pa.array(beta_quantile(x.to_numpy(), y.to_numpy(), 0.05)), "double")(
            a + F.col("churned"), b + F.col("residents") - F.col("churned"))
    else:
        total = lambda kind: sum(value * n for value, n in seen[kind].items())
        adjusted = low = F.lit(100 * total("left") / total("all") if total("all") else None).cast("double")
    return counts.select("property_id", "residents", pct(F.col("churned"), F.col("residents")).alias("churn_rate_pct"),
                         adjusted.alias("adjusted_churn_pct"), low.alias("low_churn_pct")).orderBy(F.desc("low_churn_pct"), "property_id")
