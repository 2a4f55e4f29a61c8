"""Sketch-based and sampled estimates, and distributions over enrollments.

Approximate distinct counts use HyperLogLog++ and quantiles use Spark's
Greenwald-Khanna summaries; both merge partial sketches from every partition,
so a group never has to be gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantscope.functions.expressions import days_between, is_churned, ratio, round_half_away
from tenantscope.operators.facts import property_rollup
from tenantscope.sources.tables import Portfolio, table_order

QUANTILE_ACCURACY = 10000  # relative rank error about 1 / accuracy


def approx_distinct_residents_by_benefit(p: Portfolio, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct residents per benefit type (HyperLogLog++, ~1% error)."""
    return (p.enrollments.groupBy("benefit_type")
            .agg(F.approx_count_distinct("resident_id", rsd).cast("double").alias("residents_estimate"))
            .orderBy("benefit_type"))


EXACT_DISTINCT_RESIDENTS_BY_BENEFIT_SQL = """
select benefit_type, count(distinct resident_id)::double as residents_estimate from benefit_enrollments group by 1
"""


def approx_rent_quantiles_by_city(p: Portfolio) -> DataFrame:
    """Rent quartiles and 90th percentile per city over lease x property pairs.

    Leases are counted per property and rent before the join, so a quantile is read
    off running counts.  The window orders a city's distinct rents, not its leases.
    """
    rents = (p.leases.where(F.col("rent_amount").isNotNull() & F.col("property_id").isNotNull())
             .groupBy("property_id", "rent_amount").agg(F.count(F.lit(1)).alias("n")))
    per_rent = (rents.join(property_rollup(p.properties, "city"), "property_id")
                .groupBy("city", "rent_amount").agg(F.sum(F.col("n") * F.col("p_rows")).alias("n")))
    upto = F.sum("n").over(Window.partitionBy("city").orderBy("rent_amount"))
    total = F.sum("n").over(Window.partitionBy("city"))
    quantile = lambda q: F.min(F.when(F.col("upto") >= q * F.col("total"), F.col("rent_amount")))
    return (per_rent.withColumn("upto", upto).withColumn("total", total).groupBy("city")
            .agg(F.sum("n").alias("n_values"), quantile(0.25).alias("rent_p25"), quantile(0.5).alias("rent_p50"),
                 quantile(0.75).alias("rent_p75"), quantile(0.9).alias("rent_p90"))
            .orderBy("city"))


def approx_activation_lag_quantiles(p: Portfolio, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of enrollment-to-activation days per benefit."""
    lags = (p.enrollments.where(F.col("enrollment_date").isNotNull() & F.col("activation_date").isNotNull())
            .select("benefit_type", days_between("enrollment_date", "activation_date").alias("lag")))
    q = F.percentile_approx("lag", [0.5, 0.9], accuracy)
    return (lags.groupBy("benefit_type").agg(F.count(F.lit(1)).alias("n_lags"), q.alias("_q"))
            .select("benefit_type", "n_lags", F.col("_q")[0].cast("long").alias("lag_p50"),
                    F.col("_q")[1].cast("long").alias("lag_p90"))
            .orderBy("benefit_type"))


def heavy_hitter_residents(p: Portfolio, threshold: float = 0.01) -> DataFrame:
    """Residents holding at least ``threshold`` of all enrollment rows, with their share.

    Counts are exact: a per-resident count with map-side combining sends one
    partial count per resident and partition over the network.
    """
    per = (p.enrollments.groupBy("resident_id").agg(F.count(F.lit(1)).alias("n")))
    share = ratio(F.col("n"), p.enrollments.agg(F.count(F.lit(1))).scalar())
    return (per.where(F.col("resident_id").isNotNull()).select("resident_id", share.alias("enrollment_share"))
            .where(F.col("enrollment_share") >= threshold)
            .orderBy(F.desc("enrollment_share"), "resident_id"))


HEAVY_HITTER_RESIDENTS_SQL = """
select resident_id, count(*)::double / (select count(*) from benefit_enrollments) as enrollment_share
from benefit_enrollments where resident_id is not null group by 1
having count(*)::double / (select count(*) from benefit_enrollments) >= 0.01
"""


def _wilson(x: F.Column, n: F.Column, z: float = 1.959963984540054):
    """95% Wilson score interval for x successes of n, as fractions."""
    phat = x / n
    z2 = z * z
    denom = 1 + z2 / n
    centre = (phat + z2 / (2 * n)) / denom
    half = z / denom * F.sqrt(phat * (1 - phat) / n + z2 / (4 * n * n))
    return centre - half, centre + half


def churn_rate_sample_estimate(p: Portfolio, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Churn rate per city from a Bernoulli sample of lease x property pairs, with a
    95% Wilson interval.

    The rows of a property are numbered.  Each lease draws once per number of its property, by a hash of
    the seed, its table position and the number, and leases without a hit go no
    further than the scan.  So the sample is independent per pair, and the same for the
    same seed however the data is partitioned: a retried task reproduces its rows.
    """
    props = (p.properties.where(F.col("property_id").isNotNull())
             .select("property_id", "city", table_order().alias("_order"))
             .select("property_id", "city", F.row_number().over(Window.partitionBy("property_id").orderBy("_order")).alias("number")))
    rows = property_rollup(p.properties).hint("rebalance")
    draw = F.xxhash64(F.lit(seed), "_order.file", "_order.row", "number").bitwiseAND(0x7FFFFFFFFFFFFFFF) / F.lit(float(2 ** 63))
    hits = (p.leases.where(F.col("property_id").isNotNull())
            .select("property_id", "move_out_date", table_order().alias("_order")).join(rows, "property_id")
            .withColumn("number", F.explode(F.sequence(F.lit(1), F.col("p_rows").cast("int")))).where(draw < fraction))
    sample = hits.select("property_id", "number", "move_out_date").join(props, ["property_id", "number"])
    agg = sample.groupBy("city").agg(F.count(F.lit(1)).alias("sampled"),
                                     F.count(F.when(is_churned(), 1)).alias("_c"))
    lo, hi = _wilson(F.col("_c").cast("double"), F.col("sampled").cast("double"))
    return agg.select("city", "sampled",
                      (F.col("_c") / F.col("sampled") * 100).alias("churn_rate_pct"),
                      (lo * 100).alias("ci_low_pct"), (hi * 100).alias("ci_high_pct")).orderBy("city")


def benefit_co_enrollment(p: Portfolio) -> DataFrame:
    """Residents holding each unordered pair of benefit types.

    Each resident's set of types is built in one aggregation whose map-side
    partial step already removes repeats, so a resident with very many rows
    crosses the shuffle as a handful of types; its pairs come from the sorted
    set, bounded by the number of types.
    """
    held = p.enrollments.where(F.col("resident_id").isNotNull() & F.col("benefit_type").isNotNull())
    sets = held.groupBy("resident_id").agg(F.array_sort(F.collect_set("benefit_type")).alias("t"))
    pairs = F.flatten(F.transform(
        "t", lambda x, i: F.transform(F.slice("t", i + 2, F.greatest(F.size("t") - i - 1, F.lit(0))),
                                      lambda y: F.struct(x.alias("a"), y.alias("b")))))
    return (sets.select(F.explode(pairs).alias("pr"))
            .groupBy(F.col("pr.a").alias("benefit_a"), F.col("pr.b").alias("benefit_b"))
            .agg(F.count(F.lit(1)).alias("residents"))
            .orderBy("benefit_a", "benefit_b"))


BENEFIT_CO_ENROLLMENT_SQL = """
with h as (select distinct resident_id, benefit_type from benefit_enrollments
           where resident_id is not null and benefit_type is not null)
select a.benefit_type as benefit_a, b.benefit_type as benefit_b, count(*) as residents
from h a join h b on a.resident_id = b.resident_id and a.benefit_type < b.benefit_type
group by 1, 2
"""


def activation_lag_distribution(p: Portfolio) -> DataFrame:
    """Enrollments per (benefit type, lag days) with the cumulative share within the type.

    The running share is a window per benefit type over its distinct lags, a set
    bounded by the calendar span of the data.
    """
    lags = (p.enrollments.where(F.col("enrollment_date").isNotNull() & F.col("activation_date").isNotNull())
            .groupBy("benefit_type", days_between("enrollment_date", "activation_date").alias("lag_days"))
            .agg(F.count(F.lit(1)).alias("enrollments")))
    run = Window.partitionBy("benefit_type").orderBy("lag_days") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("benefit_type")
    cum = F.sum("enrollments").over(run)
    return lags.select(
        "benefit_type", "lag_days", "enrollments",
        round_half_away(ratio(cum, F.sum("enrollments").over(whole)) * 100, 2).alias("cumulative_pct"),
    ).orderBy("benefit_type", "lag_days")


ACTIVATION_LAG_DISTRIBUTION_SQL = """
with l as (select benefit_type, date_diff('day', enrollment_date, activation_date)::bigint as lag_days, count(*) as enrollments
           from benefit_enrollments where enrollment_date is not null and activation_date is not null group by 1, 2)
select benefit_type, lag_days, enrollments,
       round((sum(enrollments) over (partition by benefit_type order by lag_days))::double
             / sum(enrollments) over (partition by benefit_type) * 100, 2) as cumulative_pct
from l order by 1, 2
"""
