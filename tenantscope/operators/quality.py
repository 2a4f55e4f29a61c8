"""Data-quality audits: required fields, duplicate and orphan keys, date order,
value ranges, broken activation capture, category spelling variants, profiles.

The checks count; they never stop a run or repair a row.  Orphan checks reduce
the child table per key before the anti join, so a key that holds a large share
of the rows crosses the network as one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantscope.functions.expressions import (
    count_if,
    normal_label,
    ratio,
    round_half_away,
    sum_if,
    as_date,
)
from tenantscope.operators.facts import lease_facts, with_totals
from tenantscope.sources.tables import Portfolio

AS_OF = "2025-01-31"
PROPERTY_NULL_CHECKS = (("property_id", "null_property_id"), ("property_name", "null_property_name"),
                        ("city", "null_city"), ("unit_count", "null_unit_count"),
                        ("onboarding_date", "null_onboarding_date"),
                        ("property_manager_name", "null_property_manager"))
LEASE_NULL_CHECKS = (("resident_id", "null_resident_id"), ("property_id", "null_property_id"),
                     ("lease_start_date", "null_lease_start_date"),
                     ("lease_end_date", "null_lease_end_date"), ("rent_amount", "null_rent_amount"))
ENROLLMENT_NULL_CHECKS = (("enrollment_id", "null_enrollment_id"), ("resident_id", "null_resident_id"),
                          ("benefit_type", "null_benefit_type"),
                          ("enrollment_date", "null_enrollment_date"), ("monthly_fee", "null_monthly_fee"))


def null_counts(df: DataFrame, table_name: str, checks) -> DataFrame:
    """One tagged row of NULL counts; every count is NULL on an empty table."""
    return df.agg(F.lit(table_name).alias("table_name"),
                  *[sum_if(F.col(c).isNull()).alias(name) for c, name in checks])


def dq_nulls_properties(p: Portfolio) -> DataFrame:
    return null_counts(p.properties, "properties", PROPERTY_NULL_CHECKS)


def dq_nulls_residents(p: Portfolio) -> DataFrame:
    return null_counts(p.leases, "residents", LEASE_NULL_CHECKS)


def dq_nulls_enrollments(p: Portfolio) -> DataFrame:
    return null_counts(p.enrollments, "benefit_enrollments", ENROLLMENT_NULL_CHECKS)


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values (NULL one value) held by two or more rows, with their row count."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1).orderBy(F.desc("row_count"), key))


def dq_duplicate_properties(p: Portfolio) -> DataFrame:
    return duplicate_keys(p.properties, "property_id")


DQ_DUPLICATE_PROPERTIES_SQL = """
select property_id, count(*) as row_count from rental_properties group by 1 having count(*) > 1
"""


def dq_duplicate_residents(p: Portfolio) -> DataFrame:
    return duplicate_keys(p.leases, "resident_id")


DQ_DUPLICATE_RESIDENTS_SQL = """
select resident_id, count(*) as row_count from resident_leases group by 1 having count(*) > 1
"""


def dq_duplicate_enrollments(p: Portfolio) -> DataFrame:
    return duplicate_keys(p.enrollments, "enrollment_id")


DQ_DUPLICATE_ENROLLMENTS_SQL = """
select enrollment_id, count(*) as row_count from benefit_enrollments group by 1 having count(*) > 1
"""


def orphans(child: DataFrame, parent: DataFrame, key: str, count_name: str) -> DataFrame:
    """Child rows whose key matches no parent row, counted per key (NULL is an orphan)."""
    per_key = child.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    parents = parent.where(F.col(key).isNotNull()).select(key).distinct()
    return per_key.join(parents, key, "left_anti").orderBy(F.desc(count_name), key)


def dq_orphan_residents(p: Portfolio) -> DataFrame:
    return orphans(p.leases, p.properties, "property_id", "residents_missing_property")


DQ_ORPHAN_RESIDENTS_SQL = """
select r.property_id, count(*) as residents_missing_property
from resident_leases r where not exists (select 1 from rental_properties p where p.property_id = r.property_id)
group by 1 order by 2 desc
"""


def dq_orphan_enrollments(p: Portfolio) -> DataFrame:
    return orphans(p.enrollments, p.leases, "resident_id", "enrollments_missing_resident")


DQ_ORPHAN_ENROLLMENTS_SQL = """
select e.resident_id, count(*) as enrollments_missing_resident
from benefit_enrollments e where not exists (select 1 from resident_leases r where r.resident_id = e.resident_id)
group by 1 order by 2 desc
"""


def count_violations(df: DataFrame, name: str, cond) -> DataFrame:
    """One row counting rows where ``cond`` is true (NULL comparisons never count)."""
    return df.agg(count_if(cond).cast("long").alias(name))


def lease_conditions(as_of: str = AS_OF, max_rent: int = 10000) -> dict[str, tuple[str, Column]]:
    """Row-level lease checks: check name -> (output column, condition that flags a row)."""
    rent = F.col("rent_amount")
    return {
        "dq_lease_dates": ("invalid_lease_date_rows", F.col("lease_end_date") < F.col("lease_start_date")),
        "dq_move_out_dates": ("invalid_move_out_rows", F.col("move_out_date") < F.col("lease_start_date")),
        "dq_rent_range": ("suspicious_rent_rows", (rent <= 0) | (rent > max_rent)),
        "dq_future_lease_ends": ("future_lease_end_rows", F.col("lease_end_date") > as_date(as_of)),
    }


def enrollment_conditions(max_fee: int = 1000) -> dict[str, tuple[str, Column]]:
    """Row-level enrollment checks: check name -> (output column, condition that flags a row)."""
    fee = F.col("monthly_fee")
    return {
        "dq_activation_dates": ("invalid_activation_rows", F.col("activation_date") < F.col("enrollment_date")),
        "dq_cancellation_dates": ("invalid_cancellation_rows",
                                  F.col("cancellation_date") < F.col("activation_date")),
        "dq_fee_range": ("suspicious_fee_rows", (fee < 0) | (fee > max_fee)),
        "dq_same_day_cancellations": ("same_day_cancellation_rows",
                                      F.col("cancellation_date") == F.col("activation_date")),
    }


def single_pass_checks(df: DataFrame, table_name: str, null_checks, conditions) -> DataFrame:
    """One aggregate row holding a table's NULL counts and every row-condition count.

    An audit that runs all checks of a table reads it once this way, instead of
    once per check; each check's own result is a projection of this row.
    """
    return df.agg(F.lit(table_name).alias("table_name"),
                  *[sum_if(F.col(c).isNull()).alias(name) for c, name in null_checks],
                  *[count_if(cond).cast("long").alias(col) for col, cond in conditions.values()])


def lease_row_checks(p: Portfolio, as_of: str = AS_OF) -> DataFrame:
    return single_pass_checks(p.leases, "residents", LEASE_NULL_CHECKS, lease_conditions(as_of))


def enrollment_row_checks(p: Portfolio) -> DataFrame:
    return single_pass_checks(p.enrollments, "benefit_enrollments", ENROLLMENT_NULL_CHECKS,
                              enrollment_conditions())


def dq_lease_dates(p: Portfolio) -> DataFrame:
    return count_violations(p.leases, *lease_conditions()["dq_lease_dates"])


DQ_LEASE_DATES_SQL = """
select count(*) filter (where lease_end_date < lease_start_date) as invalid_lease_date_rows from resident_leases
"""


def dq_move_out_dates(p: Portfolio) -> DataFrame:
    return count_violations(p.leases, *lease_conditions()["dq_move_out_dates"])


DQ_MOVE_OUT_DATES_SQL = """
select count(*) filter (where move_out_date < lease_start_date) as invalid_move_out_rows from resident_leases
"""


def dq_activation_dates(p: Portfolio) -> DataFrame:
    return count_violations(p.enrollments, *enrollment_conditions()["dq_activation_dates"])


DQ_ACTIVATION_DATES_SQL = """
select count(*) filter (where activation_date < enrollment_date) as invalid_activation_rows from benefit_enrollments
"""


def dq_cancellation_dates(p: Portfolio) -> DataFrame:
    return count_violations(p.enrollments, *enrollment_conditions()["dq_cancellation_dates"])


DQ_CANCELLATION_DATES_SQL = """
select count(*) filter (where cancellation_date < activation_date) as invalid_cancellation_rows from benefit_enrollments
"""


def dq_rent_range(p: Portfolio, max_rent: int = 10000) -> DataFrame:
    return count_violations(p.leases, *lease_conditions(max_rent=max_rent)["dq_rent_range"])


DQ_RENT_RANGE_SQL = """
select count(*) filter (where rent_amount <= 0 or rent_amount > 10000) as suspicious_rent_rows from resident_leases
"""


def dq_fee_range(p: Portfolio, max_fee: int = 1000) -> DataFrame:
    return count_violations(p.enrollments, *enrollment_conditions(max_fee)["dq_fee_range"])


DQ_FEE_RANGE_SQL = """
select count(*) filter (where monthly_fee < 0 or monthly_fee > 1000) as suspicious_fee_rows from benefit_enrollments
"""


def dq_future_lease_ends(p: Portfolio, as_of: str = AS_OF) -> DataFrame:
    return count_violations(p.leases, *lease_conditions(as_of)["dq_future_lease_ends"])


DQ_FUTURE_LEASE_ENDS_SQL = """
select count(*) filter (where lease_end_date > date '2025-01-31') as future_lease_end_rows from resident_leases
"""


def dq_same_day_cancellations(p: Portfolio) -> DataFrame:
    return count_violations(p.enrollments, *enrollment_conditions()["dq_same_day_cancellations"])


DQ_SAME_DAY_CANCELLATIONS_SQL = """
select count(*) filter (where cancellation_date = activation_date) as same_day_cancellation_rows from benefit_enrollments
"""


def _activation_pairs_by_property(p: Portfolio) -> DataFrame:
    """Enrollment x lease pairs per lease property_id (NULL a group): n pairs, m not activated."""
    return lease_facts(p).where(F.col("e_rows").isNotNull()).groupBy("property_id").agg(
        F.sum(F.col("l_rows") * F.col("e_rows")).alias("n"),
        F.sum(F.col("l_rows") * F.col("e_not_activated")).alias("m"))


def dq_missing_activation_by_property(p: Portfolio) -> DataFrame:
    """Share of enrollments never activated per property (a fraction, 4 places)."""
    per = _activation_pairs_by_property(p).where(F.col("property_id").isNotNull())
    props = (p.properties.where(F.col("property_id").isNotNull())
             .groupBy("property_id", "property_name").agg(F.count(F.lit(1)).alias("w")))
    j = per.join(props, "property_id")
    return j.select(
        "property_id", "property_name",
        (F.col("n") * F.col("w")).alias("total_enrollments"),
        (F.col("m") * F.col("w")).alias("null_activations"),
        round_half_away(ratio(F.col("m"), F.col("n")), 4).alias("null_activation_rate"),
    ).orderBy(F.desc("null_activation_rate"), "property_id")


def dq_activation_gap(p: Portfolio) -> DataFrame:
    """Each property's missing-activation rate against the portfolio's, in points."""
    per = with_totals(_activation_pairs_by_property(p), _N=F.sum("n"), _M=F.sum("m"))
    own = ratio(F.col("m"), F.col("n"))
    port = ratio(F.col("_M"), F.col("_N"))
    return per.select(
        "property_id",
        round_half_away(own * 100, 1).alias("null_activation_pct"),
        round_half_away(port * 100, 1).alias("portfolio_null_activation_pct"),
        round_half_away((own - port) * 100, 1).alias("gap_points"),
    ).orderBy(F.desc("gap_points"), "property_id")


DQ_ACTIVATION_GAP_SQL = """
with g as (
  select r.property_id, count(*) as n, count(*) filter (where e.activation_date is null) as m
  from benefit_enrollments e join resident_leases r on e.resident_id = r.resident_id group by 1),
t as (select sum(n) as nn, sum(m) as mm from g)
select property_id, round(m::double / n * 100, 1) as null_activation_pct,
       round(mm::double / nn * 100, 1) as portfolio_null_activation_pct,
       round((m::double / n - mm::double / nn) * 100, 1) as gap_points
from g, t order by gap_points desc
"""


def dataset_profile(p: Portfolio) -> DataFrame:
    """Rows, date span and value range of each table's main date and amount."""
    def prof(df, name, date_col, value_col):
        return df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                      F.min(date_col).alias("min_date"), F.max(date_col).alias("max_date"),
                      F.min(value_col).cast("long").alias("min_value"),
                      F.max(value_col).cast("long").alias("max_value"))
    return reduce(DataFrame.unionByName, [
        prof(p.properties, "properties", "onboarding_date", "unit_count"),
        prof(p.leases, "residents", "lease_start_date", "rent_amount"),
        prof(p.enrollments, "benefit_enrollments", "enrollment_date", "monthly_fee"),
    ])


DATASET_PROFILE_SQL = """
select 'properties' as table_name, count(*) as row_count, min(onboarding_date) as min_date,
       max(onboarding_date) as max_date, min(unit_count) as min_value, max(unit_count) as max_value
from rental_properties
union all
select 'residents', count(*), min(lease_start_date), max(lease_start_date), min(rent_amount), max(rent_amount)
from resident_leases
union all
select 'benefit_enrollments', count(*), min(enrollment_date), max(enrollment_date), min(monthly_fee), max(monthly_fee)
from benefit_enrollments
"""

CATEGORY_COLUMNS = (
    ("rental_properties", "city"),
    ("rental_properties", "state"),
    ("rental_properties", "property_manager_name"),
    ("benefit_enrollments", "benefit_type"),
)


def dq_category_variants(p: Portfolio) -> DataFrame:
    """Category labels spelled several ways (case, outer white space, ``_`` vs space)."""
    tables = {"rental_properties": p.properties, "benefit_enrollments": p.enrollments}
    per_raw = reduce(DataFrame.unionByName, [
        tables[t].where(F.col(c).isNotNull()).groupBy(F.col(c).alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "raw_value", "n")
        for t, c in CATEGORY_COLUMNS])
    return (per_raw.groupBy("table_name", "column_name", normal_label(F.col("raw_value")).alias("normal_value"))
            .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("row_count"))
            .where(F.col("spellings") >= 2)
            .orderBy("table_name", "column_name", "normal_value"))


DQ_CATEGORY_VARIANTS_SQL = """
with v as (
  select 'rental_properties' as table_name, 'city' as column_name, city as raw from rental_properties
  union all select 'rental_properties', 'state', state from rental_properties
  union all select 'rental_properties', 'property_manager_name', property_manager_name from rental_properties
  union all select 'benefit_enrollments', 'benefit_type', benefit_type from benefit_enrollments)
select table_name, column_name,
       regexp_replace(lower(regexp_replace(raw, '^\\s+|\\s+$', '', 'g')), '[ _]+', '_', 'g') as normal_value,
       count(distinct raw) as spellings, count(*) as row_count
from v where raw is not null group by 1, 2, 3 having count(distinct raw) >= 2
"""
