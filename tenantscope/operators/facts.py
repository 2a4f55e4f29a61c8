"""Per-key pre-aggregation, the shared building block of every pair query.

Many analyses are defined over *pairs*: every lease row with every property row
of the same ``property_id``, or every enrollment row with every lease row of the
same ``resident_id``, repeated rows multiplying.  Joining the raw rows would
shuffle each row and, for a hot key (a corporate master lease can hold a tenth
of all enrollments), send a huge group to one task and multiply it.

Instead each side is first reduced per join key (and the few attributes the
analysis groups by) with partial, map-side aggregation; the reduced sides hold
one row per key, so the join is skew-free and small.  Pair counts are then the
product of the two sides' row counts, and sums over pairs are a side's sum times
the other side's count, which is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantscope.functions.expressions import (
    count_if,
    days_between,
    is_activated,
    is_churned,
    is_live,
)
from tenantscope.sources.tables import Portfolio


def lease_rollup(leases: DataFrame, key: str, *dims: str) -> DataFrame:
    """Lease rows per (key, dims) with non-NULL key: counts and rent statistics."""
    return (
        leases.where(F.col(key).isNotNull())
        .groupBy(key, *dims)
        .agg(
            F.count(F.lit(1)).alias("l_rows"),
            F.count("resident_id").alias("l_with_resident"),
            count_if(is_churned()).alias("l_churned"),
            count_if(F.col("move_out_date").isNull()).alias("l_active"),
            F.sum("rent_amount").alias("l_rent_sum"),
            F.count("rent_amount").alias("l_rent_n"),
            F.min("rent_amount").alias("l_rent_min"),
            F.max("rent_amount").alias("l_rent_max"),
        )
    )


def property_rollup(properties: DataFrame, *dims: str) -> DataFrame:
    """Property rows per (property_id, dims) with non-NULL id; ``p_rows`` is the multiplicity."""
    return (
        properties.where(F.col("property_id").isNotNull())
        .groupBy("property_id", *dims)
        .agg(F.count(F.lit(1)).alias("p_rows"))
    )


def enrollment_rollup(enrollments: DataFrame, *dims: str) -> DataFrame:
    """Enrollment rows per (resident_id, dims) with non-NULL resident_id."""
    live = is_live()
    return (
        enrollments.where(F.col("resident_id").isNotNull())
        .groupBy("resident_id", *dims)
        .agg(
            F.count(F.lit(1)).alias("e_rows"),
            F.count("enrollment_id").alias("e_with_id"),
            count_if(is_activated()).alias("e_activated"),
            count_if(F.col("activation_date").isNull()).alias("e_not_activated"),
            count_if(live).alias("e_live"),
            count_if(live & F.col("enrollment_id").isNotNull()).alias("e_live_with_id"),
            F.sum(F.when(live, F.col("monthly_fee"))).alias("e_live_fee"),
            F.min(days_between("enrollment_date", "activation_date")).alias("e_fastest_lag"),
        )
    )


def lease_facts(p: Portfolio) -> DataFrame:
    """Leases per (resident_id, move_out_date, property_id), beside what the resident enrolled in.

    ``l_rows`` counts the lease rows.  Sums over enrollment x lease pairs are sums of it times an
    ``e_`` column of ``enrollment_rollup``, by property or over all; these are NULL without enrollments.
    ``l_group`` is set on one row per (resident_id, move_out_date), and counts the lease rows of all
    its properties: counts of residents are counts over those rows.  A resident without an id is one.
    """
    if p.lease_facts is not None:
        return p.lease_facts
    group = (Window.partitionBy("resident_id", "move_out_date").orderBy("property_id")
             .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    first = Window.partitionBy("resident_id", "move_out_date").orderBy("property_id")
    leases = (p.leases.groupBy("resident_id", "move_out_date", "property_id").agg(F.count(F.lit(1)).alias("l_rows"))
              # One exchange serves the groups and the join; what crosses it is reduced already.
              .repartition("resident_id")
              .withColumn("l_group", F.when(F.row_number().over(first) == 1, F.sum("l_rows").over(group))))
    return leases.join(enrollment_rollup(p.enrollments), "resident_id", "left")


def lease_property_pairs(leases: DataFrame, properties: DataFrame, property_dims: list[str],
                         lease_dims: list[str] = (), group_by: list[str] | None = None,
                         property_filter=None) -> DataFrame:
    """Aggregates over lease x property pairs on exactly equal ``property_id``.

    Returns, per ``group_by`` (default: property_dims + lease_dims), ``pairs``,
    ``with_resident`` (pairs with non-NULL resident_id), ``churned``, rent sum,
    count, min and max over pairs.  NULL ids never match.
    """
    props = properties if property_filter is None else properties.where(property_filter)
    lease_side = lease_rollup(leases, "property_id", *lease_dims)
    prop_side = property_rollup(props, *property_dims)
    group_by = list(group_by) if group_by is not None else [*property_dims, *lease_dims]
    w = F.col("p_rows")
    return (
        lease_side.join(prop_side, "property_id")
        .groupBy(*group_by)
        .agg(
            F.sum(F.col("l_rows") * w).alias("pairs"),
            F.sum(F.col("l_with_resident") * w).alias("with_resident"),
            F.sum(F.col("l_churned") * w).alias("churned"),
            F.sum(F.col("l_rent_sum") * w).alias("rent_sum"),
            F.sum(F.col("l_rent_n") * w).alias("rent_n"),
            F.min("l_rent_min").alias("rent_min"),
            F.max("l_rent_max").alias("rent_max"),
            F.countDistinct("property_id").alias("properties"),
        )
    )


def with_totals(df: DataFrame, **totals) -> DataFrame:
    """Attach grand totals (a one-row aggregate of ``df``) to every row of ``df``.

    The totals are a global aggregate with partial aggregation on each executor,
    evaluated once as a scalar subquery whose single value is inlined into the
    projection: no join, and nothing whose size grows with the data is shipped.
    """
    one = df.agg(F.struct(*[expr.alias(name) for name, expr in totals.items()])).scalar()
    return df.select("*", *[one.getField(name).alias(name) for name in totals])


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row DataFrame to every row of ``df``.

    Evaluated as a scalar subquery; when ``one_row`` is empty its columns are NULL.
    """
    one = one_row.select(F.struct(*one_row.columns)).scalar()
    return df.select("*", *[one.getField(c).alias(c) for c in one_row.columns])
