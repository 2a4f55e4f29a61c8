"""Trusted tables: the latest row per key, with rows that break a validation
rule set aside in a quarantine table naming the first rule they fail.

"Latest" is table order (file, then row within the file): corrections are
appended after the rows they correct.  The greatest row by that position is found by an
ordinary aggregate with map-side combining, so a key with many versions is
reduced on each executor before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantscope.sources.schemas import ENROLLMENT_COLUMNS, LEASE_COLUMNS, PROPERTY_COLUMNS
from tenantscope.sources.tables import table_order

MAX_RENT = 10000
MAX_FEE = 1000
# Bits of a row's number within its file.
ROW_BITS = 40


def _first_failure(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition is true, else NULL."""
    out = F.lit(None).cast("string")
    for name, cond in reversed(rules):
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(out)
    return out


def _numbered_files(df: DataFrame) -> DataFrame:
    """The files of a table in table order, numbered: a row for each file, whatever the table's size."""
    files = df.select(table_order().alias("_pos")).select("_pos.arrived", "_pos.file").distinct()
    return F.broadcast(files.withColumn("_file", F.row_number().over(Window.orderBy("arrived", "file")).cast("long")))


def _latest_by_place(df: DataFrame, files: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The last row of each key in table order; rows without a key are left out.

    ``_place`` is the number of the row's file and the row in it, in one number: a file's whole
    path beside every row would be most of what is sorted and exchanged.
    """
    rows = df.where(F.col(key).isNotNull()).select(*columns, table_order().alias("_pos"))
    place = F.shiftleft("_file", ROW_BITS) + F.col("_pos.row")
    ordered = (rows.join(files, (F.col("_pos.file") == files["file"]) & (F.col("_pos.arrived") == files["arrived"]))
               .select(*columns, place.alias("_place")))
    # The place comes first and decides; no two rows share one.  So it is carried once, not also as a separate sort key.
    latest = ordered.groupBy(key).agg(F.max(F.struct("_place", *[c for c in columns if c != key])).alias("_r"))
    return latest.select(key, *[F.col(f"_r.{c}").alias(c) for c in columns if c != key], F.col("_r._place").alias("_place"))


def _with_position(df: DataFrame, files: DataFrame) -> DataFrame:
    """``_place`` replaced by ``_pos``, as ``table_order`` gives it."""
    row = F.col("_place").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return (df.join(files, F.shiftright("_place", ROW_BITS) == F.col("_file"), "left")
            .withColumn("_pos", F.struct("arrived", "file", row.alias("row"))).drop("_place", "_file", "arrived", "file"))


def latest_per_key(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The last row of each key in table order, with its place ``_pos``; rows without a key are left out."""
    files = _numbered_files(df)
    return _with_position(_latest_by_place(df, files, key, columns), files)


def _known(parents: DataFrame, key: str) -> DataFrame:
    """The keys that exist.  Dealt out afresh, they reach a join by an exchange of their own,
    which adaptive execution needs to split a key that very many rows refer to."""
    return parents.where(F.col(key).isNotNull()).select(F.col(key).alias("_known")).distinct().hint("rebalance")


def check_leases(leases: DataFrame, properties: DataFrame) -> DataFrame:
    """Latest lease row per resident plus every row without a resident_id, each
    with ``failed_rule`` (NULL when the row passes) and its table position.

    ``leases`` and ``properties`` must be read straight from files (their table
    order comes from the Parquet scan).  Values are kept as stored.
    """
    files = _numbered_files(leases)
    latest = _latest_by_place(leases, files, "resident_id", LEASE_COLUMNS)
    known = _known(properties, "property_id")
    checked = latest.join(known, latest["property_id"] == known["_known"], "left")
    c = F.col
    rules = [
        ("property_id_null", c("property_id").isNull()),
        ("property_unknown", c("_known").isNull()),
        ("lease_start_date_null", c("lease_start_date").isNull()),
        ("lease_end_date_null", c("lease_end_date").isNull()),
        ("lease_end_before_start", c("lease_end_date") < c("lease_start_date")),
        ("move_out_before_start", c("move_out_date") < c("lease_start_date")),
        ("rent_amount_null", c("rent_amount").isNull()),
        ("rent_out_of_range", (c("rent_amount") <= 0) | (c("rent_amount") > MAX_RENT)),
    ]
    flagged = checked.withColumn("failed_rule", _first_failure(rules)).select(*LEASE_COLUMNS, "_place", "failed_rule")
    null_keys = (leases.where(c("resident_id").isNull())
                 .select(*LEASE_COLUMNS, table_order().alias("_pos"))
                 .withColumn("failed_rule", F.lit("resident_id_null")))
    return _with_position(flagged, files).unionByName(null_keys)


def split_checked(checked: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) from checked rows; quarantine keeps the source position and rule."""
    clean = checked.where(F.col("failed_rule").isNull()).select(*columns)
    quarantine = checked.where(F.col("failed_rule").isNotNull()).select(
        *columns, F.col("_pos.file").alias("source_file"), F.col("_pos.row").alias("source_row"), "failed_rule")
    return clean, quarantine


def without_clean_places(checked: DataFrame) -> DataFrame:
    """Checked rows as they are kept until they are split: only quarantined rows need their place in the source."""
    return checked.withColumn("_pos", F.when(F.col("failed_rule").isNotNull(), F.col("_pos")))


def lease_cleanse(leases: DataFrame, properties: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (clean, quarantine) lease tables."""
    return split_checked(check_leases(leases, properties), LEASE_COLUMNS)


def _trimmed(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def check_properties(properties: DataFrame) -> DataFrame:
    """Latest row per property, its city trimmed with each word capitalised, plus every
    row without a property_id; ``failed_rule`` names the fault of the latter."""
    latest = (latest_per_key(properties, "property_id", PROPERTY_COLUMNS)
              .withColumn("city", F.initcap(_trimmed(F.col("city")))).withColumn("failed_rule", F.lit(None).cast("string")))
    null_keys = (properties.where(F.col("property_id").isNull()).select(*PROPERTY_COLUMNS, table_order().alias("_pos"))
                 .withColumn("failed_rule", F.lit("property_id_null")))
    return latest.select(*null_keys.columns).unionByName(null_keys)


def normal_benefit_type(c: Column) -> Column:
    """Trimmed, lower-case, spaces replaced by underscores."""
    return F.regexp_replace(F.lower(_trimmed(c)), " ", "_")


def check_enrollments(enrollments: DataFrame, leases: DataFrame) -> DataFrame:
    """Latest enrollment row per enrollment_id plus every row without an id, each
    with ``failed_rule``; passing rows carry the normalised benefit_type.

    The resident check joins one row per enrollment to one row per known
    resident; a resident holding a large share of enrollments is a skewed key
    on the left side, which adaptive execution splits across tasks.
    """
    files = _numbered_files(enrollments)
    latest = _latest_by_place(enrollments, files, "enrollment_id", ENROLLMENT_COLUMNS)
    known = _known(leases, "resident_id")
    checked = latest.join(known, latest["resident_id"] == known["_known"], "left")
    c = F.col
    rules = [
        ("resident_id_null", c("resident_id").isNull()),
        ("benefit_type_null", c("benefit_type").isNull()),
        ("enrollment_date_null", c("enrollment_date").isNull()),
        ("monthly_fee_null", c("monthly_fee").isNull()),
        ("resident_unknown", c("_known").isNull()),
        ("activation_before_enrollment", c("activation_date") < c("enrollment_date")),
        ("cancellation_before_activation", c("cancellation_date") < c("activation_date")),
        ("fee_out_of_range", (c("monthly_fee") < 0) | (c("monthly_fee") > MAX_FEE)),
    ]
    flagged = checked.withColumn("failed_rule", _first_failure(rules))
    flagged = flagged.withColumn(
        "benefit_type",
        F.when(c("failed_rule").isNull(), normal_benefit_type(c("benefit_type"))).otherwise(c("benefit_type")),
    ).select(*ENROLLMENT_COLUMNS, "_place", "failed_rule")
    null_keys = (enrollments.where(c("enrollment_id").isNull())
                 .select(*ENROLLMENT_COLUMNS, table_order().alias("_pos"))
                 .withColumn("failed_rule", F.lit("enrollment_id_null")))
    return _with_position(flagged, files).unionByName(null_keys)


def enrollment_cleanse(enrollments: DataFrame, leases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (clean, quarantine) enrollment tables; benefit_type is normalised in the clean one."""
    return split_checked(check_enrollments(enrollments, leases), ENROLLMENT_COLUMNS)
