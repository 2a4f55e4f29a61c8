"""The history of the lease table: every version of a lease, with the days it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantscope.functions.expressions import as_date
from tenantscope.sources.schemas import LEASE_COLUMNS

FIELDS = LEASE_COLUMNS[1:]


def starting_history(leases: DataFrame) -> DataFrame:
    """A history with one version per lease, valid since ever.  ``leases`` has one row per resident."""
    none = F.lit(None).cast("date")
    return leases.select(*LEASE_COLUMNS, none.alias("valid_from"), none.alias("valid_to"))


def daily_states(loaded: DataFrame) -> DataFrame:
    """The state of each lease at the end of each day on which an export had it.

    ``loaded`` has lease rows with ``source_file`` and ``line_number``.  A file's day is the first folder in its
    path that is a date; files without one are left out.  The day's last row counts, by file, then line.
    """
    folders = F.transform(F.regexp_extract_all("source_file", F.lit(r"(?<![^/])(\d{4}-\d{2}-\d{2})(?=/)"), F.lit(1)), lambda d: F.try_to_date(d, "yyyy-MM-dd"))
    day = F.get(F.filter(folders, lambda d: d.isNotNull()), F.lit(0))
    return (loaded.withColumn("day", day).where("day is not null").groupBy("resident_id", "day")
            .agg(F.max_by(F.struct(*FIELDS), F.struct("source_file", "line_number")).alias("lease")))


def extend_history(history: DataFrame, states: DataFrame) -> DataFrame:
    """``history`` with the states of later days.

    Closed versions stay as they are.  A lease's present version lasts until a day with another
    state.  Extending day by day gives the same rows as doing it at once, as long as days come in order.
    """
    present = history.where("valid_to is null").select("resident_id", F.struct(*FIELDS).alias("lease"), F.col("valid_from").alias("day"), F.lit(0).alias("later"))
    of_lease = Window.partitionBy("resident_id").orderBy("later", "day")
    earlier = F.lag("lease").over(of_lease)
    changed = (present.unionByName(states.select("resident_id", "lease", "day", F.lit(1).alias("later")))
               .withColumn("first", F.row_number().over(of_lease) == 1).withColumn("changed", ~earlier.eqNullSafe(F.col("lease")))
               .where("first or changed"))
    versions = changed.select("resident_id", "lease.*", F.col("day").alias("valid_from"), F.date_sub(F.lead("day").over(of_lease), 1).alias("valid_to"))
    return history.where("valid_to is not null").select(*LEASE_COLUMNS, "valid_from", "valid_to").unionByName(versions)


def leases_on(history: DataFrame, day: str) -> DataFrame:
    """The lease table as it stood at the end of a day."""
    d = as_date(day)
    return history.where((F.col("valid_from").isNull() | (F.col("valid_from") <= d)) & (F.col("valid_to").isNull() | (F.col("valid_to") >= d))).select(*LEASE_COLUMNS)
