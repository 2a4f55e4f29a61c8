"""Bring the lease table up to date from lease exports, and tell what each file changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantscope.sources.schemas import LEASE_COLUMNS

FIELDS = LEASE_COLUMNS[1:]


def merge_exports(leases: DataFrame, lines: DataFrame, checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply export lines to ``leases``, file by file in the order of their names.

    ``leases`` has one row per resident, ``lines`` the raw lines, and ``checked`` what
    ``check_lease_lines`` made of them.  Returns the merged leases and, per source file,
    how many lines were inserted, updated, unchanged and rejected.

    A line is compared with the one before it for its resident.  Within a file that is
    the line above; a file's first line for a resident meets the last of an earlier file,
    or the lease itself.  So a resident found in all files is spread over them, and
    only one row per file comes together.
    """
    lease = F.struct(*FIELDS)
    in_file = Window.partitionBy("resident_id", "source_file").orderBy("line_number")
    loaded = (checked.where(F.col("reason").isNull())
              .select("resident_id", "source_file", "line_number", lease.alias("lease"))
              .withColumn("above", F.lag("lease").over(in_file)))
    last_of_file = loaded.groupBy("resident_id", "source_file").agg(F.max_by("lease", "line_number").alias("lease"))
    # The lease table comes before all files: its source_file is NULL, which sorts first.
    versions = leases.select("resident_id", F.lit(None).cast("string").alias("source_file"), lease.alias("lease")).unionByName(last_of_file)
    earlier = (versions.withColumn("earlier", F.lag("lease").over(Window.partitionBy("resident_id").orderBy("source_file")))
               .where(F.col("source_file").isNotNull()).drop("lease"))
    before = F.coalesce("above", "earlier")
    outcomes = loaded.join(earlier, ["resident_id", "source_file"]).select("source_file", F.when(before.isNull(), "inserted").when(
        before.eqNullSafe(F.col("lease")), "unchanged").otherwise("updated").alias("outcome"))
    rejected = checked.where(F.col("reason").isNotNull()).select("source_file", F.lit("rejected").alias("outcome"))
    files = lines.select("source_file", F.lit(None).cast("string").alias("outcome")).distinct()
    report = outcomes.unionByName(rejected).unionByName(files).groupBy("source_file").agg(
        *[F.count_if(F.col("outcome") == name).alias(name) for name in ("inserted", "updated", "unchanged", "rejected")])
    merged = (versions.groupBy("resident_id")
              .agg(F.max_by("lease", F.struct(F.col("source_file").isNotNull(), "source_file")).alias("lease"))
              .select("resident_id", *[f"lease.{name}" for name in FIELDS]))
    return merged, report
