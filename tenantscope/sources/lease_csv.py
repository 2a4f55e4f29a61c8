"""Raw lease CSV exports to typed lease rows, with a quarantine of bad lines.

Exports arrive as text lines (``source_file``, ``line_number``, ``line``).  The
parser is a set of built-in column expressions, so it runs inside whole-stage
code generation on every executor; the only join is with each file's header check
(one row per file).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantscope.sources.schemas import LEASE_COLUMNS, LEASE_CSV_HEADER

# A comma and the field after it: quoted as a whole, else anything up to the next comma.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*+)'
_DATE_FORMAT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_INTEGER = r"^[+-]?[0-9]+$"
_DATE_FIELDS = ("lease_start_date", "lease_end_date", "move_out_date")


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw export CSV files under ``path`` as (source_file, line_number, line).

    Line numbers are 1-based positions within each file.  Spark reads each file
    split sequentially in one task, so a line's rank within its split is its
    scan id less the split's first id.  Each split's line count becomes a
    running offset within its file, ordered by the split's byte offset; that
    step sees one row per split, so a very large file is numbered by as many
    tasks as it has splits.
    """
    from pyspark.sql import Window
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_path").alias("source_file"),
                     F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_pos"), F.col("value").alias("line")))
    blocks = lines.groupBy("source_file", "_block").agg(F.min("_pos").alias("_first"),
                                                        F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (lines.join(offsets, ["source_file", "_block"])
            .select("source_file",
                    (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("long").alias("line_number"),
                    "line"))


def _clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r$", "")


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(F.substring(field, 2, 1 << 30), '"$', "")
    return F.when(F.length(field) >= 2,
                  F.when(field.rlike('^".*"$'), F.regexp_replace(inner, '""', '"')).otherwise(field)
                  ).otherwise(field)


def _valid_date(f: Column) -> Column:
    return (f == "") | (f.rlike(_DATE_FORMAT) & F.try_to_date(f, "yyyy-MM-dd").isNotNull())


def check_lease_lines(lines: DataFrame) -> DataFrame:
    """Parse export lines: each with its lease columns, and the ``reason`` if it does not load.

    A file whose first line is not the lease header has every line quarantined.
    Blank lines and repeated header lines are skipped.  A data line loads when
    it has exactly six fields, a non-empty resident_id, dates that are empty or
    real ``yyyy-MM-dd`` dates, and a rent that is empty or an optionally signed
    integer.  An empty field is NULL; fields are neither trimmed nor re-cased.
    """
    clean = lines.withColumn("_text", _clean_line(F.col("line")))
    # Line 1 of each file must be the header; a file without it has no valid header.
    headers = clean.where(F.col("line_number") == 1).select(
        "source_file", (F.col("_text") == LEASE_CSV_HEADER).alias("_header_ok"))
    body = (clean.join(headers, "source_file", "left")
            .withColumn("_header_ok", F.coalesce(F.col("_header_ok"), F.lit(False)))
            .where((F.trim(F.col("_text")) != "") & (F.col("_text") != LEASE_CSV_HEADER)))
    raw = F.regexp_extract_all(F.concat(F.lit(","), F.col("_text")), F.lit(_FIELD), F.lit(1))
    body = body.withColumn("_f", F.transform(raw, _unquote))
    f = {name: F.col("_f")[i] for i, name in enumerate(LEASE_COLUMNS)}
    reason = (
        F.when(~F.col("_header_ok"), F.lit("bad_header"))
        .when(F.size("_f") != 6, F.lit("field_count"))
        .when(f["resident_id"] == "", F.lit("resident_id_empty"))
        .when(~(_valid_date(f["lease_start_date"]) & _valid_date(f["lease_end_date"])
                & _valid_date(f["move_out_date"])), F.lit("bad_date"))
        .when(~((f["rent_amount"] == "") | (f["rent_amount"].rlike(_INTEGER)
                                           & f["rent_amount"].try_cast("long").isNotNull())),
              F.lit("bad_rent"))
    )
    checked = body.withColumn("reason", reason)

    def value(name):
        v = F.when(f[name] != "", f[name])
        if name in _DATE_FIELDS:
            return F.try_to_date(v, "yyyy-MM-dd")
        if name == "rent_amount":
            return v.try_cast("long")
        return v

    return checked.select("source_file", "line_number", "line", "reason",
                          *[F.when(F.col("reason").isNull(), value(n)).alias(n) for n in LEASE_COLUMNS])


def split_checked_lines(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loaded, quarantine) from checked lines."""
    loaded = checked.where(F.col("reason").isNull()).select("source_file", "line_number", *LEASE_COLUMNS)
    return loaded, checked.where(F.col("reason").isNotNull()).select("source_file", "line_number", "line", "reason")


def parse_lease_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loaded, quarantine) from export lines, by the rules of ``check_lease_lines``."""
    return split_checked_lines(check_lease_lines(lines))
