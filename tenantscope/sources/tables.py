"""Loading the portfolio tables as lazy, typed DataFrames."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantscope.sources.schemas import (
    ENROLLMENTS_SCHEMA,
    EXPORT_LINES_SCHEMA,
    LEASES_SCHEMA,
    PROPERTIES_SCHEMA,
    RENEWALS_SCHEMA,
)

PROPERTIES = "rental_properties"
LEASES = "resident_leases"
ENROLLMENTS = "benefit_enrollments"
EXPORT_LINES = "lease_export_lines"
RENEWALS = "lease_renewals"

_SCHEMAS = {
    PROPERTIES: PROPERTIES_SCHEMA,
    LEASES: LEASES_SCHEMA,
    ENROLLMENTS: ENROLLMENTS_SCHEMA,
    EXPORT_LINES: EXPORT_LINES_SCHEMA,
    RENEWALS: RENEWALS_SCHEMA,
}

# Column that carries a row's position in the table (see table_order).
ORDER_COL = "_table_order"


@dataclass(frozen=True)
class Portfolio:
    """The three analysis tables, as exported: keys may repeat and be NULL.

    ``lease_facts`` may hold what ``facts.lease_facts`` made of them, so that analyses share it.
    """

    properties: DataFrame
    leases: DataFrame
    enrollments: DataFrame
    lease_facts: DataFrame | None = None


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its fixed schema; Parquet pushdown and pruning apply."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_portfolio(spark: SparkSession, data_dir: str) -> Portfolio:
    """The three tables from a folder of Parquet tables, or from another place by prefix:
    ``csv:FOLDER`` for headed CSV files, ``csv-lines:FOLDER`` for those without line breaks in
    fields, ``catalog:NAMESPACE`` for catalog tables.
    """
    kind, _, place = data_dir.partition(":")
    if kind in ("csv", "csv-lines"):
        return read_csv_portfolio(spark, place, line_breaks=kind == "csv")
    if kind == "catalog":
        return catalog_portfolio(spark, place)
    return Portfolio(
        properties=read_table(spark, data_dir, PROPERTIES),
        leases=read_table(spark, data_dir, LEASES),
        enrollments=read_table(spark, data_dir, ENROLLMENTS),
    )


def table_order() -> Column:
    """Where a row stands in its table: by arrival of its file, then file path, then row.

    Files that arrive later correct earlier ones, whatever their names.  Taken from
    Parquet's hidden ``_metadata`` column, so it is computed inside the scan on
    every executor; no driver pass or global sort is needed.
    """
    return F.struct(F.col("_metadata.file_modification_time").alias("arrived"),
                    F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.row_index").alias("row"))


def with_table_order(df: DataFrame) -> DataFrame:
    """Add ``_table_order`` to a DataFrame read straight from Parquet files."""
    return df.withColumn(ORDER_COL, table_order())


def read_csv_portfolio(spark: SparkSession, data_dir: str, line_breaks: bool = True) -> Portfolio:
    """Load the three tables from headed CSV files with the fixed schemas.

    ``<data_dir>/<table>.csv`` may be a file or a folder of part files.  An
    empty field is NULL, and a value that does not fit its column fails the read
    instead of silently becoming NULL.  A quoted field may hold commas, line breaks and
    doubled quotes.  Since a line break may be text, each file is read by one task:
    deliver large tables as many files, or turn ``line_breaks`` off if no field holds
    one, and Spark splits large files over many tasks.
    """
    def read(name):
        return (spark.read.schema(_SCHEMAS[name]).option("header", True).option("enforceSchema", False)
                .option("mode", "FAILFAST").option("dateFormat", "yyyy-MM-dd")
                .option("multiLine", line_breaks).option("escape", '"')
                .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                .csv(f"{data_dir.rstrip('/')}/{name}.csv"))
    return Portfolio(properties=read(PROPERTIES), leases=read(LEASES), enrollments=read(ENROLLMENTS))


def catalog_portfolio(spark: SparkSession, namespace: str) -> Portfolio:
    """The three tables from the session catalog, as ``<namespace>.<table>``."""
    def table(name):
        return spark.table(f"{namespace}.{name}").select(*[f.name for f in _SCHEMAS[name].fields])
    return Portfolio(properties=table(PROPERTIES), leases=table(LEASES), enrollments=table(ENROLLMENTS))
