"""Drop lines that many documents share, such as menus, footers and notices."""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from tenantscope.llm.common import free_name, row_key, utf8


@F.arrow_udf(ArrayType(BinaryType()))
def line_digests(texts: pa.Array) -> pa.Array:
    """Per line a 128-bit digest of its normalised form; NULL for a line of white space.

    Normalised: ASCII white space stripped at both ends, A-Z lower-cased.
    """
    digest = xxhash.xxh3_128_digest
    return pa.array([[digest(key) if (key := line.strip()) else None for line in text.lower().split(b"\n")]
                     for text in texts.to_pylist()], pa.list_(pa.binary()))


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """Remove every line whose normalised form occurs in ``min_docs`` rows or more.

    Returns all rows and columns of ``docs`` with the shortened text, and
    ``n_lines`` (before) and ``n_dropped``; columns of these names are replaced.

    * A NULL or empty text is one empty line and comes back as an empty text.
    * Lines of white space only are never dropped.
    * Each row counts as a document of its own, also when its id is NULL or
      repeated.  A line repeated within a row counts once.
    * A text that loses all its lines comes back empty.

    Only digests are exploded and counted.  The texts are shuffled once, to meet
    the positions of their dropped lines.
    """
    key, dropped = free_name("row_key", docs), free_name("dropped_lines", docs)
    text = F.coalesce(F.col(text_col), F.lit(""))
    digests = line_digests(utf8(F.col(text_col)))
    # Dealing the repeated lines out afresh gives the join below an exchange on
    # both sides, which adaptive execution needs to split a line found everywhere.
    repeated = (docs.select(F.explode(F.array_distinct(digests)).alias("line")).filter("line IS NOT NULL")
                .groupBy("line").count().filter(F.col("count") >= min_docs).select("line").hint("rebalance"))
    positions = (docs.select(row_key(F.col(id_col), F.col(text_col)).alias(key), F.posexplode(digests).alias("at", "line"))
                 .join(repeated, "line").groupBy(key).agg(F.collect_set("at").alias(dropped)))
    lines = F.split(text, "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(dropped))
    joined = docs.withColumn(key, row_key(F.col(id_col), F.col(text_col))).join(positions, key, "left")
    return (joined
            .withColumn("n_lines", F.size(lines).cast("long"))
            .withColumn("n_dropped", F.coalesce(F.size(dropped), F.lit(0)).cast("long"))
            .withColumn(text_col, F.when(F.col(dropped).isNull(), text).otherwise(
                # The one-element array hands the split lines to the inner function as a value, split once.
                F.transform(F.array(lines), lambda all_lines: F.array_join(F.transform(kept, lambda i: all_lines[i]), "\n"))[0]))
            .select(*_columns(docs, "n_lines", "n_dropped")))


def _columns(docs: DataFrame, *added: str) -> list[str]:
    return [f"`{c}`" for c in docs.columns if c.lower() not in added] + list(added)


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of ``documents``: its lines, how many are dropped as found in
    ten documents or more, and the SHA-256 of what is left."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs, min_docs=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
