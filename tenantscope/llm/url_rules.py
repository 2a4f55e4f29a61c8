"""Judge urls by a list of host and path rules."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tenantscope.llm.common import free_name, row_key

EXPRESSIONS = ArrayType(StructType().add("prefix", "integer").add("digest", "binary").add("length", "integer").add("host_length", "integer"))

#: Host, path and verdict of the crawl's rules.
CRAWL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
               ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


@F.arrow_udf(EXPRESSIONS)
def url_expressions(hosts: pa.Array, paths: pa.Array) -> pa.Array:
    """Every host suffix joined with every path prefix, as SHA-256 digests.

    A host suffix starts at a label.  A path prefix ends at a slash or is the
    whole path.  Digests grow along the path, so a long path is hashed once per
    host suffix and its prefixes are never written out.
    """
    found = []
    for host, path in zip(hosts.to_pylist(), paths.to_pylist(), strict=True):
        rows = []
        labels = host.split(".") if host else []
        *whole, rest = path.split("/")
        segments = [part + "/" for part in whole] + [rest] * bool(rest)
        for first in range(len(labels)):
            suffix = ".".join(labels[first:])
            state, length = hashlib.sha256(suffix.encode()), len(suffix)
            for segment in segments:
                state.update(segment.encode())
                length += len(segment)
                digest = state.digest()
                rows.append({"prefix": int.from_bytes(digest[:4], "big", signed=True), "digest": digest,
                             "length": length, "host_length": len(suffix)})
        found.append(rows)
    return pa.array(found, pa.list_(pa.struct([("prefix", pa.int32()), ("digest", pa.binary()),
                                               ("length", pa.int32()), ("host_length", pa.int32())])))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` and the ``verdict`` to every row of ``pages``.

    ``rules`` has the columns host, path and verdict.  A rule covers its host and
    all subdomains below it.  Its path ends at a slash and covers what starts
    with it; a path without a final slash covers that one path.  The longest rule
    wins, then the one with the longer host, then the alphabetically last verdict
    ("block" over "allow").  Without a rule the verdict is ``default``.

    * The host is what stands after the first ``://``, A-Z lower-cased, up to
      ``/``, ``?`` or ``#``; the path runs on to ``?`` or ``#``.  A url that is
      NULL or has no ``://`` has neither, and no rule covers it.
    * Repeated rows and NULL ids each keep their row.  Rules with a NULL are ignored.
    * Columns of ``pages`` with the names of the added ones are replaced.

    The join runs on the first 4 bytes of a digest; the full digest then confirms.
    """
    key = free_name("row_key", pages)
    url = F.col(url_col)
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    digest = F.unhex(F.sha2(F.concat("host", "path"), 256))
    hashed_rules = (rules.dropna(subset=["host", "path", "verdict"]).select(
        F.concat("host", "path").alias("rule"), "verdict", digest.alias("rule_digest"),
        F.conv(F.substring(F.sha2(F.concat("host", "path"), 256), 1, 8), 16, 10).cast("long").alias("unsigned"))
        .select("rule", "verdict", "rule_digest",
                F.when(F.col("unsigned") >= 2**31, F.col("unsigned") - 2**32).otherwise(F.col("unsigned")).cast("int").alias("prefix")))
    best = (pages.select(row_key(F.col(id_col), url).alias(key), F.inline(url_expressions(host, path)))
            .join(hashed_rules, "prefix").filter("digest = rule_digest")
            .groupBy(key).agg(F.max(F.struct("length", "host_length", "verdict", "rule")).alias("best"))
            .select(key, F.col("best.rule").alias("best_rule"), F.col("best.verdict").alias("best_verdict")))
    rule, verdict = free_name("best_rule", pages), free_name("best_verdict", pages)
    best = best.toDF(key, rule, verdict)
    added = {"host": host, "path": path, "rule": F.col(rule), "verdict": F.coalesce(F.col(verdict), F.lit(default))}
    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in added]
    return (pages.withColumn(key, row_key(F.col(id_col), url)).join(best, key, "left")
            .select(*kept, *[column.alias(name) for name, column in added.items()]))


def crawl_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, matching rule and verdict of every url of ``pages`` under the crawl's rules."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
