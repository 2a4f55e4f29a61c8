"""Group documents whose SimHash fingerprints differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantscope.llm.common import free_name, row_key, utf8
from tenantscope.llm.components import component_roots

#: Variants that one task compares, about.
VARIANTS_PER_TASK = 4_000_000


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the text's word shingles as a signed 64-bit number; 0 without words.

    A bit is set if it is set in over half the shingles' hashes, repeats included.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) > shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(run), 42) for run in runs), np.uint64)
    ones = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        part = hashes[first:first + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def variant_rules(distance: int) -> list[tuple[int, int]]:
    """Pairs (keep, flip): ``fingerprint & keep ^ flip`` runs over the variants of a fingerprint.

    Two fingerprints within an even distance meet half-way: both have the
    fingerprint between them among their variants of up to half the distance.  An odd
    distance leaves one bit over.  So each quarter of the bits is ignored in turn:
    one of the quarters holds a differing bit, and the others then differ in an
    even distance at most.
    """
    full, half = (1 << 64) - 1, distance // 2
    ignored = [0xFFFF << (16 * q) for q in range(4)] if distance % 2 else [0]
    rules = []
    for quarter, drop in enumerate(ignored):
        bits = [1 << b for b in range(64) if not drop >> b & 1]
        mark = quarter << (16 * quarter)  # in the ignored bits: keeps the quarters' variants apart
        rules += [(full ^ drop, sum(flips) | mark) for n in range(half + 1) for flips in combinations(bits, n)]
    return rules


def links_within(members: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what lies within ``distance``; fewer than there are members."""
    links, waiting = [], members
    while len(waiting):
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            one = reached.pop()
            near = np.bitwise_count(waiting ^ one) <= distance
            if near.any():
                found, waiting = waiting[near], waiting[~near]
                links.append((np.full(len(found), one), found))
                reached += list(found)
    return links


def fingerprint_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within ``distance`` bits.

    Every fingerprint goes out with its variants (``variant_rules``).  Those that meet at
    a variant are compared by their full bits.  A group at a variant yields a
    spanning forest of its links, not all its pairs.
    """
    rules = variant_rules(distance)
    signed = lambda n: n - (n >> 63 << 64)
    table = F.array(*[F.struct(F.lit(signed(keep)).cast("long").alias("keep"), F.lit(signed(flip)).cast("long").alias("flip"))
                      for keep, flip in rules])
    mine = F.col("fingerprint")
    variants = fingerprints.select(mine, F.explode(F.transform(
        table, lambda rule: mine.bitwiseAND(rule["keep"]).bitwiseXOR(rule["flip"]))).alias("variant"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if not read:
            return
        own, variant = (np.concatenate(part) for part in zip(*read, strict=True))
        order = np.argsort(variant)
        own, variant = own[order].view(np.uint64), variant[order]
        starts = np.flatnonzero(np.r_[True, variant[1:] != variant[:-1]])
        sizes = np.diff(np.r_[starts, len(variant)])
        pairs = starts[sizes == 2]
        near = pairs[np.bitwise_count(own[pairs] ^ own[pairs + 1]) <= distance]
        links = [(own[near], own[near + 1])]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
            links += links_within(own[start:start + size], distance)
        a, b = (np.concatenate(side) for side in zip(*links, strict=True))
        found = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["a", "b"])

    spark = fingerprints.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), fingerprints.count() * len(rules) // VARIANTS_PER_TASK + 1)
    return variants.repartition(tasks, "variant").mapInArrow(compare, "a long, b long").distinct()


def group_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """The near-duplicate group of every row of ``docs``.

    Returns per row its id, ``row_key``, ``fingerprint`` (a long), ``component_id``
    (the smallest id of its group) and ``keeper`` (the ``row_key`` of the group's first
    row by id).  Groups are connected by links of ``distance`` bits or fewer.

    * NULL texts and texts without words have fingerprint 0, and are grouped like others.
    * A text of fewer words than ``shingle`` is one shingle.
    * NULL ids come last; a group of such rows only has a NULL ``component_id``.
    * Repeated rows each keep their row and share a group.
    """
    udf = F.arrow_udf(lambda texts: pa.array([fingerprint(t, shingle) for t in texts.to_pylist()], pa.int64()), "long")
    rows = docs.select(F.col(id_col).alias("id"), row_key(F.col(id_col), F.col(text_col)).alias("row_key"),
                       udf(utf8(F.col(text_col))).alias("fingerprint")).checkpoint()
    first = F.min(F.struct(F.col("id").isNull().alias("without"), "id", "row_key")).alias("first")
    distinct = rows.groupBy("fingerprint").agg(first).checkpoint()
    roots = component_roots(fingerprint_links(distinct.select("fingerprint"), distance))
    rooted = (distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")).checkpoint())
    groups = rooted.groupBy("root").agg(F.min("first").alias("first"))
    labels = rooted.select("fingerprint", "root").join(groups.hint("rebalance"), "root").select(
        "fingerprint", F.col("first.id").alias("component_id"), F.col("first.row_key").alias("keeper"))
    return rows.join(labels.hint("rebalance"), "fingerprint").select(
        F.col("id").alias(id_col), "row_key", "fingerprint", "component_id", "keeper")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, the first by id, with all its columns."""
    key = free_name("row_key", docs)
    keepers = group_near_duplicates(docs, shingle, distance, id_col, text_col).select(F.col("keeper").alias(key)).distinct()
    return (docs.withColumn(key, row_key(F.col(id_col), F.col(text_col))).join(keepers, key, "left_semi")
            .dropDuplicates([key]).drop(key))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return group_near_duplicates(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
