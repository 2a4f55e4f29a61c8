"""Group texts that share most of their word n-grams, by a similarity join on their rarest ones.

A text is the set of its n-grams.  Few texts are like another one, so the join goes
from coarse to fine:

1. Of each set a part is compared: its n-grams with the smallest hashes.  Sets of which
   too few are found in other sets have no partner.
2. The n-grams of the remaining sets are ordered by frequency, rarest first.  Similar sets share
   one of their first n-grams, which brings them into one cluster.
3. An index of a cluster's n-grams tells what each of its sets shares with the others.

No step leaves out a pair that is similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantscope.llm.common import bit_map, in_bit_map, utf8
from tenantscope.llm.components import component_roots

#: Bytes of text whose n-grams one task compares, about.
BYTES_PER_TASK = 100 << 20
#: Bits of the map of sets that may have a partner, at most: 64 MB in every task.
MOST_BITS = 1 << 29
SET = "struct<n:bigint,digest:binary,grams:array<bigint>>"
SET_ARROW = pa.struct([("n", pa.int64()), ("digest", pa.binary()), ("grams", pa.list_(pa.int64()))])


def gram_set(text: bytes, size: int) -> np.ndarray:
    """Hashes of the text's distinct runs of ``size`` words, in order; fewer words are one run."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    runs = zip(*(words[i:] for i in range(size)), strict=False) if len(words) > size else [words]
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs)), np.uint64))


def set_digest(grams: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(grams.tobytes())


def set_number(digest: bytes) -> int:
    """The set's number in the first comparison.  Two sets with one number are at worst compared in vain."""
    return int.from_bytes(digest[:8], "little", signed=True)


def needed(n: int, percent: int) -> int:
    """N-grams that a set of ``n`` has to share with any partner."""
    return -(-percent * n // 100)


def sample_grams(texts: list[bytes], size: int, percent: int) -> tuple[np.ndarray, ...]:
    """What the first comparison needs of these texts: columns gram, number, found and least.

    Of two similar sets, with ``s`` n-grams in common, all but ``s - k`` of either's
    smallest hashes hold ``k`` common ones.  With ``k`` a tenth of the set,
    that is about three tenths of it to look at, of which ``least`` must be in other sets.

    An n-gram found in many of these texts is sent for two of them.  The others are told
    at once, in the row that each set has for itself (with ``least`` > 0).
    """
    tenth = lambda n: max(1, n // 10)
    parts, numbers, least = [], [], []
    for digest, grams in {set_digest(grams): grams for grams in (gram_set(text, size) for text in texts) if len(grams)}.items():
        n = len(grams)
        parts.append(grams[:n - needed(n, percent) + tenth(n)])
        numbers.append(set_number(digest))
        least.append(tenth(needed(n, percent)))
    if not parts:
        return (np.empty(0, np.int64),) * 4
    numbers, own = np.array(numbers), np.repeat(np.arange(len(parts)), [len(part) for part in parts])
    grams = np.concatenate(parts)
    order = np.argsort(grams, kind="stable")
    grams, own = grams[order], own[order]
    third = np.zeros(len(grams), bool)
    third[2:] = grams[2:] == grams[:-2]
    found = np.r_[np.zeros(int((~third).sum()), np.int64), np.bincount(own[third], minlength=len(parts))]
    return (np.r_[grams[~third].view(np.int64), numbers], np.r_[numbers[own[~third]], numbers], found,
            np.r_[np.zeros(int((~third).sum()), np.int64), least])


def found_elsewhere(grams: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each set with n-grams that other sets have too: its number and how many."""
    order = np.lexsort((numbers, grams))
    grams, numbers = grams[order], numbers[order]
    first = np.r_[True, (grams[1:] != grams[:-1]) | (numbers[1:] != numbers[:-1])][:len(grams)]
    grams, numbers = grams[first], numbers[first]
    same = grams[1:] == grams[:-1]
    return np.unique(numbers[np.r_[False, same] | np.r_[same, False]][:len(grams)] if len(grams) else numbers, return_counts=True)


def sets_with_partners(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Numbers of the sets that may have a partner, all that do included.  ``texts`` has one column of bytes."""
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in sample_grams(batch.column(0).to_pylist(), size, percent)],
                                             ["gram", "number", "found", "least"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampled = []
        for batch in batches:
            gram, number, found, least = (column.to_numpy() for column in batch.columns)
            own = least > 0
            yield pa.RecordBatch.from_arrays([pa.array(c[own]) for c in (number, found, least)], ["number", "found", "least"])
            sampled.append((gram[~own], number[~own]))
        if sampled:
            numbers, counts = found_elsewhere(*(np.concatenate(part) for part in zip(*sampled, strict=True)))
            yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(counts), pa.array(np.zeros_like(counts))], ["number", "found", "least"])

    total = texts.agg(F.sum(F.octet_length(texts.columns[0]))).first()[0] or 0
    tasks = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // BYTES_PER_TASK + 1)
    return (texts.mapInArrow(sample, "gram long, number long, found long, least long").repartition(tasks, "gram")
            .mapInArrow(compare, "number long, found long, least long")
            .groupBy("number").agg(F.sum("found").alias("found"), F.max("least").alias("least")).filter("found >= least").select("number"))


def connecting_links(sets: list[np.ndarray], sizes: list[int], percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets, by place in the list; fewer than there are sets.

    An index says which sets hold an n-gram, so one count over it gives what a set shares
    with every other one.  A set that is reached leaves the search, and from time to time the index.
    """
    sizes, lengths = np.array(sizes), np.array([len(s) for s in sets])
    _, grams = np.unique(np.concatenate(sets), return_inverse=True)
    owners, own = np.repeat(np.arange(len(sets)), lengths), np.split(grams, np.cumsum(lengths)[:-1])
    waiting, indexed = np.ones(len(sets), bool), np.empty(0, int)
    links, reached = [], []
    while waiting.any():
        left = np.flatnonzero(waiting)
        if not len(indexed) or 2 * len(left) < len(indexed):
            indexed, held = left, np.flatnonzero(waiting[owners])
            held = held[np.argsort(grams[held], kind="stable")]
            holders = np.searchsorted(indexed, owners[held])
            starts = np.searchsorted(grams[held], np.arange(grams.max(initial=-1) + 2))
        if not reached:
            reached.append(int(left[0]))
            waiting[left[0]] = False
        one = reached.pop()
        spans = zip(starts[own[one]].tolist(), starts[own[one] + 1].tolist(), strict=True)
        shared = np.bincount(np.concatenate([holders[start:end] for start, end in spans]), minlength=len(indexed))
        found = indexed[waiting[indexed] & ((100 + percent) * shared >= percent * (sizes[one] + sizes[indexed]))]
        waiting[found] = False
        links += [(one, other) for other in found.tolist()]
        reached += found.tolist()
    return links


def _links(members: DataFrame, percent: int, *unit: str) -> DataFrame:
    """Links ``a``, ``b`` that connect similar sets of each unit."""
    def search(table: pa.Table) -> pa.Table:
        numbers, first = np.unique(table["set"].to_numpy(), return_index=True)
        table = table.take(first)
        grams = table["grams"].combine_chunks()
        sets = np.split(grams.flatten().to_numpy(), np.cumsum(grams.value_lengths().to_numpy())[:-1])
        links = np.array(connecting_links(sets, table["n"].to_pylist(), percent), np.int64).reshape(-1, 2)
        return pa.table({"a": numbers[links[:, 0]], "b": numbers[links[:, 1]]})

    return members.select(*unit, "set", "n", "grams").groupBy(*unit).applyInArrow(search, "a long, b long")


def similar_sets(sets: DataFrame, percent: int, grams_at_once: int) -> DataFrame:
    """``node`` and ``root`` for all sets with a partner.  ``sets`` has distinct sets: ``set`` (a number), ``n`` and ``grams``.

    A cluster of over ``grams_at_once`` n-grams is dealt into blocks, which meet in the set with the fewest n-grams
    of its own.  What is then not connected with most of the cluster is compared with all of it, block by block.
    """
    grams = sets.select("set", "n", F.explode("grams").alias("gram"))
    frequency = grams.groupBy("gram").agg(F.count("*").alias("frequency")).filter("frequency > 1")
    ordered = (grams.join(frequency.hint("rebalance"), "gram").groupBy("set", "n")
               .agg(F.sort_array(F.collect_list(F.struct("frequency", "gram"))).alias("ordered"))
               .withColumn("needed", F.expr(f"({percent} * n + 99) div 100")).filter(F.size("ordered") >= F.col("needed"))
               .select("set", "n", "needed", F.col("ordered.gram").alias("grams")).checkpoint())
    # An n-gram of one set only is in no other one, so what is left of the first n-grams is enough.
    firsts = ordered.select("set", F.explode(F.slice("grams", 1, (F.size("grams") - F.col("needed") + 1).cast("int"))).alias("gram"))
    met = firsts.join(firsts.groupBy("gram").agg(F.min("set").alias("first")).hint("rebalance"), "gram").select("set", "first")
    clusters = component_roots(met).select(F.col("node").alias("set"), F.col("root").alias("cluster"))
    members = ordered.join(clusters, "set").checkpoint()
    clusters = members.groupBy("cluster").agg(
        F.sum(F.size("grams")).alias("total"), F.min("n").alias("smallest"), F.min(F.struct(F.col("n") - F.size("grams"), "set")).getField("set").alias("centre"))
    clusters = clusters.withColumn("blocks", F.expr(f"(total - 1) div {grams_at_once} + 1"))
    members = members.join(clusters.hint("rebalance"), "cluster").withColumn("block", F.pmod(F.xxhash64("set"), F.col("blocks"))).checkpoint()

    centres = members.filter("blocks > 1 and set = centre").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    links = _links(members.unionByName(centres), percent, "cluster", "block").checkpoint()

    large = members.filter("blocks > 1")
    roots = component_roots(links)
    if large.isEmpty():
        return roots
    placed = large.join(roots, F.col("set") == F.col("node"), "left").withColumn("root", F.coalesce("root", "set"))
    main = placed.groupBy("cluster", "root").count().groupBy("cluster").agg(F.max_by("root", F.struct("count", "root")).alias("main"))
    # A set with too few shared n-grams for even the smallest of the cluster has no partner.
    apart = (placed.join(main.hint("rebalance"), "cluster").filter(f"root <> main and {100 + percent} * size(grams) >= {percent} * (n + smallest)")
             .select(*large.columns).checkpoint())
    asking = apart.groupBy("cluster").agg(F.expr(f"(sum(size(grams)) - 1) div {grams_at_once} + 1").alias("questions")).hint("rebalance")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    units = (large.join(asking, "cluster").withColumn("question", every("questions")).drop("questions").unionByName(
        apart.join(asking, "cluster").withColumn("question", F.pmod(F.xxhash64("set"), F.col("questions"))).drop("questions").withColumn("block", every("blocks"))))
    return component_roots(roots.select("node", "root").union(_links(units, percent, "cluster", "block", "question")))


def group_similar_texts(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text",
                        grams_at_once: int = 1 << 20) -> DataFrame:
    """The group of every row of ``docs``, linked by shared runs of words.

    Two texts are linked if they share ``percent`` of all distinct runs of ``words`` words that
    either has.  Words are split at ASCII white space, with A-Z lower-cased.

    Returns per row its id, ``n_grams`` (its distinct runs) and ``component_id``, the
    smallest id that links lead to, its own included.

    * A text of fewer words is one run.
    * NULL texts and texts without words are linked with nothing.
    * Repeated rows share a group.  NULL ids come last; a group of such rows only has a NULL ``component_id``.
    """
    texts = docs.select(utf8(F.col(text_col)).alias("text"))
    numbers = sets_with_partners(texts, words, percent).checkpoint()
    bits = min(MOST_BITS, 1 << max(6, (16 * numbers.count()).bit_length()))
    known = docs.sparkSession.sparkContext.broadcast(bit_map(numbers, bits))

    def read(found: pa.Array) -> pa.Array:
        rows = []
        for text in found.to_pylist():
            grams = gram_set(text, words)
            digest = set_digest(grams)
            wanted = len(grams) and in_bit_map(np.array([set_number(digest)]).view(np.uint64), known.value)[0]
            rows.append({"n": len(grams), "digest": digest, "grams": grams.view(np.int64) if wanted else None})
        return pa.array(rows, SET_ARROW)

    rows = docs.select(F.col(id_col).alias("id"), F.arrow_udf(read, SET)(utf8(F.col(text_col))).alias("found")).select("id", "found.*").checkpoint()
    sets = (rows.filter("grams is not null").groupBy("digest").agg(F.first("n").alias("n"), F.first("grams").alias("grams"))
            .withColumn("set", F.monotonically_increasing_id()).checkpoint())
    roots = similar_sets(sets, percent, grams_at_once)
    linked = sets.select("digest", "set").join(roots, F.col("set") == F.col("node")).select("digest", "root")
    first = (rows.filter("n > 0").groupBy("digest").agg(F.min("id").alias("first")).join(linked, "digest", "left")).checkpoint()
    groups = first.filter("root is not null").groupBy("root").agg(F.min("first").alias("group"))
    labels = first.join(groups.hint("rebalance"), "root", "left").select("digest", F.coalesce("group", "first").alias("component_id"))
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
    return rows.select("id", "n", "digest").join(labels.hint("rebalance"), "digest", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_grams"), component.alias("component_id"))


def similar_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct five-word runs and group of every row of ``documents``, linked at 80% of shared runs."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return group_similar_texts(docs).withColumnRenamed("n_grams", "n_shingles")
