"""Find passages of benchmark items in training documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantscope.llm.common import PLAIN_BYTES, equal_start, free_name, row_key, utf8

#: Bits of the map of item fingerprints that every task holds: 2 MB, however large the benchmark.
MAP_BITS = 1 << 24
FOUND = "struct<n_words:bigint,grams:array<struct<gram:bigint,at:int,words:string,before:array<string>,after:array<string>>>>"
FOUND_ARROW = pa.struct([("n_words", pa.int64()), ("grams", pa.list_(pa.struct([
    ("gram", pa.int64()), ("at", pa.int32()), ("words", pa.string()),
    ("before", pa.list_(pa.string())), ("after", pa.list_(pa.string()))])))])


def gram_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words; runs of different size differ."""
    n = len(word_hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, size, np.uint64)
    for offset in range(size):
        total *= np.uint64(0x9E3779B97F4A7C15)
        total += word_hashes[offset:offset + n]
    total ^= total >> np.uint64(31)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    return total ^ (total >> np.uint64(32))


def winnow(grams: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest hash in each run of ``window`` hashes, the first of equals."""
    if len(grams) < window:
        return np.empty(0, np.int64)
    smallest = np.lib.stride_tricks.sliding_window_view(grams, window).argmin(axis=1)
    return np.unique(smallest + np.arange(len(smallest)))


def fingerprints(text: bytes, span: int, gram: int, short: tuple[int, ...] = (), wanted: np.ndarray | None = None) -> dict:
    """Number of words, and the winnowed grams with the words around them.

    Without ``wanted`` the text is an item: one of under ``span`` words is a
    single gram.  With it the text is a document: grams outside the map are left
    out, and every run of the lengths in ``short`` is looked up as well.
    """
    words = text.translate(PLAIN_BYTES).split()
    n = len(words)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, n)
    places: list[tuple[int, int, int]] = []
    if wanted is None and 0 < n < span:
        places = [(int(gram_hashes(hashes, n)[0]), 0, n)]
    else:
        grams = gram_hashes(hashes, gram)
        if wanted is None:
            places = [(int(grams[i]), int(i), gram) for i in winnow(grams, span - gram + 1)]
        elif (known := _in_map(grams, wanted)).any():
            places = [(int(grams[i]), int(i), gram) for i in winnow(grams, span - gram + 1) if known[i]]
    for size in short:
        grams = gram_hashes(hashes, size)
        places += [(int(grams[i]), int(i), size) for i in np.flatnonzero(_in_map(grams, wanted))]
    reach = span - gram
    rows = []
    for value, at, size in places:
        rows.append({"gram": value - (value >> 63 << 64), "at": at, "words": b" ".join(words[at:at + size]).decode(),
                     "before": [w.decode() for w in words[max(0, at - reach):at][::-1]],
                     "after": [w.decode() for w in words[at + size:at + size + reach]]})
    return {"n_words": n, "grams": rows}


def _in_map(grams: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    bit = grams & np.uint64(MAP_BITS - 1)
    return (wanted[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def item_map(item_grams: DataFrame) -> np.ndarray:
    """One bit per gram of the items; at most MAP_BITS / 64 numbers reach the driver."""
    bit = F.col("gram").bitwiseAND(MAP_BITS - 1)
    rows = (item_grams.groupBy(F.shiftright(bit, 6).alias("at"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(gram & {MAP_BITS - 1} & 63 as int))")).alias("bits")).toPandas())
    wanted = np.zeros(MAP_BITS // 64, np.int64)
    wanted[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return wanted.view(np.uint64)


def find_overlaps(docs: DataFrame, items: DataFrame, span: int = 10, gram: int = 5, id_col: str = "doc_id",
                  text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Words of each document that lie in a passage of ``span`` words shared with an item.

    Returns one row per row of ``docs``: the id, ``row_key`` (see ``row_key`` in
    common), ``n_words``, ``n_hit`` (words in shared passages), ``item_ids`` (as
    sorted strings) and ``spans`` (start and end word of each passage found).

    Words are runs of letters and digits, A-Z lower-cased, bytes above ASCII
    included.  An item of fewer words than ``span`` counts where it occurs whole.

    Both sides keep the smallest hash of ``gram``-word runs per window, so every
    shared passage of ``span`` words has a gram in common.  A fixed-size bit map
    of the items' grams drops most others before the join; the words around each
    joined gram then decide.

    * NULL texts have no words, so they neither hit nor are hit.
    * Repeated rows each keep their row.  Items with a repeated id count once,
      those with a NULL id mark words but are not listed.
    """
    spark = docs.sparkSession
    find_item = F.arrow_udf(lambda texts: pa.array([fingerprints(t, span, gram) for t in texts.to_pylist()], FOUND_ARROW), FOUND)
    item_grams = (items.select(F.col(item_id_col).cast("string").alias("item_id"), find_item(utf8(F.col(item_text_col))).alias("found"))
                  .select("item_id", F.least(F.col("found.n_words"), F.lit(span)).alias("needed"), F.inline("found.grams"))
                  .drop("at").distinct().checkpoint())
    short = tuple(sorted(r.needed for r in item_grams.filter(F.col("needed") < span).select("needed").distinct().collect()))
    wanted = spark.sparkContext.broadcast(item_map(item_grams))
    find_doc = F.arrow_udf(lambda texts: pa.array([fingerprints(t, span, gram, short, wanted.value) for t in texts.to_pylist()],
                                                  FOUND_ARROW), FOUND)
    # What is left of the documents is small, and every later step reads it.
    rows = docs.select(F.col(id_col).alias("id"), row_key(F.col(id_col), F.col(text_col)).alias("row_key"),
                       find_doc(utf8(F.col(text_col))).alias("found")).checkpoint()
    matches = (rows.select("row_key", F.inline("found.grams")).alias("d")
               .join(item_grams.alias("i"), (F.col("d.gram") == F.col("i.gram")) & (F.col("d.words") == F.col("i.words")))
               .select("row_key", "item_id", "needed", "at", F.size(F.split("d.words", " ")).alias("size"),
                       equal_start(F.col("d.before"), F.col("i.before")).alias("left"),
                       equal_start(F.col("d.after"), F.col("i.after")).alias("right"))
               .filter("left + size + right >= needed")
               .select("row_key", "item_id", F.struct((F.col("at") - F.col("left")).alias("start"),
                                                      (F.col("at") + F.col("size") + F.col("right")).alias("end")).alias("span")))
    hits = matches.groupBy("row_key").agg(F.array_sort(F.collect_set("span")).alias("spans"),
                                          F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")), lambda seen, s: F.struct(
        F.greatest(seen["end"], s["end"]).alias("end"),
        (seen["words"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], seen["end"]))).alias("words")),
        lambda seen: seen["words"])
    none = F.array()
    return (rows.select("id", "row_key", F.col("found.n_words").alias("n_words")).join(hits, "row_key", "left")
            .select(F.col("id").alias(id_col), "row_key", "n_words", F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("item_ids", none.cast("array<string>")).alias("item_ids"),
                    F.coalesce("spans", none.cast("array<struct<start:int,end:int>>")).alias("spans")))


def drop_contaminated(docs: DataFrame, items: DataFrame, span: int = 10, id_col: str = "doc_id",
                      text_col: str = "text", least_words: int = 8, item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that share no passage of ``span`` words with an item, unchanged.

    Items of fewer than ``least_words`` words are left out: such phrases turn up in any text.
    """
    items = items.filter(F.regexp_count(item_text_col, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")) >= least_words)
    key = free_name("row_key", docs)
    hit = find_overlaps(docs, items, span, id_col=id_col, text_col=text_col, item_text_col=item_text_col).filter("n_hit > 0").select(F.col("row_key").alias(key))
    return docs.withColumn(key, row_key(F.col(id_col), F.col(text_col))).join(hit, key, "left_anti").drop(key)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row of ``documents``: words, words shared with ``benchmark`` items in runs of ten, and the items."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet").select("item_id", "text")
    return find_overlaps(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
