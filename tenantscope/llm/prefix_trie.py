"""The trie of conversations that begin with the same turns.

Conversations branched from one another share their first turns.  Training on the trie
reads each shared turn once.  Most conversations share little, so a count-min
sketch first tells which prefixes occur once: these are complete where they
stand.  Only the others are shuffled and counted exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantscope.llm.common import WORD, bit_map, in_bit_map

#: Rows of the sketch, each with its own hash.
ROWS = 2
#: Cells in a row, at most: the sketch that goes to all tasks has one bit for each, 64 MB together.
MOST_CELLS = 1 << 28
ROOT = bytes(16)


def gather_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation with its ``turns`` (role, text) in order, from a table with one row per turn.

    Turns go by number, NULL first, then by role and text.  A NULL role or text is empty.
    Turns without a conversation are left out; repeated rows stay.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    return (turns.filter(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select(id_col, F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")))


def _chained(turns: pa.Array) -> pa.Array:
    """Digests of the first 0, 1, 2 ... turns of each conversation, from the digests of its turns."""
    paths = []
    for own in turns.to_pylist():
        path = [ROOT]
        for turn in own:
            path.append(hashlib.blake2b(path[-1] + turn, digest_size=16).digest())
        paths.append(path)
    return pa.array(paths, pa.list_(pa.binary()))


def _cells(paths: pa.Array, width: int) -> np.ndarray:
    """Cells of each prefix, one line per row of the sketch."""
    halves = np.frombuffer(b"".join(paths.flatten().to_pylist()), "<u8").reshape(-1, ROWS)
    return (halves & np.uint64(width - 1)).astype(np.int64).T + np.arange(ROWS)[:, None] * width


def shared_cells(paths: DataFrame, width: int) -> np.ndarray:
    """One bit per cell of the count-min sketch: whether it counts more than one.

    Each batch is counted before the shuffle, so a frequent prefix sends one row per batch.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, n = np.unique(_cells(batch.column(0), width), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(np.minimum(n, 2))], ["cell", "n"])

    counts = paths.select("path").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    return bit_map(counts.filter("n > 1"), ROWS * width)


def _maybe_shared(paths: pa.Array, bits: np.ndarray, width: int) -> pa.Array:
    """How many prefixes of each conversation others may have, too.  What follows one that nobody shares is not shared either."""
    alone = ~in_bit_map(_cells(paths, width).view(np.uint64), bits).all(axis=0)
    ends = np.cumsum(paths.value_lengths().to_numpy())
    starts = np.r_[0, ends[:-1]]
    places = np.where(alone, np.arange(len(alone)), len(alone))
    first = np.minimum(np.minimum.reduceat(places, starts), ends) if len(starts) else ends
    return pa.array(first - starts, pa.int64())


def _summed_below(nodes: DataFrame, sums: list[str], depth: int) -> DataFrame:
    """``nodes`` with the ``sums`` added up over each one's subtree.

    ``above`` has a node's ancestors 1, 2, 4 ... levels up.  Each step passes the sums on
    over twice the distance, so a deep trie takes few steps.
    """
    for step in range(depth.bit_length()):
        passed = (nodes.filter(F.size("above") > step).groupBy(F.col("above")[step].alias("node"))
                  .agg(*[F.sum(name).alias(f"more_{name}") for name in sums]))
        nodes = nodes.join(passed, "node", "left").select(
            "node", "above", *[(F.col(name) + F.coalesce(f"more_{name}", F.lit(0))).alias(name) for name in sums]).checkpoint()
    return nodes


def prefix_trie(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> tuple[DataFrame, DataFrame]:
    """All distinct beginnings of conversations as a trie, and where each conversation ends in it.

    ``conversations`` has one row per conversation, with an array of turns (role, text).

    The first table has one row per node:

    * ``node`` (a digest), ``depth`` (its number of turns), and ``id``, the smallest id of the conversations that begin so;
    * ``parent_id``, the ``id`` of the node above, NULL for the root;
    * ``n_convs``, the conversations that begin so, and ``n_ends``, those that end here;
    * ``n_children``, and ``n_leaves`` without children in the subtree, itself included;
    * ``saved_tokens``: words that need not be read again, over the subtree, as each
      node's last turn is read once and not by every conversation.

    The second has ``id`` and ``node`` for each conversation, and ``shared``, whether others may have that node.

    * A NULL role or text equals an empty one.  Conversations without turns end at the root.
    * Rows without an id or with a NULL instead of turns are left out.  A repeated id counts each time.
    * Without conversations there are no nodes.
    """
    digest = lambda t: F.unhex(F.md5(F.concat(F.octet_length(F.coalesce(t["role"], F.lit(""))).cast("string"), F.lit(":"),
                                              F.coalesce(t["role"], F.lit("")), F.coalesce(t["text"], F.lit("")))))
    chained = F.arrow_udf(_chained, "array<binary>")
    paths = (conversations.filter(F.col(id_col).isNotNull() & F.col(turns_col).isNotNull())
             .select(F.col(id_col).alias("id"), chained(F.transform(turns_col, digest)).alias("path"),
                     F.transform(turns_col, lambda t: F.regexp_count(F.coalesce(t["text"], F.lit("")), F.lit(WORD))).alias("words")).checkpoint())
    prefixes = paths.agg(F.coalesce(F.sum(F.size("path")), F.lit(0))).first()[0]
    width = min(MOST_CELLS, 1 << max(6, (4 * prefixes).bit_length()))
    bits = paths.sparkSession.sparkContext.broadcast(shared_cells(paths, width))
    count_shared = F.arrow_udf(lambda found: _maybe_shared(found, bits.value, width), "long")
    paths = paths.withColumn("n_shared", count_shared("path").cast("int")).checkpoint()

    # Prefixes that may be shared: counted by digest.
    above = lambda d: F.transform(F.filter(F.array(*[F.lit(1 << k) for k in range(31)]), lambda up: up <= d), lambda up: F.get("path", d - up))
    steps = F.transform(F.sequence(F.lit(0), F.col("n_shared") - 1), lambda d: F.struct(
        F.get("path", d).alias("node"), d.alias("depth"), above(d).alias("above"),
        F.coalesce(F.get("words", d - 1), F.lit(0)).alias("words"), (d == F.size("words")).cast("int").alias("ends")))
    nodes = (paths.filter("n_shared > 0").select("id", F.inline(steps)).groupBy("node").agg(
        F.min("id").alias("id"), F.count("*").alias("n_convs"), F.sum("ends").alias("n_ends"), F.first("depth").alias("depth"),
        F.first("above").alias("above"), F.first("words").alias("words")).checkpoint())

    # What hangs on them: other such prefixes, and conversations that go on alone.
    alone = paths.filter("n_shared <= size(words)").withColumn("parent", F.get("path", F.col("n_shared") - 1))
    tails = alone.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("tails"))
    inner = nodes.filter("depth > 0").groupBy(F.col("above")[0].alias("node")).agg(F.count("*").alias("inner"))
    counted = (nodes.join(tails, "node", "left").join(inner, "node", "left").fillna(0, ["tails", "inner"])
               .withColumn("n_children", F.col("tails") + F.col("inner"))
               .withColumn("n_leaves", F.col("tails") + (F.col("n_children") == 0).cast("long"))
               .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("words")).checkpoint())
    depth = nodes.agg(F.coalesce(F.max("depth"), F.lit(0))).first()[0]
    sums = _summed_below(counted.select("node", "above", "n_leaves", "saved_tokens"), ["n_leaves", "saved_tokens"], depth)

    # A node with very many children meets them in a join with an exchange on either side, which Spark can split.
    names = nodes.select(F.col("node").alias("parent"), F.col("id").alias("parent_id")).hint("rebalance")
    columns = ["node", "id", "depth", "parent_id", "n_convs", "n_ends", "n_children", "n_leaves", "saved_tokens"]
    shared = (counted.drop("n_leaves", "saved_tokens").join(sums.drop("above"), "node").withColumn("parent", F.get("above", F.lit(0)))
              .join(names, "parent", "left").select(columns))
    tail = F.transform(F.sequence("n_shared", F.size("words")), lambda d: F.struct(
        F.get("path", d).alias("node"), d.alias("depth"), F.when(d == F.col("n_shared"), F.col("parent_id")).otherwise(F.col("id")).alias("parent_id"),
        F.lit(1).cast("long").alias("n_convs"), (d == F.size("words")).cast("long").alias("n_ends"),
        (d < F.size("words")).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens")))
    single = alone.join(names, "parent", "left").select("id", F.inline(tail)).select(columns)
    ends = paths.select("id", F.element_at("path", -1).alias("node"), (F.col("n_shared") > F.size("words")).alias("shared"))
    return shared.unionByName(single), ends


def digests_of_ends(ends: DataFrame, ids_at_once: int = 1 << 16) -> DataFrame:
    """``node`` and ``ends_sha256``: SHA-256 of the ids that end at it, in numeric order and joined by commas.

    ``ends`` has ``node`` and a whole number ``id``.  Ids are first joined in ranges of ``ids_at_once``.
    The ranges of a node then pass through one hash in order, so no node is held whole.
    """
    ranges = (ends.groupBy("node", F.expr(f"id div {ids_at_once}").alias("range"), (F.col("id") < 0).alias("negative"))
              .agg(F.array_join(F.sort_array(F.collect_list("id")), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            for own, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if own == node:
                    running.update(b"," + ids.encode())
                else:
                    done.append((node, running))
                    node, running = own, hashlib.sha256(ids.encode())
            yield _hashed(done)
        yield _hashed([(node, running)])

    return (ranges.repartition("node").sortWithinPartitions("node", F.desc("negative"), "range").select("node", "ids")
            .mapInArrow(digest, "node binary, ends_sha256 string"))


def _hashed(done: list[tuple]) -> pa.RecordBatch:
    known = [(node, running.hexdigest()) for node, running in done if running is not None]
    return pa.RecordBatch.from_arrays([pa.array([node for node, _ in known], pa.binary()), pa.array([text for _, text in known], pa.string())],
                                      ["node", "ends_sha256"])
