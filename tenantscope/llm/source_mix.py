"""Mix sources to target weights along a low-discrepancy schedule.

Everything here is a DataFrame expression.  Word counts are taken once and
checkpointed; all later steps work on those small rows, not on the texts.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantscope.llm.common import WHITE_SPACE, WORD, free_name

#: Points of the schedule are integers below UNIT, fine enough for a source with a tiny share; STEP is UNIT over the golden ratio.
UNIT = 1 << 62
STEP = (isqrt(5 * UNIT * UNIT) - UNIT) // 2
#: The points' range is cut into CELLS equal cells, to find a point's source with an equi-join.
CELLS = 1 << 10
#: Up to so many sources, a table of their cells (some MB) goes to all tasks.
MANY_SOURCES = 100_000
#: Slots are made and ranked in runs of this length, documents shuffled in this many parts per source.
RUN, PARTS = 1 << 16, 1 << 12


def source_targets(sized: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words that the mix should take of each source; one row per source.

    Sources in code-point order, NULL last, weigh ``weights`` in turn.  Together
    they get ``share`` times all words, but none more than ``most`` times its own;
    what is over goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    full_first = Window.orderBy("fill", "place")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("place") % len(weights) + 1).cast("int"))
    ranked = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("place", F.row_number().over(by_name) - 1)
              .withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
              .withColumn("fill", F.col("cap") / F.col("weight")))
    # In order of the level at which they fill up: the level that uses up the rest
    # of the budget, were all earlier sources full and this and all later ones not.
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    after = full_first.rowsBetween(0, Window.unboundedFollowing)
    everyone = Window.partitionBy()
    level = ((share * F.sum("source_size").over(everyone) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    return (ranked.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("fill"), F.col("level"))).over(everyone))
            .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
            .select("source", "place", "source_size", "target"))


def _point(slot: Column) -> Column:
    """``slot`` x STEP mod UNIT, multiplied in halves of 31 bits, so that no product exceeds a long."""
    half = 1 << 31
    low, high = slot.bitwiseAND(half - 1), F.shiftright(slot, 31)
    return ((high * (STEP % half) + low * (STEP // half)) % half * half + low * (STEP % half)) % UNIT


def point_owners(targets: DataFrame, block_words: int) -> DataFrame:
    """The sources that have words, with their ``blocks``, and the stretch of points, ``from`` up to ``upto``, that each owns."""
    everyone = Window.orderBy("place")
    blocks = F.ceil(F.col("source_size") / block_words)
    return (targets.filter("source_size > 0").withColumn("blocks", blocks)
            .withColumn("slots", F.col("target") / F.col("source_size") * F.col("blocks"))
            .withColumn("total", F.sum("slots").over(Window.partitionBy()))
            .withColumn("upto", F.round(F.sum("slots").over(everyone) / F.col("total") * UNIT).cast("long"))
            .withColumn("from", F.coalesce(F.lag("upto").over(everyone), F.lit(0)))
            .filter("from < upto"))


def _schedule(targets: DataFrame, block_words: int, most: float) -> DataFrame:
    """Slots of the mix in order, each with its source's ``place`` and the number of the block to read.

    Slot i gets point i x STEP mod UNIT.  A source owns a stretch of the points
    in proportion to its slots, so it turns up at even distances.

    The joins name their strategy: Spark judges the size of a side by the few
    rows from which it is unfolded, and would send all slots to every task.
    """
    owners = point_owners(targets, block_words)
    cell = UNIT // CELLS
    cells = owners.select("place", "blocks", "from", "upto", F.explode(F.sequence(
        F.expr(f"`from` div {cell}"), F.expr(f"(upto - 1) div {cell}"))).alias("cell"))
    cells = F.broadcast(cells) if targets.count() <= MANY_SOURCES else cells.hint("merge")
    runs = (owners.agg(F.ceil(F.sum("slots")).alias("n")).filter("n > 0")
            .select("n", F.explode(F.sequence(F.lit(0), F.expr(f"(n - 1) div {RUN}"))).alias("run")).hint("rebalance", "run"))
    slots = (runs.select("run", F.explode(F.sequence(F.col("run") * RUN, F.least(F.col("n"), (F.col("run") + 1) * RUN) - 1)).alias("slot"))
             .withColumn("point", _point(F.col("slot"))).withColumn("cell", F.expr(f"point div {cell}"))
             .join(cells, "cell").filter("`from` <= point AND point < upto"))
    # A source's rank runs on from one run of slots to the next.
    counts = slots.groupBy("place", "run").count().select("place", "run", (F.sum("count").over(
        Window.partitionBy("place").orderBy("run")) - F.col("count")).alias("earlier"))
    rank = F.row_number().over(Window.partitionBy("place", "run").orderBy("slot")) - 1 + F.col("earlier")
    return (slots.join(counts.hint("merge"), ["place", "run"]).withColumn("rank", rank).filter(F.col("rank") < most * F.col("blocks"))
            .select("slot", "place", (F.col("rank") % F.col("blocks")).alias("block")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                block_words: int = 32, seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """The mix as a schedule, and the documents that it draws on.

    Documents of a source are shuffled and cut into blocks of ``block_words``
    words.  Slots are dealt to the sources evenly by target (see
    ``source_targets``); each reads its source's next block, beginning again
    after the last.

    Returns two tables:

    * the schedule, one row per piece of a document: ``slot``, ``place`` and
      ``start`` (which name the document), ``skip`` (words before the piece) and
      ``words``;
    * one row per row of ``docs``: id, source, ``size`` in words, ``order`` (a
      seeded hash), ``place``, ``start``, ``source_size`` and ``target``.

    A source's words come within a few blocks of its target, and no block is read
    more than ``most`` times.  The result depends on the rows and ``seed`` only.

    NULL texts have no words and are never read.  A NULL source is a source of its
    own.  Repeated rows and NULL ids are documents of their own.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"),
                        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("order")).checkpoint()
    targets = source_targets(sized, weights, share, most).checkpoint()
    # Running sums in two steps, within a part and over the parts, so that no task orders a whole source.
    part = F.pmod(F.shiftright("order", 40), F.lit(PARTS))
    placed = (sized.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
              .withColumn("part", part))
    parts = placed.groupBy("place", "part").agg(F.sum("size").alias("words")).select("place", "part", (F.sum("words").over(
        Window.partitionBy("place").orderBy("part")) - F.col("words")).alias("earlier"))
    within = F.sum("size").over(Window.partitionBy("place", "part").orderBy("order", "id", "size")
                                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (placed.withColumn("within", within - F.col("size")).join(parts, ["place", "part"])
              .withColumn("start", F.col("within") + F.col("earlier")).drop("part", "within", "earlier"))
    pieces = (placed.filter("size > 0").select("place", "start", "size", F.explode(F.sequence(
        F.expr(f"start div {block_words}"), F.expr(f"(start + size - 1) div {block_words}"))).alias("block"))
        .withColumn("first", F.greatest("start", F.col("block") * block_words))
        .withColumn("words", F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words) - F.col("first"))
        .select("place", "block", "start", (F.col("first") - F.col("start")).alias("skip"), "words"))
    schedule = _schedule(targets, block_words, most).join(pieces.hint("merge"), ["place", "block"])
    return schedule.select("slot", "place", "start", "skip", "words"), placed


def mix_totals(docs: DataFrame, **options) -> DataFrame:
    """``mix_sources`` summed up: per row of ``docs`` the words ``taken``, the ``first_slot`` that reads it,
    and the ``pieces`` taken (``slot``, ``skip``, ``words``), with the document's ``start`` among those of its source."""
    schedule, placed = mix_sources(docs, **options)
    taken = schedule.groupBy("place", "start").agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"),
                                                   F.collect_list(F.struct("slot", "skip", "words")).alias("pieces"))
    read = F.col("size") > 0  # an empty document shares its start with the next one
    return placed.join(taken, ["place", "start"], "left").select(
        "id", "source", "order", "size", "source_size", "target",
        F.when(read, F.coalesce("taken", F.lit(0))).otherwise(0).alias("taken"), F.when(read, F.col("first_slot")).alias("first_slot"),
        F.when(read, F.col("pieces")).alias("pieces"), "start")


def _with_mix(docs: DataFrame, added: list[str], **options) -> DataFrame:
    """The rows of ``docs`` with these columns of ``mix_totals``; columns of these names are replaced."""
    id_col, text_col, seed = options.get("id_col", "doc_id"), options.get("text_col", "text"), options.setdefault("seed", 17)
    order, copy = free_name("mix_order", docs), free_name("mix_copy", docs)
    # Rows equal in id and text are told apart by number, so that each finds one partner.
    totals = (mix_totals(docs, **options).withColumn(copy, F.row_number().over(Window.partitionBy("order").orderBy("id", "size")))
              .select(F.col("order").alias(order), copy, F.struct(*added).alias(free_name("mix", docs))))
    numbered = (docs.withColumn(order, F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)))
                .withColumn(copy, F.row_number().over(Window.partitionBy(order).orderBy(id_col))))
    return numbered.join(totals, [order, copy]).select(
        *[F.col(f"`{c}`") for c in docs.columns if c.lower() not in added], f"{free_name('mix', docs)}.*")


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` with what the mix takes of them: ``size``, ``source_size``, ``target``, ``taken``, ``first_slot``.

    Sorted by ``first_slot``, the documents come in the order in which the mix
    first reads them.  Columns of these names are replaced.
    """
    return _with_mix(docs, ["size", "source_size", "target", "taken", "first_slot"], **options)


def mix_texts(docs: DataFrame, block_words: int = 512, **options) -> DataFrame:
    """The mix itself: sorted by ``slot`` and ``part``, its rows are the text to train on.

    Returns ``slot``, ``part`` (the order within a slot, where a block holds more than one document), the id and
    source, ``words`` and ``text``.  A piece of text keeps its white space.  A document that the mix reads
    twice comes in two slots.  Documents without words, or that are not read, have no row.
    """
    id_col, text_col, source_col = (options.get(f"{name}_col", default) for name, default in (("id", "doc_id"), ("text", "text"), ("source", "source")))
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(source_col).alias("source"))
    taken = _with_mix(plain, ["pieces", "start"], block_words=block_words, **options | {"id_col": "id", "text_col": "text", "source_col": "source"})
    words = F.regexp_extract_all("text", F.lit(f"{WHITE_SPACE[:-1]}*{WORD}"), F.lit(0))
    cut = lambda own: F.transform("pieces", lambda p: F.struct(
        p["slot"].alias("slot"), F.col("start").alias("part"), p["words"].alias("words"),
        F.array_join(F.slice(own, (p["skip"] + 1).cast("int"), p["words"].cast("int")), "").alias("text")))
    # Within the outer transform, a text is split once for all its pieces.
    pieces = F.transform(F.array(words), cut)[0]
    return (taken.filter(F.size("pieces") > 0).select("id", "source", F.explode(pieces).alias("piece"))
            .select("piece.slot", "piece.part", F.col("id").alias(id_col), F.col("source").alias(source_col), "piece.words", F.col("piece.text").alias(text_col)))


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row of ``documents``: its size, its source's size and target, and the words that the mix takes of it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix_totals(docs).select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")
