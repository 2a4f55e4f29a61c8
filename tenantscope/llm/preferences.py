"""Format pairs of a chosen and a rejected conversation for preference training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantscope.llm.common import equal_start

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    """The text with its own control marks defused.

    A backslash goes between ``<`` and ``|``, one more where some are there
    already, so taking one away restores the text.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def format_preferences(turns: DataFrame, pair_col: str = "conv_id", side_col: str = "side", turn_col: str = "turn",
                       role_col: str = "role", text_col: str = "text", trained_role: str = "assistant") -> DataFrame:
    """One row per pair: the ``prompt`` that both sides share, and the masked completions ``chosen`` and ``rejected``.

    ``turns`` has one row per turn; its side is "chosen" or "rejected".  The prompt
    renders the longest run of first turns with equal role and text.  What follows is a list of
    segments (``text``, ``trained``): joined they are the completion, and the loss
    counts the trained ones, which are the ``trained_role``'s turns with their end marks.
    ``n_common`` is the number of shared turns, and ``differs`` tells whether the
    completions do; without a difference there is nothing to prefer.

    * Turns go by number, NULL first, then by role and text.  Repeated rows count once.
    * A NULL role is rendered as "unknown", a NULL text as empty.
    * Turns without a pair id or with another side belong to no pair.
    * A pair with one side only has an empty completion on the other and shares nothing.

    A conversation is gathered in one row, as it must be to be rendered.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("unknown")).alias("role"),
                    F.coalesce(text_col, F.lit("")).alias("text"))
    side = lambda name: F.transform(F.array_sort(F.collect_set(F.when(F.col(side_col) == name, turn))),
                                    lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias(name)
    head = lambda t: F.concat(F.lit(OPEN), escaped(t["role"]), F.lit("\n"))
    rest = lambda t: F.concat(escaped(t["text"]), F.lit(CLOSE))
    segments = lambda name: F.flatten(F.transform(F.slice(name, F.col("n_common") + 1, F.size(name)), lambda t: F.array(
        F.struct(head(t).alias("text"), F.lit(False).alias("trained")),
        F.struct(rest(t).alias("text"), (t["role"] == trained_role).alias("trained")),
        F.struct(F.lit("\n").alias("text"), F.lit(False).alias("trained")))))
    return (turns.filter(F.col(pair_col).isNotNull() & F.col(side_col).isin("chosen", "rejected"))
            .groupBy(F.col(pair_col).alias("pair")).agg(side("chosen"), side("rejected"))
            .withColumn("n_common", equal_start(F.col("chosen"), F.col("rejected")))
            .select(F.col("pair").alias(pair_col), "n_common",
                    F.array_join(F.transform(F.slice("chosen", 1, F.col("n_common")), lambda t: F.concat(head(t), rest(t), F.lit("\n"))), "").alias("prompt"),
                    segments("chosen").alias("chosen"), segments("rejected").alias("rejected"),
                    (F.col("chosen") != F.col("rejected")).alias("differs")))
