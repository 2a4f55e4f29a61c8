"""Small helpers that the corpus jobs share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of anything but these six ASCII white-space characters.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def free_name(name: str, *frames: DataFrame) -> str:
    """``name``, lengthened until none of the frames has a column called so."""
    taken = {column.lower() for frame in frames for column in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def row_key(id_column: Column, text: Column) -> Column:
    """16 bytes that stand for an id and a text in joins.

    Rows equal in both share a key, which is harmless where a decision depends
    on the text alone.  The id keeps copies of one text apart, so they do not
    all meet in one task.  NULL differs from every value.
    """
    return F.unhex(F.md5(F.concat(
        F.coalesce(F.concat(F.lit("="), id_column.cast("string")), F.lit("-")), F.lit("\n"),
        F.coalesce(F.concat(F.lit("="), text), F.lit("-")))))


def utf8(text: Column) -> Column:
    """The text as bytes, the form in which Python functions read it; NULL reads as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


#: For bytes.translate: letters and digits stay, A-Z lower-cased, with all bytes of non-ASCII characters; the rest turns to spaces.
PLAIN_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def equal_start(a: Column, b: Column) -> Column:
    """How many leading elements two arrays without NULL elements have in common."""
    same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    return F.coalesce(F.nullif(F.array_position(same, F.lit(False)), F.lit(0)) - 1, F.size(same)).cast("int")


def bit_map(keys: DataFrame, bits: int) -> np.ndarray:
    """One bit for each value that the whole numbers in the first column take modulo ``bits``, a power of two.

    At most ``bits`` / 64 numbers reach the driver, however many keys there are.
    """
    place = F.col(keys.columns[0]).bitwiseAND(bits - 1)
    found = (keys.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("at"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toPandas())
    words = np.zeros(bits // 64, np.int64)
    words[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return words.view(np.uint64)


def in_bit_map(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Whether each key's bit is set."""
    place = keys & np.uint64(64 * len(words) - 1)
    return (words[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
