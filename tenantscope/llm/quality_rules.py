"""Clean texts line by line, then reject those of which too little is left.

Everything here is a DataFrame expression over one row, so a job that uses it
reads each text once and shuffles nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantscope.llm.common import WORD, free_name

#: A line of prose ends in one of these, with a closing quote or bracket allowed after it: Latin and
#: Chinese marks, then Greek, Armenian, Arabic and Urdu, Syriac, Hindi, Sinhala, Burmese, Ethiopic, Khmer, Mongolian and Tibetan ones.
SENTENCE_END = (r"""[.!?:;…。！？｡．：；‼⁇⁈⁉\u037E\u0589\u055C\u055E\u061B\u061F\u06D4\u0700-\u0702\u0964\u0965\u0DF4\u104A\u104B"""
                r"""\u1362\u1367\u1368\u17D4\u17D5\u1803\u1809\u0F0D\u0F0E]["'”’»)\]」』）】》]*\s*$""")
#: Menus, breadcrumbs and tag lists put separators between their words.
NAVIGATION = r"\s[|»›•·>]\s"
#: Marks repeated at the ends of words: shouting and debris of markup.
NOISE = r"[!?#*$%&|<>]{2,}(\s|$)"
#: Phrases of page furniture in English, German, French and Spanish.  A longer line that mentions one is text.
BOILERPLATE = (r"(?i)lorem ipsum|enable javascript|accept (all )?cookies|cookie policy|privacy policy|terms of (use|service)"
               r"|all rights reserved|sign up for our newsletter|click here to"
               r"|alle rechte vorbehalten|cookies? (akzeptieren|zustimmen)|datenschutzerklärung|allgemeine geschäftsbedingungen|newsletter (anmelden|abonnieren)|klicken sie hier"
               r"|tous droits réservés|accepter (tous )?les cookies|politique de confidentialité|mentions légales|conditions d.utilisation|cliquez ici"
               r"|todos los derechos reservados|aceptar (todas )?las cookies|política de (privacidad|cookies)|aviso legal|términos y condiciones|haga clic aquí")


def _bind(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` reads it per element."""
    return F.transform(F.array(value), use)[0]


def repeated_words(windows: Column, ordered: Column) -> Column:
    """How many words lie in a 3-word window that the text holds twice or more.

    ``windows`` has the hash of each window by place, ``ordered`` the same hashes
    sorted.  Where few of them repeat, each window is looked up among those; a
    text that repeats itself throughout has its windows sorted with their places
    instead.  Both give the same count, in time of order n log n.
    """
    twice = F.array_distinct(_next_to_equal(ordered, lambda h: h, lambda h: h))
    looked_up = lambda repeated: _bind(windows, lambda w: F.filter(
        F.sequence(F.lit(0), F.size(w) - 1), lambda i: F.array_contains(repeated, w[i])))
    with_places = _bind(F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("window"), i.alias("at")))), _places)
    count = _bind(twice, lambda repeated: _covered(
        F.when(F.size(repeated) <= 50, looked_up(repeated)).otherwise(with_places)))
    return F.when(F.size(F.array_distinct(ordered)) == F.size(ordered), F.lit(0)).otherwise(count).cast("long")


def _next_to_equal(ordered: Column, key, value) -> Column:
    """``value`` of each element whose successor has the same ``key``."""
    def pick(all_rows: Column) -> Column:
        n = F.size(all_rows) - 1
        return F.filter(F.zip_with(F.slice(all_rows, 1, n), F.slice(all_rows, 2, n),
                                   lambda a, b: F.when(key(a) == key(b), value(a))), lambda v: v.isNotNull())
    return _bind(ordered, pick)


def _places(windows: Column) -> Column:
    """Sorted places of the windows that equal a neighbour, from (window, at) rows in order."""
    n = F.size(windows) - 1
    pairs = F.zip_with(F.slice(windows, 1, n), F.slice(windows, 2, n),
                       lambda a, b: F.when(a["window"] == b["window"], F.array(a["at"], b["at"])))
    return F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))


def _covered(starts: Column) -> Column:
    """Words that 3-word windows at these sorted places cover together."""
    return F.aggregate(starts, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("words")), lambda seen, at: F.struct(
        at.alias("last"), (seen["words"] + F.least(F.lit(3), at - seen["last"])).alias("words")), lambda seen: seen["words"])


def good_line(line: Column) -> Column:
    """Whether a line stays: it ends or holds a sentence and is neither menu, noise nor boilerplate, or parts paragraphs."""
    return ~line.rlike(WORD) | ((F.substring(line, -10, 10).rlike(SENTENCE_END) | line.contains(". ")) & (F.regexp_count(line, F.lit(NAVIGATION)) < 2)
            & (F.regexp_count(line, F.lit(NOISE)) < 3) & ~((F.length(line) <= 200) & line.rlike(BOILERPLATE)))


def judge_quality(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50, min_kept_percent: int = 50,
                  text_col: str = "text") -> DataFrame:
    """Add text statistics, the cleaned text and the verdict ``kept`` to every row.

    Lines that do not read as prose are removed (``clean_text`` holds the rest, with the blank
    lines between paragraphs).
    A document is kept if it has ``min_words`` words, at most
    ``max_repeat_percent`` of them in repeated 3-word windows, and at least
    ``min_kept_percent`` of its characters in the lines that stay.

    * A NULL text counts as empty, has no words and is not kept.
    * Columns of ``docs`` with the names of the added ones are replaced.
    * Rows are judged alone: repeated rows and NULL ids change nothing.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words, windows, ordered = (free_name(name, docs) for name in ("all_words", "word_windows", "ordered_windows"))
    lines = F.split(text, "\n", -1)
    worded = F.filter(lines, lambda line: line.rlike(WORD))
    n = F.size(words)
    # Arrays get columns of their own: as such they are compiled, and made once.
    return (docs
            .withColumn(words, F.filter(F.split(F.regexp_replace(text, r"[\t-\r]", " "), " ", -1), lambda w: w != ""))
            .withColumn(windows, F.when(n < 3, F.array().cast("array<bigint>")).otherwise(_bind(F.col(words), lambda w: F.transform(
                F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(w[i], w[i + 1], w[i + 2])))))
            .withColumn(ordered, F.sort_array(windows))
            .withColumns({
                "n_words": n.cast("long"),
                "word_chars": F.length(F.array_join(words, "")).cast("long"),
                "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
                "n_dup_lines": _bind(worded, lambda w: F.size(w) - F.size(F.array_distinct(w))).cast("long"),
                "n_repeat_words": repeated_words(F.col(windows), F.col(ordered)),
                "clean_text": F.array_join(F.filter(lines, good_line), "\n")})
            .withColumn("base_failed", (F.col("n_words") < min_words)
                        | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & (100 * F.length("clean_text") >= min_kept_percent * F.length(text)))
            .drop(words, windows, ordered))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the quality verdict of every row of ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return judge_quality(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                      "base_failed", "kept")
