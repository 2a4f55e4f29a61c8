"""Small rows for the corpus tests.  All texts are made up for the tests."""

import random

SCHEMA = "doc_id long, text string, source string, n_words string, row_key string, taken string, licenses string"


def odd_rows(n=60, seed=3):
    """Texts from few words, so lines and passages recur, with NULLs, empty and long texts, and repeated rows.

    The last columns have names that the jobs use for their own.
    """
    pick = random.Random(seed)
    words = ["Alpha", "beta,", "gamma", "délta", "eps.", "ZETA", "eta\t", "theta!"]
    rows = []
    for i in range(n):
        lines = [" ".join(pick.choice(words) for _ in range(pick.choice([0, 1, 3, 12]))) + pick.choice(["", ".", " "]) for _ in range(pick.randint(1, 6))]
        rows.append((i, "\n".join(lines), pick.choice(["a", "b", None]), "x", None, "y", "z"))
    rows += [(100, None, "a", None, None, None, None), (101, "", None, None, None, None, None), (None, "Alpha beta.", "c", None, None, None, None),
             (None, None, None, None, None, None, None), (102, " \n\t\n", "b", None, None, None, None),
             (103, "\n".join(f"line {i % 700} of a long text." for i in range(5000)), "a", None, None, None, None)]
    return rows + rows[:5] + rows[60:64]


def odd_table(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
