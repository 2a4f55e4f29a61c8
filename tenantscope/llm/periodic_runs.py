"""Find stretches of text that repeat with a fixed period, and cut them down to one period.

The distance from a passage to its last occurrence tells a repetition: if it is no
longer than the passage, the two touch or overlap.  A suffix automaton has all passages
of a text, and link-cut paths keep where each of them ended last.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantscope.llm.benchmark_overlap import gram_hashes
from tenantscope.llm.common import utf8

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = "struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"
FOUND_ARROW = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(RUN)), ("collapsed", pa.string())])


def suffix_automaton(tokens: list) -> tuple[list[int], list[int], list[int]]:
    """Length and suffix link of each state, and the state of each prefix.  State 0 is the empty passage."""
    length, link, arcs, prefixes = [0], [-1], [{}], []
    last = 0
    for token in tokens:
        new = len(length)
        length.append(length[last] + 1)
        link.append(0)
        arcs.append({})
        state = last
        while state >= 0 and token not in arcs[state]:
            arcs[state][token] = new
            state = link[state]
        if state >= 0:
            seen = arcs[state][token]
            if length[seen] > length[state] + 1:
                # Only the shorter passages of this state end here too: they get a state of their own.
                short = len(length)
                length.append(length[state] + 1)
                link.append(link[seen])
                arcs.append(arcs[seen].copy())
                link[seen] = short
                while state >= 0 and arcs[state].get(token) == seen:
                    arcs[state][token] = short
                    state = link[state]
                seen = short
            link[new] = seen
        prefixes.append(new)
        last = new
    return length, link, prefixes


class LastSeen:
    """Where each state's passages ended last, kept for whole paths of suffix links at once.

    A path of states that ended last at the same place is one splay tree, ordered by
    length.  Its root knows the place.  ``up`` leads to the parent in the tree, or from its root
    to the state above the path.
    """

    def __init__(self, length: list[int], link: list[int], shortest: int):
        self.length = length
        # No question is about shorter passages, so their states are left out.
        self.up = [above if above > 0 and length[above] >= shortest else 0 for above in link]
        self.left, self.right, self.place = [0] * len(link), [0] * len(link), [-1] * len(link)

    def _is_root(self, x: int) -> bool:
        above = self.up[x]
        return not above or (self.left[above] != x and self.right[above] != x)

    def _lift(self, x: int) -> None:
        """Rotate ``x`` above its parent."""
        up, left, right = self.up, self.left, self.right
        y = up[x]
        z = up[y]
        if z and left[z] == y:
            left[z] = x
        elif z and right[z] == y:
            right[z] = x
        else:
            self.place[x] = self.place[y]
        if left[y] == x:
            inner = left[y] = right[x]
            right[x] = y
        else:
            inner = right[y] = left[x]
            left[x] = y
        if inner:
            up[inner] = y
        up[y], up[x] = x, z

    def _splay(self, x: int) -> None:
        up, left = self.up, self.left
        while not self._is_root(x):
            y = up[x]
            if not self._is_root(y):
                self._lift(y if (left[up[y]] == y) == (left[y] == x) else x)
            self._lift(x)

    def visit(self, state: int, place: int) -> list[tuple[int, int]]:
        """Note that the state and all above it end at ``place``.

        Returns for each earlier place, latest last, the longest of these passages that ended there last.
        """
        earlier, below = [], 0
        while state:
            self._splay(state)
            before = self.place[state]
            if before >= 0:
                earlier.append((before, self.length[state]))
            if self.right[state]:  # longer passages, which do not end here
                self.place[self.right[state]] = before
            self.right[state] = below
            below, state = state, self.up[state]
        if below:
            self.place[below] = place
        return earlier


def runs_in(tokens: list, min_length: int, min_periods: int) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of all runs of these tokens."""
    length, link, prefixes = suffix_automaton(tokens)
    # A run without its first period is a passage that occurs one period earlier.
    seen = LastSeen(length, link, min_length - min_length // min_periods)
    runs, end = [], len(tokens) - 1
    for place, state in enumerate(prefixes):
        for before, overlap in seen.visit(state, place):
            period = place - before
            total = overlap + period
            if total >= min_length and total >= min_periods * period and (place == end or tokens[place + 1] != tokens[before + 1]):
                runs.append((before - overlap + 1, total, period))
    return runs


def repetitive_stretches(words: list[bytes], min_length: int, min_periods: int) -> list[tuple[int, int]]:
    """Parts of the text that may hold runs: every short passage in them occurs elsewhere in the text.

    Where a run has period q, each of its passages of g words recurs q words further on or back.
    That holds throughout if its length is q + g - 1 + q at least.
    """
    gram = max(1, min_length - 2 * (min_length // min_periods))
    if len(words) < min_length:
        return []
    grams = gram_hashes(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), gram)
    order = np.argsort(grams)
    same = grams[order[1:]] == grams[order[:-1]]
    if not same.any():
        return []
    again = np.zeros(len(grams) + 2, np.int8)
    again[order[1:][same] + 1] = again[order[:-1][same] + 1] = 1
    starts, ends = np.flatnonzero(np.diff(again) == 1), np.flatnonzero(np.diff(again) == -1)
    return [(int(a), int(b) + gram - 1) for a, b in zip(starts, ends, strict=True) if b - a + gram - 1 >= min_length]


def find_runs(text: bytes, min_length: int, min_periods: int) -> dict:
    """Number of words, the runs in order, and the text without the repeats."""
    words = text.split()
    runs = []
    for start, end in repetitive_stretches(words, min_length, min_periods):
        runs += [(start + at, length, period) for at, length, period in runs_in(words[start:end], min_length, min_periods)]
    kept = words
    if runs:
        runs.sort(key=lambda run: (run[0], run[2]))
        cuts = sorted((start + period, start + length) for start, length, period in runs)
        kept, done = [], 0
        for start, end in cuts:
            kept += words[done:start]
            done = max(done, end)
        kept += words[done:]
    return {"n_words": len(words), "runs": [dict(zip(("start", "length", "period"), run, strict=True)) for run in runs],
            "collapsed": b" ".join(kept).decode()}


def collapse_runs(docs: DataFrame, min_length: int = 24, min_periods: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of every text, and the text with each run cut down to its first period.

    A run is a stretch of words that repeats with a period, ``min_periods`` times
    or more and over ``min_length`` words or more, and that no neighbouring word
    continues.  Periods are the smallest possible; words are split at ASCII white space.

    Returns per row of ``docs``: its id, ``n_words``, ``runs`` (``start`` as a word
    number from 0, ``length``, ``period``; by start, then period) and
    ``collapsed``, the kept words joined by single spaces.

    * NULL and empty texts have no words and no runs; ``collapsed`` is empty.
    * Rows are judged alone: repeated rows and NULL ids change nothing, other columns are left out.
    * A text is searched whole, however long.  Only its repetitive parts get an automaton.
    """
    found = F.arrow_udf(lambda texts: pa.array([find_runs(text, min_length, min_periods) for text in texts.to_pylist()], FOUND_ARROW), FOUND)
    return docs.select(F.col(id_col), found(utf8(F.col(text_col))).alias("found")).select(id_col, "found.*")
