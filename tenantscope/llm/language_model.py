"""Score texts with an n-gram language model learnt from the corpus itself.

The model is larger than any one task's memory, so it is never gathered.  Texts
are dealt into blocks.  Each block asks for the corpus counts of the words and word
sequences that occur in it, compiles these into an automaton, and runs it over its
texts.  The answers equal those of one automaton over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantscope.llm.common import utf8

#: The end of a text is a token.  White space cannot be part of a word, so it names this and the start.
END, START = xxhash.xxh64_intdigest(b"\n"), xxhash.xxh64_intdigest(b"\r")
#: Kinds of counts: words are 0, pairs 1, and so on.
WORDS = 0

ASKED = "kind int, part int, block int, keys binary, counts binary"
ANSWERED = "kind int, part int, block int, totals binary"


class Block:
    """Tokens of a block's texts, and the distinct sequences of 1 to ``order`` of them, each length in order of its hash."""

    def __init__(self, texts: list[bytes], order: int):
        digest = xxhash.xxh64_intdigest
        read = [np.fromiter((digest(word) for word in text.lower().split()), np.uint64) for text in texts]
        self.lengths = np.array([len(tokens) + 1 for tokens in read])
        self.ends = np.cumsum(self.lengths)
        tokens = np.full(self.ends[-1], END, np.uint64)
        for end, length, found in zip(self.ends, self.lengths, read, strict=True):
            tokens[end - length:end - 1] = found
        sequences = [tokens]
        for _ in range(order - 1):
            before = self.previous(sequences[-1], START)
            longer = (before * np.uint64(0x9E3779B97F4A7C15) ^ tokens) * np.uint64(0xBF58476D1CE4E5B9)
            sequences.append(longer ^ longer >> np.uint64(29))
        self.at, self.keys = zip(*map(_ranked, sequences), strict=True)

    def previous(self, values: np.ndarray, at_start: int) -> np.ndarray:
        """The value of the token before each one, and ``at_start`` for the first of a text."""
        before = np.empty_like(values)
        before[1:] = values[:-1]
        before[self.ends - self.lengths] = at_start
        return before

    def counts(self, texts_used: np.ndarray) -> list[np.ndarray]:
        """How often each sequence occurs in the texts marked as used."""
        used = np.repeat(texts_used, self.lengths)
        return [np.bincount(at[used], minlength=len(keys)) for at, keys in zip(self.at, self.keys, strict=True)]


def _ranked(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each value's rank among the distinct ones, and those in order."""
    codes, distinct = pd.factorize(values)
    order = np.argsort(distinct)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return rank[codes], distinct[order]


def packed(numbers: np.ndarray) -> bytes:
    """The numbers as bytes, the first byte of all before the second: small numbers then compress well in a shuffle."""
    return numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """The numbers behind ``packed``."""
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part of the model that holds a key; parts are equal ranges of hashes."""
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def ask(table: pa.Table, parts: int, order: int) -> Iterator[tuple]:
    """A block's sequences of words with their counts in its training texts, one row per part of the model.

    Keys go as the steps between them.
    """
    block = Block(table["text"].to_pylist(), order)
    train = ~table["held_out"].to_numpy()
    for kind, (keys, counts) in enumerate(zip(block.keys, block.counts(train), strict=True)):
        bounds = np.searchsorted(_part(keys, parts), np.arange(parts + 1))
        for part in np.flatnonzero(np.diff(bounds)):
            own = slice(bounds[part], bounds[part + 1])
            steps = np.diff(keys[own].view(np.int64), prepend=0)
            yield kind, int(part), table["block"][0].as_py(), packed(steps), packed(counts[own])


def _merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per key asked for: its place among the distinct keys; their totals; and how many keys each row asked for."""
    keys = [np.cumsum(unpacked(steps)) for steps in table["keys"].to_pylist()]
    counts = np.concatenate([unpacked(c) for c in table["counts"].to_pylist()])
    codes, distinct = pd.factorize(np.concatenate(keys))
    return codes, np.bincount(codes, counts, len(distinct)).astype(np.int64), np.array([len(k) for k in keys])


def answer(table: pa.Table) -> pa.Table:
    """The corpus totals of the keys in each row."""
    codes, totals, sizes = _merged(table)
    found = [packed(part) for part in np.split(totals[codes], np.cumsum(sizes)[:-1])]
    return table.select(["kind", "part", "block"]).append_column("totals", pa.array(found, pa.binary()))


def part_size(table: pa.Table) -> pa.Table:
    """Training tokens in one part of the model, and distinct words among them."""
    _, totals, _ = _merged(table)
    return pa.table({"tokens": [int(totals.sum())], "words": [int((totals > 0).sum())]})


class Automaton:
    """A weighted backoff automaton over the word sequences of a block.

    A state is the last words read, at most one fewer than the order of the model.  Its arcs
    are the words that followed these in training.  For any other word the state's
    failure arc leads to the state without the first word, and in the end to
    the root, which has an arc for every word.  Weights are log10 probabilities:

        root:   p(w)   = (c(w) + 1) / (N + V + 1)
        arc:    p(w|h) = (c(h, w) + s p(w|h')) / (c(h) + s)
        failure:         s / (c(h) + s)

    where s is the strength of smoothing and h' is h without its first word.  The
    probabilities after each state sum to 1.
    """

    ROOT, START = 0, 1

    def __init__(self, block: Block, totals: list[np.ndarray], size: tuple[int, int, int], smoothing: float):
        tokens, words, texts = size
        self.words = len(totals[WORDS])
        self.root = np.log10((totals[WORDS] + 1) / (tokens + words + 1))
        longest = len(totals) - 1
        # States for sequences of 1, 2, ... words follow the root and the start of a text.
        first_state = np.cumsum([2, *map(len, totals[:longest])])
        counts = np.concatenate([[0, texts], *totals[:longest]])
        self.failure = np.log10(smoothing / (counts + smoothing))
        self.shorter = np.zeros(len(counts), np.int64)
        self.after_word = first_state[0] + np.arange(self.words) if longest else np.zeros(self.words, np.int64)
        place = np.arange(len(block.at[WORDS])) - np.repeat(block.ends - block.lengths, block.lengths)
        weights, arcs = self.root, []
        for length in range(1, longest + 1):
            # One place in the texts stands for each sequence.  The start of a text is the first word of a state; nothing comes before it.
            found = np.full(len(totals[length]), -1)
            exists = np.flatnonzero(place >= length - 1)
            found[block.at[length][exists]] = exists
            seen = np.flatnonzero((found >= 0) & (totals[length] > 0))
            at = found[seen]
            state = first_state[length - 1] + block.at[length - 1][at - 1]
            if length == 1:
                state[place[at] == 0] = self.START
            chance = np.zeros(len(totals[length]))
            chance[seen] = np.log10((totals[length][seen] + smoothing * 10 ** weights[block.at[length - 1][at]]) / (counts[state] + smoothing))
            suffix = first_state[length - 1] + block.at[length - 1][at]
            if length < longest:
                self.shorter[first_state[length] + seen] = suffix
            arcs.append((state * self.words + block.at[WORDS][at], chance[seen], first_state[length] + seen if length < longest else suffix))
            weights = chance
        self.arcs, self.weights, self.targets = map(np.concatenate, zip(*arcs, strict=True)) if arcs else (np.empty(0, np.int64),) * 3
        order = np.argsort(self.arcs)
        self.arcs, self.weights, self.targets = self.arcs[order], self.weights[order], self.targets[order]

    def step(self, states: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Weights of reading one word from each state, failure arcs included, and the states reached."""
        weights, reached = np.zeros(len(states)), np.zeros(len(states), np.int64)
        waiting = np.arange(len(states))
        while len(waiting):
            at_root = states[waiting] == self.ROOT
            done = waiting[at_root]
            weights[done] += self.root[words[done]]
            reached[done] = self.after_word[words[done]]
            waiting = waiting[~at_root]
            if len(waiting) and len(self.arcs):
                wanted = states[waiting] * self.words + words[waiting]
                arc = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
                hit = self.arcs[arc] == wanted
                weights[waiting[hit]] += self.weights[arc[hit]]
                reached[waiting[hit]] = self.targets[arc[hit]]
                waiting = waiting[~hit]
            weights[waiting] += self.failure[states[waiting]]
            states[waiting] = self.shorter[states[waiting]]
        return weights, reached

    def read(self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Weight of each text.  All texts advance together, from left to right, each in its own state."""
        order = np.argsort(-lengths, kind="stable")
        starts, scores = starts[order], np.zeros(len(order))
        states = np.full(len(order), self.START if len(self.failure) > 2 else self.ROOT)
        going = np.searchsorted(-lengths[order], -np.arange(lengths.max()), side="left")
        for place, texts in enumerate(going):
            weights, states = self.step(states[:texts], words[starts[:texts] + place])
            scores[:texts] += weights
        result = np.empty_like(scores)
        result[order] = scores
        return result


def score_block(docs: pa.Table, answers: pa.Table, smoothing: float, order: int) -> pa.Table:
    """Scores of a block's texts, from the corpus totals of their word sequences."""
    block = Block(docs["text"].to_pylist(), order)
    answers = answers.sort_by([("kind", "ascending"), ("part", "ascending")])
    totals = np.concatenate([unpacked(part) for part in answers["totals"].to_pylist()])
    totals = np.split(totals, np.cumsum([len(keys) for keys in block.keys])[:-1])
    n, v, texts = (answers[name][0].as_py() for name in ("train_tokens", "train_words", "train_texts"))
    automaton = Automaton(block, totals, (n, v, texts), smoothing)
    first, words = block.ends - block.lengths, block.at[WORDS]
    return pa.table({
        "id": docs["id"], "held_out": docs["held_out"], "n_tokens": block.lengths,
        "n_known": np.add.reduceat((totals[WORDS][words] > 0).astype(np.int64), first),
        "train_tokens": np.full(len(docs), n), "base_score": np.add.reduceat(automaton.root[words], first),
        "score": automaton.read(words, first, block.lengths)})


def score_texts(docs: DataFrame, held_out: Column, smoothing: float = 1000.0, block_bytes: int = 8 << 20,
                id_col: str = "doc_id", text_col: str = "text", order: int = 2) -> DataFrame:
    """Log10 probability of every text under a model of the texts not ``held_out``.

    The model looks at ``order`` words at a time: 2 for bigrams, 3 for trigrams.

    Returns per row of ``docs``: its id, ``held_out``, ``n_tokens`` (its words, split at
    ASCII white space with A-Z lower-cased, and one end), ``n_known`` (those
    seen in training), ``train_tokens``, ``base_score`` (words alone, add-one smoothed)
    and ``score`` (the ``Automaton``'s).

    * A NULL or empty text has one token, its end.
    * A row for which ``held_out`` is NULL is a training text.
    * Repeated rows and NULL ids each keep their row and count each time.
    * Without training texts all words are unknown and equally likely.

    A task holds one block of texts, about ``block_bytes``, and its share of the counts.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), utf8(F.col(text_col)).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text") + 16).alias("bytes"), F.sum((~F.col("held_out")).cast("long")).alias("texts")).first()
    blocks = (size.bytes or 0) // block_bytes + 1
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int"))

    def asked(table: pa.Table) -> pa.Table:
        columns = zip(*ask(table, blocks, order), strict=True)
        kinds = (pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["kind", "part", "block", "keys", "counts"])

    # Both uses of the texts, and both of the questions, share one exchange each.
    questions = rows.groupBy("block").applyInArrow(asked, ASKED)
    totals = (questions.groupBy("kind", "part").applyInArrow(lambda t: part_size(t).append_column("kind", t["kind"][:1]), "tokens long, words long, kind int")
              .filter(F.col("kind") == WORDS).agg(F.struct(F.sum("tokens").alias("tokens"), F.sum("words").alias("words")).alias("size")))
    answers = (questions.groupBy("kind", "part").applyInArrow(answer, ANSWERED).withColumn("size", totals.scalar())
               .select("kind", "part", "block", "totals", F.col("size.tokens").alias("train_tokens"),
                       F.col("size.words").alias("train_words"), F.lit(size.texts or 0).alias("train_texts")))
    return (rows.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(lambda texts, counts: score_block(texts, counts, smoothing, order),
                          f"id {dict(rows.dtypes)['id']}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                          "base_score double, score double")
            .withColumnRenamed("id", id_col))


def score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every row of ``documents``; one in seven, by checksum of the id, is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
