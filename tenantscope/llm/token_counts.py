"""Count the tokens of texts under a SentencePiece model."""

from __future__ import annotations

import os
import re
from collections import Counter

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The model's own sign for a space.
SPACE = "▁"
#: What the model encodes on its own: a run of spaces and all up to the next one.
PRE_TOKENS = re.compile(" +[^ ]*").findall
#: Longer pre-tokens hardly recur, so no cache keeps them.
LONGEST_KEPT = 40
#: Of each text in the sample that the table of frequent pre-tokens is chosen from.
SAMPLED_CHARACTERS = 4000

_models: dict[bytes, tuple[sentencepiece.SentencePieceProcessor, dict[str, int]]] = {}


def pre_tokens(text: str) -> list[str]:
    """The text's pre-tokens; the model puts a space before every text that is not empty."""
    return PRE_TOKENS(" " + text.replace(SPACE, " ")) if text else []


def encoded_lengths(model: sentencepiece.SentencePieceProcessor, words: list[str]) -> list[int]:
    """Tokens of each pre-token.  The model adds its first space back; a lone space is one token."""
    return [len(ids) or 1 for ids in model.encode([word[1:] for word in words], num_threads=1)]


def frequent_pre_tokens(docs: DataFrame, size: int, texts: int, text_col: str = "text") -> list[str]:
    """The ``size`` most frequent pre-tokens in the beginnings of so many texts.

    The sample is bounded, so it comes to the driver.  The choice affects speed only, not any result.
    """
    sample = docs.select(F.substring(text_col, 1, SAMPLED_CHARACTERS).alias("text")).limit(texts).collect()
    seen = Counter(word for row in sample for word in pre_tokens(row.text or ""))
    return [word for word, n in seen.most_common(size) if n > 1 and len(word) <= LONGEST_KEPT]


def count_tokens(docs: DataFrame, model_file: str, table_size: int = 20_000, cache_size: int = 300_000,
                 text_col: str = "text", sample_texts: int = 5_000) -> DataFrame:
    """Add ``n_tokens``, the number of tokens of each text, to every row of ``docs``.

    The count equals the length of the model's encoding of the whole text,
    without begin or end tokens.  The model must not join text across a space;
    BPE models trained on words split at white space do not.

    The lengths of the ``table_size`` most frequent pre-tokens of ``sample_texts`` texts are sent to all
    executors.  Others are encoded where they occur and kept in a cache of the
    Python worker, emptied when it holds ``cache_size``.  No pre-token is shuffled.

    * A NULL or empty text has no tokens.  Long texts are read whole.
    * A column ``n_tokens`` of ``docs`` is replaced; repeated rows each keep their row.
    """
    spark = docs.sparkSession
    with open(model_file, "rb") as file:
        proto = file.read()
    words = frequent_pre_tokens(docs, table_size, sample_texts, text_col)
    model = sentencepiece.SentencePieceProcessor(model_proto=proto)
    table = spark.sparkContext.broadcast((proto, dict(zip(words, encoded_lengths(model, words), strict=True))))

    @F.arrow_udf("long")
    def lengths(texts: pa.Array) -> pa.Array:
        proto, frequent = table.value
        if proto not in _models:
            _models.clear()
            _models[proto] = sentencepiece.SentencePieceProcessor(model_proto=proto), {}
        model, cache = _models[proto]
        totals = []
        for text in texts.to_pylist():
            total, rest = 0, []
            for word in pre_tokens(text or ""):
                n = frequent.get(word) or cache.get(word)
                if n:
                    total += n
                else:
                    rest.append(word)
            if rest:
                counts = encoded_lengths(model, rest)
                total += sum(counts)
                if len(cache) + len(rest) > cache_size:
                    cache.clear()
                cache.update((word, n) for word, n in zip(rest, counts, strict=True) if len(word) <= LONGEST_KEPT)
            totals.append(total)
        return pa.array(totals, pa.int64())

    return docs.withColumn("n_tokens", lengths(F.col(text_col)))


def token_report(spark: SparkSession, data_dir: str, model_file: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every row of ``documents``, and whether it exceeds the context ``limit``.

    The model defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, model_file).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"))
