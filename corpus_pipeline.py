"""The corpus pipeline: from raw documents to a mix ready for training.

Each stage takes the documents that the one before it left, written as Parquet
under the cluster's shared folder, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantscope.llm.benchmark_overlap import drop_contaminated
from tenantscope.llm.line_dedup import drop_repeated_lines
from tenantscope.llm.near_duplicates import drop_near_duplicates
from tenantscope.llm.quality_rules import judge_quality
from tenantscope.llm.source_mix import mix_texts
from tenantscope.session import scratch_folder


def _same_columns(result: DataFrame, docs: DataFrame) -> DataFrame:
    """``result`` with the columns of ``docs`` and the length of its present texts."""
    return result.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def clean_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their bad lines."""
    kept = judge_quality(docs).filter("kept")
    return _same_columns(kept.withColumn("text", F.col("clean_text")), docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines found in ten of them or more."""
    return _same_columns(drop_repeated_lines(docs, min_docs=10), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each near-duplicate group."""
    return drop_near_duplicates(docs, shingle=3, distance=3)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no passage of ten words with a benchmark item of eight words or more."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), span=10)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix, in the order in which it is read: pieces of text of 512 words at most, with their document and source."""
    return mix_texts(docs, block_words=512).orderBy("slot", "part")


STAGES = [("quality rules", clean_by_quality), ("line dedup", drop_shared_lines), ("near-duplicates", keep_one_of_each_group),
          ("benchmark decontamination", drop_benchmark_passages), ("source mix", mix_to_weights)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result.

    The stages' tables stay in a new folder under ``spark.checkpoint.dir``.
    """
    folder = scratch_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
