"""Turns raw documents into encoded training text.

Each stage takes all that its predecessor kept: toxic documents go, one of
each group of near copies stays, repeated passages and benchmark passages are
cut out, and the rest is encoded.

Ids are unique. Rows without an id, null and empty texts and nulls in other
columns pass through every stage; only toxic documents and near copies go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlytics.llm.benchmark_leaks import remove_leaks
from cartlytics.llm.jobs import tokenizer_file
from cartlytics.llm.near_duplicates import link_near_duplicates
from cartlytics.llm.pieces import encode_and_restore
from cartlytics.llm.repeated_passages import remove_repeats
from cartlytics.llm.storage import store
from cartlytics.llm.toxicity import score_toxicity
from cartlytics.sources.tables import read_table


# Texts are rewritten by every stage. Smaller row groups and batches keep what writers and workers hold at once
# far below an executor's memory, whatever the texts' lengths.
BUFFERS = {"parquet.block.size": str(16 << 20), "parquet.page.size.row.check.min": "10",
           "spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}


def with_small_buffers(stage):
    """The stage with ``BUFFERS`` set; its result is computed when it is written, so the session keeps them."""
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        for name, value in BUFFERS.items():
            spark.conf.set(name, value)
        return stage(spark, docs, data_dir)
    return run_stage


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below one half."""
    scores = score_toxicity(docs, read_table(spark, data_dir, "labels"))
    return docs.join(store(scores.where("predicted = 1").select("doc_id"), "pipeline-toxic"), "doc_id", "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document of smallest id of each group of near copies."""
    groups = link_near_duplicates(docs)
    return docs.join(store(groups.where("not kept").select("doc_id"), "pipeline-copies"), "doc_id", "left_anti")


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that a smaller id holds too; those without an id stay as they are."""
    known = docs.where("doc_id IS NOT NULL")
    kept = remove_repeats(known).select("doc_id", F.col("kept_text").alias("text"))
    cut = known.drop("text").join(kept, "doc_id").select(docs.columns)
    return with_length(cut.unionByName(docs.where("doc_id IS NULL")))


def cut_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return with_length(remove_leaks(docs, read_table(spark, data_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document that is left, with the text decoded from them."""
    return encode_and_restore(docs, tokenizer_file("piece_bpe_32k.model"))


def with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("toxicity", with_small_buffers(drop_toxic)),
    ("near copies", with_small_buffers(drop_near_copies)),
    ("repeated passages", with_small_buffers(cut_repeats)),
    ("benchmark passages", with_small_buffers(cut_benchmark)),
    ("piece encoding", with_small_buffers(encode)),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over a folder's documents; each stage's result is a table in the shared folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
