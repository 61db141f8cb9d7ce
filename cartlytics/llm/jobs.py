"""Text-preparation jobs over a data folder with documents, pages and embeddings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlytics.sources.tables import read_table

from .benchmark_leaks import find_leaks, leak_summary
from .fill_in_middle import fill_in_middle, original_text
from .languages import identify_languages
from .near_duplicates import link_near_duplicates
from .pieces import encode_and_restore
from .repeated_passages import remove_repeats
from .sharding import shard_documents
from .token_counts import count_tokens
from .token_files import write_and_read_tokens
from .toxicity import score_toxicity
from .url_rules import judge_urls
from .vector_search import search_vectors

SHARDS = 24
END_ID = 2  # closes every document in token files
QUERY_EVERY = 100  # vectors whose id it divides are searched for
CONTEXT_TOKENS = 1024  # longer texts don't fit a model's context

URL_RULES = [  # host with all its subdomains, path prefix, verdict
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_fold(folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id's digits, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard once another is added."""
    return shard_documents(read_table(spark, data_dir, "documents"), [1.0] * SHARDS)


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the crawl's URL rules on every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies, at an overlap of at least 85%."""
    return link_near_duplicates(read_table(spark, data_dir, "documents"), percent=85)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most similar vectors of every hundredth embedding."""
    return search_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of ten words in every document."""
    return leak_summary(find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four in five."""
    held_out = id_fold(5) == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scores = score_toxicity(read_table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted", "examples", "similarities")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three in four."""
    return identify_languages(read_table(spark, data_dir, "documents"), id_fold(4) == 2)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps once passages that a smaller id holds are removed."""
    return remove_repeats(read_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, with the text decoded from them."""
    return encode_and_restore(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def token_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from new token files."""
    return write_and_read_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), END_ID)


def middle_filling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document becomes a fill-in-middle example, with checksums of the example and the text rebuilt from it."""
    made = fill_in_middle(read_table(spark, data_dir, "documents"))
    return made.select("doc_id", F.col("n_units").alias("n"), "form", F.col("prefix_units").alias("prefix_chars"),
                       F.col("middle_units").alias("middle_chars"), F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(original_text("output", "form"), 256).alias("restored_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), CONTEXT_TOKENS)
