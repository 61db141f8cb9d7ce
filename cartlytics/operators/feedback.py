"""Words and phrases of customer feedback, and how they go with low ratings."""

from __future__ import annotations

from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD = r"[\p{L}\p{M}\p{Nd}]"
WHITE = r"\p{Z}\x{9}-\x{D}\x{85}"  # Unicode white space
LOW_RATING = 4


@F.arrow_udf(T.StringType())
def composed(texts: pa.Array) -> pa.Array:
    """Texts in Unicode composed form (NFC), which Spark has no function for."""
    return pa.array([t if t is None else normalize("NFC", t) for t in texts.to_pylist()], pa.string())


def phrases(text: Column) -> Column:
    """The distinct words of a text and its distinct pairs of words with only white space between them."""
    parts = F.regexp_extract_all(text, F.lit(rf"({WORD}+|[^\p{{L}}\p{{M}}\p{{Nd}}{WHITE}]+)"))

    def is_word(part: Column) -> Column:
        return part.rlike(f"^{WORD}")

    pairs = F.zip_with(parts, F.slice(parts, 2, F.size(parts)), lambda a, b: F.when(is_word(a) & is_word(b), F.concat(a, F.lit(" "), b)))
    return F.array_distinct(F.concat(F.filter(parts, is_word), F.filter(pairs, lambda pair: pair.isNotNull())))


def complaint_phrases(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog category and phrase: feedbacks with it, how many rated low, and the lift over the category's share.

    ``lines`` holds one current row per order line. Rows without feedback or
    rating don't count; products outside the catalog form a group of their own
    (null). A phrase counts once a feedback. Phrases are added up before they
    are shuffled, so frequent ones are a few rows by then.
    """
    category = catalog.select("product_id", F.col("category").alias("_category"))
    rated = (lines.where("feedback_text IS NOT NULL AND rating IS NOT NULL").join(category, "product_id", "left")
                  .select(F.col("_category").alias("category"), (F.col("rating") < LOW_RATING).cast("long").alias("low"), "feedback_text"))
    overall = rated.groupBy(F.col("category").alias("_of")).agg(F.avg("low").alias("_share"))
    found = (rated.withColumn("_text", composed(F.lower("feedback_text")))
                  .select("category", "low", F.explode(phrases(F.col("_text"))).alias("phrase"))
                  .groupBy("category", "phrase").agg(F.count("*").alias("feedbacks"), F.sum("low").alias("low_rated")))
    return (found.join(overall, F.col("category").eqNullSafe(F.col("_of")))
                 .select("category", "phrase", "feedbacks", "low_rated",
                         F.try_divide(F.col("low_rated") / F.col("feedbacks"), F.col("_share")).alias("lift")))
