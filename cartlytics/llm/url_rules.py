"""Allow and block rules for URLs, by host suffix and path prefix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .blocked_bloom import blocks_for, build_filter, possibly_listed

URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Lower-case host between the first ``://`` and the path; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               unlisted: str = "allow") -> DataFrame:
    """Apply the longest fitting rule to every URL.

    ``rules`` has host, path and verdict; a rule fits its host and all
    subdomains when the URL's path starts with the rule's. A URL is cut to
    the shapes that rules have (number of host labels, path length); the
    resulting canonical keys pass a blocked Bloom filter of all rules, and a
    hash join with the rules settles the rest. Returns one row per page: id,
    host, path, ``rule`` (host and path, null if none fits) and ``verdict``
    (``unlisted`` if none fits). Null URLs and those without ``://`` have an
    empty host and path. Rules with a null host or path fit nothing; of
    repeated rules the smallest verdict counts.
    """
    rules = (rules.where("host is not null and path is not null").groupBy("host", "path")
             .agg(F.min("verdict").alias("verdict")))
    shapes = rules.select(labels(F.col("host")).alias("labels"), F.length("path").alias("length")).distinct().collect()
    blocks = blocks_for(rules.count())
    bloom = build_filter(rules.select(F.xxhash64("host", "path").alias("key")), "key", blocks)

    parts = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"),
                         url_path(F.col(url_col)).alias("path"), F.monotonically_increasing_id().alias("row"))
    none = F.struct(F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("path"))
    cuts = [F.when((labels(F.col("host")) >= s["labels"]) & (F.length("path") >= s["length"]),
                   F.struct(F.substring_index("host", ".", -s["labels"]).alias("host"),
                            F.substring("path", 1, s["length"]).alias("path"))) for s in shapes]
    # The cut without host and path carries each page itself.
    tried = parts.withColumn("cut", F.explode(F.array_compact(F.array(*cuts, none))))
    tried = tried.withColumn("key", F.when(F.col("cut.host").isNotNull(), F.xxhash64("cut.host", "cut.path")))
    listed = rules.select(F.struct("host", "path").alias("cut"), F.col("verdict"),
                          F.concat("host", "path").alias("rule"))
    best = F.max_by(F.struct("rule", "verdict"), F.when(F.col("rule").isNotNull(), F.length("rule")))
    return (possibly_listed(tried, "key", bloom, blocks).join(listed, "cut", "left")
            .groupBy("row", "id", "host", "path").agg(best.alias("best"))
            .select(F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(unlisted)).alias("verdict")))
