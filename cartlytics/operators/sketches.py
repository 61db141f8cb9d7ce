"""Approximate quantiles and distinct counts for reports at scale.

Both use mergeable sketches (Greenwald-Khanna quantile summaries and theta
sketches) so each group's state stays small however many rows it holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def approx_quantiles(df: DataFrame, key: str, value: str, probs: Sequence[float] = (0.5, 0.9, 0.99),
                     accuracy: int = 10_000, tolerance: float = 0.01) -> DataFrame:
    """Per key: exact count and quantiles that are values of the data.

    A quantile summary (rank error at most 1/``accuracy``) proposes a few
    candidates around each target. One more pass counts exactly how many
    values lie at or below each candidate, and the candidate whose share is
    closest to the target wins, so tied values never push the answer past
    ``tolerance``. The candidate table has one row per key and joins back
    behind a size check.
    """
    v = F.col(value)
    rows = df.where(F.col(key).isNotNull() & v.isNotNull() & ~F.isnan(v)).select(key, v.alias("_v"))
    offsets = (-0.9 * tolerance, -0.5 * tolerance, 0.0)
    grid = [min(1.0, max(0.0, q + o)) for q in probs for o in offsets]
    est = rows.groupBy(key).agg(F.count(F.lit(1)).alias("rows"),
                                F.percentile_approx("_v", grid, accuracy).alias("_cand"))
    cands = est.select(key, "_cand")
    counts = (rows.join(cands, key)
                  .groupBy(key).agg(*[F.count_if(F.col("_v") <= F.col("_cand")[i]).alias(f"_le{i}")
                                      for i in range(len(grid))]))
    out = est.join(counts, key)
    picks = []
    for j, q in enumerate(probs):
        options = [F.struct(F.abs(F.col(f"_le{i}") / F.col("rows") - q).alias("gap"),
                            F.col("_cand")[i].alias("value"))
                   for i in range(j * len(offsets), (j + 1) * len(offsets))]
        picks.append(F.array_min(F.array(*options))["value"].alias(f"p{int(round(q * 100))}"))
    return out.select(key, "rows", *picks)


def approx_distinct(df: DataFrame, keys: Sequence[str], value: str, log_entries: int = 14) -> DataFrame:
    """Per key group: exact rows and a distinct count of ``value`` from one theta sketch.

    A sketch keeps up to 2^``log_entries`` hashes: groups with fewer values are
    counted exactly, larger ones with a standard error under 1 % at the default.
    """
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.theta_sketch_estimate(F.theta_sketch_agg(value, log_entries)).cast("long").alias("customers"))
