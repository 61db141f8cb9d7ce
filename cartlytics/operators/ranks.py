"""Exact quantiles of columns of any size.

Rows are counted per value once. The counts are dealt over partitions by
value and each partition's total is taken; only the partitions that hold a
wanted rank are looked at row by row. No task or list ever holds all values.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartlytics.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the output root and read back."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Stored rows (column_name, value, rows) of all non-null values, from one scan of ``df``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    return stored(df.select(F.inline(pairs)).where(F.col("value").isNotNull())
                    .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")), "value_counts")


def exact_quantiles(counts: DataFrame, probabilities: Sequence[float]) -> dict[str, list[float]]:
    """Each column's quantiles, interpolated linearly between neighbouring ranks.

    ``counts`` has rows (column_name, value, rows); columns without any value
    are left out of the result. NaN ranks above all numbers.
    """
    dealt = stored(counts.repartitionByRange("column_name", "value").withColumn("part", F.spark_partition_id()), "value_ranks")
    # One row per column and partition.
    totals = dealt.groupBy("column_name", "part").agg(F.sum("rows").alias("rows")).orderBy("column_name", "part").collect()
    parts: dict[str, list[tuple[int, int]]] = {}
    for row in totals:
        parts.setdefault(row.column_name, []).append((row.part, row.rows))

    wanted: dict[tuple[str, int], set[int]] = {}  # ranks within a column's partition
    places = {}
    for column, sizes in parts.items():
        ends = list(accumulate(n for _, n in sizes))
        for p in probabilities:
            position = p * (ends[-1] - 1)
            for rank in {int(position), min(int(position) + 1, ends[-1] - 1)}:
                i = next(i for i, end in enumerate(ends) if rank < end)
                places[column, rank] = sizes[i][0], rank - (ends[i] - sizes[i][1])
                wanted.setdefault((column, sizes[i][0]), set()).add(rank - (ends[i] - sizes[i][1]))
    if not wanted:
        return {}

    def any_of(conditions: list[Column]) -> Column:
        found = conditions[0]
        for condition in conditions[1:]:
            found = found | condition
        return found

    here = {key: (F.col("column_name") == key[0]) & (F.col("part") == key[1]) for key in wanted}
    upto = F.sum("rows").over(Window.partitionBy("column_name", "part").orderBy("value"))
    ranked = dealt.where(any_of(list(here.values()))).withColumn("upto", upto)
    holds = [here[key] & (F.col("upto") > rank) & (F.col("upto") - F.col("rows") <= rank)
             for key, ranks in wanted.items() for rank in ranks]
    rows = ranked.where(any_of(holds)).collect()  # one or two a quantile

    def value(column: str, rank: int) -> float:
        part, within = places[column, rank]
        return next(r.value for r in rows if (r.column_name, r.part) == (column, part) and r.upto - r.rows <= within < r.upto)

    found = {}
    for column, sizes in parts.items():
        last = sum(n for _, n in sizes) - 1
        found[column] = []
        for p in probabilities:
            low = int(p * last)
            share = p * last - low
            a, b = value(column, low), value(column, min(low + 1, last))
            found[column].append(a if share == 0 else (1 - share) * a + share * b)
    return found
