"""Data-explorer profiles: describe, value counts, histograms, filter domain,
landing-table quality and arrival lateness.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from cartlytics.operators.ranks import count_values, exact_quantiles

NUMERIC_PROFILE_COLUMNS = [
    "order_year", "order_total", "quantity", "mrp", "margin_percentage", "total_orders",
    "avg_order_value", "delivery_time_minutes", "delivery_duration", "delivery_delay",
    "distance_km", "rating",
]
TEXT_PROFILE_COLUMNS = ["category", "customer_segment", "area", "delivery_status_x",
                        "sentiment", "payment_method"]


def _long_form(df: DataFrame, columns: Sequence[str], cast: str) -> DataFrame:
    """Unpivot the columns into (column_name, value) rows, keeping nulls out."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(cast).alias("value"))
                      for c in columns])
    return (df.select(F.inline(pairs))
              .where(F.col("value").isNotNull()))


def describe_columns(df: DataFrame, columns: Sequence[str] = NUMERIC_PROFILE_COLUMNS) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per numeric column.

    One scan counts the rows of every value; all figures come from the counts.
    Columns with no values still get a row with count 0.
    """
    counts = count_values(df, columns)
    quartiles = exact_quantiles(counts, (0.25, 0.5, 0.75))
    n, v = F.col("rows"), F.col("value")
    means = counts.groupBy("column_name").agg((F.sum(v * n) / F.sum(n)).alias("mean"))
    # Squares are taken about the mean, or large values with a small spread would lose it.
    figures = counts.join(means, "column_name").groupBy("column_name").agg(
        F.sum(n).alias("count"), F.first("mean").alias("mean"),
        F.sqrt(F.try_divide(F.sum(n * (v - F.col("mean")) ** 2), F.sum(n) - 1)).alias("std"),
        F.min(v).alias("min"), F.max(v).alias("max"))
    names = df.sparkSession.createDataFrame([(c, *quartiles.get(c, (None,) * 3)) for c in columns],
                                            "column_name string, p25 double, p50 double, p75 double")
    return names.join(figures, "column_name", "left").select(
        "column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean", "std", "min", "p25", "p50", "p75", "max")


def value_counts(df: DataFrame, columns: Sequence[str] = TEXT_PROFILE_COLUMNS) -> DataFrame:
    """Frequency, share and rank of every non-null value of each text column."""
    long = _long_form(df, columns, "string")
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    by_col = Window.partitionBy("column_name")
    ranked = Window.partitionBy("column_name").orderBy(F.desc("rows"), F.asc("value"))
    return counts.select(
        "column_name", "value", "rows",
        (F.col("rows") / F.sum("rows").over(by_col)).alias("share"),
        F.row_number().over(ranked).cast("int").alias("rank"))


def value_histograms(df: DataFrame, spec: Sequence[tuple[str, int]] = (("order_total", 30),
                                                                      ("delivery_time_minutes", 20))) -> DataFrame:
    """Equal-width bins between each column's min and max, empty bins included.

    One scan counts the rows of every value of all columns, and the counts are
    binned. The last bin also holds the maximum; a constant column gets one
    bin. NaN takes no part.
    """
    counts = count_values(df, [c for c, _ in spec]).where(~F.isnan("value"))
    bounds = counts.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi")).collect()
    bins = dict(spec)
    # One row per column: its bounds and number of bins.
    sizes = df.sparkSession.createDataFrame([(r.column_name, r.lo, r.hi, 1 if r.lo == r.hi else bins[r.column_name]) for r in bounds],
                                            "column_name string, lo double, hi double, bins int")
    lo, hi, n = F.col("lo"), F.col("hi"), F.col("bins")
    width = (hi - lo) / n
    place = F.when(n == 1, 1).otherwise(F.least(F.floor((F.col("value") - lo) / width).cast("int") + 1, n))
    counted = counts.join(F.broadcast(sizes), "column_name").groupBy("column_name", place.alias("bin")).agg(F.sum("rows").alias("rows"))
    grid = sizes.select("*", F.explode(F.sequence(F.lit(1), n)).alias("bin"))
    end = F.when(F.col("bin") == n, hi).otherwise(lo + F.col("bin") * width)
    return (grid.join(counted, ["column_name", "bin"], "left")
                .select("column_name", F.col("bin").cast("int").alias("bin"), (lo + (F.col("bin") - 1) * width).alias("bin_start"),
                        end.alias("bin_end"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def filter_domain(df: DataFrame) -> DataFrame:
    """Distinct categories (sorted by code point) and the first and last order dates."""
    cats = df.where(F.col("category").isNotNull()).select("category").distinct()
    categories = cats.agg(F.array_sort(F.collect_list("category"))).scalar()
    dates = df.agg(F.to_date(F.min("order_date")).alias("first_date"),
                   F.to_date(F.max("order_date")).alias("last_date"))
    return dates.select(categories.alias("categories"), "first_date", "last_date")


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5, columns: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in an explicit order, with rank 1..n."""
    order = [F.asc(c) for c in order_by]
    top = df.orderBy(*order).limit(n)
    cols = list(columns) if columns else df.columns
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


def _typed_slot(dt: T.DataType) -> str:
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return "d"
    if isinstance(dt, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return "l"
    if isinstance(dt, T.TimestampNTZType):
        return "t"
    if isinstance(dt, T.TimestampType):
        return "z"
    if isinstance(dt, T.DateType):
        return "a"
    if isinstance(dt, T.BooleanType):
        return "b"
    return "s"


SLOT_TYPES = {"d": "double", "l": "bigint", "t": "timestamp_ntz", "z": "timestamp", "a": "date",
              "b": "boolean", "s": "string"}


def feed_quality_report(df: DataFrame, keys: Sequence[str] = ("order_id", "product_id")) -> DataFrame:
    """Per column: rows, nulls, NaN values and distinct values; plus copy counts.

    NaN is not null here and counts as one distinct value. Distinct values of
    all columns come from one unpivot into typed (position, value) rows and
    one distinct, rather than one distinct aggregate per column.
    ``exact_copies`` is rows minus distinct whole rows; ``resent_versions`` is
    distinct whole rows minus distinct key pairs.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in fields:
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n_{f.name}"))
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"nan_{f.name}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"nan_{f.name}"))
    counts = df.agg(*aggs)

    def slot_struct(i: int, f: T.StructField):
        mine = _typed_slot(f.dataType)
        return F.struct(F.lit(i + 1).alias("position"),
                        *[(F.col(f.name).cast(t) if k == mine else F.lit(None).cast(t)).alias(k)
                          for k, t in SLOT_TYPES.items()],
                        F.col(f.name).isNull().alias("_null"))

    long = (df.select(F.inline(F.array(*[slot_struct(i, f) for i, f in enumerate(fields)])))
              .where(~F.col("_null")).drop("_null"))
    distinct = long.distinct().groupBy("position").agg(F.count(F.lit(1)).alias("distinct_values"))
    distinct_rows = df.distinct().select(F.count(F.lit(1))).scalar()
    distinct_keys = df.select(*keys).distinct().select(F.count(F.lit(1))).scalar()
    per_column = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.col(f"n_{f.name}").alias("nulls"), F.col(f"nan_{f.name}").alias("nans"))
        for i, f in enumerate(fields)])
    table = counts.select(F.col("_rows").alias("rows"), F.inline(per_column))
    # One row per column on each side.
    return (table.join(F.broadcast(distinct), "position", "left").select(
        F.col("position").cast("int").alias("position"), "column_name",
        F.col("rows").cast("long").alias("rows"), F.col("nulls").cast("long").alias("nulls"),
        F.col("nans").cast("long").alias("nans"),
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
        (F.col("rows") - distinct_rows).cast("long").alias("exact_copies"),
        (distinct_rows - distinct_keys).cast("long").alias("resent_versions")))


def late_arrival_profile(df: DataFrame, keys: Sequence[str] = ("order_id", "product_id")) -> DataFrame:
    """Arrival lag (received_at − order_date) buckets per order month.

    A row is re-sent when its key has a row with an earlier ``received_at``;
    that earliest time is a per-key aggregate joined back on the key.
    """
    first_seen = df.groupBy(*keys).agg(F.min("received_at").alias("_first_seen"))
    rows = df.where(F.col("order_date").isNotNull()).join(first_seen, list(keys), "left")
    lag_us = F.expr("timestampdiff(MICROSECOND, order_date, received_at)")
    hour_us = 3_600_000_000
    return (rows.withColumn("_lag", lag_us)
                .groupBy(F.date_format("order_date", "yyyy-MM").alias("order_month"))
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.count_if(F.col("_lag") <= hour_us).alias("within_1h"),
                     F.count_if(F.col("_lag") <= 24 * hour_us).alias("within_1d"),
                     F.count_if(F.col("_lag") <= 7 * 24 * hour_us).alias("within_7d"),
                     F.count_if(F.col("_lag") > 30 * 24 * hour_us).alias("over_30d"),
                     (F.max("_lag") / float(hour_us)).alias("max_lag_hours"),
                     F.count_if(F.col("received_at") > F.col("_first_seen")).alias("resent_rows")))
