"""Cleaning of the landing feed: outlier fences, calendar parts, tenure, dedupe.

The dashboard load (``prepare_orders``) drops order-value and delivery-time
outliers with sequential interquartile fences, derives calendar parts from the
order time and attaches each customer's first order time and tenure.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartlytics.session import new_run_dir
from cartlytics.operators.ranks import exact_quantiles, stored
from cartlytics.functions import (col_of, instant_to_wall_clock, wall_clock, weekday0, weekend_flag,
                                  without_nans)


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Trim, lower-case and replace spaces with ``_`` in every column name."""
    names = [normalize_name(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalising: {names}")
    return df.toDF(*names)


def normalize_name(name: str) -> str:
    return name.strip().lower().replace(" ", "_")


# ---------------------------------------------------------------- outlier fences

FENCE_SCHEMA = ("step int, column_name string, q1 double, q3 double, lower_fence double, upper_fence double, "
                "rows_in long, rows_dropped long")


def outlier_fences(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> list[tuple]:
    """Per column, as in ``FENCE_SCHEMA``: exact quartiles, the k·IQR fences and the rows coming in and dropped.

    Fences of a later column cover the rows that earlier ones leave. Rows are
    counted once per combination of values, so ``df`` is read once, whatever
    the number of columns. A column without values has null fences.
    """
    left = stored(df.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows")), "fence_counts")
    found = []
    for step, c in enumerate(columns, start=1):
        values = (left.where(F.col(c).isNotNull()).groupBy(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                      .agg(F.sum("rows").alias("rows")))
        q1, q3 = exact_quantiles(values, (0.25, 0.75)).get(c, (None, None))
        lower, upper = (None, None) if q1 is None else (q1 - k * (q3 - q1), q3 + k * (q3 - q1))
        inside = _inside(c, lower, upper)
        counts = left.agg(F.sum("rows").alias("all"), F.sum(F.when(inside, F.col("rows"))).alias("kept")).first()
        found.append((step, c, q1, q3, lower, upper, counts["all"] or 0, (counts["all"] or 0) - (counts["kept"] or 0)))
        left = left.where(inside)
    return found


def _inside(column: str, lower: float | None, upper: float | None) -> Column:
    c = F.col(column)
    return c.isNull() if lower is None else c.isNull() | ((c >= lower) & (c <= upper))


def iqr_filter(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Drop rows strictly outside each column's fences, one column after another.

    Null values are never dropped. The fences are plain numbers in the
    resulting plan, so the filter reaches the scan.
    """
    for _, c, _, _, lower, upper, _, _ in outlier_fences(df, columns, k):
        df = df.where(_inside(c, lower, upper))
    return df


def outlier_fence_report(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """The fences of every column and the rows that each drops."""
    return df.sparkSession.createDataFrame(outlier_fences(df, columns, k), FENCE_SCHEMA)


# ---------------------------------------------------------------- calendar and tenure

def calendar_features(df: DataFrame, ts: str = "order_date") -> DataFrame:
    """Year, month, ISO week, day, weekday (Monday = 0), hour and a 0/1 weekend flag."""
    t = F.col(ts)
    return df.withColumns({
        "order_year": F.year(t).cast("int"),
        "order_month": F.month(t).cast("int"),
        "order_week": F.weekofyear(t).cast("int"),
        "order_day": F.dayofmonth(t).cast("int"),
        "order_dayofweek": weekday0(t).cast("int"),
        "order_hour": F.hour(t).cast("int"),
        "is_weekend": weekend_flag(t).cast("int"),
    })


def customer_tenure(df: DataFrame, customer: str = "customer_id_x", ts: str = "order_date") -> DataFrame:
    """Attach each customer's first order time and whole days since it.

    The first order time is an aggregate per customer (partial aggregation
    absorbs a hot customer), stored and joined back. Both join sides are then
    plain shuffles, so adaptive execution can split the hot customer's rows;
    rows without a customer are spread by their order. A null customer or time
    gives null for both columns.
    """
    path = new_run_dir(df.sparkSession, "customer_first_orders")
    (df.where(F.col(customer).isNotNull()).groupBy(customer).agg(F.min(ts).alias("_first"))
       .withColumn("_spread", F.lit(0)).write.parquet(path))
    firsts = df.sparkSession.read.parquet(path)
    spread = F.when(F.col(customer).isNull(), F.pmod(F.xxhash64(F.col(ts)), F.lit(1000)).cast("int")).otherwise(F.lit(0))
    joined = df.withColumn("_spread", spread).join(firsts, on=[customer, "_spread"], how="left")
    first = F.when(F.col(ts).isNotNull(), F.col("_first"))
    return (joined
            .withColumn("first_order_date", first)
            .withColumn("customer_tenure",
                        F.expr(f"timestampdiff(DAY, first_order_date, {ts})").cast("long"))
            .drop("_first")
            .select(*df.columns, "first_order_date", "customer_tenure"))


ROWS_PER_PART = 250_000


def deal_by_month(df: DataFrame, ts: str = "order_date", key: str = "order_id") -> tuple[DataFrame, int]:
    """Number, in a column ``_part``, the parts that rows fall into when dealt by month; also returns how many there are.

    Parts hold about ``ROWS_PER_PART`` rows each, so their number follows the
    table. Large months fill several parts and small ones share one.
    """
    dated = df.withColumn("_month", F.coalesce(F.date_format(ts, "yyyy-MM"), F.lit("")))
    months = dated.groupBy("_month").agg(F.count(F.lit(1)).alias("_rows"))
    months = stored(months.withColumn("_upto", F.sum("_rows").over(Window.orderBy("_month"))), "order_months")
    rows = months.agg(F.max("_upto")).first()[0] or 0
    place = F.col("_upto") - 1 - F.pmod(F.xxhash64(key, ts), F.col("_rows"))
    dealt = dated.join(F.broadcast(months), "_month").withColumn("_part", F.floor(place / ROWS_PER_PART).cast("int"))
    return dealt.select(*df.columns, "_part"), rows // ROWS_PER_PART + 1


def customer_tenure_by_month(df: DataFrame, customer: str = "customer_id_x", ts: str = "order_date") -> DataFrame:
    """The columns of ``customer_tenure``, with the rows left in partitions by month.

    Whole rows are shuffled once, to their month. Each customer's first order
    time is sent to the parts that hold rows of that customer, so neither a
    frequent customer nor a large table makes a large partition.
    """
    dealt, parts = deal_by_month(df, ts)
    firsts = (dealt.where(F.col(customer).isNotNull()).groupBy(F.col(customer).alias("_customer"))
              .agg(F.min(ts).alias("_first"), F.collect_set("_part").alias("_parts"))
              .select("_customer", "_first", F.explode("_parts").alias("_part")))
    rows = dealt.select(F.col(customer).alias("_customer"), "_part", F.struct(*df.columns).alias("_row"))
    together = firsts.unionByName(rows, allowMissingColumns=True).repartitionById(parts, F.col("_part"))
    first = F.min("_first").over(Window.partitionBy("_part", "_customer"))
    return (together.withColumn("_first", first).where(F.col("_row").isNotNull()).select("_row.*", "_first")
            .withColumn("first_order_date", F.when(F.col(ts).isNotNull(), F.col("_first")))
            .withColumn("customer_tenure", F.expr(f"timestampdiff(DAY, first_order_date, {ts})").cast("long"))
            .drop("_first"))


PREPARED_EXTRA_COLUMNS = ["order_month", "order_week", "order_day", "order_dayofweek",
                          "order_hour", "is_weekend", "first_order_date", "customer_tenure"]


def prepare_orders(df: DataFrame, outliers: bool = True,
                   fence_columns: Sequence[str] = ("order_total", "delivery_time_minutes")) -> DataFrame:
    """The dashboard load: NaN as null, fences, calendar parts and tenure.

    Fences and first-order times use the table as given (before any report
    filter), so a date or category filter is applied after this step. Rows
    come in partitions by month, of bounded size.
    """
    clean = without_nans(df)
    if outliers:
        clean = iqr_filter(clean, list(fence_columns))
    return calendar_features(customer_tenure_by_month(clean)).select(*df.columns, *PREPARED_EXTRA_COLUMNS)


# ---------------------------------------------------------------- current versions

TEXT_COLUMNS = ["category", "product_name", "customer_segment", "area",
                "delivery_status_x", "sentiment", "payment_method"]
CATALOG_FILLS = ["category", "product_name", "mrp", "margin_percentage"]


def latest_versions(df: DataFrame, keys: Sequence[str] = ("order_id", "product_id"),
                    version: str = "received_at") -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    A grouped ``max_by`` keeps partial aggregation, so exact copies and older
    versions collapse on the map side before the shuffle. Rows tied on key and
    version are exact copies, so the pick among them does not matter.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    return (df.groupBy(*keys)
              .agg(F.max_by(packed, F.col(version)).alias("_row"))
              .select(*keys, *[F.col("_row")[c].alias(c) for c in others])
              .select(*df.columns))


def trim_text(df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Strip surrounding white space; a value empty after trimming becomes null."""
    def clean(c: str) -> Column:
        t = F.regexp_replace(F.col(c), r"^\s+|\s+$", "")
        return F.when(t == "", None).otherwise(t)
    return df.withColumns({c: clean(c) for c in columns if c in df.columns})


def fill_from_catalog(df: DataFrame, catalog: DataFrame,
                      columns: Sequence[str] = CATALOG_FILLS, key: str = "product_id") -> DataFrame:
    """Take null product attributes from the catalog row with the same product id."""
    cat = catalog.select(key, *[F.col(c).alias(f"_cat_{c}") for c in columns])
    joined = df.join(cat, on=key, how="left")
    return (joined.withColumns({c: F.coalesce(F.col(c), F.col(f"_cat_{c}")) for c in columns})
                  .select(*df.columns))


def current_order_lines(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Current version of every order line, trimmed and completed from the catalog."""
    latest = latest_versions(feed)
    return fill_from_catalog(trim_text(without_nans(latest)), catalog)


def dedupe_and_fill(df: DataFrame, id_cols: Sequence[str], order_by: str,
                    fills: dict | None = None) -> DataFrame:
    """Generic cleaning: trimmed text, one row per id (latest by ``order_by``), nulls filled."""
    out = latest_versions(trim_text(df, [f.name for f in df.schema.fields
                                         if f.dataType.simpleString() == "string"]),
                          keys=id_cols, version=order_by)
    return out.fillna(fills) if fills else out


# ---------------------------------------------------------------- filters

def as_date(value: str | date | datetime) -> date:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value)[:10])


def filter_date_range(df: DataFrame, start, end, ts: str = "order_date") -> DataFrame:
    """Rows whose calendar date of ``ts`` lies in [start, end]; the bound is sargable."""
    lo = datetime.combine(as_date(start), datetime.min.time())
    hi = datetime.combine(as_date(end) + timedelta(days=1), datetime.min.time())
    t = F.col(ts)
    return df.where((t >= wall_clock(lo)) & (t < wall_clock(hi)))


def filter_values(df: DataFrame, column: str, values: Sequence[str] | None) -> DataFrame:
    """Exact membership; an empty or missing list keeps every row."""
    if not values:
        return df
    return df.where(col_of(column).isin(list(values)))


def filter_timeframe(df: DataFrame, days: int | None, as_of, ts: str = "promised_delivery_time") -> DataFrame:
    """Rows with ``ts`` at or after ``as_of`` minus ``days``; no upper bound."""
    if days is None:
        return df
    start = _as_timestamp(as_of) - timedelta(days=days)
    return df.where(F.col(ts) >= wall_clock(start))


def _as_timestamp(value) -> datetime:
    if isinstance(value, datetime):
        return value
    if isinstance(value, date):
        return datetime.combine(value, datetime.min.time())
    return datetime.fromisoformat(str(value))


def dashboard_slice(df: DataFrame, start, end, categories: Sequence[str] | None) -> DataFrame:
    """The sidebar filter: calendar date range, then exact category membership."""
    return filter_values(filter_date_range(df, start, end), "category", categories)


# ---------------------------------------------------------------- coercion

NUMBER_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
TIMESTAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd HH:mm", "yyyy-MM-dd")
ZONED_FORMATS = ("yyyy-MM-dd HH:mm:ssXXX", "yyyy-MM-dd'T'HH:mm:ssXXX", "yyyy-MM-dd'T'HH:mm:ssX")


def coerce_numerics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the listed (existing) columns as doubles; text that is not a number becomes null.

    The pattern admits plain and scientific decimals only, so ``1d``, ``n/a``
    and currency-prefixed text give null; NaN becomes null as well.
    """
    def parse(c: str) -> Column:
        text = F.col(c).cast("string")
        value = F.when(text.rlike(NUMBER_TEXT), F.trim(text).try_cast("double"))
        return F.nanvl(value, F.lit(None).cast("double"))
    return df.withColumns({c: parse(c) for c in columns if c in df.columns})


def coerce_timestamps(df: DataFrame, columns: Sequence[str], formats: Sequence[str] = TIMESTAMP_FORMATS,
                      zoned_formats: Sequence[str] = ZONED_FORMATS) -> DataFrame:
    """Parse the listed (existing) columns as UTC wall-clock timestamps; bad text becomes null.

    Text with a zone offset is shifted to UTC; text without one is taken as
    given. The first format that parses wins.
    """
    def parse(c: str) -> Column:
        text = F.trim(F.col(c).cast("string"))
        # Zoned text gives an instant; plain text is read as UTC. Either way the
        # UTC wall clock is taken, so the session zone never matters.
        zoned = [F.try_to_timestamp(text, F.lit(f)) for f in zoned_formats]
        plain = [F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(f + "X")) for f in formats]
        return F.coalesce(*[instant_to_wall_clock(t) for t in zoned + plain])
    return df.withColumns({c: parse(c) for c in columns if c in df.columns})


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with a value in every listed column."""
    return df.dropna(subset=list(columns))


def split_recent(df: DataFrame, days: int = 30, ts: str = "order_date") -> DataFrame:
    """Tag rows 'prior' (before latest − days), 'recent' (after it) or null (exactly on it)."""
    cutoff = df.select(F.max(ts)).scalar() - F.expr(f"INTERVAL {int(days)} DAYS")
    t = F.col(ts)
    return df.withColumn("period", F.when(t < cutoff, "prior").when(t > cutoff, "recent"))
