"""CSV writers and readers with a header line and CSV quoting.

Fields holding commas, quotes or line breaks are quoted, a quote inside a
field is doubled, and null is an empty field. Reading uses the writer's
schema, so a written table reads back with the same types.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# An empty text is written as a pair of quotes. The reader turns it into a
# mark of its own first, since it takes a plain empty field for null.
EMPTY_MARK = "\x00empty"
WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}
READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": EMPTY_MARK}


def with_empty_texts(df: DataFrame) -> DataFrame:
    """Texts that were read as the empty mark as empty texts."""
    return df.select([F.when(F.col(f"`{f.name}`") == EMPTY_MARK, "").otherwise(F.col(f"`{f.name}`")).alias(f.name)
                      if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`") for f in df.schema])


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = (),
              single_file: bool = False, max_records_per_file: int = 1_000_000) -> None:
    """Write ``df`` as header CSV; optionally one file (for small result tables)."""
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("errorifexists").options(**WRITE_OPTIONS)
    if not single_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = False) -> DataFrame:
    """Read CSV written by :func:`write_csv` back with its schema.

    Large files are split over tasks. Fields that hold line breaks need
    ``multiline``, and then each file is read by one task.
    """
    return with_empty_texts(spark.read.options(**READ_OPTIONS).option("multiLine", str(multiline).lower())
                            .option("mode", "FAILFAST").schema(schema).csv(path))


def export_by_value(df: DataFrame, column: str, path: str) -> DataFrame:
    """Write one CSV folder per non-null value of ``column`` with every column kept.

    A copy of the column names the folders (Spark drops partition columns from
    the files themselves). Returns the rows written per value, counted from
    the files read back.
    """
    folder_col = f"{column}_folder"
    rows = df.where(F.col(column).isNotNull())
    # Dealt by size: a large value is split over tasks and small ones share a task, which bounds the number of files.
    write_csv(rows.withColumn(folder_col, F.col(column)).hint("rebalance", folder_col), path, partition_by=[folder_col])
    back = read_csv(df.sparkSession, path, T.StructType([*df.schema.fields, T.StructField(folder_col, T.StringType())]), multiline=True)
    return back.groupBy(column).agg(F.count(F.lit(1)).alias("rows_written"))


def read_orders_csv(spark: SparkSession, path: str, numeric: Sequence[str] = (), timestamps: Sequence[str] = (),
                    multiline: bool = False) -> DataFrame:
    """Read a header CSV of orders: every field as text, names normalised, then typed.

    Names are trimmed, lower-cased and spaces become ``_`` before any column is
    looked up. Numbers and timestamps are parsed by pattern; text that does
    not parse becomes null rather than failing the load. Fields that hold line
    breaks need ``multiline``; without it, large files are split over tasks.
    """
    from cartlytics.operators.cleaning import coerce_numerics, coerce_timestamps, normalize_column_names

    raw = (spark.read.options(**{**READ_OPTIONS, "inferSchema": "false"}).option("multiLine", str(multiline).lower())
                .csv(path))
    named = normalize_column_names(with_empty_texts(raw))
    return coerce_timestamps(coerce_numerics(named, numeric), timestamps)
