"""Load raw CSV export files, held as text lines, into typed order rows.

Each file (``batch_id``) starts with a header whose names vary in case and
spacing; names are normalised (trim, lower-case, spaces to ``_``) and
matched by name, so files may order their columns freely. Lines are split
into fields with CSV quoting by a JVM regular expression, which keeps the
work in whole-stage code generation. A line whose field count differs from
its header's is quarantined.

Loading is incremental and restart-safe: every run writes its rows, its
quarantined lines and its list of batches under a run folder, then a commit
marker. Readers see committed runs only, and a rerun skips every batch a
committed run already holds.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

# One field after a separating comma: a quoted field (quotes doubled inside)
# that ends at a comma or the end of the line, or any unquoted text.
FIELD_PATTERN = r',("[^"]*(?:""[^"]*)*"(?=,|$)|[^,]*)'
QUOTED_PATTERN = r'^"[^"]*(?:""[^"]*)*"$'
INTEGER_PATTERN = r"^-?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
TIMESTAMP_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(Z|[+-][0-9]{2}:[0-9]{2})?$"

ID_COLUMNS = ["order_id", "product_id", "customer_id_x"]
NUMBER_COLUMNS = ["order_total", "quantity", "delivery_time_minutes", "rating"]
TEXT_COLUMNS = ["category", "product_name", "area", "delivery_status_x"]
TIME_COLUMNS = ["order_date"]

PARSED_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("order_total", T.DoubleType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("category", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("customer_id_x", T.LongType()),
    T.StructField("area", T.StringType()),
    T.StructField("delivery_status_x", T.StringType()),
    T.StructField("delivery_time_minutes", T.DoubleType()),
    T.StructField("rating", T.DoubleType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType()),
])


def split_fields(line: Column) -> Column:
    """CSV fields of a line as an array of raw (still quoted) strings."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Strip the surrounding quotes of a quoted field and undouble inner quotes."""
    inner = F.regexp_replace(F.substring(field, 2, F.greatest(F.length(field) - 2, F.lit(0))), '""', '"')
    return F.when(field.rlike(QUOTED_PATTERN), inner).otherwise(field)


def normalize_header_name(name: Column) -> Column:
    """Trim, lower-case and turn spaces into underscores."""
    return F.regexp_replace(F.lower(F.trim(name)), " ", "_")


def parse_timestamp(text: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` (or with ``T``); a ``Z`` or ±HH:MM suffix is shifted to UTC."""
    ok = text.rlike(TIMESTAMP_PATTERN)
    day = F.regexp_extract(text, TIMESTAMP_PATTERN, 1)
    clock = F.regexp_extract(text, TIMESTAMP_PATTERN, 2)
    zone = F.regexp_extract(text, TIMESTAMP_PATTERN, 3)
    # Built from its parts, so the session zone plays no role; impossible dates give null.
    local = F.try_make_timestamp_ntz(
        F.substring(day, 1, 4).cast("int"), F.substring(day, 6, 2).cast("int"), F.substring(day, 9, 2).cast("int"),
        F.substring(clock, 1, 2).cast("int"), F.substring(clock, 4, 2).cast("int"),
        F.substring(clock, 7, 2).cast("decimal(16,6)"))
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = (F.when(zone.isin("", "Z"), F.lit(0))
                .otherwise(sign * (F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 5, 2).cast("int"))))
    return F.when(ok, F.timestamp_add("MINUTE", -minutes, local))


def typed_value(name: str, text: Column) -> Column:
    empty_to_null = F.when(text == "", None).otherwise(text)
    if name in ID_COLUMNS:
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
    if name in NUMBER_COLUMNS:
        return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    if name in TIME_COLUMNS:
        return F.when(text.rlike(TIMESTAMP_PATTERN), parse_timestamp(text))
    return empty_to_null


def parse_export_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined lines) of the given export lines.

    The header of each batch is its first line; it joins back on
    ``batch_id`` (one row per file, so files never form a hot key). Blank
    lines and repeated header lines are skipped.
    """
    headers = (lines.groupBy("batch_id")
                    .agg(F.min_by("line", "line_no").alias("_header"), F.min("line_no").alias("_header_no"))
                    .withColumn("_names", F.transform(split_fields(F.col("_header")),
                                                      lambda f: normalize_header_name(unquote(f)))))
    body = (lines.join(headers, "batch_id", "inner")
                 .where((F.col("line_no") != F.col("_header_no"))
                        & (F.trim(F.col("line")) != "")
                        & (F.col("line") != F.col("_header")))
                 .withColumn("_fields", split_fields(F.col("line"))))
    good = F.size("_fields") == F.size("_names")
    quarantine = body.where(~good).select("batch_id", "line_no", "line")
    parsed = body.where(good)

    def field(name: str) -> Column:
        pos = F.array_position(F.col("_names"), F.lit(name))
        raw = F.when(pos > 0, F.element_at(F.col("_fields"), pos.cast("int")))
        return typed_value(name, unquote(raw))

    typed = parsed.select(*[F.col(f.name) if f.name in ("batch_id", "line_no")
                            else field(f.name).cast(f.dataType).alias(f.name)
                            for f in PARSED_SCHEMA.fields])
    return typed, quarantine


class ExportLoader:
    """Incremental, restart-safe loads of export lines into ``target``."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target.rstrip("/")

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        path = f"{self.target}/{name}"
        with_run = T.StructType([*schema.fields, T.StructField("run", T.StringType())])
        try:
            df = self.spark.read.schema(with_run).parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], with_run)
        committed = self.committed_runs()
        return df.join(committed, "run", "left_semi")

    def committed_runs(self) -> DataFrame:
        schema = T.StructType([T.StructField("committed", T.BooleanType()), T.StructField("run", T.StringType())])
        try:
            return self.spark.read.schema(schema).parquet(f"{self.target}/commits").select("run")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], "run string")

    def loaded_batches(self) -> DataFrame:
        return self._read("batches", T.StructType([T.StructField("batch_id", T.StringType())])).select("batch_id")

    def typed_rows(self) -> DataFrame:
        return self._read("typed", PARSED_SCHEMA).drop("run")

    def quarantined_lines(self) -> DataFrame:
        return self._read("quarantine", QUARANTINE_SCHEMA).drop("run")

    def load(self, lines: DataFrame) -> str | None:
        """Parse and store every batch not yet committed; returns the run id or None."""
        # The new lines feed three writes; keep them for this load only.
        new = lines.join(self.loaded_batches(), "batch_id", "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            batches = new.select("batch_id").distinct()
            if batches.isEmpty():
                return None
            run = uuid.uuid4().hex
            typed, quarantine = parse_export_lines(new)
            typed.write.mode("errorifexists").parquet(f"{self.target}/typed/run={run}")
            quarantine.write.mode("errorifexists").parquet(f"{self.target}/quarantine/run={run}")
            batches.write.mode("errorifexists").parquet(f"{self.target}/batches/run={run}")
        finally:
            new.unpersist()
        self.spark.createDataFrame([(True,)], "committed boolean").write.mode("errorifexists").parquet(
            f"{self.target}/commits/run={run}")
        return run
