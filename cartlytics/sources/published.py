"""Tables that are published in complete versions for many readers.

A run writes its rows to a folder of their own and then adds one row to the
table's list of versions. Readers take the newest version listed, so they
never see half a table, and a run that fails leaves the last version in place.
Nothing is deleted: readers of an older version keep their files. Remove old
versions once nothing reads them.

Rows lie in a folder per month, sorted by category, so a filter on the time
reads only its months and one on the category skips most of their pages.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlytics.operators.cleaning import as_date, filter_date_range, filter_values

MONTH_FOLDER = "month_folder"
VERSIONS = "version string, published_us long, source string"


def source_state(df: DataFrame) -> str:
    """Changes whenever the files behind ``df`` do; reads no columns."""
    files = df.groupBy(*[F.col(f"_metadata.{c}") for c in ("file_path", "file_size", "file_modification_time")]).count()
    state = files.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64(*files.columns)).alias("files")).first()
    return f"{state.n}-{state.files}"


class PublishedTable:
    """A table of orders at ``path``; ``time`` names the folders and ``order`` sorts the rows within them."""

    def __init__(self, spark: SparkSession, path: str, time: str = "order_date", order: str = "category"):
        self.spark, self.path, self.time, self.order = spark, path.rstrip("/"), time, order

    def versions(self) -> DataFrame:
        """Every complete version, with when and from what it was made."""
        try:
            return self.spark.read.schema(VERSIONS).parquet(f"{self.path}/versions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], VERSIONS)

    def newest(self, source: str | None = None) -> str | None:
        """The newest version, or the newest made from ``source``."""
        found = self.versions().where(F.lit(source is None) | (F.col("source") == F.lit(source)))
        row = found.orderBy(F.desc("published_us"), F.desc("version")).first()
        return row.version if row else None

    def publish(self, rows: DataFrame, source: str = "", by_month: bool = False) -> str:
        """Write ``rows`` as the next version and list it; returns its name.

        Shuffled rows are dealt by their size: large months are split over many
        tasks, and small ones share a task, so files neither grow nor multiply
        with the number of tasks. Rows that already lie in such partitions
        ``by_month`` stay where they are.
        """
        version = uuid.uuid4().hex
        foldered = rows.withColumn(MONTH_FOLDER, F.date_format(self.time, "yyyy-MM"))
        dealt = foldered if by_month else foldered.hint("rebalance", MONTH_FOLDER, self.order)
        (dealt.sortWithinPartitions(MONTH_FOLDER, self.order, self.time)
             .write.partitionBy(MONTH_FOLDER).parquet(f"{self.path}/data/{version}"))
        # The schema comes first, for empty tables; the entry in the list makes the version visible.
        rows.limit(0).coalesce(1).write.parquet(f"{self.path}/schemas/{version}")
        listed = self.spark.createDataFrame([(version, time.time_ns() // 1000, source)], VERSIONS)
        listed.coalesce(1).write.mode("append").parquet(f"{self.path}/versions")
        return version

    def read(self, version: str | None = None, start=None, end=None, values: Sequence[str] | None = None) -> DataFrame:
        """Rows of a version (the newest), optionally only those of dates from ``start`` to ``end`` and of some ``values``."""
        version = version or self.newest()
        if version is None:
            raise FileNotFoundError(f"nothing is published at {self.path}")
        schema = self.spark.read.parquet(f"{self.path}/schemas/{version}").schema
        folders = T.StructType([*schema.fields, T.StructField(MONTH_FOLDER, T.StringType())])
        rows = self.spark.read.schema(folders).parquet(f"{self.path}/data/{version}")
        if start is not None:
            rows = rows.where(F.col(MONTH_FOLDER).between(f"{as_date(start):%Y-%m}", f"{as_date(end):%Y-%m}"))
            rows = filter_date_range(rows, start, end, self.time)
        return filter_values(rows, self.order, values).select(schema.names)
