"""Tables kept current from the landing feed, read as a stream of files.

* the current version of every order line, the row with the greatest
  ``received_at``;
* daily orders and revenue, counting rows that arrive within 48 hours;
* per partner and hour, delivered rows, mean minutes and on-time rows,
  counting rows that arrive within 6 hours.

Each micro-batch is reduced on its own and its small result stored under the
batch id; reads merge what the batches left. No state is kept between
batches. Lateness is decided per row (``received_at`` against ``order_date``)
and merging takes maxima or sums, so the order of files, the size of batches
and restarts never change a result. A batch id that is already stored is
skipped, so a replay after a restart doubles nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlytics.functions import is_exactly, nan_to_null, sum_or_zero

LINE_KEYS = ("order_id", "product_id")
COMPACT_AFTER_BATCHES = 50


def read_feed_stream(spark: SparkSession, landing: str, schema: T.StructType, files_per_trigger: int) -> DataFrame:
    """The landing folder as a stream of ``files_per_trigger`` files a micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)


# ---------------------------------------------------------------- what a batch leaves, and how batches merge

def latest_lines(rows: DataFrame, keys: Sequence[str] = LINE_KEYS, version: str = "received_at") -> DataFrame:
    """Per key, the row with the greatest ``version``, with its values exactly as they arrived."""
    others = [c for c in rows.columns if c not in keys]
    return (rows.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(version)).alias("_row"))
                .select(*keys, "_row.*").select(*rows.columns))


def _in_time(hours: int) -> Column:
    return F.col("received_at") <= F.col("order_date") + F.expr(f"INTERVAL {int(hours)} HOURS")


def day_sums(feed: DataFrame, lateness_hours: int = 48) -> DataFrame:
    """Orders and revenue per order date of the rows received in time, and when the last row of any kind came."""
    counted = F.when(_in_time(lateness_hours), F.to_date("order_date"))
    return (feed.groupBy(counted.alias("date"))
                .agg(F.count("order_id").alias("orders"), sum_or_zero(nan_to_null("order_total")).alias("revenue"),
                     F.max("received_at").alias("last_received")))


def add_days(sums: DataFrame) -> DataFrame:
    return sums.groupBy("date").agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"),
                                    F.max("last_received").alias("last_received"))


def finished_days(days: DataFrame, lateness_hours: int = 48) -> DataFrame:
    """Days that rows received from now on can no longer change, the feed being in arrival order."""
    seen = days.select(F.max("last_received")).scalar()
    closes = F.date_add("date", 1).cast("timestamp_ntz") + F.expr(f"INTERVAL {int(lateness_hours)} HOURS")
    return days.where(closes <= seen)


def partner_hour_sums(feed: DataFrame, lateness_hours: int = 6) -> DataFrame:
    """Rows, minutes and on-time rows per partner and hour of the rows received in time."""
    minutes = nan_to_null("delivery_time_minutes")
    # Built from wall-clock parts: truncating a timestamp would pass through the session's zone.
    hour = F.timestamp_add("HOUR", F.hour("order_date"), F.to_date("order_date").cast("timestamp_ntz"))
    return (feed.where(F.col("delivery_partner_id").isNotNull() & _in_time(lateness_hours))
                .groupBy("delivery_partner_id", hour.alias("window_start"))
                .agg(F.count(F.lit(1)).alias("rows"), F.sum(minutes).alias("minutes"), F.count(minutes).alias("timed"),
                     F.count_if(is_exactly("delivery_status_x", "On Time")).alias("on_time")))


def add_partner_hours(sums: DataFrame) -> DataFrame:
    return sums.groupBy("delivery_partner_id", "window_start").agg(
        *[F.sum(c).alias(c) for c in ("rows", "minutes", "timed", "on_time")])


# ---------------------------------------------------------------- storage

class BatchTable:
    """What micro-batches left, merged on read.

    ``path/batch=<id>`` holds one micro-batch's result. ``compact`` merges every
    batch up to an id into ``path/snapshot/upto=<id>``; reads start from the
    newest snapshot and add only later batches, so the cost of reading stays
    bounded however long the stream runs. Nothing is deleted: older batches and
    snapshots stay for audit and recovery.
    """

    def __init__(self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.merge = merge

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return fs.exists(p)

    def _ids(self, folder: str, prefix: str) -> list[int]:
        """Committed ids of ``folder/<prefix><id>`` sub-folders."""
        fs, p = self._fs(folder)
        if not fs.exists(p):
            return []
        ids = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name.startswith(prefix) and self._exists(f"{folder}/{name}/_SUCCESS"):
                ids.append(int(name[len(prefix):]))
        return sorted(ids)

    def write_batch(self, changes: DataFrame, batch_id: int) -> None:
        """Store one micro-batch's changes once; a replayed batch id is skipped."""
        target = f"{self.path}/batch={int(batch_id)}"
        if self._exists(f"{target}/_SUCCESS"):
            return
        changes.write.mode("append").parquet(target)

    def current(self) -> DataFrame:
        """All stored batches merged: the newest snapshot and the batches after it."""
        snapshots = self._ids(f"{self.path}/snapshot", "upto=")[-1:]
        parts = [f"{self.path}/snapshot/upto={s}" for s in snapshots]
        parts += [f"{self.path}/batch={b}" for b in self._ids(self.path, "batch=") if b > max(snapshots, default=-1)]
        if not parts:
            raise FileNotFoundError(f"no committed batches under {self.path}")
        # Each path is read as a folder of its own, so its name adds no column.
        return self.merge(self.spark.read.option("recursiveFileLookup", True).parquet(*parts))

    def last_batch(self) -> int:
        """The id of the newest stored batch."""
        return self._ids(self.path, "batch=")[-1]

    def pending_batches(self) -> int:
        """Committed batches not yet folded into a snapshot."""
        snapshots = self._ids(f"{self.path}/snapshot", "upto=")
        return len([b for b in self._ids(self.path, "batch=") if not snapshots or b > snapshots[-1]])

    def compact(self) -> int | None:
        """Fold all committed batches into a new snapshot; returns its batch id."""
        batches = self._ids(self.path, "batch=")
        if not batches:
            return None
        upto = batches[-1]
        target = f"{self.path}/snapshot/upto={upto}"
        if not self._exists(f"{target}/_SUCCESS"):
            self.current().write.mode("append").parquet(target)
        return upto


def run_available(stream: DataFrame, reduce: Callable[[DataFrame], DataFrame], table: BatchTable,
                  checkpoint: str, compact_after: int = COMPACT_AFTER_BATCHES) -> DataFrame:
    """Process every file now in the landing folder, then stop; resumable from ``checkpoint``.

    Once ``compact_after`` batches have piled up since the last snapshot, the
    table is compacted. Returns the merged table.
    """
    query = (stream.writeStream.option("checkpointLocation", checkpoint)
                   .foreachBatch(lambda rows, batch_id: table.write_batch(reduce(rows), batch_id))
                   .trigger(availableNow=True).start())
    query.awaitTermination()
    if table.pending_batches() >= compact_after:
        table.compact()
    return table.current()


def keep_current_lines(spark: SparkSession, landing: str, schema: T.StructType, table: str, checkpoint: str,
                       files_per_trigger: int = 1000) -> DataFrame:
    """Bring the current-lines table at ``table`` up to date with the landing folder."""
    return run_available(read_feed_stream(spark, landing, schema, files_per_trigger), latest_lines,
                         BatchTable(spark, table, latest_lines), checkpoint)


def keep_daily_totals(spark: SparkSession, landing: str, schema: T.StructType, table: str, checkpoint: str,
                      files_per_trigger: int = 1000, lateness_hours: int = 48) -> DataFrame:
    """Bring the daily totals at ``table`` up to date; days that are finished go to ``table``-finished.

    A file that lands late can still change a finished day, which is then
    written again; ``finished_totals`` reads each day's last row.
    """
    sink = BatchTable(spark, table, add_days)
    days = run_available(read_feed_stream(spark, landing, schema, files_per_trigger),
                         lambda rows: day_sums(rows, lateness_hours), sink, checkpoint)
    columns = ["date", "orders", "revenue"]
    batch = sink.last_batch()
    done = finished_days(days, lateness_hours).select(*columns, F.lit(batch).cast("long").alias("batch"))
    BatchTable(spark, f"{table}-finished", last_of_day).write_batch(done, batch)
    return days.where(F.col("date").isNotNull()).select(columns)


def last_of_day(rows: DataFrame) -> DataFrame:
    return latest_lines(rows, ("date",), "batch")


def finished_totals(spark: SparkSession, table: str) -> DataFrame:
    """Orders and revenue of every finished day, one row a date."""
    return BatchTable(spark, f"{table}-finished", last_of_day).current().drop("batch")


def keep_partner_minutes(spark: SparkSession, landing: str, schema: T.StructType, table: str, checkpoint: str,
                         files_per_trigger: int = 1000, lateness_hours: int = 6) -> DataFrame:
    """Bring the partner-hour table at ``table`` up to date with the landing folder."""
    hours = run_available(read_feed_stream(spark, landing, schema, files_per_trigger),
                          lambda rows: partner_hour_sums(rows, lateness_hours),
                          BatchTable(spark, table, add_partner_hours), checkpoint)
    return hours.select("delivery_partner_id", "window_start", "rows",
                        F.try_divide("minutes", "timed").alias("mean_minutes"), "on_time")
