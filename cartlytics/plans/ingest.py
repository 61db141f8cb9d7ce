"""Ingest job for raw CSV export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlytics.session import folder_of_source
from cartlytics.sources.feed_exports import ExportLoader
from cartlytics.sources.tables import read_feed_lines


def ingest_feed_exports_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load every not-yet-loaded export file of ``data_dir``; return all loaded typed rows.

    Typed rows and quarantined lines live under ``target`` (by default a
    stable folder for this source under the output root), so a rerun or a
    restart after a failure loads nothing twice.
    """
    loader = ExportLoader(spark, target or folder_of_source(spark, "feed_exports", data_dir))
    loader.load(read_feed_lines(spark, data_dir))
    return loader.typed_rows()
