"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartlytics.session import new_run_dir


ROW_GROUP_BYTES = 16 << 20


def store(df: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
    """Write ``df`` as Parquet under the shared output root and read it back.

    Later steps then start from files that outlive any executor, and the
    planner sees a plain scan: it can prune columns, choose a join by real
    sizes and split a hot key.

    With ``large_rows``, for rows of some megabytes each, every row is checked
    against a small row group. Otherwise a writer gathers a hundred rows
    before it looks at their size, and a reader takes them all at once.
    """
    path = new_run_dir(df.sparkSession, name)
    writer = df.write
    if large_rows:
        writer = writer.option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.size.row.check.min", 1)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
