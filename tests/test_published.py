"""Published tables: versions, failures, and what a filter reads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartlytics.operators import cleaning
from cartlytics.operators.cleaning import dashboard_slice
from cartlytics.plans import preparation as p
from cartlytics.session import new_run_dir
from cartlytics.sources.published import PublishedTable

SCHEMA = "order_id long, order_date timestamp_ntz, category string"


def orders(spark, months=range(1, 13), copies=1):
    """Made-up orders of 2024, three a month, and one without a date or category."""
    rows = [(100 * m + i, dt.datetime(2024, m, 1 + 9 * i, 12), "ab"[i % 2]) for m in months for i in range(3)]
    return spark.createDataFrame((rows + [(1, None, None)]) * copies, SCHEMA)


def rows_of(df):
    return sorted(map(str, df.collect()))


def files_read(df):
    """Number of files that the scan of ``df`` opens."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    scan = execution.executedPlan().collectLeaves().head()
    return scan.metrics().apply("numFiles").value()


def test_readers_see_the_newest_complete_version(spark):
    table = PublishedTable(spark, new_run_dir(spark, "published_test"))
    with pytest.raises(FileNotFoundError):
        table.read()
    first = table.publish(orders(spark), "a")
    assert rows_of(table.read()) == rows_of(orders(spark)) and table.read().columns == orders(spark).columns
    broken = orders(spark, copies=2).withColumn("order_id", F.when(F.col("order_id") < 300, F.raise_error(F.lit("disk full")).cast("long")))
    with pytest.raises(Exception, match="disk full"):
        table.publish(broken)
    assert table.newest() == first and rows_of(table.read()) == rows_of(orders(spark))
    second = table.publish(orders(spark, copies=2), "b")
    assert table.newest() == second and table.newest("a") == first and table.newest("c") is None
    assert table.read().count() == 2 * 37 and table.read(first).count() == 37


def test_a_date_filter_reads_only_its_months(spark):
    table = PublishedTable(spark, new_run_dir(spark, "published_test"))
    table.publish(orders(spark))
    quarter = table.read(start="2024-02-05", end="2024-04-10")
    assert rows_of(quarter) == rows_of(dashboard_slice(orders(spark), "2024-02-05", "2024-04-10", None))
    assert files_read(quarter) < files_read(table.read()) and files_read(quarter) <= 6  # two categories a month
    chosen = table.read(start="2024-02-05", end="2024-04-10", values=["a"])
    assert rows_of(chosen) == rows_of(dashboard_slice(orders(spark), "2024-02-05", "2024-04-10", ["a"]))


def test_an_empty_table_can_be_published(spark):
    table = PublishedTable(spark, new_run_dir(spark, "published_test"))
    table.publish(orders(spark).where("order_id < 0"))
    assert table.read().collect() == [] and table.read().columns == ["order_id", "order_date", "category"]


def test_reports_share_the_prepared_orders(spark, odd):
    prepared = p.prepare_orders_job(spark, odd)
    table = p.published_orders(spark, odd)
    before = table.versions().count()
    sliced = p.report_orders(spark, odd, p.SLICE_START, p.SLICE_END, p.SLICE_CATEGORIES)
    assert rows_of(sliced) == rows_of(dashboard_slice(prepared, p.SLICE_START, p.SLICE_END, p.SLICE_CATEGORIES))
    assert table.versions().count() == before  # nothing was prepared again
    again = rows_of(p.publish_report_orders_job(spark, odd))
    assert again == rows_of(p.publish_report_orders_job(spark, odd)) and table.versions().count() == before + 2


def test_published_files_stay_small(spark, odd, monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_PER_PART", 200, raising=False)
    p.publish_report_orders_job(spark, odd)
    files = p.published_orders(spark, odd).read().groupBy(F.input_file_name()).count()
    assert files.agg(F.max("count")).first()[0] < 300
