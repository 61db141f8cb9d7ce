"""Streaming jobs: restarts, late rows and re-sent versions, on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartlytics.plans import streams
from cartlytics.session import folder_of_source, new_run_dir
from cartlytics.streaming import feeds
from tests.compare import assert_same

SCHEMA = ("order_id long, product_id long, order_date timestamp_ntz, order_total double, "
          "delivery_partner_id long, delivery_time_minutes double, delivery_status_x string, "
          "received_at timestamp_ntz")


def t(day, hour=0, minute=0):
    return dt.datetime(2024, 1, day, hour, minute)


# Made-up landing rows, grouped into drops in arrival order.
DROPS = [
    [(1, 10, t(1, 9), 100.0, 7, 12.0, "On Time", t(1, 9, 30)),
     (1, 11, t(1, 9), 100.0, 7, 12.0, "On Time", t(1, 9, 30)),
     (2, 10, t(1, 20), float("nan"), 8, float("nan"), "on time", t(1, 21))],
    [(1, 10, t(1, 9), 100.0, 7, 14.0, "Late", t(2, 8)),           # re-sent version
     (1, 10, t(1, 9), 100.0, 7, 14.0, "Late", t(2, 8)),           # exact copy
     (3, 12, t(2, 10), 50.0, 7, 20.0, "On Time", t(2, 12))],
    [(4, 10, t(1, 5), 70.0, 8, 9.0, "On Time", t(4, 6)),          # more than 48 hours late
     (5, 10, t(4, 1), None, None, 9.0, "On Time", t(4, 2)),
     (6, 13, t(4, 2), 30.0, 8, 11.0, "On Time", t(4, 9))],        # more than 6 hours late
]


def land(spark, landing, drops):
    for i, rows in enumerate(drops):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{landing}/drop-{i:05d}")


def schema(spark):
    return spark.createDataFrame([], SCHEMA).schema


def test_current_lines_survive_restart_and_ignore_old_versions(spark):
    run = new_run_dir(spark, "stream_test")
    land(spark, f"{run}/landing", DROPS[:2])
    feeds.keep_current_lines(spark, f"{run}/landing/*", schema(spark), f"{run}/table", f"{run}/ckpt", 1)
    # Later drops arrive after a stop; one carries an older version of a line.
    older = [(1, 10, t(1, 9), 100.0, 7, 99.0, "Old", t(1, 23))]
    for i, rows in enumerate([DROPS[2], older], start=2):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{run}/landing/drop-{i:05d}")
    cur = feeds.keep_current_lines(spark, f"{run}/landing/*", schema(spark), f"{run}/table", f"{run}/ckpt", 1)
    rows = {(r.order_id, r.product_id): r for r in cur.collect()}
    assert len(rows) == 7
    assert rows[(1, 10)].delivery_status_x == "Late" and rows[(1, 10)].received_at == t(2, 8)
    assert rows[(2, 10)].order_total != rows[(2, 10)].order_total  # NaN kept as it arrived


def test_daily_totals_drop_late_rows_and_match_batch(spark):
    run = new_run_dir(spark, "stream_test")
    land(spark, f"{run}/landing", DROPS[:1])
    feeds.keep_daily_totals(spark, f"{run}/landing/*", schema(spark), f"{run}/table", f"{run}/ckpt", 1)
    for i, rows in enumerate(DROPS[1:], start=1):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{run}/landing/drop-{i:05d}")
    out = feeds.keep_daily_totals(spark, f"{run}/landing/*", schema(spark), f"{run}/table", f"{run}/ckpt", 1)
    got = {r.date: (r.orders, r.revenue) for r in out.collect()}
    assert got == {dt.date(2024, 1, 1): (5, 400.0), dt.date(2024, 1, 2): (1, 50.0),
                   dt.date(2024, 1, 4): (2, 30.0)}


def test_partner_hours_count_only_rows_within_six_hours(spark):
    run = new_run_dir(spark, "stream_test")
    land(spark, f"{run}/landing", DROPS)
    out = feeds.keep_partner_minutes(spark, f"{run}/landing/*", schema(spark), f"{run}/table", f"{run}/ckpt", 2)
    got = {(r.delivery_partner_id, r.window_start): (r.rows, r.mean_minutes, r.on_time) for r in out.collect()}
    assert got[(7, t(1, 9))] == (2, 12.0, 2) and got[(7, t(2, 10))] == (1, 20.0, 1)
    assert got[(8, t(1, 20))][0] == 1 and got[(8, t(1, 20))][1] is None and got[(8, t(1, 20))][2] == 0
    assert (8, t(1, 5)) not in got and (8, t(4, 2)) not in got
    assert len(got) == 3


def test_a_replayed_batch_is_skipped_and_compaction_keeps_the_sums(spark):
    run = new_run_dir(spark, "stream_test")

    def add(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"))

    def batch(rows):
        return spark.createDataFrame(rows, "k int, n long")

    table = feeds.BatchTable(spark, f"{run}/table", add)
    table.write_batch(batch([(1, 5), (2, 1)]), 0)
    table.write_batch(batch([(1, 5), (2, 1)]), 0)
    table.write_batch(batch([(1, 2)]), 1)
    assert sorted(map(tuple, table.current().collect())) == [(1, 7), (2, 1)]
    assert table.compact() == 1 and table.pending_batches() == 0
    table.write_batch(batch([(2, 4), (3, 1)]), 2)
    assert sorted(map(tuple, table.current().collect())) == [(1, 7), (2, 5), (3, 1)]


@pytest.mark.parametrize("keep", [feeds.keep_current_lines, feeds.keep_daily_totals, feeds.keep_partner_minutes])
def test_file_order_and_batch_size_do_not_matter(spark, keep):
    results = []
    for drops, files in ((DROPS, 1), (DROPS[::-1], 1), (DROPS, 10)):
        run = new_run_dir(spark, "stream_test")
        land(spark, f"{run}/landing", drops)
        out = keep(spark, f"{run}/landing/*", schema(spark), f"{run}/table", f"{run}/ckpt", files)
        results.append(sorted(map(str, out.collect())))
    assert results[0] == results[1] == results[2]


def test_only_days_that_cannot_change_are_finished(spark):
    run = new_run_dir(spark, "stream_test")
    land(spark, f"{run}/landing", DROPS)
    feeds.keep_daily_totals(spark, f"{run}/landing/*", schema(spark), f"{run}/table", f"{run}/ckpt", 1)
    done = feeds.BatchTable(spark, f"{run}/table-finished", lambda rows: rows).current()
    assert [r.date for r in done.collect()] == [dt.date(2024, 1, 1)]  # the feed has come to the 4th


def test_a_late_file_leaves_one_row_per_finished_day(spark):
    run = new_run_dir(spark, "stream_test")
    land(spark, f"{run}/landing", DROPS)
    feeds.keep_daily_totals(spark, f"{run}/landing/*", schema(spark), f"{run}/table", f"{run}/ckpt", 1)
    before = [tuple(r) for r in feeds.finished_totals(spark, f"{run}/table").collect()]
    late = [(9, 10, t(1, 7), 11.0, 7, 12.0, "On Time", t(1, 8))]  # received in time, but its file lands last
    spark.createDataFrame(late, SCHEMA).coalesce(1).write.parquet(f"{run}/landing/drop-00009")
    feeds.keep_daily_totals(spark, f"{run}/landing/*", schema(spark), f"{run}/table", f"{run}/ckpt", 1)
    after = [tuple(r) for r in feeds.finished_totals(spark, f"{run}/table").collect()]
    assert before == [(dt.date(2024, 1, 1), 5, 400.0)] and after == [(dt.date(2024, 1, 1), 6, 411.0)]


def test_a_second_run_reads_only_new_files(spark, tmp_path):
    feed = tmp_path / "order_feed.parquet"
    spark.createDataFrame(DROPS[0], SCHEMA).coalesce(1).write.parquet(str(feed))
    first = streams.daily_totals_job(spark, str(tmp_path))
    assert [r.orders for r in first.collect()] == [3]
    folder = folder_of_source(spark, "stream_daily_totals", str(tmp_path))
    batches = feeds.BatchTable(spark, f"{folder}/table", feeds.add_days)
    assert batches.last_batch() == 0
    again = streams.daily_totals_job(spark, str(tmp_path))
    assert again.collect() == first.collect() and batches.last_batch() == 0
    spark.createDataFrame(DROPS[1], SCHEMA).coalesce(1).write.mode("append").parquet(str(feed))
    assert sorted(r.orders for r in streams.daily_totals_job(spark, str(tmp_path)).collect()) == [1, 5]
    assert batches.last_batch() == 1


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [(streams.current_lines_job, streams.UPSERT_ORDER_LINES_STREAM_SQL),
                                     (streams.daily_totals_job, streams.STREAMING_DAILY_TOTALS_SQL),
                                     (streams.partner_minutes_job, streams.STREAMING_PARTNER_MINUTES_SQL)])
def test_streams_match_sql(spark, request, tables, job, sql):
    data_dir = request.getfixturevalue(tables)
    assert_same(job(spark, data_dir), sql, data_dir)
