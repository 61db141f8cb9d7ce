"""Plan shapes: no Python UDF in report jobs, and windows without keys only over aggregated rows."""

import pytest

from cartlytics.plans import planning, preparation, reports, series

JOBS = [getattr(m, n) for m in (reports, preparation, series, planning) for n in dir(m)
        if n.endswith(("_report", "_job")) and callable(getattr(m, n))
        and n not in ("export_category_files_job", "forecast_stock_bands_job", "prepare_orders_job", "publish_report_orders_job",
                      "current_order_lines_job", "feed_quality_report_job")]

BARRIERS = {"Aggregate", "GlobalLimit", "LocalLimit", "Generate", "Union", "Deduplicate", "Expand"}


def _children(node):
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _unkeyed_windows(node):
    if node.nodeName() == "Window" and node.partitionSpec().isEmpty():
        yield node
    for child in _children(node):
        yield from _unkeyed_windows(child)


def _reaches_scan_without_barrier(node) -> bool:
    for child in _children(node):
        name = child.nodeName()
        if name in BARRIERS:
            continue
        if name in ("Relation", "LogicalRelation", "HadoopFsRelation", "LogicalRDD"):
            return True
        if _reaches_scan_without_barrier(child):
            return True
    return False


def _nodes(node):
    yield node
    for child in _children(node):
        yield from _nodes(child)


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan()
    names = {n.nodeName() for n in _nodes(plan)}
    assert not names & {"BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                        "MapInPandas"}, names
    for w in _unkeyed_windows(plan):
        assert not _reaches_scan_without_barrier(w), f"window without keys over raw rows in {job.__name__}"


def test_checker_flags_a_window_over_raw_rows(spark, sf001):
    from pyspark.sql import functions as F
    from pyspark.sql.window import Window

    from cartlytics.sources.tables import read_order_feed

    bad = read_order_feed(spark, sf001).withColumn("r", F.row_number().over(Window.orderBy("order_date")))
    good = read_order_feed(spark, sf001).groupBy("area").count().withColumn(
        "r", F.row_number().over(Window.orderBy("count")))
    bad_windows = list(_unkeyed_windows(bad._jdf.queryExecution().optimizedPlan()))
    good_windows = list(_unkeyed_windows(good._jdf.queryExecution().optimizedPlan()))
    assert bad_windows and _reaches_scan_without_barrier(bad_windows[0])
    assert good_windows and not _reaches_scan_without_barrier(good_windows[0])
