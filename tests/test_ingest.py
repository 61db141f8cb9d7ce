"""CSV export ingestion against a brute-force parser built on Python's csv module."""

import csv
import datetime as dt
import re

import pandas as pd
import pytest

from cartlytics.plans.ingest import ingest_feed_exports_job
from cartlytics.session import new_run_dir
from cartlytics.sources.feed_exports import PARSED_SCHEMA, ExportLoader, parse_export_lines
from cartlytics.sources.tables import read_feed_lines

INT = re.compile(r"^-?[0-9]+$")
DEC = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")
TS = re.compile(r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(Z|[+-][0-9]{2}:[0-9]{2})?$")


def _value(name, text):
    if text is None:
        return None
    if name in ("order_id", "product_id", "customer_id_x"):
        return int(text) if INT.match(text) and abs(int(text)) < 2 ** 63 else None
    if name in ("order_total", "quantity", "delivery_time_minutes", "rating"):
        return float(text) if DEC.match(text) else None
    if name == "order_date":
        m = TS.match(text)
        if not m:
            return None
        try:
            t = dt.datetime.fromisoformat(f"{m.group(1)} {m.group(2)}")
        except ValueError:
            return None
        z = m.group(3)
        if z and z != "Z":
            sign = -1 if z[0] == "-" else 1
            t -= sign * dt.timedelta(hours=int(z[1:3]), minutes=int(z[4:6]))
        return t
    return text if text != "" else None


def brute_force(lines: pd.DataFrame):
    rows, bad = [], []
    for batch, g in lines.groupby("batch_id"):
        g = g.sort_values("line_no")
        header_line = g.iloc[0]["line"]
        names = [h.strip().lower().replace(" ", "_") for h in next(csv.reader([header_line]))]
        for _, r in g.iloc[1:].iterrows():
            if r["line"].strip() == "" or r["line"] == header_line:
                continue
            fields = next(csv.reader([r["line"]]))
            if len(fields) != len(names):
                bad.append((batch, r["line_no"]))
                continue
            by_name = dict(zip(names, fields))
            rows.append(tuple([batch, r["line_no"]] + [_value(f.name, by_name.get(f.name))
                                                        for f in PARSED_SCHEMA.fields[2:]]))
    return rows, bad


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_parsed_rows_match_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    lines = read_feed_lines(spark, data_dir)
    typed, quarantine = parse_export_lines(lines)
    expect_rows, expect_bad = brute_force(lines.toPandas())
    got = {(r[0], r[1]): tuple(r) for r in typed.collect()}
    assert len(got) == len(expect_rows)
    for e in expect_rows:
        g = got[(e[0], e[1])]
        for a, b, f in zip(g, e, PARSED_SCHEMA.fields):
            if isinstance(b, float):
                assert a is not None and abs(a - b) <= 1e-9 * max(1.0, abs(b)), (f.name, e)
            else:
                assert a == b, (f.name, a, b, e)
    assert sorted((r[0], r[1]) for r in quarantine.collect()) == sorted(expect_bad)


def test_made_up_lines_cover_quoting_and_bad_values(spark):
    # Invented export lines: quoted commas and quotes, bad numbers, zones, short lines.
    lines = [
        ("x/a.csv", 1, " Order ID ,Product_Name,ORDER TOTAL,order_date,Notes"),
        ("x/a.csv", 2, '1,"Milk, 1 L",245.0,2024-01-01 02:00:00+05:30,'),
        ("x/a.csv", 3, '2,"Say ""hi""",abc,2024-01-01T10:00:00Z,n'),
        ("x/a.csv", 4, "3,Tea,1d,01/02/2024 10:00,"),
        ("x/a.csv", 5, ""),
        ("x/a.csv", 6, " Order ID ,Product_Name,ORDER TOTAL,order_date,Notes"),
        ("x/a.csv", 7, "4,Eggs,12"),
        ("x/a.csv", 8, "5,,-3.5,2024-02-30 10:00:00,,extra"),
        ("x/a.csv", 9, "6,,-3.5,2024-03-01 10:00:00,"),
    ]
    df = spark.createDataFrame(lines, "batch_id string, line_no long, line string")
    typed, quarantine = parse_export_lines(df)
    got = {r["line_no"]: r for r in typed.collect()}
    assert sorted(got) == [2, 3, 4, 9]
    assert got[2]["product_name"] == "Milk, 1 L" and got[2]["order_total"] == 245.0
    assert got[2]["order_date"] == dt.datetime(2023, 12, 31, 20, 30)
    assert got[3]["product_name"] == 'Say "hi"' and got[3]["order_total"] is None
    assert got[3]["order_date"] == dt.datetime(2024, 1, 1, 10, 0)
    assert got[4]["order_total"] is None and got[4]["order_date"] is None
    assert got[9]["product_name"] is None and got[9]["order_total"] == -3.5
    assert sorted(r["line_no"] for r in quarantine.collect()) == [7, 8]


def test_rerun_and_restart_load_nothing_twice(spark, odd):
    target = new_run_dir(spark, "ingest_test")
    lines = read_feed_lines(spark, odd)
    batches = [r[0] for r in lines.select("batch_id").distinct().collect()]
    loader = ExportLoader(spark, target)
    # A first run that stopped after some files; the next run loads the rest only.
    assert loader.load(lines.where(lines.batch_id.isin(batches[:1]))) is not None
    first = loader.typed_rows().count()
    ingest_feed_exports_job(spark, odd, target)
    again = ingest_feed_exports_job(spark, odd, target)
    typed, _ = parse_export_lines(lines)
    assert again.count() == typed.count() >= first
    assert again.select("batch_id", "line_no").distinct().count() == again.count()
