"""Rules of where jobs keep data, and of what survives a round trip."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartlytics.operators.cleaning import customer_tenure
from cartlytics.operators.forecasting import extend_with_zeros
from cartlytics.session import checkpoint_dir, folder_of_source
from cartlytics.sources.csv_files import read_csv, write_csv


def test_similar_sources_have_their_own_folders(spark):
    long = "/data/" + "x" * 200
    sources = ["/data/a-b", "/data/a_b", long + "/1", "s3://bucket/a", "s3://other/a", "/y" + long + "/1"]
    assert len({folder_of_source(spark, "loads", s) for s in sources}) == len(sources)


def test_a_cluster_without_a_shared_folder_is_an_error():
    class Conf:
        def get(self, key, default=None):
            return default

    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

        def getConf(self):
            return Conf()

    class Session:
        sparkContext, conf = Context(), Conf()

    with pytest.raises(ValueError, match="share"):
        checkpoint_dir(Session())


def test_empty_text_and_null_survive_csv(spark, tmp_path):
    df = spark.createDataFrame([(1, ""), (2, None), (3, 'a "b", c')], "id int, note string")
    write_csv(df, str(tmp_path / "out"), single_file=True)
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "out"), df.schema).collect())) == [(1, ""), (2, None), (3, 'a "b", c')]


def test_series_reach_the_end_of_history(spark):
    day = dt.date(2025, 12, 29)
    daily = spark.createDataFrame([("a", day, 3), ("b", day + dt.timedelta(2), 1)], "area string, date date, orders long")
    rows = extend_with_zeros(daily, ["area"], dt.date(2025, 12, 31)).where("area = 'a'").orderBy("date").collect()
    assert [(r.date.day, r.orders) for r in rows] == [(29, 3), (30, 0), (31, 0)]


def test_a_hot_customers_join_partition_is_split(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        hot = spark.range(0, 60_000, 1, 6).select(
            F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id")).alias("customer_id_x"),
            F.expr("timestamp_ntz'2025-01-01' + make_dt_interval(0, 0, 0, id)").alias("order_date"))
        out = customer_tenure(hot)
        out.collect()
        assert "skew=true" in out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
