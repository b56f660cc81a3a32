"""Record values are the bulk of a log: jobs must not shuffle them once for every step or level of segments."""

import re

import pytest
from pyspark.sql import functions as F

from offsetvault.operators import archive as A
from offsetvault.operators import archiving

LOG = ("topic string, partition int, offset long, ts_ms long, ts_type int, key binary, value binary, headers array<struct<key:string,value:binary>>")


@pytest.fixture
def log(spark):
    """Made-up log of 200 records, and no broadcasts, as with more segments than one task can hold."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark.createDataFrame([("t", 0, i, i * 1000, 0, None, b"v" * 10, []) for i in range(200)], LOG)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def value_shuffles(df, capfd):
    """Exchanges of plain values. The one that counts copies of a record once moves partial results instead."""
    capfd.readouterr()
    df.explain("formatted")
    steps = re.findall(r"^\(\d+\) Exchange.*\nInput \[\d+\]: (.*)$", capfd.readouterr().out, re.M)
    assert steps
    return sum("value#" in columns for columns in steps)


def test_rolling_segments(log, capfd):
    rolled = archiving.roll_segments(log, 100)
    assert value_shuffles(rolled, capfd) == 1  # into offset bins; the carried sums need sizes only
    assert {(r.run, r.n) for r in rolled.groupBy("run").agg(F.count("*").alias("n")).collect()} == {(i, 10) for i in range(20)}


def test_record_columns_are_shuffled_once(log, capfd):
    places = A.segment_records(log, log.sparkSession.createDataFrame([("t", 0, 3, 5), ("t", 0, 4, 190)], "topic string, partition int, start_offset long, end_offset long"), [])
    rows = A.with_record_columns(places.select("topic", "partition", "offset"), log, ["value"])
    assert value_shuffles(rows, capfd) == 0 and rows.count() == 190
