"""Column functions on small hand-made rows, odd rows included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dealsmith.functions import times


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).collect()[0]["out"]


def test_compact_times(spark):
    assert one(spark, times.display_time(times.parse_compact("v")), "20160216232746") == "23:27:46 2016-02-16"
    assert one(spark, times.parse_compact("v"), "20161316232746") is None
    assert one(spark, times.parse_compact("v"), "2016021623274") is None
    assert one(spark, times.parse_compact("v"), 20160216232746, "v bigint") == dt.datetime(2016, 2, 16, 23, 27, 46)
    assert one(spark, times.to_compact(times.parse_compact("v")), "20160216232746") == 20160216232746


def test_iso_times(spark):
    assert one(spark, times.parse_iso("v"), "2016-01-04T10:00:00Z") == dt.datetime(2016, 1, 4, 10, 0, 0)
    for bad in ("", None, "2016-13-01T00:00:00Z", "2016-01-04 10:00:00"):
        assert one(spark, times.parse_iso("v"), bad) is None


def test_uuid_time(spark):
    got = one(spark, times.uuid_time("v"), "c232ab00-9414-11ec-b3c8-9f6bdeced846")
    assert got == dt.datetime(2022, 2, 22, 19, 22, 22)
    upper = one(spark, times.uuid_time("v"), "C232AB00-9414-11EC-B3C8-9F6BDECED846")
    assert upper == got


def test_uuid_time_matches_python(spark, base_dir):
    import uuid

    users = spark.read.parquet(f"{base_dir}/user_profiles.parquet").select(
        "time_of_creation", times.uuid_time_millis("time_of_creation").alias("ms")
    )
    for row in users.collect():
        ticks = uuid.UUID(row["time_of_creation"]).time
        assert row["ms"] == (ticks - times.UUID_EPOCH_OFFSET) // 10000


def test_json_fields_keep_raw_numbers(spark):
    df = spark.createDataFrame([('{"timestamp": 20160216080004, "name": "a"}',)], "v string")
    got = df.select(F.from_json("v", "map<string,string>")["timestamp"].alias("t")).collect()[0]["t"]
    assert got == "20160216080004"
