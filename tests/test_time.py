from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from skydesk.functions.time import instant_literal, utc_date, whole_seconds_between


def test_utc_date_ignores_session_time_zone(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 14, 23, 30, tzinfo=dt.timezone.utc),)], "ts timestamp"
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert df.select(utc_date("ts").cast("string")).first()[0] == "2024-03-14"
            lit = df.select(F.unix_micros(instant_literal("2024-03-15 00:00:00"))).first()[0]
            assert lit == 1710460800 * 1_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_whole_seconds_round_down(spark):
    df = spark.createDataFrame([(0, 1_500_000), (0, -1_500_000), (0, 3_000_000)], "a long, b long")
    df = df.select(F.timestamp_micros("a").alias("a"), F.timestamp_micros("b").alias("b"))
    got = [r[0] for r in df.select(whole_seconds_between("a", "b")).collect()]
    assert got == [1, -2, 3]
