"""Calendar ages on UTC fields."""

import datetime as dt

from pyspark.sql import functions as F

from fleetlake.functions.calendar import calendar_age, elapsed_micros


def test_age_examples(spark):
    rows = [
        (dt.datetime(2019, 1, 31), dt.datetime(2019, 3, 1), (1, 1, 0)),
        (dt.datetime(2019, 1, 20), dt.datetime(2019, 3, 10), (1, 21, 0)),
        (dt.datetime(2020, 2, 28, 23), dt.datetime(2020, 3, 1, 1), (0, 1, 7_200_000_000)),
        (dt.datetime(2019, 3, 1), dt.datetime(2019, 1, 31), (-1, -1, 0)),
        (dt.datetime(2019, 6, 1, 10), dt.datetime(2019, 6, 1, 10), (0, 0, 0)),
    ]
    df = spark.createDataFrame([(a, b) for a, b, _ in rows], "s timestamp, f timestamp")
    got = df.select(calendar_age(F.col("s"), F.col("f")).alias("a"), elapsed_micros(F.col("s"), F.col("f")).alias("e")).collect()
    for (s, f, expect), r in zip(rows, got):
        assert (r["a"]["months"], r["a"]["days"], r["a"]["micros"]) == expect
        assert r["e"] == int((f - s).total_seconds() * 1_000_000)


def test_age_independent_of_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 1, 31, 23, 30), dt.datetime(2019, 3, 1, 0, 30))], "s timestamp, f timestamp")
    utc = df.select(calendar_age(F.col("s"), F.col("f")).alias("a")).first()["a"]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = df.select(calendar_age(F.col("s"), F.col("f")).alias("a")).first()["a"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
