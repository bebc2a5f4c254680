"""Lake promotion, warehouse loads, retries and metric merges on made-up objects and rows."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F
from fleetlake.plans import lake as L
from fleetlake.plans import warehouse as W

ELAPSED = "struct<months:int,days:int,micros:bigint>"
MET_SCHEMA = f"operating_period string, time_elapsed {ELAPSED}, distance_travelled double, correlation_id string"
OBJ_SCHEMA = "file_key string, body string, size_bytes long, last_modified timestamp"


def hours(h):
    return (0, 0, h * 3600 * 10**6)


def test_upsert_elapsed_and_distance(spark):
    target = spark.createDataFrame([("p", hours(1), 5.0, "b1"), ("q", hours(3), 7.0, "b1")], MET_SCHEMA)
    new = spark.createDataFrame([("p", hours(2), None, "b2"), ("n", hours(4), None, "b2")], MET_SCHEMA)
    e = {r["operating_period"]: r for r in W.upsert_elapsed(target, new).collect()}
    assert (e["p"]["time_elapsed"]["micros"], e["p"]["distance_travelled"], e["p"]["correlation_id"]) == (hours(2)[2], 5.0, "b1")
    assert (e["n"]["distance_travelled"], e["n"]["correlation_id"]) == (None, "b2")
    assert e["q"]["distance_travelled"] == 7.0
    d = {r["operating_period"]: r for r in W.upsert_distance(target, new).collect()}
    assert (d["p"]["time_elapsed"]["micros"], d["p"]["distance_travelled"], d["p"]["correlation_id"]) == (hours(1)[2], None, "b1")
    assert d["n"]["time_elapsed"]["micros"] == hours(4)[2]


def _rec(**kw):
    base = {"event": "update", "on": "vehicle", "at": "2019-06-01T10:00:01Z", "organization_id": "org_0",
            "data": {"id": "v1", "location": {"lat": 52.5, "lng": 13.4, "at": "2019-06-01T10:00:00Z"}}}
    base.update(kw)
    return json.dumps(base)


def _objects(spark, items):
    return spark.createDataFrame([(k, b, len(b), dt.datetime(2019, 6, 2)) for k, b in items], OBJ_SCHEMA)


def test_lake_keeps_greatest_key_and_replaces_same_names(spark):
    lake = tempfile.mkdtemp(prefix="lake-test-") + "/lake"
    first = _objects(spark, [("a/2019-06-01.json", _rec()), ("b/2019-06-01.json", _rec(organization_id="org_1")),
                             ("2019-06-01-keep.json", _rec())])
    rows = L.validate_and_promote_day(spark, first, lake, "2019-06-01")
    keys = {r["file_key"] for r in rows.collect()}
    assert keys == {"b/2019-06-01.json", "2019-06-01-keep.json"}
    # A later run with a smaller key for the same name does not displace the winner; others stay.
    later = _objects(spark, [("0/2019-06-01.json", _rec(organization_id="late"))])
    L.validate_and_promote_day(spark, later, lake, "2019-06-01")
    day = {r["file_key"] for r in L.read_lake_day(spark, lake, "2019-06-01").collect()}
    assert day == {"b/2019-06-01.json", "2019-06-01-keep.json"}
    # A date without objects adds nothing and raises nothing.
    assert L.validate_and_promote_day(spark, later, lake, "2019-06-05").count() == 0
    with pytest.raises(ValueError):
        L.validate_and_promote_day(spark, later, lake, "")


def _day_objects(spark, extra=()):
    recs = [
        _rec(),
        _rec(event="register", data={"id": "v1"}, at="2019-06-01T09:00:00Z"),
        _rec(event="deregister", data={"id": "v1"}, at="2019-06-01T11:00:00Z"),
        _rec(on="operating_period", event="create", data={"id": "op_1", "start": "2019-06-01T08:00:00Z", "finish": "2019-06-01T18:00:00Z"}),
        *extra,
    ]
    return _objects(spark, [("data/2019-06-01-x.json", "\n".join(recs))])


def test_assign_row_ids_dense_in_load_order(spark):
    rows = spark.createDataFrame(
        [("b", 1), ("a", 2), ("a", 0), ("c", 0), ("b", 0)], "lake_key string, record_pos int"
    )
    got = sorted((r["lake_key"], r["record_pos"], r["uid"]) for r in W.assign_row_ids(rows, 10).collect())
    assert [g[2] for g in sorted(got, key=lambda g: (g[0], g[1]))] == [11, 12, 13, 14, 15]


def test_empty_winner_arriving_later_removes_smaller_key(spark):
    lake = tempfile.mkdtemp(prefix="lake-test-") + "/lake"
    L.validate_and_promote_day(spark, _objects(spark, [("a/2019-06-01.json", _rec())]), lake, "2019-06-01")
    assert L.read_lake_day(spark, lake, "2019-06-01").count() == 1
    # An empty object with a greater key for the same name wins and leaves the name without rows.
    L.validate_and_promote_day(spark, _objects(spark, [("b/2019-06-01.json", "")]), lake, "2019-06-01")
    assert L.read_lake_day(spark, lake, "2019-06-01").count() == 0
    # A smaller key arriving afterwards does not displace the empty winner.
    L.validate_and_promote_day(spark, _objects(spark, [("0/2019-06-01.json", _rec())]), lake, "2019-06-01")
    assert L.read_lake_day(spark, lake, "2019-06-01").count() == 0


def test_periods_are_measured_before_metrics_are_merged(spark, capsys):
    tables = [spark.createDataFrame([], W.SCHEMAS[n]) for n in reversed(W.SCHEMAS)]
    W.merged_period_metrics(*tables, "b").explain()
    plan = capsys.readouterr().out
    assert "Join" in plan or "LocalTableScan" in plan
    assert "Window" not in plan and "ATAN2" not in plan
