"""Cases that once went wrong. All records are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from fleetlake.functions.geodesy import fold_latitude, fold_longitude
from fleetlake.functions.jsonrec import with_split_records
from fleetlake.functions.jsonschema import load_schema, validation_errors
from fleetlake.operators.components import connected_components
from fleetlake.operators.periods import cross_batch_shifts
from fleetlake.plans.lake import read_lake_day, validate_and_promote_day
from fleetlake.session import fresh_workspace


def test_every_record_of_a_large_object_is_kept(spark):
    record = F.lit(json.dumps({"note": "x" * 9_000}))
    body = spark.range(1).select(F.array_join(F.array_repeat(record, 15_500), ",").alias("body"))
    row = with_split_records(body).select(F.length("body").alias("n"), "malformed", F.size("records").alias("records")).first()
    assert row.n > 139_000_000 and not row.malformed and row.records == 15_500


def test_long_chains_are_one_component(spark):
    links = [(f"{i:03}", f"{i + 1:03}") for i in range(150)] + [("x", "y"), ("y", "y"), (None, "x")]
    found = connected_components(spark.createDataFrame(links, "u string, v string")).collect()
    assert sorted(map(tuple, found)) == [(f"{i:03}", "000") for i in range(151)] + [("x", "x"), ("y", "x")]


def test_positions_in_range_stay_as_they_are(spark):
    rows = spark.createDataFrame([(13.4, 13.4), (-89.9, -180.0), (100.0, 190.0)], "lat double, lng double")
    got = rows.select(fold_latitude(F.col("lat")), fold_longitude(F.col("lng"))).collect()
    assert [tuple(r) for r in got] == [(13.4, 13.4), (-89.9, -180.0), (80.0, -170.0)]


def test_schema_names_with_quotes_and_unknown_keywords(spark):
    schema = {"type": "object", "properties": {"it's": {"type": "string"}, 'a "b"': {"type": "number"}}, "required": ["it's"]}
    value = F.parse_json(F.lit(json.dumps({"it's": 1, 'a "b"': 2})))
    assert spark.range(1).select(validation_errors(value, load_schema(schema))).first()[0] == ["it's"]
    with pytest.raises(ValueError):
        load_schema({"type": "object", "title": "t"})


def test_shifts_end_at_the_next_later_deregister(spark):
    rows = [
        (1, "v", "register", 10, "a"), (2, "v", "deregister", 10, "b"), (3, "v", "deregister", 30, "b"),
        (4, "v", "deregister", 20, "b"), (5, "v", "register", 25, "b"), (6, "v", "register", 40, "a"),
    ]
    regs = spark.createDataFrame(rows, "uid long, vehicle_id string, event string, t long, correlation_id string")
    regs = regs.withColumn("event_time", F.timestamp_seconds("t")).withColumn("organization_id", F.lit("o"))
    assert [(r.register_uid, r.deregister_uid) for r in cross_batch_shifts(regs).collect()] == [(1, 4)]


def _objects(spark, bodies):
    rows = [(key, body, len(body)) for key, body in bodies.items()]
    frame = spark.createDataFrame(rows, "file_key string, body string, size_bytes long")
    return frame.withColumn("last_modified", F.timestamp_seconds(F.lit(0)))


def test_resent_objects_replace_their_stored_records(spark):
    event = {
        "event": "update", "on": "vehicle", "at": "2025-05-01T00:00:00Z", "organization_id": "o",
        "data": {"id": "v", "location": {"lat": 1.5, "lng": 2.5, "at": "2025-05-01T00:00:00Z"}},
    }
    good, name, lake = json.dumps(event), "2025-05-01-x.json", fresh_workspace(spark, "resent")

    def promote(bodies):
        rows = validate_and_promote_day(spark, _objects(spark, bodies), lake, "2025-05-01")
        return [r.file_key for r in rows.collect()]

    assert promote({f"a/{name}": good, f"b/{name}": good}) == [f"b/{name}"]
    assert promote({f"a/{name}": good, f"b/{name}": "{"}) == [f"a/{name}"]
    assert promote({f"a/{name}": " "}) == []
    assert read_lake_day(spark, lake, "2025-05-01").count() == 0
