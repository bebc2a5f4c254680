"""Splitting, routing, validation and flattening of bucket objects built in the test.

Every object body and record below is made up for the test.
"""

import json

import pytest
from pyspark.sql import functions as F

from fleetlake.functions.jsonschema import load_schema
from fleetlake.operators import records as R

A = json.dumps({"event": "register", "on": "vehicle", "at": "2019-06-01T10:00:00Z", "organization_id": "org_0", "data": {"id": "v1"}})
B = json.dumps({
    "event": "update", "on": "vehicle", "at": "2019-06-01T10:00:01Z", "organization_id": "org_0",
    "data": {"id": "v1", "location": {"lat": 52.51, "lng": 13.4, "at": "2019-06-01T10:00:00Z"}},
})
PRETTY = json.dumps(json.loads(A), indent=2)

FRAMINGS = {
    "one": (A, 1),
    "pretty": (PRETTY, 1),
    "comma": (A + "," + B, 2),
    "comma_newline": (A + ",\n" + B, 2),
    "lines_lf": (A + "\n" + B + "\n", 2),
    "lines_crlf": (A + "\r\n" + B + "\r\n", 2),
    "empty": ("", 0),
    "blank": (" \n\n  ", 0),
    "bracketed": ("[" + A + "," + B + "]", None),
    "adjacent": (A + B, None),
    "trailing_comma": (A + ",", None),
    "junk": (A + " junk", None),
    "bracket_junk": (A + "]junk", None),
    "number": ("42", None),
    "blank_line_between": (A + "\n\n" + B, None),
    "truncated": (A + "\n" + B[:-5], None),
    "nan": ('{"a": NaN}', None),
}


@pytest.fixture(scope="module")
def objects(spark):
    rows = [(f"data/2019-06-01-{k}.json", body, len(body.encode()), None) for k, (body, _) in FRAMINGS.items()]
    return spark.createDataFrame(rows, "file_key string, body string, size_bytes long, last_modified timestamp")


def test_framings(objects):
    got = {}
    for r in R.split_json_records(objects).collect():
        got.setdefault(r["file_key"], []).append(r)
    for k, (_, expect) in FRAMINGS.items():
        rows = got.get(f"data/2019-06-01-{k}.json", [])
        if expect is None:
            assert len(rows) == 1 and rows[0]["malformed"] and rows[0]["record"] is None, k
        else:
            assert len(rows) == expect and not any(r["malformed"] for r in rows), k
            assert sorted(r["record_pos"] for r in rows) == list(range(expect))


def test_framings_give_equal_records(objects):
    recs = {
        r["file_key"]: r["record"]
        for r in R.split_json_records(objects).where(F.col("record_pos") == 0).collect()
    }
    parsed = {k: json.loads(v) for k, v in recs.items()}
    assert parsed["data/2019-06-01-one.json"] == parsed["data/2019-06-01-pretty.json"] == json.loads(A)


def test_duplicate_keys_last_wins(spark):
    df = spark.createDataFrame([("k", '{"a": 1, "a": 2}')], "file_key string, body string")
    (row,) = R.split_json_records(df).collect()
    assert json.loads(row["record"]) == {"a": 2}


def _update(**over):
    rec = json.loads(B)
    for path, value in over.items():
        node = rec
        keys = path.split("__")
        for k in keys[:-1]:
            node = node[k]
        if value is ...:
            del node[keys[-1]]
        else:
            node[keys[-1]] = value
    return json.dumps(rec)


VALIDITY = {
    "lat_text": (_update(data__location__lat="52.5"), False),
    "lat_bool": (_update(data__location__lat=True), False),
    "lat_null": (_update(data__location__lat=None), False),
    "lat_missing": (_update(data__location__lat=...), False),
    "id_number": (_update(data__id=7), False),
    "data_list": (_update(data=[]), False),
    "no_org": (_update(organization_id=...), False),
    "lat_int": (_update(data__location__lat=52), True),
    "extra_field": (_update(notes="x" * 6000), True),
    "reg_no_id": (json.dumps({"event": "deregister", "on": "vehicle", "at": "x", "organization_id": "o", "data": {}}), False),
    "period_no_finish": (json.dumps({"event": "create", "on": "operating_period", "at": "x", "organization_id": "o", "data": {"id": "p", "start": "s"}}), False),
}


def test_validation_cases(spark):
    rows = [(f"v/{k}.json", body) for k, (body, _) in VALIDITY.items()]
    rows.append(("v/exp.json", B.replace('"lat": 52.51', '"lat": 5.25e1')))
    df = spark.createDataFrame(rows, "file_key string, body string")
    got = {r["file_key"]: r for r in R.validate_event_records(df).collect()}
    for k, (_, ok) in VALIDITY.items():
        assert got[f"v/{k}.json"]["is_valid"] is ok, (k, got[f"v/{k}.json"]["errors"])
    assert got["v/exp.json"]["is_valid"]
    assert "data.location.lat" in got["v/lat_text.json"]["errors"]
    assert "data.location.lat" in got["v/lat_missing.json"]["errors"]
    assert got["v/data_list.json"]["errors"] == ["data"]


def test_unknown_kinds_do_not_reject(spark):
    body = A + "\n" + json.dumps({"on": "driver"}) + "\n{}\n" + json.dumps({"on": "Vehicle", "event": "update"})
    bad = A + "\n" + _update(data__id=7)
    df = spark.createDataFrame([("a.json", body), ("b.json", bad), ("c.json", "")], "file_key string, body string")
    v = {r["file_key"]: r for r in R.file_verdicts(df).collect()}
    assert v["a.json"]["accepted"] and v["a.json"]["n_records"] == 4 and v["a.json"]["n_routed"] == 1
    assert not v["b.json"]["accepted"] and v["b.json"]["reason"] == "invalid_record" and v["b.json"]["n_invalid"] == 1
    assert v["c.json"]["accepted"] and v["c.json"]["n_records"] == 0
    kinds = {r["record_pos"]: r["kind"] for r in R.route_events(df.where("file_key = 'a.json'")).collect()}
    assert kinds == {0: "vehicle_registration", 1: None, 2: None, 3: None}


def test_schema_rejects_unknown_keywords():
    with pytest.raises(ValueError):
        load_schema({"type": "object", "minProperties": 1})


def test_flatten_types_and_violations(spark):
    recs = [
        _update(data__location__lat=52.1234565),
        _update(at="2019-06-01T18:17:10.101+02:00"),
        _update(data__location__lat=10000),
        _update(at="soon"),
        _update(organization_id="o" * 51),
        _update(data__id="o'hara"),
    ]
    df = spark.createDataFrame([("f.json", "\n".join(recs))], "file_key string, body string")
    loadable = R.loadable_records(R.accepted_records(df)).persist()
    flat = {r["record_pos"]: r for r in R.flatten_vehicle_updates(loadable, "run-1").collect()}
    assert str(flat[0]["latitude"]) == "52.123457"
    assert flat[1]["event_time"].isoformat() == "2019-06-01T16:17:10.101000"
    assert set(flat) == {0, 1, 5}
    assert flat[5]["vehicle_id"] == "o'hara"
    viol = {(r["record_pos"], r["column_name"], r["rule"]) for r in R.warehouse_constraint_violations(loadable).collect()}
    assert viol == {(2, "latitude", "overflow"), (3, "event_time", "bad_timestamp"), (4, "organization_id", "too_long")}


def test_scan_dated_files(spark):
    keys = ["sub/2019-06-01-a.txt", "2019-06-01/a.json", "x/2019-06-01T10-b.json", "2019-06-02-c.json"]
    df = spark.createDataFrame([(k, "", 0, None) for k in keys], "file_key string, body string, size_bytes long, last_modified timestamp")
    got = {r["file_key"] for r in R.scan_dated_files(df, "2019-06-01").collect()}
    assert got == {"sub/2019-06-01-a.txt", "x/2019-06-01T10-b.json"}
    with pytest.raises(ValueError):
        R.scan_dated_files(df, "")
