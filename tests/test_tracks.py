"""Trips, timesheets, minutes, peaks, maps and fields against plain searches and DuckDB."""

import datetime as dt
import json
from collections import defaultdict

import numpy as np
import pytest
from fleetlake.operators import density, duty, fields
from fleetlake.plans import jobs
from tests.conftest import duck
from tests.helpers import assert_same_rows


def _plain_tracks(folder):
    rows = duck(folder).execute("SELECT vehicle_id, location_time, latitude, longitude FROM vehicle_update").fetchall()
    found = defaultdict(dict)
    for vehicle, time, lat, lng in rows:
        if abs(lat) <= 90 and abs(lng) <= 180 and (lat or lng):
            found[vehicle][time] = max(found[vehicle].get(time, (lat, lng)), (lat, lng))
    return {vehicle: sorted((t, *p) for t, p in own.items()) for vehicle, own in found.items()}


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.peak_vehicles_on_duty, duty.PEAK_VEHICLES_ON_DUTY_SQL),
        (jobs.shareable_density_map, density.SHAREABLE_DENSITY_MAP_SQL),
    ],
)
def test_reports_equal_duckdb(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(odd).execute(sql).fetchdf())


def test_duty_that_ends_at_midnight_touches_the_next_day(spark):
    day = dt.datetime(2025, 5, 1, tzinfo=dt.UTC)
    rows = [("v", "register", 20), ("v", "deregister", 24), ("w", "register", 24), ("w", "deregister", 49)]
    rows = [(i, v, e, day + dt.timedelta(hours=h), "o", "b") for i, (v, e, h) in enumerate(rows)]
    columns = "uid long, vehicle_id string, event string, event_time timestamp, organization_id string, correlation_id string"
    found = duty.peak_vehicles_on_duty(spark.createDataFrame(rows, columns)).orderBy("day").collect()
    assert [(r.day.day, r.peak_vehicles, r.peak_time.hour, r.n_vehicles) for r in found] == [(1, 1, 20, 1), (2, 2, 0, 2), (3, 1, 0, 1)]


def test_fields_of_any_shape_are_found(spark):
    # Made-up records with keys that hold dots, lists of objects and nested nulls.
    one = {"on": "vehicle", "event": "update", "data": {"id": 1, "a": [{"x": 1}], "b.c": True, "b": {"c": False}, "n": None}}
    rows = [("a", json.dumps(one)), ("b", f"{json.dumps(one)}\n{json.dumps({'on': 5})}"), ("c", "{")]
    found = fields.event_field_profile(spark.createDataFrame(rows, "file_key string, body string")).collect()
    kinds = {"on": "string", "event": "string", "data": "object", "data.id": "number", "data.a": "array",
             "data.b.c": "boolean", "data.b": "object", "data.n": "null"}
    declared = {"on", "event", "data", "data.id"}
    expected = [("vehicle", "update", path, kind, 2, 2, path in declared) for path, kind in kinds.items()]
    assert sorted(map(tuple, found), key=str) == sorted([*expected, (None, None, "on", "number", 1, 1, False)], key=str)
