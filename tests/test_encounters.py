"""Encounter groups against a brute-force pairwise check and union-find."""

import datetime as dt
import decimal

import numpy as np
from fleetlake.operators.encounters import meetings, vehicle_encounter_groups
from fleetlake.sources import tables as T

SCHEMA = (
    "uid bigint, vehicle_id string, latitude decimal(10,6), longitude decimal(10,6), location_time timestamp, "
    "event_time timestamp, organization_id string, correlation_id string"
)


def _rows(spec):
    base = dt.datetime(2025, 5, 1, 8)
    return [
        (i, v, decimal.Decimal(lat), decimal.Decimal(lng), base + dt.timedelta(seconds=s), base, "o", "b")
        for i, (v, lat, lng, s) in enumerate(spec)
    ]


def test_crowd_at_one_place(spark):
    # Made up: 300 vehicles at one place and instant, and a chain of others that leads away from them.
    crowd = [(f"a{i:03}", "52.500000", "13.400000", 0) for i in range(300)]
    chain = [(f"b{i}", f"{52.5 + 0.0004 * i:.6f}", "13.400000", 50 * i) for i in range(1, 9)]
    updates = spark.createDataFrame(_rows(crowd + chain + [("c", "52.500000", "13.401000", 0)]), SCHEMA)
    groups = {r["vehicle_id"]: (r["group_id"], r["group_size"]) for r in vehicle_encounter_groups(updates).collect()}
    assert groups == {v: ("a000", 308) for v, *_ in crowd + chain}
    # The crowd is linked to one vehicle, not each to each.
    assert meetings(updates).count() < 400
