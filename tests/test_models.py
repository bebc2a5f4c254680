"""Shift model, trajectory simplification and glitch scoring on made-up rows."""

import datetime as dt
import decimal

import numpy as np

from fleetlake.operators.glitches import gps_glitch_model
from fleetlake.operators.shifts import shift_duration_model
from fleetlake.operators.simplify import douglas_peucker, trajectory_simplification

REG = "uid bigint, vehicle_id string, event string, event_time timestamp, organization_id string, correlation_id string"
UPD = (
    "uid bigint, vehicle_id string, latitude decimal(10,6), longitude decimal(10,6), location_time timestamp, "
    "event_time timestamp, organization_id string, correlation_id string"
)


def test_shift_model_median_and_fallback(spark):
    d = dt.datetime(2025, 5, 1, 6)
    rows, uid = [], 0
    for day, hours in enumerate((8, 10, 9)):
        start = d + dt.timedelta(days=day)
        rows += [(uid := uid + 1, "v1", "register", start, "o1", "b"), (uid := uid + 1, "v1", "deregister", start + dt.timedelta(hours=hours), "o1", "b")]
    rows.append((uid := uid + 1, "v1", "register", d + dt.timedelta(days=5), "o1", "b"))
    rows.append((uid := uid + 1, "v2", "register", d + dt.timedelta(days=5), "o1", "b"))
    got = {r["vehicle_id"]: r for r in shift_duration_model(spark.createDataFrame(rows, REG)).collect()}
    assert got["v1"]["typical_shift_micros"] == 9 * 3600 * 10**6 and got["v1"]["model_level"] == "vehicle"
    assert got["v1"]["predicted_end"] == d + dt.timedelta(days=5, hours=9)
    assert got["v2"]["model_level"] == "organization"


def test_douglas_peucker_line_and_corner():
    x = np.arange(10, dtype=float)
    assert douglas_peucker(x, np.zeros(10), 1.0).tolist() == [True] + [False] * 8 + [True]
    y = np.array([0, 0, 0, 0, 0, 50, 0, 0, 0, 0], dtype=float)
    keep = douglas_peucker(x * 100, y, 10.0)
    assert keep[5] and keep[0] and keep[-1]


def test_douglas_peucker_of_many_lines():
    steps = np.random.default_rng(1)
    sizes = [1, 2, 3, 50, 200]
    lines = [(np.arange(n) * 5.0, steps.normal(0, 15, n)) for n in sizes]
    alone = [douglas_peucker(x, y, 10.0).tolist() for x, y in lines]
    x, y = (np.concatenate(part) for part in zip(*lines))
    together = douglas_peucker(x, y, 10.0, np.cumsum([0, *sizes[:-1]]))
    assert together.tolist() == sum(alone, []) and sum(together) < sum(sizes)


def _track(points):
    base = dt.datetime(2025, 5, 1, 8)
    return [
        (i, "v1", decimal.Decimal(f"{lat:.6f}"), decimal.Decimal(f"{lng:.6f}"), base + dt.timedelta(seconds=10 * i),
         base + dt.timedelta(seconds=10 * i + 1), "o", "b")
        for i, (lat, lng) in enumerate(points)
    ]


def test_simplification_keeps_shape(spark):
    straight = [(52.5 + 0.0001 * i, 13.4) for i in range(20)]
    kept = trajectory_simplification(spark.createDataFrame(_track(straight), UPD)).collect()
    assert sorted(r["uid"] for r in kept) == [0, 19] and kept[0]["n_original"] == 20


def test_glitches_score_above_normal_updates(spark):
    pts = [(52.5 + 0.0001 * i, 13.4) for i in range(200)]
    for i in range(10, 200, 20):
        pts[i] = (53.5, 14.4)  # a jump far away and straight back
    pts[5] = (0.0, 0.0)
    scored = gps_glitch_model(spark.createDataFrame(_track(pts), UPD)).collect()
    rule = [r["glitch_score"] for r in scored if r["rule_glitch"]]
    normal = [r["glitch_score"] for r in scored if not r["rule_glitch"]]
    assert rule and min(rule) > np.median(normal)
