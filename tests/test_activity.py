"""Activity in fleet periods against direct counts."""

import datetime as dt

import numpy as np

from fleetlake.operators.activity import count_below, fleet_period_activity


def test_count_below():
    draw = np.random.default_rng(1)
    for n in (0, 1, 7, 64):
        x, y, to_x, to_y = (draw.integers(0, 20, size) for size in (n, n, 50, 50))
        expected = [int(((x < a) & (y <= b)).sum()) for a, b in zip(to_x, to_y)]
        assert count_below(x, y, to_x, to_y).tolist() == expected


def test_long_and_short_periods(spark):
    # Made up: times on a coarse grid over five days, so that bounds often meet updates.
    draw = np.random.default_rng(2)
    base = dt.datetime(2025, 5, 1)

    def time():
        return base + dt.timedelta(hours=int(draw.integers(0, 120)))

    updates = [(f"v{draw.integers(0, 9)}", f"o{draw.integers(0, 2)}", time()) for _ in range(60)]
    periods = [(i, f"p{i}", f"o{draw.integers(0, 3)}", time(), time(), "create") for i in range(200)]
    sent = spark.createDataFrame(updates, "vehicle_id string, organization_id string, location_time timestamp")
    asked = "uid long, operating_period_id string, organization_id string, start timestamp, finish timestamp, event string"
    report = fleet_period_activity(spark.createDataFrame(periods, asked), sent)
    expected = {}
    for _, name, org, start, finish, _ in periods:
        inside = [v for v, o, t in updates if o == org and start <= t <= finish]
        expected[name] = (len(set(inside)), len(inside))
    assert {r.operating_period_id: (r.n_vehicles, r.n_updates) for r in report.collect()} == expected
