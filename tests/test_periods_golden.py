"""Golden operating periods and distances built from small, made-up registration and ping rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlake.functions.ids import batch_id
from fleetlake.operators import metrics
from fleetlake.operators.metrics import period_distances, period_metrics, pings_in_periods
from fleetlake.operators.periods import derive_operating_periods

B1 = batch_id("run-1")
B2 = batch_id("run-2")
REG_SCHEMA = "uid bigint, vehicle_id string, event string, event_time timestamp, organization_id string, correlation_id string"
UPD_SCHEMA = (
    "uid bigint, vehicle_id string, latitude decimal(10,6), longitude decimal(10,6), location_time timestamp, "
    "event_time timestamp, organization_id string, correlation_id string"
)
OP_SCHEMA = (
    "uid bigint, operating_period_id string, vehicle_id string, start timestamp, finish timestamp, event string, "
    "event_time timestamp, organization_id string, correlation_id string"
)


def t(h, m=0, day=1):
    return dt.datetime(2019, 6, day, h, m)


@pytest.fixture(scope="module")
def golden(spark):
    regs = []
    uid = 0

    def reg(v, ev, ts, org="org_0", batch=B1):
        nonlocal uid
        uid += 1
        regs.append((uid, v, ev, ts, org, batch))

    reg("v1", "register", t(10)); reg("v1", "deregister", t(11)); reg("v1", "register", t(12)); reg("v1", "deregister", t(13))
    reg("v2", "register", t(10)); reg("v2", "deregister", t(11))
    reg("v3", "register", t(10)); reg("v3", "deregister", t(11))
    reg("v4", "register", t(10)); reg("v4", "deregister", t(11))
    reg("v5", "register", t(10))
    reg("v6", "register", t(10)); reg("v6", "deregister", t(10))
    reg("v7", "register", t(23)); reg("v7", "deregister", t(1, day=2), batch=B2)
    reg("v8", "register", t(10), org="org_0"); reg("v8", "deregister", t(11), org="org_1")
    reg("v9", "register", t(10)); reg("v9", "register", t(10)); reg("v9", "deregister", t(11))
    reg("v10", "register", t(10)); reg("v10", "deregister", t(11))
    pings = []
    pid = 1000

    def ping(v, ts, lat):
        nonlocal pid
        pid += 1
        pings.append((pid, v, lat, "13.400000", ts, ts, "org_0", B1))

    for ts, lat in ((t(9, 50), "52.50"), (t(10), "52.51"), (t(11), "52.52"), (t(11, 30), "52.53"), (t(12, 30), "52.54")):
        ping("v1", ts, lat)
    ping("v3", t(10, 30), "52.50")
    ping("v4", t(10, 10), "52.50"); ping("v4", t(10, 20), "52.50")
    ping("v10", t(10, 10), "52.50"); ping("v10", t(10, 20), "52.51"); ping("v10", t(10, 20), "52.52")
    regs_df = spark.createDataFrame(regs, REG_SCHEMA)
    upd_df = spark.createDataFrame(
        [(a, b, dt_dec(c), dt_dec(d), e, f, g, h) for a, b, c, d, e, f, g, h in pings], UPD_SCHEMA
    )
    ops = spark.createDataFrame(
        [(1, "op_1", None, t(8), t(18), "create", t(7), "org_0", B1)], OP_SCHEMA
    )
    return regs_df, upd_df, ops


def dt_dec(x):
    import decimal

    return decimal.Decimal(x)


def _by_vehicle(rows):
    out = {}
    for r in rows:
        out.setdefault(r["vehicle_id"], []).append(r)
    return out


def test_periods_and_distances(golden):
    regs, upd, ops = golden
    m = period_metrics(ops, regs, upd, with_match_counts=True).collect()
    per = _by_vehicle(m)
    v1 = {(r["start"].hour, r["finish"].hour): r["distance_travelled"] for r in per["v1"]}
    assert set(v1) == {(10, 11), (10, 13), (12, 13)}
    assert v1[(10, 11)] == pytest.approx(2225.540, abs=1e-3)
    assert v1[(10, 13)] == pytest.approx(4451.088, abs=1e-3)
    assert v1[(12, 13)] == pytest.approx(1112.775, abs=1e-3)
    assert [r["distance_travelled"] for r in per["v2"]] == [None]
    assert [r["distance_travelled"] for r in per["v3"]] == [None]
    assert [r["distance_travelled"] for r in per["v4"]] == [0.0]
    assert "v5" not in per and "v6" not in per
    # v7 closes in a later batch: paired when every batch is present, with no distance.
    (v7,) = per["v7"]
    assert v7["time_elapsed"].asDict() == {"months": 0, "days": 0, "micros": 2 * 3600 * 10**6}
    assert v7["distance_travelled"] is None
    assert [r["organization_id"] for r in per["v8"]] == ["org_0"]
    assert len({r["operating_period"] for r in per["v9"]}) == 2
    assert per["v10"][0]["distance_travelled"] == pytest.approx(2225.540, abs=1e-3)
    (fleet,) = per[None]
    assert fleet["operating_period"] == "op_1"
    assert fleet["time_elapsed"].asDict() == {"months": 0, "days": 0, "micros": 10 * 3600 * 10**6}
    assert fleet["distance_travelled"] is None


def test_in_order_batch_sees_no_cross_batch_shift(golden):
    regs, _, _ = golden
    assert derive_operating_periods(regs, B1).where(F.col("vehicle_id") == "v7").count() == 1
    assert derive_operating_periods(regs, B2).where(F.col("vehicle_id") == "v7").count() == 0


def test_period_ids_are_stable(golden):
    regs, _, _ = golden
    a = {(r.register_uid, r.deregister_uid, r.operating_period_id) for r in derive_operating_periods(regs).collect()}
    b = {(r.register_uid, r.deregister_uid, r.operating_period_id) for r in derive_operating_periods(regs).collect()}
    assert a == b and len({x[2] for x in a}) == len(a)


def test_running_sums_equal_brute_force_matching(spark, sf001):
    """Distances from running sums equal the sum over explicit period-ping matches."""
    from fleetlake.sources import tables as T

    regs, upd = T.registrations(spark, sf001), T.vehicle_updates(spark, sf001)
    fast = {r["period_key"]: (r["distance_travelled"], r["n_matched"]) for r in period_distances(derive_operating_periods(regs), upd).collect()}
    slow = (
        pings_in_periods(regs, upd)
        .groupBy("period_key")
        .agg(F.sum("hop_m").alias("d"), F.count(F.lit(1)).alias("n"))
        .collect()
    )
    assert slow
    for r in slow:
        d, n = fast[r["period_key"]]
        assert n == r["n"]
        if r["d"] is None:
            assert d is None
        else:
            assert d == pytest.approx(r["d"], rel=1e-9, abs=1e-6)
    matched = {r["period_key"] for r in slow}
    assert all(v[1] == 0 and v[0] is None for k, v in fast.items() if k not in matched)


def test_tasks_that_measure_periods_grow_with_the_updates(golden, monkeypatch):
    regs, upd, _ = golden
    whole = sorted(period_distances(derive_operating_periods(regs), upd).collect())
    monkeypatch.setattr(metrics, "PINGS_PER_TASK", 1)
    spread = period_distances(derive_operating_periods(regs), upd)
    assert spread.rdd.getNumPartitions() == upd.count() > regs.sparkSession.sparkContext.defaultParallelism
    assert sorted(spread.collect()) == whole
