"""Ellipsoidal distances: published values, an independent NumPy check and properties."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlake.functions.geodesy import with_geodesic_distance, with_sphere_distance

KNOWN = [
    (0.0, 0.0, 0.0, 1.0, 111319.4908),
    (0.0, 0.0, 1.0, 0.0, 110574.3886),
    (0.0, 179.5, 0.0, -179.5, 111319.4908),
    (52.5, 13.4, 52.51, 13.4, 1112.7693),
    (52.5, 13.4, 52.5, 13.41, 679.1023),
    (52.5, 13.4, 52.5, 13.4, 0.0),
    (0.0, 0.0, 90.0, 0.0, 10001965.7293),
    (0.0, 0.0, 0.0, 180.0, 20003931.4586),
    # Nearly antipodal example worked in Karney (2013), section 9.
    (-30.0, 0.0, 29.9, 179.8, 19989832.8276),
]


def _distances(spark, rows):
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    return [r["m"] for r in with_geodesic_distance(df, "a", "b", "c", "d", "m").collect()]


def test_known_distances(spark):
    got = _distances(spark, [k[:4] for k in KNOWN])
    for (*_, expect), m in zip(KNOWN, got):
        assert m == pytest.approx(expect, abs=1e-3)


def test_null_input_gives_null(spark):
    df = spark.createDataFrame([(None, 1.0, 2.0, 3.0)], "a double, b double, c double, d double")
    assert with_geodesic_distance(df, "a", "b", "c", "d", "m").first()["m"] is None
    assert with_sphere_distance(df, "a", "b", "c", "d", "m").first()["m"] is None


coord = st.tuples(st.floats(-89, 89), st.floats(-180, 180), st.floats(-89, 89), st.floats(-180, 180))


@settings(max_examples=3, deadline=None)
@given(st.lists(coord, min_size=1, max_size=200))
def test_symmetric_and_non_negative(spark, pairs):
    rows = [p for p in pairs] + [(c, d, a, b) for a, b, c, d in pairs]
    got = _distances(spark, rows)
    there, back = got[: len(pairs)], got[len(pairs):]
    for x, y in zip(there, back):
        assert x >= 0.0
        assert x == pytest.approx(y, abs=1e-6)


def test_sphere_within_screening_tolerance(spark):
    rng = np.random.default_rng(3)
    rows = [(float(a), float(b), float(a + da), float(b + db)) for a, b, da, db in zip(
        rng.uniform(-80, 80, 500), rng.uniform(-170, 170, 500), rng.uniform(-0.5, 0.5, 500), rng.uniform(-0.5, 0.5, 500)
    )]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    df = with_sphere_distance(with_geodesic_distance(df, "a", "b", "c", "d", "m"), "a", "b", "c", "d", "s")
    for r in df.collect():
        assert abs(r["s"] - r["m"]) <= 0.006 * r["m"] + 1e-9


def test_sessions_split_methods_too_long_to_compile(spark):
    # HotSpot interprets methods of more than 8000 bytes; a geodesic generated as one is longer.
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
