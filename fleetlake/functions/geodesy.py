"""Geodesic distances on the WGS84 ellipsoid, built from native Spark expressions.

Distances are measured along the shortest geodesic of the WGS84 ellipsoid
(a = 6378137 m, f = 1/298.257223563).  The common case uses Vincenty's inverse
method (Survey Review 23(176), 1975) unrolled into plain column arithmetic, so the
whole computation stays inside whole-stage code generation and needs no Python
worker.  Vincenty's longitude iteration does not converge for nearly antipodal
points; for those rows only, the start azimuth is solved by bisection on the
auxiliary sphere (the formulation of Karney, "Algorithms for geodesics",
Journal of Geodesy 87, 2013) inside a single ``aggregate`` expression.

Positions are first folded into geographic range the way the distance step reads
them: see :func:`fold_latitude` and :func:`fold_longitude`.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1.0 / 298.257223563
WGS84_B = WGS84_A * (1.0 - WGS84_F)

# Mean Earth radius in metres, used by the fast spherical screening distance.
MEAN_EARTH_RADIUS = 6371008.8

VINCENTY_ITERATIONS = 7
VINCENTY_TOLERANCE = 1e-12
BISECTION_STEPS = 64


def fold_latitude(lat: Column) -> Column:
    """Fold a latitude in degrees into [-90, 90].

    The value is first reduced by multiples of 360 into [-180, 180); a value
    above 90 then becomes 180 - lat and one below -90 becomes -180 - lat.
    """
    reduced = F.pmod(lat + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)
    return (
        F.when(F.abs(lat) <= 90.0, lat)  # reducing would round values that need no folding
        .when(reduced > 90.0, F.lit(180.0) - reduced)
        .when(reduced < -90.0, F.lit(-180.0) - reduced)
        .otherwise(reduced)
    )


def fold_longitude(lng: Column) -> Column:
    """Reduce a longitude in degrees by multiples of 360 into [-180, 180)."""
    reduced = F.pmod(lng + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)
    return F.when((lng >= -180.0) & (lng < 180.0), lng).otherwise(reduced)


def _lit(x: float) -> Column:
    return F.lit(float(x))


def _safe_div(num: Column, den: Column, default: float = 0.0) -> Column:
    return F.when(den == 0.0, _lit(default)).otherwise(num / den)


def _fallback_sql(b1: str, b2: str, lam: str) -> str:
    """SQL text of the geodesic length for nearly antipodal points.

    ``b1``/``b2`` are reduced latitudes in radians and ``lam`` the absolute
    longitude difference in [0, pi].  The points are put in canonical order
    (|b1| >= |b2|, b1 <= 0), the start azimuth is found by bisection over
    [0, pi] on the ellipsoidal longitude difference, and the length follows
    from Vincenty's distance series.
    """
    f = repr(WGS84_F) + "D"
    ep2 = repr((WGS84_A**2 - WGS84_B**2) / WGS84_B**2) + "D"
    b = repr(WGS84_B) + "D"
    pi = repr(math.pi) + "D"
    two_pi = repr(2 * math.pi) + "D"

    def trace(alpha: str, cb1: str, cb2: str) -> str:
        # Returns named_struct(lon, sig, c2sm, ca2) for a start azimuth alpha.
        return (
            f"transform(array(named_struct("
            f"'sa0', sin({alpha}) * cos({cb1}),"
            f"'s1', IF(atan2(sin({cb1}), cos({alpha}) * cos({cb1})) > 0,"
            f" atan2(sin({cb1}), cos({alpha}) * cos({cb1})) - {two_pi},"
            f" atan2(sin({cb1}), cos({alpha}) * cos({cb1}))),"
            f"'s2', atan2(sin({cb2}), sqrt(greatest(0D, pow(cos({alpha}) * cos({cb1}), 2)"
            f" + pow(cos({cb2}), 2) - pow(cos({cb1}), 2)))))),"
            f" p -> named_struct("
            f"'lon', atan2(p.sa0 * sin(p.s2), cos(p.s2)) - atan2(p.sa0 * sin(p.s1), cos(p.s1))"
            f" - (1D - {f} / 16D * (1D - p.sa0 * p.sa0) * (4D + {f} * (4D - 3D * (1D - p.sa0 * p.sa0))))"
            f" * {f} * p.sa0 * ((p.s2 - p.s1) + {f} / 16D * (1D - p.sa0 * p.sa0)"
            f" * (4D + {f} * (4D - 3D * (1D - p.sa0 * p.sa0))) * sin(p.s2 - p.s1)"
            f" * (cos(p.s1 + p.s2) + {f} / 16D * (1D - p.sa0 * p.sa0)"
            f" * (4D + {f} * (4D - 3D * (1D - p.sa0 * p.sa0))) * cos(p.s2 - p.s1)"
            f" * (-1D + 2D * pow(cos(p.s1 + p.s2), 2)))),"
            f"'sig', p.s2 - p.s1, 'c2sm', cos(p.s1 + p.s2), 'u2', (1D - p.sa0 * p.sa0) * {ep2}))[0]"
        )

    canon = (
        f"named_struct("
        f"'c1', -abs(IF(abs({b1}) >= abs({b2}), {b1}, {b2})),"
        f"'c2', IF(abs({b1}) >= abs({b2}), {b2}, {b1})"
        f" * IF(IF(abs({b1}) >= abs({b2}), {b1}, {b2}) > 0, -1D, 1D),"
        f"'lam', {lam})"
    )
    search = (
        f"aggregate(sequence(1, {BISECTION_STEPS}), named_struct('lo', 0D, 'hi', {pi}),"
        f" (acc, i) -> IF({trace('((acc.lo + acc.hi) / 2D)', 'q.c1', 'q.c2')}.lon < q.lam,"
        f" named_struct('lo', (acc.lo + acc.hi) / 2D, 'hi', acc.hi),"
        f" named_struct('lo', acc.lo, 'hi', (acc.lo + acc.hi) / 2D)))"
    )
    length = (
        f"{b} * (1D + t.u2 / 16384D * (4096D + t.u2 * (-768D + t.u2 * (320D - 175D * t.u2))))"
        f" * (t.sig - t.u2 / 1024D * (256D + t.u2 * (-128D + t.u2 * (74D - 47D * t.u2)))"
        f" * sin(t.sig) * (t.c2sm + t.u2 / 1024D * (256D + t.u2 * (-128D + t.u2 * (74D - 47D * t.u2)))"
        f" / 4D * (cos(t.sig) * (-1D + 2D * t.c2sm * t.c2sm)"
        f" - t.u2 / 1024D * (256D + t.u2 * (-128D + t.u2 * (74D - 47D * t.u2))) / 6D"
        f" * t.c2sm * (-3D + 4D * pow(sin(t.sig), 2)) * (-3D + 4D * t.c2sm * t.c2sm))))"
    )
    return (
        f"transform(array({canon}), q -> "
        f"transform(array({search}), r -> "
        f"transform(array({trace('((r.lo + r.hi) / 2D)', 'q.c1', 'q.c2')}), t -> {length})[0])[0])[0]"
    )


def with_geodesic_distance(
    df: DataFrame,
    lat1: str,
    lng1: str,
    lat2: str,
    lng2: str,
    out: str,
) -> DataFrame:
    """Add ``out``: metres along the WGS84 geodesic between two points in degrees.

    Inputs are double columns already folded into range.  A null input gives a
    null distance; coincident points give 0.  The work is a chain of projections
    of native expressions (one per Vincenty iteration), so Catalyst keeps it in
    generated code and it adds no exchange.
    """
    p = "__geo_"
    f = WGS84_F
    rad = math.pi / 180.0
    dlon = F.col(lng2) - F.col(lng1)
    dlon_wrapped = F.pmod(dlon + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)
    df = df.withColumns(
        {
            p + "L": dlon_wrapped * rad,
            p + "u1": F.atan2((1 - f) * F.sin(F.col(lat1) * rad), F.cos(F.col(lat1) * rad)),
            p + "u2": F.atan2((1 - f) * F.sin(F.col(lat2) * rad), F.cos(F.col(lat2) * rad)),
        }
    )
    df = df.withColumns(
        {
            p + "su1": F.sin(F.col(p + "u1")),
            p + "cu1": F.cos(F.col(p + "u1")),
            p + "su2": F.sin(F.col(p + "u2")),
            p + "cu2": F.cos(F.col(p + "u2")),
            p + "lam": F.col(p + "L"),
        }
    )
    su1, cu1, su2, cu2 = (F.col(p + c) for c in ("su1", "cu1", "su2", "cu2"))

    def step(frame: DataFrame) -> DataFrame:
        # One projection per iteration; common subexpressions (sin and cos of
        # lambda, sigma) are computed once by subexpression elimination.
        lam = F.col(p + "lam")
        sl, cl = F.sin(lam), F.cos(lam)
        t1 = cu2 * sl
        t2 = cu1 * su2 - su1 * cu2 * cl
        ss = F.sqrt(t1 * t1 + t2 * t2)
        cs = su1 * su2 + cu1 * cu2 * cl
        sig = F.atan2(ss, cs)
        sa = F.when(ss == 0.0, _lit(0.0)).otherwise(cu1 * cu2 * sl / ss)
        c2a = F.lit(1.0) - sa * sa
        c2sm = F.when(c2a == 0.0, _lit(0.0)).otherwise(cs - 2.0 * su1 * su2 / c2a)
        cc = f / 16.0 * c2a * (4.0 + f * (4.0 - 3.0 * c2a))
        new_lam = F.col(p + "L") + (1.0 - cc) * f * sa * (sig + cc * ss * (c2sm + cc * cs * (-1.0 + 2.0 * c2sm * c2sm)))
        return frame.withColumns(
            {p + "prev": lam, p + "lam": new_lam, p + "ss": ss, p + "cs": cs, p + "sig": sig, p + "c2a": c2a, p + "c2sm": c2sm}
        )

    for _ in range(VINCENTY_ITERATIONS):
        df = step(df)
    # One more evaluation of the auxiliary quantities at the final lambda.
    df = step(df)

    u2 = F.col(p + "c2a") * ((WGS84_A**2 - WGS84_B**2) / WGS84_B**2)
    df = df.withColumn(p + "usq", u2)
    usq = F.col(p + "usq")
    big_a = 1.0 + usq / 16384.0 * (4096.0 + usq * (-768.0 + usq * (320.0 - 175.0 * usq)))
    big_b = usq / 1024.0 * (256.0 + usq * (-128.0 + usq * (74.0 - 47.0 * usq)))
    df = df.withColumns({p + "A": big_a, p + "B": big_b})
    ss, cs, c2sm, sig = (F.col(p + c) for c in ("ss", "cs", "c2sm", "sig"))
    bb = F.col(p + "B")
    dsig = bb * ss * (
        c2sm
        + bb
        / 4.0
        * (cs * (-1.0 + 2.0 * c2sm * c2sm) - bb / 6.0 * c2sm * (-3.0 + 4.0 * ss * ss) * (-3.0 + 4.0 * c2sm * c2sm))
    )
    vincenty = WGS84_B * F.col(p + "A") * (sig - dsig)
    converged = (F.abs(F.col(p + "lam") - F.col(p + "prev")) <= VINCENTY_TOLERANCE) & (
        F.abs(F.col(p + "lam")) <= math.pi
    )
    fallback = F.expr(_fallback_sql(f"`{p}u1`", f"`{p}u2`", f"abs(`{p}L`)"))
    df = df.withColumn(
        p + "out",
        F.when(F.col(p + "lam").isNull(), F.lit(None).cast("double"))
        .when(converged, vincenty)
        .otherwise(fallback),
    )
    # Exploding a one-element array is a cheap optimisation barrier: a later
    # filter on the distance is not pushed down (and inlined) through the
    # chain of projections above, which would grow the expression tree
    # exponentially with the number of iterations.
    kept = [c for c in df.columns if not c.startswith(p) and c != out]
    return df.select(*kept, F.explode(F.array(F.col(p + "out"))).alias(out))


def with_sphere_distance(
    df: DataFrame, lat1: str, lng1: str, lat2: str, lng2: str, out: str
) -> DataFrame:
    """Add ``out``: haversine metres on a sphere of the mean Earth radius.

    Within about 0.6% of the ellipsoidal length; used for fast screening.
    """
    rad = math.pi / 180.0
    dlat = (F.col(lat2) - F.col(lat1)) * rad
    dlon = (F.col(lng2) - F.col(lng1)) * rad
    h = F.pow(F.sin(dlat / 2.0), 2) + F.cos(F.col(lat1) * rad) * F.cos(F.col(lat2) * rad) * F.pow(
        F.sin(dlon / 2.0), 2
    )
    h = F.when(h.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(h, F.lit(0.0)), F.lit(1.0))
    )
    return df.withColumn(out, 2.0 * MEAN_EARTH_RADIUS * F.asin(F.sqrt(h)))
