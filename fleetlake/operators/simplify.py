"""Trajectory simplification: keep the few updates that hold a trajectory's shape.

Douglas-Peucker with a tolerance in metres, per trajectory (hop order).  Points
are projected to a local plane around each trajectory (equirectangular, metres),
which is accurate to well under the tolerance over the extent of a daily
trajectory.  The first and last updates are always kept.  It runs in
Pandas functions over blocks of trajectories that Spark has partitioned and sorted.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions import geodesy_np
from fleetlake.operators.trajectory import map_trajectories, trajectory_window

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(geodesy_np)


def douglas_peucker(x: np.ndarray, y: np.ndarray, tolerance: float, first: np.ndarray | None = None) -> np.ndarray:
    """Boolean mask of the points kept, of one line or of many that begin at the rows ``first``.

    Every round cuts all stretches of all lines that are too far from their chords at once.
    """
    n = len(x)
    keep = np.zeros(n, dtype=bool)
    if n == 0:
        return keep
    a = np.zeros(1, int) if first is None else first
    b = np.append(a[1:], n) - 1
    keep[a] = keep[b] = True
    while True:
        inner = b - a > 1
        a, b = a[inner], b[inner]
        if not a.size:
            return keep
        size = b - a - 1
        start = np.cumsum(size) - size
        of = np.repeat(np.arange(len(a)), size)
        point = np.arange(len(of)) - start[of] + a[of] + 1
        dx, dy = x[b] - x[a], y[b] - y[a]
        square = np.where((dx == 0) & (dy == 0), 1.0, dx * dx + dy * dy)
        px, py = x[point] - x[a][of], y[point] - y[a][of]
        u = np.clip((px * dx[of] + py * dy[of]) / square[of], 0.0, 1.0)
        d = np.hypot(px - u * dx[of], py - u * dy[of])
        farthest = np.maximum.reduceat(d, start)
        at = np.flatnonzero(d == farthest[of])
        cut, where = np.unique(of[at], return_index=True)
        k = point[at[where]]
        far = farthest[cut] > tolerance
        cut, k = cut[far], k[far]
        keep[k] = True
        a, b = np.concatenate([a[cut], k]), np.concatenate([k, b[cut]])


def trajectory_simplification(updates: DataFrame, tolerance_m: float = 10.0) -> DataFrame:
    """The kept updates of every trajectory, with the trajectory's original size."""

    def simplify(rows: pd.DataFrame) -> pd.DataFrame:
        first = np.flatnonzero(rows["place"].to_numpy() == 1)
        size = np.diff(first, append=len(rows))
        line = np.repeat(np.arange(len(first)), size)
        lat = geodesy_np.fold_lat(rows["lat"].to_numpy())
        lng = geodesy_np.fold_lng(rows["lng"].to_numpy())
        middle = pd.DataFrame({"lat": lat, "lng": lng}).groupby(line).median()
        lat0, lng0 = middle["lat"].to_numpy()[line], middle["lng"].to_numpy()[line]
        x = np.radians(((lng - lng0 + 180.0) % 360.0) - 180.0) * 6371008.8 * np.cos(np.radians(lat0))
        y = np.radians(lat - lat0) * 6371008.8
        keep = douglas_peucker(x, y, tolerance_m, first)
        kept = rows.loc[keep, ["vehicle_id", "correlation_id", "uid", "t_us", "lat", "lng"]]
        return kept.assign(n_original=size[line[keep]])

    prepared = updates.select(
        "vehicle_id", "correlation_id", "uid", "location_time", F.unix_micros("location_time").alias("t_us"),
        F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lng"),
    )
    schema = "vehicle_id string, correlation_id string, uid bigint, t_us bigint, lat double, lng double, n_original bigint"
    kept = map_trajectories(prepared, trajectory_window(), simplify, schema)
    return kept.select(
        "vehicle_id", "correlation_id", "uid", F.timestamp_micros("t_us").alias("location_time"),
        F.col("lat").cast("decimal(10,6)").alias("latitude"), F.col("lng").cast("decimal(10,6)").alias("longitude"),
        "n_original",
    )
