"""Encounters: vehicles that met, grouped into connected components.

Two vehicles meet when some update of each, in any batch, lie at most 60 s
apart in location time and at most 50 m apart on the WGS84 ellipsoid.  Null
island and out-of-range positions are ignored.

Vehicles at one place at one instant are linked to the least of them, which alone is compared with others.
Positions are put into blocks of space and time, and into the next block too if they are as close to its
border as a meeting allows, so every meeting lies within some block. Tasks go through many blocks at once
in the order of time. Blocks with a single vehicle are left out.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.geodesy import WGS84_A, WGS84_F, fold_latitude, fold_longitude
from fleetlake.functions.geodesy_np import within_m
from fleetlake.operators.components import connected_components
from fleetlake.operators.trajectory import map_trajectories

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Blocks are this many times as long, in metres and seconds, as the limits of a meeting.
BLOCK = 5
E2 = WGS84_F * (2 - WGS84_F)


def _ecef(lat: F.Column, lng: F.Column) -> tuple[F.Column, F.Column, F.Column]:
    rad = math.pi / 180.0
    phi, lam = lat * rad, lng * rad
    n = F.lit(WGS84_A) / F.sqrt(F.lit(1.0) - F.lit(E2) * F.sin(phi) * F.sin(phi))
    return n * F.cos(phi) * F.cos(lam), n * F.cos(phi) * F.sin(lam), n * (1.0 - E2) * F.sin(phi)


def near_pairs(block: np.ndarray, vehicle: np.ndarray, t: np.ndarray, lat: np.ndarray, lng: np.ndarray,
               max_us: int, max_metres: float) -> np.ndarray:
    """Distinct pairs of vehicle numbers that met, from rows sorted by block and time."""
    pairs = np.empty((0, 2), np.int64)
    row, step = np.arange(len(t)), 1
    while True:
        row = row[row + step < len(t)]
        other = row + step
        # Rows beyond the first one that is too late are too late as well.
        row = row[(block[row] == block[other]) & (t[other] - t[row] <= max_us)]
        if not row.size:
            return pairs
        other = row + step
        # A degree of latitude is longer than 110 km everywhere.
        likely = (vehicle[row] != vehicle[other]) & (np.abs(lat[row] - lat[other]) <= max_metres / 110_000)
        a, b = row[likely], other[likely]
        met = within_m(lat[a], lng[a], lat[b], lng[b], max_metres)
        if met.any():
            new = np.sort(np.stack([vehicle[a[met]], vehicle[b[met]]], axis=1), axis=1)
            pairs = np.unique(np.concatenate([pairs, new]), axis=0)
        step += 1


def meetings(updates: DataFrame, max_seconds: int = 60, max_metres: float = 50.0) -> DataFrame:
    """Pairs ``(u, v)`` with u < v of vehicles that met, enough of them to join all that did."""
    max_us = max_seconds * 1_000_000
    valid = updates.where(
        ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
        & (F.abs("latitude") <= 90)
        & (F.abs("longitude") <= 180)
    )
    spot = ("t", "lat", "lng")
    points = valid.select(
        "vehicle_id",
        F.unix_micros("location_time").alias("t"),
        fold_latitude(F.col("latitude").cast("double")).alias("lat"),
        fold_longitude(F.col("longitude").cast("double")).alias("lng"),
    ).withColumn("least", F.min("vehicle_id").over(Window.partitionBy(*spot)))
    together = points.where("vehicle_id != least").select(F.col("least").alias("u"), F.col("vehicle_id").alias("v"))

    sides = dict(zip(("x", "y", "z"), _ecef(F.col("lat"), F.col("lng"))))
    blocks = points.where("vehicle_id = least").select("vehicle_id", *spot).distinct()
    for name, (at, reach) in {**{n: (c, max_metres) for n, c in sides.items()}, "time": (F.col("t"), max_us)}.items():
        own, following = (F.floor(c / (BLOCK * reach)) for c in (at, at + 1.001 * reach))
        blocks = blocks.withColumn(name, F.explode(F.array_distinct(F.array(own, following))))
    block = Window.partitionBy("x", "y", "z", "time")
    several = F.min("vehicle_id").over(block) != F.max("vehicle_id").over(block)
    shared = blocks.withColumn("several", several).where("several").drop("several")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        number, names = pd.factorize(rows["vehicle_id"])
        columns = (rows[n].to_numpy() for n in spot)
        pairs = near_pairs(np.cumsum(rows["place"].to_numpy() == 1), number, *columns, max_us, max_metres)
        u, v = (names.to_numpy(dtype=object)[side] for side in pairs.T)
        return pd.DataFrame({"u": np.where(u < v, u, v), "v": np.where(u < v, v, u)})

    apart = map_trajectories(shared, block.orderBy("t"), compare, "u string, v string")
    return together.unionByName(apart).distinct()


def vehicle_encounter_groups(updates: DataFrame) -> DataFrame:
    """One row per vehicle that met another: its group (least vehicle id) and group size."""
    comps = connected_components(meetings(updates))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("vehicle_id"), F.col("component").alias("group_id"), "group_size"
    )
