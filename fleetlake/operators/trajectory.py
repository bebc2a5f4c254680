"""Trajectories: each vehicle's position updates within one batch, in time order.

A trajectory is the ``vehicle_update`` rows of one ``(vehicle_id,
correlation_id)`` ordered by ``location_time`` with ties broken by ``uid``; no
trajectory crosses batches.  Every operator here is one hash exchange on the
trajectory key followed by a sorted window, so hops, gaps and speeds of the
same input can share that exchange.  A trajectory holds one vehicle's reports
of one daily load, which bounds the size of every window partition by the
device's reporting rate rather than by the size of the table.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.geodesy import fold_latitude, fold_longitude, with_geodesic_distance

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TRAJECTORY_KEY = ("vehicle_id", "correlation_id")

#: Trajectories are handed to Pandas functions together until they have this many rows.
BLOCK_ROWS = 200_000


def trajectory_window() -> Window:
    return Window.partitionBy(*TRAJECTORY_KEY).orderBy("location_time", "uid")


def map_trajectories(
    rows: DataFrame, window: Window, work: Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Apply ``work`` to blocks of many whole trajectories, the sorted partitions of ``window``.

    A column ``place`` counts the rows of each trajectory from 1. Most trajectories are short, so a call
    for each of them would cost far more than the work on its rows.
    """

    def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n, enough = [], 0, BLOCK_ROWS
        for frame in frames:
            held.append(frame)
            n += len(frame)
            if n >= enough:
                block = pd.concat(held, ignore_index=True)
                last = int((block["place"] == 1).to_numpy().nonzero()[0][-1])
                if last:
                    yield work(block[:last])
                held, n = [block[last:]], n - last
                enough = max(BLOCK_ROWS, 2 * n)
        if n:
            yield work(pd.concat(held, ignore_index=True))

    return rows.withColumn("place", F.row_number().over(window)).mapInPandas(blocks, schema)


def normalize_positions(updates: DataFrame) -> DataFrame:
    """``uid, lat_deg, lng_deg``: stored decimals folded into geographic range.

    Latitude is reduced into [-180, 180) and then reflected into [-90, 90];
    longitude is reduced into [-180, 180).  Nothing is refused or nulled.
    """
    return updates.select(
        "uid",
        fold_latitude(F.col("latitude").cast("double")).alias("lat_deg"),
        fold_longitude(F.col("longitude").cast("double")).alias("lng_deg"),
    )


def with_hops(updates: DataFrame) -> DataFrame:
    """Add ``prev_uid``, ``prev_time`` and ``hop_m`` to every position update.

    ``hop_m`` is the WGS84 geodesic length from the previous update of the same
    trajectory; null for the first update.  Other columns pass through.
    """
    w = trajectory_window()
    lat = fold_latitude(F.col("latitude").cast("double"))
    lng = fold_longitude(F.col("longitude").cast("double"))
    framed = updates.withColumns({"__lat": lat, "__lng": lng}).withColumns(
        {
            "prev_uid": F.lag("uid").over(w),
            "prev_time": F.lag("location_time").over(w),
            "__plat": F.lag("__lat").over(w),
            "__plng": F.lag("__lng").over(w),
        }
    )
    hopped = with_geodesic_distance(framed, "__plat", "__plng", "__lat", "__lng", "hop_m")
    return hopped.drop("__lat", "__lng", "__plat", "__plng")


def hop_distances(updates: DataFrame) -> DataFrame:
    """One row per update: ``uid, vehicle_id, correlation_id, location_time, prev_uid, hop_m``."""
    return with_hops(updates).select(
        "uid", "vehicle_id", "correlation_id", "location_time", "prev_uid", "hop_m"
    )


def position_gaps(updates: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """Consecutive updates of a trajectory more than ``gap_seconds`` apart."""
    w = trajectory_window()
    framed = updates.select(
        "vehicle_id",
        "correlation_id",
        "uid",
        "location_time",
        F.lag("uid").over(w).alias("from_uid"),
        F.lag("location_time").over(w).alias("gap_start"),
    )
    diff_us = F.unix_micros("location_time") - F.unix_micros("gap_start")
    return framed.where(diff_us > F.lit(gap_seconds * 1_000_000)).select(
        "vehicle_id",
        "correlation_id",
        "from_uid",
        F.col("uid").alias("to_uid"),
        "gap_start",
        F.col("location_time").alias("gap_end"),
        F.floor(diff_us / F.lit(1_000_000)).cast("bigint").alias("gap_seconds"),
    )


def speed_outliers(updates: DataFrame, max_speed_mps: float = 70.0) -> DataFrame:
    """Hops whose implied speed exceeds ``max_speed_mps`` or that move in no time."""
    hops = with_hops(updates)
    seconds = (F.unix_micros("location_time") - F.unix_micros("prev_time")) / F.lit(1_000_000.0)
    framed = hops.where(F.col("hop_m").isNotNull()).withColumn("seconds", seconds.cast("double"))
    speed = F.when(F.col("seconds") == 0.0, F.lit(None).cast("double")).otherwise(
        F.col("hop_m") / F.col("seconds")
    )
    return (
        framed.withColumn("speed_mps", speed)
        .where((F.col("hop_m") > 0.0) & ((F.col("seconds") == 0.0) | (F.col("speed_mps") > max_speed_mps)))
        .select("uid", "prev_uid", "vehicle_id", "correlation_id", "hop_m", "seconds", "speed_mps")
    )


def vehicle_daily_distance(updates: DataFrame) -> DataFrame:
    """Per vehicle, batch and UTC day: updates, hops, distance and first/last time.

    A hop counts on the day of its later update.  The aggregation runs on the
    trajectory partitioning produced by the hop window, so it adds no exchange.
    """
    hops = with_hops(updates)
    return hops.groupBy("vehicle_id", "correlation_id", F.to_date("location_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_updates"),
        F.count("hop_m").alias("n_hops"),
        F.coalesce(F.sum("hop_m"), F.lit(0.0)).alias("distance_m"),
        F.min("location_time").alias("first_time"),
        F.max("location_time").alias("last_time"),
    )


# DuckDB SQL (DuckDB) for the gap report.
POSITION_GAPS_SQL = """
SELECT vehicle_id, correlation_id, from_uid, uid AS to_uid, gap_start, location_time AS gap_end,
       CAST(floor((epoch_us(location_time) - epoch_us(gap_start)) / 1000000) AS BIGINT) AS gap_seconds
FROM (SELECT *, lag(uid) OVER w AS from_uid, lag(location_time) OVER w AS gap_start
      FROM vehicle_update WINDOW w AS (PARTITION BY vehicle_id, correlation_id ORDER BY location_time, uid))
WHERE epoch_us(location_time) - epoch_us(gap_start) > 600000000
"""
