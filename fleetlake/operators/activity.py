"""How many vehicles and updates of an organisation fall into each of its fleet periods.

A vehicle reported during a period if its first update from the start on is no later than the finish. So
a period needs only the updates of the day on which it starts, and the next update of every vehicle after
that day. Periods are never joined to all the updates or vehicles that they cover.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DAY = ("organization_id", "day")
_PERIOD = ("organization_id", "start", "finish")


def count_below(x: np.ndarray, y: np.ndarray, to_x: np.ndarray, to_y: np.ndarray) -> np.ndarray:
    """For every pair of limits, how many points have ``x < to_x`` and ``y <= to_y``.

    Points are ordered by x and then split by the bits of their rank in y, the highest first, so each
    bit takes a few passes over all points and limits.
    """
    by_x, by_y = np.argsort(x, kind="stable"), np.argsort(y, kind="stable")
    rank = np.empty(len(y), np.int64)
    rank[by_y] = np.arange(len(y))
    rank = rank[by_x]
    low, high = np.zeros(len(to_x), np.int64), np.searchsorted(x[by_x], to_x, "left")
    limit = np.searchsorted(y[by_y], to_y, "right")
    found = np.zeros(len(to_x), np.int64)
    for bit in reversed(range(len(y).bit_length())):
        upper = (rank >> bit) & 1 == 1
        lower_before = np.concatenate([[0], np.cumsum(~upper)])
        a, b = lower_before[low], lower_before[high]
        beyond = (limit >> bit) & 1 == 1
        found += np.where(beyond, b - a, 0)
        low = np.where(beyond, lower_before[-1] + low - a, a)
        high = np.where(beyond, lower_before[-1] + high - b, b)
        rank = np.concatenate([rank[~upper], rank[upper]])
    return found


def _answer(rows: pa.Table) -> pa.Table:
    """Count for the bounds that lie on one day of an organisation."""
    asked = rows.filter(rows["sign"].is_valid())
    sent = rows.filter(rows["sign"].is_null())
    vehicle, t = (sent[n].to_numpy() for n in ("vehicle", "t"))
    order = np.lexsort((t, vehicle))
    vehicle, t = vehicle[order], t[order]
    before = np.full(len(t), np.iinfo(np.int64).min)
    same = np.flatnonzero(vehicle[1:] == vehicle[:-1]) + 1
    before[same] = t[same - 1]
    start, finish, sign = (asked[n].to_numpy() for n in ("start", "finish", "sign"))
    opens, times = sign < 0, np.sort(t)
    earlier = np.where(opens, np.searchsorted(times, start, "left"), np.searchsorted(times, finish, "right"))
    vehicles = np.zeros(len(start), np.int64)
    vehicles[opens] = count_below(before, t, start[opens], finish[opens]) - earlier[opens]
    columns = asked.select([*_DAY, "start", "finish", "sign"])
    return columns.append_column("vehicles", pa.array(vehicles)).append_column("earlier", pa.array(earlier))


def fleet_period_activity(periods: DataFrame, updates: DataFrame) -> DataFrame:
    """For each fleet period: distinct vehicles and updates of its organisation inside it."""
    micros = [F.unix_micros(n).alias(n) for n in ("start", "finish")]
    bounds = periods.where("finish >= start and organization_id is not null").select(*_PERIOD).distinct()
    sides = F.array(*(F.struct(F.to_date(n).alias("day"), F.lit(s).alias("sign")) for n, s in (("start", -1), ("finish", 1))))
    asked = bounds.select("organization_id", *micros, F.inline(sides))
    days = asked.groupBy("organization_id").agg(F.collect_set("day").alias("days"))

    sent = updates.where("vehicle_id is not null").select(
        "organization_id",
        F.to_date("location_time").alias("day"),
        F.xxhash64("vehicle_id").alias("vehicle"),
        F.unix_micros("location_time").alias("t"),
    )
    first = sent.groupBy(*_DAY, "vehicle").agg(F.min("t").alias("t"), F.count("*").alias("n"))
    last_day = F.lag("day").over(Window.partitionBy("organization_id", "vehicle").orderBy("day"))
    waiting = F.filter("days", lambda d: (d < F.col("day")) & (F.col("last_day").isNull() | (d >= F.col("last_day"))))
    following = first.withColumn("last_day", last_day).join(days, "organization_id")
    following = following.select("organization_id", F.explode(waiting).alias("day"), "vehicle", "t")

    rows = sent.unionByName(following).unionByName(asked, allowMissingColumns=True)
    schema = "organization_id string, day date, start long, finish long, sign int, vehicles long, earlier long"
    counted = rows.groupBy(*_DAY).applyInArrow(_answer, schema)

    daily = first.select(*_DAY, "n").unionByName(asked.select(*_DAY, F.lit(0).cast("long").alias("n")))
    past = Window.partitionBy("organization_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    daily = daily.groupBy(*_DAY).agg(F.sum("n").alias("n"))
    daily = daily.select(*_DAY, F.coalesce(F.sum("n").over(past), F.lit(0)).alias("past"))
    matched = counted.join(daily, list(_DAY)).groupBy(*_PERIOD).agg(
        F.sum("vehicles").alias("n_vehicles"), F.sum(F.col("sign") * (F.col("past") + F.col("earlier"))).alias("n_updates")
    )
    matched = matched.withColumns({n: F.timestamp_micros(n) for n in ("start", "finish")})
    zero = F.lit(0).cast("bigint")
    return periods.join(matched, list(_PERIOD), "left").select(
        "operating_period_id",
        *_PERIOD,
        "event",
        F.coalesce("n_vehicles", zero).alias("n_vehicles"),
        F.coalesce("n_updates", zero).alias("n_updates"),
    )
