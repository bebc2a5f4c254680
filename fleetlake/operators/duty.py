"""Vehicles on duty: how many at once, and what each did on and off duty.

A shift runs from a register to the vehicle's first strictly later deregister, in any batch; a register
without one gives none. Overlapping shifts are merged into stretches of duty first, so events that were
sent or loaded twice change nothing. Stretches are then cut at midnight, and each day is summed on its
own, with the vehicles that were on duty when it began.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.operators.periods import next_deregister
from fleetlake.operators.tracks import DAY, vehicle_track, with_track_hops


def shifts(regs: DataFrame) -> DataFrame:
    """``vehicle_id, organization_id, start, finish`` of every shift; the organisation is that of the
    register."""
    known = ("vehicle_id", "event", "event_time", "organization_id")
    once = regs.groupBy(*known).agg(F.min("uid").alias("uid"), F.min("correlation_id").alias("correlation_id"))
    found = next_deregister(once, "organization_id").where("finish is not null")
    return found.select("vehicle_id", "organization_id", "start", "finish")


def duty_days(shifts: DataFrame, *keys: str) -> DataFrame:
    """Stretches of duty of each combination of ``keys``, merged and cut at midnight.

    Columns: the keys, ``day``, ``start``, ``finish`` (null if duty goes on into the next day) and
    ``is_first``, whether it is the first stretch of the day. Both bounds are on duty, so a stretch
    that ends at midnight touches the next day.
    """
    order = Window.partitionBy(*keys).orderBy("start", "finish")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    gap = F.col("start") > F.max("finish").over(before)
    merged = shifts.withColumn("opens", F.coalesce(gap, F.lit(True)).cast("int"))
    merged = merged.withColumn("stretch", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = merged.groupBy(*keys, "stretch").agg(F.min("start").alias("start"), F.max("finish").alias("finish"))
    merged = merged.withColumn("ended", F.lag("finish").over(Window.partitionBy(*keys).orderBy("start")))
    days = F.explode(F.sequence(F.to_date("start"), F.to_date("finish"))).alias("day")
    cut = merged.select(*keys, days, "start", "finish", "ended")
    midnight = F.col("day").cast("timestamp")
    return cut.select(
        *keys,
        "day",
        F.greatest("start", midnight).alias("start"),
        F.when(F.to_date("finish") == F.col("day"), F.col("finish")).alias("finish"),
        F.coalesce(F.col("ended") < midnight, F.lit(True)).alias("is_first"),
    )


def peak_vehicles_on_duty(regs: DataFrame) -> DataFrame:
    """Per organisation and day: the most vehicles on duty at once, when that was first so, and how many
    were on duty at all.

    Starts and ends at one instant are added up before the sweep through the day.
    """
    days = duty_days(shifts(regs), "organization_id", "vehicle_id")
    first = F.col("is_first").cast("long")
    starts = days.select("organization_id", "day", F.col("start").alias("t"), F.lit(1).alias("n"), first.alias("seen"))
    ends = days.where("finish is not null").select(
        "organization_id", "day", F.col("finish").alias("t"), F.lit(-1).alias("n"), F.lit(0).alias("seen")
    )
    instants = starts.unionByName(ends).groupBy("organization_id", "day", "t").agg(
        F.sum(F.greatest("n", F.lit(0))).alias("started"), F.sum("n").alias("change"), F.sum("seen").alias("seen")
    )
    before = Window.partitionBy("organization_id", "day").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    # A vehicle whose duty ends at an instant still counts there.
    on_duty = F.coalesce(F.sum("change").over(before), F.lit(0)) + F.col("started")
    sweep = instants.withColumn("on_duty", on_duty)
    best = F.max(F.struct("on_duty", (-F.unix_micros("t")).alias("t"))).alias("best")
    return sweep.groupBy("organization_id", "day").agg(best, F.sum("seen").alias("n_vehicles")).select(
        "organization_id",
        "day",
        F.col("best.on_duty").alias("peak_vehicles"),
        F.timestamp_micros(-F.col("best.t")).alias("peak_time"),
        "n_vehicles",
    )


def vehicle_duty_timesheet(regs: DataFrame, updates: DataFrame) -> DataFrame:
    """Per vehicle and day: time on duty, and updates and distance on and off duty.

    A hop counts where and when its later row does. Bounds of duty are merged into each day's track as
    rows of their own, so whether a vehicle is on duty follows from those before it: starts sort before
    updates at the same instant and ends after them.
    """
    duty = duty_days(shifts(regs), "vehicle_id")
    next_day = F.date_add("day", 1).cast("timestamp")
    time = F.unix_micros(F.coalesce("finish", next_day)) - F.unix_micros("start")
    none = F.lit(None).cast("double")

    def marks(rows: DataFrame, at: str, place: int, change: int, micros) -> DataFrame:
        columns = {"t": F.col(at), "place": F.lit(place), "change": F.lit(change), "micros": micros, "hop_m": none}
        return rows.select(*DAY, *(c.alias(n) for n, c in columns.items()))

    zero = F.lit(0).cast("long")
    hops = with_track_hops(vehicle_track(updates))
    rows = hops.select(*DAY, F.col("location_time").alias("t"), F.lit(1).alias("place"), F.lit(0).alias("change"), zero.alias("micros"), "hop_m")
    rows = rows.unionByName(marks(duty, "start", 0, 1, time))
    rows = rows.unionByName(marks(duty.where("finish is not null"), "finish", 2, -1, zero))
    so_far = Window.partitionBy(*DAY).orderBy("t", "place").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("on_duty", F.sum("change").over(so_far) > 0)
    update, on = F.col("place") == 1, F.col("on_duty")
    sheet = rows.groupBy(*DAY).agg(
        F.sum("micros").alias("on_duty_micros"),
        F.count_if(update & on).alias("n_updates_on"),
        F.count_if(update & ~on).alias("n_updates_off"),
        F.coalesce(F.sum(F.when(on, F.col("hop_m"))), F.lit(0.0)).alias("distance_on_m"),
        F.coalesce(F.sum(F.when(~on, F.col("hop_m"))), F.lit(0.0)).alias("distance_off_m"),
    )
    return sheet.where("on_duty_micros > 0 or n_updates_on + n_updates_off > 0")


# DuckDB SQL for the daily peaks: every instant at which a peak can be, checked against all shifts.
PEAK_VEHICLES_ON_DUTY_SQL = """
WITH shifts AS (
  SELECT DISTINCT r.organization_id AS o, r.vehicle_id AS v, r.event_time AS s,
         (SELECT min(d.event_time) FROM vehicle_registration d
          WHERE d.event = 'deregister' AND d.vehicle_id = r.vehicle_id AND d.event_time > r.event_time) AS f
  FROM vehicle_registration r WHERE r.event = 'register'),
days AS (
  SELECT o, v, s, f, unnest(range(CAST(s AS DATE), CAST(f AS DATE) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS d
  FROM shifts WHERE f IS NOT NULL),
instants AS (SELECT DISTINCT o, CAST(d AS DATE) AS d, greatest(s, CAST(d AS TIMESTAMPTZ)) AS t FROM days),
counted AS (
  SELECT i.o, i.d, i.t, count(DISTINCT s.v) AS n FROM instants i
  JOIN shifts s ON s.o = i.o AND s.s <= i.t AND s.f >= i.t GROUP BY ALL)
SELECT o AS organization_id, c.d AS day, max(n) AS peak_vehicles, arg_max(t, (n, -epoch_us(t))) AS peak_time,
       (SELECT count(DISTINCT v) FROM days WHERE days.o = c.o AND CAST(days.d AS DATE) = c.d) AS n_vehicles
FROM counted c GROUP BY o, c.d
"""
