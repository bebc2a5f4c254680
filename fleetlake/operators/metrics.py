"""Period metrics: calendar elapsed time and distance travelled per operating period.

Distance of a derived period is the sum of the hops of its vehicle's updates in
the period's batch with ``start <= location_time <= finish``.  The hop into the
first matching update counts in full, because hops are measured before
matching.  Null hops are skipped and the distance is null when no non-null hop
matches, so fleet periods (no vehicle) always have a null distance.

Rather than joining every period with every update of its trajectory, which
grows with periods x updates, the distance is computed with running sums:
period bounds are merged into the trajectory as marker rows, one window
accumulates hops in time order, and each period's distance is the running
total at its finish marker minus the total at its start marker.  Start markers
sort before updates at the same instant and finish markers after them, which
makes both bounds inclusive.  Sums are exact decimals, so the subtraction
loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.calendar import calendar_age, elapsed_micros
from fleetlake.functions.geodesy import fold_latitude, fold_longitude, with_geodesic_distance, with_sphere_distance
from fleetlake.operators.periods import derive_operating_periods, derived_in_layout, fleet_periods, in_batches
from fleetlake.functions.ids import pair_key
from fleetlake.operators.trajectory import TRAJECTORY_KEY, with_hops

EXACT = "decimal(38,9)"
#: About so many position updates, whole trajectories, are measured by one task.
PINGS_PER_TASK = 100_000
#: What identifies a derived period and says all else about it. The trajectory comes first, by which rows
#: are spread already.
PERIOD = (*TRAJECTORY_KEY, "register_uid", "deregister_uid", "start", "finish", "organization_id")


def period_elapsed(periods: DataFrame) -> DataFrame:
    """``period_key, time_elapsed, elapsed_micros`` for periods in the common layout."""
    return periods.select(
        "period_key",
        calendar_age(F.col("start"), F.col("finish")).alias("time_elapsed"),
        elapsed_micros(F.col("start"), F.col("finish")).alias("elapsed_micros"),
    )


def _bound_markers(derived: DataFrame) -> DataFrame:
    bounds = F.array(
        F.struct(F.col("start").alias("t"), F.lit(0).alias("ord")),
        F.struct(F.col("finish").alias("t"), F.lit(2).alias("ord")),
    )
    return derived.select(*PERIOD, F.inline(bounds))


def period_distances(derived: DataFrame, updates: DataFrame, *, distance: str = "ellipsoid") -> DataFrame:
    """Every derived period in the common layout, with ``distance_travelled, n_hops, n_matched``.

    ``n_matched`` counts matching updates (including one whose hop is null) and
    ``n_hops`` the non-null hops among them.  ``distance`` selects the hop
    length: ``"ellipsoid"`` (WGS84 geodesic) or ``"sphere"`` (fast haversine).
    """
    pings = updates.select(
        *TRAJECTORY_KEY,
        F.col("location_time").alias("t"),
        F.lit(1).alias("ord"),
        "uid",
        fold_latitude(F.col("latitude").cast("double")).alias("lat"),
        fold_longitude(F.col("longitude").cast("double")).alias("lng"),
    )
    rows = pings.unionByName(_bound_markers(derived), allowMissingColumns=True)
    # Tasks sort and sum what they get, so their number grows with the table and their memory does not.
    cores = updates.sparkSession.sparkContext.defaultParallelism
    rows = rows.repartition(max(cores, updates.count() // PINGS_PER_TASK), *TRAJECTORY_KEY)
    w = Window.partitionBy(*TRAJECTORY_KEY).orderBy("t", "ord", "uid")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_ping = F.col("ord") == 1
    framed = rows.withColumns(
        {
            "plat": F.when(is_ping, F.last("lat", ignorenulls=True).over(before)),
            "plng": F.when(is_ping, F.last("lng", ignorenulls=True).over(before)),
        }
    )
    measure = with_geodesic_distance if distance == "ellipsoid" else with_sphere_distance
    hopped = measure(framed, "plat", "plng", "lat", "lng", "hop")
    summed = hopped.withColumns(
        {
            "c_sum": F.sum(F.col("hop").cast(EXACT)).over(upto),
            "c_hops": F.count("hop").over(upto),
            "c_pings": F.sum(is_ping.cast("long")).over(upto),
        }
    ).where(~is_ping)
    start_side = F.col("ord") == 0
    per_period = summed.groupBy(*PERIOD).agg(
        F.max(F.when(start_side, F.col("c_sum"))).alias("s_sum"),
        F.max(F.when(~start_side, F.col("c_sum"))).alias("f_sum"),
        F.max(F.when(start_side, F.col("c_hops"))).alias("s_hops"),
        F.max(F.when(~start_side, F.col("c_hops"))).alias("f_hops"),
        F.max(F.when(start_side, F.col("c_pings"))).alias("s_pings"),
        F.max(F.when(~start_side, F.col("c_pings"))).alias("f_pings"),
    )
    n_hops = F.col("f_hops") - F.col("s_hops")
    n_matched = F.col("f_pings") - F.col("s_pings")
    dist = F.coalesce(F.col("f_sum"), F.lit(0).cast(EXACT)) - F.coalesce(F.col("s_sum"), F.lit(0).cast(EXACT))
    measured = per_period.withColumns(
        {
            "distance_travelled": F.when(n_hops > 0, dist.cast("double")),
            "n_hops": n_hops.cast("bigint"),
            "n_matched": n_matched.cast("bigint"),
        }
    )
    return derived_in_layout(measured, "distance_travelled", "n_hops", "n_matched")


def period_metrics(
    periods: DataFrame,
    regs: DataFrame,
    updates: DataFrame,
    batch: str | None = None,
    *,
    with_match_counts: bool = False,
) -> DataFrame:
    """One row per operating period, fleet and derived, with elapsed time and distance.

    ``batch`` restricts the result to the periods of one batch (derived periods
    still pair with deregisters of any batch).  ``operating_period`` is the
    period's id; ``period_key`` is the fleet id or ``register_uid:deregister_uid``.
    """
    updates_in_scope = updates if batch is None else updates.where(in_batches(F.col("correlation_id"), batch))
    derived = derive_operating_periods(regs, batch)
    measured = period_distances(derived, updates_in_scope)
    fleet = periods if batch is None else periods.where(in_batches(F.col("correlation_id"), batch))
    out = fleet_periods(fleet).unionByName(measured, allowMissingColumns=True).select(
        "period_key",
        F.col("operating_period_id").alias("operating_period"),
        "vehicle_id",
        "start",
        "finish",
        calendar_age(F.col("start"), F.col("finish")).alias("time_elapsed"),
        elapsed_micros(F.col("start"), F.col("finish")).alias("elapsed_micros"),
        "distance_travelled",
        "correlation_id",
        "origin",
        "event",
        "organization_id",
        F.coalesce(F.col("n_matched"), F.lit(0)).alias("n_matched"),
    )
    if with_match_counts:
        return out
    return out.drop("origin", "event", "organization_id", "n_matched")


def pings_in_periods(regs: DataFrame, updates: DataFrame) -> DataFrame:
    """Every (derived period, update) match of the same vehicle and batch, bounds included."""
    derived = derive_operating_periods(regs).select(
        pair_key(F.col("register_uid"), F.col("deregister_uid")).alias("period_key"),
        F.col("vehicle_id").alias("p_vehicle"),
        F.col("correlation_id").alias("p_batch"),
        "start",
        "finish",
    )
    hops = with_hops(updates).select("uid", *TRAJECTORY_KEY, "location_time", "hop_m")
    cond = (
        (hops.vehicle_id == derived.p_vehicle)
        & (hops.correlation_id == derived.p_batch)
        & (hops.location_time >= derived.start)
        & (hops.location_time <= derived.finish)
    )
    return hops.join(derived, cond, "inner").select("period_key", "uid", "location_time", "hop_m")


def vehicle_operating_summary(regs: DataFrame, updates: DataFrame) -> DataFrame:
    """Per vehicle and batch: derived periods, total elapsed time and distance."""
    measured = period_distances(derive_operating_periods(regs), updates)
    return measured.groupBy("vehicle_id", "correlation_id").agg(
        F.count(F.lit(1)).alias("n_periods"),
        F.sum(elapsed_micros(F.col("start"), F.col("finish"))).alias("total_elapsed_micros"),
        F.sum("distance_travelled").alias("total_distance_m"),
        F.count(F.when(F.col("distance_travelled").isNull(), F.lit(1))).alias("n_null_distance"),
    )


def organization_period_summary(periods: DataFrame, regs: DataFrame, updates: DataFrame) -> DataFrame:
    """Per organisation, batch and origin: periods, deletes, elapsed time and distance."""
    m = period_metrics(periods, regs, updates, with_match_counts=True)
    return m.groupBy("organization_id", "correlation_id", "origin").agg(
        F.count(F.lit(1)).alias("n_periods"),
        F.count(F.when(F.col("event") == "delete", F.lit(1))).alias("n_deletes"),
        F.sum("elapsed_micros").alias("total_elapsed_micros"),
        F.sum("distance_travelled").alias("total_distance_m"),
        F.max("distance_travelled").alias("max_distance_m"),
    )


def approx_period_distance_sphere(periods: DataFrame, regs: DataFrame, updates: DataFrame) -> DataFrame:
    """Per period: distance with spherical hops, for fast screening (within 0.6%)."""
    measured = period_distances(derive_operating_periods(regs), updates, distance="sphere")
    every = fleet_periods(periods).unionByName(measured, allowMissingColumns=True)
    return every.select("period_key", F.col("distance_travelled").alias("approx_distance_m"))
