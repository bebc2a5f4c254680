"""Fleet reports over the warehouse tables: activity, data quality and runs.

Every report is an aggregate or a window keyed on vehicles, organisations,
days or batches; partial aggregation runs before every exchange, and no
report collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.calendar import calendar_age
from fleetlake.functions.ids import batch_id_col
from fleetlake.operators.trajectory import with_hops


def top_vehicles_by_updates(updates: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vehicles with the most updates; ties broken by ``vehicle_id``.

    Counting is a partial-then-final aggregate.  The ranking keeps only the top
    ``k`` rows, which Spark plans as a per-partition top-k followed by one
    merge of at most ``k`` rows per partition; the total is a scalar subquery.
    """
    counts = updates.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("n_updates"))
    total = updates.agg(F.count(F.lit(1))).scalar()
    top = counts.orderBy(F.col("n_updates").desc(), F.col("vehicle_id").asc()).limit(k)
    w = Window.orderBy(F.col("n_updates").desc(), F.col("vehicle_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "vehicle_id",
        "n_updates",
        (F.col("n_updates") / total).alias("share"),
    )


def active_vehicles_hourly(updates: DataFrame) -> DataFrame:
    """Distinct reporting vehicles and updates per organisation and UTC hour."""
    return updates.groupBy("organization_id", F.date_trunc("hour", "location_time").alias("hour")).agg(
        F.countDistinct("vehicle_id").alias("n_vehicles"), F.count(F.lit(1)).alias("n_updates")
    )


def approx_distinct_vehicles_daily(updates: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of reporting vehicles per organisation and UTC day."""
    return updates.groupBy("organization_id", F.to_date("location_time").alias("day")).agg(
        F.approx_count_distinct("vehicle_id", rsd).alias("approx_vehicles"),
        F.count(F.lit(1)).alias("n_updates"),
    )


def approx_hop_quantiles(updates: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 hop length per organisation (rank error << 1%)."""
    hops = with_hops(updates).where(F.col("hop_m").isNotNull())
    return hops.groupBy("organization_id").agg(
        F.count(F.lit(1)).alias("n_hops"),
        F.percentile_approx("hop_m", [0.5, 0.9, 0.99], accuracy).alias("q"),
    ).select(
        "organization_id",
        "n_hops",
        F.col("q")[0].alias("p50_m"),
        F.col("q")[1].alias("p90_m"),
        F.col("q")[2].alias("p99_m"),
    )


def organization_daily_summary(updates: DataFrame, regs: DataFrame, periods: DataFrame) -> DataFrame:
    """Per organisation and UTC day: vehicles, updates, distance, registrations, fleet periods.

    Each input is aggregated on its own to one row per (organisation, day)
    before the three are combined, so the combining joins only see small,
    pre-aggregated inputs.
    """
    hops = with_hops(updates)
    upd = hops.groupBy("organization_id", F.to_date("location_time").alias("day")).agg(
        F.countDistinct("vehicle_id").alias("n_vehicles"),
        F.count(F.lit(1)).alias("n_updates"),
        F.sum("hop_m").alias("distance_m"),
    )
    reg = regs.groupBy("organization_id", F.to_date("event_time").alias("day")).agg(
        F.count(F.when(F.col("event") == "register", F.lit(1))).alias("n_registers"),
        F.count(F.when(F.col("event") == "deregister", F.lit(1))).alias("n_deregisters"),
    )
    per = periods.groupBy("organization_id", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_fleet_periods")
    )
    joined = upd.join(reg, ["organization_id", "day"], "full").join(per, ["organization_id", "day"], "full")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "organization_id",
        "day",
        F.coalesce("n_vehicles", zero).alias("n_vehicles"),
        F.coalesce("n_updates", zero).alias("n_updates"),
        F.coalesce("distance_m", F.lit(0.0)).alias("distance_m"),
        F.coalesce("n_registers", zero).alias("n_registers"),
        F.coalesce("n_deregisters", zero).alias("n_deregisters"),
        F.coalesce("n_fleet_periods", zero).alias("n_fleet_periods"),
    )


# DuckDB SQL for the activity in fleet periods.
FLEET_PERIOD_ACTIVITY_SQL = """
SELECT p.operating_period_id, p.organization_id, p.start, p.finish, p.event,
       count(DISTINCT u.vehicle_id) AS n_vehicles, count(u.vehicle_id) AS n_updates
FROM operating_period p LEFT JOIN vehicle_update u
  ON u.organization_id = p.organization_id AND u.location_time BETWEEN p.start AND p.finish
GROUP BY p.uid, p.operating_period_id, p.organization_id, p.start, p.finish, p.event
"""


def latest_vehicle_position(updates: DataFrame) -> DataFrame:
    """Each vehicle's last reported position (greatest time, then greatest uid).

    ``max_by`` over a struct key is an ordinary aggregate with partial
    aggregation, so a vehicle with a huge share of the rows is reduced on the
    map side before its single row reaches the reducer.
    """
    key = F.struct("location_time", "uid")
    row = F.struct("uid", "location_time", "latitude", "longitude", "organization_id", "correlation_id")
    agg = updates.groupBy("vehicle_id").agg(
        F.max_by(row, key).alias("r"), F.count(F.lit(1)).alias("n_updates")
    )
    return agg.select(
        "vehicle_id",
        "r.uid",
        "r.location_time",
        "r.latitude",
        "r.longitude",
        "r.organization_id",
        "r.correlation_id",
        "n_updates",
    )


def duplicate_position_events(updates: DataFrame) -> DataFrame:
    """Updates repeated within a batch: same vehicle, time and position."""
    keys = ["correlation_id", "vehicle_id", "location_time", "latitude", "longitude"]
    return (
        updates.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("uid")).alias("uids"))
        .where(F.col("n") >= 2)
    )


def invalid_positions(updates: DataFrame) -> DataFrame:
    """One row per update and reason it cannot be a real position."""
    reasons = F.array_compact(
        F.array(
            F.when((F.col("latitude") == 0) & (F.col("longitude") == 0), F.lit("null_island")),
            F.when(F.abs("latitude") > 90, F.lit("lat_out_of_range")),
            F.when(F.abs("longitude") > 180, F.lit("lng_out_of_range")),
        )
    )
    return updates.select(
        "uid", "vehicle_id", "correlation_id", "latitude", "longitude", F.explode(reasons).alias("reason")
    )


def late_position_updates(updates: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Updates received more than ``late_seconds`` after they were taken, or before."""
    lag = F.unix_micros("event_time") - F.unix_micros("location_time")
    framed = updates.withColumn("lag_micros", lag)
    kind = (
        F.when(F.col("lag_micros") > F.lit(late_seconds * 1_000_000), F.lit("late"))
        .when(F.col("lag_micros") < 0, F.lit("early"))
    )
    return (
        framed.withColumn("kind", kind)
        .where(F.col("kind").isNotNull())
        .select(
            "uid",
            "vehicle_id",
            "correlation_id",
            "location_time",
            "event_time",
            "lag_micros",
            "kind",
            (F.to_date("location_time") != F.to_date("event_time")).alias("crosses_day"),
        )
    )


def run_batches(runs: DataFrame) -> DataFrame:
    """Every run with its batch id and the date it loads.

    A manual run's ``conf`` may name ``target_date``; otherwise the run loads
    the UTC date of its logical date.
    """
    conf = F.try_parse_json(F.col("conf"))
    is_text = F.schema_of_variant(F.try_variant_get(conf, "$.target_date", "variant")) == "STRING"
    is_object = F.startswith(F.schema_of_variant(conf), F.lit("OBJECT"))
    target_text = F.when(is_object & is_text, F.try_variant_get(conf, "$.target_date", "string"))
    target = F.coalesce(F.try_to_date(target_text, "yyyy-MM-dd"), F.to_date("logical_date"))
    return runs.select(
        "run_id",
        batch_id_col(F.col("run_id")).alias("correlation_id"),
        target.alias("target_date"),
        "state",
        "start_date",
        "run_type",
    )


def dates_loaded_twice(runs: DataFrame, updates: DataFrame, regs: DataFrame) -> DataFrame:
    """Dates loaded by two or more successful runs, with each batch's row counts."""
    ok = run_batches(runs).where(F.col("state") == "success")
    per_date = Window.partitionBy("target_date")
    twice = ok.withColumn("n_runs", F.count(F.lit(1)).over(per_date)).where(F.col("n_runs") >= 2)
    n_upd = updates.groupBy("correlation_id").agg(F.count(F.lit(1)).alias("n_updates"))
    n_reg = regs.groupBy("correlation_id").agg(F.count(F.lit(1)).alias("n_registrations"))
    zero = F.lit(0).cast("bigint")
    return (
        twice.join(n_upd, "correlation_id", "left")
        .join(n_reg, "correlation_id", "left")
        .select(
            "target_date",
            "correlation_id",
            "run_id",
            "start_date",
            F.coalesce("n_updates", zero).alias("n_updates"),
            F.coalesce("n_registrations", zero).alias("n_registrations"),
            "n_runs",
        )
    )


def batch_reconciliation(
    runs: DataFrame, updates: DataFrame, regs: DataFrame, periods: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Per batch: rows in each warehouse table, ping time range, and the run behind it."""
    upd = updates.groupBy("correlation_id").agg(
        F.count(F.lit(1)).alias("n_updates"),
        F.min("location_time").alias("min_location_time"),
        F.max("location_time").alias("max_location_time"),
    )
    reg = regs.groupBy("correlation_id").agg(F.count(F.lit(1)).alias("n_registrations"))
    per = periods.groupBy("correlation_id").agg(F.count(F.lit(1)).alias("n_fleet_periods"))
    met = metrics.groupBy("correlation_id").agg(F.count(F.lit(1)).alias("n_metrics"))
    batches = upd.join(reg, "correlation_id", "full").join(per, "correlation_id", "full").join(
        met, "correlation_id", "full"
    )
    rb = run_batches(runs).select("correlation_id", "run_id", "target_date")
    zero = F.lit(0).cast("bigint")
    return batches.join(rb, "correlation_id", "left").select(
        "correlation_id",
        "run_id",
        "target_date",
        F.coalesce("n_updates", zero).alias("n_updates"),
        F.coalesce("n_registrations", zero).alias("n_registrations"),
        F.coalesce("n_fleet_periods", zero).alias("n_fleet_periods"),
        F.coalesce("n_metrics", zero).alias("n_metrics"),
        "min_location_time",
        "max_location_time",
    )


def stale_metrics(metrics: DataFrame, all_periods: DataFrame) -> DataFrame:
    """Metrics rows whose period id matches no current operating period."""
    ids = all_periods.select(F.col("operating_period_id").alias("operating_period"))
    return metrics.join(ids, "operating_period", "left_anti").select(
        "operating_period", "time_elapsed", "distance_travelled", "correlation_id"
    )


def metrics_drift(metrics: DataFrame, periods: DataFrame) -> DataFrame:
    """Stored fleet-period metrics that differ from freshly computed ones."""
    fresh = periods.select(
        F.col("operating_period_id").alias("operating_period"),
        calendar_age(F.col("start"), F.col("finish")).alias("fresh_elapsed"),
    )
    joined = metrics.join(fresh, "operating_period", "inner")
    differs = ~F.col("time_elapsed").eqNullSafe(F.col("fresh_elapsed"))
    return (
        joined.withColumn("elapsed_differs", differs)
        .where(F.col("elapsed_differs") | F.col("distance_travelled").isNotNull())
        .select(
            "operating_period",
            F.col("time_elapsed").alias("stored_elapsed"),
            "fresh_elapsed",
            F.col("distance_travelled").alias("stored_distance"),
            "elapsed_differs",
        )
    )


# --- DuckDB SQL (DuckDB) stating what some reports return ------------------------------------

TOP_VEHICLES_BY_UPDATES_SQL = """
WITH c AS (SELECT vehicle_id, count(*) AS n_updates FROM vehicle_update GROUP BY vehicle_id)
SELECT CAST(row_number() OVER (ORDER BY n_updates DESC, vehicle_id) AS INTEGER) AS rank, vehicle_id, n_updates,
       n_updates / (SELECT count(*) FROM vehicle_update) AS share
FROM c ORDER BY n_updates DESC, vehicle_id LIMIT 20
"""

ACTIVE_VEHICLES_HOURLY_SQL = """
SELECT organization_id, date_trunc('hour', location_time) AS hour,
       count(DISTINCT vehicle_id) AS n_vehicles, count(*) AS n_updates
FROM vehicle_update GROUP BY 1, 2
"""

LATEST_VEHICLE_POSITION_SQL = """
SELECT vehicle_id, uid, location_time, latitude, longitude, organization_id, correlation_id, n_updates
FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY location_time DESC, uid DESC) AS rn,
             count(*) OVER (PARTITION BY vehicle_id) AS n_updates
      FROM vehicle_update) WHERE rn = 1
"""

DUPLICATE_POSITION_EVENTS_SQL = """
SELECT correlation_id, vehicle_id, location_time, latitude, longitude, count(*) AS n, list_sort(list(uid)) AS uids
FROM vehicle_update GROUP BY 1, 2, 3, 4, 5 HAVING count(*) >= 2
"""

INVALID_POSITIONS_SQL = """
SELECT uid, vehicle_id, correlation_id, latitude, longitude, 'null_island' AS reason FROM vehicle_update
  WHERE latitude = 0 AND longitude = 0
UNION ALL
SELECT uid, vehicle_id, correlation_id, latitude, longitude, 'lat_out_of_range' FROM vehicle_update WHERE abs(latitude) > 90
UNION ALL
SELECT uid, vehicle_id, correlation_id, latitude, longitude, 'lng_out_of_range' FROM vehicle_update WHERE abs(longitude) > 180
"""

LATE_POSITION_UPDATES_SQL = """
SELECT uid, vehicle_id, correlation_id, location_time, event_time, lag_micros,
       CASE WHEN lag_micros > 3600000000 THEN 'late' ELSE 'early' END AS kind,
       CAST(location_time AS DATE) <> CAST(event_time AS DATE) AS crosses_day
FROM (SELECT *, epoch_us(event_time) - epoch_us(location_time) AS lag_micros FROM vehicle_update)
WHERE lag_micros > 3600000000 OR lag_micros < 0
"""

RUN_BATCHES_SQL = """
SELECT run_id, md5(run_id) AS correlation_id,
       coalesce(CASE WHEN json_valid(conf) AND json_type(conf) = 'OBJECT'
                      AND json_type(conf, '$.target_date') = 'VARCHAR'
                     THEN try_strptime(json_extract_string(conf, '$.target_date'), '%Y-%m-%d')::DATE END,
                CAST(logical_date AS DATE)) AS target_date,
       state
FROM dag_runs
"""

DATES_LOADED_TWICE_SQL = """
WITH rb AS (""" + RUN_BATCHES_SQL + """), ok AS (
  SELECT rb.*, d.start_date, count(*) OVER (PARTITION BY target_date) AS n_runs
  FROM rb JOIN dag_runs d USING (run_id) WHERE rb.state = 'success')
SELECT target_date, correlation_id, run_id, start_date,
       (SELECT count(*) FROM vehicle_update u WHERE u.correlation_id = ok.correlation_id) AS n_updates,
       (SELECT count(*) FROM vehicle_registration r WHERE r.correlation_id = ok.correlation_id) AS n_registrations,
       n_runs
FROM ok WHERE n_runs >= 2
"""

BATCH_RECONCILIATION_SQL = """
WITH rb AS (""" + RUN_BATCHES_SQL + """),
b AS (SELECT correlation_id FROM vehicle_update UNION SELECT correlation_id FROM vehicle_registration
      UNION SELECT correlation_id FROM operating_period UNION SELECT correlation_id FROM operating_period_metrics)
SELECT b.correlation_id, rb.run_id, rb.target_date,
  (SELECT count(*) FROM vehicle_update x WHERE x.correlation_id = b.correlation_id) AS n_updates,
  (SELECT count(*) FROM vehicle_registration x WHERE x.correlation_id = b.correlation_id) AS n_registrations,
  (SELECT count(*) FROM operating_period x WHERE x.correlation_id = b.correlation_id) AS n_fleet_periods,
  (SELECT count(*) FROM operating_period_metrics x WHERE x.correlation_id = b.correlation_id) AS n_metrics,
  (SELECT min(location_time) FROM vehicle_update x WHERE x.correlation_id = b.correlation_id) AS min_location_time,
  (SELECT max(location_time) FROM vehicle_update x WHERE x.correlation_id = b.correlation_id) AS max_location_time
FROM b LEFT JOIN rb USING (correlation_id)
"""

STALE_METRICS_SQL = """
WITH derived AS (
  SELECT md5(r.uid || ':' || d.uid) AS h
  FROM vehicle_registration r JOIN vehicle_registration d
    ON r.vehicle_id = d.vehicle_id AND d.event_time > r.event_time
  WHERE r.event = 'register' AND d.event = 'deregister'),
ids AS (
  SELECT operating_period_id AS id FROM operating_period
  UNION ALL
  SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4)
         || '-' || substr(h, 21, 12) FROM derived)
SELECT operating_period, time_elapsed, distance_travelled, correlation_id
FROM operating_period_metrics m WHERE NOT EXISTS (SELECT 1 FROM ids WHERE ids.id = m.operating_period)
"""

LATE_UPLOADS_SQL = """
WITH rb AS (""" + RUN_BATCHES_SQL + """),
runs AS (SELECT rb.target_date, rb.state, d.start_date FROM rb JOIN dag_runs d USING (run_id)),
first AS (SELECT target_date, min(start_date) AS first_run_start,
                 max(CASE WHEN state = 'success' THEN start_date END) AS last_ok
          FROM runs GROUP BY target_date),
objs AS (SELECT file_key, last_modified,
                try_strptime(substr(regexp_extract(file_key, '([^/]*)$', 1), 1, 10), '%Y-%m-%d')::DATE AS load_date
         FROM fleet_files)
SELECT o.file_key, o.load_date, o.last_modified, f.first_run_start,
       coalesce(f.last_ok > o.last_modified, false) AS later_run
FROM objs o JOIN first f ON f.target_date = o.load_date
WHERE o.load_date IS NOT NULL AND o.last_modified > f.first_run_start
"""
