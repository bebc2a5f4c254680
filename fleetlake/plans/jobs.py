"""Jobs over a folder of tables: each reads what it needs and returns a DataFrame.

``folder`` holds one Parquet table per name (``fleet_files``,
``vehicle_update``, ``vehicle_registration``, ``operating_period``,
``operating_period_metrics``, ``dag_runs``).  Every job pins the session to UTC,
declares its plan and returns it unevaluated, except those that must write
(lake, warehouse, database), which take the folder to write into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.jsonschema import VEHICLE_UPDATE_SCHEMA
from fleetlake.operators import activity, density, duty, fields, tracks
from fleetlake.operators import metrics as M
from fleetlake.operators import periods as P
from fleetlake.operators import records as R
from fleetlake.operators import reports as RP
from fleetlake.operators import trajectory as TR
from fleetlake.operators.stops import vehicle_stops as _vehicle_stops
from fleetlake.plans import lake as L
from fleetlake.session import checkpoint_root, use_utc
from fleetlake.sources import tables as T


def _s(spark: SparkSession) -> SparkSession:
    return use_utc(spark)


# --- bucket objects and records ---------------------------------------------------------------

def split_json_records(spark: SparkSession, folder: str) -> DataFrame:
    return R.split_json_records(T.bucket_objects(_s(spark), folder))


def route_events(spark: SparkSession, folder: str) -> DataFrame:
    return R.route_events(T.bucket_objects(_s(spark), folder))


def validate_position_update_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Every record checked against the position-update schema given as JSON text."""
    import json

    return R.validate_json_schema(T.bucket_objects(_s(spark), folder), json.dumps(VEHICLE_UPDATE_SCHEMA))


def validate_event_records(spark: SparkSession, folder: str) -> DataFrame:
    return R.validate_event_records(T.bucket_objects(_s(spark), folder))


def file_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return R.file_verdicts(T.bucket_objects(_s(spark), folder))


def invalid_records_report(spark: SparkSession, folder: str) -> DataFrame:
    return R.invalid_records_report(T.bucket_objects(_s(spark), folder))


def warehouse_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Rule violations among valid routed records of every accepted object."""
    objs = T.bucket_objects(_s(spark), folder)
    return R.warehouse_constraint_violations(R.loadable_records(R.accepted_records(objs)))


def lake_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return L.lake_name_collisions(T.bucket_objects(_s(spark), folder))


def daily_ingest_quality(spark: SparkSession, folder: str) -> DataFrame:
    return L.daily_ingest_quality(T.bucket_objects(_s(spark), folder))


def operating_period_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    spark = _s(spark)
    return L.operating_period_key_conflicts(T.bucket_objects(spark, folder), T.operating_periods(spark, folder))


def lake_for_every_date(spark: SparkSession, folder: str) -> DataFrame:
    """The lake rows of every dated object, as a batch (the final state of the stream ingest)."""
    return L.lake_rows(T.bucket_objects(_s(spark), folder))


def late_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Objects uploaded after their date's first run started."""
    spark = _s(spark)
    objs = T.bucket_objects(spark, folder)
    runs = RP.run_batches(T.dag_runs(spark, folder))
    first = runs.groupBy(F.col("target_date").alias("load_date")).agg(
        F.min("start_date").alias("first_run_start"),
        F.max(F.when(F.col("state") == "success", F.col("start_date"))).alias("__last_ok"),
    )
    dated = objs.select("file_key", "last_modified", R.name_date(F.col("file_key")).alias("load_date")).where(
        F.col("load_date").isNotNull()
    )
    return dated.join(first, "load_date").where(F.col("last_modified") > F.col("first_run_start")).select(
        "file_key",
        "load_date",
        "last_modified",
        "first_run_start",
        F.coalesce(F.col("__last_ok") > F.col("last_modified"), F.lit(False)).alias("later_run"),
    )


# --- trajectories ------------------------------------------------------------------------------

def normalize_positions(spark: SparkSession, folder: str) -> DataFrame:
    return TR.normalize_positions(T.vehicle_updates(_s(spark), folder))


def hop_distances(spark: SparkSession, folder: str) -> DataFrame:
    return TR.hop_distances(T.vehicle_updates(_s(spark), folder))


def position_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return TR.position_gaps(T.vehicle_updates(_s(spark), folder))


def speed_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return TR.speed_outliers(T.vehicle_updates(_s(spark), folder))


def vehicle_daily_distance(spark: SparkSession, folder: str) -> DataFrame:
    return TR.vehicle_daily_distance(T.vehicle_updates(_s(spark), folder))


def vehicle_stops(spark: SparkSession, folder: str) -> DataFrame:
    return _vehicle_stops(T.vehicle_updates(_s(spark), folder))


# --- periods and metrics -----------------------------------------------------------------------

def derive_operating_periods(spark: SparkSession, folder: str) -> DataFrame:
    return P.derive_operating_periods(T.registrations(_s(spark), folder))


def all_operating_periods(spark: SparkSession, folder: str) -> DataFrame:
    spark = _s(spark)
    return P.all_operating_periods(T.operating_periods(spark, folder), T.registrations(spark, folder))


def period_elapsed(spark: SparkSession, folder: str) -> DataFrame:
    spark = _s(spark)
    return M.period_elapsed(P.all_operating_periods(T.operating_periods(spark, folder), T.registrations(spark, folder)))


def period_metrics(spark: SparkSession, folder: str) -> DataFrame:
    spark = _s(spark)
    return M.period_metrics(
        T.operating_periods(spark, folder), T.registrations(spark, folder), T.vehicle_updates(spark, folder)
    )


def pings_in_periods(spark: SparkSession, folder: str) -> DataFrame:
    spark = _s(spark)
    return M.pings_in_periods(T.registrations(spark, folder), T.vehicle_updates(spark, folder))


def vehicle_operating_summary(spark: SparkSession, folder: str) -> DataFrame:
    spark = _s(spark)
    return M.vehicle_operating_summary(T.registrations(spark, folder), T.vehicle_updates(spark, folder))


def organization_period_summary(spark: SparkSession, folder: str) -> DataFrame:
    spark = _s(spark)
    return M.organization_period_summary(
        T.operating_periods(spark, folder), T.registrations(spark, folder), T.vehicle_updates(spark, folder)
    )


def approx_period_distance_sphere(spark: SparkSession, folder: str) -> DataFrame:
    spark = _s(spark)
    return M.approx_period_distance_sphere(
        T.operating_periods(spark, folder), T.registrations(spark, folder), T.vehicle_updates(spark, folder)
    )


def unmatched_registers(spark: SparkSession, folder: str) -> DataFrame:
    return P.unmatched_registers(T.registrations(_s(spark), folder))


def orphan_deregisters(spark: SparkSession, folder: str) -> DataFrame:
    return P.orphan_deregisters(T.registrations(_s(spark), folder))


def cross_batch_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return P.cross_batch_shifts(T.registrations(_s(spark), folder))


def cross_org_periods(spark: SparkSession, folder: str) -> DataFrame:
    return P.cross_org_periods(T.registrations(_s(spark), folder))


def derived_period_growth(spark: SparkSession, folder: str) -> DataFrame:
    return P.derived_period_growth(T.registrations(_s(spark), folder))


def stale_metrics(spark: SparkSession, folder: str) -> DataFrame:
    spark = _s(spark)
    every = P.all_operating_periods(T.operating_periods(spark, folder), T.registrations(spark, folder))
    return RP.stale_metrics(T.period_metrics_table(spark, folder), every)


def metrics_drift(spark: SparkSession, folder: str) -> DataFrame:
    spark = _s(spark)
    return RP.metrics_drift(T.period_metrics_table(spark, folder), T.operating_periods(spark, folder))


def upsert_elapsed(spark: SparkSession, folder: str) -> DataFrame:
    """The metrics table merged with every fleet period's fresh elapsed time."""
    from fleetlake.functions.calendar import calendar_age
    from fleetlake.plans.warehouse import upsert_elapsed as merge

    spark = _s(spark)
    ops = T.operating_periods(spark, folder)
    new = ops.select(
        F.col("operating_period_id").alias("operating_period"),
        calendar_age(F.col("start"), F.col("finish")).alias("time_elapsed"),
        "correlation_id",
    )
    return merge(T.period_metrics_table(spark, folder), new)


def upsert_distance(spark: SparkSession, folder: str) -> DataFrame:
    """The metrics table merged with every fleet period's fresh (null) distance."""
    from fleetlake.functions.calendar import calendar_age
    from fleetlake.plans.warehouse import upsert_distance as merge

    spark = _s(spark)
    ops = T.operating_periods(spark, folder)
    new = ops.select(
        F.col("operating_period_id").alias("operating_period"),
        calendar_age(F.col("start"), F.col("finish")).alias("time_elapsed"),
        F.lit(None).cast("double").alias("distance_travelled"),
        "correlation_id",
    )
    return merge(T.period_metrics_table(spark, folder), new)


# --- fleet reports -----------------------------------------------------------------------------

def top_vehicles_by_updates(spark: SparkSession, folder: str) -> DataFrame:
    return RP.top_vehicles_by_updates(T.vehicle_updates(_s(spark), folder))


def active_vehicles_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return RP.active_vehicles_hourly(T.vehicle_updates(_s(spark), folder))


def approx_distinct_vehicles_daily(spark: SparkSession, folder: str) -> DataFrame:
    return RP.approx_distinct_vehicles_daily(T.vehicle_updates(_s(spark), folder))


def approx_hop_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return RP.approx_hop_quantiles(T.vehicle_updates(_s(spark), folder))


def organization_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    spark = _s(spark)
    return RP.organization_daily_summary(
        T.vehicle_updates(spark, folder), T.registrations(spark, folder), T.operating_periods(spark, folder)
    )


def fleet_period_activity(spark: SparkSession, folder: str) -> DataFrame:
    spark = _s(spark)
    return activity.fleet_period_activity(T.operating_periods(spark, folder), T.vehicle_updates(spark, folder))


def latest_vehicle_position(spark: SparkSession, folder: str) -> DataFrame:
    return RP.latest_vehicle_position(T.vehicle_updates(_s(spark), folder))


def duplicate_position_events(spark: SparkSession, folder: str) -> DataFrame:
    return RP.duplicate_position_events(T.vehicle_updates(_s(spark), folder))


def invalid_positions(spark: SparkSession, folder: str) -> DataFrame:
    return RP.invalid_positions(T.vehicle_updates(_s(spark), folder))


def late_position_updates(spark: SparkSession, folder: str) -> DataFrame:
    return RP.late_position_updates(T.vehicle_updates(_s(spark), folder))


def run_batches(spark: SparkSession, folder: str) -> DataFrame:
    return RP.run_batches(T.dag_runs(_s(spark), folder)).select("run_id", "correlation_id", "target_date", "state")


def dates_loaded_twice(spark: SparkSession, folder: str) -> DataFrame:
    spark = _s(spark)
    return RP.dates_loaded_twice(T.dag_runs(spark, folder), T.vehicle_updates(spark, folder), T.registrations(spark, folder))


def batch_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    spark = _s(spark)
    return RP.batch_reconciliation(
        T.dag_runs(spark, folder),
        T.vehicle_updates(spark, folder),
        T.registrations(spark, folder),
        T.operating_periods(spark, folder),
        T.period_metrics_table(spark, folder),
    )


# --- encounters and shift model ---------------------------------------------------------------

def vehicle_encounter_groups(spark: SparkSession, folder: str) -> DataFrame:
    from fleetlake.operators.encounters import vehicle_encounter_groups as groups
    from fleetlake.session import checkpoint_root

    spark = _s(spark)
    checkpoint_root(spark)
    return groups(T.vehicle_updates(spark, folder))


def shift_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    from fleetlake.operators.shifts import shift_duration_model as model

    return model(T.registrations(_s(spark), folder))


def depot_locations(spark: SparkSession, folder: str) -> DataFrame:
    from fleetlake.operators.stops import depot_locations as depots

    return depots(T.vehicle_updates(_s(spark), folder))


def trajectory_simplification(spark: SparkSession, folder: str) -> DataFrame:
    from fleetlake.operators.simplify import trajectory_simplification as simplify

    return simplify(T.vehicle_updates(_s(spark), folder))


def gps_glitch_model(spark: SparkSession, folder: str) -> DataFrame:
    from fleetlake.operators.glitches import gps_glitch_model as model

    return model(T.vehicle_updates(_s(spark), folder))


# --- duty, tracks and maps ---------------------------------------------------------------------

def peak_vehicles_on_duty(spark: SparkSession, folder: str) -> DataFrame:
    return duty.peak_vehicles_on_duty(T.registrations(_s(spark), folder))


def vehicle_duty_timesheet(spark: SparkSession, folder: str) -> DataFrame:
    spark = _s(spark)
    return duty.vehicle_duty_timesheet(T.registrations(spark, folder), T.vehicle_updates(spark, folder))


def vehicle_trips(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(_s(spark))
    return tracks.vehicle_trips(T.vehicle_updates(spark, folder))


def vehicle_positions_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.positions_by_minute(T.vehicle_updates(_s(spark), folder))


def shareable_density_map(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(_s(spark))
    return density.shareable_density_map(T.vehicle_updates(spark, folder))


def event_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    return fields.event_field_profile(T.bucket_objects(_s(spark), folder))
