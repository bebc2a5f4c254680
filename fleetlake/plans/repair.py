"""Repairing a warehouse that holds events more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.metrics import period_metrics
from fleetlake.plans.warehouse import Warehouse, store_all_derived_periods

EVENT_TABLES = ("vehicle_update", "vehicle_registration")


def distinct_events(rows: DataFrame) -> DataFrame:
    """Each event once, as the row with the smallest ``uid``, with its copies and their batches counted.

    Rows are the same event if all columns but ``uid`` and ``correlation_id`` are equal. Copies are
    counted within batches first, so an event that was sent very often reaches its task as few rows.
    """
    event = [c for c in rows.columns if c not in ("uid", "correlation_id")]
    batches = rows.groupBy(*event, "correlation_id").agg(F.min("uid").alias("uid"), F.count("*").alias("n"))
    events = batches.groupBy(*event).agg(
        F.min(F.struct("uid", "correlation_id")).alias("kept"), F.sum("n").alias("n_copies"), F.count("*").alias("n_batches")
    )
    return events.select("kept.*", *event, "n_copies", "n_batches")


def deduplicate_warehouse(warehouse: Warehouse) -> DataFrame:
    """Keep each event once and compute all that follows from events anew: derived periods and metrics.

    Returns one row per kept row: ``table_name, uid, correlation_id, n_copies, n_batches``. Repairing
    again changes nothing.
    """
    kept = []
    for name in EVENT_TABLES:
        events = distinct_events(warehouse.table(name)).checkpoint()
        warehouse.overwrite_table(name, events)
        kept.append(events.select(F.lit(name).alias("table_name"), "uid", "correlation_id", "n_copies", "n_batches"))
    declared = warehouse.table("operating_period").where("origin = 'event'").checkpoint()
    warehouse.overwrite_table("operating_period", declared)
    store_all_derived_periods(warehouse)
    warehouse.replace_metrics(period_metrics(declared, warehouse.table("vehicle_registration"), warehouse.table("vehicle_update")))
    return kept[0].unionByName(kept[1])


# DuckDB SQL for the rows that a repair keeps.
DEDUPLICATE_WAREHOUSE_SQL = """
SELECT 'vehicle_update' AS table_name, min(uid) AS uid, arg_min(correlation_id, uid) AS correlation_id,
       count(*) AS n_copies, count(DISTINCT correlation_id) AS n_batches
FROM vehicle_update GROUP BY vehicle_id, latitude, longitude, location_time, event_time, organization_id
UNION ALL
SELECT 'vehicle_registration', min(uid), arg_min(correlation_id, uid), count(*), count(DISTINCT correlation_id)
FROM vehicle_registration GROUP BY vehicle_id, event, event_time, organization_id
"""
