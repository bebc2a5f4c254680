"""Dates loaded again in place of their old rows. All records are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from fleetlake.plans import  repair
from fleetlake.plans import warehouse as W
from fleetlake.session import fresh_workspace
from tests.conftest import duck
from tests.helpers import assert_same_rows

ONE, TWO, THREE = "2025-05-01", "2025-05-02", "2025-05-03"


def _event(on, event, at, **data):
    return json.dumps({"event": event, "on": on, "at": at, "organization_id": "o", "data": data})


def _update(day, hour, lng):
    at = f"{day}T{hour:02}:00:00Z"
    return _event("vehicle", "update", at, id="v", location={"lat": 1.5, "lng": lng, "at": at})


def _period(day, name):
    return _event("operating_period", "create", f"{day}T00:00:00Z", id=name, start=f"{day}T01:00:00Z", finish=f"{day}T02:00:00Z")


def _objects(spark, objects, modified=0):
    rows = [(key, "\n".join(records), 1) for key, records in objects.items()]
    frame = spark.createDataFrame(rows, "file_key string, body string, size_bytes long")
    return frame.withColumn("last_modified", F.timestamp_seconds(F.lit(modified)))


def test_repaired_warehouse_holds_each_event_once(spark, odd):
    folder = fresh_workspace(spark, "repair")
    warehouse = W.Warehouse(spark, folder)
    names = ("vehicle_update", "vehicle_registration", "operating_period")
    warehouse.seed({name: spark.read.parquet(f"{odd}/{name}.parquet") for name in names})
    found = repair.deduplicate_warehouse(warehouse)
    assert_same_rows(found, duck(odd).execute(repair.DEDUPLICATE_WAREHOUSE_SQL).fetchdf())
    for name in repair.EVENT_TABLES:
        events = repair.distinct_events(warehouse.table(name))
        assert events.count() == found.where(F.col("table_name") == name).count()
        assert events.where("n_copies > 1").isEmpty()


@pytest.mark.parametrize("old, offset", [([3, 4], 2), ([3, 5], 6)])
def test_retried_rows_take_no_ids_of_others(spark, old, offset):
    rows = [(uid, uid in old) for uid in range(3, 7)]
    table = spark.createDataFrame(rows, "uid long, own boolean")
    assert W._uid_offset(table, F.col("own"), 2) == offset
