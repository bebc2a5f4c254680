"""The stream ingest carries arriving objects on to the warehouse. All records are made up."""

import json

import pytest
from pyspark.sql import functions as F
from fleetlake.plans.lake import merge_into_lake
from fleetlake.session import fresh_workspace


def _event(on, event, at, **data):
    return json.dumps({"event": event, "on": on, "at": at, "organization_id": "o", "data": data})


def _update(day, hour, lng):
    at = f"{day}T{hour:02}:00:00Z"
    return _event("vehicle", "update", at, id="v", location={"lat": 1.5, "lng": lng, "at": at})


def _period(day, name):
    return _event("operating_period", "create", f"{day}T00:00:00Z", id=name, start=f"{day}T01:00:00Z", finish=f"{day}T02:00:00Z")


def _arrive(spark, folder, objects):
    rows = [(key, "\n".join(records), 1) for key, records in objects.items()]
    frame = spark.createDataFrame(rows, "file_key string, body string, size_bytes long")
    frame = frame.withColumn("last_modified", F.timestamp_seconds(F.lit(0)))
    frame.coalesce(1).write.mode("append").parquet(f"{folder}/landing")


def test_a_merge_of_many_dates_takes_no_more_jobs(spark):
    def jobs_of_a_second_merge(n_dates):
        lake = fresh_workspace(spark, "lake")
        days = [f"2025-05-{day:02}" for day in range(1, n_dates + 1)]
        rows = spark.createDataFrame([(d, f"{d}.json", f"{d}/{d}.json", f"{d}.json", 0, "{}", None) for d in days], "load_date string, file_name string, lake_key string, file_key string, record_pos int, record string, kind string")
        rows = rows.withColumn("load_date", F.col("load_date").cast("date")).coalesce(1)
        merge_into_lake(spark, rows, lake, days)
        group = f"merge-{n_dates}"
        spark.sparkContext.setJobGroup(group, group)
        merge_into_lake(spark, rows, lake, days)
        spark.sparkContext.setJobGroup("", "")
        assert spark.read.parquet(lake).count() == n_dates
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs_of_a_second_merge(12) <= jobs_of_a_second_merge(2) + 4
