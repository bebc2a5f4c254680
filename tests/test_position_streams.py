"""Streaming views of position updates. All rows are made up."""

import os
import uuid

import pandas as pd

from fleetlake.session import fresh_workspace
from fleetlake.streaming import positions

HALF_HOUR = 30 * 60 * 1_000_000


def test_a_micro_batch_is_evaluated_once_for_the_table(spark, tmp_path):
    def rows(frames):
        # One file for each time that the micro-batch is evaluated.
        (tmp_path / uuid.uuid4().hex).touch()
        yield from frames

    table = fresh_workspace(spark, "latest") + "/table"
    schema = "vehicle_id string, session_start timestamp, session_end timestamp, n_updates long"
    for n, vehicles in enumerate((["a", "b"], ["b", "c"]), start=1):
        changed = spark.createDataFrame([(v, None, None, n) for v in vehicles], schema).coalesce(1)
        positions._replace_keys(spark, changed.mapInPandas(rows, schema), table, ["vehicle_id"], schema)
        assert len(os.listdir(tmp_path)) == n
    assert {(r.vehicle_id, r.n_updates) for r in spark.read.parquet(table).collect()} == {("a", 1), ("b", 2), ("c", 2)}


def test_rows_read_together_become_few_spans():
    minute = 60 * 1_000_000
    rows = pd.DataFrame({"vehicle_id": ["b", "a", "a", "b", "a", "a"], "t": [0, 61 * minute, 30 * minute, 0, 0, 62 * minute]})
    spans = positions.spans_of(rows, HALF_HOUR)
    assert spans.values.tolist() == [["a", 0, 30 * minute, 2], ["a", 61 * minute, 62 * minute, 2], ["b", 0, 0, 2]]
    assert positions.spans_of(rows.head(0), HALF_HOUR).empty


def test_a_late_row_joins_two_sessions(spark):
    folder = fresh_workspace(spark, "sessions")
    for minutes in ([0, 10, 60, 60], [35]):
        rows = spark.createDataFrame([("v", m * 60) for m in minutes], "vehicle_id string, s long")
        rows.selectExpr("vehicle_id", "timestamp_seconds(s) location_time").write.mode("append").parquet(f"{folder}/landing")
        updates = spark.readStream.schema("vehicle_id string, location_time timestamp").parquet(f"{folder}/landing")
        positions.vehicle_sessions_stream(spark, updates, f"{folder}/table", f"{folder}/checkpoint").awaitTermination()
        found = spark.read.parquet(f"{folder}/table").selectExpr("unix_seconds(session_end) - unix_seconds(session_start) s", "n_updates")
        assert sorted(map(tuple, found.collect())) == ([(0, 2), (600, 2)] if len(minutes) > 1 else [(3600, 5)])
