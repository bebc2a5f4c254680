"""Streaming views of position updates: latest positions, 10-minute counts and sessions.

Each job reads position updates as a stream and keeps a current result table
(Parquet) that is rewritten after every micro-batch from the rows the
micro-batch changed.  Results never depend on arrival order or on how rows
are split into micro-batches, and a restart from the checkpoint neither loses
nor double counts rows: state lives in the state store, and each sink write
replaces keys rather than adding to them.
"""

from __future__ import annotations

import sys
import uuid

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from fleetlake.plans.lake import _path_exists, _remove_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LATEST_SCHEMA = (
    "vehicle_id string, uid bigint, location_time timestamp, latitude decimal(10,6), longitude decimal(10,6), "
    "organization_id string, correlation_id string, n_updates bigint"
)
WINDOW_SCHEMA = "organization_id string, window_start timestamp, window_end timestamp, n_updates bigint, n_vehicles bigint"
SESSION_SCHEMA = "vehicle_id string, session_start timestamp, session_end timestamp, n_updates bigint"


def _replace_keys(spark: SparkSession, changed: DataFrame, table: str, keys: list[str], schema: str) -> None:
    """Rewrite ``table`` with ``changed`` rows replacing the rows of their keys.

    ``changed`` is staged first, since each use of a micro-batch runs its stateful steps again.
    """
    staging = f"{table.rstrip('/')}__staging_{uuid.uuid4().hex}"
    changed.write.parquet(f"{staging}/changed")
    changed = spark.read.schema(schema).parquet(f"{staging}/changed")
    if _path_exists(spark, table):
        current = spark.read.schema(schema).parquet(table)
        kept = current.join(changed.select(*keys).distinct(), keys, "left_anti")
        merged = kept.unionByName(changed)
    else:
        merged = changed
    merged.write.parquet(f"{staging}/merged")
    spark.read.schema(schema).parquet(f"{staging}/merged").write.mode("overwrite").parquet(table)
    _remove_path(spark, staging)


def _start(frame: DataFrame, sink, checkpoint: str, output_mode: str, available_now: bool):
    writer = frame.writeStream.outputMode(output_mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_positions_stream(
    spark: SparkSession, updates: DataFrame, table: str, checkpoint: str, *, available_now: bool = True
):
    """Keep each vehicle's latest position (greatest time, then uid) and its update count."""
    key = F.struct("location_time", "uid")
    row = F.struct("uid", "location_time", "latitude", "longitude", "organization_id", "correlation_id")
    agg = updates.groupBy("vehicle_id").agg(F.max_by(row, key).alias("r"), F.count(F.lit(1)).alias("n_updates"))
    out = agg.select(
        "vehicle_id", "r.uid", "r.location_time", "r.latitude", "r.longitude", "r.organization_id",
        "r.correlation_id", "n_updates",
    )

    def sink(batch: DataFrame, epoch: int) -> None:
        _replace_keys(spark, batch, table, ["vehicle_id"], LATEST_SCHEMA)

    return _start(out, sink, checkpoint, "update", available_now)


def update_counts_stream(
    spark: SparkSession, updates: DataFrame, table: str, checkpoint: str, *, minutes: int = 10, available_now: bool = True
):
    """Updates and distinct vehicles per organisation in epoch-aligned windows of location time.

    No watermark: every row counts however late it arrives, so window state is
    kept for the life of the query (one small set of vehicle ids per window).
    """
    win = F.window("location_time", f"{minutes} minutes")
    agg = updates.groupBy("organization_id", win.alias("w")).agg(
        F.count(F.lit(1)).alias("n_updates"), F.collect_set("vehicle_id").alias("vehicles")
    )
    out = agg.select(
        "organization_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "n_updates",
        F.size("vehicles").cast("bigint").alias("n_vehicles"),
    )

    def sink(batch: DataFrame, epoch: int) -> None:
        _replace_keys(spark, batch, table, ["organization_id", "window_start"], WINDOW_SCHEMA)

    return _start(out, sink, checkpoint, "update", available_now)


def merge_sessions(spans: list[tuple[int, int, int]], gap_us: int) -> list[tuple[int, int, int]]:
    """Merge ``(start, end, n)`` spans whose gap is at most ``gap_us`` into sessions."""
    out: list[list[int]] = []
    for s, e, n in sorted(spans):
        if out and s - out[-1][1] <= gap_us:
            out[-1][1] = max(out[-1][1], e)
            out[-1][2] += n
        else:
            out.append([s, e, n])
    return [tuple(x) for x in out]


def spans_of(rows: pd.DataFrame, gap_us: int) -> pd.DataFrame:
    """Sessions ``s, e, n`` among the times ``t`` of some rows of each vehicle, to be merged with others."""
    rows = rows.astype({"t": "int64"}).sort_values(["vehicle_id", "t"])
    vehicle, t = rows["vehicle_id"], rows["t"]
    span = ((vehicle != vehicle.shift()) | (t.diff() > gap_us)).cumsum()
    spans = rows.groupby(span.to_numpy()).agg(s=("t", "min"), e=("t", "max"), n=("t", "size"))
    return spans.assign(vehicle_id=vehicle.groupby(span.to_numpy()).head(1).to_numpy())[["vehicle_id", "s", "e", "n"]]


def vehicle_sessions_stream(
    spark: SparkSession, updates: DataFrame, table: str, checkpoint: str, *, gap_minutes: int = 30, available_now: bool = True
):
    """Activity sessions per vehicle, separated by silences longer than ``gap_minutes``.

    State per vehicle is its list of sessions.  New rows are merged into it, so a
    late row that bridges two sessions joins them; the vehicle's whole session
    list is emitted and replaces the vehicle's rows in the result table.  Rows are
    merged where they are read first, so a vehicle with a large part of all rows
    sends few of them to its one task.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    micros = updates.select("vehicle_id", F.unix_micros("location_time").alias("t"))

    def merge_early(frames):
        for pdf in frames:
            yield spans_of(pdf, gap_us)

    def per_vehicle(key, frames, state):
        spans = [tuple(x) for x in state.get[0]] if state.exists else []
        for pdf in frames:
            spans.extend(zip(pdf["s"].tolist(), pdf["e"].tolist(), pdf["n"].tolist()))
        merged = merge_sessions(spans, gap_us)
        state.update(([list(s) for s in merged],))
        yield pd.DataFrame(
            {
                "vehicle_id": [key[0]] * len(merged),
                "s": [s[0] for s in merged],
                "e": [s[1] for s in merged],
                "n_updates": [s[2] for s in merged],
            }
        )

    spans = micros.mapInPandas(merge_early, "vehicle_id string, s bigint, e bigint, n bigint")
    sessions = spans.groupBy("vehicle_id").applyInPandasWithState(
        per_vehicle,
        outputStructType="vehicle_id string, s bigint, e bigint, n_updates bigint",
        stateStructType="spans array<array<bigint>>",
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )

    def sink(batch: DataFrame, epoch: int) -> None:
        rows = batch.select(
            "vehicle_id",
            F.timestamp_micros("s").alias("session_start"),
            F.timestamp_micros("e").alias("session_end"),
            "n_updates",
        )
        _replace_keys(spark, rows, table, ["vehicle_id"], SESSION_SCHEMA)

    return _start(sessions, sink, checkpoint, "update", available_now)
