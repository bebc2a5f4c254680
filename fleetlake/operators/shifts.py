"""Shift lengths: learn typical shift duration and predict when open shifts end.

A shift is a register followed by the vehicle's nearest strictly later
deregister.  The model is the median shift length per (vehicle, organisation),
falling back to the organisation's median and then the fleet's, estimated
with approximate percentiles (partial aggregation, no rows gathered).  Open
shifts are registers with no later deregister; each gets a predicted end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.periods import next_deregister, unmatched_registers


def shift_lengths(regs: DataFrame) -> DataFrame:
    nd = next_deregister(regs).where(F.col("deregister_uid").isNotNull())
    orgs = regs.select(F.col("uid").alias("register_uid"), "organization_id")
    return nd.join(orgs, "register_uid").select(
        "register_uid", "vehicle_id", "organization_id",
        (F.unix_micros("finish") - F.unix_micros("start")).alias("shift_micros"),
    )


def shift_duration_model(regs: DataFrame) -> DataFrame:
    """Per open shift: register time, the model's typical length and the predicted end."""
    lengths = shift_lengths(regs)
    per_vehicle = lengths.groupBy("vehicle_id", "organization_id").agg(
        F.percentile_approx("shift_micros", 0.5, 1000).alias("v_median"), F.count(F.lit(1)).alias("v_shifts")
    )
    per_org = lengths.groupBy("organization_id").agg(F.percentile_approx("shift_micros", 0.5, 1000).alias("o_median"))
    fleet = lengths.agg(F.percentile_approx("shift_micros", 0.5, 1000)).scalar()
    open_shifts = unmatched_registers(regs)
    scored = (
        open_shifts.join(per_vehicle, ["vehicle_id", "organization_id"], "left")
        .join(per_org, "organization_id", "left")
        .withColumn("f_median", fleet)
    )
    typical = F.coalesce("v_median", "o_median", "f_median")
    source = F.when(F.col("v_median").isNotNull(), F.lit("vehicle")).when(
        F.col("o_median").isNotNull(), F.lit("organization")
    ).when(F.col("f_median").isNotNull(), F.lit("fleet"))
    return scored.select(
        F.col("uid").alias("register_uid"), "vehicle_id", "organization_id", F.col("event_time").alias("registered_at"),
        typical.alias("typical_shift_micros"), source.alias("model_level"), F.coalesce("v_shifts", F.lit(0)).alias("vehicle_shifts"),
        F.timestamp_micros(F.unix_micros("event_time") + typical).alias("predicted_end"),
    )
