"""Operating periods: fleet periods from events and periods derived from registrations.

A derived period pairs a ``register`` of a batch with **every** strictly later
``deregister`` of the same vehicle, from any batch.  Equal times do not pair
and the organisation plays no part; repeated events multiply the pairs.  The
pairing is an equi-join on ``vehicle_id`` with a range condition, planned as a
sort-merge join; adaptive execution splits a vehicle whose registrations
dominate a partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.ids import derived_period_id, pair_key

ALL_PERIOD_COLUMNS = (
    "period_key",
    "origin",
    "operating_period_id",
    "vehicle_id",
    "start",
    "finish",
    "event",
    "event_time",
    "organization_id",
    "correlation_id",
    "register_uid",
    "deregister_uid",
)


def in_batches(col, batch: str | list[str]):
    """Predicate for one batch id or a list of them."""
    return col.isin(list(batch)) if isinstance(batch, (list, tuple, set)) else col == batch


def _registers(regs: DataFrame) -> DataFrame:
    return regs.where(F.col("event") == "register")


def _deregisters(regs: DataFrame) -> DataFrame:
    return regs.where(F.col("event") == "deregister")


def registration_pairs(regs: DataFrame, batch: str | None = None) -> DataFrame:
    """Every (register, later deregister) pair of a vehicle, with both rows' fields.

    ``batch`` limits the register side to one batch; the deregister side always
    spans every batch.
    """
    r = _registers(regs)
    if batch is not None:
        r = r.where(in_batches(F.col("correlation_id"), batch))
    r = r.select(
        F.col("uid").alias("register_uid"),
        "vehicle_id",
        F.col("event_time").alias("start"),
        F.col("organization_id").alias("register_org"),
        F.col("correlation_id").alias("register_batch"),
    )
    d = _deregisters(regs).select(
        F.col("uid").alias("deregister_uid"),
        F.col("vehicle_id").alias("d_vehicle_id"),
        F.col("event_time").alias("finish"),
        F.col("organization_id").alias("deregister_org"),
        F.col("correlation_id").alias("deregister_batch"),
    )
    return r.join(d, (r.vehicle_id == d.d_vehicle_id) & (d.finish > r.start), "inner").drop("d_vehicle_id")


def derive_operating_periods(regs: DataFrame, batch: str | None = None) -> DataFrame:
    """Derived vehicle periods, one row per register/deregister pair."""
    pairs = registration_pairs(regs, batch)
    return pairs.select(
        "register_uid",
        "deregister_uid",
        derived_period_id(F.col("register_uid"), F.col("deregister_uid")).alias("operating_period_id"),
        "vehicle_id",
        "start",
        "finish",
        F.lit("create").alias("event"),
        F.col("start").alias("event_time"),
        F.col("register_org").alias("organization_id"),
        F.col("register_batch").alias("correlation_id"),
    )


def fleet_periods(periods: DataFrame) -> DataFrame:
    """Fleet periods of the operating-period table in the common period layout."""
    return periods.select(
        F.col("operating_period_id").alias("period_key"),
        F.lit("event").alias("origin"),
        "operating_period_id",
        F.col("vehicle_id").cast("string").alias("vehicle_id"),
        "start",
        "finish",
        "event",
        "event_time",
        "organization_id",
        "correlation_id",
        F.lit(None).cast("bigint").alias("register_uid"),
        F.lit(None).cast("bigint").alias("deregister_uid"),
    )


def derived_in_layout(derived: DataFrame, *kept: str) -> DataFrame:
    """Derived periods in the common layout, followed by the columns ``kept``."""
    return derived.select(
        pair_key(F.col("register_uid"), F.col("deregister_uid")).alias("period_key"),
        F.lit("derived").alias("origin"),
        derived_period_id(F.col("register_uid"), F.col("deregister_uid")).alias("operating_period_id"),
        "vehicle_id",
        "start",
        "finish",
        F.lit("create").alias("event"),
        F.col("start").alias("event_time"),
        "organization_id",
        "correlation_id",
        "register_uid",
        "deregister_uid",
        *kept,
    )


def all_operating_periods(
    periods: DataFrame, regs: DataFrame, batch: str | None = None, derived: DataFrame | None = None
) -> DataFrame:
    """Fleet periods together with derived periods (a ``UNION ALL``).

    ``derived`` passes periods already derived from ``regs``, so a plan that
    also uses them elsewhere shares one pairing exchange.
    """
    fleet = periods if batch is None else periods.where(in_batches(F.col("correlation_id"), batch))
    derived = derive_operating_periods(regs, batch) if derived is None else derived
    return fleet_periods(fleet).unionByName(derived_in_layout(derived))


def unmatched_registers(regs: DataFrame) -> DataFrame:
    """Registers with no strictly later deregister of the same vehicle in any batch.

    Needs only the latest deregister time per vehicle: an aggregate with
    partial aggregation, then an equi-join, instead of a range join.
    """
    last_d = _deregisters(regs).groupBy("vehicle_id").agg(F.max("event_time").alias("last_d"))
    r = _registers(regs)
    return (
        r.join(last_d, "vehicle_id", "left")
        .where(F.col("last_d").isNull() | (F.col("last_d") <= F.col("event_time")))
        .select("uid", "vehicle_id", "event_time", "organization_id", "correlation_id")
    )


def orphan_deregisters(regs: DataFrame) -> DataFrame:
    """Deregisters with no strictly earlier register of the same vehicle in any batch."""
    first_r = _registers(regs).groupBy("vehicle_id").agg(F.min("event_time").alias("first_r"))
    d = _deregisters(regs)
    return (
        d.join(first_r, "vehicle_id", "left")
        .where(F.col("first_r").isNull() | (F.col("first_r") >= F.col("event_time")))
        .select("uid", "vehicle_id", "event_time", "organization_id", "correlation_id")
    )


def next_deregister(regs: DataFrame, *kept: str) -> DataFrame:
    """For each register, the nearest strictly later deregister of its vehicle.

    ``kept`` names further columns of the register.

    One window over the vehicle's registrations sorted newest first keeps the
    earliest deregister seen so far, so each row is read once.  Deregisters at
    the same instant sort after registers so they are never taken as later.
    """
    ordered = regs.where(F.col("event").isin("register", "deregister")).withColumn(
        "__ord", F.when(F.col("event") == "deregister", F.lit(0)).otherwise(F.lit(1))
    )
    w = (
        Window.partitionBy("vehicle_id")
        .orderBy(F.col("event_time").desc(), F.col("__ord").desc(), F.col("uid").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_d = F.col("event") == "deregister"
    nearest = F.min(
        F.when(
            is_d,
            F.struct(
                F.col("event_time").alias("t"),
                F.col("uid").alias("u"),
                F.col("correlation_id").alias("b"),
            ),
        )
    ).over(w)
    return (
        ordered.withColumn("__next", nearest)
        .where(F.col("event") == "register")
        .select(
            F.col("uid").alias("register_uid"),
            "vehicle_id",
            F.col("event_time").alias("start"),
            F.col("correlation_id").alias("register_batch"),
            F.col("__next.u").alias("deregister_uid"),
            F.col("__next.t").alias("finish"),
            F.col("__next.b").alias("deregister_batch"),
            *kept,
        )
    )


def cross_batch_shifts(regs: DataFrame) -> DataFrame:
    """Shifts whose nearest later deregister sits in a different batch than the register."""
    nd = next_deregister(regs)
    return nd.where(
        F.col("deregister_uid").isNotNull() & (F.col("deregister_batch") != F.col("register_batch"))
    ).select("register_uid", "deregister_uid", "vehicle_id", "start", "finish", "register_batch", "deregister_batch")


def cross_org_periods(regs: DataFrame) -> DataFrame:
    """Derived periods whose deregister came under another organisation."""
    pairs = registration_pairs(regs)
    return pairs.where(F.col("register_org") != F.col("deregister_org")).select(
        "register_uid", "deregister_uid", "vehicle_id", "register_org", "deregister_org"
    )


def derived_period_growth(regs: DataFrame) -> DataFrame:
    """Per vehicle and register batch: registers, later deregisters and derived periods.

    Pairs are counted without materialising them.  Over the vehicle's
    registrations sorted newest first (registers before deregisters at equal
    times), a running count of deregisters gives, at each register, the number
    of strictly later deregisters.  The earliest register of a batch has the
    largest such count.
    """
    events = regs.where(F.col("event").isin("register", "deregister")).withColumn(
        "__is_d", (F.col("event") == "deregister").cast("long")
    )
    later = (
        Window.partitionBy("vehicle_id")
        .orderBy(F.col("event_time").desc(), F.col("__is_d").asc(), F.col("uid").asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    counted = events.withColumn("__later_d", F.sum("__is_d").over(later))
    return (
        counted.where(F.col("event") == "register")
        .groupBy("vehicle_id", "correlation_id")
        .agg(
            F.count(F.lit(1)).alias("n_registers"),
            F.max("__later_d").cast("bigint").alias("n_later_deregisters"),
            F.sum("__later_d").cast("bigint").alias("n_periods"),
        )
    )


# --- DuckDB SQL (DuckDB) for the pairing reports --------------------------------------------

_DERIVED_ID_SQL = (
    "substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || "
    "substr(h, 17, 4) || '-' || substr(h, 21, 12)"
)

DERIVE_OPERATING_PERIODS_SQL = f"""
SELECT register_uid, deregister_uid, {_DERIVED_ID_SQL} AS operating_period_id, vehicle_id, start, finish,
       'create' AS event, start AS event_time, organization_id, correlation_id
FROM (SELECT r.uid AS register_uid, d.uid AS deregister_uid, md5(r.uid || ':' || d.uid) AS h, r.vehicle_id,
             r.event_time AS start, d.event_time AS finish, r.organization_id, r.correlation_id
      FROM vehicle_registration r JOIN vehicle_registration d
        ON r.vehicle_id = d.vehicle_id AND d.event_time > r.event_time
      WHERE r.event = 'register' AND d.event = 'deregister')
"""

UNMATCHED_REGISTERS_SQL = """
SELECT uid, vehicle_id, event_time, organization_id, correlation_id FROM vehicle_registration r
WHERE event = 'register' AND NOT EXISTS (
  SELECT 1 FROM vehicle_registration d WHERE d.event = 'deregister' AND d.vehicle_id = r.vehicle_id
    AND d.event_time > r.event_time)
"""

ORPHAN_DEREGISTERS_SQL = """
SELECT uid, vehicle_id, event_time, organization_id, correlation_id FROM vehicle_registration d
WHERE event = 'deregister' AND NOT EXISTS (
  SELECT 1 FROM vehicle_registration r WHERE r.event = 'register' AND r.vehicle_id = d.vehicle_id
    AND r.event_time < d.event_time)
"""

CROSS_ORG_PERIODS_SQL = """
SELECT r.uid AS register_uid, d.uid AS deregister_uid, r.vehicle_id, r.organization_id AS register_org,
       d.organization_id AS deregister_org
FROM vehicle_registration r JOIN vehicle_registration d
  ON r.vehicle_id = d.vehicle_id AND d.event_time > r.event_time
WHERE r.event = 'register' AND d.event = 'deregister' AND r.organization_id <> d.organization_id
"""

CROSS_BATCH_SHIFTS_SQL = """
SELECT register_uid, deregister_uid, vehicle_id, start, finish, register_batch, deregister_batch FROM (
  SELECT r.uid AS register_uid, d.uid AS deregister_uid, r.vehicle_id, r.event_time AS start, d.event_time AS finish,
         r.correlation_id AS register_batch, d.correlation_id AS deregister_batch,
         row_number() OVER (PARTITION BY r.uid ORDER BY d.event_time, d.uid) AS rn
  FROM vehicle_registration r JOIN vehicle_registration d
    ON r.vehicle_id = d.vehicle_id AND d.event_time > r.event_time
  WHERE r.event = 'register' AND d.event = 'deregister')
WHERE rn = 1 AND register_batch <> deregister_batch
"""

DERIVED_PERIOD_GROWTH_SQL = """
WITH p AS (SELECT r.vehicle_id, r.correlation_id, count(d.uid) AS n
           FROM vehicle_registration r LEFT JOIN vehicle_registration d
             ON r.vehicle_id = d.vehicle_id AND d.event = 'deregister' AND d.event_time > r.event_time
           WHERE r.event = 'register' GROUP BY r.uid, r.vehicle_id, r.correlation_id)
SELECT vehicle_id, correlation_id, count(*) AS n_registers, max(n) AS n_later_deregisters, sum(n) AS n_periods
FROM p GROUP BY 1, 2
"""
