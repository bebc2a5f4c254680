"""The warehouse: four Parquet tables partitioned by batch, and the jobs that fill them.

``vehicle_update``, ``vehicle_registration`` and ``operating_period`` are
partitioned by ``correlation_id`` (``operating_period`` also by ``origin``, so
fleet periods from events and derived periods are written by separate stages
without erasing each other).  A batch is written with a static partition
overwrite: a retry under the same run id replaces exactly its own rows, and a
new run id appends a new partition.  ``operating_period_metrics`` is keyed by
period and rewritten through a staging folder on every merge.

A load is checked in full before anything is written: any record that breaks
the warehouse types, or a fleet-period id that repeats, refuses the whole load.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.ids import batch_id
from fleetlake.operators.metrics import period_metrics
from fleetlake.operators.periods import derive_operating_periods, in_batches
from fleetlake.operators.records import (
    flatten_fleet_periods,
    flatten_registrations,
    flatten_vehicle_updates,
    loadable_records,
)
from fleetlake.plans.lake import _path_exists, _remove_path, read_lake_day
from fleetlake.session import checkpoint_root

ELAPSED = "struct<months:int,days:int,micros:bigint>"

SCHEMAS = {
    "vehicle_update": (
        "uid bigint, vehicle_id string, latitude decimal(10,6), longitude decimal(10,6), "
        "location_time timestamp, event_time timestamp, organization_id string, correlation_id string"
    ),
    "vehicle_registration": (
        "uid bigint, vehicle_id string, event string, event_time timestamp, organization_id string, "
        "correlation_id string"
    ),
    "operating_period": (
        "uid bigint, operating_period_id string, vehicle_id string, start timestamp, finish timestamp, "
        "event string, event_time timestamp, organization_id string, origin string, correlation_id string"
    ),
    "operating_period_metrics": (
        f"operating_period string, time_elapsed {ELAPSED}, distance_travelled double, correlation_id string"
    ),
}
PARTITIONS = {
    "vehicle_update": ("correlation_id",),
    "vehicle_registration": ("correlation_id",),
    "operating_period": ("origin", "correlation_id"),
    "operating_period_metrics": (),
}


class LoadRefused(Exception):
    """A load broke a warehouse rule; nothing was written."""


def _columns(name: str) -> list[str]:
    return [part.strip().split(" ")[0] for part in _split_schema(SCHEMAS[name])]


def _split_schema(ddl: str) -> list[str]:
    out, depth, cur = [], 0, ""
    for ch in ddl:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            out.append(cur)
            cur = ""
        else:
            cur += ch
    out.append(cur)
    return out


@dataclass(frozen=True)
class Warehouse:
    """A warehouse rooted at a folder; every table is ``<root>/<name>``."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _catalog_name(self, name: str) -> str:
        tag = hashlib.md5(self.root.encode()).hexdigest()[:10]
        return f"fleetlake_{tag}_{name}"

    def ensure_tables(self) -> None:
        """Create the four tables if missing; never alter an existing one."""
        for name, ddl in SCHEMAS.items():
            parts = PARTITIONS[name]
            clause = f"PARTITIONED BY ({', '.join(parts)})" if parts else ""
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self._catalog_name(name)} ({ddl}) USING parquet {clause} "
                f"LOCATION '{self.path(name)}'"
            )
            if parts and _path_exists(self.spark, self.path(name)):
                self.spark.sql(f"MSCK REPAIR TABLE {self._catalog_name(name)}")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self._catalog_name(name))

    def overwrite_partition(self, name: str, rows: DataFrame, spec: dict[str, str]) -> None:
        """Replace one static partition of ``name`` with ``rows`` (which may be empty)."""
        view = f"__fleetlake_rows_{uuid.uuid4().hex}"
        cols = [c for c in _columns(name) if c not in spec]
        rows.select(*cols).createOrReplaceTempView(view)
        spec_sql = ", ".join(f"{k} = '{v}'" for k, v in spec.items())
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self._catalog_name(name)} PARTITION ({spec_sql}) "
            f"SELECT {', '.join(cols)} FROM {view}"
        )
        self.spark.catalog.dropTempView(view)

    def overwrite_batches(self, name: str, rows: DataFrame) -> None:
        """Replace every partition of ``name`` that ``rows`` has rows for."""
        conf, key = rows.sparkSession.conf, "spark.sql.sources.partitionOverwriteMode"
        before = conf.get(key)
        conf.set(key, "dynamic")
        try:
            table = self._catalog_name(name)
            rows.select(*self.table(name).columns).write.insertInto(table, overwrite=True)
        finally:
            conf.set(key, before)

    def replace_table(self, name: str, rows: DataFrame) -> None:
        """Rewrite a whole table from ``rows``, which may be computed from it, through a staging folder."""
        staging = f"{self.root.rstrip('/')}/_staging/{uuid.uuid4().hex}"
        rows.select(*_columns(name)).write.parquet(staging)
        self.overwrite_table(name, self.spark.read.schema(SCHEMAS[name]).parquet(staging))
        _remove_path(self.spark, staging)

    def overwrite_table(self, name: str, rows: DataFrame) -> None:
        """Rewrite a whole table from ``rows``, which must not read it."""
        view = f"__fleetlake_rows_{uuid.uuid4().hex}"
        rows.select(*_columns(name)).createOrReplaceTempView(view)
        self.spark.sql(f"INSERT OVERWRITE TABLE {self._catalog_name(name)} SELECT * FROM {view}")
        self.spark.catalog.dropTempView(view)

    def replace_metrics(self, merged: DataFrame) -> None:
        """Rewrite the metrics table from ``merged``."""
        self.replace_table("operating_period_metrics", merged)

    def seed(self, source_tables: dict[str, DataFrame]) -> None:
        """Load existing tables (e.g. an exported warehouse) into this warehouse, batch by batch."""
        self.ensure_tables()
        for name, df in source_tables.items():
            cols = _columns(name)
            if name == "operating_period" and "origin" not in df.columns:
                df = df.withColumn(
                    "origin", F.when(F.col("vehicle_id").isNull(), F.lit("event")).otherwise(F.lit("derived"))
                )
            view = f"__fleetlake_rows_{uuid.uuid4().hex}"
            df.select(*cols).createOrReplaceTempView(view)
            mode = "INTO" if PARTITIONS[name] else "OVERWRITE TABLE"
            self.spark.sql(f"INSERT {mode} {self._catalog_name(name)} SELECT {', '.join(cols)} FROM {view}")
            self.spark.catalog.dropTempView(view)


# --- row ids --------------------------------------------------------------------------------

def assign_row_ids(rows: DataFrame, offset: int, order: tuple[str, str] = ("lake_key", "record_pos")) -> DataFrame:
    """Add ``uid = offset + n`` with n = 1, 2, ... in load order (``order``), without gaps.

    Numbering is distributed: rows are numbered within each source object by a
    window partitioned by object, and each object's starting number is a
    running sum over one row per object (per-object counts), not over the rows.
    """
    group_col, pos_col = order
    sizes = rows.groupBy(group_col).agg(F.count(F.lit(1)).alias("__n"))
    w_all = Window.orderBy(group_col).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("__start", F.coalesce(F.sum("__n").over(w_all), F.lit(0))).drop("__n")
    w_obj = Window.partitionBy(group_col).orderBy(pos_col)
    numbered = rows.join(starts, group_col).withColumn(
        "uid", (F.lit(offset) + F.col("__start") + F.row_number().over(w_obj)).cast("bigint")
    )
    return numbered.drop("__start")


def _uid_offset(existing: DataFrame, replaced: Column, n_new: int) -> int:
    """Offset for new rows in place of the ``replaced`` ones: reuse their range if it has no gaps, in
    which other rows may sit, and the new rows fit into it. Else continue after the largest id of the
    whole table."""
    stats = existing.agg(
        F.max("uid").alias("m"),
        F.min(F.when(replaced, F.col("uid"))).alias("b_min"),
        F.max(F.when(replaced, F.col("uid"))).alias("b_max"),
        F.count(F.when(replaced, F.lit(1))).alias("b_n"),
    ).first()
    m = stats["m"] or 0
    if stats["b_n"] and n_new <= stats["b_n"] == stats["b_max"] - stats["b_min"] + 1:
        return int(stats["b_min"]) - 1
    return int(m)


def _last_uid(existing: DataFrame, replaced: Column) -> int:
    """The largest id among the rows that stay when the ``replaced`` ones go."""
    return existing.where(~replaced).agg(F.max("uid")).first()[0] or 0


# --- loading a date -------------------------------------------------------------------------

def load_checks(loadable: DataFrame, stored_periods: DataFrame, batch: str | list[str]) -> DataFrame:
    """Reasons the load of a date must be refused: ``load_date, reason`` (empty when all may go on)."""
    broken = loadable.where(F.size("violations") > 0).select(
        "load_date",
        F.concat(F.lit("constraint: "), F.col("file_key"), F.lit(" #"), F.col("record_pos").cast("string")).alias(
            "reason"
        )
    )
    new_ids = new_fleet_periods(loadable)
    repeated = new_ids.groupBy("load_date", "operating_period_id").count().where("count > 1").select(
        "load_date",
        F.concat(F.lit("duplicate fleet period id in load: "), F.col("operating_period_id")).alias("reason")
    )
    others = stored_periods.where(~in_batches(F.col("correlation_id"), batch)).select("operating_period_id")
    clash = new_ids.join(others, "operating_period_id", "left_semi").distinct().select(
        "load_date",
        F.concat(F.lit("fleet period id already stored: "), F.col("operating_period_id")).alias("reason")
    )
    return broken.unionByName(repeated).unionByName(clash)


def new_fleet_periods(loadable: DataFrame) -> DataFrame:
    """``load_date, operating_period_id`` of the fleet periods that a load would add."""
    return loadable.where((F.col("kind") == "operating_period") & (F.size("violations") == 0)).select(
        "load_date", F.col("data_id").alias("operating_period_id")
    )


def refusals_path(wh: Warehouse, batch: str) -> str:
    """Where the reasons (column ``reason``) of a batch's last refused load are written."""
    return f"{wh.root.rstrip('/')}/_refusals/{batch}"


def import_lake_to_warehouse(
    spark: SparkSession, wh: Warehouse, lake_path: str, date: str, run_id: str
) -> DataFrame:
    """Load one date's lake records under ``run_id``; all or nothing.

    Returns one row per appended row (``target`` names the table).  Raises
    :class:`LoadRefused` before any write to the tables when a rule breaks; all
    reasons are then in the table at :func:`refusals_path`.
    """
    if not date or not run_id:
        raise ValueError("a date and a run id are required")
    batch = batch_id(run_id)
    wh.ensure_tables()
    lake = read_lake_day(spark, lake_path, date).withColumn("record", F.parse_json("record"))
    loadable = loadable_records(lake).persist()
    reasons = load_checks(loadable, wh.table("operating_period").where(F.col("origin") == "event"), batch)
    reasons = reasons.persist()
    n_reasons = reasons.count()
    if n_reasons:
        path = refusals_path(wh, batch)
        reasons.write.mode("overwrite").parquet(path)
        first = reasons.orderBy("reason").first()["reason"]
        reasons.unpersist()
        loadable.unpersist()
        raise LoadRefused(f"{n_reasons} reasons in {path}, first: {first}")
    reasons.unpersist()
    appended = []
    for name, flat in (
        ("vehicle_update", flatten_vehicle_updates(loadable, run_id)),
        ("vehicle_registration", flatten_registrations(loadable, run_id)),
        ("operating_period", flatten_fleet_periods(loadable, run_id)),
    ):
        appended.append(_append(wh, name, flat, loadable, batch).withColumn("target", F.lit(name)))
    loadable.unpersist()
    layout = [
        "target", "uid", "vehicle_id", "operating_period_id", "event", "latitude", "longitude",
        "location_time", "start", "finish", "event_time", "organization_id", "correlation_id",
    ]
    out = None
    for df in appended:
        filled = df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in layout])
        out = filled if out is None else out.unionByName(filled, allowMissingColumns=True)
    return out.select(
        "target",
        "uid",
        "vehicle_id",
        "operating_period_id",
        "event",
        F.col("latitude").cast("decimal(10,6)"),
        F.col("longitude").cast("decimal(10,6)"),
        F.col("location_time").cast("timestamp"),
        F.col("start").cast("timestamp"),
        F.col("finish").cast("timestamp"),
        "event_time",
        "organization_id",
        "correlation_id",
    )


def _append(wh: Warehouse, name: str, flat: DataFrame, loadable: DataFrame, batch: str) -> DataFrame:
    """Write one table's rows of a batch in place of its earlier ones and return them as stored."""
    flat = flat.join(loadable.select("file_key", "record_pos", "lake_key"), ["file_key", "record_pos"])
    spec = {"correlation_id": batch}
    if name == "operating_period":
        spec = {"origin": "event"} | spec
    written = reduce(and_, [F.col(column) == value for column, value in spec.items()])
    offset = _uid_offset(wh.table(name), written, flat.count())
    wh.overwrite_partition(name, assign_row_ids(flat, offset), spec)
    return wh.table(name).where(written)


def append_updates(spark: SparkSession, wh: Warehouse, lake_path: str, date: str, run_id: str) -> DataFrame:
    """Append one date's position updates alone, under ``run_id``, and return ``vehicle_update``.

    A record of the date that breaks a warehouse rule refuses the load (:class:`LoadRefused`).
    Repeated fleet-period ids do not, since no fleet period is written.
    """
    wh.ensure_tables()
    lake = read_lake_day(spark, lake_path, date).withColumn("record", F.parse_json("record"))
    loadable = loadable_records(lake)
    broken = loadable.where(F.size("violations") > 0).count()
    if broken:
        raise LoadRefused(f"{broken} records of {date} break a warehouse rule")
    _append(wh, "vehicle_update", flatten_vehicle_updates(loadable, run_id), loadable, batch_id(run_id))
    return wh.table("vehicle_update")


def append_arrivals(
    wh: Warehouse, name: str, flat: DataFrame, batches: list[str], order: tuple[str, str] = ("file_key", "record_pos")
) -> None:
    """Write one table's rows of many batches in place of the earlier rows of these batches, with ids
    that grow in ``order``."""
    offset = _last_uid(wh.table(name), in_batches(F.col("correlation_id"), batches))
    wh.overwrite_batches(name, assign_row_ids(flat, offset, order))


def store_all_derived_periods(wh: Warehouse, batches: list[str] | None = None) -> None:
    """Derive the vehicle periods of many batches (all when None) and replace their stored ones."""
    derived = derive_operating_periods(wh.table("vehicle_registration"), batches)
    replaced = F.col("origin") == "derived"
    if batches is not None:
        replaced &= in_batches(F.col("correlation_id"), batches)
    rows = _numbered_periods(derived, _last_uid(wh.table("operating_period"), replaced))
    wh.overwrite_batches("operating_period", rows.withColumn("origin", F.lit("derived")))


def store_derived_periods(wh: Warehouse, batch: str) -> DataFrame:
    """Derive the batch's vehicle periods and replace its derived partition."""
    derived = derive_operating_periods(wh.table("vehicle_registration"), batch)
    replaced = (F.col("origin") == "derived") & (F.col("correlation_id") == batch)
    rows = _numbered_periods(derived, _uid_offset(wh.table("operating_period"), replaced, derived.count()))
    wh.overwrite_partition("operating_period", rows, {"origin": "derived", "correlation_id": batch})
    return wh.table("operating_period").where((F.col("origin") == "derived") & (F.col("correlation_id") == batch))


def _numbered_periods(derived: DataFrame, offset: int) -> DataFrame:
    w = Window.partitionBy("vehicle_id").orderBy("register_uid", "deregister_uid")
    sizes = derived.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("__n"))
    starts = sizes.withColumn(
        "__start", F.coalesce(F.sum("__n").over(Window.orderBy("vehicle_id").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("__n")
    return derived.join(starts, "vehicle_id").withColumn(
        "uid", (F.lit(offset) + F.col("__start") + F.row_number().over(w)).cast("bigint")
    )


# --- metrics merges ---------------------------------------------------------------------------

def upsert_elapsed(target: DataFrame, new: DataFrame) -> DataFrame:
    """Insert new keys with null distance; on an existing key change only ``time_elapsed``."""
    t = target.select(
        "operating_period", "time_elapsed", "distance_travelled", "correlation_id", F.lit(True).alias("__t")
    )
    n = new.select(
        "operating_period",
        F.col("time_elapsed").alias("n_elapsed"),
        F.col("correlation_id").alias("n_corr"),
        F.lit(True).alias("__n"),
    )
    j = t.join(n, "operating_period", "full")
    in_new = F.col("__n").isNotNull()
    in_t = F.col("__t").isNotNull()
    return j.select(
        "operating_period",
        F.when(in_new, F.col("n_elapsed")).otherwise(F.col("time_elapsed")).alias("time_elapsed"),
        F.when(in_t, F.col("distance_travelled")).alias("distance_travelled"),
        F.when(in_t, F.col("correlation_id")).otherwise(F.col("n_corr")).alias("correlation_id"),
    )


def upsert_distance(target: DataFrame, new: DataFrame) -> DataFrame:
    """Insert whole new rows; on an existing key change only ``distance_travelled``, even to null."""
    t = target.select(
        "operating_period", "time_elapsed", "distance_travelled", "correlation_id", F.lit(True).alias("__t")
    )
    n = new.select(
        "operating_period",
        F.col("time_elapsed").alias("n_elapsed"),
        F.col("distance_travelled").alias("n_distance"),
        F.col("correlation_id").alias("n_corr"),
        F.lit(True).alias("__n"),
    )
    j = t.join(n, "operating_period", "full")
    in_new = F.col("__n").isNotNull()
    in_t = F.col("__t").isNotNull()
    return j.select(
        "operating_period",
        F.when(in_t, F.col("time_elapsed")).otherwise(F.col("n_elapsed")).alias("time_elapsed"),
        F.when(in_new, F.col("n_distance")).otherwise(F.col("distance_travelled")).alias("distance_travelled"),
        F.when(in_t, F.col("correlation_id")).otherwise(F.col("n_corr")).alias("correlation_id"),
    )


def merged_period_metrics(
    metrics: DataFrame, periods: DataFrame, regs: DataFrame, updates: DataFrame, batch: str | list[str]
) -> DataFrame:
    """The metrics table after merging batch ``batch``'s periods, with ``period_key``.

    Every period of the batch is merged by the elapsed-time rule; those with at
    least one matching update are then merged by the distance rule.
    """
    fleet = periods.where(F.col("vehicle_id").isNull()) if "origin" not in periods.columns else periods.where(
        F.col("origin") == "event"
    )
    # Three joins read the measured periods. Stored between, they are planned and measured once.
    checkpoint_root(metrics.sparkSession)
    fresh = period_metrics(fleet, regs, updates, batch, with_match_counts=True).checkpoint()
    new = fresh.select("operating_period", "time_elapsed", "distance_travelled", "correlation_id")
    step1 = upsert_elapsed(metrics, new)
    step2 = upsert_distance(step1, fresh.where(F.col("n_matched") > 0).select(new.columns))
    keys = fresh.select("operating_period", F.col("period_key").alias("__pk"))
    return step2.join(keys, "operating_period", "left").select(
        "operating_period",
        F.coalesce(F.col("__pk"), F.col("operating_period")).alias("period_key"),
        "time_elapsed",
        "distance_travelled",
        "correlation_id",
    )


def refresh_period_metrics(wh: Warehouse, batch: str) -> DataFrame:
    """Merge batch ``batch``'s metrics into the metrics table and return the merged table."""
    merged = merged_period_metrics(
        wh.table("operating_period_metrics"),
        wh.table("operating_period"),
        wh.table("vehicle_registration"),
        wh.table("vehicle_update"),
        batch,
    )
    # Materialised in the checkpoint folder: the table it is computed from is overwritten next.
    merged = merged.checkpoint()
    wh.replace_metrics(merged.drop("period_key"))
    return merged
