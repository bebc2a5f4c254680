"""The lake: records of wholly valid bucket objects, partitioned by load date.

A bucket object belongs to date D when its base name starts with D.  An object
enters the lake when it is well formed and every routed record is valid; among
accepted objects of a date with the same base name only the greatest key
survives.  The lake is a Parquet table partitioned by ``load_date`` with one
row per record; replacing an object means replacing its rows inside the
date's partition.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.operators.records import (
    base_name,
    file_verdicts_from,
    judged_records,
    loadable_records,
    name_date,
    scan_dated_files,
)
from fleetlake.session import checkpoint_root

LAKE_COLUMNS = ("load_date", "file_name", "lake_key", "file_key", "record_pos", "record", "kind")


def dated_objects(objects: DataFrame, date: str | None = None) -> DataFrame:
    """Objects with ``load_date`` and ``file_name``: for one date, or every dated object."""
    if date is not None:
        keys = scan_dated_files(objects, date).select("file_key")
        return objects.join(keys, "file_key", "left_semi").withColumns(
            {"load_date": F.to_date(F.lit(date)), "file_name": base_name(F.col("file_key"))}
        )
    return objects.withColumns(
        {"load_date": name_date(F.col("file_key")), "file_name": base_name(F.col("file_key"))}
    ).where(F.col("load_date").isNotNull())


def judge_objects(objects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(judged record rows, per-object verdicts with load date, name and winner flag)."""
    judged = judged_records(objects)
    verdicts = file_verdicts_from(judged)
    dated = objects.select("file_key", "load_date", "file_name")
    verdicts = verdicts.join(dated, "file_key")
    w = Window.partitionBy("load_date", "file_name")
    best = F.max(F.when(F.col("accepted"), F.col("file_key"))).over(w)
    verdicts = verdicts.withColumn("winner", F.col("accepted") & (F.col("file_key") == best))
    return judged, verdicts


def promotion(objects: DataFrame, date: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(lake rows, winning objects) for ``date`` or for every dated object.

    Winners are the accepted objects with the greatest key per (date, base
    name); an accepted object without records still wins its name.
    """
    dated = dated_objects(objects, date)
    judged, verdicts = judge_objects(dated)
    winners = verdicts.where("winner").select("load_date", "file_name", "file_key")
    recs = judged.where(~F.col("malformed") & F.col("record_pos").isNotNull()).join(
        winners.select("file_key"), "file_key", "left_semi"
    )
    rows = recs.select(
        "load_date",
        "file_name",
        F.concat_ws("/", F.date_format("load_date", "yyyy-MM-dd"), F.col("file_name")).alias("lake_key"),
        "file_key",
        F.col("record_pos").cast("int").alias("record_pos"),
        F.to_json("record").alias("record"),
        "kind",
    )
    return rows, winners


def lake_rows(objects: DataFrame, date: str | None = None) -> DataFrame:
    """Records entering the lake: for ``date``, or for every date (all objects)."""
    return promotion(objects, date)[0]


LAKE_SCHEMA = (
    "load_date date, file_name string, lake_key string, file_key string, record_pos int, "
    "record string, kind string"
)
MANIFEST_SCHEMA = "load_date date, file_name string, file_key string"


def _manifest_path(lake_path: str) -> str:
    # A folder starting with '_' is skipped when the lake itself is read.
    return f"{lake_path.rstrip('/')}/_manifest"


def merge_into_lake(
    spark: SparkSession,
    new_rows: DataFrame,
    lake_path: str,
    dates: list[str],
    new_winners: DataFrame | None = None,
    judged: DataFrame | None = None,
) -> None:
    """Merge lake rows into the date partitions of ``lake_path``.

    For each (date, base name) the greatest accepted object key wins, whether it
    is already in the lake or new, and whether or not it has records; a
    manifest of winners beside the lake remembers winners without records.
    ``judged`` has the objects (date, base name, key) that the new winners were
    chosen among: one that was sent again and lost gives up its stored place.
    Other objects of the date stay.  Merged partitions are staged and then
    overwritten, so the lake is never read and written by the same job.
    """
    if new_winners is None:
        new_winners = new_rows.select("load_date", "file_name", "file_key").distinct()
    # Judging objects is the costly part: stored here, it is done once for all uses of the winners. A
    # cached table would keep one task for each shuffle partition in every step that follows.
    checkpoint_root(spark)
    new_winners = new_winners.checkpoint()
    if not dates or new_winners.isEmpty():
        return
    day_filter = F.col("load_date").isin([F.to_date(F.lit(d)) for d in dates])
    existing = _read_lake(spark, lake_path)
    manifest_path = _manifest_path(lake_path)
    candidates = new_winners.select("load_date", "file_name", "file_key")
    if judged is not None:
        replaced = judged.join(candidates.drop("file_key"), ["load_date", "file_name"], "left_semi").select("file_key")
    merged = new_rows.select(*LAKE_COLUMNS)
    if existing is not None:
        stored_dates = _dates_of(existing.where(day_filter))
        old_rows = existing.where(day_filter).select(*LAKE_COLUMNS)
        if judged is not None:
            old_rows = old_rows.join(replaced, "file_key", "left_anti").select(*LAKE_COLUMNS)
        candidates = candidates.unionByName(old_rows.select("load_date", "file_name", "file_key").distinct())
        merged = old_rows.join(new_winners.select("file_key"), "file_key", "left_anti").unionByName(merged)
    if _path_exists(spark, manifest_path):
        old_manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path).where(day_filter)
        if judged is not None:
            old_manifest = old_manifest.join(replaced, "file_key", "left_anti").select(*candidates.columns)
        candidates = candidates.unionByName(old_manifest)
    best = candidates.groupBy("load_date", "file_name").agg(F.max("file_key").alias("file_key"))
    merged = merged.join(best.select("file_key"), "file_key", "left_semi")
    token = uuid.uuid4().hex
    staging = f"{lake_path.rstrip('/')}/_staging/{token}"
    merged.write.mode("overwrite").partitionBy("load_date").parquet(f"{staging}/rows")
    best.write.mode("overwrite").partitionBy("load_date").parquet(f"{staging}/manifest")
    staged_rows = spark.read.schema(LAKE_SCHEMA).parquet(f"{staging}/rows")
    if not staged_rows.isEmpty():
        (
            staged_rows.select(*LAKE_COLUMNS)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_date")
            .parquet(lake_path)
        )
    if existing is not None:
        # Dates whose every surviving object has no records lose their old rows.
        for day in sorted(stored_dates - _dates_of(staged_rows)):
            _clear_partition(spark, lake_path, day.isoformat())
    (
        spark.read.schema(MANIFEST_SCHEMA).parquet(f"{staging}/manifest")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_date")
        .parquet(manifest_path)
    )
    _remove_path(spark, staging)


def _dates_of(rows: DataFrame) -> set[date]:
    return {row["load_date"] for row in rows.select("load_date").distinct().collect()}


@contextmanager
def staged_arrivals(spark: SparkSession, batch: DataFrame, workspace: str) -> Iterator[DataFrame]:
    """The objects of a micro-batch as a table of their own below ``workspace``, while they are loaded.

    What is computed from a micro-batch itself runs without adaptive execution, so each small step
    would take as many tasks as there are shuffle partitions.
    """
    path = f"{workspace.rstrip('/')}/_arriving/{uuid.uuid4().hex}"
    batch.write.parquet(path)
    try:
        yield spark.read.schema(batch.schema).parquet(path)
    finally:
        _remove_path(spark, path)


def _clear_partition(spark: SparkSession, lake_path: str, date: str) -> None:
    """Empty one date partition of the lake with a static partition overwrite.

    The overwrite goes through a catalog table over the lake's location, so
    Spark itself replaces the partition's files.
    """
    import hashlib

    table = f"fleetlake_lake_{hashlib.md5(lake_path.encode()).hexdigest()[:12]}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (file_name string, lake_key string, file_key string, "
        f"record_pos int, record string, kind string, load_date date) USING parquet "
        f"PARTITIONED BY (load_date) LOCATION '{lake_path}'"
    )
    spark.sql(f"MSCK REPAIR TABLE {table}")
    cols = ", ".join(c for c in LAKE_COLUMNS if c != "load_date")
    view = f"__fleetlake_empty_{uuid.uuid4().hex}"
    spark.createDataFrame(
        [], "file_name string, lake_key string, file_key string, record_pos int, record string, kind string"
    ).createOrReplaceTempView(view)
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (load_date = DATE'{date}') SELECT {cols} FROM {view}")
    spark.catalog.dropTempView(view)


def _read_lake(spark: SparkSession, lake_path: str) -> DataFrame | None:
    if not _path_exists(spark, lake_path):
        return None
    return spark.read.schema(LAKE_SCHEMA).parquet(lake_path)


def read_lake_day(spark: SparkSession, lake_path: str, date: str) -> DataFrame:
    """The records of one lake partition, with ``record`` parsed back to VARIANT."""
    lake = _read_lake(spark, lake_path)
    if lake is None:
        lake = spark.createDataFrame([], LAKE_SCHEMA)
    return lake.where(F.col("load_date") == F.to_date(F.lit(date)))


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return fs.exists(p)


def _remove_path(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module created in the same run."""
    p, fs = _hadoop_path(spark, path)
    fs.delete(p, True)


def validate_and_promote_day(
    spark: SparkSession, objects: DataFrame, lake_path: str, date: str, reports_path: str | None = None
) -> DataFrame:
    """Promote one date's wholly valid objects to the lake and return the date's new rows.

    Also writes, when ``reports_path`` is given, every invalid record with its
    object and reasons (``invalid_records``) and one verdict per selected object
    (``verdicts``), both partitioned by load date.
    """
    if not date:
        raise ValueError("a date (YYYY-MM-DD) is required")
    dated = dated_objects(objects, date)
    judged, verdicts = judge_objects(dated)
    judged = judged.persist()
    winners = verdicts.where("winner").select("file_key")
    rows = (
        judged.where(~F.col("malformed") & F.col("record_pos").isNotNull())
        .join(winners, "file_key", "left_semi")
        .select(
            "load_date",
            "file_name",
            F.concat_ws("/", F.lit(date), F.col("file_name")).alias("lake_key"),
            "file_key",
            F.col("record_pos").cast("int").alias("record_pos"),
            F.to_json("record").alias("record"),
            "kind",
        )
    )
    if reports_path is not None:
        base = reports_path.rstrip("/")
        invalid = judged.where(F.col("kind").isNotNull() & ~F.col("is_valid")).select(
            F.lit(date).cast("date").alias("load_date"),
            "file_key",
            F.col("record_pos").cast("int").alias("record_pos"),
            "kind",
            F.to_json("record").alias("record"),
            "errors",
        )
        invalid.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "load_date"
        ).parquet(f"{base}/invalid_records")
        verdicts.select("load_date", "file_key", "file_name", "accepted", "reason", "n_records", "n_routed", "n_invalid", "winner").write.mode(
            "overwrite"
        ).option("partitionOverwriteMode", "dynamic").partitionBy("load_date").parquet(f"{base}/verdicts")
    winners = verdicts.where("winner").select("load_date", "file_name", "file_key")
    merge_into_lake(spark, rows, lake_path, [date], winners, dated.select("load_date", "file_name", "file_key"))
    checkpoint_root(spark)
    promoted = rows.select("file_key").distinct().checkpoint()
    judged.unpersist()
    day = read_lake_day(spark, lake_path, date).join(promoted, "file_key", "left_semi")
    return day.select(*LAKE_COLUMNS)


def lake_name_collisions(objects: DataFrame) -> DataFrame:
    """Base names that occur in several folders for one date, with the surviving object."""
    dated = dated_objects(objects)
    _, verdicts = judge_objects(dated)
    return (
        verdicts.groupBy("load_date", "file_name")
        .agg(
            F.count(F.lit(1)).alias("n_objects"),
            F.count(F.when(F.col("accepted"), F.lit(1))).alias("n_accepted"),
            F.max(F.when(F.col("accepted"), F.col("file_key"))).alias("winner"),
            F.array_sort(F.collect_list(F.when(F.col("accepted"), F.col("file_key")))).alias("__acc"),
        )
        .where(F.col("n_objects") >= 2)
        .select(
            "load_date",
            "file_name",
            "n_objects",
            "n_accepted",
            "winner",
            F.filter("__acc", lambda k: k != F.col("winner")).alias("losers"),
        )
    )


def daily_ingest_quality(objects: DataFrame) -> DataFrame:
    """Per date: objects arrived, malformed, invalid, accepted; lake records by kind; violations."""
    dated = dated_objects(objects)
    judged, verdicts = judge_objects(dated)
    per_obj = verdicts.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.count(F.when(F.col("reason") == "malformed", F.lit(1))).alias("n_malformed"),
        F.count(F.when(F.col("reason") == "invalid_record", F.lit(1))).alias("n_invalid_objects"),
        F.count(F.when(F.col("accepted"), F.lit(1))).alias("n_accepted"),
    )
    winners = verdicts.where("winner").select("file_key")
    recs = judged.where(~F.col("malformed") & F.col("record_pos").isNotNull()).join(winners, "file_key", "left_semi")
    loadable = loadable_records(recs)
    n_viol = loadable.groupBy("load_date").agg(F.sum(F.size("violations")).alias("n_violations"))
    per_kind = recs.groupBy("load_date").agg(
        F.count(F.when(F.col("kind") == "vehicle_update", F.lit(1))).alias("n_updates"),
        F.count(F.when(F.col("kind") == "vehicle_registration", F.lit(1))).alias("n_registrations"),
        F.count(F.when(F.col("kind") == "operating_period", F.lit(1))).alias("n_fleet_periods"),
        F.count(F.when(F.col("kind").isNull(), F.lit(1))).alias("n_unrouted"),
    )
    zero = F.lit(0).cast("bigint")
    return (
        per_obj.join(per_kind, "load_date", "left")
        .join(n_viol, "load_date", "left")
        .select(
            "load_date",
            "n_objects",
            "n_malformed",
            "n_invalid_objects",
            "n_accepted",
            *[F.coalesce(c, zero).alias(c) for c in ("n_updates", "n_registrations", "n_fleet_periods", "n_unrouted")],
            F.coalesce(F.col("n_violations"), zero).cast("bigint").alias("n_violations"),
        )
    )


def operating_period_key_conflicts(objects: DataFrame, periods: DataFrame) -> DataFrame:
    """Fleet-period ids that repeat within new records or against stored periods."""
    recs = lake_rows(objects).where(F.col("kind") == "operating_period")
    parsed = recs.withColumn("record", F.parse_json("record"))
    loadable = loadable_records(parsed).where(F.size("violations") == 0)
    new = loadable.groupBy(F.col("data_id").alias("operating_period_id")).agg(
        F.count(F.lit(1)).alias("n_new"), F.array_sort(F.collect_set("load_date")).alias("dates")
    )
    stored = periods.groupBy("operating_period_id").agg(F.count(F.lit(1)).alias("n_existing"))
    zero = F.lit(0).cast("bigint")
    both = new.join(stored, "operating_period_id", "full").select(
        "operating_period_id",
        F.coalesce("n_new", zero).alias("n_new"),
        F.coalesce("n_existing", zero).alias("n_existing"),
        F.coalesce("dates", F.array().cast("array<date>")).alias("dates"),
    )
    return both.where(F.col("n_new") + F.col("n_existing") > 1)
