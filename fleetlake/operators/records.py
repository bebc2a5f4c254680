"""From bucket objects to routed, validated and typed event records.

Input is a DataFrame of bucket objects ``file_key, body, size_bytes,
last_modified`` (from a table, or from files via
:mod:`fleetlake.sources.bucket`).  Splitting and validation are map-only: one
object row becomes its records with ``posexplode``.  The only exchange is the
per-object verdict, which after map-side combining moves one row per object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.ids import batch_id_col
from fleetlake.functions.jsonrec import with_split_records
from fleetlake.functions.jsonschema import EVENT_SCHEMAS, load_schema, validation_errors

KINDS = ("vehicle_update", "vehicle_registration", "operating_period")

# ISO 8601 date-time: date, 'T' or space, time with optional fraction, optional 'Z' or offset.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
MAX_ORGANIZATION_CHARS = 50
COORDINATE_LIMIT = 10000


def base_name(key: Column) -> Column:
    """Text after the last '/' of an object key."""
    return F.regexp_extract(key, r"([^/]*)$", 1)


def name_date(key: Column) -> Column:
    """The date a base name starts with (first ten characters), or null."""
    return F.try_to_date(F.substring(base_name(key), 1, 10), "yyyy-MM-dd")


def scan_dated_files(objects: DataFrame, date: str) -> DataFrame:
    """Objects whose base name starts with ``date`` (YYYY-MM-DD), at any depth."""
    if not date:
        raise ValueError("a date (YYYY-MM-DD) is required")
    return objects.where(F.startswith(base_name(F.col("file_key")), F.lit(date))).select(
        "file_key", base_name(F.col("file_key")).alias("file_name"), "size_bytes", "last_modified"
    )


def split_objects(objects: DataFrame) -> DataFrame:
    """One row per record (``record`` as VARIANT) or one row per malformed object.

    Columns: ``file_key, record_pos, record, malformed`` plus any other object
    columns passed through.
    """
    framed = with_split_records(objects)
    kept = [c for c in objects.columns if c != "body"]
    return framed.select(
        *kept,
        "malformed",
        F.posexplode_outer(F.col("records")).alias("record_pos", "record"),
    )


def split_json_records(objects: DataFrame) -> DataFrame:
    """``file_key, record_pos, record (JSON text), malformed`` for every object."""
    rows = split_objects(objects.select("file_key", "body"))
    return rows.where(F.col("malformed") | F.col("record_pos").isNotNull()).select(
        "file_key",
        F.when(~F.col("malformed"), F.col("record_pos")).cast("int").alias("record_pos"),
        F.when(~F.col("malformed"), F.to_json("record")).alias("record"),
        "malformed",
    )


def _text(v: Column, path: str) -> Column:
    sub = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(sub) == "STRING", F.try_variant_get(sub, "$", "string"))


def event_kind(on_value: Column, event_value: Column) -> Column:
    """Exact, case-sensitive routing of ``(on, event)`` to an event kind."""
    return (
        F.when((on_value == "vehicle") & (event_value == "update"), F.lit("vehicle_update"))
        .when((on_value == "vehicle") & event_value.isin("register", "deregister"), F.lit("vehicle_registration"))
        .when((on_value == "operating_period") & event_value.isin("create", "delete"), F.lit("operating_period"))
    )


def routed_records(objects: DataFrame) -> DataFrame:
    """Records of well-formed objects with ``on_value``, ``event_value`` and ``kind``."""
    recs = split_objects(objects).where(~F.col("malformed") & F.col("record_pos").isNotNull()).drop("malformed")
    recs = recs.withColumns({"on_value": _text(F.col("record"), "$.on"), "event_value": _text(F.col("record"), "$.event")})
    return recs.withColumn("kind", event_kind(F.col("on_value"), F.col("event_value")))


def route_events(objects: DataFrame) -> DataFrame:
    return routed_records(objects.select("file_key", "body")).select(
        "file_key", F.col("record_pos").cast("int").alias("record_pos"), "on_value", "event_value", "kind"
    )


def validate_json_schema(objects: DataFrame, schema: dict | str) -> DataFrame:
    """Every record of well-formed objects checked against a caller's schema."""
    compiled = load_schema(schema)
    recs = split_objects(objects.select("file_key", "body")).where(
        ~F.col("malformed") & F.col("record_pos").isNotNull()
    )
    errors = validation_errors(F.col("record"), compiled)
    return recs.select(
        "file_key", F.col("record_pos").cast("int").alias("record_pos"), errors.alias("errors")
    ).select("file_key", "record_pos", (F.size("errors") == 0).alias("is_valid"), "errors")


def with_validation(recs: DataFrame) -> DataFrame:
    """Add ``errors`` and ``is_valid`` for routed records, by their kind's schema."""
    errors = F.lit(None).cast("array<string>")
    for kind in KINDS:
        errors = F.when(F.col("kind") == kind, validation_errors(F.col("record"), EVENT_SCHEMAS[kind])).otherwise(errors)
    return recs.withColumn("errors", errors).withColumn(
        "is_valid", F.when(F.col("kind").isNotNull(), F.size("errors") == 0)
    )


def validate_event_records(objects: DataFrame) -> DataFrame:
    v = with_validation(routed_records(objects.select("file_key", "body"))).where(F.col("kind").isNotNull())
    return v.select("file_key", F.col("record_pos").cast("int").alias("record_pos"), "kind", "is_valid", "errors")


def invalid_records_report(objects: DataFrame) -> DataFrame:
    v = with_validation(routed_records(objects.select("file_key", "body"))).where(
        F.col("kind").isNotNull() & ~F.col("is_valid")
    )
    return v.select(
        "file_key", F.col("record_pos").cast("int").alias("record_pos"), "kind", F.to_json("record").alias("record"), "errors"
    )


def judged_records(objects: DataFrame) -> DataFrame:
    """Every split row with validation: records of well-formed objects and malformed markers."""
    split = split_objects(objects)
    split = split.withColumns(
        {"on_value": _text(F.col("record"), "$.on"), "event_value": _text(F.col("record"), "$.event")}
    ).withColumn("kind", event_kind(F.col("on_value"), F.col("event_value")))
    return with_validation(split)


def file_verdicts_from(judged: DataFrame) -> DataFrame:
    """Per object: accepted, reason and record counts, from :func:`judged_records`."""
    per = judged.groupBy("file_key").agg(
        F.max(F.col("malformed").cast("int")).alias("m"),
        F.count("record_pos").alias("n_records"),
        F.count("kind").alias("n_routed"),
        F.count(F.when(F.col("kind").isNotNull() & ~F.col("is_valid"), F.lit(1))).alias("n_invalid"),
    )
    malformed = F.col("m") == 1
    return per.select(
        "file_key",
        (~malformed & (F.col("n_invalid") == 0)).alias("accepted"),
        F.when(malformed, F.lit("malformed")).when(F.col("n_invalid") > 0, F.lit("invalid_record")).alias("reason"),
        F.when(malformed, F.lit(0)).otherwise(F.col("n_records")).cast("bigint").alias("n_records"),
        F.col("n_routed").cast("bigint").alias("n_routed"),
        F.col("n_invalid").cast("bigint").alias("n_invalid"),
    )


def file_verdicts(objects: DataFrame) -> DataFrame:
    """One verdict per object; objects that give no split row (no records) are accepted."""
    verdicts = file_verdicts_from(judged_records(objects.select("file_key", "body")))
    return verdicts


def accepted_records(objects: DataFrame) -> DataFrame:
    """Records of accepted objects, with kind and validity (a semi-join on the verdicts)."""
    judged = judged_records(objects).where(~F.col("malformed") & F.col("record_pos").isNotNull())
    verdicts = file_verdicts_from(judged_records(objects.select("file_key", "body"))).where("accepted")
    return judged.join(verdicts.select("file_key"), "file_key", "left_semi")


# --- flattening to warehouse types -------------------------------------------------------------

def _exact_number(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "decimal(38,18)")


def _coordinate(v: Column, path: str) -> Column:
    """Round half away from zero to 6 decimals; null if it does not fit decimal(10,6)."""
    rounded = F.round(_exact_number(v, path), 6)
    return F.when(F.abs(rounded) < COORDINATE_LIMIT, rounded.cast("decimal(10,6)"))


def _instant(text: Column) -> Column:
    return F.when(text.rlike(ISO_DATETIME), F.try_to_timestamp(text))


def flattened_fields(recs: DataFrame) -> DataFrame:
    """Typed warehouse fields of valid routed records, with raw texts kept for checks."""
    v = F.col("record")
    if "event_value" not in recs.columns:
        recs = recs.withColumn("event_value", _text(v, "$.event"))
    return recs.select(
        *[c for c in recs.columns if c != "record"],
        v.alias("record"),
        _text(v, "$.data.id").alias("data_id"),
        _text(v, "$.organization_id").alias("organization_id"),
        _text(v, "$.at").alias("at_text"),
        _text(v, "$.data.location.at").alias("location_at_text"),
        _text(v, "$.data.start").alias("start_text"),
        _text(v, "$.data.finish").alias("finish_text"),
        _exact_number(v, "$.data.location.lat").alias("lat_exact"),
        _exact_number(v, "$.data.location.lng").alias("lng_exact"),
        _coordinate(v, "$.data.location.lat").alias("latitude"),
        _coordinate(v, "$.data.location.lng").alias("longitude"),
    ).withColumns(
        {
            "event_time": _instant(F.col("at_text")),
            "location_time": _instant(F.col("location_at_text")),
            "start": _instant(F.col("start_text")),
            "finish": _instant(F.col("finish_text")),
        }
    )


def with_violations(flat: DataFrame) -> DataFrame:
    """Add ``violations: array<struct<column_name, rule>>`` per the warehouse types."""
    is_update = F.col("kind") == "vehicle_update"
    is_period = F.col("kind") == "operating_period"

    def rule(cond: Column, column: str, name: str) -> Column:
        return F.when(cond, F.struct(F.lit(column).alias("column_name"), F.lit(name).alias("rule")))

    checks = F.array(
        rule(F.length("organization_id") > MAX_ORGANIZATION_CHARS, "organization_id", "too_long"),
        rule(is_update & F.col("latitude").isNull(), "latitude", "overflow"),
        rule(is_update & F.col("longitude").isNull(), "longitude", "overflow"),
        rule(F.col("event_time").isNull(), "event_time", "bad_timestamp"),
        rule(is_update & F.col("location_time").isNull(), "location_time", "bad_timestamp"),
        rule(is_period & F.col("start").isNull(), "start", "bad_timestamp"),
        rule(is_period & F.col("finish").isNull(), "finish", "bad_timestamp"),
    )
    return flat.withColumn("violations", F.array_compact(checks))


def loadable_records(lake: DataFrame) -> DataFrame:
    """Valid routed records with typed fields and warehouse-rule violations.

    ``lake`` carries ``record`` as VARIANT, ``kind`` and source columns.
    """
    routed = with_validation(lake.where(F.col("kind").isNotNull())).where("is_valid")
    return with_violations(flattened_fields(routed))


def warehouse_constraint_violations(loadable: DataFrame) -> DataFrame:
    return loadable.select(
        "file_key",
        F.col("record_pos").cast("int").alias("record_pos"),
        "kind",
        F.explode("violations").alias("v"),
    ).select("file_key", "record_pos", "kind", "v.column_name", "v.rule")


def flatten_vehicle_updates(loadable: DataFrame, run_id: str | Column) -> DataFrame:
    ok = loadable.where((F.col("kind") == "vehicle_update") & (F.size("violations") == 0))
    return ok.select(
        "file_key",
        F.col("record_pos").cast("int").alias("record_pos"),
        F.col("data_id").alias("vehicle_id"),
        "latitude",
        "longitude",
        "location_time",
        "event_time",
        "organization_id",
        batch_id_col(run_id).alias("correlation_id"),
    )


def flatten_registrations(loadable: DataFrame, run_id: str | Column) -> DataFrame:
    ok = loadable.where((F.col("kind") == "vehicle_registration") & (F.size("violations") == 0))
    return ok.select(
        "file_key",
        F.col("record_pos").cast("int").alias("record_pos"),
        F.col("data_id").alias("vehicle_id"),
        F.col("event_value").alias("event"),
        "event_time",
        "organization_id",
        batch_id_col(run_id).alias("correlation_id"),
    )


def flatten_fleet_periods(loadable: DataFrame, run_id: str | Column) -> DataFrame:
    ok = loadable.where((F.col("kind") == "operating_period") & (F.size("violations") == 0))
    return ok.select(
        "file_key",
        F.col("record_pos").cast("int").alias("record_pos"),
        F.col("data_id").alias("operating_period_id"),
        F.lit(None).cast("string").alias("vehicle_id"),
        "start",
        "finish",
        F.col("event_value").alias("event"),
        "event_time",
        "organization_id",
        batch_id_col(run_id).alias("correlation_id"),
        F.lit("event").alias("origin"),
    )
