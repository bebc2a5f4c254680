"""Which fields event producers really send, whether a schema declares them or not."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.jsonschema import EVENT_SCHEMAS
from fleetlake.operators.records import event_kind, routed_records

_SEEN = "file_key string, on_value string, event_value string, path string, json_type string, n long"
_TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def members(record: object) -> set[tuple[str, str]]:
    """Path and JSON type of every member of a record, at any depth; arrays are not entered."""
    found, open_objects = set(), [("", record)]
    while open_objects:
        prefix, value = open_objects.pop()
        if isinstance(value, dict):
            for key, inner in value.items():
                found.add((prefix + key, _TYPES[type(inner)]))
                open_objects.append((f"{prefix}{key}.", inner))
    return found


def declared_paths(schema: dict, prefix: str = "") -> list[str]:
    """The paths that a schema names."""
    out = []
    for name, inner in schema.get("properties", {}).items():
        out += [prefix + name, *declared_paths(inner, f"{prefix}{name}.")]
    return out


def event_field_profile(objects: DataFrame) -> DataFrame:
    """Per kind of event, path and JSON type: records and objects with such a member, and whether the
    kind's schema declares the path.

    Records have no shape known beforehand, so each is walked through once. A task counts members per
    object before they are shuffled.
    """
    records = routed_records(objects.select("file_key", "body"))
    texts = records.select("file_key", "on_value", "event_value", F.to_json("record").alias("record"))

    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[tuple] = Counter()
            for *source, text in zip(*(column.to_pylist() for column in batch.columns)):
                seen.update((*source, *member) for member in members(json.loads(text)))
            columns = list(zip(*seen)) or [()] * 5
            arrays = [*(pa.array(c, pa.string()) for c in columns), pa.array(seen.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, [field.split()[0] for field in _SEEN.split(", ")])

    member = ("on_value", "event_value", "path", "json_type")
    per_object = texts.mapInArrow(walk, _SEEN).groupBy("file_key", *member).agg(F.sum("n").alias("n"))
    profile = per_object.groupBy(*member).agg(F.sum("n").alias("n_records"), F.count("*").alias("n_objects"))
    declared = [f"{kind} {path}" for kind, schema in EVENT_SCHEMAS.items() for path in declared_paths(schema)]
    named = F.concat_ws(" ", event_kind(F.col("on_value"), F.col("event_value")), "path").isin(declared)
    routed = event_kind(F.col("on_value"), F.col("event_value")).isNotNull()
    return profile.withColumn("declared", F.coalesce(routed & named, F.lit(False)))
