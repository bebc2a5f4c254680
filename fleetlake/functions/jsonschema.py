"""Checking VARIANT values against a small JSON Schema, as column expressions.

Supported keywords are ``type`` (object, string, number, integer, boolean,
array, null, or a list of them), ``properties`` and ``required``, nested to any
depth; any other keyword is an error.  Types are never coerced: a number is an
integer or decimal in any notation, never a boolean or numeric text, and null
matches only ``null``.  Undeclared properties are allowed.

The schema is compiled on the driver into one predicate per declared path, so
validation runs as native expressions on the executors.  Each failing value
reports its dotted path.
"""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

_KNOWN = {"type", "properties", "required"}
_NUMERIC = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def load_schema(schema: dict | str) -> dict:
    """Accept a schema as a dict or JSON text and reject unsupported keywords."""
    parsed = json.loads(schema) if isinstance(schema, str) else schema
    _check_keywords(parsed, "$")
    return parsed


def _check_keywords(node: Any, where: str) -> None:
    if not isinstance(node, dict):
        raise ValueError(f"schema at {where} must be an object")
    extra = set(node) - _KNOWN
    if extra:
        raise ValueError(f"unsupported schema keywords at {where}: {sorted(extra)}")
    for name, sub in (node.get("properties") or {}).items():
        _check_keywords(sub, f"{where}.{name}")


def _type_matches(v: Column, kind: str) -> Column:
    t = F.schema_of_variant(v)
    if kind == "object":
        return F.startswith(t, F.lit("OBJECT"))
    if kind == "array":
        return F.startswith(t, F.lit("ARRAY"))
    if kind == "string":
        return t == "STRING"
    if kind == "boolean":
        return t == "BOOLEAN"
    if kind == "null":
        return t == "VOID"
    numeric = t.isin(*_NUMERIC) | F.startswith(t, F.lit("DECIMAL"))
    if kind == "number":
        return numeric
    if kind == "integer":
        as_double = F.try_variant_get(v, "$", "double")
        return numeric & (as_double == F.floor(as_double))
    raise ValueError(f"unsupported type {kind!r}")


def _has_type(v: Column, declared: str | list[str] | None) -> Column | None:
    if declared is None:
        return None
    kinds = declared if isinstance(declared, list) else [declared]
    cond = F.lit(False)
    for kind in kinds:
        cond = cond | F.coalesce(_type_matches(v, kind), F.lit(False))
    return cond


def _child(v: Column, name: str) -> Column:
    quote = "'" if '"' in name else '"'
    return F.try_variant_get(v, f"$[{quote}{name}{quote}]", "variant")


def schema_failures(v: Column, schema: dict, name: str = "", gate: Column | None = None) -> list[tuple[Column, str]]:
    """``(failed, path)`` pairs for every check of ``schema`` on value ``v``."""
    out: list[tuple[Column, str]] = []
    gate = F.lit(True) if gate is None else gate
    typed = _has_type(v, schema.get("type"))
    label = name or "$"
    if typed is not None:
        out.append((gate & ~typed, label))
        inner_gate = gate & typed
    else:
        inner_gate = gate
    obj_gate = inner_gate & F.coalesce(_type_matches(v, "object"), F.lit(False))
    for req in schema.get("required") or []:
        out.append((obj_gate & _child(v, req).isNull(), f"{name}.{req}" if name else req))
    for prop, sub in (schema.get("properties") or {}).items():
        child = _child(v, prop)
        path = f"{name}.{prop}" if name else prop
        out.extend(schema_failures(child, sub, path, obj_gate & child.isNotNull()))
    return out


def validation_errors(v: Column, schema: dict) -> Column:
    """``array<string>`` of failing paths (empty when valid) for value ``v``."""
    checks = schema_failures(v, schema)
    if not checks:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(cond, F.lit(path)) for cond, path in checks]))


# Declared event schemas: the envelope every kind shares, and each kind's data.
ENVELOPE_FIELDS = ("event", "on", "at", "organization_id", "data")


def _event_schema(data: dict) -> dict:
    return {
        "type": "object",
        "properties": {
            "event": {"type": "string"},
            "on": {"type": "string"},
            "at": {"type": "string"},
            "organization_id": {"type": "string"},
            "data": data,
        },
        "required": list(ENVELOPE_FIELDS),
    }


VEHICLE_UPDATE_SCHEMA = _event_schema(
    {
        "type": "object",
        "properties": {
            "id": {"type": "string"},
            "location": {
                "type": "object",
                "properties": {"lat": {"type": "number"}, "lng": {"type": "number"}, "at": {"type": "string"}},
                "required": ["lat", "lng", "at"],
            },
        },
        "required": ["id", "location"],
    }
)

VEHICLE_REGISTRATION_SCHEMA = _event_schema(
    {"type": "object", "properties": {"id": {"type": "string"}}, "required": ["id"]}
)

OPERATING_PERIOD_SCHEMA = _event_schema(
    {
        "type": "object",
        "properties": {"id": {"type": "string"}, "start": {"type": "string"}, "finish": {"type": "string"}},
        "required": ["id", "start", "finish"],
    }
)

EVENT_SCHEMAS = {
    "vehicle_update": VEHICLE_UPDATE_SCHEMA,
    "vehicle_registration": VEHICLE_REGISTRATION_SCHEMA,
    "operating_period": OPERATING_PERIOD_SCHEMA,
}
