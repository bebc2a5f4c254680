"""Splitting a bucket object's body into JSON records, on VARIANT.

An object's body is accepted in three framings, tried in order:

1. the whole body is one JSON document (one record);
2. ``'[' + body + ']'`` is a JSON array (one record per element), which covers
   comma-separated documents without brackets;
3. the body, trimmed of outer white space, split on LF, where every line is one
   JSON document (white space around a line, including CR, is allowed).

A body of only white space has no records.  The object is malformed if no
framing applies, if a line is blank or if a record is not a JSON object; a
bracketed array therefore is malformed (its one record is an array).

A parse stops after the first complete document and ignores what follows.  To detect trailing text, each candidate is parsed as
``'[' + text + LF + ',' + SENTINEL + ']'`` and must end with the sentinel
element.  Everything is evaluated inside the object's own row with
higher-order functions, so splitting needs no exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A string no bucket object carries; it closes every wrapped parse.
SENTINEL_TEXT = "\u0000fleetlake:end-of-records\u0000"
_SENTINEL_JSON = '"\\u0000fleetlake:end-of-records\\u0000"'
_WS = "[ \\t\\r\\n]"


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _wrapped_array(text: Column) -> Column:
    """The elements, each a VARIANT of its own, so that only a record has the size limit of one."""
    wrapped = F.concat(F.lit("["), text, F.lit("\n,"), F.lit(_SENTINEL_JSON), F.lit("]"))
    return F.from_json(wrapped, "array<variant>", _STRICT)


def _closed(arr: Column) -> Column:
    """True when a wrapped parse consumed the whole text (its last element is the sentinel)."""
    last = F.element_at(arr, -1)
    return (
        arr.isNotNull()
        & (F.size(arr) >= 2)
        & (F.schema_of_variant(last) == "STRING")
        & (F.try_variant_get(last, "$", "string") == F.lit(SENTINEL_TEXT))
    )


def is_json_object(v: Column) -> Column:
    return F.coalesce(F.startswith(F.schema_of_variant(v), F.lit("OBJECT")), F.lit(False))


def with_split_records(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``records`` (null when malformed) and ``malformed`` to each object row.

    The same rules as :func:`split_records`, evaluated in stages so each parse
    runs once per object: the wrapped whole body first, the lines only when the
    whole body is not one array, then the record array, then the object check.
    """
    p = "__split_"
    blank = F.coalesce(F.col(body), F.lit("")).rlike(f"^{_WS}*$")
    staged = df.withColumns({p + "blank": blank, p + "whole": _wrapped_array(F.col(body))})
    whole_ok = _closed(F.col(p + "whole"))
    staged = staged.withColumn(p + "whole_ok", whole_ok)
    trimmed = F.regexp_replace(F.col(body), f"^{_WS}+|{_WS}+$", "")
    lines = F.when(
        ~F.col(p + "blank") & ~F.col(p + "whole_ok"),
        F.transform(F.split(trimmed, "\n"), lambda line: _wrapped_array(line)),
    )
    staged = staged.withColumn(p + "lines", lines)
    lines_ok = F.forall(F.col(p + "lines"), lambda a: _closed(a) & (F.size(a) == 2))
    records = (
        F.when(F.col(p + "blank"), F.array().cast("array<variant>"))
        .when(F.col(p + "whole_ok"), F.slice(F.col(p + "whole"), 1, F.size(F.col(p + "whole")) - 1))
        .when(lines_ok, F.transform(F.col(p + "lines"), lambda a: F.element_at(a, 1)))
    )
    staged = staged.withColumn(p + "records", records)
    malformed = F.col(p + "records").isNull() | ~F.forall(
        F.coalesce(F.col(p + "records"), F.array().cast("array<variant>")), is_json_object
    )
    staged = staged.withColumn("malformed", malformed)
    out = staged.withColumn("records", F.when(~F.col("malformed"), F.col(p + "records")))
    return out.drop(*[c for c in out.columns if c.startswith(p)])
