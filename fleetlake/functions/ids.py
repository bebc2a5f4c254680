"""Batch ids and period ids.

A batch is one run of the daily load; its id is the lower-case hex MD5 of the
run id.  Derived operating periods get an id that is a hash of the two
registration row ids, laid out like a UUID, so every run over the same rows
gives the same ids and duplicate events still get distinct ids.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F


def batch_id(run_id: str) -> str:
    """Lower-case hex MD5 of the UTF-8 bytes of a run id."""
    return hashlib.md5(run_id.encode("utf-8")).hexdigest()


def batch_id_col(run_id: str | Column) -> Column:
    """:func:`batch_id` of one run id, or of each row's run id."""
    return F.lit(batch_id(run_id)) if isinstance(run_id, str) else F.md5(run_id.cast("binary"))


def uuid_layout(hex32: Column) -> Column:
    """Format 32 hex digits as 8-4-4-4-12."""
    return F.concat_ws(
        "-",
        F.substring(hex32, 1, 8),
        F.substring(hex32, 9, 4),
        F.substring(hex32, 13, 4),
        F.substring(hex32, 17, 4),
        F.substring(hex32, 21, 12),
    )


def derived_period_id(register_uid: Column, deregister_uid: Column) -> Column:
    """Stable id of the period paired from two registration rows."""
    return uuid_layout(F.md5(F.concat_ws(":", register_uid.cast("string"), deregister_uid.cast("string"))))


def pair_key(register_uid: Column, deregister_uid: Column) -> Column:
    """``register_uid:deregister_uid``, the readable key of a derived period."""
    return F.concat_ws(":", register_uid.cast("string"), deregister_uid.cast("string"))
