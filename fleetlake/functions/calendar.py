"""Calendar differences between instants, on UTC fields.

Spark has no symbolic ``age``.  :func:`calendar_age` splits ``finish - start`` into
months, days and microseconds of the day: 31 January to 1 March is one month
and one day.  A negative time of day borrows a day; negative days borrow the
length of the earlier instant's month.  If ``finish < start`` every part of
``start - finish`` is negated.  All fields are derived from epoch microseconds,
so the result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _utc_parts(ts: Column) -> tuple[Column, Column]:
    us = F.unix_micros(ts)
    tod = F.pmod(us, F.lit(MICROS_PER_DAY))
    day = F.date_from_unix_date(((us - tod) / F.lit(MICROS_PER_DAY)).cast("int"))
    return day, tod


def elapsed_micros(start: Column, finish: Column) -> Column:
    """Exact ``finish - start`` in microseconds (negative when finish is earlier)."""
    return F.unix_micros(finish) - F.unix_micros(start)


def calendar_age(start: Column, finish: Column) -> Column:
    """``struct<months:int, days:int, micros:bigint>`` of ``finish - start``."""
    negative = finish < start
    early = F.when(negative, finish).otherwise(start)
    late = F.when(negative, start).otherwise(finish)
    d0, t0 = _utc_parts(early)
    d1, t1 = _utc_parts(late)
    months = (F.year(d1) - F.year(d0)) * 12 + F.month(d1) - F.month(d0)
    days = F.dayofmonth(d1) - F.dayofmonth(d0)
    micros = t1 - t0
    borrow_day = micros < 0
    micros = F.when(borrow_day, micros + F.lit(MICROS_PER_DAY)).otherwise(micros)
    days = F.when(borrow_day, days - 1).otherwise(days)
    borrow_month = days < 0
    days = F.when(borrow_month, days + F.dayofmonth(F.last_day(d0))).otherwise(days)
    months = F.when(borrow_month, months - 1).otherwise(months)
    sign = F.when(negative, F.lit(-1)).otherwise(F.lit(1))
    return F.when(
        start.isNull() | finish.isNull(), F.lit(None).cast("struct<months:int,days:int,micros:bigint>")
    ).otherwise(
        F.struct(
            (months * sign).cast("int").alias("months"),
            (days * sign).cast("int").alias("days"),
            (micros * sign).cast("bigint").alias("micros"),
        )
    )
