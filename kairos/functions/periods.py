"""Calendar periods as Spark column expressions.

A period is a count and a unit: ``"day"``, ``"1 week"``, ``"3 months"``,
``"quarter"``, ``"year"``, ``"6 weeks"``, ``"hour"``.  From a period this module
builds the bucket label of a time column (floor, ceiling or round) and adds or
subtracts periods with calendar rules.

Everything is plain date and timestamp-without-time-zone arithmetic, so the
results never depend on the session time zone and every expression stays inside
whole-stage code generation.  Zoned timestamps are turned into the session's
wall-clock time, handled the same way and turned back.

Buckets have a fixed origin (1970-01-01, weeks aligned to a chosen weekday), so
a multi-unit bucket such as ``"3 months"`` always means calendar quarters and a
label never depends on the range of the data.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_UNIT_ALIASES = {
    "second": "second", "seconds": "second", "sec": "second", "secs": "second", "s": "second",
    "minute": "minute", "minutes": "minute", "min": "minute", "mins": "minute",
    "hour": "hour", "hours": "hour", "h": "hour",
    "day": "day", "days": "day", "d": "day",
    "week": "week", "weeks": "week", "w": "week",
    "month": "month", "months": "month",
    "quarter": "quarter", "quarters": "quarter",
    "year": "year", "years": "year",
}

_SECONDS = {"second": 1, "minute": 60, "hour": 3600}

# Day number (days since 1970-01-01) of the first week starting on each weekday.
_WEEK_ORIGIN = {
    "thursday": 0, "friday": 1, "saturday": 2, "sunday": 3,
    "monday": 4, "tuesday": 5, "wednesday": 6,
}


@dataclass(frozen=True)
class Period:
    """``n`` units of ``unit``; unit is second, minute, hour, day, week or month."""

    n: int
    unit: str

    @property
    def is_subday(self) -> bool:
        return self.unit in _SECONDS

    @property
    def seconds(self) -> int:
        """Length in seconds of a sub-day period."""
        return self.n * _SECONDS[self.unit]


def period(spec: "str | Period") -> Period:
    """Parse a period such as ``"day"``, ``"1 week"``, ``"3 months"`` or ``"quarter"``."""
    if isinstance(spec, Period):
        return spec
    m = re.fullmatch(r"\s*(-?\d+)?\s*([A-Za-z]+)\s*", spec)
    if not m or m.group(2).lower() not in _UNIT_ALIASES:
        raise ValueError(f"not a period: {spec!r}")
    n = int(m.group(1)) if m.group(1) else 1
    unit = _UNIT_ALIASES[m.group(2).lower()]
    if unit == "quarter":
        return Period(3 * n, "month")
    if unit == "year":
        return Period(12 * n, "month")
    if n == 0:
        raise ValueError("a period must not be zero")
    return Period(n, unit)


# ---------------------------------------------------------------------------
# Partial dates: "2011", "2019-12", "2018-11-20", "2019-05-08 13"


def partial_date(text: "str | dt.date | dt.datetime") -> tuple[dt.datetime, Period]:
    """Parse a partial date into its first instant and the period it names.

    ``"2019-12"`` is all of December 2019: it starts at 2019-12-01 and names one
    month.  Full dates name one day.
    """
    if isinstance(text, dt.datetime):
        return text, Period(1, "second")
    if isinstance(text, dt.date):
        return dt.datetime(text.year, text.month, text.day), Period(1, "day")
    s = text.strip()
    patterns = [
        (r"(\d{4})", "month12"),
        (r"(\d{4})-(\d{1,2})", "month"),
        (r"(\d{4})-(\d{1,2})-(\d{1,2})", "day"),
        (r"(\d{4})-(\d{1,2})-(\d{1,2})[ T](\d{1,2})", "hour"),
        (r"(\d{4})-(\d{1,2})-(\d{1,2})[ T](\d{1,2}):(\d{2})", "minute"),
        (r"(\d{4})-(\d{1,2})-(\d{1,2})[ T](\d{1,2}):(\d{2}):(\d{2})", "second"),
    ]
    for pattern, unit in patterns:
        m = re.fullmatch(pattern, s)
        if m:
            parts = [int(g) for g in m.groups()]
            while len(parts) < 3:
                parts.append(1)
            start = dt.datetime(*parts)
            if unit == "month12":
                return start, Period(12, "month")
            return start, Period(1, unit)
    raise ValueError(f"not a partial date: {text!r}")


def _shift_python(t: dt.datetime, p: Period, k: int = 1) -> dt.datetime:
    """Calendar shift of a Python datetime, clamping month ends like Spark's add_months."""
    if p.unit == "month":
        months = t.year * 12 + (t.month - 1) + p.n * k
        year, month = divmod(months, 12)
        month += 1
        nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
        last = (nxt - dt.timedelta(days=1)).day
        return t.replace(year=year, month=month, day=min(t.day, last))
    if p.unit == "week":
        return t + dt.timedelta(days=7 * p.n * k)
    if p.unit == "day":
        return t + dt.timedelta(days=p.n * k)
    return t + dt.timedelta(seconds=p.seconds * k)


def partial_bounds(start=None, end=None) -> tuple[dt.datetime | None, dt.datetime | None]:
    """Half-open bounds ``[lo, hi)`` of a slice given as partial dates.

    A start is the first instant of the period it names; an end covers its whole
    period, so ``("2019-12", "2019-12")`` is all of December.  Omitted bounds are open.
    """
    lo = partial_date(start)[0] if start is not None else None
    hi = None
    if end is not None:
        first, p = partial_date(end)
        hi = _shift_python(first, p)
    return lo, hi


def shift_date(value, by: "str | Period", k: int = 1) -> dt.date:
    """Shift a (partial) date literal by ``k`` periods on the Python side, for bounds."""
    first, _ = partial_date(value)
    return _shift_python(first, period(by), k).date()


# ---------------------------------------------------------------------------
# Column expressions


def _is_zoned(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.TimestampType)


def _as_wall(c: Column, dtype: T.DataType) -> Column:
    """Zoned timestamps become wall-clock (no time zone) timestamps."""
    return c.cast(T.TimestampNTZType()) if _is_zoned(dtype) else c


def _from_wall(c: Column, dtype: T.DataType) -> Column:
    return c.cast(T.TimestampType()) if _is_zoned(dtype) else c


def epoch_seconds(c: Column, dtype: T.DataType = T.TimestampNTZType()) -> Column:
    """Seconds since 1970-01-01 00:00 of a date or wall-clock time, as a long.

    Built from the date and clock fields so that it holds for timestamps without
    time zone in any session zone, daylight-saving gaps included.
    """
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("long") * F.lit(86400)
    w = _as_wall(c, dtype)
    return (
        F.unix_date(w.cast(T.DateType())).cast("long") * F.lit(86400)
        + F.hour(w) * F.lit(3600)
        + F.minute(w) * F.lit(60)
        + F.floor(F.second(w)).cast("long")
    )


def _ntz_from_seconds(s: Column) -> Column:
    """Timestamp without time zone from whole seconds since the epoch."""
    days = F.floor(s / F.lit(86400)).cast("int")
    rest = (s - days.cast("long") * F.lit(86400)).cast("int")
    return F.date_from_unix_date(days).cast(T.TimestampNTZType()) + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), rest.cast("decimal(18,6)")
    )


def _floor_date(d: Column, p: Period, week_start: str) -> Column:
    if p.unit == "day":
        return d if p.n == 1 else F.date_sub(d, F.pmod(F.unix_date(d), F.lit(p.n)))
    if p.unit == "week":
        origin = _WEEK_ORIGIN[week_start.lower()]
        return F.date_sub(d, F.pmod(F.unix_date(d) - F.lit(origin), F.lit(7 * p.n)))
    if p.unit == "month":
        first = F.trunc(d, "month")
        if p.n == 1:
            return first
        index = (F.year(d) - F.lit(1970)) * F.lit(12) + F.month(d) - F.lit(1)
        return F.add_months(first, -F.pmod(index, F.lit(p.n)))
    return d


def floor_time(c: Column, by: "str | Period", dtype: T.DataType, week_start: str = "sunday") -> Column:
    """Start of the bucket holding each time; same type as the input."""
    p = period(by)
    if isinstance(dtype, T.DateType):
        return _floor_date(c, p, week_start)
    w = _as_wall(c, dtype)
    if p.is_subday:
        s = epoch_seconds(w)
        return _from_wall(_ntz_from_seconds(s - F.pmod(s, F.lit(p.seconds))), dtype)
    day = _floor_date(w.cast(T.DateType()), p, week_start)
    return _from_wall(day.cast(T.TimestampNTZType()), dtype)


def add_period(c: Column, by: "str | Period", dtype: T.DataType, k: "int | Column" = 1) -> Column:
    """Add ``k`` periods with calendar rules, keeping the input type.

    Months clamp to the month's last day (January 31 plus a month is February 28
    or 29); a timestamp keeps its time of day.
    """
    p = period(by)
    steps = k if isinstance(k, Column) else F.lit(k)
    if isinstance(dtype, T.DateType):
        if p.unit == "month":
            return F.add_months(c, (steps * F.lit(p.n)).cast("int"))
        if p.unit in ("day", "week"):
            days = p.n * (7 if p.unit == "week" else 1)
            return F.date_add(c, (steps * F.lit(days)).cast("int"))
        return F.date_add(c, F.floor(steps * F.lit(p.seconds) / F.lit(86400)).cast("int"))
    w = _as_wall(c, dtype)
    if p.unit == "month":
        day = w.cast(T.DateType())
        moved = F.add_months(day, (steps * F.lit(p.n)).cast("int")).cast(T.TimestampNTZType())
        out = moved + (w - day.cast(T.TimestampNTZType()))
    elif p.unit in ("day", "week"):
        days = p.n * (7 if p.unit == "week" else 1)
        out = w + F.make_dt_interval((steps * F.lit(days)).cast("int"))
    else:
        secs = (steps * F.lit(p.seconds)).cast("long")
        out = w + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs.cast("decimal(18,6)"))
    return _from_wall(out, dtype)


def subtract_period(c: Column, by: "str | Period", dtype: T.DataType, k: "int | Column" = 1) -> Column:
    """Subtract ``k`` periods; the mirror of :func:`add_period`."""
    steps = k if isinstance(k, Column) else F.lit(k)
    return add_period(c, by, dtype, -steps)


def ceiling_time(c: Column, by: "str | Period", dtype: T.DataType, week_start: str = "sunday") -> Column:
    """First instant of the next bucket: floor plus one period, even on a boundary."""
    return add_period(floor_time(c, by, dtype, week_start), by, dtype)


def round_time(c: Column, by: "str | Period", dtype: T.DataType, week_start: str = "sunday") -> Column:
    """The nearer bucket boundary by elapsed time; a tie goes to the later boundary."""
    lo = floor_time(c, by, dtype, week_start)
    hi = ceiling_time(c, by, dtype, week_start)
    if isinstance(dtype, T.DateType):
        before, after = F.datediff(c, lo), F.datediff(hi, c)
    else:
        before = epoch_seconds(c, dtype) - epoch_seconds(lo, dtype)
        after = epoch_seconds(hi, dtype) - epoch_seconds(c, dtype)
    return F.when(before < after, lo).otherwise(hi)


def bucket(c: Column, by: "str | Period", dtype: T.DataType, mode: str = "floor", week_start: str = "sunday") -> Column:
    """Bucket label of a time column: ``floor``, ``ceiling``, ``round`` or ``end``.

    ``end`` is the ceiling minus one day: for a calendar month, its last day.
    """
    if mode == "floor":
        return floor_time(c, by, dtype, week_start)
    if mode == "ceiling":
        return ceiling_time(c, by, dtype, week_start)
    if mode == "round":
        return round_time(c, by, dtype, week_start)
    if mode == "end":
        return subtract_period(ceiling_time(c, by, dtype, week_start), "day", dtype)
    raise ValueError(f"unknown bucket mode {mode!r}")


def steps_between(lo: Column, hi: Column, by: "str | Period", dtype: T.DataType) -> Column:
    """Whole periods from ``lo`` to ``hi``: the largest k with lo + k periods <= hi."""
    p = period(by)
    if p.unit == "month":
        lo_d = lo if isinstance(dtype, T.DateType) else _as_wall(lo, dtype).cast(T.DateType())
        hi_d = hi if isinstance(dtype, T.DateType) else _as_wall(hi, dtype).cast(T.DateType())
        months = (F.year(hi_d) - F.year(lo_d)) * 12 + F.month(hi_d) - F.month(lo_d)
        k = F.floor(months / F.lit(p.n)).cast("long")
        # step back once when the clamped k-th step overshoots hi
        return F.when(add_period(lo, p, dtype, k) > hi, k - 1).otherwise(k)
    if isinstance(dtype, T.DateType):
        days = F.datediff(hi, lo).cast("long")
        size = p.n * (7 if p.unit == "week" else 1) if not p.is_subday else None
        if size is None:
            return days * F.lit(86400 // p.seconds)
        return F.floor(days / F.lit(size)).cast("long")
    secs = epoch_seconds(hi, dtype) - epoch_seconds(lo, dtype)
    size = p.seconds if p.is_subday else 86400 * p.n * (7 if p.unit == "week" else 1)
    return F.floor(secs / F.lit(size)).cast("long")


def literal(value: "dt.date | dt.datetime", dtype: T.DataType) -> Column:
    """A date or time literal in the given column type."""
    if isinstance(dtype, T.DateType):
        return F.lit(value.date() if isinstance(value, dt.datetime) else value)
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    else:
        text = value.strftime("%Y-%m-%d 00:00:00")
    ntz = F.lit(text).cast(T.TimestampNTZType())
    return _from_wall(ntz, dtype)
