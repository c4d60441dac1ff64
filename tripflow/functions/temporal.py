"""Calendar parts, shifts and time slots as native Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions.typing import parse_decimal

# Calendar parts a time feature can ask for, with the function computing each.
TIME_PARTS = {
    "date": F.to_date,
    "year": F.year,
    "month": F.month,
    "day_of_month": F.dayofmonth,
    "day_of_week": F.dayofweek,  # Sunday = 1 ... Saturday = 7
    "hour": F.hour,
    "minute": F.minute,
    "second": F.second,
}

# Duration units and their length in seconds.
DURATION_UNITS = {"minute": 60, "hour": 3600}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_part(ts: Column | str, part: str) -> Column:
    """One calendar part of a timestamp; NULL when the timestamp is NULL."""
    if part not in TIME_PARTS:
        raise ValueError(f"unknown time part {part!r}; expected one of {sorted(TIME_PARTS)}")
    return TIME_PARTS[part](_col(ts))


def add_minutes(ts: Column | str, minutes: int) -> Column:
    """The timestamp truncated to the whole second, shifted by a signed number of minutes."""
    if isinstance(minutes, bool) or not isinstance(minutes, int):
        raise ValueError(f"minutes must be an integer, got {minutes!r}")
    return F.timestamp_add("MINUTE", F.lit(minutes), F.date_trunc("second", _col(ts)))


def check_slot_size(size_min: int) -> int:
    if isinstance(size_min, bool) or not isinstance(size_min, int) or not 0 < size_min <= 30:
        raise ValueError(f"slot size must be an integer number of minutes in 1-30, got {size_min!r}")
    return size_min


def slot_of_hour(ts: Column | str, size_min: int) -> Column:
    """Zero-based slot of the hour: minute div size. Slots restart every hour."""
    check_slot_size(size_min)
    return F.floor(F.minute(_col(ts)) / F.lit(size_min)).cast("bigint")


def slot_start(ts: Column | str, size_min: int) -> Column:
    """Start of the timestamp's slot: the hour plus its slot number times the size.

    Equal slot starts mean equal (date, hour, slot of hour), so this one value
    serves as the grouping key of a slot.
    """
    check_slot_size(size_min)
    ts = _col(ts)
    return F.timestamp_add("MINUTE", slot_of_hour(ts, size_min) * size_min, F.date_trunc("hour", ts))


def duration_in(seconds: Column | str, unit: str, is_text: bool = False) -> Column:
    """Seconds in whole ``unit``s, halves rounded away from zero, as double.

    With ``is_text`` the seconds are text read as a decimal number after
    stripping white space; unreadable text gives NULL.
    """
    if unit not in DURATION_UNITS:
        raise ValueError(f"unknown duration unit {unit!r}; expected one of {sorted(DURATION_UNITS)}")
    value = _col(seconds)
    number = parse_decimal(value) if is_text else value.try_cast("double")
    return F.round(number / F.lit(float(DURATION_UNITS[unit])), 0)
