"""Local time of epoch seconds: wall clock, hour, daypart, night flags and night seconds.

Local time is a fixed offset from UTC (``utc_offset`` seconds; UTC+8 for the city's
zone, which keeps no daylight saving). A fixed offset lets night time be computed
with whole-second integer arithmetic that stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC_PLUS_8 = 8 * 3600
DAY = 86_400
HOUR = 3_600

# Daypart labels by local hour of a trip's start.
MORNING, AFTERNOON, EVENING, NIGHT = "morning", "afternoon", "evening", "night"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_seconds(epoch, utc_offset: int = UTC_PLUS_8) -> Column:
    """Seconds since 1970-01-01 00:00 local time."""
    return _col(epoch) + F.lit(utc_offset)


def local_hour(epoch, utc_offset: int = UTC_PLUS_8) -> Column:
    """Local hour 0-23 (Python-style floor for times before 1970)."""
    return F.floor(F.pmod(local_seconds(epoch, utc_offset), F.lit(DAY)) / HOUR).cast("int")


def local_timestamp(epoch, utc_offset: int = UTC_PLUS_8) -> Column:
    """Local wall-clock time as ``timestamp_ntz``."""
    return F.timestamp_add("SECOND", local_seconds(epoch, utc_offset),
                           F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def format_local(epoch, utc_offset: int = UTC_PLUS_8) -> Column:
    """Local time as 'yyyy-MM-dd HH:mm:ss'; null stays null."""
    return F.date_format(local_timestamp(epoch, utc_offset), "yyyy-MM-dd HH:mm:ss")


def daypart(hour) -> Column:
    """Daypart of a local hour: morning 5-11, afternoon 12-17, evening 18-21, night 22-4."""
    h = _col(hour)
    return (F.when(h.between(5, 11), MORNING)
            .when(h.between(12, 17), AFTERNOON)
            .when(h.between(18, 21), EVENING)
            .when(h.isNotNull(), NIGHT))


def is_fatigue_night(hour) -> Column:
    """Night as the fatigue rules define it: 23:00 up to 05:00."""
    h = _col(hour)
    return (h >= 23) | (h < 5)


def _night_hours_before(n: Column) -> Column:
    """Number of integers m in [0, n) with (m mod 24) < 6, for n >= 0.

    Hours are shifted by one so that local hours 23, 0, 1, 2, 3, 4 map to 0-5.
    """
    return F.floor(n / 24) * 6 + F.least(F.pmod(n, F.lit(24)), F.lit(6))


def stepped_night_seconds(begin, end, utc_offset: int = UTC_PLUS_8) -> Column:
    """Night seconds counted in hourly steps from the trip's start, in closed form.

    Steps visit c = b, b + 3600, ... while c <= e. A step whose local hour is 23 or
    below 5 adds min(e, start of the next local hour) - c. The step never moves to the
    full hour, so partial hours are undercounted; this is the documented count. With
    r = seconds past the hour at b, every step but the last adds 3600 - r, and the last
    adds min(e - c_last, 3600 - r). e < b adds 0.
    """
    b, e = _col(begin), _col(end)
    lb = local_seconds(b, utc_offset)
    r = F.pmod(lb, F.lit(HOUR))
    h0 = F.floor(F.pmod(lb, F.lit(DAY)) / HOUR)  # local hour of b
    k = F.floor((e - b) / HOUR)  # index of the last step
    full = _night_hours_before(h0 + k + 1) - _night_hours_before(h0 + 1)
    last_is_night = F.pmod(h0 + k + 1, F.lit(24)) < 6
    last = F.when(last_is_night, F.least(e - (b + k * HOUR), F.lit(HOUR) - r)).otherwise(0)
    total = full * (F.lit(HOUR) - r) + last
    return F.when(e >= b, total).otherwise(F.lit(0)).cast("long")


def _night_prefix(t: Column) -> Column:
    """Night seconds (23:00-05:00 local) between a fixed origin and local second t."""
    s = t + HOUR  # 23:00 becomes midnight, 05:00 becomes 06:00
    return F.floor(s / DAY) * (6 * HOUR) + F.least(F.pmod(s, F.lit(DAY)), F.lit(6 * HOUR))


def exact_night_seconds(begin, end, utc_offset: int = UTC_PLUS_8) -> Column:
    """Seconds of [b, e] whose local time lies in 23:00-05:00; e < b gives 0."""
    b, e = _col(begin), _col(end)
    n = _night_prefix(local_seconds(e, utc_offset)) - _night_prefix(local_seconds(b, utc_offset))
    return F.when(e >= b, n).otherwise(F.lit(0)).cast("long")


def round1(x) -> Column:
    """Round to one decimal as Python's ``round(x, 1)`` does.

    The decision uses the exact binary value: 10x is split into p + e without error
    (p = 8x + 2x, e = (8x - p) + 2x). A tie of p that is not a tie of the exact value
    is resolved by the sign of e; real ties go to even. The result is k / 10.
    """
    v = _col(x).cast("double")
    p = v * 8.0 + v * 2.0
    e = (v * 8.0 - p) + v * 2.0
    fl = F.floor(p).cast("double")
    k = (F.when((p - fl == 0.5) & (e > 0), fl + 1.0)
         .when((p - fl == 0.5) & (e < 0), fl)
         .otherwise(F.rint(p)))
    return F.when(v.isNull(), F.lit(None).cast("double")).otherwise(k / 10.0)
