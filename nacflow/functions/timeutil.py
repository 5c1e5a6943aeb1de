"""Time helpers: the report clock, windows before it, and truncation.

Reports never read the wall clock; they take ``as_of`` so that a rerun gives
the same answer.  Cut-offs are computed once as literals, which lets the
filter reach the Parquet scan as a pushed predicate.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

AS_OF = "2026-12-01 00:00:00"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ts(value: str | datetime) -> datetime:
    if isinstance(value, datetime):
        return value
    return datetime.fromisoformat(value)


def ntz(value: str | datetime) -> Column:
    """A ``timestamp_ntz`` literal."""
    return F.lit(parse_ts(value).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def utc_ts(value: str | datetime) -> Column:
    """A zoned ``timestamp`` literal for a UTC wall time."""
    return F.to_utc_timestamp(F.lit(parse_ts(value).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz"), "UTC")


def before(as_of: str | datetime, **span) -> datetime:
    return parse_ts(as_of) - timedelta(**span)


def within_last(ts, as_of: str | datetime, **span) -> Column:
    """Strictly later than ``as_of`` minus the span (e.g. ``hours=1``)."""
    return _col(ts) > ntz(before(as_of, **span))


def on_day(ts, day: str) -> Column:
    """Half-open range covering one calendar day (prunes and pushes down)."""
    start = parse_ts(day)
    return (_col(ts) >= ntz(start)) & (_col(ts) < ntz(start + timedelta(days=1)))


def cut_seconds(ts) -> Column:
    """Drop fractional seconds of a ``timestamp_ntz``; stays ``timestamp_ntz``."""
    return F.date_trunc("second", _col(ts)).cast("timestamp_ntz")


def cut_seconds_tz(ts) -> Column:
    """Drop fractional seconds of a zoned ``timestamp``."""
    return F.timestamp_seconds(F.floor(F.unix_micros(_col(ts)) / 1_000_000))


def hour_ntz(ts) -> Column:
    return F.date_trunc("hour", _col(ts)).cast("timestamp_ntz")


def hour_tz(ts) -> Column:
    """UTC hour start of a zoned timestamp, independent of the session zone."""
    return F.timestamp_seconds(F.floor(F.unix_micros(_col(ts)) / 3_600_000_000) * 3600)


def day_of(ts) -> Column:
    """Calendar date of a ``timestamp_ntz``."""
    return F.to_date(_col(ts))


def days_before_as_of(ts, as_of: str | datetime, tz: bool = False) -> Column:
    """(as_of - ts) in days, both cut to whole seconds, rounded half-up to 2 places."""
    if tz:
        secs = F.lit(int((parse_ts(as_of) - datetime(1970, 1, 1)).total_seconds())) - F.floor(
            F.unix_micros(_col(ts)) / 1_000_000)
    else:
        secs = F.timestamp_diff("SECOND", cut_seconds(ts), ntz(as_of))
    return F.round(secs.cast("decimal(38,0)") / 86400, 2).cast("decimal(10,2)")


def recent_rows(df, ts: str, as_of: str | datetime, **span):
    """Rows strictly later than ``as_of`` minus the span.

    On a landed table partitioned by ``event_date`` the same cut-off also
    filters the partition column, so whole date folders are pruned before
    any file is opened.
    """
    cutoff = before(as_of, **span)
    out = df.filter(_col(ts) > ntz(cutoff))
    if "event_date" in df.columns:
        out = out.filter(F.col("event_date") >= F.lit(cutoff.date()))
    return out


def in_range(ts, lo: str | datetime, hi: str | datetime | None = None, inclusive_end: bool = False) -> Column:
    """``lo <= ts < hi`` (an open window when ``hi`` is None).

    ``inclusive_end`` gives SQL ``BETWEEN`` semantics, where a date-only end
    bound means midnight of that date and is itself included.
    """
    c = _col(ts)
    cond = c >= ntz(lo)
    if hi is not None:
        cond &= (c <= ntz(hi)) if inclusive_end else (c < ntz(hi))
    return cond


# Display formats of the time-bucket grains.
TIME_FORMATS = {
    "day": "yyyy-MM-dd",
    "hour": "yyyy-MM-dd HH",
    "minute": "yyyy-MM-dd HH:mm",
    "second": "yyyy-MM-dd HH:mm:ss",
    "millisecond": "yyyy-MM-dd HH:mm:ss.SSS",
}


def time_bucket(ts, grain: str = "day") -> Column:
    """Calendar date for ``day``; otherwise the ``timestamp_ntz`` truncated to the grain
    (``year``, ``quarter``, ``month``, ``week``, ``hour``, ``minute``, ``second``)."""
    if grain == "day":
        return day_of(ts)
    return F.date_trunc(grain, _col(ts)).cast("timestamp_ntz")


def format_time(ts, grain: str = "second") -> Column:
    """Text of a timestamp at a grain, e.g. ``2026-11-30 14`` for ``hour``."""
    return F.date_format(_col(ts), TIME_FORMATS[grain])
