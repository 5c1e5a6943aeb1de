"""String helpers used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ELLIPSIS = "⋯"  # midline horizontal ellipsis, one character


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ellipsize(c, width: int, mark: str = ELLIPSIS) -> Column:
    """Longer than ``width``: first ``width - 1`` characters plus ``mark``."""
    v = _col(c)
    return F.when(F.length(v) > width, F.concat(F.substring(v, 1, width - 1), F.lit(mark))).otherwise(v)


def drop_chars(c, count: int) -> Column:
    """Remove the first ``count`` characters; NULL when nothing remains."""
    return F.nullif(F.substring(_col(c), count + 1, 1 << 30), F.lit(""))


def dhms(seconds) -> Column:
    """Duration as ``1d 2h 3m 4s``, always with all four parts; fractions of a second are cut off."""
    s = _col(seconds).cast("bigint")
    return F.when(s.isNotNull(), F.format_string("%dd %dh %dm %ds", F.floor(s / 86400), F.floor(s % 86400 / 3600),
                                              F.floor(s % 3600 / 60), s % 60))


def percent_text(c) -> Column:
    """Whole percentage as display text, e.g. ``12%`` (NULL stays NULL)."""
    v = _col(c)
    return F.when(v.isNotNull(), F.concat(F.round(v, 0).cast("bigint").cast("string"), F.lit("%")))


def unit_text(c, unit: str = "ms", width: int = 0) -> Column:
    """Whole number with a unit, left-padded to ``width``, e.g. ``   34ms``."""
    v = _col(c)
    text = F.concat(F.round(v, 0).cast("bigint").cast("string"), F.lit(unit))
    return F.when(v.isNotNull(), F.lpad(text, width, " ") if width else text)
