"""MAC address expressions.

A MAC arrives in many spellings (``aa-bb-..``, ``aabb.ccdd.eeff``, lower
case, padded, junk).  These expressions normalize and classify it with
built-in string functions so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII punctuation: !"#$%&'()*+,-./ :;<=>?@ [\]^_` {|}~
ASCII_PUNCTUATION = r"[!-/:-@\[-`{-~]"
# Locally administered (randomized) MACs have one of these second hex digits.
RANDOM_SECOND_DIGITS = ["2", "6", "A", "E"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ASCII whitespace: space, tab, newline, vertical tab, form feed, carriage return
WHITESPACE = " \t\n\x0b\x0c\r"


def strip_outer_whitespace(c) -> Column:
    """Trim leading and trailing ASCII whitespace (a character-set trim, no regex)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def normalize_mac(c) -> Column:
    """Trim outer whitespace, drop every ASCII punctuation mark, upper-case."""
    return F.upper(F.regexp_replace(strip_outer_whitespace(c), ASCII_PUNCTUATION, ""))


def is_hex12(c) -> Column:
    """True when a normalized value is exactly twelve hex digits."""
    return _col(c).rlike(r"^[0-9A-F]{12}\z")


def usable_mac(c) -> Column:
    """The normalized MAC when it is twelve hex digits, else NULL."""
    n = normalize_mac(c)
    return F.when(is_hex12(n), n)


def format_mac(normalized, sep: str = "-", digits: int = 2) -> Column:
    """Group a twelve-digit MAC by ``digits`` (0, 2 or 4) joined with ``sep``."""
    c = _col(normalized)
    if digits == 0:
        return c
    return F.regexp_replace(c, r"([0-9A-Fa-f]{%d})(?!\z)" % digits, "$1" + sep.replace("$", r"\$"))


def colon_mac(normalized) -> Column:
    """Canonical ``AA:BB:CC:DD:EE:FF`` form of a twelve-digit MAC."""
    return format_mac(normalized, ":", 2)


def oui_of(normalized) -> Column:
    return F.substring(_col(normalized), 1, 6)


def nic_of(normalized) -> Column:
    return F.substring(_col(normalized), 7, 6)


def is_random_mac(c) -> Column:
    """Locally administered MAC: second character 2, 6, A or E, any case.

    NULL input gives NULL; wrap in ``coalesce(..., False)`` where a flag is needed.
    """
    return F.upper(F.substring(_col(c), 2, 1)).isin(*RANDOM_SECOND_DIGITS)


def mac_well_formed(c) -> Column:
    """Structural check of a wire MAC.

    Length 12, 14 or 17; a hex digit at both ends; only hex digits and
    ``:``, ``-``, ``.``; exactly twelve hex digits.  Separator positions are
    not checked.  NULL and empty values are not well formed.
    """
    v = _col(c)
    hex_digits = F.length(F.regexp_replace(v, "[^0-9A-Fa-f]", ""))
    ok = (
        F.length(v).isin(12, 14, 17)
        & v.rlike(r"^[0-9A-Fa-f][0-9A-Fa-f:.\-]*[0-9A-Fa-f]\z")
        & (hex_digits == 12)
    )
    return F.coalesce(ok, F.lit(False))


def hex_digits_upper(c) -> Column:
    return F.upper(F.regexp_replace(_col(c), "[^0-9A-Fa-f]", ""))
