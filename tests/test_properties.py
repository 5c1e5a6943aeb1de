"""Property tests of the MAC expressions against plain-Python statements of the rules."""

import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nacflow.functions.mac import is_random_mac, mac_well_formed, normalize_mac

ALPHABET = string.hexdigits + ":-. \tGOxz!_"


def _normalize(v):
    v = v.strip(" \t\n\r\x0b\x0c")
    return "".join(ch for ch in v if ch not in string.punctuation).upper()


def _well_formed(v):
    if v is None or len(v) not in (12, 14, 17):
        return False
    if v[0] not in string.hexdigits or v[-1] not in string.hexdigits:
        return False
    if any(ch not in string.hexdigits + ":-." for ch in v):
        return False
    return sum(ch in string.hexdigits for ch in v) == 12


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(alphabet=ALPHABET, max_size=20), min_size=50, max_size=200))
def test_mac_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = df.select("v", normalize_mac("v").alias("n"), normalize_mac(normalize_mac("v")).alias("nn"),
                    mac_well_formed("v").alias("ok"), is_random_mac(normalize_mac("v")).alias("r")).collect()
    for r in out:
        assert r["n"] == _normalize(r["v"])
        assert r["nn"] == r["n"]
        assert r["ok"] == _well_formed(r["v"])
        if len(r["n"]) >= 2:
            assert r["r"] == (r["n"][1] in "26AE")


def test_mac_grouping_forms(spark):
    from nacflow.functions.mac import format_mac
    df = spark.createDataFrame([("AABBCCDDEEFF",)], "n string")
    got = df.select(format_mac("n", "-", 2), format_mac("n", ".", 4), format_mac("n", ":", 0)).first()
    assert tuple(got) == ("AA-BB-CC-DD-EE-FF", "AABB.CCDD.EEFF", "AABBCCDDEEFF")


def test_time_helpers(spark):
    from datetime import datetime

    from nacflow.functions.timeutil import format_time, in_range, time_bucket
    df = spark.createDataFrame([(datetime(2026, 11, 30, 14, 5, 6, 789000),), (datetime(2026, 12, 1),)],
                               "ts timestamp_ntz")
    row = df.select(format_time("ts", "hour"), format_time("ts", "millisecond"),
                    time_bucket("ts", "quarter")).first()
    assert row[0] == "2026-11-30 14" and row[1] == "2026-11-30 14:05:06.789"
    assert row[2] == datetime(2026, 10, 1)
    assert df.filter(in_range("ts", "2026-11-30", "2026-12-01", inclusive_end=True)).count() == 2
    assert df.filter(in_range("ts", "2026-11-30", "2026-12-01")).count() == 1


def test_trigger_period_floor():
    import pytest

    from nacflow.streaming.feeds import apply_trigger, period_seconds
    assert period_seconds("2 minutes") == 120
    with pytest.raises(ValueError):
        apply_trigger(None, False, "1 seconds")
