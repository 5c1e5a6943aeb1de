from datetime import datetime

import pytest
from pyspark.sql import functions as F

from nacflow.plans import accounting as acct
from tests.conftest import assert_same

CASES = [
    (acct.acct_counts_by_day, acct.ACCT_COUNTS_BY_DAY_SQL, True),
    (acct.acct_counts_by_device, acct.ACCT_COUNTS_BY_DEVICE_SQL, True),
    (acct.acct_code_counts, acct.ACCT_CODE_COUNTS_SQL, False),
    (acct.acct_starts_by_hour, acct.ACCT_STARTS_BY_HOUR_SQL, False),
    (acct.acct_recent, acct.ACCT_RECENT_SQL, False),
    (acct.acct_stops_today, acct.ACCT_STOPS_TODAY_SQL, True),
    (acct.accounting_week_latest, acct.ACCOUNTING_WEEK_LATEST_SQL, True),
    (acct.acct_sessions, acct.ACCT_SESSIONS_SQL, False),
    (acct.acct_sessions_active, acct.ACCT_SESSIONS_ACTIVE_SQL, True),
    (acct.acct_session_states, acct.ACCT_SESSION_STATES_SQL, False),
    (acct.acct_sessions_documented, acct.ACCT_SESSIONS_DOCUMENTED_SQL, False),
    (acct.acct_session_trace, acct.ACCT_SESSION_TRACE_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, root, duck, job, sql, ordered):
    assert_same(job(spark, root), duck, sql, ordered=ordered)


def _acct_rows(spark, rows):
    from nacflow.schemas import RADIUS_ACCOUNTING
    full = []
    for r in rows:
        d = dict.fromkeys(RADIUS_ACCOUNTING.fieldNames())
        d.update(r)
        full.append(tuple(d[f] for f in RADIUS_ACCOUNTING.fieldNames()))
    return spark.createDataFrame(full, RADIUS_ACCOUNTING)


def test_session_states_hand_made(spark):
    t = datetime(2026, 11, 30, 12, 0)
    old = datetime(2026, 11, 20, 12, 0)
    # made-up accounting records for the test
    df = _acct_rows(spark, [
        # start -> interim -> stop: max code is 3002, so the max-code rule says interim
        dict(id=1, timestamp=t, acct_session_id="a", acct_status_type="Start", syslog_message_code=3000),
        dict(id=2, timestamp=t, acct_session_id="a", acct_status_type="Interim-Update", syslog_message_code=3002),
        dict(id=3, timestamp=t, acct_session_id="a", acct_status_type="Stop", syslog_message_code=3001, acct_session_time=60),
        dict(id=4, timestamp=old, acct_session_id="b", acct_status_type="Start", syslog_message_code=3000),
        dict(id=5, timestamp=t, acct_session_id="c", acct_status_type="Stop", syslog_message_code=3001),
        dict(id=6, timestamp=t, acct_session_id=None, acct_status_type="Accounting-On", syslog_message_code=3003),
    ])
    got = {r["acct_session_id"]: r for r in acct.session_summary(df).collect()}
    assert set(got) == {"a", "b", "c"}
    assert got["a"]["state"] == "interim" and got["a"]["num"] == 3 and got["a"]["time"] == 60
    assert got["b"]["state"] == "ghosted" and got["b"]["time"] == 0
    assert got["c"]["state"] == "stopped"
    doc = {r["acct_session_id"]: r["state"] for r in acct.documented_session_states(df).collect()}
    assert doc == {"a": "stopped", "b": "stale", "c": "stopped"}


def test_counts_laws(spark, root):
    out = acct.acct_counts_by_day(spark, root)
    bad = out.filter(F.col("total") < F.col("starts") + F.col("stops") + F.col("interims")).count()
    assert bad == 0
