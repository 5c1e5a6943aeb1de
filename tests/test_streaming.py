"""Streaming jobs on hand-made arrivals: restarts neither lose nor repeat rows."""

from datetime import datetime

from pyspark.sql import functions as F

from nacflow.schemas import RADIUS_ACCOUNTING, RADIUS_AUTHENTICATIONS
from nacflow.streaming import feeds
from nacflow.streaming.sources import table_stream


def _acct(spark, rows):
    full = []
    for r in rows:
        d = dict.fromkeys(RADIUS_ACCOUNTING.fieldNames())
        d.update(r)
        full.append(tuple(d[f] for f in RADIUS_ACCOUNTING.fieldNames()))
    return spark.createDataFrame(full, RADIUS_ACCOUNTING)


def _arrive(df, source):
    df.coalesce(1).write.mode("append").parquet(source)


def test_landing_and_counts_survive_restarts(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    t = datetime(2026, 11, 10, 12, 0)
    first = _acct(spark, [
        dict(id=1, timestamp=t, acct_session_id="s1", acct_status_type="Start", syslog_message_code=3000),
        dict(id=2, timestamp=t, acct_session_id="s1", acct_status_type="Interim-Update", syslog_message_code=3002),
        dict(id=2, timestamp=t, acct_session_id="s1", acct_status_type="Interim-Update", syslog_message_code=3002),
    ])
    # the retransmit of id 2 and a record 30 h older than the newest one arrive after a restart
    second = _acct(spark, [
        dict(id=2, timestamp=t, acct_session_id="s1", acct_status_type="Interim-Update", syslog_message_code=3002),
        dict(id=3, timestamp=datetime(2026, 11, 9, 6, 0), acct_session_id="s2", acct_status_type="Stop",
             syslog_message_code=3001),
        dict(id=4, timestamp=t, acct_session_id=None, acct_status_type="Accounting-On", syslog_message_code=3003),
    ])
    for batch in (first, second):
        _arrive(batch, src)
        stream = table_stream(spark, src, "radius_accounting")
        feeds.start_accounting_landing(stream, f"{out}/land", f"{out}/land_ckpt").awaitTermination()
        feeds.start_daily_counts(table_stream(spark, src, "radius_accounting"), f"{out}/daily",
                                 f"{out}/daily_ckpt").awaitTermination()
        feeds.start_session_summaries(table_stream(spark, src, "radius_accounting"), f"{out}/sess",
                                      f"{out}/sess_ckpt").awaitTermination()
    landed = feeds.read_landed_accounting(spark, f"{out}/land")
    assert sorted(r["id"] for r in landed.collect()) == [1, 2, 3, 4]
    daily = {r["day"].day: (r["starts"], r["interims"], r["stops"], r["others"], r["total"])
             for r in feeds.read_daily_counts(spark, f"{out}/daily").collect()}
    assert daily == {10: (1, 3, 0, 1, 5), 9: (0, 0, 1, 0, 1)}
    sess = {r["acct_session_id"]: (r["num"], r["code"], r["stopped"])
            for r in feeds.read_session_summaries(spark, f"{out}/sess").collect()}
    assert sess == {"s1": (4, 3002, False), "s2": (1, 3001, True)}


def test_failure_windows_count_late_rows(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    names = RADIUS_AUTHENTICATIONS.fieldNames()

    def row(i, ts, passed):
        d = dict.fromkeys(names)
        d.update(id=i, timestamp=ts, passed=passed, device_name="sw1")
        return tuple(d[f] for f in names)

    _arrive(spark.createDataFrame([row(1, datetime(2026, 11, 3, 0, 1), "Fail"),
                                   row(2, datetime(2026, 11, 3, 0, 4), "Pass"),
                                   row(3, datetime(2026, 11, 4, 10, 0), "Pass")], RADIUS_AUTHENTICATIONS), src)
    feeds.start_failure_windows(table_stream(spark, src, "radius_authentications"), out + "/w",
                                out + "/ckpt").awaitTermination()
    # 34 h late, inside the lateness allowance: must still be counted
    _arrive(spark.createDataFrame([row(4, datetime(2026, 11, 3, 0, 2), "Fail")], RADIUS_AUTHENTICATIONS), src)
    feeds.start_failure_windows(table_stream(spark, src, "radius_authentications"), out + "/w",
                                out + "/ckpt").awaitTermination()
    got = {(r["window_start"].day, r["window_start"].hour, r["window_start"].minute): (r["attempts"], r["failures"])
           for r in feeds.read_failure_windows(spark, out + "/w").collect()}
    assert got == {(3, 0, 0): (3, 2), (4, 10, 0): (1, 0)}


def test_new_endpoint_feed_reports_once(spark, tmp_path):
    from datetime import timezone

    from nacflow.schemas import ENDPOINTS_DATA
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    created = datetime(2026, 11, 5, 8, 0, 0, 250000, tzinfo=timezone.utc)

    def snap(i, mac, version):
        return (i, mac, created, None, None, "Unknown", 0, "false", "false", None, None, None, version)

    ouis = spark.createDataFrame([("001122", "Example Networks")], "oui string, organization string")
    for rows in ([snap(1, "00:11:22:33:44:55", 1), snap(2, "02:11:22:33:44:55", 1)],
                 [snap(3, "00:11:22:33:44:55", 2), snap(4, "A0:BB:CC:00:00:01", 1)]):
        _arrive(spark.createDataFrame(rows, ENDPOINTS_DATA), src)
        feeds.start_new_endpoint_feed(table_stream(spark, src, "endpoints_data"), ouis, out + "/feed",
                                      out + "/ckpt").awaitTermination()
    got = sorted((r["mac"], r["ieee_oui_org"], r["created"].microsecond)
                 for r in feeds.read_new_endpoint_feed(spark, out + "/feed").collect())
    assert got == [("00:11:22:33:44:55", "Example Networks", 0), ("A0:BB:CC:00:00:01", "Unknown", 0)]


def test_keyed_sink_compaction_keeps_results(spark, tmp_path):
    from nacflow.streaming.sinks import batch_writer, compact_keyed, read_keyed
    path = str(tmp_path / "keyed")
    write = batch_writer(path)
    write(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v long"), 0)
    write(spark.createDataFrame([("a", 2)], "k string, v long"), 1)
    before = sorted(map(tuple, read_keyed(spark, path, ["k"], ["k", "v"]).collect()))
    assert compact_keyed(spark, path, ["k"], ["k", "v"]) == 1
    write(spark.createDataFrame([("b", 5), ("c", 1)], "k string, v long"), 2)
    write(spark.createDataFrame([("b", 5), ("c", 1)], "k string, v long"), 2)  # replayed batch
    after = sorted(map(tuple, read_keyed(spark, path, ["k"], ["k", "v"]).collect()))
    assert before == [("a", 2), ("b", 1)]
    assert after == [("a", 2), ("b", 5), ("c", 1)]


def test_alert_feed_rebuilds_touched_periods(spark, tmp_path):
    from datetime import timezone

    from nacflow.schemas import ENDPOINTS_DATA
    from nacflow.streaming import alerts
    src, out = str(tmp_path / "src"), str(tmp_path / "out")

    def snap(i, mac, minute):
        created = datetime(2026, 11, 6, 9, minute, tzinfo=timezone.utc)
        return (i, mac, created, None, None, "Unknown", 0, "false", "false", None, None, None, 1)

    ouis = spark.createDataFrame([("001122", "Example Networks")], "oui string, organization string")
    arrivals = [[snap(1, "00:11:22:00:00:01", 1), snap(2, "00:11:22:00:00:02", 2)],
                [snap(3, "00:11:22:00:00:03", 3), snap(4, "00:11:22:00:00:04", 4), snap(5, "00:11:22:00:00:01", 1)]]
    for rows in arrivals:
        _arrive(spark.createDataFrame(rows, ENDPOINTS_DATA), src)
        alerts.start_alert_feed(table_stream(spark, src, "endpoints_data"), ouis, out + "/feed", out + "/alerts",
                                out + "/ckpt").awaitTermination()
    got = [(r["message_no"], r["title"], r["endpoint_count"]) for r in alerts.read_alerts(spark, out + "/alerts").collect()]
    assert got == [(1, "New Endpoints: 4", 4)]


def test_failure_windows_batch_matches_sql(spark, root, duck):
    from tests.conftest import assert_same
    auths = spark.read.parquet(f"{root}/radius_authentications.parquet")
    assert_same(feeds.failure_windows_batch(auths), duck, """
        SELECT time_bucket(INTERVAL 5 MINUTE, timestamp) AS window_start,
               time_bucket(INTERVAL 5 MINUTE, timestamp) + INTERVAL 5 MINUTE AS window_end,
               device_name, count(*) AS attempts, count(*) FILTER (WHERE passed = 'Fail') AS failures
        FROM radius_authentications GROUP BY 1, 2, 3""")
