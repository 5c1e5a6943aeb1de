"""RADIUS accounting reports: recent events, daily and per-device message
counts, session summaries and states, traces, stops and starts.

Message codes: 3000 Start, 3001 Stop, 3002 Interim-Update, 3003
Accounting-On, 3004 Accounting-Off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nacflow.functions.numeric import ratio_half_up
from nacflow.functions.timeutil import AS_OF, before, hour_ntz, ntz, on_day, recent_rows, time_bucket
from nacflow.operators.lookup import bounded_broadcast
from nacflow.operators.relational import top_k
from nacflow.sources.tables import load_table

# Accounting message codes and their status names.
STATUS_BY_CODE = {
    3000: "Start",
    3001: "Stop",
    3002: "Interim-Update",
    3003: "Accounting-On",
    3004: "Accounting-Off",
}
START, STOP, INTERIM, ACCT_ON, ACCT_OFF = 3000, 3001, 3002, 3003, 3004


def accounting(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "radius_accounting")


# ---------------------------------------------------------------- counts

def message_counts(df: DataFrame, keys: list) -> DataFrame:
    """Starts, stops, interims, ratios, others (code > 3002) and total per key."""
    status = F.col("acct_status_type")
    agg = df.groupBy(*keys).agg(
        F.count_if(status == "Start").alias("starts"),
        F.count_if(status == "Stop").alias("stops"),
        F.count_if(status == "Interim-Update").alias("interims"),
        F.count_if(F.col("syslog_message_code") > INTERIM).alias("others"),
        F.count(F.lit(1)).alias("total"),
    )
    return agg.select(
        *keys, "starts", "stops",
        ratio_half_up("stops", "starts").alias("stop_to_start"),
        "interims",
        ratio_half_up("interims", "total").alias("interim_to_total"),
        "others", "total",
    )


def counts_by_time(df: DataFrame, grain: str = "day") -> DataFrame:
    """Message counts per calendar day (or hour/minute bucket), in time order."""
    return message_counts(df.withColumn(grain, time_bucket("timestamp", grain)), [grain]).orderBy(grain)


def acct_counts_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Starts, stops, interims, other messages and their ratios per calendar day."""
    return counts_by_time(accounting(spark, root), "day")


ACCT_COUNTS_BY_DAY_SQL = """
SELECT CAST(timestamp AS DATE) AS day,
       count(*) FILTER (WHERE acct_status_type = 'Start') AS starts,
       count(*) FILTER (WHERE acct_status_type = 'Stop') AS stops,
       CAST(CASE WHEN count(*) FILTER (WHERE acct_status_type = 'Start') = 0 THEN 0
            ELSE ((200 * count(*) FILTER (WHERE acct_status_type = 'Stop')
                   + count(*) FILTER (WHERE acct_status_type = 'Start'))
                  // (2 * count(*) FILTER (WHERE acct_status_type = 'Start'))) / 100.0 END
            AS DECIMAL(10,2)) AS stop_to_start,
       count(*) FILTER (WHERE acct_status_type = 'Interim-Update') AS interims,
       CAST(((200 * count(*) FILTER (WHERE acct_status_type = 'Interim-Update') + count(*))
             // (2 * count(*))) / 100.0 AS DECIMAL(10,2)) AS interim_to_total,
       count(*) FILTER (WHERE syslog_message_code > 3002) AS others,
       count(*) AS total
FROM radius_accounting
GROUP BY 1
ORDER BY 1
"""


def counts_by_device(df: DataFrame, as_of=AS_OF, days: int = 30) -> DataFrame:
    recent = recent_rows(df, "timestamp", as_of, days=days)
    return message_counts(recent, ["nas_ip_address", "device_name"]).orderBy(
        F.col("starts").desc(), "nas_ip_address", "device_name")


def acct_counts_by_device(spark: SparkSession, root: str) -> DataFrame:
    """Message counts and ratios per network device over the last 30 days, busiest first."""
    return counts_by_device(accounting(spark, root))


ACCT_COUNTS_BY_DEVICE_SQL = """
WITH c AS (
  SELECT nas_ip_address, device_name,
         count(*) FILTER (WHERE acct_status_type = 'Start') AS starts,
         count(*) FILTER (WHERE acct_status_type = 'Stop') AS stops,
         count(*) FILTER (WHERE acct_status_type = 'Interim-Update') AS interims,
         count(*) FILTER (WHERE syslog_message_code > 3002) AS others,
         count(*) AS total
  FROM radius_accounting
  WHERE timestamp > TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 30 DAY
  GROUP BY 1, 2)
SELECT nas_ip_address, device_name, starts, stops,
       CAST(CASE WHEN starts = 0 THEN 0 ELSE ((200 * stops + starts) // (2 * starts)) / 100.0 END
            AS DECIMAL(10,2)) AS stop_to_start,
       interims,
       CAST(((200 * interims + total) // (2 * total)) / 100.0 AS DECIMAL(10,2)) AS interim_to_total,
       others, total
FROM c ORDER BY starts DESC, nas_ip_address, device_name
"""


def code_counts(df: DataFrame) -> DataFrame:
    """Rows per message code, with the status name seen for it."""
    return df.groupBy("syslog_message_code").agg(
        F.count(F.lit(1)).alias("rows"), F.max("acct_status_type").alias("status"))


def acct_code_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per accounting message code with its status name."""
    return code_counts(accounting(spark, root))


ACCT_CODE_COUNTS_SQL = """
SELECT syslog_message_code, count(*) AS rows, max(acct_status_type) AS status
FROM radius_accounting GROUP BY 1
"""


def starts_by_hour(df: DataFrame) -> DataFrame:
    return (df.filter(F.col("acct_status_type") == "Start")
            .groupBy(hour_ntz("timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("starts")))


def acct_starts_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Session starts per hour."""
    return starts_by_hour(accounting(spark, root))


ACCT_STARTS_BY_HOUR_SQL = """
SELECT date_trunc('hour', timestamp) AS hour, count(*) AS starts
FROM radius_accounting WHERE acct_status_type = 'Start' GROUP BY 1
"""

# ---------------------------------------------------------------- listings


def recent_events(df: DataFrame, as_of=AS_OF, hours: int = 1) -> DataFrame:
    """Events of the last ``hours`` with duration, traffic and termination cause."""
    return (recent_rows(df, "timestamp", as_of, hours=hours)
            .select("id", "timestamp", "acct_session_id",
                    F.col("acct_status_type").alias("status"),
                    F.col("acct_session_time").alias("session_time"),
                    F.col("acct_input_octets").alias("input_octets"),
                    F.col("acct_output_octets").alias("output_octets"),
                    F.col("acct_input_packets").alias("input_packets"),
                    F.col("acct_output_packets").alias("output_packets"),
                    F.col("acct_terminate_cause").alias("termination"),
                    F.col("calling_station_id").alias("mac"),
                    "username", "device_name")
            .orderBy("timestamp", "id"))


def acct_recent(spark: SparkSession, root: str) -> DataFrame:
    """Accounting events of the last hour with duration, traffic and termination cause, oldest first."""
    return recent_events(accounting(spark, root))


ACCT_RECENT_SQL = """
SELECT id, timestamp, acct_session_id, acct_status_type AS status, acct_session_time AS session_time,
       acct_input_octets AS input_octets, acct_output_octets AS output_octets,
       acct_input_packets AS input_packets, acct_output_packets AS output_packets,
       acct_terminate_cause AS termination, calling_station_id AS mac, username, device_name
FROM radius_accounting
WHERE timestamp > TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 1 HOUR
ORDER BY timestamp, id
"""


def latest_stops(df: DataFrame, day: str, n: int = 10) -> DataFrame:
    """The ``n`` latest Stop events of one calendar day."""
    stops = df.filter((F.col("syslog_message_code") == STOP) & on_day("timestamp", day))
    return top_k(stops, [F.col("timestamp").desc(), F.col("id").desc()], n).select(
        "timestamp", "acct_session_id", F.col("calling_station_id").alias("mac"), "username",
        "device_name", F.col("acct_session_time").alias("session_time"),
        F.col("acct_terminate_cause").alias("termination"))


def acct_stops_today(spark: SparkSession, root: str) -> DataFrame:
    """The ten latest session stops of the report's current day."""
    return latest_stops(accounting(spark, root), "2026-11-30")


ACCT_STOPS_TODAY_SQL = """
SELECT timestamp, acct_session_id, calling_station_id AS mac, username, device_name,
       acct_session_time AS session_time, acct_terminate_cause AS termination
FROM radius_accounting
WHERE syslog_message_code = 3001 AND CAST(timestamp AS DATE) = DATE '2026-11-30'
ORDER BY timestamp DESC, id DESC LIMIT 10
"""


def latest_records(df: DataFrame, as_of=AS_OF, days: int = 7, n: int = 10) -> DataFrame:
    """The ``n`` most recent records of the last ``days``, all columns."""
    recent = recent_rows(df, "timestamp", as_of, days=days)
    return top_k(recent, [F.col("timestamp").desc(), F.col("id").desc()], n)


def accounting_week_latest(spark: SparkSession, root: str) -> DataFrame:
    """The ten most recent accounting records of the last week, all columns."""
    return latest_records(accounting(spark, root))


ACCOUNTING_WEEK_LATEST_SQL = """
SELECT * FROM radius_accounting
WHERE timestamp > TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 7 DAY
ORDER BY timestamp DESC, id DESC LIMIT 10
"""

# ---------------------------------------------------------------- sessions


def _session_state(code, updated, as_of) -> F.Column:
    """First match: stopped (max code 3001), ghosted (idle over a day),
    interim (max code 3002), else started."""
    return (F.when(code == STOP, "stopped")
            .when(updated < ntz(before(as_of, days=1)), "ghosted")
            .when(code == INTERIM, "interim")
            .otherwise("started"))


def session_summary(df: DataFrame, as_of=AS_OF) -> DataFrame:
    """One row per acct_session_id (NULL is one group), ignoring On/Off messages.

    The state follows the max-code rule: since 3002 > 3001, a session with both
    a Stop and an Interim reads as interim (see ``documented_session_states``
    for the rule that honours any Stop).
    """
    s = df.filter(~F.col("syslog_message_code").isin(ACCT_ON, ACCT_OFF)).groupBy(
        "acct_session_id").agg(
        F.min("timestamp").alias("started"),
        F.max("timestamp").alias("updated"),
        F.max("syslog_message_code").alias("code"),
        F.count(F.lit(1)).alias("num"),
        F.coalesce(F.max("acct_session_time"), F.lit(0).cast("bigint")).alias("time"),
        F.max("calling_station_id").alias("mac"),
        F.max("username").alias("username"),
        F.max("acct_terminate_cause").alias("termination"),
        F.max("device_name").alias("device_name"),
        F.max("response_time").alias("resp_ms"),
    )
    return s.select("acct_session_id", _session_state(F.col("code"), F.col("updated"), as_of).alias("state"),
                    "started", "updated", "code", "num", "time", "mac", "username", "termination",
                    "device_name", "resp_ms")


def acct_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Every session summarized with first/last time, event count, duration and max-code state."""
    return session_summary(accounting(spark, root))


_SESSIONS_SQL = """
  SELECT acct_session_id, min(timestamp) AS started, max(timestamp) AS updated,
         max(syslog_message_code) AS code, count(*) AS num,
         coalesce(max(acct_session_time), 0) AS time, max(calling_station_id) AS mac,
         max(username) AS username, max(acct_terminate_cause) AS termination,
         max(device_name) AS device_name, max(response_time) AS resp_ms
  FROM radius_accounting WHERE syslog_message_code NOT IN (3003, 3004)
  GROUP BY acct_session_id
"""
_STATE_SQL = """CASE WHEN code = 3001 THEN 'stopped'
       WHEN updated < TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 1 DAY THEN 'ghosted'
       WHEN code = 3002 THEN 'interim' ELSE 'started' END"""

ACCT_SESSIONS_SQL = f"""
WITH s AS ({_SESSIONS_SQL})
SELECT acct_session_id, {_STATE_SQL} AS state, started, updated, code, num, time, mac, username,
       termination, device_name, resp_ms
FROM s
"""


def active_sessions(df: DataFrame, as_of=AS_OF, n: int = 50) -> DataFrame:
    """The ``n`` most recently started sessions whose max code is not Stop."""
    s = session_summary(df, as_of).filter(
        (F.col("code") != STOP) & F.col("acct_session_id").isNotNull())
    return top_k(s, [F.col("started").desc(), F.col("acct_session_id")], n)


def acct_sessions_active(spark: SparkSession, root: str) -> DataFrame:
    """The 50 most recently started sessions that have not stopped."""
    return active_sessions(accounting(spark, root))


ACCT_SESSIONS_ACTIVE_SQL = f"""
WITH s AS ({_SESSIONS_SQL})
SELECT acct_session_id, {_STATE_SQL} AS state, started, updated, code, num, time, mac, username,
       termination, device_name, resp_ms
FROM s WHERE code <> 3001 AND acct_session_id IS NOT NULL
ORDER BY started DESC, acct_session_id LIMIT 50
"""


def recent_session_states(df: DataFrame, as_of=AS_OF, span_days: int = 4, expire_days: int = 5,
                          live_only: bool = True) -> DataFrame:
    """Sessions seen in the last ``span_days`` with stopped/expired/ghosted/
    interim/started/unknown state; ``live_only`` keeps ghosted, interim, started."""
    recent = recent_rows(df, "timestamp", as_of, days=span_days).filter(
        (F.col("syslog_message_code") < ACCT_ON) & F.col("acct_session_id").isNotNull())
    s = recent.groupBy("acct_session_id").agg(
        F.count(F.lit(1)).alias("logs"),
        F.min("timestamp").alias("started"),
        F.max("timestamp").alias("updated"),
        F.max("syslog_message_code").alias("code_max"),
        F.coalesce(F.max("acct_session_time"), F.lit(0).cast("bigint")).alias("session_time"),
        F.max("calling_station_id").alias("mac"),
    )
    state = (F.when(F.col("code_max") == STOP, "stopped")
             .when(F.col("updated") < ntz(before(as_of, days=expire_days)), "expired")
             .when(F.col("updated") < ntz(before(as_of, days=1)), "ghosted")
             .when(F.col("code_max") == INTERIM, "interim")
             .when(F.col("code_max") == START, "started")
             .otherwise("unknown"))
    out = s.select("acct_session_id", "logs", state.alias("state"), "started", "updated",
                   "code_max", "session_time", "mac")
    if live_only:
        out = out.filter(F.col("state").isin("ghosted", "interim", "started"))
    return out.orderBy(F.col("updated").desc(), "acct_session_id")


def acct_session_states(spark: SparkSession, root: str) -> DataFrame:
    """Live sessions of the last four days (ghosted, interim, started), latest update first."""
    return recent_session_states(accounting(spark, root))


ACCT_SESSION_STATES_SQL = """
WITH s AS (
  SELECT acct_session_id, count(*) AS logs, min(timestamp) AS started, max(timestamp) AS updated,
         max(syslog_message_code) AS code_max, coalesce(max(acct_session_time), 0) AS session_time,
         max(calling_station_id) AS mac
  FROM radius_accounting
  WHERE timestamp > TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 4 DAY
    AND syslog_message_code < 3003 AND acct_session_id IS NOT NULL
  GROUP BY acct_session_id),
t AS (
  SELECT *, CASE WHEN code_max = 3001 THEN 'stopped'
                 WHEN updated < TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 5 DAY THEN 'expired'
                 WHEN updated < TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 1 DAY THEN 'ghosted'
                 WHEN code_max = 3002 THEN 'interim'
                 WHEN code_max = 3000 THEN 'started' ELSE 'unknown' END AS state
  FROM s)
SELECT acct_session_id, logs, state, started, updated, code_max, session_time, mac
FROM t WHERE state IN ('ghosted', 'interim', 'started')
"""


def documented_session_states(df: DataFrame, as_of=AS_OF, active_days: int = 5) -> DataFrame:
    """Stopped if any Stop; active with a Start, no Stop and a recent update; else stale."""
    s = (df.filter(~F.col("syslog_message_code").isin(ACCT_ON, ACCT_OFF)
                   & F.col("acct_session_id").isNotNull())
         .groupBy("acct_session_id").agg(
             F.min("timestamp").alias("started"),
             F.max("timestamp").alias("updated"),
             F.count(F.lit(1)).alias("num"),
             F.bool_or(F.col("syslog_message_code") == STOP).alias("_stop"),
             F.bool_or(F.col("syslog_message_code") == START).alias("_start")))
    state = (F.when(F.col("_stop"), "stopped")
             .when(F.col("_start") & (F.col("updated") >= ntz(before(as_of, days=active_days))), "active")
             .otherwise("stale"))
    return s.select("acct_session_id", state.alias("state"), "started", "updated", "num")


def acct_sessions_documented(spark: SparkSession, root: str) -> DataFrame:
    """Sessions classified by the documented rule: stopped, active or stale."""
    return documented_session_states(accounting(spark, root))


ACCT_SESSIONS_DOCUMENTED_SQL = """
SELECT acct_session_id,
       CASE WHEN bool_or(syslog_message_code = 3001) THEN 'stopped'
            WHEN bool_or(syslog_message_code = 3000)
                 AND max(timestamp) >= TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 5 DAY THEN 'active'
            ELSE 'stale' END AS state,
       min(timestamp) AS started, max(timestamp) AS updated, count(*) AS num
FROM radius_accounting
WHERE syslog_message_code NOT IN (3003, 3004) AND acct_session_id IS NOT NULL
GROUP BY acct_session_id
"""


def session_trace(df: DataFrame, session_ids: DataFrame, as_of=AS_OF, n: int = 50) -> DataFrame:
    """First ``n`` events of the given session(s) with a per-event state."""
    rows = df.join(bounded_broadcast(session_ids.select("acct_session_id")), "acct_session_id", "left_semi")
    code = F.col("syslog_message_code")
    state = (F.when(code == STOP, "stopped").when(code == INTERIM, "interim")
             .when(code == START, "started")
             .when(F.col("timestamp") < ntz(before(as_of, days=1)), "ghosted")
             .otherwise("started"))
    first = top_k(rows, [F.col("timestamp"), F.col("id")], n)
    return first.select(
        "acct_session_id", state.alias("state"), "timestamp", code.alias("msg_code"),
        F.col("acct_status_type").alias("status_type"), F.col("acct_session_time").alias("session_time"),
        F.col("acct_terminate_cause").alias("termination"),
        F.coalesce(F.col("acct_session_time"), F.lit(0).cast("bigint")).alias("duration"),
        F.col("calling_station_id").alias("mac"), "username", F.col("device_name").alias("device"),
        F.col("response_time").alias("resp_ms"))


def first_session_id(df: DataFrame) -> DataFrame:
    """One-row frame: the session of the lowest-id row that names a session."""
    return (df.filter(F.col("acct_session_id").isNotNull())
            .agg(F.min_by("acct_session_id", "id").alias("acct_session_id")))


def acct_session_trace(spark: SparkSession, root: str) -> DataFrame:
    """The first 50 events of the session named by the lowest-id record, with a state per event."""
    df = accounting(spark, root)
    return session_trace(df, first_session_id(df))


ACCT_SESSION_TRACE_SQL = """
WITH sel AS (SELECT arg_min(acct_session_id, id) AS sid FROM radius_accounting
             WHERE acct_session_id IS NOT NULL)
SELECT acct_session_id,
       CASE WHEN syslog_message_code = 3001 THEN 'stopped' WHEN syslog_message_code = 3002 THEN 'interim'
            WHEN syslog_message_code = 3000 THEN 'started'
            WHEN timestamp < TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 1 DAY THEN 'ghosted'
            ELSE 'started' END AS state,
       timestamp, syslog_message_code AS msg_code, acct_status_type AS status_type,
       acct_session_time AS session_time, acct_terminate_cause AS termination,
       coalesce(acct_session_time, 0) AS duration, calling_station_id AS mac, username,
       device_name AS device, response_time AS resp_ms
FROM radius_accounting WHERE acct_session_id = (SELECT sid FROM sel)
ORDER BY timestamp, id LIMIT 50
"""
