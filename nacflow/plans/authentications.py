"""RADIUS authentication reports: recent attempts, outcomes by day, policy,
network group, security group and user; failure analyses; per-device and
per-endpoint last activity; error views; paging and latency tails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nacflow.functions.mac import is_random_mac, usable_mac
from nacflow.functions.numeric import mean_half_up_whole, percent_half_up, ratio_half_up
from nacflow.functions.text import dhms, drop_chars, ellipsize, percent_text
from nacflow.functions.timeutil import AS_OF, cut_seconds, day_of, days_before_as_of, hour_ntz, ntz, recent_rows
from nacflow.operators.lookup import bounded_broadcast
from nacflow.operators.relational import (
    column_widths, histogram_medians, median_half_up, page, top_k, top_percent_with_ties,
)
from nacflow.sources.tables import load_table

PASS, FAIL = "Pass", "Fail"


def authentications(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "radius_authentications")


def _outcomes() -> list:
    return [F.count_if(F.col("passed") == PASS).alias("passed"),
            F.count_if(F.col("passed") == FAIL).alias("failed"),
            F.count(F.lit(1)).alias("total")]


def _fail_pct() -> F.Column:
    return percent_half_up("failed", F.col("passed") + F.col("failed")).alias("fail_pct")


# ---------------------------------------------------------------- listings

def recent_attempts(df: DataFrame, as_of=AS_OF, hours: int = 1) -> DataFrame:
    return (recent_rows(df, "timestamp", as_of, hours=hours)
            .select("id", "timestamp", "username", F.col("calling_station_id").alias("mac"), "passed",
                    "failure_reason", F.col("policy_set_name").alias("policy_set"),
                    F.col("authentication_method").alias("authn_method"),
                    F.col("authentication_protocol").alias("authn_protocol"),
                    F.col("authorization_rule").alias("authz_rule"),
                    F.col("authorization_profiles").alias("authz_profile"), "security_group",
                    F.col("response_time").alias("resp_ms"), "device_name")
            .orderBy("timestamp", "id"))


def auths_recent(spark: SparkSession, root: str) -> DataFrame:
    """Authentication attempts of the last hour with outcome, policy, method, rule and latency."""
    return recent_attempts(authentications(spark, root))


AUTHS_RECENT_SQL = """
SELECT id, timestamp, username, calling_station_id AS mac, passed, failure_reason,
       policy_set_name AS policy_set, authentication_method AS authn_method,
       authentication_protocol AS authn_protocol, authorization_rule AS authz_rule,
       authorization_profiles AS authz_profile, security_group, response_time AS resp_ms, device_name
FROM radius_authentications
WHERE timestamp > TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 1 HOUR
ORDER BY timestamp, id
"""


def at_locations(df: DataFrame, pattern: str = "%#DE#%", n: int = 10) -> DataFrame:
    """The ``n`` latest attempts whose location matches a LIKE pattern."""
    hits = df.filter(F.col("location").like(pattern))
    return top_k(hits, [F.col("timestamp").desc(), F.col("id").desc()], n).select(
        "id", "timestamp", "location", "username", "calling_station_id", "passed", "device_name")


def auths_by_location(spark: SparkSession, root: str) -> DataFrame:
    """The ten latest attempts at locations containing '#DE#'."""
    return at_locations(authentications(spark, root))


AUTHS_BY_LOCATION_SQL = """
SELECT id, timestamp, location, username, calling_station_id, passed, device_name
FROM radius_authentications WHERE location LIKE '%#DE#%'
ORDER BY timestamp DESC, id DESC LIMIT 10
"""


def attempts_by_user(df: DataFrame, username: str = "INVALID", n: int = 50) -> DataFrame:
    hits = df.filter(F.col("username") == username)
    return top_k(hits, [F.col("timestamp").desc(), F.col("id").desc()], n).select(
        "id", "timestamp", F.col("calling_station_id").alias("mac"), "device_name", "location",
        "nas_port_type", "failure_reason", "policy_set_name")


def auths_invalid_user(spark: SparkSession, root: str) -> DataFrame:
    """The 50 latest attempts made with the username INVALID."""
    return attempts_by_user(authentications(spark, root))


AUTHS_INVALID_USER_SQL = """
SELECT id, timestamp, calling_station_id AS mac, device_name, location, nas_port_type, failure_reason,
       policy_set_name
FROM radius_authentications WHERE username = 'INVALID'
ORDER BY timestamp DESC, id DESC LIMIT 50
"""


def auths_page(spark: SparkSession, root: str, offset: int = 100, size: int = 50) -> DataFrame:
    """One page of attempts in time order: skip ``offset`` rows, take ``size``, with positions."""
    df = authentications(spark, root).select("id", "timestamp", "username", "passed")
    out = page(df, [F.col("timestamp"), F.col("id")], offset, size)
    return out.select("position", "id", "timestamp", "username", "passed")


AUTHS_PAGE_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY timestamp, id) AS position, id, timestamp, username, passed
  FROM radius_authentications)
WHERE position > 100 AND position <= 150
"""


def slowest_percent(df: DataFrame, percent: float = 1.0) -> DataFrame:
    """The slowest ``percent`` of attempts, with every row tied at the cut."""
    return top_percent_with_ties(df.filter(F.col("response_time").isNotNull()), "response_time",
                                 percent).select("id", "timestamp", "response_time", "username",
                                                 "device_name")


def slowest_auths_top_percent(spark: SparkSession, root: str) -> DataFrame:
    """The slowest one percent of attempts, every row tied at the cut included."""
    return slowest_percent(authentications(spark, root))


SLOWEST_AUTHS_TOP_PERCENT_SQL = """
WITH v AS (SELECT * FROM radius_authentications WHERE response_time IS NOT NULL),
k AS (SELECT CAST(ceil(count(*) / 100.0) AS BIGINT) AS k FROM v),
t AS (SELECT response_time AS cut FROM v ORDER BY response_time DESC
      LIMIT 1 OFFSET (SELECT k - 1 FROM k))
SELECT id, timestamp, response_time, username, device_name FROM v
WHERE response_time >= (SELECT cut FROM t)
"""


def auth_column_widths(spark: SparkSession, root: str) -> DataFrame:
    """Longest value of every text column of the authentication log."""
    return column_widths(authentications(spark, root))


def _widths_sql() -> str:
    from nacflow.schemas import RADIUS_AUTHENTICATIONS
    from pyspark.sql.types import StringType
    cols = [f.name for f in RADIUS_AUTHENTICATIONS.fields if isinstance(f.dataType, StringType)]
    parts = [f"SELECT '{c}' AS column_name, CAST(max(length({c})) AS INTEGER) AS max_length "
             f"FROM radius_authentications" for c in cols]
    return "\nUNION ALL\n".join(parts)


COLUMN_WIDTHS_SQL = _widths_sql()

# ---------------------------------------------------------------- outcomes


def outcomes_by_day(df: DataFrame) -> DataFrame:
    """Pass/fail counts, failure percentage, exact median and max latency per day."""
    return outcomes_by(df, [], "day")


def outcomes_by(df: DataFrame, keys: list[str], grain: str | None = "day") -> DataFrame:
    """Outcomes, failure percentage, exact median and max latency by a time
    bucket (day, hour or minute) and any attempt attributes.

    One scan builds a (group, latency) histogram with outcome counts; the
    totals and the exact median both come from it in a single pipeline.
    """
    cols = list(keys)
    if grain == "day":
        df = df.withColumn("day", day_of("timestamp"))
        cols = ["day"] + cols
    elif grain:
        df = df.withColumn(grain, F.date_trunc(grain, "timestamp").cast("timestamp_ntz"))
        cols = [grain] + cols
    hist = df.groupBy(*cols, "response_time").agg(
        F.count_if(F.col("passed") == PASS).alias("p"), F.count_if(F.col("passed") == FAIL).alias("f"),
        F.count(F.lit(1)).alias("n"))
    summary = histogram_medians(hist, cols, "response_time", "n", [
        F.sum("p").alias("passed"), F.sum("f").alias("failed"), F.sum("n").alias("total"),
        F.max("response_time").alias("max_resp_ms")])
    return (summary.select(*cols, "passed", "failed", "total", _fail_pct(),
                           median_half_up().alias("median_resp_ms"), "max_resp_ms")
            .orderBy(*cols))


def auths_by_day_node(spark: SparkSession, root: str) -> DataFrame:
    """Daily outcomes and latency per policy node."""
    return outcomes_by(authentications(spark, root), ["ise_node"], "day")


AUTHS_BY_DAY_NODE_SQL = """
SELECT CAST(timestamp AS DATE) AS day, ise_node,
       count(*) FILTER (WHERE passed = 'Pass') AS passed,
       count(*) FILTER (WHERE passed = 'Fail') AS failed,
       count(*) AS total,
       CAST(CASE WHEN count(*) FILTER (WHERE passed IN ('Pass', 'Fail')) = 0 THEN NULL
            ELSE (200 * count(*) FILTER (WHERE passed = 'Fail') + count(*) FILTER (WHERE passed IN ('Pass', 'Fail')))
                 // (2 * count(*) FILTER (WHERE passed IN ('Pass', 'Fail'))) END AS INTEGER) AS fail_pct,
       CAST(floor(median(response_time) + 0.5) AS BIGINT) AS median_resp_ms,
       max(response_time) AS max_resp_ms
FROM radius_authentications GROUP BY 1, 2 ORDER BY 1, 2
"""


def auths_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily pass/fail counts, failure percentage, exact median and maximum latency."""
    return outcomes_by_day(authentications(spark, root))


AUTHS_BY_DAY_SQL = """
SELECT CAST(timestamp AS DATE) AS day,
       count(*) FILTER (WHERE passed = 'Pass') AS passed,
       count(*) FILTER (WHERE passed = 'Fail') AS failed,
       count(*) AS total,
       CAST(CASE WHEN count(*) FILTER (WHERE passed IN ('Pass', 'Fail')) = 0 THEN NULL
            ELSE (200 * count(*) FILTER (WHERE passed = 'Fail') + count(*) FILTER (WHERE passed IN ('Pass', 'Fail')))
                 // (2 * count(*) FILTER (WHERE passed IN ('Pass', 'Fail'))) END AS INTEGER) AS fail_pct,
       CAST(floor(median(response_time) + 0.5) AS BIGINT) AS median_resp_ms,
       max(response_time) AS max_resp_ms
FROM radius_authentications GROUP BY 1 ORDER BY 1
"""

POLICY_KEYS = ["policy_set_name", "access_service", "authentication_method",
               "authentication_protocol", "authorization_rule", "authorization_profiles"]


def _policy_columns() -> list:
    return [F.col("policy_set_name").alias("policy_set"), "access_service",
            F.col("authentication_method").alias("authn_method"),
            F.col("authentication_protocol").alias("authn_protocol"),
            F.coalesce(F.col("authorization_rule"), F.lit("-")).alias("authz_rule"),
            F.coalesce(F.col("authorization_profiles"), F.lit("ACCESS-REJECT")).alias("authz_profile")]


def outcomes_by_policy(df: DataFrame, as_of=AS_OF, days: int = 30) -> DataFrame:
    recent = recent_rows(df, "timestamp", as_of, days=days)
    agg = recent.groupBy(*POLICY_KEYS).agg(
        F.max("security_group").alias("security_group"),
        F.sum("response_time").alias("_rt_sum"), F.count("response_time").alias("_rt_n"),
        F.max("response_time").alias("rt_max"), *_outcomes())
    return (agg.select(*_policy_columns(), "security_group",
                       mean_half_up_whole("_rt_sum", "_rt_n").alias("rt_avg"), "rt_max",
                       "passed", "failed", "total", _fail_pct())
            .orderBy(F.col("policy_set").asc_nulls_last(), F.col("total").desc()))


def auths_by_policy(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes and latency per policy path over the last 30 days."""
    return outcomes_by_policy(authentications(spark, root))


AUTHS_BY_POLICY_SQL = """
WITH g AS (
  SELECT policy_set_name, access_service, authentication_method, authentication_protocol,
         authorization_rule, authorization_profiles, max(security_group) AS security_group,
         sum(response_time) AS rt_sum, count(response_time) AS rt_n, max(response_time) AS rt_max,
         count(*) FILTER (WHERE passed = 'Pass') AS passed, count(*) FILTER (WHERE passed = 'Fail') AS failed,
         count(*) AS total
  FROM radius_authentications
  WHERE timestamp > TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 30 DAY
  GROUP BY ALL)
SELECT policy_set_name AS policy_set, access_service, authentication_method AS authn_method,
       authentication_protocol AS authn_protocol, coalesce(authorization_rule, '-') AS authz_rule,
       coalesce(authorization_profiles, 'ACCESS-REJECT') AS authz_profile, security_group,
       CAST(CASE WHEN rt_n = 0 THEN NULL ELSE (2 * rt_sum + rt_n) // (2 * rt_n) END AS BIGINT) AS rt_avg,
       rt_max, passed, failed, total,
       CAST(CASE WHEN passed + failed = 0 THEN NULL
            ELSE (200 * failed + passed + failed) // (2 * (passed + failed)) END AS INTEGER) AS fail_pct
FROM g
"""


def device_groups(devices: DataFrame) -> DataFrame:
    """Network device groups: the distinct site names (last location segment)."""
    return devices.select(F.element_at(F.split("location", "#", -1), -1).alias("network_group")).distinct()


def outcomes_by_network(df: DataFrame, groups: DataFrame, as_of=AS_OF, days: int = 7) -> DataFrame:
    """Policy-path outcomes per device group whose name ends an attempt's location.

    Attempts are first reduced to (location, policy path) counts; each distinct
    location is expanded into its suffixes and equi-joined to the group names,
    so the suffix match runs on distinct locations, not on attempts.
    """
    recent = recent_rows(df, "timestamp", as_of, days=days)
    by_loc = recent.groupBy("location", *POLICY_KEYS).agg(
        F.max("security_group").alias("security_group"), *_outcomes())
    locs = by_loc.select("location").where(F.col("location").isNotNull()).distinct()
    # every suffix, down to the empty one (position length + 1)
    suffixes = locs.select("location", F.explode(F.sequence(F.lit(1), F.length("location") + 1)).alias("i")) \
        .select("location", F.expr("substring(location, i)").alias("network_group"))
    loc_groups = (suffixes.join(bounded_broadcast(groups), "network_group", "inner")
                  .select("location", "network_group").distinct())
    agg = by_loc.join(loc_groups, "location", "inner").groupBy("network_group", *POLICY_KEYS).agg(
        F.max("security_group").alias("security_group"),
        F.sum("passed").alias("passed"), F.sum("failed").alias("failed"), F.sum("total").alias("total"))
    return agg.select("network_group", *_policy_columns(), "security_group", "passed", "failed",
                      "total", _fail_pct())


def auths_by_network(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes per network device group (site) and policy path over the last seven days."""
    groups = device_groups(load_table(spark, root, "network_devices"))
    return outcomes_by_network(authentications(spark, root), groups)


AUTHS_BY_NETWORK_SQL = """
WITH grp AS (SELECT DISTINCT split_part(location, '#', -1) AS network_group FROM network_devices
             WHERE location IS NOT NULL),
a AS (SELECT * FROM radius_authentications
      WHERE timestamp > TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 7 DAY),
g AS (
  SELECT grp.network_group, policy_set_name, access_service, authentication_method,
         authentication_protocol, authorization_rule, authorization_profiles,
         max(security_group) AS security_group,
         count(*) FILTER (WHERE passed = 'Pass') AS passed, count(*) FILTER (WHERE passed = 'Fail') AS failed,
         count(*) AS total
  FROM a JOIN grp ON ends_with(a.location, grp.network_group)
  GROUP BY ALL)
SELECT network_group, policy_set_name AS policy_set, access_service, authentication_method AS authn_method,
       authentication_protocol AS authn_protocol, coalesce(authorization_rule, '-') AS authz_rule,
       coalesce(authorization_profiles, 'ACCESS-REJECT') AS authz_profile, security_group,
       passed, failed, total,
       CAST(CASE WHEN passed + failed = 0 THEN NULL
            ELSE (200 * failed + passed + failed) // (2 * (passed + failed)) END AS INTEGER) AS fail_pct
FROM g
"""

SUMMARY_KEYS = ["username", "calling_station_id", "identity_group", "device_name", "nas_port_id",
                "authorization_profiles", "security_group"]


def hourly_summary(df: DataFrame) -> DataFrame:
    """Pre-aggregated fact: outcomes and summed/max latency per hour and attempt attributes."""
    return df.groupBy(hour_ntz("timestamp").alias("hour"), *SUMMARY_KEYS).agg(
        F.count_if(F.col("passed") == PASS).alias("passed_count"),
        F.count_if(F.col("passed") == FAIL).alias("failed_count"),
        F.coalesce(F.sum("response_time"), F.lit(0).cast("bigint")).alias("total_response_time"),
        F.max("response_time").alias("max_response_time"))


def outcomes_by_security_group(summary: DataFrame) -> DataFrame:
    agg = summary.groupBy("security_group").agg(
        F.sum("passed_count").alias("passed"), F.sum("failed_count").alias("failed"),
        F.sum("total_response_time").alias("_rt"), F.max("max_response_time").alias("max_response_time"))
    total = F.col("passed") + F.col("failed")
    return (agg.select("security_group", "passed", "failed", total.alias("total"),
                       ratio_half_up(F.col("failed") * 100, total, 2, False).alias("failed_pct"),
                       ratio_half_up("_rt", total, 2, False, "decimal(18,2)").alias("avg_response_time"),
                       "max_response_time")
            .orderBy(F.col("security_group").asc_nulls_last()))


def auths_by_security_group(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes and latency per security group, read from the hourly summary fact."""
    return outcomes_by_security_group(hourly_summary(authentications(spark, root)))


AUTHS_BY_SECURITY_GROUP_SQL = """
WITH g AS (
  SELECT security_group, count(*) FILTER (WHERE passed = 'Pass') AS passed,
         count(*) FILTER (WHERE passed = 'Fail') AS failed,
         coalesce(sum(response_time), 0) AS rt, max(response_time) AS max_response_time
  FROM radius_authentications GROUP BY security_group)
SELECT security_group, passed, failed, passed + failed AS total,
       CAST(((20000 * failed + passed + failed) // (2 * (passed + failed))) / 100.0 AS DECIMAL(10,2)) AS failed_pct,
       CAST(((200 * rt + passed + failed) // (2 * (passed + failed))) / 100.0 AS DECIMAL(18,2)) AS avg_response_time,
       max_response_time
FROM g ORDER BY security_group NULLS LAST
"""


def passed_by_sgt(df: DataFrame, n: int = 10) -> DataFrame:
    agg = df.filter(F.col("passed") == PASS).groupBy("security_group", "calling_station_id").agg(
        F.max("framed_ip_address").alias("ipv4"), F.max("username").alias("username"),
        F.max("timestamp").alias("timestamp"))
    return top_k(agg, [F.col("security_group").asc_nulls_last(), F.col("timestamp").desc(),
                       F.col("calling_station_id").asc_nulls_first()], n)


def auths_by_sgt(spark: SparkSession, root: str) -> DataFrame:
    """Passed endpoints per security group with their latest address, user and time; first ten."""
    return passed_by_sgt(authentications(spark, root))


AUTHS_BY_SGT_SQL = """
SELECT security_group, calling_station_id, max(framed_ip_address) AS ipv4, max(username) AS username,
       max(timestamp) AS timestamp
FROM radius_authentications WHERE passed = 'Pass'
GROUP BY security_group, calling_station_id
ORDER BY security_group NULLS LAST, timestamp DESC, calling_station_id NULLS FIRST LIMIT 10
"""


def failure_reason_counts(df: DataFrame) -> DataFrame:
    return (df.filter(F.col("failure_reason").isNotNull())
            .groupBy("failure_reason", "calling_station_id", "username")
            .agg(F.count(F.lit(1)).alias("failures")))


def auth_failure_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Failures per reason, endpoint and user."""
    return failure_reason_counts(authentications(spark, root))


AUTH_FAILURE_REASONS_SQL = """
SELECT failure_reason, calling_station_id, username, count(*) AS failures
FROM radius_authentications WHERE failure_reason IS NOT NULL GROUP BY ALL
"""


def last_auth_per_user(df: DataFrame, as_of=AS_OF, days: int = 1) -> DataFrame:
    return (recent_rows(df, "timestamp", as_of, days=days)
            .groupBy("username").agg(F.max("timestamp").alias("last_auth")))


def last_auth_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Latest authentication time per username over the last day."""
    return last_auth_per_user(authentications(spark, root))


LAST_AUTH_BY_USER_SQL = """
SELECT username, max(timestamp) AS last_auth FROM radius_authentications
WHERE timestamp > TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 1 DAY GROUP BY username
"""


def outcomes_per_user(df: DataFrame, as_of=AS_OF, days: int = 1) -> DataFrame:
    return (recent_rows(df, "timestamp", as_of, days=days)
            .groupBy("username").agg(*_outcomes()))


def pass_fail_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Passed, failed and total attempts per username over the last day."""
    return outcomes_per_user(authentications(spark, root))


PASS_FAIL_BY_USER_SQL = """
SELECT username, count(*) FILTER (WHERE passed = 'Pass') AS passed,
       count(*) FILTER (WHERE passed = 'Fail') AS failed, count(*) AS total
FROM radius_authentications
WHERE timestamp > TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 1 DAY GROUP BY username
"""


def password_failure_counts(df: DataFrame) -> DataFrame:
    return (df.filter(F.col("failure_reason").contains("password"))
            .groupBy("username", "nas_port_type", "failure_reason")
            .agg(F.count(F.lit(1)).alias("total"), cut_seconds(F.max("timestamp")).alias("last_failed"))
            .orderBy(F.col("total").desc(), F.col("username").asc_nulls_last()))


def password_failures(spark: SparkSession, root: str) -> DataFrame:
    """Password-related failures per user, port type and reason with the last occurrence."""
    return password_failure_counts(authentications(spark, root))


PASSWORD_FAILURES_SQL = """
SELECT username, nas_port_type, failure_reason, count(*) AS total,
       date_trunc('second', max(timestamp)) AS last_failed
FROM radius_authentications WHERE failure_reason LIKE '%password%'
GROUP BY ALL ORDER BY total DESC, username NULLS LAST
"""


def subject_not_found_attempts(df: DataFrame, as_of=AS_OF, days: int = 30, width: int = 40) -> DataFrame:
    hits = recent_rows(df, "timestamp", as_of, days=days).filter(F.col("failure_reason").startswith("22056"))
    return hits.select("id", cut_seconds("timestamp").alias("timestamp"), "calling_station_id", "username",
                       "device_name", "policy_set_name", "access_service",
                       F.col("authentication_method").alias("auth_method"),
                       ellipsize("failure_reason", width).alias("failure_reason")).orderBy("timestamp", "id")


def subject_not_found(spark: SparkSession, root: str) -> DataFrame:
    """Attempts rejected because the subject was not found, over 30 days, reasons shortened."""
    return subject_not_found_attempts(authentications(spark, root))


SUBJECT_NOT_FOUND_SQL = """
SELECT id, date_trunc('second', timestamp) AS timestamp, calling_station_id, username, device_name,
       policy_set_name, access_service, authentication_method AS auth_method,
       CASE WHEN length(failure_reason) > 40 THEN substr(failure_reason, 1, 39) || '⋯'
            ELSE failure_reason END AS failure_reason
FROM radius_authentications
WHERE failure_reason LIKE '22056%' AND timestamp > TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 30 DAY
ORDER BY timestamp, id
"""

# ---------------------------------------------------------------- last activity


def device_last_auth(df: DataFrame, as_of=AS_OF) -> DataFrame:
    agg = df.groupBy("nas_ip_address", "device_name").agg(
        cut_seconds(F.max("timestamp")).alias("last_auth"),
        F.max("calling_station_id").alias("mac"), F.max("username").alias("username"),
        F.max("endpoint_profile").alias("endpoint_profile"), F.max("security_group").alias("sgt"),
        F.max("authentication_method").alias("auth_method"), F.max("passed").alias("passed"))
    return agg.select("nas_ip_address", "device_name", "last_auth",
                      days_before_as_of("last_auth", as_of).alias("inactive_days"),
                      "mac", "username", "endpoint_profile", "sgt", "auth_method", "passed").orderBy("last_auth")


def devices_last_auth(spark: SparkSession, root: str) -> DataFrame:
    """Per network device: last authentication, days inactive and sample attributes."""
    return device_last_auth(authentications(spark, root))


DEVICES_LAST_AUTH_SQL = """
WITH g AS (
  SELECT nas_ip_address, device_name, date_trunc('second', max(timestamp)) AS last_auth,
         max(calling_station_id) AS mac, max(username) AS username, max(endpoint_profile) AS endpoint_profile,
         max(security_group) AS sgt, max(authentication_method) AS auth_method, max(passed) AS passed
  FROM radius_authentications GROUP BY ALL)
SELECT nas_ip_address, device_name, last_auth,
       CAST(((200 * date_diff('second', last_auth, TIMESTAMP '2026-12-01 00:00:00') + 86400) // (2 * 86400)) / 100.0
            AS DECIMAL(10,2)) AS inactive_days,
       mac, username, endpoint_profile, sgt, auth_method, passed
FROM g ORDER BY last_auth
"""


def endpoint_last_auth(df: DataFrame) -> DataFrame:
    agg = df.groupBy("calling_station_id").agg(
        cut_seconds(F.max("timestamp")).alias("last_auth"),
        F.max("location").alias("location"), F.max("username").alias("username"),
        F.max("endpoint_profile").alias("endpoint_profile"), F.max("security_group").alias("sgt"),
        F.max("device_name").alias("device_name"), F.max("framed_ip_address").alias("ipv4"),
        F.max("passed").alias("passed"))
    return agg.select(F.col("calling_station_id").alias("mac"),
                      F.coalesce(is_random_mac("calling_station_id"), F.lit(False)).alias("random"),
                      "last_auth", "location", "username", "endpoint_profile", "sgt", "device_name",
                      "ipv4", "passed").orderBy("last_auth")


def endpoints_last_auth(spark: SparkSession, root: str) -> DataFrame:
    """Per endpoint MAC: last authentication, random flag and sample attributes."""
    return endpoint_last_auth(authentications(spark, root))


ENDPOINTS_LAST_AUTH_SQL = """
SELECT calling_station_id AS mac,
       coalesce(upper(substr(calling_station_id, 2, 1)) IN ('2', '6', 'A', 'E'), false) AS random,
       date_trunc('second', max(timestamp)) AS last_auth, max(location) AS location,
       max(username) AS username, max(endpoint_profile) AS endpoint_profile, max(security_group) AS sgt,
       max(device_name) AS device_name, max(framed_ip_address) AS ipv4, max(passed) AS passed
FROM radius_authentications GROUP BY calling_station_id ORDER BY last_auth
"""


def assets_idle(auths: DataFrame, min_idle_days: int = 7, as_of=AS_OF) -> DataFrame:
    """Network devices and endpoints without an authentication in the last ``min_idle_days``, as display text."""
    asset = F.explode(F.array(
        F.struct(F.lit("device").alias("kind"), F.col("device_name").alias("asset"), F.col("nas_ip_address").alias("address")),
        F.struct(F.lit("endpoint").alias("kind"), F.col("calling_station_id").alias("asset"), F.lit("").alias("address"))))
    last = (auths.select("timestamp", "passed", asset.alias("a")).where("a.kind = 'device' or a.asset is not null")
            .groupBy("a.kind", "a.asset", "a.address")
            .agg(F.max("timestamp").alias("last"), F.count_if(F.col("passed") == FAIL).alias("failed"), F.count("*").alias("n")))
    now = ntz(as_of)
    shown = cut_seconds("last")
    return last.where(F.col("last") < now - F.expr(f"interval {int(min_idle_days)} days")).select(
        "kind", "asset", "address", F.date_format(shown, "yyyy-MM-dd HH:mm:ss").alias("last_auth"),
        dhms(F.timestamp_diff("SECOND", shown, now)).alias("idle_for"),
        percent_text(percent_half_up("failed", "n")).alias("failed"))


def idle_assets(spark: SparkSession, root: str) -> DataFrame:
    """Devices and endpoints idle for a week or more: candidates for a visit or a clean-up."""
    return assets_idle(authentications(spark, root))


IDLE_ASSETS_SQL = """
WITH a AS (
  SELECT 'device' AS kind, device_name AS asset, nas_ip_address AS address, timestamp, passed FROM radius_authentications
  UNION ALL
  SELECT 'endpoint', calling_station_id, '', timestamp, passed FROM radius_authentications WHERE calling_station_id IS NOT NULL),
g AS (SELECT kind, asset, address, max(timestamp) AS last, date_trunc('second', max(timestamp)) AS shown,
             count(*) FILTER (WHERE passed = 'Fail') AS failed, count(*) AS n FROM a GROUP BY ALL),
s AS (SELECT *, date_diff('second', shown, TIMESTAMP '2026-12-01 00:00:00') AS secs FROM g
      WHERE last < TIMESTAMP '2026-11-24 00:00:00')
SELECT kind, asset, address, strftime(shown, '%Y-%m-%d %H:%M:%S') AS last_auth,
       concat(secs // 86400, 'd ', secs % 86400 // 3600, 'h ', secs % 3600 // 60, 'm ', secs % 60, 's') AS idle_for,
       concat((200 * failed + n) // (2 * n), '%') AS failed
FROM s
"""

# ---------------------------------------------------------------- RADIUS errors


def errors_view(df: DataFrame) -> DataFrame:
    """Failed attempts as RADIUS errors: message code and text."""
    return (df.filter(F.col("passed") == FAIL)
            .withColumn("message_code", F.col("syslog_message_code"))
            .withColumn("message_text", F.col("failure_reason")))


def recent_errors(errors: DataFrame, as_of=AS_OF, days: int = 1, width: int = 50) -> DataFrame:
    return (recent_rows(errors, "timestamp", as_of, days=days)
            .select("id", cut_seconds("timestamp").alias("timestamp"),
                    F.col("calling_station_id").alias("mac"), "username", F.col("device_name").alias("device"),
                    "nas_ip_address", drop_chars("device_type", 17).alias("device_ndg"),
                    drop_chars("location", 14).alias("location"), "nas_port_type",
                    F.col("message_code").alias("code"), ellipsize("message_text", width).alias("failure_reason"),
                    F.col("response_time").alias("resp_ms"))
            .orderBy("timestamp", "id"))


def radius_errors_recent(spark: SparkSession, root: str) -> DataFrame:
    """RADIUS errors of the last day with hierarchy roots stripped and reasons shortened."""
    return recent_errors(errors_view(authentications(spark, root)))


RADIUS_ERRORS_RECENT_SQL = """
SELECT id, date_trunc('second', timestamp) AS timestamp, calling_station_id AS mac, username,
       device_name AS device, nas_ip_address, nullif(substr(device_type, 18), '') AS device_ndg,
       nullif(substr(location, 15), '') AS location, nas_port_type, syslog_message_code AS code,
       CASE WHEN length(failure_reason) > 50 THEN substr(failure_reason, 1, 49) || '⋯'
            ELSE failure_reason END AS failure_reason,
       response_time AS resp_ms
FROM radius_authentications
WHERE passed = 'Fail' AND timestamp > TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 1 DAY
ORDER BY timestamp, id
"""


def errors_summary(errors: DataFrame) -> DataFrame:
    return (errors.groupBy(F.col("message_code").alias("error"))
            .agg(F.count(F.lit(1)).alias("total"), F.max("message_text").alias("message_text"))
            .orderBy(F.col("total").desc(), "error"))


def radius_errors_summary(spark: SparkSession, root: str) -> DataFrame:
    """RADIUS errors per message code with a sample message, most frequent first."""
    return errors_summary(errors_view(authentications(spark, root)))


RADIUS_ERRORS_SUMMARY_SQL = """
SELECT syslog_message_code AS error, count(*) AS total, max(failure_reason) AS message_text
FROM radius_authentications WHERE passed = 'Fail'
GROUP BY 1 ORDER BY total DESC, error
"""

# ---------------------------------------------------------------- hierarchy


def outcomes_by_location_level(df: DataFrame) -> DataFrame:
    """Roll outcomes up every prefix of the ``#`` location path.

    Attempts are first reduced to one row per distinct location, then each
    location fans out to its prefixes; the fan-out is over distinct paths.
    """
    per_loc = df.filter(F.col("location").isNotNull()).groupBy("location").agg(*_outcomes())
    parts = F.split("location", "#", -1)
    prefixes = per_loc.select(
        "passed", "failed", "total",
        F.explode(F.transform(F.sequence(F.lit(1), F.size(parts)),
                              lambda i: F.struct(F.array_join(F.slice(parts, 1, i), "#").alias("path"),
                                                 i.alias("level")))).alias("p"))
    return prefixes.groupBy(F.col("p.path").alias("path"), F.col("p.level").cast("int").alias("level")).agg(
        F.sum("passed").alias("passed"), F.sum("failed").alias("failed"), F.sum("total").alias("total"))


def auths_by_location_level(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes rolled up every level of the location hierarchy."""
    return outcomes_by_location_level(authentications(spark, root))


AUTHS_BY_LOCATION_LEVEL_SQL = """
WITH a AS (SELECT location, string_split(location, '#') AS parts, passed FROM radius_authentications
           WHERE location IS NOT NULL),
p AS (SELECT array_to_string(parts[1:i], '#') AS path, CAST(i AS INTEGER) AS level, passed
      FROM a, range(1, len(parts) + 1) r(i))
SELECT path, level, count(*) FILTER (WHERE passed = 'Pass') AS passed,
       count(*) FILTER (WHERE passed = 'Fail') AS failed, count(*) AS total
FROM p GROUP BY path, level
"""

# ---------------------------------------------------------------- estimates


def endpoints_per_day_estimate(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct usable MACs per day (mergeable sketch)."""
    macs = df.select(day_of("timestamp").alias("day"), usable_mac("calling_station_id").alias("mac")) \
        .filter(F.col("mac").isNotNull())
    return macs.groupBy("day").agg(F.approx_count_distinct("mac", rsd).cast("double").alias("endpoints_estimate"))


def approx_endpoints_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct endpoints authenticating per day (HyperLogLog++)."""
    return endpoints_per_day_estimate(authentications(spark, root))


def latency_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 latency per policy set (Greenwald-Khanna summaries,
    rank error at most n/accuracy)."""
    q = F.percentile_approx("response_time", F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99)), accuracy)
    return (df.filter(F.col("response_time").isNotNull()).groupBy("policy_set_name").agg(q.alias("q"))
            .select("policy_set_name", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99")))


def approx_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50/p95/p99 latency per policy set."""
    return latency_quantiles(authentications(spark, root))


def frequent_failures(df: DataFrame, share: float = 0.005) -> DataFrame:
    """MACs holding more than ``share`` of all failures with a usable MAC.

    Counts are exact: a partial aggregate per MAC (one shuffle of per-task
    counts), compared with the total through a scalar subquery.
    """
    fails = df.filter(F.col("passed") == FAIL).select(usable_mac("calling_station_id").alias("mac")) \
        .filter(F.col("mac").isNotNull())
    counts = fails.groupBy("mac").agg(F.count(F.lit(1)).alias("failures_estimate"))
    # The total is summed from the per-MAC counts, so the subquery reuses their shuffle.
    total = counts.agg(F.sum("failures_estimate").alias("f"))
    return counts.filter(F.col("failures_estimate") > total.scalar() * F.lit(share))


def frequent_failing_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """Endpoints holding more than 0.5 % of all failures, with their failure counts."""
    return frequent_failures(authentications(spark, root))


def auths_hourly_summary(spark: SparkSession, root: str) -> DataFrame:
    """The hourly authentication summary fact (outcomes and latency per hour and attributes)."""
    return hourly_summary(authentications(spark, root))


AUTHS_HOURLY_SUMMARY_SQL = """
SELECT date_trunc('hour', timestamp) AS hour, username, calling_station_id, identity_group, device_name,
       nas_port_id, authorization_profiles, security_group,
       count(*) FILTER (WHERE passed = 'Pass') AS passed_count, count(*) FILTER (WHERE passed = 'Fail') AS failed_count,
       coalesce(sum(response_time), 0) AS total_response_time, max(response_time) AS max_response_time
FROM radius_authentications GROUP BY ALL
"""


def misconfigured_supplicants(df: DataFrame, min_attempts: int = 20, min_fail_share: float = 0.9) -> DataFrame:
    """Endpoints that keep failing: at least ``min_attempts`` attempts, almost all failed.

    Per usable MAC: attempts, failures, failure percentage, devices seen, the
    last failure time and the most frequent failure reason (ties: the
    smallest reason text).  Attempts are reduced to (MAC, reason) counts
    first, so a constantly failing MAC is pre-aggregated on every task.
    """
    rows = df.select(usable_mac("calling_station_id").alias("mac"), "passed", "failure_reason", "device_name",
                     "timestamp").filter(F.col("mac").isNotNull())
    fail = F.col("passed") == FAIL
    per_reason = rows.groupBy("mac", "failure_reason").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(fail).alias("nf"),
        F.max(F.when(fail, F.col("timestamp"))).alias("last_failure"))
    per_mac = per_reason.groupBy("mac").agg(
        F.sum("n").alias("attempts"), F.sum("nf").alias("failures"), F.max("last_failure").alias("last_failure"),
        F.min_by("failure_reason", F.struct((-F.col("nf")).alias("neg"), F.col("failure_reason")))
        .alias("top_reason"))
    devices = rows.select("mac", "device_name").distinct().groupBy("mac").agg(F.count(F.lit(1)).alias("devices"))
    hot = per_mac.filter((F.col("attempts") >= min_attempts)
                         & (F.col("failures") >= F.col("attempts") * F.lit(min_fail_share)))
    return (hot.join(devices, "mac", "left")
            .select("mac", "attempts", "failures",
                    ratio_half_up(F.col("failures") * 100, "attempts", 2, False).alias("fail_pct"),
                    "devices", "last_failure", "top_reason")
            .orderBy(F.col("failures").desc(), "mac"))


def misconfigured_supplicant_report(spark: SparkSession, root: str) -> DataFrame:
    """Endpoints that keep failing: at least 20 attempts, at least 90 % failed."""
    return misconfigured_supplicants(authentications(spark, root))


_USABLE_SQL = """CASE WHEN regexp_full_match(upper(regexp_replace(trim(calling_station_id, ' \t\n\r'),
    '[!-/:-@\\[-`{-~]', '', 'g')), '[0-9A-F]{12}') THEN upper(regexp_replace(trim(calling_station_id, ' \t\n\r'),
    '[!-/:-@\\[-`{-~]', '', 'g')) END"""

MISCONFIGURED_SUPPLICANTS_SQL = f"""
WITH r AS (SELECT {_USABLE_SQL} AS mac, passed, failure_reason, device_name, timestamp FROM radius_authentications),
u AS (SELECT * FROM r WHERE mac IS NOT NULL),
pr AS (SELECT mac, failure_reason, count(*) FILTER (WHERE passed = 'Fail') AS nf FROM u GROUP BY ALL),
top AS (SELECT mac, arg_min(failure_reason, (-nf, failure_reason)) AS top_reason FROM pr GROUP BY mac),
m AS (SELECT mac, count(*) AS attempts, count(*) FILTER (WHERE passed = 'Fail') AS failures,
             max(CASE WHEN passed = 'Fail' THEN timestamp END) AS last_failure,
             count(DISTINCT device_name) AS devices FROM u GROUP BY mac)
SELECT m.mac, attempts, failures,
       CAST(((20000 * failures + attempts) // (2 * attempts)) / 100.0 AS DECIMAL(10,2)) AS fail_pct,
       devices, last_failure, top.top_reason
FROM m JOIN top USING (mac)
WHERE attempts >= 20 AND failures >= attempts * 0.9
ORDER BY failures DESC, mac
"""
