"""Cross-table analyses: daily operations overview, per-endpoint overview,
silent devices, failure spikes per device, endpoint/user components, and a
profile classifier for unprofiled endpoints."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nacflow.functions.mac import ASCII_PUNCTUATION, colon_mac, normalize_mac, strip_outer_whitespace, usable_mac
from nacflow.functions.timeutil import AS_OF, day_of, hour_ntz, ntz, parse_ts
from nacflow.operators.graph import connected_components, with_component_size
from nacflow.operators.lookup import bounded_broadcast
from nacflow.plans.endpoints import current_endpoints, enrich_vendor, registry
from nacflow.session import materialize
from nacflow.sources.tables import load_table

SPAN_START, SPAN_DAYS = "2026-11-01 00:00:00", 30


def day_spine(spark: SparkSession, start: str = SPAN_START, days: int = SPAN_DAYS) -> DataFrame:
    first = parse_ts(start).date()
    return spark.range(days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("day"))


def daily_overview(spark: SparkSession, acct: DataFrame, auths: DataFrame, posture: DataFrame,
                   system: DataFrame, start: str = SPAN_START, days: int = SPAN_DAYS) -> DataFrame:
    """One row per day: accounting starts/stops, auth outcomes, distinct endpoints,
    compliant users and mean CPU.  Each source is reduced to one row per day
    before the join, so the joins are over a few dozen rows."""
    a = acct.groupBy(day_of("timestamp").alias("day")).agg(
        F.count_if(F.col("acct_status_type") == "Start").alias("starts"),
        F.count_if(F.col("acct_status_type") == "Stop").alias("stops"))
    b = auths.groupBy(day_of("timestamp").alias("day")).agg(
        F.count_if(F.col("passed") == "Pass").alias("passed"),
        F.count_if(F.col("passed") == "Fail").alias("failed"),
        F.count_distinct(usable_mac("calling_station_id")).alias("endpoints"))
    p = (posture.filter((F.col("posture_status") == "Compliant") & F.col("username").isNotNull())
         .groupBy(day_of("timestamp").alias("day")).agg(F.count_distinct("username").alias("compliant_users")))
    s = system.groupBy(day_of("timestamp").alias("day")).agg(F.avg("cpu_utilization").alias("cpu_avg"))
    out = day_spine(spark, start, days)
    for part in (a, b, p, s):
        out = out.join(part, "day", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("day", *[F.coalesce(c, zero).alias(c) for c in
                               ("starts", "stops", "passed", "failed", "endpoints", "compliant_users")],
                      "cpu_avg").orderBy("day")


def daily_nac_overview(spark: SparkSession, root: str) -> DataFrame:
    """One operations row per day across accounting, authentication, posture and nodes."""
    def t(name):
        return load_table(spark, root, name)

    return daily_overview(spark, t("radius_accounting"), t("radius_authentications"),
                          t("posture_assessments"), t("system_summary"))


_NORM = "upper(regexp_replace(trim(calling_station_id, ' \t\n\r'), '[!-/:-@\\[-`{-~]', '', 'g'))"

DAILY_NAC_OVERVIEW_SQL = f"""
WITH d AS (SELECT CAST(x AS DATE) AS day FROM range(DATE '2026-11-01', DATE '2026-12-01', INTERVAL 1 DAY) t(x)),
a AS (SELECT CAST(timestamp AS DATE) AS day, count(*) FILTER (WHERE acct_status_type = 'Start') AS starts,
             count(*) FILTER (WHERE acct_status_type = 'Stop') AS stops FROM radius_accounting GROUP BY 1),
b AS (SELECT CAST(timestamp AS DATE) AS day, count(*) FILTER (WHERE passed = 'Pass') AS passed,
             count(*) FILTER (WHERE passed = 'Fail') AS failed,
             count(DISTINCT CASE WHEN regexp_full_match({_NORM}, '[0-9A-F]{{12}}') THEN {_NORM} END) AS endpoints
      FROM radius_authentications GROUP BY 1),
p AS (SELECT CAST(timestamp AS DATE) AS day, count(DISTINCT username) AS compliant_users FROM posture_assessments
      WHERE posture_status = 'Compliant' AND username IS NOT NULL GROUP BY 1),
s AS (SELECT CAST(timestamp AS DATE) AS day, avg(cpu_utilization) AS cpu_avg FROM system_summary GROUP BY 1)
SELECT d.day, coalesce(starts, 0) AS starts, coalesce(stops, 0) AS stops, coalesce(passed, 0) AS passed,
       coalesce(failed, 0) AS failed, coalesce(endpoints, 0) AS endpoints,
       coalesce(compliant_users, 0) AS compliant_users, cpu_avg
FROM d LEFT JOIN a USING (day) LEFT JOIN b USING (day) LEFT JOIN p USING (day) LEFT JOIN s USING (day)
ORDER BY day
"""


def endpoint_summary(current: DataFrame, ouis: DataFrame, auths: DataFrame, acct: DataFrame,
                     posture: DataFrame) -> DataFrame:
    """Current profile, vendor, auth history, session count and latest posture per endpoint.

    Logs are aggregated per normalized MAC before joining the endpoints, so
    every join is one row per MAC on each side.
    """
    key = F.regexp_replace("mac_address", ":", "")
    ep = enrich_vendor(current.select("mac_address", "endpoint_policy"), "mac_address", ouis) \
        .withColumn("k", key)
    a = auths.groupBy(normalize_mac("calling_station_id").alias("k")).agg(
        F.count(F.lit(1)).alias("auths"), F.count_if(F.col("passed") == "Fail").alias("auth_failures"),
        F.max("timestamp").alias("last_auth"))
    s = (acct.filter(F.col("acct_session_id").isNotNull())
         .select(normalize_mac("calling_station_id").alias("k"), "acct_session_id").distinct()
         .groupBy("k").agg(F.count(F.lit(1)).alias("sessions")))
    p = (posture.filter(F.col("endpoint_mac_address").isNotNull())
         .groupBy(F.col("endpoint_mac_address").alias("mac_address"))
         .agg(F.max_by("posture_status", F.struct("timestamp", "id")).alias("posture_status")))
    zero = F.lit(0).cast("bigint")
    return (ep.join(a, "k", "left").join(s, "k", "left").join(p, "mac_address", "left")
            .select("mac_address", "endpoint_policy", "vendor", F.coalesce("auths", zero).alias("auths"),
                    F.coalesce("auth_failures", zero).alias("auth_failures"), "last_auth",
                    F.coalesce("sessions", zero).alias("sessions"), "posture_status"))


def endpoint_overview(spark: SparkSession, root: str) -> DataFrame:
    """One row per current endpoint joining profile, vendor, auth history, sessions and posture."""
    return endpoint_summary(current_endpoints(load_table(spark, root, "endpoints_data")), registry(spark, root),
                            load_table(spark, root, "radius_authentications"),
                            load_table(spark, root, "radius_accounting"),
                            load_table(spark, root, "posture_assessments"))


def _endpoint_overview_sql() -> str:
    from nacflow.plans.endpoints import CURRENT_SQL
    from nacflow.sources.registry import REGISTRY_SQL
    return f"""
WITH r AS ({REGISTRY_SQL}), c AS ({CURRENT_SQL}),
a AS (SELECT {_NORM} AS k, count(*) AS auths, count(*) FILTER (WHERE passed = 'Fail') AS auth_failures,
             max(timestamp) AS last_auth FROM radius_authentications GROUP BY 1),
s AS (SELECT {_NORM} AS k, count(DISTINCT acct_session_id) AS sessions FROM radius_accounting
      WHERE acct_session_id IS NOT NULL GROUP BY 1),
p AS (SELECT endpoint_mac_address AS mac_address, arg_max(posture_status, (timestamp, id)) AS posture_status
      FROM posture_assessments WHERE endpoint_mac_address IS NOT NULL GROUP BY 1)
SELECT c.mac_address, c.endpoint_policy, coalesce(r.organization, 'Unknown') AS vendor,
       coalesce(a.auths, 0) AS auths, coalesce(a.auth_failures, 0) AS auth_failures, a.last_auth,
       coalesce(s.sessions, 0) AS sessions, p.posture_status
FROM c
LEFT JOIN r ON substr(upper(regexp_replace(c.mac_address, '[^0-9A-Fa-f]', '', 'g')), 1, 6) = r.oui
LEFT JOIN a ON a.k = replace(c.mac_address, ':', '')
LEFT JOIN s ON s.k = replace(c.mac_address, ':', '')
LEFT JOIN p ON p.mac_address = c.mac_address
"""


ENDPOINT_OVERVIEW_SQL = _endpoint_overview_sql()


def silent_devices(devices: DataFrame, auths: DataFrame, acct: DataFrame, as_of=AS_OF, days: int = 7) -> DataFrame:
    """Devices with no authentication or accounting row in the last ``days``,
    with the latest time any row ever named them."""
    seen = (auths.groupBy("device_name").agg(F.max("timestamp").alias("t"))
            .union(acct.groupBy("device_name").agg(F.max("timestamp").alias("t")))
            .groupBy("device_name").agg(F.max("t").alias("last_seen")))
    recent = seen.filter(F.col("last_seen") > ntz(datetime.fromisoformat(str(as_of)) - timedelta(days=days)))
    return (devices.select("name", "location", "type")
            .join(recent.select(F.col("device_name").alias("name")), "name", "left_anti")
            .join(seen.select(F.col("device_name").alias("name"), "last_seen"), "name", "left"))


def silent_network_devices(spark: SparkSession, root: str) -> DataFrame:
    """Network devices without authentication or accounting traffic in the last seven days."""
    return silent_devices(load_table(spark, root, "network_devices"),
                          load_table(spark, root, "radius_authentications"),
                          load_table(spark, root, "radius_accounting"))


SILENT_NETWORK_DEVICES_SQL = """
WITH seen AS (SELECT device_name, max(t) AS last_seen FROM (
  SELECT device_name, timestamp AS t FROM radius_authentications
  UNION ALL SELECT device_name, timestamp FROM radius_accounting) GROUP BY 1)
SELECT n.name, n.location, n.type, s.last_seen
FROM network_devices n LEFT JOIN seen s ON s.device_name = n.name
WHERE s.last_seen IS NULL OR s.last_seen <= TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 7 DAY
"""


def failure_spikes(auths: DataFrame, start: str = SPAN_START, hours: int = SPAN_DAYS * 24,
                   min_failures: int = 5, sigmas: float = 3.0) -> DataFrame:
    """Hours whose failure count is at least ``min_failures`` and above mean + 3 std
    of the device's hourly counts over the whole span (zero hours included).

    The baseline needs only the sum and sum of squares of the non-zero hours:
    zero hours add nothing to either, so no hour grid is materialized.
    """
    lo = ntz(start)
    hi = ntz(parse_ts(start) + timedelta(hours=hours))
    fails = auths.filter((F.col("passed") == "Fail") & (F.col("timestamp") >= lo) & (F.col("timestamp") < hi))
    per_hour = fails.groupBy("device_name", hour_ntz("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("failures"))
    base = per_hour.groupBy("device_name").agg(
        (F.sum("failures") / F.lit(float(hours))).alias("baseline_mean"),
        (F.sum(F.col("failures") * F.col("failures")) / F.lit(float(hours))).alias("_m2"))
    base = base.select("device_name", "baseline_mean", F.sqrt(F.greatest(
        F.col("_m2") - F.col("baseline_mean") * F.col("baseline_mean"), F.lit(0.0))).alias("baseline_std"))
    return per_hour.join(base, "device_name").filter(
        (F.col("failures") >= min_failures)
        & (F.col("failures") > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_std"))).select(
        "device_name", "hour", "failures", "baseline_mean", "baseline_std")


def device_failure_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Device-hours whose failures exceed the device's hourly mean by three deviations."""
    return failure_spikes(load_table(spark, root, "radius_authentications"))


DEVICE_FAILURE_SPIKES_SQL = """
WITH f AS (SELECT device_name, date_trunc('hour', timestamp) AS hour, count(*) AS failures
           FROM radius_authentications WHERE passed = 'Fail'
             AND timestamp >= TIMESTAMP '2026-11-01' AND timestamp < TIMESTAMP '2026-12-01' GROUP BY 1, 2),
h AS (SELECT x AS hour FROM range(TIMESTAMP '2026-11-01', TIMESTAMP '2026-12-01', INTERVAL 1 HOUR) t(x)),
g AS (SELECT d.device_name, h.hour, coalesce(f.failures, 0) AS failures
      FROM (SELECT DISTINCT device_name FROM f) d CROSS JOIN h
      LEFT JOIN f ON f.device_name = d.device_name AND f.hour = h.hour),
b AS (SELECT device_name, avg(failures) AS m, stddev_pop(failures) AS s FROM g GROUP BY 1)
SELECT f.device_name, f.hour, f.failures, b.m AS baseline_mean, b.s AS baseline_std
FROM f JOIN b USING (device_name) WHERE f.failures >= 5 AND f.failures > b.m + 3 * b.s
"""


def user_mac_edges(auths: DataFrame) -> DataFrame:
    """Distinct (mac node, user node) pairs from successful non-MAB logins."""
    mac = usable_mac("calling_station_id")
    user = F.lower(strip_outer_whitespace("username"))
    rows = auths.filter(F.col("passed") == "Pass").select(mac.alias("mac"), user.alias("user"))
    rows = rows.filter(F.col("mac").isNotNull() & F.col("user").isNotNull() & (F.col("user") != "invalid")
                       & (F.upper(F.regexp_replace("user", ASCII_PUNCTUATION, "")) != F.col("mac")))
    return rows.select(F.concat(F.lit("mac:"), "mac").alias("src"),
                       F.concat(F.lit("user:"), "user").alias("dst")).distinct()


def user_endpoint_components(auths: DataFrame) -> DataFrame:
    return with_component_size(connected_components(user_mac_edges(auths)))


def endpoint_user_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of endpoints and users linked by successful logins."""
    return user_endpoint_components(load_table(spark, root, "radius_authentications"))


# ---------------------------------------------------------------- profile classifier

def _shares(df: DataFrame, key: str, label: str) -> DataFrame:
    """Per key: each label's share of the rows, and its share when one such row is left out."""
    counts = df.groupBy(key, label).agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy(key).agg(F.sum("n").alias("t"))
    return counts.join(totals, key).select(
        key, F.col(label).alias("label"), "n", (F.col("n") / F.col("t")).alias("share"),
        F.when(F.col("t") > 1, (F.col("n") - 1) / (F.col("t") - 1)).alias("share_of_others"))


def _odds(reliability: float | None) -> float:
    """Weight of a source that gives the right label this share of its votes."""
    r = min(reliability or 0.0, 0.99)
    return r / (1 - r)


def classify_profiles(current: DataFrame, ouis: DataFrame, profiled: DataFrame) -> DataFrame:
    """Predict a policy for unprofiled and held-out endpoints from weighted evidence.

    Held-out endpoints are labelled ones whose MAC ends in 0, 1 or 2; the
    rest train.  Profiles seen by probes, and training labels of the same OUI
    and of the same vendor, each vote with their label shares.  A source's
    weight is learned on the training endpoints: the odds that its vote goes
    to the right label, an endpoint's own label left out.  The best training
    label wins (ties: the smallest) and the confidence is its share of the
    total score.  Endpoints without evidence get the most common label.
    """
    # The enriched endpoint list feeds the labels, the priors and the targets;
    # it is written once to the shared folder instead of being rebuilt
    # (current-state pick and registry lookup) by every branch.
    ep = materialize(enrich_vendor(current.select("mac_address", "endpoint_policy"), "mac_address", ouis),
                     "classifier_endpoints")
    labelled = ep.filter(F.col("endpoint_policy") != "Unknown")
    held = F.substring("mac_address", -1, 1).isin("0", "1", "2")
    train = labelled.filter(~held)
    targets = ep.filter((F.col("endpoint_policy") == "Unknown") | held).select(
        "mac_address", "oui", "vendor", (F.col("endpoint_policy") != "Unknown").alias("held_out"))
    known = train.select(F.col("endpoint_policy").alias("label")).distinct()

    seen = materialize(_shares(profiled.filter(F.col("endpoint_profile").isNotNull()
                                               & (F.col("endpoint_profile") != "Unknown"))
                               .select(F.col("endpoint_id").alias("mac_address"), "endpoint_profile"),
                               "mac_address", "endpoint_profile"), "classifier_probes")
    right = train.join(seen, "mac_address").agg(
        F.sum(F.when(F.col("label") == F.col("endpoint_policy"), F.col("share"))) / F.sum("share")).first()[0]
    votes = [targets.join(seen, "mac_address").select("mac_address", "label", (F.col("share") * _odds(right)).alias("s"))]
    for key in ("oui", "vendor"):
        # Bounded by registered OUIs or vendors times labels; broadcast below a
        # checked size, so that a frequent key does not skew a shuffle join.
        prior = materialize(_shares(train, key, "endpoint_policy"), "classifier_priors")
        right = prior.agg(F.sum(F.col("share_of_others") * F.col("n"))
                          / F.sum(F.when(F.col("share_of_others").isNotNull(), F.col("n")))).first()[0]
        votes.append(targets.join(bounded_broadcast(prior), key).select(
            "mac_address", "label", (F.col("share") * _odds(right)).alias("s")))
    evidence = votes[0].union(votes[1]).union(votes[2])
    scored = (evidence.join(bounded_broadcast(known), "label", "left_semi")
              .groupBy("mac_address", "label").agg(F.sum("s").alias("s")))
    best = scored.groupBy("mac_address").agg(
        F.min_by("label", F.struct((-F.col("s")).alias("neg"), F.col("label"))).alias("predicted_policy"),
        F.max("s").alias("top"), F.sum("s").alias("total"))
    overall = train.groupBy("endpoint_policy").agg(F.count(F.lit(1)).alias("n"))
    fallback = overall.agg(F.min_by("endpoint_policy", F.struct((-F.col("n")).alias("neg"),
                                                                F.col("endpoint_policy"))))
    share = overall.agg((F.max("n") / F.sum("n")).alias("x"))
    return targets.join(best, "mac_address", "left").select(
        "mac_address",
        F.coalesce("predicted_policy", fallback.scalar()).alias("predicted_policy"),
        F.coalesce(F.try_divide("top", "total"), share.scalar()).cast("double").alias("confidence"),
        "held_out")


def endpoint_profile_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Predicted profiles for unprofiled and held-out endpoints."""
    return classify_profiles(current_endpoints(load_table(spark, root, "endpoints_data")), registry(spark, root),
                             load_table(spark, root, "profiled_endpoints"))


def run_sql_file(spark: SparkSession, root: str) -> DataFrame:
    """Run the packaged per-node activity query for the last week of the span."""
    from nacflow.sources.sql_files import run_sql
    return run_sql(spark, "node_activity_since.sql", root, since=datetime(2026, 11, 24))


RUN_SQL_FILE_SQL = """
WITH auth AS (SELECT ise_node, count(*) FILTER (WHERE passed = 'Pass') AS auth_passed,
                     count(*) FILTER (WHERE passed = 'Fail') AS auth_failed
              FROM radius_authentications WHERE timestamp > TIMESTAMP '2026-11-24 00:00:00' GROUP BY 1),
acct AS (SELECT ise_node, count(*) FILTER (WHERE acct_status_type = 'Start') AS sessions_started,
                count(*) FILTER (WHERE acct_status_type = 'Stop') AS sessions_stopped
         FROM radius_accounting WHERE timestamp > TIMESTAMP '2026-11-24 00:00:00' GROUP BY 1),
posture AS (SELECT ise_node, count(*) FILTER (WHERE posture_status = 'Compliant') AS posture_compliant,
                   count(*) FILTER (WHERE posture_status = 'NonCompliant') AS posture_noncompliant
            FROM posture_assessments WHERE timestamp > TIMESTAMP '2026-11-24 00:00:00' GROUP BY 1),
nodes AS (SELECT ise_node FROM auth UNION SELECT ise_node FROM acct UNION SELECT ise_node FROM posture)
SELECT n.ise_node, coalesce(auth_passed, 0) AS auth_passed, coalesce(auth_failed, 0) AS auth_failed,
       coalesce(sessions_started, 0) AS sessions_started, coalesce(sessions_stopped, 0) AS sessions_stopped,
       coalesce(posture_compliant, 0) AS posture_compliant, coalesce(posture_noncompliant, 0) AS posture_noncompliant
FROM nodes n LEFT JOIN auth USING (ise_node) LEFT JOIN acct USING (ise_node) LEFT JOIN posture USING (ise_node)
ORDER BY n.ise_node
"""


def purge_candidates(current: DataFrame, auths: DataFrame, as_of=AS_OF, idle_days: int = 7) -> DataFrame:
    """Current endpoints idle for ``idle_days``: not updated and not authenticating since.

    Authentication activity is reduced to the latest time per normalized MAC
    before it meets the endpoints, one row per MAC on each side.
    """
    cutoff = ntz(datetime.fromisoformat(str(as_of)) - timedelta(days=idle_days))
    seen = auths.groupBy(normalize_mac("calling_station_id").alias("k")).agg(F.max("timestamp").alias("last_auth"))
    ep = current.select("mac_address", "endpoint_policy", "update_time",
                        F.regexp_replace("mac_address", ":", "").alias("k"))
    idle_update = F.col("update_time").isNull() | (F.col("update_time") <= F.to_utc_timestamp(cutoff, "UTC"))
    idle_auth = F.col("last_auth").isNull() | (F.col("last_auth") <= cutoff)
    return (ep.join(seen, "k", "left").filter(idle_update & idle_auth)
            .select("mac_address", "endpoint_policy", "update_time", "last_auth"))


def endpoint_purge_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Current endpoints idle for seven days (no update, no authentication)."""
    return purge_candidates(current_endpoints(load_table(spark, root, "endpoints_data")),
                            load_table(spark, root, "radius_authentications"))


def _purge_sql() -> str:
    from nacflow.plans.endpoints import CURRENT_SQL
    return f"""
WITH c AS ({CURRENT_SQL}),
s AS (SELECT {_NORM} AS k, max(timestamp) AS last_auth FROM radius_authentications GROUP BY 1)
SELECT c.mac_address, c.endpoint_policy, c.update_time, s.last_auth
FROM c LEFT JOIN s ON s.k = replace(c.mac_address, ':', '')
WHERE (c.update_time IS NULL OR c.update_time <= TIMESTAMPTZ '2026-11-24 00:00:00+00')
  AND (s.last_auth IS NULL OR s.last_auth <= TIMESTAMP '2026-11-24 00:00:00')
"""


ENDPOINT_PURGE_CANDIDATES_SQL = _purge_sql()
