"""Jobs over the order of events: what was in force at each attempt, who held an
address when, how many sessions were open at once, and what followed a change.

Each works for a MAC, user, address or device that holds most of the log: rows
of one key are spread over tasks by time, and what earlier parts leave over is
carried into later ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nacflow.functions.mac import oui_of, strip_outer_whitespace, usable_mac
from nacflow.functions.timeutil import day_of, hour_ntz
from nacflow.operators.lookup import bounded_broadcast
from nacflow.operators.ordered import as_of, earlier, in_parts
from nacflow.session import run_folder
from nacflow.sources.registry import REGISTRY_SQL, parse_registry
from nacflow.sources.tables import load_table

MAC_SQL = """(CASE WHEN regexp_full_match(upper(regexp_replace(trim({0}, ' \t\n\r\x0b\x0c'), '[!-/:-@\\[-`{{-~]', '', 'g')), '[0-9A-F]{{12}}')
  THEN upper(regexp_replace(trim({0}, ' \t\n\r\x0b\x0c'), '[!-/:-@\\[-`{{-~]', '', 'g')) END)"""

# ---------------------------------------------------------------- what was in force


def enriched_attempts(auths: DataFrame, snapshots: DataFrame, ouis: DataFrame, devices: DataFrame) -> DataFrame:
    """Every attempt once, with clean MAC, vendor, network device and the endpoint's profile at that moment.

    The profile is that of the MAC's latest snapshot not after the attempt
    (of equals, the highest id).
    """
    tried = auths.select("id", day_of("timestamp").alias("event_date"), "timestamp", "username", "passed",
                         usable_mac("calling_station_id").alias("mac"), "device_name")
    log = snapshots.select(usable_mac("mac_address").alias("key"), F.col("update_time").cast("timestamp_ntz").alias("time"),
                           F.col("id").alias("tie"), F.struct(F.col("endpoint_policy").alias("profile"), "identity_group").alias("value"))
    named = devices.groupBy(F.col("name").alias("device_name")).agg(
        F.min(F.struct(F.col("id").alias("device_id"), F.col("profile_name").alias("device_profile"))).alias("device"))
    vendors = ouis.select("oui", F.col("organization").alias("vendor"))
    return (as_of(tried, "mac", "timestamp", snapshot=log)
            .join(bounded_broadcast(named), "device_name", "left")
            .withColumn("oui", oui_of("mac")).join(bounded_broadcast(vendors), "oui", "left")
            .select("id", "event_date", "timestamp", "username", "passed", "mac",
                    F.coalesce("vendor", F.lit("Unknown")).alias("vendor"), "snapshot.profile", "snapshot.identity_group",
                    "device.device_id", "device.device_profile"))


def write_by_date(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` partitioned by event_date and read it back; a rerun replaces the dates that it holds."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def authentication_mart(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Write the enriched authentication table, partitioned by date, and return it."""
    mart = enriched_attempts(load_table(spark, root, "radius_authentications"), load_table(spark, root, "endpoints_data"),
                             parse_registry(load_table(spark, root, "oui_registry")), load_table(spark, root, "network_devices"))
    return write_by_date(mart, table or run_folder(spark, "authentication_mart"))


AUTHENTICATION_MART_SQL = f"""
WITH r AS ({REGISTRY_SQL}),
a AS (SELECT *, {MAC_SQL.format('calling_station_id')} AS mac FROM radius_authentications),
s AS (SELECT {MAC_SQL.format('mac_address')} AS mac, CAST(update_time AT TIME ZONE 'UTC' AS TIMESTAMP) AS t, id,
             endpoint_policy, identity_group FROM endpoints_data),
f AS (SELECT a.id, arg_max(struct_pack(p := s.endpoint_policy, g := s.identity_group), (s.t, s.id)) AS s
      FROM a JOIN s ON a.mac = s.mac AND s.t <= a.timestamp GROUP BY a.id),
d AS (SELECT name, arg_min(struct_pack(i := id, p := profile_name), id) AS d FROM network_devices GROUP BY name)
SELECT a.id, CAST(a.timestamp AS DATE) AS event_date, a.timestamp, a.username, a.passed, a.mac,
       coalesce(r.organization, 'Unknown') AS vendor, f.s.p AS profile, f.s.g AS identity_group,
       d.d.i AS device_id, d.d.p AS device_profile
FROM a LEFT JOIN f ON a.id = f.id LEFT JOIN r ON substr(a.mac, 1, 6) = r.oui LEFT JOIN d ON a.device_name = d.name
"""


def admitted_sessions(accounting: DataFrame, auths: DataFrame, posture: DataFrame) -> DataFrame:
    """One row per accounting session, with the latest pass and posture result of its MAC not after its start."""
    running = [F.coalesce(F.max(c), F.lit(0)) for c in ("acct_input_octets", "acct_output_octets")]
    sessions = accounting.where("acct_session_id is not null").groupBy("acct_session_id").agg(
        F.min(usable_mac("calling_station_id")).alias("mac"), F.min("timestamp").alias("started"),
        F.max("timestamp").alias("ended"), F.max("acct_session_time").alias("seconds"), (running[0] + running[1]).alias("octets"))
    passes = auths.where("passed = 'Pass'").select(
        usable_mac("calling_station_id").alias("key"), F.col("timestamp").alias("time"), F.col("id").alias("tie"),
        F.struct(F.col("id").alias("auth_id"), "security_group", "authorization_profiles").alias("value"))
    results = posture.select(usable_mac("endpoint_mac_address").alias("key"), F.col("timestamp").alias("time"),
                             F.col("id").alias("tie"), F.struct("posture_status").alias("value"))
    return as_of(sessions, "mac", "started", admission=passes, posture=results).select(
        *sessions.columns, "admission.*", "posture.*")


def session_admissions(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Write the session table and return it; a rerun writes the same rows in its place."""
    found = admitted_sessions(*[load_table(spark, root, name) for name in (
        "radius_accounting", "radius_authentications", "posture_assessments")])
    path = table or run_folder(spark, "session_admissions")
    found.write.mode("overwrite").parquet(path)
    return spark.read.schema(found.schema).parquet(path)


SESSION_ADMISSIONS_SQL = f"""
WITH s AS (SELECT acct_session_id, min({MAC_SQL.format('calling_station_id')}) AS mac, min(timestamp) AS started,
                  max(timestamp) AS ended, max(acct_session_time) AS seconds,
                  coalesce(max(acct_input_octets), 0) + coalesce(max(acct_output_octets), 0) AS octets
           FROM radius_accounting WHERE acct_session_id IS NOT NULL GROUP BY 1),
a AS (SELECT s.acct_session_id, arg_max(struct_pack(i := a.id, g := a.security_group, p := a.authorization_profiles),
                                        (a.timestamp, a.id)) AS a
      FROM s JOIN radius_authentications a ON {MAC_SQL.format('a.calling_station_id')} = s.mac
       AND a.timestamp <= s.started AND a.passed = 'Pass' GROUP BY 1),
p AS (SELECT s.acct_session_id, arg_max(struct_pack(p := p.posture_status), (p.timestamp, p.id)) AS p
      FROM s JOIN posture_assessments p ON {MAC_SQL.format('p.endpoint_mac_address')} = s.mac
       AND p.timestamp <= s.started GROUP BY 1)
SELECT s.*, a.a.i AS auth_id, a.a.g AS security_group, a.a.p AS authorization_profiles, p.p.p AS posture_status
FROM s LEFT JOIN a USING (acct_session_id) LEFT JOIN p USING (acct_session_id)
"""

# ---------------------------------------------------------------- runs and neighbouring rows


def _plain_user() -> Column:
    return F.lower(strip_outer_whitespace("username"))


def address_holders(accounting: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each unbroken run of records of one address with the same MAC and user, numbered in time order."""
    records = accounting.select("id", "timestamp", F.col("framed_ip_address").alias("ip"),
                                F.struct(usable_mac("calling_station_id").alias("mac"), _plain_user().alias("username")).alias("holder"))
    records = records.where("ip is not null and holder.mac is not null").dropDuplicates(["id"])
    key, order = ["ip"], ["timestamp", "id"]
    told = earlier(in_parts(records, key, order, partitions), key, order, previous=("last", F.col("holder")))
    begins = told.withColumn("begins", (~F.col("holder").eqNullSafe(F.col("previous"))).cast("long"))
    runs = earlier(begins, key, order, before=("sum", F.col("begins")))
    return runs.groupBy("ip", (F.col("before") + F.col("begins")).alias("run_no"), "holder").agg(
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"), F.count(F.lit(1)).alias("records")).select(
        "ip", "run_no", "holder.*", "first_seen", "last_seen", "records")


def address_holder_history(spark: SparkSession, root: str) -> DataFrame:
    """Who held each IP address when."""
    return address_holders(load_table(spark, root, "radius_accounting"))


ADDRESS_HOLDER_HISTORY_SQL = f"""
WITH r AS (SELECT DISTINCT ON (id) id, timestamp, framed_ip_address AS ip, {MAC_SQL.format('calling_station_id')} AS mac,
                  lower(trim(username, ' \t\n\r\x0b\x0c')) AS username
           FROM radius_accounting WHERE framed_ip_address IS NOT NULL AND {MAC_SQL.format('calling_station_id')} IS NOT NULL),
b AS (SELECT *, CASE WHEN row_number() OVER w > 1 AND lag(mac) OVER w = mac
                      AND lag(username) OVER w IS NOT DISTINCT FROM username THEN 0 ELSE 1 END AS begins
      FROM r WINDOW w AS (PARTITION BY ip ORDER BY timestamp, id)),
n AS (SELECT *, CAST(sum(begins) OVER (PARTITION BY ip ORDER BY timestamp, id) AS BIGINT) AS run_no FROM b)
SELECT ip, run_no, any_value(mac) AS mac, any_value(username) AS username, min(timestamp) AS first_seen,
       max(timestamp) AS last_seen, count(*) AS records
FROM n GROUP BY ip, run_no
"""


def jumps(auths: DataFrame, minutes: int = 60, partitions: int | None = None) -> DataFrame:
    """Successful logins whose region differs from that of the user's login before, ``minutes`` earlier at most."""
    region = F.get(F.split("location", "#", -1), F.lit(1))
    logins = auths.where("passed = 'Pass'").select(_plain_user().alias("username"), "id", region.alias("region"), "timestamp")
    logins = logins.where("username <> '' and region <> ''")
    key, order = ["username"], ["timestamp", "id"]
    told = earlier(in_parts(logins, key, order, partitions), key, order, previous=("last", F.struct("id", "region", "timestamp")))
    soon = F.col("timestamp") <= F.col("previous.timestamp") + F.make_dt_interval(mins=F.lit(minutes))
    return told.where((F.col("region") != F.col("previous.region")) & soon).select(
        F.col("id").alias("to_id"), "username", F.col("previous.id").alias("from_id"),
        F.col("previous.region").alias("from_region"), F.col("previous.timestamp").alias("from_time"),
        F.col("region").alias("to_region"), F.col("timestamp").alias("to_time"))


def region_jumps(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose successive logins come from different regions within an hour."""
    return jumps(load_table(spark, root, "radius_authentications"))


REGION_JUMPS_SQL = """
WITH l AS (SELECT lower(trim(username, ' \t\n\r\x0b\x0c')) AS username, id, split_part(location, '#', 2) AS region, timestamp
           FROM radius_authentications WHERE passed = 'Pass'),
p AS (SELECT id AS to_id, username, lag(id) OVER w AS from_id, lag(region) OVER w AS from_region,
             lag(timestamp) OVER w AS from_time, region AS to_region, timestamp AS to_time
      FROM l WHERE username <> '' AND region <> '' WINDOW w AS (PARTITION BY username ORDER BY timestamp, id))
SELECT * FROM p WHERE from_region <> to_region AND to_time - from_time <= INTERVAL 60 MINUTE
"""

# ---------------------------------------------------------------- sessions open at once


def device_sessions(accounting: DataFrame, *extra: Column) -> DataFrame:
    """Start and end of every session: the records that share a device and a session id."""
    return accounting.where("acct_session_id is not null").groupBy("device_name", "acct_session_id").agg(
        F.min("timestamp").alias("started"), F.max("timestamp").alias("ended"), *extra)


def session_peaks(accounting: DataFrame) -> DataFrame:
    """Per device and day: sessions open on it, the most open at one instant, and the first such instant.

    Starts and ends are counted per hour first.  How many sessions are open
    when an hour begins follows from the hours before, so a busy device is
    swept in one task per hour.
    """
    midnight = F.col("day").cast("timestamp_ntz")
    turns = device_sessions(accounting).select("device_name", F.explode(F.array(
        F.struct(F.col("started").alias("at"), F.lit(1).alias("opens")), F.struct(F.col("ended").alias("at"), F.lit(0).alias("opens")))).alias("e"))
    moments = turns.groupBy("device_name", hour_ntz("e.at").alias("hour"), "e.at").agg(
        F.sum("e.opens").alias("opened"), F.sum(1 - F.col("e.opens")).alias("closed"))
    upto = Window.partitionBy("device_name", "hour").orderBy("at")
    # A session is still open at the instant it ends.
    swept = moments.withColumn("open", F.sum(F.col("opened") - F.col("closed")).over(upto) + F.col("closed"))
    hours = swept.groupBy("device_name", "hour").agg(
        F.sum("opened").alias("opened"), F.sum(F.col("opened") - F.col("closed")).alias("left"),
        F.max("open").alias("peak"), F.min_by("at", F.struct(-F.col("open"), "at")).alias("at"))
    earlier_hours = Window.partitionBy("device_name").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("carried", F.coalesce(F.sum("left").over(earlier_hours), F.lit(0)))
    days = hours.groupBy("device_name", day_of("hour").alias("day")).agg(
        F.min_by("carried", "hour").alias("carried"), F.sum("opened").alias("opened"), F.sum("left").alias("left"),
        F.min(F.struct((-F.col("carried") - F.col("peak")).alias("less"), "at")).alias("top"))
    following = F.lead("day").over(Window.partitionBy("device_name").orderBy("day"))
    still = F.col("carried") + F.col("left")
    days = days.withColumn("quiet", F.when((still > 0) & (F.date_add("day", 1) < following), F.sequence(
        F.date_add("day", 1), F.date_sub(following, 1))))
    active = days.select("device_name", "day", (F.col("carried") + F.col("opened")).alias("sessions"),
                         F.greatest("carried", -F.col("top.less")).alias("peak_sessions"),
                         F.when(F.col("carried") >= -F.col("top.less"), midnight).otherwise(F.col("top.at")).alias("peak_at"))
    quiet = days.select("device_name", F.explode("quiet").alias("day"), still.alias("sessions"))
    return active.union(quiet.select("device_name", "day", "sessions", "sessions", midnight))


def concurrent_sessions_peak(spark: SparkSession, root: str) -> DataFrame:
    """Each network device's daily peak of simultaneously open sessions."""
    return session_peaks(load_table(spark, root, "radius_accounting"))


SESSIONS_SQL = """
SELECT device_name, acct_session_id, min(timestamp) AS started, max(timestamp) AS ended
FROM radius_accounting WHERE acct_session_id IS NOT NULL GROUP BY 1, 2
"""

CONCURRENT_SESSIONS_PEAK_SQL = f"""
WITH s AS ({SESSIONS_SQL}),
d AS (SELECT device_name, started, ended, CAST(unnest(generate_series(date_trunc('day', started), date_trunc('day', ended),
             INTERVAL 1 DAY)) AS DATE) AS day FROM s),
e AS (SELECT device_name, day, greatest(started, CAST(day AS TIMESTAMP)) AS moment, 1 AS step, 0 AS ends FROM d
      UNION ALL SELECT device_name, day, ended, -1, 1 FROM d WHERE ended < day + INTERVAL 1 DAY),
o AS (SELECT device_name, day, moment, ends, sum(step) OVER (PARTITION BY device_name, day ORDER BY moment, ends) AS open FROM e)
SELECT o.device_name, o.day, n.sessions, CAST(max(open) AS BIGINT) AS peak_sessions, arg_min(moment, (-open, moment)) AS peak_at
FROM o JOIN (SELECT device_name, day, count(*) AS sessions FROM d GROUP BY ALL) n USING (device_name, day)
WHERE ends = 0 GROUP BY ALL
"""


def cloned_macs(accounting: DataFrame, partitions: int | None = None) -> DataFrame:
    """MACs with sessions open on two or more devices at once: since when, how long, on how many."""
    sessions = device_sessions(accounting, F.min(usable_mac("calling_station_id")).alias("mac")).where("mac is not null")
    turns = sessions.select("mac", "device_name", F.explode(F.array(
        F.struct(F.col("started").alias("at"), F.lit(1).alias("step")), F.struct(F.col("ended").alias("at"), F.lit(-1).alias("step")))).alias("e"))
    moments = turns.groupBy("mac", "device_name", "e.at").agg(F.sum("e.step").alias("step")).where("step <> 0")
    own = ["mac", "device_name"]
    used = earlier(in_parts(moments, own, ["at"], partitions), own, ["at"], open=("sum", F.col("step")))
    # A device counts once, however many sessions the MAC has on it.
    change = (F.col("open") + F.col("step") > 0).cast("int") - (F.col("open") > 0).cast("int")
    devices = used.groupBy("mac", "at").agg(F.sum(change).alias("step")).where("step <> 0")
    told = earlier(in_parts(devices, ["mac"], ["at"], partitions), ["mac"], ["at"], before=("sum", F.col("step")))
    now = F.col("before") + F.col("step")
    begins, ends = (F.col("before") < 2) & (now >= 2), (F.col("before") >= 2) & (now < 2)
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("at"))
    return told.groupBy("mac").agg(
        F.min(F.when(begins, F.col("at"))).alias("first_at"),
        (F.sum(F.when(ends, micros).when(begins, -micros)) / 1_000_000).alias("overlap_seconds"),
        F.max(now).alias("max_devices")).where("max_devices >= 2")


def cloned_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """Endpoints whose MAC address is in use on several network devices at once."""
    return cloned_macs(load_table(spark, root, "radius_accounting"))


CLONED_ENDPOINTS_SQL = f"""
WITH s AS (SELECT device_name, min({MAC_SQL.format('calling_station_id')}) AS mac, min(timestamp) AS started, max(timestamp) AS ended
           FROM radius_accounting WHERE acct_session_id IS NOT NULL GROUP BY device_name, acct_session_id),
t AS (SELECT mac, started AS moment FROM s WHERE mac IS NOT NULL UNION SELECT mac, ended FROM s WHERE mac IS NOT NULL),
i AS (SELECT mac, moment, lead(moment) OVER (PARTITION BY mac ORDER BY moment) AS until FROM t),
n AS (SELECT i.mac, i.moment, i.until, count(DISTINCT s.device_name) AS devices
      FROM i JOIN s ON i.mac = s.mac AND s.started <= i.moment AND s.ended >= i.until GROUP BY ALL)
SELECT mac, min(moment) AS first_at, sum(date_diff('microsecond', moment, until)) / 1000000 AS overlap_seconds, max(devices) AS max_devices
FROM n WHERE devices >= 2 GROUP BY mac
"""

# ---------------------------------------------------------------- running counters


def hourly_traffic(accounting: DataFrame, partitions: int | None = None) -> DataFrame:
    """Octets per device and clock hour from the running totals of its sessions.

    What a record adds to its session's highest total so far is spread evenly
    over the time since the record before.
    """
    total = F.coalesce("acct_input_octets", F.lit(0)) + F.coalesce("acct_output_octets", F.lit(0))
    records = (accounting.where("acct_session_id is not null").dropDuplicates(["id"])
               .select("device_name", "acct_session_id", "timestamp", "id", total.alias("total")))
    key, order = ["device_name", "acct_session_id"], ["timestamp", "id"]
    told = earlier(in_parts(records, key, order, partitions), key, order, highest=("max", F.col("total")), since=("last", F.col("timestamp")))
    grown = told.withColumn("octets", F.col("total") - F.coalesce("highest", F.lit(0))).where("octets > 0").withColumn(
        "since", F.coalesce("since", "timestamp"))
    hours = grown.withColumn("hour", F.explode(F.sequence(hour_ntz("since"), hour_ntz("timestamp"), F.expr("interval 1 hour"))))
    begin = F.greatest("since", "hour")
    end = F.least("timestamp", F.col("hour") + F.expr("interval 1 hour"))
    span, part = F.timestamp_diff("MICROSECOND", F.col("since"), F.col("timestamp")), F.timestamp_diff("MICROSECOND", begin, end)
    shared = hours.withColumn("octets", F.when(span == 0, F.col("octets").cast("double")).otherwise(
        F.col("octets").cast("double") * part / span)).where("octets > 0")
    return shared.groupBy("device_name", "hour", "acct_session_id").agg(F.sum("octets").alias("octets")).groupBy(
        "device_name", "hour").agg(F.sum("octets").alias("octets"), F.count(F.lit(1)).alias("sessions"))


def traffic_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """The traffic of every network device per hour."""
    return hourly_traffic(load_table(spark, root, "radius_accounting"))


TRAFFIC_BY_HOUR_SQL = """
WITH r AS (SELECT DISTINCT ON (id) device_name, acct_session_id, timestamp, id,
                  coalesce(acct_input_octets, 0) + coalesce(acct_output_octets, 0) AS total
           FROM radius_accounting WHERE acct_session_id IS NOT NULL),
g AS (SELECT *, total - coalesce(max(total) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS octets,
             coalesce(lag(timestamp) OVER w, timestamp) AS since
      FROM r WINDOW w AS (PARTITION BY device_name, acct_session_id ORDER BY timestamp, id)),
h AS (SELECT *, unnest(generate_series(date_trunc('hour', since), date_trunc('hour', timestamp), INTERVAL 1 HOUR)) AS hour
      FROM g WHERE octets > 0),
s AS (SELECT device_name, acct_session_id, hour, CASE WHEN since = timestamp THEN octets::DOUBLE ELSE octets::DOUBLE
             * date_diff('microsecond', greatest(since, hour), least(timestamp, hour + INTERVAL 1 HOUR))
             / date_diff('microsecond', since, timestamp) END AS octets FROM h)
SELECT device_name, hour, sum(octets) AS octets, count(DISTINCT acct_session_id) AS sessions
FROM s WHERE octets > 0 GROUP BY device_name, hour
"""


def change_impact(changes: DataFrame, auths: DataFrame, minutes: int = 60, partitions: int | None = None) -> DataFrame:
    """Attempts and failures in the hour before and after each change that took effect.

    Both windows of a change are differences of running counts at three
    moments, so the log is walked once however many changes lie together.
    """
    kept = changes.where("failure_flag = 'false'").select(
        "id", F.col("timestamp").alias("changed_at"), "admin_name", "object_type", "object_name")
    step = F.make_dt_interval(mins=F.lit(minutes))
    asked = kept.select("id", F.posexplode(F.array(F.col("changed_at") - step, F.col("changed_at"), F.col("changed_at") + step)).alias("at", "time"))
    counts = auths.groupBy(F.col("timestamp").alias("time")).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("passed") == "Fail").alias("failures"))
    line = asked.unionByName(counts, allowMissingColumns=True).withColumns({
        "log": F.lit(0), "counts": F.col("id").isNull(), "id": F.coalesce("id", F.lit(0)), "at": F.coalesce("at", F.lit(0))})
    order = ["time", "counts", "id", "at"]  # attempts at the very moment belong to what follows it
    told = earlier(in_parts(line, ["log"], order, partitions), ["log"], order,
                   attempts_so_far=("sum", F.col("attempts")), failures_so_far=("sum", F.col("failures"))).where("not counts")
    at = lambda name, i: F.max(F.when(F.col("at") == i, F.col(f"{name}_so_far")))
    found = told.groupBy("id").agg(*[(at(name, i + 1) - at(name, i)).alias(f"{name}_{when}")
                                     for i, when in enumerate(("before", "after")) for name in ("attempts", "failures")])
    share = lambda when: F.try_divide(F.col(f"failures_{when}"), F.col(f"attempts_{when}"))
    return kept.join(found, "id").select(*kept.columns, "attempts_before", "failures_before", "attempts_after",
                                         "failures_after", (share("after") - share("before")).alias("failure_rise"))


def config_change_impact(spark: SparkSession, root: str) -> DataFrame:
    """How authentication failures moved around every configuration change."""
    return change_impact(load_table(spark, root, "config_audit"), load_table(spark, root, "radius_authentications"))


CONFIG_CHANGE_IMPACT_SQL = """
WITH c AS (SELECT id, timestamp AS changed_at, admin_name, object_type, object_name FROM config_audit WHERE failure_flag = 'false'),
n AS (SELECT c.*, count(*) FILTER (WHERE a.timestamp < changed_at) AS attempts_before,
             count(*) FILTER (WHERE a.timestamp < changed_at AND passed = 'Fail') AS failures_before,
             count(*) FILTER (WHERE a.timestamp >= changed_at) AS attempts_after,
             count(*) FILTER (WHERE a.timestamp >= changed_at AND passed = 'Fail') AS failures_after
      FROM c LEFT JOIN radius_authentications a ON a.timestamp >= changed_at - INTERVAL 1 HOUR
       AND a.timestamp < changed_at + INTERVAL 1 HOUR GROUP BY ALL)
SELECT *, CASE WHEN attempts_before > 0 AND attempts_after > 0
               THEN failures_after / attempts_after - failures_before / attempts_before END AS failure_rise FROM n
"""
