"""Administration audit and node-health reports: admin logins, configuration
changes, API operations, node KPIs, daily and last-hour utilization, and
plain listings of the device inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nacflow.functions.numeric import round_half_up
from nacflow.functions.text import ellipsize
from nacflow.functions.timeutil import AS_OF, cut_seconds, day_of, hour_ntz, recent_rows
from nacflow.operators.relational import browse, top_k
from nacflow.sources.tables import load_table


def login_counts(logins: DataFrame) -> DataFrame:
    return (logins.groupBy("admin_name").agg(
        F.count(F.lit(1)).alias("logins"), F.max("timestamp").alias("last_time"),
        F.max("ise_node").alias("ise_node"), F.max("admin_session").alias("admin_session"),
        F.max("event_details").alias("event"))
        .orderBy(F.col("logins").desc(), "admin_name"))


def admin_login_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per administrator: logins and the latest time, node, session and details."""
    return login_counts(load_table(spark, root, "admin_logins"))


ADMIN_LOGIN_COUNTS_SQL = """
SELECT admin_name, count(*) AS logins, max(timestamp) AS last_time, max(ise_node) AS ise_node,
       max(admin_session) AS admin_session, max(event_details) AS event
FROM admin_logins GROUP BY admin_name ORDER BY logins DESC, admin_name
"""


def logins_of(logins: DataFrame, admin: str = "helpdesk01", n: int = 100, width: int = 40) -> DataFrame:
    rows = logins.filter(F.col("admin_name") == admin)
    return top_k(rows, [F.col("timestamp"), F.col("id")], n).select(
        "id", cut_seconds("timestamp").alias("timestamp"), "ip_address", "admin_name", "admin_session",
        ellipsize("event_details", width, "...").alias("event_details"), "event")


def admin_logins_for(spark: SparkSession, root: str) -> DataFrame:
    """The first 100 login events of helpdesk01 with shortened details."""
    return logins_of(load_table(spark, root, "admin_logins"))


ADMIN_LOGINS_FOR_SQL = """
SELECT id, date_trunc('second', timestamp) AS timestamp, ip_address, admin_name, admin_session,
       CASE WHEN length(event_details) > 40 THEN substr(event_details, 1, 39) || '...' ELSE event_details END
         AS event_details, event
FROM admin_logins WHERE admin_name = 'helpdesk01' ORDER BY timestamp, id LIMIT 100
"""


def recent_changes(audit: DataFrame, as_of=AS_OF, days: int = 1, admin: str | None = None) -> DataFrame:
    rows = recent_rows(audit, "timestamp", as_of, days=days)
    if admin is not None:
        rows = rows.filter(F.col("admin_name") == admin)
    return rows.select("id", "timestamp", "admin_name", "event", "failure_flag", "ise_node", "details",
                       "modified_properties", "object_name", "object_type").orderBy("timestamp", "id")


def config_changes_recent(spark: SparkSession, root: str) -> DataFrame:
    """Configuration changes of the last day."""
    return recent_changes(load_table(spark, root, "config_audit"))


CONFIG_CHANGES_RECENT_SQL = """
SELECT id, timestamp, admin_name, event, failure_flag, ise_node, details, modified_properties, object_name,
       object_type
FROM config_audit WHERE timestamp > TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 1 DAY ORDER BY timestamp, id
"""


def changed_object_types(audit: DataFrame) -> DataFrame:
    return audit.select("object_type").filter(F.col("object_type").isNotNull()).distinct()


def config_object_types(spark: SparkSession, root: str) -> DataFrame:
    """Distinct types of changed configuration objects."""
    return changed_object_types(load_table(spark, root, "config_audit"))


CONFIG_OBJECT_TYPES_SQL = "SELECT DISTINCT object_type FROM config_audit WHERE object_type IS NOT NULL"


def api_calls(operations: DataFrame, admin: str | None = None, as_of=AS_OF, days: int | None = None) -> DataFrame:
    """REST calls with method, status and latency in ms, oldest first.

    Optionally of one administrator, and of the last ``days`` days.  A call
    without a response has no code and no latency.
    """
    rows = operations if admin is None else operations.filter(F.col("administrator") == admin)
    if days is not None:
        rows = recent_rows(rows, "logged_at", as_of, days=days)
    return rows.select("id", "logged_at", "administrator", "server", F.col("http_method").alias("method"), "request_name",
                       "http_code", "http_status", F.col("response_duration").alias("latency_ms"),
                       "error_message").orderBy("logged_at", "id")


def api_operations(spark: SparkSession, root: str) -> DataFrame:
    """All REST calls made to the appliance, with outcome and latency."""
    return api_calls(load_table(spark, root, "openapi_operations"))


API_OPERATIONS_SQL = """
SELECT id, logged_at, administrator, server, http_method AS method, request_name, http_code, http_status,
       response_duration AS latency_ms, error_message
FROM openapi_operations ORDER BY logged_at, id
"""


def daily_utilization(system: DataFrame) -> DataFrame:
    return (system.groupBy(day_of("timestamp").alias("day"), F.col("ise_node").alias("node")).agg(
        F.avg("cpu_utilization").alias("cpu_avg"), F.max("cpu_utilization").alias("cpu_max"),
        F.max("cpu_count").alias("cpus"), F.avg("memory_utilization").alias("mem_avg"),
        F.max("memory_utilization").alias("mem_max"))
        .orderBy("day", "node"))


def system_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day and node: average and peak CPU and memory, CPU count."""
    return daily_utilization(load_table(spark, root, "system_summary"))


SYSTEM_DAILY_SQL = """
SELECT CAST(timestamp AS DATE) AS day, ise_node AS node, avg(cpu_utilization) AS cpu_avg,
       max(cpu_utilization) AS cpu_max, max(cpu_count) AS cpus, avg(memory_utilization) AS mem_avg,
       max(memory_utilization) AS mem_max
FROM system_summary GROUP BY 1, 2 ORDER BY 1, 2
"""


def last_hour_utilization(system: DataFrame, as_of=AS_OF, hours: int = 1) -> DataFrame:
    def pct2(c):
        return round_half_up(c, 2, "decimal(5,2)")

    def whole(c):
        return round_half_up(c, 0, "int")

    return (recent_rows(system, "timestamp", as_of, hours=hours).select(
        "id", cut_seconds("timestamp").alias("timestamp"), "ise_node", F.col("cpu_count").alias("cpus"),
        pct2("cpu_utilization").alias("cpu_util"), pct2("memory_utilization").alias("mem_util"),
        whole("diskspace_root").alias("root_disk"), whole("diskspace_boot").alias("boot_disk"),
        whole("diskspace_opt").alias("opt_disk"), whole("diskspace_storedconfig").alias("config_disk"),
        whole("diskspace_tmp").alias("tmp_disk"))
        .orderBy("timestamp", "id"))


def system_last_hour(spark: SparkSession, root: str) -> DataFrame:
    """Node CPU, memory and disk utilizations of the last hour."""
    return last_hour_utilization(load_table(spark, root, "system_summary"))


SYSTEM_LAST_HOUR_SQL = """
SELECT id, date_trunc('second', timestamp) AS timestamp, ise_node, cpu_count AS cpus,
       CAST(round(CAST(cpu_utilization AS DECIMAL(18,6)), 2) AS DECIMAL(5,2)) AS cpu_util,
       CAST(round(CAST(memory_utilization AS DECIMAL(18,6)), 2) AS DECIMAL(5,2)) AS mem_util,
       CAST(round(CAST(diskspace_root AS DECIMAL(18,6)), 0) AS INTEGER) AS root_disk,
       CAST(round(CAST(diskspace_boot AS DECIMAL(18,6)), 0) AS INTEGER) AS boot_disk,
       CAST(round(CAST(diskspace_opt AS DECIMAL(18,6)), 0) AS INTEGER) AS opt_disk,
       CAST(round(CAST(diskspace_storedconfig AS DECIMAL(18,6)), 0) AS INTEGER) AS config_disk,
       CAST(round(CAST(diskspace_tmp AS DECIMAL(18,6)), 0) AS INTEGER) AS tmp_disk
FROM system_summary WHERE timestamp > TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 1 HOUR
ORDER BY timestamp, id
"""


def node_figures(system: DataFrame, auths: DataFrame, as_of=AS_OF, days: int = 1) -> DataFrame:
    """Per node and hour of the last day: request throughput and latency from
    the authentication log, CPU and memory load from the health samples."""
    load = (recent_rows(system, "timestamp", as_of, days=days)
            .groupBy("ise_node", hour_ntz("timestamp").alias("hour")).agg(
                F.avg("cpu_utilization").alias("cpu_avg"), F.max("cpu_utilization").alias("cpu_max"),
                F.avg("memory_utilization").alias("mem_avg")))
    traffic = (recent_rows(auths, "timestamp", as_of, days=days)
               .groupBy("ise_node", hour_ntz("timestamp").alias("hour")).agg(
                   F.count(F.lit(1)).alias("requests"), F.avg("response_time").alias("latency_avg_ms"),
                   F.max("response_time").alias("latency_max_ms")))
    return (load.join(traffic, ["ise_node", "hour"], "full")
            .select("ise_node", "hour", F.coalesce("requests", F.lit(0).cast("bigint")).alias("requests"),
                    "latency_avg_ms", "latency_max_ms", "cpu_avg", "cpu_max", "mem_avg")
            .orderBy(F.col("hour").desc(), "ise_node"))


def node_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per node and hour of the last day: request throughput, latency and load."""
    return node_figures(load_table(spark, root, "system_summary"),
                        load_table(spark, root, "radius_authentications"))


def devices_by_name(devices: DataFrame) -> DataFrame:
    return browse(devices, order=[F.col("name")])


def network_devices_listing(spark: SparkSession, root: str) -> DataFrame:
    """All network devices ordered by name."""
    return devices_by_name(load_table(spark, root, "network_devices"))


NETWORK_DEVICES_LISTING_SQL = "SELECT * FROM network_devices ORDER BY name"
