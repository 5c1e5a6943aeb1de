"""Endpoint reports and jobs: current endpoint state, activity, random and
unprofiled endpoints, vendor enrichment, logical profiles, MAC cleansing
and validation, endpoints to provision, and the current-state merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nacflow.functions.mac import (
    colon_mac, format_mac, hex_digits_upper, is_hex12, is_random_mac, mac_well_formed,
    nic_of, normalize_mac, oui_of, usable_mac,
)
from nacflow.functions.numeric import ratio_half_up
from nacflow.functions.timeutil import AS_OF, cut_seconds_tz, days_before_as_of, utc_ts
from nacflow.operators.lookup import bounded_broadcast
from nacflow.session import read_if_written, run_folder
from nacflow.sources.registry import REGISTRY_SQL, parse_registry
from nacflow.sources.tables import load_table

WINNER_ORDER = ["version", "update_time", "id"]


def endpoints(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "endpoints_data")


def registry(spark: SparkSession, root: str) -> DataFrame:
    return parse_registry(load_table(spark, root, "oui_registry"))


def current_endpoints(snapshots: DataFrame) -> DataFrame:
    """One row per MAC: highest version, then latest update_time (NULL earliest), then highest id.

    The winner is chosen on the narrow ordering columns only (a hash
    aggregate of (version, update_time, id) per MAC), then the winning ids
    select the snapshot rows with a semi join.  Reports that need a few
    columns therefore scan only those, never the free-text attributes.
    """
    order = F.struct(*WINNER_ORDER)
    winners = snapshots.groupBy("mac_address").agg(F.max(order).alias("_w")).select(F.col("_w.id").alias("id"))
    return snapshots.join(winners, "id", "left_semi")


CURRENT_SQL = """
SELECT * FROM endpoints_data
QUALIFY row_number() OVER (PARTITION BY mac_address
                           ORDER BY version DESC, update_time DESC NULLS LAST, id DESC) = 1
"""


def _random_flag(c="mac_address"):
    return F.coalesce(is_random_mac(c), F.lit(False))


# ---------------------------------------------------------------- reports


def activity(current: DataFrame, as_of=AS_OF) -> DataFrame:
    return current.select(
        "mac_address",
        F.when(is_random_mac("mac_address"), F.substring("mac_address", 2, 1)).alias("random_digit"),
        cut_seconds_tz("create_time").alias("created"), cut_seconds_tz("update_time").alias("updated"),
        days_before_as_of("update_time", as_of, tz=True).alias("inactive_days"),
        days_before_as_of("create_time", as_of, tz=True).alias("age_days"),
        "endpoint_ip", "endpoint_policy", F.col("matched_value").alias("cf"),
        F.col("static_assignment").alias("is_static"), F.col("static_group_assignment").alias("static_group"),
        "version").orderBy(F.col("updated").desc_nulls_last(), "mac_address")


def endpoint_activity(spark: SparkSession, root: str) -> DataFrame:
    """Current endpoints with random-MAC digit, times, days inactive and age."""
    return activity(current_endpoints(endpoints(spark, root)))


ENDPOINT_ACTIVITY_SQL = f"""
WITH c AS ({CURRENT_SQL})
SELECT mac_address,
       CASE WHEN upper(substr(mac_address, 2, 1)) IN ('2', '6', 'A', 'E') THEN substr(mac_address, 2, 1) END
         AS random_digit,
       date_trunc('second', create_time) AS created, date_trunc('second', update_time) AS updated,
       CAST(((200 * date_diff('second', date_trunc('second', update_time), TIMESTAMPTZ '2026-12-01 00:00:00+00')
              + 86400) // (2 * 86400)) / 100.0 AS DECIMAL(10,2)) AS inactive_days,
       CAST(((200 * date_diff('second', date_trunc('second', create_time), TIMESTAMPTZ '2026-12-01 00:00:00+00')
              + 86400) // (2 * 86400)) / 100.0 AS DECIMAL(10,2)) AS age_days,
       endpoint_ip, endpoint_policy, matched_value AS cf, static_assignment AS is_static,
       static_group_assignment AS static_group, version
FROM c
"""


def random_endpoints(current: DataFrame) -> DataFrame:
    return current.filter(is_random_mac("mac_address")).select(
        "mac_address", F.substring("mac_address", 2, 1).alias("random_digit"), "endpoint_policy", "create_time")


def endpoints_random(spark: SparkSession, root: str) -> DataFrame:
    """Current endpoints with randomized (locally administered) MACs."""
    return random_endpoints(current_endpoints(endpoints(spark, root)))


ENDPOINTS_RANDOM_SQL = f"""
WITH c AS ({CURRENT_SQL})
SELECT mac_address, substr(mac_address, 2, 1) AS random_digit, endpoint_policy, create_time
FROM c WHERE upper(substr(mac_address, 2, 1)) IN ('2', '6', 'A', 'E')
"""


def unknown_endpoints(current: DataFrame) -> DataFrame:
    return current.filter(F.col("endpoint_policy") == "Unknown").select(
        "mac_address", _random_flag().alias("random"), F.col("matched_value").alias("cf"),
        "create_time", "update_time")


def endpoints_unknown(spark: SparkSession, root: str) -> DataFrame:
    """Current endpoints still profiled Unknown, with random flag and certainty factor."""
    return unknown_endpoints(current_endpoints(endpoints(spark, root)))


ENDPOINTS_UNKNOWN_SQL = f"""
WITH c AS ({CURRENT_SQL})
SELECT mac_address, coalesce(upper(substr(mac_address, 2, 1)) IN ('2', '6', 'A', 'E'), false) AS random,
       matched_value AS cf, create_time, update_time
FROM c WHERE endpoint_policy = 'Unknown'
"""


def profile_event_counts(profiled: DataFrame) -> DataFrame:
    return profiled.groupBy("endpoint_profile").agg(F.count("endpoint_profile").alias("events"))


def profile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Profiling events per endpoint profile."""
    return profile_event_counts(load_table(spark, root, "profiled_endpoints"))


PROFILE_COUNTS_SQL = """
SELECT endpoint_profile, count(endpoint_profile) AS events FROM profiled_endpoints GROUP BY 1
"""


# Endpoint profiles counted per profiling probe, as listed by the profiling report.
PROBE_REPORT_PROFILES = [
    "Cisco-Device",
    "Macintosh-Workstation",
    "Microsoft-Workstation",
    "RedHat-Workstation",
    "VMWare-Device",
    "Windows10-Workstation",
    "Windows11-Workstation",
    "Xerox-Device",
]


def profiles_by_probe_source(profiled: DataFrame, profiles: list[str] = PROBE_REPORT_PROFILES) -> DataFrame:
    """Per probe source, one event count column per listed profile (0 when none).

    A pivot with its values fixed up front: one pass of conditional counts,
    no extra job to discover the pivot values.
    """
    return profiled.groupBy("source").agg(
        *[F.count_if(F.col("endpoint_profile") == p).alias(p) for p in profiles])


def profiles_by_probe(spark: SparkSession, root: str) -> DataFrame:
    """Per probe source, event counts of the profiling report's eight profiles."""
    return profiles_by_probe_source(load_table(spark, root, "profiled_endpoints"))


PROFILES_BY_PROBE_SQL = "SELECT source, " + ", ".join(
    f"count(*) FILTER (WHERE endpoint_profile = '{p}') AS \"{p}\"" for p in PROBE_REPORT_PROFILES
) + " FROM profiled_endpoints GROUP BY source"


def logical_members(current: DataFrame, logical: DataFrame) -> DataFrame:
    """Endpoints whose policy equals a logical profile's whole assigned_policies text."""
    prof = bounded_broadcast(logical.select("logical_profile", "assigned_policies")
                             .filter(F.col("assigned_policies").isNotNull()))
    return current.select("mac_address", "endpoint_policy").join(
        prof, current.endpoint_policy == prof.assigned_policies, "inner").select(
        "logical_profile", "assigned_policies", "mac_address")


def logical_profile_members(spark: SparkSession, root: str) -> DataFrame:
    """Current endpoints belonging to each logical profile."""
    return logical_members(current_endpoints(endpoints(spark, root)),
                           load_table(spark, root, "logical_profiles"))


LOGICAL_PROFILE_MEMBERS_SQL = f"""
WITH c AS ({CURRENT_SQL})
SELECT l.logical_profile, l.assigned_policies, c.mac_address
FROM c JOIN logical_profiles l ON c.endpoint_policy = l.assigned_policies
"""

# ---------------------------------------------------------------- vendors


def oui_registry_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse the registry and land it as a Parquet lookup table; returns the landed table."""
    out = out or run_folder(spark, "oui_registry")
    registry(spark, root).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def oui_registry_load(spark: SparkSession, root: str) -> DataFrame:
    """Parse the vendor registry and land the OUI lookup table."""
    return oui_registry_table(spark, root)


OUI_REGISTRY_LOAD_SQL = REGISTRY_SQL


def enrich_vendor(df: DataFrame, mac_col: str, ouis: DataFrame, unknown: str = "Unknown") -> DataFrame:
    """Add ``oui`` (first six hex digits) and ``vendor`` (registered organization or Unknown)."""
    keyed = df.withColumn("oui", F.substring(hex_digits_upper(mac_col), 1, 6))
    reg = bounded_broadcast(ouis.select("oui", F.col("organization").alias("vendor")))
    return keyed.join(reg, "oui", "left").withColumn("vendor", F.coalesce("vendor", F.lit(unknown)))


def vendor_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Each endpoint MAC with its OUI and registered vendor (Unknown when absent)."""
    macs = endpoints(spark, root).select("mac_address").distinct()
    return enrich_vendor(macs, "mac_address", registry(spark, root)).select("mac_address", "oui", "vendor")


VENDOR_ENRICH_SQL = f"""
WITH r AS ({REGISTRY_SQL}),
m AS (SELECT DISTINCT mac_address FROM endpoints_data)
SELECT m.mac_address, substr(upper(regexp_replace(m.mac_address, '[^0-9A-Fa-f]', '', 'g')), 1, 6) AS oui,
       coalesce(r.organization, 'Unknown') AS vendor
FROM m LEFT JOIN r ON substr(upper(regexp_replace(m.mac_address, '[^0-9A-Fa-f]', '', 'g')), 1, 6) = r.oui
"""


def ouis_per_vendor(ouis: DataFrame) -> DataFrame:
    """Each organization's OUIs (sorted) and their number; bounded by the registry size."""
    return ouis.groupBy("organization").agg(
        F.count(F.lit(1)).alias("oui_count"), F.array_sort(F.collect_list("oui")).alias("ouis"))


def vendor_ouis(spark: SparkSession, root: str) -> DataFrame:
    """Each registered organization's OUIs and their number."""
    return ouis_per_vendor(registry(spark, root))


VENDOR_OUIS_SQL = f"""
WITH r AS ({REGISTRY_SQL})
SELECT organization, count(*) AS oui_count, list_sort(list(oui)) AS ouis FROM r GROUP BY organization
"""


def find_vendor_ouis(ouis: DataFrame, org: str, exact: bool = True) -> DataFrame:
    """A vendor's OUIs by exact name, or by case-insensitive regular expression."""
    cond = (F.col("organization") == org) if exact else F.col("organization").rlike("(?i)" + org)
    return ouis.filter(cond)


def unknown_registered(current: DataFrame, ouis: DataFrame) -> DataFrame:
    """Non-random endpoints still profiled Unknown whose OUI is registered."""
    cands = current.filter((F.col("endpoint_policy") == "Unknown") & ~_random_flag()).withColumn(
        "oui", F.substring(hex_digits_upper("mac_address"), 1, 6))
    reg = bounded_broadcast(ouis.select("oui", F.col("organization").alias("vendor")))
    return cands.join(reg, "oui", "inner").select("mac_address", "oui", "vendor", "matched_value", "create_time")


def unknown_with_vendor(spark: SparkSession, root: str) -> DataFrame:
    """Non-random Unknown endpoints whose OUI is registered: candidates for profiling rules."""
    return unknown_registered(current_endpoints(endpoints(spark, root)), registry(spark, root))


UNKNOWN_WITH_VENDOR_SQL = f"""
WITH r AS ({REGISTRY_SQL}), c AS ({CURRENT_SQL})
SELECT c.mac_address, r.oui, r.organization AS vendor, c.matched_value, c.create_time
FROM c JOIN r ON substr(upper(regexp_replace(c.mac_address, '[^0-9A-Fa-f]', '', 'g')), 1, 6) = r.oui
WHERE c.endpoint_policy = 'Unknown'
  AND NOT coalesce(upper(substr(c.mac_address, 2, 1)) IN ('2', '6', 'A', 'E'), false)
"""


def failures_by_vendor(auths: DataFrame, ouis: DataFrame) -> DataFrame:
    """Attempts and failures per vendor of the attempt's MAC.

    Attempts are reduced to per-OUI counts before the registry lookup, so the
    join touches one row per OUI instead of one per attempt.
    """
    per_oui = auths.select(oui_of(usable_mac("calling_station_id")).alias("oui"), "passed").groupBy("oui").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("passed") == "Fail").alias("failures"))
    reg = bounded_broadcast(ouis.select("oui", "organization"))
    named = per_oui.join(reg, "oui", "left").select(
        F.when(F.col("oui").isNotNull(), F.coalesce("organization", F.lit("Unknown"))).alias("vendor"),
        "attempts", "failures")
    agg = named.groupBy("vendor").agg(F.sum("attempts").alias("attempts"), F.sum("failures").alias("failures"))
    return agg.select("vendor", "attempts", "failures",
                      ratio_half_up(F.col("failures") * 100, "attempts", 2, False).alias("fail_pct"))


def vendor_auth_failures(spark: SparkSession, root: str) -> DataFrame:
    """Attempts, failures and failure percentage per endpoint vendor."""
    return failures_by_vendor(load_table(spark, root, "radius_authentications"), registry(spark, root))


_NORM_SQL = "upper(regexp_replace(trim(calling_station_id, ' \t\n\r'), '[!-/:-@\\[-`{-~]', '', 'g'))"

VENDOR_AUTH_FAILURES_SQL = f"""
WITH r AS ({REGISTRY_SQL}),
a AS (SELECT CASE WHEN regexp_full_match({_NORM_SQL}, '[0-9A-F]{{12}}') THEN substr({_NORM_SQL}, 1, 6) END AS oui,
             passed FROM radius_authentications),
g AS (SELECT CASE WHEN a.oui IS NOT NULL THEN coalesce(r.organization, 'Unknown') END AS vendor,
             count(*) AS attempts, count(*) FILTER (WHERE passed = 'Fail') AS failures
      FROM a LEFT JOIN r ON a.oui = r.oui GROUP BY 1)
SELECT vendor, attempts, failures,
       CAST(((20000 * failures + attempts) // (2 * attempts)) / 100.0 AS DECIMAL(10,2)) AS fail_pct
FROM g
"""

# ---------------------------------------------------------------- MAC jobs


def clean_macs(values: DataFrame, col: str = "raw", sep: str = "-", digits: int = 2) -> DataFrame:
    """Normalized form, grouped form, OUI, NIC and random flag of each raw MAC string."""
    n = normalize_mac(col)
    ok = is_hex12(n)
    return values.select(
        F.col(col).alias("raw"), n.alias("normalized"),
        F.when(ok, format_mac(n, sep, digits)).alias("formatted"),
        F.when(ok, oui_of(n)).alias("oui"), F.when(ok, nic_of(n)).alias("nic"),
        F.when(ok, is_random_mac(n)).alias("is_random"))


def wire_macs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-NULL MAC strings seen in authentication and accounting logs."""
    a = load_table(spark, root, "radius_authentications").select(F.col("calling_station_id").alias("raw"))
    b = load_table(spark, root, "radius_accounting").select(F.col("calling_station_id").alias("raw"))
    return a.union(b).filter(F.col("raw").isNotNull()).distinct()


def mac_clean(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct wire MAC string normalized, formatted and classified."""
    return clean_macs(wire_macs(spark, root))


MAC_CLEAN_SQL = f"""
WITH v AS (SELECT calling_station_id FROM radius_authentications UNION
           SELECT calling_station_id FROM radius_accounting),
n AS (SELECT calling_station_id AS raw, {_NORM_SQL} AS normalized FROM v WHERE calling_station_id IS NOT NULL)
SELECT raw, normalized,
       CASE WHEN regexp_full_match(normalized, '[0-9A-F]{{12}}') THEN
         substr(normalized, 1, 2) || '-' || substr(normalized, 3, 2) || '-' || substr(normalized, 5, 2) || '-' ||
         substr(normalized, 7, 2) || '-' || substr(normalized, 9, 2) || '-' || substr(normalized, 11, 2) END AS formatted,
       CASE WHEN regexp_full_match(normalized, '[0-9A-F]{{12}}') THEN substr(normalized, 1, 6) END AS oui,
       CASE WHEN regexp_full_match(normalized, '[0-9A-F]{{12}}') THEN substr(normalized, 7, 6) END AS nic,
       CASE WHEN regexp_full_match(normalized, '[0-9A-F]{{12}}') THEN substr(normalized, 2, 1) IN ('2', '6', 'A', 'E') END
         AS is_random
FROM n
"""


def validate_macs(df: DataFrame, col: str = "calling_station_id") -> DataFrame:
    """Flag well-formed MACs and give their twelve upper-case hex digits."""
    ok = mac_well_formed(col)
    return df.withColumn("valid", ok).withColumn("mac", F.when(ok, hex_digits_upper(col)))


def split_valid_macs(spark: SparkSession, df: DataFrame, quarantine: str) -> DataFrame:
    """Write rows with a malformed MAC to ``quarantine`` and return all rows flagged."""
    flagged = validate_macs(df)
    (flagged.filter(~F.col("valid")).withColumn("reason", F.lit("malformed calling_station_id"))
     .write.mode("overwrite").parquet(quarantine))
    return flagged


def mac_validate(spark: SparkSession, root: str) -> DataFrame:
    """Authentication rows flagged by MAC well-formedness; malformed ones land in a quarantine."""
    auths = load_table(spark, root, "radius_authentications").select("id", "calling_station_id")
    out = split_valid_macs(spark, auths, run_folder(spark, "mac_quarantine"))
    return out.select("id", "calling_station_id", "valid", "mac")


MAC_VALIDATE_SQL = """
SELECT id, calling_station_id,
       coalesce(length(calling_station_id) IN (12, 14, 17)
         AND regexp_full_match(calling_station_id, '[0-9A-Fa-f][0-9A-Fa-f:.\\-]*[0-9A-Fa-f]')
         AND length(regexp_replace(calling_station_id, '[^0-9A-Fa-f]', '', 'g')) = 12, false) AS valid,
       CASE WHEN coalesce(length(calling_station_id) IN (12, 14, 17)
         AND regexp_full_match(calling_station_id, '[0-9A-Fa-f][0-9A-Fa-f:.\\-]*[0-9A-Fa-f]')
         AND length(regexp_replace(calling_station_id, '[^0-9A-Fa-f]', '', 'g')) = 12, false)
         THEN upper(regexp_replace(calling_station_id, '[^0-9A-Fa-f]', '', 'g')) END AS mac
FROM radius_authentications
"""


def to_create(auths: DataFrame, snapshots: DataFrame) -> DataFrame:
    """MACs seen authenticating, well formed, and absent from the endpoint table.

    group_name is the identity group of the MAC's latest attempt (ties: highest id).
    """
    cands = auths.filter(mac_well_formed("calling_station_id")).select(
        colon_mac(hex_digits_upper("calling_station_id")).alias("mac_address"), "identity_group", "timestamp", "id")
    latest = cands.groupBy("mac_address").agg(
        F.max_by("identity_group", F.struct("timestamp", "id")).alias("identity_group"))
    fresh = latest.join(snapshots.select("mac_address").distinct(), "mac_address", "left_anti")
    group = F.coalesce("identity_group", F.lit("Unknown"))
    return fresh.select("mac_address", group.alias("group_name"), (group != "Unknown").alias("static_group_assignment"))


def endpoints_to_create(spark: SparkSession, root: str) -> DataFrame:
    """MACs seen authenticating but absent from the endpoint table, with their identity group."""
    return to_create(load_table(spark, root, "radius_authentications"), endpoints(spark, root))


ENDPOINTS_TO_CREATE_SQL = """
WITH c AS (
  SELECT array_to_string([substr(h, i, 2) FOR i IN [1, 3, 5, 7, 9, 11]], ':') AS mac_address,
         identity_group, timestamp, id
  FROM (SELECT *, upper(regexp_replace(calling_station_id, '[^0-9A-Fa-f]', '', 'g')) AS h
        FROM radius_authentications)
  WHERE length(calling_station_id) IN (12, 14, 17)
    AND regexp_full_match(calling_station_id, '[0-9A-Fa-f][0-9A-Fa-f:.\\-]*[0-9A-Fa-f]')
    AND length(regexp_replace(calling_station_id, '[^0-9A-Fa-f]', '', 'g')) = 12),
l AS (SELECT mac_address, arg_max(identity_group, (timestamp, id)) AS g FROM c GROUP BY 1)
SELECT mac_address, coalesce(g, 'Unknown') AS group_name, coalesce(g, 'Unknown') <> 'Unknown' AS static_group_assignment
FROM l WHERE mac_address NOT IN (SELECT mac_address FROM endpoints_data)
"""

# ---------------------------------------------------------------- new endpoints


def new_since(snapshots: DataFrame, ouis: DataFrame, after: str = "2026-11-25 00:00:00") -> DataFrame:
    """Non-random endpoints created at or after ``after`` (UTC), with OUI vendor.

    Values come from each MAC's earliest snapshot (lowest version, then id).
    """
    fresh = snapshots.filter((F.col("create_time") >= utc_ts(after)) & ~_random_flag())
    first = fresh.groupBy("mac_address").agg(
        F.min_by(F.struct("create_time", "endpoint_ip", "endpoint_policy", "matched_value"),
                 F.struct("version", "id")).alias("s"))
    flat = first.select(F.col("mac_address").alias("mac"), F.lit(False).alias("random"),
                        cut_seconds_tz("s.create_time").alias("created"), "s.endpoint_ip", "s.endpoint_policy",
                        F.col("s.matched_value").alias("cf"))
    named = enrich_vendor(flat, "mac", ouis).withColumnRenamed("vendor", "ieee_oui_org")
    return named.select("mac", "random", "created", "endpoint_ip", "endpoint_policy", "cf", "oui",
                        "ieee_oui_org").orderBy("created", "mac")


def new_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """Non-random endpoints created since the cursor, with the vendor of their OUI."""
    return new_since(endpoints(spark, root), registry(spark, root))


NEW_ENDPOINTS_SQL = f"""
WITH r AS ({REGISTRY_SQL}),
f AS (SELECT * FROM endpoints_data
      WHERE create_time >= TIMESTAMPTZ '2026-11-25 00:00:00+00'
        AND NOT coalesce(upper(substr(mac_address, 2, 1)) IN ('2', '6', 'A', 'E'), false)
      QUALIFY row_number() OVER (PARTITION BY mac_address ORDER BY version, id) = 1)
SELECT f.mac_address AS mac, false AS random, date_trunc('second', f.create_time) AS created, f.endpoint_ip,
       f.endpoint_policy, f.matched_value AS cf,
       substr(upper(regexp_replace(f.mac_address, '[^0-9A-Fa-f]', '', 'g')), 1, 6) AS oui,
       coalesce(r.organization, 'Unknown') AS ieee_oui_org
FROM f LEFT JOIN r ON substr(upper(regexp_replace(f.mac_address, '[^0-9A-Fa-f]', '', 'g')), 1, 6) = r.oui
ORDER BY created, mac
"""

# ---------------------------------------------------------------- current-state table

STATE_COLUMNS = ["mac_address", "id", "create_time", "update_time", "endpoint_ip", "endpoint_policy",
                 "matched_value", "static_assignment", "static_group_assignment", "identity_group",
                 "hostname", "custom_attributes", "version"]


def _as_state(snapshots: DataFrame) -> DataFrame:
    return snapshots.select(*STATE_COLUMNS, F.array("version").alias("versions"),
                            F.col("create_time").alias("first_created"))


def merge_state(state: DataFrame | None, snapshots: DataFrame) -> DataFrame:
    """Merge snapshots into a current-state frame (one row per MAC).

    The merge is associative and commutative: the winner is a ``max_by`` on
    (version, update_time, id), versions form a set and first_created a
    minimum, so any batch split or order gives the same table and re-landed
    snapshots change nothing.
    """
    incoming = _as_state(snapshots)
    both = incoming if state is None else state.select(*incoming.columns).unionByName(incoming)
    payload = [c for c in STATE_COLUMNS if c != "mac_address"]
    merged = both.groupBy("mac_address").agg(
        F.max_by(F.struct(*payload), F.struct(*WINNER_ORDER)).alias("w"),
        # a set of version arrays: re-landed copies of a snapshot collapse map-side,
        # so even a MAC landed very many times keeps only its distinct versions
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("versions")))).alias("versions"),
        F.min("first_created").alias("first_created"))
    return merged.select("mac_address", *[F.col(f"w.{c}").alias(c) for c in payload], "versions",
                         "first_created")


class EndpointStateTable:
    """A current-state endpoint table kept as numbered Parquet generations per MAC bucket.

    Rows are spread over ``buckets`` by a hash of the MAC.  A merge reads the
    newest generation of only the buckets its snapshots touch, merges, and
    writes those buckets as a new generation; untouched buckets are neither
    read nor rewritten, so a merge costs in proportion to the batch, not the
    table.  Readers take the newest generation of every bucket.  Writing new
    generations instead of rewriting in place keeps the table readable during
    a merge and lets a failed merge be retried without loss.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path, self.buckets = spark, path.rstrip("/"), buckets

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64("mac_address"), F.lit(self.buckets)).cast("int")

    def _latest(self) -> DataFrame | None:
        """(bucket, generation) of the newest generation per bucket (partition metadata only)."""
        written = read_if_written(self.spark, self.path)
        if written is None:
            return None
        return written.groupBy("bucket").agg(F.max("generation").alias("generation"))

    def current_state(self, buckets: list[int] | None = None) -> DataFrame | None:
        latest = self._latest()
        if latest is None:
            return None
        rows = self.spark.read.parquet(self.path)
        if buckets is not None:
            rows = rows.filter(F.col("bucket").isin(*buckets))
            latest = latest.filter(F.col("bucket").isin(*buckets))
        return rows.join(F.broadcast(latest), ["bucket", "generation"], "left_semi")

    def merge(self, snapshots: DataFrame) -> None:
        incoming = snapshots.withColumn("bucket", self._bucket())
        touched = [r[0] for r in incoming.select("bucket").distinct().collect()]
        if not touched:
            return
        latest = self._latest()
        nxt = 1
        if latest is not None:
            top = latest.agg(F.max("generation")).first()[0]
            nxt = (top or 0) + 1
        state = self.current_state(touched)
        base = None if state is None else state.drop("generation")
        merged = merge_state(None if base is None else base.drop("bucket"), incoming.drop("bucket"))
        (merged.withColumn("bucket", self._bucket()).withColumn("generation", F.lit(nxt))
         .write.mode("append").partitionBy("bucket", "generation").parquet(self.path))

    def table(self) -> DataFrame:
        state = self.current_state()
        return state.select(*STATE_COLUMNS, F.size("versions").cast("bigint").alias("versions_seen"),
                            "first_created")


def endpoint_state_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge all snapshots into the current-state endpoint table and return it."""
    table = EndpointStateTable(spark, run_folder(spark, "endpoint_state"))
    table.merge(endpoints(spark, root))
    return table.table()


ENDPOINT_STATE_UPSERT_SQL = f"""
WITH c AS ({CURRENT_SQL}),
a AS (SELECT mac_address, count(DISTINCT version) AS versions_seen, min(create_time) AS first_created
      FROM endpoints_data GROUP BY mac_address)
SELECT c.mac_address, c.id, c.create_time, c.update_time, c.endpoint_ip, c.endpoint_policy, c.matched_value,
       c.static_assignment, c.static_group_assignment, c.identity_group, c.hostname, c.custom_attributes,
       c.version, a.versions_seen, a.first_created
FROM c JOIN a USING (mac_address)
"""
