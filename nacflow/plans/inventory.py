"""Device inventory search: match device names against bare words, globs
or regular expressions, and narrow the inventory by organization, network,
name, model, serial and product type with every facet combined."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nacflow.functions.patterns import glob_to_regex, pattern_kind, to_regex
from nacflow.operators.lookup import bounded_broadcast
from nacflow.sources.tables import load_table

DEFAULT_PATTERNS = ["wlc", "sw-de-*", "^(core|rtr)-fr-"]


def match_names(df: DataFrame, col: str, patterns: Sequence[str]) -> DataFrame:
    """(pattern, value) for every value matching a pattern.

    The patterns are literals, each compiled once and tried in one pass over the values.
    """
    tried = [F.when(F.col(col).rlike(to_regex(p)), F.lit(p)) for p in patterns]
    return df.select(F.explode(F.array_compact(F.array(*tried))).alias("pattern"), col)


def device_name_match(spark: SparkSession, root: str, patterns: Sequence[str] = DEFAULT_PATTERNS) -> DataFrame:
    """Network devices matching the default search patterns."""
    return match_names(load_table(spark, root, "network_devices"), "name", patterns)


DEVICE_NAME_MATCH_SQL = """
SELECT 'wlc' AS pattern, name FROM network_devices WHERE contains(lower(name), 'wlc')
UNION ALL
SELECT 'sw-de-*', name FROM network_devices WHERE regexp_matches(name, 'sw-de-.*$')
UNION ALL
SELECT '^(core|rtr)-fr-', name FROM network_devices WHERE regexp_matches(name, '^(core|rtr)-fr-')
"""


def inventory(devices: DataFrame) -> DataFrame:
    """Inventory view of network devices: org = region, network = country#site.

    A location with fewer levels has a NULL org or a shorter network.
    """
    loc = F.split("location", "#", -1)
    return devices.select(
        F.get(loc, F.lit(1)).alias("org"),
        F.concat_ws("#", F.get(loc, F.lit(2)), F.get(loc, F.lit(3))).alias("network"),
        "name", F.col("profile_name").alias("model"), F.col("id").alias("serial"),
        F.element_at(F.split("type", "#", -1), -1).alias("product_type"))


def _like_pattern(col: str, pattern: str):
    return F.col(col).rlike(to_regex(pattern))


def search_inventory(inv: DataFrame, org: str | None = None, network: str | None = None,
                     name: str | None = None, model: str | None = None, serial: str | None = None,
                     product_types: Sequence[str] | None = None, models: Sequence[str] | None = None,
                     serials: Sequence[str] | None = None) -> DataFrame:
    """Every given facet must hold; no match gives no rows.

    org: exact organization name; network and name: bare word, glob or
    regular expression; model: glob or regular expression; serial: substring;
    product_types, models, serials: exact lists.
    """
    cond = F.lit(True)
    if org is not None:
        cond &= F.col("org") == org
    if network is not None:
        cond &= _like_pattern("network", network)
    if name is not None:
        cond &= _like_pattern("name", name)
    if model is not None:
        cond &= _like_pattern("model", model)
    if serial is not None:
        cond &= F.col("serial").contains(serial)
    if product_types:
        cond &= F.col("product_type").isin(*product_types)
    if models:
        cond &= F.col("model").isin(*models)
    if serials:
        cond &= F.col("serial").isin(*serials)
    return inv.filter(cond)


def inventory_search(spark: SparkSession, root: str) -> DataFrame:
    """EMEA switch-like devices of product type Access or Core."""
    inv = inventory(load_table(spark, root, "network_devices"))
    return search_inventory(inv, org="EMEA", name="sw", product_types=["Access", "Core"])


INVENTORY_SEARCH_SQL = """
SELECT split_part(location, '#', 2) AS org, split_part(location, '#', 3) || '#' || split_part(location, '#', 4) AS network,
       name, profile_name AS model, id AS serial, split_part(type, '#', -1) AS product_type
FROM network_devices
WHERE split_part(location, '#', 2) = 'EMEA' AND contains(lower(name), 'sw')
  AND split_part(type, '#', -1) IN ('Access', 'Core')
"""


# Saved searches: number, organization (six digits: its id; else a pattern), device pattern.
SAVED_SEARCHES = [(1, "100002", "sw-*-0?"), (2, "E*", "WLC"), (3, "^A(P|m)", "-(us|jp)-"), (4, "999999", "*")]


def answer_searches(devices: DataFrame, searches: Sequence[tuple[int, str, str]]) -> DataFrame:
    """One row per search and device that matches both of its filters, in one scan for all searches.

    Organizations are the second levels of locations, numbered from 100001 by
    name.  Their patterns respect case and reach the end of the name unless
    they are regular expressions; a bare word for devices matches anywhere.
    """
    placed = devices.select("id", F.nullif(F.get(F.split("location", "#", -1), F.lit(1)), F.lit("")).alias("organization"),
                            "name").where("organization is not null")
    numbered = placed.select("organization").distinct().select(
        "organization", (F.row_number().over(Window.orderBy("organization")) + 100_000).cast("string").alias("org_id"))

    def matches(organization: str, device: str):
        if re.match(r"[0-9]{6}", organization):
            own = F.col("org_id") == organization
        else:
            own = F.col("organization").rlike(organization if pattern_kind(organization) == "regex" else glob_to_regex(organization))
        return own & F.col("name").rlike(to_regex(device))

    found = F.array_compact(F.array(*[F.when(matches(org, device), F.lit(no)) for no, org, device in searches]))
    return placed.join(bounded_broadcast(numbered), "organization").select(
        F.explode(found).alias("search_no"), "id", "org_id", "organization", "name")


def inventory_saved_searches(spark: SparkSession, root: str) -> DataFrame:
    """The devices found by each saved search."""
    return answer_searches(load_table(spark, root, "network_devices"), SAVED_SEARCHES)


INVENTORY_SAVED_SEARCHES_SQL = """
WITH d AS (SELECT id, split_part(location, '#', 2) AS organization, name FROM network_devices WHERE split_part(location, '#', 2) <> ''),
o AS (SELECT d.*, CAST(100000 + dense_rank() OVER (ORDER BY organization) AS VARCHAR) AS org_id FROM d)
SELECT s.search_no, id, org_id, organization, name
FROM o JOIN (VALUES (1), (2), (3), (4)) s(search_no) ON CASE search_no
  WHEN 1 THEN org_id = '100002' AND regexp_matches(name, 'sw-.*-0.$')
  WHEN 2 THEN regexp_matches(organization, 'E.*$') AND contains(lower(name), 'wlc')
  WHEN 3 THEN regexp_matches(organization, '^A(P|m)') AND regexp_matches(name, '-(us|jp)-')
  ELSE org_id = '999999' END
"""
