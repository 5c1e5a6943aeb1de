"""Plain listings of landed views: a column selection, an order and an
optional row limit per preset.  Limits are part of each listing's purpose
(the first or latest few records of a view); ties are broken by a unique
column so every listing is deterministic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nacflow.operators.relational import browse, rank_within
from nacflow.session import run_folder
from nacflow.sources.tables import load_table

# view -> (order columns, descending?, limit)
PRESETS = {
    "radius_accounting": (["timestamp", "id"], False, 10),
    "radius_authentications": (["timestamp", "id"], False, 10),
    "system_summary": (["timestamp", "id"], False, 50),
    "profiled_endpoints": (["timestamp", "id"], True, 10),
    "network_devices": (["name"], False, None),
    "logical_profiles": (["logical_profile", "assigned_policies"], False, None),
    "endpoints_data": (["id"], False, 10),
}


def listing(df: DataFrame, order: list[str], descending: bool, limit: int | None) -> DataFrame:
    cols = [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_last() for c in order]
    return browse(df, order=cols, limit=limit)


def preset_listing(spark: SparkSession, root: str, view: str) -> DataFrame:
    order, descending, limit = PRESETS[view]
    return listing(load_table(spark, root, view), order, descending, limit)


def profiled_endpoints_latest(spark: SparkSession, root: str) -> DataFrame:
    """The ten most recent profiling events."""
    return preset_listing(spark, root, "profiled_endpoints")


PROFILED_ENDPOINTS_LATEST_SQL = "SELECT * FROM profiled_endpoints ORDER BY timestamp DESC, id DESC LIMIT 10"


def system_summary_first(spark: SparkSession, root: str) -> DataFrame:
    """The first fifty node-health samples in time order."""
    return preset_listing(spark, root, "system_summary")


SYSTEM_SUMMARY_FIRST_SQL = "SELECT * FROM system_summary ORDER BY timestamp, id LIMIT 50"


def logical_profiles_listing(spark: SparkSession, root: str) -> DataFrame:
    """All logical profiles ordered by name and assigned policies."""
    return preset_listing(spark, root, "logical_profiles")


LOGICAL_PROFILES_LISTING_SQL = """
SELECT * FROM logical_profiles ORDER BY logical_profile, assigned_policies NULLS LAST
"""


# Stored listings and the time that each is browsed by.
LOG_TIMES = {"radius_accounting": "timestamp", "radius_authentications": "timestamp", "endpoints_data": "create_time"}


def store_listing(df: DataFrame, name: str, time: str, path: str) -> DataFrame:
    """Write all rows, oldest first, with their position from 1, and read them back."""
    placed = df.withColumns({"listing": F.lit(name), "listed_at": F.col(time).cast("timestamp_ntz")})
    rank_within(placed, "listing", ["listed_at", "id"], "position").write.parquet(path)
    return df.sparkSession.read.parquet(path)


def log_listings(spark: SparkSession, root: str) -> DataFrame:
    """Store the accounting, authentication and endpoint logs in browsing order; any page opens by position."""
    base = run_folder(spark, "log_listings")
    stored = [store_listing(load_table(spark, root, name), name, time, f"{base}/{name}").select(
        "listing", "position", "id", "listed_at") for name, time in LOG_TIMES.items()]
    return stored[0].union(stored[1]).union(stored[2])


LOG_LISTINGS_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS listing, row_number() OVER (ORDER BY {time}, id) AS position, id,
       CAST({time}{" AT TIME ZONE 'UTC'" if time == "create_time" else ""} AS TIMESTAMP) AS listed_at
FROM {name}""" for name, time in LOG_TIMES.items())
