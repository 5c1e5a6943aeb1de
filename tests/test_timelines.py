"""Jobs over the order of events, each compared with its reference query."""

import duckdb
import pytest
from pyspark.sql import functions as F

from nacflow.plans import timelines
from nacflow.sources.tables import load_table
from tests.conftest import assert_same

JOBS = {
    "authentication_mart": timelines.AUTHENTICATION_MART_SQL,
    "session_admissions": timelines.SESSION_ADMISSIONS_SQL,
    "address_holder_history": timelines.ADDRESS_HOLDER_HISTORY_SQL,
    "region_jumps": timelines.REGION_JUMPS_SQL,
    "concurrent_sessions_peak": timelines.CONCURRENT_SESSIONS_PEAK_SQL,
    "cloned_endpoints": timelines.CLONED_ENDPOINTS_SQL,
    "traffic_by_hour": timelines.TRAFFIC_BY_HOUR_SQL,
    "config_change_impact": timelines.CONFIG_CHANGE_IMPACT_SQL,
}


@pytest.mark.parametrize("job", JOBS)
def test_matches_reference_query(spark, root, duck, job):
    assert_same(getattr(timelines, job)(spark, root), duck, JOBS[job])


@pytest.fixture(scope="module")
def hot(spark, root, tmp_path_factory):
    """The tables with most rows on one MAC, user, address and device, and DuckDB over them."""
    folder = str(tmp_path_factory.mktemp("hot"))
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    most = F.col("id") % 4 != 0
    one = {"calling_station_id": "aa-bb-cc-dd-ee-01", "endpoint_mac_address": "AABB.CCDD.EE01", "mac_address": "AA:BB:CC:DD:EE:01",
           "username": " One.User", "framed_ip_address": "10.1.1.1", "device_name": "wlc-hq-core-01"}
    for name in ("radius_accounting", "radius_authentications", "endpoints_data", "posture_assessments", "network_devices",
                 "oui_registry", "config_audit"):
        df = load_table(spark, root, name)
        if name not in ("network_devices", "oui_registry", "config_audit"):
            hits = most & (F.col("id") % 3 != 0)  # some rows in between keep their own holder
            df = df.withColumns({c: F.when(most if c != "username" else hits, F.lit(v)).otherwise(F.col(c))
                                 for c, v in one.items() if c in df.columns})
        df.write.parquet(f"{folder}/{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet/*.parquet')")
    return folder, con


@pytest.mark.parametrize("job", JOBS)
def test_one_key_with_most_rows(spark, hot, job):
    folder, con = hot
    assert_same(getattr(timelines, job)(spark, folder), con, JOBS[job])


@pytest.mark.parametrize("job", ["authentication_mart", "session_admissions"])
def test_rerun_leaves_the_table_unchanged(spark, root, job, tmp_path):
    run = lambda: sorted(map(str, getattr(timelines, job)(spark, root, str(tmp_path / job)).collect()))
    assert run() == run()
