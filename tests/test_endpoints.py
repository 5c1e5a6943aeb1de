from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from nacflow.plans import endpoints as ep
from nacflow.schemas import ENDPOINTS_DATA
from tests.conftest import assert_same

CASES = [
    (ep.endpoint_activity, ep.ENDPOINT_ACTIVITY_SQL, False),
    (ep.endpoints_random, ep.ENDPOINTS_RANDOM_SQL, False),
    (ep.endpoints_unknown, ep.ENDPOINTS_UNKNOWN_SQL, False),
    (ep.profile_counts, ep.PROFILE_COUNTS_SQL, False),
    (ep.logical_profile_members, ep.LOGICAL_PROFILE_MEMBERS_SQL, False),
    (ep.oui_registry_load, ep.OUI_REGISTRY_LOAD_SQL, False),
    (ep.vendor_enrich, ep.VENDOR_ENRICH_SQL, False),
    (ep.vendor_ouis, ep.VENDOR_OUIS_SQL, False),
    (ep.unknown_with_vendor, ep.UNKNOWN_WITH_VENDOR_SQL, False),
    (ep.vendor_auth_failures, ep.VENDOR_AUTH_FAILURES_SQL, False),
    (ep.mac_clean, ep.MAC_CLEAN_SQL, False),
    (ep.mac_validate, ep.MAC_VALIDATE_SQL, False),
    (ep.endpoints_to_create, ep.ENDPOINTS_TO_CREATE_SQL, False),
    (ep.new_endpoints, ep.NEW_ENDPOINTS_SQL, True),
    (ep.endpoint_state_upsert, ep.ENDPOINT_STATE_UPSERT_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, root, duck, job, sql, ordered):
    assert_same(job(spark, root), duck, sql, ordered=ordered)


VALID = ["AA:BB:CC:DD:EE:FF", "aa-bb-cc-dd-ee-ff", "aabb.ccdd.eeff", "AABBCCDDEEFF", "aa:bb-cc.dd:ee:ff",
         "a:abbccddee:ff"]
INVALID = [None, "", " AABBCCDDEEFF", "unknown", "10.1.2.3", "AABBCCDDEEF", "AABBCCDDEEFO",
           ":AABBCCDDEEFF", "AA:BB:CC:DD:EE:FF:", "AABBCCDDEEFFAA", "AA BB CC DD EE FF"]


def test_mac_validation_vectors(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(VALID + INVALID)], "id long, calling_station_id string")
    got = {r["calling_station_id"]: (r["valid"], r["mac"]) for r in ep.validate_macs(df).collect()}
    for v in VALID:
        assert got[v] == (True, "AABBCCDDEEFF"), v
    for v in INVALID:
        assert got[v][0] is False and got[v][1] is None, v


def test_clean_macs_idempotent_and_shared(spark):
    raw = [" aa-bb-cc-dd-ee-ff ", "AABB.CCDD.EEFF", "aabbccddeeff", "junk!", "02:00:00:00:00:01"]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    out = {r["raw"]: r for r in ep.clean_macs(df).collect()}
    assert {out[r]["normalized"] for r in raw[:3]} == {"AABBCCDDEEFF"}
    assert out[raw[0]]["formatted"] == "AA-BB-CC-DD-EE-FF" and out[raw[0]]["oui"] == "AABBCC"
    assert out["junk!"]["formatted"] is None and out["junk!"]["normalized"] == "JUNK"
    assert out["02:00:00:00:00:01"]["is_random"] is True
    again = ep.clean_macs(ep.clean_macs(df).select(F.col("normalized").alias("raw")))
    assert again.filter(F.col("raw") != F.col("normalized")).count() == 0


def _snap(i, mac, version, update, created=datetime(2026, 11, 2, tzinfo=timezone.utc), policy="Unknown"):
    return (i, mac, created, update, None, policy, 0, "false", "false", None, None, None, version)


def test_state_merge_any_split_or_order(spark, tmp_path):
    t1, t2 = datetime(2026, 11, 3, tzinfo=timezone.utc), datetime(2026, 11, 4, tzinfo=timezone.utc)
    rows = [_snap(1, "AA:00:00:00:00:01", 1, t1), _snap(2, "AA:00:00:00:00:01", 2, None),
            _snap(3, "AA:00:00:00:00:01", 2, t2, policy="Phone"), _snap(4, "AA:00:00:00:00:02", 1, None),
            _snap(5, "AA:00:00:00:00:02", 1, None)]
    whole = spark.createDataFrame(rows, ENDPOINTS_DATA)
    a = ep.EndpointStateTable(spark, str(tmp_path / "a"))
    a.merge(whole)
    b = ep.EndpointStateTable(spark, str(tmp_path / "b"))
    b.merge(spark.createDataFrame(rows[3:], ENDPOINTS_DATA))
    b.merge(spark.createDataFrame(rows[:3], ENDPOINTS_DATA))
    b.merge(spark.createDataFrame(rows[:2], ENDPOINTS_DATA))  # re-landed snapshots
    ta = sorted(map(tuple, a.table().drop("custom_attributes").collect()))
    tb = sorted(map(tuple, b.table().drop("custom_attributes").collect()))
    assert ta == tb and len(ta) == 2
    first = [r for r in ta if r[0] == "AA:00:00:00:00:01"][0]
    assert first[1] == 3 and first[-2] == 2  # id 3 wins (version 2, later update); two versions seen
    assert [r for r in ta if r[0] == "AA:00:00:00:00:02"][0][1] == 5  # tie on version and NULL time: highest id


def test_profiles_by_probe(spark, root, duck):
    assert_same(ep.profiles_by_probe(spark, root), duck, ep.PROFILES_BY_PROBE_SQL)


def test_vendor_ouis_by_name_or_pattern(spark):
    ouis = spark.createDataFrame([("000001", "Acme Inc"), ("000002", "Acme Inc"), ("000003", "ACME Labs"),
                                  ("000004", "Other")], "oui string, organization string")
    assert ep.find_vendor_ouis(ouis, "Acme Inc").count() == 2
    assert ep.find_vendor_ouis(ouis, "^acme", exact=False).count() == 3
    per = {r["organization"]: (r["oui_count"], list(r["ouis"])) for r in ep.ouis_per_vendor(ouis).collect()}
    assert per["Acme Inc"] == (2, ["000001", "000002"])


def test_state_merge_rewrites_only_touched_buckets(spark, tmp_path):
    t1 = datetime(2026, 11, 3, tzinfo=timezone.utc)
    rows = [_snap(i, "AA:00:00:00:00:%02d" % i, 1, t1) for i in range(1, 30)]
    table = ep.EndpointStateTable(spark, str(tmp_path / "s"), buckets=8)
    table.merge(spark.createDataFrame(rows, ENDPOINTS_DATA))
    first_parts = spark.read.parquet(str(tmp_path / "s")).select("bucket", "generation").distinct().count()
    table.merge(spark.createDataFrame([_snap(99, "AA:00:00:00:00:01", 2, t1)], ENDPOINTS_DATA))
    parts = spark.read.parquet(str(tmp_path / "s")).select("bucket", "generation").distinct()
    assert parts.count() == first_parts + 1
    current = {r["mac_address"]: r["version"] for r in table.table().collect()}
    assert len(current) == 29 and current["AA:00:00:00:00:01"] == 2
