import pytest
from pyspark.sql import functions as F

from nacflow.operators.graph import connected_components
from nacflow.plans import analytics
from nacflow.sources.sql_files import run_sql
from tests.conftest import assert_same, duck_rows

CASES = [
    (analytics.daily_nac_overview, analytics.DAILY_NAC_OVERVIEW_SQL, True),
    (analytics.endpoint_overview, analytics.ENDPOINT_OVERVIEW_SQL, False),
    (analytics.silent_network_devices, analytics.SILENT_NETWORK_DEVICES_SQL, False),
    (analytics.device_failure_spikes, analytics.DEVICE_FAILURE_SPIKES_SQL, False),
    (analytics.run_sql_file, analytics.RUN_SQL_FILE_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, root, duck, job, sql, ordered):
    assert_same(job(spark, root), duck, sql, ordered=ordered)


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in list(parent)}


def test_components_chain_and_star(spark):
    edges = [(f"n{i:02d}", f"n{i + 1:02d}") for i in range(20)] + [("hub", f"s{i}") for i in range(10)] + [("x", "y")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["comp"] for r in connected_components(df).collect()}
    assert got == _union_find(edges)


def test_user_endpoint_components_match_union_find(spark, root):
    auths = spark.read.parquet(f"{root}/radius_authentications.parquet")
    edges = [(r["src"], r["dst"]) for r in analytics.user_mac_edges(auths).collect()]
    expect = _union_find(edges)
    out = analytics.endpoint_user_components(spark, root).collect()
    assert {r["node"]: r["component"] for r in out} == expect
    sizes = {}
    for comp in expect.values():
        sizes[comp] = sizes.get(comp, 0) + 1
    assert all(r["component_size"] == sizes[r["component"]] for r in out)
    assert not any(n == "user:invalid" for n in expect)


def test_classifier_beats_oui_baseline(spark, root, duck):
    out = analytics.endpoint_profile_classifier(spark, root)
    rows = out.collect()
    assert all(0.0 <= r["confidence"] <= 1.0 for r in rows)
    _, cur = duck_rows(duck, """SELECT mac_address, endpoint_policy FROM endpoints_data
        QUALIFY row_number() OVER (PARTITION BY mac_address ORDER BY version DESC, update_time DESC NULLS LAST,
        id DESC) = 1""")
    label = dict(cur)
    held = {m for m, y in cur if y != "Unknown" and m[-1] in "012"}
    unknown = {m for m, y in cur if y == "Unknown"}
    assert {r["mac_address"] for r in rows} == held | unknown
    train = [(m, y) for m, y in cur if y != "Unknown" and m not in held]
    labels = {y for _, y in train}
    assert all(r["predicted_policy"] in labels for r in rows)
    by_oui, overall = {}, {}
    for m, y in train:
        o = m.replace(":", "")[:6]
        by_oui.setdefault(o, {}).setdefault(y, 0)
        by_oui[o][y] += 1
        overall[y] = overall.get(y, 0) + 1

    def top(c):
        return sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]

    base_hits = sum(1 for m in held if top(by_oui.get(m.replace(":", "")[:6], overall)) == label[m])
    hits = sum(1 for r in rows if r["held_out"] and r["predicted_policy"] == label[r["mac_address"]])
    assert hits >= base_hits


def test_run_sql_file_binds_parameters(spark, root):
    from datetime import datetime
    out = run_sql(spark, "node_outcomes_since.sql", root, since=datetime(2026, 11, 30), min_attempts=1)
    assert out.columns == ["ise_node", "policy_set_name", "passed", "failed", "total", "max_resp_ms"]
    assert out.filter(F.col("passed") + F.col("failed") != F.col("total")).count() == 0


def test_purge_candidates(spark, root, duck):
    assert_same(analytics.endpoint_purge_candidates(spark, root), duck, analytics.ENDPOINT_PURGE_CANDIDATES_SQL)
