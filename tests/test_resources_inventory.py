import pytest
from pyspark.sql import functions as F

from nacflow.functions.patterns import glob_to_regex, pattern_kind, to_regex
from nacflow.plans import inventory, resources
from tests.conftest import assert_same

CASES = [
    (resources.ers_flatten_resources, resources.ERS_FLATTEN_RESOURCES_SQL),
    (resources.ers_snapshot_export, resources.ERS_SNAPSHOT_EXPORT_SQL),
    (resources.ers_resource_details, resources.ERS_RESOURCE_DETAILS_SQL),
    (resources.ers_resource_counts, resources.ERS_RESOURCE_COUNTS_SQL),
    (resources.node_versions, resources.NODE_VERSIONS_SQL),
    (inventory.device_name_match, inventory.DEVICE_NAME_MATCH_SQL),
    (inventory.inventory_search, inventory.INVENTORY_SEARCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck, sql)


def test_odd_bodies(spark):
    # made-up response bodies for the test: every shape plus junk
    bodies = [
        ("h", "t", "u1", 200, '{"SearchResult": {"total": 3, "resources": [{"id": "1", "name": "a", "link": {}}, '
                              '{"id": "2", "name": "b", "description": ""}]}}'),
        ("h", "t", "u1", 200, '{"SearchResult": {"total": 3, "resources": [{"id": "1", "name": "a", "link": {}}, '
                              '{"id": "2", "name": "b", "description": ""}]}}'),
        ("h", "t", "u2", 200, '{"Thing": {"id": "1", "name": "a", "extra": 5}}'),
        ("h", "n", "u3", 200, '[{"hostname": "n1"}, {"hostname": "n2", "id": "x"}]'),
        ("h", "p", "u4", 200, '{"version": "1", "response": [{"id": "p", "name": "Wired"}]}'),
        ("h", "e", "u5", 404, '{"ERSResponse": {"messages": []}}'),
        ("h", "g", "u6", 401, ''),
        ("h", "j", "u7", 200, '{not json'),
        ("h", "v", "u8", 200, '{"OperationResult": {"resultValue": [{"name": "version", "value": "3.3.0.430"}, '
                              '{"name": "patch information", "value": "1"}]}}'),
    ]
    df = spark.createDataFrame(bodies, "host string, resource_type string, url string, status int, body string") \
        .withColumn("fetched_at", F.lit(None).cast("timestamp_ntz"))
    rows = sorted((tuple(r) for r in resources.flatten_resources(df).collect()),
                  key=lambda r: tuple("" if x is None else x for x in r))
    assert rows == [("h", "n", None, "n1", None), ("h", "n", "x", "n2", None), ("h", "p", "p", "Wired", None),
                    ("h", "t", "1", "a", None), ("h", "t", "2", "b", "")]
    counts = {r["resource_type"]: (r["total"], r["note"]) for r in resources.resource_counts(df).collect()}
    assert counts == {"t": (3, None), "n": (2, None), "p": (1, None), "e": (0, "not configured"),
                      "g": (0, "failed"), "j": (0, None), "v": (1, None)}
    v = resources.software_versions(df).collect()[0]
    assert (v["version"], v["patch"], v["major"], v["build"], v["semver"]) == ("3.3.0.430", "1", 3, 430, "3.3.1")


def test_resources_csv_header_is_union_of_keys(spark, root):
    out = resources.ers_resources_csv(spark, root, "networkdevice")
    assert out.columns[:3] == ["id", "name", "description"]
    assert "link" not in out.columns and "profileName" in out.columns
    assert out.filter(F.col("id").isNull()).count() == 0


def test_pattern_kinds():
    assert pattern_kind("wlc") == "word" and pattern_kind("sw-de-*") == "glob"
    assert pattern_kind("^(core|rtr)-fr-") == "regex" and pattern_kind("a.b") == "regex"
    assert glob_to_regex("lab*") == r"lab.*\z"
    assert to_regex("Wlc").startswith("(?iu)")


def test_glob_anchored_at_end_only(spark):
    df = spark.createDataFrame([("lab-1",), ("mylab-1",), ("Lab-1",), ("lab-1x",)], "name string")
    got = sorted(r["name"] for r in inventory.match_names(df, "name", ["lab*1"]).collect())
    assert got == ["lab-1", "mylab-1"]
    word = sorted(r["name"] for r in inventory.match_names(df, "name", ["LAB"]).collect())
    assert word == ["Lab-1", "lab-1", "lab-1x", "mylab-1"]


def _brute_force_names(people, existing):
    taken, out = set(existing), {}
    for src, first, last in sorted(people):
        base = (first[0] + last[:8]).lower()
        name, n = base, 2
        while name in taken:
            name, n = f"{base}{n}", n + 1
        taken.add(name)
        out[src] = name
    return out


def test_dhms(spark):
    from nacflow.functions.text import dhms
    df = spark.createDataFrame([(0,), (59,), (3600,), (93784,), (None,)], "s long")
    assert [r[0] for r in df.select(dhms("s")).collect()] == ["0d 0h 0m 0s", "0d 0h 0m 59s", "0d 1h 0m 0s", "1d 2h 3m 4s", None]


def test_recent_rows_prunes_date_partitions(spark, tmp_path):
    from nacflow.functions.timeutil import recent_rows
    df = spark.createDataFrame([(1, "2026-11-01 10:00:00"), (2, "2026-11-30 23:30:00")], "id long, t string") \
        .select("id", F.col("t").cast("timestamp_ntz").alias("timestamp")) \
        .withColumn("event_date", F.to_date("timestamp"))
    df.write.partitionBy("event_date").parquet(str(tmp_path / "t"))
    landed = spark.read.parquet(str(tmp_path / "t"))
    out = recent_rows(landed, "timestamp", "2026-12-01 00:00:00", hours=1)
    assert [r["id"] for r in out.collect()] == [2]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan


def test_rank_within_hot_key_matches_row_number(spark):
    from pyspark.sql import Window

    from nacflow.operators.relational import rank_within
    rows = [("hot", f"u{i:04d}") for i in range(300)] + [("cold", "a"), ("cold", "b"), ("x", "z")]
    df = spark.createDataFrame(rows, "k string, v string")
    got = {(r["k"], r["v"]): r["rank"] for r in rank_within(df, "k", ["v"], partitions=7).collect()}
    want = {(r["k"], r["v"]): r["r"] for r in
            df.withColumn("r", F.row_number().over(Window.partitionBy("k").orderBy("v"))).collect()}
    assert got == want


def test_union_records_fills_missing_columns(spark):
    from nacflow.operators.relational import union_records
    a = spark.createDataFrame([(1, "x")], "id long, name string")
    b = spark.createDataFrame([(2, "d")], "id long, description string")
    rows = sorted(tuple(r) for r in union_records([a, b]).collect())
    assert rows == [(1, "x", None), (2, None, "d")]


def test_degenerate_bodies_under_strict_sql(spark):
    # made-up response bodies for the test: empty object and list, short version text
    bodies = [("h", "a", "u1", 200, "{}"), ("h", "b", "u2", 200, "[]"), ("h", "c", "u3", 200, '{"x": 1}'),
              ("h", "v", "u4", 200, '{"OperationResult": {"resultValue": [{"name": "version", "value": "3.3"}]}}')]
    df = spark.createDataFrame(bodies, "host string, resource_type string, url string, status int, body string") \
        .withColumn("fetched_at", F.lit(None).cast("timestamp_ntz"))
    assert resources.flatten_resources(df).count() == 0
    counts = {r["resource_type"]: r["total"] for r in resources.resource_counts(df).collect()}
    assert counts == {"a": 1, "b": 0, "c": 1, "v": 1}
    v = resources.software_versions(df).first()
    assert (v["major"], v["minor"], v["maintenance"], v["build"], v["semver"]) == (3, 3, None, None, "3.3.0")
