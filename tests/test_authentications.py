import math

import pytest
from pyspark.sql import functions as F

from nacflow.plans import authentications as auth
from tests.conftest import assert_same, duck_rows

CASES = [
    (auth.auths_recent, auth.AUTHS_RECENT_SQL, True),
    (auth.auths_by_location, auth.AUTHS_BY_LOCATION_SQL, True),
    (auth.auths_invalid_user, auth.AUTHS_INVALID_USER_SQL, True),
    (auth.auths_page, auth.AUTHS_PAGE_SQL, False),
    (auth.slowest_auths_top_percent, auth.SLOWEST_AUTHS_TOP_PERCENT_SQL, False),
    (auth.auth_column_widths, auth.COLUMN_WIDTHS_SQL, False),
    (auth.auths_by_day, auth.AUTHS_BY_DAY_SQL, True),
    (auth.auths_by_policy, auth.AUTHS_BY_POLICY_SQL, False),
    (auth.auths_by_network, auth.AUTHS_BY_NETWORK_SQL, False),
    (auth.auths_by_security_group, auth.AUTHS_BY_SECURITY_GROUP_SQL, True),
    (auth.auths_by_sgt, auth.AUTHS_BY_SGT_SQL, True),
    (auth.auth_failure_reasons, auth.AUTH_FAILURE_REASONS_SQL, False),
    (auth.last_auth_by_user, auth.LAST_AUTH_BY_USER_SQL, False),
    (auth.pass_fail_by_user, auth.PASS_FAIL_BY_USER_SQL, False),
    (auth.password_failures, auth.PASSWORD_FAILURES_SQL, False),
    (auth.subject_not_found, auth.SUBJECT_NOT_FOUND_SQL, True),
    (auth.devices_last_auth, auth.DEVICES_LAST_AUTH_SQL, False),
    (auth.endpoints_last_auth, auth.ENDPOINTS_LAST_AUTH_SQL, False),
    (auth.radius_errors_recent, auth.RADIUS_ERRORS_RECENT_SQL, True),
    (auth.radius_errors_summary, auth.RADIUS_ERRORS_SUMMARY_SQL, True),
    (auth.auths_by_location_level, auth.AUTHS_BY_LOCATION_LEVEL_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, root, duck, job, sql, ordered):
    assert_same(job(spark, root), duck, sql, ordered=ordered)


USABLE = """regexp_full_match(upper(regexp_replace(trim(calling_station_id, ' \t\n\r'),
            '[!-/:-@\\[-`{-~]', '', 'g')), '[0-9A-F]{12}')"""
NORM = """upper(regexp_replace(trim(calling_station_id, ' \t\n\r'), '[!-/:-@\\[-`{-~]', '', 'g'))"""


def test_distinct_endpoints_estimate_within_five_percent(spark, root, duck):
    got = {r["day"].isoformat(): r["endpoints_estimate"]
           for r in auth.approx_endpoints_per_day(spark, root).collect()}
    _, exact = duck_rows(duck, f"""SELECT CAST(timestamp AS DATE) AS day, count(DISTINCT {NORM})
        FROM radius_authentications WHERE {USABLE} GROUP BY 1""")
    assert len(got) == len(exact)
    for day, n in exact:
        assert abs(got[day] - n) <= 0.05 * n


def test_latency_quantiles_rank_bounds(spark, root, duck):
    got = auth.approx_latency_quantiles(spark, root).collect()
    _, sets = duck_rows(duck, "SELECT DISTINCT policy_set_name FROM radius_authentications "
                              "WHERE response_time IS NOT NULL")
    assert len(got) == len(sets)
    for r in got:
        _, vals = duck_rows(duck, "SELECT response_time FROM radius_authentications WHERE response_time "
                                  f"IS NOT NULL AND policy_set_name = '{r['policy_set_name']}' ORDER BY 1")
        vals = [v[0] for v in vals]
        n = len(vals)
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            target, slack = math.ceil(q * n), math.ceil(0.01 * n)
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert lo <= target + slack and hi >= target - slack


def test_frequent_failing_endpoints_exact_threshold(spark, root, duck):
    got = {r["mac"]: r["failures_estimate"] for r in auth.frequent_failing_endpoints(spark, root).collect()}
    _, rows = duck_rows(duck, f"""WITH f AS (SELECT {NORM} AS mac FROM radius_authentications
        WHERE passed = 'Fail' AND {USABLE})
        SELECT mac, count(*), (SELECT count(*) FROM f) FROM f GROUP BY mac""")
    total = rows[0][2]
    must = {m: c for m, c, _ in rows if c > 0.005 * total}
    assert set(must) <= set(got)
    for m, c in got.items():
        exact = dict((x[0], x[1]) for x in rows)[m]
        assert exact > 0.004 * total and abs(c - exact) <= 0.001 * total


def test_location_rollup_law(spark, root):
    out = auth.auths_by_location_level(spark, root)
    kids = (out.filter(F.col("level") > 1)
            .withColumn("parent", F.expr("substring(path, 1, length(path) - length(element_at(split(path, '#'), -1)) - 1)"))
            .groupBy("parent").agg(F.sum("total").alias("kids")))
    joined = out.join(kids, out.path == kids.parent, "inner").filter(F.col("total") < F.col("kids"))
    assert joined.count() == 0


def test_outcomes_by_day_and_node(spark, root, duck):
    assert_same(auth.auths_by_day_node(spark, root), duck, auth.AUTHS_BY_DAY_NODE_SQL, ordered=True)


def test_exact_median_even_and_odd_counts(spark):
    from datetime import datetime
    rows = [(datetime(2026, 11, 1, 1), 1), (datetime(2026, 11, 1, 2), 2), (datetime(2026, 11, 1, 3), None),
            (datetime(2026, 11, 2, 1), 5), (datetime(2026, 11, 2, 2), 7), (datetime(2026, 11, 2, 3), 7),
            (datetime(2026, 11, 3, 1), None)]
    df = spark.createDataFrame(rows, "timestamp timestamp_ntz, response_time long").withColumns(
        {"passed": F.lit("Pass")})
    got = {r["day"].day: r["median_resp_ms"] for r in auth.outcomes_by_day(df).collect()}
    assert got == {1: 2, 2: 7, 3: None}


def test_network_groups_match_any_suffix(spark):
    from datetime import datetime
    auths = spark.createDataFrame(
        [(1, datetime(2026, 11, 30, 12), "All Locations#EMEA#FR#Paris", "Pass"),
         (2, datetime(2026, 11, 30, 12), "All Locations#EMEA#FR#NewParis", "Fail"),
         (3, datetime(2026, 11, 30, 12), "All Locations#EMEA#DE#Berlin", "Pass")],
        "id long, timestamp timestamp_ntz, location string, passed string")
    for c in auth.POLICY_KEYS + ["security_group"]:
        auths = auths.withColumn(c, F.lit("x"))
    groups = spark.createDataFrame([("Paris",), ("Berlin",), ("",)], "network_group string")
    got = {r["network_group"]: (r["passed"], r["failed"]) for r in auth.outcomes_by_network(auths, groups).collect()}
    assert got == {"Paris": (1, 1), "Berlin": (1, 0), "": (2, 1)}


@pytest.mark.parametrize("job,sql", [(auth.auths_hourly_summary, auth.AUTHS_HOURLY_SUMMARY_SQL),
                                     (auth.misconfigured_supplicant_report, auth.MISCONFIGURED_SUPPLICANTS_SQL)])
def test_summary_and_supplicants(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck, sql)
