import pytest
from pyspark.sql import functions as F

from nacflow.plans import audit, listings, posture
from tests.conftest import assert_same

CASES = [
    (posture.compliance_by_user, posture.COMPLIANCE_BY_USER_SQL, False),
    (posture.posture_users_per_day, posture.POSTURE_USERS_PER_DAY_SQL, True),
    (posture.posture_latest, posture.POSTURE_LATEST_SQL, False),
    (posture.posture_agent_versions, posture.POSTURE_AGENT_VERSIONS_SQL, False),
    (posture.posture_counts_by_user, posture.POSTURE_COUNTS_BY_USER_SQL, False),
    (posture.posture_noncompliant_users, posture.POSTURE_NONCOMPLIANT_USERS_SQL, False),
    (audit.admin_login_counts, audit.ADMIN_LOGIN_COUNTS_SQL, True),
    (audit.admin_logins_for, audit.ADMIN_LOGINS_FOR_SQL, True),
    (audit.config_changes_recent, audit.CONFIG_CHANGES_RECENT_SQL, True),
    (audit.config_object_types, audit.CONFIG_OBJECT_TYPES_SQL, False),
    (audit.system_daily, audit.SYSTEM_DAILY_SQL, True),
    (audit.system_last_hour, audit.SYSTEM_LAST_HOUR_SQL, True),
    (audit.network_devices_listing, audit.NETWORK_DEVICES_LISTING_SQL, True),
    (listings.profiled_endpoints_latest, listings.PROFILED_ENDPOINTS_LATEST_SQL, True),
    (listings.system_summary_first, listings.SYSTEM_SUMMARY_FIRST_SQL, True),
    (posture.posture_noncompliant_details, posture.POSTURE_NONCOMPLIANT_DETAILS_SQL, True),
    (audit.api_operations, audit.API_OPERATIONS_SQL, True),
    (listings.logical_profiles_listing, listings.LOGICAL_PROFILES_LISTING_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, root, duck, job, sql, ordered):
    assert_same(job(spark, root), duck, sql, ordered=ordered)


def test_node_kpis_cover_nodes(spark, root):
    out = audit.node_kpis(spark, root)
    assert out.count() > 0
    assert out.filter(F.col("requests") < 0).count() == 0



def test_display_text(spark):
    from nacflow.functions.text import percent_text, unit_text
    df = spark.createDataFrame([(12.4, 34), (None, None)], "p double, ms long")
    got = [tuple(r) for r in df.select(percent_text("p"), unit_text("ms", "ms", 6)).collect()]
    assert got == [("12%", "  34ms"), (None, None)]


def test_project_show_hide(spark):
    from nacflow.operators.relational import project
    df = spark.createDataFrame([(1, "a", "b")], "id long, x string, y string")
    assert project(df, show=["x", "nope"]).columns == ["x"]
    assert project(df, hide=["x"], noid=True).columns == ["y"]
    import pytest as _pytest
    with _pytest.raises(ValueError):
        project(df, show=["x"], hide=["y"])


def test_catalog_resolves_every_job():
    from nacflow.jobs import CATALOG, resolve
    assert all(callable(resolve(name)) for name in CATALOG)


def test_cli_runs_a_job(spark, root, capsys):
    from nacflow.__main__ import main
    assert main(["run", "acct_code_counts", "--root", root, "--show", "3"]) == 0
    assert "syslog_message_code" in capsys.readouterr().out


def test_cli_runs_saved_sql_with_parameters(spark, root, capsys):
    from nacflow.__main__ import main
    assert main(["sql", "node_activity_since.sql", "--root", root, "--param", "since=2026-11-24T00:00:00",
                 "--show", "2"]) == 0
    assert "sessions_started" in capsys.readouterr().out
