"""Physical-plan checks: filters reach the Parquet scan, scans read only the
needed columns, lookups are broadcast, and Python runs only for HTML parsing."""

import pytest

from nacflow.jobs import CATALOG, resolve

# jobs that write files while they are built; their plans are covered elsewhere
WRITERS = {"oui_registry_load", "mac_validate", "endpoint_state_upsert", "ers_snapshot_export", "ers_resources_csv",
           "accounting_ingest", "authentications_ingest", "authentications_export_csv", "accounting_export_json",
           "new_endpoint_alerts", "endpoint_user_components"}
PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
HTML_JOBS = {"page_links", "anchor_attributes"}


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(CATALOG) - WRITERS))
def test_python_only_parses_html(spark, root, name):
    text = plan(resolve(name)(spark, root))
    uses_python = any(op in text for op in PYTHON_OPERATORS)
    assert uses_python == (name in HTML_JOBS), name


def test_time_filter_pushed_to_scan(spark, root):
    text = plan(resolve("acct_recent")(spark, root))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThan(timestamp," in text


def test_scan_reads_only_needed_columns(spark, root):
    text = plan(resolve("acct_counts_by_day")(spark, root))
    assert "ReadSchema: struct<timestamp:timestamp_ntz,acct_status_type:string,syslog_message_code:int>" in text


def test_registry_lookup_is_broadcast(spark, root):
    text = plan(resolve("vendor_enrich")(spark, root))
    assert "BroadcastHashJoin" in text


def test_daily_outcomes_scan_once(spark, root):
    text = plan(resolve("auths_by_day")(spark, root))
    assert text.count("FileScan parquet") == 1 and "Join" not in text


def test_current_endpoints_scan_only_needed_columns(spark, root):
    text = plan(resolve("endpoints_unknown")(spark, root))
    assert "custom_attributes" not in text and "hostname" not in text


def test_broadcast_only_below_bound(spark):
    from nacflow.operators.lookup import bounded_broadcast
    small = spark.createDataFrame([(1,), (2,), (3,)], "k int")
    assert bounded_broadcast(small, max_rows=2) is small
    hinted = bounded_broadcast(small, max_rows=3)
    assert hinted is not small and "ResolvedHint" in hinted._jdf.queryExecution().analyzed().toString()


def test_network_suffix_match_is_an_equi_join(spark, root):
    text = plan(resolve("auths_by_network")(spark, root))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_no_cartesian_products_anywhere(spark, root):
    for name in sorted(set(CATALOG) - WRITERS):
        assert "CartesianProduct" not in plan(resolve(name)(spark, root)), name
