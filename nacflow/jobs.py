"""Catalog of the runnable jobs, for the command line."""

from __future__ import annotations

import importlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# job name -> "module:function" under nacflow.plans / nacflow.streaming
CATALOG = {
    "acct_recent": "plans.accounting:acct_recent",
    "acct_session_trace": "plans.accounting:acct_session_trace",
    "acct_counts_by_day": "plans.accounting:acct_counts_by_day",
    "acct_counts_by_device": "plans.accounting:acct_counts_by_device",
    "acct_sessions": "plans.accounting:acct_sessions",
    "acct_sessions_active": "plans.accounting:acct_sessions_active",
    "acct_session_states": "plans.accounting:acct_session_states",
    "acct_sessions_documented": "plans.accounting:acct_sessions_documented",
    "acct_stops_today": "plans.accounting:acct_stops_today",
    "acct_starts_by_hour": "plans.accounting:acct_starts_by_hour",
    "acct_code_counts": "plans.accounting:acct_code_counts",
    "accounting_week_latest": "plans.accounting:accounting_week_latest",
    "inventory_saved_searches": "plans.inventory:inventory_saved_searches",
    "authentication_mart": "plans.timelines:authentication_mart",
    "session_admissions": "plans.timelines:session_admissions",
    "address_holder_history": "plans.timelines:address_holder_history",
    "region_jumps": "plans.timelines:region_jumps",
    "concurrent_sessions_peak": "plans.timelines:concurrent_sessions_peak",
    "cloned_endpoints": "plans.timelines:cloned_endpoints",
    "traffic_by_hour": "plans.timelines:traffic_by_hour",
    "config_change_impact": "plans.timelines:config_change_impact",
    "auths_recent": "plans.authentications:auths_recent",
    "auths_by_day": "plans.authentications:auths_by_day",
    "auths_by_day_node": "plans.authentications:auths_by_day_node",
    "auths_hourly_summary": "plans.authentications:auths_hourly_summary",
    "misconfigured_supplicants": "plans.authentications:misconfigured_supplicant_report",
    "auths_by_policy": "plans.authentications:auths_by_policy",
    "auths_by_network": "plans.authentications:auths_by_network",
    "auths_by_security_group": "plans.authentications:auths_by_security_group",
    "auths_by_sgt": "plans.authentications:auths_by_sgt",
    "auths_by_location": "plans.authentications:auths_by_location",
    "auths_by_location_level": "plans.authentications:auths_by_location_level",
    "auths_invalid_user": "plans.authentications:auths_invalid_user",
    "auths_page": "plans.authentications:auths_page",
    "auth_failure_reasons": "plans.authentications:auth_failure_reasons",
    "password_failures": "plans.authentications:password_failures",
    "subject_not_found": "plans.authentications:subject_not_found",
    "last_auth_by_user": "plans.authentications:last_auth_by_user",
    "pass_fail_by_user": "plans.authentications:pass_fail_by_user",
    "devices_last_auth": "plans.authentications:devices_last_auth",
    "endpoints_last_auth": "plans.authentications:endpoints_last_auth",
    "radius_errors_recent": "plans.authentications:radius_errors_recent",
    "radius_errors_summary": "plans.authentications:radius_errors_summary",
    "slowest_auths_top_percent": "plans.authentications:slowest_auths_top_percent",
    "column_widths": "plans.authentications:auth_column_widths",
    "approx_endpoints_per_day": "plans.authentications:approx_endpoints_per_day",
    "approx_latency_quantiles": "plans.authentications:approx_latency_quantiles",
    "frequent_failing_endpoints": "plans.authentications:frequent_failing_endpoints",
    "endpoint_activity": "plans.endpoints:endpoint_activity",
    "endpoints_random": "plans.endpoints:endpoints_random",
    "endpoints_unknown": "plans.endpoints:endpoints_unknown",
    "profile_counts": "plans.endpoints:profile_counts",
    "profiles_by_probe": "plans.endpoints:profiles_by_probe",
    "logical_profile_members": "plans.endpoints:logical_profile_members",
    "oui_registry_load": "plans.endpoints:oui_registry_load",
    "vendor_enrich": "plans.endpoints:vendor_enrich",
    "vendor_ouis": "plans.endpoints:vendor_ouis",
    "unknown_with_vendor": "plans.endpoints:unknown_with_vendor",
    "vendor_auth_failures": "plans.endpoints:vendor_auth_failures",
    "mac_clean": "plans.endpoints:mac_clean",
    "mac_validate": "plans.endpoints:mac_validate",
    "endpoints_to_create": "plans.endpoints:endpoints_to_create",
    "new_endpoints": "plans.endpoints:new_endpoints",
    "endpoint_state_upsert": "plans.endpoints:endpoint_state_upsert",
    "compliance_by_user": "plans.posture:compliance_by_user",
    "posture_users_per_day": "plans.posture:posture_users_per_day",
    "posture_latest": "plans.posture:posture_latest",
    "posture_agent_versions": "plans.posture:posture_agent_versions",
    "posture_counts_by_user": "plans.posture:posture_counts_by_user",
    "posture_noncompliant_users": "plans.posture:posture_noncompliant_users",
    "posture_noncompliant_details": "plans.posture:posture_noncompliant_details",
    "admin_login_counts": "plans.audit:admin_login_counts",
    "admin_logins_for": "plans.audit:admin_logins_for",
    "config_changes_recent": "plans.audit:config_changes_recent",
    "config_object_types": "plans.audit:config_object_types",
    "api_operations": "plans.audit:api_operations",
    "system_daily": "plans.audit:system_daily",
    "system_last_hour": "plans.audit:system_last_hour",
    "node_kpis": "plans.audit:node_kpis",
    "network_devices_listing": "plans.audit:network_devices_listing",
    "profiled_endpoints_latest": "plans.listings:profiled_endpoints_latest",
    "system_summary_first": "plans.listings:system_summary_first",
    "log_listings": "plans.listings:log_listings",
    "idle_assets": "plans.authentications:idle_assets",
    "import_csv_load": "plans.imports:import_csv_load",
    "auth_span_estimates": "plans.summaries:auth_span_estimates",
    "logical_profiles_listing": "plans.listings:logical_profiles_listing",
    "ers_flatten_resources": "plans.resources:ers_flatten_resources",
    "ers_snapshot_export": "plans.resources:ers_snapshot_export",
    "ers_resource_details": "plans.resources:ers_resource_details",
    "ers_resource_counts": "plans.resources:ers_resource_counts",
    "ers_resources_csv": "plans.resources:ers_resources_csv",
    "node_versions": "plans.resources:node_versions",
    "device_name_match": "plans.inventory:device_name_match",
    "inventory_search": "plans.inventory:inventory_search",
    "page_links": "plans.links:page_links",
    "anchor_attributes": "plans.links:anchor_attributes",
    "accounting_ingest": "plans.landing:accounting_ingest",
    "authentications_ingest": "plans.landing:authentications_ingest",
    "authentications_export_csv": "plans.landing:authentications_export_csv",
    "accounting_export_json": "plans.landing:accounting_export_json",
    "daily_nac_overview": "plans.analytics:daily_nac_overview",
    "endpoint_overview": "plans.analytics:endpoint_overview",
    "silent_network_devices": "plans.analytics:silent_network_devices",
    "device_failure_spikes": "plans.analytics:device_failure_spikes",
    "endpoint_user_components": "plans.analytics:endpoint_user_components",
    "endpoint_profile_classifier": "plans.analytics:endpoint_profile_classifier",
    "run_sql_file": "plans.analytics:run_sql_file",
    "endpoint_purge_candidates": "plans.analytics:endpoint_purge_candidates",
    "new_endpoint_alerts": "streaming.alerts:new_endpoint_alerts",
}


def resolve(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module, func = CATALOG[name].split(":")
    return getattr(importlib.import_module(f"nacflow.{module}"), func)
