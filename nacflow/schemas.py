"""Declared schemas of the landed NAC tables.

Reading with a declared schema skips inference, fixes column types across
files, and lets Parquet prune columns and push filters.  Log times are UTC
without zone (``timestamp_ntz``); endpoint create/update times carry a zone.
"""

from pyspark.sql.types import (
    IntegerType, LongType, MapType, StringType, StructField, StructType,
    TimestampNTZType, TimestampType, DoubleType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D = StringType(), LongType(), IntegerType(), DoubleType()
NTZ, TZ = TimestampNTZType(), TimestampType()

RADIUS_ACCOUNTING = _schema(
    ("id", L), ("timestamp", NTZ), ("acct_session_id", S), ("acct_status_type", S),
    ("syslog_message_code", I), ("acct_session_time", L), ("acct_input_octets", L),
    ("acct_output_octets", L), ("acct_input_packets", L), ("acct_output_packets", L),
    ("acct_terminate_cause", S), ("acct_delay_time", L), ("calling_station_id", S),
    ("username", S), ("device_name", S), ("nas_ip_address", S), ("nas_port", S),
    ("framed_ip_address", S), ("ise_node", S), ("response_time", L),
)

RADIUS_AUTHENTICATIONS = _schema(
    ("id", L), ("timestamp", NTZ), ("username", S), ("calling_station_id", S), ("passed", S),
    ("failure_reason", S), ("syslog_message_code", I), ("response_time", L), ("device_name", S),
    ("device_type", S), ("location", S), ("nas_ip_address", S), ("nas_port_id", S),
    ("nas_port_type", S), ("ise_node", S), ("policy_set_name", S), ("access_service", S),
    ("authentication_method", S), ("authentication_protocol", S), ("authorization_rule", S),
    ("authorization_profiles", S), ("security_group", S), ("endpoint_profile", S),
    ("framed_ip_address", S), ("identity_group", S), ("identity_store", S),
)

ENDPOINTS_DATA = _schema(
    ("id", L), ("mac_address", S), ("create_time", TZ), ("update_time", TZ), ("endpoint_ip", S),
    ("endpoint_policy", S), ("matched_value", I), ("static_assignment", S),
    ("static_group_assignment", S), ("identity_group", S), ("hostname", S),
    ("custom_attributes", MapType(S, S, True)), ("version", L),
)

POSTURE_ASSESSMENTS = _schema(
    ("id", L), ("timestamp", NTZ), ("ise_node", S), ("username", S), ("endpoint_mac_address", S),
    ("endpoint_operating_system", S), ("posture_agent_version", S), ("posture_status", S),
    ("posture_policy_matched", S), ("failure_reason", S),
)

PROFILED_ENDPOINTS = _schema(
    ("id", L), ("timestamp", NTZ), ("endpoint_id", S), ("endpoint_profile", S), ("source", S),
    ("ise_node", S),
)

SYSTEM_SUMMARY = _schema(
    ("id", L), ("timestamp", NTZ), ("ise_node", S), ("cpu_count", I), ("cpu_utilization", D),
    ("memory_utilization", D), ("diskspace_root", D), ("diskspace_boot", D), ("diskspace_opt", D),
    ("diskspace_storedconfig", D), ("diskspace_tmp", D),
)

CONFIG_AUDIT = _schema(
    ("id", L), ("timestamp", NTZ), ("ise_node", S), ("admin_name", S), ("event", S),
    ("failure_flag", S), ("details", S), ("modified_properties", S), ("object_name", S),
    ("object_type", S),
)

ADMIN_LOGINS = _schema(
    ("id", L), ("timestamp", NTZ), ("ise_node", S), ("admin_name", S), ("ip_address", S),
    ("admin_session", S), ("event", S), ("event_details", S),
)

ERS_RESPONSES = _schema(
    ("response_id", L), ("host", S), ("resource_type", S), ("url", S), ("status", I),
    ("fetched_at", NTZ), ("body", S),
)

OUI_REGISTRY = _schema(("line_no", L), ("line", S))

NETWORK_DEVICES = _schema(
    ("id", S), ("name", S), ("ip_mask", S), ("profile_name", S), ("location", S), ("type", S),
    ("description", S),
)

LOGICAL_PROFILES = _schema(
    ("logical_profile", S), ("assigned_policies", S), ("description", S), ("system_type", S),
)

PAGES = _schema(("page_id", L), ("url", S), ("html", S))

OPENAPI_OPERATIONS = _schema(
    ("id", L), ("logged_at", NTZ), ("administrator", S), ("client_ip", S), ("server", S), ("http_method", S),
    ("http_code", I), ("http_status", S), ("request_name", S), ("response_duration", L), ("error_message", S),
    ("message_text", S),
)

POSTURE_CONDITIONS = _schema(
    ("id", L), ("logged_at", NTZ), ("ise_node", S), ("session_id", S), ("endpoint_id", S), ("identity", S),
    ("endpoint_os", S), ("location", S), ("posture_status", S), ("policy", S), ("policy_status", S),
    ("enforcement_name", S), ("enforcement_type", S), ("condition_name", S), ("condition_status", S),
    ("failure_reason", S),
)

LINK_FETCHES = _schema(
    ("fetch_id", L), ("fetched_at", NTZ), ("url", S), ("status", I), ("content_type", S), ("hops", I),
    ("last_redirect_url", S), ("final_url", S), ("error", S), ("html", S),
)

TABLES = {
    "radius_accounting": RADIUS_ACCOUNTING,
    "radius_authentications": RADIUS_AUTHENTICATIONS,
    "endpoints_data": ENDPOINTS_DATA,
    "posture_assessments": POSTURE_ASSESSMENTS,
    "profiled_endpoints": PROFILED_ENDPOINTS,
    "system_summary": SYSTEM_SUMMARY,
    "config_audit": CONFIG_AUDIT,
    "admin_logins": ADMIN_LOGINS,
    "ers_responses": ERS_RESPONSES,
    "oui_registry": OUI_REGISTRY,
    "network_devices": NETWORK_DEVICES,
    "logical_profiles": LOGICAL_PROFILES,
    "pages": PAGES,
    "openapi_operations": OPENAPI_OPERATIONS,
    "posture_assessment_by_condition": POSTURE_CONDITIONS,
    "link_fetches": LINK_FETCHES,
}
