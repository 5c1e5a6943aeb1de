"""Posture assessment reports: compliance per user and day, latest status
per endpoint, agent versions, non-compliant users and failed conditions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nacflow.functions.timeutil import day_of
from nacflow.operators.relational import latest_with_ties, pivot_counts
from nacflow.sources.tables import load_table

COMPLIANT, NONCOMPLIANT = "Compliant", "NonCompliant"


def posture(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "posture_assessments")


def compliance_per_user(df: DataFrame) -> DataFrame:
    return pivot_counts(df, ["username"], "posture_status",
                        {"compliant": COMPLIANT, "noncompliant": NONCOMPLIANT})


def compliance_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Compliant and non-compliant posture results per user."""
    return compliance_per_user(posture(spark, root))


COMPLIANCE_BY_USER_SQL = """
SELECT username, count(*) FILTER (WHERE posture_status = 'Compliant') AS compliant,
       count(*) FILTER (WHERE posture_status = 'NonCompliant') AS noncompliant
FROM posture_assessments GROUP BY username
"""


def users_per_day(df: DataFrame) -> DataFrame:
    s = F.col("posture_status")
    return (df.groupBy(day_of("timestamp").alias("day")).agg(
        F.count_distinct("username").alias("users"),
        F.count_distinct(F.when(s == COMPLIANT, F.col("username"))).alias("compliant_users"),
        F.count_distinct(F.when(s == NONCOMPLIANT, F.col("username"))).alias("noncompliant_users"))
        .orderBy(F.col("day").desc()))


def posture_users_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users assessed per day: overall, compliant and non-compliant."""
    return users_per_day(posture(spark, root))


POSTURE_USERS_PER_DAY_SQL = """
SELECT CAST(timestamp AS DATE) AS day, count(DISTINCT username) AS users,
       count(DISTINCT username) FILTER (WHERE posture_status = 'Compliant') AS compliant_users,
       count(DISTINCT username) FILTER (WHERE posture_status = 'NonCompliant') AS noncompliant_users
FROM posture_assessments GROUP BY 1 ORDER BY 1 DESC
"""


def latest_status(df: DataFrame) -> DataFrame:
    """Each MAC's newest assessment(s); ties at the newest time all stay."""
    return latest_with_ties(df, "endpoint_mac_address", "timestamp").select(
        "id", "endpoint_mac_address", "posture_agent_version", "endpoint_operating_system", "posture_status")


def posture_latest(spark: SparkSession, root: str) -> DataFrame:
    """Each endpoint's newest posture assessment(s), ties kept."""
    return latest_status(posture(spark, root))


POSTURE_LATEST_SQL = """
SELECT p.id, p.endpoint_mac_address, p.posture_agent_version, p.endpoint_operating_system, p.posture_status
FROM posture_assessments p
JOIN (SELECT endpoint_mac_address, max(timestamp) AS ts FROM posture_assessments
      WHERE endpoint_mac_address IS NOT NULL GROUP BY 1) m
  ON p.endpoint_mac_address = m.endpoint_mac_address AND p.timestamp = m.ts
"""


def agent_versions(df: DataFrame) -> DataFrame:
    return (df.select("posture_agent_version", "endpoint_mac_address")
            .dropna(how="any").distinct())


def posture_agent_versions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct posture agent versions per endpoint."""
    return agent_versions(posture(spark, root))


POSTURE_AGENT_VERSIONS_SQL = """
SELECT DISTINCT posture_agent_version, endpoint_mac_address FROM posture_assessments
WHERE posture_agent_version IS NOT NULL AND endpoint_mac_address IS NOT NULL
"""


def assessments_per_user(df: DataFrame) -> DataFrame:
    return df.groupBy("username").agg(F.count(F.lit(1)).alias("assessments"))


def posture_counts_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Posture assessments per user."""
    return assessments_per_user(posture(spark, root))


POSTURE_COUNTS_BY_USER_SQL = """
SELECT username, count(*) AS assessments FROM posture_assessments GROUP BY username
"""


def noncompliant_users(df: DataFrame) -> DataFrame:
    return df.filter(F.col("posture_status") == NONCOMPLIANT).select(day_of("timestamp").alias("day"), "username")


def posture_noncompliant_users(spark: SparkSession, root: str) -> DataFrame:
    """Day and user of every non-compliant result, duplicates kept."""
    return noncompliant_users(posture(spark, root))


POSTURE_NONCOMPLIANT_USERS_SQL = """
SELECT CAST(timestamp AS DATE) AS day, username FROM posture_assessments WHERE posture_status = 'NonCompliant'
"""


def failed_conditions(conditions: DataFrame) -> DataFrame:
    """Mandatory conditions that failed in assessments found non-compliant, newest first."""
    return (conditions.filter((F.col("posture_status") == NONCOMPLIANT) & (F.col("enforcement_type") == "Mandatory")
                              & (F.col("condition_status") == "Failed"))
            .select("id", "logged_at", "session_id", F.col("endpoint_id").alias("mac"), F.col("identity").alias("username"),
                    "endpoint_os", "policy", "enforcement_name", "condition_name", "failure_reason")
            .orderBy(F.desc("logged_at"), F.desc("id")))


def posture_noncompliant_details(spark: SparkSession, root: str) -> DataFrame:
    """Mandatory conditions that made endpoints non-compliant."""
    return failed_conditions(load_table(spark, root, "posture_assessment_by_condition"))


POSTURE_NONCOMPLIANT_DETAILS_SQL = """
SELECT id, logged_at, session_id, endpoint_id AS mac, identity AS username, endpoint_os, policy, enforcement_name,
       condition_name, failure_reason
FROM posture_assessment_by_condition
WHERE posture_status = 'NonCompliant' AND enforcement_type = 'Mandatory' AND condition_status = 'Failed'
ORDER BY logged_at DESC, id DESC
"""
