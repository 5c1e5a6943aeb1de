"""Landing jobs: validate raw log records, collapse retransmitted copies,
quarantine what fails validation with a reason, and write clean
date-partitioned tables; plus CSV and JSON-lines exports.

Writes use dynamic partition overwrite, so a rerun on the same input
rewrites the same date partitions with the same rows and leaves the table
unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from nacflow.functions.timeutil import day_of, ntz
from nacflow.plans.accounting import STATUS_BY_CODE
from nacflow.schemas import RADIUS_ACCOUNTING, RADIUS_AUTHENTICATIONS
from nacflow.session import read_if_written, run_folder
from nacflow.sinks.files import read_csv_text, write_csv, write_json_lines
from nacflow.sources.tables import load_table

SPAN_START, SPAN_END = "2026-11-01 00:00:00", "2026-12-01 00:00:00"
MAX_RECORDS_PER_FILE = 5_000_000


def _code_name() -> Column:
    return F.create_map(*[F.lit(x) for kv in STATUS_BY_CODE.items() for x in kv])[F.col("syslog_message_code")]


def accounting_checks(start: str = SPAN_START, end: str = SPAN_END) -> list[tuple[str, Column]]:
    """(reason, failing condition) pairs, tested in order."""
    ts = F.col("timestamp")
    code = F.col("syslog_message_code")
    status = F.col("acct_status_type")
    return [
        ("timestamp outside the landing span", ts.isNull() | (ts < ntz(start)) | (ts >= ntz(end))),
        ("unknown message code", code.isNull() | ~code.between(3000, 3004)),
        ("status does not match message code", status.isNotNull() & (status != _code_name())),
    ]


def authentication_checks(start: str = SPAN_START, end: str = SPAN_END) -> list[tuple[str, Column]]:
    ts = F.col("timestamp")
    return [
        ("timestamp outside the landing span", ts.isNull() | (ts < ntz(start)) | (ts >= ntz(end))),
        ("passed is neither Pass nor Fail", ~F.coalesce(F.col("passed").isin("Pass", "Fail"), F.lit(False))),
    ]


def with_reason(df: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    reason = F.lit(None).cast("string")
    for name, failing in reversed(checks):
        reason = F.when(failing, F.lit(name)).otherwise(reason)
    return df.withColumn("_reason", reason)


def land(spark: SparkSession, df: DataFrame, checks, table: str, quarantine: str,
         extra: dict[str, Column] | None = None) -> None:
    """Split valid and invalid records, collapse copies by id, write both.

    The clean table is partitioned by event_date; the quarantine keeps every
    rejected record with its reason.  A date that was landed before keeps its
    rows: they are merged with the new ones, so late records add to it and a
    full rerun changes nothing.
    """
    tagged = with_reason(df, checks)
    (tagged.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
     .write.mode("overwrite").parquet(quarantine))
    valid = tagged.filter(F.col("_reason").isNull()).drop("_reason").dropDuplicates(["id"])
    valid = valid.withColumn("event_date", day_of("timestamp"))
    for name, expr in (extra or {}).items():
        valid = valid.withColumn(name, expr)
    landed = read_if_written(spark, table, valid.schema)
    if landed is not None:
        touched = valid.select("event_date").distinct()
        earlier = landed.select(valid.columns).join(touched, "event_date", "left_semi").select(valid.columns)
        valid = valid.union(earlier).dropDuplicates(["id"])
    # No repartition by date: a day can hold a large share of the rows, so the
    # tasks of the id shuffle write their own files into each date folder.
    (valid.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy("event_date").parquet(table))


def read_landed(spark: SparkSession, table: str, schema: StructType, extra: list[StructField] = ()) -> DataFrame:
    full = StructType(list(schema.fields) + list(extra) + [StructField("event_date", DateType(), True)])
    out = spark.read.schema(full).parquet(table)
    order = [f.name for f in schema.fields] + ["event_date"] + [f.name for f in extra]
    return out.select(*order)


def ingest_accounting(spark: SparkSession, raw: DataFrame, table: str, quarantine: str) -> DataFrame:
    land(spark, raw, accounting_checks(), table, quarantine,
         {"status": F.coalesce(F.col("acct_status_type"), _code_name())})
    return read_landed(spark, table, RADIUS_ACCOUNTING, [StructField("status", StringType(), True)])


def accounting_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land accounting records (validated, de-duplicated, by date) and return the table."""
    base = run_folder(spark, "accounting_ingest")
    return ingest_accounting(spark, load_table(spark, root, "radius_accounting"), f"{base}/table",
                             f"{base}/quarantine")


ACCOUNTING_INGEST_SQL = """
SELECT DISTINCT *, CAST(timestamp AS DATE) AS event_date,
       coalesce(acct_status_type, CASE syslog_message_code WHEN 3000 THEN 'Start' WHEN 3001 THEN 'Stop'
         WHEN 3002 THEN 'Interim-Update' WHEN 3003 THEN 'Accounting-On' WHEN 3004 THEN 'Accounting-Off' END) AS status
FROM radius_accounting
WHERE timestamp >= TIMESTAMP '2026-11-01 00:00:00' AND timestamp < TIMESTAMP '2026-12-01 00:00:00'
  AND syslog_message_code BETWEEN 3000 AND 3004
  AND (acct_status_type IS NULL OR acct_status_type = CASE syslog_message_code WHEN 3000 THEN 'Start'
       WHEN 3001 THEN 'Stop' WHEN 3002 THEN 'Interim-Update' WHEN 3003 THEN 'Accounting-On'
       WHEN 3004 THEN 'Accounting-Off' END)
"""


def ingest_authentications(spark: SparkSession, raw: DataFrame, table: str, quarantine: str) -> DataFrame:
    land(spark, raw, authentication_checks(), table, quarantine)
    return read_landed(spark, table, RADIUS_AUTHENTICATIONS)


def authentications_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land authentication records (validated, de-duplicated, by date) and return the table."""
    base = run_folder(spark, "authentications_ingest")
    return ingest_authentications(spark, load_table(spark, root, "radius_authentications"), f"{base}/table",
                                  f"{base}/quarantine")


AUTHENTICATIONS_INGEST_SQL = """
SELECT DISTINCT *, CAST(timestamp AS DATE) AS event_date FROM radius_authentications
WHERE timestamp >= TIMESTAMP '2026-11-01 00:00:00' AND timestamp < TIMESTAMP '2026-12-01 00:00:00'
  AND passed IN ('Pass', 'Fail')
"""

# ---------------------------------------------------------------- exports


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a CSV folder and read it back as text, as a consumer would."""
    write_csv(df, path)
    return read_csv_text(df.sparkSession, path, df.columns)


def authentications_export_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export authentications to CSV and return the file contents as text."""
    return export_csv(load_table(spark, root, "radius_authentications"), run_folder(spark, "auth_csv"))


def _csv_text(name: str, dtype) -> str:
    if "Timestamp" in type(dtype).__name__:
        return f"strftime({name}, '%Y-%m-%d %H:%M:%S.%f') AS {name}"
    return f"CAST({name} AS VARCHAR) AS {name}"


AUTHENTICATIONS_EXPORT_CSV_SQL = "SELECT " + ", ".join(
    _csv_text(f.name, f.dataType) for f in RADIUS_AUTHENTICATIONS.fields) + " FROM radius_authentications"


def export_json_lines(df: DataFrame, path: str, key: str = "id") -> DataFrame:
    """Write one JSON object per record (NULL fields kept); return (key, record text)."""
    write_json_lines(df, path)
    text = df.sparkSession.read.text(path)
    key_type = dict(df.dtypes)[key]
    return text.select(F.get_json_object("value", f"$.{key}").cast(key_type).alias(key),
                       F.col("value").alias("record"))


def accounting_export_json(spark: SparkSession, root: str) -> DataFrame:
    """Export accounting records as JSON lines and return (id, record) pairs."""
    return export_json_lines(load_table(spark, root, "radius_accounting"), run_folder(spark, "acct_json"))
