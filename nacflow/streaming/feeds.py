"""The streaming queries.  Each ``start_*`` function takes a streaming
DataFrame, a sink folder and a checkpoint folder and returns the running
``StreamingQuery``; each ``read_*`` function reads the current result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from nacflow.functions.mac import is_random_mac
from nacflow.functions.numeric import ratio_half_up
from nacflow.functions.timeutil import cut_seconds_tz, day_of, utc_ts
from nacflow.operators.lookup import bounded_broadcast
from nacflow.plans.accounting import ACCT_OFF, ACCT_ON, INTERIM, STOP
from nacflow.plans.endpoints import enrich_vendor
from nacflow.schemas import RADIUS_ACCOUNTING
from nacflow.session import read_if_written
from nacflow.streaming.sinks import batch_writer, read_keyed
from nacflow.streaming.sources import event_time

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


MIN_PERIOD_SECONDS = 5


def period_seconds(period: str) -> float:
    """Seconds in a trigger period such as ``60 seconds`` or ``2 minutes``."""
    amount, unit = period.split()
    scale = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}[unit.lower()]
    return float(amount) * scale


def apply_trigger(writer, available_now: bool, period: str):
    """Drain what has arrived and stop, or poll every ``period`` (at least 5 seconds)."""
    if available_now:
        return writer.trigger(availableNow=True)
    if period_seconds(period) < MIN_PERIOD_SECONDS:
        raise ValueError(f"trigger period {period!r} is shorter than {MIN_PERIOD_SECONDS} seconds")
    return writer.trigger(processingTime=period)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state on local disk (RocksDB) rather than the JVM heap.

    Must be chosen before a query's first start; the checkpoint then pins it.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) != ROCKSDB:
        spark.conf.set(key, ROCKSDB)


# ---------------------------------------------------------------- daily counts

DAILY_COLUMNS = ["day", "starts", "stops", "stop_to_start", "interims", "interim_to_total", "others", "total"]


def _with_ratios(counts: DataFrame) -> DataFrame:
    return counts.select("day", "starts", "stops", ratio_half_up("stops", "starts").alias("stop_to_start"),
                         "interims", ratio_half_up("interims", "total").alias("interim_to_total"), "others", "total")


def start_daily_counts(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                       period: str = "60 seconds") -> StreamingQuery:
    """Running message counts per calendar day; no row is dropped for lateness.

    The state is one row per day, so it stays small without a watermark.
    """
    status = F.col("acct_status_type")
    counts = stream.groupBy(day_of("timestamp").alias("day")).agg(
        F.count_if(status == "Start").alias("starts"), F.count_if(status == "Stop").alias("stops"),
        F.count_if(status == "Interim-Update").alias("interims"),
        F.count_if(F.col("syslog_message_code") > INTERIM).alias("others"), F.count(F.lit(1)).alias("total"))
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(batch_writer(sink, _with_ratios)))
    return apply_trigger(writer, available_now, period).start()


def read_daily_counts(spark: SparkSession, sink: str) -> DataFrame:
    return read_keyed(spark, sink, ["day"], DAILY_COLUMNS).orderBy("day")


# ---------------------------------------------------------------- sessions

SESSION_COLUMNS = ["acct_session_id", "started", "updated", "code", "num", "stopped"]


def start_session_summaries(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                            period: str = "60 seconds") -> StreamingQuery:
    """Running per-session summary kept in the state store across batches."""
    use_rocksdb_state(stream.sparkSession)
    rows = stream.filter(~F.col("syslog_message_code").isin(ACCT_ON, ACCT_OFF) & F.col("acct_session_id").isNotNull())
    summary = rows.groupBy("acct_session_id").agg(
        F.min("timestamp").alias("started"), F.max("timestamp").alias("updated"),
        F.max("syslog_message_code").alias("code"), F.count(F.lit(1)).alias("num"),
        F.bool_or(F.col("syslog_message_code") == STOP).alias("stopped"))
    writer = (summary.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(batch_writer(sink)))
    return apply_trigger(writer, available_now, period).start()


def read_session_summaries(spark: SparkSession, sink: str) -> DataFrame:
    return read_keyed(spark, sink, ["acct_session_id"], SESSION_COLUMNS)


# ---------------------------------------------------------------- windowed failures

WINDOW_COLUMNS = ["window_start", "window_end", "device_name", "attempts", "failures"]


def start_failure_windows(stream: DataFrame, sink: str, checkpoint: str, lateness: str = "37 hours",
                          width: str = "5 minutes", available_now: bool = True,
                          period: str = "60 seconds") -> StreamingQuery:
    """Attempts and failures per device in tumbling event-time windows.

    The watermark trails the newest event by ``lateness``, longer than the
    promised 36 hours of delay, so no late row is dropped; a window's state
    is released once the watermark passes its end.
    """
    et = stream.withColumn("event_time", event_time("timestamp")).withWatermark("event_time", lateness)
    counts = et.groupBy(F.window("event_time", width).alias("w"), "device_name").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("passed") == "Fail").alias("failures"))

    def flatten(batch: DataFrame) -> DataFrame:
        return batch.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                            F.col("w.end").cast("timestamp_ntz").alias("window_end"), "device_name", "attempts",
                            "failures")

    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(batch_writer(sink, flatten)))
    return apply_trigger(writer, available_now, period).start()


def failure_windows_batch(auths: DataFrame, width: str = "5 minutes") -> DataFrame:
    """Batch form of the windowed failure counts, e.g. to backfill windows whose
    rows arrived after the stream's lateness allowance."""
    counts = auths.groupBy(F.window("timestamp", width).alias("w"), "device_name").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("passed") == "Fail").alias("failures"))
    return counts.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                         F.col("w.end").cast("timestamp_ntz").alias("window_end"), "device_name", "attempts",
                         "failures")


def read_failure_windows(spark: SparkSession, sink: str) -> DataFrame:
    return read_keyed(spark, sink, ["window_start", "device_name"], WINDOW_COLUMNS)


# ---------------------------------------------------------------- exactly-once landing


LANDED_SCHEMA = StructType(list(RADIUS_ACCOUNTING.fields) + [StructField("event_date", DateType(), True)])


def start_accounting_landing(stream: DataFrame, table: str, checkpoint: str,
                             available_now: bool = True, period: str = "60 seconds") -> StreamingQuery:
    """Land records once per id into a table with a folder per batch and date.

    Each batch leaves out the ids that earlier batches landed.  A retransmit
    repeats its record, time included, so only the batch's own dates are
    looked at, however long ago they were landed; nothing is forgotten after
    a long stop.  A batch that is run again replaces its own folder.
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["id"]).withColumn("event_date", day_of("timestamp"))
        landed = read_if_written(batch.sparkSession, table, StructType(LANDED_SCHEMA.fields + [
            StructField("batch_id", LongType(), True)]))
        if landed is not None:
            dates = rows.select("event_date").distinct()
            earlier = landed.where(F.col("batch_id") < batch_id).join(dates, "event_date", "left_semi").select("id")
            rows = rows.join(earlier, "id", "left_anti")
        (rows.write.mode("overwrite").partitionBy("event_date").parquet(f"{table.rstrip('/')}/batch_id={batch_id}"))

    writer = stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    return apply_trigger(writer, available_now, period).start()


def read_landed_accounting(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(LANDED_SCHEMA).parquet(table).select(LANDED_SCHEMA.names)


# ---------------------------------------------------------------- new endpoints

NEW_ENDPOINT_COLUMNS = ["mac", "created", "oui", "ieee_oui_org", "endpoint_policy", "endpoint_ip", "cf"]


def new_endpoint_rows(snapshots: DataFrame, ouis: DataFrame, after: str = "2026-11-01 00:00:00",
                      dedupe: bool = True) -> DataFrame:
    """Non-random endpoints created at or after ``after``, one per MAC, with vendor.

    Works on a batch or a streaming frame; on a stream the de-duplication
    state holds one entry per reported MAC.
    """
    fresh = snapshots.filter((F.col("create_time") >= utc_ts(after))
                             & ~F.coalesce(is_random_mac("mac_address"), F.lit(False)))
    if dedupe:
        fresh = fresh.dropDuplicates(["mac_address"])
    named = enrich_vendor(fresh, "mac_address", ouis).withColumnRenamed("vendor", "ieee_oui_org")
    return named.select(F.col("mac_address").alias("mac"), cut_seconds_tz("create_time").alias("created"), "oui",
                        "ieee_oui_org", "endpoint_policy", "endpoint_ip", F.col("matched_value").alias("cf"))


def start_new_endpoint_feed(stream: DataFrame, ouis: DataFrame, sink: str, checkpoint: str,
                            after: str = "2026-11-01 00:00:00", available_now: bool = True,
                            period: str = "60 seconds") -> StreamingQuery:
    """Report each new non-random endpoint once; the registry is a static broadcast side."""
    use_rocksdb_state(stream.sparkSession)
    rows = new_endpoint_rows(stream, bounded_broadcast(ouis), after)
    writer = (rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
              .option("path", sink))
    return apply_trigger(writer, available_now, period).start()


def read_new_endpoint_feed(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select(*NEW_ENDPOINT_COLUMNS)
