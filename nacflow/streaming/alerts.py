"""Notification messages for new endpoints, per period.

A period with at most ``max_items`` new endpoints yields one message per
endpoint; a busier period yields one summary message.  Each processing
batch writes its messages to its own ``batch_id=<n>`` folder (a rerun of
the batch overwrites it), and readers take, per period, the messages of the
newest batch that produced that period.  Reprocessing a period therefore
replaces its messages and never duplicates them, and a batch writes only a
few files however many periods it touches.  The same writer serves a
``foreachBatch`` sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType, IntegerType

from nacflow.functions.timeutil import hour_tz

ALERT_SCHEMA = StructType([StructField("period_start", TimestampType()), StructField("message_no", IntegerType()),
                           StructField("title", StringType()), StructField("endpoint_count", LongType()),
                           StructField("mac", StringType())])


def endpoint_alerts(new_endpoints: DataFrame, max_items: int = 3) -> DataFrame:
    """(period_start, message_no, title, endpoint_count, mac) from (mac, created) rows.

    Only periods with at most ``max_items`` endpoints are ranked, so each
    ranking window holds a bounded number of rows however busy a period is.
    """
    rows = new_endpoints.select("mac", hour_tz("created").alias("period_start"))
    sizes = rows.groupBy("period_start").agg(F.count(F.lit(1)).alias("endpoint_count"))
    small = (rows.join(sizes.filter(F.col("endpoint_count") <= max_items), "period_start")
             .withColumn("message_no", F.row_number().over(Window.partitionBy("period_start").orderBy("mac")))
             .select("period_start", F.col("message_no").cast("int"),
                     F.concat(F.lit("New Endpoint: "), F.col("mac")).alias("title"), "endpoint_count", "mac"))
    big = sizes.filter(F.col("endpoint_count") > max_items).select(
        "period_start", F.lit(1).alias("message_no"),
        F.concat(F.lit("New Endpoints: "), F.col("endpoint_count").cast("string")).alias("title"),
        "endpoint_count", F.lit(None).cast("string").alias("mac"))
    return small.unionByName(big)


def write_alerts(alerts: DataFrame, path: str, batch_id: int = 0) -> None:
    alerts.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Current messages: per period, those of the newest batch that wrote it."""
    schema = StructType(list(ALERT_SCHEMA.fields) + [StructField("batch_id", LongType())])
    rows = spark.read.schema(schema).parquet(path)
    newest = rows.groupBy("period_start").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, ["period_start", "batch_id"], "left_semi").drop("batch_id")


def alerts_from_snapshots(spark: SparkSession, snapshots: DataFrame, ouis: DataFrame, path: str,
                          after: str = "2026-11-01 00:00:00") -> DataFrame:
    """Batch form of the feed: alerts for every new endpoint, written by period."""
    from nacflow.streaming.feeds import new_endpoint_rows
    write_alerts(endpoint_alerts(new_endpoint_rows(snapshots, ouis, after)), path)
    return read_alerts(spark, path)


def new_endpoint_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alert messages per hour for new endpoints, written by period and read back."""
    from nacflow.plans.endpoints import registry
    from nacflow.session import run_folder
    from nacflow.sources.tables import load_table
    return alerts_from_snapshots(spark, load_table(spark, root, "endpoints_data"), registry(spark, root),
                                 run_folder(spark, "endpoint_alerts"))


NEW_ENDPOINT_ALERTS_SQL = """
WITH n AS (SELECT DISTINCT mac_address AS mac,
                  date_trunc('hour', date_trunc('second', create_time)) AS period_start
           FROM endpoints_data
           WHERE create_time >= TIMESTAMPTZ '2026-11-01 00:00:00+00'
             AND NOT coalesce(upper(substr(mac_address, 2, 1)) IN ('2', '6', 'A', 'E'), false)),
c AS (SELECT period_start, count(*) AS endpoint_count FROM n GROUP BY 1)
SELECT n.period_start, CAST(row_number() OVER (PARTITION BY n.period_start ORDER BY n.mac) AS INTEGER) AS message_no,
       'New Endpoint: ' || n.mac AS title, c.endpoint_count, n.mac
FROM n JOIN c USING (period_start) WHERE c.endpoint_count <= 3
UNION ALL
SELECT period_start, 1, 'New Endpoints: ' || CAST(endpoint_count AS VARCHAR), endpoint_count, NULL FROM c
WHERE endpoint_count > 3
"""


def start_alert_feed(stream: DataFrame, ouis: DataFrame, feed_path: str, alerts_path: str, checkpoint: str,
                     after: str = "2026-11-01 00:00:00", max_items: int = 3, available_now: bool = True,
                     period: str = "60 seconds"):
    """Streaming alerts: each micro-batch lands its new endpoints, then rebuilds
    the messages of every period it touched from all endpoints landed so far.

    A period that gains endpoints in a later batch therefore gets a complete
    new message set under the later batch id, which replaces the earlier one
    on read; a replayed batch overwrites its own folders.
    """
    from nacflow.operators.lookup import bounded_broadcast
    from nacflow.streaming.feeds import apply_trigger, new_endpoint_rows, use_rocksdb_state

    spark = stream.sparkSession
    use_rocksdb_state(spark)
    rows = new_endpoint_rows(stream, bounded_broadcast(ouis), after)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{feed_path.rstrip('/')}/batch_id={batch_id}")
        touched = batch.select(hour_tz("created").alias("period_start")).distinct()
        landed = spark.read.parquet(feed_path).withColumn("period_start", hour_tz("created"))
        scope = landed.join(F.broadcast(touched), "period_start", "left_semi")
        write_alerts(endpoint_alerts(scope, max_items), alerts_path, batch_id)

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    return apply_trigger(writer, available_now, period).start()
