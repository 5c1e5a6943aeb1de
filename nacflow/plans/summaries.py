"""Small daily summaries of the authentication log that answer questions about any span of days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nacflow.functions.mac import usable_mac
from nacflow.functions.timeutil import day_of
from nacflow.session import run_folder
from nacflow.sources.tables import load_table

#: 2^14 registers: a standard error of 0.8 % for distinct endpoints.
REGISTERS_LOG2 = 14
#: Ranks of latencies are off by about 0.2 % of the rows.
RANK_ITEMS = 2000


def daily_summaries(auths: DataFrame) -> DataFrame:
    """Per day the number of attempts and mergeable sketches of its endpoints and latencies."""
    return auths.groupBy(day_of("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.hll_sketch_agg(usable_mac("calling_station_id"), F.lit(REGISTERS_LOG2)).alias("endpoints"),
        F.kll_sketch_agg_bigint(F.col("response_time").cast("long"), F.lit(RANK_ITEMS)).alias("latencies"))


def span_estimates(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """Attempts, distinct endpoints and latency quantiles of every span of days from ``first`` to ``last``.

    Spans that begin on the same day grow by one day at a time, so each stored
    sketch is merged once per first day.  Days without a summary count as empty.
    """
    def days(start, name):
        return F.explode(F.sequence(start, F.lit(last).cast("date"))).alias(name)

    calendar = summaries.sparkSession.range(1).select(days(F.lit(first).cast("date"), "first_day"))
    spans = calendar.select("first_day", days(F.col("first_day"), "last_day"))
    grown = Window.partitionBy("first_day").orderBy("last_day").rowsBetween(Window.unboundedPreceding, 0)
    merged = spans.join(summaries, F.col("last_day") == F.col("day"), "left").select(
        "first_day", "last_day", F.coalesce(F.sum("attempts").over(grown), F.lit(0)).alias("attempts"),
        F.hll_union_agg("endpoints").over(grown).alias("e"), F.kll_merge_agg_bigint("latencies").over(grown).alias("l"))

    def quantile(share: float):
        return F.when(F.kll_sketch_get_n_bigint("l") > 0, F.kll_sketch_get_quantile_bigint("l", F.lit(share)))
    return merged.select("first_day", "last_day", "attempts",
                         F.coalesce(F.hll_sketch_estimate("e"), F.lit(0)).cast("double").alias("endpoints"),
                         quantile(0.5).alias("p50"), quantile(0.95).alias("p95"))


def auth_span_estimates(spark: SparkSession, root: str, first: str = "2026-11-01", last: str = "2026-11-30",
                        table: str | None = None) -> DataFrame:
    """Store one summary per day and answer all spans of a month from the stored summaries alone."""
    path = table or run_folder(spark, "daily_auth_summaries")
    daily_summaries(load_table(spark, root, "radius_authentications")).write.mode("overwrite").parquet(path)
    return span_estimates(spark.read.parquet(path), first, last)
