"""Large counts, malformed input, repeated landings and ranks over many rows."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from nacflow.functions import html_links
from nacflow.functions.numeric import mean_half_up_whole, percent_half_up, ratio_half_up
from nacflow.operators.relational import rank_within
from nacflow.plans import inventory, landing
from nacflow.schemas import RADIUS_ACCOUNTING
from nacflow.session import read_if_written


def test_quotients_are_rounded_once(spark):
    rows = [(4_999_999_999, 10**12), (5_000_000_000, 10**12), (201, 200), (1, 3), (0, 5), (3, 0), (None, 2)]
    df = spark.createDataFrame(rows, "a long, b long").select(
        ratio_half_up("a", "b").alias("ratio"), percent_half_up("a", "b", 1, "decimal(10,1)").alias("percent"),
        mean_half_up_whole(F.col("a") * 100, "b").alias("mean"))
    got = [tuple(r) for r in df.collect()]
    assert [g[0] for g in got] == [Decimal(x) if x else None for x in ("0.00", "0.01", "1.01", "0.33", "0.00", "0.00", None)]
    assert [g[1] for g in got][:5] == [Decimal(x) for x in ("0.5", "0.5", "100.5", "33.3", "0.0")]
    assert [g[2] for g in got] == [0, 1, 101, 33, 0, None, None]


def test_ranks_with_a_payload_column(spark):
    df = spark.range(60_000).select((F.col("id") % 2).alias("k"), F.xxhash64("id").alias("v"), F.repeat(F.lit("x"), 50).alias("p"))
    ranked = rank_within(df, "k", ["v"], partitions=9)
    found = ranked.groupBy("k").agg(F.countDistinct("rank").alias("n"), F.max("rank").alias("top")).collect()
    assert {(r["n"], r["top"]) for r in found} == {(30_000, 30_000)}


def test_malformed_links_lose_no_other_link():
    html = '<a href="http://[bad" target="x">a</a><![if !IE]><a href="/ok" target="x">b</a>'
    assert html_links.page_links("http://site/", html, True) == [("http://[bad", "a", "x"), ("http://site/ok", "b", "x")]


def test_short_locations_stay_in_the_inventory(spark):
    rows = [("1", "sw-a", "p", "All Locations", "All Device Types#Access"), ("2", "sw-b", "p", "All Locations#EMEA#DE", "T#Core")]
    devices = spark.createDataFrame(rows, "id string, name string, profile_name string, location string, type string")
    got = {r["name"]: (r["org"], r["network"]) for r in inventory.inventory(devices).collect()}
    assert got == {"sw-a": (None, ""), "sw-b": ("EMEA", "DE")}


def test_a_date_landed_in_two_batches_keeps_all_rows(spark, root, tmp_path):
    rows = spark.read.schema(RADIUS_ACCOUNTING).parquet(f"{root}/radius_accounting.parquet").where(
        "timestamp >= '2026-11-03' and timestamp < '2026-11-04'")
    late = F.col("id") % 2 == 0
    for part in (rows.where(~late), rows.where(late), rows.where(late)):
        out = landing.ingest_accounting(spark, part, str(tmp_path / "table"), str(tmp_path / "bad"))
    assert out.count() == out.select("id").distinct().count() == rows.select("id").distinct().count() > 0


def test_only_a_missing_table_counts_as_missing(spark, tmp_path):
    assert read_if_written(spark, str(tmp_path / "none")) is None
    (tmp_path / "broken.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception):
        read_if_written(spark, str(tmp_path / "broken.parquet"))
