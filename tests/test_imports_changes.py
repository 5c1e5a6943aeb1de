"""Import files, changes of fetched documents and daily summaries, each against a plain computation."""

import csv
import io
import json
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from nacflow.plans import changes, imports, summaries
from nacflow.sources.tables import load_table


def test_records_equal_those_of_a_csv_reader(spark, root):
    files = load_table(spark, root, "import_files").toPandas()
    found = {}
    records = imports.import_csv_load(spark, root).withColumn("values", F.map_values("fields"))
    for r in records.orderBy("file_id", "record_no").collect():
        found.setdefault(r["file_id"], []).append((r["values"], r["reason"]))
    for file_id, content in zip(files["file_id"], files["content"]):
        header, *records = [r for r in csv.reader(io.StringIO(content, newline="")) if r and any(x.strip() for x in r)]
        assert len(found.get(file_id, [])) == len(records)
        for want, (values, reason) in zip(records, found.get(file_id, [])):
            assert values == (want + [None] * len(header))[:len(header)]
            assert (reason or "").endswith(f"instead of {len(header)}") == (len(want) != len(header))


@pytest.mark.parametrize("import_type", imports.LAYOUTS)
def test_every_import_type_has_a_typed_table(spark, root, import_type):
    records = imports.import_csv_load(spark, root)
    table = imports.import_table(records, import_type)
    good = records.where((F.col("import_type") == import_type) & F.col("reason").isNull())
    assert table.count() == good.count() > 0
    assert set(good.select(F.explode(F.map_keys("fields"))).distinct().toPandas().iloc[:, 0]) == set(imports.LAYOUTS[import_type])
    for name, kind in imports.LAYOUTS[import_type].items():  # every value that is there can be held
        texts = good.where(F.trim(F.col("fields")[name]) != "").count()
        assert table.where(F.col(name).isNotNull()).count() == texts, name


def test_odd_files(spark):
    # Made-up files with every kind of damage.
    content = 'Name:String(9):Required,Name,\x1eNote\r\n\r\na,"x\r\n""y"",z",1\r\n,b,\x1e\nc,d\ne,f,g,h\n"i,j,k\nl'
    rows = [(1, "sgts", "f", content), (2, "sgts", "f", None), (3, "sgts", "f", ""), (4, "sgts", "f", "Name\n")]
    files = spark.createDataFrame(rows, "file_id long, import_type string, file_name string, content string")
    got = [(r["record_no"], list(r["fields"].items()), r["reason"]) for r in imports.import_records(files).collect()]
    assert got == [
        (1, [("name", "a"), ("name#2", 'x\r\n"y",z'), ("note", "1")], None),
        (2, [("name", ""), ("name#2", "b"), ("note", "\x1e")], "no value for name"),
        (3, [("name", "c"), ("name#2", "d"), ("note", None)], "2 fields instead of 3"),
        (4, [("name", "e"), ("name#2", "f"), ("note", "g")], "4 fields instead of 3"),
        (5, [("name", '"i,j,k\nl'), ("name#2", None), ("note", None)], "open quote"),
    ]


def test_changed_fields_of_nested_documents(spark):
    wrap = lambda **fields: json.dumps({"Device": fields})
    rows = [("a", 1, wrap(ip=[{"net": "10.0.0.0", "mask": 8}], on=True, name="x")),
            ("a", 2, wrap(name="x", on=True, ip=[{"mask": 8, "net": "10.0.0.0"}])),  # only the order of keys differs
            ("a", 3, "<html>failed</html>"), ("a", 4, None),
            ("a", 5, wrap(name="X ", on=False, ip=[{"mask": 8.50, "net": "10.0.0.0"}, {"net": "10.1.0.0"}], tag=None)),
            ("b", 1, wrap(name="y")), (None, 1, wrap(name="z")), (None, 2, wrap(name="q"))]
    fetches = spark.createDataFrame(rows, "name string, turn int, body string")
    got = sorted(tuple(r) for r in changes.changed_fields(fetches, "name", ["turn"]).collect())
    assert got == [("a", 5, "ip.0.mask", "8", "8.5"), ("a", 5, "ip.1.net", None, "10.1.0.0"),
                   ("a", 5, "name", "x", "X "), ("a", 5, "on", "true", "false")]


def test_changes_of_one_object_fetched_very_often(spark):
    body = F.to_json(F.struct(F.struct((F.col("id") / 3).cast("long").alias("n")).alias("Device")))
    fetches = spark.range(900).select(F.lit("a").alias("name"), "id", body.alias("body"))
    got = sorted((r["id"], r["old_value"], r["new_value"]) for r in changes.changed_fields(fetches, "name", ["id"], partitions=7).collect())
    assert got == [(i, str(i // 3 - 1), str(i // 3)) for i in range(3, 900, 3)]


def test_spans_from_daily_summaries(spark, root):
    spans = summaries.auth_span_estimates(spark, root).toPandas()
    log = load_table(spark, root, "radius_authentications").select(
        F.to_date("timestamp").alias("day"), summaries.usable_mac("calling_station_id").alias("mac"), "response_time").toPandas()
    assert len(spans) == 465 and not spans.duplicated(["first_day", "last_day"]).any()
    for s in spans.itertuples():
        rows = log[(log.day >= s.first_day) & (log.day <= s.last_day)]
        times = rows.response_time.dropna().sort_values().to_numpy()
        assert s.attempts == len(rows) and abs(s.endpoints - rows.mac.nunique()) <= 0.05 * rows.mac.nunique()
        for share, value in ((0.5, s.p50), (0.95, s.p95)):
            if not len(times):
                assert pd.isna(value)
                continue
            rank, slack = math.ceil(share * len(times)), math.ceil(0.01 * len(times))
            low, high = (times < value).sum() + 1, (times <= value).sum()
            assert low <= high and low <= rank + slack and high >= rank - slack
