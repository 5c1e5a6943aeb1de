"""Values with a final line break, odd version documents and saved searches."""

import json

from pyspark.sql import functions as F

from nacflow.functions.mac import is_hex12, mac_well_formed
from nacflow.functions.patterns import to_regex
from nacflow.plans import inventory, resources
from tests.conftest import assert_same


def test_a_final_line_break_is_part_of_the_value(spark):
    df = spark.createDataFrame([("AA-BB-CC-DD-EEFF\n",), ("AA:BB:CC:DD:EE:F\n",), ("AABBCCDDEEF\n",), ("AABBCCDDEEFF\n",)], "v string")
    assert [tuple(r) for r in df.select(mac_well_formed("v"), is_hex12("v")).collect()] == [(False, False)] * 4
    ends = spark.createDataFrame([("AA-BB-CC-DDEEF\n",), ("AABB.CCDD.EEF0",)], "v string")
    assert [r[0] for r in ends.select(mac_well_formed("v")).collect()] == [False, True]
    assert spark.range(1).select(F.lit("sw-1\n").rlike(to_regex("sw-?"))).first()[0] is False


def test_repeated_and_missing_names_in_version_documents(spark, root):
    def body(*entries):
        return json.dumps({"OperationResult": {"resultValue": [dict(zip(("name", "value"), e)) for e in entries]}})
    version, patch = ("version", "3.2.0.542"), ("patch information", "4")
    docs = {"a": body(version, ("version", "9"), patch), "b": body((None, "x"), version), "c": body()}
    like = spark.read.parquet(f"{root}/ers_responses.parquet").where("status = 200 and body like '%resultValue%'").limit(1)
    df = like.drop("host", "body").crossJoin(spark.createDataFrame(list(docs.items()), "host string, body string"))
    got = {r["host"]: (r["version"], r["patch"], r["semver"]) for r in resources.software_versions(df).collect()}
    assert got == {"a": ("3.2.0.542", "4", "3.2.4"), "b": ("3.2.0.542", None, "3.2.0"), "c": (None, None, None)}


def test_saved_searches(spark, root, duck):
    assert_same(inventory.inventory_saved_searches(spark, root), duck, inventory.INVENTORY_SAVED_SEARCHES_SQL)
