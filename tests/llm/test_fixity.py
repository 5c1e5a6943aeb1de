from pyspark.sql import functions as F

from nacflow.llm import fixity


def _index(spark, n=400):
    # Made-up pages, some without a body or url.
    rows = [(i, None if i % 50 == 7 else f"http://site/{i}", None if i % 31 == 5 else f"<p>{i}</p>" * (i % 90)) for i in range(n)]
    return fixity.archive_index(spark.createDataFrame(rows, "page_id long, url string, html string"), file_bytes=60_000)


def test_records_fill_the_files_without_gaps(spark):
    files = {}
    for r in sorted(_index(spark).collect(), key=lambda r: (r["file"], r["offset"])):
        assert r["offset"] == files.get(r["file"], 0)
        files[r["file"]] = r["offset"] + r["length"]
    assert len(files) > 2


def test_audit_names_the_damaged_records_only(spark, monkeypatch):
    monkeypatch.setattr(fixity, "RANGES", (500, 4_000, 20_000))
    primary = _index(spark)
    # Deliberately damaged for the test.
    replica = (primary.where("page_id % 97 <> 3").withColumn("hash", F.expr("if(page_id % 83 = 4, 'damaged', hash)"))
               .union(primary.where("page_id = 11").withColumn("offset", F.lit(9_999_999).cast("long"))))
    found = {(r["file"], r["offset"]): r["status"] for r in fixity.audit(primary, replica).collect()}
    want = {}
    for r in primary.collect():
        if r["page_id"] % 97 == 3:
            want[r["file"], r["offset"]] = "missing"
        elif r["page_id"] % 83 == 4:
            want[r["file"], r["offset"]] = "changed"
        if r["page_id"] == 11:
            want[r["file"], 9_999_999] = "extra"
    assert found == want and len(set(want.values())) == 3


def test_equal_repeated_and_empty_replicas(spark):
    primary = _index(spark, 30)
    assert fixity.audit(primary, primary.union(primary)).count() == 0
    assert fixity.audit(primary.limit(0), primary.limit(0)).count() == 0
    assert {r["status"] for r in fixity.audit(primary, primary.limit(0)).collect()} == {"missing"}
