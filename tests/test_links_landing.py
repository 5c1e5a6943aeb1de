import json

import pytest
from pyspark.sql import functions as F

from nacflow.functions.html_links import page_links as links_of_page
from nacflow.plans import landing, links
from nacflow.schemas import RADIUS_ACCOUNTING
from tests.conftest import assert_same

# made-up page for the test: anchors in comments, scripts and styles must not count
PAGE = """<html><head><style>a{}</style><script>var s = '<a href="/in-script">x</a>';</script></head>
<body><!-- <a href="/in-comment">c</a> -->
<a HREF="/rel" Target="_blank" data-x=1> One &amp; two </a>
<a href="http://other.example/abs">abs</a>
<a name="no-href">none</a>
<a href="/rel">again</a>
<a href="sub/page?q=1#f" target="_self">sub</a>
</body></html>"""


def test_anchor_extraction_rules():
    got = links_of_page("http://site.example/dir/index.html", PAGE, require_target=False)
    by_url = {u: (n, t) for u, n, t in got}
    assert set(by_url) == {"http://site.example/rel", "http://other.example/abs",
                           "http://site.example/dir/sub/page?q=1#f"}
    assert by_url["http://site.example/rel"] == ("again", "")
    targeted = links_of_page("http://site.example/dir/index.html", PAGE, require_target=True)
    assert [(u, n, t) for u, n, t in targeted] == [("http://site.example/rel", "One & two", "_blank")]


def test_page_links_and_attributes(spark):
    pages = spark.createDataFrame([(1, "http://site.example/dir/index.html", PAGE), (2, "http://x.example/", None)],
                                  "page_id long, url string, html string")
    out = links.extract_links(pages, require_target=False)
    assert out.count() == 3 and out.select("page_id", "url").distinct().count() == 3
    attrs = sorted(r["attribute"] for r in links.anchor_attribute_names(pages).collect())
    assert attrs == ["data-x", "href", "target"]


def test_link_status_rules(spark):
    lnk = spark.createDataFrame([(1, "http://a/1", "a", ""), (1, "http://a/2", "b", ""), (1, "http://a/3", "c", ""),
                                 (1, "http://a/4", "d", "")], links.LINK_SCHEMA)
    log = spark.createDataFrame(
        [("http://a/1", 1, 500, None, None, "server error"), ("http://a/1", 2, 200, "text/html", None, None),
         ("http://a/2", 3, 200, "text/html", "http://b/2", None), ("http://a/3", 4, None, None, None, "timeout")],
        "url string, fetch_id long, status int, content_type string, last_redirect_url string, error string",
    ).withColumn("fetched_at", F.expr("timestamp_ntz'2026-11-01 00:00:00' + make_interval(0, 0, 0, 0, fetch_id)"))
    out = links.attach_status(lnk, log)
    got = {r["url"]: (r["status"], r["redirect"], r["error"]) for r in out.collect()}
    assert got == {"http://a/1": (200, None, None), "http://a/2": (200, "http://b/2", None),
                   "http://a/3": (666, None, "timeout"), "http://a/4": (None, None, None)}
    assert {r["status"]: r["links"] for r in links.status_counts(out).collect()} == {666: 1, 200: 2, None: 1}


def test_links_of_the_portal_have_a_status(spark, root):
    out = links.link_status(spark, root)
    assert links.link_status_counts(spark, root).agg(F.sum("links")).first()[0] == out.count() > 0
    assert {200, 666} <= {r["status"] for r in out.select("status").distinct().collect()}


def test_page_links_on_landed_pages(spark, root):
    out = links.page_links(spark, root)
    assert out.count() > 0
    assert out.groupBy("page_id", "url").count().filter("count > 1").count() == 0


LANDING = [
    (landing.accounting_ingest, landing.ACCOUNTING_INGEST_SQL),
    (landing.authentications_ingest, landing.AUTHENTICATIONS_INGEST_SQL),
    (landing.authentications_export_csv, landing.AUTHENTICATIONS_EXPORT_CSV_SQL),
]


@pytest.mark.parametrize("job,sql", LANDING, ids=[c[0].__name__ for c in LANDING])
def test_landing_matches_expected_sql(spark, root, duck, job, sql):
    assert_same(job(spark, root), duck, sql)


def test_ingest_rerun_is_idempotent_and_quarantines(spark, root, tmp_path):
    raw = spark.read.parquet(f"{root}/radius_accounting.parquet")
    odd = spark.createDataFrame([(999000001, None, None, "Start", 3001)],
                                "id long, acct_session_id string, calling_station_id string, "
                                "acct_status_type string, syslog_message_code int")
    odd = odd.select(*[F.col(f.name) if f.name in odd.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in RADIUS_ACCOUNTING.fields]).withColumn("timestamp", F.lit("2026-11-05").cast("timestamp_ntz"))
    both = raw.unionByName(odd)
    table, quarantine = str(tmp_path / "t"), str(tmp_path / "q")
    first = sorted(map(tuple, landing.ingest_accounting(spark, both, table, quarantine).collect()))
    second = sorted(map(tuple, landing.ingest_accounting(spark, both, table, quarantine).collect()))
    assert first == second
    q = spark.read.parquet(quarantine)
    assert q.filter(F.col("id") == 999000001).select("reason").first()[0] == "status does not match message code"
    assert len(first) == len({r[0] for r in first})


def test_json_lines_round_trip(spark, root):
    out = landing.accounting_export_json(spark, root)
    src = spark.read.parquet(f"{root}/radius_accounting.parquet")
    assert out.count() == src.count()
    rec = json.loads(out.filter(F.col("acct_session_id").isNull() if False else F.lit(True)).first()["record"])
    assert list(rec) == src.columns
    back = out.select(F.from_json("record", RADIUS_ACCOUNTING).alias("r")).select("r.*")
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_csv_quoting(spark, tmp_path):
    df = spark.createDataFrame([(1, 'a,b', 'say "hi"', None, "plain"), (2, "line\nbreak", "", "x", "y")],
                               "id long, a string, b string, c string, d string")
    path = str(tmp_path / "csv")
    back = landing.export_csv(df, path)
    text = "".join(open(p).read() for p in sorted(__import__("glob").glob(path + "/part-*.csv")))
    assert '"a,b"' in text and '"say ""hi"""' in text and "1,\"a,b\",\"say \"\"hi\"\"\",,plain" in text
    rows = sorted(tuple(r) for r in back.collect())
    assert rows[0] == ("1", "a,b", 'say "hi"', None, "plain")


def test_alert_messages_and_reprocessing(spark, tmp_path):
    from datetime import datetime, timezone

    from nacflow.streaming import alerts
    def h(m):
        return datetime(2026, 11, 2, 10, m, tzinfo=timezone.utc)

    rows = [("AA:00:00:00:00:0%d" % i, h(i)) for i in range(5)] + [("BB:00:00:00:00:01", datetime(2026, 11, 2, 11, 5, tzinfo=timezone.utc))]
    df = spark.createDataFrame(rows, "mac string, created timestamp")
    path = str(tmp_path / "alerts")
    alerts.write_alerts(alerts.endpoint_alerts(df), path, 0)
    alerts.write_alerts(alerts.endpoint_alerts(df.filter("mac like 'BB%'")), path, 1)
    got = sorted((r["period_start"].hour, r["message_no"], r["title"], r["endpoint_count"], r["mac"])
                 for r in alerts.read_alerts(spark, path).collect())
    assert got == [(10, 1, "New Endpoints: 5", 5, None), (11, 1, "New Endpoint: BB:00:00:00:00:01", 1, "BB:00:00:00:00:01")]
