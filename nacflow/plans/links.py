"""Web link audit: extract the links of landed pages, list the anchor
attributes in use, attach fetch outcomes and count links per status.

HTML parsing is the one step Spark's built-ins cannot express; it runs in
``mapInPandas`` (Arrow batches, one page at a time), and everything after
it is plain DataFrame work.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nacflow.functions.html_links import anchors_with_href, page_links as links_of_page
from nacflow.sources.tables import load_table

FAILED_FETCH = 666
LINK_SCHEMA = "page_id bigint, url string, name string, target string"


def extract_links(pages: DataFrame, require_target: bool = True) -> DataFrame:
    """One row per (page, resolved URL) with the anchor's text and target.

    With ``require_target`` only anchors whose target is set and not
    ``_self`` count (links that open elsewhere).
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for pid, url, html in zip(pdf["page_id"], pdf["url"], pdf["html"]):
                for link_url, name, target in links_of_page(url, html, require_target):
                    rows.append((pid, link_url, name, target))
            if rows:
                yield pd.DataFrame(rows, columns=["page_id", "url", "name", "target"])

    return pages.select("page_id", "url", "html").mapInPandas(run, LINK_SCHEMA)


def page_links(spark: SparkSession, root: str) -> DataFrame:
    """Links of every landed page, one row per page and resolved URL."""
    return extract_links(load_table(spark, root, "pages"), require_target=False)


def anchor_attribute_names(pages: DataFrame) -> DataFrame:
    """Distinct attribute names (lower case) over anchors that carry an href."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            names = set()
            for html in pdf["html"]:
                for attrs, _ in anchors_with_href(html):
                    names.update(k.lower() for k in attrs)
            if names:
                yield pd.DataFrame({"attribute": sorted(names)})

    return pages.select("html").mapInPandas(run, "attribute string").distinct()


def anchor_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct attribute names on anchors that carry an href."""
    return anchor_attribute_names(load_table(spark, root, "pages"))


def latest_fetches(fetches: DataFrame) -> DataFrame:
    """The newest fetch of every URL (ties: the highest fetch_id)."""
    kept = [c for c in fetches.columns if c != "url"]
    newest = fetches.groupBy("url").agg(F.max_by(F.struct(*kept), F.struct("fetched_at", "fetch_id")).alias("f"))
    return newest.select("url", "f.*")


def attach_status(links: DataFrame, fetches: DataFrame) -> DataFrame:
    """Attach the newest fetch of each link's URL; a failed fetch is status 666, a link never fetched has none.

    The redirect is the last URL that redirected.  Sorted by status descending, then URL.
    """
    log = latest_fetches(fetches.select("url", "fetched_at", "fetch_id", "status", "content_type", "last_redirect_url", "error"))
    failed = F.col("fetch_id").isNotNull() & (F.col("status").isNull() | F.col("error").isNotNull())
    return links.join(log, "url", "left").select(
        "page_id", "url", "name", "target", F.when(failed, F.lit(FAILED_FETCH)).otherwise(F.col("status")).alias("status"),
        F.when(~failed, F.col("content_type")).alias("content_type"),
        F.when(~failed, F.col("last_redirect_url")).alias("redirect"), "error",
    ).orderBy(F.col("status").desc_nulls_last(), "url", "page_id")


def link_status(spark: SparkSession, root: str) -> DataFrame:
    """Links of the portal's pages with the outcome of their newest check."""
    fetches = load_table(spark, root, "link_fetches")
    pages = latest_fetches(fetches.filter(F.col("html").isNotNull()).select("url", "fetched_at", "fetch_id", "html"))
    links = extract_links(pages.select(F.col("fetch_id").alias("page_id"), "url", "html"), require_target=False)
    return attach_status(links, fetches)


def link_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Links of the portal's pages per fetch status."""
    return status_counts(link_status(spark, root))


def status_counts(statuses: DataFrame) -> DataFrame:
    return statuses.groupBy("status").agg(F.count(F.lit(1)).alias("links")).orderBy(F.col("status").desc())
