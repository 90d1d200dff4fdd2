"""Stored pages and start URLs of a crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.text import trim_unicode
from statloom.functions.urls import url_path
from statloom.sources.tables import read_table


def current_pages(web_pages: DataFrame, with_html: bool = True) -> DataFrame:
    """The latest successful fetch of each exact URL: status 200 with a body, latest
    ``fetched_at``, ties to the larger ``page_id``.

    The pages are picked by one grouped ``max_by`` over their ids, with partial aggregation before the shuffle. Bodies
    take no part in it: they are read for the picked pages only. Adds ``path``.
    """
    ok = web_pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())
    latest = ok.groupBy("url").agg(F.max_by(F.struct("page_id", "fetched_at"), F.struct("fetched_at", "page_id")).alias("_p")).select("url", "_p.*")
    if with_html:
        latest = ok.select("page_id", "html").join(latest, "page_id").select("url", "page_id", "fetched_at", "html")
    return latest.withColumn("path", url_path("url"))


def start_urls(spark: SparkSession, data_dir: str, spider: str | None = None) -> DataFrame:
    """Start URL rows, trimmed of surrounding white space, optionally of one spider."""
    df = read_table(spark, data_dir, "start_urls").withColumn("url", trim_unicode("url"))
    if spider is not None:
        df = df.where(F.col("spider") == spider)
    return df.withColumn("path", url_path("url"))


def scan_pages(starts: DataFrame, pages: DataFrame) -> DataFrame:
    """The current page of each start URL row (exact string match); rows without a page drop."""
    return starts.join(pages.select("url", "page_id", "fetched_at"), "url").select(
        "start_id", "spider", "url", "page_id", "fetched_at"
    )
