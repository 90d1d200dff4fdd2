"""Jobs over the URLs of stored pages: ids, keys, rewrites, canonical forms and domains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions import urls as U
from statloom.sources.pages import current_pages, scan_pages, start_urls
from statloom.sources.tables import read_table


def _distinct_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_pages").select("url").distinct().withColumn("path", U.url_path("url"))


def page_link_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id part of each stored URL's path."""
    return _distinct_urls(spark, data_dir).select("url", "path", U.link_id("path").alias("link_id"))


def page_entity_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player key of each stored URL."""
    return _distinct_urls(spark, data_dir).select("url", U.entity_id("path").alias("entity_id"))


def _stats_pages(spark: SparkSession, data_dir: str, marker: str) -> DataFrame:
    df = _distinct_urls(spark, data_dir)
    return df.where(F.array_contains(U.path_segments("path"), marker) & F.col("path").endswith("-Stats"))


def page_league_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """League document keys of competition page URLs."""
    return _stats_pages(spark, data_dir, "comps").select("url", U.league_key("path").alias("league_key"))


def page_club_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Club document keys of club page URLs."""
    return _stats_pages(spark, data_dir, "squads").select("url", U.club_key("path").alias("club_key"))


def page_roster_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster page URLs of current-season club stats URLs."""
    df = _distinct_urls(spark, data_dir).where(F.col("path").rlike(r"^/en/squads/[^/]+/[^/]+-Stats$"))
    return df.select("url", U.roster_url("path").alias("roster_url"))


def page_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host of each stored URL and whether it lies on the allowed domain."""
    df = read_table(spark, data_dir, "web_pages").select("url").distinct()
    return df.select("url", U.url_host("url").alias("host")).withColumn("allowed", U.on_domain("host"))


def dedup_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct canonical URLs of stored pages with the number of rows behind each."""
    df = read_table(spark, data_dir, "web_pages").select(U.canonical_url("url").alias("canonical_url"))
    return df.groupBy("canonical_url").agg(F.count(F.lit(1)).alias("n_rows"))


def latest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest successful fetch of each canonical URL, with the number of such fetches."""
    df = read_table(spark, data_dir, "web_pages").where(
        (F.col("http_status") == 200) & F.col("html").isNotNull()
    ).select("page_id", "fetched_at", U.canonical_url("url").alias("canonical_url"))
    agg = df.groupBy("canonical_url").agg(
        F.max_by(F.struct("page_id", "fetched_at"), F.struct("fetched_at", "page_id")).alias("w"),
        F.count(F.lit(1)).alias("n_fetches"),
    )
    return agg.select("canonical_url", "w.page_id", "w.fetched_at", "n_fetches")


def start_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored current page of each start URL row."""
    pages = current_pages(read_table(spark, data_dir, "web_pages"), with_html=False)
    return scan_pages(start_urls(spark, data_dir), pages)


# -- reference SQL (DuckDB, tables as views under their names) --------------------------

_PATH = r"regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)', 1)"

LINK_IDS_SQL = f"""
SELECT url, path, CASE WHEN starts_with(path, '/en/') THEN string_split(path, '/')[4] ELSE path END AS link_id
FROM (SELECT DISTINCT url, {_PATH} AS path FROM web_pages)
"""

ENTITY_IDS_SQL = f"""
SELECT url, CASE WHEN p > 0 THEN segs[p + 1] END AS entity_id
FROM (SELECT url, segs, list_position(segs, 'players') AS p
      FROM (SELECT DISTINCT url, string_split({_PATH}, '/') AS segs FROM web_pages))
"""

DOMAINS_SQL = """
SELECT url, host, coalesce(host = 'statbase.example' OR ends_with(host, '.statbase.example'), false) AS allowed
FROM (SELECT DISTINCT url, CASE WHEN contains(url, '://') THEN lower(regexp_extract(url, '://([^/?#:]*)', 1)) END
      AS host FROM web_pages)
"""

_CANONICAL = """
CASE WHEN strpos(nf, '?') > 0
          AND len(list_filter(string_split(substr(nf, strpos(nf, '?') + 1), '&'), lambda x: x <> '')) > 0
     THEN substr(nf, 1, strpos(nf, '?') - 1) || '?'
          || array_to_string(list_sort(list_filter(string_split(substr(nf, strpos(nf, '?') + 1), '&'),
                                                   lambda x: x <> '')), '&')
     WHEN strpos(nf, '?') > 0 THEN substr(nf, 1, strpos(nf, '?') - 1)
     ELSE nf END
"""

CANONICAL_URL_COUNTS_SQL = f"""
SELECT {_CANONICAL} AS canonical_url, count(*) AS n_rows
FROM (SELECT split_part(url, '#', 1) AS nf FROM web_pages) GROUP BY 1
"""

LATEST_CANONICAL_FETCH_SQL = f"""
SELECT canonical_url, arg_max(page_id, (fetched_at, page_id)) AS page_id, max(fetched_at) AS fetched_at,
       count(*) AS n_fetches
FROM (SELECT page_id, fetched_at, {_CANONICAL} AS canonical_url
      FROM (SELECT *, split_part(url, '#', 1) AS nf FROM web_pages WHERE http_status = 200 AND html IS NOT NULL))
GROUP BY canonical_url
"""

START_PAGES_SQL = r"""
WITH cur AS (
  SELECT url, page_id, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM web_pages WHERE http_status = 200 AND html IS NOT NULL) WHERE rn = 1
)
SELECT s.start_id, s.spider, s.url, c.page_id, c.fetched_at
FROM (SELECT start_id, spider,
             regexp_replace(regexp_replace(url, '^[\s\p{Z}\x{0B}\x{85}]+', ''), '[\s\p{Z}\x{0B}\x{85}]+$', '') AS url
      FROM start_urls) s
JOIN cur c ON c.url = s.url
"""
