"""Jobs over stored pages: link regions, index entries, profiles, titles, stats tables and
the documents assembled from them.

Pages are parsed on the executors (one Arrow-batched Python pass per partition) and everything
after the parse is a native expression per page, so none of these jobs shuffles the pages
beyond picking the current fetch of each URL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.html import parse_pages
from statloom.functions.urls import absolute_url
from statloom.operators import extract as X
from statloom.operators.entities import (
    CATEGORIES, CLUB_PAGE_RE, LEAGUE_PAGE_RE, PLAYER_PAGE_RE,
)
from statloom.session import ensure_checkpoint_dir
from statloom.sources.pages import current_pages
from statloom.sources.tables import read_table

PAGE_RE = {"player": PLAYER_PAGE_RE, "club": CLUB_PAGE_RE, "league": LEAGUE_PAGE_RE}


def parsed_pages(spark: SparkSession, data_dir: str, where: Column | None = None) -> DataFrame:
    """Current pages (optionally filtered on ``path``/``url`` before parsing) with their facts."""
    pages = current_pages(read_table(spark, data_dir, "web_pages"))
    if where is not None:
        pages = pages.where(where)
    return parse_pages(pages)


# -- documents --------------------------------------------------------------------------

def entity_info(entity: str, meta: Column) -> Column:
    if entity == "player":
        return X.profile_fields(meta)
    field = "ClubName" if entity == "club" else "LeagueName"
    return F.struct(X.page_title(F.lit(entity), meta).alias(field))


def assemble_documents(facts: DataFrame, entity: str, by_path: bool = True) -> DataFrame:
    """One document per page of ``entity``: url, page_id, _id, type, info and stats.

    Stats are a struct of categories, each an array of row maps (header -> variant cell);
    a missing table gives null and a table without kept rows an empty array. ``tables_found``
    counts the stats tables the page has (several can feed one category). With
    ``by_path`` false every page is taken as ``entity`` (pages reached by a crawl).
    """
    pages = facts.where(F.col("path").rlike(PAGE_RE[entity])) if by_path else facts
    staged = pages.select(
        "url", "page_id", "path", "meta",
        X.category_rows(entity, X.mark_tables(F.lit(entity), F.col("tables"))).alias("cats"),
    )
    return staged.select(
        "url", "page_id", X.document_key(entity, F.col("path")).alias("_id"), F.lit(entity).alias("type"),
        entity_info(entity, F.col("meta")).alias("info"), X.stats_struct(entity, F.col("cats")).alias("stats"),
        F.size("cats").cast("int").alias("tables_found"),
    )


def document_summary(docs: DataFrame, entity: str) -> DataFrame:
    """Adds categories (non-null categories) and stat_rows (total rows) to documents."""
    cats = CATEGORIES[entity]
    present = [F.when(F.col("stats").getField(c).isNotNull(), 1).otherwise(0) for c in cats]
    sizes = [F.coalesce(F.size(F.col("stats").getField(c)), F.lit(0)) for c in cats]
    sizes = [F.when(s < 0, 0).otherwise(s) for s in sizes]
    return docs.withColumn("categories", reduce(lambda a, b: a + b, present).cast("int")).withColumn(
        "stat_rows", reduce(lambda a, b: a + b, sizes).cast("int")
    )


def _rows_of(category: str) -> Column:
    arr = F.col("stats").getField(category)
    return F.when(arr.isNotNull(), F.size(arr)).cast("int")


def assemble_player_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One player document per stored player page, summarised."""
    facts = parsed_pages(spark, data_dir, F.col("path").rlike(PLAYER_PAGE_RE))
    docs = document_summary(assemble_documents(facts, "player"), "player")
    return docs.select(
        "url", "_id", "type", F.col("info.ShortName").alias("ShortName"), "categories", "stat_rows",
        _rows_of("std").alias("std_rows"),
    )


def assemble_club_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One club document per stored club season page, summarised."""
    facts = parsed_pages(spark, data_dir, F.col("path").rlike(CLUB_PAGE_RE))
    docs = document_summary(assemble_documents(facts, "club"), "club")
    return docs.select(
        "url", "_id", F.col("info.ClubName").alias("ClubName"), "categories", "stat_rows",
        _rows_of("scores_fixture").alias("fixture_rows"),
    )


def assemble_league_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One league document per stored competition season page, summarised."""
    facts = parsed_pages(spark, data_dir, F.col("path").rlike(LEAGUE_PAGE_RE))
    docs = document_summary(assemble_documents(facts, "league"), "league")
    return docs.select(
        "url", "_id", F.col("info.LeagueName").alias("LeagueName"), "categories", "stat_rows",
        _rows_of("player_stats").alias("player_rows"),
    )


# -- page parts -------------------------------------------------------------------------

def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of the four followed page regions of every current page."""
    return X.extract_links(parsed_pages(spark, data_dir))


def extract_index_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player link and trailing text of each paragraph of the country index pages."""
    facts = parsed_pages(spark, data_dir, F.col("path").startswith("/en/country/players/"))
    return X.extract_index_entries(facts)


def filter_year_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each country index entry's player was active from 2010 or until 2020 on."""
    entries = extract_index_entries(spark, data_dir)
    return entries.select("page_id", "pos", X.keep_year_span(X.year_span("text")).alias("keep"))


def extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine player info fields of each player page."""
    return X.extract_profile(parsed_pages(spark, data_dir, F.col("path").rlike(PLAYER_PAGE_RE)))


def extract_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """White-space-free club and league names from page headings."""
    where = F.col("path").rlike(CLUB_PAGE_RE) | F.col("path").rlike(LEAGUE_PAGE_RE)
    return X.extract_title(parsed_pages(spark, data_dir, where))


def _category_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.category_tables(parsed_pages(spark, data_dir, X.page_entity("path").isNotNull()))


def select_category_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stats table of player, club and league pages with its category."""
    return X.select_category_tables(parsed_pages(spark, data_dir, X.page_entity("path").isNotNull()))


def extract_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every body cell of the category tables with its column header."""
    return X.extract_table_cells(_category_tables(spark, data_dir))


def filter_data_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in, rows kept and cells kept per category table."""
    return X.filter_data_cells(_category_tables(spark, data_dir))


def resolve_cell_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept cell resolved to a link id or a number-coerced value."""
    return X.resolve_cell_values(_category_tables(spark, data_dir))


def surplus_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of a later crawl that lie past the last header of their table, so that a changed page
    layout is noticed: assembled documents have no name to keep them under."""
    facts = parse_pages(current_pages(read_table(spark, data_dir, "page_updates")))
    return X.surplus_cells(X.category_tables(facts))


def find_layout_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns that the site's tables gained or lost between two crawls, with the share of tables that have each."""
    ensure_checkpoint_dir(spark)
    crawls = {"before": "web_pages", "after": "page_updates"}

    def tables(crawl: str) -> DataFrame:
        pages = current_pages(read_table(spark, data_dir, crawls[crawl])).where(X.page_entity("path").isNotNull())
        return X.category_tables(parse_pages(pages)).select("entity", "category", F.lit(crawl).alias("crawl"), F.array_distinct("headers").alias("labels"))

    found = tables("before").unionByName(tables("after")).groupBy("entity", "category", "crawl", "labels").agg(F.count(F.lit(1)).alias("n"))
    found = found.checkpoint()
    count = lambda crawl: F.coalesce(F.sum(F.when(F.col("crawl") == crawl, F.col("n"))), F.lit(0))
    every = found.groupBy("entity", "category").agg(count("before").alias("all_before"), count("after").alias("all_after")).where("all_before > 0 AND all_after > 0")
    labels = found.select("entity", "category", "crawl", "n", F.explode("labels").alias("label")).groupBy("entity", "category", "label").agg(
        count("before").alias("tables_before"), count("after").alias("tables_after"))
    return labels.join(every, ["entity", "category"]).select(
        "entity", "category", "label", "tables_before", "tables_after", (F.col("tables_before") / F.col("all_before")).alias("share_before"),
        (F.col("tables_after") / F.col("all_after")).alias("share_after"),
        F.when(F.col("tables_before") == 0, "added").when(F.col("tables_after") == 0, "dropped").otherwise("kept").alias("change"))


def _league_player_rows(spark: SparkSession, data_dir: str, rule: str) -> DataFrame:
    facts = parsed_pages(spark, data_dir, F.col("path").rlike(LEAGUE_PAGE_RE))
    tables = X.category_tables(facts).where(F.col("table_id") == "stats_standard")
    return X.header_rows(tables, rule)


def headers_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """League player tables with each repeated header's leftmost value."""
    rows = _league_player_rows(spark, data_dir, "first")
    return rows.select(
        "page_id", "row_idx", X.pick(F.col("cells"), "Gls").alias("Gls"),
        X.pick(F.col("cells"), "Ast").alias("Ast"), X.pick(F.col("cells"), "G+A").alias("G_A"),
    )


def headers_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """League player tables with each repeated header's rightmost value."""
    rows = _league_player_rows(spark, data_dir, "last")
    return rows.select(
        "page_id", "row_idx", X.pick(F.col("cells"), "Gls").alias("Gls"),
        X.pick(F.col("cells"), "Ast").alias("Ast"), X.pick(F.col("cells"), "G+A").alias("G_A"),
    )


def headers_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """League player tables keeping every repeated header, later ones suffixed with '2'."""
    rows = _league_player_rows(spark, data_dir, "suffix")
    c = F.col("cells")
    return rows.select(
        "page_id", "row_idx", X.pick(c, "Gls").alias("Gls"), X.pick(c, "Ast").alias("Ast"),
        X.pick(c, "G+A").alias("G_A"), X.pick(c, "Gls2").alias("Gls2"), X.pick(c, "Ast2").alias("Ast2"),
        X.pick(c, "G+A2").alias("G_A2"),
    )


def roster_player_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player links of roster pages as absolute URLs with one slash after the site root."""
    facts = parsed_pages(spark, data_dir, F.col("path").contains("/roster/"))
    links = X.extract_links(facts).where(F.col("region") == "h2")
    return links.select("page_id", "pos", "href", absolute_url(F.col("href")).alias("url"))
