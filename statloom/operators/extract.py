"""Extraction over parsed pages: links, index entries, profiles, titles and stats tables.

Input is the output of ``statloom.functions.html.parse_pages``: one row per page with its
facts. Everything here is a native expression over those arrays, so it stays in whole-stage
code generation and needs no shuffle: a page's tables, rows and cells never leave its row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.functions.text import coerce_cells, strip_whitespace
from statloom.functions.urls import club_key, entity_id, league_key, link_id
from statloom.operators.entities import (
    CATEGORIES, CLUB_PAGE_RE, CLUB_TABLE_PATTERNS, HEADER_ROW_CLASSES, LEAGUE_PAGE_RE,
    LEAGUE_TABLE_IDS, PLAYER_PAGE_RE, PLAYER_TABLE_IDS,
)




def page_entity(path) -> Column:
    """'player', 'club' or 'league' from a page path; null for other pages."""
    p = F.col(path) if isinstance(path, str) else path
    return (
        F.when(p.startswith("/en/players/"), F.lit("player"))
        .when(p.rlike(CLUB_PAGE_RE), F.lit("club"))
        .when(p.rlike(LEAGUE_PAGE_RE), F.lit("league"))
    )


# -- links and index entries ------------------------------------------------------------

def extract_links(facts: DataFrame) -> DataFrame:
    """One row per link in a followed page region: page_id, region, pos, href."""
    return facts.select("page_id", F.inline("links"))


def extract_index_entries(facts: DataFrame) -> DataFrame:
    """One row per paragraph of a country index page: page_id, pos, href, text."""
    idx = facts.where(F.col("path").startswith("/en/country/players/"))
    return idx.select("page_id", F.inline("entries")).select("page_id", "pos", "href", "text")


def year_span(text) -> Column:
    """(start, end) years of an index entry's text: white space made plain, cut before the
    first '·', trimmed, split on '-'; both null unless exactly two parts parse as integers."""
    t = F.col(text) if isinstance(text, str) else text
    span = F.trim(F.substring_index(F.regexp_replace(t, r"(?U)\s", " "), "·", 1))
    parts = F.split(span, "-", -1)
    two = F.size(parts) == 2
    start = F.when(two, F.trim(F.get(parts, 0)).try_cast("int"))
    end = F.when(two, F.trim(F.get(parts, 1)).try_cast("int"))
    ok = two & start.isNotNull() & end.isNotNull()
    return F.struct(F.when(ok, start).alias("start_year"), F.when(ok, end).alias("end_year"))


def keep_year_span(span: Column, since: int = 2010, until: int = 2020) -> Column:
    """True when both years parse and the start is at least ``since`` or the end at least ``until``."""
    return F.coalesce((span["start_year"] >= since) | (span["end_year"] >= until), F.lit(False))


# -- profile and title ------------------------------------------------------------------

def _para_rule(p: Column) -> Column:
    s = p["strong"]
    return (
        F.when(~p["has_strong"], F.lit("size"))
        .when(s.contains("Position:"), F.lit("position"))
        .when(s.contains("Born:"), F.lit("born"))
        .when(s.contains("National Team:") | s.contains("Citizenship:"), F.lit("nation"))
        .when(s.contains("Club:"), F.lit("club"))
    )


def profile_fields(meta: Column) -> Column:
    """The nine player info fields from a page's profile block, as a struct.

    The first paragraph names the player unless it is the position paragraph. Every other
    paragraph is read by its label; a later paragraph overwrites an earlier one, even with
    null, and nothing is trimmed.
    """
    paras = meta["paras"]
    n = F.coalesce(F.size(paras), F.lit(0))
    first_is_pos = F.coalesce(F.get(paras, 0)["strong"].contains("Position:"), F.lit(False))
    uses_first = (n > 0) & ~first_is_pos
    full_name = F.when(uses_first, F.get(paras, 0)["strong"])
    rest = F.when(uses_first, F.slice(paras, 2, n)).otherwise(paras)
    ruled = F.transform(rest, lambda p: F.struct(_para_rule(p).alias("rule"), p.alias("p")))

    def fields(rs):
        def last(rule):
            return F.try_element_at(F.filter(rs, lambda r: r["rule"] == rule), F.lit(-1))["p"]

        size_p, pos_p, born_p = last("size"), last("position"), last("born")
        nat_p, club_p = last("nation"), last("club")
        return F.struct(
            meta["h1_span_text"].alias("ShortName"),
            full_name.alias("FullName"),
            F.get(pos_p["texts"], 0).alias("Position"),
            F.get(size_p["spans"], 0).alias("Height"),
            F.get(size_p["spans"], 1).alias("Weight"),
            F.get(pos_p["texts"], 1).alias("Footed"),
            born_p["birth"].alias("DOB"),
            link_id(nat_p["link"]).alias("Nationality"),
            link_id(club_p["link"]).alias("Club"),
        )

    return _let(ruled, fields)


def extract_profile(facts: DataFrame) -> DataFrame:
    """One row per player page: page_id and the nine info fields."""
    pages = facts.where(F.col("path").rlike(PLAYER_PAGE_RE))
    return pages.select("page_id", profile_fields(F.col("meta")).alias("i")).select("page_id", "i.*")


def page_title(entity: Column, meta: Column) -> Column:
    """Club title from the heading's first span, league title from its first text node,
    with every white space character removed."""
    raw = F.when(entity == "club", meta["h1_span_text"]).when(entity == "league", meta["h1_text"])
    return strip_whitespace(raw)


def extract_title(facts: DataFrame) -> DataFrame:
    """One row per club or league page: page_id, kind and the white-space-free title."""
    p = facts.withColumn("kind", page_entity("path")).where(F.col("kind").isin("club", "league"))
    return p.select("page_id", "kind", page_title(F.col("kind"), F.col("meta")).alias("title"))


# -- stats tables -----------------------------------------------------------------------

def table_category(entity: Column, table_id: Column) -> Column:
    """The stats category a table feeds, by entity and element id; null when none."""
    expr = None
    for cat, tid in PLAYER_TABLE_IDS.items():
        cond = (entity == "player") & (table_id == tid)
        expr = F.when(cond, F.lit(cat)) if expr is None else expr.when(cond, F.lit(cat))
    for cat, pat in CLUB_TABLE_PATTERNS.items():
        expr = expr.when((entity == "club") & table_id.rlike(pat), F.lit(cat))
    for cat, tid in LEAGUE_TABLE_IDS.items():
        expr = expr.when((entity == "league") & (table_id == tid), F.lit(cat))
    return expr


def is_header_class(c: Column) -> Column:
    return F.coalesce(c.isin(*HEADER_ROW_CLASSES), F.lit(False))


def _cell_dropped(c: Column) -> Column:
    return is_header_class(c["css_class"])


def _row_dropped(entity: Column, r: Column) -> Column:
    return (
        is_header_class(r["row_class"])
        | ((F.size(r["cells"]) > 0) & F.forall(r["cells"], _cell_dropped))
        | ((entity == "player") & ~F.coalesce(r["row_id"] == "stats", F.lit(False)))
    )


def _mark_row(entity: Column, headers: Column):
    def mark(r, i):
        cells = F.transform(r["cells"], lambda c, j: F.struct(
            j.alias("col_idx"), F.get(headers, j).alias("header"), (~_cell_dropped(c)).alias("kept"),
            c["tag"].alias("tag"), c["text"].alias("text"), c["href"].alias("href"),
            c["has_a"].alias("has_a"), c["css_class"].alias("css_class"),
        ))
        return F.struct(
            i.alias("row_idx"), (~_row_dropped(entity, r)).alias("kept"),
            r["row_class"].alias("row_class"), r["row_id"].alias("row_id"), cells.alias("cells"),
        )
    return mark


def mark_tables(entity: Column, tables: Column) -> Column:
    """A page's stats tables that feed a category, in page order, with rows and cells marked
    kept or dropped and every cell paired with its header by position."""
    tagged = F.transform(tables, lambda t: F.struct(
        table_category(entity, t["table_id"]).alias("category"), t["table_id"].alias("table_id"),
        t["headers"].alias("headers"), F.transform(t["rows"], _mark_row(entity, t["headers"])).alias("rows"),
    ))
    return F.filter(tagged, lambda t: t["category"].isNotNull())


def category_tables(facts: DataFrame) -> DataFrame:
    """One row per matched stats table: page_id, url, path, entity, category, table_id,
    headers and the marked rows (see ``mark_tables``)."""
    p = facts.withColumn("entity", page_entity("path")).where(F.col("entity").isNotNull())
    return p.select(
        "page_id", "url", "path", "entity", F.inline(mark_tables(F.col("entity"), F.col("tables")))
    )


def select_category_tables(facts: DataFrame) -> DataFrame:
    return category_tables(facts).select("page_id", "entity", "category", "table_id")


def extract_table_cells(tables: DataFrame) -> DataFrame:
    """One row per body cell of each matched table, paired with its column header."""
    rows = tables.select("page_id", "table_id", F.explode("rows").alias("r"))
    cells = rows.select(
        "page_id", "table_id", F.col("r.row_idx").alias("row_idx"), F.col("r.row_class").alias("row_class"),
        F.col("r.row_id").alias("row_id"), F.explode("r.cells").alias("c"),
    )
    return cells.select(
        "page_id", "table_id", "row_idx", F.col("c.col_idx").alias("col_idx"), F.col("c.header").alias("header"),
        F.col("c.text").alias("text"), F.col("c.href").alias("href"), F.col("c.css_class").alias("css_class"),
        "row_class", "row_id",
    )


def filter_data_cells(tables: DataFrame) -> DataFrame:
    """Per matched table: body rows in, rows kept and cells kept in those rows."""
    rows = F.col("rows")
    kept_rows = F.filter(rows, lambda r: r["kept"])
    return tables.select(
        "page_id", "table_id", F.size(rows).cast("int").alias("rows_in"),
        F.size(kept_rows).cast("int").alias("rows_kept"),
        F.aggregate(kept_rows, F.lit(0).cast("bigint"),
                    lambda acc, r: acc + F.size(F.filter(r["cells"], lambda c: c["kept"]))).alias("cells_kept"),
    )


def surplus_cells(tables: DataFrame) -> DataFrame:
    """Kept cells past the last header of their table, which documents leave out: page_id,
    table_id, row_idx, col_idx and text, so they can be reported instead of lost silently."""
    rows = tables.select("page_id", "table_id", F.explode(F.filter("rows", lambda r: r["kept"])).alias("r"))
    cells = rows.select("page_id", "table_id", F.col("r.row_idx").alias("row_idx"),
                        F.explode(F.filter("r.cells", lambda c: c["kept"] & c["header"].isNull())).alias("c"))
    return cells.select("page_id", "table_id", "row_idx", F.col("c.col_idx").alias("col_idx"),
                        F.col("c.text").alias("text"))


def resolve_cells(cells: Column) -> Column:
    """Kept cells (with header, col_idx, text, href, has_a) resolved to kind, as_text, as_long
    and as_double. A linked cell gives the link id of its first href and is never
    number-coerced; other cells coerce their first text node."""
    plain = F.transform(cells, lambda c: F.struct(
        c["header"].alias("header"), c["col_idx"].alias("col_idx"), c["text"].alias("text"),
        F.coalesce(c["has_a"], F.lit(False)).alias("is_link"), c["href"].alias("href"),
    ))
    coerced = coerce_cells(plain)
    return F.transform(coerced, lambda x: F.struct(
        x["header"].alias("header"), x["col_idx"].alias("col_idx"),
        F.when(x["is_link"], F.lit("link")).otherwise(x["kind"]).alias("kind"),
        F.when(x["is_link"], link_id(x["href"])).otherwise(x["text"]).alias("as_text"),
        F.when(~x["is_link"], x["as_long"]).alias("as_long"),
        F.when(~x["is_link"], x["as_double"]).alias("as_double"),
    ))


def data_cells(r: Column) -> Column:
    """A row's kept cells that sit under a header."""
    return F.filter(r["cells"], lambda c: c["kept"] & c["header"].isNotNull())


def resolve_cell_values(tables: DataFrame) -> DataFrame:
    """One row per kept cell of the kept rows: its kind and resolved value."""
    rows = tables.select("page_id", "table_id", F.explode(F.filter("rows", lambda r: r["kept"])).alias("r"))
    cells = rows.select(
        "page_id", "table_id", F.col("r.row_idx").alias("row_idx"),
        F.explode(resolve_cells(F.filter("r.cells", lambda c: c["kept"]))).alias("v"),
    )
    return cells.select(
        "page_id", "table_id", "row_idx", F.col("v.col_idx").alias("col_idx"), "v.kind", "v.as_text",
        "v.as_long", "v.as_double",
    )


# -- repeated headers -------------------------------------------------------------------

def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and hand it to ``body`` as a lambda variable, so references
    inside nested lambdas read the variable instead of re-evaluating the expression."""
    return F.get(F.transform(F.array(value), body), 0)


def _occurrence(cells: Column) -> Column:
    """Each cell with k, the number of earlier cells in the row sharing its header, and
    later, the number of later ones."""
    return _let(cells, lambda cs: F.transform(cs, lambda c, i: F.struct(
        c.alias("c"),
        F.size(F.filter(F.slice(cs, 1, i), lambda p: p["header"] == c["header"])).alias("k"),
        F.size(F.filter(F.slice(cs, i + 2, F.size(cs)), lambda p: p["header"] == c["header"])).alias("later"),
    )))


def unique_names(headers: Column) -> Column:
    """A table's headers with '2's appended to each repeat until its name is new (G, G2, G22)."""
    def first_free(names: Column, header: Column) -> Column:
        tries = F.transform(F.sequence(F.lit(0), F.size(names)), lambda k: F.concat(header, F.repeat(F.lit("2"), k)))
        return F.get(F.filter(tries, lambda name: ~F.array_contains(names, name)), 0)

    return F.aggregate(headers, F.array().cast("array<string>"),
                       lambda names, header: F.concat(names, F.array(first_free(names, header))))


def apply_header_rule(cells: Column, rule: str, names: Column | None = None) -> Column:
    """Resolve repeated headers in one row's cells.

    'first' keeps the leftmost cell of each header, 'last' the rightmost, and 'suffix' keeps
    every cell under the name that its column has in ``names`` (see ``unique_names``), so a column
    is called the same in every row. Returns cells with a unique ``header``.
    """
    if rule == "suffix":
        return F.transform(cells, lambda c: c.withField("header", F.get(names, c["col_idx"])))
    occ = _occurrence(cells)
    if rule == "first":
        return F.transform(F.filter(occ, lambda o: o["k"] == 0), lambda o: o["c"])
    if rule == "last":
        return F.transform(F.filter(occ, lambda o: o["later"] == 0), lambda o: o["c"])
    raise ValueError(f"unknown header rule {rule!r}")


def named_rows(rows: Column, headers: Column, rule: str, cells_of) -> Column:
    """A table's kept rows as (row_idx, cells), with ``cells_of(row)`` under unique headers."""
    def named(names: Column | None) -> Column:
        return F.transform(F.filter(rows, lambda r: r["kept"]), lambda r: F.struct(
            r["row_idx"].alias("row_idx"), apply_header_rule(cells_of(r), rule, names).alias("cells")))

    return _let(unique_names(headers), named) if rule == "suffix" else named(None)


HEADER_RULES = {"player": "first", "club": "last", "league": "suffix"}


def raw_row_cells(r: Column) -> Column:
    """A kept row's data cells with the raw value: link id when linked, else first text."""
    return F.transform(data_cells(r), lambda c: F.struct(
        c["header"].alias("header"), c["col_idx"].alias("col_idx"),
        F.when(F.coalesce(c["has_a"], F.lit(False)), link_id(c["href"])).otherwise(c["text"]).alias("value"),
    ))


def variant_value(v: Column) -> Column:
    """A resolved cell as a variant: link ids and text as strings, numbers as numbers."""
    return (
        F.when(v["kind"] == "integer", v["as_long"].cast("variant"))
        .when(v["kind"] == "float", v["as_double"].cast("variant"))
        .when(v["kind"].isin("link", "text"), v["as_text"].cast("variant"))
    )


def header_rows(tables: DataFrame, rule: str) -> DataFrame:
    """Kept rows of matched tables with repeated headers resolved: page_id, table_id,
    row_idx and cells (header, col_idx, value)."""
    rows = named_rows(F.col("rows"), F.col("headers"), rule, raw_row_cells)
    return tables.select("page_id", "table_id", F.inline(rows))


def pick(cells: Column, header: str) -> Column:
    return F.try_element_at(F.filter(cells, lambda c: c["header"] == header), F.lit(1))["value"]


def row_maps(rows: Column, headers: Column, rule: str) -> Column:
    """Kept rows as maps of header to variant value, repeated headers resolved by ``rule``."""
    resolved = F.transform(named_rows(rows, headers, rule, data_cells), lambda r: resolve_cells(r["cells"]))
    return F.transform(resolved, lambda cs: F.map_from_entries(
        F.transform(cs, lambda c: F.struct(c["header"], variant_value(c)))
    ))


def category_rows(entity: str, marked: Column) -> Column:
    """(category, rows) for each marked table of a page, rows as maps (see ``row_maps``)."""
    rule = HEADER_RULES[entity]
    return F.transform(marked, lambda t: F.struct(
        t["category"].alias("category"), row_maps(t["rows"], t["headers"], rule).alias("rows"),
    ))


def stats_struct(entity: str, cats: Column) -> Column:
    """From an array of (category, rows) for one page, the stats struct of ``entity``."""
    fields = []
    for c in CATEGORIES[entity]:
        hits = F.filter(cats, lambda x: x["category"] == c)
        fields.append(F.when(F.size(hits) > 0, F.flatten(F.transform(hits, lambda x: x["rows"]))).alias(c))
    return F.struct(*fields)


def document_key(entity: str, path: Column) -> Column:
    if entity == "player":
        return entity_id(path)
    if entity == "club":
        return club_key(path)
    return league_key(path)
