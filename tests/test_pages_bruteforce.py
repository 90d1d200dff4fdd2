"""Page rules against plain-Python versions over the stored pages (parsed with the same parser,
so these check the Spark-side rules: profiles, kept rows and cells, header suffixes)."""

from __future__ import annotations

import collections
import re

import duckdb
import pytest

from conftest import data_dir
from statloom.functions.html import page_facts
from statloom.operators.entities import (
    CLUB_PAGE_RE, CLUB_TABLE_PATTERNS, LEAGUE_PAGE_RE, LEAGUE_TABLE_IDS, PLAYER_PAGE_RE, PLAYER_TABLE_IDS,
)
from statloom.plans import pages

HDR = {"thead", "over_header thead"}


def current_pages(folder, table="web_pages"):
    rows = duckdb.connect().execute(
        f"SELECT page_id, url, fetched_at, http_status, html FROM '{folder}/{table}.parquet'").fetchall()
    best = {}
    for pid, url, ts, status, html in rows:
        if status == 200 and html is not None and (url not in best or (ts, pid) > best[url][:2]):
            best[url] = (ts, pid, html)
    return {pid: (url, html) for url, (ts, pid, html) in best.items()}


def path_of(url):
    return re.match(r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)", url).group(1)


def category_of(path, table_id):
    """(entity, category) of a stats table, or None."""
    if path.startswith("/en/players/"):
        entity, names = "player", {c: re.escape(t) for c, t in PLAYER_TABLE_IDS.items()}
    elif re.match(CLUB_PAGE_RE, path):
        entity, names = "club", CLUB_TABLE_PATTERNS
    elif re.match(LEAGUE_PAGE_RE, path):
        entity, names = "league", {c: re.escape(t) for c, t in LEAGUE_TABLE_IDS.items()}
    else:
        return None
    return next(((entity, c) for c, name in names.items() if re.fullmatch(name.strip("^$"), table_id or "")), None)


def link_id(h):
    if h is None or not h.startswith("/en/"):
        return h
    parts = h.split("/")
    return parts[3] if len(parts) > 3 else None


def profile(meta):
    paras = meta["paras"] if meta else []
    f = dict.fromkeys(["FullName", "Position", "Height", "Weight", "Footed", "DOB", "Nationality", "Club"])
    if paras and "Position:" not in (paras[0]["strong"] or ""):
        f["FullName"] = paras[0]["strong"]
        paras = paras[1:]
    for p in paras:
        s = p["strong"]
        get = (lambda xs, i: xs[i] if len(xs) > i else None)
        if not p["has_strong"]:
            f["Height"], f["Weight"] = get(p["spans"], 0), get(p["spans"], 1)
        elif s is None:
            continue
        elif "Position:" in s:
            f["Position"], f["Footed"] = get(p["texts"], 0), get(p["texts"], 1)
        elif "Born:" in s:
            f["DOB"] = p["birth"]
        elif "National Team:" in s or "Citizenship:" in s:
            f["Nationality"] = link_id(p["link"])
        elif "Club:" in s:
            f["Club"] = link_id(p["link"])
    return (meta["h1_span_text"] if meta else None,) + tuple(f.values())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profiles(spark, scale):
    expected = {pid: profile(page_facts(html)["meta"]) for pid, (url, html) in current_pages(data_dir(scale)).items()
                if re.match(r"^/en/players/[^/]+/[^/]+$", path_of(url))}
    got = {r["page_id"]: tuple(r)[1:] for r in pages.extract_profile(spark, data_dir(scale)).collect()}
    assert got == expected


def kept_rows(table, player):
    out = []
    for i, r in enumerate(table["rows"]):
        if r["row_class"] in HDR or (r["cells"] and all(c["css_class"] in HDR for c in r["cells"])):
            continue
        if player and r["row_id"] != "stats":
            continue
        out.append((i, r))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_kept_rows_and_cells(spark, scale):
    expected = set()
    for pid, (url, html) in current_pages(data_dir(scale)).items():
        player = path_of(url).startswith("/en/players/")
        for t in page_facts(html)["tables"]:
            if category_of(path_of(url), t["table_id"]) is None:
                continue
            kept = kept_rows(t, player)
            expected.add((pid, t["table_id"], len(t["rows"]), len(kept),
                          sum(1 for _, r in kept for c in r["cells"] if c["css_class"] not in HDR)))
    got = {tuple(r) for r in pages.filter_data_cells(spark, data_dir(scale)).collect()}
    assert got == expected and got


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_category_tables_cells_and_values(spark, scale):
    """Which tables feed a category, their cells with headers, and what the kept cells resolve to."""
    tables, cells, values = set(), set(), {}
    for pid, (url, html) in current_pages(data_dir(scale)).items():
        path = path_of(url)
        for t in page_facts(html)["tables"]:
            category = category_of(path, t["table_id"])
            if category is None:
                continue
            tables.add((pid, *category, t["table_id"]))
            kept = {i for i, _ in kept_rows(t, category[0] == "player")}
            for i, row in enumerate(t["rows"]):
                for j, c in enumerate(row["cells"]):
                    header = t["headers"][j] if j < len(t["headers"]) else None
                    cells.add((pid, t["table_id"], i, j, header, c["text"], c["href"]))
                    if i in kept and c["css_class"] not in HDR and header is not None:
                        values[pid, t["table_id"], i, j] = link_id(c["href"]) if c["has_a"] else c["text"]
    assert {tuple(r) for r in pages.select_category_tables(spark, data_dir(scale)).collect()} == tables and tables
    got = pages.extract_table_cells(spark, data_dir(scale)).select("page_id", "table_id", "row_idx", "col_idx", "header", "text", "href").collect()
    assert {tuple(r) for r in got} == cells
    for r in pages.resolve_cell_value(spark, data_dir(scale)).collect():
        text = values.get((r.page_id, r.table_id, r.row_idx, r.col_idx))
        if r.kind == "integer":
            assert r.as_long == int(text)
        elif r.kind == "float":
            assert r.as_double == float(text)
        elif r.kind == "text":
            assert r.as_text == text


@pytest.mark.parametrize("entity,job,elements", [("player", pages.assemble_player_docs, "std_rows"), ("club", pages.assemble_club_docs, "fixture_rows"),
                                                 ("league", pages.assemble_league_docs, "player_rows")])
def test_assembled_documents(spark, entity, job, elements):
    """Categories and rows of each page's document."""
    last = {"player": "std", "club": "scores_fixture", "league": "player_stats"}[entity]
    want = {}
    for url, html in current_pages(data_dir("sf0.01")).values():
        if not re.match({"player": PLAYER_PAGE_RE, "club": CLUB_PAGE_RE, "league": LEAGUE_PAGE_RE}[entity], path_of(url)):
            continue
        rows = {}
        for t in page_facts(html)["tables"]:
            category = category_of(path_of(url), t["table_id"])
            if category:
                rows[category[1]] = rows.get(category[1], 0) + len(kept_rows(t, entity == "player"))
        want[url] = (len(rows), sum(rows.values()), rows.get(last))
    got = {r["url"]: (r["categories"], r["stat_rows"], r[elements]) for r in job(spark, data_dir("sf0.01")).collect()}
    assert got == want and got


def test_layout_changes(spark):
    """Counts of tables by header label in two crawls."""
    counts, total = collections.Counter(), collections.Counter()
    for crawl in ("web_pages", "page_updates"):
        for url, html in current_pages(data_dir("sf0.01"), crawl).values():
            for t in page_facts(html)["tables"]:
                category = category_of(path_of(url), t["table_id"])
                if category:
                    total[category, crawl] += 1
                    counts.update((category, crawl, h) for h in set(t["headers"]))
    both = {c for c, _ in total if total[c, "web_pages"] and total[c, "page_updates"]}
    want = {(*c, h): (counts[c, "web_pages", h], counts[c, "page_updates", h]) for c, _, h in counts if c in both}
    got = {(r.entity, r.category, r.label): r for r in pages.find_layout_changes(spark, data_dir("sf0.01")).collect()}
    assert {k: (r.tables_before, r.tables_after) for k, r in got.items()} == want and got
    assert all(r.change == ("added" if not r.tables_before else "dropped" if not r.tables_after else "kept") for r in got.values())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_header_suffix(spark, scale):
    expected = {}
    for pid, (url, html) in current_pages(data_dir(scale)).items():
        if not re.match(r"^/en/comps/[^/]+/([^/]+/)?[^/]+-Stats$", path_of(url)):
            continue
        for t in page_facts(html)["tables"]:
            if t["table_id"] != "stats_standard":
                continue
            for i, r in kept_rows(t, False):
                seen, row = {}, {}
                for j, c in enumerate(r["cells"]):
                    if c["css_class"] in HDR or j >= len(t["headers"]):
                        continue
                    h = t["headers"][j]
                    k = seen.get(h, 0)
                    seen[h] = k + 1
                    row[h + "2" * k] = link_id(c["href"]) if c["has_a"] else c["text"]
                expected[(pid, i)] = tuple(row.get(h) for h in ["Gls", "Ast", "G+A", "Gls2", "Ast2", "G+A2"])
    got = {(r["page_id"], r["row_idx"]): tuple(r)[2:] for r in pages.headers_suffix(spark, data_dir(scale)).collect()}
    assert got == expected and got


def test_tables_inside_comments_are_ignored():
    seen = 0
    for pid, (url, html) in current_pages(data_dir("sf0.01")).items():
        outside = re.sub(r"<!--.*?-->", "", html, flags=re.S)
        hidden = set(re.findall(r'<table[^>]*id="([^"]+)"', html)) - set(re.findall(r'<table[^>]*id="([^"]+)"', outside))
        parsed = {t["table_id"] for t in page_facts(html)["tables"]}
        assert not hidden & parsed, (pid, hidden & parsed)
        seen += len(hidden)
    assert seen > 0


def test_surplus_cells_of_a_later_crawl(spark):
    rows = pages.surplus_cells(spark, data_dir("sf0.01"))
    assert rows.columns == ["page_id", "table_id", "row_idx", "col_idx", "text"]
    cells = rows.collect()
    assert cells and len({tuple(r)[:4] for r in cells}) == len(cells)
