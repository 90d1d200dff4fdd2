"""Page parsing and extraction on small pages built here (all names and numbers are made up
for the test)."""

from __future__ import annotations

import gc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from statloom.functions import html as html_module
from statloom.functions.html import page_facts, parse_pages
from statloom.functions.urls import url_path
from statloom.operators import extract as X
from statloom.plans.pages import assemble_documents

# A made-up player page in the site's layout.
PLAYER_PAGE = """
<div id="meta"><div class="media-item"></div><div>
<h1><span>Sam Example</span></h1>
<p><strong>Sam Q. Example</strong></p>
<p><strong>Position:</strong> MF &#9642; <strong>Footed:</strong> Left</p>
<p><span>178cm</span>, <span>70kg</span></p>
<p><strong>Born:</strong> <span data-birth="1999-02-03">3 Feb 1999</span></p>
<p><strong>Citizenship:</strong> <a href="/en/country/AAA/Aland">Aland</a></p>
<p><strong>Club:</strong> <a href="/en/squads/00712345/Town-Stats">Town</a></p>
</div></div>
<table id="stats_standard_dom_lg">
<thead><tr><th colspan="5">Totals</th></tr>
<tr><th>Season</th><th>Squad</th><th>Min</th><th>Gls</th><th>Gls</th></tr></thead>
<tbody>
<tr id="stats"><th>2021-2022</th><td><a href="/en/squads/00712345/Town-Stats">Town</a></td>
<td>1,234</td><td>4</td><td>0.29</td></tr>
<tr><th>spacer</th><td></td><td></td><td></td><td></td></tr>
</tbody></table>
<!-- <table id="stats_shooting_dom_lg"><thead><tr><th>Season</th></tr></thead>
<tbody><tr id="stats"><th>2020</th></tr></tbody></table> -->
"""

# A made-up club page: header rows repeated in the body, an empty header, surplus cells.
CLUB_PAGE = """
<div id="meta"><div class="media-item logo"><img src="x.png"></div><div><h1>
 <span>2023-2024 Town FC</span> <span>Stats</span></h1></div></div>
<table id="stats_standard_9"><thead><tr><th>Player</th><th>G</th><th></th><th>G</th></tr></thead>
<tbody>
<tr><th><a href="/en/players/p1/Sam">p1</a></th><td>1</td><td>x</td><td>2</td><td>9</td></tr>
<tr class="thead"><th>Player</th><th>G</th><th></th><th>G</th></tr>
<tr><th class="over_header thead">Player</th><th class="over_header thead">G</th></tr>
<tr><th><a>nohref</a></th><td></td><td>y</td><td>3</td></tr>
</tbody></table>
<table id="matchlogs_for"><thead><tr><th>Date</th></tr></thead><tbody></tbody></table>
"""

# A made-up league page whose player table repeats a header three times.
LEAGUE_PAGE = """
<div id="meta"><div><h1>
  2024-2025 Big Cup Stats
</h1></div></div>
<table id="stats_standard"><thead><tr><th>Rk</th><th>G</th><th>G</th><th>G</th></tr></thead>
<tbody><tr><td>1</td><td>1</td><td>2</td><td>3</td></tr><tr><td>2</td><td>4</td><td>5</td><td>6</td></tr>
</tbody></table>
"""

ROOT = "https://www.statbase.example"


def facts_of(spark, pages):
    rows = [(i, ROOT + path, html) for i, (path, html) in enumerate(pages)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("path", url_path("url"))
    return parse_pages(df)


def test_pages_are_parsed_in_slices_of_bounded_size():
    htmls = ["a" * 40, None, "b" * 60, "c", "d" * 250, "", "e" * 99, "é"]
    batch = pa.RecordBatch.from_pydict({"page_id": list(range(8)), "html": htmls})
    slices = [part.column("html").to_pylist() for part in html_module.page_slices(batch, 100)]
    assert slices == [["a" * 40, None, "b" * 60], ["c"], ["d" * 250], ["", "e" * 99], ["é"]]
    assert [part.num_rows for part in html_module.page_slices(batch.slice(0, 0), 100)] == [0]


def test_a_parsed_page_leaves_no_tree_behind():
    """Memory is free as soon as a page is done, not at the next collection of cycles."""
    page_facts(PLAYER_PAGE)
    gc.collect()
    gc.disable()
    try:
        page_facts(PLAYER_PAGE)
        assert not [x for x in gc.get_objects() if isinstance(x, html_module._Node)]
    finally:
        gc.enable()


def test_parser_keeps_text_nodes_and_skips_comments():
    f = page_facts(PLAYER_PAGE)
    assert [t["table_id"] for t in f["tables"]] == ["stats_standard_dom_lg"]
    paras = f["meta"]["paras"]
    assert paras[1]["texts"] == [" MF ▪ ", " Left"]
    assert f["meta"]["h1_span_text"] == "Sam Example"


def test_parser_survives_cut_off_markup():
    f = page_facts('<div id="meta"><div><h1><span>Cut</span></h1><p><strong>Club:</strong> <a hr')
    assert f["meta"]["h1_span_text"] == "Cut"
    assert page_facts(None)["ok"] is False


def test_profile_fields(spark):
    facts = facts_of(spark, [("/en/players/p1/Sam-Example", PLAYER_PAGE)])
    r = X.extract_profile(facts).first()
    assert tuple(r)[1:] == ("Sam Example", "Sam Q. Example", " MF ▪ ", "178cm", "70kg", " Left",
                            "1999-02-03", "AAA", "00712345")


def test_profile_without_full_name_and_two_nationalities(spark):
    # made-up profile: position paragraph first, two nationality paragraphs, no photo block
    page = ('<div id="meta"><div><h1><span>A</span></h1><p><strong>Position:</strong> GK</p>'
            '<p><strong>National Team:</strong> <a href="/en/country/BBB/B">B</a></p>'
            '<p><strong>Citizenship:</strong> <a href="/en/country/CCC/C">C</a></p></div></div>')
    r = X.extract_profile(facts_of(spark, [("/en/players/p2/A", page)])).first()
    assert r["FullName"] is None and r["Position"] == " GK" and r["Nationality"] == "CCC"
    assert r["Height"] is None and r["Footed"] is None


def test_player_document(spark):
    docs = assemble_documents(facts_of(spark, [("/en/players/p1/Sam-Example", PLAYER_PAGE)]), "player")
    d = docs.select("_id", F.to_json("stats.std").alias("std"), "stats.shooting").first()
    assert d["_id"] == "p1"
    assert d["std"] == '[{"Season":"2021-2022","Squad":"00712345","Min":"1,234","Gls":4}]'
    assert d["shooting"] is None


def test_club_rows_headers_and_title(spark):
    facts = facts_of(spark, [("/en/squads/c1/2023-2024/Town-FC-Stats", CLUB_PAGE)])
    tables = X.category_tables(facts)
    counts = {r["table_id"]: (r["rows_in"], r["rows_kept"], r["cells_kept"])
              for r in X.filter_data_cells(tables).collect()}
    assert counts == {"stats_standard_9": (4, 2, 9), "matchlogs_for": (0, 0, 0)}
    cells = X.extract_table_cells(tables).where("row_idx = 0").orderBy("col_idx").collect()
    assert [c["header"] for c in cells] == ["Player", "G", "col_2", "G", None]
    docs = assemble_documents(facts, "club").select("_id", "info.ClubName", F.to_json("stats.std").alias("std"),
                                                     F.to_json("stats.scores_fixture").alias("fx")).first()
    assert docs["_id"] == "c1##2023-2024" and docs["ClubName"] == "2023-2024TownFC"
    # the rightmost G wins; the linked cell without href resolves to null
    assert docs["std"] == '[{"Player":"p1","col_2":"x","G":2},{"Player":null,"col_2":"y","G":3}]'
    assert docs["fx"] == "[]"
    values = X.resolve_cell_values(tables).where("row_idx = 3 and col_idx = 0").first()
    assert (values["kind"], values["as_text"]) == ("link", None)
    surplus = [tuple(r) for r in X.surplus_cells(tables).collect()]
    assert [s[2:] for s in surplus] == [(0, 4, "9")]


def test_league_header_rules(spark):
    facts = facts_of(spark, [("/en/comps/7/Big-Cup-Stats", LEAGUE_PAGE)])
    tables = X.category_tables(facts)

    def first_row(rule):
        rows = X.header_rows(tables, rule).orderBy("row_idx").collect()
        return [{c["header"]: c["value"] for c in r["cells"]} for r in rows]

    assert first_row("first") == [{"Rk": "1", "G": "1"}, {"Rk": "2", "G": "4"}]
    assert first_row("last") == [{"Rk": "1", "G": "3"}, {"Rk": "2", "G": "6"}]
    assert first_row("suffix") == [{"Rk": "1", "G": "1", "G2": "2", "G22": "3"},
                                   {"Rk": "2", "G": "4", "G2": "5", "G22": "6"}]
    title = X.extract_title(facts).first()
    assert (title["kind"], title["title"]) == ("league", "2024-2025BigCupStats")
    doc = assemble_documents(facts, "league").select("_id", "stats.player_stats").first()
    assert doc["_id"] == "7##2024-2025" and len(doc["player_stats"]) == 2


def test_link_regions(spark):
    # made-up page with one link in each followed region and one elsewhere
    page = ('<div id="content"><div id="all_stats_squads_standard"><table><tbody><tr><th>'
            '<a href="/en/squads/s1/A-Stats">A</a></th></tr></tbody></table></div>'
            '<h2><a href="/en/players/p1/X">X</a></h2><div data-stat="league_name"><a href="/l">L</a></div>'
            '<div data-stat="team"><a href="/t">T</a></div><p><a href="/other">O</a></p></div>')
    links = X.extract_links(facts_of(spark, [("/en/comps/1/A-Stats", page)])).collect()
    assert sorted((r["region"], r["pos"], r["href"]) for r in links) == [
        ("h2", 0, "/en/players/p1/X"), ("league_name", 0, "/l"), ("squad_row", 0, "/en/squads/s1/A-Stats"),
        ("team", 0, "/t")]


def test_suffix_clash_with_real_header(spark):
    # made-up league table whose headers already hold a suffixed name
    page = ('<div id="meta"><div><h1>Cup</h1></div></div><table id="stats_standard"><thead><tr>'
            '<th>G</th><th>G2</th><th>G</th></tr></thead><tbody><tr><td>1</td><td>2</td><td>3</td></tr></tbody></table>')
    facts = facts_of(spark, [("/en/comps/7/Cup-Stats", page)])
    rows = X.header_rows(X.category_tables(facts), "suffix").collect()
    assert {c["header"]: c["value"] for c in rows[0]["cells"]} == {"G": "1", "G2": "2", "G22": "3"}
    doc = assemble_documents(facts, "league").select(F.to_json("stats.player_stats").alias("p")).first()
    assert doc["p"] == '[{"G":1,"G2":2,"G22":3}]'


def test_suffixed_names_belong_to_columns(spark):
    # made-up league table: many clashing headers, and a row whose first cell is dropped
    page = ('<div id="meta"><div><h1>Cup</h1></div></div><table id="stats_standard"><thead><tr>'
            '<th>G</th><th>G2</th><th>G</th><th>G2</th><th>G</th></tr></thead><tbody>'
            '<tr><td>1</td><td>2</td><td>3</td><td>4</td><td>5</td></tr>'
            '<tr><td class="thead">1</td><td>2</td><td>3</td><td>4</td><td>5</td></tr></tbody></table>')
    facts = facts_of(spark, [("/en/comps/7/Cup-Stats", page)])
    rows = X.header_rows(X.category_tables(facts), "suffix").orderBy("row_idx").collect()
    whole, cut = ({c["header"]: c["value"] for c in r["cells"]} for r in rows)
    assert whole == {"G": "1", "G2": "2", "G22": "3", "G222": "4", "G2222": "5"}
    assert cut == {k: v for k, v in whole.items() if k != "G"}
    doc = assemble_documents(facts, "league").select(F.size("stats.player_stats").alias("n")).first()
    assert doc["n"] == 2


@pytest.mark.parametrize("section", ["<![x>", "<![weird[", "<![if IE]>", "<![CDATA[a]]>", "<!weird>"])
def test_unknown_sections_lose_nothing_behind_them(section):
    """A made-up page: the second link stands behind the section."""
    facts = page_facts(f'<p><a href="/a">a</a>{section} > <a href="/b">b</a></p>')
    assert facts["hrefs"] == ["/a", "/b"] and facts["ok"] and facts["error"] is None


def test_links_deep_inside_header_cells_are_followed():
    html = '<div id="all_stats_squads_standard"><table><tbody><tr><th><strong><a href="/x">x</a></strong></th><td><a href="/y">y</a></td></tr></tbody></table></div>'
    assert [(x["region"], x["href"]) for x in page_facts(html)["links"]] == [("squad_row", "/x")]


def test_index_entries_have_a_link_and_the_text_behind_it(spark):
    """A made-up country index page; paragraphs outside the section and in comments aren't entries."""
    page = """<p><a href="/no">Outside</a></p><div class="section_content">
      <p><a href="/en/players/aa11/A-B">A B</a> 2009-2021 &middot; FW</p>
      <!-- <p><a href="/hidden">Hidden</a> 2010</p> -->
      <p><b><a href="/en/players/bb22/C">C</a></b> 1999-2001<a href="/second">x</a></p><p>No link</p><p></p></div>"""
    entries = X.extract_index_entries(facts_of(spark, [("/en/country/players/XXX/X-Players", page)])).orderBy("pos").collect()
    assert [(r.pos, r.href, r.text) for r in entries] == [
        (0, "/en/players/aa11/A-B", " 2009-2021 · FW"), (1, "/en/players/bb22/C", " 1999-2001"), (2, None, "No link"), (3, None, None)]
