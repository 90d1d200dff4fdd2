"""Parsing stored pages into page facts on the executors.

Spark has no HTML parser that accepts the site's markup (unclosed ``<p>``, cut-off bodies,
tables inside comments), so each page is parsed once in Python inside ``mapInArrow``. The
parser only records what the jobs select from - link regions, index paragraphs, the profile
block and the stats tables with their raw cells. All rules that follow (header pairing,
repeated headers, number coercion, keys, document assembly) are Spark expressions.

Markup inside comments is ignored and entities are decoded. Text nodes are kept as written,
white space included, because several fields are "the first text node" of an element.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# The parser runs inside Python workers; pickling this module by value lets executors use it
# without the package being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
    "source", "track", "wbr",
}
# Start tags that close an open <p>.
_P_CLOSERS = {
    "address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figcaption",
    "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr",
    "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul",
}
_SCOPE_STOP = {"table", "td", "th", "caption", "html", "button", "object", "template"}
_CELL = {"td", "th"}
_SECTIONS = {"thead", "tbody", "tfoot"}
_LINK_REGIONS = ("squad_row", "h2", "league_name", "team")


class _Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent

    def get(self, name):
        return self.attrs.get(name)

    def elements(self, tag=None):
        return [c for c in self.children if isinstance(c, _Node) and (tag is None or c.tag == tag)]

    def texts(self):
        """Direct text nodes."""
        return [c for c in self.children if isinstance(c, str)]

    def iter(self):
        """This element and all descendant elements, in document order."""
        stack = [self]
        while stack:
            n = stack.pop()
            yield n
            stack.extend(reversed([c for c in n.children if isinstance(c, _Node)]))

    def first_text(self):
        """The first descendant text node in document order, or None."""
        stack = [self]
        while stack:
            n = stack.pop()
            if isinstance(n, str):
                return n
            stack.extend(reversed(n.children))
        return None


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", {}, None)
        self.stack = [self.root]
        self.by_tag: dict[str, list] = {}
        self.by_id: dict[str, _Node] = {}

    def _add(self, tag, attrs):
        node = _Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)
        self.by_tag.setdefault(tag, []).append(node)
        ident = node.attrs.get("id")
        if ident is not None and ident not in self.by_id:
            self.by_id[ident] = node
        return node

    def parse_marked_section(self, i, report=1):
        """Take a section of an unknown kind, such as ``<![x>``, as a comment that ends at the next '>'."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            end = self.rawdata.find(">", i)
            return end + 1 if end >= 0 else -1

    # -- tree helpers -------------------------------------------------------------------
    def _open_index(self, tags, stop):
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t in tags:
                return i
            if t in stop:
                return None
        return None

    def _pop_to(self, i):
        del self.stack[i:]

    def _close_implied(self, tag):
        if tag in _P_CLOSERS:
            i = self._open_index({"p"}, _SCOPE_STOP)
            if i is not None:
                self._pop_to(i)
        if tag == "li":
            i = self._open_index({"li"}, {"ul", "ol"} | _SCOPE_STOP)
            if i is not None:
                self._pop_to(i)
        if tag in _CELL:
            i = self._open_index(_CELL, {"tr", "table"})
            if i is not None:
                self._pop_to(i)
        if tag == "tr":
            i = self._open_index({"tr"}, _SECTIONS | {"table"})
            if i is not None:
                self._pop_to(i)
        if tag in _SECTIONS:
            i = self._open_index(_SECTIONS, {"table"})
            if i is not None:
                self._pop_to(i)

    # -- parser callbacks ---------------------------------------------------------------
    def handle_starttag(self, tag, attrs):
        self._close_implied(tag)
        node = self._add(tag, attrs)
        if tag not in _VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self._close_implied(tag)
        self._add(tag, attrs)

    def handle_endtag(self, tag):
        if tag in _VOID:
            return
        stop = _SCOPE_STOP if tag == "p" else set()
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t == tag:
                self._pop_to(i)
                return
            if t in stop:
                return

    def handle_data(self, data):
        parent = self.stack[-1]
        if parent.children and isinstance(parent.children[-1], str):
            parent.children[-1] += data
        else:
            parent.children.append(data)


def parse_tree(html: str) -> _TreeBuilder:
    """Parse markup into a light element tree (comments dropped, entities decoded).

    The result holds ``root``, ``by_tag`` (elements of each tag in document order) and
    ``by_id`` (the first element with each id). ``error`` says why the parser gave up, if it did; the
    tree then ends there.
    """
    b = _TreeBuilder()
    b.error = None
    try:
        b.feed(html)
        b.close()
    except Exception as error:  # one bad page must not stop the job
        b.error = repr(error)
    return b


# -- fact extraction --------------------------------------------------------------------

def _classes(node):
    return (node.get("class") or "").split()


def _first_direct_text(nodes):
    for n in nodes:
        for t in n.texts():
            return t
    return None


def _ancestors(node):
    p = node.parent
    while p is not None:
        yield p
        p = p.parent


def _links(tree):
    regions = {r: [] for r in _LINK_REGIONS}
    hrefs = []
    for a in tree.by_tag.get("a", []):
        if a.get("href") is None:
            continue
        href = a.get("href")
        hrefs.append(href)
        parent = a.parent
        ds = parent.get("data-stat") if parent is not None else None
        if ds in ("league_name", "team"):
            regions[ds].append(href)
        if parent is not None and parent.tag == "h2" and any(x.get("id") == "content" for x in _ancestors(parent)):
            regions["h2"].append(href)
        cell = next((x for x in _ancestors(a) if x.tag in _CELL), None)
        if cell is not None and cell.tag == "th":
            tr = cell.parent
            tb = tr.parent if tr is not None and tr.tag == "tr" else None
            table = tb.parent if tb is not None and tb.tag == "tbody" else None
            if table is not None and table.tag == "table" and any(
                x.tag == "div" and x.get("id") == "all_stats_squads_standard" for x in _ancestors(table)
            ):
                regions["squad_row"].append(href)
    links = [
        {"region": r, "pos": i, "href": h} for r in _LINK_REGIONS for i, h in enumerate(regions[r])
    ]
    return links, hrefs


def _index_entries(tree):
    out = []
    for p in tree.by_tag.get("p", []):
        if not any("section_content" in _classes(x) for x in _ancestors(p)):
            continue
        first_a = next((n for n in p.iter() if n.tag == "a"), None)
        texts = p.texts()
        out.append({
            "pos": len(out),
            "href": first_a.get("href") if first_a is not None else None,
            "text": texts[0] if texts else None,
            "link_text": first_a.first_text() if first_a is not None else None,
        })
    return out


def _meta_block(tree):
    meta = tree.by_id.get("meta")
    if meta is None:
        return None
    divs = meta.elements("div")
    if not divs:
        return None
    if "media-item" in (divs[0].get("class") or ""):
        return divs[1] if len(divs) > 1 else None
    return divs[0]


def _meta(tree):
    block = _meta_block(tree)
    if block is None:
        return None
    h1s = [n for n in block.iter() if n.tag == "h1"]
    spans = [s for h in h1s for s in h.elements("span")]
    paras = []
    for p in block.elements("p"):
        strongs = p.elements("strong")
        pspans = p.elements("span")
        births = [s.get("data-birth") for s in pspans if s.get("data-birth") is not None]
        links = [a.get("href") for a in p.elements("a")]
        paras.append({
            "has_strong": bool(strongs),
            "strong": _first_direct_text(strongs),
            "spans": [_first_direct_text([s]) for s in pspans],
            "birth": births[0] if births else None,
            "texts": p.texts(),
            "link": links[0] if links else None,
        })
    return {
        "h1_span_text": _first_direct_text(spans),
        "h1_text": _first_direct_text(h1s),
        "has_h1": bool(h1s),
        "paras": paras,
    }


def _cell(c):
    """One table cell: tag, first text node, first link href, whether it holds a link, and
    the first class attribute on it or a descendant (one walk of the cell)."""
    href, has_a, css = None, False, None
    for n in c.iter():
        if css is None:
            css = n.get("class")
        if n.tag == "a":
            has_a = True
            if href is None:
                href = n.get("href")
    return {"tag": c.tag, "text": c.first_text(), "href": href, "has_a": has_a, "css_class": css}


def _tables(tree):
    out = []
    for t in tree.by_tag.get("table", []):
        if t.get("id") is None:
            continue
        heads, bodies = [], []
        for n in t.iter():
            if n.tag == "thead":
                heads.append(n)
            elif n.tag == "tbody":
                bodies.append(n)
        headers = []
        if heads:
            trs = heads[0].elements("tr")
            for h in heads[1:]:
                trs = h.elements("tr") or trs
            if trs:
                for i, th in enumerate(trs[-1].elements("th")):
                    txt = th.first_text()
                    headers.append(txt if txt else f"col_{i}")
        rows = []
        for body in bodies:
            for tr in body.elements("tr"):
                cells = []
                for c in tr.children:
                    if isinstance(c, _Node) and c.tag in _CELL:
                        cells.append(_cell(c))
                rows.append({"row_class": tr.get("class"), "row_id": tr.get("id"), "cells": cells})
        out.append({"table_id": t.get("id"), "headers": headers, "rows": rows})
    return out


def page_facts(html: str | None) -> dict:
    """All facts the jobs read from one page."""
    if html is None:
        return {"ok": False, "error": None, "links": [], "hrefs": [], "entries": [], "meta": None, "tables": []}
    tree = parse_tree(html)
    links, hrefs = _links(tree)
    facts = {
        "ok": tree.error is None,
        "error": tree.error,
        "links": links,
        "hrefs": hrefs,
        "entries": _index_entries(tree),
        "meta": _meta(tree),
        "tables": _tables(tree),
    }
    # Elements that name their parents form cycles, which Python would keep until its next collection.
    for nodes in tree.by_tag.values():
        for node in nodes:
            node.parent = None
    return facts


# -- Spark side -------------------------------------------------------------------------

FACTS_DDL = (
    "ok BOOLEAN, error STRING, "
    "links ARRAY<STRUCT<region: STRING, pos: INT, href: STRING>>, "
    "hrefs ARRAY<STRING>, "
    "entries ARRAY<STRUCT<pos: INT, href: STRING, text: STRING, link_text: STRING>>, "
    "meta STRUCT<h1_span_text: STRING, h1_text: STRING, has_h1: BOOLEAN, "
    "paras: ARRAY<STRUCT<has_strong: BOOLEAN, strong: STRING, spans: ARRAY<STRING>, birth: STRING, "
    "texts: ARRAY<STRING>, link: STRING>>>, "
    "tables: ARRAY<STRUCT<table_id: STRING, headers: ARRAY<STRING>, rows: ARRAY<STRUCT<row_class: STRING, "
    "row_id: STRING, cells: ARRAY<STRUCT<tag: STRING, text: STRING, href: STRING, has_a: BOOLEAN, "
    "css_class: STRING>>>>>>"
)

_S = pa.string()
_ARROW_FACTS = [
    ("ok", pa.bool_()),
    ("error", _S),
    ("links", pa.list_(pa.struct([("region", _S), ("pos", pa.int32()), ("href", _S)]))),
    ("hrefs", pa.list_(_S)),
    ("entries", pa.list_(pa.struct([("pos", pa.int32()), ("href", _S), ("text", _S), ("link_text", _S)]))),
    ("meta", pa.struct([
        ("h1_span_text", _S), ("h1_text", _S), ("has_h1", pa.bool_()),
        ("paras", pa.list_(pa.struct([
            ("has_strong", pa.bool_()), ("strong", _S), ("spans", pa.list_(_S)), ("birth", _S),
            ("texts", pa.list_(_S)), ("link", _S),
        ]))),
    ])),
    ("tables", pa.list_(pa.struct([
        ("table_id", _S), ("headers", pa.list_(_S)),
        ("rows", pa.list_(pa.struct([
            ("row_class", _S), ("row_id", _S),
            ("cells", pa.list_(pa.struct([
                ("tag", _S), ("text", _S), ("href", _S), ("has_a", pa.bool_()), ("css_class", _S),
            ]))),
        ]))),
    ]))),
]


#: Markup that a task parses before it hands the facts on. As Python objects they take many times its size.
SLICE_BYTES = 2 << 20


def page_slices(batch: pa.RecordBatch, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into consecutive slices of at most ``size`` bytes of ``html``; a longer page is alone in its slice."""
    start = read = 0
    for i, length in enumerate(pc.binary_length(batch.column("html")).to_pylist()):
        if read and read + (length or 0) > size:
            yield batch.slice(start, i - start)
            start, read = i, 0
        read += length or 0
    yield batch.slice(start)


def parse_pages(pages: DataFrame, keep: list[str] | None = None, partitions: int | None = None,
                pages_per_task: int = 2000) -> DataFrame:
    """Add the page facts of each row's ``html`` (which is dropped) to ``pages``.

    Parsing is Python work of about a megabyte per second per core, so the pages are first
    spread round-robin over tasks of about ``pages_per_task`` pages (tens of megabytes of
    markup; small inputs still spread over every core). The count that sizes this reads no page
    bodies, and the shuffle moves each page once, far cheaper than parsing it. A byte-sized
    split would put thousands of pages in one task. ``partitions`` overrides the sizing;
    ``keep`` names the other columns to carry through (all but ``html`` by default).
    """
    keep = keep or [c for c in pages.columns if c != "html"]
    if partitions is None:
        n_pages = pages.select(*keep).count()
        cores = pages.sparkSession.sparkContext.defaultParallelism
        partitions = max(1, -(-n_pages // pages_per_task), min(n_pages, 4 * cores))
    in_df = pages.select(*keep, "html").repartition(partitions)
    key_fields = [f for f in in_df.schema.fields if f.name in keep]
    key_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in key_fields)
    out_ddl = f"{key_ddl}, {FACTS_DDL}"
    names = list(keep)

    def run(batches):
        for batch in (part for whole in batches for part in page_slices(whole)):
            htmls = batch.column("html").to_pylist()
            facts = [page_facts(h) for h in htmls]
            arrays = [batch.column(n) for n in names]
            fields = [batch.schema.field(n) for n in names]
            for name, typ in _ARROW_FACTS:
                arrays.append(pa.array([f[name] for f in facts], type=typ))
                fields.append(pa.field(name, typ))
            yield pa.RecordBatch.from_arrays(arrays, schema=pa.schema(fields))

    return in_df.mapInArrow(run, out_ddl)
