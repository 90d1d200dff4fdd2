"""Flattened tables of whole collections, against plain versions over the stored documents."""

from __future__ import annotations

import re
import tempfile
from collections import Counter

import pytest

from compare import norm_value
from conftest import data_dir
from statloom.plans import documents, export
from statloom.sources.tables import read_collection


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def stored(spark, folder, entity):
    return [r.asDict(recursive=True) for r in read_collection(spark, folder, entity).collect()]


def elements(doc, category):
    return (doc["stats"] or {}).get(category) or []


def counted(rows):
    """Rows as a multiset, as repeated rows stay."""
    return Counter(repr(norm_value(r)) for r in rows)


def test_preview_shows_the_first_rows_of_each_table(spark, folder):
    docs = sorted(stored(spark, folder, "player"), key=lambda d: d["_id"].encode())
    tables = {"player_info": [(d["_id"], None) for d in docs]}
    for category in {c for d in docs for c in d["stats"] or {}}:
        tables[f"player_{category}"] = [(d["_id"], pos) for d in docs for pos in range(len(elements(d, category)))]
    expected = {(table, rank, *row) for table, rows in tables.items() for rank, row in enumerate(rows[:5], 1)}
    assert {tuple(r) for r in documents.preview_player_tables(spark, folder).collect()} == expected


def test_clean_info_is_exported_and_read_back(spark, folder):
    expected = []
    for doc in stored(spark, folder, "player"):
        row = {**doc["info"], "PlayerID": doc["_id"]}
        digits = re.search("[0-9]+", row["Height"] or "")
        row["Height"] = int(digits[0]) if digits else None
        row["Position"] = row["Position"] if row["Position"] is None else row["Position"].replace("▪", "").strip()
        expected.append(row)
    path = f"{tempfile.mkdtemp(prefix='statloom-clean-', dir='/tmp')}/info"
    got = export.clean_player_info_export(spark, folder, path=path)
    assert dict(got.dtypes)["Height"] == "int"
    assert counted(r.asDict() for r in got.collect()) == counted(expected)
