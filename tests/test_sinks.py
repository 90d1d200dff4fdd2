"""Sinks: what is written reads back exactly, and the write modes behave as named."""

from __future__ import annotations

import glob
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from statloom.operators import normalize as norm
from statloom.plans import export
from statloom.sources.tables import read_collection


def scratch():
    return tempfile.mkdtemp(prefix="statloom-sink-", dir="/tmp")


def stored_documents(spark, folder, entity="player"):
    df = read_collection(spark, folder, entity)
    return {r["_id"]: json.loads(r["j"]) for r in df.select(
        "_id", F.to_json(F.struct("_id", "type", "info", "stats"), {"ignoreNullFields": "false"}).alias("j")).collect()}


def test_bulk_index_lines(spark):
    path = f"{scratch()}/bulk"
    docs = export.export_search_index(spark, data_dir("sf0.001"), path=path)
    lines = [ln for f in sorted(glob.glob(f"{path}/part-*")) for ln in open(f, encoding="utf-8").read().splitlines()]
    assert len(lines) == 2 * docs.count()
    for action, source in zip(lines[::2], lines[1::2]):
        a = json.loads(action)["index"]
        assert set(a) == {"_index", "_id"} and set(json.loads(source)) == {"info", "stats"}
