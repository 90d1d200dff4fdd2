"""Streams equal their batch form, across micro-batch sizes and after a restart."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from statloom.operators import messages as M
from statloom.sources.tables import read_table
from statloom.streaming.collections import CollectionStore


def scratch():
    return tempfile.mkdtemp(prefix="statloom-test-", dir="/tmp")


def split_records(spark, folder, parts, scale="sf0.001"):
    """Write the stored topic records into ``parts`` files ordered by offset."""
    recs = read_table(spark, data_dir(scale), "doc_messages")
    recs = recs.withColumn("_part", F.col("offset") % parts)
    for p in range(parts):
        recs.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part{p}")
    return [f"{folder}/part{p}" for p in range(parts)]


def expected_collections(spark):
    d = data_dir("sf0.001")
    latest = M.latest_versions(M.valid_documents(read_table(spark, d, "doc_messages")))
    msgs = {(r["type"], r["_id"]): (r["partition"], r["offset"]) for r in latest.collect()}
    out = {}
    for e in M.DOC_TYPES:
        for r in read_table(spark, d, f"{e}_docs").select("_id").collect():
            out[(e, r["_id"])] = ("snapshot", None, None)
    for k, (p, o) in msgs.items():
        out[k] = ("message", p, o)
    return out


def as_dict(df):
    return {(r["collection"], r["_id"]): (r["source"], r["partition"], r["offset"]) for r in df.collect()}


@pytest.fixture(scope="module")
def tables_in_folders(spark):
    """Small tables, each a folder of three files, as large ones are stored."""
    folder = scratch()
    for name in ("player_docs", "club_docs", "league_docs", "doc_messages"):
        read_table(spark, data_dir("sf0.001"), name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def sorted_rows(df):
    return sorted(map(repr, df.collect()))


def test_damaged_delta_fails_the_read(spark, tmp_path):
    store = CollectionStore(str(tmp_path))
    row = spark.createDataFrame([("player", "a", "snapshot", None, None, None, "{}")],
                                "collection string, _id string, source string, partition int, offset bigint, timestamp timestamp, json string")
    store.write_base(row)
    assert store.current(spark).count() == 1
    (tmp_path / "deltas" / "batch=0").mkdir(parents=True)
    (tmp_path / "deltas" / "batch=0" / "part-0.parquet").write_text("not a Parquet file")
    with pytest.raises(Exception):
        store.current(spark).count()
