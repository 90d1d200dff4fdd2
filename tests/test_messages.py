"""Topic records: validation, versions and partition checks on records built here (all made
up for the test), plus brute-force checks of the distributed numbering."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from statloom.operators import documents as ops
from statloom.operators import messages as M
from statloom.operators.schema import discover_schema, typed_documents, typed_schemas

T0 = dt.datetime(2025, 1, 1)
SCHEMA = "topic string, partition int, offset long, timestamp timestamp, value binary"


def rec(offset, value, partition=0, minutes=None, topic="statbase.docs"):
    raw = value if isinstance(value, bytes) else json.dumps(value).encode()
    ts = T0 + dt.timedelta(minutes=offset if minutes is None else minutes)
    return (topic, partition, offset, ts, bytearray(raw))


def records(spark):
    rows = [
        rec(0, {"_id": "a", "type": "player", "info": {"x": 1, "y": 2}, "stats": {"std": []}}),
        rec(1, {"_id": "a", "type": "club", "info": {}}),
        rec(2, {"_id": "a", "type": "player", "info": {"x": 3}}),
        rec(3, {"type": "player"}),
        rec(4, {"_id": "b"}),
        rec(5, b'{"_id": "c", "type": "pla'),
        rec(6, {"_id": 7, "type": "player"}),
        rec(7, {"_id": "", "type": "player"}),
        rec(8, [{"_id": "d", "type": "player"}]),
        rec(9, {"hello": 3}),
        rec(10, b"\xff\xfe{}"),
        rec(11, {"_id": "e", "type": "league"}, minutes=-5),
        rec(11, {"_id": "e", "type": "league"}, minutes=-5),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_quarantine_reasons(spark):
    accepted, rejected = M.split_records(records(spark))
    reasons = {r["offset"]: r["reason"] for r in rejected.collect()}
    assert reasons == {3: "missing_id", 4: "missing_type", 5: "not_json", 6: "missing_id", 7: "missing_id",
                       8: "not_json", 9: "missing_id", 10: "not_json"}
    assert sorted(r["offset"] for r in accepted.collect()) == [0, 1, 2, 11]


def test_last_version_replaces_whole_document(spark):
    valid = M.valid_documents(records(spark))
    latest = {(r["type"], r["_id"]): r for r in M.latest_versions(valid).collect()}
    assert set(latest) == {("player", "a"), ("club", "a"), ("league", "e")}
    assert latest[("player", "a")]["offset"] == 2 and latest[("player", "a")]["n_versions"] == 2
    doc = json.loads(bytes(latest[("player", "a")]["value"]))
    assert doc["info"] == {"x": 3}
    first = {(r["type"], r["_id"]): r["offset"] for r in M.first_versions(valid).collect()}
    assert first[("player", "a")] == 0


def test_upsert_is_idempotent(spark):
    recs = records(spark)
    once = M.latest_versions(M.valid_documents(recs)).drop("value", "doc").collect()
    twice = M.latest_versions(M.valid_documents(recs.unionByName(recs))).drop("value", "doc").collect()
    assert sorted(once) == sorted(twice)


def test_decode_expands_arrays(spark):
    rows = M.decode_items(records(spark)).collect()
    by_offset = {}
    for r in rows:
        by_offset.setdefault(r["offset"], []).append(r)
    assert [(r["pos"], r["ok"], r["_id"]) for r in by_offset[8]] == [(0, True, "d")]
    assert by_offset[0][0]["info_fields"] == 2 and by_offset[0][0]["stats_arrays"] == 1
    assert by_offset[5][0]["ok"] is False and by_offset[6][0]["_id"] is None
    assert len(by_offset[11]) == 1


def test_offset_report_matches_brute_force(spark):
    # made-up partition log: a copy, a gap, and timestamps that go back
    minutes = {0: 0, 1: 5, 2: 3, 3: 9, 5: 1, 6: 10, 7: 2}
    rows = [rec(o, {"n": o}, minutes=m) for o, m in minutes.items()] + [rec(1, {"n": 1}, minutes=5)]
    df = spark.createDataFrame(rows, SCHEMA)
    r = M.offset_report(df, bucket_size=2).first()
    late = sum(1 for o, m in minutes.items() if any(m < m2 for o2, m2 in minutes.items() if o2 < o))
    assert (r["rows"], r["distinct_offsets"], r["duplicate_rows"], r["gaps"], r["late_records"]) == (
        8, 7, 1, 1, late)


def test_global_position_matches_sort(spark):
    ids = ["b", "a", "ä", "A", "z", "10", "9", "", "aa"] + [f"k{i:03d}" for i in range(40)]
    df = spark.createDataFrame([(i,) for i in ids], "_id string").repartition(5)
    got = {r["_id"]: r["position"] for r in ops.with_global_position(df, partitions=4).collect()}
    expected = {k: i for i, k in enumerate(sorted(ids, key=lambda s: s.encode()))}
    assert got == expected
    chunks = ops.chunk_documents(df, 7).collect()
    assert all(r["chunk_no"] == expected[r["_id"]] // 7 and r["pos_in_chunk"] == expected[r["_id"]] % 7
               for r in chunks)


def test_approx_distinct_is_exact_for_small_counts(spark):
    rows = [("player", f"p{i % 73}") for i in range(500)] + [("club", "c1")]
    df = spark.createDataFrame(rows, "type string, _id string")
    got = {r["type"]: r["approx_documents"] for r in M.approx_distinct(df).collect()}
    assert got == {"player": 73.0, "club": 1.0}


def test_approx_distinct_within_five_percent(spark):
    df = spark.range(200000).select(F.lit("player").alias("type"), F.col("id").cast("string").alias("_id"))
    est = M.approx_distinct(df).first()["approx_documents"]
    assert abs(est - 200000) / 200000 < 0.05


def test_hot_key_keeps_exact_latest_version(spark):
    # made-up log: key "hot" carries a third of all records, spread over partitions and times
    n = 30000
    df = spark.range(n).select(
        F.lit("statbase.docs").alias("topic"), (F.col("id") % 8).cast("int").alias("partition"),
        F.col("id").alias("offset"),
        (F.lit(T0).cast("timestamp") + F.make_interval(secs=(F.col("id") * 7919) % n)).alias("timestamp"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 1000).cast("string")))
        .alias("_id"),
    ).withColumn("value", F.to_json(F.struct("_id", F.lit("player").alias("type"))).cast("binary")).drop("_id")
    df = df.repartition(16)
    latest = {r["_id"]: (r["offset"], r["n_versions"])
              for r in M.latest_versions(M.valid_documents(df)).select("_id", "offset", "n_versions").collect()}
    ids = [("hot" if i % 3 == 0 else f"k{i % 1000}") for i in range(n)]
    best, count = {}, {}
    for i, k in enumerate(ids):
        key = ((i * 7919) % n, i % 8, i)
        count[k] = count.get(k, 0) + 1
        if k not in best or key > best[k][0]:
            best[k] = (key, i)
    assert latest == {k: (best[k][1], count[k]) for k in best}
    assert latest["hot"][1] == n // 3


@pytest.mark.parametrize("text, valid", [
    ('{"_id":"x","type":"player"}', True), (' {"_id":"x","type":"player"}\n', True),
    ('{"_id":"x","type":"player"} junk', False), ('{"_id":"x","type":"player"}{"_id":"y","type":"player"}', False),
    ('{"_id":"x","type":"player"}, {"a":1}', False), ('{"_id":"x","type":"player"}] junk', False),
    ('{"_id":"x","type":"player"}}', False),
])
def test_exactly_one_json_object(spark, text, valid):
    row = M.with_validation(spark.createDataFrame([(bytearray(text, "utf-8"),)], "value binary")).first()
    assert row.reason == (None if valid else "not_json")


def test_whole_floats_stay_numbers_with_places(spark):
    text = '{"info":{"a":"x"},"stats":{"std":[{"r":1.0,"n":3,"m":1},{"r":2.0,"n":4,"m":2.5}]}}'
    docs = spark.createDataFrame([("a", text)], "_id string, json string")
    found = discover_schema(docs).collect()
    assert {r["column"]: r["type"] for r in found if r.category == "std"} == {"r": "double", "n": "bigint", "m": "double"}
    schemas = typed_schemas(found)
    rows = typed_documents(docs, schemas.pop("info"), schemas).first().stats.std
    assert [(r.r, r.n, r.m) for r in rows] == [(1.0, 3, 1.0), (2.0, 4, 2.5)]


def test_integers_beyond_64_bits_keep_their_digits(spark):
    """They are integers in the report, and text in stored tables."""
    text = '{"info":{"a":"x"},"stats":{"std":[{"n":12345678901234567890123,"m":-5},{"n":7,"m":9223372036854775807}]}}'
    docs = spark.createDataFrame([("a", text)], "_id string, json string")
    assert {r["column"]: r["type"] for r in discover_schema(docs).collect() if r.category == "std"} == {"n": "bigint", "m": "bigint"}
    schemas = typed_schemas(discover_schema(docs, storable=True).collect())
    rows = typed_documents(docs, schemas.pop("info"), schemas).first().stats.std
    assert [(r.n, r.m) for r in rows] == [("12345678901234567890123", -5), ("7", 9223372036854775807)]


@pytest.mark.parametrize("text", ['{"_id":"x","type":"player"},0] x', '{"_id":"x","type":"player"},"1"', "", ","])
def test_text_after_an_object_is_rejected(spark, text):
    row = M.with_validation(spark.createDataFrame([(bytearray(text, "utf-8"),)], "value binary")).first()
    assert row.reason == "not_json"
