"""Deliveries in several formats, crawl lists, refreshed collections and database synchronisation."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from statloom.operators import normalize as norm
from statloom.sources.deliveries import read_delivery, stats_rows

FIELDS = {"Season": "string", "Squad": "string", "Min": "string", "Gls": "bigint", "xG": "double"}


def scratch():
    return tempfile.mkdtemp(prefix="statloom-test-", dir="/tmp")


@pytest.mark.parametrize("file_format,options", [("json", {}), ("json", {"compression": "gzip"}), ("parquet", {}), ("orc", {}), ("xml", {"rowTag": "player"})])
def test_rows_are_the_same_whatever_the_format(spark, file_format, options):
    """Made-up players: ids that look like numbers, a field that only one document has, one without stats."""
    schema = "_id string, info struct<ShortName: string>, stats struct<std: array<struct<Season: string, Squad: string, Min: string, Gls: bigint, xG: double>>>"
    rows = [("00712345", ("12345e67",), ([("2020", "001e5", "1,234", 3, 0.5), ("2021", "77", None, None, None)],)),
            ("2", ("B",), ([("2020", "x", "90", 1, 2.0)],)), ("3", ("C",), None), ("4", None, ([("2019", "0x1", "5", 2, None)],))]
    docs = spark.createDataFrame(rows, schema)
    path = f"{scratch()}/players"
    docs.repartition(4).write.format(file_format).options(**options).save(path)
    got = stats_rows(read_delivery(spark, path, file_format, options), "std", FIELDS).collect()
    want = norm.unnest_stats(docs, "std").select("PlayerID", "PlayerName", *FIELDS).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)


def test_a_delivery_without_the_category_has_no_rows(spark):
    path = f"{scratch()}/players"
    os.makedirs(path)
    with open(f"{path}/a.json", "w") as file:
        file.write('{"_id": "a"}\n')
    assert stats_rows(read_delivery(spark, path, "json"), "std", FIELDS).collect() == []
