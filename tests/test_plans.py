"""Physical plans: flattening needs no shuffle and reads only what it uses; column functions
and message parsing stay on the JVM."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir
from statloom.operators import normalize as norm
from statloom.plans import documents


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_unnest_has_no_exchange_and_prunes_columns(spark):
    docs = documents.players(spark, data_dir("sf0.001"))
    p = plan(norm.unnest_stats(docs, "shooting"))
    assert "Exchange" not in p and "Python" not in p
    scan = [line for line in p.splitlines() if "FileScan" in line][0]
    assert "shooting" in scan and "passing" not in scan and "Position" not in scan


def test_flatten_info_has_no_exchange(spark):
    p = plan(documents.flatten_info(spark, data_dir("sf0.001")))
    assert "Exchange" not in p and "Python" not in p


def test_filters_reach_the_scan(spark):
    df = documents.players(spark, data_dir("sf0.001")).where(F.col("type") == "player").select("_id")
    scan = [line for line in plan(df).splitlines() if "FileScan" in line][0]
    assert "PushedFilters: [IsNotNull(type), EqualTo(type,player)]" in scan
