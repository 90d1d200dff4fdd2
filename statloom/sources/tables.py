"""Reading the stored tables of a crawl from one folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Deal rows out evenly if a table comes in fewer splits than the cluster has cores, as small ones do.

    For jobs whose work per row costs far more than moving it. Larger tables stay as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


COLLECTIONS = {"player": "player_docs", "club": "club_docs", "league": "league_docs"}


def read_collection(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Read the stored collection of one entity type (player, club or league)."""
    return read_table(spark, data_dir, COLLECTIONS[entity])
