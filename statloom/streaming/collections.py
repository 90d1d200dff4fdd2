"""Keeping document collections current from the message topic.

A collection store is a folder with a base snapshot and one delta folder per micro-batch, all
partitioned by collection (one folder per type). A batch writes only its own records, so its
cost does not grow with the collection, and writing a batch again (a replay after a restart)
overwrites the same delta folder instead of appending twice. The current collection is the
base plus all deltas, resolved per key by arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators import messages as M
from statloom.session import path_exists
from statloom.sinks.files import document_json

STORED = ["collection", "_id", "source", "partition", "offset", "timestamp", "json"]


def snapshot_rows(docs: DataFrame, collection: str) -> DataFrame:
    """Stored documents of one collection in the store's row form."""
    return docs.select(
        F.lit(collection).alias("collection"), "_id", F.lit("snapshot").alias("source"),
        F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"),
        document_json("_id", "type", "info", "stats").alias("json"),
    )


def message_rows(valid: DataFrame) -> DataFrame:
    """Valid topic records (see ``messages.split_records``) in the store's row form."""
    return valid.select(
        F.col("type").alias("collection"), "_id", F.lit("message").alias("source"), "partition", "offset",
        "timestamp", F.col("value").cast("string").alias("json"),
    )


def resolve(rows: DataFrame) -> DataFrame:
    """One row per (collection, _id): any message beats the snapshot, and among messages the
    last by (timestamp, partition, offset) wins. Redelivered copies tie and change nothing.

    ``max_by`` with partial aggregation, so a hot key is reduced before the shuffle.
    """
    rank = F.struct(
        (F.col("source") == "message").cast("int").alias("m"), "timestamp", "partition", "offset")
    return rows.groupBy("collection", "_id").agg(
        F.max_by(F.struct(*[c for c in STORED if c not in ("collection", "_id")]), rank).alias("w")
    ).select("collection", "_id", "w.*")


class CollectionStore:
    """Base snapshot plus per-batch deltas under one folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @property
    def base_path(self) -> str:
        return f"{self.root}/base"

    def delta_path(self, batch_id: int) -> str:
        return f"{self.root}/deltas/batch={batch_id}"

    def quarantine_path(self, batch_id: int) -> str:
        return f"{self.root}/quarantine/batch={batch_id}"

    def write_base(self, rows: DataFrame) -> None:
        rows.select(*STORED).write.mode("overwrite").partitionBy("collection").parquet(self.base_path)

    def apply_batch(self, records: DataFrame, batch_id: int) -> None:
        """Quarantine the batch's bad records and write its latest valid version per key."""
        checked = M.checked_records(records)
        checked = checked.persist()
        try:
            checked.where(F.col("reason").isNotNull()).select(
                *M.RECORD_KEY, "timestamp", "reason", "value"
            ).write.mode("overwrite").parquet(self.quarantine_path(batch_id))
            latest = resolve(message_rows(checked.where(F.col("reason").isNull())))
            latest.write.mode("overwrite").partitionBy("collection").parquet(self.delta_path(batch_id))
        finally:
            checked.unpersist()

    def _all_rows(self, spark: SparkSession) -> DataFrame:
        base = spark.read.parquet(self.base_path).select(*STORED)
        if not path_exists(spark, f"{self.root}/deltas"):  # no batch yet; a delta that can't be read is an error
            return base
        deltas = spark.read.option("basePath", f"{self.root}/deltas").parquet(f"{self.root}/deltas/batch=*")
        return base.unionByName(deltas.select(*STORED))

    def current(self, spark: SparkSession) -> DataFrame:
        """The stored documents now: base and deltas resolved per key."""
        return resolve(self._all_rows(spark))

    def quarantined(self, spark: SparkSession) -> DataFrame:
        return spark.read.option("basePath", f"{self.root}/quarantine").parquet(f"{self.root}/quarantine/batch=*")
