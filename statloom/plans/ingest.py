"""End to end: the crawler topic applied to the stored player collection, then flattened."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from statloom.operators import messages as M
from statloom.operators import schema as S
from statloom.operators.entities import PLAYER_CATEGORIES, PLAYER_INFO_FIELDS
from statloom.plans.export import table_report, write_category_tables
from statloom.operators import normalize as norm
from statloom.session import run_folder
from statloom.sinks.tables import TableStore
from statloom.sources.tables import read_collection, read_table
from statloom.streaming.collections import message_rows, resolve, snapshot_rows

_INFO_SCHEMA = StructType([StructField(f, StringType(), True) for f in PLAYER_INFO_FIELDS])


def updated_collection(spark: SparkSession, data_dir: str, entity: str, out: str) -> DataFrame:
    """The stored collection with the topic applied (last valid version per _id replaces the
    document whole), written under ``out`` in open form and read back. Bad records are
    quarantined under ``out/quarantine``."""
    checked = M.checked_records(read_table(spark, data_dir, "doc_messages")).persist()
    try:
        accepted, rejected = M.split_checked(checked)
        rejected.select(*M.RECORD_KEY, "timestamp", "reason", "value").write.mode("overwrite").parquet(
            f"{out}/quarantine")
        rows = snapshot_rows(read_collection(spark, data_dir, entity), entity).unionByName(
            message_rows(accepted.where(F.col("type") == entity)))
        resolve(rows).write.mode("overwrite").parquet(f"{out}/collection_{entity}")
    finally:
        checked.unpersist()
    return spark.read.parquet(f"{out}/collection_{entity}")


def typed_players(docs: DataFrame) -> DataFrame:
    """Open-form player documents (JSON text) in typed form, with the schema discovered from
    them: info as nine strings, each category an array of typed rows (null when absent)."""
    found = S.typed_schemas(S.discover_schema(docs, "json", storable=True).where(F.col("category") != "info").collect())
    no_rows = StructType([StructField("Season", StringType())])
    typed = S.typed_documents(docs, _INFO_SCHEMA, {c: found.get(c, no_rows) for c in PLAYER_CATEGORIES})
    return typed.select("_id", F.lit("player").alias("type"), "info", "stats")


def normalize_after_ingest(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                           out: str | None = None) -> DataFrame:
    """Apply the crawler topic to the player collection, write the updated collection, and
    flatten it into player_info and player_<category> tables."""
    out = out or run_folder(spark, "after-ingest")
    store = store or TableStore(root=f"{out}/tables")
    docs = updated_collection(spark, data_dir, "player", out)
    typed_players(docs).write.mode("overwrite").parquet(f"{out}/player_docs")
    typed = spark.read.parquet(f"{out}/player_docs")
    store.write(norm.flatten_info(typed), "player_info")
    tables = ["player_info"] + write_category_tables(typed, store, "player_{category}", PLAYER_CATEGORIES)
    return table_report(spark, store, tables)
