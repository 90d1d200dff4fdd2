"""Jobs that write collections and flattened tables out: topics, databases, CSV and bulk
index files. Each returns what it wrote, read back where the sink allows it."""

from __future__ import annotations

import logging
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.text import clean_position, parse_height
from statloom.operators import documents as ops
from statloom.operators import normalize as norm
from statloom.operators.entities import PLAYER_CATEGORIES
from statloom.session import run_folder
from statloom.sinks.files import TopicSink, document_json, message_key, read_csv, write_bulk_index, write_csv
from statloom.sinks.tables import TableStore, derby_store
from statloom.sources.tables import COLLECTIONS, read_collection

logger = logging.getLogger(__name__)

DOCS_TOPIC = "statbase.docs"
EXPORT_TOPIC = "statbase.export"


def _players(spark, data_dir):
    return read_collection(spark, data_dir, "player")


def _local_db(spark: SparkSession, name: str) -> TableStore:
    return derby_store(run_folder(spark, name).rsplit("/", 1)[-1].replace("-", "_"))


# -- topics -----------------------------------------------------------------------------

def publish_documents(spark: SparkSession, data_dir: str, sink: TopicSink | None = None) -> DataFrame:
    """Every stored player document as one JSON message (nulls written) on the crawler topic."""
    sink = sink or TopicSink(root=run_folder(spark, "publish"))
    msgs = _players(spark, data_dir).select(
        "_id", "type", document_json("_id", "type", "info", "stats").alias("value"))
    sink.publish(msgs.withColumn("key", message_key()), DOCS_TOPIC)
    return msgs


def export_chunks(docs: DataFrame, k: int = 10, start_from: int = 0) -> DataFrame:
    """Chunks of k consecutive documents in _id order, as JSON arrays.

    Positions come from ``with_global_position`` (no single-task window); each chunk groups
    at most k documents, so no group grows with the data.
    """
    pos = ops.with_global_position(docs.select("_id", document_json(*docs.columns).alias("json")))
    pos = pos.where(F.col("position") >= start_from).withColumn(
        "chunk_no", F.floor((F.col("position") - start_from) / k).cast("bigint"))
    chunks = pos.groupBy("chunk_no").agg(
        F.sort_array(F.collect_list(F.struct("position", "_id", "json"))).alias("docs"))
    return chunks.select(
        "chunk_no", F.col("docs")[0]["_id"].alias("first_id"), F.element_at("docs", -1)["_id"].alias("last_id"),
        F.size("docs").cast("int").alias("n_docs"),
        F.concat(F.lit("["), F.array_join(F.transform("docs", lambda d: d["json"]), ","), F.lit("]")).alias("value"),
    )


def export_collection_chunks(spark: SparkSession, data_dir: str, collection: str = "player",
                             predicate=None, projection: list[str] | None = None, start_from: int = 0,
                             k: int = 10, sink: TopicSink | None = None) -> DataFrame:
    """Export a collection to the export topic as JSON arrays of k consecutive documents,
    optionally filtered, projected and resumed after ``start_from`` documents."""
    sink = sink or TopicSink(root=run_folder(spark, "export"))
    docs = read_collection(spark, data_dir, collection)
    if predicate is not None:
        docs = ops.filter_documents(docs, predicate)
    docs = ops.project_documents(docs, projection)
    chunks = export_chunks(docs, k, start_from)
    sink.publish(chunks, EXPORT_TOPIC)
    return chunks


# -- databases --------------------------------------------------------------------------

def sink_jdbc_overwrite(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                        table: str = "player_info") -> DataFrame:
    """Replace a database table with the player info table, then read it back."""
    store = store or _local_db(spark, "overwrite")
    store.write(norm.flatten_info(_players(spark, data_dir)), table, mode="overwrite")
    return store.read(spark, table, key="PlayerID")


def sink_jdbc_create(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                     table: str = "player_info") -> DataFrame:
    """Create a table from the player info rows; a second create fails and changes nothing."""
    store = store or _local_db(spark, "create")
    info = norm.flatten_info(_players(spark, data_dir))
    if not store.create(info, table):
        raise RuntimeError(f"table {table} already exists")
    if store.create(info, table):
        raise RuntimeError(f"table {table} was created twice")
    return store.read(spark, table, key="PlayerID")


def write_category_tables(docs: DataFrame, store: TableStore, template: str = "player_{category}",
                          categories: list[str] | None = None, key: str = "PlayerID",
                          name: str | None = "PlayerName", failed: dict[str, str] | None = None) -> list[str]:
    """One distributed write per non-empty category; returns the table names written.

    A write that fails stops the job, unless ``failed`` is given: it then gets the table's name and
    error, and the other categories are still written.
    """
    written = []
    for c in norm.non_empty_categories(docs, categories):
        table = template.format(category=c)
        try:
            store.write(norm.unnest_stats(docs, c, key=key, name=name), table)
        except (PySparkException, Py4JJavaError) as error:
            if failed is None:
                raise
            failed[table] = str(error)
        else:
            written.append(table)
    return written


def table_report(spark: SparkSession, store: TableStore, tables: list[str], with_columns: bool = False) -> DataFrame:
    """Row count (and column count) of each written table, read back from the store."""
    parts = []
    for t in tables:
        df = store.read(spark, t)
        row = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table"), "rows")
        if with_columns:
            row = row.withColumn("columns", F.lit(len(df.columns)).cast("int"))
        parts.append(row)
    if not parts:
        schema = "table STRING, rows BIGINT" + (", columns INT" if with_columns else "")
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, parts)


def sink_per_category(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                      template: str = "player_{category}") -> DataFrame:
    """Each non-empty player stats category written to its own table named by ``template``."""
    store = store or TableStore(root=run_folder(spark, "per-category"))
    tables = write_category_tables(_players(spark, data_dir), store, template, PLAYER_CATEGORIES)
    return table_report(spark, store, tables, with_columns=True)


def normalize_player_tables(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """The whole player collection flattened into player_info and player_<category> tables.

    Every document has its row, also without ``_id``. A category that can't be written doesn't stop the
    others: it is logged and listed with its error in the table ``failed_tables``. A table left
    from an earlier run whose category has no rows any more is emptied.
    """
    store = store or TableStore(root=run_folder(spark, "player-tables"))
    docs = _players(spark, data_dir)
    store.write(norm.flatten_info(docs), "player_info")
    failed: dict[str, str] = {}
    tables = write_category_tables(docs, store, "player_{category}", PLAYER_CATEGORIES, failed=failed)
    for table, error in failed.items():
        logger.error("table %s was not written: %s", table, error)
    if failed or store.exists(spark, "failed_tables"):
        store.write(spark.createDataFrame(list(failed.items()), "table string, error string"), "failed_tables")
    for category in PLAYER_CATEGORIES:
        table = f"player_{category}"
        if table not in tables and table not in failed and store.exists(spark, table):
            store.write(norm.unnest_stats(docs, category, key="PlayerID", name="PlayerName").limit(0), table)
    return table_report(spark, store, ["player_info", *tables])


def normalize_all_entities(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """All three collections flattened into info.<type> and <type>_stats.<category> tables."""
    store = store or TableStore(root=run_folder(spark, "entity-tables"))
    tables = []
    for entity in COLLECTIONS:
        docs = read_collection(spark, data_dir, entity)
        store.write(norm.flatten_info(docs, key="id"), f"info.{entity}")
        tables.append(f"info.{entity}")
        tables += write_category_tables(docs, store, f"{entity}_stats.{{category}}", key="id", name=None)
    return table_report(spark, store, tables)


def copy_collection(spark: SparkSession, data_dir: str, collection: str = "league",
                    store: TableStore | None = None) -> DataFrame:
    """Copy a collection to a new database table, nested fields as JSON text."""
    store = store or _local_db(spark, "copy")
    docs = read_collection(spark, data_dir, collection)
    as_json = {"ignoreNullFields": "false"}
    flat = docs.select("_id", "type", F.to_json("info", as_json).alias("info"), F.to_json("stats", as_json).alias("stats"))
    table = f"{collection}_docs"
    if not store.create(flat, table):
        raise RuntimeError(f"table {table} already exists")
    return store.read(spark, table, key="_id")


# -- files ------------------------------------------------------------------------------

def sink_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The player info table as CSV with a header row, read back exactly."""
    path = path or f"{run_folder(spark, 'csv')}/player_info"
    info = norm.flatten_info(_players(spark, data_dir))
    write_csv(info, path)
    return read_csv(spark, path, info.schema)


def clean_player_info_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The player info table with cleaned Position and integer Height, exported as CSV."""
    path = path or f"{run_folder(spark, 'clean-csv')}/player_info"
    info = norm.flatten_info(_players(spark, data_dir)).withColumns({
        "Position": clean_position("Position"), "Height": parse_height("Height")})
    write_csv(info, path)
    return read_csv(spark, path, info.schema)


def export_search_index(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Documents of all three collections as bulk index requests, one index per type."""
    path = path or f"{run_folder(spark, 'bulk')}/requests"
    parts = [
        read_collection(spark, data_dir, e).select(
            F.col("type").alias("index"), "_id", document_json("info", "stats").alias("source"))
        for e in COLLECTIONS
    ]
    docs = reduce(DataFrame.unionByName, parts)
    write_bulk_index(docs, path)
    return docs
