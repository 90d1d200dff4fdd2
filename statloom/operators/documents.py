"""Selecting, counting, ordering and chunking stored documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.session import ensure_checkpoint_dir

_LOW33 = (1 << 33) - 1


def filter_documents(docs: DataFrame, predicate: Column | str) -> DataFrame:
    """Documents for which the predicate is true; null or false leaves them out."""
    pred = F.expr(predicate) if isinstance(predicate, str) else predicate
    return docs.where(F.coalesce(pred, F.lit(False)))


def project_documents(docs: DataFrame, fields: list[str] | None = None, keep_id: bool = True) -> DataFrame:
    """Select fields; ``_id`` stays first unless ``keep_id`` is false. None keeps all fields."""
    if fields is None:
        out = docs if keep_id else docs.drop("_id")
        return out
    cols = [f for f in fields if f != "_id"]
    return docs.select(*((["_id"] if keep_id else []) + cols))


def count_documents(docs: DataFrame, predicate: Column | str | None = None) -> DataFrame:
    """Number of documents matching the predicate (all when None), as one row ``n``."""
    if predicate is None:
        return docs.agg(F.count(F.lit(1)).alias("n"))
    pred = F.expr(predicate) if isinstance(predicate, str) else predicate
    return docs.agg(F.count_if(F.coalesce(pred, F.lit(False))).alias("n"))


def with_global_position(df: DataFrame, order_col: str = "_id", name: str = "position",
                         partitions: int | None = None) -> DataFrame:
    """Number rows 0, 1, ... in ``order_col`` order without pulling them into one task.

    The rows are range-partitioned on the order column and sorted within each partition, then
    written once to the shared checkpoint folder so the layout is fixed. Each row's position is
    its place inside its partition plus the counts of all earlier partitions; only the per-
    partition counts (one row per partition) are combined, then broadcast back.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = partitions or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    laid_out = df.repartitionByRange(n, F.col(order_col)).sortWithinPartitions(order_col).checkpoint()
    tagged = laid_out.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit(_LOW33))
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_start"))
    return (
        tagged.join(F.broadcast(starts), "_part")
        .withColumn(name, (F.col("_start") + F.col("_local")).cast("bigint"))
        .drop("_mid", "_part", "_local", "_start")
    )


def limit_documents(docs: DataFrame, n: int = 20, order_col: str = "_id") -> DataFrame:
    """The first ``n`` documents in ``order_col`` order (a top-k: each task keeps at most n)."""
    return docs.orderBy(order_col).limit(n)


def offset_documents(docs: DataFrame, n: int = 0, order_col: str = "_id") -> DataFrame:
    """Documents whose 0-based position in ``order_col`` order is at least ``n``."""
    return with_global_position(docs, order_col).where(F.col("position") >= n)


def chunk_documents(docs: DataFrame, k: int = 10, order_col: str = "_id") -> DataFrame:
    """Chunk number (position div k) and place in chunk (position mod k) for each document."""
    pos = with_global_position(docs, order_col)
    return pos.withColumn("chunk_no", F.floor(F.col("position") / k).cast("bigint")).withColumn(
        "pos_in_chunk", (F.col("position") % k).cast("int")
    )
