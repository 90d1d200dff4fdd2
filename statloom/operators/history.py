"""Versions of values over time: runs of equal neighbours turned into intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statloom.session import ensure_checkpoint_dir


def versions(rows: DataFrame, key: str, value: str, order: list[str]) -> DataFrame:
    """(``key``, version, valid_from, valid_to, records, ``value``) for each run of rows with equal values.

    Rows of a key are ordered by ``order``, whose first column is the time. Null equals null. A value that returns after another one
    starts a new version. ``valid_to`` is the start of the next version, null for the last.

    The rows are range-sorted by key and order, so a key with very many is split over tasks. Each task finds the runs
    in its part, and a small table of the parts' first and last values tells which runs go on across a border.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    dealt = rows.select(key, value, *order).repartitionByRange(key, *order).withColumn("part", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy(key, "part").orderBy(*order)
    starts = ~F.col(value).eqNullSafe(F.lag(value).over(within)) | (F.row_number().over(within) == 1)
    runs = dealt.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(within)).groupBy(key, "part", "run").agg(
        F.min(order[0]).alias("valid_from"), F.count(F.lit(1)).alias("records"), F.first(value).alias(value))
    parts = runs.groupBy(key, "part").agg(F.count(F.lit(1)).alias("runs"), F.min_by(value, "run").alias("first"), F.max_by(value, "run").alias("last"))
    by_part = Window.partitionBy(key).orderBy("part")
    goes_on = F.col("first").eqNullSafe(F.lag("last").over(by_part)) & (F.row_number().over(by_part) > 1)
    parts = parts.withColumn("shared", goes_on.cast("int"))
    before = F.coalesce(F.sum(F.col("runs") - F.col("shared")).over(by_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(key, "part", (before - F.col("shared")).alias("before"))
    found = runs.join(parts, [key, "part"]).groupBy(key, (F.col("before") + F.col("run")).alias("version")).agg(
        F.min("valid_from").alias("valid_from"), F.sum("records").alias("records"), F.first(value).alias(value))
    following = found.select(key, (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return found.join(following, [key, "version"], "left").select(key, "version", "valid_from", "valid_to", "records", value)
