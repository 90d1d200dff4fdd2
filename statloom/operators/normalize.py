"""Flattening documents into an info table and one table per stats category."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from statloom.operators.entities import PLAYER_CATEGORIES


def flatten_info(docs: DataFrame, key: str = "PlayerID") -> DataFrame:
    """One row per document: the info fields in stored order, then ``key`` = _id.

    A null info gives a row of nulls that still carries its key. No shuffle.
    """
    return docs.select("info.*", F.col("_id").alias(key))


def unnest_stats(
    docs: DataFrame,
    category: str,
    key: str = "PlayerID",
    name: str | None = "PlayerName",
    name_field: str = "ShortName",
) -> DataFrame:
    """One row per element of ``stats.<category>``: its fields, then the key and name columns.

    Null or empty arrays give no rows; repeated elements give repeated rows. A narrow
    ``inline`` generator, so no shuffle and only the key, name and category are read.
    """
    cols = [F.inline(F.col("stats").getField(category)), F.col("_id").alias(key)]
    if name:
        cols.append(F.col("info").getField(name_field).alias(name))
    return docs.select(*cols)


def safe_name(name: str) -> str:
    """A plain column name: symbols become '_' and a leading digit gets an 'n' in front."""
    out = re.sub(r"[^0-9A-Za-z_]", "_", name)
    return "n" + out if out[:1].isdigit() else out


def with_safe_names(df: DataFrame) -> DataFrame:
    return df.toDF(*[safe_name(c) for c in df.columns])


def category_names(docs: DataFrame) -> list[str]:
    """The stats categories of a typed collection that hold arrays of rows."""
    stats = docs.schema["stats"].dataType
    return [
        f.name for f in stats.fields
        if isinstance(f.dataType, ArrayType) and isinstance(f.dataType.elementType, StructType)
    ]


def category_counts(docs: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """Per category: documents with at least one element, total elements, and kept.

    One aggregation pass over all categories (partial aggregation, one small shuffle).
    """
    categories = categories or category_names(docs)
    aggs = []
    for c in categories:
        arr = F.col("stats").getField(c)
        n = F.coalesce(F.when(arr.isNotNull(), F.size(arr)), F.lit(0))
        aggs += [F.count_if(n > 0).alias(f"d_{c}"), F.sum(n).cast("bigint").alias(f"r_{c}")]
    wide = docs.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("category"),
            F.col(f"d_{c}").alias("documents"),
            F.coalesce(F.col(f"r_{c}"), F.lit(0).cast("bigint")).alias("rows"),
        )
        for c in categories
    ])
    return wide.select(F.inline(rows)).withColumn("kept", F.col("documents") > 0)


def non_empty_categories(docs: DataFrame, categories: list[str] | None = None) -> list[str]:
    """Names of the categories with at least one element anywhere (a tiny collect)."""
    counts = category_counts(docs, categories).where("kept").select("category").collect()
    kept = {r["category"] for r in counts}
    return [c for c in (categories or category_names(docs)) if c in kept]


def skip_empty_categories(docs: DataFrame) -> DataFrame:
    return category_counts(docs, PLAYER_CATEGORIES)


def map_string_columns(df: DataFrame, fn) -> DataFrame:
    """Apply ``fn`` (Column -> Column, or a pandas UDF) to every STRING column; others stay."""
    from pyspark.sql.types import StringType

    changed = {f.name: fn(F.col(f"`{f.name}`")) for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.withColumns(changed)


def key_violations(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Key values that occur more than once in ``df``: one row per value with its count."""
    return (
        df.groupBy(*keys).count().where("count > 1")
        .select(F.lit(table).alias("table"), *[F.col(k) for k in keys], F.col("count").alias("n"))
    )
