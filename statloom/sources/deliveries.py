"""Collections delivered as files in any format that Spark reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

#: Options that keep text as it is written, where a format would guess types from it, such as a number for an id '00712345'.
KEEP_TEXT = {"csv": {"inferSchema": "false"}, "xml": {"inferSchema": "false"}}


def read_delivery(spark: SparkSession, path: str, file_format: str, options: dict[str, str] | None = None) -> DataFrame:
    """Read a delivery with the caller's format and options. The schema comes from all of its files, so a
    field that a single document has is kept."""
    merged = {"mergeSchema": "true"} if file_format in ("parquet", "orc") else {"samplingRatio": "1.0"}
    return spark.read.format(file_format).options(**merged | KEEP_TEXT.get(file_format, {}) | (options or {})).load(path)


def _type_at(kind: DataType, path: list[str]) -> DataType | None:
    for name in path:
        if not isinstance(kind, StructType) or name not in kind.names:
            return None
        kind = kind[name].dataType
    return kind


def stats_rows(docs: DataFrame, category: str, fields: dict[str, str]) -> DataFrame:
    """PlayerID, PlayerName and the ``fields`` (name to type) of every element of a stats category.

    Fields that no document of the delivery has are null. A single element may come without its array.
    """
    elements = _type_at(docs.schema, ["stats", category])
    if elements is None:
        return docs.sparkSession.createDataFrame([], ", ".join(["PlayerID string, PlayerName string", *(f"{n} {t}" for n, t in fields.items())]))
    name = F.col("info.ShortName") if _type_at(docs.schema, ["info", "ShortName"]) else F.lit(None)
    array = F.col(f"stats.{category}")
    if not isinstance(elements, ArrayType):
        array, elements = F.when(array.isNotNull(), F.array(array)), ArrayType(elements)
    present = elements.elementType.names if isinstance(elements.elementType, StructType) else []
    rows = docs.select(F.col("_id").cast("string").alias("PlayerID"), name.cast("string").alias("PlayerName"), F.explode(array).alias("e"))
    values = [(F.col("e").getField(n) if n in present else F.lit(None)).cast(t).alias(n) for n, t in fields.items()]
    return rows.select("PlayerID", "PlayerName", *values)
