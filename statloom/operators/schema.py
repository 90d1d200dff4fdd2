"""Discovering the schema of JSON documents, and turning them into typed rows.

Stats columns are named by page headers, so the typed form of a collection is found from the
data: one pass collects every (category, column) with its first position and widest JSON type,
which is a handful of rows however large the collection is. Documents are then typed with
``from_json`` against that schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

_INT_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _is_integer(kind: Column) -> Column:
    return kind.isin(*_INT_KINDS) | kind.rlike(r"^DECIMAL\([0-9]+,0\)$")


def _is_number(kind: Column) -> Column:
    return _is_integer(kind) | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")


def column_entries(docs: DataFrame, text_col: str = "json") -> DataFrame:
    """One row per key occurrence: category ('info' or a stats category), pos, key, kind.

    Only objects count: the info object and the object elements of stats arrays. Each object
    is parsed once into a map, then its keys are exploded in written order.
    """
    text = F.col(text_col)
    info = docs.select(F.lit("info").alias("category"), F.get_json_object(text, "$.info").alias("obj"))
    cats = docs.select(F.explode(F.from_json(F.get_json_object(text, "$.stats"), "map<string,string>"))
                       .alias("category", "arr"))
    elems = cats.select("category", F.explode(F.from_json("arr", "array<string>")).alias("obj"))
    objs = info.unionByName(elems).select(
        "category", "obj", F.try_variant_get(F.try_parse_json("obj"), "$", "map<string,variant>").alias("vals"),
        F.from_json("obj", "map<string,string>").alias("written"))
    keyed = objs.where(F.col("vals").isNotNull()).select(
        "category", "vals", "written", F.posexplode(F.json_object_keys("obj")).alias("pos", "key"))
    kind = F.schema_of_variant(F.element_at("vals", F.col("key")))
    # 1.0 parses to a decimal without places; only its text tells it from 1.
    written = F.try_element_at("written", F.col("key"))
    whole = written.rlike("^-?[0-9]+$")
    number = _is_number(kind)
    return keyed.select("category", "pos", "key", F.when(_is_integer(kind) & ~whole, F.lit("DOUBLE")).otherwise(kind).alias("kind"),
                        (number & whole & written.try_cast("bigint").isNull()).alias("wide"))


def discover_schema(docs: DataFrame, text_col: str = "json", storable: bool = False) -> DataFrame:
    """Per (category, column): the smallest position and the widest type of its values.

    'bigint' when every non-null value is a JSON integer, 'double' when all are numbers and one
    is not an integer, 'string' otherwise (also when all are null). With ``storable``, columns with an integer
    beyond 64 bits are 'string' too, as no other type keeps its digits.
    """
    e = column_entries(docs, text_col)
    non_null = F.col("kind").isNotNull() & (F.col("kind") != "VOID")
    agg = e.groupBy("category", F.col("key").alias("column")).agg(
        F.min("pos").cast("int").alias("position"),
        F.count_if(non_null).alias("n"),
        F.count_if(non_null & ~_is_integer(F.col("kind"))).alias("non_int"),
        F.count_if(non_null & ~_is_number(F.col("kind"))).alias("non_num"),
        F.count_if("wide").alias("wide"),
    )
    typ = (
        F.when((F.col("n") == 0) | (F.lit(storable) & (F.col("wide") > 0)), F.lit("string"))
        .when(F.col("non_int") == 0, F.lit("bigint"))
        .when(F.col("non_num") == 0, F.lit("double"))
        .otherwise(F.lit("string"))
    )
    return agg.select("category", "column", "position", typ.alias("type"))


def typed_schemas(schema_rows: list) -> dict[str, StructType]:
    """Row schemas per category from collected ``discover_schema`` rows (a few hundred rows)."""
    from pyspark.sql.types import DoubleType, LongType, StringType

    types = {"bigint": LongType(), "double": DoubleType(), "string": StringType()}
    out: dict[str, list] = {}
    for r in sorted(schema_rows, key=lambda r: (r["category"], r["position"], r["column"])):
        out.setdefault(r["category"], []).append(StructField(r["column"], types[r["type"]], True))
    return {c: StructType(fs) for c, fs in out.items()}


def typed_documents(docs: DataFrame, info: StructType, categories: dict[str, StructType], text_col: str = "json") -> DataFrame:
    """(_id, info, stats) of JSON documents, each parsed once; absent fields and categories are null."""
    stats = StructType([StructField(c, ArrayType(row)) for c, row in categories.items()])
    whole = StructType([StructField("info", info), StructField("stats", stats)])
    return docs.select("_id", F.from_json(text_col, whole).alias("_d")).select("_id", "_d.info", "_d.stats")
