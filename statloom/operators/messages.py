"""Topic records: decoding, validation, and keeping the latest version of each document.

A record is ``(topic, partition, offset, timestamp, value)`` with a UTF-8 JSON value. JSON is
parsed on the JVM with ``try_parse_json`` into a variant, so nothing is inferred up front and a
bad record never stops a job: it gets a reason instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Topic the crawler publishes single documents to.
DOCS_TOPIC = "statbase.docs"
# Topic collection exports publish JSON arrays of documents to.
EXPORT_TOPIC = "statbase.export"
# Document types, each stored in its own collection.
DOC_TYPES = ["player", "club", "league"]

RECORD_KEY = ["topic", "partition", "offset"]
ORDER = ["timestamp", "partition", "offset"]


def distinct_records(records: DataFrame) -> DataFrame:
    """Drop redelivered copies: records equal in topic, partition and offset are one record.

    A grouped first-row pick with map-side partial aggregation, so a record redelivered very
    many times is reduced before the shuffle.
    """
    return records.dropDuplicates(RECORD_KEY)


def computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Adds ``name``, evaluated once per row.

    The optimizer copies an expression into every place that names it. A generator stands in the way of that;
    this one always yields one row.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def with_json(records: DataFrame, name: str = "json") -> DataFrame:
    """Adds ``name``, a variant array that starts with the record's JSON value; null unless the record is
    valid UTF-8 and holds exactly one value. Each record is parsed once.

    The parser stops after the first value, whatever follows. So the text is parsed as an array's first element, with its own
    hash as the second: it is only found there if the text is one value.
    """
    text = F.col("value").cast("string")
    mark = F.xxhash64(text).cast("string")
    df = computed(records, name, F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]'))))
    whole = F.is_valid_utf8(text) & (F.try_variant_get(name, "$[1]", "string") == mark)
    return df.withColumn(name, F.when(whole, F.col(name)))


def string_at(v: Column, path: str) -> Column:
    """What a variant holds at a path, only when it is a JSON string."""
    raw = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(raw) == "STRING", F.try_variant_get(v, path, "string"))


def is_object(v: Column) -> Column:
    """True when a variant holds a JSON object (a shallow cast, not a walk of the document)."""
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def starts_with_json(text: Column, char: str) -> Column:
    """True when JSON text begins (after JSON white space) with ``char``: '{' or '['."""
    return F.coalesce(text.rlike("^[ \\t\\n\\r]*\\" + char), F.lit(False))


def with_validation(records: DataFrame) -> DataFrame:
    """Adds ``doc`` (variant), ``_id``, ``type`` and ``reason`` (null for a valid record).

    Valid: one JSON object whose _id is a non-empty string and whose type is one of the
    document types. The reason is the first failing check: 'not_json', 'missing_id' or
    'missing_type'.
    """
    df = with_json(records, "_json")
    v = F.col("_json")
    obj = v.isNotNull() & starts_with_json(F.col("value").cast("string"), "{")
    df = df.withColumns({
        "doc": F.when(obj, F.try_variant_get(v, "$[0]", "variant")),
        "_id": F.when(obj, string_at(v, "$[0]._id")), "type": F.when(obj, string_at(v, "$[0].type")), "_json": obj})
    reason = (
        F.when(~F.col("_json"), F.lit("not_json"))
        .when(F.col("_id").isNull() | (F.col("_id") == ""), F.lit("missing_id"))
        .when(~F.coalesce(F.col("type").isin(*DOC_TYPES), F.lit(False)), F.lit("missing_type"))
    )
    return df.withColumn("reason", reason).drop("_json")


def docs_topic(records: DataFrame) -> DataFrame:
    return records.where(F.col("topic") == DOCS_TOPIC)


def checked_records(records: DataFrame, with_value: bool = True) -> DataFrame:
    """Crawler-topic records with _id, type and reason, copies counted once.

    Records are checked before copies are dropped. Without their ``value``, only keys are shuffled for that.
    """
    checked = with_validation(docs_topic(records)).drop("doc")
    return distinct_records(checked if with_value else checked.drop("value"))


def split_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) records of the crawler topic, copies counted once."""
    return split_checked(checked_records(records))


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    return checked.where(F.col("reason").isNull()), checked.where(F.col("reason").isNotNull())


def valid_documents(records: DataFrame, with_value: bool = True) -> DataFrame:
    """Valid crawler-topic records with _id and type, copies counted once."""
    return split_checked(checked_records(records, with_value))[0]


def order_key() -> Column:
    """Arrival order of records: producer timestamp, then partition, then offset."""
    return F.struct(*[F.col(c) for c in ORDER])


def latest_versions(valid: DataFrame, keys=("type", "_id")) -> DataFrame:
    """The last valid record per key, whole, plus the number of distinct versions.

    ``max_by`` over the arrival order with partial aggregation: a key carrying a large share
    of all records is reduced on the map side, never gathered into one task.
    """
    cols = [c for c in valid.columns if c not in keys]
    return valid.groupBy(*keys).agg(
        F.max_by(F.struct(*cols), order_key()).alias("w"), F.count(F.lit(1)).alias("n_versions")
    ).select(*keys, "w.*", "n_versions")


def first_versions(valid: DataFrame, keys=("type", "_id")) -> DataFrame:
    """The first valid record per key, whole."""
    cols = [c for c in valid.columns if c not in keys]
    return valid.groupBy(*keys).agg(F.min_by(F.struct(*cols), order_key()).alias("w")).select(*keys, "w.*")


def decode_items(records: DataFrame) -> DataFrame:
    """One row per JSON object in each distinct record: exports' arrays are expanded.

    Columns: topic, partition, offset, pos, ok, _id, type, info_fields, stats_arrays.
    """
    df = with_json(records, "v")
    is_array = F.col("v").isNotNull() & starts_with_json(F.col("value").cast("string"), "[")
    items = F.when(is_array, F.try_variant_get("v", "$[0]", "array<variant>")).otherwise(
        F.array(F.try_variant_get("v", "$[0]", "variant")))
    df = df.select(*RECORD_KEY, F.posexplode(items).alias("pos", "item"))
    item = F.col("item")
    ok = is_object(item)
    info = F.try_variant_get(item, "$.info", "variant")
    stats = F.try_variant_get(item, "$.stats", "variant")
    arrays = F.map_filter(F.try_variant_get(stats, "$", "map<string,variant>"),
                          lambda k, v: F.coalesce(F.schema_of_variant(v).startswith("ARRAY"), F.lit(False)))
    return df.select(
        *RECORD_KEY, F.col("pos").cast("int").alias("pos"), ok.alias("ok"),
        F.when(ok, string_at(item, "$._id")).alias("_id"), F.when(ok, string_at(item, "$.type")).alias("type"),
        F.when(is_object(info), F.size(F.try_variant_get(info, "$", "map<string,variant>"))).cast("int").alias("info_fields"),
        F.when(is_object(stats), F.size(arrays)).cast("int").alias("stats_arrays"),
    ).dropDuplicates([*RECORD_KEY, "pos"])


def offset_report(records: DataFrame, bucket_size: int = 1 << 16) -> DataFrame:
    """Per topic partition: rows, distinct offsets, copies, offset range, gaps, and records
    whose timestamp is earlier than the latest timestamp at a smaller offset.

    The running maximum is computed in offset buckets of bounded size (each bucket one
    window task) and the maxima of earlier buckets are carried over from a small per-bucket
    table, so a partition holding a large share of the log is still split across tasks.
    """
    part = ["topic", "partition"]
    # one row per distinct record: its copies and timestamp (one shuffle of the raw log)
    recs = records.groupBy(*part, "offset").agg(F.count(F.lit(1)).alias("copies"),
                                                  F.max("timestamp").alias("timestamp"))
    recs = recs.withColumn("bucket", F.floor(F.col("offset") / bucket_size))
    w_in = Window.partitionBy(*part, "bucket").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    recs = recs.withColumn("prev_in", F.max("timestamp").over(w_in))
    bucket_max = recs.groupBy(*part, "bucket").agg(F.max("timestamp").alias("bmax"))
    w_b = Window.partitionBy(*part).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    prior = bucket_max.select(*part, "bucket", F.max("bmax").over(w_b).alias("prior"))
    checked = recs.join(prior, part + ["bucket"]).withColumn("prev", F.greatest("prev_in", "prior"))
    report = checked.groupBy(*part).agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_offsets"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count_if(F.col("timestamp") < F.col("prev")).alias("late_records"),
    )
    return report.select(
        *part, "rows", "distinct_offsets", (F.col("rows") - F.col("distinct_offsets")).alias("duplicate_rows"),
        "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias("gaps"),
        F.col("late_records").cast("bigint").alias("late_records"),
    )


def approx_distinct(valid: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct _id per type from mergeable HLL sketches.

    With lg_k = 14 the relative standard error is about 0.8%, and small counts are kept
    exactly in the sketch's list and set modes.
    """
    return valid.groupBy("type").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("_id", lg_k)).cast("double").alias("approx_documents")
    )
