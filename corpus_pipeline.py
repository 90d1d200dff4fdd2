"""Prepare a text corpus for training: each stage works on all that the one before it kept.

``run(spark, folder)`` reads ``documents``, ``benchmark`` and the rest from the folder and returns the final mix.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.llm import decontamination, language_id, mixing, near_dedup, personal_data
from statloom.session import run_folder
from statloom.sources.tables import read_table

#: The least score at which the model overrules a given language. Where it disagrees below that, it is mostly
#: wrong: those are texts of a few words.
OVERRULE = 0.55


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter or in no language that can be told; fill in and correct ``lang``.

    A given language stands where the model is unsure or hasn't learned it. Where no language is given at all, every
    document with a letter stays.
    """
    model = language_id.fit_languages(docs, F.lit(True), measure=True)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = F.col("lang").isNull() | F.col("lang").isin(model.languages)
    sure = F.col("lang").isNull() | (judged & (F.col("lang_score") >= OVERRULE))
    found = language_id.identify_languages(docs, model).where(F.col("lang_pred") != language_id.UNKNOWN)
    return (found.where(~judged | (F.col("lang_score") >= model.least_score))
            .withColumn("lang", F.when(sure, F.col("lang_pred")).otherwise(F.col("lang"))).select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return near_dedup.keep_one(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also with other numbers, units or names."""
    return decontamination.without_items(docs, read_table(spark, data_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    found = personal_data.find_personal_data(docs, personal_data.fit_tagger(docs))
    return personal_data.mask(found).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the mix, with how many ``copies`` of each it takes."""
    return mixing.mix_sources(docs).where("copies > 0").select(*docs.columns, "copies")


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over ``documents``, each written to the shared checkpoint folder and read again."""
    folder, docs = run_folder(spark, "corpus"), read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
