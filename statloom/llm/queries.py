"""Jobs over the tables of one folder: each applies an operator of this package to a whole table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.llm import (
    decontamination, language_id, license_scan, lm_scoring, mixing, near_dedup, neighbours, packing, personal_data, token_counts,
    toxicity,
)
from statloom.sources.tables import read_table


def fold(key: str, folds: int) -> Column:
    """A stable fold from 0 to ``folds`` - 1; -1 for a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(-1))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, path).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > 1024).alias("over_limit"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id", 5) != 0)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels), name="score")
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of those whose language is given."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.fit_languages(docs, fold("doc_id", 4) != 2)
    return language_id.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of 1.5 times the corpus takes, by source weight."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    mixed = mixing.mix_sources(docs)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-copies of every document, by runs of four words, and the one to keep."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_dedup.near_duplicates(docs, shingle=4)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence whose notice a document holds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return license_scan.find_licenses(docs)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, as it is or with other numbers, units or names."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.find_items(docs, read_table(spark, data_dir, "benchmark"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a language model of six sevenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = lm_scoring.score_texts(docs, fold("doc_id", 7) != 2)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, F.col("vec_id") % 100 == 0)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what patterns find, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.fit_tagger(docs))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter("pattern_spans", lambda s: s["kind"] == k)).cast("bigint").alias(f"n_{k}") for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("pattern_spans"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every document's tokens lie in training sequences of 1,024 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack(read_table(spark, data_dir, "documents").select("doc_id", "text"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
