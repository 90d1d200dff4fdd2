"""Language identification with string kernels.

Two texts are alike when they share character n-grams. The blended-spectrum presence kernel counts
the n-grams of one to three characters that occur in both, whatever their number, and divides by
the geometric mean of both texts' own counts. A set of landmark texts turns the kernel into
features (Nyström), and kernel ridge regression fits one language against the rest on them.

The whole model folds into one matrix of n-gram slots by languages. Scoring a batch of texts is a
single product of their presence matrix with it.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.llm.words import short_batches

SLOTS = 1 << 14
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
_SHIFT = np.uint32(32 - 14)
_FACTORS = [np.uint32(f) for f in (2654435761, 2246822519, 3266489917)]


def presence(texts: list[str]) -> np.ndarray:
    """One row per text, with 1 in the slot of every n-gram of one to three characters."""
    out = np.zeros((len(texts), SLOTS), np.float32)
    for row, text in zip(out, texts, strict=True):
        codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        h = np.zeros(len(codes), np.uint32)
        for n in range(min(3, len(codes))):
            h = (h[: len(codes) - n] ^ codes[n:]) * _FACTORS[n]
            h ^= h >> np.uint32(15)
            row[(h * _FACTORS[0]) >> _SHIFT] = 1
    return out


@dataclass
class LanguageModel:
    """``weights`` has a column for each language. Predictions under ``least_score`` are mostly wrong."""

    languages: list[str]
    weights: np.ndarray
    least_score: float = 0.0

    def scores(self, texts: list[str]) -> np.ndarray:
        seen = presence(texts)
        return (seen @ self.weights) / np.sqrt(np.maximum(seen.sum(1, keepdims=True), 1))

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The best language of each text and its score from 0 to 1. Texts without a letter get
        ``und`` and 0."""
        lettered = np.array([bool(t and LETTER.search(t)) for t in texts], bool)
        if not self.languages or not lettered.any():
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        margins = self.scores([t or "" for t in texts])
        best = margins.argmax(1)
        score = np.clip((margins[np.arange(len(texts)), best] + 1) / 2, 0, 1)
        return [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered, strict=True)], score * lettered


def _unit(bits: np.ndarray) -> np.ndarray:
    """Presence rows of length 1 from packed bits."""
    seen = np.unpackbits(bits, axis=1).astype(np.float32)
    seen /= np.sqrt(np.maximum(seen.sum(1, keepdims=True), 1))
    return seen


def fit_kernel(bits: np.ndarray, labels: list[str], landmarks: int = 400, ridge: float = 1e-4) -> LanguageModel:
    """Fit on packed presence rows and their languages. The first rows serve as landmarks, and only
    they are held unpacked."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((SLOTS, 0), np.float32))
    marks = _unit(bits[:landmarks])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    keep = values > 1e-6 * values.max()
    root = vectors[:, keep] / np.sqrt(values[keep])
    features = np.concatenate([_unit(bits[i : i + 256]) @ marks.T for i in range(0, len(bits), 256)]) @ root
    targets = np.where(np.array(labels)[:, None] == np.array(languages)[None], 1.0, -1.0)
    gram = features.T @ features + ridge * len(bits) * np.eye(features.shape[1])
    beta = np.linalg.solve(gram, features.T @ targets)
    return LanguageModel(languages, (marks.T @ (root @ beta).astype(np.float32)))


def least_score(bits: np.ndarray, labels: list[str], folds: int = 5) -> float:
    """The score under which texts held out from a fit mostly got a wrong language.

    0 where none did, or where wrong answers outnumber right ones by less than five: that can be chance.
    """
    held = np.array([zlib.crc32(row) % folds == 0 for row in bits])  # copies fall on the same side
    if held.all() or not held.any():
        return 0.0
    names = np.array(labels)
    model = fit_kernel(bits[~held], names[~held].tolist())
    margins = _unit(bits[held]) @ model.weights
    scores = np.clip((margins.max(1) + 1) / 2, 0, 1)
    order = np.argsort(scores)
    wrong = np.array(model.languages)[margins.argmax(1)] != names[held]
    excess = np.cumsum(np.where(wrong[order], 1, -1))
    return float(np.nextafter(scores[order][excess.argmax()], 2)) if excess.max() >= 5 else 0.0


def fit_languages(docs: DataFrame, labelled: Column, text: str = "text", lang: str = "lang",
                  fit_rows: int = 3000, measure: bool = False) -> LanguageModel:
    """Learn from at most ``fit_rows`` of the rows that ``labelled`` marks, picked by hash.

    The rows come to the driver as packed presence bits (2 KB each), however long their texts are.
    With ``measure``, the model's ``least_score`` is found by holding out a fifth of them first.
    """
    short_batches(docs.sparkSession)
    order = F.xxhash64(F.lit(5), *(F.col(c) for c in sorted({text, lang} | ({"doc_id"} & set(docs.columns)))))
    rows = docs.where(labelled & F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    picked = rows.select(order.alias("at")).orderBy("at").limit(fit_rows).agg(F.max("at")).first()[0]
    if picked is None:
        return fit_kernel(np.zeros((0, SLOTS // 8), np.uint8), [])

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            bits = [np.packbits(presence([t])[0].astype(bool)).tobytes() for t in frame["text"]]
            yield pd.DataFrame({"at": frame["at"], "lang": frame["lang"], "bits": bits})

    chosen = rows.select(order.alias("at"), F.col(text).alias("text"), F.col(lang).alias("lang")).where(F.col("at") <= picked)
    sample = chosen.mapInPandas(pack, "at bigint, lang string, bits binary").orderBy("at", "lang", "bits").limit(fit_rows).collect()
    bits, labels = np.stack([np.frombuffer(r.bits, np.uint8) for r in sample]), [r.lang for r in sample]
    model = fit_kernel(bits, labels)
    if measure:
        model.least_score = least_score(bits, labels)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", batch: int = 128) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` for every whole text.

    Texts that are null, empty or without a letter get ``und`` and 0, and so does every text when
    the model has seen no language. Columns with these names are replaced; all others stay.
    """
    short_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in batches:
            parts = [shared.value.predict(series.iloc[i : i + batch].tolist()) for i in range(0, len(series), batch)]
            yield pd.DataFrame({"lang": [x for langs, _ in parts for x in langs],
                                "score": np.concatenate([s for _, s in parts] or [np.zeros(0)])})

    return (docs.withColumn("_language", predict(F.col(text)))
            .withColumns({"lang_pred": F.col("_language.lang"), "lang_score": F.col("_language.score")})
            .drop("_language"))
