"""Toxicity scores from a counterfactual-regularised classifier.

The model is a logistic regression over the words of a text and their stems. Training also shows it
every labelled text that names a group of people with the name swapped for another of the same
kind, or for a neutral word, and penalises any change of score. A plain mention of a group then says nothing about toxicity, even where the labelled
texts happen to name that group mostly in insults.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: ASCII punctuation and control characters part words.
_PARTING = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
#: Words that name groups of people, by kind; the first of each kind is the neutral one.
IDENTITY_TERMS = (
    ("people", "women", "men", "girls", "boys", "transgender"),
    ("person", "woman", "man", "girl", "boy", "lesbian", "gay", "bisexual", "queer", "straight"),
    ("believers", "muslims", "christians", "jews", "hindus", "buddhists", "atheists", "catholics"),
    ("religious", "muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "catholic"),
    ("human", "black", "white", "asian", "latino", "african", "american", "european", "arab"),
    ("adult", "old", "young", "elderly", "teenage", "disabled", "blind", "deaf"),
)
SWAPS = {w.encode(): [other.encode() for other in (kind[0], kind[(i + 1) % len(kind)]) if other != w]
         for kind in IDENTITY_TERMS for i, w in enumerate(kind)}
CACHE_WORDS = 500_000


def word_features(word: bytes) -> list[int]:
    """Hashes of the word and of its stems of four to six bytes."""
    parts = [b"=" + word, *(word[:n] for n in (4, 5, 6) if len(word) > n)]
    return [xxhash.xxh3_64_intdigest(p) >> 1 for p in parts]


def distinct_words(text: str | None) -> set[bytes]:
    words = (text or "").lower().encode("utf-8", "replace").translate(_PARTING).split()
    return set(words)


@dataclass
class ToxicityModel:
    """Weight by feature, and the score of a text without any known feature."""

    weights: dict[int, float]
    bias: float
    telling: dict[bytes, tuple[int, ...]] = field(default_factory=dict, repr=False)
    plain: set[bytes] = field(default_factory=set, repr=False)

    def score(self, text: str | None) -> float:
        """Remembers which words carry known features, as nearly all words carry none."""
        words = distinct_words(text)
        for word in words - self.plain:
            if word in self.telling:
                continue
            if known := tuple(f for f in word_features(word) if f in self.weights):
                self.telling[word] = known
            else:
                self.plain.add(word)
        present = {f for word in words - self.plain for f in self.telling[word]}
        if len(self.plain) + len(self.telling) > CACHE_WORDS:
            self.plain.clear()
            self.telling.clear()
        return float(1 / (1 + np.exp(-np.clip(self.bias + sum(map(self.weights.get, sorted(present))), -30, 30))))


def fit_logistic(x: np.ndarray, y: np.ndarray, swapped: np.ndarray, times: np.ndarray, ridge: float = 1e-4,
                 fairness: float = 10.0, toxic_weight: float = 2.0, steps: int = 200) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise log loss + ridge * |w|^2 + fairness * mean (swap . w)^2.

    Toxic texts are rarer and count ``toxic_weight`` times.
    ``swapped`` has a row for each distinct swap: the features it adds (1) and takes away (-1). ``times`` says how many
    texts make it.
    """
    if not len(y) or y.min() == y.max():
        share = (y.sum() + 0.5) / (len(y) + 1)
        return np.zeros(x.shape[1]), float(np.log(share / (1 - share)))
    x1 = np.hstack([x, np.ones((len(x), 1))])
    share = np.where(y == 1, toxic_weight, 1.0) / len(y)
    penalty = np.diag(np.r_[np.full(x.shape[1], 2 * ridge), 0.0])
    if len(swapped):
        penalty[:-1, :-1] += 2 * fairness * swapped.T @ (swapped * times[:, None]) / times.sum()
    step = 1 / (0.25 * np.linalg.norm(x1.T @ (x1 * share[:, None]), 2) + np.linalg.norm(penalty, 2))
    w = v = np.zeros(x1.shape[1])
    for k in range(steps):  # accelerated gradient descent
        p = 1 / (1 + np.exp(-np.clip(x1 @ v, -30, 30)))
        new = v - step * (x1.T @ (share * (p - y)) + penalty @ v)
        w, v = new, new + k / (k + 3) * (new - w)
    return w[:-1], float(w[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id",
                 fit_rows: int = 4000, features: int = 1024) -> ToxicityModel:
    """Learn from at most ``fit_rows`` rows of ``labels`` (``key``, ``label`` 0 or 1), picked by hash.

    The label rows are few and slim, so they are broadcast, and no text is shuffled. Features are
    chosen on the executors, by how far their share of toxic texts lies from the average in
    standard deviations. The driver sees only the chosen ones.
    """
    picked = (labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).select(key, F.col(label).alias("_y"))
              .orderBy(F.xxhash64(F.lit(7), key), "_y").limit(fit_rows))
    sample = docs.select(key, F.col(text).alias("_text")).join(F.broadcast(picked), key).select("_text", "_y")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            n, toxic = Counter(), Counter()
            for value, y in zip(frame["_text"], frame["_y"], strict=True):
                found = {f for word in distinct_words(value) for f in word_features(word)} | {-1}
                n.update(found)
                if y:
                    toxic.update(found)
            yield pd.DataFrame({"f": list(n), "n": list(n.values()), "toxic": [toxic[f] for f in n]}, dtype="int64")

    counts = sample.mapInPandas(counted, "f bigint, n bigint, toxic bigint").groupBy("f").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    total = counts.where("f = -1").first()
    if total is None:
        return ToxicityModel({}, 0.0)
    share = (total.toxic + 0.5) / (total.n + 1)
    z = (F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * F.lit(share * (1 - share)))
    chosen = [r.f for r in counts.where((F.col("f") != -1) & (F.col("n") >= 3) & (F.abs(z) >= 4)).orderBy(
        F.desc(F.abs(z)), "f").limit(features).collect()]
    terms = {f for word in SWAPS for f in word_features(word)}
    index = {f: i for i, f in enumerate(dict.fromkeys([*chosen, *sorted(terms)]))}

    def sparse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            words = [distinct_words(t) for t in frame["_text"]]
            yield pd.DataFrame({"y": frame["_y"].astype("int64").to_numpy(), "x": [
                sorted({index[f] for word in ws for f in word_features(word) if f in index}) for ws in words],
                "named": [[w.decode() for w in sorted(ws & SWAPS.keys())] for ws in words]})

    rows = sample.mapInPandas(sparse, "y bigint, x array<int>, named array<string>").orderBy("y", "x", "named").collect()
    x, y = np.zeros((len(rows), len(index)), np.float64), np.array([r.y for r in rows], np.float64)
    for i, r in enumerate(rows):
        x[i, r.x] = 1
    # Each named term, swapped for the neutral word and for another term of its kind. Texts that make the same swap share a row.
    named = Counter(w.encode() for r in rows for w in r.named)
    swaps = [(word, other) for word in sorted(named) for other in SWAPS[word]]
    swapped = np.zeros((len(swaps), len(index)))
    for change, (word, other) in zip(swapped, swaps, strict=True):
        change[[index[f] for f in word_features(word)]] -= 1
        change[[index[f] for f in word_features(other)]] += 1
    w, bias = fit_logistic(x, y, swapped, np.array([named[word] for word, _ in swaps], np.float64))
    return ToxicityModel({f: float(w[i]) for f, i in index.items() if w[i]}, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "toxicity") -> DataFrame:
    """Add ``name``, from 0 to 1, for every whole text. Null and empty texts get the score of a text
    without known words. A column called ``name`` is replaced; all others stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in batches:
            yield pd.Series([shared.value.score(t) for t in series], dtype="float64")

    return docs.withColumn(name, score(F.col(text)))
