"""How texts are cut into words, and hashed, by every operator of this package.

A word is a run of characters other than the space and the control characters 9 to 13. Only the
letters A to Z are lower-cased, so the rule is the same in Python, on the JVM and in SQL.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER_BYTES = bytes.maketrans(_UPPER.encode(), _UPPER.lower().encode())


def ascii_lower(text: Column) -> Column:
    """The text with A to Z lower-cased and every other character as it was."""
    return F.translate(text, _UPPER, _UPPER.lower())


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def split_words(text: str | None) -> list[bytes]:
    """Lower-cased words as UTF-8. ``bytes.split`` breaks at exactly the characters named above."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LOWER_BYTES).split()


class WordHashes(dict):
    """Remembers the 64-bit hash of each word; starts afresh when it holds too many."""

    limit = 100_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def shingle_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Distinct hashes of the runs of ``k`` words, sorted; a shorter text is one run."""
    n = len(words)
    if not n:
        return words
    k = min(k, n)
    h = np.full(n - k + 1, k, np.uint64)
    for i in range(k):
        h = mix(h * np.uint64(31) + words[i : n - k + 1 + i])
    return np.unique(h)


def short_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Have the session hand Python at most ``rows`` rows at a time.

    Whole texts are long: Spark's usual 10,000 of them take hundreds of megabytes in each worker. The
    setting stays, because jobs are planned only when their results are asked for.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, str(rows))


def slices(rows: Iterator, size: int) -> Iterator:
    """Cut pandas frames into frames of at most ``size`` rows."""
    for frame in rows:
        for start in range(0, len(frame), size):
            yield frame.iloc[start : start + size]


def computed(df, name: str, value: Column):
    """Add ``name``, evaluated once per row.

    Catalyst copies an expression into every place that names it, also into lambdas that run per
    word. A generator stands in the way of that; this one always yields one row.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def runs(hashes: str, k: int, value) -> Column:
    """``value(i)`` for the start of every run of ``k`` elements in the array column ``hashes``."""
    last = F.size(hashes) - k
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), value)).otherwise(F.array())


def if_small(keys, rows: int = 500_000):
    """Mark a table of slim keys for broadcast where it has at most ``rows`` rows; else leave it to be
    shuffled. Saves shuffling whole texts to find a few of them."""
    return F.broadcast(keys) if keys.count() <= rows else keys
