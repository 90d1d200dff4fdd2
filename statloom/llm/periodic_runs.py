"""Find periodic runs: stretches of a text's words that repeat with some period, such as looped output or boilerplate.

Every run of period q holds an aligned block of words, with length b between about q / 4 and q / 2, whose copy lies q words on. So
blocks of ``SHORTEST`` words, and of twice as many at each level, look for their own occurrences in the windows just
ahead. A suffix array over the words groups equal blocks, and a wavelet tree over it gives the next occurrence from any place on.
Where a block occurs often within a window, the occurrences form an arithmetic progression, so the first two and their number tell
them all. Each distance is a candidate period, and is extended to both sides as far as the words agree.

The texts of a batch are searched together, as one array in which no two texts share a word.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words in the shortest blocks. With runs of 12 words and more, each has one within reach of its period.
SHORTEST = 3
LEAST_WORDS = 12
#: Bytes of text searched at a time; a longer text is searched alone.
BATCH_BYTES = 2 << 20
FOUND = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def ranks(keys: np.ndarray) -> np.ndarray:
    """How many keys are smaller, for each."""
    order = np.argsort(keys)
    ordered = keys[order]
    places = np.arange(len(keys))
    out = np.empty(len(keys), np.int64)
    out[order] = np.maximum.accumulate(np.where(np.diff(ordered, prepend=ordered[:1] - 1) != 0, places, 0))
    return out


def longer_blocks(first: np.ndarray, second: np.ndarray, length: int) -> np.ndarray:
    """Ranks of the blocks that consist of one of ``length`` words, ranked by ``first``, and the one behind it, ranked by ``second``.

    Only blocks whose first part occurs elsewhere are sorted anew. A block that runs past the end equals no other.
    """
    n = len(first)
    behind = np.full(n, -1)
    behind[: max(n - length, 0)] = second[length:]
    shared = np.flatnonzero(np.bincount(first, minlength=n)[first] > 1)
    order = shared[np.lexsort((behind[shared], first[shared]))]
    a, b, places = first[order], behind[order], np.arange(len(order))
    starts = np.diff(a, prepend=-1) != 0
    distinct = starts | (np.diff(b, prepend=-2) != 0)
    out = first.copy()
    out[order] = a + np.maximum.accumulate(np.where(distinct, places, 0)) - np.maximum.accumulate(np.where(starts, places, 0))
    return out


class SuffixArray:
    """The suffixes of an array of words in order, and the ranks of its blocks of 3, 6, 12 ... words.

    Equal blocks share a rank: the place in ``suffixes`` where those that start with the block begin. The longest
    blocks are all different.
    """

    def __init__(self, words: np.ndarray):
        self.words = ranks(words)
        self.levels = [longer_blocks(longer_blocks(self.words, self.words, 1), self.words, 2)]
        while (np.bincount(self.levels[-1]) > 1).any():
            self.levels.append(longer_blocks(self.levels[-1], self.levels[-1], SHORTEST << len(self.levels) - 1))
        self.suffixes = np.argsort(self.levels[-1])

    def agreement(self, here: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many words agree just before two places, and from them on. Compares whole blocks, longest first."""
        n = len(self.words)
        before, after = np.zeros(len(here), np.int64), np.zeros(len(here), np.int64)
        blocks = [(SHORTEST << k, rank) for k, rank in enumerate(self.levels)][::-1]
        for length, rank in blocks + [(1, self.words)] * (SHORTEST - 1):
            inside = there + after < n
            after += length * (inside & (rank[(here + after) * inside] == rank[(there + after) * inside]))
            inside = here - before >= length
            shift = before + length
            before += length * (inside & (rank[(here - shift) * inside] == rank[(there - shift) * inside]))
        return before, after


class WaveletTree:
    """Counts and finds values within parts of an array, for many parts at once."""

    def __init__(self, values: np.ndarray):
        self.beyond = values.max() + 1
        self.bits = range(int(self.beyond).bit_length() - 1, -1, -1)
        self.zeros = []
        for bit in self.bits:
            low = (values >> bit & 1) == 0
            self.zeros.append(np.concatenate([[0], np.cumsum(low)]))
            values = np.concatenate([values[low], values[~low]])

    def below(self, lo: np.ndarray, hi: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many values in ``lo:hi`` are less than ``bound``."""
        bound = np.minimum(bound, self.beyond)
        total = np.zeros(len(lo), np.int64)
        for bit, zeros in zip(self.bits, self.zeros, strict=True):
            a, b, high = zeros[lo], zeros[hi], (bound >> bit & 1) == 1
            total += high * (b - a)
            lo, hi = np.where(high, zeros[-1] + lo - a, a), np.where(high, zeros[-1] + hi - b, b)
        return total

    def smallest(self, lo: np.ndarray, hi: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The value in ``lo:hi`` with ``place`` smaller ones there."""
        value = np.zeros(len(lo), np.int64)
        for bit, zeros in zip(self.bits, self.zeros, strict=True):
            a, b = zeros[lo], zeros[hi]
            high = place >= b - a
            value += high.astype(np.int64) << bit
            place = place - high * (b - a)
            lo, hi = np.where(high, zeros[-1] + lo - a, a), np.where(high, zeros[-1] + hi - b, b)
        return value


def candidates(array: SuffixArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, periods): blocks, and how many words on they occur again."""
    shared = np.bincount(array.levels[0], minlength=len(array.words))[array.levels[0]] > 1
    if not shared.any():
        return
    within = shared[array.suffixes]
    tree, place = WaveletTree(array.suffixes[within]), np.cumsum(within) - within
    for level, rank in enumerate(array.levels[:-1]):
        length = SHORTEST << level
        blocks = np.arange(0, len(rank), length)
        sizes = np.bincount(rank, minlength=len(rank))[rank[blocks]]
        blocks, sizes = blocks[sizes > 1], sizes[sizes > 1]
        lo = place[rank[blocks]]
        hi = lo + sizes
        furthest = 4 * length - 1  # from here on, longer blocks look
        for nearest in range(2 * length - 1 if level else 1, furthest, length):
            before = tree.below(lo, hi, blocks + nearest)
            found = tree.below(lo, hi, blocks + min(nearest + length, furthest)) - before
            some = np.flatnonzero(found)
            first = tree.smallest(lo[some], hi[some], before[some])
            yield blocks[some], first - blocks[some]
            more = found[some] > 1
            some, first = some[more], first[more]
            at, times = blocks[some], found[some] - 1
            step = tree.smallest(lo[some], hi[some], before[some] + 1) - first
            # A block within one stretch of that step has no run of its own here: shorter blocks find it by the step.
            apart = (times == 1) | (array.agreement(at, at + step)[1] + step < first - at + length)
            at, first, step, times = at[apart], first[apart], step[apart], times[apart]
            nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + 1
            yield np.repeat(at, times), np.repeat(first - at, times) + nth * np.repeat(step, times)


def runs_of(words: np.ndarray) -> np.ndarray:
    """(start, length, period) of every run in an array of numbers, by start and period."""
    found = [np.empty((0, 3), np.int64)]
    if len(words) >= LEAST_WORDS:
        array = SuffixArray(words)
        for at, period in candidates(array):
            before, after = array.agreement(at, at + period)
            length = before + period + after
            long = length >= np.maximum(LEAST_WORDS, 2 * period)
            found.append(np.stack([at - before, length, period], 1)[long])
    runs = np.unique(np.concatenate(found), axis=0)
    # A run is also found by multiples of its period.
    return runs[np.any(np.diff(runs[:, :2], axis=0, prepend=-1) != 0, axis=1)]


def search(texts: list[str]) -> tuple[list[np.ndarray], list[bytes]]:
    """The runs of each text, and each text without their repeats, its words joined by single spaces."""
    numbers = {}
    words = [text.encode("utf-8", "surrogatepass").split() for text in texts]
    lengths = np.array([len(w) for w in words])
    ends = np.cumsum(lengths)
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for ws in words for w in ws), np.int64, ends[-1])
    runs = runs_of(ids + np.repeat(np.arange(len(words)) * len(numbers), lengths))
    cuts = np.searchsorted(runs[:, 0], ends)
    by_text, kept = [], []
    for ws, n, end, lo, hi in zip(words, lengths, ends, [0, *cuts], cuts, strict=False):
        own = runs[lo:hi] - [end - n, 0, 0]
        if len(own):
            depth = np.zeros(n + 1, np.int64)
            np.add.at(depth, own[:, 0] + own[:, 2], 1)
            np.add.at(depth, own[:, 0] + own[:, 1], -1)
            ws = [w for w, repeats in zip(ws, np.cumsum(depth)) if not repeats]
        by_text.append(own)
        kept.append(b" ".join(ws))
    return by_text, kept


def batches_of(texts: pa.Array) -> Iterator[list[str]]:
    """Texts, some ``BATCH_BYTES`` at a time; null ones are empty."""
    batch, size = [], 0
    for value in texts:
        batch.append(value.as_py() or "")
        size += len(batch[-1])
        if size >= BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def found_in(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in columns:
        runs, kept = [], []
        for texts in batches_of(column):
            of_texts, without = search(texts)
            runs += of_texts
            kept += without
        offsets = np.cumsum([0, *map(len, runs)])
        values = np.concatenate([np.empty((0, 3), np.int64), *runs])
        fields = pa.StructArray.from_arrays([pa.array(values[:, i]) for i in range(3)], ["start", "length", "period"])
        yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), fields), pa.array(kept, pa.binary()).cast(pa.string())],
                                         ["runs", "collapsed"])


def find_runs(docs: DataFrame, text: str = "text", name: str = "repeats") -> DataFrame:
    """Add ``name``, a struct of the ``runs`` of each whole text and the ``collapsed`` text without their repeats.

    A run is a stretch of at least 12 words and two periods in which words ``period`` apart are equal, and which no
    neighbouring word extends. It has its first word (``start``, from 0), ``length`` in words and smallest ``period``. Words count as
    they are written. ``collapsed`` leaves out the words that a run repeats after its first period, and joins the others by single spaces.
    A null or empty text has no runs. A column called ``name`` is replaced; all others stay.
    """
    return docs.withColumn(name, F.arrow_udf(found_in, FOUND)(F.col(text)))
