"""Score texts with a backoff automaton of n-grams, learned from the whole corpus.

The automaton has a state for each word and each pair of words seen in training, and a root. An arc leads from a state over a word
that followed there to the longest known state that the word completes. Every other word is reached over the state's failure arc, from the
state with one word less, and in the end from the root. A text is scored in one pass from left to right, which carries the
state and adds up the weights of the arcs it takes.

Each state has its own failure weight: the share of new followers to expect after as many visits. Distinct
followers grow with a power of the visits (Heaps' law), so a state seen once hands half of its probability to shorter
ones, and a frequent one little. Arcs are smoothed by the same weight. For every history the probabilities of all words, with one
unknown, add up to one.

The automaton grows with the corpus, so no machine holds it. Texts are dealt into blocks. Each
block names its n-grams, the counts are summed by n-gram, and a block gets back, in the order in which it sent them, how often
the other blocks have each: just the part of the automaton that its texts can reach. The size of the corpus comes along with them.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.llm.words import WordHashes, mix, split_words

END = np.array([0x9E3779B97F4A7C15], np.uint64)
BLOCK_BYTES = 6 << 20
#: Words in the longest n-grams.
ORDER = 3
#: The power of its visits with which a state's distinct followers grow.
HEAPS = 0.9
#: Single words are counted by whole 64-bit keys. Longer n-grams have keys of 64 - ``SHORTER`` bits within their part, where a few
#: million meet at any size of corpus: about one in 10,000 shares its count with another.
SHORTER = np.uint64(30)
#: Words that are read in one go; a longer text is read in several places at once.
STRETCH = 100
COUNTS = "part int, block int, size int, keys binary, counts binary"


def _pack(values: np.ndarray) -> bytes:
    """64-bit numbers as all their first bytes, then all second ones and so on; zeros then compress away."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Whole sorted keys by their differences, whose upper bytes are mostly zero."""
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpack(packed), dtype=np.uint64)


def read_words(texts: pd.Series, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, with an end before and behind each text; and how many each text has with both ends."""
    words = [np.concatenate([END, hashes.of(split_words(t)), END]) for t in texts]
    return np.concatenate(words), np.array([len(w) for w in words])


class Grams(NamedTuple):
    """The distinct n-grams of one size in some texts, how often they occur where texts are learned from, and which one ends at each word."""

    keys: np.ndarray
    counts: np.ndarray
    at: np.ndarray


def distinct_grams(hashes: np.ndarray, counted: np.ndarray) -> Grams:
    keys, at = np.unique(hashes, return_inverse=True)
    return Grams(keys, np.bincount(at[counted], minlength=len(keys)), at.astype(np.int32))


def count_grams(words: np.ndarray, lengths: np.ndarray, learned: np.ndarray) -> Iterator[Grams]:
    """For each size up to ``ORDER``, the distinct n-grams and how often they occur in ``learned`` texts."""
    place = np.minimum(np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths), ORDER).astype(np.uint8)
    counted = np.repeat(learned, lengths) & (place > 0)  # an end counts once, behind its text
    hashes = words
    for n in range(1, ORDER + 1):
        if n > 1:
            hashes = mix(np.roll(hashes, 1) * np.uint64(31) + words)
        whole = place >= n - 1
        yield distinct_grams(np.where(whole, hashes, END), counted & whole)


class Shorter(NamedTuple):
    """What the next longer n-grams need of those of one size: which one ends at each word, their counts, states and chances."""

    at: np.ndarray
    counts: np.ndarray
    states: np.ndarray
    chances: np.ndarray


class Automaton:
    """The states and arcs that some texts can reach, with log10 weights.

    State 0 is the root. Its failure arc reads a word that was never seen. ``arcs`` names each arc by
    state * words + word, in order.
    """

    def __init__(self, grams: Iterable[Grams], tokens: int, distinct: int):
        self.size = tokens + distinct + 1
        self.fail, self.fail_weights = np.zeros(1, np.int32), np.array([-np.log10(self.size)])
        found, shorter = [], None
        for own in grams:
            if shorter is None:
                single, self.words = own.at, len(own.counts)
            arcs, shorter = self._add(own, shorter, single, len(found) + 1 < ORDER)
            found.append(arcs)
        # States are numbered by the length of their n-gram, so the arcs of each length follow those of the one before. One more
        # arc, which no state and word lead to, ends the search.
        found.append((np.array([-1]), np.zeros(1), np.zeros(1, np.int32)))
        self.arcs, self.weights, self.targets = (np.concatenate(x) for x in zip(*found, strict=True))

    def _add(self, own: Grams, shorter: Shorter | None, single: np.ndarray, states: bool) -> tuple[tuple[np.ndarray, ...], Shorter | None]:
        """Arcs (names in order, weights, targets) for the known n-grams of one size, which become ``states`` or lead to those of the shorter ones."""
        ends = np.zeros(len(own.counts), np.int32)
        ends[own.at] = np.arange(len(own.at), dtype=np.int32)  # a place where each n-gram ends
        known = own.counts > 0
        if shorter:  # both shorter n-grams are then known too, unless keys are mixed up
            known &= (shorter.states[shorter.at[ends - 1]] > 0) & (shorter.states[shorter.at[ends]] > 0)
        known = np.flatnonzero(known)
        ends, seen = ends[known], own.counts[known]
        if shorter:
            before, without_first = shorter.at[ends - 1], shorter.at[ends]
            history, suffix = shorter.states[before], shorter.states[without_first]
            visits = shorter.counts[before]
            new = visits**HEAPS
            chance = (np.minimum(seen, visits) + new * shorter.chances[without_first]) / (visits + new)
        else:
            history = suffix = np.zeros(len(known), np.int32)
            chance = (seen + 1) / self.size
        names = history * np.int64(self.words) + single[ends]
        order = np.argsort(names)
        if not states:
            return (names[order], np.log10(chance[order]), suffix[order]), None
        targets = len(self.fail) + np.arange(len(known), dtype=np.int32)
        self.fail = np.concatenate([self.fail, suffix])
        self.fail_weights = np.concatenate([self.fail_weights, HEAPS * np.log10(seen) - np.log10(seen + seen**HEAPS)])
        longer = Shorter(own.at, own.counts, np.zeros(len(own.counts), np.int32), np.zeros(len(own.counts)))
        longer.states[known], longer.chances[known] = targets, chance
        return (names[order], np.log10(chance[order]), targets[order]), longer

    def step(self, states: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where a word leads from each state, and the weights of the arcs on the way."""
        states, weights, left = states.copy(), np.zeros(len(states)), np.arange(len(states))
        while len(left):
            names = states[left] * np.int64(self.words) + words[left]
            order = np.argsort(names)  # arcs that lie near each other are found faster one after another
            left, names = left[order], names[order]
            at = states[left]
            arc = np.searchsorted(self.arcs[:-1], names)
            found = self.arcs[arc] == names
            weights[left] += np.where(found, self.weights[arc], self.fail_weights[at])
            states[left] = np.where(found, self.targets[arc], self.fail[at])
            left = left[~found & (at > 0)]
        return states, weights

    def read(self, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The log10 probability of each text, from its words' numbers.

        All texts move on together, word by word. A state only depends on the last ``ORDER`` - 1 words, so a long text is read in
        several stretches at once, each from so many words earlier on.
        """
        parts = -(-(lengths - 1) // STRETCH)
        text = np.repeat(np.arange(len(lengths)), parts)
        start = np.repeat(np.cumsum(lengths) - lengths, parts)
        first = start + 1 + STRETCH * (np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts))
        stop = np.minimum(first + STRETCH, start + lengths[text])
        at = np.maximum(first - ORDER + 1, start)
        states, total, moving = np.zeros(len(text), np.int32), np.zeros(len(text)), np.arange(len(text))
        while len(moving):
            states[moving], weights = self.step(states[moving], words[at[moving]])
            total[moving] += weights * (at[moving] >= first[moving])
            at[moving] += 1
            moving = moving[at[moving] < stop[moving]]
        return np.bincount(text, total, len(lengths))


def dealt(keys: np.ndarray, size: int, parts: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Keys as they are sent for n-grams of a size, and which of them go to each part, in order."""
    part = (keys % np.uint64(parts)).astype(np.min_scalar_type(parts))  # short numbers are sorted much faster
    order = np.argsort(part, kind="stable")
    return keys >> (SHORTER if size > 1 else np.uint64(0)), np.split(order, np.searchsorted(part[order], np.arange(1, parts, dtype=part.dtype)))


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(``key``, learned, n_tokens, n_known, train_tokens, base_score, score) for every whole text.

    The automaton learns from the rows that ``learn`` marks. ``n_known`` counts the tokens seen there, and
    ``base_score`` is the log10 probability by single tokens with one added to each count. A null
    text is an empty one: its only token is its end.
    """
    rows = docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learned"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // block_bytes + 1
    parts = max(blocks, 16)
    in_blocks = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int")).repartition(blocks, "block")

    def name_grams(frame: pd.DataFrame) -> pd.DataFrame:
        words, lengths = read_words(frame["text"], WordHashes())
        out = []
        for n, grams in enumerate(count_grams(words, lengths, frame["learned"].to_numpy()), 1):
            short, chosen = dealt(grams.keys, n, parts)
            # Every part hears of a block's single words, even if it has none, and answers with its share of the corpus.
            out += [(p, frame["block"].iloc[0], n, pack_keys(short[c]), _pack(grams.counts[c])) for p, c in enumerate(chosen) if n == 1 or len(c)]
        return pd.DataFrame(out, columns=["part", "block", "size", "keys", "counts"])

    def sum_up(frame: pd.DataFrame) -> pd.DataFrame:
        keys = [unpack_keys(k) for k in frame["keys"]]
        _, where = np.unique(np.concatenate(keys), return_inverse=True)
        own = np.concatenate([_unpack(c) for c in frame["counts"]]).view(np.int64)
        total = np.bincount(where, own).astype(np.int64)
        others = np.split(total[where] - own, np.cumsum([len(k) for k in keys])[:-1])
        return frame[["part", "block", "size"]].assign(counts=[_pack(n) for n in others], tokens=total.sum(), distinct=np.count_nonzero(total))

    totals = (in_blocks.groupBy("block").applyInPandas(name_grams, COUNTS)
              .groupBy("part", "size").applyInPandas(sum_up, "part int, block int, size int, counts binary, tokens bigint, distinct bigint"))

    def score(frame: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
        words, lengths = read_words(frame["text"], WordHashes())
        others = dict(list(told.groupby("size")))

        def in_corpus(own: Grams, n: int) -> Grams:
            _, chosen = dealt(own.keys, n, parts)
            for part, counts in zip(others[n]["part"], others[n]["counts"], strict=True):
                own.counts[chosen[part]] += _unpack(counts).view(np.int64)
            return own

        grams = map(in_corpus, count_grams(words, lengths, frame["learned"].to_numpy()), count(1))
        single = next(grams)
        tokens, distinct = (int(others[1][c].sum()) for c in ("tokens", "distinct"))
        starts = np.cumsum(lengths) - lengths
        seen = single.counts[single.at]
        base = np.log10((seen + 1) / (tokens + distinct + 1))
        seen[starts], base[starts] = 0, 0
        known, base = np.add.reduceat(seen > 0, starts, dtype=np.int64), np.add.reduceat(base, starts)
        return pd.DataFrame({
            "id": frame["id"], "learned": frame["learned"], "n_tokens": lengths - 1, "n_known": known, "train_tokens": tokens, "base_score": base,
            "score": Automaton(chain([single], grams), tokens, distinct).read(single.at, lengths)})

    kind = dict(rows.dtypes)["id"]
    return (in_blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInPandas(
        score, f"id {kind}, learned boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
        .withColumnRenamed("id", key))
