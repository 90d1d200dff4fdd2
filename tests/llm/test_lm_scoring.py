"""Language-model scores against a plain automaton, state by state."""

import collections
import math
import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from statloom.llm import lm_scoring
from statloom.llm.words import WordHashes, split_words


class PlainAutomaton:
    """Dictionaries of states (tuples of up to two words) and their arcs."""

    def __init__(self, texts):
        self.counts = collections.Counter()
        for words in texts:
            for n in (1, 2, 3):
                self.counts.update(words[i : i + n] for i in range(n == 1, len(words) - n + 1))
        single = {g: c for g, c in self.counts.items() if len(g) == 1}
        self.size = sum(single.values()) + len(single) + 1

    def chance(self, state, word):
        if not state:
            return (self.counts[word,] + 1) / self.size
        visits = self.counts[state]
        new = visits**lm_scoring.HEAPS
        return (self.counts[*state, word] + new * self.chance(state[1:], word)) / (visits + new)

    def score(self, words):
        state, total = words[:1] if self.counts[words[:1]] else (), 0
        for word in words[1:]:
            while state and not self.counts[*state, word]:  # the failure arc
                visits = self.counts[state]
                total += math.log10(visits**lm_scoring.HEAPS / (visits + visits**lm_scoring.HEAPS))
                state = state[1:]
            total += math.log10(self.chance(state, word))
            state = (*state, word)[-2:] if self.counts[*state, word] else ()
        return total


def made_up_texts(seed, n=60):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(30)]
    texts = [" ".join(rng.choice(words[: rng.randint(1, 30)]) for _ in range(rng.randint(0, 90))) for _ in range(n)]
    return [*texts, texts[0], "", "never seen before", " ".join(rng.choices(words, k=3000))]


def tokens(text):
    return (None, *split_words(text), None)


@pytest.mark.parametrize("stretch", [1, 7, 500])
def test_scores_equal_plain_automaton(spark, monkeypatch, stretch):
    texts = [*made_up_texts(stretch), None]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, learned int").repartition(3)
    plain = PlainAutomaton([tokens(t) for i, t in enumerate(texts) if i % 3])
    monkeypatch.setattr(lm_scoring, "STRETCH", stretch)
    got = {r.doc_id: r for r in lm_scoring.score_texts(docs, F.col("doc_id") % 3 != 0, block_bytes=2000).collect()}
    assert sorted(got) == list(range(len(texts)))
    for i, text in enumerate(texts):
        assert got[i].n_tokens == len(tokens(text)) - 1
        assert got[i].score == pytest.approx(plain.score(tokens(text)), rel=1e-9)


def test_states_and_failure_arcs_equal_plain_automaton():
    texts = made_up_texts(4)
    plain = PlainAutomaton([tokens(t) for t in texts])
    words, lengths = lm_scoring.read_words(pd.Series(texts), WordHashes())
    grams = list(lm_scoring.count_grams(words, lengths, np.ones(len(texts), bool)))
    size = plain.size
    singles = sum(len(g) == 1 for g in plain.counts)
    machine = lm_scoring.Automaton(grams, size - singles - 1, singles)
    assert len(machine.fail) == 1 + sum(len(g) < 3 for g in plain.counts)
    assert len(machine.arcs) == 1 + len(plain.counts)
    number = {word: n for text, start in zip(texts, np.cumsum(lengths) - lengths, strict=True) for word, n in zip(tokens(text), grams[0].at[start:], strict=False)}
    states = {(): 0}
    for gram in sorted((g for g in plain.counts if len(g) < 3), key=len):
        state = states[gram[:-1]]
        reached, _ = machine.step(np.array([state]), np.array([number[gram[-1]]]))
        states[gram] = reached[0]
        assert machine.fail[reached[0]] == states[gram[1:]]


def test_probabilities_of_all_words_add_up_to_one():
    plain = PlainAutomaton([tokens(t) for t in made_up_texts(9)])
    words = [g[0] for g in plain.counts if len(g) == 1]
    for state in [(), *[g for g in plain.counts if len(g) < 3 and g[-1] is not None][:50]]:
        assert sum(plain.chance(state, w) for w in [*words, "unknown"]) == pytest.approx(1)


def test_an_automaton_takes_bounded_memory_for_each_word():
    """N-grams of each size are let go once the next longer ones have used them."""
    words = np.random.default_rng(3).integers(1, 2**60, 300_000, dtype=np.uint64) % np.uint64(50_000)
    lengths = np.full(300, 1000)
    tracemalloc.start()
    try:
        lm_scoring.Automaton(lm_scoring.count_grams(words, lengths, np.ones(300, bool)), len(words), 50_000)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 230 * len(words)
