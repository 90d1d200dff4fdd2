"""Operators over text corpora, on small invented rows, against plain versions of the same rules."""

import collections
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from statloom.llm import decontamination, license_scan, lm_scoring, mixing, near_dedup
from statloom.llm.words import split_words

COLUMNS = "doc_id bigint, text string, lang string, source string, id bigint, _key string"
WORDS = [f"w{i}" for i in range(400)]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def edited(text, every, word="edited"):
    return " ".join(f"{word}{i}" if i % every == 0 else w for i, w in enumerate(text.split(), 1))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near-copies of one original, odd rows, repeated and null keys."""
    base = prose(1, 300)
    texts = [base, base, *(edited(base, 60, f"e{k}x") for k in range(60)), *(edited(base, 18, f"f{k}x") for k in range(10))]
    texts += [None, "", " \n\t", "one", "ONE", "a b c", prose(2, 5000), *(prose(s, 80) for s in range(3, 30))]
    out = [(i, t, "xx" if i % 3 else None, f"s{i % 3}" if i % 5 else None, 7, "clash") for i, t in enumerate(texts)]
    return out + [out[5], (None, prose(99, 50), None, None, 7, ""), (5, prose(98, 50), "yy", "s0", 7, "")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


def shingles(text, k):
    words = split_words(text)
    return frozenset(tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))) if words else frozenset()


def test_words_break_only_at_named_characters():
    assert split_words("A B\x1cc\x0bD É") == ["a b\x1cc".encode(), b"d", "É".encode()]
    assert split_words(None) == []


@pytest.mark.parametrize("k", [4, 5])
def test_near_duplicates_equal_all_pairs(docs, rows, k):
    sets = [shingles(r[1], k) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for r, g in zip(rows, group, strict=True):
        if r[0] is not None:
            least[g] = min(least.get(g, r[0]), r[0])
    want = collections.Counter((r[0], len(s), least.get(g) if s else r[0]) for r, s, g in zip(rows, sets, group, strict=True))
    got = near_dedup.near_duplicates(docs, k).collect()
    assert collections.Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_one_of_each_group_stays_with_its_columns(docs, rows):
    kept = near_dedup.keep_one(docs)
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    near = [t for t in texts if t and t.startswith("w") and len(split_words(t)) == 300]
    assert rows[0][1] in near and len(near) <= 11


def test_language_model_counts_and_knows_copies(spark, docs, rows):
    scored = {(r.doc_id, r.n_tokens): r for r in lm_scoring.score_texts(docs, F.coalesce(F.col("doc_id") % 7 != 1, F.lit(False))).collect()}
    words = [[*split_words(r[1]), None] for r in rows]
    seen = collections.Counter(w for r, ws in zip(rows, words, strict=True) if r[0] is not None and r[0] % 7 != 1 for w in ws)
    for r, ws in zip(rows, words, strict=True):
        got = scored[r[0], len(ws)]
        assert (got.n_known, got.train_tokens) == (sum(w in seen for w in ws), seen.total())
        assert got.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (seen.total() + len(seen) + 1)) for w in ws))
    assert scored[1, 301].score > scored[1, 301].base_score + 100  # its copy was learned from


def test_words_with_half_a_hash_in_common_are_counted_apart(spark):
    """The 64-bit hashes of w132353 and w429985 agree in their upper 32 bits and their last 4."""
    texts = ["w132353 w132353", "w132353", "w429985"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r for r in lm_scoring.score_texts(docs, F.col("doc_id") < 2, block_bytes=8).collect()}
    assert [got[i].n_known for i in range(3)] == [3, 2, 1]
    assert got[2].base_score == pytest.approx(math.log10(1 / 8) + math.log10(3 / 8))
    learned = {r.doc_id: r for r in lm_scoring.score_texts(docs, F.lit(True), block_bytes=8).collect()}
    assert learned[2].base_score == pytest.approx(math.log10(2 / 11) + math.log10(4 / 11))


def test_scores_follow_the_longest_known_state_and_add_up(spark):
    """Against a plain automaton of up to three words; None is the end of a text."""
    rng = random.Random(8)
    texts = [" ".join(rng.choice("abcde") for _ in range(rng.randint(0, 6))) for _ in range(60)] + ["a b zz", "zz a b c", "a b a b"]
    words = [[None, *split_words(t), None] for t in texts]
    learned = range(40)
    counts = collections.Counter(w for i in learned for w in words[i][1:])
    arcs = collections.defaultdict(collections.Counter)
    for i in learned:
        for at in range(1, len(words[i])):
            for n in (1, 2):
                if at >= n:
                    arcs[tuple(words[i][at - n : at])][words[i][at]] += 1

    def plain(history, word):
        if not history:
            return (counts[word] + 1) / (counts.total() + len(counts) + 1)
        visits = arcs[history].total()
        new = visits**lm_scoring.HEAPS
        shorter = plain(history[1:], word)
        return (arcs[history][word] + new * shorter) / (visits + new) if visits else shorter

    for history in [*arcs, (b"zz", b"a")]:
        assert sum(plain(history, w) for w in [*counts, b"unknown"]) == pytest.approx(1)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for r in lm_scoring.score_texts(docs, F.col("doc_id") < 40, block_bytes=100).collect():
        ws = words[r.doc_id]
        want = sum(math.log10(plain(tuple(ws[max(0, at - 2) : at]), ws[at])) for at in range(1, len(ws)))
        assert r.score == pytest.approx(want), texts[r.doc_id]


def test_changed_numbers_and_names_are_found_if_consistent(spark):
    question = "Anna buys 12 apples for 5 euros and gives 12 apples to Maria before she walks 3 km home alone"
    docs = spark.createDataFrame([
        (1, f"{prose(1, 40)} {question} {prose(2, 40)}"),
        (2, f"{prose(3, 40)}. {question.replace('12', '48').replace('Maria', 'Petra').replace('3 km', '9 miles')}"),
        (3, f"{prose(4, 40)} {question.replace('gives 12', 'gives 77')}"),
        (4, prose(5, 500)), (5, None), (6, ""), (None, question), (1, prose(6, 30)),
    ], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(7, question), (8, None), (9, "too short"), (None, "")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_items(docs, benchmark).collect()}
    assert found == {(1, 7), (2, 7), (None, 7)}
    assert decontamination.without_items(docs, benchmark).count() == 5


def test_copies_with_one_slip_are_found(spark):
    """A made-up item names a year and a person twice; copies have one of the two changed."""
    item = f"in 2020 we met Maria and {prose(40, 40)} until 2020 came and Maria left us"
    year, name = item.replace("until 2020", "until 2021"), item.replace("and Maria left", "and Mraia left")
    docs = spark.createDataFrame([(1, f"{prose(41, 30)} {year} {prose(42, 30)}"), (2, name), (3, prose(43, 90))], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id bigint, text string")
    found = {r.doc_id: r.share for r in decontamination.find_items(docs, benchmark).collect()}
    assert set(found) == {1, 2} and all(0.85 < share < 1 for share in found.values())


def test_short_items_and_scripts_without_spaces_are_found(spark):
    """Made-up questions; the Chinese ones are a clause and a sentence with another number."""
    items = {1: "Name 3 rivers", 2: "天空为什么", 3: "小明有12个苹果，他又买了几个苹果？", 4: "你好吗", 5: "", 6: "?!"}
    docs = spark.createDataFrame([
        (1, "Name 3 rivers"), (2, f"{prose(1, 30)} name 3 Rivers! {prose(2, 30)}"), (3, "Name 4 rivers"), (4, "我想知道天空为什么是蓝色的。"),
        (5, "问题：小明有48个苹果，他又买了几个苹果？"), (6, "他说你好吗。"), (7, "name rivers 3"), (8, ""), (9, None),
    ], "doc_id bigint, text string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_items(docs, benchmark).collect()}
    assert found == {(1, 1), (2, 1), (4, 2), (5, 3), (6, 4)}


def test_license_notices(spark):
    text = "Licensed under the GNU General Public License, version 3."
    docs = spark.createDataFrame([
        (1, f"{prose(1, 3000)} {text}"), (2, f"released UNDER the MIT license\n{prose(2, 100)}\nLicensed under CC BY-NC 4.0."),
        (3, prose(3, 200)), (4, None), (5, "the general public under the licence"), (2, ""),
    ], "doc_id bigint, text string")
    got = {(r.doc_id, r.license) for r in license_scan.find_licenses(docs).collect()}
    assert got == {(1, "GPL-3.0"), (2, "MIT"), (2, "CC-BY-NC-4.0")}


def test_full_texts_and_headers_are_told_apart(spark):
    """Every text that comes with the library is found as itself alone: between other words, with some words changed, and beside each other."""
    full = {name: text for name, text in license_scan.known_licenses() if len(text.split()) > 64}
    headers = [(name, text) for name, text in license_scan.NOTICES if len(text.split()) > 30]
    rows = [(f"{name} text", f"{prose(i, 700)} {text} {prose(i + 50, 90)}", {name}) for i, (name, text) in enumerate(full.items())]
    rows += [(f"{name} changed", edited(text, 70), {name}) for name, text in full.items() if len(text.split()) > 500]
    rows += [(f"{name} header {i}", f"/*\n * {text}\n */ {prose(i, 30)}", {name}) for i, (name, text) in enumerate(headers)]
    rows += [("both", f"{headers[0][1]} {prose(7, 20)} {dict(headers)['AGPL-3.0']}", {headers[0][0], "AGPL-3.0"}),
             ("all", " ".join(full.values()), set(full)), ("half", " ".join(full["Apache-2.0"].split()[:700]), set())]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id string, text string")
    got = collections.defaultdict(set)
    for r in license_scan.find_licenses(docs).collect():
        got[r.doc_id].add(r.license)
    assert {name: got[name] for name, _, _ in rows} == {name: expected for name, _, expected in rows}


def filled(sizes, budget=1.5, repeats=2):
    """Targets by repeated sharing, as the rule is worded."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    share = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full, rest = set(), budget * sum(sizes.values())
    while True:
        left = rest - sum(repeats * sizes[s] for s in full)
        level = left / max(1, sum(share[s] for s in names if s not in full))
        over = {s for s in names if s not in full and share[s] * level > repeats * sizes[s]}
        if not over:
            return {s: repeats * sizes[s] if s in full else share[s] * level for s in names}
        full |= over


def test_mix_meets_targets(spark, docs, rows):
    rng = random.Random(4)
    more = [(i, prose(i, rng.randint(1, 60)), None, rng.choice(["s0", "s0", "s0", "s1", "é", None]), 1, "") for i in range(1000, 3000)]
    table = spark.createDataFrame(more, COLUMNS)
    got = mixing.mix_sources(table).collect()
    sizes = collections.Counter()
    for r in more:
        sizes[r[3]] += len(split_words(r[1]))
    taken = collections.Counter()
    for r in got:
        assert r.size == len(split_words(r.text)) and r.copies in (0, 1, 2)
        taken[r.source] += r.size * r.copies
    for source, target in filled(sizes).items():
        assert next(r.target for r in got if r.source == source) == pytest.approx(target)
        assert abs(taken[source] - target) <= 150
    again = {(r.doc_id, r.copies) for r in mixing.mix_sources(table.repartition(5)).collect()}
    assert again == {(r.doc_id, r.copies) for r in got}
    assert mixing.mix_sources(docs).count() == len(rows)


def test_empty_tables(spark, docs):
    none = docs.where("false")
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    assert near_dedup.near_duplicates(none).count() == 0
    assert lm_scoring.score_texts(none, F.lit(True)).count() == 0
    assert decontamination.find_items(none, benchmark).count() == 0
    assert decontamination.find_items(docs, benchmark).count() == 0
    assert license_scan.find_licenses(none).count() == 0
    assert mixing.mix_sources(none).count() == 0


def test_a_list_of_numbers_only_matches_its_own_values(spark):
    benchmark = spark.createDataFrame([(1, "2, 4, 6, 8, 10, 12"), (2, "Tom has 3 apples and buys 4 more apples at the shop")], "item_id bigint, text string")
    texts = ["the scores were 31 22 14 9 77 yesterday", "go on: 2, 4, 6, 8, 10, 12 and so on", "Well, Ann has 5 apples and buys 9 more apples at the shop", "1 2 3 4 5 6 7 8 9"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_items(docs, benchmark).collect()} == {(1, 1), (2, 2)}
