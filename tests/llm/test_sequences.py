"""Periodic runs, prefix trees and packing on small made-up rows, against plain versions of the same rules."""

import collections
import hashlib
import json
import os
import random
import zlib

import numpy as np
import pytest

from statloom.llm import packing, periodic_runs, prefix_tree
from statloom.llm.token_ids import TokenIds, merge_ranks


def tokenizer_path():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


# -- runs ---------------------------------------------------------------------------------

def plain_runs(words):
    """Every maximal stretch of each period; equal stretches keep the smallest period."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(12, 2 * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted((start, length, q) for (start, length), q in found.items())


def repetitive(rng):
    n, letters = rng.randint(0, 150), rng.choice([1, 2, 2, 3, 6])
    words = [rng.randrange(letters) for _ in range(n)]
    if n > 4 and rng.random() < 0.6:
        start, period = rng.randrange(n), rng.randint(1, n // 2)
        words = words[:start] + [words[start + i % min(period, n - start)] for i in range(n - start)]
    return words + words[::-1] if rng.random() < 0.2 else words


@pytest.mark.parametrize("seed", range(5))
def test_runs_equal_plain_search(seed):
    rng = random.Random(seed)
    for _ in range(200):
        words = repetitive(rng)
        assert [tuple(r) for r in periodic_runs.runs_of(np.array(words, np.int64)).tolist()] == plain_runs(words)


def test_runs_of_odd_texts_and_collapsed_text(spark):
    texts = ["say it again " * 6 + "stop", None, "", " \n\t", "one", "No break " * 12, "x " * 30_000, "a b c d e f g h i j k l m"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(0, texts[0], "clash"), (None, "Oh oh " * 7, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, repeats string").repartition(2)
    got = periodic_runs.find_runs(docs)
    assert got.columns == docs.columns
    by_text = {r.text: (r.repeats.collapsed, [tuple(x) for x in r.repeats.runs]) for r in got.collect()}
    assert by_text[texts[0]] == ("say it again stop", [(0, 18, 3)])
    assert by_text[None] == by_text[""] == by_text[" \n\t"] == ("", [])
    assert by_text["one"] == ("one", []) and by_text[texts[5]] == ("No break", [(0, 12, 1)])
    assert by_text[texts[6]] == ("x", [(0, 30_000, 1)]) and by_text["Oh oh " * 7] == ("Oh oh", [(0, 14, 2)])
    assert periodic_runs.find_runs(docs.limit(0)).collect() == []


# -- prefix tree --------------------------------------------------------------------------

def plain_tree(talks):
    members, children = collections.defaultdict(list), collections.Counter()
    for conv in sorted(talks):
        for depth in range(len(talks[conv]) + 1):
            members[tuple(talks[conv][:depth])].append(conv)
    children.update(node[:-1] for node in members if node)
    rows = []
    for node, convs in members.items():
        below = [m for m in members if m[: len(node)] == node]
        ends = ",".join(str(c) for c in convs if len(talks[c]) == len(node))
        rows.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children[node], sum(not children[m] for m in below),
                     sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("shard_bits", [1, 3, 16])
def test_prefix_tree_equals_plain_tree(spark, monkeypatch, shard_bits):
    """Shards of two conversations put most nodes on a border."""
    monkeypatch.setattr(prefix_tree, "SHARD_BITS", shard_bits)
    rng = random.Random(shard_bits)
    turns = [("user", "hi"), ("assistant", "é" * 9), ("user", ""), ("", "long " * 3000), ("use", "rhi")]  # made-up turns
    talks = {c: [rng.choice(turns) for _ in range(rng.choice([1, 2, 3, 4, 60 if c == 7 else 2]))] for c in range(60)}
    talks |= {c: talks[1] for c in range(100, 140)} | {200: []}
    rows = [(c, None if i == 0 else i, role or None, text or None, "clash") for c, talk in talks.items() for i, (role, text) in enumerate(talk)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, place string")
    everyone = spark.createDataFrame([(c,) for c in talks], "conv_id bigint")
    got = prefix_tree.prefix_tree(prefix_tree.encode_turns(frame), everyone)
    assert sorted(map(tuple, got.collect()), key=repr) == plain_tree(talks)


def test_prefix_tree_of_nothing_and_of_repeated_turns(spark):
    kind = "conv_id bigint, turn int, role string, text string"
    assert prefix_tree.prefix_tree(prefix_tree.encode_turns(spark.createDataFrame([], kind))).collect() == []
    same = spark.createDataFrame([(3, 1, "user", "hi"), (3, 1, "user", "hi"), (3, 1, "user", "ah")], kind)
    got = prefix_tree.prefix_tree(prefix_tree.encode_turns(same)).collect()
    assert sorted((r.depth, r.n_convs, r.n_children) for r in got) == [(0, 1, 1), (1, 1, 1), (2, 1, 1), (3, 1, 0)]


# -- packing ------------------------------------------------------------------------------

def test_ids_equal_the_tokenizers_own():
    with open(tokenizer_path(), encoding="utf-8") as file:
        definition = file.read()
    encoder, rng = TokenIds(definition), random.Random(3)
    assert encoder.fast
    parts = [*"ab Z0 ,.\n\t'éß漢ไ😀‍ ", "'s", "don't ", "<|endoftext|>", "  ", "word", " word"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(3000)] + [" " * 100_000 + "x", "a" * 100_000]
    for text in texts:
        assert encoder.of(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    unordered = json.loads(definition)
    unordered["model"]["merges"].reverse()
    assert merge_ranks(json.dumps(unordered)) is None


@pytest.mark.parametrize("capacity", [1024, 100, 1])
def test_pieces_hold_each_id_once_with_little_padding(spark, capacity):
    from tokenizers import Tokenizer

    rng = random.Random(capacity)
    texts = [" ".join(rng.choices(["the", "quick", "été", "zzyzx", "\n"], k=int(rng.paretovariate(0.6) * 20) % 9000)) for _ in range(400)]
    rows = [(i, t, "clash") for i, t in enumerate([None, "", *texts])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string").repartition(3)
    pieces = packing.pack(docs, tokenizer_path(), capacity).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path())
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for key, text, _ in rows:
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted(by_doc[key], key=lambda p: p.start)
        assert [p.start for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
        assert b"".join(p.ids for p in own) == np.array(want, "<u4").tobytes() and {p.doc_tokens for p in own} == {len(want)}
    padding = total = 0
    for sequence in by_sequence.values():
        sequence.sort(key=lambda p: p.offset)
        assert [p.offset for p in sequence] == [0, *np.cumsum([p.length for p in sequence])[:-1]]
        length = sum(p.length for p in sequence)
        assert length <= capacity
        padding += 0 if length & (length - 1) == 0 else capacity - length
        total += length
    assert padding <= 0.02 * total


def test_packing_keeps_repeated_and_null_keys_apart(spark):
    rows = spark.createDataFrame([(None, "a b"), (2**60 + 1, "a b"), (2**60 + 1, "a b")], "doc_id bigint, text string")
    pieces = packing.pack(rows, tokenizer_path()).collect()
    assert sorted(str(p.doc_id) for p in pieces if p.start == 0) == [str(2**60 + 1)] * 2 + ["None"]
    assert {zlib.crc32(p.ids) for p in pieces if p.length == 3} <= {zlib.crc32(pieces[0].ids)}
    assert packing.pack(rows.limit(0), tokenizer_path()).collect() == []
