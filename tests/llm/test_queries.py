"""Jobs over whole tables, against plain versions of what each returns."""

import collections
import hashlib
import math
import os
import re
import zlib

import numpy as np
import pytest
from conftest import data_dir

from statloom.llm import queries
from statloom.llm.words import split_words

#: Patterns of personal data, in the order in which their spans are listed.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def fold(key, folds):
    return zlib.crc32(str(key).encode()) % folds


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    """The text of every document; keys are unique."""
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_near_duplicate_groups(spark, folder, texts):
    words = {i: split_words(t) for i, t in texts.items()}
    sets = {i: {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set() for i, w in words.items()}
    group = {i: i for i in texts}
    for i in texts:
        for j in texts:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {tuple(r)[:4] for r in queries.near_duplicate_groups(spark, folder).select("doc_id", "n_shingles", "component_id", "kept").collect()}
    assert got == {(i, len(sets[i]), group[i], group[i] == i) for i in texts}


def test_text_likelihoods(spark, folder, texts):
    tokens = {i: [*split_words(t), None] for i, t in texts.items()}
    counts = collections.Counter(w for i, ws in tokens.items() if fold(i, 7) != 2 for w in ws)
    total = sum(counts.values())
    rows = queries.text_likelihoods(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(texts) and len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (fold(r.doc_id, 7) == 2, len(own), total)
        assert r.n_known == sum(counts[w] > 0 for w in own)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_document_token_counts(spark, folder, texts):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    sizes = {i: len(tokenizer.encode(t, add_special_tokens=False).ids) for i, t in texts.items()}
    got = {tuple(r) for r in queries.document_token_counts(spark, folder).select("doc_id", "n_bytes", "n_tokens", "over_limit").collect()}
    assert got == {(i, len(t.encode()), sizes[i], sizes[i] > 1024) for i, t in texts.items()}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    def holds(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".")),
                "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]

    return [(kind, m.start(), m.end()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if holds(kind, m[0])]


def test_personal_data_spans(spark, folder, texts):
    rows = queries.personal_data_spans(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = plain_spans(texts[r.doc_id])
        kinds = collections.Counter(kind for kind, _, _ in spans)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(kinds[k] for k in PATTERNS)
        listed = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r.spans.split(","))


def test_license_notices(spark, folder, texts):
    """Here, every notice is one of the short ones, in its usual words."""
    notices = {"GPL-3.0": "GNU General Public License, version 3", "MIT": "Released under the MIT License",
               "CC-BY-NC-4.0": "Licensed under CC BY-NC 4", "Apache-2.0": "Licensed under the Apache License, Version 2"}
    got = {(r.doc_id, r.license) for r in queries.license_notices(spark, folder).collect()}
    assert got == {(i, name) for i, t in texts.items() for name, notice in notices.items() if notice in t}


def test_benchmark_leaks_include_all_literal_copies(spark, folder, texts):
    items = {r.item_id: " ".join((r.text or "").lower().split()) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    flat = {i: " ".join(t.lower().split()) for i, t in texts.items()}
    copies = {(i, item) for i, t in flat.items() for item, words in items.items() if words and words in t}
    assert copies <= {(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, folder).collect()}


def test_source_mix(spark, folder, texts):
    rows = queries.source_mix(spark, folder).collect()
    size = {i: len(split_words(t)) for i, t in texts.items()}
    assert {(r.doc_id, r.size) for r in rows} == set(size.items())
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    assert {r.target <= 2 * r.source_size + 1e-6 for r in rows} == {True}


def test_nearest_vectors(spark, folder):
    table = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    usable = {i: np.array(v, float) for i, v in table.items() if v and None not in v and np.isfinite(v).all() and np.any(v)}
    ids = np.array(sorted(usable))
    vectors = np.array([usable[i] for i in ids])
    got = collections.defaultdict(list)
    for r in queries.nearest_vectors(spark, folder).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    assert set(got) == {i for i in usable if i % 100 == 0}
    hits = 0
    for query, found in got.items():
        distance = dict(zip(ids, np.sqrt(((vectors - usable[query]) ** 2).sum(1)), strict=True))
        del distance[query]
        assert found == sorted(found, key=lambda f: (f[1], f[0])) and len(found) == min(10, len(distance))
        assert all(score == pytest.approx(distance[i]) for i, score in found)
        hits += len({i for i, _ in found} & set(sorted(distance, key=lambda i: (distance[i], i))[:10])) / len(found)
    assert hits / len(got) >= 0.9


def test_learned_labels_hold_on_unseen_documents(spark):
    folder = data_dir("sf0.01")
    docs = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    rows = queries.document_languages(spark, folder).collect()
    assert {(r.doc_id, r.held_out) for r in rows} == {(i, fold(i, 4) == 2) for i in docs}
    judged = [r.lang_pred == docs[r.doc_id].lang for r in rows if r.held_out and docs[r.doc_id].lang and r.lang_pred != "und"]
    assert np.mean(judged) > 0.97

    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = queries.document_toxicity(spark, folder).collect()
    assert {(r.doc_id, r.held_out) for r in rows} == {(i, fold(i, 5) == 0) for i in docs}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert np.mean([r.predicted == toxic[r.doc_id] for r in rows if r.held_out and toxic.get(r.doc_id) is not None]) > 0.9
