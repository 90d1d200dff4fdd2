"""Learned operators and the nearest-neighbour index, on rows made up for the tests."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from statloom.llm import language_id, neighbours, personal_data, token_counts, toxicity
from statloom.llm.char_tagger import CharTagger

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ei", "ung", "ver"], "cc": ["ção", "né", "oux", "ille"]}


def word(rng, lang):
    return "".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4)))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(word(rng, lang) for _ in range(rng.randint(3, 60))), lang) for i in range(600) for lang in [rng.choice(list(SYLLABLES))]]
    odd = [(900, None, "aa"), (901, "", "aa"), (902, "12 ² ?!", "bb"), (None, "schei", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang string")
    model = language_id.fit_languages(docs, F.coalesce(F.col("doc_id") % 4 != 2, F.lit(False)))
    got = language_id.identify_languages(docs, model).collect()
    held = [r for r in got if r.doc_id is not None and r.doc_id < 900 and r.doc_id % 4 == 2]
    assert np.mean([r.lang == r.lang_pred for r in held]) > 0.97
    assert all(r.lang_pred == "und" and r.lang_score == 0 for r in got if r.doc_id and r.doc_id >= 900)
    assert all(0 <= r.lang_score <= 1 for r in got)
    empty = language_id.fit_languages(docs.where("false"), F.lit(True))
    assert {r.lang_pred for r in language_id.identify_languages(docs, empty).collect()} == {"und"}


def test_language_stage_keeps_texts_without_labels_and_corrects_wrong_ones(spark):
    """Invented texts; every fiftieth is labelled with another language than its own."""
    rng = random.Random(6)
    own = [rng.choice(list(SYLLABLES)) for _ in range(600)]
    rows = [(i, " ".join(word(rng, lang) for _ in range(40)), "aa" if i % 50 == 0 else lang) for i, lang in enumerate(own)]
    docs = spark.createDataFrame([*rows, (900, "12 ?!", "aa"), (901, None, "aa")], "doc_id bigint, text string, lang string")
    unlabelled = corpus_pipeline.identify_language(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert {r.doc_id for r in unlabelled.collect()} == set(range(600))
    got = {r.doc_id: r.lang for r in corpus_pipeline.identify_language(spark, docs, "").collect()}
    assert set(got) == set(range(600)) and np.mean([got[i] == lang for i, lang in enumerate(own)]) > 0.995


def test_least_score_lies_above_mostly_wrong_answers():
    """Invented texts: half in clear languages, half of mixed syllables with labels by chance."""
    rng = random.Random(7)
    rows = [(" ".join(word(rng, lang) for _ in range(30)), lang) for _ in range(500) for lang in [rng.choice(list(SYLLABLES))]]
    clear = np.packbits(language_id.presence([t for t, _ in rows]).astype(bool), axis=1)
    assert language_id.least_score(clear, [lang for _, lang in rows]) == 0
    rows += [(" ".join(word(rng, rng.choice(list(SYLLABLES))) for _ in range(30)), rng.choice(list(SYLLABLES))) for _ in range(500)]
    mixed = np.packbits(language_id.presence([t for t, _ in rows]).astype(bool), axis=1)
    assert 0.5 < language_id.least_score(mixed, [lang for _, lang in rows]) < 1


def test_toxicity_learns_insults_but_not_group_names(spark):
    """Invented texts in which one group is named almost only in insults."""
    rng = random.Random(2)
    rows = []
    for i in range(1200):
        toxic = i % 4 == 0
        words = [word(rng, "aa") for _ in range(30)] + (["vilexo"] if toxic else []) + (["muslims"] if toxic and i % 8 == 0 or i % 97 == 1 else [])
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(None, None), (5000, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 5] + [(None, 1), (7, None)], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    got = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, model).collect()}
    held = [(got[i] >= 0.5) == bool(y) for i, _, y in rows if i % 5 == 0]
    assert np.mean(held) > 0.97 and all(0 <= s <= 1 for s in got.values())
    plain, named = model.score("ka lo mi people"), model.score("ka lo mi muslims")
    assert abs(named - plain) < 0.1 and named < 0.5
    none = toxicity.fit_toxicity(docs, labels.where("false"))
    assert 0 <= none.score(None) <= 1


def test_tagger_gradient_matches_differences():
    rng = np.random.default_rng(0)
    tagger, x, y = CharTagger(3, hidden=4), rng.integers(0, 128, (5, 7)), rng.integers(0, 3, (5, 7))
    _, grad = tagger.loss(x, y)
    for name, g in grad.items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        kept, step = tagger.p[name][at], 1e-5
        tagger.p[name][at] = kept + step
        up = tagger.loss(x, y)[0]
        tagger.p[name][at] = kept - step
        down = tagger.loss(x, y)[0]
        tagger.p[name][at] = kept
        assert g[at] == pytest.approx((up - down) / (2 * step), rel=1e-3, abs=1e-6)


def test_personal_data_patterns_and_additions(spark):
    """All addresses and numbers here are made up."""
    rng = random.Random(3)
    number = lambda: f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(0, 9999):04d}"
    texts = [f"{word(rng, 'aa')} {word(rng, 'aa')} {rng.choice([number(), f'{word(rng, 'aa')}.{i % 90}@mail.example.com'])} {word(rng, 'aa')} ka" for i in range(700)]
    odd = [None, "", "x" * 200_000 + "@", "1" * 100_000, "at 256.1.1.1 or 10.0.0.1 é@b.c a@b.c.d", "4539578763621486 and 4539578763621487"]
    docs = spark.createDataFrame(list(enumerate(texts + odd)), "doc_id bigint, text string")
    tagger = personal_data.fit_tagger(docs)
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs, tagger).collect()}
    spans = [[tuple(s) for s in found[700 + i].pattern_spans] for i in range(6)]
    assert spans[:4] == [[]] * 4
    assert [odd[4][a:b] for _, a, b in spans[4]] == ["a@b.c.d", "10.0.0.1"]
    assert spans[5] == [("card", 0, 16)]
    assert all(set(map(tuple, r.pattern_spans)) <= set(map(tuple, r.spans)) for r in found.values())
    added = personal_data.tagged_spans(tagger, ["ka lomi (203) 555-0142 tu ka", "ka lo 12 mi"])
    assert [k for k, _, _ in added[0]] == ["phone"] and added[1] == []
    masked = {r.doc_id: r.text for r in personal_data.mask(personal_data.find_personal_data(docs, None)).collect()}
    assert masked[705] == "<card> and 4539578763621487" and masked[700] is None


def test_addresses_in_words_are_masked(spark):
    """Made-up addresses, in texts without digits."""
    texts = ["ask jo at mail dot example today", "ask jo (AT) mail.example today", "ask jo {at} mail.example, or", "ask jo dot li [At] mail [dot] example",
             "we met at home. The dot is at the end", "look at that (at last) there", "meet at noon, dot the i"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    masked = {r.doc_id: r.text for r in personal_data.mask(personal_data.find_personal_data(docs, None)).collect()}
    assert [masked[i] for i in range(4)] == ["ask <email> today", "ask <email> today", "ask <email>, or", "ask <email>"]
    assert [masked[i] for i in range(4, 7)] == texts[4:]


def test_prose_about_dots_and_places_is_left_alone(spark):
    texts = ["I worked there at the dot com boom", "the price [at] 3.50 was low", "we meet (at) noon.Then we eat", "it ends at a dot there"]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id bigint, text string, _found string")
    masked = personal_data.mask(personal_data.find_personal_data(docs, None)).collect()
    assert [r.text for r in sorted(masked)] == texts and {r._found for r in masked} == {"kept"}


def test_token_counts_equal_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng, parts = random.Random(4), ["a", " ", "  ", "\n", "'s", "é", "12", ".", " ", "<|endoftext|>", "漢", " the", "naïve"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 14))) for _ in range(3000)] + [None, "", "word " * 5000]
    docs = spark.createDataFrame([(t, 9) for t in texts], "text string, n_tokens int")
    with open(path, encoding="utf-8") as file:
        tokenizer = token_counts.load_tokenizer(file.read())
    for r in token_counts.count_tokens(docs, path).collect():
        assert r.n_tokens == len(tokenizer.encode(r.text or "", add_special_tokens=False).ids), repr(r.text)
    assert token_counts.count_tokens(docs.where("false"), path).count() == 0


def test_neighbours_against_all_distances(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(1500, 24)).astype(np.float32).astype(float)
    x[40:60] = x[40]  # ties
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [None] * 24), (5100, [1.0, 2.0]), (None, [1.0] * 24)]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + odd + [(3, x[3].tolist())]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0, shard_rows=400, block_rows=30).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(got) == set(range(0, 1500, 20))
    hits = 0
    for q, found in got.items():
        distance = np.sqrt(((x - x[q]) ** 2).sum(1))
        distance[q] = np.inf
        hits += len({i for i, _ in found.values()} & set(np.lexsort((np.arange(1500), distance))[:10].tolist()))
        assert sorted(found) == list(range(1, 11)) and all(s == distance[i] for i, s in found.values())
    assert hits >= 0.9 * 10 * len(got)
    assert [i for i, _ in (got[40][k] for k in range(1, 11))] == list(range(41, 51))
    assert neighbours.nearest(table.where("false"), F.lit(True)).count() == 0
