"""Language, quality, tokens and notices; texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import time
import zlib

import numpy as np
import pytest

from tracklake.llm import language, licenses, quality, tokens

WORDS = {"xa": "alba bara cora dora", "yo": "ulmo wulo yolo zulo"}


def in_language(lang: str, draw: random.Random) -> str:
    return " ".join(draw.choice(WORDS[lang].split()) + draw.choice(["", "", "n"]) for _ in range(30))


def test_languages_of_held_out_documents(spark):
    draw = random.Random(1)
    rows = [(k, in_language(lang, draw), lang, "x") for k, lang in enumerate(["xa", "yo"] * 60)]
    odd = [(900, None, "xa", None), (901, "12 !?", "xa", None), (902, "", None, None), (903, "wulonn", None, None), rows[0]]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string")
    got = language.identify(spark, docs, language.fit(spark, docs)).collect()
    found = {r["doc_id"]: r for r in got}
    assert len(got) == len(rows) + len(odd)
    assert all(found[k]["lang_pred"] == lang for k, _, lang, _ in rows)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) and 0 <= r["score"] <= 1 for r in got)
    assert [found[k]["lang_pred"] for k in (900, 901, 902, 903)] == ["und", "und", "und", "yo"]
    unlabelled = docs.filter("lang is null")
    assert {r["lang_pred"] for r in language.identify(spark, unlabelled, language.fit(spark, unlabelled)).collect()} == {"und"}


def test_languages_never_learned_have_few_known_words(spark):
    draw = random.Random(3)
    rows = [(k, in_language(lang, draw), lang) for k, lang in enumerate(["xa", "yo"] * 60)]
    chinese = "".join(chr(0x4E00 + k) for k in range(40))
    rows += [(200 + k, " ".join("".join(draw.choice(("", c)) for c in chinese) for _ in range(9)), "zh") for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for learned, bound in ((docs, {"most_words": None, "most_grams": None}), (docs.filter("lang <> 'yo'"), {})):
        found = language.identify(spark, docs, language.fit(spark, learned, **bound)).filter("held_out").join(docs, "doc_id").collect()
        known = {lang: [r["known"] for r in found if r["lang"] == lang] for lang in ("xa", "yo", "zh")}
        assert min(known["xa"] + known["zh"]) > 0.7
        assert min(known["yo"]) > 0.7 if bound else max(known["yo"]) < 0.3


def test_every_word_is_scored_by_its_longest_known_parts():
    """Scores against a plain reading of the rule, with frequencies made up for the test."""
    draw = np.random.default_rng(5)
    words = {w: k for k, w in enumerate(["alba", "bora", "ulmo"])}
    grams = {g: k for k, g in enumerate(["_", "a", "b", "al", "_b", "bor", "ora_", "lmo"])}
    scores, gram_scores = (draw.standard_normal((n, 2)).astype(np.float32) for n in (len(words), len(grams)))
    model = language.LanguageModel(["xa", "yo"], words, scores, np.array([[1, 0], [1, 1], [0, 1]], bool), np.array([0.5, 1.0]), grams, gram_scores)

    def alone(word: str) -> np.ndarray:
        if word in words:
            return scores[words[word]]
        for n in (4, 3, 2, 1):
            own = [grams[g] for k in range(len(word) + 3 - n) if (g := f"_{word}_"[k : k + n]) in grams]
            if own:
                return gram_scores[own].mean(axis=0)
        return np.zeros(2)

    texts = ["alba bora", "albo zora 7 ALBA", "x", "", None, "borabora ulmo qqq"]
    totals, known = language.Scorer(model).totals(texts)
    assert np.allclose(totals, [sum((alone(w) for w in re.findall("[a-z]+", (t or "").lower())), np.zeros(2)) for t in texts], atol=1e-5)
    assert np.allclose(known, [[1, 0.5], [2 / 3, 0], [0, 0], [0, 0], [0, 0], [0, 4 / 15]])


def test_quality_of_long_texts(monkeypatch):
    """A text read piece by piece gets the score of the whole; one for fitting gives evenly spread passages."""
    import pyarrow as pa

    text = "".join(random.Random(8).choice("abc é#\n") for _ in range(20_000))
    model = quality.PassageModel()
    counts, passages = quality.passage_counts(pa.array([text]))
    whole = model.forward(quality._scaled(counts), passages)["p"]
    monkeypatch.setattr(quality, "_PIECE_PASSAGES", 3)
    assert model.scores(pa.array([text])) == pytest.approx(whole, abs=1e-6)
    assert len(model.scores(pa.array([text, None, ""]))) == 3 and len(model.scores(pa.array([None], pa.string()))) == 1
    data = text.encode()
    assert quality.spread_passages(text, 100) == data and quality.spread_passages(None, 4) == b""
    some = quality.spread_passages(text, 4)
    assert some[:1024] == data[:1024] and data.endswith(some[3072:]) and 3072 < len(some) <= 4096


def test_quality_of_held_out_documents(spark):
    draw = random.Random(2)
    rows = []
    for k in range(300):
        clean = "\n".join(in_language("xa", draw) for _ in range(20))
        rows.append((k, clean if k % 3 else clean[:1500] + clean[1500:].replace(" ", "### ")))
    docs = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(300)] + [(None, 1), (3, None)], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in quality.score(spark, docs, quality.fit(spark, docs, labels)).collect()}
    held = [r for r in got.values() if r["held_out"] and r["doc_id"] < 900]
    assert np.mean([r["predicted"] == int(r["doc_id"] % 3 > 0) for r in held]) > 0.95
    assert all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.3) for r in got.values()) and len(got) == 302
    assert quality.fit(spark, docs, labels.limit(0)) is None
    assert {r["score"] for r in quality.score(spark, docs, None).collect()} == {0.5}


def test_quality_gradients():
    draw = np.random.default_rng(0)
    x, passages, y = draw.random((5, quality.FEATURES)), np.array([3, 2]), np.array([1.0, 0.0])
    model = quality.PassageModel()
    model.w = {k: v.astype(np.float64) for k, v in model.w.items()}

    def loss() -> float:
        p = model.forward(x, passages)["p"]
        return float(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)))

    for name, slope in model.gradients(x, passages, y).items():
        flat = model.w[name].reshape(-1)
        at, step = len(flat) // 2, 1e-5
        flat[at] += step
        up = loss()
        flat[at] -= 2 * step
        assert (up - loss()) / (2 * step) == pytest.approx(slope.reshape(-1)[at], abs=1e-6)
        flat[at] += step


def test_tokens_match_the_library(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from sentencepiece import SentencePieceProcessor

    model = os.path.join(folder, "piece_bpe_32k.model")
    draw, signs = random.Random(4), "ab e  \n\t▁é日\U0001f600ﬁthe(){}\r0<s>\x00"
    texts = ["".join(draw.choice(signs) for _ in range(draw.randrange(60))) for _ in range(2000)]
    texts += [None, "", " ", "<s></s><unk><0x0A>", "tokens " * 5000, "x" * 50_000]
    docs = spark.createDataFrame([(k, t, "c") for k, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    got = {r["doc_id"]: r for r in tokens.count_tokens(spark, docs, model).collect()}
    want = [len(x) for x in SentencePieceProcessor(model_file=model).encode([t or "" for t in texts])]
    assert [got[k]["n_tokens"] for k in range(len(texts))] == want
    assert all(got[k]["n_bytes"] == len((t or "").encode()) for k, t in enumerate(texts))
    assert [k for k in got if got[k]["over_limit"]] == [k for k, n in enumerate(want) if n > 4096]


def test_notices_match_brute_force(spark):
    draw = random.Random(6)
    words = "CC by-NC by 4.0 general Public license, all rights reserved é the MIT released under ccé 7".split()
    texts = [" ".join(draw.choice(words) for _ in range(draw.randrange(200))) for _ in range(300)] + [None, "", "cc-by"]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, labels int")
    for r in licenses.find_notices(spark, docs).collect():
        own = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (texts[r["doc_id"]] or "").lower())
        places = [(k, p.label) for p in licenses.PHRASES for k in range(len(own)) if own[k : k + len(p.text.split())] == p.text.split()]
        starts = [k for k, _ in places]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (len(own), len(places), min(starts, default=None), max(starts, default=None))
        assert r["base_labels"] == ",".join(sorted({x for _, x in places}))
        join = licenses.TemplateJoin([*licenses.PHRASES, *licenses.NOTICES], {})
        found = set(r["base_labels"].split(",")) - {""}
        for t in licenses.NOTICES:
            need = set(licenses.ascii_words(t.text))
            blocks = [{w.encode() for w in own[k : k + 2 * join.step]} for k in range(0, max(1, len(own)), join.step)]
            if any(len(need & b) >= t.share * len(need) - 1e-9 and set(licenses.ascii_words(t.names)) <= b for b in blocks):
                found.add(t.label)
        assert r["labels"] == ",".join(sorted(found))


def test_no_license_without_its_name(spark):
    texts = {
        "It is released under the Apache License.": "", "Subject to the terms of the Eclipse Public License v. 2.0.": "",
        "Driver's license requirements were released under the new rules.": "", "Released under the MIT license.": "mit",
        "Licensed under the Apache License, 2.0": "apache-2.0", "under the GNU General Public License": "gpl",
        "Subject to the Mozilla Public License, v. 2.0, terms of the": "mpl-2.0",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {list(texts)[r["doc_id"]]: r["labels"] for r in licenses.find_notices(spark, docs).collect()} == texts


def test_long_runs_take_seconds():
    """Pieces made up for the test; the long parts are merged as the short ones are, and a million characters stay quick."""
    pieces = [(p, -float(k)) for k, p in enumerate("aa aaa ab ba abab b a aaaa ▁a ▁ c".split())]
    merger, draw = tokens.PairMerger(pieces), random.Random(9)
    for _ in range(300):
        word = "".join(draw.choice("aaabbcé") for _ in range(draw.randrange(1, 40)))
        symbol = [merger.ids.get(c, -1) for c in word]
        weight = [len(c.encode()) for c in word]
        assert merger._count_long(symbol, weight) == merger.count([word])[0]
    start = time.time()
    assert merger.count(["a" * 1_000_000, "é" * 1_000_000]).tolist() == [250_000, 2_000_000] and time.time() - start < 60
