"""The recurrent model: frequencies by plain counting, slopes by small steps, and held-out texts (all made up)."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import recurrent


def plain_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), "\n"]


@pytest.fixture(scope="module")
def texts():
    """Two invented languages, each with words of its own."""
    draw = random.Random(3)
    languages = [[a + b + c for a in "bdfgklm" for b in vowels for c in ("", "n", "r", "st")] for vowels in ("aeiou", "äöüyw")]
    rows = [(i, " ".join(draw.choices(languages[i % 2], k=draw.randint(20, 120)))) for i in range(1200)]
    rows += [(5000, None), (5001, ""), (5002, "  \n "), (None, "Ban BAN ban É\x1cé"), (5003, "nowhere else " * 3000), (7, "ban bar")]
    return rows


@pytest.mark.parametrize("common", [50, recurrent.COMMON])
def test_scores(spark, texts, common, monkeypatch):
    monkeypatch.setattr(recurrent, "COMMON", common)
    monkeypatch.setattr(recurrent, "WORDS", 40)
    docs = spark.createDataFrame([(*t, 1) for t in texts], "doc_id bigint, text string, score int").repartition(3)
    held = F.col("doc_id") % 5 == 2
    found = recurrent.score(docs, held).collect()
    counts = Counter(w for i, t in texts if i is None or i % 5 != 2 for w in plain_words(t))
    total = sum(counts.values())
    expected = Counter()
    for i, t in texts:
        words = plain_words(t)
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        expected[i, i is not None and i % 5 == 2, len(words), sum(w in counts for w in words), total, round(base, 4)] += 1
    assert Counter((*r[:5], round(r.base_score, 4)) for r in found) == expected
    assert all(-math.inf < r.score < 0 for r in found)
    unseen = [r for r in found if r.held_out and r.doc_id < 5000]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 0.1 * sum(r.n_tokens for r in unseen)


def test_every_text_moves_the_weights(spark):
    texts = spark.range(300).select(F.expr("repeat(concat('ban ', id, ' '), 40)").cast("binary").alias("text"))  # a word of its own in each
    corpus = recurrent.Corpus(texts)
    before, after = (n.weights["inputs"][:302] for n in (corpus.network(), recurrent.train(texts, corpus, rounds=2)))
    unmoved = np.flatnonzero((before == after).all(axis=1))
    assert [corpus.common[i] for i in unmoved] == [recurrent.END]  # nothing follows the end


def test_few_words_are_learned_from_several_times(spark, monkeypatch):
    texts = spark.createDataFrame([("ban dar " * 30,)] * 8, "text string").select(F.col("text").cast("binary")).coalesce(1)
    corpus, chances = recurrent.Corpus(texts), []
    for most in (1, recurrent.PASSES):
        monkeypatch.setattr(recurrent, "PASSES", most)
        reader = recurrent.Reader(*corpus.reader())
        chances.append(recurrent.train(texts, corpus, rounds=1).score(reader.read([b"ban dar " * 30])[1])[0])
    assert chances[1] > chances[0] + 5


def test_tables_without_texts(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert recurrent.score(docs, F.lit(False)).count() == 0
    alone = spark.createDataFrame([(1, "all held out")], docs.schema)
    assert recurrent.score(alone, F.lit(True)).first().n_known == 0


def network(words=70):
    draw = np.random.default_rng(1)
    net = recurrent.Network.untrained(draw.integers(1, 90, words).astype(float), np.ones(recurrent.ENDINGS))
    net.weights = {n: (w + draw.normal(0, 0.3, w.shape)).astype(np.float64) for n, w in net.weights.items()}
    return net


@pytest.mark.parametrize("scale", [1, 400])
def test_chances_of_all_words_add_up(scale):
    net = network()
    net.weights = {n: w * scale for n, w in net.weights.items()}
    state = np.repeat(np.random.default_rng(2).normal(size=(1, recurrent.STATE)), net.weights["usual_words"].size + recurrent.ENDINGS, axis=0)
    assert np.isclose(np.exp(net.chances(state, np.arange(len(state)))[0]).sum(), 1)


def test_slopes_equal_small_steps():
    net, draw = network(), np.random.default_rng(5)
    texts = [draw.integers(0, 70, n) for n in (5, 3, 1, 4, 2)] + [np.array([130, 140, 3])]
    labels, fresh, inside, _ = recurrent.in_lanes(texts, 3)
    slopes, _ = net.slopes(np.zeros((3, recurrent.STATE)), labels, fresh, inside)
    for name, weights in net.weights.items():
        for place in {int(np.abs(slopes[name]).argmax()), weights.size // 2}:
            losses = []
            for step in (1e-4, -2e-4):
                weights.reshape(-1)[place] += step
                losses.append(-net.score(texts, 3).sum())
            weights.reshape(-1)[place] += 1e-4
            assert np.isclose((losses[0] - losses[1]) / 2e-4, slopes[name].reshape(-1)[place], rtol=0.02, atol=0.02), name


def test_state_is_carried_across_windows():
    net, draw = network(), np.random.default_rng(6)
    texts = [draw.integers(0, 70, n) for n in (300, 20, 150, 1)]
    whole = net.score(texts, 4, window=1000)
    assert np.allclose(whole, net.score(texts, 2, window=16), rtol=1e-4)
    assert np.allclose(whole, [net.score([t])[0] for t in texts], rtol=1e-4)
