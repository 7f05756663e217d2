"""Classifiers by held-out accuracy, vector search and URL rules by brute force, on made-up rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import nearest, toxicity, url_rules

LABELS = "doc_id bigint, quality int, toxic int"


def prose(draw, words, n=80):
    return " ".join(draw.choices(words, k=n))


def test_toxicity_finds_held_out_texts(spark):
    """The insults are invented words."""
    draw, words = random.Random(1), [f"word{i}" for i in range(300)]
    rows = [(i, prose(draw, words) + (" zorgle" if i % 8 == 0 else "")) for i in range(1500)]
    docs = spark.createDataFrame([*rows, (9001, None), (9002, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 8 == 0)) for i in range(0, 1500, 1)] + [(None, 1, 1), (5, None, None)], LABELS)
    found = [r for r in toxicity.classify(docs, labels).collect() if r.held_out and r.doc_id < 9000]
    assert len(found) > 200
    assert np.mean([r.predicted == (r.doc_id % 8 == 0) for r in found]) > 0.97
    assert toxicity.classify(docs.limit(0), labels).count() == 0
    assert toxicity.classify(docs, labels.limit(0)).agg(F.max("predicted")).first()[0] == 0


def test_toxicity_learns_a_language_with_a_small_share():
    """Languages and insults are invented; the second language has 3 % of the texts, its insult 0.4 %."""
    draw = random.Random(4)
    languages = [[f"{a}{i}" for i in range(200)] for a in "vw"]
    text = lambda language, insult="": toxicity.word_slots(prose(draw, languages[language], 40) + insult)
    toxic = [text(0, " zorgle") for _ in range(300)] + [text(1, " mumpix") for _ in range(9)]
    unlabelled = [text(0, " zorgle" * (i % 10 == 0)) for i in range(4000)] + [text(1, " mumpix" * (i % 15 == 0)) for i in range(120)]
    weights, bias = toxicity.train(toxic, unlabelled, 0.1)
    found = lambda language, insult="": np.mean([weights[text(language, insult)].sum() + bias >= 0 for _ in range(50)])
    assert found(0, " zorgle") > 0.9 and found(1, " mumpix") > 0.5
    assert weights[toxicity.word_slots("mumpix")].sum() > 1
    assert found(0) < 0.1 and found(1) < 0.1


def kneser_ney(trusted):
    """Log-probability of a text under a plain-Python interpolated modified Kneser-Ney model of word pairs."""
    def pairs(text):
        words = text.split()
        return [(a, "<again>" if a == b else b) for a, b in zip(["<start>", *words], words)]

    def steps(counts):
        n1, n2, n3, n4 = (max(sum(c == n for c in counts), 1) for n in range(1, 5))
        y = n1 / (n1 + 2 * n2)
        return [min(max(d, 0.1), top) for d, top in ((1 - 2 * y * n2 / n1, 0.9), (2 - 3 * y * n3 / n2, 1.8), (3 - 4 * y * n4 / n3, 2.7))]

    counts = Counter(pair for text in trusted for pair in pairs(text))
    contexts = Counter(second for _, second in counts)
    off, lower_off = steps(counts.values()), steps(contexts.values())
    unseen = sum(lower_off[min(c, 3) - 1] for c in contexts.values()) / len(counts) / (len(contexts) + 1)

    def chance(first, second):
        c = contexts[second]
        lower = unseen + ((c - lower_off[min(c, 3) - 1]) / len(counts) if c else 0)
        after = [c for (f, _), c in counts.items() if f == first]
        if not after:
            return lower
        seen = counts[first, second]
        return (seen - off[min(seen, 3) - 1] if seen else 0) / sum(after) + sum(off[min(c, 3) - 1] for c in after) / sum(after) * lower

    return lambda text: sum(math.log(chance(*pair)) for pair in pairs(text))


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = [v.tolist() for v in draw.normal(size=(400, 6))] + [[0.5] * 6] * 100
    rows = [(i, v) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1100, [1.0, None]), (1200, [float("nan")] * 6), (1300, [float("inf")] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame([*rows, *odd], "vec_id bigint, embedding array<double>")
    found = nearest.top_k(table, F.col("vec_id") % 100 == 0, k=7).collect()
    whole = np.floor(np.array(vectors) * 1024).astype(int)
    expected = []
    for i in range(0, len(vectors), 100):
        best = sorted((-int(whole[i] @ whole[j]), j) for j in range(len(vectors)) if j != i)[:7]
        expected += [(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == expected
    assert nearest.top_k(table.limit(0), F.lit(True)).count() == 0


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x", "block"), ("b.a.org", "/", "allow")], "host string, path string, verdict string")
    urls = {
        "http://A.org/xyz?q": ("a.org", "/xyz", "a.org/x", "block"),
        "http://b.a.org/x": ("b.a.org", "/x", "b.a.org/", "allow"),
        "http://ba.org/x": ("ba.org", "/x", "org/", "allow"),
        "http://a.org": ("a.org", "", None, "deny"),
        "nothing": ("", "", None, "deny"),
        None: ("", "", None, "deny"),
    }
    pages = spark.createDataFrame([(u, "clash", 1) for u in [*urls, None]], "url string, verdict string, short int")
    rows = url_rules.judge(pages, rules, default="deny").collect()
    assert len(rows) == 7 and all((r.host, r.path, r.rule, r.verdict) == urls[r.url] for r in rows)
