"""Phrases against plain counting, on made-up texts."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from ledgerlake.llm import collocations


def plainly(rows, least=10, share=50, first=2_000):
    """The same phrases from a count of everything."""
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for n in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for phrase, a in often.items():
            if any(100 * b >= share * a for q, b in often.items() if len(q) > len(phrase) and phrase in (q[:2], q[1:])):
                continue
            cuts = [(1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            ranked.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:first], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score))
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    words = ["The", "of", "ÉTÉ", "a", "a\x00b", "x y", "mer", "new", "york", "Zeit", "|", "😀", "-"]
    rows = []
    for i in range(400):
        picked = draw.choices(words, weights=range(30, 30 - 2 * len(words), -2), k=draw.randint(0, 60))
        text = "".join(w + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b", "!? "]) for w in picked)
        rows.append((draw.choice(["en", "de", None, "", "en"]), text))
    return rows + [("en", "the of " * 3000), ("xx", None), (None, ""), ("yy", "once only")] + [("de", "one very same text. " * 2)] * 12


@pytest.mark.parametrize("first", [2_000, 7])
def test_phrases_equal_plain_counting(spark, texts, first):
    docs = spark.createDataFrame([(a, t, 1, "clash") for a, t in texts], "lang string, text string, score int, range string")
    found = collocations.mine(docs.repartition(5), first=first).collect()
    assert sorted(map(tuple, found)) == plainly(texts, first=first)
    assert len({r.lang for r in found}) == 4


def test_no_texts_give_no_phrases(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.mine(docs).count() == 0
    assert collocations.mine(spark.createDataFrame([("en", None)], docs.schema)).count() == 0


def test_equal_states_are_stored_once_and_read_back():
    labels = collocations.Labels({b".": 0})
    grams = labels.grams(b"a b z. c b z. d b z. a b y")
    words = pa.array(list(labels)[1:], pa.binary())
    built = collocations.Transducer.of(words, grams, grams[:, 0] * 0 + 1)
    row = built.row(0, "en")
    assert len(row["sizes"]) < len(row["state"])
    again = collocations.Transducer.read(collocations._batch([row]), 0)
    assert (again.grams == built.grams).all() and (again.weights == built.weights).all()


def test_counting_holds_little_beside_the_counts():
    draw = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(draw.choices(words, k=1000)).encode() for _ in range(1500)]  # made up, about 7 MB
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts), "text": pa.array(texts, pa.binary())})
    tracemalloc.start()
    try:
        found = sum(int(shard.weights.sum()) for _, shard in collocations._shards(iter([batch])))
        assert tracemalloc.get_traced_memory()[1] < 90 << 20
    finally:
        tracemalloc.stop()
    assert found == 1500 * 1000
