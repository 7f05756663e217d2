"""Text operators against plain-Python versions, on made-up rows with nulls, repeats and odd characters."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm import bpe, packing, personal_data, queries, repeats, simhash, syncmers

SCHEMA = "doc_id bigint, text string, lang string, rank int, part int, key string"
LONG = " ".join(f"w{i}" for i in range(6000))
PASSAGE = " ".join(f"shared{i}" for i in range(30))
TEXTS = [
    None, "", " ", "one", "Two words", "two  words\n\ttabs and 'quotes' it's <|endoftext|> 12½", LONG, LONG + " end", LONG,
    f"start {PASSAGE} end", f"other beginning {PASSAGE} other end", "a " * 60, "é" * 50 + " Übermut 　 中文 😀", "x" * 3000,
    "the same short text twice", "the same short text twice",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns besides ``doc_id`` and ``text`` have names that operators also use inside."""
    rows = [(i * 3, t, "en", i, i, "k") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "no id here", None, None, None, None), rows[9], rows[9]], SCHEMA)


def test_bpe_equals_library_and_round_trips(docs):
    file = queries.tokenizer_text("byte_bpe_50k.json")
    library = Tokenizer.from_str(file)
    rows = bpe.decode(bpe.encode(docs, file), file).collect()
    assert len(rows) == docs.count()
    for row in rows:
        text = row.text or ""
        assert row.ids == library.encode(text, add_special_tokens=False).ids
        assert row.decoded == library.decode(row.ids, skip_special_tokens=False) == text


def expected_without_repeats(rows, length):
    first = {}
    for key, text in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - length + 1):
            window = tuple(words[i : i + length])
            first[window] = min(first.get(window, key), key)
    for key, text in rows:
        words = (text or "").encode().split()
        gone = {i + n for i in range(len(words) - length + 1) if first[tuple(words[i : i + length])] < key for n in range(length)}
        yield key, len(words), len(gone), [w for i, w in enumerate(words) if i not in gone]


@pytest.mark.parametrize("length", [2, 13])
def test_repeats_equal_brute_force(docs, length):
    last = 1 << 63
    rows = repeats.remove_repeats(docs, length).collect()
    found = sorted((last if r.doc_id is None else r.doc_id, r.n_words, r.n_removed, (r.text or "").encode().split()) for r in rows)
    given = [(last if r.doc_id is None else r.doc_id, r.text) for r in docs.collect()]
    assert found == sorted(expected_without_repeats(given, length))


def nearby(a, b):
    return bin((a ^ b) & (1 << 64) - 1).count("1") <= 2


def test_crowded_fingerprints_link_like_all_pairs(spark):
    values = [0, 1, 3, 7, 15, 1 << 40, (1 << 40) | 3, -1, -2, -4, 12345, 12344 ^ (1 << 63)]
    values = [v - (1 << 64) if v >= 1 << 63 else v for v in values]
    table = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")

    def groups(links):
        root = {v: v for v in values}
        for a, b in links:
            old, new = root[a], root[b]
            root = {v: new if r == old else r for v, r in root.items()}
        return {frozenset(v for v in values if root[v] == r) for r in root.values()}

    expected = groups([(a, b) for a in values for b in values if nearby(a, b)])
    for crowd in (0, 2, 1000):
        assert groups(simhash.links(table, crowd=crowd).collect()) == expected


def test_near_copies_keep_one(docs):
    groups = {(r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    fingerprints = {r.doc_id: simhash.fingerprint_of(r.text or "") for r in docs.collect() if r.doc_id is not None}
    for a, x in fingerprints.items():
        for b, y in fingerprints.items():
            if nearby(x, y):
                assert dict(groups)[a] == dict(groups)[b] <= min(a, b)
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect() if r.doc_id is not None} == {a for a, c in groups if a == c and a is not None}


def test_packing_places_every_token_once(docs):
    file = queries.tokenizer_text("word_bpe_49k.json")
    library = Tokenizer.from_str(file)
    rows = packing.pack(packing.token_pieces(docs, file, capacity=64, keep_ids=True), 64).collect()
    expected = sorted((r.doc_id or -1, [*library.encode(r.text or "", add_special_tokens=False).ids, 0]) for r in docs.collect())
    assert sorted((r.doc_id or -1, r.piece, r.ids) for r in rows) == sorted((k, i // 64, ids[i : i + 64]) for k, ids in expected for i in range(0, len(ids), 64))
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0) and r.length == len(r.ids)
        assert r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in r.ids))
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 64 and len(filled) <= sum(filled.values()) / 64 * 1.05 + 1


def test_personal_data_side_by_side(spark):
    """Numbers and addresses are made up for this test."""
    card, phone = "4539578763621486", "+1 (269) 555-3296"
    alone = [f"call {phone[:-2]}{i:02} now, card {card} or mail a.b{i}@mail.example.org from 10.0.{i}.7 ok v2.{i}" for i in range(40)]
    table = spark.createDataFrame([*enumerate([*alone, None, ""])], "doc_id bigint, text string")
    weights = personal_data.fit(table)
    text = f"both {phone} {card} end"
    base, added = personal_data.find(text, weights)
    assert base == [] and [text[a:b] for _, a, b in added] == [phone, card] and [k for k, *_ in added] == ["phone", "card"]
    assert personal_data.find("version 3.0 of 2024, token 0641917ea4e9feb9cda83477", weights) == ([], [])
    masked = personal_data.mask(spark.createDataFrame([(1, text), (2, None)], "doc_id bigint, text string"), weights).collect()
    assert [r.text for r in masked] == ["both <phone> <card> end", None]


def test_phone_numbers_without_country_code(spark):
    """Numbers and addresses are made up for this test."""
    signs = random.Random(5)
    number = lambda: f"({signs.randrange(201, 990)}) {signs.randrange(200, 999)}-{signs.randrange(1000, 9999)}"
    rows = [(i, f"call +1 {number()} now, order 2024-{i % 12 + 1:02}-17 10:{i % 60:02}:30 or {number()}") for i in range(80)]
    weights = personal_data.fit(spark.createDataFrame(rows, "doc_id bigint, text string"))
    for phone in ("(212) 555-0147", "212.555.0147", "212-555-0147"):
        text = f"please call {phone} today"
        assert personal_data.find(text, weights) == ([], [("phone", 12, 12 + len(phone))])
    assert personal_data.find("order 2024-05-17 10:20:30 came", weights) == ([], [])


def test_fingerprints_tell_edited_from_next(docs):
    distinct = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    rows = {r.doc_id: r for r in syncmers.edited_likeness(distinct).collect()}
    assert len(rows) == len(TEXTS)
    long = rows[18]
    assert 0.6 < long.near_edited < 0.9 and long.near_next > 0.95
    assert rows[0].fingerprint == rows[3].fingerprint == "" and rows[0].near_next == 1
    assert rows[42].fingerprint == rows[45].fingerprint and all(0 <= r.near_edited <= 1 for r in rows.values())


def test_edited_texts_equal_plain_python(docs):
    rows = sorted((r.doc_id, r.text or "") for r in docs.where("doc_id is not null").distinct().collect())
    following = {a: b for (a, _), (_, b) in zip(rows, rows[1:] + rows[:1])}
    for row in syncmers.edited_likeness(docs.where("doc_id is not null").distinct()).collect():
        text = dict(rows)[row.doc_id]
        moved = len(text) // 4
        edited = text[: len(text) - moved] + following[row.doc_id][:moved]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())


def test_likeness_depends_on_order_of_passages(spark):
    words = [f"w{i}" for i in range(900)]
    first, second, third = words[:300], words[300:600], words[600:]
    others = {
        "same": words, "halves swapped": words[450:] + words[:450], "passage inserted": first + ["new", "words"] * 5 + second + third,
        "last third first": third + first + second, "first third last": second + third + first, "backwards": words[::-1], "unrelated": [f"x{i}" for i in range(900)],
    }
    rows = spark.createDataFrame([(name, " ".join(words), " ".join(o)) for name, o in others.items()], "name string, a string, b string")
    found = dict(rows.select("name", syncmers.likeness(syncmers.sketch(F.col("a")), syncmers.sketch(F.col("b")))).collect())
    assert found["same"] == 1 and found["unrelated"] == found["backwards"] == 0
    assert 0.4 < found["halves swapped"] < 0.6 and found["passage inserted"] > 0.95
    assert all(0.6 < found[name] < 0.75 for name in ("last third first", "first third last"))


@pytest.mark.parametrize("apply", [
    lambda d: bpe.round_trip_digests(d, queries.tokenizer_text("byte_bpe_50k.json")),
    repeats.removal_digests, simhash.near_duplicate_groups, personal_data.report, syncmers.edited_likeness,
    lambda d: packing.pack(packing.token_pieces(d, queries.tokenizer_text("word_bpe_49k.json"))),
])
def test_empty_tables_give_empty_results(docs, apply):
    assert apply(docs.limit(0)).count() == 0
