"""Byte-level BPE encoding and decoding with a shared prefix trie.

The byte-pair encoding of a text's prefix is fixed by its last token alone: the
encoding of ``w[:i]`` is the encoding of ``w[:i - len(t)]`` followed by ``t``, for
the one token ``t`` that ends there and may follow the token before it. So the
distinct words of a batch go into a trie whose nodes are prefixes, one depth-first
pass gives every node its last token, and words that share a prefix share the
work.
"""

from __future__ import annotations

import json
import re
from codecs import getincrementaldecoder
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, islice
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerlake.llm.arrow import appended, in_slices, number_lists, schema_with
from ledgerlake.llm.memory import Remembered

#: How byte-level vocabularies of this family cut text into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space and the run of other characters behind it: word boundaries never depend on more.
#: (Python counts four separators as white space that Unicode does not.)
CHUNK_PATTERN = r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+"

#: Chunks and token pairs that a worker remembers; changes memory and speed, not results.
REMEMBERED = 300_000
#: Text that is encoded at once, and ids that are decoded at once.
TEXT_BYTES, IDS = 2 << 20, 1 << 18


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files, and that byte."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens, merges and special tokens of a ``tokenizers`` JSON file of byte-level BPE."""

    def __init__(self, text: str):
        spec = json.loads(text)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.ids = {as_bytes(token): i for token, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: token for token, i in self.ids.items()} | {i: s.encode() for s, i in self.special.items()}
        self.longest = max(map(len, self.ids))
        self.merge_rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            left, right = as_bytes(left), as_bytes(right)
            pair = self.ids[left], self.ids[right]
            self.merge_rank[pair] = rank
            self.parts.setdefault(self.ids[left + right], (*pair, rank))
        self._follows: dict[tuple[int, int], bool] = {}

    def _edge(self, token: int, side: int) -> tuple[list[int], list[float]]:
        """What stands at one edge of a token while it is merged from bytes, and the rank of the merge that ends each."""
        tokens, ranks = [token], [float("inf")]
        while token in self.parts:
            *pair, rank = self.parts[token]
            token = pair[side]
            tokens.append(token)
            ranks.append(rank)
        return tokens[::-1], ranks[::-1]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether BPE leaves the two tokens apart: no merge across their border comes before those that build them."""
        known = self._follows.get((left, right))
        if known is None:
            (a, until_a), (b, until_b) = self._edge(left, 1), self._edge(right, 0)
            i = j = 0
            while True:
                across = self.merge_rank.get((a[i], b[j]), float("inf"))
                if across < until_a[i] and across <= until_b[j]:
                    known = False
                    break
                if i == len(a) - 1 and j == len(b) - 1:
                    known = True
                    break
                if until_a[i] <= until_b[j]:
                    i += 1
                else:
                    j += 1
            if len(self._follows) > REMEMBERED:
                self._follows = dict(islice(self._follows.items(), REMEMBERED // 2, None))
            self._follows[left, right] = known
        return known


class PrefixTrie:
    """Encodings of words, each prefix that they share computed once.

    Sorted words visit their trie depth first, so the branch from the root to the
    current word is all that has to be held.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def encode(self, words: Iterable[bytes]) -> dict[bytes, list[int]]:
        """Token ids of each word."""
        ids, may_follow, longest = self.vocabulary.ids.get, self.vocabulary.may_follow, self.vocabulary.longest
        token, begins = [-1], [0]  # by depth: the last token of the prefix that ends there, and where it begins
        encoded, previous = {}, b""

        def last_token(end: int) -> int:
            """Works out the state of a prefix from those of the prefixes before its possible last tokens."""
            for start in range(end - longest if end > longest else 0, end):
                last = ids(word[start:end])
                if last is not None:
                    if start:
                        before = token[start]
                        if not may_follow(last_token(start) if before is None else before, last):
                            continue
                    token[end], begins[end] = last, start
                    return last
            raise ValueError("the vocabulary lacks a byte")

        for word in sorted(words):
            shared = 0
            for a, b in zip(word, previous):
                if a != b:
                    break
                shared += 1
            new = len(word) - shared
            token[shared + 1 :], begins[shared + 1 :] = [None] * new, [0] * new
            if len(word) > longest:  # from the root down, so that long words need no deep recursion
                for end in range(shared + 1, len(word)):
                    last_token(end)
            out, end = [], len(word)
            while end:
                out.append(token[end] if token[end] is not None else last_token(end))
                end = begins[end]
            encoded[word] = out[::-1]
            previous = word
        return encoded


class Codec:
    """Encodes and decodes texts in a Python worker; remembers the chunks it has seen."""

    def __init__(self, text: str):
        self.vocabulary = Vocabulary(text)
        self.trie = PrefixTrie(self.vocabulary)
        self.word = regex.compile(WORD_PATTERN)
        self.chunk = re.compile(CHUNK_PATTERN)
        special = self.vocabulary.special
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")")
        self.special_ids = {s: pack("<i", i) for s, i in special.items()}
        self.known = Remembered(REMEMBERED)
        self.decimals = {i: str(i) for i in self.vocabulary.bytes_of}

    def _learn(self, chunks: set[str]) -> None:
        is_word = lambda chunk: chunk.isalpha() or (chunk[0] == " " and chunk[1:].isalpha())
        words = {chunk: [chunk] if is_word(chunk) else self.word.findall(chunk) for chunk in chunks}
        distinct = set(chain.from_iterable(words.values()))
        encoded = self.trie.encode(map(str.encode, distinct))
        ids = {word: pack(f"<{len(found)}i", *found) for word in distinct for found in (encoded[word.encode()],)}
        for chunk, parts in words.items():
            self.known[chunk] = ids[parts[0]] if len(parts) == 1 else b"".join(map(ids.__getitem__, parts))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit numbers. What is new in them is encoded at once, so that more words share a trie."""
        special = self.vocabulary.special
        parts = [self.special.split(t) if any(s in t for s in special) else [t] for t in texts]
        chunks = [[[p] if p in special else self.chunk.findall(p) for p in pieces] for pieces in parts]
        if unknown := self.known.unknown(set(chain.from_iterable(chain.from_iterable(chunks))).difference(special)):
            self._learn(unknown)
        self.known.update(self.special_ids)
        return [b"".join(map(self.known.__getitem__, chain.from_iterable(pieces))) for pieces in chunks]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.vocabulary.bytes_of.__getitem__, ids)).decode("utf-8", "replace")

    def digests(self, ids: bytes) -> tuple[int, str, str]:
        """Number of ids, and SHA-256 of them (decimal, comma-joined) and of the text they stand for."""
        of_ids, of_text, reader = sha256(), sha256(), getincrementaldecoder("utf-8")("replace")
        numbers = np.frombuffer(ids, "<i4")
        for at in range(0, len(numbers), IDS):
            some = numbers[at : at + IDS].tolist()
            of_ids.update((("," if at else "") + ",".join(map(self.decimals.__getitem__, some))).encode())
            of_text.update(reader.decode(b"".join(map(self.vocabulary.bytes_of.__getitem__, some))).encode())
        of_text.update(reader.decode(b"", final=True).encode())
        return len(numbers), of_ids.hexdigest(), of_text.hexdigest()


@lru_cache(maxsize=1)
def codec_of(tokenizer: str) -> Codec:
    """The codec of a vocabulary; tasks of one Python worker share what it has learned."""
    return Codec(tokenizer)


def encode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Adds the token ids of each row's whole text, as ``array<int>``.

    ``tokenizer`` is the text of a byte-level BPE vocabulary in the JSON form of the
    ``tokenizers`` library (its size does not grow with the data). A null or empty
    text has no ids. Rows are neither merged nor dropped; repeated rows and null keys
    stay as they are, and a column already named ``ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(shared.value)
        for batch in in_slices(batches, text):
            encoded = codec.encode([t or "" for t in batch.column(text).to_pylist()])
            yield appended(batch, {ids: number_lists(encoded)})

    return docs.mapInArrow(run, schema_with(docs, {ids: T.ArrayType(T.IntegerType())}))


def decode(encoded: DataFrame, tokenizer: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Adds the text that each row's ids stand for; null ids give an empty text, bytes that are no UTF-8 the replacement character.

    An id outside the vocabulary fails the query. Rows are neither merged nor dropped.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(shared.value)
        for batch in batches:
            texts = [codec.decode(row.values.to_pylist() if row.is_valid else []) for row in batch.column(ids)]
            yield appended(batch, {decoded: pa.array(texts, pa.string())})

    return encoded.mapInArrow(run, schema_with(encoded, {decoded: T.StringType()}))


def round_trip_digests(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: number of tokens and SHA-256 of its ids (decimal, comma-joined) and of the decoded text.

    Texts are encoded, decoded and digested in one pass, so that ids never leave their task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(shared.value)
        for batch in in_slices(batches, text, TEXT_BYTES):
            found = [codec.digests(ids) for ids in codec.encode([t or "" for t in batch.column(text).to_pylist()])]
            columns = zip(("n_tokens", "ids_sha256", "decoded_sha256"), (pa.int64(), pa.string(), pa.string()), zip(*found) if found else ((), (), ()))
            yield pa.RecordBatch.from_pydict({key: batch.column(key)} | {name: pa.array(values, kind) for name, kind, values in columns})

    kept = docs.select(key, text)
    return kept.mapInArrow(run, schema_with(kept.select(key), {"n_tokens": T.LongType(), "ids_sha256": T.StringType(), "decoded_sha256": T.StringType()}))
