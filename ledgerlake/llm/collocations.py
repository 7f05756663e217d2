"""Phrases whose words keep company, found with weighted acyclic automata.

A transducer maps n-grams to counts. Each task builds them from its own sorted n-grams, one
for each prefix range: once the prefix moves on, the state behind it is finished, and an
equal finished state is used again. What is stored are the words from each place of a text
on, up to three, so that the count of any phrase is the sum of the weights under it as a
prefix. The transducers of a range are united by adding weights; branches too rare to matter
are folded into the end of their prefix, which leaves all other sums as they were.

A phrase is weighed by the counts of its parts, most of which lie in other ranges. Each range
asks every other for all parts it needs there at once; composed with the transducer there,
they come back with their counts. So a frequent word is asked for once by each range, not by
each phrase.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.arrow import in_slices
from ledgerlake.session import materialize

#: Lower-cases A-Z and turns what ends a piece of text into a full stop.
PLAIN = bytes.maketrans(bytes(range(65, 91)) + b",;:!?\n\v\f\r", bytes(range(97, 123)) + b"." * 9)
#: N-grams that a task holds before it adds them up.
HELD = 1_000_000
#: Documents whose n-grams tell where to cut the ranges. They balance the work and change no result.
SAMPLE = 2_000

LISTS = {"words": "binary", "first": "int", "second": "int", "state": "int", "sizes": "int", "third": "int", "weight": "bigint"}
TRANSDUCER = ", ".join(["range int", "lang string", *(f"{name} array<{kind}>" for name, kind in LISTS.items())])
ARROW_TYPES = {"binary": pa.binary(), "int": pa.int32(), "bigint": pa.int64()}


class Transducer:
    """N-grams of up to three words in sorted order, with weights.

    ``grams`` has a row of labels for each: places in the sorted ``words``, from 1 on; 0
    stands for the end of a piece.
    """

    def __init__(self, words: pa.Array, grams: np.ndarray, weights: np.ndarray):
        self.words, self.grams, self.weights = words, grams, weights

    @classmethod
    def of(cls, words: pa.Array, grams: np.ndarray, weights: np.ndarray) -> Transducer:
        """Sorts n-grams over any distinct words and adds up equal ones."""
        order = pc.array_sort_indices(words).to_numpy()
        rank = np.zeros(len(words) + 1, np.int32)
        rank[order + 1] = np.arange(1, len(words) + 1)
        grams = rank[grams]
        by = np.lexsort(grams.T[::-1])
        grams, weights = grams[by], weights[by]
        del by  # this is where a task holds most
        new = np.flatnonzero(np.r_[True, (grams[1:] != grams[:-1]).any(axis=1)]) if len(grams) else np.empty(0, int)
        return cls(words.take(pa.array(order)), grams[new], np.add.reduceat(weights, new) if len(new) else weights)

    @classmethod
    def union(cls, parts: list[Transducer]) -> Transducer:
        words = pa.concat_arrays([p.words for p in parts]).dictionary_encode()
        labels = np.r_[0, words.indices.to_numpy() + 1].astype(np.int32)
        grams, end, start = np.empty((sum(len(p.grams) for p in parts), 3), np.int32), 0, 0
        for p in parts:
            own = np.r_[np.int32(0), labels[start + 1 : start + 1 + len(p.words)]]
            np.take(own, p.grams, out=grams[end : end + len(p.grams)], mode="clip")
            start, end = start + len(p.words), end + len(p.grams)
        return cls.of(words.dictionary, grams, np.concatenate([p.weights for p in parts]))

    def part(self, start: int, end: int) -> Transducer:
        """The n-grams from one place to another, with their own words only."""
        grams = self.grams[start:end]
        used = np.zeros(len(self.words) + 1, bool)
        used[grams] = used[0] = True
        return Transducer(self.words.filter(pa.array(used[1:])), (np.cumsum(used, dtype=np.int32) - 1)[grams], self.weights[start:end])

    def _prefixes(self, length: int) -> np.ndarray:
        """Where each distinct prefix of so many words starts."""
        head = self.grams[:, :length]
        return np.flatnonzero(np.r_[True, (head[1:] != head[:-1]).any(axis=1)]) if len(head) else np.empty(0, int)

    def prune(self, least: int, edges: set[bytes]) -> Transducer:
        """Folds phrases counted fewer than ``least`` times into the end of their prefix.

        Single words of ``edges`` stay: other ranges may hold more of them.
        """
        grams, weights = self.grams.copy(), self.weights
        for length in (3, 2, 1):
            starts = self._prefixes(length)
            rare = np.add.reduceat(weights, starts) < least if len(starts) else np.empty(0, bool)
            if length == 1:
                rare &= ~pc.is_in(self.words, pa.array(list(edges), pa.binary())).to_numpy(zero_copy_only=False)[grams[starts, 0] - 1]
            grams[np.repeat(rare, np.diff(np.r_[starts, len(grams)])), length - 1 :] = 0
        folded = Transducer.of(self.words, grams, weights)
        return folded.part(0, len(folded.grams))

    def compose(self, asked: pa.RecordBatch) -> np.ndarray:
        """The weights under each asked prefix: a ``first`` word and perhaps a ``second``."""
        first, second = (pc.fill_null(pc.index_in(asked.column(c), self.words), -1).to_numpy() + 1 for c in ("first", "second"))
        two = pc.binary_length(asked.column("second")).to_numpy() > 0
        width = len(self.words) + 1
        keys = self.grams[:, 0].astype(np.int64) * width + self.grams[:, 1]
        low = first.astype(np.int64) * width + second
        below = np.r_[0, np.cumsum(self.weights)]
        found = below[np.searchsorted(keys, low + np.where(two, 1, width))] - below[np.searchsorted(keys, low)]
        return np.where((first > 0) & (~two | (second > 0)), found, 0)

    def phrases(self, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Labels and counts of the phrases of two and three words."""
        found = []
        for length in (2, 3):
            starts = self._prefixes(length)
            if len(starts):
                counts, grams = np.add.reduceat(self.weights, starts), self.grams[starts]
                kept = (counts >= least) & (grams[:, length - 1] > 0)
                grams = grams[kept]
                grams[:, length:] = 0
                found.append((grams, counts[kept]))
        return tuple(map(np.concatenate, zip(*found))) if found else (self.grams, self.weights)

    def row(self, number: int, lang: str) -> dict:
        """The automaton: states after two words are their arcs (third word, weight), each distinct one once."""
        starts = self._prefixes(2)
        ends = np.r_[starts[1:], len(self.grams)]
        arcs = np.rec.fromarrays([self.grams[:, 2], self.weights], names="third,weight")
        data, width = arcs.tobytes(), arcs.dtype.itemsize
        finished: dict[bytes, int] = {}
        states = [finished.setdefault(data[a:b], len(finished)) for a, b in zip((starts * width).tolist(), (ends * width).tolist())]
        kept = np.frombuffer(b"".join(finished), arcs.dtype)
        lists = [self.words, self.grams[starts, 0], self.grams[starts, 1], states, [len(s) // width for s in finished], kept["third"], kept["weight"]]
        return {"range": number, "lang": lang, **dict(zip(LISTS, lists))}

    @classmethod
    def read(cls, batch: pa.RecordBatch, row: int) -> Transducer:
        words, first, second, state, sizes, third, weight = (batch.column(name)[row].values for name in LISTS)
        first, second, state, sizes, third, weight = (x.to_numpy() for x in (first, second, state, sizes, third, weight))
        arcs = sizes[state]
        owner = np.repeat(np.arange(len(state)), arcs)
        at = (np.cumsum(sizes) - sizes)[state][owner] + np.arange(len(owner)) - (np.cumsum(arcs) - arcs)[owner]
        return cls(words, np.column_stack([first[owner], second[owner], third[at]]).astype(np.int32), weight[at])


def _batch(rows: list[dict]) -> pa.RecordBatch:
    columns = {"range": pa.array([r["range"] for r in rows], pa.int32()), "lang": pa.array([r["lang"] for r in rows], pa.string())}
    for name, kind in LISTS.items():
        values = [r[name] if isinstance(r[name], pa.Array) else pa.array(r[name], ARROW_TYPES[kind]) for r in rows]
        offsets = pa.array(np.cumsum([0, *map(len, values)]), pa.int32())
        columns[name] = pa.ListArray.from_arrays(offsets, pa.concat_arrays(values))
    return pa.RecordBatch.from_pydict(columns)


class Labels(dict):
    """Numbers words as they come; the end of a piece is 0."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def grams(self, text: bytes) -> np.ndarray:
        """The next three words from each place of the text on; none behind the end of a piece."""
        words = text.translate(PLAIN).replace(b".", b" . ").split()
        labels = np.fromiter(map(self.__getitem__, words), np.int32, len(words))
        grams = np.column_stack([labels, np.r_[labels[1:], 0][: len(labels)], np.r_[labels[2:], 0, 0][: len(labels)]])
        grams[grams[:, 1] == 0, 2] = 0
        return grams[grams[:, 0] > 0]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Transducer]]:
    """The n-grams of a task's texts by language, added up."""
    labels, held, count = Labels({b".": 0}), defaultdict(list), 0

    def built() -> Iterator[tuple[str, Transducer]]:
        words = pa.array(list(labels)[1:], pa.binary())
        for lang in list(held):
            grams = np.concatenate(held.pop(lang))
            yield lang, Transducer.of(words, grams, np.ones(len(grams), np.int64))

    for batch in in_slices(batches, "text", 1 << 20):  # split into words, text takes many times its room
        texts = defaultdict(list)
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            texts[lang].append(text or b"")
        for lang, some in texts.items():
            held[lang].append(labels.grams(b".".join(some)))
            count += len(held[lang][-1])
        if count > HELD:
            yield from built()
            labels, count = Labels({b".": 0}), 0
    yield from built()


def _borders(texts: DataFrame, ranges: int) -> list[tuple[str, bytes, bytes]]:
    """Language and first two words of the n-grams that start each range but the first."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, found in _shards(batches):
            some = found.grams[:: max(1, len(found.grams) // 20_000)]
            words = pa.concat_arrays([pa.array([b""], pa.binary()), found.words])
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(some), pa.string()), *(words.take(pa.array(some[:, i])) for i in range(2))], names=["lang", "first", "second"])

    share = min(1.0, SAMPLE / max(texts.count(), 1))
    drawn = texts.sample(share, seed=1).limit(2 * SAMPLE)
    table = drawn.mapInArrow(sample, "lang string, first binary, second binary").toArrow()
    found = sorted(zip(*(c.to_pylist() for c in table.columns)))
    return sorted({found[len(found) * i // ranges] for i in range(1, ranges)}) if found else []


def mine(docs: DataFrame, least: int = 10, share: int = 50, first: int = 2_000, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``first`` phrases of two or three words of each language by how much their words keep company.

    Texts are cut at ``.,;:!?`` and line ends, and pieces at spaces and tabs; only A-Z are
    lower-cased. A phrase counts each time it stands in a piece, at least ``least`` times in
    all (``a``). Cut in two parts that stand ``l`` and ``r`` times it scores
    ``floor(1000000 * a * a / (l * r))``; its lowest cut counts, the earliest of equal ones.
    A phrase is left out if one longer phrase around it has ``share`` percent of its places
    or more. ``n`` is the number of words in the language. Ties go to the greater count,
    then to the phrase that sorts first by its bytes.

    A null language is ``und``; null and empty texts have no words. Repeated rows count each
    time, other columns are ignored, and an empty table gives an empty one.
    """
    session = docs.sparkSession
    ranges = int(session.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("string").cast("binary").alias("text"))
    borders = _borders(texts, ranges)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, found in _shards(batches):
            words, firsts = found.words, found.grams[:, 0]
            low, high = bisect_left(borders, (lang,)), bisect_left(borders, (lang + "\0",))
            cuts = [0]
            for _, one, two in borders[low:high]:
                place = lambda word: bisect_left(range(len(words)), word, key=lambda i: words[i].as_py()) + 1 if word else 0
                a = place(one)
                start, end = np.searchsorted(firsts, [a, a + 1])
                whole = a <= len(words) and words[a - 1].as_py() == one
                cuts.append(start + np.searchsorted(found.grams[start:end, 1], place(two)) if whole else start)
            for number, (start, end) in enumerate(zip(cuts, [*cuts[1:], len(firsts)]), low):
                if start < end:
                    yield _batch([found.part(start, end).row(number, lang)])

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, sizes = defaultdict(list), defaultdict(int)
        for batch in batches:
            for row, key in enumerate(zip(batch.column("range").to_pylist(), batch.column("lang").to_pylist())):
                held[key].append(Transducer.read(batch, row))
                sizes[key] += len(held[key][-1].grams)
                if sizes[key] > HELD and len(held[key]) > 1:
                    held[key] = [Transducer.union(held[key])]
                    sizes[key] = 0
        for (number, lang), parts in held.items():
            edges = {b[1] for b in borders[max(number - 1, 0) : number + 1]}
            yield _batch([Transducer.union(parts).prune(least, edges).row(number, lang)])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (number, lang) in enumerate(zip(batch.column("range").to_pylist(), batch.column("lang").to_pylist())):
                found = Transducer.read(batch, row)
                grams, _ = found.phrases(least)
                words = [b"", *found.words.to_pylist()]
                wanted = defaultdict(list)
                for label in np.unique(grams[grams > 0]).tolist():
                    word = words[label]
                    for to in range(bisect_right(borders, (lang, word, b"")), bisect_left(borders, (lang, word + b"\0", b"")) + 1):
                        wanted[to].append((word, b""))
                for one, two in np.unique(grams[grams[:, 2] > 0, 1:], axis=0).tolist():
                    pair = words[one], words[two]
                    wanted[bisect_right(borders, (lang, *pair))].append(pair)
                for to, pairs in wanted.items():
                    one, two = (pa.array(side, pa.binary()) for side in zip(*pairs))
                    yield pa.RecordBatch.from_arrays([pa.array([x] * len(pairs), t) for x, t in ((to, pa.int32()), (number, pa.int32()), (lang, pa.string()))] + [one, two], names=["range", "asker", "lang", "first", "second"])

    def answer(asked: pa.Table, there: pa.Table) -> pa.Table:
        counts = np.zeros(len(asked), np.int64)
        if len(asked):
            for batch in there.to_batches():
                for row in range(len(batch)):
                    counts += Transducer.read(batch, row).compose(asked.combine_chunks().to_batches()[0])
        return asked.select(["asker", "lang", "first", "second"]).append_column("count", pa.array(counts))

    def weigh(own: pa.Table, parts: pa.Table) -> pa.Table:
        counts = defaultdict(int)
        for one, two, count in zip(*(parts.column(c).to_pylist() for c in ("first", "second", "count"))):
            counts[one, two] += count
        rows = []
        for batch in own.to_batches():
            for row, lang in enumerate(batch.column("lang").to_pylist()):
                found = Transducer.read(batch, row)
                grams, times = found.phrases(least)
                words = [b"", *found.words.to_pylist()]
                pairs = {(x, y): a for (x, y, z), a in zip(grams.tolist(), times.tolist()) if not z}
                for (x, y, z), a in zip(grams.tolist(), times.tolist()):
                    one, two, three = words[x], words[y], words[z]
                    cuts = [(counts[one, b""], counts[two, three])]
                    if z:
                        cuts.append((pairs[x, y], counts[three, b""]))
                    score, l, r = min(((1_000_000 * a * a // (l * r), l, r) for l, r in cuts), key=lambda cut: cut[0])
                    around = [b" ".join(p) for p in ((one, two), (two, three))] if z else []
                    rows.append((lang, b" ".join(filter(None, (one, two, three))), a, l, r, score, around))
        names, kinds = zip(*(("lang", pa.string()), ("phrase", pa.binary()), ("a", pa.int64()), ("l", pa.int64()), ("r", pa.int64()), ("score", pa.int64()), ("inner", pa.list_(pa.binary()))))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(kinds), kinds)], names=list(names))

    shards = texts.mapInArrow(build, TRANSDUCER)
    counted = materialize(shards.repartitionById(len(borders) + 1, F.col("range")).mapInArrow(unite, TRANSDUCER))
    asked = counted.mapInArrow(ask, "range int, asker int, lang string, first binary, second binary")
    parts = asked.groupBy("range", "lang").cogroup(counted.groupBy("range", "lang")).applyInArrow(answer, "asker int, lang string, first binary, second binary, count bigint")
    weighed = counted.groupBy("range", "lang").cogroup(parts.groupBy("asker", "lang")).applyInArrow(weigh, "lang string, phrase binary, a bigint, l bigint, r bigint, score bigint, inner array<binary>")
    phrases = materialize(weighed.withColumn("phrase", F.col("phrase").cast("string")))
    longer = phrases.select("lang", F.explode(F.col("inner").cast("array<string>")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = phrases.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True)))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # Most phrases are out of the race among a part of their language already.
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(ranges))).orderBy(*order)
    best = kept.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= first)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= first)
    return ranked.join(_sizes(counted), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _sizes(counted: DataFrame) -> DataFrame:
    """Number of words in each language."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [int(Transducer.read(batch, row).weights.sum()) for row in range(len(batch))]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(sums, pa.int64())], names=["lang", "n"])

    return counted.mapInArrow(add_up, "lang string, n bigint").groupBy("lang").agg(F.sum("n").alias("n"))
