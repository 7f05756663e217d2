"""How likely texts are under a gated recurrent language model.

The ``WORDS`` most frequent words are told apart by the network itself: it gives each class
of them a chance, then each word of the class. Any other word belongs to a class by its last
two bytes, and has its share of that class by how often the corpus has it. So every word of
the training texts counts, and an untrained network gives the words' own frequencies.

The network learns from every training text on Spark tasks: each starts from the same weights,
goes through its documents in short windows (truncated backpropagation through time), and the
average of what they learned is where the next round starts. To score, a document's state is carried
from window to window, from its first word to its last.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from heapq import heapify, heapreplace
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.arrow import in_slices
from ledgerlake.session import materialize

#: Words that the network tells apart, in classes of so many; classes of other words; size of the state.
WORDS, CLASS, ENDINGS, STATE = 2_048, 64, 32, 24
#: Most frequent words whose counts every task has; all others are looked up in a join.
COMMON = 1 << 17
#: The end of a text; no word holds white space.
END = b"\n"
#: Words that a task remembers or counts before it starts anew.
REMEMBERED = 400_000
#: A task that has seen fewer words than so many learns from them several times over, but not in more than so many passes.
ENOUGH, PASSES = 1 << 17, 8


def words_of(text: bytes | None) -> list[bytes]:
    """Words in lower case (only A-Z change), then the end."""
    return [*(text or b"").lower().split(), END]


def ending(word: bytes) -> int:
    return crc32(word[-2:]) % ENDINGS


def _softmax(logits: np.ndarray, places: np.ndarray, sloped: bool, steep: bool) -> np.ndarray:
    """Log-probability at one place of each row. With ``sloped``, the logits become slopes of the loss.

    ``steep`` logits may be too large for an exponential as they are.
    """
    rows = np.arange(len(places))
    if steep:
        logits -= logits.max(axis=1, keepdims=True)
    found = logits[rows, places]
    np.exp(logits, out=logits)
    total = logits @ np.ones(logits.shape[1], logits.dtype)
    if sloped:
        logits *= (1 / total)[:, None]
        logits[rows, places] -= 1
    return found - np.log(total)


class Network:
    """Weights and their use. ``inputs`` says what a word adds to the gates: update, reset, new state."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights

    @classmethod
    def untrained(cls, words: np.ndarray, endings: np.ndarray) -> Network:
        """Knows only how often each word, by rank, and each class of endings was seen."""
        draw = np.random.default_rng(0)
        small = lambda *shape: draw.normal(0, 0.1, shape).astype(np.float32)
        chances = np.log(np.r_[words, np.full(-len(words) % CLASS, 1e-9)] + 1e-9).reshape(-1, CLASS)
        classes = np.r_[np.log(np.exp(chances).sum(axis=1)), np.log(endings)]
        return cls({
            "inputs": small(len(chances) * CLASS + ENDINGS, 3 * STATE),
            "carry": small(STATE, 3 * STATE),
            "classes": np.zeros((STATE, len(classes)), np.float32),
            "usual_classes": classes.astype(np.float32),
            "words": np.zeros((len(chances), STATE, CLASS), np.float32),
            "usual_words": chances.astype(np.float32),
        })

    def step(self, state: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, ...]:
        """The state after a word, and what led to it: gates (update, reset), new state, and what was kept for it.

        Each text has a column here, so that every part of a state lies side by side.
        """
        given, kept = self.weights["inputs"].take(labels, axis=0).T, self.weights["carry"].T @ state
        gates = kept[: 2 * STATE] + given[: 2 * STATE]
        gates *= np.float32(0.5)
        np.tanh(gates, out=gates)
        gates += 1
        gates *= np.float32(0.5)
        new = gates[STATE:] * kept[2 * STATE :]
        new += given[2 * STATE :]
        np.tanh(new, out=new)
        after = state - new
        after *= gates[:STATE]
        after += new
        return after, gates, new, kept[2 * STATE :]

    def chances(self, states: np.ndarray, labels: np.ndarray, slopes: dict[str, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Log-probability of each label after its state; with ``slopes``, adds to them and gives those of the states."""
        w, back = self.weights, None
        classes = np.where(labels < w["usual_words"].size, labels // CLASS, labels - w["usual_words"].size + len(w["usual_words"]))
        order = np.argsort(classes.astype(np.int16), kind="stable")
        edges = np.searchsorted(classes[order], np.arange(len(w["usual_words"]) + 1)).tolist()
        # Those of one class side by side; a last column of ones takes in what is usual.
        rows, places = np.ones((len(order), STATE + 1), states.dtype), labels[order] % CLASS
        rows[:, :STATE] = states[order]
        of_classes = np.vstack([w["classes"], w["usual_classes"]])
        of_words = np.concatenate([w["words"], w["usual_words"][:, None]], axis=1)
        # No part of a state is beyond 1, so no logit is beyond these sums.
        steep = max(np.abs(of_classes).sum(axis=0).max(), np.abs(of_words).sum(axis=1).max(initial=0)) > 80
        parts = rows @ of_classes
        sums = _softmax(parts, classes[order], slopes is not None, steep)
        if slopes is not None:
            slope = rows.T @ parts
            slopes["classes"] += slope[:STATE]
            slopes["usual_classes"] += slope[STATE]
            behind = parts @ w["classes"].T
        for number, (start, end) in enumerate(zip(edges, edges[1:])):
            if start < end:
                parts = rows[start:end] @ of_words[number]
                sums[start:end] += _softmax(parts, places[start:end], slopes is not None, steep)
                if slopes is not None:
                    slope = rows[start:end].T @ parts
                    slopes["words"][number] += slope[:STATE]
                    slopes["usual_words"][number] += slope[STATE]
                    behind[start:end] += parts @ w["words"][number].T
        found = np.empty_like(sums)
        found[order] = sums
        if slopes is not None:
            back = np.empty_like(states)
            back[order] = behind
        return found, back

    def slopes(self, state: np.ndarray, labels: np.ndarray, fresh: np.ndarray, inside: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Slopes of the loss over one window (a row for each step), and the state behind it."""
        states, steps, state = np.empty((*labels.shape, STATE), state.dtype), [], state.T
        for t, (now, starts) in enumerate(zip(labels, fresh)):
            before = np.where(starts, np.float32(0), state)
            states[t] = before.T
            state, *led = self.step(before, now)
            steps.append((before, *led))
        found = {name: np.zeros_like(w) for name, w in self.weights.items()}
        flat, back = np.flatnonzero(inside), np.zeros((labels.size, STATE), state.dtype)
        back[flat] = self.chances(states.reshape(-1, STATE)[flat], labels.reshape(-1)[flat], found)[1]
        back = back.reshape(states.shape)
        given, later = np.empty((3 * STATE, *labels.shape), state.dtype), np.zeros_like(state)
        for t in range(len(labels) - 1, -1, -1):
            before, gates, new, kept = steps[t]
            # What a slope behind this step is worth before its new state and its gates.
            passed = later * gates[:STATE]
            own = later - passed
            own *= 1 - new * new
            through = np.empty((3 * STATE, len(labels[t])), state.dtype)
            np.multiply(later, before - new, out=through[:STATE])
            np.multiply(own, kept, out=through[STATE : 2 * STATE])
            through[: 2 * STATE] *= gates - gates * gates
            np.multiply(own, gates[STATE:], out=through[2 * STATE :])
            given[: 2 * STATE, t], given[2 * STATE :, t] = through[: 2 * STATE], own
            found["carry"] += before @ through.T
            later = self.weights["carry"] @ through
            later += passed
            later += back[t].T
            later[:, fresh[t]] = 0
        words = labels.reshape(-1)
        for place, part in enumerate(given.reshape(3 * STATE, -1)):
            found["inputs"][:, place] = np.bincount(words, part, len(found["inputs"]))
        return found, state.T

    def learn(self, texts: list[np.ndarray], steps: Steps, lanes: int = 512, window: int = 16, piece: int = 1024) -> None:
        """One pass over the texts' labels, by a step for each window.

        Long texts are learned in pieces, and few words in few lanes, so that they still make many steps.
        """
        pieces = [text[at : at + piece] for text in texts for at in range(0, len(text), piece)]
        labels, fresh, inside, _ = in_lanes(pieces, min(max(sum(map(len, pieces)) // 1024, 8), lanes))
        alive = inside.sum(axis=0)  # lanes run from the longest to the shortest
        state = np.zeros((labels.shape[1], STATE), np.float32)
        for at in range(0, len(labels), window):
            cut, count = slice(at, at + window), int((alive > at).sum())
            slopes, state = self.slopes(state[:count], labels[cut, :count], fresh[cut, :count], inside[cut, :count])
            steps.take(self.weights, slopes, int(inside[cut].sum()))

    def score(self, texts: list[np.ndarray], lanes: int = 256, window: int = 64) -> np.ndarray:
        """Log-probability of each whole text."""
        labels, fresh, inside, places = in_lanes(texts, lanes)
        alive = inside.sum(axis=0)  # lanes run from the longest to the shortest
        found = np.zeros(labels.shape, np.float32)
        state, at = np.zeros((STATE, labels.shape[1]), np.float32), 0
        while at < len(labels):
            count = int((alive > at).sum())
            end = at + window * (labels.shape[1] // count)  # few long texts go further at once
            now, starts = labels[at:end, :count], fresh[at:end, :count]
            states, state = np.empty((*now.shape, STATE), np.float32), state[:, :count]
            for t in range(len(now)):
                if starts[t].any():
                    state = np.where(starts[t], np.float32(0), state)
                states[t] = state.T
                state = self.step(state, now[t])[0]
            found[at:end, :count] = self.chances(states.reshape(-1, STATE), now.reshape(-1))[0].reshape(now.shape)
            at = end
        each = found.reshape(-1)[places].astype(np.float64)
        return np.add.reduceat(each, np.cumsum([0, *map(len, texts[:-1])]))


class Steps:
    """Steps down the slopes, each weight at its own pace (Adam)."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float = 0.01):
        self.rate, self.taken = rate, 0
        self.first, self.second = ({n: np.zeros_like(w) for n, w in weights.items()} for _ in range(2))

    def take(self, weights: dict[str, np.ndarray], slopes: dict[str, np.ndarray], words: int) -> None:
        self.taken += 1
        pace, spread = np.float32(self.rate / (1 - 0.9**self.taken)), np.float32(1 / (1 - 0.99**self.taken))
        for name, slope in slopes.items():
            slope *= np.float32(1 / words)
            np.clip(slope, -1, 1, out=slope)
            first, second = self.first[name], self.second[name]
            first += np.float32(0.1) * (slope - first)
            slope *= slope
            slope -= second
            slope *= np.float32(0.01)
            second += slope
            np.multiply(second, spread, out=slope)
            np.sqrt(slope, out=slope)
            slope += np.float32(1e-6)
            np.divide(first, slope, out=slope)
            slope *= pace
            weights[name] -= slope


def in_lanes(texts: list[np.ndarray], most: int) -> tuple[np.ndarray, ...]:
    """Texts (none empty) side by side in lanes of like length, the longest lane first.

    Labels by step and lane, where texts start, where there is text, and the place of every
    label in the order given.
    """
    lanes = [(0, lane) for lane in range(min(most, len(texts)))]
    heapify(lanes)
    spot = np.empty((len(texts), 2), np.int64)
    for text in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        filled, lane = lanes[0]
        spot[text] = filled, lane
        heapreplace(lanes, (filled + len(texts[text]), lane))
    order = np.argsort([lane for _, lane in sorted(lanes, reverse=True)])
    lengths, shape = np.array([len(t) for t in texts]), (max(lanes)[0], len(lanes))
    firsts = np.cumsum(lengths) - lengths
    starts, columns = spot[:, 0], order[spot[:, 1]]
    places = (np.arange(lengths.sum()) + np.repeat(starts - firsts, lengths)) * shape[1] + np.repeat(columns, lengths)
    labels, fresh, inside = np.zeros(shape, np.int32), np.zeros(shape, bool), np.zeros(shape, bool)
    labels.reshape(-1)[places], inside.reshape(-1)[places] = np.concatenate(texts), True
    fresh[starts, columns] = True
    return labels, fresh, inside, places


class Reader(dict):
    """Numbers words: the common ones first, by rank, others as they come."""

    def __init__(self, common: list[bytes], counts: np.ndarray, network_words: int):
        super().__init__(zip(common, range(len(common))))
        self.common, self.known, self.slots = common, len(common), -(-network_words // CLASS) * CLASS
        self.labels = [i if i < network_words else self.slots + ending(w) for i, w in enumerate(common)]
        self.gains = np.log10(counts + 1.0)
        self.others: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.labels.append(self.slots + ending(word))
        self.others.append(word)
        return number

    def forget(self) -> None:
        if len(self.others) > REMEMBERED:
            for word in self.others:
                del self[word]
            del self.labels[self.known :]
            self.others = []

    def read(self, texts: list[bytes | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Numbers and labels of each text's words."""
        self.forget()
        split = [words_of(t) for t in texts]
        numbers = [np.fromiter(map(self.__getitem__, words), np.int32, len(words)) for words in split]
        labels = np.array(self.labels, np.int32)
        return numbers, [labels[n] for n in numbers]


class Corpus:
    """How often the training texts hold each word: all of them in ``counts``, the most frequent ones at hand."""

    def __init__(self, texts: DataFrame):
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts: Counter[bytes] = Counter()
            for batch in in_slices(batches, "text"):
                for text in batch.column("text").to_pylist():
                    counts.update(words_of(text))
                if len(counts) > REMEMBERED:
                    yield pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "count"])
                    counts.clear()
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "count"])

        counted = texts.select("text").mapInArrow(count, "word binary, count bigint")
        self.counts = materialize(counted.groupBy("word").agg(F.sum("count").alias("count")))
        most = self.counts.orderBy(F.desc("count"), "word").limit(COMMON).toArrow()
        self.common, self.often = most.column("word").to_pylist(), most.column("count").to_numpy()
        class_of = F.crc32(F.expr("substring(word, -2, 2)")) % ENDINGS
        sizes = {row[0]: row[1:] for row in self.counts.groupBy(class_of).agg(F.sum("count"), F.count("*")).collect()}
        self.tokens, self.words = (sum(s[i] for s in sizes.values()) for i in range(2))
        # The network's own words are not in the classes of endings.
        rest = np.array([sizes.get(i, (0, 0)) for i in range(ENDINGS)], np.int64)
        for word, times in zip(self.common[:WORDS], self.often[:WORDS].tolist()):
            rest[ending(word)] -= times, 1
        #: What the counts of a class's words, and one for each of them and for an unknown one, add up to.
        self.endings = rest.sum(axis=1) + 1.0

    def network(self) -> Network:
        return Network.untrained(self.often[:WORDS] + 1.0, self.endings)

    def reader(self) -> tuple[list[bytes], np.ndarray, int]:
        return self.common, self.often, min(WORDS, len(self.common))


def train(texts: DataFrame, corpus: Corpus, rounds: int) -> Network:
    """Learns from every text in one of a few rounds, on the tasks that read them.

    One pass is enough where a task has many words; where it has few, more passes make up for the steps.
    """
    network, session = corpus.network(), texts.sparkSession
    shared_words = session.sparkContext.broadcast(corpus.reader())
    names, shapes = zip(*((n, w.shape) for n, w in network.weights.items()))
    cuts = np.cumsum([int(np.prod(s)) for s in shapes])[:-1]
    for number in range(rounds):
        shared = session.sparkContext.broadcast(network.weights)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            reader, learner, seen = Reader(*shared_words.value), Network({n: w.copy() for n, w in shared.value.items()}), 0
            steps = Steps(learner.weights, 0.01 / (number + 1))
            for batch in in_slices(batches, "text"):
                if len(batch):
                    labels = reader.read(batch.column("text").to_pylist())[1]
                    words = sum(map(len, labels))
                    seen += words
                    for _ in range(min(max(ENOUGH // seen, 1), PASSES)):
                        learner.learn(labels, steps)
            if seen:
                flat = np.concatenate([learner.weights[n].reshape(-1) for n in names])
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat), pa.array(np.full(len(flat), seen))], names=["place", "weight", "seen"])

        # By their content, texts fall into the same round however often they are read.
        learned = texts.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == number).select("text").mapInArrow(learn, "place int, weight float, seen bigint")
        mean = (F.sum(F.col("weight") * F.col("seen")) / F.sum("seen")).cast("float")
        averaged = learned.groupBy("place").agg(mean.alias("weight")).toArrow()
        if len(averaged):  # as many numbers as the network has, however many tasks there are
            flat = np.empty(len(averaged), np.float32)
            flat[averaged.column("place").to_numpy()] = averaged.column("weight").to_numpy()
            network = Network({n: part.reshape(s) for n, s, part in zip(names, shapes, np.split(flat, cuts))})
    return network


def score(docs: DataFrame, held_out: Column, rounds: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The log10 probability of every whole text, by a model of those that are not held out.

    Columns: the key, ``held_out``, ``n_tokens`` (words between ASCII white space, and one end),
    ``n_known`` (those that training texts hold), ``train_tokens``, ``base_score`` and ``score``.
    ``base_score`` goes by the words' frequencies alone, one added to each count. The counts and
    the network's weights both come from all training texts.

    Null and empty texts hold the end alone. Rows with a null or repeated key are texts like any
    others; where ``held_out`` is null a text is learned from. Other columns are ignored, and an
    empty table gives an empty one.
    """
    texts = docs.select(F.col(key), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).cast("string").cast("binary").alias("text"))
    corpus = Corpus(texts.where("not held_out"))
    network = train(texts.where("not held_out"), corpus, rounds)
    shared = docs.sparkSession.sparkContext.broadcast((corpus.reader(), network.weights))
    endings, total = np.log10(corpus.endings), float(np.log10(corpus.tokens + corpus.words + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, weights = shared.value
        reader, network = Reader(*words), Network(weights)
        for batch in in_slices(batches, "text", 4 << 20):
            if not len(batch):
                continue
            numbers, labels = reader.read(batch.column("text").to_pylist())
            lengths, flat = np.array([len(n) for n in numbers]), np.concatenate(numbers)
            firsts = np.cumsum(lengths) - lengths
            common, ends = flat < reader.known, np.concatenate(labels) - reader.slots
            gains = np.zeros(len(flat))
            gains[common] = reader.gains[flat[common]]
            inside = np.where(ends >= 0, gains - endings[np.maximum(ends, 0)], 0)
            chances = network.score(labels) / np.log(10) + np.add.reduceat(inside, firsts)
            rare = [pa.array([reader.others[i - reader.known] for i in n[n >= reader.known].tolist()], pa.binary()) for n in numbers]
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rare)]), pa.int32()), pa.concat_arrays(rare))
            columns = [*batch.drop_columns(["text"]).columns, pa.array(lengths), pa.array(np.add.reduceat(common.astype(np.int64), firsts))]
            columns += [pa.array(np.add.reduceat(gains, firsts) - total * lengths), pa.array(chances), lists]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = [key, "held_out", "n_tokens", "n_known", "base_score", "score", "rare"]
    kinds = f"`{key}` {docs.schema[key].dataType.simpleString()}, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double, rare array<binary>"
    scored = materialize(texts.mapInArrow(run, kinds).withColumn("row", F.monotonically_increasing_id()))
    looked_up = scored.select("row", F.explode("rare").alias("word")).join(corpus.counts, "word")
    looked_up = looked_up.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("count") + 1)).alias("gain"))
    gain = F.coalesce("gain", F.lit(0.0))
    return scored.join(looked_up, "row", "left").select(
        key,
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(corpus.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + gain).alias("base_score"),
        (F.col("score") + gain).alias("score"),
    )
