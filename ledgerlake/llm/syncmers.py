"""Document fingerprints from closed syncmers, with DataFrame functions only.

A run of ``k`` words is an anchor if its smallest inner run of ``s`` words (by hash)
stands at one of its two ends. Whether it is depends on those words alone, so equal
passages have equal anchors wherever they stand. The fingerprint is every distinct
anchor in the order of the text. Two documents are compared by the anchors they share
that also follow each other in the same order, so moved passages count less than kept ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import materialize


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def anchors(text: Column, k: int = 4, s: int = 1) -> Column:
    """Hashes of the text's closed syncmers, by position. A text without any, such as one of fewer than ``k`` words, has its words as anchors."""
    words = F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")

    def select(hashes: Column) -> Column:
        def anchor(i: Column) -> Column:
            word = [F.get(hashes, i + n) for n in range(k)]
            inner = [word[n] if s == 1 else F.xxhash64(*word[n : n + s]) for n in range(k - s + 1)]
            ends, middle = F.least(inner[0], inner[-1]), inner[1:-1]
            return F.when(ends <= (F.least(*middle) if len(middle) > 1 else middle[0]), F.xxhash64(*word))

        runs = F.array_compact(F.transform(F.sequence(F.lit(0), F.size(hashes) - k), anchor))
        return F.when(F.size(hashes) < k, hashes).otherwise(_bound(runs, lambda r: F.when(F.size(r) > 0, r).otherwise(hashes)))

    return _bound(F.transform(words, lambda w: F.xxhash64(w)), select)


def sketch(text: Column, k: int = 4, s: int = 1) -> Column:
    """A text's distinct anchors as 32-bit numbers, each where it first stands; empty for a text without words."""
    return F.array_distinct(F.transform(anchors(text, k, s), lambda a: F.shiftright(a, 32).cast("int")))


def as_text(sketched: Column) -> Column:
    """A sketch as hex digits, eight for each anchor."""
    return F.array_join(F.transform(sketched, lambda a: F.right(F.lpad(F.hex(a), 8, "0"), F.lit(8))), "")


def _low(value: Column) -> Column:
    return value.bitwiseAND(F.lit((1 << 32) - 1))


def _places(ours: Column, theirs: Column) -> Column:
    """For two orders of the same anchors: where each of ``ours`` stands in ``theirs``."""

    def by_anchor(order: Column) -> Column:
        return F.sort_array(F.transform(order, lambda a, i: F.shiftleft(a.cast("long"), 32) + i))

    def by_place(sorted_theirs: Column) -> Column:
        pairs = F.transform(by_anchor(ours), lambda v, i: F.shiftleft(_low(v), 32) + _low(F.get(sorted_theirs, i)))
        return F.transform(F.sort_array(pairs), _low)

    return _bound(by_anchor(theirs), by_place)


def _rising(places: Column) -> Column:
    """How many places are above all before them."""
    start = F.struct(F.lit(-1).cast("long").alias("top"), F.lit(0).alias("n"))

    def step(state: Column, place: Column) -> Column:
        return F.struct(F.greatest(state["top"], place).alias("top"), (state["n"] + (place > state["top"]).cast("int")).alias("n"))

    return F.aggregate(places, start, step, lambda state: state["n"])


def in_order(a: Column, b: Column) -> Column:
    """How many anchors two sketches share in the same order.

    Read from the front, a shared anchor counts if it stands behind all counted before it
    in the other text too; read from the back, if it stands before them. The better
    reading is taken, so one passage moved far does not hide the others.
    """

    def count(ours: Column, theirs: Column) -> Column:
        size = F.size(ours)
        from_back = lambda places: F.transform(F.reverse(places), lambda p: size - 1 - p)
        moved = _bound(_places(ours, theirs), lambda places: F.greatest(_rising(places), _rising(from_back(places))))
        return F.when(ours == theirs, size).otherwise(moved)

    return _bound(F.array_intersect(a, b), lambda ours: _bound(F.array_intersect(b, a), lambda theirs: count(ours, theirs)))


def likeness(a: Column, b: Column) -> Column:
    """Share of two sketched documents' anchors that match in order, 0 to 1; 1 for two empty sketches."""
    total = F.size(a) + F.size(b)
    return F.when(total == 0, 1.0).otherwise(2.0 * in_order(a, b) / total)


def predecessors(docs: DataFrame, key: str, length: str) -> DataFrame:
    """For each distinct key: the one before it (``before``) and the greatest ``length`` there. The first follows the last."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = docs.groupBy(key).agg(F.max(length).alias(length))
    dealt = materialize(keys.repartitionByRange(parts, key).select("*", F.spark_partition_id().alias("part")))
    row = F.struct(F.col(key), F.col(length))
    lasts = dealt.groupBy("part").agg(F.max(row).alias("last"))
    ordered = Window.orderBy("part")  # a row for each part
    earlier = lasts.select("part", F.coalesce(F.lag("last").over(ordered), F.max("last").over(Window.partitionBy())).alias("last"))
    inside = dealt.select(key, "part", F.lag(row).over(Window.partitionBy("part").orderBy(key)).alias("previous"))
    found = F.coalesce("previous", "last")
    return inside.join(earlier, "part").select(key, found[key].alias("before"), found[length].alias(length))


def edited_likeness(docs: DataFrame, k: int = 4, s: int = 1) -> DataFrame:
    """Per document: its fingerprint, that of an edited copy, and how alike it is to the copy and to the next document.

    The copy has the last quarter of its characters (rounded down) replaced by the first
    as many of the next document by ascending ``doc_id``, or by all if that is shorter.
    Null texts are empty; a null id comes before all others. Rows of one id share the
    next document; if that has several rows, the smallest beginning stands for it.
    """
    first = -(1 << 63)
    read = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(first)).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    before = predecessors(read.select("key", F.length("text").alias("n_chars")), "key", "n_chars")
    # Both joins below take all columns of this, so that Spark shuffles the texts once for both.
    marked = read.select("*", sketch(F.col("text"), k, s).alias("own")).repartition("key")
    following = (
        marked.join(before, "key")
        .select(F.col("before").alias("key"), F.struct(F.left("text", F.floor(F.col("n_chars") / 4)).alias("start"), "own").alias("next"))
        .groupBy("key")
        .agg(F.min("next").alias("next"))
    )
    n_chars = F.length("text")
    moved = F.floor(n_chars / 4)
    edited = marked.join(following, "key").select(
        F.when(F.col("key") != first, F.col("key")).alias("doc_id"),
        n_chars.cast("long").alias("n_chars"),
        "own",
        F.col("next.own").alias("next"),
        F.concat(F.left("text", n_chars - moved), F.left("next.start", moved)).alias("edited"),
    )
    compared = edited.select("*", sketch(F.col("edited"), k, s).alias("changed"))
    return compared.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
    )
