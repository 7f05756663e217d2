"""The corpus operators applied to the tables of a folder.

Each function takes a session and the folder, reads its tables whole, and returns
a DataFrame with one row per document, piece, page or search result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import bpe, collocations, nearest, packing, personal_data, recurrent, repeats, simhash, syncmers, toxicity, url_rules


#: Rules for the pages table: host, beginning of the path, verdict.
PAGE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to byte-level BPE ids and decoded again, as digests."""
    return bpe.round_trip_digests(table(spark, folder, "documents"), tokenizer_text("byte_bpe_50k.json"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near copies it belongs to."""
    return simhash.near_duplicate_groups(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps when passages of 13 words or more that an earlier document holds are cut."""
    return repeats.removal_digests(table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's syncmer fingerprint, compared with an edited copy's and the next document's."""
    return syncmers.edited_likeness(table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and verdict of every page by ``PAGE_RULES``."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return url_rules.judge(table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors by inner product of every vector whose id is divisible by 100."""
    return nearest.top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of those that are not held out."""
    return toxicity.classify(table(spark, folder, "documents"), table(spark, folder, "labels"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds e-mail and IP addresses, card and phone numbers."""
    return personal_data.report(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed in training sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(table(spark, folder, "documents"), tokenizer_text("word_bpe_49k.json")))


def collocation_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two and three words that keep company most in each language's documents."""
    return collocations.mine(table(spark, folder, "documents"))


def recurrent_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a recurrent model of six sevenths of them."""
    return recurrent.score(table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
