"""Turns raw documents into packed training sequences.

Each stage takes a session, the documents its predecessor kept and the folder of
tables, and returns documents again; the last one returns pieces of token sequences.
``run`` applies them to the ``documents`` table and writes what each stage returns, so
that a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import packing, personal_data, quality, repeats, simhash
from ledgerlake.llm.queries import table, tokenizer_text
from ledgerlake.session import materialize


def _measured(docs: DataFrame) -> DataFrame:
    """The documents with ``n_chars`` brought up to date."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents unlike the trusted ones of their language."""
    return quality.keep_good(docs, table(spark, folder, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.keep_first(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages that an earlier document holds."""
    return _measured(repeats.remove_repeats(docs).select(docs.columns))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Masks e-mail and IP addresses, card and phone numbers."""
    return _measured(personal_data.mask(docs, personal_data.fit(docs)))


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places the documents' tokens in sequences of 2048."""
    return packing.pack(packing.token_pieces(docs, tokenizer_text("word_bpe_49k.json"), keep_ids=True))


STAGES = [
    ("quality", good_text),
    ("near copies", without_copies),
    ("repeated passages", without_repeats),
    ("personal data", without_personal_data),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
