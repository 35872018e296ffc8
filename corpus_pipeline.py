"""From raw documents to token ids: language, repeated lines, near-duplicates, source mix, tokens.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.llm import fuzzy_lines, language, mixing, order_minhash, pieces
from claimwise.llm.groups import saved


def with_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with a doc_id in every row; rows without one get a number of their own.  ``__given`` holds the old ids."""
    given = docs.withColumn("__given", F.col("doc_id"))
    if docs.filter("doc_id is null").isEmpty():
        return given
    # The hash of a number is one to one, and all but surely no id that another row has.
    own = F.xxhash64(F.monotonically_increasing_id())
    return saved(given.withColumn("doc_id", F.coalesce("doc_id", own)), "documents-with-ids")


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a letter.  A missing lang is filled in, with ``und`` if no document has one to learn from."""
    model = language.train(docs.filter(~language.held_out()))
    # Only texts without a letter score 0.
    found = language.identify(docs, model).filter("score > 0")
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that repeat another one; a document left without any text goes."""
    left = fuzzy_lines.without_lines(docs, fuzzy_lines.repeated_lines(docs))
    return left.withColumn("n_chars", F.length("text").cast("long")).filter(F.col("text").rlike(r"\S"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-equal ones."""
    named = with_ids(docs)
    kept = order_minhash.near_duplicates(named).filter("kept").select("doc_id")
    return named.join(kept, "doc_id", "left_semi").withColumn("doc_id", F.col("__given")).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the source mix takes, once for each time that it takes them."""
    named = with_ids(docs)
    _, taken = mixing.mixed_pieces(named)
    mixed = mixing.mixed_documents(named, taken).withColumn("doc_id", F.col("__given")).select(*docs.columns)
    return mixed.withColumn("n_chars", F.length("text").cast("long"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The SentencePiece ids of every document."""
    return pieces.tokenize(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language", known_language),
    ("lines", without_repeated_lines),
    ("near-duplicates", without_near_duplicates),
    ("mix", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of the folder ``sf_dir``."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
