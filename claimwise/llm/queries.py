"""The operators applied to whole tables: each function takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.llm import (archive, collisions, fuzzy_lines, language, mixing, one_bit_search, order_minhash, pieces,
                           prefix_trie, quality, sentence_spans, vector_codes)
from claimwise.llm.groups import saved
from claimwise.sources.writers import job_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """For every embedding its links of cosine 0.95 or more and the component that they form."""
    return collisions.near_copies(_table(spark, folder, "embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that lose a passage which stands in an earlier document, or earlier in their own text."""
    return sentence_spans.repeated_passages(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document, beside its size and its source's target."""
    sizes, taken = mixing.mixed_pieces(_table(spark, folder, "documents"))
    taken = taken.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return sizes.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest embeddings of every embedding whose vec_id is divisible by 100."""
    vectors = _table(spark, folder, "embeddings")
    return one_bit_search.search(vectors, vectors.filter("vec_id % 100 = 0"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-equal documents that each document belongs to, and the one kept of each group."""
    return order_minhash.near_duplicates(_table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that repeats another one exactly or nearly, with the place of the line that is kept."""
    return fuzzy_lines.repeated_lines(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, by a model that never saw the held-out quarter."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = language.held_out()
    found = language.identify(docs.select("doc_id", "text"), language.train(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The index of a web archive written from all pages and read back."""
    path = job_folder(spark, "web-archive")
    archive.write_archive(_table(spark, folder, "pages"), path)
    return archive.read_index(spark, path)


def document_pieces(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """The SentencePiece ids of every document; the model is piece_bpe_32k.model in TOKENIZER_DIR unless given."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.tokenize(_table(spark, folder, "documents"), model_file)


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Every different beginning of the rebuilt conversations: who shares it, what follows, and the text it saves."""
    nodes, ends = prefix_trie.prefix_trie(_table(spark, folder, "conversations"))
    found = nodes.join(prefix_trie.list_digests(ends), prefix_trie.NODE, "left")
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding, what it loses, what all vectors of its label lose, and the codebooks' digest."""
    vectors = vector_codes.usable(_table(spark, folder, "embeddings"))
    books = vector_codes.train_codebooks(vectors)
    coded = saved(vector_codes.encode(vectors, books).select("vec_id", "label", "code", "error"), "vector-codes")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebooks_digest(books)).alias("codebooks_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, by a model that never saw the labels of the held-out fifth."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = quality.held_out()
    model = quality.train(docs, _table(spark, folder, "labels").filter(~held_out))
    return quality.scored(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
