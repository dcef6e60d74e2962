"""Corpus jobs over the stored tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm.benchmark_overlap import benchmark_overlap
from clickrank.llm.byte_bpe import Vocabulary, decode_ids, encode_texts
from clickrank.llm.byte_prediction import score_texts
from clickrank.llm.exact_duplicates import mark_copies
from clickrank.llm.languages import identify_languages, learn_languages
from clickrank.llm.line_templates import drop_recurring_lines
from clickrank.llm.near_duplicates import near_duplicate_groups
from clickrank.llm.sharding import assign_shards
from clickrank.llm.storage import read_table
from clickrank.llm.url_filter import HostRule
from clickrank.llm.vector_codes import encode_vectors, learn_codebooks
from clickrank.llm.warc_derivatives import derive_records
from clickrank.llm.whitening import fixed_point, learn_whitening, whiten


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's near-duplicate component, and whether it is the one to keep."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard of 40, its place in it, and its shard of 41."""
    shards = assign_shards(read_table(spark, data_dir, "documents"), 40)
    return shards.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of equal texts, and whether it is the one to keep."""
    marked = mark_copies(read_table(spark, data_dir, "documents"))
    return marked.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def document_benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which items."""
    overlap = benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_hit = F.size("hit_places").cast("bigint")
    return overlap.select(
        F.col("id").alias("doc_id"),
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


# How the multilingual vocabulary's texts are cut into pre-tokens.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def multilingual_vocabulary(folder: str | None = None) -> Vocabulary:
    """The 50,256-token vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Vocabulary.read(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), SPLIT_PATTERN)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of what they decode to."""
    vocabulary = multilingual_vocabulary()
    tokens = decode_ids(encode_texts(read_table(spark, data_dir, "documents"), vocabulary), vocabulary)
    return tokens.select(
        F.col("id").alias("doc_id"),
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def id_remainder(divisor: int) -> Column:
    """What is left of the crc32 of doc_id, written as text, after division; 0 marks held-out documents."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(divisor))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from four fifths of the documents."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_languages(docs.where(id_remainder(5) != 0))
    found = identify_languages(docs, model).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", (id_remainder(5) == 0).alias("held_out"), "lang_pred", "score", "spans")


URL_RULES = (
    HostRule("net", "/", "block"),
    HostRule("example.net", "/en/", "allow"),
    HostRule("example.com", "/de/", "block"),
    HostRule("org", "/fr/", "allow"),
)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is to a model of nine tenths of them."""
    scores = score_texts(read_table(spark, data_dir, "documents"), id_remainder(10) != 0)
    return scores.select(
        F.col("id").alias("doc_id"), (~F.col("learned_from")).alias("held_out"),
        "n_tokens", "n_known", "train_tokens", "base_score", "score",
    )


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without lines that recur across documents."""
    cleaned, n_lines, n_dropped = drop_recurring_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", n_lines, n_dropped, "text")


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata and plain-text records of each page."""
    return derive_records(read_table(spark, data_dir, "pages")).withColumnRenamed("id", "page_id")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's code of 16 bytes as hexadecimal digits, what it loses, and a digest of the codebooks."""
    vectors = read_table(spark, data_dir, "embeddings")
    books = learn_codebooks(vectors)
    numbers = ",".join(str(x) for entries in books.entries for x in entries.ravel().tolist()) if books else ""
    return encode_vectors(vectors, books).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.sha2(F.lit(numbers), 256).alias("codebooks_sha256"),
    )


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's coordinates along the eight directions of most variance, scaled to variance 1.

    ``deviation`` is null where it doesn't fit 64 bits, as it may from about a million vectors on.
    """
    vectors = fixed_point(read_table(spark, data_dir, "embeddings"), "embedding", 1024, 100_000)
    model = learn_whitening(vectors, components=8)
    explained = (model.variances / model.total_variance).tolist() if model and model.total_variance else []
    return whiten(vectors, model).select("*", F.posexplode("whitened").alias("place", "value")).select(
        F.col("id").alias("vec_id"),
        (F.col("place") + 1).alias("component"),
        F.lit(model.count if model else 0).cast("bigint").alias("n"),
        F.col("deviation").try_cast("bigint").alias("deviation"),
        F.col("value").alias("whitened"),
        F.get(F.array(*map(F.lit, explained)).cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )
