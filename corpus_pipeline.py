"""From raw documents to token ids, in five stages.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps.
``run`` writes every stage's result to the shared folder and reads it again for
the next, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm.benchmark_overlap import benchmark_overlap
from clickrank.llm.byte_bpe import encode_texts
from clickrank.llm.languages import UNDETERMINED, identify_languages, learn_languages
from clickrank.llm.line_templates import drop_recurring_lines
from clickrank.llm.near_duplicates import near_duplicate_groups
from clickrank.llm.queries import multilingual_vocabulary
from clickrank.llm.storage import free_name, read_table, store


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without those whose doc_id is in ``rejected``; documents without an id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language can be made out; if none could be learned, those without a letter."""
    model = learn_languages(docs)
    if not model.languages:
        return _without(docs, docs.where(~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))))
    found = identify_languages(docs, model)
    return _without(docs, found.where(F.col("lang_pred") == UNDETERMINED).select(F.col("id").alias("doc_id")))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that recur across documents, and documents of which nothing else is left."""
    before = free_name(docs, "length_before")
    cleaned, _, n_dropped = drop_recurring_lines(docs.withColumn(before, F.char_length("text")))
    left = cleaned.where((F.col(n_dropped) == 0) | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.char_length("text").eqNullSafe(F.col(before)), F.col("n_chars")).otherwise(F.char_length("text")).cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = near_duplicate_groups(docs)
    return _without(docs, groups.where("id != component_id").select(F.col("id").alias("doc_id")))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    overlap = benchmark_overlap(docs, read_table(spark, data_dir, "benchmark"))
    return _without(docs, overlap.where(F.size("hit_places") > 0).select(F.col("id").alias("doc_id")))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(docs, multilingual_vocabulary()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_boilerplate_lines),
    ("MinHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("byte-level BPE encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents; returns (doc_id, token_ids)."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
