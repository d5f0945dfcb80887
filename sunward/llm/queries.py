"""Predefined corpus reports. Each takes a SparkSession and the directory containing the Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size, when

from sunward.llm import pii, secret_scan
from sunward.llm.chat import build_training_windows
from sunward.llm.decontamination import measure_contamination
from sunward.llm.language import identify_languages, train_language_model
from sunward.llm.mixing import damped_weights, schedule_sources
from sunward.llm.near_duplicates import near_duplicate_groups
from sunward.llm.quality import grade_documents, train_quality_model
from sunward.llm.spans import Rule, count_spans, format_spans
from sunward.llm.token_store import TokenStore, write_token_store
from sunward.llm.tokenizer import read_tokenizer
from sunward.llm.vector_search import PivotIndex, quantize
from sunward.sources.scratch import new_scratch_path

END_OF_DOCUMENT = 2
_CLEAN_GRADE = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the deterministic 25% holdout set, which is reserved for evaluating classifiers."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def _span_report(
    findings: DataFrame, rules: Sequence[Rule], extra_column: Column
) -> DataFrame:
    return findings.select(
        "doc_id",
        *[
            count_spans("rule_spans", rule.kind).alias(f"n_{rule.kind}")
            for rule in rules
        ],
        sha2(format_spans("rule_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        extra_column,
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans in each document, with counts and a digest of the rule-based matches."""
    documents = read_table(spark, data_dir, "documents")
    findings = pii.find_personal_data(documents, pii.train_tagger(documents))
    return _span_report(
        findings, pii.RULES, size("tagged_spans").cast("bigint").alias("n_tagged")
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all secret spans in each document, with counts and a digest of the rule-based matches."""
    findings = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    return _span_report(
        findings,
        secret_scan.RULES,
        size("random_spans").cast("bigint").alias("n_random"),
    )


def token_checksums(store: TokenStore) -> DataFrame:
    """Decode the entire store and return (doc_id, start, n_tokens, ids_crc32) rows."""
    return store.read().withColumn("ids_crc32", crc32("ids")).drop("ids")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as Huffman-coded token IDs, then read them back to report offsets and checksums."""
    documents = read_table(spark, data_dir, "documents")
    return token_checksums(
        write_token_store(
            documents,
            new_scratch_path(spark, "tokens"),
            read_tokenizer(),
            END_OF_DOCUMENT,
        )
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout set."""
    documents = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, train_language_model(documents.where(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def chat_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all conversations to training windows with token IDs and loss masks."""
    return build_training_windows(
        read_table(spark, data_dir, "conversations"), read_tokenizer()
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in a data mix that downweights dominant sources."""
    documents = read_table(spark, data_dir, "documents")
    return schedule_sources(documents, damped_weights(documents))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each document (0 toxic, 1 non-toxic but low quality, 2 clean), keeping those likely to be clean."""
    documents = read_table(spark, data_dir, "documents")
    grade = when(col("toxic") == 1, 0).when(col("toxic") == 0, 1 + col("quality"))
    ratings = (
        read_table(spark, data_dir, "labels")
        .where(~is_held_out())
        .select("doc_id", grade.alias("grade"))
    )
    graded = grade_documents(
        documents, train_quality_model(documents, ratings), _CLEAN_GRADE
    )
    return graded.withColumn("held_out", is_held_out())


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document are covered by benchmark 13-grams, and which items they match."""
    contamination = measure_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of near-duplicates that share 75% of their five-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every 20th embedding, excluding itself."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return PivotIndex.build(vectors).top_k(vectors.where(col("vec_id") % 20 == 0), k=20)
