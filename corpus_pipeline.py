"""From raw documents to token files for training: identify, deduplicate, decontaminate, mix and tokenize.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All stages except the last preserve the input schema, and empty input produces empty output.
Run with `spark-submit corpus_pipeline.py DATA OUTPUT`; rerun with the same directories to resume.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from sunward.llm.decontamination import keep_uncontaminated
from sunward.llm.language import filter_by_language, train_language_model
from sunward.llm.mixing import damped_weights, apply_mix_schedule, schedule_sources
from sunward.llm.near_duplicates import keep_one_per_group, near_duplicate_groups
from sunward.llm.queries import (
    END_OF_DOCUMENT,
    is_held_out,
    read_table,
    token_checksums,
)
from sunward.llm.token_store import reading_order, write_token_store
from sunward.llm.tokenizer import read_tokenizer
from sunward.operators.joins import join_null_safe
from sunward.session import build_session, default_settings
from sunward.sources.filesystem import FileSystem
from sunward.sources.scratch import new_scratch_path

OUTPUT_SETTING = "spark.sunward.corpus.output"


def _attempts(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of all previous write attempts, followed by the next one. Attempts are never overwritten."""
    return [
        f"{folder}/attempt-{index + 1}"
        for index in range(len(FileSystem(spark, folder).names_in(folder)) + 1)
    ]


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with at least half their words in one known language. Null or letterless texts are dropped."""
    return filter_by_language(docs, train_language_model(docs.where(~is_held_out())))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id per group. Rows with a null id are dropped."""
    return keep_one_per_group(docs, near_duplicate_groups(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop document ids where at least 5% of the words overlap the benchmark. Null texts are kept."""
    return keep_uncontaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources at their target weights, downsampling dominant ones. Null counts as its own source."""
    return apply_mix_schedule(docs, schedule_sources(docs, damped_weights(docs)))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write a token store and return its (doc_id, start, n_tokens, ids_crc32, position) rows.

    The store is written as a new attempt under `token_store` in the output directory. Its `reading_order` table
    records each document's `position` in the mix. A null text is encoded as just the end-of-document token.
    """
    output = spark.conf.get(OUTPUT_SETTING, None) or new_scratch_path(spark, "corpus")
    path = _attempts(spark, f"{output}/token_store")[-1]
    reading_order(docs).write.parquet(f"{path}/reading_order")
    store = write_token_store(docs, path, read_tokenizer(), END_OF_DOCUMENT)
    return join_null_safe(
        token_checksums(store), spark.read.parquet(f"{path}/reading_order"), ["doc_id"]
    )


STAGES = [
    ("language_id", drop_unidentified),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final result.

    Each result is checkpointed under `output` by stage name, and completed stages are skipped.
    If `output` is omitted, results go to a shared scratch directory that lasts until the process exits.
    """
    output = output or new_scratch_path(spark, "corpus")
    fs = FileSystem(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    with default_settings(spark, {OUTPUT_SETTING: output}):
        for name, stage in STAGES:
            *previous_paths, new_path = _attempts(spark, f"{output}/{name}")
            path = next(
                (
                    attempt
                    for attempt in previous_paths
                    if fs.exists(f"{attempt}/_SUCCESS")
                ),
                new_path,
            )
            if path == new_path:
                stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="the folder for the stages' results and the token store"
    )
    arguments = parser.parse_args()
    result = run(build_session(), arguments.data, arguments.output)
    result.agg(count("*").alias("documents"), F.sum("n_tokens").alias("tokens")).show()
