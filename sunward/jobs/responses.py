"""Call a text model once per distinct prompt and cache the responses in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, sha2, xxhash64

from sunward.operators.completion import (
    ANSWERED,
    NO_PROMPT,
    TextModel,
    complete_prompts,
)
from sunward.operators.joins import skew_join
from sunward.operators.ranking import last_per_key
from sunward.sources.tables import AppendTable

RESPONSES_SCHEMA = "prompt_sha256 string, status string, response string"


def complete_and_store(
    prompts: DataFrame,
    model: TextModel,
    responses: AppendTable,
    retry_unavailable: bool = False,
    instalments: int = 1,
    calls_per_task: int = 1,
) -> DataFrame:
    """Add `status` and `response` columns, calling the model only for prompts not cached in `responses`.

    New responses are written in `instalments` batches, so a failed job loses at most one batch of calls.
    Prompts for which the model was unavailable are retried only if `retry_unavailable` is set.
    Each model needs its own `responses` table.
    """
    key = "prompt_sha256"
    hashed_prompts = prompts.withColumn(key, sha2("prompt", 256))
    is_answered = col("status") == ANSWERED
    cached_responses = responses.read().where(is_answered | (not retry_unavailable))
    pending = (
        hashed_prompts.select(key, "prompt")
        .dropna()
        .join(cached_responses, key, "left_anti")
        .distinct()
    )
    # Prompts are small but slow to process, so the partition count must not be derived from data size.
    n_partitions = prompts.sparkSession.sparkContext.defaultParallelism
    for batch_id in range(instalments):
        batch = pending.where(pmod(xxhash64(key), lit(instalments)) == batch_id)
        responses.append(
            complete_prompts(
                batch.repartition(n_partitions, key), model, calls_per_task
            )
        )

    best_responses = last_per_key(
        responses.read().withColumn("is_answered", is_answered), [key], ["is_answered"]
    )
    status = coalesce("status", lit(NO_PROMPT)).alias("status")
    return skew_join(hashed_prompts, best_responses, key, "left").select(
        *prompts.columns, status, "response"
    )
