"""Batch inference over a column of prompts with a user-supplied text model."""

from __future__ import annotations

import pkgutil
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf

from sunward.session import ship_package

TextModel = Callable[[str], str]
"""A function that maps a prompt to a response. It runs on the executors, so it must be picklable."""

MODEL_SETTING = "spark.sunward.model"

ANSWERED = "ok"
UNAVAILABLE = "model_unavailable"
NO_PROMPT = "no_prompt"
FALLBACK_RESPONSE = "No answer is available."


class ModelUnavailable(Exception):
    """Raised when a model is currently unavailable. Any other exception fails the job."""


def configured_model(spark: SparkSession) -> TextModel:
    """Resolve the model configured in `spark.sunward.model` as `module:function`.

    The package does not bundle a language model, so if the setting is missing every call raises `ModelUnavailable`.
    """
    import_path = spark.conf.get(MODEL_SETTING, None)
    return pkgutil.resolve_name(import_path) if import_path else no_model


def no_model(prompt: str) -> str:
    raise ModelUnavailable(f"No text model is set in {MODEL_SETTING}.")


def complete_prompts(
    prompts: DataFrame, model: TextModel, max_concurrency: int = 1
) -> DataFrame:
    """Call the model on each `prompt`, adding its `response` and the `status` of the call.

    The model is called every time the result is evaluated, so materialize the result before reusing it.
    For a remote model, `max_concurrency` sets the number of concurrent requests per task.
    """
    ship_package(prompts.sparkSession)

    def call_model(prompt: str | None) -> tuple[str, str | None]:
        if prompt is None:
            return NO_PROMPT, None
        try:
            return ANSWERED, model(prompt)
        except ModelUnavailable:
            return UNAVAILABLE, FALLBACK_RESPONSE

    @pandas_udf("status string, response string")
    def complete_batch(batch: pd.Series) -> pd.DataFrame:
        with ThreadPoolExecutor(max_concurrency) as pool:
            results = (pool.map if max_concurrency > 1 else map)(call_model, batch)
            return pd.DataFrame(results, columns=["status", "response"])

    # Mark the UDF as nondeterministic so that the optimizer does not duplicate or reorder the call.
    completion = complete_batch.asNondeterministic()("prompt")
    return prompts.withColumn("_answer", completion).select(
        *prompts.columns, "_answer.*"
    )
