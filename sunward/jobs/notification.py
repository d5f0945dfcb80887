"""Build notification messages from shortlists and write them to an outbox table for a mailer to send."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct, when

from sunward.jobs.responses import complete_and_store
from sunward.operators.completion import (
    ANSWERED,
    UNAVAILABLE,
    TextModel,
    complete_prompts,
)
from sunward.operators.joins import broadcast_if_small
from sunward.plans.prompts import build_shortlist_prompt
from sunward.plans.shortlist import Criteria, shortlist
from sunward.sources.scratch import materialize
from sunward.sources.tables import AppendTable

OUTBOX_SCHEMA = "run_id bigint, kind string, recipient string, n_options bigint, subject string, body string"
TRAVELER_OUTBOX_SCHEMA = f"{OUTBOX_SCHEMA}, home_airport string"

# Subject lines by message kind, and static bodies for the messages that the model does not generate.
SUBJECTS = {
    "no_results": "New data successfully processed: No suitable vacation spots found.",
    "recommendation": "New data successfully processed: The perfect place for your summer vacation has been found.",
    "model_unavailable": "New data successfully processed: LLM function inaccessible.",
}
NO_RESULTS_BODY = (
    "The query did not return any results. Consider adjusting your filters."
)
UNAVAILABLE_BODY = "The destinations are up to date, but the text model could not be reached to plan a trip."


def _build_messages() -> Column:
    """Generate a (kind, subject, body) row for each applicable message, based on `n_options` and `status`."""
    cases = {
        "no_results": (col("n_options") == 0, lit(NO_RESULTS_BODY)),
        "recommendation": (col("status") == ANSWERED, col("response")),
        "model_unavailable": (col("status") == UNAVAILABLE, lit(UNAVAILABLE_BODY)),
    }
    messages = [
        when(
            condition,
            struct(
                lit(kind).alias("kind"),
                lit(SUBJECTS[kind]).alias("subject"),
                body.alias("body"),
            ),
        )
        for kind, (condition, body) in cases.items()
    ]
    return inline(array_compact(array(*messages)))


def generate_vacation_plan(
    spots: DataFrame, model: TextModel, criteria: Criteria
) -> DataFrame:
    """Return one row (n_options, prompt, status, plan) with the model's pick, packing tips and one-week itinerary."""
    completions = complete_prompts(
        build_shortlist_prompt(shortlist(spots, criteria)), model
    )
    return materialize(
        completions.drop("options").withColumnRenamed("response", "plan")
    )


def notify(
    spots: DataFrame,
    outbox: AppendTable,
    run_id: int,
    recipient: str,
    model: TextModel,
    criteria: Criteria,
    stop_when_empty: bool = False,
) -> bool:
    """Write one recipient's messages for a run. Return False, without calling the model, if they already exist.

    A model response produces a recommendation, and an unavailable model produces a notice. An empty shortlist
    produces a no-results message, and the model is still called unless `stop_when_empty` is set.
    """
    prompt = build_shortlist_prompt(shortlist(spots, criteria))
    if stop_when_empty:
        prompt = prompt.withColumn("prompt", when(col("n_options") > 0, col("prompt")))
    messages = complete_prompts(prompt, model).select(
        lit(run_id).alias("run_id"),
        lit(recipient).alias("recipient"),
        "n_options",
        _build_messages(),
    )
    recipient_hash = hashlib.sha256(recipient.encode()).hexdigest()[:16]
    return outbox.append(messages, f"run-{run_id}-to-{recipient_hash}")


def notify_travelers(
    travelers: DataFrame,
    origin_prompts: DataFrame,
    outbox: AppendTable,
    responses: AppendTable,
    run_id: int,
    model: TextModel,
) -> bool:
    """Write one message per traveler for a run. Return False if the messages already exist.

    The model is called once per home airport that has options, regardless of its number of travelers.
    """
    label = f"run-{run_id}"
    if outbox.holds(label):
        return False
    travelers = materialize(travelers)
    required_prompts = (
        origin_prompts.select(
            col("departure_airport").alias("home_airport"), "n_options", "prompt"
        )
        .where(col("n_options") > 0)
        .join(travelers.select("home_airport").distinct(), "home_airport", "left_semi")
    )
    completions = complete_and_store(
        materialize(required_prompts), model, responses, retry_unavailable=True
    )
    messages = (
        travelers.join(
            broadcast_if_small(completions.drop("prompt")), "home_airport", "left"
        )
        .fillna({"n_options": 0})
        .select(
            lit(run_id).alias("run_id"),
            "recipient",
            "home_airport",
            "n_options",
            _build_messages(),
        )
    )
    return outbox.append(messages, label)
