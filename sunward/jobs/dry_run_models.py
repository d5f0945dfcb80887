"""Stub text models for dry runs of a deployment and its messages. No LLM or external service is used."""

from __future__ import annotations

from sunward.plans.prompts import parse_prompt_options


def count_options(prompt: str) -> str:
    """Report the number of destinations in the prompt."""
    return f"options: {len(parse_prompt_options(prompt))}"


def pick_first(prompt: str) -> str:
    """Recommend the first destination in the prompt."""
    options = parse_prompt_options(prompt)
    return f"Go to {options[0]['city']}" if options else "Stay at home"
