import math
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from sunward.llm import mixing
from sunward.llm.mixing import (
    damped_weights,
    apply_mix_schedule,
    schedule_sources,
    weights_from_mapping,
)
from tests.comparison import assert_rows, get_query_plan
from tests.llm.corpora import documents


def corpus(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return documents(
        spark,
        [(n, "x" * (n % 7) or None, source) for n, source in enumerate(sources)],
        "source string",
    )


def earliest_deadline_first(weights, n_slots):
    slot_counts = Counter()
    for slot in range(n_slots):
        released = [
            source
            for source, weight in weights.items()
            if math.floor(slot_counts[source] / weight) <= slot
        ]
        next_source = min(
            released,
            key=lambda name: (
                math.ceil((slot_counts[name] + 1) / weights[name]),
                weights[name],
                name or "",
            ),
        )
        slot_counts[next_source] += 1
        yield next_source


def test_schedule_matches_earliest_deadline_first_and_tracks_weights_within_one_block(
    spark,
):
    # With one high-weight source and many low-weight ones, sorting by deadline alone would overshoot by several blocks.
    raw_weights = {"web": 12, None: 1, "books": 3} | {f"light{n}": 1 for n in range(8)}
    weights = {
        source: Fraction(raw_weight, 24) for source, raw_weight in raw_weights.items()
    }
    docs_df = corpus(
        spark,
        dict.fromkeys(raw_weights, 10) | {"web": 400, "books": 40, "unweighted": 3},
    )
    schedule_df = schedule_sources(
        docs_df,
        weights_from_mapping(spark, raw_weights | {"absent": 5, "unweighted": 0}),
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_query_plan(schedule_df)
    )
    schedule_rows = schedule_df.collect()
    mix = sorted((row for row in schedule_rows if row.in_mix), key=lambda row: row.slot)

    *expected, exhausted_source = earliest_deadline_first(weights, len(mix) + 1)
    assert [(row.slot, row.source) for row in mix] == list(enumerate(expected))
    assert expected.count(exhausted_source) == sum(
        row.source == exhausted_source for row in schedule_rows
    )
    for length in range(len(mix)):
        assert all(
            abs(expected[:length].count(source) - weight * length) < 1
            for source, weight in weights.items()
        )
    assert sorted(row.doc_id for row in schedule_rows) == list(range(533))
    assert all(
        (
            row.slot is None
            if row.source == "unweighted"
            else row.release <= row.slot < row.deadline
        )
        for row in schedule_rows
    )

    ordered_df = apply_mix_schedule(
        docs_df.repartition(5),
        schedule_sources(
            docs_df.repartition(5), weights_from_mapping(spark, raw_weights)
        ),
    )
    assert ordered_df.columns == docs_df.columns and [
        row.doc_id for row in ordered_df.collect()
    ] == [row.doc_id for row in mix]


def test_schedule_supports_character_sized_blocks_and_multiple_epochs(spark):
    docs_df = corpus(spark, {"large": 400, "small": 28})
    weights = weights_from_mapping(spark, {"large": 1, "small": 1})
    mix = (
        schedule_sources(docs_df, weights, F.length("text"), block_size=12, epochs=3)
        .where("in_mix")
        .collect()
    )
    char_counts = Counter()
    for row in mix:
        char_counts[row.source] += row.doc_id % 7
    assert Counter(row.epoch for row in mix if row.source == "small") == {
        0: 28,
        1: 28,
        2: 28,
    }
    assert (
        char_counts["small"] == 3 * 84
        and abs(char_counts["large"] - char_counts["small"]) < 12 + 7
    )


def test_dominant_source_is_downsampled_and_tiny_sources_do_not_truncate_mix(spark):
    docs_df = corpus(
        spark, {"hot": 3000, "a": 500, "b": 500} | {f"tiny{n}": 1 for n in range(2)}
    )
    with_duplicate_df = docs_df.union(docs_df.where("doc_id = 3000"))
    schedule_df = schedule_sources(
        with_duplicate_df, damped_weights(with_duplicate_df), resolution=500
    )
    source_counts = Counter(row.source for row in schedule_df.where("in_mix").collect())
    assert schedule_df.count() == 4002
    assert (
        source_counts["hot"] == pytest.approx(math.sqrt(3000 * 800), rel=0.02)
        and min(source_counts["a"], source_counts["b"]) > 485
    )


def test_empty_input_returns_empty_mix(spark):
    empty_df = corpus(spark, {})
    assert_rows(
        apply_mix_schedule(
            empty_df, schedule_sources(empty_df, damped_weights(empty_df))
        ),
        [],
    )


def test_large_low_weight_source_is_limited_to_its_weight(spark):
    weights = {"books": 0.7, "papers": 0.29, "crawl": 0.01}
    docs_df = corpus(spark, {"books": 700, "papers": 290, "crawl": 3000})
    mix = (
        schedule_sources(docs_df, weights_from_mapping(spark, weights), resolution=10)
        .where("in_mix")
        .collect()
    )
    assert Counter(row.source for row in mix) == {
        "books": 700,
        "papers": 290,
        "crawl": 10,
    }
    assert {row.source: row.weight for row in mix} == pytest.approx(weights)


def test_proportions_are_preserved_when_source_count_exceeds_resolution(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "_BLOCKS_PER_STEP", 7)
    raw_weights = {"web": 60, "books": 30} | {f"host{n}": 1 + n % 2 for n in range(20)}
    docs_df = corpus(spark, dict.fromkeys(raw_weights, 20) | {"web": 700, "books": 400})
    schedule_df = schedule_sources(
        docs_df, weights_from_mapping(spark, raw_weights), resolution=8
    )
    mix = sorted(schedule_df.where("in_mix").collect(), key=lambda row: row.slot)
    assert [row.slot for row in mix] == list(range(len(mix))) and len(mix) >= 1200

    slot_counts = Counter()
    for length, row in enumerate(mix, 1):
        slot_counts[row.source] += 1
        assert row.release <= row.slot < row.deadline
        assert all(
            abs(slot_counts[source] - Fraction(raw_weight, 120) * length) < 1
            for source, raw_weight in raw_weights.items()
        )


def test_fractional_quotas_between_one_and_two_drop_no_documents(spark):
    sizes = {f"large{n}": 95 for n in range(12)} | {f"small{n}": 50 for n in range(12)}
    docs_df = corpus(spark, sizes | {"hot": 870})
    mix = (
        schedule_sources(docs_df, damped_weights(docs_df), resolution=42)
        .where("in_mix")
        .collect()
    )
    source_counts = Counter(row.source for row in mix)
    assert {source: source_counts[source] for source in sizes} == sizes
    assert source_counts["hot"] == pytest.approx(math.sqrt(870 * 2610 / 25), abs=1)


@pytest.mark.parametrize("resolution", [29, 200])
def test_multi_cycle_schedule_matches_reference_with_unrounded_weights(
    spark, resolution
):
    raw_weights = {"web": 1409, "books": 311} | {
        f"host{n}": 101 + 13 * n for n in range(8)
    }
    weights = {
        source: Fraction(raw_weight, sum(raw_weights.values()))
        for source, raw_weight in raw_weights.items()
    }
    docs_df = corpus(
        spark, dict.fromkeys(raw_weights, 70) | {"web": 900, "books": 200, "host0": 300}
    )
    schedule_rows = schedule_sources(
        docs_df, weights_from_mapping(spark, raw_weights), resolution=resolution
    ).collect()
    mix = sorted((row.slot, row.source) for row in schedule_rows if row.in_mix)

    *expected, exhausted_source = earliest_deadline_first(weights, len(mix) + 1)
    assert mix == list(enumerate(expected))
    assert expected.count(exhausted_source) == sum(
        row.source == exhausted_source for row in schedule_rows
    )
    assert (
        len({row.slot for row in schedule_rows})
        == len(schedule_rows)
        == docs_df.count()
    )
    for row in schedule_rows:
        weight = weights[row.source]
        assert (row.release, row.deadline) == (
            math.floor(row.block / weight),
            math.ceil((row.block + 1) / weight),
        )
        assert row.release <= row.slot < row.deadline and row.weight == pytest.approx(
            float(weight)
        )
