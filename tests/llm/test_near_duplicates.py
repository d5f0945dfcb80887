from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sunward.llm import near_duplicates
from sunward.llm.minmax_hash import MinMaxHash, Shingling
from sunward.llm.near_duplicates import keep_one_per_group, near_duplicate_groups
from tests.comparison import assert_rows
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

TEXT_FRAGMENTS = ["a", "A", "é", "É", "\x00", "longer-word", " ", " ", "\x0b", "\x1c"]


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)))
def test_distinct_shingle_counts_match_reference(texts):
    _, offsets = Shingling().hash_sets(pa.array(texts, pa.string()))
    assert np.diff(offsets).tolist() == [
        len(plain.extract_shingles(text)) for text in texts
    ]


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    pairs = [
        make_numbered_words(f"p{pair}w", start, start + 7)
        for pair in range(4000)
        for start in (0, 1)
    ]
    signatures = MinMaxHash().signatures(*Shingling().hash_sets(pa.array(pairs)))
    estimates = (signatures[:, ::2] == signatures[:, 1::2]).mean(axis=0)
    assert estimates.mean() == pytest.approx(0.5, abs=0.003)
    assert estimates.var() < 0.8 * 0.5 * 0.5 / len(signatures)


def make_edge_case_corpus():
    rng = Random(0)

    def apply_random_edits(words, n_edits):
        words_by_index = dict(enumerate(words)) | {
            rng.randrange(len(words)): rng.choice("uv") for _ in range(n_edits)
        }
        return " ".join(words_by_index.values())

    cluster = [
        apply_random_edits(
            generate_text(1, 80).split()[: rng.randint(66, 80)], rng.randint(0, 4)
        )
        for _ in range(250)
    ]
    chain = [make_numbered_words("c", start, start + 60) for start in range(0, 200, 7)]
    boilerplate = [
        f"{make_numbered_words('b', 0, 60)} {generate_text(seed, rng.randint(4, 60))}"
        for seed in range(120)
    ]
    at_threshold = [
        make_numbered_words("t", 0, 79),
        make_numbered_words("t", 0, 104),
        make_numbered_words("u", 0, 78),
        make_numbered_words("u", 0, 104),
    ]
    short_texts = ["One two", "one\tTWO ", "one two three", "É a", "é a"]
    texts = (
        cluster
        + chain
        + boilerplate
        + at_threshold
        + short_texts
        + EDGE_CASE_TEXTS
        + [generate_text(7, 30)] * 200
    )
    return list(zip(rng.sample(range(-5000, 5000), len(texts)), texts))


@pytest.mark.parametrize("first_pivots", [16, 1])
def test_groups_match_connected_components_of_similar_pairs(
    spark, monkeypatch, first_pivots
):
    monkeypatch.setattr(near_duplicates, "_FIRST_PIVOTS", first_pivots)
    assert_rows(
        near_duplicate_groups(documents(spark, make_edge_case_corpus())),
        plain.near_duplicates(make_edge_case_corpus()),
    )


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    docs_df = documents(
        spark,
        [
            (1, "a b"),
            (1, "a b"),
            (2, "A B"),
            (None, "a b"),
            (3, None),
            (3, None),
            (4, None),
        ],
    )
    groups_df = near_duplicate_groups(docs_df)
    expected = (
        [(1, 1, 1, True)] * 2
        + [(2, 1, 1, False), (None, 1, None, False), (4, 0, 4, True)]
        + [(3, 0, 3, True)] * 2
    )
    assert_rows(groups_df, expected)
    assert_rows(
        keep_one_per_group(docs_df, groups_df),
        {row for row in docs_df.collect() if row.doc_id in (1, 3, 4)},
    )


def test_empty_input_returns_no_groups(spark):
    empty_df = documents(spark, [])
    assert_rows(keep_one_per_group(empty_df, near_duplicate_groups(empty_df)), [])
