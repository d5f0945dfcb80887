from itertools import pairwise, product

import numpy as np
import pytest

from sunward.llm import arrays, chain_crf
from sunward.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from sunward.llm.sampling import SampleLimit, labelled_sample
from tests.comparison import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text

LANGUAGES = list(SYLLABLES)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, generate_text(n, 60, LANGUAGES[n % 3]), LANGUAGES[n % 3]) for n in range(90)
    ]
    edge_cases = [
        (100, None, "ka"),
        (101, generate_text(1, 9, "zu"), None),
        (None, "ka", "ka"),
        rows[0],
        rows[0],
    ]
    return documents(spark, rows + edge_cases, "lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled)


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    offsets = arrays.lengths_to_offsets([3, 0, 5, 1, 5])
    potentials = rng.uniform(0.01, 1, (3, offsets[-1]))
    transitions = rng.normal(size=(3, 3))
    posteriors = np.zeros_like(potentials)
    transition_counts = np.zeros((3, 3))
    for start, stop in pairwise(offsets):
        positions, label_paths = np.arange(start, stop), [
            np.array(path, int) for path in product(range(3), repeat=stop - start)
        ]
        weights = [
            potentials[path, positions].prod()
            * np.exp(transitions[path[:-1], path[1:]].sum())
            for path in label_paths
        ]
        for path, probability in zip(label_paths, weights / np.sum(weights)):
            posteriors[path, positions] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual_posteriors, actual_counts = chain_crf.forward_backward(
        potentials, offsets, transitions
    )
    assert actual_posteriors == pytest.approx(
        posteriors
    ) and actual_counts == pytest.approx(transition_counts)
    for chunk_size in (1, 2, 3, 5):
        assert chain_crf.posteriors(
            potentials, offsets, transitions, chunk_size
        ) == pytest.approx(posteriors)


def test_identifies_unseen_texts_case_insensitively(spark, model):
    rows = [
        (n, generate_text(n, 1 + n % 20, LANGUAGES[n % 3])) for n in range(1000, 1120)
    ]
    predictions = identify_languages(
        documents(spark, rows + [(n, text.upper()) for n, text in rows]), model
    ).collect()
    assert len(predictions) == 240 and all(
        row.lang_pred == LANGUAGES[row.doc_id % 3] and row.score > 0.6
        for row in predictions
    )


def test_segments_code_switched_text_and_predicts_dominant_language(spark, model):
    segments = [
        generate_text(1, 10, "ру"),
        generate_text(2, 70, "zu"),
        generate_text(3, 20, "ka"),
    ]
    df = documents(spark, [(1, " ".join(segments)), (2, None)])
    mixed_row, null_row = (
        df.select("doc_id", model.segments("text"), model.predict("text"))
        .orderBy("doc_id")
        .collect()
    )
    offsets = arrays.lengths_to_offsets([len(segment) + 1 for segment in segments])
    assert mixed_row[1] == [
        (lang, start, start + len(segment))
        for lang, start, segment in zip(["ру", "zu", "ka"], offsets, segments)
    ]
    assert (
        tuple(mixed_row[2]) == ("zu", pytest.approx(0.7, abs=0.02))
        and null_row[1] == []
    )
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "123 !? ½ ²", "\u0301", "1\u0301 ❤\ufe0f"]
    for doc_id, language, score in identify_languages(
        documents(spark, enumerate(texts)), model
    ).collect():
        has_letter = any(map(str.isalpha, texts[doc_id] or ""))
        assert (
            (language in LANGUAGES and 1 / 3 <= score <= 1)
            if has_letter
            else (language, score) == ("und", 0)
        )


def test_filter_keeps_full_rows_with_confident_predictions_in_allowed_languages(
    spark, model
):
    mixed_text = " ".join(generate_text(5, 30, language) for language in LANGUAGES)
    df = documents(
        spark,
        [
            (1, generate_text(1, 30)),
            (1, generate_text(1, 30)),
            (2, generate_text(2, 30, "zu")),
            (3, mixed_text),
            (4, None),
        ],
    )
    assert_rows(filter_by_language(df, model), df.where("doc_id < 3").collect())
    assert_rows(
        filter_by_language(df, model, languages=["zu"]).select("doc_id"), [(2,)]
    )


def test_model_trained_on_empty_data_predicts_undetermined(spark):
    empty_df = documents(spark, [], "lang string")
    model = train_language_model(empty_df)
    assert_rows(identify_languages(empty_df, model), [])
    assert_rows(
        identify_languages(documents(spark, [(1, "karo")]), model).drop("score"),
        [(1, "und")],
    )


def test_sample_respects_limits_and_is_independent_of_partitioning(labelled):
    limit = SampleLimit(documents=30, text_bytes=9000)
    labels = labelled.selectExpr("doc_id", "lang AS label")
    sample = labelled_sample(labelled, labels, limit)
    assert set(sample["label"].to_pylist()) == set(LANGUAGES) and len(sample) <= 30
    assert sum(len(text.encode()) for text in sample["text"].to_pylist()) <= 9000
    assert sample == labelled_sample(
        labelled.repartition(5), labels.repartition(2), limit
    )
