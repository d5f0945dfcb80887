from random import Random

import numpy as np
import pytest

from sunward.llm.quality import grade_documents, nll_gradients, train_quality_model
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

GRADES = [1, 3, 5]


def make_document_text(doc_id):
    """Generate corrupted text for grade 1, text with synthetic toxic words for grade 3, or clean text for grade 5."""
    rng = Random(doc_id)
    words = generate_text(doc_id, rng.randint(30, 300)).split()
    corrupted = [
        rng.choice(
            [" | ".join(words), "!! ".join(words).upper(), f"{words[0]} " * len(words)]
        )
    ]
    return [
        *corrupted,
        " ".join(words + rng.choices(["grumblewort", "snarfle"], k=3)),
        " ".join(words),
    ][doc_id % 3]


def make_ratings_df(spark, rows):
    return with_clashing_columns(make_df(spark, "doc_id bigint, grade int", rows))


@pytest.fixture(scope="module")
def model(spark):
    ratings = [(n, GRADES[n % 3]) for n in range(300)] + [
        (0, 1),
        (1, None),
        (None, 5),
        (9999, 4),
    ]
    return train_quality_model(
        documents(spark, [(n, make_document_text(n)) for n in range(300)]),
        make_ratings_df(spark, ratings),
    )


def test_ordinal_nll_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    levels = np.array([0, 1, 2, 3, 1, 2])
    sample_weights = rng.uniform(1, 2, 6)
    params = np.append(rng.normal(size=6), [-1, 0.2, 1.5])

    def loss(x):
        cumulative_probs = 1 / (
            1 + np.exp(x[:6, None] - np.array([-np.inf, *x[6:], np.inf]))
        )
        return -sample_weights @ np.log(np.diff(cumulative_probs)[np.arange(6), levels])

    numerical_gradients = [
        (loss(params + step) - loss(params - step)) / 2e-6 for step in 1e-6 * np.eye(9)
    ]
    assert np.concatenate(
        nll_gradients(params[:6], levels, params[6:], sample_weights)
    ) == pytest.approx(numerical_gradients, abs=1e-5)


def test_model_predicts_grades_of_unseen_documents(spark, model):
    assert model.grades.tolist() == GRADES and (np.diff(model.thresholds) > 0).all()
    predictions = grade_documents(
        documents(spark, [(n, make_document_text(n)) for n in range(1000, 1150)]),
        model,
        min_grade=5,
    ).collect()
    assert (
        np.mean(
            [abs(row.expected_grade - GRADES[row.doc_id % 3]) for row in predictions]
        )
        < 0.2
    )
    assert all(
        row.kept == (row.doc_id % 3 == 2) == (row.tail_probability >= 0.5)
        for row in predictions
    )


def test_grades_edge_case_rows_and_treats_null_text_as_empty(spark, model):
    predictions = grade_documents(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "x")]), model, min_grade=2
    ).collect()
    by_id = {row.doc_id: row[1:] for row in predictions}
    assert (
        len(predictions) == len(EDGE_CASE_TEXTS) + 1
        and by_id[0] == by_id[1]
        and by_id[6] == by_id[7]
    )
    assert all(
        1 <= grade <= 5 and 0 <= tail_probability <= 1
        for grade, tail_probability, _ in by_id.values()
    )


@pytest.mark.parametrize(
    ("rated", "expected"), [([], (0.0, 0.0, False)), ([(1, 4)], (4.0, 1.0, True))]
)
def test_prediction_is_constant_with_fewer_than_two_distinct_grades(
    spark, rated, expected
):
    docs_df = documents(spark, [(1, "a"), (2, None)])
    model = train_quality_model(docs_df, make_ratings_df(spark, rated))
    assert_rows(
        grade_documents(docs_df, model, min_grade=3), [(1, *expected), (2, *expected)]
    )
    assert_rows(grade_documents(documents(spark, []), model, min_grade=3), [])
