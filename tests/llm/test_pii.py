"""All names, addresses and numbers in these tests are synthetic."""

import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sunward.llm import pii
from sunward.llm.pii_examples import generate_synthetic_lines
from sunward.llm.semi_crf import Candidates, SemiCRF
from sunward.llm.spans import Span, redact, rule_spans
from tests.comparison import assert_rows
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

TEXT_FRAGMENTS = [
    *"a@.-+ (1é\n",
    "255",
    "256",
    "007",
    "b.org",
    "4111111111111111",
    "4111 1111",
    "+1 (555) 010-9999",
    "1.2.3.4",
]


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [(n, generate_text(n, 50).replace(" k", ". K")) for n in range(40)]
    return pii.train_tagger(documents(spark, [*rows, (None, None), (50, None)]))


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=4, max_size=25).map("".join))
def test_rule_spans_match_reference_patterns(text):
    [spans] = rule_spans(pa.array([text]), pii.RULES)
    assert sorted(spans) == sorted(plain.rule_spans(text, plain.PII_RULES))


def test_rules_run_in_linear_time_on_repetitive_input():
    start_time = time.process_time()
    texts = [
        f"{fragment * 300_000} @ 1.2.3.4" for fragment in ("a", "1", "1 ", "+1", "a@")
    ] + ["0" * 9000 + "1.2.3.4"]
    assert (
        all(rule_spans(pa.array(texts), pii.RULES))
        and time.process_time() - start_time < 20
    )


def test_posteriors_and_viterbi_decoding_match_brute_force():
    rng = np.random.default_rng(1)
    n_tokens = 5
    model = SemiCRF(3, 3, 40)
    model.weights[:], model.transitions[:] = rng.normal(size=(40, 2)), rng.normal(
        size=(3, 3)
    )

    def candidates_at(ends):
        row, lookback = np.nonzero(np.arange(3) <= ends[:, None] % n_tokens)
        return Candidates(row, lookback + 1, np.array([3 * ends[row] + lookback]))

    def enumerate_labellings(start, stop, prev_label=0):
        if start == stop:
            yield 0, []
        for length, label in [
            (1, 0),
            *((length, label) for length in (1, 2, 3) for label in (1, 2)),
        ]:
            for score, rest in (
                enumerate_labellings(start + length, stop, label)
                if start + length <= stop
                else ()
            ):
                segment = (start + length - 1, length - 1, label)
                yield model.transitions[prev_label, label] + scores[segment] + score, [
                    segment,
                    *rest,
                ]

    offsets = np.array([0, 5, 8])
    scores = model.scores(candidates_at(np.arange(8)), 8)
    expected_posteriors = np.zeros_like(scores)
    expected_entities = []
    for labellings in (
        list(enumerate_labellings(0, 5)),
        list(enumerate_labellings(5, 8)),
    ):
        normalizer = sum(np.exp(score) for score, _ in labellings)
        for score, segments in labellings:
            expected_posteriors[tuple(zip(*segments))] += np.exp(score) / normalizer
        expected_entities += [
            (last_token, lookback + 1, label)
            for last_token, lookback, label in max(labellings)[1]
            if label
        ]
    assert model.posteriors(offsets, scores)[0] == pytest.approx(expected_posteriors)
    assert (
        sorted(zip(*model.best_entities(offsets, candidates_at)))
        == expected_entities
        != []
    )


@pytest.mark.parametrize("seed", range(20))
def test_pruned_decoding_matches_full_decoding(seed):
    rng = np.random.default_rng(seed)
    offsets = np.array([0, 1, 3, 40, 41, 300])
    model = SemiCRF(4, 3, 900)
    model.weights[:], model.transitions[:] = rng.normal(
        -seed / 2, 4, (900, 3)
    ), rng.normal(size=(4, 4))

    def candidates_at(ends):
        positions = ends - offsets[np.searchsorted(offsets, ends, side="right") - 1]
        row, lookback = np.nonzero(np.arange(3) <= positions[:, None])
        return Candidates(row, lookback + 1, np.array([3 * ends[row] + lookback]))

    entities = model.best_among(
        offsets, model.contenders(candidates_at(np.arange(300)))
    )
    assert (
        sorted(zip(*entities))
        == sorted(zip(*model.best_entities(offsets, candidates_at)))
        != []
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [*TEXT_FRAGMENTS, *"_ßİΣǅ²漢\u00a0", "AT", "Dot", "McCoy", "DE44"]
        )
        | st.text()
    ).map("".join)
)
def test_vectorized_token_bounds_and_attributes_match_per_token_results(text):
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    matches = list(pii._TOKEN_PATTERN.finditer(text))
    starts, ends = pii._token_bounds(code_points)
    assert list(zip(starts, ends)) == [match.span() for match in matches]
    expected_attributes = [
        [zlib.crc32(match[0].lower().encode()), *pii._token_attributes(match[0])]
        for match in matches
    ]
    assert (
        pii._token_attribute_matrix(text, code_points, starts, ends).T.tolist()
        == expected_attributes
    )


def test_pruning_and_block_size_do_not_change_spans(tagger, monkeypatch):
    lines = [
        line
        for line, _ in generate_synthetic_lines(
            generate_text(7, 3000, "zu").split(), 200, seed=2
        )
    ]
    texts = pa.array([*lines, " ".join(lines)])
    with monkeypatch.context() as patch:
        patch.setattr(pii, "_TOKENS_PER_BLOCK", 50)
        predicted_spans = pii._predict_spans(texts, tagger)
    disabled_thresholds = np.full_like(tagger.hurdles(), -np.inf)
    monkeypatch.setattr(SemiCRF, "hurdles", lambda _: disabled_thresholds)
    assert predicted_spans[-1] and list(map(sorted, predicted_spans)) == list(
        map(sorted, pii._predict_spans(texts, tagger))
    )


def test_long_line_decodes_only_tokens_near_entities(tagger, monkeypatch):
    decoded_token_counts = []
    original_best_entities = SemiCRF.best_entities

    def best_entities_spy(model, offsets, candidates_at):
        decoded_token_counts.append(offsets[-1])
        return original_best_entities(model, offsets, candidates_at)

    monkeypatch.setattr(SemiCRF, "best_entities", best_entities_spy)
    prefix = generate_text(50, 5000).replace(" k", ". K") + " call "
    [spans] = pii._predict_spans(
        pa.array([f"{prefix}(415) 555-0199 {generate_text(51, 5000)}"]), tagger
    )
    assert spans == [Span("phone", len(prefix), len(prefix) + 14)]
    assert 0 < sum(decoded_token_counts) < 500


def test_tagger_predicts_boundaries_and_types_of_unseen_entities(spark, tagger):
    lines = list(
        generate_synthetic_lines(generate_text(7, 3000, "zu").split(), 600, seed=1)
    )
    expected_spans = {
        (doc_id, *span) for doc_id, (_, spans) in enumerate(lines) for span in spans
    }
    results = pii.find_personal_data(
        documents(spark, enumerate(line for line, _ in lines)), tagger
    ).collect()
    predicted_spans = {
        (row.doc_id, *span) for row in results for span in row.tagged_spans
    }
    assert len(predicted_spans & expected_spans) > 0.96 * max(
        len(predicted_spans), len(expected_spans)
    )


def test_tagger_supplements_rules_and_ignores_non_pii_numbers(spark, tagger):
    redactions = {
        "😀 Write to jane.roe at mail dot org today": "😀 Write to [EMAIL] today",
        "or call (415) 555-0199 and ask for Dr. Jane Roe, please": "or call [PHONE] and ask for Dr. [PERSON], please",
        "she lives at 12 Mill Lane and was born on 1990-04-01.": "she lives at [ADDRESS] and was born on [BIRTH_DATE].",
        "from 10.0.0.7 by a@b.example\nwith 4111 1111 1111 1111": "from [IP] by [EMAIL]\nwith [CARD]",
    }
    non_pii_texts = [
        "Version 2.0.1 came out on 2021-03-04 at 10:30 for $1,299.00.",
        "See pages 113-120 and Figure 4.",
    ]
    non_pii_texts += ["the serial is QXTA5ZCEMPBKV4UMVQ6T here"]
    result_df = pii.find_personal_data(
        documents(spark, enumerate([*redactions, *non_pii_texts])), tagger
    )
    assert_rows(
        result_df.select("text", redact("text", "spans")),
        [*redactions.items(), *zip(non_pii_texts, non_pii_texts)],
    )


def test_headings_and_sentence_breaks_are_not_tagged_as_pii(tagger):
    headings = [
        f"{generate_text(n, 3 + n % 6).title()} {generate_text(n + 100, 5)}"
        for n in range(100)
    ]
    # The second sentence begins with a word that is also a top-level domain.
    sentence_breaks = [
        f"Write to {generate_text(n, 2 + n % 9)}. {word} {generate_text(n + 100, 5)}"
        for n in range(50)
        for word in ("De", "Es")
    ]
    texts = [*headings, *sentence_breaks]
    assert [
        text
        for text, spans in zip(texts, pii._predict_spans(pa.array(texts), tagger))
        if spans
    ] == []


def test_context_cues_and_separator_words_are_case_insensitive(spark, tagger):
    redactions = {
        "NAME: Jane Roe": "NAME: [PERSON]",
        "hello\n \n  write to jane AT mail DOT org today": "hello\n \n  write to [EMAIL] today",
    }
    result_df = pii.find_personal_data(documents(spark, enumerate(redactions)), tagger)
    assert_rows(
        result_df.select("text", redact("text", "spans")), list(redactions.items())
    )


@pytest.mark.parametrize("name", ["Jane Roe", "jane roe"])
def test_name_seen_in_training_is_detected_without_context_cues(spark, name):
    contexts = [generate_text(n, 4) for n in range(300)]
    annotated = [
        (
            f"{context} {name} {context}",
            [Span("person", len(context) + 1, len(f"{context} {name}"))],
        )
        for context in contexts
    ]
    prefix = generate_text(400, 60)
    suffix = generate_text(401, 60)
    tagger = pii.train_tagger(
        documents(spark, [(0, generate_text(0, 500))]), annotated, n_made_up=500
    )
    result_df = pii.find_personal_data(
        documents(spark, [(0, f"{prefix} {name} {suffix}")]), tagger
    )
    assert_rows(
        result_df.select(redact("text", "spans")), [(f"{prefix} [PERSON] {suffix}",)]
    )


def test_edge_case_rows_are_preserved_and_scanned_in_full(spark, tagger):
    long_texts = [
        f"{EDGE_CASE_TEXTS[-1]} a@b.example",
        "row 7, " * 4000 + "a@b.example",
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "7"),
        *((20, text) for text in long_texts * 2),
    ]
    results = pii.find_personal_data(documents(spark, rows), tagger).collect()
    assert len(results) == len(rows)
    assert all(
        row.spans == row.rule_spans == plain.rule_spans(row.text, plain.PII_RULES)
        for row in results
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert_rows(
        pii.find_personal_data(empty_df, pii.train_tagger(empty_df, n_made_up=100)), []
    )
