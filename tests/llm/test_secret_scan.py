"""All keys and passwords in these tests are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sunward.llm import secret_scan
from sunward.llm.randomness import ENCODINGS, RandomnessTests, infer_encoding
from sunward.llm.spans import rule_spans
from tests.comparison import assert_rows
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, documents

TEXT_FRAGMENTS = [
    *"\"':= \né",
    "Token",
    "API_KEY",
    "apikey",
    "paſſword",
    "passwd",
    "AKIA",
    "ABCDEFG8",
    "0123456789ab",
    "x.y/z",
]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=4, max_size=20).map("".join))
def test_rule_spans_match_reference_patterns(text):
    [spans] = rule_spans(pa.array([text]), secret_scan.RULES)
    assert sorted(spans) == sorted(plain.rule_spans(text, plain.SECRET_RULES))


@pytest.mark.parametrize("length", [20, 64])
@pytest.mark.parametrize("encoding", ENCODINGS, ids=lambda encoding: encoding.name)
def test_rejection_rate_on_random_tokens_is_near_significance_level(encoding, length):
    symbols = np.random.default_rng(0).integers(
        len(encoding.alphabet), size=5000 * length, dtype=np.uint8
    )
    suite = RandomnessTests(encoding, symbols, length * np.arange(5001))
    for test in (
        suite.symbol_uniformity,
        suite.class_uniformity,
        suite.runs,
        suite.serial_correlation,
    ):
        assert 0.02 < (test() < 0.05).mean() < 0.09
    assert (suite.combined() < 1e-4).mean() < 0.01


@pytest.mark.parametrize(
    "token",
    [
        "internationalization",
        "0123456789abcdef0123456789abcdef",
        "a1" * 12,
        "4111111111111111",
        "read_the_whole_input_file",
    ],
)
def test_structured_tokens_fail_randomness_tests(token):
    encoding = ENCODINGS[infer_encoding(token)]
    assert (
        RandomnessTests(
            encoding, encoding.symbols(token.encode()), np.array([0, len(token)])
        ).combined()
        < 1e-4
    )


def test_detects_keys_among_identifiers_at_configured_false_discovery_rate(spark):
    rng = Random(0)
    words = "get set user name by id for value with max retry count http url x to from item list 2 64".split()

    def generate_identifiers():
        return " ".join(
            "".join(map(str.title, rng.choices(words, k=rng.randint(1, 7))))
            for _ in range(60)
        )

    keys = [
        bytes(
            rng.choices(ENCODINGS[n % 8].alphabet, k=rng.choice([32, 40, 64]))
        ).decode()
        for n in range(160)
    ]
    texts = [
        f"{generate_identifiers()} https://host.example/v1-a/{key}?{generate_identifiers()}"
        for key in keys
    ]
    results = secret_scan.find_secrets(documents(spark, enumerate(texts))).collect()
    flagged = [
        (row.doc_id, texts[row.doc_id][span.start : span.end])
        for row in results
        for span in row.random_spans
    ]
    true_positives = [
        doc_id
        for doc_id, token in flagged
        if token in keys[doc_id] or keys[doc_id] in token
    ]
    assert len(set(true_positives)) > 0.9 * len(keys) and len(
        true_positives
    ) > 0.95 * len(flagged)

    high_fdr_results = secret_scan.find_secrets(
        documents(spark, enumerate(texts)), false_discovery_rate=5
    ).collect()
    assert sum(len(row.random_spans) for row in high_fdr_results) > 5 * len(flagged)


def test_edge_case_rows_are_preserved_and_scanned_in_full(spark):
    key = Random(1).randbytes(20).hex()
    assignment_text = f'{EDGE_CASE_TEXTS[-1]} é token = "{key}"'
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, key),
        (20, assignment_text),
        (20, assignment_text),
        (21, Random(2).randbytes(300_000).hex()),
    ]
    results = secret_scan.find_secrets(documents(spark, rows)).collect()
    text_by_id = dict(rows)
    assert len(results) == len(rows)
    for row in results:
        assert row.rule_spans == plain.rule_spans(
            text_by_id[row.doc_id], plain.SECRET_RULES
        )
        assert row.spans == row.rule_spans + [
            ("random_hex", *span[1:]) for span in row.rule_spans if span.kind == "hex"
        ]


def test_empty_input_returns_no_rows(spark):
    assert_rows(secret_scan.find_secrets(documents(spark, [])), [])
