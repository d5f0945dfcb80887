from random import Random

import pytest

from sunward.llm.decontamination import (
    measure_contamination,
    measure_index_contamination,
    keep_uncontaminated,
)
from sunward.llm.phrase_index import PhraseIndex
from tests.builders import make_df
from tests.comparison import assert_rows, get_query_plan
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)


def benchmark(spark, items):
    return with_clashing_columns(make_df(spark, "item_id bigint, text string", items))


def find_minimal_spans(words, phrase, slop):
    def contains_phrase(start, end):
        remaining = iter(words[start:end])
        return all(word in remaining for word in phrase)

    for start in range(len(words)):
        for end in range(
            start + len(phrase), min(start + len(phrase) + slop, len(words)) + 1
        ):
            if (
                contains_phrase(start, end)
                and not contains_phrase(start + 1, end)
                and not contains_phrase(start, end - 1)
            ):
                yield start, end


def test_index_finds_exact_and_proximity_matches_within_documents(spark, tmp_path):
    rng = Random(0)
    texts = [rng.choices("aaaabbcd", k=rng.randint(0, 30)) for _ in range(60)]
    phrases = [rng.choices("aabbcde", k=rng.randint(0, 5)) for _ in range(40)]
    PhraseIndex.build(
        documents(spark, enumerate(map(" ".join, texts))),
        str(tmp_path / "index"),
        segment_bytes=300,
    )
    index = PhraseIndex.open(spark, str(tmp_path / "index"))
    for slop in (0, 2):
        matches = index.find(
            make_df(spark, "phrase_id int, words array<string>", enumerate(phrases)),
            slop,
            15,
        )
        expected = [
            (doc_id, phrase_id, *span)
            for doc_id, words in enumerate(texts)
            for phrase_id, phrase in enumerate(phrases)
            for span in find_minimal_spans(words, phrase, slop)
        ]
        assert_rows(matches.drop("segment", "slot"), expected)


def test_contamination_matches_sliding_window_reference(spark):
    # Synthetic benchmark items.
    question = generate_text(1, 30, "zu").split()
    items = [
        (9, " ".join(question)),
        (10, " ".join(question[5:20])),
        (10, "Short, one!"),
        (None, "ÉÉ 漢字"),
    ]
    items += [(11, None), (12, "?!"), (13, "la " * 40)]
    excerpt = " ".join(question[:13])
    texts = [
        f"{excerpt} {generate_text(2, 247)}",
        f"{excerpt} {generate_text(2, 248)}",
        " ".join(question[:12]),
        " ".join(question[12:]),
    ]
    texts += [
        "-\n".join(question).title(),
        "a SHORT one, short one",
        "éé 漢字 ÉÉ 漢字",
        "la " * 3000,
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, excerpt),
        (99, f"{EDGE_CASE_TEXTS[-1]} {excerpt}"),
    ]
    result = measure_contamination(documents(spark, rows), benchmark(spark, items))
    assert_rows(result.drop("spans"), plain.compute_contamination(rows, items))
    results_by_doc = {
        row.doc_id: (row.contaminated, row.spans) for row in result.collect()
    }
    assert [results_by_doc[doc_id] for doc_id in (0, 1, 5)] == [
        (True, [(0, 13)]),
        (False, [(0, 13)]),
        (True, [(1, 5)]),
    ]


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a b")]), ([(1, "a b"), (2, None)], [])]
)
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    result = measure_contamination(documents(spark, rows), benchmark(spark, items))
    assert_rows(result.drop("spans"), plain.compute_contamination(rows, items))


def test_filter_drops_exactly_the_rows_with_contaminated_ids(spark):
    # Synthetic benchmark item.
    item_text = generate_text(1, 13, "zu")
    clean_rows = [
        (1, f"{item_text} {generate_text(2, 248)}"),
        (2, None),
        (3, ""),
        *[(4, generate_text(4, 20))] * 2,
    ]
    contaminated_rows = [
        (5, f"{item_text} {generate_text(2, 247)}"),
        (6, item_text),
        (6, "shares its id"),
        (None, item_text),
    ]
    result = keep_uncontaminated(
        documents(spark, clean_rows + contaminated_rows),
        benchmark(spark, [(1, item_text)]),
    )
    assert_rows(result, [tuple(row) for row in documents(spark, clean_rows).collect()])


def test_item_id_aggregation_is_pruned_when_unused(spark, tmp_path):
    index = PhraseIndex.build(documents(spark, [(1, "a b")]), str(tmp_path / "index"))
    result = measure_index_contamination(index, benchmark(spark, [(1, "a b")]))
    assert "collect_set" in get_query_plan(result)
    assert "collect_set" not in get_query_plan(
        result.where("contaminated").select("doc_id")
    )
