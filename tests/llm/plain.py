"""Brute-force reference implementations of the corpus operators in pure Python."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def _passes_luhn(digits: str) -> bool:
    doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return (
        sum(map(int, digits[-1::-2]))
        + sum(doubled[int(digit)] for digit in digits[-2::-2])
    ) % 10 == 0


def _digits(match: re.Match) -> str:
    return re.sub(r"\D", "", match[0])


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 14 <= len(_digits(match)) <= 19 and _passes_luhn(_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(_digits(match)) <= 15,
    ),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}


def rule_spans(text: str | None, rules: dict) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def build_span_report(text: str | None, rules: dict) -> tuple:
    """Return the match count for each rule, followed by a SHA-256 digest of all spans."""
    spans = rule_spans(text, rules)
    counts = Counter(kind for kind, _, _ in spans)
    return *[counts[kind] for kind in rules], sha256(
        ",".join(":".join(map(str, span)) for span in spans)
    )


def tokenize_for_index(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _ascii_lower(text))


def compute_contamination(
    documents: Iterable[Sequence], benchmark: Iterable[Sequence], ngram_size: int = 13
) -> list[tuple]:
    """Return (doc_id, n_words, n_hit, item_ids, contaminated) rows based on n-gram overlap with the benchmark."""
    items_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        words = tokenize_for_index(text)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            items_by_ngram[tuple(words[start : start + ngram_size])].add(
                "" if item_id is None else str(item_id)
            )
    lengths = set(map(len, items_by_ngram))
    rows = []
    for doc_id, text in documents:
        words = tokenize_for_index(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in items_by_ngram:
                    hit_positions.update(range(start, start + length))
                    item_ids |= items_by_ngram[ngram]
        rows.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(item_ids),
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return rows


def extract_shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", _ascii_lower(text))
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def near_duplicates(documents: Iterable[Sequence]) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id, kept) rows by Jaccard similarity of all pairs sharing a shingle."""
    shingles_by_doc = {doc_id: extract_shingles(text) for doc_id, text in documents}
    docs_by_shingle = defaultdict(list)
    for doc_id, shingles in shingles_by_doc.items():
        for shingle in shingles:
            docs_by_shingle[shingle].append(doc_id)
    overlaps = Counter()
    for doc_ids, n_shingles in Counter(map(tuple, docs_by_shingle.values())).items():
        for pair in combinations(doc_ids, 2):
            overlaps[pair] += n_shingles
    parent = {doc_id: doc_id for doc_id in shingles_by_doc}

    def find_root(doc_id: int) -> int:
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for (left_id, right_id), n_shared in overlaps.items():
        if 100 * n_shared >= 75 * (
            len(shingles_by_doc[left_id]) + len(shingles_by_doc[right_id]) - n_shared
        ):
            min_root, max_root = sorted([find_root(left_id), find_root(right_id)])
            parent[max_root] = min_root
    return [
        (doc_id, len(shingles), find_root(doc_id), find_root(doc_id) == doc_id)
        for doc_id, shingles in shingles_by_doc.items()
    ]


def top_k(embeddings: Sequence[Sequence], k: int, every: int = 1) -> list[tuple]:
    """Return the top `k` neighbors as (query_id, rank, vec_id, score) rows for each ID divisible by `every`."""
    vectors = [
        (vec_id, [math.floor(64 * x) for x in vector])
        for vec_id, vector in embeddings
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    rows = []
    for query_id, query in (row for row in vectors if row[0] % every == 0):
        scored = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return rows


def compute_conversation_digests(rows: Iterable[Sequence]) -> list[tuple]:
    """Aggregate (conv_id, turn, role, text) rows into (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256)."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    return digests
