"""Test that positional index searches match a brute-force scan of every document."""

import hashlib

import pytest

from ratebook.llm import queries
from ratebook.llm.decontamination import compute_contamination
from ratebook.llm.positional_index import build_index, find_matches
from tests.llm import brute_force
from tests.llm.samples import (
    to_multiset,
    make_edge_case_rows,
    prose,
    table,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_phrase_and_proximity_matches(spark, tmp_path, slop):
    rows = [(n, prose(n, n % 40, n_kinds=4)) for n in range(60)]
    items = [(n, prose(100 + n, n, n_kinds=5)) for n in range(9)]
    index = build_index(table(spark, rows), str(tmp_path / "index"), segment_bytes=1000)
    matches = find_matches(
        index, table(spark, items, ITEMS_SCHEMA), 4, slop, block_bytes=60
    )
    assert index.count() > 5
    assert to_multiset(matches.drop("segment", "ordinal")) == to_multiset(
        (doc_id, item_id, phrases.index(phrase), *span)
        for item_id, item in items
        for phrases in [brute_force.windows(item.split(), 4)]
        for phrase in set(phrases)
        for doc_id, text in rows
        for span in brute_force.find_minimal_spans(text.split(), phrase, slop)
    )


def test_edge_case_documents_and_items(spark, tmp_path, no_broadcasts):
    passage = prose(2, 30).split()
    items = [
        (1, ", ".join(passage[:14]).upper()),
        (1, " ".join(passage[20:])),
        (10, " ".join(passage[2:12])),
        (2, "two-words"),
        (3, "σίσυφος"),
        (None, prose(4, 12)),
        (4, None),
        (5, "?!"),
        (6, "word two"),
        (7, prose(1, 60_000, 3000)[-200:]),
    ]
    docs = with_conflicting_columns(
        table(spark, make_edge_case_rows()), "segment", "n_words", "item_id"
    )
    index = build_index(docs, str(tmp_path / "index"))
    matches = find_matches(
        index,
        with_conflicting_columns(table(spark, items, ITEMS_SCHEMA), "doc_id", "window"),
    )
    assert to_multiset(compute_contamination(index, matches)) == to_multiset(
        brute_force.contamination(make_edge_case_rows(), items, 10)
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "a b")]), ([(1, "a b")], []), ([(1, None)], [(1, "a")])],
)
def test_empty_tables(spark, tmp_path, rows, items):
    index = build_index(table(spark, rows), str(tmp_path / "index"))
    result = compute_contamination(
        index, find_matches(index, table(spark, items, ITEMS_SCHEMA))
    )
    assert to_multiset(result) == to_multiset(
        brute_force.contamination(rows, items, 10)
    )


def test_benchmark_overlap_on_realistic_documents(spark, realistic_source, stored):
    docs = stored("documents", "doc_id", "text")
    items = stored("benchmark", "item_id", "text")
    expected = [
        (
            *counts,
            len(item_ids),
            hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            counts[2] > 0,
        )
        for *counts, item_ids in brute_force.contamination(docs, items, 10)
    ]
    assert any(row[-1] for row in expected)
    assert to_multiset(
        queries.benchmark_overlap(spark, realistic_source)
    ) == to_multiset(expected)
