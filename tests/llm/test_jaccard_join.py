"""Tests that the token-group Jaccard join finds the same components as an all-pairs comparison."""

import itertools
import random
import tracemalloc
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from ratebook.llm import jaccard_join, jaccard_screen, queries
from ratebook.llm.components import find_connected_components
from ratebook.llm.jaccard_join import jaccard_components, jaccard_pairs
from ratebook.llm.token_groups import Similarity
from tests.helpers import session_settings
from tests.llm import brute_force
from tests.llm.samples import (
    to_multiset,
    make_edge_case_rows,
    prose,
    table,
    with_conflicting_columns,
)

CHUNK_COLUMNS = ["shard", "block", "rows", "numbers"]


def make_near_duplicate_clusters(seed: int) -> list[tuple[int, str]]:
    """Generate chain- and star-shaped clusters of near-duplicate documents.

    Many pairs are close to the similarity threshold, and some clusters share a prefix.
    """
    rng, texts = random.Random(seed), []
    for cluster_id in range(25):
        prefix = prose(0, 25) + " " if cluster_id % 3 else ""
        members = [prefix + prose(cluster_id + 1, rng.randint(3, 120), 400)]
        for _ in range(rng.choice([0, 1, 3, 10, 60])):
            words = rng.choice([members[0], members[-1], rng.choice(members)]).split()
            for _ in range(rng.randrange(4)):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randrange(3)] = prose(
                    rng.getrandbits(30), rng.randrange(3), 400
                ).split()
            members.append(" ".join(words))
        texts += members
    rng.shuffle(texts)
    return list(enumerate(texts))


def make_edited_copies(n_rows: int, n_edits: tuple[int, ...]) -> list[tuple[int, str]]:
    """Generate an original document followed by copies with some words replaced.

    At a 0.8 threshold, copies with three edits match the original and copies with four do not.
    """
    rng = random.Random(n_rows)
    original = prose(1, 150)
    rows = [(0, original)]
    for doc_id in range(1, n_rows):
        words = original.split()
        for pos in rng.sample(range(5, 145, 5), rng.choice(n_edits)):
            words[pos] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(words)))
    return rows


@pytest.mark.parametrize(
    ("shingle_words", "threshold", "group_size"),
    [(4, "0.85", 512), (5, "0.8", 6), (2, "0.6", 1)],
)
def test_clusters_near_threshold_match_brute_force(
    spark, shingle_words, threshold, group_size
):
    rows = make_near_duplicate_clusters(group_size)
    result = jaccard_components(
        table(spark, rows), shingle_words, float(threshold), group_size=group_size
    )
    assert to_multiset(result) == to_multiset(
        brute_force.components(rows, shingle_words, threshold)
    )


def test_cluster_with_near_misses_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_open = jaccard_join._JoinTables.open

    def open_spy(join_tables, pairs, *args):
        pair_counts.append(pairs.count())
        return original_open(join_tables, pairs, *args)

    monkeypatch.setattr(jaccard_join._JoinTables, "open", open_spy)
    rows = make_edited_copies(400, n_edits=(3, 4))
    result = jaccard_components(table(spark, rows), group_size=4)
    assert to_multiset(result) == to_multiset(brute_force.components(rows, 5, "0.8"))
    assert sum(pair_counts) < len(rows)


def test_clusters_variable_length_copies_without_original(spark):
    copies = make_edited_copies(300, n_edits=(2, 3, 4))[1:]
    rows = [
        (doc_id, " ".join(text.split()[doc_id % 7 * 3 :])) for doc_id, text in copies
    ]
    expected = to_multiset(brute_force.components(rows, 5, "0.8"))
    assert 1 < len({component for *_, component in expected}) < len(rows)
    assert to_multiset(jaccard_components(table(spark, rows), group_size=4)) == expected


def test_prefilter_result_is_independent_of_batch_size(spark, monkeypatch):
    rows = make_near_duplicate_clusters(seed=7)
    similarity = Similarity(5, Fraction(4, 5))
    docs = table(spark, rows)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        baseline = to_multiset(jaccard_screen.prefilter_documents(docs, similarity))
        assert {is_candidate for *_, is_candidate in baseline} == {True, False}
        monkeypatch.setattr(jaccard_screen, "_BYTES_PER_PORTION", 1)
        assert (
            to_multiset(jaccard_screen.prefilter_documents(docs, similarity))
            == baseline
        )
        assert to_multiset(jaccard_components(docs)) == to_multiset(
            brute_force.components(rows, 5, "0.8")
        )


def test_token_shared_across_batches_is_reported_once_per_block(monkeypatch):
    monkeypatch.setattr(jaccard_screen, "_BYTES_PER_PORTION", 1)
    shard = (
        pa.record_batch(
            [[0], [block], [b"\1\0\2\0"], [np.uint32(tokens).tobytes()]], CHUNK_COLUMNS
        )
        for block, tokens in enumerate([(5, 6), (7, 8), (5, 9), (8, 5)])
    )
    reported = pa.Table.from_batches(
        jaccard_screen._find_shared_tokens(shard)
    ).to_pylist()
    shared = [
        (r["block"], row)
        for r in reported
        for row in np.frombuffer(r["rows"], np.uint16)
    ]
    assert sorted(shared) == [(0, 1), (1, 2), (2, 1), (3, 1), (3, 2)]


def test_prefilter_memory_is_bounded_when_all_blocks_share_tokens(monkeypatch):
    monkeypatch.setattr(jaccard_screen, "_BYTES_PER_PORTION", 200_000)
    n_blocks = 1000
    rows = bytes(2 * 5000)
    tokens = np.arange(5000, dtype=np.uint32).tobytes()
    shard = (
        pa.record_batch([[0], [n], [rows], [tokens]], CHUNK_COLUMNS)
        for n in range(n_blocks)
    )
    tracemalloc.start()
    batches = jaccard_screen._find_shared_tokens(shard)
    n_bytes = sum(
        len(shared) for batch in batches for shared in batch["rows"].to_pylist()
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_bytes == n_blocks * len(rows) and peak < n_blocks * len(tokens) / 4


def test_returns_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = make_near_duplicate_clusters(seed=3)
    shingle_sets = {
        doc_id: frozenset(brute_force.windows(text.split(), 5))
        for doc_id, text in rows
        if text
    }
    canonical_ids = {
        shingles: doc_id for doc_id, shingles in reversed(shingle_sets.items())
    }
    pairs, duplicates = jaccard_pairs(table(spark, rows), group_size=8)
    assert to_multiset(duplicates) == to_multiset(
        (i, canonical_ids[shingles])
        for i, shingles in shingle_sets.items()
        if i != canonical_ids[shingles]
    )
    assert to_multiset(pairs) == to_multiset(
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in itertools.combinations(sorted(canonical_ids.values()), 2)
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    )


def test_edge_case_rows_and_similarity_equal_to_threshold(spark, no_broadcasts):
    words = prose(9, 23).split()
    boundary_rows = [
        (60, " ".join(words)),
        (61, " ".join(words[:20])),
        (62, " ".join(words[4:])),
    ]
    short_rows = [(70, "two\twords"), (71, "words two"), (72, "É"), (73, "é"), (74, "")]
    rows = [
        *make_edge_case_rows(),
        *boundary_rows,
        *short_rows,
        (80, prose(3, 40)),
        (81, prose(4, 70)),
        (82, prose(1, 59_000, 3000)),
    ]
    docs = with_conflicting_columns(
        table(spark, rows), "component_id", "min_hash", "token", "group", "node"
    )
    result = to_multiset(jaccard_components(docs, 4, 0.85))
    assert result == to_multiset(brute_force.components(rows, 4, "0.85"))
    assert {(61, 17, 60), (62, 16, 62), (70, 1, 5), (74, 0, 74)} <= set(result)
    assert {(80, 37, 50), (None, 67, None)} <= set(result)


def test_empty_input(spark):
    assert jaccard_components(table(spark, [])).collect() == []


def test_connected_components_when_edges_exceed_per_task_limit(spark):
    edges = [(n + 1, n) for n in range(40) if n != 19]
    components = find_connected_components(
        table(spark, edges, "node long, other long"), links_per_task=15
    )
    assert to_multiset(components) == to_multiset(
        (n, 0 if n < 20 else 20) for n in range(41) if n not in (0, 20)
    )


def test_near_copy_components_query_on_realistic_documents(
    spark, realistic_source, stored
):
    expected = brute_force.components(stored("documents", "doc_id", "text"), 4, "0.85")
    assert to_multiset(
        queries.near_copy_components(spark, realistic_source)
    ) == to_multiset(expected)
