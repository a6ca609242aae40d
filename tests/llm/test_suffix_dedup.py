"""Tests for sorted-run merging and sparse suffix array deduplication against brute force."""

import hashlib
import os
import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratebook.llm import queries, suffix_dedup, suffix_runs
from ratebook.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm import brute_force
from tests.llm.samples import (
    to_multiset,
    make_edge_case_rows,
    prose,
    table,
    with_conflicting_columns,
)


def merge(runs: list[list[bytes]]) -> list[tuple[int, bytes]]:
    encoded_runs = [
        suffix_runs.encode_run([(text, b"", (0, 0, 0)) for text in sorted(run)])
        for run in runs
    ]
    merged = suffix_runs.merge_runs(
        [suffix_runs.decode_run(run) for run in encoded_runs]
    )
    return [(lcp, text) for lcp, (text, _, _) in merged]


def run_suffix_dedup(spark, rows, min_bytes, **options):
    result = remove_duplicate_substrings(table(spark, rows), min_bytes, **options)
    return to_multiset(result.select("doc_id", "spans", "kept"))


def create_checksummed_docs(spark, rows):
    return table(spark, rows).selectExpr(
        "doc_id AS owner", "crc32(text) AS checksum", "binary(text) AS text"
    )


def make_docs_with_shared_passage(n_rows: int) -> list[tuple[int, str]]:
    passage = prose(0, 80)
    return [
        (n, f"{prose(n, 12)} {passage} {prose(-n - 5000, 12)}")
        for n in range(1, n_rows)
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=40).map(str.encode), max_size=9),
        min_size=1,
        max_size=9,
    )
)
def test_merged_runs_are_sorted_with_correct_lcps(runs):
    texts = sorted(text for run in runs for text in run)
    lcps = [len(os.path.commonprefix(pair)) for pair in zip([b"", *texts], texts)]
    assert merge(runs) == list(zip(lcps, texts))


def test_merge_skips_known_common_prefixes(monkeypatch):
    texts = [b"x" * 1000 + b"%04d" % n for n in range(800)]
    runs = [
        suffix_runs.encode_run([(text, b"", (0, 0, 0)) for text in texts[k::8]])
        for k in range(8)
    ]
    bytes_compared = []
    common_prefix = suffix_runs.common_prefix

    def common_prefix_spy(left, right, known_lcp):
        bytes_compared.append(common_prefix(left, right, known_lcp) - known_lcp)
        return known_lcp + bytes_compared[-1]

    monkeypatch.setattr(suffix_runs, "common_prefix", common_prefix_spy)
    assert (
        len(list(suffix_runs.merge_runs([suffix_runs.decode_run(run) for run in runs])))
        == 800
    )
    assert sum(bytes_compared) < 8 * 1000 + 4 * 800


@pytest.mark.parametrize(
    ("min_bytes", "max_fan_out"),
    [(8, 64), (26, 64), (60, 64), (400, 64), (26, 4), (400, 2)],
)
def test_random_shared_fragments_match_brute_force(spark, min_bytes, max_fan_out):
    rng = random.Random(min_bytes)
    source = "".join(rng.choices("abé", k=min_bytes * 12))

    def make_fragment() -> str:
        start = rng.randrange(len(source))
        noise = "".join(rng.choices("abcd", k=rng.randrange(min_bytes)))
        periodic = rng.choice(["a", "ab", "abcabd"]) * rng.randrange(min_bytes)
        copied = source[
            start : start + rng.randrange(min_bytes // 2, min_bytes * 5 // 4)
        ]
        return rng.choice([copied, copied, copied, noise, noise, periodic])

    rows = [
        (n, "".join(make_fragment() for _ in range(rng.randrange(6))))
        for n in range(150)
    ]
    result = run_suffix_dedup(spark, rows, min_bytes, max_fan_out=max_fan_out)
    assert result == to_multiset(brute_force.repeats(rows, min_bytes))


def test_threshold_is_exact_and_matches_never_span_documents(spark):
    long = prose(1, 99)[:400]
    short = prose(2, 99)[:399]
    split = prose(3, 99)[:500]
    texts = [
        f"<{long}>",
        f"[{long}]",
        f"<{short}>",
        f"[{short}]",
        split[:250],
        split[250:],
        split,
    ]
    result = remove_duplicate_substrings(table(spark, enumerate(texts)).coalesce(1))
    spans = dict(result.select("doc_id", "spans").collect())
    assert spans == {0: [(1, 401)], 1: [(1, 401)], 2: [], 3: [], 4: [], 5: [], 6: []}


def test_passage_in_all_documents_is_spread_across_buckets_and_detected(spark):
    rows = make_docs_with_shared_passage(1500)
    expected = to_multiset(brute_force.repeats(rows, 400))
    assert run_suffix_dedup(spark, rows, 400) == expected
    assert run_suffix_dedup(spark, rows, 400, max_fan_out=2) == expected

    docs = create_checksummed_docs(spark, rows)
    layout = suffix_dedup._plan_layout(docs, 400)
    (batch,) = docs.toArrow().combine_chunks().to_batches()
    distinct_suffixes = {
        (key, text, left_context)
        for key, (text, left_context, _) in layout.suffixes(batch)
    }
    assert layout.hot
    assert max(Counter(key for key, _, _ in distinct_suffixes).values()) < len(rows) / 2


def test_finds_all_duplicates_when_hot_keys_exceed_limit(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "_MAX_HOT_CORES", 1)
    rows = make_docs_with_shared_passage(1500)
    assert (
        len(suffix_dedup._plan_layout(create_checksummed_docs(spark, rows), 400).hot)
        == 1
    )
    assert run_suffix_dedup(spark, rows, 400) == to_multiset(
        brute_force.repeats(rows, 400)
    )


@pytest.mark.parametrize(
    ("n_buckets", "strides"),
    [(1, [1]), (8192, [1]), (8193, [91, 1]), (25_000_000, [5000, 1])],
)
def test_uses_fewest_shuffles_within_fan_out_limit(n_buckets, strides):
    assert (
        suffix_dedup._PartitionLayout(400, lanes_per_range=n_buckets).strides(8192)
        == strides
    )


def test_intermediate_merge_bounds_runs_per_bucket(spark):
    layout = suffix_dedup._PartitionLayout(400, lanes_per_range=16)
    text = prose(0, 300)
    n_tasks = 200
    coarse_stride, fine_stride = layout.strides(4)
    batches = (
        pa.record_batch({"owner": [n], "checksum": [0], "text": [text.encode()]})
        for n in range(n_tasks)
    )
    map_outputs = [
        suffix_dedup._sorted_pieces(layout, layout.suffixes(b), coarse_stride)
        for b in batches
    ]
    merged = suffix_dedup._merge_and_repartition(
        spark.createDataFrame(pa.concat_tables(map_outputs)), layout, fine_stride
    )
    assert (
        max(to_multiset(merged.filter("bucket >= 0").select("bucket")).values())
        <= coarse_stride
    )


def test_periodic_text_is_processed_in_bounded_memory():
    batch = pa.record_batch({"owner": [1], "checksum": [1], "text": [b"ab" * 150_000]})
    layout = suffix_dedup._PartitionLayout(400)
    tracemalloc.start()
    pieces = suffix_dedup._sorted_pieces(layout, layout.suffixes(batch), stride=1)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 30_000_000 and sum(map(len, pieces["piece"].to_pylist())) < 1000


def test_edge_case_rows(spark, no_broadcasts):
    docs = with_conflicting_columns(
        table(spark, make_edge_case_rows()), "spans", "kept", "owner", "row", "checksum"
    )
    result = remove_duplicate_substrings(docs).select(
        "doc_id", "spans", "kept", "owner", "row"
    )
    assert to_multiset(result) == to_multiset(
        (*row, "mine", "mine")
        for row in brute_force.repeats(make_edge_case_rows(), 400)
    )


def test_whole_characters_option_preserves_utf8_boundaries(spark):
    docs = table(spark, [(1, "é0123456789é"), (2, "ĩ0123456789è")])
    assert to_multiset(
        remove_duplicate_substrings(docs, 10).select("kept")
    ) == to_multiset([(b"\xc3\xa9",), (b"\xc4\xa8",)])
    result = remove_duplicate_substrings(docs, 10, whole_characters=True)
    assert to_multiset(result.selectExpr("string(kept)")) == to_multiset(
        [("éé",), ("ĩè",)]
    )


def test_empty_input(spark):
    assert not run_suffix_dedup(spark, [], 400)


def test_repeated_bytes_query_on_realistic_documents(spark, realistic_source, stored):
    expected = []
    for doc_id, spans, remaining in brute_force.repeats(
        stored("documents", "doc_id", "text"), 400
    ):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                n_removed + len(remaining),
                n_removed,
                len(spans),
                hashlib.sha256(remaining).hexdigest(),
            )
        )
    assert to_multiset(queries.repeated_bytes(spark, realistic_source)) == to_multiset(
        expected
    )


def test_repeated_bytes_query_threshold_counts_bytes_not_words(spark, tmp_path):
    short, long = ("".join(f"{prefix}{n:03} " for n in range(80)) for prefix in "ab")
    passages = [short[:399], short[:399], long, long, "no passage"]
    rows = [
        (doc_id, f"{doc_id}{passage}{doc_id}")
        for doc_id, passage in enumerate(passages)
    ]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.repeated_bytes(spark, str(tmp_path)).select(
        "doc_id", "n_bytes", "n_removed"
    )
    assert to_multiset(result) == to_multiset(
        [(0, 401, 0), (1, 401, 0), (2, 402, 400), (3, 402, 400), (4, 12, 0)]
    )
