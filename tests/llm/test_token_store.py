"""Tests that Simple-8b encoding round-trips and stored token IDs match the tokenizers library."""

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from ratebook.llm import queries, simple8b
from ratebook.llm.token_store import TextEncoder, read_tokens, write_tokens
from tests.llm.samples import (
    to_multiset,
    make_edge_case_rows,
    table,
    with_conflicting_columns,
)


def expected_token_stream(rows, tokenizer_path) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        doc_id, text = row
        return (
            doc_id is not None,
            doc_id,
            hashlib.sha256((text or "").encode()).digest(),
        )

    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    start = 0
    result = []
    for doc_id, text in sorted(rows, key=sort_key):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        result.append((doc_id, start, np.array(ids, "<u4").tobytes()))
        start += len(ids)
    return result


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 64), st.integers(1, 700)), max_size=8),
    st.randoms(),
)
def test_simple8b_round_trips_arbitrary_slices(segment_specs, rng):
    random_integers = np.random.default_rng(0).integers
    segments = [
        random_integers(0, 2**bits - 1, size, np.uint64, endpoint=True)
        for bits, size in segment_specs
    ]
    values = np.concatenate([np.zeros(0, np.uint64), *segments])
    packed = simple8b.pack(values)
    start, stop = sorted(rng.randint(0, len(values)) for _ in range(2))
    assert packed.unpack(0, len(values)).tolist() == values.tolist()
    assert packed.unpack(start, stop).tolist() == values[start:stop].tolist()


def test_simple8b_packs_maximum_values_per_word():
    values = [0] * 240 + [1] * 60 + [2**15 - 1] * 4 + [2**15] * 3 + [2**64 - 1]
    packed = simple8b.pack(np.array(values, np.uint64))
    assert (packed.words >> np.uint64(60)).tolist() == [0, 2, 12, 13, 15]
    assert packed.escapes.tolist() == [2**64 - 1]
    assert packed.block_offsets.tolist() == [0, 5]


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = queries.tokenizer_file(request.param).read_text()
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text() | st.text(" \n\x1c ́~'sΣe1."), max_size=5))
def test_encoding_matches_tokenizers_library(encoders, texts):
    encoder, reference = encoders
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_edge_case_rows_round_trip(spark, word_tokenizer, tmp_path):
    store_path = str(tmp_path / "a store 100%")
    docs = with_conflicting_columns(
        table(spark, make_edge_case_rows()), "ids", "start", "name"
    )
    write_tokens(docs, store_path, word_tokenizer, end_id=2)
    assert to_multiset(read_tokens(spark, store_path)) == to_multiset(
        expected_token_stream(make_edge_case_rows(), word_tokenizer)
    )
    with pytest.raises(FileExistsError):
        write_tokens(docs, store_path, word_tokenizer, end_id=2)


@pytest.mark.parametrize("n_texts", [1, 900])
def test_rows_with_skewed_doc_id_are_distributed_across_tasks(
    spark, word_tokenizer, tmp_path, n_texts
):
    docs = spark.range(0, 900, numPartitions=9).selectExpr(
        "bigint(NULL) AS doc_id", f"concat('text ', id % {n_texts}) AS text"
    )
    write_tokens(docs, str(tmp_path), word_tokenizer, end_id=2)
    assert to_multiset(read_tokens(spark, str(tmp_path))) == to_multiset(
        expected_token_stream(docs.collect(), word_tokenizer)
    )
    shard_sizes = [
        shard.n_ids for shard in spark.read.parquet(f"{tmp_path}/manifest").collect()
    ]
    assert max(shard_sizes) < sum(shard_sizes) / 3


def test_empty_input_writes_empty_store(spark, word_tokenizer, tmp_path):
    write_tokens(table(spark, []), str(tmp_path), word_tokenizer, end_id=2)
    assert read_tokens(spark, str(tmp_path)).collect() == []


def test_ignores_orphaned_shards_and_detects_corruption(
    spark, word_tokenizer, tmp_path
):
    write_tokens(
        table(spark, [(1, "some words")]), str(tmp_path), word_tokenizer, end_id=2
    )
    (shard,) = tmp_path.glob("*.s8b")
    (tmp_path / "000000-0000-lost.s8b").write_bytes(shard.read_bytes())
    assert read_tokens(spark, str(tmp_path)).count() == 1

    # Simulate corruption by zeroing the end of the shard.
    shard.write_bytes(shard.read_bytes()[:-9] + bytes(9))
    with pytest.raises(PythonException, match="damaged"):
        read_tokens(spark, str(tmp_path)).collect()


def test_stored_token_ids_query_on_realistic_documents(
    spark, realistic_source, stored, word_tokenizer
):
    expected = expected_token_stream(
        stored("documents", "doc_id", "text"), word_tokenizer
    )
    assert to_multiset(
        queries.stored_token_ids(spark, realistic_source)
    ) == to_multiset(
        (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        for doc_id, start, ids in expected
    )
