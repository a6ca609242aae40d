"""Prefilter for the Jaccard join, based on each document's overlap with the union of all others.

With tokens sorted by hash, the first k tokens shared by two matching sets lie within the first
``size - minimum overlap + k`` tokens of each. Only these prefixes are shuffled, packed by shard,
and a document is a candidate only if at least k of its prefix tokens occur in other prefixes.
Truncating the hashes can only increase that count.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ratebook.llm.tasks import (
    MEGABYTE,
    estimate_num_partitions,
    rebatch,
    repartition_if_small,
    total_text_bytes,
)
from ratebook.llm.token_groups import Similarity
from ratebook.llm.words import (
    to_binary_array,
    is_run_start,
    is_duplicated,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    mix_hashes,
    to_utf8_buffers,
)

# Two min-hashes, which similar sets tend to share, and a whole-set hash that identifies equal sets.
SET_HASH_COLUMNS = ["min_hash", "next_hash", "set_hash"]

_STATS_COLUMNS = ["doc_id", "n_shingles", *SET_HASH_COLUMNS, "n_lacking", "has_id"]
_TOKEN_CHUNK_SCHEMA = "shard long, block long, rows binary, numbers binary"
_SHARED_CHUNK_SCHEMA = "block long, rows binary, numbers binary"

# Small enough that a block's row indices fit in 16 bits, even if every text is empty.
_TEXT_BYTES_PER_BLOCK = 4 * MEGABYTE
_TEXT_BYTES_PER_SHARD = 32 * MEGABYTE
_BYTES_PER_PORTION = 32 * MEGABYTE

# k is a document's token count divided by this value, rounded up.
_MARGIN_DIVISOR = 5


def prefilter_documents(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles``, ``SET_HASH_COLUMNS`` and a ``may_link`` flag."""
    n_shards = estimate_num_partitions(
        texts.sparkSession, total_text_bytes(texts), _TEXT_BYTES_PER_SHARD
    )

    def shard_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block = TaskContext.get().partitionId() << 32
        for block, batch in enumerate(
            rebatch(batches, "text", _TEXT_BYTES_PER_BLOCK), first_block
        ):
            yield _shard_prefix_tokens(batch, block, similarity, n_shards)

    # Sort so that block boundaries are deterministic across task retries.
    return (
        repartition_if_small(texts)
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(shard_batches, _TOKEN_CHUNK_SCHEMA)
        .groupBy("shard")
        .applyInArrow(_find_shared_tokens, _SHARED_CHUNK_SCHEMA)
        .groupBy("block")
        .applyInArrow(
            _aggregate_block_stats, ", ".join(f"{name} long" for name in _STATS_COLUMNS)
        )
        .groupBy("doc_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("n_shingles", "min_hash", "next_hash")
            ),
            # An id with several distinct texts must not be treated as an exact duplicate.
            expr(
                "IF(min(set_hash) = max(set_hash), max(set_hash), doc_id) AS set_hash"
            ),
            expr("bool_or(n_shingles > 0 AND n_lacking <= 0) AS may_link"),
        )
    )


def _shard_prefix_tokens(
    batch: pa.RecordBatch, block: int, similarity: Similarity, n_shards: int
) -> pa.RecordBatch:
    """Pack a block's prefix tokens and their row indices into one record per shard.

    An extra record with null ``rows`` holds the block's ``_STATS_COLUMNS``. A token shared by
    several documents in the block is counted locally and shuffled only once.
    """
    tokens, offsets = similarity.token_sets(batch["text"])
    has_id = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    sizes = np.diff(offsets)
    min_overlaps = similarity.least_overlap(sizes)
    prefix_lengths = np.minimum(sizes, sizes - min_overlaps + _margin(sizes)) * has_id

    prefix_tokens = tokens[concat_ranges(offsets[:-1], prefix_lengths)]
    keys = (prefix_tokens >> 32) % n_shards << 32 | prefix_tokens & 0xFFFFFFFF
    order = np.argsort(keys)
    keys = keys[order]
    row_ids = offsets_to_segment_ids(sizes_to_offsets(prefix_lengths))[order]
    is_first = is_run_start(keys)
    is_shared = ~(is_first & np.roll(is_first, -1))

    stats = np.zeros(len(batch), [(name, np.int64) for name in _STATS_COLUMNS])
    stats["doc_id"], stats["has_id"] = batch["doc_id"].fill_null(0), has_id
    stats["n_shingles"] = sizes
    stats["n_lacking"] = _margin(min_overlaps) - np.bincount(
        row_ids[is_shared], minlength=len(batch)
    )
    doc_starts = offsets[:-1][sizes > 0]
    stats["min_hash"][sizes > 0] = tokens[doc_starts]
    stats["next_hash"][sizes > 0] = np.minimum.reduceat(
        mix_hashes(tokens.view(np.uint64)), doc_starts
    )
    stats["set_hash"][sizes > 0] = np.add.reduceat(tokens, doc_starts)

    keys, row_ids = keys[is_first], row_ids[is_first]
    shard_starts = np.flatnonzero(is_run_start(keys >> 32))
    shard_offsets = np.append(shard_starts, len(keys))
    return pa.record_batch(
        {
            "shard": np.append(keys[shard_starts] >> 32, hash((block,)) % n_shards),
            "block": np.full(len(shard_offsets), block),
            "rows": pa.array(
                [
                    *to_binary_array(
                        row_ids.astype(np.uint16), shard_offsets
                    ).to_pylist(),
                    None,
                ],
                "binary",
            ),
            "numbers": [
                *to_binary_array(keys.astype(np.uint32), shard_offsets).to_pylist(),
                stats.tobytes(),
            ],
        }
    )


def _margin(sizes: np.ndarray) -> np.ndarray:
    return -(-sizes // _MARGIN_DIVISOR)


def _find_shared_tokens(shard: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield, per block, the row index of every token that also occurs in another block.

    The shard is processed in chunks. The state carried between chunks holds each token only once,
    however many blocks contain it.
    """
    shared_tokens = np.zeros(0, np.uint32)
    unmatched = []
    for chunk in _coalesce_batches(shard):
        yield from chunk.filter(chunk["rows"].is_null()).drop_columns(
            "shard"
        ).to_batches()
        incoming = _unpack_tokens(chunk.filter(chunk["rows"].is_valid()))
        tokens, block_ids, row_ids = map(np.concatenate, zip(*unmatched, incoming))
        is_shared = is_duplicated(np.concatenate([tokens, shared_tokens]))[
            : len(tokens)
        ]
        shared_tokens = np.union1d(shared_tokens, tokens[is_shared])
        unmatched = [(tokens[~is_shared], block_ids[~is_shared], row_ids[~is_shared])]

        block_ids = block_ids[is_shared]
        row_ids = row_ids[is_shared]
        block_starts = np.flatnonzero(is_run_start(block_ids))
        yield pa.record_batch(
            {
                "block": block_ids[block_starts],
                "rows": to_binary_array(
                    row_ids, np.append(block_starts, len(row_ids))
                ).cast(pa.binary()),
                "numbers": pa.nulls(len(block_starts), pa.binary()),
            }
        )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _BYTES_PER_PORTION:
            yield pa.Table.from_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _unpack_tokens(pieces: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode packed records into parallel arrays of tokens, block ids and row indices."""
    token_bytes, _ = to_utf8_buffers(pieces["numbers"].combine_chunks())
    row_bytes, byte_offsets = to_utf8_buffers(pieces["rows"].combine_chunks())
    block_ids = np.repeat(pieces["block"].to_numpy(), np.diff(byte_offsets) // 2)
    return token_bytes.view(np.uint32), block_ids, row_bytes.view(np.uint16)


def _aggregate_block_stats(block: pa.Table) -> pa.Table:
    """Unpack a block's stats and subtract each document's shared token count from ``n_lacking``."""
    [packed_stats] = block["numbers"].drop_null().to_pylist()
    columns = np.frombuffer(packed_stats, np.int64).reshape(-1, len(_STATS_COLUMNS)).T
    stats = dict(zip(_STATS_COLUMNS, columns.copy()))
    shared_row_ids = np.frombuffer(
        b"".join(block["rows"].drop_null().to_pylist()), np.uint16
    )
    np.subtract.at(stats["n_lacking"], shared_row_ids, 1)
    return pa.table(
        stats | {"doc_id": pa.array(stats["doc_id"], mask=stats["has_id"] == 0)}
    )
