"""A positional inverted index for phrase and proximity search over a corpus.

As in a search engine, the index is partitioned by document. Each table row is a *segment*: a few
megabytes of documents with their own term dictionary and a sorted postings list for each term.
Frequent words therefore cause neither oversized lists nor hot keys, and neither indexing nor
searching needs a shuffle. Once built, the index can be reused for any number of benchmarks.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

import functools
import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from ratebook.llm.tasks import (
    MEGABYTE,
    WorkerCache,
    select_id_and_text,
    rebatch,
    repartition_if_small,
    chunk_ranges,
)
from ratebook.llm.words import (
    LETTER_OR_DIGIT,
    Words,
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    to_utf8_buffers,
)
from ratebook.sources.scratch import new_scratch_path

MATCH_SCHEMA = "segment long, ordinal int, doc_id long, item_id long, window int, start int, end int"
_SEGMENT_SCHEMA = (
    "doc_ids array<long>, doc_lengths array<long>, "
    "terms binary, term_lengths binary, list_lengths binary, gaps binary"
)

# Segments are large rows, so Parquet must check its buffer size after every row.
_WRITE_OPTIONS = {
    "parquet.block.size": 8 * MEGABYTE,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}
_CANDIDATES_PER_BATCH = 1 << 20
_NO_WORD = -1
_POSITION_BITS = 32


def build_index(
    docs: DataFrame,
    path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    segment_bytes: int = 4 * MEGABYTE,
) -> DataFrame:
    """Index every word of every document, write the postings to a new table and return it.

    Each row is a separate document, identified by its segment and ordinal, even if its id is null
    or duplicated. Null text has no words. Other columns are ignored.
    """

    def build_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_build_segment, rebatch(batches, "text", segment_bytes))

    segments = repartition_if_small(
        select_id_and_text(docs, id_col, text_col)
    ).mapInArrow(build_segments, _SEGMENT_SCHEMA)
    segments_with_ids = segments.withColumn("segment", monotonically_increasing_id())
    segments_with_ids.write.options(**_WRITE_OPTIONS).parquet(path)
    return open_index(docs.sparkSession, path)


def open_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"segment long, {_SEGMENT_SCHEMA}").parquet(path)


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return each document's segment, ordinal, id and word count without reading the postings."""
    docs = index.selectExpr("segment", "posexplode(arrays_zip(doc_ids, doc_lengths))")
    return docs.selectExpr(
        "segment",
        "pos AS ordinal",
        "col.doc_ids AS doc_id",
        "col.doc_lengths AS n_words",
    )


def find_matches(
    index: DataFrame,
    items: DataFrame,
    window_words: int = 10,
    slop: int = 0,
    id_col: str = "item_id",
    text_col: str = "text",
    block_bytes: int = 2 * MEGABYTE,
) -> DataFrame:
    """Return one ``MATCH_SCHEMA`` row for each occurrence of an item's window in a document.

    A window is ``window_words`` consecutive words, identified by its first offset in the item.
    A shorter item forms a single window; a null item or one without words has none. ``slop``
    allows up to that many intervening words in total, and only minimal spans (those containing no
    shorter match) are returned. ``start`` and ``end`` (exclusive) are word offsets in the document.

    Items are sent to the workers in blocks of ``block_bytes``, with one index scan per block.
    """
    spark = index.sparkSession
    path = new_scratch_path(spark)
    for block in _split_into_blocks(
        select_id_and_text(items, id_col, text_col), block_bytes
    ):
        phrase_cache = WorkerCache(
            spark, functools.partial(_Phrases.of, block, window_words)
        )
        search = functools.partial(_search_segments, phrase_cache, slop)
        index.mapInArrow(search, MATCH_SCHEMA).write.mode("append").parquet(path)
    return spark.read.schema(MATCH_SCHEMA).parquet(path)


def _split_into_blocks(
    items: DataFrame, block_bytes: int
) -> Iterator[list[tuple[int | None, str]]]:
    block, size = [], 0
    for item_id, text in items.toLocalIterator():
        if size >= block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text) + 1
    yield block


def _tokenise(texts: pa.Array) -> Words:
    return Words.split(pc.ascii_lower(texts), LETTER_OR_DIGIT)


def _build_segment(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = _tokenise(batch["text"])
    sorted_keys = np.sort(
        words.ids.astype(np.int64) << _POSITION_BITS | np.arange(len(words.ids))
    )
    positions = sorted_keys.astype(np.uint32)
    list_lengths = np.bincount(words.ids)
    gaps = np.diff(positions, prepend=np.uint32(0))
    list_starts = sizes_to_offsets(list_lengths)[:-1]
    gaps[list_starts] = positions[list_starts]
    term_bytes, term_offsets = to_utf8_buffers(words.vocabulary)
    single_row_offsets = np.array([0, len(batch)])
    return pa.record_batch(
        {
            "doc_ids": to_list_array(batch["doc_id"], single_row_offsets),
            "doc_lengths": to_list_array(words.counts, single_row_offsets),
            "terms": [zstandard.compress(term_bytes.tobytes(), 1)],
            "term_lengths": [_compress_ints(np.diff(term_offsets))],
            "list_lengths": [_compress_ints(list_lengths)],
            "gaps": [_compress_ints(gaps)],
        }
    )


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress 32-bit integers by byte plane, since their high bytes are mostly zero."""
    return zstandard.compress(
        values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_ints(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        4, -1
    )
    return np.stack(byte_planes, axis=1).view("<u4").ravel().astype(np.int64)


@dataclass(frozen=True)
class _Phrases:
    """The windows of a block of items, each stored in ``terms`` as a row of vocabulary indices."""

    vocabulary: pa.Array
    terms: np.ndarray
    item_ids: pa.Array
    windows: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[int | None, str]], window_words: int) -> "_Phrases":
        words = _tokenise(pa.array([text for _, text in items], pa.string()))
        n_windows = np.maximum(words.counts - window_words + 1, words.counts > 0)
        item_idx = offsets_to_segment_ids(sizes_to_offsets(n_windows))
        starts = concat_ranges(words.offsets[:-1], n_windows)
        positions = starts[:, None] + np.arange(window_words)
        in_bounds = positions < words.offsets[item_idx + 1, None]
        terms = np.where(
            in_bounds, words.ids[np.where(in_bounds, positions, 0)], _NO_WORD
        )
        _, unique_idx = np.unique(
            np.column_stack([item_idx, terms]), axis=0, return_index=True
        )
        item_ids = pa.array([item_id for item_id, _ in items], pa.int64()).take(
            item_idx[unique_idx]
        )
        windows = (starts - words.offsets[item_idx])[unique_idx].astype(np.int32)
        return cls(
            words.vocabulary, terms[unique_idx].astype(np.int64), item_ids, windows
        )


class _Postings:
    """One segment's postings lists for a query vocabulary, as sorted (term, position) keys."""

    def __init__(self, segment: dict, vocabulary: pa.Array):
        term_bytes = np.frombuffer(zstandard.decompress(segment["terms"]), np.uint8)
        terms = to_binary_array(
            term_bytes, sizes_to_offsets(_decompress_ints(segment["term_lengths"]))
        )
        query_term_ids = pc.index_in(terms, vocabulary).fill_null(_NO_WORD).to_numpy()
        matched_idx = np.flatnonzero(query_term_ids != _NO_WORD)
        all_lengths = _decompress_ints(segment["list_lengths"])
        self.lengths, list_starts = np.zeros((2, len(vocabulary)), np.int64)
        self.lengths[query_term_ids[matched_idx]] = all_lengths[matched_idx]
        list_starts[query_term_ids[matched_idx]] = sizes_to_offsets(all_lengths)[
            matched_idx
        ]

        self._offsets = sizes_to_offsets(self.lengths)
        prefix_sums = sizes_to_offsets(
            _decompress_ints(segment["gaps"])[concat_ranges(list_starts, self.lengths)]
        )
        bases = (np.arange(len(vocabulary)) << _POSITION_BITS) - prefix_sums[
            self._offsets[:-1]
        ]
        keys = prefix_sums[1:] + np.repeat(bases, self.lengths)
        self._keys = np.concatenate([[-(2**62)], keys, [2**62]])

    def positions(self, terms: np.ndarray) -> np.ndarray:
        """Return the concatenated postings lists of the given terms."""
        keys = self._keys[1 + concat_ranges(self._offsets[terms], self.lengths[terms])]
        return keys % 2**_POSITION_BITS

    def first_from(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position >= the given one, or a large positive value if none."""
        bases = terms << _POSITION_BITS
        return self._keys[np.searchsorted(self._keys, bases + positions)] - bases

    def last_until(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last position <= the given one, or a large negative value if none."""
        bases = terms << _POSITION_BITS
        return (
            self._keys[np.searchsorted(self._keys, bases + positions, "right") - 1]
            - bases
        )


def _search_segments(
    block: WorkerCache, slop: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    phrases = block.get()
    for segment in itertools.chain.from_iterable(
        batch.to_pylist() for batch in batches
    ):
        postings = _Postings(segment, phrases.vocabulary)
        doc_ids = pa.array(segment["doc_ids"], pa.int64())
        doc_starts = sizes_to_offsets(segment["doc_lengths"])
        for phrase_idx, starts, ends in _find_occurrences(
            postings, phrases.terms, slop
        ):
            ordinals = np.searchsorted(doc_starts, starts, "right") - 1
            within_doc = ends <= doc_starts[ordinals + 1]
            phrase_idx = phrase_idx[within_doc]
            ordinals = ordinals[within_doc]
            yield pa.record_batch(
                {
                    "segment": np.full(len(ordinals), segment["segment"]),
                    "ordinal": ordinals.astype(np.int32),
                    "doc_id": doc_ids.take(ordinals),
                    "item_id": phrases.item_ids.take(phrase_idx),
                    "window": phrases.windows[phrase_idx],
                    "start": (starts[within_doc] - doc_starts[ordinals]).astype(
                        np.int32
                    ),
                    "end": (ends[within_doc] - doc_starts[ordinals]).astype(np.int32),
                }
            )


def _find_occurrences(
    postings: _Postings, terms: np.ndarray, slop: int
) -> Iterator[np.ndarray]:
    """Yield (phrase, start, end) arrays by intersecting postings lists, rarest term first.

    A candidate start is a term's position minus its offset in the phrase. The rarest term
    generates the candidates, and each later term filters out those absent from its shifted list.
    """
    is_word = terms != _NO_WORD
    phrase_lengths = is_word.sum(axis=1)
    frequencies = np.where(is_word, postings.lengths[terms], np.iinfo(np.int64).max)
    rarest_first = np.argsort(frequencies, axis=1, kind="stable")
    n_candidates = frequencies.min(axis=1)
    for chunk_start, chunk_stop in chunk_ranges(n_candidates, _CANDIDATES_PER_BATCH):
        chunk_idx = np.arange(chunk_start, chunk_stop)
        phrase_idx = np.repeat(chunk_idx, n_candidates[chunk_idx])
        starts = (
            postings.positions(terms[chunk_idx, rarest_first[chunk_idx, 0]])
            - rarest_first[phrase_idx, 0]
        )
        for rank in range(1, terms.shape[1]):
            offsets = rarest_first[phrase_idx, rank]
            term_ids = terms[phrase_idx, offsets]
            expected_pos = starts + offsets
            has_match = (
                postings.first_from(term_ids, expected_pos - slop)
                <= expected_pos + slop
            )
            keep_mask = has_match | (term_ids == _NO_WORD)
            phrase_idx = phrase_idx[keep_mask]
            starts = starts[keep_mask]
        ends = starts + phrase_lengths[phrase_idx]
        if slop:
            starts, ends = _find_minimal_spans(
                postings, terms[phrase_idx], starts, rarest_first[phrase_idx, 0]
            )
            within_slop = ends - starts <= phrase_lengths[phrase_idx] + slop
            yield np.unique(
                np.stack([phrase_idx, starts, ends])[:, within_slop], axis=1
            )
        else:
            yield np.stack([phrase_idx, starts, ends])


def _find_minimal_spans(
    postings: _Postings,
    terms: np.ndarray,
    starts: np.ndarray,
    anchor_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Find a minimal span containing the terms in order near each anchor term occurrence.

    Scans backward from the anchor to the first term, forward to the last, then backward again,
    always to the nearest occurrence. If a term has none left, the span is longer than any segment.
    """
    cursors, columns = starts + anchor_offsets + 1, range(terms.shape[1])
    is_valid = np.ones(len(terms), bool)

    def move_cursors(column: int, mask: np.ndarray, forwards: bool) -> None:
        seek, shift = (
            (postings.first_from, 1) if forwards else (postings.last_until, -1)
        )
        mask = mask & is_valid & (terms[:, column] != _NO_WORD)
        cursors[mask] = seek(terms[mask, column], cursors[mask] + shift)
        is_valid[mask] = np.abs(cursors[mask]) < 2 ** (_POSITION_BITS - 1)

    for column in reversed(columns):
        move_cursors(column, column <= anchor_offsets, forwards=False)
    for column in columns[1:]:
        move_cursors(column, is_valid, forwards=True)
    cursors += 1
    ends = cursors.copy()
    for column in reversed(columns):
        move_cursors(column, is_valid, forwards=False)
    return cursors, np.where(is_valid, ends, cursors + 2**_POSITION_BITS)
