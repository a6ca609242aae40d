"""Exact substring deduplication using a suffix array built by a distributed merge sort.

A *window* is any ``min_bytes`` consecutive bytes of a document. Sorting a suffix for every window
would shuffle hundreds of times the corpus size, so the array is sparse. Each window has a
content-defined *anchor* (its minimizer), and long ranges of consecutive windows share the same
one. Equal windows have their anchors at the same offset, so all of them can be found among anchor
suffixes that sort together: the longest common prefix (LCP) gives the match length to the right
of two anchors, and the left context stored with each suffix gives the match length to the left.

1. Each task sorts the anchor suffixes of a batch, partitions the run at splitters, and front-codes
   each resulting *piece*.
2. A shuffle groups the runs by bucket, and a loser tree merges them.
3. A scan of the LCP array finds the duplicate spans, which are joined back and removed.

A large corpus has more buckets than a run has suffixes. Its runs are then partitioned coarsely,
and intermediate buckets merge and repartition them, so no bucket receives a run from every task.
"""

import bisect
import itertools
import math
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    collect_set,
    crc32,
    desc,
    length,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from ratebook.llm import suffix_runs
from ratebook.llm.suffix_runs import Location, Suffix
from ratebook.llm.tasks import (
    MEGABYTE,
    add_columns,
    estimate_num_partitions,
    rebatch,
    repartition_if_small,
    text_or_empty,
    total_text_bytes,
)
from ratebook.llm.words import GOLDEN_RATIO_64, is_run_start, to_utf8_buffers
from ratebook.operators.skew import join_lookup
from ratebook.sources.scratch import materialize

_PIECE_DDL = "bucket int, core_bytes int, piece binary"
_PIECE_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "core_bytes": pa.int32(), "piece": pa.binary()}
)
_SPAN_DDL = "owner long, checksum long, start long, end long"
_SPAN_LIST_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

_TEXT_BYTES_PER_RUN = 12 * MEGABYTE
_TEXT_BYTES_PER_BUCKET = 4 * MEGABYTE
_BUCKETS_PER_TASK = 16
_WINDOWS_PER_BATCH = 1 << 17
_HASHED_BYTES = 8
_MIN_CORE_BYTES = 24

_MAX_RANGES = 512
_MAX_HOT_CORES = 1 << 16
_SAMPLES_PER_BUCKET = 32
_SUFFIXES_PER_SAMPLE = 8
_PARTS_PER_SPLIT = 4


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    whole_characters: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_fan_out: int = 8192,
) -> DataFrame:
    """Add each text's duplicate ``spans`` and the bytes ``kept`` after removing them.

    Texts are compared as UTF-8 bytes. A byte is removed if it lies in a substring of ``min_bytes``
    that also occurs at another position, in the same or another document. All occurrences are
    removed, and substrings never cross document boundaries. Spans are maximal and sorted, each
    with a byte offset ``start`` and an exclusive ``end``. With ``whole_characters``, partly
    covered characters are retained so that ``kept`` is valid UTF-8.

    Null text is treated as empty. Every row is a document, whether its id is null, duplicated or
    unique, so duplicate rows match each other. Other columns pass through; existing ``spans`` and
    ``kept`` columns are replaced. Empty input produces empty output.

    A run is split across at most ``max_fan_out`` buckets, which affects only work distribution.
    The default needs one shuffle of the suffixes for up to 32 GiB of text, and two up to 256 TiB.
    """
    if min_bytes < _HASHED_BYTES:
        raise ValueError(f"min_bytes must be at least {_HASHED_BYTES}")
    if max_fan_out < 2:
        raise ValueError("max_fan_out must be at least 2")
    text = text_or_empty(text_col).cast("binary")
    join_keys = [
        coalesce(col(id_col).cast("long"), xxhash64(text)).alias("owner"),
        crc32(text).alias("checksum"),
    ]
    spans = (
        _find_duplicate_spans(
            docs.select(*join_keys, text.alias("text")), min_bytes, max_fan_out
        )
        .groupBy("owner", "checksum")
        .agg(collect_set(struct("start", "end")).alias("spans"))
    )
    joined = join_lookup(
        docs.select(struct("*").alias("row"), *join_keys), spans, spans.columns[:2]
    )
    passthrough_cols = [
        col("row")[name].alias(name) for name in docs.drop("spans").columns
    ]

    def deduplicate_batch(texts: pa.Array, span_lists: pa.Array) -> dict[str, pa.Array]:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        merged, kept = zip(
            *(
                _remove_spans(text, spans or [], whole_characters)
                for text, spans in pairs
            )
        )
        return {
            "spans": pa.array(merged, _SPAN_LIST_TYPE),
            "kept": pa.array(kept, pa.binary()),
        }

    schema = "spans array<struct<start: long, end: long>>, kept binary"
    return add_columns(
        joined.select(*passthrough_cols, "spans"),
        deduplicate_batch,
        [text, sort_array("spans")],
        schema,
    )


@dataclass(frozen=True)
class _PartitionLayout:
    """Selects the suffixes to sort and assigns each to a merge bucket.

    An anchor lies at most ``reach`` bytes into a window, so its suffix begins with a *core* of
    ``min_bytes - reach`` bytes that all its windows contain. The core is the partition key. If a
    core is ``hot`` (skewed), the reach is split into subranges with an anchor each, whose cores are
    longer and therefore more selective. The layout affects work distribution, never the result.
    """

    min_bytes: int
    hot: frozenset[bytes] = frozenset()
    splitters: tuple[bytes, ...] = ()
    lanes_per_range: int = 1

    @property
    def reach(self) -> int:
        return max(self.min_bytes - _MIN_CORE_BYTES, 0)

    @property
    def n_buckets(self) -> int:
        return (len(self.splitters) + 1) * self.lanes_per_range

    def strides(self, max_fan_out: int) -> list[int]:
        """Return the number of adjacent buckets per piece for each shuffle, ending with 1."""
        n_levels = next(
            n for n in itertools.count(1) if max_fan_out**n >= self.n_buckets
        )
        fan_out = next(n for n in itertools.count(1) if n**n_levels >= self.n_buckets)
        return [fan_out**level for level in reversed(range(n_levels))]

    def bucket_of(self, core: bytes) -> int:
        sub_bucket = zlib.crc32(core) % self.lanes_per_range
        return bisect.bisect(self.splitters, core) * self.lanes_per_range + sub_bucket

    def suffixes(self, batch: pa.RecordBatch) -> Iterator[tuple[bytes, Suffix]]:
        """Yield (core, suffix) pairs that together cover every window exactly once."""
        data, offsets = to_utf8_buffers(batch["text"])
        docs = list(
            zip(
                batch["owner"].to_pylist(),
                batch["checksum"].to_pylist(),
                offsets.tolist(),
            )
        )
        raw = data.tobytes()
        size = self.min_bytes
        full_reach = self.reach
        for doc_index, *window_range in _anchored_windows(
            data, offsets, size, full_reach
        ):
            doc_id, checksum, doc_start = docs[doc_index]
            pending = [(*window_range, full_reach)]
            while pending:
                first, last, anchor, reach = pending.pop()
                core = raw[anchor : anchor + size - reach]
                if reach and core in self.hot:
                    pending += _split_anchor_windows(first, last, anchor, reach)
                else:
                    location = doc_id, checksum, anchor - doc_start
                    yield core, (raw[anchor : last + size], raw[first:anchor], location)


def _find_duplicate_spans(
    texts: DataFrame, min_bytes: int, max_fan_out: int
) -> DataFrame:
    """Return possibly overlapping spans that cover exactly the duplicate windows."""
    layout = _plan_layout(texts, min_bytes)
    coarsest_stride, *finer_strides = layout.strides(max_fan_out)

    def sort_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, "text", _TEXT_BYTES_PER_RUN):
            yield from _sorted_pieces(
                layout, layout.suffixes(batch), coarsest_stride
            ).to_batches()

    def merge_bucket(pieces: pa.Table) -> pa.Table:
        payloads = pieces["piece"].to_pylist()
        if pieces["bucket"][0].as_py() < 0:
            spans = np.frombuffer(b"".join(payloads), np.int64)
        else:
            merged = suffix_runs.merge_runs(
                [suffix_runs.decode_run(run) for run in payloads]
            )
            clusters = suffix_runs.cluster_by_lcp(merged, min_bytes - layout.reach)
            span_rows = [
                span
                for cluster in clusters
                for span in _cluster_spans(cluster, min_bytes)
            ]
            spans = np.array(span_rows, np.int64)
        return pa.table(
            list(spans.reshape(-1, 4).T), ["owner", "checksum", "start", "end"]
        )

    # Sort so that a retried task splits its rows into the same runs.
    sorted_texts = repartition_if_small(texts).sortWithinPartitions("owner", "checksum")
    pieces = sorted_texts.mapInArrow(sort_runs, _PIECE_DDL)
    for stride in finer_strides:
        pieces = _merge_and_repartition(pieces, layout, stride)
    return _group_by_bucket(pieces, layout).applyInArrow(merge_bucket, _SPAN_DDL)


def _group_by_bucket(pieces: DataFrame, layout: _PartitionLayout) -> GroupedData:
    n_tasks = estimate_num_partitions(
        pieces.sparkSession, layout.n_buckets, _BUCKETS_PER_TASK
    )
    return pieces.repartitionById(n_tasks, "bucket").groupBy("bucket")


def _merge_and_repartition(
    pieces: DataFrame, layout: _PartitionLayout, stride: int
) -> DataFrame:
    """Merge each bucket's runs, deduplicate identical suffixes, and split at a finer stride."""

    def merge_suffixes(bucket_pieces: pa.Table) -> Iterator[tuple[bytes, Suffix]]:
        runs_by_core_length = defaultdict(list)
        for row in bucket_pieces.to_pylist():
            runs_by_core_length[row["core_bytes"]].append(
                suffix_runs.decode_run(row["piece"])
            )
        for core_bytes, runs in runs_by_core_length.items():
            for _, suffix in suffix_runs.merge_runs(runs):
                yield suffix[0][:core_bytes], suffix

    def repartition_bucket(bucket_pieces: pa.Table) -> pa.Table:
        if bucket_pieces["bucket"][0].as_py() < 0:
            return bucket_pieces
        # Sort so that a retried task keeps the same representative among identical suffixes.
        sorted_pieces = bucket_pieces.sort_by(
            [("core_bytes", "ascending"), ("piece", "ascending")]
        )
        return _sorted_pieces(layout, merge_suffixes(sorted_pieces), stride)

    return _group_by_bucket(pieces, layout).applyInArrow(repartition_bucket, _PIECE_DDL)


def _plan_layout(texts: DataFrame, min_bytes: int) -> _PartitionLayout:
    """Find the hot cores and range splitters by sampling a few dozen suffixes per bucket.

    The layout is sent to every task, so it lists only the hottest cores. Others are merged unsplit.
    """
    n_bytes = total_text_bytes(texts)
    n_buckets = estimate_num_partitions(
        texts.sparkSession, n_bytes, _TEXT_BYTES_PER_BUCKET
    )
    n_samples = n_buckets * _SAMPLES_PER_BUCKET
    bytes_per_anchor = min_bytes / 2
    sample_fraction = (
        n_samples * _SUFFIXES_PER_SAMPLE * bytes_per_anchor / max(n_bytes, 1)
    )
    sampled_texts = texts.filter(col("checksum") < sample_fraction * 2**32)
    sample = materialize(sampled_texts.withColumn("owner", lit(0)).distinct())

    layout = _PartitionLayout(min_bytes)
    while True:
        core_counts = materialize(
            _sample_cores(sample, layout).coalesce(math.ceil(n_samples / 1e6))
        )
        is_hot = (col("count") > _SAMPLES_PER_BUCKET // 2) & (
            length("core") < min_bytes
        )
        hottest = core_counts.filter(is_hot).orderBy(desc("count"), "core")
        hot_cores = {
            bytes(row.core) for row in hottest.take(_MAX_HOT_CORES - len(layout.hot))
        }
        if not hot_cores:
            break
        layout = replace(layout, hot=layout.hot | hot_cores)

    n_ranges = min(n_buckets, _MAX_RANGES)
    sampled_rows = core_counts.orderBy(xxhash64("core")).take(
        n_ranges * _SAMPLES_PER_BUCKET
    )
    sorted_cores = sorted(bytes(row.core) for row in sampled_rows)
    splitters = tuple(sorted_cores[:: max(len(sorted_cores) // n_ranges, 1)][1:])
    return replace(
        layout, splitters=splitters, lanes_per_range=math.ceil(n_buckets / n_ranges)
    )


def _sample_cores(sample: DataFrame, layout: _PartitionLayout) -> DataFrame:
    """Subsample suffixes by hash and return their approximate distinct ``count`` per ``core``."""

    def sample_suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, "text", _TEXT_BYTES_PER_RUN):
            suffixes = layout.suffixes(batch)
            hashed = {
                (core, zlib.crc32(left_context + text))
                for core, (text, left_context, _) in suffixes
            }
            if sampled := [
                pair for pair in hashed if pair[1] % _SUFFIXES_PER_SAMPLE == 0
            ]:
                yield pa.record_batch(list(zip(*sampled)), ["core", "content"])

    sampled = sample.mapInArrow(sample_suffixes, "core binary, content long")
    return sampled.groupBy("core").agg(
        approx_count_distinct("content", 0.2).alias("count")
    )


def _anchored_windows(
    data: np.ndarray, offsets: np.ndarray, size: int, reach: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (document index, first window, last window, anchor) per range sharing an anchor."""
    n_windows = len(data) - size + 1
    window_stops = offsets[1:] - size + 1
    boundaries = np.concatenate([offsets, window_stops])
    for start in range(0, n_windows, _WINDOWS_PER_BATCH):
        stop = min(start + _WINDOWS_PER_BATCH, n_windows)
        anchors = _minimizers(data[start : stop + reach + _HASHED_BYTES - 1], reach)
        anchor_changes = np.flatnonzero(is_run_start(anchors)) + start
        first_windows = np.union1d(
            anchor_changes, boundaries[(start <= boundaries) & (boundaries < stop)]
        )
        last_windows = np.append(first_windows[1:], stop) - 1
        doc_indices = np.searchsorted(offsets, first_windows, "right") - 1
        window_ranges = np.stack(
            [
                doc_indices,
                first_windows,
                last_windows,
                anchors[first_windows - start] + start,
            ],
            axis=1,
        )
        yield from window_ranges[first_windows < window_stops[doc_indices]].tolist()


def _minimizers(data: np.ndarray, reach: int) -> np.ndarray:
    """For each offset, locate the leftmost minimum-hash 8-byte n-gram within ``reach`` of it."""
    ngrams = np.ndarray(len(data) - _HASHED_BYTES + 1, "<u8", data, strides=1)
    offset_mask = np.uint64(2**32 - 1)
    min_keys = (ngrams * GOLDEN_RATIO_64 & ~offset_mask) | np.arange(
        len(ngrams), dtype=np.uint64
    )
    covered = 0
    while covered < reach:
        step = min(covered + 1, reach - covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered = covered + step
    return (min_keys & offset_mask).view(np.int64)


def _split_anchor_windows(
    first: int, last: int, anchor: int, reach: int
) -> list[tuple[int, int, int, int]]:
    """Split an anchor's windows into subranges by distance, each with its own closer anchor."""
    step = reach // _PARTS_PER_SPLIT + 1
    subranges = (
        (max(first, sub_anchor - step + 1), min(last, sub_anchor), sub_anchor, step - 1)
        for sub_anchor in range(anchor, first - 1, -step)
    )
    return [subrange for subrange in subranges if subrange[0] <= subrange[1]]


def _sorted_pieces(
    layout: _PartitionLayout, suffixes: Iterable[tuple[bytes, Suffix]], stride: int
) -> pa.Table:
    """Sort suffixes into one front-coded piece per group of ``stride`` buckets and core length.

    Each piece is assigned to a bucket in its group by content hash, to balance intermediate merges.

    Suffixes with identical text and left context are known duplicates, so only one is sorted.
    Their spans are emitted under a separate negative bucket id, so exact duplicates cannot skew
    a bucket, however many there are.
    """
    by_piece = defaultdict(dict)
    first_occurrences = set()
    duplicate_spans = []
    for core, (text, left_context, location) in suffixes:
        locations = by_piece[layout.bucket_of(core) // stride, len(core)]
        first_location = locations.setdefault((text, left_context), location)
        if first_location is not location:
            first_occurrences.add((first_location, len(left_context), len(text)))
            _add_span(duplicate_spans, location, len(left_context), len(text))
    for extent in sorted(first_occurrences):
        _add_span(duplicate_spans, *extent)

    rows = []
    for (bucket_group, core_bytes), locations in by_piece.items():
        piece = suffix_runs.encode_run(
            sorted((*key, location) for key, location in locations.items())
        )
        bucket = bucket_group * stride + zlib.crc32(piece) % stride
        rows.append({"bucket": bucket, "core_bytes": core_bytes, "piece": piece})
    if duplicate_spans:
        encoded_spans = np.array(duplicate_spans, np.int64).tobytes()
        rows.append(
            {"bucket": -1 - zlib.crc32(encoded_spans) // 2, "piece": encoded_spans}
        )
    return pa.Table.from_pylist(rows, _PIECE_SCHEMA)


def _add_span(spans: list[list[int]], place: Location, left: int, right: int) -> None:
    """Append the span around a location, or merge it into the last span.

    Spans are merged when they overlap or are adjacent, as happens in periodic text.
    """
    *doc_key, offset = place
    start, end = offset - left, offset + right
    if (
        spans
        and spans[-1][:2] == doc_key
        and start <= spans[-1][3]
        and spans[-1][2] <= end
    ):
        spans[-1][2:] = min(start, spans[-1][2]), max(end, spans[-1][3])
    else:
        spans.append([*doc_key, start, end])


def _cluster_spans(
    cluster: list[tuple[int, Suffix]], min_bytes: int
) -> Iterator[tuple[int, ...]]:
    """Yield the duplicate span, if any, around each anchor in a cluster.

    Two anchors that match for ``left`` bytes before and ``right`` bytes after have equal windows
    if the sum is at least ``min_bytes``. LCP intervals are traversed bottom-up, each with its
    members sorted by reversed left context. An anchor's longest match in an interval is then
    adjacent to it, so only neighbours are compared, and small-to-large merging bounds the total
    at O(n log n) comparisons.
    """
    extents = {}

    def merge_intervals(members_a: list, members_b: list, right: int) -> list:
        smaller, larger = sorted((members_a, members_b), key=len)
        for member in smaller:
            pos = bisect.bisect(larger, member)
            if len(member[0]) + right >= min_bytes:
                for neighbour in larger[max(pos - 1, 0) : pos + 1]:
                    left = suffix_runs.common_prefix(member[0], neighbour[0])
                    for index in (
                        (member[1], neighbour[1]) if left + right >= min_bytes else ()
                    ):
                        extent = extents.get(index, (0, 0))
                        extents[index] = max(extent[0], left), max(extent[1], right)
            larger.insert(pos, member)
        return larger

    open_intervals = []
    next_lcps = [*(lcp for lcp, _ in cluster[1:]), 0]
    for index, ((_, (_, left_context, _)), next_lcp) in enumerate(
        zip(cluster, next_lcps)
    ):
        members = [(left_context[::-1], index)]
        while open_intervals and open_intervals[-1][0] >= next_lcp:
            depth, prev_members = open_intervals.pop()
            members = merge_intervals(prev_members, members, depth)
        open_intervals.append((next_lcp, members))

    for index, (left, right) in extents.items():
        _, (_, _, (*doc_key, offset)) = cluster[index]
        yield *doc_key, offset - left, offset + right


def _remove_spans(
    text: bytes, sorted_spans: list[dict], whole_characters: bool
) -> tuple[list[tuple], bytes]:
    """Return the union of the sorted spans and the text with those spans removed."""
    spans = []
    for span in sorted_spans:
        if spans and span["start"] <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], span["end"])
        else:
            spans.append((span["start"], span["end"]))
    if whole_characters:
        aligned = (
            (
                _align_to_char_boundary(text, start, 1),
                _align_to_char_boundary(text, end, -1),
            )
            for start, end in spans
        )
        spans = [(start, end) for start, end in aligned if start < end]
    gaps = itertools.batched([0, *itertools.chain.from_iterable(spans), len(text)], 2)
    return spans, b"".join(text[start:end] for start, end in gaps)


def _align_to_char_boundary(text: bytes, offset: int, direction: int) -> int:
    """Return the nearest UTF-8 character boundary in the given direction."""
    while 0 < offset < len(text) and text[offset] & 0xC0 == 0x80:
        offset += direction
    return offset
