"""Front coding of sorted suffix runs for the shuffle, and k-way merging afterwards.

This is the string merge sort of Bingmann, Sanders and Schimek, "Communication-Efficient String
Sorting" (2020). The length of each suffix's longest common prefix (LCP) with its predecessor is
computed once, then reused to compress the run, speed up the merge, and produce the LCP array.
"""

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import zstandard

# A Location is (document id, document checksum, byte offset in the document).
# A Suffix is (text truncated to the relevant length, left context, start location).
Location = tuple[int, int, int]
Suffix = tuple[bytes, bytes, Location]

_EXHAUSTED = -1
_INITIAL_COMPARE_BYTES = 16


def common_prefix(ours: bytes, theirs: bytes, known: int = 0) -> int:
    """Return the common prefix length, assuming the first ``known`` bytes already match."""
    size = min(len(ours), len(theirs))
    for stop in (min(known + _INITIAL_COMPARE_BYTES, size), size):
        chunk_a = ours[known:stop]
        chunk_b = theirs[known:stop]
        if chunk_a != chunk_b:
            diff_bits = int.from_bytes(chunk_a) ^ int.from_bytes(chunk_b)
            return stop - (diff_bits.bit_length() + 7) // 8
        known = stop
    return size


def encode_run(suffixes: Sequence[Suffix]) -> bytes:
    """Front-code and compress sorted suffixes, omitting each prefix shared with the previous one."""
    headers, chunks, previous = [], [], b""
    for text, left_context, location in suffixes:
        lcp = common_prefix(previous, text)
        headers.append((lcp, len(left_context), len(text) - lcp, *location))
        chunks += left_context, text[lcp:]
        previous = text
    columns = np.array(headers, "<i8").T.tobytes()
    return zstandard.compress(
        b"".join([len(headers).to_bytes(8, "little"), columns, *chunks])
    )


def decode_run(run: bytes) -> Iterator[tuple[int, Suffix]]:
    """Yield the (LCP, suffix) pairs of an encoded run."""
    data = zstandard.decompress(run)
    columns = np.frombuffer(
        data, "<i8", 6 * int.from_bytes(data[:8], "little"), 8
    ).reshape(6, -1)
    offset, text = 8 + columns.nbytes, b""
    for lcp, context_len, tail_len, *location in zip(*columns.tolist()):
        start = offset + context_len
        offset = offset + context_len + tail_len
        text = text[:lcp] + data[start:offset]
        yield lcp, (text, data[start - context_len : start], tuple(location))


def merge_runs(
    runs: Sequence[Iterator[tuple[int, Suffix]]],
) -> Iterator[tuple[int, Suffix]]:
    """Merge runs with an LCP-aware loser tree, yielding (LCP, suffix) pairs in sorted order.

    Each node tracks the run that lost there and that run's LCP with the winning suffix. On the
    last winner's path to the root, all these LCPs are therefore relative to the same suffix, so
    the candidate with the longer LCP sorts first and no byte comparison is needed. Bytes are
    compared only when the LCPs are equal, starting after the common prefix.
    """
    n_runs, sentinel = len(runs), (_EXHAUSTED, None)
    lcps, heads = map(list, zip(*(next(run, sentinel) for run in runs)))
    losers: list[int | None] = [None] * n_runs

    def sift_up(candidate: int) -> int:
        node = (candidate + n_runs) // 2
        while node:
            opponent = losers[node]
            if opponent is None:
                losers[node] = candidate
                break
            candidate_lcp = lcps[candidate]
            if lcps[opponent] > candidate_lcp:
                losers[node], candidate = candidate, opponent
            elif lcps[opponent] == candidate_lcp != _EXHAUSTED:
                candidate_text = heads[candidate][0]
                opponent_text = heads[opponent][0]
                lcp = common_prefix(candidate_text, opponent_text, candidate_lcp)
                if opponent_text[lcp : lcp + 1] < candidate_text[lcp : lcp + 1]:
                    losers[node], candidate = candidate, opponent
                lcps[losers[node]] = lcp
            node //= 2
        return candidate

    # Each insertion stops at the first empty node, so only the last one returns the overall winner.
    *_, winner = map(sift_up, range(n_runs))
    while lcps[winner] != _EXHAUSTED:
        yield lcps[winner], heads[winner]
        lcps[winner], heads[winner] = next(runs[winner], sentinel)
        winner = sift_up(winner)


def cluster_by_lcp(
    merged: Iterator[tuple[int, Suffix]], min_lcp: int
) -> Iterator[list[tuple[int, Suffix]]]:
    """Yield groups of two or more adjacent suffixes with an LCP of at least ``min_lcp`` bytes."""
    cluster = []
    for entry in itertools.chain(merged, [(_EXHAUSTED, None)]):
        if entry[0] < min_lcp:
            if len(cluster) > 1:
                yield cluster
            cluster = []
        cluster.append(entry)
