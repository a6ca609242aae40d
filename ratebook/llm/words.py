"""Vectorised word splitting and hashing for batches of texts, without a Python object per word."""

from array import array
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

# Lookup tables that mark which byte values can be part of a word.
NOT_WHITE_SPACE = np.array([byte not in b" \t\n\v\f\r" for byte in range(256)])
LETTER_OR_DIGIT = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])

# The fractional part of the golden ratio, an odd multiplier that mixes bits well.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_MEMO_ENTRIES = 1_000_000
_MAX_CACHED_WORD_LENGTH = 48


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text ``i`` has ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, is_word_byte: np.ndarray = NOT_WHITE_SPACE
    ) -> "Words":
        """Split texts into maximal runs of the bytes allowed by ``is_word_byte``."""
        data, offsets = to_utf8_buffers(texts)
        in_word = np.frombuffer(data.tobytes().translate(is_word_byte.tobytes()), bool)
        is_continuation = np.zeros(len(data) + 1, bool)
        is_continuation[1:-1] = in_word[1:] & in_word[:-1]
        is_continuation[offsets] = False
        starts = np.flatnonzero(in_word & ~is_continuation[:-1])
        ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
        return cls.cut(
            data[in_word],
            sizes_to_offsets(ends - starts),
            np.searchsorted(starts, offsets),
        )

    @classmethod
    def cut(
        cls, data: np.ndarray, word_offsets: np.ndarray, text_offsets: np.ndarray
    ) -> "Words":
        """Slice ``data`` into words at ``word_offsets`` and dictionary-encode them."""
        encoded = to_binary_array(data, word_offsets).dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), text_offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def distinct(self) -> list[bytes]:
        return self.vocabulary.to_numpy(zero_copy_only=False).tolist()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, stable across batches."""
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self.distinct()), np.uint64)[
            self.ids
        ]

    def expand(self, packed_ids: list[bytes]) -> pa.ListArray:
        """Concatenate the ids of each text's words, given packed int32 ids per distinct word."""
        sizes = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // 4
        lookup = to_list_array(
            np.frombuffer(b"".join(packed_ids), np.int32), sizes_to_offsets(sizes)
        )
        ids_per_word = lookup.take(self.ids)
        return to_list_array(
            ids_per_word.values, ids_per_word.offsets.to_numpy()[self.offsets]
        )


class WordCache:
    """A bounded cache for the per-word results of an expensive batch function."""

    def __init__(self, compute: Callable[[list[bytes]], list]):
        self._compute = compute
        self._known = {}

    def __call__(self, words: list[bytes]) -> list:
        results = list(map(self._known.get, words))
        misses = [i for i, result in enumerate(results) if result is None]
        for i, result in zip(misses, self._compute([words[i] for i in misses])):
            results[i] = result
            # No eviction: frequent words appear early, so later words are the least worth caching.
            if (
                len(words[i]) <= _MAX_CACHED_WORD_LENGTH
                and len(self._known) < _MEMO_ENTRIES
            ):
                self._known[words[i]] = result
        return results


class PackedWordCache:
    """Like ``WordCache``, but for bytes results and without a Python object per word.

    Words and results are interleaved in one buffer, indexed by an open-addressing hash table.
    """

    def __init__(self):
        self._data = bytearray()
        self._bounds = array("I", [0])
        self._slots = array("I", [0]) * (2 * _MEMO_ENTRIES)

    def results(
        self, words: list[bytes], compute: Callable[[bytes], bytes]
    ) -> list[bytes]:
        """Return the result for each word. ``compute`` must be the same function in every call."""
        data = self._data
        offsets = self._bounds
        slots = self._slots
        results = []
        n_slots = len(slots)
        for word in words:
            slot = hash(word) % n_slots
            while (idx := slots[slot]) and data[
                offsets[idx - 1] : offsets[idx]
            ] != word:
                slot = (slot + 1) % n_slots
            if idx:
                results.append(data[offsets[idx] : offsets[idx + 1]])
                continue
            results.append(compute(word))
            if (
                len(word) <= _MAX_CACHED_WORD_LENGTH
                and len(offsets) // 2 < _MEMO_ENTRIES
            ):
                slots[slot] = len(offsets)
                for part in (word, results[-1]):
                    data += part
                    offsets.append(len(data))
        return results


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Texts must not be null."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of the values between consecutive offsets."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each segment, returning 0 for empty ones. The segments must cover all of ``values``."""
    non_empty = np.flatnonzero(np.diff(offsets))
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=totals.dtype)
    return totals


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return is_first


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once."""
    order = np.argsort(values)
    duplicate_idx = np.flatnonzero(~is_run_start(values[order]))
    mask = np.zeros(len(values), bool)
    mask[order[duplicate_idx]] = mask[order[duplicate_idx - 1]] = True
    return mask


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function so that each output bit depends on all input bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * GOLDEN_RATIO_64
    return hashes ^ (hashes >> np.uint64(29))


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all word n-grams within each text, with per-text offsets."""
    combined = hashes.copy()
    for shift in range(1, n):
        combined *= GOLDEN_RATIO_64
        combined[:-shift] += hashes[shift:]
    counts = np.maximum(np.diff(offsets) - n + 1, 0)
    return mix_hashes(combined[concat_ranges(offsets[:-1], counts)]), sizes_to_offsets(
        counts
    )
