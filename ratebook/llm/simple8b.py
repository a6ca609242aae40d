"""Vectorized Simple-8b encoding of unsigned integers (Anh and Moffat, 2010).

The top four bits of each 64-bit word select how many values are packed into the other sixty. No
word crosses a block boundary, so blocks are packed independently and any range of them can be
unpacked on its own. A value too wide for a word is escaped: its word stores the escape bit and
the value's index in an escape table.
"""

from dataclasses import dataclass

import numpy as np

from ratebook.llm.words import sizes_to_offsets

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

BLOCK_SIZE = 960
_SELECTOR_SHIFT = np.uint64(60)
_ESCAPE_MARK = np.uint64(1 << 59)
_TOO_WIDE = 255


@dataclass(frozen=True)
class PackedValues:
    """Encoded values. Block ``b`` starts at value ``b * BLOCK_SIZE``, word ``block_offsets[b]``."""

    words: np.ndarray
    block_offsets: np.ndarray
    escapes: np.ndarray

    def unpack(self, start: int, stop: int) -> np.ndarray:
        """Return the values in ``[start, stop)``, decoding only the blocks that contain them."""
        start_block = start // BLOCK_SIZE
        stop_block = -(-stop // BLOCK_SIZE)
        values = _unpack_words(
            self.words[self.block_offsets[start_block] : self.block_offsets[stop_block]]
        )
        if len(self.escapes):
            is_escaped = values >= _ESCAPE_MARK
            values[is_escaped] = self.escapes[values[is_escaped] - _ESCAPE_MARK]
        return values[
            start - start_block * BLOCK_SIZE : stop - start_block * BLOCK_SIZE
        ]


def pack(values: np.ndarray) -> PackedValues:
    """Encode values greedily, packing as many as fit into each word."""
    values = values.astype(np.uint64)
    escape_indices = np.flatnonzero(values >= _ESCAPE_MARK)
    escapes = values[escape_indices]
    values[escape_indices] = _ESCAPE_MARK + np.arange(
        len(escape_indices), dtype=np.uint64
    )

    candidate_selectors = _densest_selectors(values)
    starts = _word_starts(candidate_selectors, len(values))
    selectors = candidate_selectors[starts]
    words = selectors.astype(np.uint64) << _SELECTOR_SHIFT
    for word_indices, count, width in _group_by_selector(selectors):
        value_offsets = starts[word_indices]
        payload = np.uint64(0)
        for slot in range(count):
            payload = payload | values[value_offsets + slot] << np.uint64(slot * width)
        words[word_indices] |= payload
    block_starts = np.arange(0, len(values) + BLOCK_SIZE, BLOCK_SIZE)
    return PackedValues(words, np.searchsorted(starts, block_starts), escapes)


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return the densest valid selector for a word starting at each value."""
    max_widths = np.full(
        -(-len(values) // BLOCK_SIZE) * BLOCK_SIZE, _TOO_WIDE, np.uint8
    )
    max_widths[: len(values)] = np.frexp(values.view(np.int64))[1]
    max_widths = max_widths.reshape(-1, BLOCK_SIZE)
    selectors = np.full(max_widths.shape, len(COUNTS) - 1, np.uint8)
    # If a selector fits, so do all sparser ones. ``max_widths`` is a rolling maximum whose window
    # grows to each selector's count in turn.
    for selector in reversed(range(len(COUNTS) - 1)):
        step = COUNTS[selector] - COUNTS[selector + 1]
        max_widths = np.maximum(max_widths[:, :-step], max_widths[:, step:])
        fits = max_widths <= int(WIDTHS[selector])
        if not fits.any():
            break
        selectors[:, : fits.shape[1]] -= fits
    return selectors.ravel()


def _word_starts(selectors: np.ndarray, n_values: int) -> np.ndarray:
    """Return the index of each word's first value, vectorized across blocks."""
    is_start = np.zeros(n_values, bool)
    positions = np.arange(0, n_values, BLOCK_SIZE)
    block_ends = np.minimum(positions + BLOCK_SIZE, n_values)
    while len(positions):
        is_start[positions] = True
        positions += COUNTS[selectors[positions]]
        is_active = positions < block_ends
        if not is_active.all():
            positions = positions[is_active]
            block_ends = block_ends[is_active]
    return np.flatnonzero(is_start)


def _unpack_words(words: np.ndarray) -> np.ndarray:
    selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
    starts = sizes_to_offsets(COUNTS[selectors])
    values = np.zeros(starts[-1], np.uint64)
    for word_indices, count, width in _group_by_selector(selectors):
        value_offsets = starts[word_indices]
        payload = words[word_indices]
        for slot in range(count):
            values[value_offsets + slot] = payload >> np.uint64(
                slot * width
            ) & np.uint64(2**width - 1)
    return values


def _group_by_selector(selectors: np.ndarray) -> list[tuple[np.ndarray, int, int]]:
    """Return (word indices, count, bit width) for each selector in use that has a payload."""
    return [
        (
            np.flatnonzero(selectors == selector),
            int(COUNTS[selector]),
            int(WIDTHS[selector]),
        )
        for selector in np.flatnonzero(np.bincount(selectors))
        if WIDTHS[selector]
    ]
