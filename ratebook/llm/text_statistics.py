"""Per-text structural statistics for the quality operators, computed in batches."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratebook.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    is_run_start,
    is_duplicated,
    hash_ngrams,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    to_utf8_buffers,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

# Byte values counted by each statistic. UTF-8 continuation bytes (0x80 to 0xBF) are excluded.
_BYTE_CLASSES = {
    "word_chars": [*range(0x80), *range(0xC0, 0x100)],
    "n_symbols": list(SYMBOLS),
    "n_capitals": range(ord("A"), ord("Z") + 1),
    "n_digits": range(ord("0"), ord("9") + 1),
    "n_stops": list(b".,;:"),
    "n_exclamations": list(b"!?"),
}


def text_statistics(
    texts: pa.Array, words: Words, hashes: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute counts for each text from its whitespace-separated ``words`` and their ``hashes``.

    Returns the character class counts within words, plus ``n_words``; ``n_lines`` (non-blank
    lines); ``n_dup_lines`` (non-blank lines equal to an earlier line); ``n_repeat_words`` (words
    in an n-gram of ``REPEAT_WINDOW`` words that occurs more than once in the text); and
    ``n_echoes`` (words equal to the previous word).
    """
    vocab_bytes, vocab_offsets = to_utf8_buffers(words.vocabulary)
    counts = {"n_words": words.counts}
    for name, byte_values in _BYTE_CLASSES.items():
        per_word = segment_sums(
            np.isin(np.arange(256), byte_values)[vocab_bytes], vocab_offsets, np.int32
        )
        counts[name] = segment_sums(per_word[words.ids], words.offsets, np.int64)
    counts["n_lines"], counts["n_dup_lines"] = _count_lines(texts)
    counts["n_repeat_words"] = _count_repeated_words(hashes, words.offsets)
    counts["n_echoes"] = segment_sums(
        equals_previous_word(words), words.offsets, np.int64
    )
    return counts


def equals_previous_word(words: Words) -> np.ndarray:
    """Return a mask of the words that equal the previous word in the same text."""
    return ~(
        is_run_start(words.ids) | is_run_start(offsets_to_segment_ids(words.offsets))
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    has_word = pc.not_equal(pc.ascii_ltrim_whitespace(lines), "")
    text_indices = (
        pc.list_parent_indices(lines_by_text)
        .filter(has_word)
        .to_numpy()
        .astype(np.int64)
    )
    keys = np.sort(
        text_indices << 32
        | lines.filter(has_word).dictionary_encode().indices.to_numpy()
    )
    dup_text_indices = keys[~is_run_start(keys)] >> 32
    return np.bincount(text_indices, minlength=len(texts)), np.bincount(
        dup_text_indices, minlength=len(texts)
    )


def _count_repeated_words(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    ngram_hashes, ngram_offsets = hash_ngrams(hashes, offsets, REPEAT_WINDOW)
    salted_hashes = (
        ngram_hashes
        + offsets_to_segment_ids(ngram_offsets).astype(np.uint64) * GOLDEN_RATIO_64
    )
    starts = concat_ranges(offsets[:-1], np.diff(ngram_offsets))[
        is_duplicated(salted_hashes)
    ]
    is_repeated = np.zeros(len(hashes), bool)
    for shift in range(REPEAT_WINDOW):
        is_repeated[starts + shift] = True
    return np.diff(sizes_to_offsets(is_repeated)[offsets])
