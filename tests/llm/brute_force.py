"""Brute-force reference implementations of the corpus operators, for small inputs."""

import itertools
import re
from collections import Counter, defaultdict
from fractions import Fraction


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(text))


def windows(words: list[str], size: int) -> list[tuple[str, ...]]:
    """Return all n-grams of ``size`` words. Shorter, non-empty input forms a single n-gram."""
    return [
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    ]


def components(rows: list[tuple], size: int, threshold: str) -> list[tuple]:
    shingle_sets = [
        (doc_id, set(windows(split_on_whitespace(lower(text)), size)))
        for doc_id, text in rows
    ]
    sizes = defaultdict(int)
    neighbours = defaultdict(set)
    min_jaccard = Fraction(threshold)
    for doc_id, shingles in shingle_sets:
        sizes[doc_id] = max(sizes[doc_id], len(shingles))
    for (left_id, left), (right_id, right) in itertools.combinations(shingle_sets, 2):
        if None not in (left_id, right_id) and not left.isdisjoint(right):
            if Fraction(len(left & right), len(left | right)) >= min_jaccard:
                neighbours[left_id].add(right_id)
                neighbours[right_id].add(left_id)
    component_ids = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root
                stack += neighbours[doc_id]
    return [
        (doc_id, size, component_ids.get(doc_id, doc_id))
        for doc_id, size in sizes.items()
    ]


def compute_text_stats(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = windows(words, 5) if len(words) >= 5 else []
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def contamination(rows: list[tuple], items: list[tuple], size: int) -> list[tuple]:
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in windows(split_normalized_words(text), size):
            items_by_ngram[ngram].add(item_id)
    result = []
    lengths = set(map(len, items_by_ngram))
    for doc_id, text in rows:
        words = split_normalized_words(text)
        matched_positions = set()
        matched_items = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := items_by_ngram.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_items |= item_ids
        result.append(
            (doc_id, len(words), len(matched_positions), sorted(matched_items - {None}))
        )
    return result


def find_minimal_spans(
    words: list[str], phrase: tuple[str, ...], slop: int
) -> list[tuple[int, int]]:
    def has_phrase(start: int, end: int) -> bool:
        remaining = iter(words[start:end])
        return all(word in remaining for word in phrase)

    return [
        (start, end)
        for start in range(len(words))
        for end in range(start + 1, min(start + len(phrase) + slop, len(words)) + 1)
        if has_phrase(start, end)
        and not has_phrase(start + 1, end)
        and not has_phrase(start, end - 1)
    ]


def repeats(rows: list[tuple], size: int) -> list[tuple]:
    """Return each document's ID, duplicate spans and the bytes left after removing them."""
    texts = [(text or "").encode() for _, text in rows]
    hash_counts = Counter(
        hash(text[start : start + size])
        for text in texts
        for start in range(len(text) - size + 1)
    )
    result = []
    for (doc_id, _), text in zip(rows, texts):
        mask = bytearray(len(text))
        for start in range(len(text) - size + 1):
            if hash_counts[hash(text[start : start + size])] > 1:
                mask[start : start + size] = b"x" * size
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, mask) if not is_duplicate
        )
        result.append(
            (doc_id, [match.span() for match in re.finditer(b"x+", mask)], deduplicated)
        )
    return result
