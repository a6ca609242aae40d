"""Task-level operations of the Jaccard join on shingle sets and bounded groups of sets."""

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratebook.llm.components import find_min_reachable_nodes
from ratebook.llm.words import (
    Words,
    is_run_start,
    hash_ngrams,
    sizes_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
)

_MAX_TOKENS_PER_GROUP = 1 << 18
_COLUMNS_PER_BATCH = 1 << 13


@dataclass(frozen=True)
class Similarity:
    """Match criterion: the Jaccard similarity of two word shingle sets is at least a threshold."""

    shingle_words: int
    threshold: Fraction

    def token_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, with per-text offsets."""
        words = Words.split(pc.ascii_lower(texts))
        padding = np.where(
            words.counts > 0, np.maximum(self.shingle_words - words.counts, 0), 0
        )
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
        tokens, offsets = hash_ngrams(
            padded, sizes_to_offsets(words.counts + padding), self.shingle_words
        )
        tokens = tokens.view(np.int64)
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            tokens[start:stop].sort()
        is_first = is_run_start(tokens)
        is_first[offsets[offsets < len(tokens)]] = True
        return tokens[is_first], sizes_to_offsets(is_first)[offsets]

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of tokens a set of each size must share with any match."""
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def largest_partner(self, sizes: np.ndarray, overlaps: np.ndarray) -> np.ndarray:
        """Return the maximum size of a matching set, given each set's size and overlap."""
        if not self.threshold:
            return np.full(len(sizes), np.iinfo(np.int64).max)
        return (
            overlaps * self.threshold.denominator // self.threshold.numerator
            + overlaps
            - sizes
        )

    def holds(
        self, overlaps: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        union_sizes = left_sizes[:, None] + right_sizes - overlaps
        return (
            overlaps * self.threshold.denominator
            >= union_sizes * self.threshold.numerator
        )


@dataclass(frozen=True)
class TokenGroup:
    """A bounded group of similar sets, whose token ``union`` is one row of the group-token matrix.

    ``places`` concatenates the members' tokens as indices into the union, and ``sizes`` holds each
    member's token count. ``roots`` holds the connected component root of each of the ``doc_ids``.
    """

    union: np.ndarray
    places: np.ndarray
    sizes: np.ndarray
    doc_ids: np.ndarray
    roots: np.ndarray

    @classmethod
    def of(
        cls, members: list[tuple[int, np.ndarray]], similarity: Similarity
    ) -> "TokenGroup":
        """Build a group from documents' token sets and compute its connected components."""
        doc_ids, token_sets = zip(*members)
        doc_ids = np.array(doc_ids)
        sizes = np.array([len(tokens) for tokens in token_sets])
        if len(members) == 1:
            return cls(
                token_sets[0],
                np.arange(sizes[0], dtype=np.int32),
                sizes,
                doc_ids,
                doc_ids,
            )
        tokens = np.concatenate(token_sets)
        union, token_idx, counts = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        group = cls(union, token_idx.astype(np.int32), sizes, doc_ids, doc_ids)
        *edges, _ = group._linked_members(counts > 1, group, counts > 1, similarity)
        return replace(
            group, roots=doc_ids[find_min_reachable_nodes(len(members), *edges)]
        )

    def links_to(self, other: "TokenGroup", similarity: Similarity) -> np.ndarray:
        """Return edges between roots, at most one per member, that connect all matching pairs."""
        left_idx, right_idx, _ = self._open(other, similarity)
        roots, root_idx = np.unique(
            np.concatenate([self.roots, other.roots]), return_inverse=True
        )
        edges = root_idx[left_idx], root_idx[len(self.roots) + right_idx]
        min_roots = roots[find_min_reachable_nodes(len(roots), *edges)]
        return np.stack([roots, min_roots])[:, roots != min_roots]

    def pairs_with(self, other: "TokenGroup", similarity: Similarity) -> np.ndarray:
        """Return both document ids, the intersection size and the union size of every match."""
        left_idx, right_idx, overlaps = self._open(other, similarity)
        union_sizes = self.sizes[left_idx] + other.sizes[right_idx] - overlaps
        return np.stack(
            [self.doc_ids[left_idx], other.doc_ids[right_idx], overlaps, union_sizes]
        )

    def search_plan(
        self, n_groups: np.ndarray, similarity: Similarity
    ) -> dict[str, np.ndarray]:
        """Build this group's prefix filter entries, given the number of groups with each token.

        All groups order tokens the same way, rarest first. Two sets share nothing before their
        first common token, so its ``rank`` in each set gives an upper bound, ``reach``, on the
        size of the other. ``is_probe`` is true if that bound allows a match of equal or greater
        size, which must hold for one set in every matching pair. Members with the same root
        (``node``) are merged into one entry that keeps their loosest bounds.
        """
        offsets = sizes_to_offsets(self.sizes)
        member_idx = offsets_to_segment_ids(offsets)
        frequencies = n_groups[self.places]
        min_overlaps = similarity.least_overlap(self.sizes)
        if not (segment_sums(frequencies > 1, offsets, np.int64) >= min_overlaps).any():
            return {}
        token_idx = self.places[np.lexsort((frequencies, member_idx))].astype(np.int64)
        sizes = self.sizes[member_idx]
        ranks = np.arange(len(member_idx)) - offsets[member_idx]
        max_sizes = similarity.largest_partner(sizes, sizes - ranks)
        is_probe = max_sizes >= sizes
        _, root_idx = np.unique(self.roots, return_inverse=True)
        entry_keys = (token_idx * len(self.roots) + root_idx[member_idx]) * 2 + is_probe

        prefix_idx = np.flatnonzero(
            (n_groups[token_idx] > 1) & (max_sizes >= min_overlaps[member_idx])
        )
        prefix_idx = prefix_idx[np.argsort(entry_keys[prefix_idx])]
        run_starts = np.flatnonzero(is_run_start(entry_keys[prefix_idx]))
        first_idx = prefix_idx[run_starts]
        return {
            "token": self.union[token_idx[first_idx]],
            "node": self.roots[member_idx[first_idx]],
            "is_probe": is_probe[first_idx],
            "rank": np.minimum.reduceat(ranks[prefix_idx], run_starts),
            "smallest": np.minimum.reduceat(sizes[prefix_idx], run_starts),
            "reach": np.maximum.reduceat(max_sizes[prefix_idx], run_starts),
        }

    def _open(
        self, other: "TokenGroup", similarity: Similarity
    ) -> tuple[np.ndarray, ...]:
        positions = np.searchsorted(other.union, self.union).clip(
            max=len(other.union) - 1
        )
        left_mask = other.union[positions] == self.union
        right_mask = np.zeros(len(other.union), bool)
        right_mask[positions[left_mask]] = True
        return self._linked_members(left_mask, other, right_mask, similarity)

    def _linked_members(
        self,
        left_mask: np.ndarray,
        other: "TokenGroup",
        right_mask: np.ndarray,
        similarity: Similarity,
    ) -> tuple[np.ndarray, ...]:
        """Return matching member pairs and their overlaps, given each union's shared-token mask."""
        queries, query_coords = self._qualifying(left_mask, similarity)
        if not len(queries):
            return queries, queries, queries
        targets, target_coords = other._qualifying(right_mask, similarity)
        overlaps = np.zeros((len(queries), len(targets)), np.int64)
        n_columns = int(left_mask.sum())
        for start in range(0, n_columns, _COLUMNS_PER_BATCH):
            columns = range(start, min(start + _COLUMNS_PER_BATCH, n_columns))
            left = _incidence_matrix(len(queries), columns, *query_coords)
            overlaps += (
                left @ _incidence_matrix(len(targets), columns, *target_coords).T
            ).astype(np.int64)
        is_match = similarity.holds(overlaps, self.sizes[queries], other.sizes[targets])
        left_idx, right_idx = is_match.nonzero()
        return queries[left_idx], targets[right_idx], overlaps[left_idx, right_idx]

    def _qualifying(
        self, shared_mask: np.ndarray, similarity: Similarity
    ) -> tuple[np.ndarray, tuple]:
        """Return the candidate members, which share enough tokens with the other group's union.

        That overlap is an upper bound on the overlap with any single member. Also returns the
        (row, column) coordinates of their shared tokens, reindexed over only the candidates and
        the shared tokens.
        """
        offsets = sizes_to_offsets(self.sizes)
        is_shared = shared_mask[self.places]
        is_candidate = segment_sums(
            is_shared, offsets, np.int64
        ) >= similarity.least_overlap(self.sizes)
        member_idx = offsets_to_segment_ids(offsets)
        mask = is_shared & is_candidate[member_idx]
        rows = sizes_to_offsets(is_candidate)[member_idx[mask]]
        columns = sizes_to_offsets(shared_mask)[self.places[mask]]
        return np.flatnonzero(is_candidate), (rows, columns)


def form_groups(
    token_sets: Iterable[tuple[int, np.ndarray]],
    similarity: Similarity,
    max_members: int,
) -> Iterator[TokenGroup]:
    """Split a stream of similar documents' token sets into bounded groups.

    If one connected component holds most of a full group, the other members are deferred to the
    next group, so that a large cluster produces groups with a single component.
    """
    members, n_tokens = [], 0
    for doc_id, tokens in token_sets:
        members.append((doc_id, tokens.copy()))
        n_tokens += len(tokens)
        if len(members) < max_members and n_tokens < _MAX_TOKENS_PER_GROUP:
            continue
        group, deferred = TokenGroup.of(members, similarity), []
        # If a majority of members share a root, it is also the median root.
        in_component = group.roots == np.sort(group.roots)[len(members) // 2]
        if len(members) / 2 < in_component.sum() < len(members):
            deferred = list(itertools.compress(members, ~in_component))
            group = TokenGroup.of(
                list(itertools.compress(members, in_component)), similarity
            )
        yield group
        members = deferred
        n_tokens = sum(len(tokens) for _, tokens in deferred)
    if members:
        yield TokenGroup.of(members, similarity)


def _incidence_matrix(
    n_rows: int, column_range: range, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    matrix = np.zeros((n_rows, len(column_range)), np.float32)
    in_range = (column_range.start <= columns) & (columns < column_range.stop)
    matrix[rows[in_range], columns[in_range] - column_range.start] = 1
    return matrix
