"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Based on Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search" (2021).
Similar documents are grouped, and each group's row holds the union of their tokens. A document's
overlap with the union is an upper bound on its overlap with any member, so members are compared
only if that bound meets the threshold.

1. **Prefilter.** Check each document against the coarsest group, the union of all other
   documents. This bound prunes most documents.
2. **Group.** Deduplicate the remaining token sets, range-partition them by min-hash and split them
   into bounded groups, so a near-duplicate cluster of any size is spread across tasks.
3. **Probe.** Index only each document's rarest tokens. Two groups form a candidate pair if they
   share one, early enough on both sides for the remaining tokens to meet the threshold.
4. **Verify.** Compute each candidate group's bound and, if it qualifies, the exact overlaps.
"""

import functools
import itertools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import fields
from fractions import Fraction
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    collect_list,
    expr,
    greatest,
    least,
    struct,
)

from ratebook.llm.components import find_connected_components
from ratebook.llm.jaccard_screen import SET_HASH_COLUMNS, prefilter_documents
from ratebook.llm.tasks import (
    MEGABYTE,
    arrow_schema,
    broadcast_if_small,
    estimate_num_partitions,
    select_id_and_text,
    rows_to_batches,
    rebatch,
)
from ratebook.llm.token_groups import Similarity, TokenGroup, form_groups
from ratebook.operators.skew import join_lookup
from ratebook.sources.scratch import materialize

_GROUP_SCHEMA = (
    "group long, sets struct<union: array<long>, places: array<int>, sizes: array<long>, "
    "doc_ids: array<long>, roots: array<long>>"
)
_ENTRY_SCHEMA = "token long, node long, is_probe boolean, rank long, smallest long, reach long, group long"

_TEXT_BYTES_PER_BATCH = 4 * MEGABYTE
_SHINGLES_PER_TASK = 1 << 24


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_size: int = 512,
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, its component's minimum id.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words is one shingle. A null or blank text has no shingles and matches nothing.
    Two texts match if their similarity is at least the threshold, compared in integer arithmetic
    so that exact ties match. Shingles are represented by 64-bit hashes.

    Rows sharing an id are one document, which matches through any of its texts and reports the
    largest shingle count. A null id matches nothing and has a null component. Other columns are
    ignored, and empty input gives empty output. ``group_size`` affects only work distribution.

    Groups are first compared with two hub groups per token. All group pairs whose candidate members
    are still unconnected are then compared, so no component is missed. A near-duplicate cluster
    takes linear work, even when mixed with texts too far from its centre to match.
    """
    tables = _JoinTables(
        select_id_and_text(docs, id_col, text_col), shingle_words, threshold, group_size
    )
    edge_cols = ["node", "other"]
    intra_group_edges = tables.groups.selectExpr(
        "inline(arrays_zip(sets.doc_ids, sets.roots))"
    )
    group_hubs = tables.entries.selectExpr("group", "explode(hubs) AS hub")
    hub_pairs = materialize(_deduplicate_pairs(group_hubs, "group", "hub"))
    hub_edges = tables.open(hub_pairs, TokenGroup.links_to, edge_cols)
    components = find_connected_components(
        materialize(hub_edges.union(intra_group_edges).filter("node <> other"))
    )

    remaining_pairs = _cross_label_pairs(
        tables.cells_by_component(components)
    ).subtract(hub_pairs)
    remaining_edges = materialize(
        tables.open(remaining_pairs, TokenGroup.links_to, edge_cols)
    )
    if not remaining_edges.isEmpty():
        components = find_connected_components(remaining_edges.union(components))

    nodes = tables.documents.join(tables.copies, "doc_id", "left")
    nodes = nodes.withColumn("node", coalesce("original_id", "doc_id"))
    return join_lookup(nodes, components, ["node"]).selectExpr(
        "doc_id", "n_shingles", "nvl(least, node) AS component_id"
    )


def jaccard_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_size: int = 512,
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct sets, and the duplicates; see ``jaccard_components``.

    Each pair has ``doc_id`` < ``other_id`` and a ``similarity``. Among documents with identical
    sets, only the minimum id is paired; the rest are duplicates with that id as ``original_id``.
    The pair count is quadratic in the number of near-duplicates; ``jaccard_components`` avoids this.
    """
    tables = _JoinTables(
        select_id_and_text(docs, id_col, text_col), shingle_words, threshold, group_size
    )
    cross_group_pairs = _cross_label_pairs(_build_cells(tables.entries, label="group"))
    self_pairs = tables.groups.filter("size(sets.sizes) > 1").select("group", "group")
    columns = ["one", "other", "n_common", "n_either"]
    matches = (
        tables.open(cross_group_pairs.union(self_pairs), TokenGroup.pairs_with, columns)
        .filter("one <> other")
        .groupBy(
            expr("least(one, other) AS doc_id"),
            expr("greatest(one, other) AS other_id"),
        )
        .agg(expr("max(n_common / n_either) AS similarity"))
    )
    return matches, tables.copies


class _JoinTables:
    """Intermediate tables of the join: ``documents``, ``copies``, ``groups`` and index ``entries``."""

    def __init__(
        self, texts: DataFrame, shingle_words: int, threshold: float, group_size: int
    ):
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        self._similarity = Similarity(
            shingle_words, Fraction(threshold).limit_denominator(10_000)
        )
        self.documents = materialize(prefilter_documents(texts, self._similarity))
        candidates = self.documents.filter("may_link")
        canonical_ids = materialize(
            candidates.groupBy(SET_HASH_COLUMNS).agg(F.min("doc_id").alias("doc_id"))
        )
        self.copies = (
            join_lookup(
                candidates,
                canonical_ids.toDF(*SET_HASH_COLUMNS, "original_id"),
                SET_HASH_COLUMNS,
            )
            .filter("doc_id <> original_id")
            .select("doc_id", "original_id")
        )
        canonical_texts = texts.join(broadcast_if_small(canonical_ids), "doc_id")
        n_shingles = candidates.agg(F.sum("n_shingles")).first()[0] or 0
        n_partitions = estimate_num_partitions(
            texts.sparkSession, n_shingles, _SHINGLES_PER_TASK
        )
        self.groups = materialize(
            _build_groups(canonical_texts, self._similarity, group_size, n_partitions)
        )
        self.entries = materialize(
            _find_candidate_entries(self.groups, self._similarity)
        )

    def cells_by_component(self, components: DataFrame) -> DataFrame:
        """Build the matrix cells, giving those entirely within one component the same ``label``.

        A cell's label depends only on the members that contribute to it, so an unmatched member
        does not affect the labels of its group's other cells.
        """
        joined = join_lookup(self.entries, components, ["node"])
        label = "IF(min(least) = max(least), array(0L, min(least)), array(1L, group))"
        return _build_cells(
            joined.withColumn("least", coalesce("least", "node")), label
        )

    def open(
        self, pairs: DataFrame, compare: Callable, columns: list[str]
    ) -> DataFrame:
        """Apply ``compare`` to each group pair. Only the smaller group is shuffled once per pair."""
        similarity = self._similarity

        def compare_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                group_pairs = zip(
                    _iter_token_groups(batch["lighter_sets"]),
                    _iter_token_groups(batch["heavier_sets"]),
                )
                for chunk in itertools.batched(group_pairs, 16):
                    matches = np.hstack(
                        [compare(left, right, similarity) for left, right in chunk]
                    )
                    yield pa.record_batch(list(matches), columns)

        def join_group_sets(df: DataFrame, side: str) -> DataFrame:
            return join_lookup(
                df, self.groups.toDF(side, f"{side}_sets"), [side], "inner"
            )

        pairs_with_sets = functools.reduce(
            join_group_sets, ["lighter", "heavier"], pairs
        )
        return pairs_with_sets.mapInArrow(
            compare_batches, ", ".join(f"{name} long" for name in columns)
        )


def _build_groups(
    texts: DataFrame, similarity: Similarity, group_size: int, n_partitions: int
) -> DataFrame:
    """Group similar texts using their ``SET_HASH_COLUMNS``. Group ids increase with size class."""
    schema = arrow_schema(_GROUP_SCHEMA)

    def iter_keyed_sets(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, tuple]]:
        for batch in rebatch(batches, "text", _TEXT_BYTES_PER_BATCH):
            tokens, offsets = similarity.token_sets(batch["text"])
            token_sets = zip(
                batch["doc_id"].to_pylist(), np.split(tokens, offsets[1:-1])
            )
            yield from (
                row
                for row in zip(batch["min_hash"].to_pylist(), token_sets)
                if len(row[1][1])
            )

    def iter_group_rows(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[dict, int]]:
        id_counter = itertools.count(TaskContext.get().partitionId() << 32)
        for _, bucket in itertools.groupby(iter_keyed_sets(batches), itemgetter(0)):
            for group in form_groups(
                map(itemgetter(1), bucket), similarity, group_size
            ):
                group_id = len(group.places).bit_length() << 56 | next(id_counter)
                yield {"group": group_id, "sets": vars(group)}, 3 * group.places.nbytes

    return (
        texts.repartitionByRange(n_partitions, *SET_HASH_COLUMNS)
        .sortWithinPartitions(*SET_HASH_COLUMNS)
        .mapInArrow(
            lambda batches: rows_to_batches(iter_group_rows(batches), schema),
            _GROUP_SCHEMA,
        )
    )


def _find_candidate_entries(groups: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the index entries that could match a probe of their token, with that token's ``hubs``.

    One hub is the largest group. The other contains the member with the fewest rarer tokens,
    which in a cluster of edited copies is the least edited one.
    """

    def iter_search_plans(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        groups = _iter_token_groups(batch["sets"])
        token_counts = _iter_list_rows(batch["tokens"], batch["counts"])
        for group_id, group, (tokens, counts) in zip(
            batch["group"].to_pylist(), groups, token_counts
        ):
            n_groups = np.ones(len(group.union), np.int64)
            n_groups[np.searchsorted(group.union, tokens)] = counts
            if plan := group.search_plan(n_groups, similarity):
                yield pa.record_batch(
                    plan | {"group": np.full(len(plan["token"]), group_id)}
                )

    def plan_searches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.concat_batches(plans)
            for batch in batches
            if (plans := list(iter_search_plans(batch)))
        )

    group_tokens = groups.selectExpr("group", "explode(sets.union) AS token")
    frequencies = group_tokens.groupBy("token").count().filter("count > 1")
    shared_tokens = join_lookup(group_tokens, frequencies, ["token"], "inner").groupBy(
        "group"
    )
    shared_tokens = shared_tokens.agg(
        collect_list(struct("token", "count")).alias("shared")
    )
    shared_tokens = shared_tokens.selectExpr(
        "group", "shared.token AS tokens", "shared.count AS counts"
    )
    entries = materialize(
        groups.join(shared_tokens, "group").mapInArrow(plan_searches, _ENTRY_SCHEMA)
    )
    token_stats = entries.groupBy("token").agg(
        expr(
            "array_distinct(array(max(group), max_by(group, (-rank, group)))) AS hubs"
        ),
        expr("min(smallest) FILTER (WHERE is_probe) AS smallest_probe"),
        expr("max(reach) FILTER (WHERE is_probe) AS probe_reach"),
        expr("bool_or(is_probe) AND min(group) < max(group) AS is_probed"),
    )
    size_filter = "smallest_probe <= reach AND smallest <= probe_reach"
    candidates = join_lookup(
        entries, token_stats.filter("is_probed"), ["token"], "inner", size_filter
    )
    return candidates.select(*entries.drop("rank").columns, "hubs")


def _build_cells(entries: DataFrame, label: str) -> DataFrame:
    """Materialize one cell of probe entries and one of non-probe entries per token and group."""
    by_cell = entries.groupBy("token", "group", "is_probe")
    return materialize(
        by_cell.agg(*_size_bound_aggregates(), expr(label).alias("label"))
    )


def _cross_label_pairs(cells: DataFrame) -> DataFrame:
    """Return group pairs whose probe and target cells have different labels and pass the size filter.

    Labels are joined before groups, so pairs within a label are never generated.
    """

    def build_join_side(df: DataFrame, side: str) -> DataFrame:
        payload = struct(*df.drop("token", "label").columns).alias(side)
        return df.select("token", F.col("label").alias(f"{side}_label"), payload)

    def aggregate_by_label(df: DataFrame) -> DataFrame:
        all_probes = bool_and("is_probe").alias("is_probe")
        return df.groupBy("token", "label").agg(*_size_bound_aggregates(), all_probes)

    probes = cells.filter("is_probe")
    # Probe-to-probe matches are symmetric, so keep only one direction.
    is_candidate = (
        "query.smallest <= target.reach AND target.smallest <= query.reach AND "
        "IF(target.is_probe, query_label < target_label, query_label <> target_label)"
    )
    pairs = (
        build_join_side(aggregate_by_label(probes), "query")
        .join(build_join_side(aggregate_by_label(cells), "target"), "token")
        .filter(is_candidate)
        .drop("query")
        .join(build_join_side(probes, "query"), ["token", "query_label"])
        .filter(is_candidate)
        .drop("target")
        .join(build_join_side(cells, "target"), ["token", "target_label"])
        .filter(is_candidate)
    )
    return _deduplicate_pairs(pairs, "query.group", "target.group")


def _size_bound_aggregates() -> list[Column]:
    return [F.min("smallest").alias("smallest"), F.max("reach").alias("reach")]


def _deduplicate_pairs(pairs: DataFrame, left: str, right: str) -> DataFrame:
    smaller = least(left, right).alias("lighter")
    larger = greatest(left, right).alias("heavier")
    return pairs.select(smaller, larger).filter("lighter < heavier").distinct()


def _iter_token_groups(sets: pa.StructArray) -> Iterator[TokenGroup]:
    columns = (sets.field(field.name) for field in fields(TokenGroup))
    return itertools.starmap(TokenGroup, _iter_list_rows(*columns))


def _iter_list_rows(*columns: pa.ListArray) -> Iterator[tuple[np.ndarray, ...]]:
    """Iterate over the rows of Arrow list columns as zero-copy NumPy views."""
    offsets = (column.offsets.to_numpy() for column in columns)
    return zip(
        *(
            np.split(col.values.to_numpy(), bounds)[1:-1]
            for col, bounds in zip(columns, offsets)
        )
    )
