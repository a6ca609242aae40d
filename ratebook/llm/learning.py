"""Shared training utilities for the quality models: bounded sampling, sparse rows and an optimiser."""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, octet_length, xxhash64

from ratebook.llm.tasks import MEGABYTE, rebatch, text_or_empty
from ratebook.llm.words import is_run_start, offsets_to_segment_ids, segment_sums

HASH_BITS = 18
N_BUCKETS = 1 << HASH_BITS

_ROWS_PER_STEP = 32
_DEFAULT_POSITIVE_PRIOR = 0.9


@dataclass(frozen=True)
class SampleLimits:
    """Upper limits on the labelled rows and text bytes in a training sample.

    Rows are selected in order of their id hash and are never truncated, so the sample is
    deterministic regardless of how the input is partitioned.
    """

    max_rows: int = 6000
    max_bytes: int = 16 * MEGABYTE

    def draw(
        self,
        docs: DataFrame,
        labels: DataFrame,
        id_col: str,
        text_col: str,
        label_col: str,
        extra_cols: Sequence[Column] = (),
    ) -> list[pa.RecordBatch]:
        """Collect a sample as mini-batches of ``text``, ``label`` and ``extra_cols``.

        Labels other than 0 and 1 are ignored, as are null ids and ids with conflicting labels.
        """
        doc_id = col(id_col).cast("long").alias("doc_id")
        texts = docs.select(doc_id, text_or_empty(text_col).alias("text"), *extra_cols)
        valid_labels = (
            labels.filter(col(label_col).isin(0, 1))
            .select(doc_id, col(label_col).cast("int").alias("label"))
            .groupBy("doc_id")
            .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
            .filter("label = highest")
        )
        doc_sizes = texts.groupBy("doc_id").agg(count("*"), F.sum(octet_length("text")))
        candidates = doc_sizes.join(valid_labels, "doc_id").orderBy(
            xxhash64("doc_id"), "doc_id"
        )

        sampled_labels = {}
        rows_left = self.max_rows
        bytes_left = self.max_bytes
        for candidate_id, n_rows, n_bytes, label, _ in candidates.take(self.max_rows):
            if n_rows <= rows_left and n_bytes <= bytes_left:
                sampled_labels[candidate_id] = label
                rows_left = rows_left - n_rows
                bytes_left = bytes_left - n_bytes
        schema = pa.schema([("doc_id", pa.int64()), ("label", pa.float32())])
        label_lookup = docs.sparkSession.createDataFrame(
            pa.table([sampled_labels, sampled_labels.values()], schema)
        )
        sample_df = texts.join(broadcast(label_lookup), "doc_id").withColumn(
            "order", xxhash64("doc_id")
        )
        table = sample_df.toArrow().sort_by(
            [("order", "ascending"), ("text", "ascending")]
        )
        return list(
            rebatch(table.combine_chunks().to_batches(_ROWS_PER_STEP), "text", MEGABYTE)
        )


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix. Row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``features`` and ``values``."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def counting(cls, features: np.ndarray, offsets: np.ndarray) -> "SparseRows":
        """Build a sparse matrix of feature counts per row."""
        keys = np.sort(offsets_to_segment_ids(offsets) << 32 | features)
        run_starts = np.flatnonzero(is_run_start(keys))
        counts = np.diff(run_starts, append=len(keys)).astype(np.float32)
        return cls(
            keys[run_starts].astype(np.int32),
            counts,
            np.searchsorted(run_starts, offsets),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense vector or matrix with one row per feature."""
        return segment_sums(
            (weights[self.features].T * self.values).T, self.offsets, np.float64
        )

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once per stored entry in that row."""
        return np.repeat(row_values, np.diff(self.offsets), axis=0)


class Adagrad:
    """Sparse Adagrad: updates only the active rows of ``weights``, in place, at adaptive rates."""

    def __init__(self, weights: np.ndarray, rate: float, decay: float, damping: float):
        self._weights = weights
        self._rate = rate
        self._decay = decay
        self._squares = np.full_like(weights, damping)

    def step(self, features: np.ndarray, gradients: np.ndarray) -> None:
        """Apply one gradient descent step, summing gradients that belong to the same feature."""
        if not len(features):
            return
        sorted_keys = np.sort(
            features.astype(np.int64) << 32 | np.arange(len(features))
        )
        run_starts = np.flatnonzero(is_run_start(sorted_keys >> 32))
        active_rows = sorted_keys[run_starts] >> 32
        gradient = np.add.reduceat(gradients[sorted_keys & 0xFFFFFFFF], run_starts)
        gradient += self._decay * self._weights[active_rows]
        self._squares[active_rows] += gradient**2
        self._weights[active_rows] -= (
            self._rate * gradient / np.sqrt(self._squares[active_rows])
        )


def hashes_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int32)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def prior_log_odds(batches: Sequence[pa.RecordBatch]) -> float:
    """Return the smoothed log odds of label 1.

    With no labels, the prior favours the positive class so that nothing is rejected.
    """
    n_positive = (
        sum(batch["label"].to_numpy().sum() for batch in batches)
        + _DEFAULT_POSITIVE_PRIOR
    )
    return float(np.log(n_positive / (sum(map(len, batches)) + 1 - n_positive)))


def cycle_examples(examples: Sequence, n_steps: int) -> Iterator:
    """Cycle through the examples for ``n_steps`` steps or one full epoch, whichever is longer."""
    return itertools.islice(itertools.cycle(examples), max(n_steps, len(examples)))
