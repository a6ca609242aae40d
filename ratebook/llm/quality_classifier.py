"""A factorisation machine (Rendle, 2010) for scoring document quality.

The features are hashed words, structural text statistics and hashed metadata. Each has a weight
and a low-dimensional vector of latent factors, and each pair of features interacts through the dot
product of their factors. All pairwise interactions are computed in one pass, since::

    Σ_{i<j} <v_i, v_j> x_i x_j  =  ½ Σ_f [ (Σ_i v_if x_i)² − Σ_i (v_if x_i)² ]
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, xxhash64

from ratebook.llm import learning
from ratebook.llm.learning import (
    N_BUCKETS,
    Adagrad,
    SampleLimits,
    SparseRows,
    hashes_to_buckets,
    sigmoid,
)
from ratebook.llm.tasks import MEGABYTE, WorkerCache, add_columns, text_or_empty
from ratebook.llm.text_statistics import text_statistics
from ratebook.llm.words import Words, segment_sums

_N_STEPS = 400
_N_STATISTICS = 12
_N_METADATA_BUCKETS = 1 << 12
_N_FEATURES = N_BUCKETS + _N_STATISTICS + _N_METADATA_BUCKETS


@dataclass(frozen=True)
class FactorisationMachine:
    """A fitted model, including the ``metadata`` SQL expressions used in training."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...] = ()

    def margins(self, rows: SparseRows) -> np.ndarray:
        return self.forward(rows)[0]

    def forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the margins, the factors scaled by each entry's value, and their per-row sums."""
        scaled_factors = self.factors[rows.features] * rows.values[:, None]
        factor_sums = segment_sums(scaled_factors, rows.offsets)
        sum_squares = segment_sums(
            np.einsum("ij,ij->i", scaled_factors, scaled_factors),
            rows.offsets,
            np.float64,
        )
        interactions = 0.5 * (
            np.square(factor_sums, dtype=np.float64).sum(axis=1) - sum_squares
        )
        return (
            self.bias + rows.times(self.weights) + interactions,
            scaled_factors,
            factor_sums,
        )


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    rank: int = 8,
    sample: SampleLimits = SampleLimits(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> FactorisationMachine:
    """Fit the model with logistic loss on a bounded ``sample`` of the labelled rows.

    ``metadata`` lists SQL expressions over the document columns. Each is a categorical feature,
    with null as its own category. The id is used only as the join key for labels. With no usable
    labels, the model scores every document near 0.9.
    """
    extra_cols = [_hash_metadata(metadata).alias("categories")]
    batches = sample.draw(docs, labels, id_col, text_col, label_col, extra_cols)
    factors = (
        np.random.default_rng(0).normal(0, 0.01, (_N_FEATURES, rank)).astype(np.float32)
    )
    weights = np.zeros(_N_FEATURES, np.float32)
    model = FactorisationMachine(
        learning.prior_log_odds(batches), weights, factors, tuple(metadata)
    )

    weight_optimiser = Adagrad(weights, rate=0.3, decay=1e-2, damping=1.0)
    factor_optimiser = Adagrad(factors, rate=0.1, decay=1e-2, damping=1.0)
    examples = [
        (_build_features(batch["text"], batch["categories"]), batch["label"].to_numpy())
        for batch in batches
    ]
    for rows, y_true in learning.cycle_examples(examples, _N_STEPS):
        margins, scaled_factors, factor_sums = model.forward(rows)
        weight_grads = (
            rows.spread((sigmoid(margins) - y_true).astype(np.float32)) * rows.values
        )
        weight_optimiser.step(rows.features, weight_grads)
        factor_optimiser.step(
            rows.features,
            weight_grads[:, None] * (rows.spread(factor_sums) - scaled_factors),
        )
    return model


def score_quality(
    docs: DataFrame, model: FactorisationMachine, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full text; higher means label 1 is more likely.

    Null text is treated as empty and scored on structure and metadata alone. Rows are scored
    independently, without a shuffle, so duplicates get the same score. An existing ``score``
    column is replaced; all others pass through.
    """
    model_cache = WorkerCache(docs.sparkSession, lambda: model)

    def score_batch(texts: pa.Array, categories: pa.Array) -> dict[str, np.ndarray]:
        return {
            "score": sigmoid(
                model_cache.get().margins(_build_features(texts, categories))
            )
        }

    input_cols = [text_or_empty(text_col), _hash_metadata(model.metadata)]
    return add_columns(docs, score_batch, input_cols, "score double", MEGABYTE)


def _hash_metadata(metadata: Sequence[str]) -> Column:
    hashes = [xxhash64(lit(expr), F.expr(expr).cast("string")) for expr in metadata]
    return array(*hashes).cast("array<long>")


def _build_features(texts: pa.Array, categories: pa.ListArray) -> SparseRows:
    """Concatenate each text's L2-normalised bag of words, statistics and categorical features."""
    words = Words.split(texts)
    hashes = words.hashes()
    bag_of_words = SparseRows.counting(hashes_to_buckets(hashes), words.offsets)
    word_values = np.sqrt(
        bag_of_words.values / bag_of_words.spread(words.counts)
    ).astype(np.float32)
    stats = _structural_features(
        text_statistics(texts, words, hashes), np.diff(bag_of_words.offsets)
    )
    metadata_buckets = (
        categories.flatten().to_numpy().reshape(len(texts), -1) % _N_METADATA_BUCKETS
    )

    stat_idx = np.broadcast_to(np.arange(_N_STATISTICS), stats.shape)
    feature_idx = N_BUCKETS + np.hstack([stat_idx, _N_STATISTICS + metadata_buckets])
    values = np.hstack([stats, np.ones(metadata_buckets.shape)])
    insert_positions = np.repeat(bag_of_words.offsets[1:], feature_idx.shape[1])
    return SparseRows(
        np.insert(bag_of_words.features, insert_positions, feature_idx.ravel()),
        np.insert(word_values, insert_positions, values.ravel()),
        bag_of_words.offsets + feature_idx.shape[1] * np.arange(len(texts) + 1),
    )


def _structural_features(
    counts: dict[str, np.ndarray], n_distinct: np.ndarray
) -> np.ndarray:
    """Scale the text statistics to roughly [0, 1], regardless of text length."""
    n_words, n_chars, n_lines = (
        np.maximum(counts[name], 1) for name in ("n_words", "word_chars", "n_lines")
    )
    char_classes = ("n_symbols", "n_capitals", "n_digits", "n_stops", "n_exclamations")
    return np.column_stack(
        [
            *(np.sqrt(counts[name] / n_chars) for name in char_classes),
            # Smooth the ratio: one duplicate line can dominate a short text but is a weak signal.
            counts["n_dup_lines"] / (n_lines + 4),
            counts["n_repeat_words"] / (n_words + 40),
            counts["n_echoes"] / n_words,
            n_distinct / n_words,
            np.tanh(np.log(n_words) / 8),
            np.tanh(n_chars / n_words / 16),
            np.tanh(np.log(n_words / n_lines) / 8),
        ]
    )
