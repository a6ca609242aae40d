"""Quality rules that apply fixed thresholds to text statistics and an n-gram model's probability.

The model is a logistic regression on hashed word unigrams and bigrams and character trigrams and
4-grams. Platt scaling, fitted on held-out rows, converts its margin to a calibrated probability,
so thresholds keep their meaning when the model is retrained.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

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
from ratebook.llm.text_statistics import equals_previous_word, text_statistics
from ratebook.llm.words import Words, hash_ngrams, sizes_to_offsets, segment_sums

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD_ORDERS, CHARACTER_ORDERS = (1, 2), (3, 4)

_N_STEPS = 300
_CALIBRATION_SHARE = 5

# A feature's value is its relative frequency among the text's n-grams, times this scale. The
# pseudo-count prevents the few n-grams of a very short text from being overweighted.
_SCALE, _PSEUDO_COUNT = 8.0, 8.0


@dataclass(frozen=True)
class Thresholds:
    min_words: int = 10
    max_repeated_percent: int = 20
    min_probability: float = 0.5


@dataclass(frozen=True)
class NgramModel:
    """A model with one row of ``weights`` per n-gram type, calibrated by ``slope`` and ``shift``."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, texts: pa.Array, words: Words, hashes: np.ndarray) -> np.ndarray:
        margins = np.full(len(texts), self.bias)
        for coefs, (buckets, offsets) in zip(
            self.weights, _hashed_ngrams(texts, words, hashes)
        ):
            margins += segment_sums(
                coefs[buckets], offsets, np.float64
            ) * _normalised_feature_values(offsets)
        return margins

    def probabilities(
        self, texts: pa.Array, words: Words, hashes: np.ndarray
    ) -> np.ndarray:
        return sigmoid(self.slope * self.margins(texts, words, hashes) + self.shift)


def fit_ngram_model(
    docs: DataFrame,
    labels: DataFrame,
    sample: SampleLimits = SampleLimits(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> NgramModel:
    """Fit on 80% of a bounded ``sample`` of the labelled rows and calibrate on the rest.

    With no usable labels, the model gives every text a probability of 0.9.
    """
    batches = sample.draw(docs, labels, id_col, text_col, label_col)
    n_held_out = len(batches) // _CALIBRATION_SHARE
    model = _fit_logistic_regression(batches[n_held_out:])
    if not n_held_out:
        return model
    margins = [
        model.margins(*_tokenise(batch["text"])) for batch in batches[:n_held_out]
    ]
    y_true = [batch["label"].to_numpy() for batch in batches[:n_held_out]]
    slope, shift = _fit_platt_scaling(np.concatenate(margins), np.concatenate(y_true))
    return replace(model, slope=slope, shift=shift)


def apply_quality_rules(
    docs: DataFrame,
    model: NgramModel,
    thresholds: Thresholds = Thresholds(),
    text_col: str = "text",
) -> DataFrame:
    """Add ``COUNT_COLUMNS``, ``probability``, ``base_failed`` and ``kept`` for each full text.

    A text fails the base rules if it has too few words or too many in repeated windows; see
    ``text_statistics``. It is kept if it passes them and its probability is at or above the
    threshold. Null text is treated as empty, so it has zero counts and fails. Rows are evaluated
    independently, with no deduplication or shuffle. Existing columns with the output names are
    replaced; all others pass through.
    """
    model_cache = WorkerCache(docs.sparkSession, lambda: model)

    def compute_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
        tokenised = _tokenise(texts)
        return text_statistics(*tokenised) | {
            "probability": model_cache.get().probabilities(*tokenised)
        }

    schema = ", ".join(
        [*(f"{name} long" for name in COUNT_COLUMNS), "probability double"]
    )
    docs_with_metrics = add_columns(
        docs, compute_metrics, [text_or_empty(text_col)], schema, MEGABYTE // 2
    )
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    is_repetitive = 100 * n_repeated > thresholds.max_repeated_percent * n_words
    base_failed = (n_words < thresholds.min_words) | is_repetitive
    meets_min_probability = col("probability") >= thresholds.min_probability
    return docs_with_metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & meets_min_probability}
    )


def _tokenise(texts: pa.Array) -> tuple[pa.Array, Words, np.ndarray]:
    words = Words.split(texts)
    return texts, words, words.hashes()


def _hashed_ngrams(
    texts: pa.Array, words: Words, hashes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram type, yield the hash bucket of every occurrence and the per-text offsets.

    Any word equal to the previous word is replaced by the same sentinel hash, 0.
    """
    strings = [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    for symbols, offsets, orders in (
        (np.where(equals_previous_word(words), 0, hashes), words.offsets, WORD_ORDERS),
        (
            code_points,
            sizes_to_offsets([len(string) for string in strings]),
            CHARACTER_ORDERS,
        ),
    ):
        for order in orders:
            ngram_hashes, ngram_offsets = hash_ngrams(symbols, offsets, order)
            yield hashes_to_buckets(ngram_hashes), ngram_offsets


def _normalised_feature_values(offsets: np.ndarray) -> np.ndarray:
    return _SCALE / (np.diff(offsets) + _PSEUDO_COUNT)


def _fit_logistic_regression(batches: list[pa.RecordBatch]) -> NgramModel:
    def extract_features(texts: pa.Array) -> Iterator[SparseRows]:
        for buckets, offsets in _hashed_ngrams(*_tokenise(texts)):
            rows = SparseRows.counting(buckets, offsets)
            row_scales = _normalised_feature_values(offsets).astype(np.float32)
            yield replace(rows, values=rows.values * rows.spread(row_scales))

    weights = np.zeros(
        (len(WORD_ORDERS) + len(CHARACTER_ORDERS), N_BUCKETS), np.float32
    )
    bias = learning.prior_log_odds(batches)
    optimisers = [
        Adagrad(coefs, rate=0.5, decay=1e-4, damping=0.1) for coefs in weights
    ]
    examples = [
        (list(extract_features(batch["text"])), batch["label"].to_numpy())
        for batch in batches
    ]
    for feature_groups, y_true in learning.cycle_examples(examples, _N_STEPS):
        margins = bias + sum(
            rows.times(coefs) for rows, coefs in zip(feature_groups, weights)
        )
        errors = (sigmoid(margins) - y_true).astype(np.float32)
        for rows, optimiser in zip(feature_groups, optimisers):
            optimiser.step(rows.features, rows.values * rows.spread(errors))
    return NgramModel(weights, bias)


def _fit_platt_scaling(margins: np.ndarray, y_true: np.ndarray) -> tuple[float, float]:
    """Fit the slope and shift to Platt's smoothed targets, weakly regularised towards 1 and 0."""
    n_positive = y_true.sum()
    n_negative = (1 - y_true).sum()
    targets = np.where(
        y_true == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones_like(margins)])
    params = prior = np.array([1.0, 0.0])
    # Use an upper bound on the Hessian so that every step decreases the loss.
    inv_hessian_bound = np.linalg.inv(inputs.T @ inputs / 4 + np.eye(2))
    for _ in range(1000):
        params = params - inv_hessian_bound @ (
            inputs.T @ (sigmoid(inputs @ params) - targets) + params - prior
        )
    return float(params[0]), float(params[1])
