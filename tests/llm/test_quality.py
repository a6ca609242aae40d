"""Tests that text quality statistics are exact and both models generalize to held-out documents."""

import itertools
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, nullif

from ratebook.llm import queries
from ratebook.llm.learning import SampleLimits, SparseRows
from ratebook.llm.quality_classifier import (
    FactorisationMachine,
    fit_classifier,
    score_quality,
)
from ratebook.llm.quality_rules import (
    COUNT_COLUMNS,
    apply_quality_rules,
    fit_ngram_model,
)
from tests.llm import brute_force
from tests.llm.samples import (
    to_multiset,
    make_edge_case_rows,
    prose,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"
EDGE_CASE_LABELS = [
    (0, 1),
    (1, 0),
    (4, 1),
    (4, 1),
    (5, 0),
    (5, 1),
    (6, None),
    (None, 1),
    (7, 3),
    (13, 1),
    (50, 0),
]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def held_out(stored) -> dict[int, int]:
    return {
        doc_id: label
        for doc_id, label in stored("labels", "doc_id", "quality")
        if is_held_out(doc_id)
    }


def test_linear_time_margins_match_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(0.3, rng.normal(size=20), rng.normal(size=(20, 4)))
    rows = SparseRows(
        np.array([3, 7, 8, 19, 5]), rng.normal(size=5), np.array([0, 4, 4, 5])
    )
    for row, margin in enumerate(model.margins(rows)):
        entries = list(zip(rows.features, rows.values))[
            rows.offsets[row] : rows.offsets[row + 1]
        ]
        pairs = itertools.combinations(entries, 2)
        expected = 0.3 + sum(model.weights[i] * x for i, x in entries)
        expected += sum(
            model.factors[i] @ model.factors[j] * x * y for (i, x), (j, y) in pairs
        )
        assert margin == pytest.approx(expected)


def test_classifier_learns_feature_interactions(spark):
    # Each word is positive on one site and negative on the other, which no linear model can fit.
    rows = [(n, "alpha" if n % 2 else "omega", f"site{n // 2 % 2}") for n in range(400)]
    labels = [(n, int(n % 2 == n // 2 % 2)) for n in range(400)]
    docs = table(spark, rows, "doc_id long, text string, site string")
    model = fit_classifier(docs, table(spark, labels, LABELS_SCHEMA), metadata=["site"])
    assert to_multiset(
        score_quality(docs, model).selectExpr("doc_id", "int(score > 0.5)")
    ) == to_multiset(labels)


def test_classifier_held_out_accuracy(spark, realistic_source, held_out):
    scores = {
        row.doc_id: row
        for row in queries.quality_scores(spark, realistic_source).collect()
    }
    assert all(row.held_out == is_held_out(doc_id) for doc_id, row in scores.items())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scores.values()
    )
    assert (
        np.mean([scores[i].predicted == label for i, label in held_out.items()]) >= 0.93
    )


def test_scores_ignore_held_out_labels_language_and_source(
    spark, realistic_source, tmp_path
):
    docs = spark.read.parquet(f"{realistic_source}/documents.parquet").repartition(3)
    docs.withColumns({"lang": lit("x"), "source": lit("y")}).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped = expr(f"IF({queries.HELD_OUT}, 1 - quality, quality)")
    labels = spark.read.parquet(f"{realistic_source}/labels.parquet")
    labels.withColumn("quality", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    assert to_multiset(queries.quality_scores(spark, str(tmp_path))) == to_multiset(
        queries.quality_scores(spark, realistic_source)
    )


def test_quality_rules_on_realistic_documents(
    spark, realistic_source, stored, held_out
):
    results = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, realistic_source).collect()
    }
    docs = stored("documents", "doc_id", "text")
    assert {i: row[1:7] for i, row in results.items()} == {
        i: brute_force.compute_text_stats(text) for i, text in docs
    }
    assert not any(row.kept and row.base_failed for row in results.values())
    base_passed_ids = [doc_id for doc_id in held_out if not results[doc_id].base_failed]
    assert (
        np.mean(
            [results[doc_id].kept == held_out[doc_id] for doc_id in base_passed_ids]
        )
        >= 0.93
    )
    errors = np.array(
        [results[doc_id].probability - label for doc_id, label in held_out.items()]
    )
    assert np.mean(errors**2) < 0.06 and abs(errors.mean()) < 0.05


def test_edge_case_rows_and_labels(spark):
    boundary_text = f"{prose(5, 5)} {prose(6, 40)} {prose(5, 5)}"
    rows = [
        *make_edge_case_rows(),
        (60, boundary_text),
        (61, prose(7, 9)),
        (62, prose(7, 10)),
        (63, "a # " * 9),
    ]
    docs = with_conflicting_columns(
        table(spark, rows), "n_words", "kept", "score", "label", "quality", "order"
    )
    docs = docs.withColumn("site", nullif(col("doc_id") % 2, lit(0)))
    labels = table(spark, EDGE_CASE_LABELS, LABELS_SCHEMA)

    rule_results = apply_quality_rules(docs, fit_ngram_model(docs, labels))
    counts = rule_results.filter("probability BETWEEN 0 AND 1").select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "label"
    )
    assert to_multiset(counts) == to_multiset(
        (doc_id, *brute_force.compute_text_stats(text), "mine") for doc_id, text in rows
    )

    scored = (
        score_quality(docs, fit_classifier(docs, labels, ["site"]))
        .select("doc_id", "score")
        .collect()
    )
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert len({row.score for row in scored if row.doc_id == 50}) == 2


def test_models_fit_without_labels_accept_documents_and_handle_empty_input(spark):
    empty_docs = table(spark, [])
    docs = table(spark, [(1, prose(1, 30))])
    ngram_model, classifier = (
        fit(empty_docs, table(spark, [], LABELS_SCHEMA))
        for fit in (fit_ngram_model, fit_classifier)
    )
    assert apply_quality_rules(docs, ngram_model).first().kept
    assert score_quality(docs, classifier).first().score == pytest.approx(0.9, abs=0.01)
    assert (
        score_quality(
            apply_quality_rules(empty_docs, ngram_model), classifier
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("sample", "n_rows"),
    [(SampleLimits(max_rows=7), 7), (SampleLimits(max_bytes=450), 4)],
)
def test_sample_respects_row_and_byte_limits(spark, sample, n_rows):
    docs = table(spark, [(n, "x" * 100) for n in range(50)])
    labels = table(spark, [(n, 1) for n in range(50)], LABELS_SCHEMA)
    assert (
        sum(map(len, sample.draw(docs, labels, "doc_id", "text", "quality"))) == n_rows
    )
