"""Tests that each corpus pipeline stage removes its injected defects and preserves clean text."""

import pytest
import sentencepiece

import corpus_pipeline
from ratebook.llm.queries import DOCUMENTS
from tests.llm import brute_force
from tests.llm.samples import (
    to_multiset,
    make_edge_case_rows,
    prose,
    table,
    with_conflicting_columns,
)


def documents(spark, rows):
    doc_rows = [
        (doc_id, text, None, "web", text and len(text) or None) for doc_id, text in rows
    ]
    return with_conflicting_columns(
        table(spark, doc_rows, DOCUMENTS.ddl), "score", "spans", "key", "place", "ids"
    )


def test_pipeline_end_to_end_on_realistic_documents(
    spark, realistic_source, stored, piece_model, tmp_path
):
    result = corpus_pipeline.run(spark, realistic_source, str(tmp_path))
    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == list(DOCUMENTS.types.items()) for df in stage_outputs)
    assert all(df.filter("n_chars <> length(text)").isEmpty() for df in stage_outputs)
    filtered, deduplicated, trimmed, decontaminated = (
        dict(df.select("doc_id", "text").collect()) for df in stage_outputs
    )

    label_matches = [
        (doc_id in filtered) == label
        for doc_id, label in stored("labels", "doc_id", "quality")
    ]
    assert sum(label_matches) >= 0.95 * len(label_matches)
    components = brute_force.components(list(filtered.items()), 5, "0.8")
    assert deduplicated == {
        doc_id: filtered[doc_id]
        for doc_id, _, component_id in components
        if doc_id == component_id
    }
    repeats = brute_force.repeats(
        list(deduplicated.items()), corpus_pipeline.MIN_REPEAT_BYTES
    )
    assert all(
        trimmed[doc_id] == deduplicated[doc_id]
        for doc_id, spans, _ in repeats
        if not spans
    )
    assert all(
        len(trimmed.get(doc_id, "").encode()) <= len(remaining) + 6 * len(spans)
        for doc_id, spans, remaining in repeats
    )
    hits = brute_force.contamination(
        list(trimmed.items()), stored("benchmark", "item_id", "text"), 10
    )
    assert decontaminated == {
        doc_id: trimmed[doc_id] for doc_id, _, n_hits, _ in hits if not n_hits
    }
    assert (
        len(filtered) > len(deduplicated)
        and trimmed != deduplicated
        and len(trimmed) > len(decontaminated)
    )

    tokenizer = sentencepiece.SentencePieceProcessor(model_file=str(piece_model))
    assert to_multiset(result.select("doc_id", "ids")) == to_multiset(
        (i, tokenizer.encode(text)) for i, text in decontaminated.items()
    )


def test_each_stage_handles_edge_case_rows(spark, realistic_source, stored):
    def run_stage(stage, rows):
        result = stage(spark, documents(spark, rows), realistic_source)
        assert result.columns == DOCUMENTS.columns
        return to_multiset(result.select("doc_id", "text"))

    rows = make_edge_case_rows()
    duplicate = to_multiset([(50, prose(2, 90))])
    assert run_stage(corpus_pipeline.keep_good_quality, rows) <= to_multiset(rows)
    assert (
        run_stage(corpus_pipeline.drop_near_copies, rows)
        == to_multiset(rows) - duplicate
    )
    fully_repeated = duplicate + duplicate + to_multiset(rows[11:13])
    assert (
        run_stage(corpus_pipeline.cut_repeated_passages, rows)
        == to_multiset(rows) - fully_repeated
    )
    contaminated = [
        (doc_id, f"Before. {stored('benchmark', 'text')[0][0]} After.")
        for doc_id in (None, 90)
    ]
    assert run_stage(
        corpus_pipeline.drop_contaminated, rows + contaminated
    ) == to_multiset(rows)
    assert corpus_pipeline.encode(
        spark, documents(spark, rows), realistic_source
    ).count() == len(rows)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_empty_input(spark, realistic_source, stage):
    assert stage(spark, documents(spark, []), realistic_source).collect() == []
