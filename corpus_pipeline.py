"""Filter, deduplicate and tokenize raw documents for LLM training. Part of ``ratebook.llm``.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All but the last return only the ``documents`` columns.
Every stage treats null text as empty, passes null metadata through, processes text without
truncation, and returns an empty result for empty input.

    spark-submit corpus_pipeline.py <tables> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, length, row_number, size, when, xxhash64

from ratebook.llm import queries
from ratebook.llm.jaccard_join import jaccard_components
from ratebook.llm.piece_codec import encode_pieces
from ratebook.llm.positional_index import build_index, find_matches
from ratebook.llm.quality_classifier import fit_classifier, score_quality
from ratebook.llm.queries import BENCHMARK, DOCUMENTS, LABELS
from ratebook.llm.suffix_dedup import remove_duplicate_substrings
from ratebook.llm.tasks import broadcast_if_small, repartition_if_small
from ratebook.session import build_session
from ratebook.sources.inputs import Inputs
from ratebook.sources.scratch import materialize, new_scratch_path, scratch_scope

# About 50 tokens, the minimum duplicate substring length used by Lee et al. (2022).
MIN_REPEAT_BYTES = 200


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose quality classifier score is at or above the threshold."""
    train_labels = Inputs(spark, sf_dir).read(LABELS).filter(f"NOT {queries.HELD_OUT}")
    model = fit_classifier(docs, train_labels, queries.METADATA)
    scored = score_quality(repartition_if_small(docs), model)
    return scored.filter(col("score") >= queries.MIN_SCORE).select(DOCUMENTS.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the lowest ``doc_id`` in each cluster.

    Documents are clustered by Jaccard similarity of 5-word shingles, with a threshold of 0.8.
    Rows with the same ID and text are deduplicated to one. Apart from that, rows with a null ID
    or no words are always kept.
    """
    clusters = jaccard_components(docs, shingle_words=5, threshold=0.8)
    duplicate_ids = materialize(
        clusters.filter("doc_id <> component_id").select("doc_id")
    )
    deduped = docs.select(DOCUMENTS.columns).join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    )
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return deduped
    window = Window.partitionBy("doc_id", xxhash64("text")).orderBy(
        "lang", "source", "n_chars"
    )
    return (
        deduped.withColumn("place", row_number().over(window))
        .filter("place = 1")
        .drop("place")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of duplicate substrings, dropping rows that become blank.

    ``n_chars`` is recomputed for modified text. Other rows are unchanged.
    """
    deduped = remove_duplicate_substrings(
        docs.select(DOCUMENTS.columns), MIN_REPEAT_BYTES, whole_characters=True
    )
    is_unchanged = size("spans") == 0
    remaining_text = col("kept").cast("string")
    updates = {
        "text": when(is_unchanged, col("text")).otherwise(remaining_text),
        "n_chars": when(is_unchanged, col("n_chars")).otherwise(length(remaining_text)),
    }
    return (
        deduped.filter(is_unchanged | remaining_text.rlike(r"\S"))
        .withColumns(updates)
        .select(DOCUMENTS.columns)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item.

    Shorter items must match in full. Rows that share a ``doc_id`` are dropped together, and rows
    with a null ID are keyed by a hash of their text.
    """
    keyed_docs = docs.select(
        *DOCUMENTS.columns, expr("nvl(doc_id, xxhash64(text)) AS key")
    )
    index = build_index(keyed_docs, new_scratch_path(spark), id_col="key")
    matches = find_matches(
        index, Inputs(spark, sf_dir).read(BENCHMARK), window_words=10
    )
    contaminated_keys = materialize(matches.selectExpr("doc_id AS key").distinct())
    return keyed_docs.join(
        broadcast_if_small(contaminated_keys), "key", "left_anti"
    ).drop("key")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents with SentencePiece, returning ``doc_id``, ``ids`` and ``n_tokens``."""
    model = queries.tokenizer_file(queries.PIECE_MODEL)
    encoded = encode_pieces(repartition_if_small(docs), model)
    return encoded.selectExpr("doc_id", "ids", "bigint(size(ids)) AS n_tokens")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet under ``output``."""
    output = output or new_scratch_path(spark)
    docs = Inputs(spark, sf_dir).read(DOCUMENTS)
    for name, stage in STAGES:
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument("tables", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
