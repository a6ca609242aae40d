"""Queries that run the corpus operators on the input tables with production settings.

Each query takes a session and a ``source``: a directory of ``<table>.parquet``, or
``catalog:<database>``. Tokenizer files are looked up in ``tokenizer_dir``, which defaults to the
environment variable ``TOKENIZER_DIR``.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, sha2, size

from ratebook.llm import warc
from ratebook.llm.decontamination import compute_contamination
from ratebook.llm.html_templates import extract_main_text
from ratebook.llm.jaccard_join import jaccard_components
from ratebook.llm.piece_codec import encode_pieces
from ratebook.llm.positional_index import build_index, find_matches
from ratebook.llm.quality_classifier import fit_classifier, score_quality
from ratebook.llm.quality_rules import (
    COUNT_COLUMNS,
    apply_quality_rules,
    fit_ngram_model,
)
from ratebook.llm.suffix_dedup import remove_duplicate_substrings
from ratebook.llm.tasks import MEGABYTE, repartition_if_small, text_or_empty
from ratebook.llm.token_counts import count_tokens
from ratebook.llm.token_store import read_tokens, write_tokens
from ratebook.schemas import Table
from ratebook.sources.inputs import Inputs
from ratebook.sources.scratch import materialize, new_scratch_path

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality int")
BENCHMARK = Table("benchmark", "item_id bigint, text string")
PAGES = Table("pages", "page_id bigint, url string, html string")

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
CONTEXT_TOKENS = 4096

# Holdout split: the 25% of documents whose labels are excluded from training.
HELD_OUT = "crc32(string(doc_id)) % 4 = 2"
# The only metadata feature allowed in scoring: the order of magnitude of the declared length.
METADATA = ("floor(log2(n_chars))",)
MIN_SCORE = 0.7


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def piece_ids(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether the text round-trips."""
    model_path = tokenizer_file(PIECE_MODEL, tokenizer_dir)
    docs = repartition_if_small(Inputs(spark, source).read(DOCUMENTS))
    return encode_pieces(docs, model_path, decode_again=True).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        (col("decoded") == text_or_empty("text")).alias("decodes_exactly"),
    )


def main_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract each page's main text, removing its host's template boilerplate."""
    extracted = extract_main_text(Inputs(spark, source).read(PAGES))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def stored_token_ids(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store and return each one's offset, length and checksum."""
    output_dir = output_dir or new_scratch_path(spark)
    tokenizer_path = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    write_tokens(
        Inputs(spark, source).read(DOCUMENTS), output_dir, tokenizer_path, END_ID
    )
    return read_tokens(spark, output_dir).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def near_copy_components(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate documents at 0.85 Jaccard similarity over four-word shingles."""
    docs = Inputs(spark, source).read(DOCUMENTS)
    return jaccard_components(docs, shingle_words=4, threshold=0.85)


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and the n-gram model."""
    inputs = Inputs(spark, source)
    docs = inputs.read(DOCUMENTS)
    model = fit_ngram_model(docs, inputs.read(LABELS).filter(f"NOT {HELD_OUT}"))
    evaluated = apply_quality_rules(repartition_if_small(docs), model)
    return evaluated.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "probability"
    )


def benchmark_overlap(
    spark: SparkSession, source: str, index_path: str | None = None
) -> DataFrame:
    """Measure each document's word 10-gram overlap with the benchmark and summarize matched items."""
    inputs = Inputs(spark, source)
    index = build_index(inputs.read(DOCUMENTS), index_path or new_scratch_path(spark))
    matches = find_matches(index, inputs.read(BENCHMARK), window_words=10)
    return compute_contamination(index, matches).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def repeated_bytes(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's bytes in duplicate 400-byte substrings and hash the remaining bytes."""
    n_bytes = octet_length(text_or_empty("text")).cast("long")
    return remove_duplicate_substrings(
        Inputs(spark, source).read(DOCUMENTS), min_bytes=400
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def archived_pages(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and summarize each record."""
    archives = warc.write_warc(
        Inputs(spark, source).read(PAGES), output_dir or new_scratch_path(spark)
    )
    records = warc.read_warc(archives, split_bytes=4 * MEGABYTE).selectExpr(
        "page_id",
        "record_type",
        "record_id",
        "refers_to_record",
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    resolved = warc.resolve_revisits(materialize(records), payload_cols)
    return resolved.select("page_id", *payload_cols, "record_type", "refers_to")


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the held-out labels."""
    inputs = Inputs(spark, source)
    docs = inputs.read(DOCUMENTS)
    model = fit_classifier(
        docs, inputs.read(LABELS).filter(f"NOT {HELD_OUT}"), METADATA
    )
    return score_quality(repartition_if_small(docs), model).selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "score",
        f"int(score >= {MIN_SCORE}D) AS predicted",
    )


def token_counts(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context length."""
    docs = repartition_if_small(Inputs(spark, source).read(DOCUMENTS))
    return count_tokens(docs, tokenizer_file(PIECE_MODEL, tokenizer_dir)).select(
        "doc_id",
        octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
