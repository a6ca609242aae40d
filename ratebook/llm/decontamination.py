"""Measure benchmark contamination in training documents from positional index matches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr, sort_array

from ratebook.llm.positional_index import indexed_documents

_WORDS_COVERED = """
    aggregate(
        sort_array(collect_set(struct(start, end))),
        struct(0L AS n_words, 0 AS reached),
        (so_far, span) -> struct(
            so_far.n_words + greatest(span.end - greatest(span.start, so_far.reached), 0),
            greatest(span.end, so_far.reached)
        )
    ).n_words"""


def compute_contamination(index: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` and sorted ``item_ids`` for each indexed row.

    ``n_hit`` counts the words covered by any match from ``find_matches``. Item IDs are
    deduplicated. Items with a null ID count toward ``n_hit`` but are omitted from ``item_ids``.
    Documents with no matches or no words get 0 and an empty array.
    """
    hits = matches.groupBy("segment", "ordinal").agg(
        expr(_WORDS_COVERED).alias("n_hit"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    docs = indexed_documents(index).join(hits, ["segment", "ordinal"], "left")
    return docs.selectExpr(
        "doc_id",
        "n_words",
        "zeroifnull(n_hit) AS n_hit",
        "nvl(item_ids, array()) AS item_ids",
    )
