"""Synthetic test texts and helpers for converting them to DataFrames."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratebook.llm.tasks import arrow_schema

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "word",
    "  Two  WORDS   ",
    "it's <s> and </s> and <|endoftext|> ~ a~b ~",
    "▁marks▁ ▁",
    "é ́ Σίσυφος ΟΔΟΣ İ ß ǅ ﬁ ①",
    "日本語のテキスト😀🧑‍🚀\x00\x1f\x7f  �",
    "line\nline\n\n \n \nline\r\nline",
    "a" * 3000,
    " " * 300 + "=" * 301,
]


def prose(seed: int, n_words: int, n_kinds: int = 100_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(n_kinds):x}" for _ in range(n_words))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case texts, a very long text, a duplicate row, and duplicate/null/negative IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, prose(1, 60_000, 3000)]))
    return [
        *rows,
        *[(50, prose(2, 90))] * 2,
        (50, prose(3, 40)),
        (None, prose(4, 70)),
        (-7, "minus"),
    ]


def table(
    spark: SparkSession, rows: Iterable[tuple], ddl: str = "doc_id long, text string"
) -> DataFrame:
    schema = arrow_schema(ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: lit("mine") for name in names})


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count rows for order-independent comparison, converting lists to tuples."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )
