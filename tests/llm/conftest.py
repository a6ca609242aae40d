"""Tokenizer and corpus fixtures for the corpus operator tests."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ratebook.llm import queries
from ratebook.llm.tasks import MAX_BROADCAST_BYTES
from tests.helpers import session_settings


@pytest.fixture(scope="session")
def piece_model() -> Path:
    return queries.tokenizer_file(queries.PIECE_MODEL)


@pytest.fixture(scope="session")
def word_tokenizer() -> Path:
    return queries.tokenizer_file(queries.WORD_TOKENIZER)


@pytest.fixture(scope="session")
def stored(realistic_source):
    """Return a function that reads columns from the realistic dataset as a list of tuples."""

    def read_columns(table: str, *columns: str) -> list[tuple]:
        arrow_table = pq.read_table(
            f"{realistic_source}/{table}.parquet", columns=list(columns)
        )
        return list(zip(*arrow_table.to_pydict().values()))

    return read_columns


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcasting to exercise the code paths for large tables."""
    settings = {MAX_BROADCAST_BYTES: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, settings):
        yield
