"""Helpers for building small test inputs and comparing results."""

import csv
import io
import math
import warnings
import zipfile
from collections import Counter
from collections.abc import Iterable
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ratebook import schemas

INPUT_TABLES = (
    schemas.CHARGES,
    schemas.ACCOUNTING_UNITS,
    schemas.SITE_PAGES,
    schemas.RELEASE_ARCHIVES,
    schemas.HELD_FILES,
    schemas.STAGED_RATES,
    schemas.HISTORY,
    schemas.PROCESS_LOG,
    schemas.ERROR_LOG,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "decimal(12,2)": pa.decimal128(12, 2),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    schemas.RATE_TYPE: pa.decimal128(38, 6),
    schemas.TEXT_TYPE: pa.string(),
}


def _to_arrow_table(table: schemas.Table, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples in column order. Missing trailing columns are null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.types.items()}
    )
    return pa.Table.from_pylist([dict(zip(table.columns, row)) for row in rows], schema)


def write_rows(path: Path, table: schemas.Table, rows: Iterable[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    """Write all input tables to a folder as Parquet. Omitted tables are written empty."""
    for table in INPUT_TABLES:
        write_rows(folder / f"{table.name}.parquet", table, rows.pop(table.name, []))
    assert not rows, f"unknown tables: {list(rows)}"
    return str(folder)


def query_duckdb(source: str, statement: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.read_parquet(f"{source}/{table.name}.parquet").create_view(
            table.name
        )
    return connection.execute(statement)


def build_zip_archive(*members: tuple[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"):
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, content in members:
                archive.writestr(name, content)
    return buffer.getvalue()


def sheet(
    title: str, rows: Iterable[Iterable], labels=("HCPCS", "MOD", "RVU", "RVU")
) -> bytes:
    """Build a CSV rate sheet with a title, eight note records, a header and the data rows."""
    buffer = io.StringIO()
    notes = [["", "", "Made-up figures – for tests"]] + [["", "", ""]] * 7
    csv.writer(buffer).writerows([["", "", title], *notes, labels, *rows])
    return buffer.getvalue().encode("windows-1252")


def build_release_archive(title: str, **rates: str) -> bytes:
    """Build an archive whose sheet lists the given codes and rates, without modifiers."""
    rows = [(code, "", value, "0.1") for code, value in rates.items()]
    return build_zip_archive(("RVU.csv", sheet(title, rows)))


def create_dataframe(
    spark: SparkSession, table: schemas.Table, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table, rows), table.schema)


def get_executed_plan(rows: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    rows.collect()
    with redirect_stdout(io.StringIO()) as output:
        rows.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match as multisets, ignoring order and floating-point rounding error."""
    actual_counts = _to_multiset(actual)
    expected_counts = _to_multiset(expected)
    extra = sorted(
        (actual_counts - expected_counts).elements(), key=_hash_non_float_values
    )
    missing = sorted(
        (expected_counts - actual_counts).elements(), key=_hash_non_float_values
    )
    is_equal = len(extra) == len(missing) and all(
        map(_rows_approx_equal, extra, missing)
    )
    assert (
        is_equal
    ), f"{len(extra)} extra: {extra[:4]}\n{len(missing)} missing: {missing[:4]}"


def _to_multiset(rows) -> Counter:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def _hash_non_float_values(row: tuple) -> int:
    return hash(tuple(value for value in row if not isinstance(value, float)))


def _rows_approx_equal(row: tuple, other: tuple) -> bool:
    return len(row) == len(other) and all(
        math.isclose(a, b, rel_tol=1e-12) if type(a) is type(b) is float else a == b
        for a, b in zip(row, other)
    )
