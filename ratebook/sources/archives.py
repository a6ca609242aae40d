"""Readers for ZIP archives in a ``file_bytes`` column, since Spark has no ZIP data source.

Each task extracts its own archives and returns raw cells, which ``operators.sheets`` then
interprets. All other input columns are passed through.
"""

import csv
import hashlib
import io
import itertools
import lzma
import re
import struct
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator
from zipfile import BadZipFile, ZipFile, ZipInfo

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratebook.publisher import FEE_SCHEDULE, Publisher

# Pickle these modules by value so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(sys.modules[Publisher.__module__])

RECORDS_PER_CHUNK = 1024
_ROWS_PER_BATCH = 64
_CHARACTERS_PER_READ = 1024 * 1024

# Larger sheets are read twice (to validate, then to emit) instead of being buffered in memory.
_LARGEST_HELD_SHEET = 16 * 1024 * 1024

# Exceptions the standard library raises for corrupt, encrypted or incorrectly encoded content.
_CORRUPT_ARCHIVE_ERRORS = (
    BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    csv.Error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# Lone surrogates are safe sentinels in decoded text because strict decoders never produce them.
_BARE_CR_SENTINEL = "\ud800"
_EOF_SENTINEL = "\ud801"


def read_members(
    archives_df: DataFrame, publisher: Publisher = FEE_SCHEDULE
) -> DataFrame:
    """Return one row per member of each readable archive, flagging the rate sheet."""
    columns = "member_pos int, member_name string, size_bytes bigint, is_sheet boolean"
    return _flat_map_archives(
        archives_df, lambda content: _iter_members(content, publisher), columns
    )


def read_sheet_digests(
    archives_df: DataFrame, publisher: Publisher = FEE_SCHEDULE
) -> DataFrame:
    """Return the SHA-256 ``digest`` of the uncompressed sheet for each archive that has one."""
    return _flat_map_archives(
        archives_df,
        lambda content: _compute_digest(content, publisher),
        "digest binary",
    )


def read_sheets(
    archives_df: DataFrame,
    publisher: Publisher = FEE_SCHEDULE,
    rate_cells_only: bool = False,
) -> DataFrame:
    """Read each archive's rate sheet, returning one row per bounded chunk of ``records``.

    ``first_rec_no`` is the chunk's offset in its sheet, and is 0 on exactly one row per archive.
    Every chunk repeats the header records in ``head``, so it can be parsed without a join.
    Missing-value placeholders become null. An archive that cannot be fully read produces one row
    with a ``reason`` (``not_zip``, ``no_sheet`` or ``unreadable``), a ``detail`` and no records.

    With ``rate_cells_only``, the labels and records are pruned to the code, modifier and value.
    """
    columns = (
        "member_name string, reason string, detail string, first_rec_no bigint, "
        "head array<array<string>>, records array<array<string>>"
    )
    return _flat_map_archives(
        archives_df,
        lambda content: _iter_chunks(content, publisher, rate_cells_only),
        columns,
    )


def read_sheet_heads(
    archives_df: DataFrame, publisher: Publisher = FEE_SCHEDULE
) -> DataFrame:
    """Return ``member_name`` and ``head`` for each sheet in which ``read_sheets`` finds records."""
    columns = "member_name string, head array<array<string>>"
    headers_df = _flat_map_archives(
        archives_df,
        lambda content: _iter_chunks(content, publisher, head_only=True),
        columns,
    )
    return headers_df.where("size(head) > 0")


def _flat_map_archives(
    archives_df: DataFrame,
    read_archive: Callable[[bytes], Iterable[dict]],
    columns: str,
) -> DataFrame:
    """Flat-map ``read_archive`` over ``file_bytes``, replacing that column with ``columns``."""
    added_schema = StructType.fromDDL(columns)
    added_arrow_schema = to_arrow_schema(added_schema)

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns("file_bytes")
            indexed_rows = (
                (position, row)
                for position, content in enumerate(batch["file_bytes"])
                for row in read_archive(content.as_py() or b"")
            )
            for group in itertools.batched(indexed_rows, _ROWS_PER_BATCH):
                positions, rows = zip(*group)
                yield pa.RecordBatch.from_arrays(
                    passthrough.take(pa.array(positions)).columns
                    + pa.RecordBatch.from_pylist(
                        list(rows), added_arrow_schema
                    ).columns,
                    passthrough.schema.names + added_schema.names,
                )

    passthrough_fields = [
        field for field in archives_df.schema if field.name != "file_bytes"
    ]
    return archives_df.mapInArrow(
        flat_map_batches, StructType(passthrough_fields + added_schema.fields)
    )


def _find_sheet(archive: ZipFile, publisher: Publisher) -> ZipInfo | None:
    token = publisher.release_token.upper()
    for member in archive.infolist():
        if (
            token in member.filename.upper()
            and publisher.sheet_marker in member.filename
        ):
            return member
    return None


def _iter_members(content: bytes, publisher: Publisher) -> Iterator[dict]:
    try:
        archive = ZipFile(io.BytesIO(content))
    except _CORRUPT_ARCHIVE_ERRORS:
        return
    sheet = _find_sheet(archive, publisher)
    for position, member in enumerate(archive.infolist()):
        yield {
            "member_pos": position,
            "member_name": member.filename,
            "size_bytes": member.file_size,
            "is_sheet": member is sheet,
        }


def _compute_digest(content: bytes, publisher: Publisher) -> list[dict]:
    try:
        archive = ZipFile(io.BytesIO(content))
        sheet = _find_sheet(archive, publisher)
        if sheet is None:
            return []
        digest = hashlib.sha256()
        with archive.open(sheet) as stream:
            while block := stream.read(io.DEFAULT_BUFFER_SIZE):
                digest.update(block)
        return [{"digest": digest.digest()}]
    except _CORRUPT_ARCHIVE_ERRORS:
        return []


def _iter_chunks(
    content: bytes,
    publisher: Publisher,
    rate_cells_only: bool = False,
    head_only: bool = False,
) -> Iterator[dict]:
    try:
        archive = ZipFile(io.BytesIO(content))
    except _CORRUPT_ARCHIVE_ERRORS as error:
        yield _build_rejection_row(
            "not_zip", f"the file is no readable ZIP archive ({error})"
        )
        return
    sheet = _find_sheet(archive, publisher)
    if sheet is None:
        yield _build_rejection_row(
            "no_sheet", "no member of the archive is named like a rate sheet"
        )
        return
    try:
        raw_records = _read_validated_records(archive, sheet, publisher.encoding)
    except _CORRUPT_ARCHIVE_ERRORS as error:
        yield _build_rejection_row(
            "unreadable", f"{sheet.filename} cannot be read ({error})"
        )
        return
    null_map = dict.fromkeys(publisher.missing_cells)
    n_header_records = max(publisher.label_record, publisher.title_record) + 1
    header = [
        list(map(null_map.get, cells, cells))
        for cells in itertools.islice(raw_records, n_header_records)
    ]
    records = itertools.chain(list(header), raw_records)
    if rate_cells_only and publisher.title_record != publisher.label_record < len(
        header
    ):
        labels = header[publisher.label_record]
        rate_labels = (
            publisher.code_label,
            publisher.modifier_label,
            publisher.value_label,
        )
        column_indices = sorted(
            labels.index(label) for label in rate_labels if label in labels
        )
        header[publisher.label_record] = [labels[index] for index in column_indices]
        records = (
            [cells[index] for index in column_indices if index < len(cells)]
            for cells in records
        )
    normalized_records = (list(map(null_map.get, cells, cells)) for cells in records)
    chunks = itertools.batched(normalized_records, RECORDS_PER_CHUNK)
    for chunk_index, chunk in enumerate(chunks if header and not head_only else [()]):
        yield {
            "member_name": sheet.filename,
            "first_rec_no": chunk_index * RECORDS_PER_CHUNK,
            "head": header,
            "records": chunk,
        }


def _build_rejection_row(reason: str, detail: str) -> dict:
    return {"reason": reason, "detail": detail, "first_rec_no": 0}


def _read_validated_records(
    archive: ZipFile, sheet: ZipInfo, encoding: str
) -> Iterator[list[str]]:
    """Validate that the entire sheet is readable, then return an iterator over its records."""
    if sheet.file_size <= _LARGEST_HELD_SHEET:
        return iter(list(_iter_records(archive, sheet, encoding)))
    for _ in _iter_records(archive, sheet, encoding):
        pass
    return _iter_records(archive, sheet, encoding)


def _iter_records(
    archive: ZipFile, sheet: ZipInfo, encoding: str
) -> Iterator[list[str]]:
    """Yield the sheet's CSV records, skipping empty lines. Only CRLF and LF terminate a record.

    A bare CR is data, so it is masked with a sentinel during parsing. An EOF sentinel line is
    appended to the sheet: if it is not parsed as its own record, a quote was left unclosed.
    """
    n_bare_crs = 0

    def iter_lines() -> Iterator[str]:
        nonlocal n_bare_crs
        with io.TextIOWrapper(archive.open(sheet), encoding, newline="\n") as stream:
            while block := stream.read(_CHARACTERS_PER_READ) + stream.readline():
                block, n_replaced = re.subn("\r(?!\n)", _BARE_CR_SENTINEL, block)
                n_bare_crs += n_replaced
                yield from io.StringIO(block, newline="\n")
        yield from ("\n", _EOF_SENTINEL)

    csv.field_size_limit(sys.maxsize)
    for cells in filter(None, csv.reader(iter_lines())):
        if cells[0] == _EOF_SENTINEL:
            return
        yield (
            [cell.replace(_BARE_CR_SENTINEL, "\r") for cell in cells]
            if n_bare_crs
            else cells
        )
    raise csv.Error("it ends inside quotes")
