"""A deduplicating writer and splittable reader for WARC 1.1, with one gzip member per record.

The reader needs no index. Each task scans its byte range for the gzip magic number and starts at
the first candidate that decompresses to a valid record, then reads members sequentially. A task
reads every member that starts in its range, even if the member ends outside it.
"""

import itertools
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat, count, lit, sha2, struct

from ratebook.llm.tasks import (
    MEGABYTE,
    arrow_schema,
    estimate_num_partitions,
    fits_broadcast,
    rows_to_batches,
    rebatch,
    repartition_if_small,
    text_or_empty,
)
from ratebook.operators.skew import join_lookup
from ratebook.sources.files import Location
from ratebook.sources.landing import resolve_file_system
from ratebook.sources.scratch import materialize

RECORD_SCHEMA = (
    "path string, offset long, record_type string, record_id string, refers_to_record string, "
    "date string, url string, page_id long, declared_digest string, payload binary"
)

# The gzip magic number with the deflate method, and the maximum size of a deflate stored block.
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW_BITS = 31
_MAX_STORED_BLOCK_BYTES = 65535

# The WARC standard's revisit profile for identical payloads, and its mandatory header fields.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANDATORY_FIELDS = {"warc-record-id", "content-length", "warc-date", "warc-type"}
_VERSION_LINE = re.compile(rb"WARC/\d\.\d+\r\n")
_BLANK_LINE = b"\r\n\r\n"

_BYTES_PER_ORIGINAL = 128
_BYTES_PER_HEADER = 1024
_READ_AHEAD = MEGABYTE
_INFLATE_STEP = 16 * 1024
_BATCH_BYTES = 4 * MEGABYTE


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    max_file_bytes: int = 1024 * MEGABYTE,
    compression_level: int = 3,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``); return ``read_committed_archives``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest page id is
    written as a response and the rest as revisits of it. Rows tied for the lowest id, such as
    duplicate rows, are all responses; null ids sort last. Null html becomes an empty payload. A
    null id or url is omitted from the record, and whitespace and control characters in a url are
    percent-encoded. Other columns are ignored, and empty input produces no archives.

    Each task attempt writes to unique file names and Spark commits a ``manifest`` of them, so an
    archive orphaned by a lost executor is never listed. Raises ``FileExistsError`` if the folder
    already contains a manifest.
    """
    spark = pages.sparkSession
    target = Location(spark, folder)
    if (target / "manifest").exists():
        raise FileExistsError(target.uri)
    target.make_folder()
    target_uri = target.uri
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_file_system(target_uri)
        members = (
            zlib.compress(
                _serialise_record(date, **capture), compression_level, _GZIP_WINDOW_BITS
            )
            for batch in rebatch(batches, "payload", _BATCH_BYTES)
            for capture in batch.to_pylist()
        )
        for first_member in members:
            name, size = f"{uuid.uuid4().hex}.warc.gz", 0
            with fs.open_output_stream(f"{root}/{name}", None, MEGABYTE) as archive:
                for member in itertools.chain([first_member], members):
                    size += archive.write(member)
                    if size >= max_file_bytes:
                        break
            yield pa.record_batch({"name": [name], "length": [size]})

    captures = _mark_duplicate_payloads(pages, min_revisit_bytes)
    manifest = captures.mapInArrow(write_archives, "name string, length long")
    manifest.write.parquet(f"{target_uri}/manifest")
    return read_committed_archives(spark, folder)


def read_committed_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` and ``length`` of each archive ``write_warc`` committed to a folder."""
    uri = Location(spark, folder).uri
    manifest = spark.read.schema("name string, length long").parquet(f"{uri}/manifest")
    return manifest.select(concat(lit(f"{uri}/"), "name").alias("path"), "length")


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of every ``.warc.gz``, ignoring any manifest."""
    options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": True}
    return spark.read.load(folder, "binaryFile", **options).select("path", "length")


def read_warc(archives: DataFrame, split_bytes: int = 32 * MEGABYTE) -> DataFrame:
    """Read archives in splits of ``split_bytes``, returning one ``RECORD_SCHEMA`` row per record.

    ``payload`` is the raw body for an HTTP message and the entire content block for any other
    record. Missing fields are null. Corrupt data raises an error with the path and byte offset.
    """
    schema = arrow_schema(RECORD_SCHEMA)

    def read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[dict, int]]:
        for split in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            fs, path = resolve_file_system(split["path"])
            with fs.open_input_file(path) as file:
                for record in _ArchiveReader(file, path).records(
                    split["start"], split_bytes
                ):
                    yield _record_to_row(split["path"], record), len(
                        record.block
                    ) + _BYTES_PER_HEADER

    start_expr = f"explode(sequence(0L, length - 1, {split_bytes}L)) AS start"
    splits = archives.filter("length > 0").selectExpr("path", start_expr)
    n_bytes = archives.agg(F.sum("length")).first()[0] or 0
    n_partitions = estimate_num_partitions(
        archives.sparkSession, n_bytes, max(split_bytes, MEGABYTE)
    )
    repartitioned = splits.repartition(n_partitions)
    return repartitioned.mapInArrow(
        lambda batches: rows_to_batches(read_splits(batches), schema), RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame, columns: list[str]) -> DataFrame:
    """Copy ``columns`` to each revisit from its response, adding that page id as ``refers_to``.

    These columns are null if the referenced response is not in ``records``.
    """
    responses = (
        records.filter("record_type = 'response'")
        .groupBy(col("record_id").alias("refers_to_record"))
        .agg(F.min(struct("page_id", *columns)).alias("response"))
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = join_lookup(records.filter(is_revisit), responses, ["refers_to_record"])
    response_cols = {column: col("response")[column] for column in columns}
    revisits = revisits.withColumns(
        response_cols | {"refers_to": col("response.page_id")}
    )
    non_revisits = records.filter(~is_revisit).withColumn(
        "refers_to", lit(None).cast("long")
    )
    return non_revisits.unionByName(revisits.drop("response"))


def _mark_duplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each payload's ``digest`` and, for duplicate payloads, the ``original`` page id."""
    captures = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    originals = materialize(
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("n_copies"))
        .filter("n_copies > 1")
        .drop("n_copies")
    )
    if fits_broadcast(pages.sparkSession, _BYTES_PER_ORIGINAL * originals.count()):
        originals = broadcast(originals)
    return join_lookup(repartition_if_small(captures), originals, ["digest"])


def _serialise_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: int | None,
) -> bytes:
    def make_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{record_page_id}/{digest}').urn}>"

    is_revisit = original not in (None, page_id)
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    block = http_header.encode() + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(original) if is_revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


class _Record(NamedTuple):
    start: int
    end: int
    fields: dict[str, str]
    block: bytes


class _ArchiveReader:
    """Buffered reader for an open WARC archive."""

    def __init__(self, file: pa.NativeFile, path: str):
        self._file = file
        self._path = path
        self._size = file.size()
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, length: int) -> Iterator[_Record]:
        """Yield the records whose gzip members start in the given byte range."""
        stop = min(start + length, self._size)
        pos = (
            next(filter(self._is_boundary, self._candidates(start, stop)), None)
            if start
            else 0
        )
        if pos is None:
            return
        while pos < stop and (record := self._record_at(pos)):
            yield record
            pos = record.end
        # The next split would skip records just before corrupt data, so detect the corruption here.
        if not self._is_boundary(pos):
            raise ValueError(f"{self._path} is damaged at or soon after byte {pos}")

    def _candidates(self, start: int, stop: int) -> Iterator[int]:
        for pos in range(start, stop, _INFLATE_STEP):
            window = self._read(
                pos, min(_INFLATE_STEP, stop - pos) + len(_GZIP_MAGIC) - 1
            )
            yield from (
                pos + match.start() for match in re.finditer(_GZIP_MAGIC, window)
            )

    def _is_boundary(self, candidate: int) -> bool:
        """Return whether valid records run from this offset far enough to rule out a false match.

        A payload may itself be an archive, which deflate stores verbatim, including its magic
        numbers. Such nested records are interrupted after each stored block and never reach EOF.
        """
        pos = candidate
        while pos < self._size and pos - candidate <= _MAX_STORED_BLOCK_BYTES:
            record = self._record_at(pos)
            if record is None:
                return False
            pos = record.end
        return True

    def _record_at(self, start: int) -> _Record | None:
        """Parse the record at ``start``; return None if its checksum, header or length is invalid."""
        decompressor = zlib.decompressobj(_GZIP_WINDOW_BITS)
        content = bytearray()
        pos = start
        while not decompressor.eof:
            chunk = self._read(pos, _INFLATE_STEP)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not b"WARC/".startswith(content[:5]):
                return None
            pos += len(chunk)

        header, _, rest = bytes(content).partition(_BLANK_LINE)
        fields = _parse_header_fields(header)
        block = rest.removesuffix(_BLANK_LINE)
        if not _VERSION_LINE.match(header) or not _MANDATORY_FIELDS <= fields.keys():
            return None
        if fields["content-length"].lstrip("0") != str(len(block)).lstrip("0"):
            return None
        return _Record(start, pos - len(decompressor.unused_data), fields, block)

    def _read(self, pos: int, size: int) -> bytes:
        size = min(size, self._size - pos)
        if (
            not self._buffer_start
            <= pos
            <= self._buffer_start + len(self._buffer) - size
        ):
            self._buffer, self._buffer_start = self._file.read_at(_READ_AHEAD, pos), pos
        return self._buffer[pos - self._buffer_start : pos - self._buffer_start + size]


def _parse_header_fields(header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}


def _record_to_row(path: str, record: _Record) -> dict:
    fields = record.fields
    is_http = fields.get("content-type", "").startswith("application/http")
    page_id = fields.get("warc-page-id", "")
    return {
        "path": path,
        "offset": record.start,
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to_record": fields.get("warc-refers-to"),
        "date": fields["warc-date"],
        "url": fields.get("warc-target-uri"),
        "page_id": int(page_id) if re.fullmatch(r"-?[0-9]+", page_id) else None,
        "declared_digest": fields.get("warc-payload-digest"),
        "payload": record.block.partition(_BLANK_LINE)[2] if is_http else record.block,
    }
