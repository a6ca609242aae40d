"""Tests that WARC archives round-trip and each record is read exactly once for any split size."""

import gzip
import hashlib
import random

import pytest
from pyspark.errors import PythonException

from ratebook.llm import queries, warc
from tests.llm.samples import to_multiset, prose, table, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def member(record_id: int, payload: bytes, level: int = 6) -> bytes:
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:test:{record_id}>\r\n"
        f"WARC-Date: 2020-01-01T00:00:00Z\r\nContent-Length: {len(payload)}\r\n\r\n"
    )
    return gzip.compress(header.encode() + payload + b"\r\n\r\n", level)


def expected_records(pages: list[tuple]) -> list[tuple]:
    result = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = min(
            (i for i, _, other_html in pages if other_html == html and i is not None),
            default=None,
        )
        is_revisit = len(payload) >= 100 and original_id != page_id
        type_and_ref = ("revisit", original_id) if is_revisit else ("response", None)
        result.append((page_id, payload, *type_and_ref))
    return result


@pytest.mark.parametrize("split_bytes", [97, 5000, 10**9])
def test_reads_each_record_once_across_splits_with_nested_archives(
    spark, tmp_path, split_bytes
):
    random_bytes = random.Random(0).randbytes
    # These payloads are crafted to look like the start of a record.
    nested_archive = b"".join(member(1000 + n, random_bytes(2000)) for n in range(45))
    payloads = [
        b"",
        b"\x1f\x8b\x08" * 50,
        nested_archive,
        random_bytes(9000),
        member(99, b"inner"),
    ]
    members = [member(n, payload, level=0) for n, payload in enumerate(payloads)]
    (tmp_path / "crawl 1.warc.gz").write_bytes(b"".join(members))
    records = warc.read_warc(warc.find_archives(spark, str(tmp_path)), split_bytes)
    assert to_multiset(records.select("record_id", "offset", "payload")) == to_multiset(
        (f"<urn:test:{n}>", sum(map(len, members[:n])), payload)
        for n, payload in enumerate(payloads)
    )


@pytest.mark.parametrize("damaged", [0, 20, 39])
def test_corrupt_record_raises_error(spark, tmp_path, damaged):
    members = [member(n, random.Random(n).randbytes(5000)) for n in range(40)]
    # Simulate corruption by truncating one gzip member.
    members[damaged] = members[damaged][:-20]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(members))
    with pytest.raises(PythonException, match="is damaged"):
        warc.read_warc(
            warc.find_archives(spark, str(tmp_path)), split_bytes=7000
        ).collect()


def test_edge_case_pages_round_trip(spark, tmp_path, no_broadcasts):
    pages = [
        *((n, f"http://a.example/{n}", "é" * 50) for n in (7, 3, 9, None)),
        *((n, None, "x" * 99) for n in (11, 12)),
        *((n, "", html) for n, html in ((13, None), (14, ""), (15, prose(1, 200_000)))),
        *[
            (
                16,
                "http://a.example/a b\r\nWARC-Type: revisit",
                "\r\n\r\nWARC/1.1\r\n" * 20,
            )
        ]
        * 2,
    ]
    pages_df = with_conflicting_columns(
        table(spark, pages, PAGES_SCHEMA), "payload", "digest", "original"
    )
    records = warc.read_warc(
        warc.write_warc(pages_df, str(tmp_path), max_file_bytes=900), 50_000
    )
    resolved = warc.resolve_revisits(records, ["payload"])
    assert to_multiset(
        resolved.select("page_id", "payload", "record_type", "refers_to")
    ) == to_multiset(expected_records(pages))
    escaped_url = "http://a.example/a%20b%0D%0AWARC-Type:%20revisit"
    assert records.filter("page_id = 16").first().url == escaped_url
    assert all(
        gzip.decompress(p.read_bytes()).startswith(b"WARC/1.1\r\n")
        for p in tmp_path.glob("*.gz")
    )
    with pytest.raises(FileExistsError):
        warc.write_warc(pages_df, str(tmp_path))


def test_empty_input(spark, tmp_path):
    assert (
        warc.read_warc(
            warc.write_warc(table(spark, [], PAGES_SCHEMA), str(tmp_path))
        ).collect()
        == []
    )


def test_archived_pages_query_on_realistic_pages_with_duplicates(
    spark, stored, tmp_path
):
    pages = stored("pages", "page_id", "url", "html")
    pages += [(1000 + n, None, pages[n % 3][2]) for n in range(100)]
    table(spark, pages, PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert to_multiset(queries.archived_pages(spark, str(tmp_path))) == to_multiset(
        (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        for page_id, payload, *type_and_ref in expected_records(pages)
    )
