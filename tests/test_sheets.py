"""Tests for reading archives and sheets. All inputs, including the corrupt ones, are synthetic."""

import zipfile
from datetime import datetime
from decimal import Decimal

from ratebook.operators import sheets
from ratebook.operators.discovery import filter_archive_files
from ratebook.operators.extract import extract_rates
from ratebook.publisher import Publisher
from ratebook.schemas import BILLED_CODES, RELEASE_ARCHIVES
from ratebook.sources import archives as readers
from ratebook.sources.landing import land_files, list_folder, read_file_bytes
from tests.helpers import assert_rows_equal, create_dataframe, sheet, build_zip_archive

FILES_TABLE = RELEASE_ARCHIVES.only("file_name", "file_bytes")
LOAD_TIME = datetime(2024, 5, 6, 7, 8, 9)


def archives(spark, **contents: bytes):
    files = [(f"{name}.zip", content) for name, content in contents.items()]
    return filter_archive_files(create_dataframe(spark, FILES_TABLE, files))


def parse_sheet_records(spark, csv_bytes: bytes) -> list[list]:
    chunks_df = readers.read_sheets(
        archives(spark, only=build_zip_archive(("RVU.csv", csv_bytes)))
    )
    return [
        row.fields
        for row in sheets.sheet_records(chunks_df).orderBy("rec_no").collect()
    ]


def test_csv_parsing_preserves_fields_of_each_record(spark):
    csv_bytes = b'a, b ,"c,""d""\r\ne"\r\n\r\n\n,,\nNA,na, \x96\nlone\rreturn,"x"y'
    assert parse_sheet_records(spark, csv_bytes) == [
        ["a", " b ", 'c,"d"\r\ne'],
        [None, None, None],
        [None, "na", " –"],
        ["lone\rreturn", "xy"],
    ]


def test_sheet_over_memory_limit_is_streamed_all_or_nothing(spark, monkeypatch):
    monkeypatch.setattr(readers, "_LARGEST_HELD_SHEET", 100)
    monkeypatch.setattr(readers, "_CHARACTERS_PER_READ", 7)
    records = [
        [str(index), "two\r\nlines"]
        for index in range(2 * readers.RECORDS_PER_CHUNK + 1)
    ]
    csv_bytes = "".join(f'{index},"{cell}"\r\n' for index, cell in records).encode()
    assert parse_sheet_records(spark, csv_bytes) == records
    assert parse_sheet_records(spark, csv_bytes + b'"') == []


def test_invalid_archives_get_first_matching_rejection_reason(spark):
    def build_rates_archive(*rows, title="2022 April"):
        return build_zip_archive(("RVU.csv", sheet(title, rows)))

    encrypted = bytearray(build_rates_archive())
    encrypted[encrypted.index(zipfile.stringCentralDir) + 8] |= 1
    result = extract_rates(
        archives(
            spark,
            page=b"<html>Not found</html>",
            decoy=build_zip_archive(("RVU.CSV", sheet("2022 April", []))),
            encrypted=bytes(encrypted),
            open_quote=build_zip_archive(("RVU.csv", b'"')),
            blank=build_zip_archive(("RVU.csv", b"")),
            monthless=build_rates_archive(("A", "", "word"), title="2022"),
            short=build_zip_archive(("RVU.csv", b",,2022 April")),
            both=build_rates_archive(("A", "", "1"), ("A", "", "1"), ("B", "", "")),
            twice=build_rates_archive(("A", "", "1"), ("A", "NA", "1")),
            fine=build_rates_archive(
                ("A", "", "1.5"), ("A", "26", "x"), ("a", "", "x"), ("B", " ", "x")
            ),
        ),
        create_dataframe(spark, BILLED_CODES, [("A",), ("B",), (None,)]),
        LOAD_TIME,
    )
    assert dict(result.verdicts.select("release_name", "reason").collect()) == {
        "page": "not_zip",
        "decoy": "no_sheet",
        "encrypted": "unreadable",
        "open_quote": "unreadable",
        "blank": "no_year",
        "monthless": "no_month",
        "short": "no_label",
        "both": "bad_row",
        "twice": "repeated_code",
        "fine": None,
    }
    assert_rows_equal(
        result.rates.select("code", "rvu", "effective_date", "insert_dttm"),
        [("A", "1.5", "2022-04-01 00:00:00.000000", "2024-05-06 07:08:09.000000")],
    )


def test_month_falls_back_to_sheet_name_but_year_does_not(spark):
    cases = {
        ("2022 Rates January Release", "RVU22_OCT.csv"): (
            datetime(2022, 1, 1),
            "title",
        ),
        ("2022 Rates", "RVU22_October.csv"): (datetime(2022, 10, 1), "member"),
        ("2022 Rates April, revised", "RVU22_jul.csv"): (
            datetime(2022, 7, 1),
            "member",
        ),
        ("2022 Rates", "RVU22_V2_JUL.csv"): (None, "no_month"),
        ("Rates April", "RVU2022_APR.csv"): (None, "no_year"),
        ("v2 2022 April", "RVU.csv"): (None, "no_year"),
    }
    contents = {
        name: build_zip_archive((name, sheet(title, []))) for title, name in cases
    }
    dates_df = sheets.extract_effective_dates(
        readers.read_sheet_heads(archives(spark, **contents))
    )
    assert_rows_equal(
        dates_df.select("title", "member_name", "effective_date", "date_source"),
        [(*inputs, *expected) for inputs, expected in cases.items()],
    )


def test_extract_rates_supports_custom_publisher_config(spark):
    publisher_config = Publisher(
        release_token="tariff",
        sheet_marker=".txt",
        encoding="utf-8",
        title_cell=0,
        label_record=1,
        code_label="Item",
        modifier_label="Variant",
        value_label="Points",
        missing_cells=("", "-"),
    )
    csv_text = "March 2025\nPoints,Item,Variant\n2.5,Ω1,-\n9,Ω1,night\n3,NA,\n"
    archives_df = archives(
        spark, spring=build_zip_archive(("Tariff.txt", csv_text.encode()))
    )
    billed_df = create_dataframe(spark, BILLED_CODES, [("Ω1",), ("NA",)])
    rates_df = extract_rates(archives_df, billed_df, LOAD_TIME, publisher_config).rates
    start_date = datetime(2025, 3, 1)
    assert_rows_equal(
        rates_df.select("code", "unit_value", "start_date"),
        [("Ω1", Decimal("2.5"), start_date), ("NA", Decimal(3), start_date)],
    )


VALID_FILE_NAMES = [
    *(
        "a.zip",
        "_b.zip",
        ".zip",
        "c d+e%41.zip",
        "g:[h]*.zip",
        "é.zip",
        "i.zip._COPYING_",
    ),
    *("rvu%2022d.zip", "rvu22c%2Ev2.zip", "j.zip.gz", "rvu22b-" + "料" * 28 + ".zip"),
]


def scan_folder(spark, folder: str):
    return read_file_bytes(list_folder(spark, folder)).select("file_name", "file_bytes")


def test_file_names_round_trip_through_landing_folder(spark, tmp_path):
    names = [*VALID_FILE_NAMES, "f/g.zip", "k" * 300 + ".zip"]
    files = [(name, name.encode()) for name in names] + [("empty.zip", b"")]
    assert_rows_equal(
        read_file_bytes(
            land_files(create_dataframe(spark, FILES_TABLE, files), str(tmp_path))
        ),
        files,
    )
    assert len(list(tmp_path.iterdir())) == len(files)


def test_folder_scan_preserves_file_names(spark, tmp_path):
    folder = tmp_path / "landing%20zone"
    folder.mkdir()
    files = [(name, name.encode()) for name in VALID_FILE_NAMES] + [(".part.zip", b"")]
    for name, content in files:
        (folder / name).write_bytes(content)
    assert_rows_equal(scan_folder(spark, str(folder)), files)


def test_folder_scan_skips_subfolders(spark, tmp_path):
    folder = tmp_path / "landing zone"
    for name in (
        "top.zip",
        "old/inner.zip",
        "year=2022/inner.zip",
        "named.zip/inner.zip",
    ):
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(b"x")
    assert_rows_equal(scan_folder(spark, str(folder)), [("top.zip", b"x")])
