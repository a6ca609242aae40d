"""Generate small input tables that cover the edge cases their schemas allow.

All data is synthetic, including the corrupted archives and text. Keys are skewed: one code, unit,
source and page each account for about a third of their table. Values and dates have low
cardinality, so duplicates, ties, reversions and conflicts are common.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.helpers import sheet, build_zip_archive

SITE = "https://fees.example"
HOT_CODE = "00017"
CODES = [f"{number:05d}" for number in range(100, 124)] + [
    "A01",
    "a01",
    "Café",
    " 00100",
    "100",
]
EDGE_CASE_CODES = [None, "", "000", "ß1", "😀" * 50, "Ａ", "X" * 51]
VALUES = ["0", "0.5", "1.5", "1.50", " 2.25 ", "2.0000005", "4e0", "-1.25", "12.5"]
INVALID_VALUES = [
    None,
    "",
    "nan",
    "1,50",
    "9" * 33,
    "\t1.5",
    "1.5\n",
    "１",
    "0." + "0" * 50,
]
INVALID_TIMESTAMPS = [
    "2023-02-30 00:00:00",
    "2023-10-01",
    "2023-10-01T00:00:00",
    "2023-10-01 24:00:00",
]
MONTH_NAMES = {1: "January", 4: "APRIL", 7: "july", 10: "October"}


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    archives = _generate_archives(rng)
    events = ["Start", "Start", "End", "end", "Error"]
    errors = ["Fetch: a", "Fetch: b: c", " Fetch:", "lost", ""]
    return {
        "accounting_units": [
            ("U1", "One"),
            ("U1", "Uno"),
            ("02",),
            (" U3",),
            (None, "x"),
            ("U9",),
        ],
        "charges": _generate_charges(rng),
        "rate_history": _generate_history(rng),
        "staged_rates": _generate_staged_rates(rng),
        "release_archives": archives,
        "site_pages": _generate_pages(rng, archives),
        "held_files": [
            ("rvu22a-1.zip", True),
            ("rvu22a-1.zip.bak", True),
            ("rvu22a-2.v2.zip", True),
            ("rvu22b-2.zip", True),
            ("rvu22b-1.ZIP", True),
            ("rvu22c-1.zip", False),
            ("rvu19a-withdrawn.zip", True),
        ],
        "process_log": _log(rng, 300, events),
        "error_log": _log(rng, 80, errors, ["", None]),
    }


def _random_code(rng: random.Random) -> str | None:
    return rng.choices(
        [HOT_CODE, rng.choice(CODES), rng.choice(EDGE_CASE_CODES)], [7, 12, 1]
    )[0]


def _maybe_replace(rng: random.Random, value, *replacements):
    return rng.choice(replacements) if rng.random() < 0.06 else value


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 10)


def _random_quarter_start(rng: random.Random, year: int) -> datetime:
    # 02:30 on 14 March 2021 falls in New York's daylight saving time (DST) gap.
    if rng.random() < 0.2:
        return datetime(
            year, *rng.choice([(3, 14, 2, 30), (12, 31, 0, 0, 0, 1), (7, 1, 12)])
        )
    return datetime(year, rng.choice(list(MONTH_NAMES)), 1)


def _generate_charges(rng: random.Random) -> list[tuple]:
    rows = []
    for charge_id in range(900):
        service_time = _random_quarter_start(rng, rng.choice([2020, 2021, 2022]))
        service_time += timedelta(rng.choice([-1, 0, 1, 40]))
        rows.append(
            (
                charge_id,
                _maybe_replace(rng, rng.randrange(200), None),
                _maybe_replace(rng, _random_code(rng), "unknown", "0a01 "),
                rng.choice(["U1", "U1", "U1", "02", "02", " U3", "U3", "2", None]),
                _maybe_replace(rng, rng.randrange(40), None),
                _maybe_replace(rng, service_time.date(), None, date(1900, 1, 1)),
                _random_quarter_start(rng, service_time.year)
                + timedelta(rng.randrange(0, 60, 10)),
                _maybe_replace(rng, rng.choice([1, 1, 3, -1]), 0, None),
                _maybe_replace(rng, Decimal(rng.randrange(-500, 90_000)) / 100, None),
            )
        )
    return _with_duplicates(rng, rows) + [rows[0]] * 300


def _generate_history(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(330):
        year = rng.choice([2018, 2020, 2021])
        rows.append(
            (
                _maybe_replace(rng, year, None, year - 1, 9999, 2_000_000_000),
                _random_code(rng),
                _maybe_replace(
                    rng, Decimal(rng.choice(VALUES)).quantize(Decimal("1e-6")), None
                ),
                _maybe_replace(rng, _random_quarter_start(rng, year), None),
                rng.choice(
                    [
                        None,
                        _random_quarter_start(rng, year),
                        _random_quarter_start(rng, year + rng.randrange(2)),
                    ]
                ),
                _maybe_replace(
                    rng,
                    _random_quarter_start(rng, year)
                    + timedelta(rng.randrange(0, 60, 10)),
                    None,
                ),
            )
        )
    # The 2022 rows are valid, so loads make progress before failing on a conflict with 2023 rows.
    january = datetime(2022, 1, 1)
    next_april = datetime(2023, 4, 1)
    valid_rows = [
        (2022, code, Decimal("1.5"), january, None, january)
        for code in [HOT_CODE, *CODES[::2]]
    ]
    conflicting_rows = [
        (
            rng.choice([2022, 2023, None]),
            code,
            rng.choice([Decimal(4), None]),
            next_april,
            end_date,
        )
        for code in rng.choices(CODES[:8], k=12)
        for end_date in [rng.choice([None, None, datetime(2023, 7, 1)])]
    ]
    return _with_duplicates(rng, rows + conflicting_rows) + valid_rows


def _generate_staged_rates(rng: random.Random) -> list[tuple]:
    rows, load_time = [], "2023-12-31 23:59:59.5"
    for index, day in enumerate(rng.sample(range(1, 360), 130)):
        effective_date = f"{date(2022, 1, 1) + timedelta(day)} 06:00:00"
        rows.append(
            (
                f"rvu22h-{index // 3:03d}",
                HOT_CODE,
                rng.choice(VALUES),
                effective_date,
                load_time,
            )
        )
    for year, suffixes in ((22, "bcd"), (23, ["a", "b", "br", "c", "cr", "d"])):
        for suffix in suffixes:
            effective_date = (
                f"20{year}-{list(MONTH_NAMES)['abcd'.index(suffix[0])]:02d}-01 00:00:00"
            )
            for index, code in enumerate(CODES):
                name = f"rvu{year}{suffix}-{_maybe_replace(rng, index // 3, index // 3 + 1)}"
                name = name.upper() if name == "rvu22d-1" else name
                rows.append((name, code, rng.choice(VALUES), effective_date, load_time))
    edge_case_rows = [
        (
            rng.choice(["rvu23e", "rvu23é", "rvu23😀", "rvu23Ａ"]),
            rng.choice(CODES[:6] + EDGE_CASE_CODES),
            rng.choice(VALUES * 3 + INVALID_VALUES),
            rng.choice(
                ["2023-10-01 00:00:00", "2023-10-01 00:00:00.000"] * 9
                + [None, *INVALID_TIMESTAMPS]
            ),
            _maybe_replace(rng, load_time, "NaT", f"{load_time}000000"),
        )
        for _ in range(90)
    ]
    return rows + _with_duplicates(rng, edge_case_rows)


def _generate_sheet(
    rng: random.Random, title: str, codes: list[str], *extra_rows: tuple
) -> bytes:
    rows = [
        (code, rng.choice(["", "NA", "null"]), rng.choice(VALUES)) for code in codes
    ]
    rows += [(code, rng.choice(["26", " "]), "bad") for code in codes[:3]]
    rows += [
        ("NA", "", "1"),
        *(("unbilled", "", value) for value in ("n/a", "7", "8")),
        *extra_rows,
    ]
    if rng.random() < 0.5:
        return sheet(title, [*rows, ("short",)])
    alt_layout_rows = [
        ('a "b",\r\nc', value, modifier, "9.9", code) for code, modifier, value in rows
    ]
    return sheet(title, alt_layout_rows, ("N/A", "RVU", "MOD", "RVU", "HCPCS")).replace(
        b"\r\n,", b"\n\n,"
    )


def _generate_archives(rng: random.Random) -> list[tuple]:
    archives = {}
    for series in (1, 2, 3):
        for name in (
            "22a",
            "22b",
            "22c",
            "22d",
            "23a",
            "23b",
            "23br",
            "23c",
            "23cr",
            "23d",
        ):
            month = list(MONTH_NAMES.values())["abcd".index(name[2])]
            codes = rng.sample(CODES[series - 1 :: 3], 7)
            codes += [HOT_CODE] if name > "23a" or series == 1 else []
            title = f"FY20{name[:2]} rates\N{NO-BREAK SPACE}{month}{rng.choice(['', ','])} v1.2"
            rate_sheet = _generate_sheet(
                rng, title, codes if name != "22a" or series < 3 else []
            )
            archives[f"rvu{name}-{series}.zip"] = build_zip_archive(
                ("notes/", b""),
                ("RVU résumé.CSV", b"decoy"),
                (f"data/zRvu_{month}.csv", rate_sheet),
                ("aRVU_DEC.csv", b"decoy"),
            )
    valid_sheet = _generate_sheet(rng, "2023 October", CODES[:5])
    edge_case_sheets = {
        "unreadable-byte": valid_sheet + b"\x81",
        "unreadable-quote": valid_sheet + b'x,"never closed\r\n',
        "no-year": _generate_sheet(rng, "2023.5 October", []),
        "no-month": _generate_sheet(rng, "2023 Octobers", []),
        "no-label": sheet("2023 October", [("A01", "", "1")], ("HCPCS", "mod", "RVU")),
        "no-records": b"\r\n\n",
        "few-records": b"a\n,,2023 May",
        "no-data": sheet("2023 May", []),
        "bad-row": _generate_sheet(
            rng, "2023 October", [], ("A01", "", "1"), ("A01", "", "one")
        ),
        "long-value": _generate_sheet(rng, "2023 October", [], ("A01", "", "0" * 51)),
        "long-code": _generate_sheet(rng, "2023 October", [], ("X" * 51, "", "1")),
        "repeated": _generate_sheet(
            rng, "2023 October", [], ("A01", "", "1"), ("A01", "", "1")
        ),
        "long": _generate_sheet(
            rng, "2023 October", [f"L{n}" for n in range(2500)] + CODES[:2]
        ),
    }
    archives |= {
        f"rvu23x-{name}.zip": build_zip_archive(("RVU.csv", content))
        for name, content in edge_case_sheets.items()
    }
    valid_archive = build_zip_archive(("RVU.csv", valid_sheet))
    archives |= {
        "rvu23y-empty.zip": b"",
        "rvu23y-cut.zip": valid_archive[:-30],
        "rvu23y-damaged.zip": valid_archive[:60] + bytes(20) + valid_archive[80:],
        "rvu23y-no-sheet.zip": build_zip_archive(("geo.csv", valid_sheet)),
        "rvu23y-twins.zip": build_zip_archive(
            ("RVU.csv", valid_sheet), ("RVU.csv", b"second")
        ),
        "rvu23d-1.v2.zip": valid_archive,
        "rvu23z.ZIP": valid_archive,
        "_rvu23 a+b 100%: [é]/x.zip": valid_archive,
        ".zip": valid_archive,
    }
    return [
        (
            name,
            f"{SITE}/files/{name.split('.')[0]}.zip?a=1&b=2",
            _random_quarter_start(rng, 2023),
            content,
        )
        for name, content in archives.items()
    ]


def _generate_anchor(rng: random.Random, href: str) -> str:
    templates = [
        '<a href="{}">x</a>',
        "<A title='a > b' HREF = '{}'>",
        '<a\ndata-href="/rvu99.zip" href="/rvu98.zip" href={}>',
    ]
    return rng.choice(templates).format(href.replace("&", "&amp;"))


def _generate_pages(rng: random.Random, archives: list[tuple]) -> list[tuple]:
    ignored_markup = '<!-- <a href="/rvu97.zip"> --><SCRIPT>"<a href=/rvu96.zip>"</SCRIPT><a id=x><a href>'

    def build_page(*hrefs: str) -> str:
        return "".join(_generate_anchor(rng, href) for href in hrefs) + ignored_markup

    releases = sorted(
        {name.split(".")[0] for name, *_ in archives if name.startswith("rvu2")}
    )
    invalid_links = ["/f/rvu15d", "/f/rvu", "/f/rvu22a/", "/f/RVU16.5", "/f/other22"]
    links_without_archive = ["/RVU/x020", f"/f/rvu{'9' * 400}", "rvu24a.v2"]
    pages = []
    for page_number in range(20):
        release_links = [
            "/old/rvu22b-1",
            *(f"/f/{name}" for name in releases[page_number::20]),
        ]
        release_links += rng.sample(invalid_links + links_without_archive, 3)
        pagination_links = [
            f"list?size=9&page={adjacent_page}"
            for adjacent_page in (page_number - 1, page_number + 1)
        ]
        pages.append(
            (
                f"list?size=9&page={page_number}",
                "index",
                build_page(*release_links, *pagination_links),
            )
        )
    pages.append(("list?size=9&page=19", "index", build_page("/f/rvu22b-1")))
    for name in releases:
        links = [
            "/draft.zip",
            f"/files/{name}.zip?a=1&b=2",
            "/X.ZIP",
            "list?size=9&page=12",
        ]
        pages.append((f"/f/{name}", "detail", build_page(*links)))
        pages.append((f"/f/{name}", "detail", None))
    for _ in range(70):
        html = rng.choice(
            [None, build_page(), build_page("/a.zip"), build_page("/b.zip")]
        )
        pages.append(("/f/busy", "detail", html))
    pages += [
        ("orphan", "other", build_page("/f/rvu30a")),
        ("/RVU/x020", "detail", build_page()),
    ]
    return [
        (
            index * 1_000_003,
            f"{SITE}/{path}",
            page_type,
            _random_quarter_start(rng, 2023),
            html,
        )
        for index, (path, page_type, html) in enumerate(pages)
    ]


def _log(rng: random.Random, n_rows: int, *column_choices: list) -> list[tuple]:
    def random_timestamp() -> datetime:
        base_time = rng.choice([datetime(2021, 3, 14), datetime(2021, 12, 31, 12)])
        return base_time + timedelta(
            hours=rng.randrange(60) / 2, microseconds=rng.choice([0, 0, 1])
        )

    sources = ["busy", "busy", "Busy", "a", "b", ""]
    rows = [
        (*map(rng.choice, (sources, *column_choices)), random_timestamp())
        for _ in range(n_rows)
    ]
    return _with_duplicates(rng, rows)
