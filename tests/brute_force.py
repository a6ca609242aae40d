"""Row-by-row Python reference implementations of the jobs that cannot be expressed in SQL."""

import calendar
import io
import re
import zipfile
import zlib
from collections import Counter, defaultdict, namedtuple
from dataclasses import dataclass, field
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal, InvalidOperation
from functools import cached_property
from html.parser import HTMLParser
from itertools import groupby
from statistics import median
from types import SimpleNamespace

import pyarrow.parquet as pq

from ratebook.plans.staged_sql import TYPED_STAGING
from ratebook.publisher import NA_VALUES
from tests.helpers import query_duckdb

SITE = "https://fees.example"
LOAD_TIME = datetime(2024, 1, 1)
SHEET_NAME_PATTERN = re.compile(r"(?s)(?=.*\.csv).*(?i:rvu)")


def extract_links(html: str | None) -> list[str]:
    links = []

    class AnchorParser(HTMLParser):
        def handle_starttag(self, tag, attrs):
            if tag == "a" and "href" in dict(attrs):
                links.append(dict(attrs)["href"] or "")

    AnchorParser().feed(html or "")
    return links


def find_last_archive_link(html: str) -> str | None:
    return next(
        (href for href in reversed(extract_links(html)) if ".zip" in href), None
    )


def extract_first_number(text: str | None) -> str:
    match = re.search(r"[0-9]+(\.[0-9]+)?", text or "")
    return match[0] if match else ""


def rate(text: str | None) -> Decimal | None:
    if not re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text or ""
    ):
        return None
    try:
        return Decimal(text).quantize(Decimal("1e-6"), ROUND_HALF_UP, Context(prec=38))
    except InvalidOperation:
        return None


def parse_csv_records(text: str) -> list[list[str | None]]:
    cell_pattern = re.compile(
        r'(?:"((?:[^"]|"")*+)"|(?!"))((?:(?!\r\n)[^,\n])*)(,|\r?\n|\Z)'
    )
    records, cells, position = [], [], 0
    while position < len(text) or cells:
        match = cell_pattern.match(text, position)
        if not match:
            raise ValueError("the text ends inside quotes")
        quoted, unquoted, delimiter = match.groups()
        position = match.end()
        if cells or quoted is not None or unquoted or delimiter == ",":
            cells.append((quoted or "").replace('""', '"') + unquoted)
        if cells and delimiter != ",":
            records.append([None if value in NA_VALUES else value for value in cells])
            cells = []
    return records


def midnight(day) -> datetime:
    return datetime.combine(day, datetime.min.time())


def cell_at(cells: list, position: int):
    return cells[position] if position < len(cells) else None


@dataclass
class Archive:
    """A landed archive, parsed up to the first error."""

    file_name: str
    url: str | None
    landed_at: datetime
    file_bytes: bytes
    members: list[zipfile.ZipInfo] = field(default_factory=list)
    sheet: zipfile.ZipInfo | None = None
    unpacked: bytes | None = None
    records: list[list] = field(default_factory=list)
    problem: str | None = "not_zip"

    def __post_init__(self):
        self.release_name = self.file_name.partition(".")[0]
        self.series = (
            self.release_name.rpartition("-")[2] if "-" in self.release_name else ""
        )
        try:
            archive = zipfile.ZipFile(io.BytesIO(self.file_bytes))
            self.members, self.problem = archive.infolist(), "no_sheet"
            self.sheet = next(
                m for m in self.members if SHEET_NAME_PATTERN.match(m.filename)
            )
            self.problem = "unreadable"
            self.unpacked = archive.read(self.sheet)
            self.records, self.problem = (
                parse_csv_records(self.unpacked.decode("windows-1252")),
                None,
            )
        except (zipfile.BadZipFile, zlib.error, StopIteration, ValueError):
            pass

    @property
    def title(self) -> str | None:
        return cell_at(self.records[0], 2) if self.records else None

    @cached_property
    def dating(self) -> tuple[datetime | None, str]:
        year = extract_first_number(self.title)
        if not re.fullmatch("[1-9][0-9]{3}", year):
            return None, "no_year"
        months = [name.lower() for name in calendar.month_name]
        for word in self.title.lower().split():
            if word in months:
                return datetime(int(year), months.index(word), 1), "title"
        name_part = cell_at(self.sheet.filename.lower().split("_"), 1) or ""
        for month in range(1, 13):
            if name_part.startswith(months[month][:3]):
                return datetime(int(year), month, 1), "member"
        return None, "no_month"

    @cached_property
    def lines(self) -> list[tuple] | None:
        """The (record number, code, modifier, value) tuples, or None if a header is missing."""
        labels = cell_at(self.records, 9) or []
        required_labels = ("HCPCS", "MOD", "RVU")
        if not set(required_labels) <= set(labels):
            return None
        return [
            (
                record_no,
                *(cell_at(cells, labels.index(label)) for label in required_labels),
            )
            for record_no, cells in enumerate(self.records[10:], start=10)
        ]

    @property
    def rates(self) -> list[tuple]:
        return [
            (record_no, code, text, rate(text))
            for record_no, code, modifier, text in self.lines or []
            if modifier is None and code is not None
        ]

    def billed_rates(self, billed_codes: set) -> list[tuple]:
        return [row[1:] for row in self.rates if row[1] in billed_codes]

    def reject_reason(self, billed_codes: set) -> str | None:
        rows = self.billed_rates(billed_codes)
        if self.problem or not self.dating[0]:
            return self.problem or self.dating[1]
        if self.lines is None:
            return "no_label"
        if any(
            value is None or max(len(code), len(text)) > 50
            for code, text, value in rows
        ):
            return "bad_row"
        return "repeated_code" if len({row[0] for row in rows}) < len(rows) else None

    def staged(self, billed_codes: set) -> list[tuple]:
        date = self.dating[0]
        return [
            (code, value, date, LOAD_TIME)
            for code, _, value in self.billed_rates(billed_codes)
        ]


Version = namedtuple("Version", "yr code value start end stamp")


class History:
    """An SCD Type 2 history that merges staged (code, value, date, load time) rows one by one."""

    def __init__(self, rows=(), reopen: bool = False):
        self.reopen = reopen
        self.by_code = defaultdict(list)
        for row in rows:
            self.by_code[row[1]].append(Version(*row))

    @property
    def rows(self) -> list[tuple]:
        return [row for rows in self.by_code.values() for row in rows]

    def apply(self, code, value, date, load_time) -> tuple[int, int] | None:
        """Merge a row and return (inserted, closed) counts, or skip it and return None on conflict."""

        def has_duplicate_key(row) -> bool:
            return (
                sum((other.start, other.end) == (row.start, row.end) for other in rows)
                > 1
            )

        rows, yr = list(self.by_code[code]), date.year
        matching_rows = [row for row in rows if (row.yr, row.value) == (yr, value)]
        should_insert = (
            all(row.end for row in matching_rows) if self.reopen else not matching_rows
        )
        if should_insert:
            rows.append(Version(yr, code, value, date, None, load_time))
            if has_duplicate_key(rows[-1]):
                return None
        indices_to_close = [
            i
            for i, row in enumerate(rows)
            if row.yr == yr and row.value not in (None, value) and row.end is None
        ]
        for i in indices_to_close:
            rows[i] = rows[i]._replace(end=date)
        if any(has_duplicate_key(rows[i]) for i in indices_to_close):
            return None
        self.by_code[code] = rows
        return int(should_insert), len(indices_to_close)

    def apply_each(self, staged) -> list[tuple]:
        """Merge the non-conflicting rows and return the conflicting ones."""
        return [row for row in staged if self.apply(*row) is None]

    def apply_whole(self, staged) -> tuple[int, int] | None:
        """Merge a release atomically. Return (inserted, closed) counts, or None on any conflict."""
        snapshot = {row[0]: self.by_code[row[0]] for row in staged}
        counts = [self.apply(*row) for row in staged]
        if None in counts:
            self.by_code.update(snapshot)
            return None
        return sum(inserted for inserted, _ in counts), sum(
            closed for _, closed in counts
        )

    def rate_on(self, code, as_of: datetime) -> Decimal | None:
        return self.version_on(code, as_of)[1]

    def version_on(self, code, as_of: datetime | None) -> tuple:
        versions = [
            (start, value)
            for yr, _, value, start, end, _ in self.by_code[code]
            if None not in (code, value, start, as_of)
            if yr == as_of.year and start <= as_of < (end or datetime.max)
        ]
        return max(versions, default=(None, None))


def compute_statistics(history: list[tuple]):
    keys = [(code, start, end) for _, code, _, start, end, _ in history]
    for index, name in enumerate(("code", "start_date", "end_date")):
        values = [key[index] for key in keys if key[index] is not None]
        distinct = {
            value.isoformat(" ", "microseconds") if index else value for value in values
        }
        bounds = min(distinct, default=None), max(distinct, default=None)
        yield name, len(keys), len(keys) - len(values), len(distinct), *bounds
    yield "joint", len(keys), sum(None in key for key in keys), len(
        set(keys)
    ), None, None


class BruteForceOracle:
    """Computes each job's expected rows in a method named after the job."""

    def __init__(self, source: str, as_of: datetime = datetime.max):
        self.source, self.as_of = source, as_of
        self.pages = sorted(self._read("site_pages"), key=lambda page: page.page_id)
        self.latest = {page.url: page for page in self.pages if page.html is not None}
        self.held = Counter(
            file.file_name.partition(".")[0]
            for file in self._read("held_files")
            if file.is_file and ".zip" in file.file_name
        )
        units = {unit.unit_code for unit in self._read("accounting_units")} - {None}
        self.charges = {
            c.charge_id: c for c in self._read("charges") if c.unit_code in units
        }
        self.billed = {charge.code for charge in self.charges.values()}
        self.stored = [tuple(vars(row).values()) for row in self._read("rate_history")]
        self.archives = sorted(
            (
                Archive(**vars(f))
                for f in self._read("release_archives")
                if ".zip" in f.file_name
            ),
            key=lambda archive: (archive.release_name, archive.file_name),
        )
        self.accepted = [a for a in self.archives if not a.reject_reason(self.billed)]
        self.new = [
            archive
            for archive in self.accepted
            if archive.release_name not in self.held
        ]
        self.by_url = {
            a.url: a for a in sorted(self.archives, key=lambda a: a.file_name) if a.url
        }

    def _read(self, table: str) -> list[SimpleNamespace]:
        rows = pq.read_table(f"{self.source}/{table}.parquet").to_pylist()
        arrival_cols = {"fetched_at", "landed_at", "posted_at"}
        visible = (
            row
            for row in rows
            if all(row[c] <= self.as_of for c in arrival_cols & set(row))
        )
        return [SimpleNamespace(**row) for row in visible]

    def page_links(self):
        return [
            (p.page_id, p.url, *link)
            for p in self.pages
            for link in enumerate(extract_links(p.html))
        ]

    def _index_links(self):
        for page in self.pages:
            for href in extract_links(page.html):
                if page.page_kind == "index" and "rvu" in href.lower():
                    name = href.rpartition("/")[2]
                    yield name, extract_first_number(name), href, page

    def _sightings(self):
        links_by_release = defaultdict(list)
        for name, number, href, page in self._index_links():
            if number.isdigit() and int(number) > 15:
                links_by_release[name].append((href, page.page_id, page.fetched_at))
        return links_by_release

    def release_catalog(self):
        return [(name, *links[-1][:2]) for name, links in self._sightings().items()]

    def stream_release_catalog(self):
        for name, links in self._sightings().items():
            hrefs, page_ids, fetch_times = zip(*links)
            yield name, hrefs[-1], min(fetch_times), max(fetch_times), len(
                set(page_ids)
            )

    def release_link_warnings(self):
        pages = defaultdict(list)
        for _, number, href, page in self._index_links():
            if not number.isdigit():
                pages[href, "decimal_number" if number else "no_number"].append(
                    page.page_id
                )
        return [(*key, len(page_ids), max(page_ids)) for key, page_ids in pages.items()]

    def download_list(self, loaded=()):
        processed = {*self.held, *loaded}
        pending = sorted(
            row for row in self.release_catalog() if row[0] not in processed
        )
        for load_seq, (name, href, _) in enumerate(pending, start=1):
            page = self.latest.get(f"{SITE}/{href}")
            link = page and find_last_archive_link(page.html)
            status = "ok" if link else "no_link" if page else "no_page"
            yield name, load_seq, f"{SITE}/{href}", link and SITE + link, status

    def catalog_counts(self):
        return [
            (
                len(self.release_catalog()),
                self.held.total(),
                len(list(self.download_list())),
            )
        ]

    def release_inventory(self):
        published = self._sightings()
        landed = defaultdict(list)
        for archive in self.archives:
            landed[archive.release_name].append(archive)
        for name in {*published, *self.held, *landed}:
            n_bytes = sum(len(archive.file_bytes) for archive in landed[name])
            last_landed = max(
                (archive.landed_at for archive in landed[name]), default=None
            )
            yield name, name in published, self.held[name], len(
                landed[name]
            ), n_bytes, last_landed

    def changed_archive_links(self):
        previous_links = {}
        for page in self.pages:
            if page.page_kind == "detail" and page.html is not None:
                link = find_last_archive_link(page.html)
                if previous_links.get(page.url, link) != link:
                    yield page.page_id, page.url, page.fetched_at, previous_links[
                        page.url
                    ], link
                previous_links[page.url] = link

    def crawl_depths(self):
        pages = self.latest
        queue = [
            url
            for url in pages
            if pages[url].page_kind == "index" and url.endswith("page=0")
        ]
        depths = dict.fromkeys(queue, 0)
        for url in queue:
            for target in (f"{SITE}/{href}" for href in extract_links(pages[url].html)):
                if target in pages and target not in depths:
                    depths[target] = depths[url] + 1
                    queue.append(target)
        return [(url, page.page_kind, depths.get(url)) for url, page in pages.items()]

    def archive_members(self):
        for a in self.archives:
            for position, m in enumerate(a.members):
                yield a.file_name, a.release_name, position, m.filename, m.file_size, m is a.sheet

    def sheet_records(self):
        for a in self.archives:
            for record in enumerate(a.records):
                yield a.file_name, a.sheet.filename, *record

    def effective_dates(self):
        for a in self.archives:
            if a.records:
                yield a.file_name, a.sheet.filename, a.title, *a.dating

    def unmodified_rates(self):
        return [
            (archive.file_name, *row)
            for archive in self.archives
            for row in archive.rates
        ]

    def sheet_layouts(self):
        layouts = defaultdict(list)
        for archive in self.archives:
            if len(archive.records) > 9:
                layouts[tuple(archive.records[9])].append(archive.file_name)
        for labels, files in layouts.items():
            positions = [
                labels.index(x) if x in labels else None
                for x in ("HCPCS", "MOD", "RVU")
            ]
            header = "|".join(label or "" for label in labels)
            yield min(files), header, *positions, labels.count("RVU"), len(files)

    def sheet_row_funnel(self):
        for archive in self.archives:
            if archive.lines is not None:
                counts = Counter(
                    (
                        0
                        if modifier
                        else 1 if code is None else 2 if code in self.billed else 3
                    )
                    for _, code, modifier, _ in archive.lines
                )
                yield archive.file_name, counts.total(), *(counts[i] for i in range(4))

    def duplicate_sheets(self):
        groups = defaultdict(list)
        for archive in self.archives:
            if archive.unpacked is not None:
                groups[archive.unpacked].append(archive.file_name)
        return [
            (name, min(g), len(g)) for g in groups.values() if len(g) > 1 for name in g
        ]

    def _price_lists(self):
        """Yield (archive, rates by code) for dated archives with numeric rates, in date order."""
        dated = [archive for archive in self.archives if archive.dating[0]]
        for a in sorted(dated, key=lambda a: (a.dating[0], a.file_name)):
            if values := sorted(
                (row[1], row[3]) for row in a.rates if row[3] is not None
            ):
                yield a, dict(values)

    def release_diff(self):
        previous_by_series = {}
        for a, new in self._price_lists():
            previous_file, old = previous_by_series.get(a.series, (None, new))
            for code in {code for code, _ in old.items() ^ new.items()}:
                change = (
                    "added"
                    if code not in old
                    else "changed" if code in new else "dropped"
                )
                yield a.file_name, code, previous_file, change, old.get(code), new.get(
                    code
                )
            previous_by_series[a.series] = a.file_name, new

    def withdrawn_code_charges(self):
        codes_by_series = {}
        active_codes = set()
        withdrawal_periods = defaultdict(list)
        dated = [
            archive for archive in self.archives if archive.dating[0] and archive.rates
        ]
        dated.sort(key=lambda archive: (archive.dating[0], archive.file_name))
        for day, archives in groupby(dated, lambda archive: archive.dating[0].date()):
            codes_by_series |= {a.series: {row[1] for row in a.rates} for a in archives}
            previous_codes = active_codes
            active_codes = set().union(*codes_by_series.values())
            for code in previous_codes - active_codes:
                withdrawal_periods[code].append([day, None])
            for code in (active_codes - previous_codes) & withdrawal_periods.keys():
                withdrawal_periods[code][-1][1] = day
        history = History(self.stored)
        affected = defaultdict(list)
        for c in self.charges.values():
            for start, end in (
                withdrawal_periods.get(c.code, []) if c.service_date else []
            ):
                if start <= c.service_date and (end is None or c.service_date < end):
                    if (
                        value := history.rate_on(c.code, midnight(c.service_date))
                    ) is not None:
                        metrics = 1, (c.quantity or 0) * value, c.amount or 0
                        affected[c.code, start, end].append(metrics)
        return [(*key, *map(sum, zip(*metrics))) for key, metrics in affected.items()]

    def release_arrival_delays(self):
        by_date = defaultdict(list)
        by_series = defaultdict(list)
        for archive in (archive for archive in self.archives if archive.dating[0]):
            by_date[archive.dating[0]].append(archive)
            by_series[archive.series].append(archive)
        for date, archives in by_date.items():
            delays = [(a.landed_at.date() - date.date()).days for a in archives]
            n_out_of_order = sum(
                any(
                    b.landed_at < a.landed_at and b.dating[0] > date
                    for b in by_series[a.series]
                )
                for a in archives
            )
            n_late = sum(delay > 0 for delay in delays)
            yield date, len(delays), n_late, n_out_of_order, float(median(delays)), max(
                delays
            )

    def stage_releases(self):
        for a in self.accepted:
            timestamps = [
                f"{timestamp}.000000" for timestamp in (a.dating[0], LOAD_TIME)
            ]
            for code, text, _ in a.billed_rates(self.billed):
                yield a.file_name, a.release_name, code, text, *timestamps

    def archive_rejects(self):
        for archive in self.archives:
            if reason := archive.reject_reason(self.billed):
                yield archive.file_name, archive.release_name, reason

    def reconcile_history(self):
        history = History(self.stored)
        for archive in (a for a in self.accepted if a.release_name in self.held):
            for code, value, date, _ in archive.staged(self.billed):
                if (stored := history.rate_on(code, date)) != value:
                    finding = "missing" if stored is None else "differs"
                    yield archive.file_name, code, date, value, stored, finding

    def pending_release_blockers(self):
        history = History(self.stored)
        blockers = []
        queue = list(self.download_list())
        for name, load_seq, _, url, status in queue:
            if url not in self.by_url:
                blockers.append(
                    (
                        name,
                        load_seq,
                        "fetch",
                        "not_landed" if status == "ok" else status,
                    )
                )
            elif reason := self.by_url[url].reject_reason(self.billed):
                blockers.append((name, load_seq, "extract", reason))
            elif history.apply_each(self.by_url[url].staged(self.billed)):
                blockers.append((name, load_seq, "merge", "clash"))
        next_blocker_seqs = [row[1] for row in blockers[1:]] + [len(queue) + 1]
        return [
            (*row, next_seq - row[1])
            for row, next_seq in zip(blockers, next_blocker_seqs)
        ]

    def _scheduled_run(self, stored, downloads):
        history = History(stored)
        load_log = []
        has_failed = False
        for name, load_seq, _, url, _ in downloads:
            archive, merge_counts = self.by_url.get(url), None
            if not has_failed and archive and not archive.reject_reason(self.billed):
                merge_counts = history.apply_whole(
                    staged := archive.staged(self.billed)
                )
            if merge_counts:
                load_log.append((name, load_seq, "loaded", len(staged), *merge_counts))
            else:
                load_log.append(
                    (name, load_seq, "waiting" if has_failed else "failed", *[None] * 3)
                )
                has_failed = True
        return history.rows, load_log

    def load_new_releases(self):
        return self._scheduled_run(self.stored, self.download_list())[0]

    def resume_stopped_load(self):
        return self._scheduled_run(self.stored, self.download_list())[1]

    def scheduled_run_log(self):
        def count_inverted_intervals(rows) -> int:
            return sum(None not in row[3:5] and row[4] < row[3] for row in rows)

        yield "Start", None, None, None, None
        for href, reason, n_links, _ in self.release_link_warnings():
            yield "Warning", "discover", href, reason, n_links
        before = self.stored
        for download in self.download_list():
            after, [(name, _, status, *_)] = self._scheduled_run(before, [download])
            if status == "failed":
                _, _, stage, reason, _ = self.pending_release_blockers()[0]
                yield "Error", stage, name, reason, None
                return
            if n_backdated := count_inverted_intervals(
                after
            ) - count_inverted_intervals(before):
                yield "Warning", "merge", name, "backdated_close", n_backdated
            before = after
        yield "End", None, None, None, None

    def scheduled_fetch_cycle(self):
        stored, loaded = self.stored, set()
        prior_year_oracle = BruteForceOracle(self.source, datetime(2023, 1, 1))
        for run_no, oracle in enumerate([prior_year_oracle, self, self], start=1):
            downloads = list(oracle.download_list(loaded))
            stored, load_log = oracle._scheduled_run(stored, downloads)
            loaded |= {name for name, _, outcome, *_ in load_log if outcome == "loaded"}
            for download, (name, load_seq, outcome, *_) in zip(downloads, load_log):
                yield run_no, name, load_seq, download[3], outcome

    def catch_up_history(self):
        steps = {"backfill_newly_billed": self.stored + self.backfill_newly_billed()}
        downloads = list(self.download_list())
        stored, load_log = self._scheduled_run(
            steps["backfill_newly_billed"], downloads
        )
        merged = {
            d[0]: self.by_url[d[3]]
            for d, row in zip(downloads, load_log)
            if row[2] == "loaded"
        }
        merged_files = {archive.file_name for archive in merged.values()}
        remaining = [
            archive for archive in self.new if archive.file_name not in merged_files
        ]
        steps |= {
            "load_new_releases": stored,
            "load_landed_archives": self._load_each(stored, remaining),
        }

        history = History(steps["load_landed_archives"], reopen=True)
        loaded = {*merged, *(archive.release_name for archive in remaining)}
        for name, (valid, _) in self._staged_releases().items():
            history.apply_each([] if name in loaded else valid)
        steps["merge_with_reopening"] = history.rows
        for step_no, (job, rows) in enumerate(steps.items(), start=1):
            yield from ((step_no, job, *stats) for stats in compute_statistics(rows))

    def stream_charge_revaluation(self):
        history = History(self.stream_archives_to_history())
        for c in self.charges.values():
            start, value = history.version_on(
                c.code, c.service_date and midnight(c.service_date)
            )
            rvu = None if None in (value, c.quantity) else value * c.quantity
            yield c.charge_id, c.code, c.unit_code, c.service_date, c.quantity, value, start, rvu

    def _load_each(self, stored, archives):
        history = History(stored)
        history.apply_each(
            row for archive in archives for row in archive.staged(self.billed)
        )
        return history.rows

    def load_landed_archives(self):
        return self._load_each(self.stored, self.new)

    def stream_archives_to_history(self):
        return self._load_each(
            self.stored, sorted(self.new, key=lambda a: a.landed_at.date())
        )

    def backfill_history(self):
        return self._load_each([], self.accepted)

    def backfill_newly_billed(self):
        existing_keys = {row[:2] for row in self.stored}
        history = History(self.stored)
        held_archives = (
            archive for archive in self.accepted if archive.release_name in self.held
        )
        staged = (
            row for archive in held_archives for row in archive.staged(self.billed)
        )
        history.apply_each(
            row for row in staged if (row[2].year, row[0]) not in existing_keys
        )
        return [row for row in history.rows if row[:2] not in existing_keys]

    def _staged_releases(self):
        """Return the valid and invalid staged rows of each release, in load order."""
        releases = defaultdict(lambda: ([], []))
        query = f"{TYPED_STAGING} ORDER BY release_name, start_date"
        for name, _, *row, error in query_duckdb(self.source, query).fetchall():
            releases[name][error is not None].append(row)
        return releases

    def merge_staged_releases(self):
        history = History(self.stored)
        for valid, invalid in self._staged_releases().values():
            if invalid or not history.apply_whole(valid):
                break
        return history.rows

    def merge_by_load_group(self):
        releases = self._staged_releases().values()
        code_sets = [
            {row[0] for row in valid + invalid} - {None} for valid, invalid in releases
        ]
        history, blocked_codes = History(self.stored), set()
        for (valid, invalid), codes in zip(releases, code_sets):
            if codes.isdisjoint(blocked_codes) and (
                invalid or not history.apply_whole(valid)
            ):
                while not codes <= blocked_codes:
                    blocked_codes |= codes
                    codes = set().union(
                        *(other for other in code_sets if other & blocked_codes)
                    )
        return history.rows

    def clashing_staged_rows(self):
        history = History(self.stored)
        for name, (valid, _) in self._staged_releases().items():
            for code, value, date, _ in history.apply_each(valid):
                yield name, code, date, value

    def merge_with_reopening(self):
        history = History(self.stored, reopen=True)
        history.apply_each(
            row for valid, _ in self._staged_releases().values() for row in valid
        )
        return history.rows

    def staged_release_impact(self):
        histories = History(self.stored), History(self.merge_staged_releases())
        by_unit_month = defaultdict(list)
        for c in self.charges.values():
            if c.service_date:
                old, new = (
                    h.rate_on(c.code, midnight(c.service_date)) for h in histories
                )
                change_flags = old is None, new is None, None not in (old, new)
                values = ((c.quantity or 0) * (value or 0) for value in (old, new))
                metrics = (*(flag and old != new for flag in change_flags), *values)
                by_unit_month[c.unit_code, c.service_date.replace(day=1)].append(
                    metrics
                )
        return [
            (*key, *map(sum, zip(*metrics))) for key, metrics in by_unit_month.items()
        ]
