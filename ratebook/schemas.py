"""Schema definitions for the input and warehouse tables."""

from __future__ import annotations

import re
from dataclasses import dataclass

MAX_TEXT_LENGTH = 50
TEXT_TYPE = f"varchar({MAX_TEXT_LENGTH})"
RATE_TYPE = "decimal(38,6)"
MONEY_TYPE = "decimal(38,2)"

# Grouping key for a sequence of rate versions. The code comes first because Spark sorts by a
# prefix of the first sort key and only falls back to full row comparison on ties.
CODE_AND_YEAR = ("code", "yr")
VALUE_KEY = (*CODE_AND_YEAR, "unit_value")


@dataclass(frozen=True)
class Table:
    """A table's name, columns and unique key.

    ``partition`` is a SQL expression that returns a calendar year. Rows are partitioned by it, so
    a job can read or overwrite one year without touching the rest of the table. Each file is
    sorted by the ``order`` column, so filters on that column can skip most of the file.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    partition: str | None = None
    order: str | None = None

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split(" ") for column in self.ddl.split(", "))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        """The DDL with ``varchar(n)`` replaced by ``string``, as Spark's readers require."""
        return re.sub(r"varchar\(\d+\)", "string", self.ddl)

    def only(self, *columns: str) -> Table:
        """Return a table definition for reading only the given columns."""
        return Table(
            self.name, ", ".join(f"{name} {self.types[name]}" for name in columns)
        )


# Input tables.

CHARGES = Table(
    "charges",
    "charge_id bigint, encounter_id bigint, code string, unit_code string, provider_id bigint, "
    "service_date date, posted_at timestamp_ntz, quantity int, amount decimal(12,2), note string",
)
ACCOUNTING_UNITS = Table("accounting_units", "unit_code string, unit_name string")
SITE_PAGES = Table(
    "site_pages",
    "page_id bigint, url string, page_kind string, fetched_at timestamp_ntz, html string",
)
RELEASE_ARCHIVES = Table(
    "release_archives",
    "file_name string, url string, landed_at timestamp_ntz, file_bytes binary",
)
HELD_FILES = Table(
    "held_files",
    "file_name string, is_file boolean, size_bytes bigint, modified_at timestamp_ntz",
)
STAGED_RATES = Table(
    "staged_rates",
    "release_name string, code string, rvu string, effective_date string, insert_dttm string",
)
ERROR_LOG = Table(
    "error_log",
    "source_name string, error_desc string, warning_desc string, logged_at timestamp_ntz",
)

# Input tables that are also stored in the warehouse.

# Code length is validated on ingestion. Loads do not revalidate existing rows.
HISTORY = Table(
    "rate_history",
    f"yr int, code string, unit_value {RATE_TYPE}, start_date timestamp_ntz, end_date timestamp_ntz, "
    "insert_dttm timestamp_ntz",
    key=("code", "start_date", "end_date"),
    partition="yr",
)
PROCESS_LOG = Table(
    "process_log", "source_name string, event_name string, logged_at timestamp_ntz"
)

# Warehouse tables written by the batch jobs.

STAGING = Table(
    "staging",
    f"file_name string, release_name string, code {TEXT_TYPE}, rvu {TEXT_TYPE}, effective_date {TEXT_TYPE}, "
    f"insert_dttm {TEXT_TYPE}",
    key=("release_name", "code", "effective_date"),
)
LEDGER = Table(
    "load_ledger",
    "release_name string, file_name string, load_seq bigint, status string, n_staged bigint, "
    "n_inserted bigint, n_closed bigint, n_backdated bigint, loaded_at timestamp_ntz",
)
LOAD_ERRORS = Table(
    "error_log",
    f"{ERROR_LOG.ddl}, stage string, reason string, release_name string, file_name string",
)
LOAD_WARNINGS = Table(
    "warning_log",
    "source_name string, logged_at timestamp_ntz, stage string, subject string, reason string, "
    "n_items bigint, message string",
)
QUARANTINED_RATES = Table(
    "quarantined_rates",
    f"{STAGED_RATES.ddl}, file_name string, reason string, source_name string, "
    "logged_at timestamp_ntz",
)
REFUSED_HISTORY = Table("refused_history", f"{HISTORY.ddl}, reason string")
MENDED_HISTORY = Table(
    "mended_history", f"{HISTORY.ddl}, earlier_yr int, earlier_end_date timestamp_ntz"
)
DATED_HISTORY = Table(
    "dated_history",
    f"{HISTORY.ddl}, release_name string",
    key=("code", "start_date"),
    partition="yr",
)
HISTORY_STATISTICS = Table(
    "history_statistics",
    "column_name string, n_rows bigint, n_null bigint, n_distinct bigint, min_value string, "
    "max_value string",
    key=("column_name",),
)
HISTORY_SKETCHES = Table(
    "history_sketches", "yr int, n_rows bigint, codes binary, keys binary", key=("yr",)
)
DOWNLOADS = Table(
    "downloads",
    "release_name string, load_seq bigint, detail_url string, archive_url string, status string",
    key=("release_name",),
)
SHEET_RECORDS = Table(
    "sheet_records",
    "file_name string, member_name string, rec_no bigint, fields array<string>",
    key=("file_name", "rec_no"),
)
BILLED_FILTER = Table(
    "billed_filter",
    "n_blocks bigint, block bigint, words array<bigint>",
    key=("block",),
)

# Warehouse tables written by the streaming jobs.

SEEN_FILES = Table(
    "seen_files", "file_name string, size_bytes bigint, landed_at timestamp_ntz"
)
RELEASE_CATALOG = Table(
    "release_catalog",
    "release_name string, href string, page_id bigint, first_seen_at timestamp_ntz, "
    "last_seen_at timestamp_ntz, n_pages bigint",
    key=("release_name",),
)
BILLED_CODES = Table(
    "billed_codes",
    "code string, first_posted_at timestamp_ntz, last_posted_at timestamp_ntz, "
    "first_service_date date",
    key=("code",),
)
SEEN_RATES = Table(
    "seen_rates",
    f"yr int, code {TEXT_TYPE}, unit_value {RATE_TYPE}, effective_date timestamp_ntz, release_name string",
    key=VALUE_KEY,
    partition="yr",
)
LATEST_RATES = Table(
    "latest_rates",
    f"{SEEN_RATES.ddl}, n_values bigint",
    key=CODE_AND_YEAR,
    partition="yr",
)
COUNTED_CHARGES = Table(
    "counted_charges",
    "charge_id bigint, service_date date",
    key=("charge_id",),
    partition="year(service_date)",
    order="service_date",
)
VALUED_CHARGES = Table(
    "valued_charges",
    "charge_id bigint, code string, unit_code string, service_date date, quantity int, "
    f"rate {RATE_TYPE}, rate_start timestamp_ntz, rvu {RATE_TYPE}",
    key=("charge_id",),
    partition="zeroifnull(year(service_date))",
    order="service_date",
)
DAILY_UNIT_RVU = Table(
    "daily_unit_rvu",
    f"unit_code string, service_date date, n_charges bigint, n_unrated bigint, rvu {RATE_TYPE}",
    key=("unit_code", "service_date"),
    partition="year(service_date)",
)
RUN_EVENTS = Table(
    "run_events",
    "source_name string, logged_at timestamp_ntz, event_name string, fingerprint string, "
    "logged_on date",
    partition="year(logged_at)",
    order="logged_on",
)
RUN_ALERTS = Table(
    "run_alerts",
    "source_name string, started_at timestamp_ntz, n_errors bigint, first_error_at timestamp_ntz",
    key=("source_name", "started_at"),
    partition="year(started_at)",
)
RUNS_UNDER_WAY = Table("runs_under_way", RUN_ALERTS.ddl, RUN_ALERTS.key)

WAREHOUSE_TABLES = (
    HISTORY,
    PROCESS_LOG,
    STAGING,
    LEDGER,
    LOAD_ERRORS,
    LOAD_WARNINGS,
    QUARANTINED_RATES,
    REFUSED_HISTORY,
    MENDED_HISTORY,
    DATED_HISTORY,
    HISTORY_STATISTICS,
    HISTORY_SKETCHES,
    DOWNLOADS,
    SHEET_RECORDS,
    BILLED_FILTER,
    SEEN_FILES,
    RELEASE_CATALOG,
    BILLED_CODES,
    SEEN_RATES,
    LATEST_RATES,
    COUNTED_CHARGES,
    VALUED_CHARGES,
    DAILY_UNIT_RVU,
    RUN_EVENTS,
    RUN_ALERTS,
    RUNS_UNDER_WAY,
)
