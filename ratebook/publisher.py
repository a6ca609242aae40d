"""Publisher-specific configuration for a fee schedule: site structure and sheet layout."""

from dataclasses import dataclass

# Cell values treated as null: the missing-value markers of spreadsheet and statistics tools.
NA_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


@dataclass(frozen=True)
class Publisher:
    """Settings for discovering releases on a publisher's site and parsing their sheets.

    Record and cell indexes are zero-based. Pass a custom instance to load any other
    versioned list of codes and values.
    """

    site_url: str = "https://fees.example"
    first_page_suffix: str = "page=0"

    # Case-insensitive token in release links and sheet names. Releases are numbered by year,
    # and those at or below the cutoff are too old to load.
    release_token: str = "RVU"
    release_cutoff: int = 15

    # Case-sensitive substrings, matched anywhere in archive and sheet names.
    archive_marker: str = ".zip"
    sheet_marker: str = ".csv"

    encoding: str = "windows-1252"
    title_record: int = 0
    title_cell: int = 2
    label_record: int = 9
    code_label: str = "HCPCS"
    modifier_label: str = "MOD"
    value_label: str = "RVU"
    missing_cells: tuple[str, ...] = NA_VALUES


FEE_SCHEDULE = Publisher()
