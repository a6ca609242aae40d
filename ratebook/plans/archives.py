"""Reports on the landed archives, and the extract job that stages their rates."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ratebook.functions.text import series_of_release
from ratebook.loader import default_load_time
from ratebook.operators import (
    backlog,
    charge_checks,
    discovery,
    rates,
    sheets,
    sketches,
)
from ratebook.operators.billing import filter_charges_by_units
from ratebook.operators.extract import ExtractResult, extract_rates, get_queued_archives
from ratebook.operators.skew import spread
from ratebook.publisher import FEE_SCHEDULE, Publisher
from ratebook.schemas import BILLED_FILTER, SHEET_RECORDS, STAGING
from ratebook.sources.archives import (
    read_members,
    read_sheet_digests,
    read_sheet_heads,
    read_sheets,
)
from ratebook.sources.inputs import Inputs
from ratebook.sources.landing import read_file_bytes
from ratebook.sources.run_log import RunLog, logged_run
from ratebook.sources.scratch import materialize
from ratebook.sources.warehouse import Replace, Warehouse


def archive_members(
    spark: SparkSession,
    source: str,
    folder: str | None = None,
    publisher: Publisher = FEE_SCHEDULE,
) -> DataFrame:
    """List the members of every archive in the landing folder and flag the rate sheet."""
    files = Inputs(spark, source).landing_folder(folder).select("file_name", "path")
    return read_members(
        read_file_bytes(discovery.filter_archive_files(files, publisher)), publisher
    )


def sheet_records(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    publisher: Publisher = FEE_SCHEDULE,
) -> DataFrame:
    """Unpack every rate sheet into a table of raw, ordered records and log any failures."""
    archives = _read_input_archives(Inputs(spark, source), publisher)
    warehouse = Warehouse(spark, target)
    warehouse.commit(
        Replace(SHEET_RECORDS, sheets.sheet_records(read_sheets(archives, publisher)))
    )
    records = warehouse.read(SHEET_RECORDS)

    # Re-read only the few archives that produced no records, to get the failure reason.
    without_records = archives.select("file_name").join(
        records.filter("rec_no = 0"), "file_name", "anti"
    )
    reread_sheets = read_sheets(
        archives.join(materialize(without_records), "file_name", "semi"), publisher
    )
    log = RunLog(warehouse, "sheet_records")
    warehouse.commit(log.errors("extract", reread_sheets.filter("reason IS NOT NULL")))
    return records


def effective_dates(
    spark: SparkSession, source: str, publisher: Publisher = FEE_SCHEDULE
) -> DataFrame:
    """Extract each sheet's effective date from its title; the month falls back to its name."""
    sheet_heads = read_sheet_heads(
        _read_input_archives(Inputs(spark, source), publisher), publisher
    )
    return sheets.extract_effective_dates(sheet_heads, publisher)


def unmodified_rates(
    spark: SparkSession, source: str, publisher: Publisher = FEE_SCHEDULE
) -> DataFrame:
    """Return all published rates without a modifier, billed or not, for any column layout."""
    price_list = sheets.unmodified_rates(
        _read_input_sheets(spark, source, publisher), publisher
    )
    return price_list.select("file_name", "rec_no", "code", "rvu", "unit_value")


def sheet_layouts(
    spark: SparkSession, source: str, publisher: Publisher = FEE_SCHEDULE
) -> DataFrame:
    """Summarize the sheets' header rows and required column positions to reveal layout drift."""
    sheet_heads = read_sheet_heads(
        _read_input_archives(Inputs(spark, source), publisher), publisher
    )
    return sheets.summarize_sheet_layouts(sheet_heads, publisher)


def sheet_row_funnel(
    spark: SparkSession, source: str, publisher: Publisher = FEE_SCHEDULE
) -> DataFrame:
    """Count each sheet's rows by outcome: has a modifier, missing code, unbilled or kept."""
    billed_codes = Inputs(spark, source).billed_codes
    return sheets.compute_row_funnel(
        _read_input_sheets(spark, source, publisher), billed_codes, publisher
    )


def duplicate_sheets(
    spark: SparkSession, source: str, publisher: Publisher = FEE_SCHEDULE
) -> DataFrame:
    """Find archives with byte-identical sheets, i.e. releases republished under a new name."""
    archives = _read_input_archives(Inputs(spark, source), publisher)
    return sheets.find_duplicate_sheets(read_sheet_digests(archives, publisher))


def release_diff(
    spark: SparkSession, source: str, publisher: Publisher = FEE_SCHEDULE
) -> DataFrame:
    """List the codes each release adds, drops or revalues. The history does not record drops."""
    return sheets.diff_releases(_read_input_sheets(spark, source, publisher), publisher)


def stage_releases(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_time: datetime | None = None,
    publisher: Publisher = FEE_SCHEDULE,
    streamed_codes: bool = False,
) -> DataFrame:
    """Overwrite the staging table with the billed codes' unmodified rates from valid archives."""
    warehouse = Warehouse(spark, target)
    with logged_run(warehouse, "stage_releases", "extract") as log:
        inputs = Inputs(spark, source, target, streamed_codes=streamed_codes)
        extract = _extract(
            inputs, _read_input_archives(inputs, publisher), publisher, load_time
        )
        log.commit(
            Replace(STAGING, extract.rates), log.errors("extract", extract.rejected)
        )
    return warehouse.read(STAGING)


def archive_rejects(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    publisher: Publisher = FEE_SCHEDULE,
) -> DataFrame:
    """Validate every landed archive, then log and return the reason for each rejection."""
    inputs = Inputs(spark, source, target)
    warehouse = Warehouse(spark, target)
    extract = _extract(inputs, _read_input_archives(inputs, publisher), publisher)
    errors = RunLog(warehouse, "archive_rejects").errors("extract", extract.rejected)
    warehouse.commit(errors)
    return errors.rows.select("file_name", "release_name", "reason", "error_desc")


def pending_release_blockers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    publisher: Publisher = FEE_SCHEDULE,
) -> DataFrame:
    """Find every pending release that would stop the scheduled run, and how many each blocks.

    The run itself reports only the first blocker, so they would otherwise surface one per run.
    """
    inputs = Inputs(spark, source, target)
    loaded = inputs.loaded_releases
    pending = discovery.pending_downloads(
        inputs.pages, inputs.held_files, loaded, publisher
    )
    landed = discovery.filter_archive_files(inputs.landed_files, publisher)
    queue = discovery.assign_load_order(discovery.with_landed_file(pending, landed))
    unmerged = discovery.unmerged_downloads(queue, loaded)
    extract = _extract(inputs, get_queued_archives(unmerged, landed), publisher)
    return backlog.find_blocking_releases(queue, extract, inputs.history)


def release_arrival_delays(
    spark: SparkSession, source: str, publisher: Publisher = FEE_SCHEDULE
) -> DataFrame:
    """Measure the delay from effective date to landing, during which charges get stale rates."""
    sheet_heads = read_sheet_heads(
        _read_input_archives(Inputs(spark, source), publisher, "landed_at"), publisher
    )
    with_series = sheet_heads.withColumn("series", series_of_release("release_name"))
    return backlog.compute_arrival_delays(
        sheets.with_effective_date(with_series, publisher)
    )


def withdrawn_code_charges(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    publisher: Publisher = FEE_SCHEDULE,
) -> DataFrame:
    """Find charges for codes withdrawn from the schedule that still have a rate in the history."""
    inputs = Inputs(spark, source, target)
    published_sheets = _read_input_sheets(spark, source, publisher)
    series_rates = sheets.get_series_rates(
        published_sheets, publisher, numeric_only=False
    )
    withdrawal_periods = materialize(
        charge_checks.find_withdrawal_periods(series_rates)
    )
    charges = filter_charges_by_units(inputs.charges, inputs.units)
    return charge_checks.find_withdrawn_code_charges(
        charges, inputs.history, withdrawal_periods
    )


def reconcile_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    publisher: Publisher = FEE_SCHEDULE,
) -> DataFrame:
    """Find rates from previously loaded archives that are missing or different in the history."""
    inputs = Inputs(spark, source, target)
    retained = discovery.list_retained_archives(inputs.held_files, publisher)
    loaded = discovery.completed_releases(
        _read_input_archives(inputs, publisher), retained, inputs.loaded_releases
    )
    return rates.reconcile(_extract(inputs, loaded, publisher).rates, inputs.history)


def approx_billed_filter(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    publisher: Publisher = FEE_SCHEDULE,
) -> DataFrame:
    """Save a Bloom filter of the billed codes, and return the sheet codes that pass it.

    The saved filter lets a load filter sheets without read access to the charges. It has no
    false negatives and a false positive rate of about 0.1%.
    """
    inputs = Inputs(spark, source)
    warehouse = Warehouse(spark, target)
    warehouse.commit(
        Replace(BILLED_FILTER, sketches.build_bloom_filter(inputs.billed_codes))
    )
    candidates = unmodified_rates(spark, source, publisher).select("code").distinct()
    return sketches.apply_bloom_filter(candidates, warehouse.read(BILLED_FILTER))


def _read_input_archives(
    inputs: Inputs, publisher: Publisher, *extra_cols: str
) -> DataFrame:
    files = inputs.landed_files.select("file_name", "file_bytes", *extra_cols)
    return spread(discovery.filter_archive_files(files, publisher), "file_name")


def _read_input_sheets(
    spark: SparkSession, source: str, publisher: Publisher
) -> DataFrame:
    return read_sheets(
        _read_input_archives(Inputs(spark, source), publisher), publisher
    )


def _extract(
    inputs: Inputs,
    archives: DataFrame,
    publisher: Publisher,
    load_time: datetime | None = None,
) -> ExtractResult:
    load_time = load_time or default_load_time(inputs.target)
    return extract_rates(archives, inputs.billed_codes, load_time, publisher)
