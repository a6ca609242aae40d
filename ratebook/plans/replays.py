"""Replay stored tables through the streaming jobs and return their output.

Each table's rows are written unchanged to a new feed in two chronological batches, split by
arrival date. The job runs in a dry-run warehouse, stops after the first batch and restarts from
its checkpoint for the second. For a live feed, use ``streaming.jobs``.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ratebook import schemas
from ratebook.loader import DRY_RUN_LOAD_TIME
from ratebook.schemas import Table
from ratebook.sources.inputs import Inputs
from ratebook.sources.scratch import new_scratch_path
from ratebook.sources.warehouse import Warehouse
from ratebook.streaming import jobs
from ratebook.streaming.feeds import Feed

# Arrival timestamp column for each table.
_ARRIVAL_COLUMNS = {
    schemas.RELEASE_ARCHIVES.name: "landed_at",
    schemas.SITE_PAGES.name: "fetched_at",
    schemas.CHARGES.name: "posted_at",
    schemas.STAGED_RATES.name: "insert_dttm",
    schemas.PROCESS_LOG.name: "logged_at",
    schemas.ERROR_LOG.name: "logged_at",
}


def stream_archives_to_history(
    spark: SparkSession, source: str, load_time: datetime = DRY_RUN_LOAD_TIME
) -> DataFrame:
    """Replay archives, merging them as they land, and return the resulting history."""
    input_dfs = {schemas.RELEASE_ARCHIVES: Inputs(spark, source).landed_files}
    warehouse = _replay(input_dfs, jobs.keep_history, source, load_time)
    return warehouse.read(schemas.HISTORY)


def stream_charge_revaluation(
    spark: SparkSession, source: str, load_time: datetime = DRY_RUN_LOAD_TIME
) -> DataFrame:
    """Replay charges and archives, revaluing each charge when a release changes its rate."""
    inputs = Inputs(spark, source)
    input_dfs = {
        schemas.RELEASE_ARCHIVES: inputs.landed_files,
        jobs.CHARGE_QUANTITIES_TABLE: inputs.charges,
    }
    return _replay(input_dfs, jobs.keep_charge_values, source, load_time).read(
        schemas.VALUED_CHARGES
    )


def stream_release_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Replay crawled pages and return the release catalog with first- and last-seen timestamps."""
    input_dfs = {schemas.SITE_PAGES: Inputs(spark, source).pages}
    warehouse = _replay(input_dfs, jobs.keep_release_catalog)
    return warehouse.read(schemas.RELEASE_CATALOG).drop("page_id")


def stream_billed_codes(spark: SparkSession, source: str) -> DataFrame:
    """Replay charges and return the billed codes, which let loads avoid scanning all charges."""
    input_dfs = {jobs.CHARGE_POSTINGS_TABLE: Inputs(spark, source).charges}
    return _replay(input_dfs, jobs.keep_billed_codes, source).read(schemas.BILLED_CODES)


def stream_latest_rates(spark: SparkSession, source: str) -> DataFrame:
    """Replay staged rows, including late ones, and return the latest value per code and year."""
    input_dfs = {schemas.STAGED_RATES: Inputs(spark, source).staged}
    return _replay(input_dfs, jobs.keep_latest_rates).read(schemas.LATEST_RATES)


def stream_daily_unit_rvu(spark: SparkSession, source: str) -> DataFrame:
    """Replay charges and return daily RVU per unit, handling duplicate and late-arriving rows."""
    input_dfs = {jobs.CHARGE_QUANTITIES_TABLE: Inputs(spark, source).charges}
    warehouse = _replay(input_dfs, jobs.keep_daily_unit_rvu, source)
    return warehouse.read(schemas.DAILY_UNIT_RVU)


def stream_run_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Replay the full process and error logs and return runs that did not end within an hour."""
    inputs = Inputs(spark, source)
    input_dfs = {
        schemas.PROCESS_LOG: inputs.process_log,
        schemas.ERROR_LOG: inputs.error_log,
    }
    return _replay(input_dfs, jobs.keep_run_alerts, datetime.max).read(
        schemas.RUN_ALERTS
    )


def _replay(
    input_dfs: dict[Table, DataFrame],
    job: Callable[..., StreamingQuery],
    *job_args: object,
) -> Warehouse:
    """Split the inputs at the first table's median arrival day and run the job on each batch."""

    def arrival_day_expr(table: Table) -> str:
        return (
            f"zeroifnull(unix_date(try_cast({_ARRIVAL_COLUMNS[table.name]} AS date)))"
        )

    first_table = next(iter(input_dfs))
    spark = input_dfs[first_table].sparkSession
    feed = Feed(spark, new_scratch_path(spark))
    warehouse = Warehouse(spark)
    median_day = (
        input_dfs[first_table]
        .selectExpr(f"int(zeroifnull(median({arrival_day_expr(first_table)})))")
        .first()[0]
    )
    for comparison in ("<=", ">"):
        for table, df in input_dfs.items():
            batch = df.filter(f"{arrival_day_expr(table)} {comparison} {median_day}")
            batch.select(*table.columns).write.parquet(feed.path(table), "append")
        job(feed, warehouse, *job_args).awaitTermination()
    return warehouse
