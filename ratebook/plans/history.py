"""Jobs to initialize, validate, repair and query the rate history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ratebook.functions.times import time_literal
from ratebook.loader import build_statistics_write
from ratebook.operators import history, rates, sketches
from ratebook.schemas import (
    HISTORY,
    HISTORY_SKETCHES,
    HISTORY_STATISTICS,
    LEDGER,
    MENDED_HISTORY,
    REFUSED_HISTORY,
    STAGING,
)
from ratebook.sources.inputs import Inputs
from ratebook.sources.run_log import logged_run
from ratebook.sources.warehouse import Append, Replace, Warehouse, create_empty_df

TRIAL_CUTOFF = datetime(2021, 6, 1)


def create_rate_tables(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Create an empty staging table and a history table, and import an exported history.

    Rows that violate the history's key, or whose code is too long, are quarantined with a reason.
    The ledger starts empty too, since nothing has been loaded on top of the export.
    """
    inputs = Inputs(spark, source)
    warehouse = Warehouse(spark, target)
    inputs.check_schema(HISTORY)
    validated = history.validate_export(inputs.history)
    warehouse.commit(
        Replace(STAGING, create_empty_df(spark, STAGING)),
        Replace(LEDGER, create_empty_df(spark, LEDGER)),
        Replace(HISTORY, validated.filter("reason IS NULL")),
        build_statistics_write(validated.filter("reason IS NULL")),
        Replace(REFUSED_HISTORY, validated.filter("reason IS NOT NULL")),
    )
    return warehouse.read(HISTORY)


def roll_back_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Roll back loads after ``cutoff``, as far as their timestamps allow, and store the result.

    Their releases are removed from the ledger so they can be reloaded. ``cutoff`` is optional
    only for a trial run, which has no target.
    """
    if target and cutoff is None:
        raise ValueError("rolling back a warehouse needs a cut-off")
    cutoff = cutoff or TRIAL_CUTOFF
    warehouse = Warehouse(spark, target)
    restored = history.roll_back(Inputs(spark, source, target).history, cutoff)
    writes = [Replace(HISTORY, restored), build_statistics_write(restored)]
    if warehouse.has(LEDGER):
        retained_loads = warehouse.read(LEDGER).filter(
            col("loaded_at") <= time_literal(cutoff)
        )
        writes.append(Replace(LEDGER, retained_loads))
    warehouse.commit(*writes)
    return warehouse.read(HISTORY)


def repair_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Repair inconsistencies from late loads and manual edits, without the source releases.

    Afterwards the history's key is unique and the versions of a year and code never overlap.
    Rejected rows are quarantined in ``refused_history`` with a reason, and changed rows are logged
    in ``mended_history`` with their previous year and end date. The repair is idempotent.
    """
    warehouse = Warehouse(spark, target)
    with logged_run(warehouse, "repair_history", "repair") as log:
        repaired, rejected = history.repair(Inputs(spark, source, target).history)
        is_changed = "yr IS DISTINCT FROM earlier_yr OR end_date IS DISTINCT FROM earlier_end_date"
        log.commit(
            Replace(HISTORY, repaired),
            build_statistics_write(repaired),
            Append(MENDED_HISTORY, repaired.filter(is_changed)),
            Append(REFUSED_HISTORY, rejected),
        )
    return warehouse.read(HISTORY)


def history_key_violations(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Find duplicate (code, start date, end date) keys in the history."""
    return history.find_key_violations(Inputs(spark, source, target).history)


def history_interval_audit(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Find code-years with zero or multiple current rates, overlaps, gaps or invalid intervals."""
    return history.audit_intervals(Inputs(spark, source, target).history)


def history_statistics(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compute and store the exact statistics of the history's key columns."""
    warehouse = Warehouse(spark, target)
    warehouse.commit(build_statistics_write(Inputs(spark, source, target).history))
    return warehouse.read(HISTORY_STATISTICS)


def approx_history_statistics(
    spark: SparkSession, source: str, target: str | None = None, year: int | None = None
) -> DataFrame:
    """Store a sketch of each year of the history, and estimate distinct counts from them.

    If ``year`` is given and sketches are already stored, only that year is read and refreshed.
    """
    warehouse = Warehouse(spark, target)
    is_incremental = year is not None and warehouse.has(HISTORY_SKETCHES)
    is_stale = col("yr").eqNullSafe(year) if is_incremental else lit(True)
    new_sketches = sketches.history_sketches(
        Inputs(spark, source, target).history.filter(is_stale)
    )
    retained_sketches = warehouse.read(HISTORY_SKETCHES).filter(~is_stale)
    warehouse.commit(
        Replace(HISTORY_SKETCHES, retained_sketches.unionByName(new_sketches))
    )
    return sketches.estimate_history_counts(warehouse.read(HISTORY_SKETCHES))


def quarterly_rate_snapshots(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return each code's rate at the start of every quarter, one row per code and year."""
    return rates.build_quarterly_snapshots(Inputs(spark, source, target).history)


def continuous_rate_timeline(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Flatten the history into non-overlapping periods for consumers that join on dates alone."""
    return rates.build_continuous_timeline(Inputs(spark, source, target).history)


def year_over_year_rates(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compare each code's opening rate with the prior year to show annual schedule changes."""
    return rates.compute_year_over_year(Inputs(spark, source, target).history)
