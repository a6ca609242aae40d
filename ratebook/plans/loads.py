"""The jobs that change the rate history.

Each reads from ``source`` and keeps its tables in the warehouse at ``target``. The first run on
a warehouse starts from the source's ``rate_history``, and later runs from the warehouse's own.
New versions are stamped with ``load_time``, by default the clock. Without a target, the run is a
trial in a new warehouse, with a fixed time that makes it repeatable.

The billed codes come from the charges, unless ``streamed_codes`` asks for those that
``keep_billed_codes`` keeps in the warehouse. Loads that run together can share one scan of the
charges through ``billed``, a function that returns the codes.
"""

import functools
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ratebook.functions.times import time_literal
from ratebook.loader import Loader, default_load_time, discover
from ratebook.plans.site import download_list
from ratebook.publisher import FEE_SCHEDULE, Publisher
from ratebook.schemas import HISTORY, HISTORY_STATISTICS, LEDGER, STAGING
from ratebook.sources.inputs import Inputs
from ratebook.sources.run_log import read_log_entries, logged_run
from ratebook.sources.scratch import materialize, new_scratch_path
from ratebook.sources.warehouse import Warehouse

TRIAL_FIRST_RUN = datetime(2023, 1, 1)


def load_new_releases(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_time: datetime | None = None,
    publisher: Publisher = FEE_SCHEDULE,
    streamed_codes: bool = False,
    *,
    billed: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """The scheduled run: find new releases, read their archives and merge the billed codes.

    Releases load in name order. The first that has no archive, has a bad one or breaks the
    history key is logged, and it and all later ones wait for the next run. Returns the history.
    """
    inputs = _prepare_inputs(spark, source, target, streamed_codes, billed)
    _scheduled_run(inputs, load_time or default_load_time(target), publisher)
    return inputs.warehouse.read(HISTORY)


def scheduled_run_log(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_time: datetime | None = None,
    publisher: Publisher = FEE_SCHEDULE,
) -> DataFrame:
    """Do the scheduled run, and return what it logged: Start, warnings, and End or its error.

    It warns of links that look like releases but cannot be dated, and of merged releases that
    ended versions before their own start. A warning stops nothing.
    """
    inputs = _prepare_inputs(spark, source, target)
    started = time_literal(datetime.now())
    _scheduled_run(inputs, load_time or default_load_time(target), publisher)
    is_ours = (col("source_name") == "load_new_releases") & (
        col("logged_at") >= started
    )
    return (
        read_log_entries(inputs.warehouse)
        .filter(is_ours)
        .drop("source_name", "logged_at")
    )


def scheduled_fetch_cycle(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_run: datetime = TRIAL_FIRST_RUN,
    load_time: datetime | None = None,
    publisher: Publisher = FEE_SCHEDULE,
) -> DataFrame:
    """Run discovery and load three times, and return each run's fetch list with its outcomes.

    The first run sees only what had arrived by ``first_run``, and the other two everything. A
    release is listed until it has loaded, so the third shows what is stuck.
    """
    root = Warehouse(spark, target).root
    load_time = load_time or default_load_time(target)
    lists = []
    for run_no, as_of in enumerate([first_run, None, None], start=1):
        inputs = Inputs(spark, source, root, as_of)
        downloads = download_list(spark, source, root, publisher, as_of)
        with _logged_loader(
            "load_new_releases", "fetch", inputs, as_of or load_time, publisher
        ) as loader:
            loader.log.commit(*loader.load_in_order(downloads.drop("load_seq")))
        outcomes = inputs.warehouse.read(LEDGER).selectExpr(
            "release_name", "status AS outcome"
        )
        listed = downloads.select(lit(run_no).alias("run_no"), "*").join(
            outcomes, "release_name"
        )
        lists.append(
            listed.select(
                "run_no", "release_name", "load_seq", "archive_url", "outcome"
            )
        )
    return functools.reduce(DataFrame.union, lists)


def resume_stopped_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_time: datetime | None = None,
    publisher: Publisher = FEE_SCHEDULE,
) -> DataFrame:
    """A recovery drill: stop the scheduled run at its worst moment, run it again, show the ledger.

    The first run is cut off when it has written its merge but not yet recorded it. The second
    knows only what is stored. The ledger has each release as ``loaded``, with its counts,
    ``failed`` or ``waiting``, and is that of an undisturbed run.
    """
    inputs = _prepare_inputs(spark, source, target)
    load_time = load_time or default_load_time(target)
    with suppress(_Killed):
        _scheduled_run(inputs, load_time, publisher, _kill)
    restarted = _prepare_inputs(spark, source, inputs.target)
    _scheduled_run(restarted, load_time, publisher)
    return restarted.warehouse.read(LEDGER).drop(
        "file_name", "n_backdated", "loaded_at"
    )


def load_landed_archives(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    folder: str | None = None,
    load_time: datetime | None = None,
    publisher: Publisher = FEE_SCHEDULE,
    streamed_codes: bool = False,
    *,
    billed: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Load the landing folder's new archives unattended, and return the history.

    Bad archives and rows that would break the history key are set aside and stop nothing. A
    rejected archive stays pending, so it loads once it has been replaced.
    """
    inputs = _prepare_inputs(spark, source, target, streamed_codes, billed)
    load_time = load_time or default_load_time(target)
    with _logged_loader(
        "load_landed_archives", "discover", inputs, load_time, publisher
    ) as loader:
        _, writes = loader.load_around_faults(inputs.landing_folder(folder))
        loader.log.commit(*writes)
    return inputs.warehouse.read(HISTORY)


def backfill_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_time: datetime | None = None,
    publisher: Publisher = FEE_SCHEDULE,
    streamed_codes: bool = False,
) -> DataFrame:
    """Build the history afresh from all archives, as loading them one by one would have."""
    inputs = _prepare_inputs(spark, source, target, streamed_codes)
    load_time = load_time or default_load_time(target)
    with _logged_loader(
        "backfill_history", "extract", inputs, load_time, publisher
    ) as loader:
        loader.log.commit(*loader.rebuild())
    return inputs.warehouse.read(HISTORY)


def backfill_newly_billed(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_time: datetime | None = None,
    publisher: Publisher = FEE_SCHEDULE,
    *,
    billed: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Add, and return, versions for codes that were first billed after their releases loaded.

    The scheduled run never goes back to an archive it has done, so such codes would have no rate.
    No stored row changes. A row that would repeat a stored key, whatever its year, is quarantined.
    """
    inputs = _prepare_inputs(spark, source, target, billed=billed)
    load_time = load_time or default_load_time(target)
    outliving_the_run = new_scratch_path(spark)
    with _logged_loader(
        "backfill_newly_billed", "extract", inputs, load_time, publisher
    ) as loader:
        merge, writes = loader.fill_gaps()
        added = materialize(merge.changed.select(*HISTORY.columns), outliving_the_run)
        loader.log.commit(*writes)
    return added


def merge_staged_releases(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    own_staging: bool = False,
) -> DataFrame:
    """The merge alone: apply staged releases in name order, and return the history.

    The first release with a faulty row, or one that breaks the history key, is logged, and it
    and all later ones change nothing. The rows are the source's ``staged_rates`` or, with
    ``own_staging``, those that ``stage_releases`` left in the warehouse.
    """
    inputs = _prepare_inputs(spark, source, target)
    with _logged_loader(
        "merge_staged_releases", "validate", inputs, default_load_time(target)
    ) as loader:
        staged = inputs.warehouse.read(STAGING) if own_staging else inputs.staged
        loader.log.commit(*loader.merge_in_order(staged))
    return inputs.warehouse.read(HISTORY)


def merge_by_load_group(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge staged releases so that a failed one holds up only its own group; return the history.

    Releases that share a code, directly or through others, form a group. Each group is merged
    as ``merge_staged_releases`` would merge it alone, so one bad series does not stall the rest.
    """
    inputs = _prepare_inputs(spark, source, target)
    with _logged_loader(
        "merge_by_load_group", "validate", inputs, default_load_time(target)
    ) as loader:
        loader.log.commit(*loader.merge_by_group(inputs.staged))
    return inputs.warehouse.read(HISTORY)


def merge_with_reopening(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge staged releases so that a value that returns within a year opens a new version.

    The standard merge leaves such a code without a current rate. Faulty and clashing rows are
    quarantined and stop nothing. Returns the history.
    """
    inputs = _prepare_inputs(spark, source, target)
    with _logged_loader(
        "merge_with_reopening", "validate", inputs, default_load_time(target)
    ) as loader:
        loader.log.commit(*loader.merge_reopening(inputs.staged))
    return inputs.warehouse.read(HISTORY)


def catch_up_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    load_time: datetime | None = None,
    publisher: Publisher = FEE_SCHEDULE,
) -> DataFrame:
    """Bring the history up to date from every source, and return its statistics after each.

    The steps are the backfill of newly billed codes, the scheduled run, the other landed archives
    and the staged releases. Each skips what is loaded, and a failed release stops only its step.
    """
    warehouse = Warehouse(spark, target)
    load_time = load_time or default_load_time(target)
    outliving_the_steps = new_scratch_path(spark)

    # Called within the first step, so that unreadable charges are logged as its failure.
    @functools.cache
    def billed() -> DataFrame:
        return materialize(Inputs(spark, source).billed_codes, outliving_the_steps)

    for_archives = {"load_time": load_time, "publisher": publisher, "billed": billed}
    steps = [
        (backfill_newly_billed, for_archives),
        (load_new_releases, for_archives),
        (load_landed_archives, for_archives),
        (merge_with_reopening, {}),
    ]
    statistics = []
    for step_no, (job, options) in enumerate(steps, start=1):
        job(spark, source, warehouse.root, **options)
        step = lit(step_no).alias("step_no"), lit(job.__name__).alias("job_name")
        statistics.append(warehouse.read(HISTORY_STATISTICS).select(*step, "*"))
    return functools.reduce(DataFrame.union, statistics)


def _prepare_inputs(
    spark: SparkSession,
    source: str,
    target: str | None,
    streamed_codes: bool = False,
    billed: Callable[[], DataFrame] | None = None,
) -> Inputs:
    """The inputs of a load, whose warehouse is created if need be."""
    root = Warehouse(spark, target).root
    return Inputs(spark, source, root, streamed_codes=streamed_codes, billed=billed)


@contextmanager
def _logged_loader(
    job: str,
    stage: str,
    inputs: Inputs,
    load_time: datetime,
    publisher: Publisher = FEE_SCHEDULE,
) -> Iterator[Loader]:
    with logged_run(inputs.warehouse, job, stage) as log:
        yield Loader(log, inputs, load_time, publisher)


def _scheduled_run(
    inputs: Inputs,
    load_time: datetime,
    publisher: Publisher,
    before_publishing: Callable[[], None] | None = None,
) -> None:
    with _logged_loader(
        "load_new_releases", "discover", inputs, load_time, publisher
    ) as loader:
        writes = loader.load_in_order(discover(loader.log, inputs, publisher))
        loader.log.commit(*writes, before_publishing=before_publishing)


class _Killed(BaseException):
    """Ends a run as a killed process would, without giving it the chance to log anything."""


def _kill() -> None:
    raise _Killed
