"""Structured Streaming jobs. Each starts a query that updates warehouse tables from a feed.

Tables that are not part of the feed are reloaded from ``source`` for every micro-batch.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    explode,
    isnull,
    lit,
    max_by,
    sequence,
    struct,
    to_date,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from ratebook import schemas
from ratebook.functions.aggregates import total
from ratebook.functions.times import duration_literal, is_in_dates, time_literal
from ratebook.loader import Loader
from ratebook.operators import runs
from ratebook.operators.billing import filter_charges_by_units, deduplicate_charges
from ratebook.operators.discovery import extract_release_links
from ratebook.operators.merge import BY_RELEASE_AND_FILE, MergeResult
from ratebook.operators.rates import LookupScope
from ratebook.operators.skew import join_lookup
from ratebook.operators.staging import cast_staged_rows
from ratebook.operators.valuation import VALUED_COLUMNS, with_rvu
from ratebook.publisher import FEE_SCHEDULE, Publisher
from ratebook.sources.inputs import Inputs
from ratebook.sources.landing import list_folder
from ratebook.sources.run_log import RunLog, logged_run
from ratebook.sources.scratch import materialize
from ratebook.sources.warehouse import (
    Append,
    Replace,
    Warehouse,
    Write,
    collect_partitions,
)
from ratebook.streaming.feeds import Commit, Feed, upsert

# Column projections for the jobs that read the charge feed.
CHARGE_POSTINGS_TABLE = schemas.CHARGES.only(
    "code", "unit_code", "service_date", "posted_at"
)
CHARGE_QUANTITIES_TABLE = schemas.CHARGES.only("charge_id", *VALUED_COLUMNS)

_BY_LANDING = ("landed_on", *BY_RELEASE_AND_FILE)

# A batch is considered small if the history has more than this many rows per charge in the batch.
_VERSIONS_PER_CHARGE = 2


def keep_history(
    feed: Feed,
    warehouse: Warehouse,
    source: str,
    load_time: datetime | None = None,
    publisher: Publisher = FEE_SCHEDULE,
    as_files: bool = False,
    streamed_codes: bool = False,
) -> StreamingQuery:
    """Merge incoming archives into the rate history, ordered by landing date and then by name.

    Late releases are applied on arrival. Versions use the batch's processing time unless
    ``load_time`` overrides it. Each batch is logged as a run. With ``as_files``, the feed is a
    landing directory of archive files, and new files are detected by name, size and timestamp.
    A rejected archive is therefore retried once it has been replaced.
    """
    inputs = Inputs(feed.spark, source, warehouse.root, streamed_codes=streamed_codes)

    def load_archives(files: DataFrame, commit: Commit, *extra_writes: Write) -> None:
        _load_batch(
            "keep_history",
            inputs,
            load_time,
            publisher,
            files,
            commit,
            lambda _: extra_writes,
        )

    def load_new_files(_: DataFrame, commit: Commit) -> None:
        seen_files = warehouse.read(schemas.SEEN_FILES)
        new_files = materialize(
            list_folder(feed.spark, feed.root).join(
                seen_files, seen_files.columns, "anti"
            )
        )
        if not new_files.isEmpty():
            load_archives(new_files, commit, Append(schemas.SEEN_FILES, new_files))

    if as_files:
        return feed.start_job("keep_history", feed.ticks(), warehouse, load_new_files)
    return feed.start_job(
        "keep_history", feed.read(schemas.RELEASE_ARCHIVES), warehouse, load_archives
    )


def keep_charge_values(
    feed: Feed,
    warehouse: Warehouse,
    source: str,
    load_time: datetime | None = None,
    publisher: Publisher = FEE_SCHEDULE,
) -> StreamingQuery:
    """Compute RVUs for incoming charges, merge new archives, and revalue the affected charges.

    Use this instead of ``keep_history``. Both feeds share one query, so the history and charge
    values are committed together and stay consistent. Charges are deduplicated however late a
    duplicate arrives. Only stored charges for the changed codes and years are revalued.
    """
    inputs = Inputs(feed.spark, source, warehouse.root)
    table = schemas.VALUED_CHARGES

    def value_new_charges(batch_df: DataFrame, history: DataFrame) -> Write:
        new_charges = _filter_new_charges(
            batch_df.filter("charge_id IS NOT NULL"), inputs, table
        )
        return Append(table, _value_stored_charges(new_charges, history))

    def revalue_charges(merge_result: MergeResult) -> Write:
        changed_keys = materialize(
            merge_result.changed.select(*schemas.CODE_AND_YEAR).distinct()
        )
        years = collect_partitions(changed_keys, schemas.HISTORY)
        stored_charges = warehouse.read(table, years).withColumn(
            "yr", year("service_date")
        )
        affected, unaffected = (
            join_lookup(stored_charges, changed_keys, schemas.CODE_AND_YEAR, how)
            for how in ("semi", "anti")
        )
        versions = join_lookup(
            merge_result.versions, changed_keys, schemas.CODE_AND_YEAR, "semi"
        )
        lookup_scope = LookupScope.of(stored_charges, "service_date")
        revalued = with_rvu(
            affected.select(*CHARGE_QUANTITIES_TABLE.columns), versions, lookup_scope
        )
        return Replace(table, unaffected.unionByName(revalued), years)

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        def build_charge_writes(merge_result: MergeResult) -> list[Write]:
            return [
                revalue_charges(merge_result),
                value_new_charges(batch_df, merge_result.history),
            ]

        # Materialize archives separately from charges, or a few scan tasks would parse them all.
        archive_rows = batch_df.filter("file_name IS NOT NULL").select(
            *schemas.RELEASE_ARCHIVES.columns
        )
        files = materialize(archive_rows)
        if files.isEmpty():
            commit(value_new_charges(batch_df, inputs.history))
        else:
            _load_batch(
                "keep_charge_values",
                inputs,
                load_time,
                publisher,
                files,
                commit,
                build_charge_writes,
            )

    archives = feed.read(schemas.RELEASE_ARCHIVES)
    combined_stream = feed.read(CHARGE_QUANTITIES_TABLE).unionByName(
        archives, allowMissingColumns=True
    )
    return feed.start_job(
        "keep_charge_values", combined_stream, warehouse, process_batch
    )


def keep_release_catalog(
    feed: Feed, warehouse: Warehouse, publisher: Publisher = FEE_SCHEDULE
) -> StreamingQuery:
    """Upsert release links with first/last seen times. Older pages never overwrite newer links."""
    aggregates = [
        *_max_row_aggregates("page_id", "href"),
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
        F.sum("n_pages").alias("n_pages"),
    ]

    def build_writes(batch_df: DataFrame) -> list[Write]:
        links_per_page = batch_df.groupBy("page_id", "release_name").agg(
            max_by("href", "pos").alias("href"),
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
            lit(1).alias("n_pages"),
        )
        return [upsert(warehouse, schemas.RELEASE_CATALOG, links_per_page, aggregates)]

    links = extract_release_links(feed.read(schemas.SITE_PAGES).drop("url"), publisher)
    return feed.start("keep_release_catalog", links, warehouse, build_writes)


def keep_billed_codes(feed: Feed, warehouse: Warehouse, source: str) -> StreamingQuery:
    """Upsert the codes billed by the listed units, with their first and last posting times.

    Loads that use ``streamed_codes`` depend on this table, so the feed must contain all charges.
    """
    inputs = Inputs(feed.spark, source)
    aggregates = [
        F.min("first_posted_at").alias("first_posted_at"),
        F.max("last_posted_at").alias("last_posted_at"),
        F.min("first_service_date").alias("first_service_date"),
    ]

    def build_writes(charges: DataFrame) -> list[Write]:
        updates = filter_charges_by_units(charges, inputs.units).selectExpr(
            "code",
            "posted_at AS first_posted_at",
            "posted_at AS last_posted_at",
            "service_date AS first_service_date",
        )
        return [upsert(warehouse, schemas.BILLED_CODES, updates, aggregates)]

    charges_with_code = feed.read(CHARGE_POSTINGS_TABLE).filter("code IS NOT NULL")
    return feed.start("keep_billed_codes", charges_with_code, warehouse, build_writes)


def keep_latest_rates(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Maintain the latest rate per code and year. Older releases never overwrite newer rates.

    An exact distinct count requires a second table with one row per observed value.
    """
    log = RunLog(warehouse, "keep_latest_rates")
    last_seen_aggregates = _max_row_aggregates("effective_date", "release_name")
    latest_rate_aggregates = _max_row_aggregates(
        "effective_date", "release_name", "unit_value"
    )

    def build_writes(batch_df: DataFrame) -> list[Write]:
        typed_rates = materialize(batch_df)
        valid_rates = typed_rates.filter("fault IS NULL").withColumn(
            "effective_date", col("start_date")
        )
        years = collect_partitions(valid_rates, schemas.SEEN_RATES)
        seen_rates_write = upsert(
            warehouse, schemas.SEEN_RATES, valid_rates, last_seen_aggregates, years
        )
        latest_rates = seen_rates_write.rows.groupBy(*schemas.LATEST_RATES.key).agg(
            *latest_rate_aggregates, count("*").alias("n_values")
        )
        return [
            seen_rates_write,
            Replace(schemas.LATEST_RATES, latest_rates, years),
            log.quarantine(
                typed_rates.filter("fault IS NOT NULL").withColumnRenamed(
                    "fault", "reason"
                )
            ),
        ]

    return feed.start(
        log.source_name,
        cast_staged_rows(feed.read(schemas.STAGED_RATES)),
        warehouse,
        build_writes,
    )


def keep_daily_unit_rvu(
    feed: Feed, warehouse: Warehouse, source: str
) -> StreamingQuery:
    """Maintain RVU totals per unit and service date, counting each charge once, however late.

    Charges use the rate known on arrival; ``keep_charge_values`` also applies later releases.
    """
    inputs = Inputs(feed.spark, source, warehouse.root)
    aggregates = [
        F.sum("n_charges").alias("n_charges"),
        F.sum("n_unrated").alias("n_unrated"),
        total("rvu").alias("rvu"),
    ]

    def build_writes(batch_df: DataFrame) -> list[Write]:
        new_charges = _filter_new_charges(batch_df, inputs, schemas.COUNTED_CHARGES)
        years = collect_partitions(new_charges, schemas.DAILY_UNIT_RVU)
        valued_charges = _value_stored_charges(new_charges, inputs.history).selectExpr(
            "*", "1 AS n_charges", "int(rate IS NULL) AS n_unrated"
        )
        return [
            Append(schemas.COUNTED_CHARGES, new_charges),
            upsert(
                warehouse, schemas.DAILY_UNIT_RVU, valued_charges, aggregates, years
            ),
        ]

    charges_with_date = feed.read(CHARGE_QUANTITIES_TABLE).filter(
        "service_date IS NOT NULL"
    )
    return feed.start("keep_daily_unit_rvu", charges_with_date, warehouse, build_writes)


def keep_run_alerts(
    feed: Feed, warehouse: Warehouse, as_of: datetime | None = None
) -> StreamingQuery:
    """Maintain alerts for runs with no End event within the timeout. A late End clears the alert.

    Runs that have not timed out by ``as_of`` (default: now) are tracked in ``runs_under_way``.
    They are checked even when no events arrive, because a crashed run logs nothing.
    Each batch re-evaluates only the Start events for the sources and hours it can affect.
    """
    timeout = duration_literal(runs.RUN_TIMEOUT)

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        is_overdue = col("started_at") + timeout < time_literal(as_of or datetime.now())
        new_events = materialize(batch_df.filter("logged_at IS NOT NULL"))
        active_runs = warehouse.read(schemas.RUNS_UNDER_WAY)
        timestamps = new_events.select("logged_at").union(
            active_runs.filter(is_overdue).select("started_at")
        )
        first_day, last_day = (
            to_date(col("logged_at") + offset) for offset in (-timeout, timeout)
        )
        window_dates = explode(sequence(date_sub(first_day, 1), date_add(last_day, 1)))
        # Safe to collect: there is at most one row per calendar date.
        days = [day for (day,) in timestamps.select(window_dates).distinct().collect()]
        if not days:
            return
        years = {day.year for day in days}
        stored_events = warehouse.read(schemas.RUN_EVENTS, years).filter(
            is_in_dates("logged_on", days)
        )
        previous_state = warehouse.read(schemas.RUN_ALERTS, years).unionByName(
            active_runs
        )
        unfinished_runs = materialize(
            runs.update_overdue_runs(
                previous_state, stored_events.drop("logged_on"), new_events
            )
        )
        commit(
            Append(
                schemas.RUN_EVENTS,
                new_events.withColumn("logged_on", to_date("logged_at")),
            ),
            Replace(schemas.RUN_ALERTS, unfinished_runs.filter(is_overdue), years),
            Replace(schemas.RUNS_UNDER_WAY, unfinished_runs.filter(~is_overdue)),
        )

    events = runs.run_events(
        feed.read(schemas.PROCESS_LOG), feed.read(schemas.ERROR_LOG)
    )
    if as_of is None:
        events = events.unionByName(feed.ticks().select(), allowMissingColumns=True)
    return feed.start_job("keep_run_alerts", events, warehouse, process_batch)


def _load_batch(
    job: str,
    inputs: Inputs,
    load_time: datetime | None,
    publisher: Publisher,
    files: DataFrame,
    commit: Commit,
    build_extra_writes: Callable[[MergeResult], list[Write]],
) -> None:
    """Merge landed files as one logged run and commit the result along with any extra writes."""
    with logged_run(inputs.warehouse, job, "discover") as log:
        loader = Loader(log, inputs, load_time or datetime.now(), publisher)
        files_with_date = files.withColumn("landed_on", to_date("landed_at")).drop(
            "landed_at"
        )
        merge_result, writes = loader.load_around_faults(files_with_date, _BY_LANDING)
        log.stage = "store"
        commit(*writes, *build_extra_writes(merge_result))


def _filter_new_charges(
    batch_df: DataFrame, inputs: Inputs, table: schemas.Table
) -> DataFrame:
    """Return deduplicated charges for the listed units, excluding IDs already in ``table``.

    A duplicate has the same service date as the original, so only the batch's dates are read.
    These are safe to collect because there is at most one entry per calendar date.
    """
    charges = materialize(
        deduplicate_charges(
            filter_charges_by_units(batch_df, inputs.units), *VALUED_COLUMNS
        )
    )
    service_dates = charges.select("service_date").distinct()
    years, days = service_dates.selectExpr(
        f"collect_set({table.partition})", "collect_set(service_date)"
    ).first()
    date_filter = isnull("service_date") | is_in_dates("service_date", days)
    stored_charges = inputs.warehouse.read(table, years).filter(date_filter)
    if stored_charges.isEmpty():
        return charges
    return materialize(charges.join(stored_charges, "charge_id", "left_anti"))


def _value_stored_charges(charges: DataFrame, history: DataFrame) -> DataFrame:
    """Add RVUs to stored charges. Prefiltering the history by code only helps small batches."""
    if _VERSIONS_PER_CHARGE * charges.count() < history.count():
        history = join_lookup(
            history, charges.select("code").distinct(), ["code"], "left_semi"
        )
    return with_rvu(charges, history)


def _max_row_aggregates(*columns: str) -> list[Column]:
    """Return aggregates that select ``columns`` from the maximum row, ordered by those columns."""
    max_row = F.max(struct(*columns))
    return [max_row[name].alias(name) for name in columns]
