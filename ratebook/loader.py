"""Load steps that update the warehouse history table, shared by batch and streaming loads.

Each step validates and merges its input, then returns the writes that persist the result. The
caller commits them together to keep the history, ledger and logs consistent. Releases marked as
loaded in the ledger are never merged again: replaying an old release would close later versions.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from ratebook.functions.times import time_literal
from ratebook.operators import discovery
from ratebook.operators.extract import ExtractResult, extract_rates, get_queued_archives
from ratebook.operators.history import compute_key_statistics
from ratebook.operators.merge import (
    BY_RELEASE_AND_DATE,
    BY_RELEASE_AND_FILE,
    MergeResult,
)
from ratebook.operators.merge_policies import (
    LoadFailure,
    is_before_failure,
    get_first_failure,
    merge_skipping_conflicts,
    merge_each_group,
    merge_until_conflict,
    merge_until_failure,
)
from ratebook.operators.releases import group_releases
from ratebook.operators.skew import join_lookup, spread
from ratebook.operators.staging import validate_staging
from ratebook.publisher import FEE_SCHEDULE, Publisher
from ratebook.schemas import (
    BILLED_CODES,
    CODE_AND_YEAR,
    HISTORY,
    HISTORY_STATISTICS,
    LEDGER,
    STAGING,
)
from ratebook.sources.inputs import Inputs
from ratebook.sources.landing import read_file_bytes
from ratebook.sources.run_log import RunLog
from ratebook.sources.scratch import materialize
from ratebook.sources.warehouse import (
    Replace,
    Write,
    create_empty_df,
    collect_partitions,
)

DRY_RUN_LOAD_TIME = datetime(2024, 1, 1)

_COUNT_COLUMNS = ("n_staged", "n_inserted", "n_closed", "n_backdated")


def default_load_time(target: str | None) -> datetime:
    """Return the current time, or a fixed time to keep dry runs (no target) reproducible."""
    return datetime.now() if target else DRY_RUN_LOAD_TIME


def build_statistics_write(history: DataFrame) -> Write:
    """Build the statistics refresh that must be committed with every history change."""
    return Replace(HISTORY_STATISTICS, compute_key_statistics(history))


def discover(log: RunLog, inputs: Inputs, publisher: Publisher) -> DataFrame:
    """Return pending downloads. Invalid links are logged immediately, even if the load fails."""
    log.stage = "discover"
    link_warnings = discovery.release_link_warnings(inputs.pages, publisher).selectExpr(
        "href AS subject",
        "reason",
        "n_links AS n_items",
        "concat('the release link ', href, ' has no whole number to date it by') AS message",
    )
    log.warehouse.commit(log.warnings("discover", link_warnings))
    loaded = inputs.loaded_releases
    return discovery.pending_downloads(
        inputs.pages, inputs.held_files, loaded, publisher
    )


@dataclass(frozen=True)
class Loader:
    """Runs a single load into ``log.warehouse``, which must be the target of ``inputs``.

    Versions extracted from archives use ``load_time``; staged rows keep their own timestamp.
    """

    log: RunLog
    inputs: Inputs
    load_time: datetime
    publisher: Publisher = FEE_SCHEDULE

    def load_in_order(self, downloads: DataFrame) -> list[Write]:
        """Merge pending downloads from the landed files, stopping at the first failed release."""
        self.log.stage = "fetch"
        archives = discovery.filter_archive_files(
            self.inputs.landed_files, self.publisher
        )
        queue = discovery.assign_load_order(
            discovery.with_landed_file(downloads, archives)
        )

        # Each check covers only the releases that precede the earliest failure found so far.
        failure = get_first_failure(discovery.missing_archives(queue))
        pending = discovery.unmerged_downloads(queue, self.inputs.loaded_releases)
        pending = pending.filter(is_before_failure(failure))
        extract = self._extract(
            get_queued_archives(pending, archives), pending.isEmpty()
        )
        failure = get_first_failure(extract.failures) or failure

        self.log.stage = "merge"
        staged = extract.candidates.filter(is_before_failure(failure))
        merge, conflict = merge_until_conflict(
            self.inputs.history, staged, BY_RELEASE_AND_FILE
        )
        failure = conflict or failure

        staged_counts = extract.verdicts.select("release_name", "n_staged")
        entries = self._stamped(queue.join(staged_counts, "release_name", "left"))
        return [
            Replace(STAGING, staged.filter(is_before_failure(failure))),
            *self._store_up_to(failure, merge, entries),
        ]

    def merge_in_order(self, staged: DataFrame) -> list[Write]:
        """Merge raw staged rows in order, stopping at the first invalid or conflicting release."""
        validated = self._type_pending(staged)
        merge, failure = merge_until_failure(self.inputs.history, validated)
        return self._store_up_to(failure, merge, _staged_releases(validated))

    def merge_by_group(self, staged: DataFrame) -> list[Write]:
        """Merge raw staged rows so a failure blocks only releases connected by shared codes."""
        validated = self._type_pending(staged)
        groups = group_releases(validated, validated, ["code"])
        merge, failures = merge_each_group(self.inputs.history, validated, groups)
        cutoffs = failures.selectExpr("group_name", "release_name AS stops_at")
        entries = _staged_releases(validated).join(groups, "release_name")
        writes = self._store_stopped(
            merge, join_lookup(entries, cutoffs, ["group_name"])
        )
        return writes if failures.isEmpty() else [*writes, self.log.failures(failures)]

    def merge_reopening(self, staged: DataFrame) -> list[Write]:
        """Merge raw staged rows, letting values reopen. Quarantine invalid and conflicting rows."""
        validated = self._type_pending(staged)
        merge, conflicts = merge_skipping_conflicts(
            self.inputs.history,
            validated.filter("fault IS NULL"),
            BY_RELEASE_AND_DATE,
            reopen=True,
        )
        rejected = validated.filter("fault IS NOT NULL").unionByName(
            conflicts.drop("step")
        )
        return [
            *self._store(merge),
            self._add_to_ledger(_build_ledger_rows(_staged_releases(validated), merge)),
            self.log.quarantine(
                rejected.withColumn("reason", expr("coalesce(fault, 'clash')"))
            ),
        ]

    def load_around_faults(
        self, files: DataFrame, order_by: Sequence[str] = BY_RELEASE_AND_FILE
    ) -> tuple[MergeResult, list[Write]]:
        """Merge archives not yet retained or loaded, logging rejects and quarantining conflicts.

        ``files`` must have a ``file_bytes`` or ``path`` column. Only pending files are opened.
        """
        self.log.stage = "discover"
        listing = discovery.filter_archive_files(
            files.drop("file_bytes", "url"), self.publisher
        )
        not_retained = discovery.pending_releases(listing, self._held)
        pending = materialize(
            discovery.pending_files(not_retained, self.inputs.loaded_releases)
        )
        if "path" in files.columns:
            archives = read_file_bytes(pending)
        else:
            contents = spread(files.select("file_name", "file_bytes"), "file_name")
            archives = contents.join(pending, "file_name")
        extract = self._extract(archives, pending.isEmpty())

        self.log.stage = "merge"
        merge, conflicts = merge_skipping_conflicts(
            self.inputs.history, extract.rates, order_by
        )
        return merge, [
            *self._store(merge),
            self._add_to_ledger(
                _build_ledger_rows(self._stamped(extract.accepted), merge)
            ),
            *self._set_aside(extract, conflicts),
        ]

    def rebuild(self) -> list[Write]:
        """Rebuild the history and ledger from scratch using the landed archives."""
        extract = self._extract(self._landed_archives)
        self.log.stage = "merge"
        empty = create_empty_df(self.inputs.spark, HISTORY)
        merge, conflicts = merge_skipping_conflicts(
            empty, extract.rates, BY_RELEASE_AND_FILE
        )
        return [
            Replace(HISTORY, merge.versions),
            build_statistics_write(merge.versions),
            Replace(LEDGER, _build_ledger_rows(self._stamped(extract.accepted), merge)),
            self._warn_of_backdating(merge),
            *self._set_aside(extract, conflicts),
        ]

    def fill_gaps(self) -> tuple[MergeResult, list[Write]]:
        """Backfill rates for missing (code, year) pairs from previously processed archives."""
        history = self.inputs.history
        loaded = self.inputs.loaded_releases
        extract = self._extract(
            discovery.completed_releases(self._landed_archives, self._held, loaded)
        )
        self.log.stage = "merge"
        pruned_history = history.filter(
            col("yr").isin(collect_partitions(extract.candidates, HISTORY))
        )
        existing_keys = pruned_history.select(*CODE_AND_YEAR).distinct()
        missing = materialize(
            join_lookup(extract.rates, existing_keys, CODE_AND_YEAR, "left_anti")
        )
        merge, conflicts = merge_skipping_conflicts(
            history, missing, BY_RELEASE_AND_FILE
        )
        return merge, [*self._store(merge), *self._set_aside(extract, conflicts)]

    @property
    def _held(self) -> DataFrame:
        return discovery.list_retained_archives(self.inputs.held_files, self.publisher)

    @property
    def _landed_archives(self) -> DataFrame:
        files = self.inputs.landed_files.select("file_name", "file_bytes")
        return spread(
            discovery.filter_archive_files(files, self.publisher), "file_name"
        )

    def _extract(self, archives: DataFrame, is_empty: bool = False) -> ExtractResult:
        """Extract rates from archives. If ``is_empty``, skip reading both files and charges."""
        self.log.stage = "extract"
        if is_empty:
            archives = archives.limit(0)
            billed = create_empty_df(self.inputs.spark, BILLED_CODES)
        else:
            billed = self.inputs.billed_codes
        return extract_rates(archives, billed, self.load_time, self.publisher)

    def _type_pending(self, staged: DataFrame) -> DataFrame:
        self.log.stage = "validate"
        loaded = self.inputs.loaded_releases
        if "file_name" in staged.columns:
            staged = discovery.pending_files(staged, loaded).drop("file_name")
        validated = materialize(
            validate_staging(discovery.pending_releases(staged, loaded))
        )
        self.log.stage = "merge"
        return validated

    def _stamped(self, entries: DataFrame) -> DataFrame:
        return entries.withColumn("loaded_at", time_literal(self.load_time))

    def _store(self, merge: MergeResult) -> list[Write]:
        """Build writes to overwrite affected year partitions, or the full history on first load."""
        warehouse = self.log.warehouse
        if not warehouse.has(HISTORY):
            overwrite = Replace(HISTORY, merge.history)
        elif merge.years or not warehouse.has(HISTORY_STATISTICS):
            overwrite = Replace(HISTORY, merge.versions, merge.years)
        else:
            return []
        return [
            overwrite,
            build_statistics_write(merge.history),
            self._warn_of_backdating(merge),
        ]

    def _warn_of_backdating(self, merge: MergeResult) -> Write:
        warnings = merge.effects("release_name").selectExpr(
            "release_name AS subject",
            "'backdated_close' AS reason",
            "n_backdated AS n_items",
            "concat(release_name, ' ended versions before their own start') AS message",
        )
        return self.log.warnings("merge", warnings.filter("n_items > 0"))

    def _store_up_to(
        self, failure: LoadFailure | None, merge: MergeResult, entries: DataFrame
    ) -> list[Write]:
        failed_release = lit(failure.release_name if failure else None).cast("string")
        writes = self._store_stopped(
            merge, entries.withColumn("stops_at", failed_release)
        )
        return [*writes, self.log.failure(**asdict(failure))] if failure else writes

    def _store_stopped(self, merge: MergeResult, entries: DataFrame) -> list[Write]:
        """Build writes for a possibly partial merge, replacing all unfinished ledger entries."""
        return [
            *self._store(merge),
            Replace(
                LEDGER,
                self.inputs.loaded_releases.unionByName(
                    _build_ledger_rows(entries, merge)
                ),
            ),
        ]

    def _add_to_ledger(self, entries: DataFrame) -> Write:
        """Upsert loaded releases into the ledger, replacing their failed or waiting entries."""
        unfinished = self.log.warehouse.read(LEDGER).filter("status <> 'loaded'")
        updated = discovery.pending_releases(unfinished, entries).unionByName(entries)
        return Replace(LEDGER, self.inputs.loaded_releases.unionByName(updated))

    def _set_aside(self, extract: ExtractResult, conflicts: DataFrame) -> list[Write]:
        return [
            self.log.errors("extract", extract.rejected),
            self.log.quarantine(conflicts.withColumn("reason", lit("clash"))),
        ]


def _staged_releases(validated: DataFrame) -> DataFrame:
    return validated.groupBy("release_name").agg(
        expr("count(*) AS n_staged"), expr("max(inserted_at) AS loaded_at")
    )


def _build_ledger_rows(entries: DataFrame, merge: MergeResult) -> DataFrame:
    """Build one ledger row per release or archive. Only loaded rows get counts and a timestamp.

    The optional ``stops_at`` column names the release at which an entry's part of the load failed.
    """
    join_keys = [name for name in BY_RELEASE_AND_FILE if name in entries.columns]
    missing_columns = {"file_name", "load_seq", "stops_at"} - set(entries.columns)
    status = """CASE
        WHEN release_name = stops_at THEN 'failed'
        WHEN release_name > stops_at THEN 'waiting'
        ELSE 'loaded'
        END"""
    return (
        entries.join(merge.effects(*join_keys), join_keys, "left")
        .withColumns({name: lit(None) for name in missing_columns})
        .withColumn("status", expr(status))
        .selectExpr(
            "release_name",
            "file_name",
            "load_seq",
            "status",
            *(
                f"IF(status = 'loaded', zeroifnull({name}), NULL) AS {name}"
                for name in _COUNT_COLUMNS
            ),
            "IF(status = 'loaded', loaded_at, NULL) AS loaded_at",
        )
    )
