"""Tests that streaming jobs produce the same tables regardless of batching, restarts or replays."""

import itertools
import os
import random
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest

from ratebook import cli, schemas
from ratebook.operators.runs import update_overdue_runs
from ratebook.plans import loads, replays_sql
from ratebook.sources.warehouse import Warehouse
from ratebook.streaming import jobs
from ratebook.streaming.feeds import Feed
from tests.awkward import generate_edge_case_tables
from tests.brute_force import LOAD_TIME, BruteForceOracle
from tests.helpers import (
    assert_rows_equal,
    create_dataframe,
    query_duckdb,
    build_release_archive,
    write_rows,
    write_tables,
)

TABLES = generate_edge_case_tables(seed=1)


class StreamingHarness:
    """Test harness providing an input feed, a warehouse and the edge-case source tables."""

    def __init__(self, spark, folder: Path):
        self.source = write_tables(folder / "tables", **TABLES)
        self.feed = Feed(spark, str(folder / "feed"), max_files_per_batch=1)
        self.target = folder / "warehouse"
        self.warehouse = Warehouse(spark, str(self.target))
        self._numbers = itertools.count()

    def deliver(self, table: schemas.Table, rows: list[tuple]) -> None:
        write_rows(
            Path(self.feed.path(table), f"{next(self._numbers)}.parquet"), table, rows
        )

    def run(self, job, *args) -> int:
        """Run the job on all available input and return how many micro-batches read files."""
        query = job(self.feed, self.warehouse, *args)
        query.awaitTermination()
        return sum(
            any(
                "File" in s.description and s.startOffset != s.endOffset
                for s in progress.sources
            )
            for progress in query.recentProgress
            if "addBatch" in progress.durationMs
        )

    def lose_last_acknowledgement(self, job) -> None:
        """Delete the last checkpoint commit to simulate a crash just after the warehouse commit."""
        commits_dir = self.target / "_streams" / job.__name__ / "commits"
        for file in commits_dir.glob(f"*{self.warehouse.last_batch(job.__name__)}*"):
            file.unlink()

    def run_shuffled(self, job, tables: list[schemas.Table], *args) -> None:
        """Run the job on three random batches, replaying the second after a simulated crash."""
        shuffled = {
            t: random.Random(0).sample(TABLES[t.name], len(TABLES[t.name]))
            for t in tables
        }
        for batch_index in (0, 1):
            for table, rows in shuffled.items():
                self.deliver(table, rows[batch_index::3])
        assert self.run(job, *args) == 2
        self.lose_last_acknowledgement(job)
        assert self.run(job, *args) == 1
        for table, rows in shuffled.items():
            self.deliver(table, rows[2::3])
        assert self.run(job, *args) == 1

    def assert_table(self, table: schemas.Table, query: str) -> None:
        assert_rows_equal(
            self.warehouse.read(table), query_duckdb(self.source, query).fetchall()
        )


@pytest.fixture
def rig(spark, tmp_path):
    return StreamingHarness(spark, tmp_path)


def test_billed_codes(rig):
    rig.run_shuffled(jobs.keep_billed_codes, [schemas.CHARGES], rig.source)
    rig.assert_table(schemas.BILLED_CODES, replays_sql.BILLED_CODE_POSTINGS)


def test_daily_unit_rvu(rig):
    rig.run_shuffled(jobs.keep_daily_unit_rvu, [schemas.CHARGES], rig.source)
    rig.assert_table(schemas.DAILY_UNIT_RVU, replays_sql.DAILY_UNIT_RVU)


def test_latest_rates(rig):
    rig.run_shuffled(jobs.keep_latest_rates, [schemas.STAGED_RATES])
    rig.assert_table(schemas.LATEST_RATES, replays_sql.LATEST_RATES)
    invalid_rows_query = f"{replays_sql.WITH_TYPED_ROWS} SELECT rvu, fault FROM typed WHERE fault LIKE 'bad%'"
    quarantined_df = rig.warehouse.read(schemas.QUARANTINED_RATES).select(
        "rvu", "reason"
    )
    assert_rows_equal(
        quarantined_df, query_duckdb(rig.source, invalid_rows_query).fetchall()
    )


def test_run_alerts(rig):
    rig.run_shuffled(jobs.keep_run_alerts, [schemas.PROCESS_LOG, schemas.ERROR_LOG])
    rig.assert_table(schemas.RUN_ALERTS, replays_sql.RUN_ALERTS)


def test_release_catalog(rig):
    rig.run_shuffled(jobs.keep_release_catalog, [schemas.SITE_PAGES])
    catalog_df = rig.warehouse.read(schemas.RELEASE_CATALOG).drop("page_id")
    assert_rows_equal(catalog_df, BruteForceOracle(rig.source).stream_release_catalog())


def test_history_load_is_idempotent_on_archive_redelivery(rig):
    files = TABLES[schemas.RELEASE_ARCHIVES.name]
    for month in (3, 7, 12):
        rig.deliver(
            schemas.RELEASE_ARCHIVES, [file for file in files if file[2].month <= month]
        )
        assert rig.run(jobs.keep_history, rig.source, LOAD_TIME) == 1
    rig.lose_last_acknowledgement(jobs.keep_history)
    assert rig.run(jobs.keep_history, rig.source, LOAD_TIME) == 1

    oracle = BruteForceOracle(rig.source)
    assert_rows_equal(
        rig.warehouse.read(schemas.HISTORY), oracle.stream_archives_to_history()
    )
    processed_files_df = rig.warehouse.read(schemas.LEDGER).select("file_name")
    assert_rows_equal(
        processed_files_df, [(archive.file_name,) for archive in oracle.new]
    )


def test_landed_files_are_merged_in_arrival_order(rig):
    def write_archive(name: str, month: str, mtime_day: int, value: str) -> None:
        file = Path(rig.feed.root, name)
        file.parent.mkdir(exist_ok=True)
        file.write_bytes(build_release_archive(f"2030 {month}", A01=value))
        os.utime(file, (datetime(2030, 8, mtime_day, 12).timestamp(),) * 2)

    write_archive("rvu30c.zip", "July", mtime_day=20, value="3")
    write_archive("rvu30b.zip", "April", mtime_day=25, value="2")
    write_archive("drafts/rvu30x.zip", "May", mtime_day=25, value="9")
    feed = Feed(rig.feed.spark, rig.feed.root)
    jobs.keep_history(feed, rig.warehouse, rig.source, as_files=True).awaitTermination()
    write_archive("rvu30d.zip", "October", mtime_day=1, value="4")
    jobs.keep_history(feed, rig.warehouse, rig.source, as_files=True).awaitTermination()

    versions_df = rig.warehouse.read(schemas.HISTORY, [2030])
    intervals_df = versions_df.selectExpr(
        "unit_value", "month(start_date)", "month(end_date)"
    )
    assert_rows_equal(intervals_df, [(3, 7, 4), (2, 4, 10), (4, 10, None)])


def test_empty_download_is_rejected_and_retried_after_replacement(rig):
    def run_stream() -> None:
        jobs.keep_history(
            rig.feed, rig.warehouse, rig.source, as_files=True
        ).awaitTermination()

    file = Path(rig.feed.root, "_rvu30b.zip")
    file.parent.mkdir()
    file.write_bytes(b"")
    run_stream()
    run_stream()
    file.write_bytes(build_release_archive("2030 April", A01="2"))
    run_stream()
    errors_df = rig.warehouse.read(schemas.LOAD_ERRORS).select("file_name", "reason")
    assert_rows_equal(errors_df, [(file.name, "not_zip")])
    assert rig.warehouse.read(schemas.HISTORY, [2030]).count() == 1
    events_df = rig.warehouse.read(schemas.PROCESS_LOG).select(
        "source_name", "event_name"
    )
    assert_rows_equal(
        events_df, [("keep_history", "Start"), ("keep_history", "End")] * 2
    )


def test_charges_are_revalued_regardless_of_feed_interleaving(rig):
    files = TABLES[schemas.RELEASE_ARCHIVES.name]
    charges = TABLES[schemas.CHARGES.name]
    early_files = [file for file in files if file[2].month <= 7]
    for batch_files, batch_charges in (
        ([], charges[::2]),
        (early_files, charges[::3]),
        (files, charges),
    ):
        rig.deliver(schemas.RELEASE_ARCHIVES, batch_files)
        rig.deliver(schemas.CHARGES, batch_charges)
        assert rig.run(jobs.keep_charge_values, rig.source, LOAD_TIME) == 1
        assert not rig.warehouse.read(schemas.VALUED_CHARGES).isEmpty()
    rig.lose_last_acknowledgement(jobs.keep_charge_values)
    assert rig.run(jobs.keep_charge_values, rig.source, LOAD_TIME) == 1
    expected = BruteForceOracle(rig.source).stream_charge_revaluation()
    assert_rows_equal(rig.warehouse.read(schemas.VALUED_CHARGES), expected)


def test_initial_charges_are_materialized_once_separately_from_archives(
    rig, monkeypatch
):
    monkeypatch.setattr(jobs, "materialize", Mock(wraps=jobs.materialize))
    for table in (schemas.RELEASE_ARCHIVES, schemas.CHARGES):
        rig.deliver(table, TABLES[table.name])
    rig.run(jobs.keep_charge_values, rig.source, LOAD_TIME)

    materialized_cols = [
        call.args[0].columns for call in jobs.materialize.call_args_list
    ]
    [charge_cols] = [cols for cols in materialized_cols if "charge_id" in cols]
    assert "file_bytes" not in charge_cols
    expected = BruteForceOracle(rig.source).stream_charge_revaluation()
    assert_rows_equal(rig.warehouse.read(schemas.VALUED_CHARGES), expected)


def test_run_alert_fires_after_one_hour_timeout_without_new_input(rig, monkeypatch):
    started_at = datetime.now() - timedelta(minutes=5)
    rig.deliver(schemas.ERROR_LOG, [])
    rig.deliver(schemas.PROCESS_LOG, [("a", "Start", started_at)])
    rig.run(jobs.keep_run_alerts)
    assert rig.warehouse.read(schemas.RUN_ALERTS).isEmpty()

    monkeypatch.setattr(
        jobs, "datetime", Mock(now=lambda: started_at + timedelta(minutes=61))
    )
    assert rig.run(jobs.keep_run_alerts) == 0
    assert_rows_equal(
        rig.warehouse.read(schemas.RUN_ALERTS), [("a", started_at, 0, None)]
    )
    assert rig.warehouse.read(schemas.RUNS_UNDER_WAY).isEmpty()


def test_late_event_recomputes_alerts_only_for_its_source_and_time_window(spark):
    def create_alerts_df(*rows):
        return spark.createDataFrame(rows, schemas.RUN_ALERTS.schema)

    # There are no stored events, so any recomputed alert would be dropped.
    affected_start = datetime(2022, 1, 1, 12)
    unaffected_start = datetime(2022, 4, 1)
    end_events = [
        ("a", affected_start, "End", None),
        ("a", datetime(2022, 7, 1), "End", None),
    ]
    new_df = create_dataframe(spark, schemas.RUN_EVENTS, end_events).drop("logged_on")
    unaffected = [("b", affected_start, 0, None), ("a", unaffected_start, 0, None)]
    assert_rows_equal(
        update_overdue_runs(
            create_alerts_df(("a", affected_start, 0, None), *unaffected),
            new_df.limit(0),
            new_df,
        ),
        unaffected,
    )


def test_late_end_event_retracts_alert_across_year_boundary(rig):
    started_at = datetime(2021, 12, 31, 23, 30)
    command = ["keep_run_alerts", "--feed", rig.feed.root, "--target", str(rig.target)]
    rig.deliver(schemas.ERROR_LOG, [])
    rig.deliver(
        schemas.PROCESS_LOG, [("a", "Start", started_at), ("b", "Start", started_at)]
    )
    assert cli.main(command) == 0
    assert rig.warehouse.read(schemas.RUN_ALERTS).count() == 2

    deadline = started_at + timedelta(hours=1)
    after_deadline = deadline + timedelta(microseconds=1)
    rig.deliver(
        schemas.PROCESS_LOG, [("a", "End", deadline), ("b", "End", after_deadline)]
    )
    rig.deliver(
        schemas.ERROR_LOG,
        [("b", "slow", "", deadline), ("b", "slow", "", after_deadline)],
    )
    assert cli.main(command) == 0
    assert_rows_equal(
        rig.warehouse.read(schemas.RUN_ALERTS), [("b", started_at, 1, deadline)]
    )


def test_backfill_uses_streamed_billed_codes_only_when_enabled(spark, rig, tmp_path):
    rig.deliver(schemas.CHARGES, [(1, 1, "A", "U1", 1, None, LOAD_TIME)])
    rig.run(jobs.keep_billed_codes, rig.source)
    archive = (
        "rvu22a.zip",
        None,
        LOAD_TIME,
        build_release_archive("2022 May", A="1", B="2"),
    )
    charges = [(charge_id, 1, code, "U1") for charge_id, code in enumerate("AB")]
    source = write_tables(
        tmp_path / "other",
        release_archives=[archive],
        charges=charges,
        accounting_units=[("U1",)],
    )
    for use_streamed_codes, expected_codes in (False, "AB"), (True, "A"):
        history_df = loads.backfill_history(
            spark, source, str(rig.target), streamed_codes=use_streamed_codes
        )
        assert_rows_equal(
            history_df.select("code"), [(code,) for code in expected_codes]
        )
        assert rig.warehouse.read(schemas.HISTORY_STATISTICS).first().n_rows == len(
            expected_codes
        )


def test_micro_batches_run_with_aqe_enabled(rig):
    aqe_settings = []

    def record_aqe_setting(batch_df):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )
        return []

    rig.deliver(schemas.PROCESS_LOG, TABLES[schemas.PROCESS_LOG.name])
    events_df = rig.feed.read(schemas.PROCESS_LOG)
    rig.feed.start(
        "probe", events_df, rig.warehouse, record_aqe_setting
    ).awaitTermination()
    assert aqe_settings == ["true"]
