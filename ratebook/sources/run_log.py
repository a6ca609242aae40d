"""Audit logging for job runs: Start and End events, errors, warnings and quarantined rows."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, translate

from ratebook.functions.times import time_literal
from ratebook.schemas import (
    LOAD_ERRORS,
    LOAD_WARNINGS,
    PROCESS_LOG,
    QUARANTINED_RATES,
    Table,
)
from ratebook.sources.scratch import scratch_scope
from ratebook.sources.warehouse import Append, Warehouse, Write


@dataclass
class RunLog:
    """Builds log writes tagged with a job's name, to be committed with the job's other writes.

    Jobs update ``stage`` as they progress, so unexpected failures are logged under the right stage.
    """

    warehouse: Warehouse
    source_name: str
    stage: str = "start"
    has_failed: bool = False

    def commit(self, *writes: Write, **options: object) -> None:
        """Set the stage to ``store`` and commit the run's writes to the warehouse."""
        self.stage = "store"
        self.warehouse.commit(*writes, **options)

    def event(self, name: str) -> Append:
        """Build a process log write for a ``Start`` or ``End`` event."""
        return self._stamped(PROCESS_LOG, self._one_row(event_name=name))

    def errors(self, stage: str, errors_df: DataFrame) -> Append:
        """Build an error write from ``reason``, ``detail`` and optional release and file names."""
        return self._described(errors_df.withColumn("stage", lit(stage)))

    def failures(self, errors_df: DataFrame) -> Append:
        """Build a write for fatal errors, each with its ``stage``, and suppress the End event."""
        self.has_failed = True
        return self._described(errors_df)

    def failure(self, **fields: str) -> Append:
        """Call ``failures`` with a single error built from the given fields."""
        return self.failures(self._one_row(**fields))

    def warnings(self, stage: str, warnings_df: DataFrame) -> Append:
        """Build a write of non-fatal warnings: ``subject``, ``reason``, ``n_items``, ``message``."""
        log_columns = {
            "stage": lit(stage),
            "message": _sanitize_log_text(col("message")),
        }
        return self._stamped(LOAD_WARNINGS, warnings_df.withColumns(log_columns))

    def quarantine(self, rejected_df: DataFrame) -> Append:
        """Build a write that quarantines unmerged staging rows as text, with their ``reason``."""
        return self._stamped(QUARANTINED_RATES, rejected_df)

    def _described(self, errors_df: DataFrame) -> Append:
        subject_columns = [
            name for name in ("file_name", "release_name") if name in errors_df.columns
        ]
        description = _sanitize_log_text(
            concat_ws(": ", "stage", *subject_columns[:1], "detail")
        )
        log_df = errors_df.withColumns(
            {"error_desc": description, "warning_desc": lit("")}
        )
        return self._stamped(LOAD_ERRORS, log_df)

    def _stamped(self, table: Table, df: DataFrame) -> Append:
        missing_columns = {
            name: lit(None) for name in table.columns if name not in df.columns
        }
        audit_columns = {
            "source_name": lit(self.source_name),
            "logged_at": time_literal(datetime.now()),
        }
        return Append(table, df.withColumns(missing_columns | audit_columns))

    def _one_row(self, **values: str) -> DataFrame:
        df = self.warehouse.spark.range(1, numPartitions=1)
        return df.select(*(lit(value).alias(name) for name, value in values.items()))


@contextmanager
def logged_run(warehouse: Warehouse, source_name: str, stage: str) -> Iterator[RunLog]:
    """Log a Start event, then an End event unless the run reports a failure or raises.

    ``stage`` is the initial stage. The run's scratch tables are deleted on exit.
    """
    log = RunLog(warehouse, source_name, stage)
    warehouse.commit(log.event("Start"))
    try:
        with scratch_scope(warehouse.spark):
            yield log
    except Exception as error:
        error_fields = {"reason": type(error).__name__, "detail": str(error)}
        warehouse.commit(log.failure(stage=log.stage, **error_fields))
        raise
    if not log.has_failed:
        warehouse.commit(log.event("End"))


def read_log_entries(warehouse: Warehouse) -> DataFrame:
    """Return the union of events, warnings and errors from all runs."""
    audit_columns = "source_name", "logged_at"
    warnings_df = warehouse.read(LOAD_WARNINGS).withColumn("event_name", lit("Warning"))
    errors_df = warehouse.read(LOAD_ERRORS).selectExpr(
        "'Error' AS event_name",
        "stage",
        "release_name AS subject",
        "reason",
        "bigint(NULL) AS n_items",
        "error_desc AS message",
        *audit_columns,
    )
    events_df = warehouse.read(PROCESS_LOG)
    return errors_df.unionByName(warnings_df).unionByName(
        events_df, allowMissingColumns=True
    )


def _sanitize_log_text(text: Column) -> Column:
    """Replace single quotes with double quotes, as alerting tools embed logs in SQL literals."""
    return translate(text, "'", '"')
