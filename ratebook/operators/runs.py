"""Reconstruct loader runs from the process and error logs. Identical log rows are deduplicated."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    struct,
)

from ratebook.functions.times import (
    duration_literal,
    microseconds_between,
    time_literal,
)
from ratebook.operators.skew import join_lookup
from ratebook.operators.windows import OrderedGroups, following, previous, sum_before

RUN_TIMEOUT = timedelta(hours=1)


def run_events(process_log: DataFrame, error_log: DataFrame) -> DataFrame:
    """Union both logs into ``Start``, ``End`` and ``Error`` events. Supports streaming input.

    Error and warning descriptions can be long, so they are replaced by a ``fingerprint`` hash.
    """
    errors = error_log.selectExpr(
        "source_name",
        "logged_at",
        "'Error' AS event_name",
        "sha2(to_json(array(error_desc, warning_desc)), 256) AS fingerprint",
    )
    lifecycle_events = process_log.filter("event_name IN ('Start', 'End')")
    return errors.unionByName(lifecycle_events, allowMissingColumns=True)


def compute_run_outcomes(events: DataFrame) -> DataFrame:
    """Return one row per ``Start``, summarizing its source's events until the next ``Start``."""
    outcome = (
        "CASE WHEN ended_at IS NOT NULL THEN 'ended' WHEN n_errors > 0 THEN 'failed'"
        " ELSE 'silent' END AS outcome"
    )
    duration = microseconds_between(col("started_at"), col("ended_at")).alias(
        "duration_us"
    )
    return (
        OrderedGroups.of(events, ["source_name"], ["logged_at"])
        .scan(_aggregate_by_timestamp(events), last_start=previous("started_at"))
        .groupBy(
            "source_name", coalesce("started_at", "last_start").alias("started_at")
        )
        .agg(
            expr("min(logged_at) FILTER (WHERE n_ends > 0) AS ended_at"),
            expr("sum(n_errors) AS n_errors"),
        )
        .filter("started_at IS NOT NULL")
        .select(
            "source_name", "started_at", "ended_at", duration, "n_errors", expr(outcome)
        )
    )


def find_overdue_runs(events: DataFrame, timeout: timedelta = RUN_TIMEOUT) -> DataFrame:
    """Find ``Start`` events with no ``End`` from the same source within ``timeout``.

    Each start adds a deadline to its source's timeline. Subtracting the running counts at the
    start from those at the deadline counts the events in between without a range join.
    """
    counts = _aggregate_by_timestamp(events).withColumn(
        "deadline", col("started_at") + duration_literal(timeout)
    )
    timeline = counts.selectExpr(
        "source_name",
        "started_at",
        "stack(2, logged_at, false, n_ends, n_errors, deadline, true, 0L, 0L)"
        " AS (moment, is_deadline, n_ends, n_errors)",
    ).filter("moment IS NOT NULL")
    failed_at = "IF(n_errors > 0, moment, NULL)"
    return (
        OrderedGroups.of(events, ["source_name"], ["moment", "is_deadline"])
        .scan(
            timeline,
            ends_before=sum_before("n_ends"),
            errors_before=sum_before("n_errors"),
            next_error=following(failed_at),
        )
        .filter("started_at IS NOT NULL")
        .groupBy("source_name", "started_at")
        .agg(
            expr("sum(IF(is_deadline, ends_before, -ends_before)) AS n_ends"),
            expr("sum(IF(is_deadline, errors_before, -errors_before)) AS n_errors"),
            expr(f"min(coalesce({failed_at}, next_error)) AS next_error"),
        )
        .filter("n_ends = 0")
        .selectExpr(
            "source_name",
            "started_at",
            "n_errors",
            "IF(n_errors > 0, next_error, NULL) AS first_error_at",
        )
    )


def update_overdue_runs(
    overdue: DataFrame,
    stored_events: DataFrame,
    new_events: DataFrame,
    timeout: timedelta = RUN_TIMEOUT,
) -> DataFrame:
    """Incrementally update the ``find_overdue_runs`` result for stored events with new events.

    Time is bucketed into slots of length ``timeout``. An event can only affect runs of its source
    that start in the same or the previous slot, and those depend on no event beyond the next slot.
    """

    def time_slot(time_col: str) -> Column:
        offset_us = microseconds_between(time_literal(datetime.min), col(time_col))
        return call_function(
            "div", offset_us, lit(timeout // timedelta(microseconds=1))
        )

    def filter_slots(
        df: DataFrame, time_col: str, offsets: list[int], how: str = "left_semi"
    ) -> DataFrame:
        slots = explode(
            array(*(time_slot("logged_at") + offset for offset in offsets))
        ).alias("slot")
        affected_slots = new_events.select("source_name", slots).distinct()
        bucketed = df.withColumn("slot", time_slot(time_col))
        return join_lookup(bucketed, affected_slots, ["source_name", "slot"], how).drop(
            "slot"
        )

    recomputed = find_overdue_runs(
        filter_slots(stored_events, "logged_at", [-1, 0, 1]).unionByName(new_events),
        timeout,
    )
    unaffected = filter_slots(overdue, "started_at", [-1, 0], "left_anti")
    return unaffected.unionByName(filter_slots(recomputed, "started_at", [-1, 0]))


def summarize_errors(error_log: DataFrame) -> DataFrame:
    """Aggregate errors by month and stage (the text before the first colon in ``error_desc``)."""
    latest_error = F.max(struct("logged_at", "error_desc"))
    return (
        error_log.distinct()
        .groupBy(
            expr("trunc(date(logged_at), 'month') AS month_start"),
            expr("substring_index(error_desc, ':', 1) AS stage"),
        )
        .agg(
            count("*").alias("n_errors"),
            count_distinct("source_name").alias("n_sources"),
            latest_error["logged_at"].alias("last_logged_at"),
            latest_error["error_desc"].alias("last_error"),
        )
    )


def _aggregate_by_timestamp(events: DataFrame) -> DataFrame:
    """Aggregate events by source and timestamp, setting ``started_at`` if a run started then."""
    return (
        events.distinct()
        .groupBy("source_name", "logged_at")
        .agg(
            expr("max(IF(event_name = 'Start', logged_at, NULL)) AS started_at"),
            expr("count_if(event_name = 'End') AS n_ends"),
            expr("count_if(event_name = 'Error') AS n_errors"),
        )
    )
