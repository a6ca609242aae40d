"""Ingestion backlog analysis: late-arriving archives and releases that block the load."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff, expr

from ratebook.operators.discovery import missing_archives
from ratebook.operators.extract import ExtractResult
from ratebook.operators.merge import (
    BY_RELEASE_AND_FILE,
    split_conflicts,
    with_merge_step,
)
from ratebook.operators.merge_policies import to_conflict_failures
from ratebook.operators.windows import OrderedGroups, following, max_before
from ratebook.sources.scratch import materialize


def find_blocking_releases(
    queue: DataFrame, extract: ExtractResult, history: DataFrame
) -> DataFrame:
    """Return every queued release that would block the scheduled run, not just the first.

    ``extract`` is the extraction result for the queued archives. ``n_freed`` counts the releases,
    including this one, that fixing it would unblock once all earlier blockers are fixed. Conflicts
    are evaluated with the offending rows of earlier blockers excluded.
    """
    _, conflicts = split_conflicts(
        history, with_merge_step(extract.rates, BY_RELEASE_AND_FILE)
    )
    failures = (
        missing_archives(queue)
        .unionByName(extract.failures)
        .unionByName(to_conflict_failures(conflicts))
        .groupBy("release_name")
        .agg(expr("min(struct(stage, reason, detail)) AS cause"))
    )
    queue_positions = queue.selectExpr("release_name", "load_seq", "0 AS queue")
    blockers = materialize(failures.join(queue_positions, "release_name"))
    return (
        OrderedGroups.of(blockers, ["queue"], ["load_seq"])
        .scan(blockers, next_stop=following("load_seq"))
        .selectExpr(
            "release_name",
            "load_seq",
            "cause.*",
            f"coalesce(next_stop, {queue.count() + 1}) - load_seq AS n_freed",
        )
    )


def compute_arrival_delays(archives: DataFrame) -> DataFrame:
    """Summarise archive arrival delays in days per effective date. Early arrivals are negative.

    ``archives`` has one row per archive, with its ``series``. ``n_overtaken`` counts out-of-order
    arrivals: archives that landed after a later-dated one in the same series. Using whole days
    keeps the histogram for the median small.
    """
    order_by = ["landed_at", "effective_date", "file_name"]
    arrivals = materialize(
        archives.filter("effective_date IS NOT NULL").select("series", *order_by)
    )
    return (
        OrderedGroups.of(arrivals, ["series"], order_by)
        .scan(arrivals, newest=max_before("effective_date"))
        .withColumn("days_late", datediff("landed_at", "effective_date"))
        .groupBy("effective_date")
        .agg(
            expr("count(*) AS n_archives"),
            expr("count_if(days_late > 0) AS n_late"),
            expr("count_if(newest > effective_date) AS n_overtaken"),
            expr("median(days_late) AS median_days_late"),
            expr("max(days_late) AS max_days_late"),
        )
    )
