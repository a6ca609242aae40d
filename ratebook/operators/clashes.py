"""Detection of staged rows that would violate the history table's unique key.

The key is (code, start date, end date), with nulls treated as equal. It must be unique after a
row's insert and again after its close. A new value on the open version's start date is therefore
a conflict, even though the final rows would have different keys.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from ratebook.operators.skew import join_lookup, get_min_hot_rows
from ratebook.operators.windows import OrderedGroups, max_before
from ratebook.schemas import HISTORY, VALUE_KEY
from ratebook.session import parallelism
from ratebook.sources.scratch import materialize

# Pickle this module by value so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The replay only compares these columns, so they are sent to Python as strings, which is fastest.
_COMPARISON_COLUMNS = ("yr", "unit_value", "start_date", "end_date")

_MIN_BUCKETS = 8


def find_key_conflicts(versions: DataFrame) -> DataFrame:
    """Return the ``code`` and ``step`` of each key violation in a merge that applies every row.

    A version holds its open key from ``opened_by`` to ``closed_by``, and its closed key from
    then on. A step conflicts if it assigns a key that another row still holds. Duplicates already
    in the history do not count as a conflict until a step closes them together.
    """
    changed = versions.filter("opened_by IS NOT NULL OR closed_by IS NOT NULL")
    intervals = _key_intervals(versions)
    key_assignments = intervals.groupBy(*HISTORY.key, "step").agg(
        expr("count(*) AS n_rows"),
        expr("max(struct(leaves IS NULL AS forever, leaves)) AS stay"),
    )
    return (
        OrderedGroups.of(_key_intervals(changed), HISTORY.key, ["step"])
        .scan(key_assignments, held=max_before("stay"))
        .filter(
            "step IS NOT NULL AND (n_rows > 1 OR held.forever OR held.leaves >= step)"
        )
        .select("code", "step")
    )


def find_rows_to_quarantine(
    history: DataFrame, staged: DataFrame, blocking_values: DataFrame, reopen: bool
) -> DataFrame:
    """Return the ``code`` and ``step`` of each conflicting row in a merge that skips conflicts.

    Whether a row conflicts depends on which earlier rows for its code were skipped, so rows must
    be replayed sequentially. A conflict requires two rows with the same start date, so the replay
    is limited to codes with such a date: their staged rows for the affected years, and their
    distinct history rows on shared start dates. Spark sorts these rows, and tasks process them
    one batch at a time.

    A hot code is salted into buckets (the ``lane`` column) that are replayed in parallel. Few of
    its rows can be applied, since each applied row consumes a (start, end) date pair. Applied rows
    are replicated to every bucket in the next pass. Once no bucket applies a new row, the result
    matches a sequential replay. A code falls back to a single bucket only if most of its rows are
    applied, each depending on the previous one.
    """
    start_dates = materialize(
        _flag_shared_start_dates(history, staged, reopen).filter(
            "n_rows > 1 OR n_staged > 0"
        )
    )
    if start_dates.filter("is_contested").isEmpty():
        return staged.select("code", "step").limit(0)

    events = _build_replay_events(history, staged, blocking_values, start_dates)
    while True:
        replayed = materialize(_replay_buckets(events, reopen))
        if replayed.filter("outcome = 'applied' AND NOT in_every_lane").isEmpty():
            # Materialize so Spark knows the result is small and avoids shuffling the staged rows.
            return materialize(
                replayed.filter("outcome = 'clash'").select("code", "step")
            )
        events = _prepare_next_pass(replayed)


def _prepare_next_pass(replayed: DataFrame) -> DataFrame:
    events = replayed.withColumn(
        "in_every_lane", expr("in_every_lane OR outcome = 'applied'")
    )
    n_replicated = "count(step) FILTER (WHERE in_every_lane)"
    is_serial = expr(f"2 * {n_replicated} > count(step) AS is_serial")
    serial_overrides = {
        "n_lanes": expr("IF(is_serial, 1, n_lanes)"),
        "in_every_lane": expr("in_every_lane OR is_serial"),
    }
    flagged = join_lookup(events, events.groupBy("code").agg(is_serial), ["code"])
    return flagged.withColumns(serial_overrides).drop("outcome", "is_serial")


def _key_intervals(versions: DataFrame) -> DataFrame:
    """Return each key a version holds, with its validity interval from ``step`` to ``leaves``."""
    open_key = "end_date IS NULL OR closed_by IS NOT NULL, NULL, opened_by, closed_by"
    closed_key = "end_date IS NOT NULL, end_date, closed_by, NULL"
    stack_expr = (
        f"stack(2, {open_key}, {closed_key}) AS (happens, end_date, step, leaves)"
    )
    return versions.selectExpr("code", "start_date", stack_expr).filter("happens")


def _flag_shared_start_dates(
    history: DataFrame, staged: DataFrame, reopen: bool
) -> DataFrame:
    """For each code and start date, flag whether two different versions could start on it."""
    columns = [*VALUE_KEY, "start_date"]
    stored = history.filter("code IS NOT NULL").selectExpr(
        *columns, "end_date", "0 AS is_staged"
    )
    is_single_version = (
        "count(value) = count(*) AND min(value) = max(value) AND sum(1 - is_staged) < 2"
    )
    if reopen:
        # Restaging a value creates a second version if the first has since been closed.
        is_single_version += " AND sum(is_staged) < 2 AND count(end_date) = 0"
    return (
        staged.selectExpr(*columns, "1 AS is_staged")
        .unionByName(stored, allowMissingColumns=True)
        .withColumn("value", expr("IF(yr = year(start_date), unit_value, NULL)"))
        .groupBy("code", "start_date")
        .agg(
            expr("count(*) AS n_rows"),
            expr("sum(is_staged) AS n_staged"),
            expr("min(yr) AS first_yr"),
            expr("max(yr) AS last_yr"),
            expr(f"count(*) > 1 AND NOT ({is_single_version}) AS is_contested"),
        )
    )


def _build_replay_events(
    history: DataFrame,
    staged: DataFrame,
    blocking_values: DataFrame,
    start_dates: DataFrame,
) -> DataFrame:
    """Return the stored and staged rows to replay, each with its code's salt bucket count."""
    # At this bucket count, replicating rows to every bucket at most doubles the row count.
    n_buckets = "int(try_divide(sqrt(sum(n_staged)), count_if(n_staged > 0)))"
    is_hot = f"sum(n_staged) > {get_min_hot_rows(staged.sparkSession)}"
    candidate_codes = (
        start_dates.groupBy("code")
        .agg(
            expr(f"IF({is_hot}, greatest({n_buckets}, {_MIN_BUCKETS}), 1) AS n_lanes"),
            expr("min(first_yr) FILTER (WHERE is_contested) AS first_yr"),
            expr("max(last_yr) FILTER (WHERE is_contested) AS last_yr"),
        )
        .filter("first_yr IS NOT NULL")
    )
    needs_replay = "step IS NULL OR yr BETWEEN first_yr AND last_yr"
    shared_starts = start_dates.filter("n_rows > 1 AND n_rows > n_staged")
    stored = (
        join_lookup(
            history,
            shared_starts,
            ["code", "start_date"],
            "left_semi",
            match_nulls=True,
        )
        .groupBy(
            *HISTORY.key,
            "yr",
            expr("IF(end_date IS NULL, unit_value, NULL) AS unit_value"),
        )
        .agg(expr("count(*) AS n_stored"))
    )
    incoming = staged.select(*VALUE_KEY, "start_date", "step")
    blocked = blocking_values.withColumn("is_blocked", lit(True))
    return (
        stored.unionByName(incoming, allowMissingColumns=True)
        .transform(join_lookup, candidate_codes, ["code"], "inner", needs_replay)
        .transform(join_lookup, blocked, VALUE_KEY)
        .selectExpr(
            "code",
            *(f"string({name}) AS {name}" for name in _COMPARISON_COLUMNS),
            "zeroifnull(n_stored) AS n_stored",
            "is_blocked IS NOT NULL AS is_blocked",
            "step",
            "n_lanes",
            "n_lanes = 1 OR step IS NULL AS in_every_lane",
        )
    )


def _replay_buckets(events: DataFrame, reopen: bool) -> DataFrame:
    """Replay each salt bucket in step order and add each row's ``outcome`` from its own bucket."""
    input_columns = ["code", "lane", *_COMPARISON_COLUMNS, "n_stored", "is_blocked"]

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_bucket, state = None, None
        for batch in batches:
            outcomes = []
            columns = (
                batch[name].to_numpy(zero_copy_only=False).tolist()
                for name in input_columns
            )
            for code, bucket, yr, value, start, end, n_stored, is_blocked in zip(
                *columns
            ):
                if (code, bucket) != current_bucket:
                    current_bucket = (code, bucket)
                    state = _CodeKeyState(reopen)
                if n_stored:
                    state.add_stored(yr, value, start, end, n_stored)
                outcomes.append(
                    "stored" if n_stored else state.apply(yr, value, start, is_blocked)
                )
            yield batch.append_column("outcome", pa.array(outcomes, pa.string()))

    salt = "pmod(hash(step), n_lanes)"
    buckets = f"IF(in_every_lane, sequence(0, n_lanes - 1), array({salt}))"
    salted = events.withColumn("lane", expr(f"explode({buckets})"))
    return (
        salted.repartition(parallelism(events.sparkSession), "code", "lane")
        .sortWithinPartitions("code", "lane", "step")
        .mapInArrow(replay_partition, salted.withColumn("outcome", lit("")).schema)
        .filter(f"lane = {salt}")
        .drop("lane")
    )


class _CodeKeyState:
    """Tracks the keys held by one code's versions while its staged rows are applied."""

    def __init__(self, reopen: bool):
        self._reopen = reopen
        self._open_by_start = defaultdict(int)
        self._closed = set()
        self._closable_by_year = defaultdict(list)
        self._applied = set()
        self._last_value = {}

    def add_stored(
        self, yr: int, value: str, start: str, end: str, n_copies: int
    ) -> None:
        """Register a stored row and its duplicates. Two copies suffice to conflict on close."""
        if end is not None:
            self._closed.add((start, end))
            return
        self._open_by_start[start] += n_copies
        if value is not None:
            self._closable_by_year[yr] += [(start, value)] * min(n_copies, 2)

    def apply(self, yr: int, value: str, effective_date: str, is_blocked: bool) -> str:
        """Process a staged row and return its outcome. State changes only if it is ``applied``."""
        if self._reopen and yr in self._last_value:
            should_insert = value != self._last_value[yr]
        else:
            should_insert = not is_blocked and (yr, value) not in self._applied
        if should_insert and self._open_by_start[effective_date]:
            return "clash"

        starts_to_close, still_open = set(), []
        for start, open_value in self._closable_by_year[yr]:
            if open_value == value:
                still_open.append((start, open_value))
            elif start in starts_to_close or (start, effective_date) in self._closed:
                return "clash"
            else:
                starts_to_close.add(start)
        if not should_insert and not starts_to_close and yr in self._last_value:
            return "unchanged"

        for start in starts_to_close:
            self._open_by_start[start] -= 1
            self._closed.add((start, effective_date))
        if should_insert:
            self._open_by_start[effective_date] += 1
            still_open.append((effective_date, value))
        self._closable_by_year[yr] = still_open
        self._applied.add((yr, value))
        self._last_value[yr] = value
        return "applied"
