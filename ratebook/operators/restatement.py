"""Bitemporal lookups of rates as they were known when a charge was posted.

A version is known from its load timestamp onward. Its ``end_stamp`` is the latest load timestamp
of the rows that start at its end date. Until then, it is treated as valid to the end of the year.

Nearly every code has only a few versions per year, so its charges are compared with each directly.
That would be quadratic for a code and year with many versions, which uses an index instead.
Its load timestamps divide time into *epochs*: epoch 0 precedes the first and epoch n starts at the
nth. Each epoch range is decomposed into a few aligned *cells* of 1, 4, 16... epochs, as in a
segment tree, and a charge probes only the one cell of each width that contains its epoch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    ceil,
    col,
    concat,
    explode,
    expr,
    floor,
    greatest,
    least,
    sequence,
    when,
)

from ratebook.functions.times import ceil_to_day
from ratebook.operators.billing import filter_charges_by_units, deduplicate_charges
from ratebook.operators.rates import (
    LookupScope,
    in_period,
    resolve_periods,
    with_validity_range,
    with_rate,
)
from ratebook.operators.skew import join_lookup, join_salted
from ratebook.operators.windows import OrderedGroups, sum_before
from ratebook.schemas import CODE_AND_YEAR
from ratebook.sources.scratch import materialize

MAX_VERSIONS_COMPARED = 32
_FAN_OUT = 4
_CHARGE_COLUMNS = ("charge_id", "code", "service_date", "posted_at")


def find_restated_charges(
    charges: DataFrame,
    units: DataFrame,
    history: DataFrame,
    max_versions_compared: int = MAX_VERSIONS_COMPARED,
) -> DataFrame:
    """Return the given units' charges whose ``rate_now`` differs from their ``rate_then``."""
    unit_charges = filter_charges_by_units(charges, units)
    scope = LookupScope.of(unit_charges, "service_date")
    history = scope.needed_from(history)
    candidates = materialize(
        _filter_restatement_candidates(unit_charges, history, scope)
    )
    candidate_keys = candidates.select(*CODE_AND_YEAR).distinct()
    history = materialize(
        join_lookup(history, candidate_keys, CODE_AND_YEAR, "left_semi")
    )

    hot_keys = (
        history.groupBy(*CODE_AND_YEAR)
        .count()
        .filter(f"count > {max_versions_compared}")
    )
    if hot_keys.isEmpty():
        rates = _lookup_rates_by_comparison(candidates, history)
    else:
        hot_keys = materialize(hot_keys)
        regular_dfs, hot_dfs = (
            [
                join_lookup(df, hot_keys, CODE_AND_YEAR, how)
                for df in (candidates, history)
            ]
            for how in ("left_anti", "left_semi")
        )
        rates = _lookup_rates_by_comparison(*regular_dfs).unionByName(
            _lookup_rates_by_index(*hot_dfs)
        )
    return rates.filter("rate_then IS DISTINCT FROM rate_now")


def _filter_restatement_candidates(
    charges: DataFrame, history: DataFrame, scope: LookupScope
) -> DataFrame:
    """Keep charges posted before the load of a version starting on or before their service date.

    Only these can have been restated. Loads are aggregated to at most one per code, year and day.
    """
    year_start = expr("make_date(yr, 1, 1)")
    first_day = greatest(ceil_to_day("start_date"), year_start)
    loads = (
        history.filter("yr BETWEEN 1 AND 9999 AND start_date IS NOT NULL")
        .groupBy(
            *CODE_AND_YEAR, least(first_day, add_months(year_start, 12)).alias("day")
        )
        .agg(F.max("insert_dttm").alias("loaded_at"))
    )
    keyed_charges = charges.selectExpr(*_CHARGE_COLUMNS, "year(service_date) AS yr")
    is_late_load = "day <= service_date AND posted_at < loaded_at"
    candidates = join_salted(
        keyed_charges, loads, CODE_AND_YEAR, scope.hot, "left_semi", is_late_load
    )
    return deduplicate_charges(candidates, *CODE_AND_YEAR, "service_date", "posted_at")


def _with_end_timestamp(history: DataFrame, load_time_col: str) -> DataFrame:
    """Add each version's validity range and ``end_stamp``.

    ``end_stamp`` is the maximum ``load_time_col`` of the rows that start at the version's end date.
    """
    successors = history.groupBy(
        *CODE_AND_YEAR, col("start_date").alias("end_date")
    ).agg(F.max(load_time_col).alias("end_stamp"))
    return join_lookup(
        with_validity_range(history), successors, [*CODE_AND_YEAR, "end_date"]
    )


def _lookup_rates_by_comparison(charges: DataFrame, history: DataFrame) -> DataFrame:
    is_effective = "service_date < valid_to"
    was_known = "insert_dttm IS NULL OR insert_dttm <= posted_at"
    was_effective = f"({was_known}) AND ({is_effective} OR posted_at < end_stamp)"
    versions = _with_end_timestamp(history, "insert_dttm")
    return (
        join_lookup(
            charges, versions, CODE_AND_YEAR, "inner", "valid_from <= service_date"
        )
        .groupBy(*_CHARGE_COLUMNS)
        .agg(
            expr(f"max(IF({was_effective}, version, NULL)).unit_value AS rate_then"),
            expr(f"max(IF({is_effective}, version, NULL)).unit_value AS rate_now"),
        )
    )


def _lookup_rates_by_index(charges: DataFrame, history: DataFrame) -> DataFrame:
    timeline = _build_epoch_timeline(
        with_rate(charges, history, "service_date"), history
    )
    epochs = timeline.filter("charge_id IS NULL").selectExpr(
        *CODE_AND_YEAR, "moment AS insert_dttm", "epoch"
    )
    last_epoch = F.max("epoch").alias("last_epoch")
    last_epochs = materialize(timeline.groupBy(*CODE_AND_YEAR).agg(last_epoch))
    ranges = _build_bitemporal_ranges(
        join_lookup(history, last_epochs, CODE_AND_YEAR), epochs
    )
    cell_key = [*CODE_AND_YEAR, "width", "cell"]
    periods = resolve_periods(_explode_covering_cells(ranges), cell_key)

    postings = timeline.filter("charge_id IS NOT NULL").withColumnRenamed(
        "moment", "posted_at"
    )
    probes = _explode_cell_widths(join_lookup(postings, last_epochs, CODE_AND_YEAR))
    return (
        probes.withColumn("cell", expr("epoch DIV width"))
        .transform(join_lookup, periods, cell_key, "left", in_period("service_date"))
        .groupBy(*_CHARGE_COLUMNS, col("rate").alias("rate_now"))
        .agg(expr("max(version).unit_value AS rate_then"))
    )


def _build_epoch_timeline(charges: DataFrame, history: DataFrame) -> DataFrame:
    """Union distinct load timestamps with postings and assign each ``moment`` its ``epoch``."""
    loads = (
        history.selectExpr(*CODE_AND_YEAR, "insert_dttm AS moment").dropna().distinct()
    )
    postings = charges.withColumnRenamed("posted_at", "moment").drop("rate_start")
    events = materialize(postings.unionByName(loads, allowMissingColumns=True))
    # Load events have a null charge_id, so they sort before postings with the same timestamp.
    is_load = "bigint(charge_id IS NULL)"
    return materialize(
        OrderedGroups.of(events, CODE_AND_YEAR, ["moment", "charge_id"])
        .scan(events, epoch=sum_before(is_load))
        .withColumn("epoch", expr(f"zeroifnull(epoch) + {is_load}"))
    )


def _build_bitemporal_ranges(history: DataFrame, epochs: DataFrame) -> DataFrame:
    """Return each version's validity range as known during epochs ``[known_from, known_to)``."""
    return (
        _with_end_timestamp(
            join_lookup(history, epochs, [*CODE_AND_YEAR, "insert_dttm"]), "epoch"
        )
        .selectExpr(
            *CODE_AND_YEAR,
            "last_epoch",
            "version",
            "valid_from",
            "zeroifnull(epoch) AS known_from",
            "stack(2, valid_to, last_epoch + 1, year_end, end_stamp) AS (valid_to, known_to)",
        )
        .filter("known_from < known_to AND valid_from < valid_to")
        .distinct()
    )


def _explode_cell_widths(df: DataFrame) -> DataFrame:
    """Explode each row into one per cell ``width`` in the index for its code and year."""
    levels = f"sequence(0, length(conv(string(last_epoch), 10, {_FAN_OUT})) - 1)"
    exploded = df.withColumn("level", expr(f"explode({levels})"))
    return exploded.withColumn("width", expr(f"bigint(pow({_FAN_OUT}, level))"))


def _explode_covering_cells(ranges: DataFrame) -> DataFrame:
    """Explode each row into the maximal aligned cells contained in its epoch range."""
    width = col("width")
    start, stop = _contained_cell_bounds(width)
    parent_start, parent_stop = _contained_cell_bounds(width * _FAN_OUT)
    has_parent = (parent_start < parent_stop) & (width * _FAN_OUT <= col("last_epoch"))
    edge_cells = concat(
        _range(start, parent_start * _FAN_OUT), _range(parent_stop * _FAN_OUT, stop)
    )
    cells = when(has_parent, edge_cells).otherwise(_range(start, stop))
    return _explode_cell_widths(ranges).withColumn("cell", explode(cells))


def _contained_cell_bounds(width: Column) -> tuple[Column, Column]:
    """Return the ``[start, stop)`` indices of the cells contained in a row's epoch range.

    A range that is still current includes its partial final cell, since no later epochs exist.
    """
    stop = col("known_to") / width
    is_current = expr("known_to > last_epoch")
    stop = when(is_current, ceil(stop)).otherwise(floor(stop))
    return ceil(col("known_from") / width), stop


def _range(start: Column, stop: Column) -> Column:
    return when(start < stop, sequence(start, stop - 1)).otherwise(array())
