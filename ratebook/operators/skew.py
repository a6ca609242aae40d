"""Hot key detection and skew-resistant joins."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ratebook.session import parallelism

# Session config: groups with at most this many rows are never split, regardless of their share.
MIN_HOT_ROWS_KEY = "spark.ratebook.minHotRows"
_DEFAULT_MIN_HOT_ROWS = 2000

_N_BUCKETS = 4096
_MIN_HOT_SHARE = 1 / 512

# Salted groups are hash partitioned, so each must be much smaller than a task to balance the load.
_SALTS_PER_TASK = 4
_MIN_SALTS_PER_TABLE = 1024


def get_min_hot_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_HOT_ROWS_KEY, str(_DEFAULT_MIN_HOT_ROWS)))


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition rows that are expensive to parse if their scan would leave most cores idle.

    Spark sizes scan tasks by bytes, but compressed archives are CPU-intensive for their size.
    Large inputs already have enough partitions and are not shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, key) if 2 * df.rdd.getNumPartitions() < n_cores else df
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: str = "true",
    match_nulls: bool = False,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with few rows per key.

    Spark broadcasts the lookup only if it is estimated to be small enough. Otherwise, adaptive
    query execution (AQE) splits skewed partitions, but only if both sides come directly from the
    join's own shuffles, which is not the case when the lookup was just aggregated on the join
    keys. Also joining on a hash of the keys forces those shuffles and provides a cheap leading
    sort key.
    """
    lookup_keys = [f"_{key}" for key in keys]
    lookup = _align_key_types(rows, lookup, keys).withColumnsRenamed(
        dict(zip(keys, lookup_keys))
    )
    eq_op = "<=>" if match_nulls else "="
    terms = [
        f"{_hash(keys)} = {_hash(lookup_keys)}",
        *(f"{key} {eq_op} _{key}" for key in keys),
    ]
    return rows.join(lookup, expr(" AND ".join([*terms, f"({condition})"])), how).drop(
        *lookup_keys
    )


def find_hot_groups(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Find groups that account for a large share of the rows, in one pass over the key columns.

    Returns a mapping from each hot group's hash bucket to its number of splits. The few other
    keys that hash to the same bucket are also split, which is harmless.
    """
    bucket_counts = rows.groupBy(bucket_of(keys)).count()
    return dict(bucket_counts.agg(collect_hot_buckets(rows.sparkSession)).first()[0])


def bucket_of(keys: Sequence[str]) -> Column:
    """Return the key's hash ``bucket``. A fixed number of buckets keeps counting by them cheap."""
    return expr(f"{_bucket(keys)} AS bucket")


def collect_hot_buckets(spark: SparkSession) -> Column:
    """Aggregate ``bucket`` and ``count`` into an array of hot buckets and their salt counts."""
    n_tasks = parallelism(spark)
    n_salts = max(_SALTS_PER_TASK * n_tasks, _MIN_SALTS_PER_TABLE)
    hot_share = max(0.5 / n_tasks, _MIN_HOT_SHARE)
    is_hot = f"b.count > greatest(sum(count) * {hot_share}D, {get_min_hot_rows(spark)})"
    hot_buckets = (
        f"sort_array(filter(collect_list(struct(bucket, count)), b -> {is_hot}))"
    )
    n_bucket_salts = f"int(ceil({n_salts} * b.count / sum(count)))"
    return expr(f"transform({hot_buckets}, b -> struct(b.bucket, {n_bucket_salts}))")


def is_hot_key(keys: Sequence[str], hot_buckets: Collection[int]) -> str:
    """Return a SQL predicate matching rows in the hot buckets found by ``find_hot_groups``."""
    return f"{_bucket(keys)} IN ({', '.join(map(str, hot_buckets))})"


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    hot_buckets: dict[int, int],
    how: str = "left",
    condition: str = "true",
) -> DataFrame:
    """Join like ``join_lookup``, salting the keys in ``hot_buckets`` regardless of Spark config.

    ``hot_buckets`` is a mapping as returned by ``find_hot_groups``. AQE detects skew by bytes,
    and narrow rows with the same key compress so well that it misses all but extreme skew. Only
    the lookup rows for hot keys are replicated.
    """
    if not hot_buckets:
        return join_lookup(rows, lookup, keys, how, condition)
    map_entries = ", ".join(
        f"{bucket}L, {n_salts}" for bucket, n_salts in hot_buckets.items()
    )
    n_salts = (
        f"IF({is_hot_key(keys, hot_buckets)}, map({map_entries})[{_bucket(keys)}], 1)"
    )
    rows = rows.withColumn("salt", expr(f"pmod(hash(*), {n_salts})"))
    all_salts = expr(f"explode(sequence(0, {n_salts} - 1))")
    lookup = _align_key_types(rows, lookup, keys).withColumn("salt", all_salts)
    return join_lookup(rows, lookup, [*keys, "salt"], how, condition).drop("salt")


def _align_key_types(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast the lookup's join keys to their types in ``rows``, since hashes depend on data type."""
    row_types = dict(rows.dtypes)
    lookup_types = dict(lookup.dtypes)
    casts = {
        key: col(key).cast(row_types[key])
        for key in keys
        if lookup_types[key] != row_types[key]
    }
    return lookup.withColumns(casts) if casts else lookup


def _bucket(keys: Sequence[str]) -> str:
    return f"pmod({_hash(keys)}, {_N_BUCKETS})"


def _hash(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(columns)})"
