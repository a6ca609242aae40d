"""Approximate queries using mergeable sketches, for when exact results are too expensive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lit,
    percentile_approx,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ratebook.operators.skew import join_lookup
from ratebook.operators.valuation import UNIT_AND_YEAR, service_month
from ratebook.session import parallelism
from ratebook.sources.scratch import materialize

# HyperLogLog sketches of 2**14 registers: at most 16 kB each, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# Quantiles have a relative rank error of at most 1/1000.
_QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# With this many counters, the error in a code's count is below 0.04% of the total row count.
_MAX_TRACKED_CODES = 10_000

# A split-block Bloom filter: each code sets two bits in each of the four words of one block.
# At 14 codes per block (18 bits per code), the false positive rate is below 0.1%.
_WORDS_PER_BLOCK = 4
_CODES_PER_BLOCK = 14


def history_sketches(history: DataFrame) -> DataFrame:
    """Return each year's row count and HLL sketches of its distinct ``codes`` and ``keys``."""
    key = struct(isnull("code"), "code", isnull("start_date"), "start_date", "end_date")
    by_year = _limit_partitions(history).groupBy("yr")
    return by_year.agg(
        count("*").alias("n_rows"),
        _distinct_sketch(col("code")).alias("codes"),
        _distinct_sketch(key).alias("keys"),
    )


def estimate_history_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per year and overall, using only the yearly sketches."""
    metrics = [
        zeroifnull(F.sum("n_rows")).alias("n_rows"),
        _estimate_distinct("codes").alias("n_codes"),
        _estimate_distinct("keys").alias("n_keys"),
    ]
    yearly = sketches.groupBy(lit("year").alias("grain"), "yr").agg(*metrics)
    overall = sketches.agg(lit("all").alias("grain"), *metrics)
    return yearly.unionByName(overall, allowMissingColumns=True)


def estimate_unit_code_counts(charges: DataFrame) -> DataFrame:
    """Estimate distinct codes and encounters by unit and month, by unit and overall in one scan."""
    monthly_sketches = (
        charges.filter(col("service_date").isNotNull())
        .groupBy("unit_code", service_month())
        .agg(
            _distinct_sketch(col("code")).alias("codes"),
            _distinct_sketch(col("encounter_id")).alias("encounters"),
        )
    )
    grain = get(lit(["month", "unit", "all"]), bit_count(grouping_id()))
    return (
        monthly_sketches.rollup("unit_code", "month_start")
        .agg(
            grain.alias("grain"),
            _estimate_distinct("codes").alias("n_codes"),
            _estimate_distinct("encounters").alias("n_encounters"),
        )
        .select("grain", "unit_code", "month_start", "n_codes", "n_encounters")
    )


def _limit_partitions(df: DataFrame) -> DataFrame:
    """Coalesce to cap the number of partial sketches per group, since one task merges them all."""
    return df.coalesce(parallelism(df.sparkSession))


def _distinct_sketch(value: Column) -> Column:
    # Hash first to support structs, as well as empty strings, which the sketch would ignore.
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _HLL_LG_CONFIG_K)


def _estimate_distinct(sketch_col: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_col, allowDifferentLgConfigK=True))


def estimate_encounter_quantiles(valued_charges: DataFrame) -> DataFrame:
    """Count encounters and estimate quantiles of their total RVU, per unit and year."""
    encounters = materialize(
        valued_charges.filter("rvu IS NOT NULL AND encounter_id IS NOT NULL")
        .groupBy(*UNIT_AND_YEAR, "encounter_id")
        .agg(F.sum("rvu").alias("rvu"))
        .drop("encounter_id")
    )
    rvu_double = col("rvu").cast("double")
    estimates = encounters.groupBy(*UNIT_AND_YEAR).agg(
        percentile_approx(
            rvu_double, list(QUANTILES.values()), _QUANTILE_ACCURACY
        ).alias("picks")
    )
    # The sketch operates on doubles, so map each quantile back to an encounter's exact sum.
    exact_values = [
        F.min(when(rvu_double == col("picks")[position], col("rvu"))).alias(name)
        for position, name in enumerate(QUANTILES)
    ]
    return (
        join_lookup(encounters, estimates, UNIT_AND_YEAR)
        .groupBy(*UNIT_AND_YEAR)
        .agg(count("*").alias("n_encounters"), *exact_values)
    )


def estimate_frequent_codes(charges: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Estimate which codes make up at least ``min_share`` of rows, in one scan and fixed memory."""
    summary = _limit_partitions(charges.filter("code IS NOT NULL")).selectExpr(
        f"approx_top_k(code, {int(2 / min_share)}, {_MAX_TRACKED_CODES}) AS leaders",
        "count(*) AS n_total",
    )
    top_codes = summary.select(inline("leaders").alias("code", "n_rows"), "n_total")
    return top_codes.filter(col("n_rows") >= col("n_total") * min_share)


def build_bloom_filter(codes: DataFrame) -> DataFrame:
    """Build a Bloom filter of distinct codes as a DataFrame with one row per block.

    The filter is built by an aggregation and applied by a join, so it never has to fit on a
    single machine.
    """
    codes = materialize(codes.filter(col("code").isNotNull()))
    n_blocks = codes.count() // _CODES_PER_BLOCK + 1
    words = array(
        *(expr(f"bit_or({_bloom_bit_mask(word)})") for word in range(_WORDS_PER_BLOCK))
    )
    blocks = codes.groupBy(_bloom_block_index(n_blocks).alias("block")).agg(
        words.alias("words")
    )
    return blocks.withColumn("n_blocks", lit(n_blocks))


def apply_bloom_filter(df: DataFrame, blocks: DataFrame) -> DataFrame:
    """Keep rows whose code may be in the filter: rare false positives, no false negatives."""
    first_block = blocks.select("n_blocks").first()
    has_bits = " AND ".join(
        f"({_bloom_bit_mask(word)} & ~words[{word}]) = 0"
        for word in range(_WORDS_PER_BLOCK)
    )
    keyed_rows = df.withColumn(
        "block", _bloom_block_index(first_block.n_blocks if first_block else 1)
    )
    return join_lookup(keyed_rows, blocks, ["block"], "left_semi", has_bits).drop(
        "block"
    )


def _bloom_block_index(n_blocks: int) -> Column:
    return pmod(xxhash64("code"), lit(n_blocks))


def _bloom_bit_mask(word: int) -> str:
    first, second = (
        f"shiftleft(1L, int(xxhash64(code, {word}, {seed}) & 63))" for seed in (1, 2)
    )
    return f"({first} | {second})"
