"""Monitoring reports for loader runs."""

from pyspark.sql import DataFrame, SparkSession

from ratebook.operators import runs
from ratebook.sources.inputs import Inputs


def run_outcomes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return each loader run's duration and outcome: ended, failed or silent (no End or error)."""
    inputs = Inputs(spark, source, target)
    return runs.compute_run_outcomes(
        runs.run_events(inputs.process_log, inputs.error_log)
    )


def error_summary(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Summarize logged errors by month and stage, including the latest error in each group."""
    return runs.summarize_errors(Inputs(spark, source, target).error_log)
