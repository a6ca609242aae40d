"""Extract rates without a modifier for billed codes into staging rows, validated per archive."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    when,
    year,
)

from ratebook.functions.text import parse_rate, exceeds_max_length
from ratebook.functions.times import format_time, time_literal
from ratebook.operators.sheets import (
    parse_sheet_records,
    with_effective_date,
    with_layout,
)
from ratebook.operators.skew import join_lookup
from ratebook.publisher import FEE_SCHEDULE, Publisher
from ratebook.session import parallelism
from ratebook.sources.archives import read_sheets
from ratebook.sources.scratch import materialize


@dataclass(frozen=True)
class ExtractResult:
    """Validation results and extracted rates for a set of archives.

    ``verdicts`` has one row per archive: ``file_name``, ``release_name``, ``n_staged`` and, if
    it is rejected, a ``reason`` and a ``detail``. ``candidates`` has the billed rates of all
    archives, including rejected ones, both as staging strings and cast to the history types.
    """

    verdicts: DataFrame
    candidates: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.verdicts.filter("reason IS NULL")

    @property
    def rejected(self) -> DataFrame:
        return self.verdicts.filter("reason IS NOT NULL")

    @property
    def failures(self) -> DataFrame:
        """The rejected archives, as rows with the fields of ``LoadFailure``."""
        return self.rejected.selectExpr(
            "release_name", "'extract' AS stage", "reason", "detail"
        )

    @property
    def rates(self) -> DataFrame:
        """The rates from accepted archives. Staging is all-or-nothing per archive."""
        return self.candidates.join(self.rejected, "file_name", "left_anti")


def get_queued_archives(queue: DataFrame, files: DataFrame) -> DataFrame:
    """Return each queued release's archive, using the site's release name, not the file's."""
    queued_files = queue.select("release_name", "file_name")
    archives = queued_files.join(files.select("file_name", "file_bytes"), "file_name")
    # Many releases can link to the same file. Repartition so one task does not parse them all.
    return archives.repartition(parallelism(queue.sparkSession), "release_name")


def extract_rates(
    archives: DataFrame,
    billed_codes: DataFrame,
    load_time: datetime,
    publisher: Publisher = FEE_SCHEDULE,
) -> ExtractResult:
    """Unpack archives once, keep rates without a modifier for billed codes, and validate them.

    Values and the staging key are validated after filtering to billed codes, so an error in an
    unbilled code does not block a release. Other columns of ``archives`` are passed through.
    """
    # Materialize first, or Spark estimates the billed codes to be as large as the charges table.
    billed_codes = materialize(billed_codes.select("code")).withColumn(
        "is_billed", lit(True)
    )
    records = materialize(
        join_lookup(_extract_rate_records(archives, publisher), billed_codes, ["code"])
        .filter("is_billed OR rec_no = 0")
        .drop("is_billed")
        .withColumn("unit_value", parse_rate(col("rvu")))
    )
    load_timestamp = time_literal(load_time)
    audit_columns = {
        "inserted_at": load_timestamp,
        "insert_dttm": format_time(load_timestamp),
    }
    candidates = records.filter("code IS NOT NULL").drop("reason", "detail", "rec_no")
    return ExtractResult(
        materialize(_validate_archives(records)), candidates.withColumns(audit_columns)
    )


def _extract_rate_records(archives: DataFrame, publisher: Publisher) -> DataFrame:
    """Return rates without a modifier from sheets that have an effective date and column labels.

    Record 0 of every sheet is also kept, as a placeholder with a null code, so an archive with
    no rates still gets a validation result.
    """
    sheets = (
        read_sheets(archives, publisher, rate_cells_only=True)
        .transform(with_effective_date, publisher)
        .transform(with_layout, publisher)
        .transform(_with_sheet_errors, publisher)
        .withColumnRenamed("effective_date", "start_date")
        .withColumn("effective_date", format_time(col("start_date")))
        .withColumn("yr", year("start_date"))
    )
    return (
        parse_sheet_records(sheets, publisher)
        .filter("rec_no = 0 OR (is_rate AND reason IS NULL)")
        .selectExpr(
            *(name for name in archives.columns if name != "file_bytes"),
            "reason",
            "detail",
            "effective_date",
            "start_date",
            "yr",
            "rec_no",
            "IF(is_rate, code, NULL) AS code",
            "IF(is_rate, rvu, NULL) AS rvu",
        )
    )


def _with_sheet_errors(sheets: DataFrame, publisher: Publisher) -> DataFrame:
    """Set ``reason`` and ``detail`` for a missing date or labels, keeping any reader error."""
    is_missing_date = isnull("effective_date")
    is_missing_labels = ~col("has_labels")
    labels = (
        f"{publisher.code_label}, {publisher.modifier_label} or {publisher.value_label}"
    )
    date_error = format_string('no effective date follows from the title "%s"', "title")
    reason = when(is_missing_date, col("date_source")).when(
        is_missing_labels, "no_label"
    )
    detail = when(is_missing_date, date_error).when(
        is_missing_labels, f"the labels lack {labels}"
    )
    return sheets.withColumns(
        {"reason": coalesce("reason", reason), "detail": coalesce("detail", detail)}
    )


def _validate_archives(records: DataFrame) -> DataFrame:
    archive_columns = ["file_name", "release_name", "reason", "detail"]
    is_invalid = (
        isnull("unit_value") | exceeds_max_length("code") | exceeds_max_length("rvu")
    )
    row_error = """CASE
        WHEN bad_record IS NOT NULL THEN struct(
            'bad_row' AS reason,
            format_string('record %d has an unusable code or value', bad_record) AS detail)
        WHEN repeating_record IS NOT NULL THEN struct(
            'repeated_code' AS reason,
            format_string('record %d repeats a code', repeating_record) AS detail)
        END"""
    return (
        records.groupBy("code", *archive_columns)
        .agg(
            expr("count(code) AS n_rows"),
            expr("max(rec_no) AS last_record"),
            F.min(when(isnotnull("code") & is_invalid, col("rec_no"))).alias(
                "bad_record"
            ),
        )
        .groupBy(*archive_columns)
        .agg(
            expr("sum(n_rows) AS n_staged"),
            expr("min(bad_record) AS bad_record"),
            expr("min(last_record) FILTER (WHERE n_rows > 1) AS repeating_record"),
        )
        .withColumn("row_fault", expr(row_error))
        .selectExpr(
            "file_name",
            "release_name",
            "n_staged",
            "coalesce(reason, row_fault.reason) AS reason",
            "coalesce(detail, row_fault.detail) AS detail",
        )
    )
