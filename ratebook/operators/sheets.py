"""Extract records, effective dates, layouts and rates from rate sheets.

These functions take the output of the ``sources.archives`` readers. Titles and header positions
are computed once per chunk of records, before the chunk is exploded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    count,
    get,
    lit,
    make_date,
    nullif,
    regexp_extract,
    size,
    when,
)

from ratebook.functions.text import extract_first_number, parse_rate, series_of_release
from ratebook.functions.times import month_in_text, parse_month_abbreviation
from ratebook.operators.skew import join_lookup
from ratebook.operators.windows import OrderedGroups, following, previous
from ratebook.publisher import FEE_SCHEDULE, Publisher
from ratebook.sources.scratch import materialize


def sheet_records(sheets: DataFrame) -> DataFrame:
    """Return one row per record, with its cells in ``fields``."""
    records = _explode_records(sheets.filter("size(records) > 0"))
    return records.select("file_name", "member_name", "rec_no", "fields")


def with_effective_date(
    sheets: DataFrame, publisher: Publisher = FEE_SCHEDULE
) -> DataFrame:
    """Add the sheet's ``title``, ``effective_date`` and ``date_source``.

    The year is the first number in the title. The month comes from the title (source ``title``),
    falling back to the abbreviation after the first underscore in ``member_name`` (``member``).
    The date is null if the source is ``no_year`` or ``no_month``.
    """
    title = col("title")
    year = regexp_extract(extract_first_number(title), "^[1-9][0-9]{3}$", 0).try_cast(
        "int"
    )
    title_month = month_in_text(title)
    member_month = parse_month_abbreviation(F.expr("split_part(member_name, '_', 2)"))
    first_day = make_date(year, coalesce(title_month, member_month), lit(1))
    date_source = (
        when(year.isNull(), "no_year")
        .when(title_month.isNotNull(), "title")
        .when(member_month.isNotNull(), "member")
        .otherwise("no_month")
    )
    title_cell = get(get("head", publisher.title_record), publisher.title_cell)
    return sheets.withColumn("title", title_cell).withColumns(
        {"effective_date": first_day.cast("timestamp_ntz"), "date_source": date_source}
    )


def extract_effective_dates(
    headers: DataFrame, publisher: Publisher = FEE_SCHEDULE
) -> DataFrame:
    """Return one row per sheet with its effective date."""
    return with_effective_date(headers, publisher).select(
        "file_name", "member_name", "title", "effective_date", "date_source"
    )


def with_layout(sheets: DataFrame, publisher: Publisher = FEE_SCHEDULE) -> DataFrame:
    """Add the header ``labels``, each required label's first index, and whether all are present."""
    labels = get("head", publisher.label_record)

    def find_position(label: str) -> Column:
        return nullif(array_position(labels, label), lit(0)).cast("int") - 1

    layout = {
        "labels": labels,
        "code_pos": find_position(publisher.code_label),
        "mod_pos": find_position(publisher.modifier_label),
        "rvu_pos": find_position(publisher.value_label),
    }
    has_labels = F.expr(
        "code_pos IS NOT NULL AND mod_pos IS NOT NULL AND rvu_pos IS NOT NULL"
    )
    return sheets.withColumns(layout).withColumn("has_labels", has_labels)


def summarize_sheet_layouts(
    headers: DataFrame, publisher: Publisher = FEE_SCHEDULE
) -> DataFrame:
    """Return each distinct header row with the number of sheets that use it."""
    value_labels = F.filter("labels", lambda label: label == publisher.value_label)
    return (
        with_layout(headers, publisher)
        .filter("labels IS NOT NULL")
        .groupBy("labels", "code_pos", "mod_pos", "rvu_pos")
        .agg(F.min("file_name").alias("first_file"), count("*").alias("n_sheets"))
        .select(
            "first_file",
            array_join("labels", "|", "").alias("labels"),
            "code_pos",
            "mod_pos",
            "rvu_pos",
            size(value_labels).alias("n_rvu"),
            "n_sheets",
        )
    )


def parse_sheet_records(
    sheets: DataFrame, publisher: Publisher = FEE_SCHEDULE
) -> DataFrame:
    """Explode ``with_layout`` output into records with a ``code``, ``modifier`` and ``rvu``.

    ``is_data`` flags records below a header with all required labels, and ``is_rate`` flags data
    records with a code and no modifier. An archive with no records still yields a row numbered 0.
    """
    return _explode_records(sheets).selectExpr(
        "*",
        "get(fields, code_pos) AS code",
        "get(fields, mod_pos) AS modifier",
        "get(fields, rvu_pos) AS rvu",
        f"has_labels AND rec_no > {publisher.label_record} AS is_data",
        "is_data AND modifier IS NULL AND code IS NOT NULL AS is_rate",
    )


def unmodified_rates(
    sheets: DataFrame, publisher: Publisher = FEE_SCHEDULE
) -> DataFrame:
    """Return the published rates that have a code and no modifier, with a parsed ``unit_value``."""
    rates = parse_sheet_records(with_layout(sheets, publisher), publisher).filter(
        "is_rate"
    )
    return rates.withColumn("unit_value", parse_rate(col("rvu")))


def compute_row_funnel(
    sheets: DataFrame, billed_codes: DataFrame, publisher: Publisher = FEE_SCHEDULE
) -> DataFrame:
    """Count data records by the first filter that drops them, per sheet with a valid header."""
    predicates = {
        "n_records": "is_data",
        "n_modified": "is_data AND modifier IS NOT NULL",
        "n_no_code": "is_data AND modifier IS NULL AND code IS NULL",
        "n_billed": "is_rate AND is_billed",
        "n_unbilled": "is_rate AND is_billed IS NULL",
    }
    valid_sheets = with_layout(sheets, publisher).filter("has_labels")
    records = parse_sheet_records(valid_sheets, publisher).filter(
        "is_data OR rec_no = 0"
    )
    return (
        join_lookup(
            records, billed_codes.selectExpr("code", "true AS is_billed"), ["code"]
        )
        .groupBy("file_name")
        .agg(
            *(
                F.expr(f"count_if({expr}) AS {name}")
                for name, expr in predicates.items()
            )
        )
    )


def find_duplicate_sheets(digests: DataFrame) -> DataFrame:
    """Find files that share a sheet ``digest``, with the first file and size of their group."""
    digests = materialize(digests.select("file_name", "digest"))
    duplicate_groups = (
        digests.groupBy("digest")
        .agg(F.min("file_name").alias("first_file"), count("*").alias("n_files"))
        .filter("n_files > 1")
    )
    return join_lookup(digests, duplicate_groups, ["digest"], "inner").drop("digest")


def diff_releases(sheets: DataFrame, publisher: Publisher = FEE_SCHEDULE) -> DataFrame:
    """Return the codes that each dated sheet adds, drops or changes relative to the previous one.

    Sheets are compared within their series. Each rate is emitted twice, as a new value for its
    own sheet and as an old value for the next, so a single aggregation makes all comparisons.
    """
    change_kind = (
        "CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'dropped'"
        " ELSE 'changed' END AS change_kind"
    )
    return (
        get_series_rates(sheets, publisher)
        .selectExpr(
            "code",
            "stack(2, file_name, previous_file, NULL, unit_value,"
            " next_sheet.file_name, file_name, unit_value, NULL)"
            " AS (file_name, previous_file, old_value, new_value)",
        )
        .filter("file_name IS NOT NULL AND previous_file IS NOT NULL")
        .groupBy("file_name", "code", "previous_file")
        .agg(
            F.max("old_value").alias("old_value"), F.max("new_value").alias("new_value")
        )
        .filter("old_value IS DISTINCT FROM new_value")
        .selectExpr(
            "file_name", "code", "previous_file", change_kind, "old_value", "new_value"
        )
    )


def get_series_rates(
    sheets: DataFrame, publisher: Publisher = FEE_SCHEDULE, numeric_only: bool = True
) -> DataFrame:
    """Return the rates of dated sheets, with ``previous_file`` and ``next_sheet`` columns.

    These identify the adjacent sheets in the series, ordered by effective date and then file name.
    """
    dated = with_effective_date(sheets, publisher).filter("effective_date IS NOT NULL")
    order_cols = ["effective_date", "file_name"]
    series = series_of_release("release_name").alias("series")
    rates = unmodified_rates(dated, publisher).select(
        series, *order_cols, "code", "unit_value"
    )
    rates = materialize(rates).filter(
        "unit_value IS NOT NULL" if numeric_only else "true"
    )
    files = materialize(rates.select("series", *order_cols).distinct())
    adjacent_sheets = OrderedGroups.of(files, ["series"], order_cols).scan(
        files,
        previous_file=previous("file_name"),
        next_sheet=following("struct(effective_date, file_name)"),
    )
    return join_lookup(
        rates, adjacent_sheets.drop("series", "effective_date"), ["file_name"]
    )


def _explode_records(sheets: DataFrame) -> DataFrame:
    return (
        sheets.selectExpr("*", "posexplode_outer(records) AS (place, fields)")
        .withColumn("rec_no", F.expr("first_rec_no + zeroifnull(place)"))
        .drop("head", "records", "first_rec_no", "place")
    )
