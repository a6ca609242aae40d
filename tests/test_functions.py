"""Tests for the column expressions that parse numbers, timestamps, months and links."""

from datetime import datetime
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ratebook.functions.aggregates import count_distinct_days_in_year, binned_quantile
from ratebook.functions.markup import link_targets
from ratebook.functions.text import parse_rate, plain_code, series_of_release
from ratebook.functions.times import format_time, month_in_text, parse_time
from ratebook.schemas import Table
from tests import brute_force
from tests.helpers import create_dataframe

large_example_settings = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)


def evaluate_column_function(spark, column_fn, texts) -> dict:
    df = create_dataframe(
        spark, Table("texts", "text string"), [(text,) for text in texts]
    )
    return dict(df.select("text", column_fn(col("text"))).collect())


def assert_function_outputs(spark, column_fn, expected: dict) -> None:
    assert evaluate_column_function(spark, column_fn, expected) == expected


def test_parse_rate_returns_decimal_or_null(spark):
    valid_cases = {
        " 1.50 ": "1.5",
        "+.5": "0.5",
        "7.": "7",
        "0.0000005": "0.000001",
        "-0.0000005": "-0.000001",
        "0.00000049": "0",
        "15E-1": "1.5",
        "1e31": "1e31",
        "1e-99999999999": "0",
        "0e99999999999": "0",
        "0" * 60 + "1": "1",
    }
    invalid_inputs = [
        "",
        " ",
        ".",
        "1,50",
        "nan",
        "1e",
        "1e32",
        "1e99999999999",
        "\t1",
        "1\n",
        "１",
        "1d",
    ]
    expected = {text: Decimal(number) for text, number in valid_cases.items()}
    assert_function_outputs(
        spark,
        parse_rate,
        expected | dict.fromkeys([*invalid_inputs, "9" * 32 + ".9999995"]),
    )


@large_example_settings
@given(st.lists(st.text("0159.eE+- ", max_size=9), min_size=100, max_size=200))
def test_parse_rate_matches_python_decimal(spark, texts):
    assert_function_outputs(
        spark, parse_rate, {text: brute_force.rate(text) for text in texts}
    )


def test_parse_time_requires_valid_timestamp_in_staging_format(spark):
    valid_cases = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2023-04-01 00:00:00.5": datetime(2023, 4, 1, 0, 0, 0, 500_000),
    }
    invalid_inputs = [
        "2023-02-29 00:00:00",
        "2023-04-01 24:00:00",
        "2023-04-01 23:59:60",
        "2023-04-01",
        "2023-4-1 00:00:00",
        "2023-04-01T00:00:00",
        "2023-04-01 00:00:00.",
        "2023-04-01 00:00:00.1234567",
        "2023-04-01 00:00:00\n",
        "0000-01-01 00:00:00",
    ]
    assert_function_outputs(
        spark, parse_time, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_timestamps_round_trip_even_in_dst_gap(spark):
    texts = ["2021-03-14 02:30:00.000000", "1000-01-01 00:00:00.010000"]
    assert_function_outputs(
        spark, lambda text: format_time(parse_time(text)), dict(zip(texts, texts))
    )


def test_month_in_text_returns_first_standalone_month(spark):
    cases = {
        "2022 JULY replaces April": 7,
        "April, then\N{NO-BREAK SPACE}may": 5,
        "Mayday Augusts": None,
    }
    assert_function_outputs(spark, month_in_text, cases)


def test_normalizes_codes_and_extracts_release_series(spark):
    assert_function_outputs(
        spark, plain_code, {" 00a10 ": "A10", "é\t": "é\t", "000": ""}
    )
    assert_function_outputs(spark, series_of_release, {"rvu22a-x-7": "7", "rvu22a": ""})


def test_links_are_extracted_only_from_anchor_tags(spark):
    cases = {
        "<A\nHREF = 'a'><a href=b/><a href><a href=\"\"><a name=top>": [
            "a",
            "b/",
            "",
            "",
        ],
        '<a data-href=x title="1 > 0" href=first href=" last ">': [" last "],
        "<abbr href=x><link href=x></a href=x><img alt='<a href=x>'>": [],
        "<!-- <a href=x> --><style><a href=x></style ><a href=after>": ["after"],
        "<script>'</scripts><a href=x>'</script><!--><a href=after>": ["after"],
        "1 < 2 <a href=kept><!-- <a href=x>": ["kept"],
        '<a href="never closed': [],
    }
    assert_function_outputs(spark, link_targets, cases)


def test_html_entities_in_links_are_decoded_once(spark):
    hrefs = {
        "?a&amp;amp;b": "?a&amp;b",
        "&#47;&#x2F;&eacute;&#128512;": "//é😀",
        "?a=1&copy=2&bogus;": "?a=1&copy=2&bogus;",
        "&#150;&#0;&#xD800;": "–\N{REPLACEMENT CHARACTER}\N{REPLACEMENT CHARACTER}",
    }
    assert_function_outputs(
        spark,
        link_targets,
        {f'<a href="{raw}">': [decoded] for raw, decoded in hrefs.items()},
    )


def test_long_markup_does_not_overflow_regex_stack(spark):
    n_repeats = 100_000
    page = f"<!--{'-' * n_repeats}--><p {'x=1 ' * n_repeats}><a {'y ' * n_repeats}href='{'z' * n_repeats}'>"
    assert_function_outputs(spark, link_targets, {page: ["z" * n_repeats]})


def test_counts_distinct_days_in_full_leap_year(spark):
    days_df = spark.range(1000).selectExpr(
        "date_add(DATE '2020-01-01', int(id % 366)) AS day"
    )
    assert days_df.agg(count_distinct_days_in_year("day")).first()[0] == 366


def test_binned_quantile_returns_lower_median_of_two_values(spark):
    values_df = spark.range(2).selectExpr("IF(id = 0, 1.5, 150.0) AS value")
    assert abs(values_df.agg(binned_quantile("value")).first()[0] - 1.5) < 0.001
