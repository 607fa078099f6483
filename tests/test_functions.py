from bisect import bisect_left
from datetime import date

import pytest
from pyspark.sql import functions as F

from debtdrift.functions.arrays import count_below, sorted_median
from debtdrift.functions.dates import parse_iso_date, to_utc_date
from debtdrift.functions.keys import extract_cik_from_filename, build_composite_key
from debtdrift.functions.numbers import parse_decimal_or_zero, format_ratio_change
from debtdrift.functions.text import matches_pattern, relabel
from debtdrift.sources.settings import create_literal_df


@pytest.fixture
def check(spark):
    def assert_results(expression, data_type: str, cases: dict) -> None:
        df = create_literal_df(spark, [(value,) for value in cases], f"x {data_type}")
        results = [row[0] for row in df.select(expression).collect()]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_results


def test_parse_iso_date_accepts_only_valid_iso_dates(check):
    invalid = (
        *(
            "2023-02-29",
            "2024-13-01",
            "0000-01-01",
            "2024-03",
            "03/31/2024",
            "2024-3-31",
        ),
        *(
            "2024-03-3 ",
            "2024-03-3T",
            " 2024-03-31",
            "2024-03-31\n",
            "２０２４-03-31",
            "",
            None,
        ),
    )
    valid = {"2024-02-29": date(2024, 2, 29), "1582-10-10": date(1582, 10, 10)}
    check(parse_iso_date("x"), "string", valid | dict.fromkeys(invalid))


def test_to_utc_date_rolls_over_at_epoch_midnight(spark):
    timestamps_df = spark.sql(
        "select timestamp_micros(n) as x from values (-1L), (0L) as given(n)"
    )
    dates = [row[0] for row in timestamps_df.select(to_utc_date("x")).collect()]
    assert dates == [date(1969, 12, 31), date(1970, 1, 1)]


def test_composite_key_encodes_null_as_empty_segment(check):
    check(
        build_composite_key("42", "x", "'a'"),
        "date",
        {None: "42||a", date(2024, 3, 1): "42|2024-03-01|a"},
    )


def test_extract_cik_requires_exact_filename_format(check):
    invalid_names = (
        "CIK42.json",
        "cik0000000042.json",
        "CIK0000000042.json\n",
        "CIK0000000042xjson",
    )
    check(
        extract_cik_from_filename("x"),
        "string",
        {"CIK9999999999.json": 9_999_999_999} | dict.fromkeys(invalid_names),
    )


def test_parse_decimal_or_zero_accepts_only_plain_decimals(check):
    invalid = dict.fromkeys(("abc", "NaN", "inf", "5d", "0x10", "", None), 0.0)
    check(
        parse_decimal_or_zero("x"),
        "string",
        {" 12.5 ": 12.5, "-1": -1.0, ".5": 0.5} | invalid,
    )


def test_format_ratio_change_rounds_half_up_without_thousands_separators(check):
    cases = {
        2.25: "2.3x to 2.3x",
        -0.04: "0.0x to 0.0x",
        3e7: "30000000.0x to 30000000.0x",
    }
    check(format_ratio_change("x", "x"), "double", cases)


def test_matches_pattern_requires_full_match_and_treats_backslash_as_literal(check):
    cases = {
        "A.\\x\n": True,
        "a.\\xyz": True,
        "ab\\x": False,
        "a.\\": False,
        " a.\\x": False,
    }
    check(matches_pattern("x", "a.\\_%"), "string", cases)


def test_relabel_preserves_unmapped_codes(check):
    check(relabel("x", {"a": "Alpha"}), "string", {"a": "Alpha", "A": "A", None: None})


def test_binary_search_counts_strictly_smaller_elements(check):
    sorted_values = [1, 3, 3, 3, 5, 6, 8, 9]
    counts = {value: bisect_left(sorted_values, value) for value in range(11)}
    check(
        count_below(F.lit(sorted_values), F.col("x"), len(sorted_values)), "int", counts
    )


def test_median_of_short_arrays(check):
    medians = {(): None, (4.0,): 4.0, (1.0, 2.0, 9.0): 2.0, (1.0, 2.0, 3.0, 9.0): 2.5}
    check(sorted_median("x"), "array<double>", medians)
