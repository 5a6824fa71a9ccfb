"""Tests for column expressions on synthetic values, many of them deliberately malformed."""

import math

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from tests.tables import iso_to_date
from touchline.functions import csv_text, dates, names, numbers, results
from touchline.sources.tables import create_small_dataframe


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each key of a dict to its value."""

    def assert_mapping(expression, expected: dict, data_type: str = "string") -> None:
        df = create_small_dataframe(spark, zip(expected), f"value {data_type}")
        assert dict(df.select("value", expression(col("value"))).collect()) == expected

    return assert_mapping


def test_parse_date_accepts_day_first_and_iso_formats(check):
    same_day = ["03/08/2024", "3/8/2024", "03/08/24", "2024-08-03", "  3/8/24 "]
    short_years = {
        "15/08/98": "1998-08-15",
        "1/1/69": "1969-01-01",
        "31/12/68": "2068-12-31",
    }
    check(
        dates.parse_date,
        dict.fromkeys(same_day, iso_to_date("2024-08-03"))
        | {k: iso_to_date(v) for k, v in short_years.items()},
    )


def test_parse_date_returns_null_for_invalid_input(check):
    out_of_range = [
        "31/02/2024",
        "29/02/23",
        "08/13/2024",
        "0/1/2024",
        "1/1/0000",
        "0000-01-01",
    ]
    malformed = ["", "x", "2024", "2024-8-3", "1/1/202", "٣/٨/٢٤"]
    padded = ["3/8/24\n", "\t3/8/24", "2024-08-03T1"]
    check(dates.parse_date, dict.fromkeys([*out_of_range, *malformed, *padded, None]))


def test_parse_iso_date_requires_exact_format(check):
    expected = {
        "2024-08-03": iso_to_date("2024-08-03"),
        " 2024-08-03": None,
        "03/08/2024": None,
    }
    check(dates.parse_iso_date, expected)


def test_season_from_filename_uses_first_four_digits_of_stem(check):
    standard = {
        "X1_2425.csv": "2024/2025",
        "X1_2024.csv": "2020/2024",
        "9899-X1 (1).csv": "2098/2099",
    }
    edge_cases = {"X1_232425": "2023/2024", "a.2122.csv": "2021/2022"}
    no_season = dict.fromkeys(["2324/latest.csv", "x.2425", "X1_all.csv", None])
    check(dates.season_from_filename, standard | edge_cases | no_season)


def test_seasons_start_in_july(check):
    expected = {
        iso_to_date("2024-06-30"): "2023/2024",
        iso_to_date("2024-07-01"): "2024/2025",
    }
    check(dates.season_from_date, expected, "date")


def test_numeric_conversions_return_null_for_invalid_values(check):
    unparseable = dict.fromkeys(["2,35", "2d", "0x1p3", "-", "NaN", "inf", ""])
    check(numbers.parse_number, {"2.5": 2.5, "-1e1": -10.0, " 2 ": 2.0} | unparseable)
    check(
        numbers.int_or_null,
        {2.0: 2, -1.0: -1, 2.5: None, 3e9: None, math.inf: None},
        "double",
    )
    check(numbers.finite_or_null, {0.0: 0.0, math.inf: None, -math.inf: None}, "double")


def test_points_require_exact_result_code(check):
    invalid_codes = dict.fromkeys(["h", " H", "X", None])
    home_points = {"H": 3, "D": 1, "A": 0} | invalid_codes
    check(lambda code: results.points_for_side(code, lit(True)), home_points)
    check(
        lambda code: results.points_for_side(code, lit(False)), {"H": 0, "D": 1, "A": 3}
    )


def test_blank_result_is_unplayed(check):
    blank = dict.fromkeys([None, "", " ", "\t", "\u00a0", "\u2003\n"], True)
    check(results.is_unplayed, blank | {"H": False, " X": False, "\u200b": False})


def test_fields_are_unquoted_but_not_trimmed(check):
    long_field = 'said ""no"", ' * 5000
    check(
        csv_text.split_fields,
        {
            " a ,,b,": [" a ", "", "b", ""],
            '"x, ""y""",5\'9",""': ['x, "y"', "5'9\"", ""],
            f'"{long_field}",1': [long_field.replace('""', '"'), "1"],
        },
    )


def test_first_line_is_consistent_with_split_lines(check):
    expected = {"\ufeff\r\n\na\rb\r\nc": ["a\rb", "c"], "\ufeff": []}
    expected |= {" \n": [" "], "a\r": ["a"], "": []}
    check(csv_text.split_lines, expected)
    check(
        csv_text.first_line,
        {text: next(iter(lines), None) for text, lines in expected.items()},
    )


def test_factorize_names_does_not_truncate_at_nul_character():
    codes, n_names = names.factorize_names(
        pd.Series(["a\0b", "a"]), pd.Series(["a\0c", "a\0b"])
    )
    assert (codes.tolist(), n_names) == ([[0, 1], [2, 0]], 3)


def test_normalise_name_ignores_case_accents_and_whitespace(check):
    spellings = ["São  Tomé ", "sa\u0303o\u00a0tome\u0301", "SAO\tTOME"]
    variants = dict.fromkeys(spellings, "SAO TOME")
    check(
        names.normalise_name,
        variants | {"Ωμέγας": "ΩΜΕΓΑΣ", "Straße": "STRASSE", None: None},
    )
