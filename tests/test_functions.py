"""Unit tests for the column functions."""

import csv
import datetime
import io
import random
import sys

import pytest
import regex
from pyspark.sql import functions as F

from longstop.functions import coerce, cricket, text, times
from longstop.functions.digest import table_digest


@pytest.fixture
def check(spark):
    """Provide a helper that asserts a column function maps each dictionary key to its value."""

    def assert_mapping(column_fn, expected, data_type="string"):
        input_df = spark.createDataFrame(
            [(value,) for value in expected], f"value {data_type}"
        )
        assert (
            dict(input_df.select("value", column_fn(F.col("value"))).collect())
            == expected
        )

    return assert_mapping


def test_whitespace_matches_unicode_definition():
    assert text.WHITE_SPACE == "".join(
        regex.findall(r"\p{White_Space}", "".join(map(chr, range(sys.maxunicode))))
    )


def test_clean_preserves_inner_whitespace_and_case(check):
    check(
        text.clean,
        {
            f"{text.WHITE_SPACE}A b{text.WHITE_SPACE}": "A b",
            None: "",
            "\t": "",
            "é ": "é",
        },
    )


def test_numbers_truncate_toward_zero(check):
    cases = {
        "3.9": 3,
        "-3.9": -3,
        "1e2": 100,
        "+1.5E+1": 15,
        ".9": 0,
        "7.": 7,
        "\N{EM SPACE}4\t": 4,
        "25e-1": 2,
    }
    check(
        coerce.to_whole_number,
        cases | {str(2**63 - 1): 2**63 - 1, "9007199254740993.5": 9007199254740993},
    )


def test_high_precision_decimals_truncate_without_rounding(check):
    nines = "9" * 30
    cases = {
        f"3.{nines}": 3,
        "-3.9999999999999999999": -3,
        f"0.{nines}": 0,
        f"3{nines}e-30": 3,
        f".000{nines}e5": 99,
    }
    cases |= {
        f"{2**63 - 1}.{nines}": 2**63 - 1,
        "0" * 40 + "7": 7,
        f"1{'0' * 25}e-24": 10,
    }
    check(coerce.to_whole_number, cases)


def test_invalid_numbers_default_to_zero(check):
    invalid_values = [
        None,
        "",
        " ",
        "x",
        "nan",
        "inf",
        "1d",
        "1_000",
        "0x10",
        "1 2",
        "-",
        ".",
        str(2**63),
        "1e30",
        "1e-999999999",
        "4\x00",
        "\x7f4",
        "\x1f4",
        "1" + "0" * 19,
    ]
    check(coerce.to_whole_number, dict.fromkeys(invalid_values, 0))


def test_numbers_allow_only_whitespace_padding(check):
    padded_cases = {f"{space}-12.5{space}": -12 for space in text.WHITE_SPACE}
    invalid_values = [
        "4\nx",
        "x\n4",
        "4\n5",
        "x\u20284",
        "\u200b4",
        "4\ufeff",
        "- 4",
        "x" + "1" * 25,
        text.WHITE_SPACE,
    ]
    check(coerce.to_whole_number, padded_cases | dict.fromkeys(invalid_values, 0))


def test_over_and_ball_split_at_the_first_dot(check):
    cases = {
        "7.6": [7, 6],
        "0.10": [0, 10],
        "7": [0, 0],
        ".4": [0, 4],
        "1.2.3": [1, 2],
        "5.": [5, 0],
        None: [0, 0],
    }
    check(lambda value: F.array(*coerce.to_over_and_ball(value)), cases)


def test_parses_valid_dates_and_nulls_invalid_dates(check):
    valid_cases = dict.fromkeys(
        ["2017/04/05", "2017/4/5", "2017-04-05"], datetime.date(2017, 4, 5)
    )
    invalid_values = [
        "junk",
        "2017/02/30",
        "2017",
        "2017-04",
        "17/04/05",
        "2017/04-05",
        "2017-04-05T10:00",
        "0000/01/01",
        "",
        None,
    ]
    check(coerce.to_date, valid_cases | dict.fromkeys(invalid_values))


def test_rain_rule_matches_whole_words_only(check):
    matching_cases = dict.fromkeys(
        ["D/L", "dls", "E Lewis", "Duckworth-Lewis-Stern", "(DLS)"], True
    )
    check(
        cricket.mentions_rain_rule,
        matching_cases
        | dict.fromkeys(["Western Oval", "Lewisé", "DLS_2", "2DLS", "", None], False),
    )


def test_csv_round_trip_preserves_fields(check):
    rng = random.Random(0)
    cases = {}
    for _ in range(2000):
        fields = [
            "".join(rng.choices('a ,"é\\$1', k=rng.randrange(4)))
            for _ in range(rng.randrange(1, 6))
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        ).writerow(fields)
        cases[buffer.getvalue()] = fields
    check(text.split_fields, cases)


def test_split_fields_preserves_long_quoted_field(check):
    note = 'wet, "very" wet ' * 20_000
    check(
        text.split_fields,
        {'note,"' + note.replace('"', '""') + '",': ["note", note, ""]},
    )


def test_split_lines_handles_all_line_endings(check):
    check(
        text.split_lines,
        {"a\r\nb\rc\n\r\nd": ["a", "b", "c", "", "d"], "a\vb\n": ["a\vb", ""]},
    )


def test_whole_seconds_floors_positive_and_negative_values(check):
    check(
        times.whole_seconds,
        {1_999_999: 1, -1: -1, -1_000_000: -1, 0: 0, None: None},
        "long",
    )


def test_digest_depends_on_rows_but_not_their_order(spark):
    def compute_digest(*rows):
        return (
            spark.createDataFrame(rows, "a int, b int")
            .agg(table_digest("a", "b"))
            .first()[0]
        )

    assert compute_digest((1, 2), (3, None)) == compute_digest((3, None), (1, 2))
    assert (
        len(
            {
                compute_digest((1, None)),
                compute_digest((None, 1)),
                compute_digest((1, None), (1, None)),
                compute_digest((2, None)),
            }
        )
        == 4
    )
