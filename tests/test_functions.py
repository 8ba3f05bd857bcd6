"""Test column expressions on hand-picked values. The malformed strings are synthetic."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from creditloom.functions import credit, numbers, text_formats, times
from creditloom.functions.features import AMOUNT_EDGES
from tests.support import apply_column_function


def test_non_finite_numbers_become_null(spark):
    values = [1.5, -0.0, None, math.nan, math.inf, -math.inf]
    assert apply_column_function(spark, numbers.finite, values, "double") == [
        1.5,
        0.0,
        None,
        None,
        None,
        None,
    ]


def test_parse_number_is_stricter_than_cast(spark):
    valid = {"12": 12.0, " -1.5 ": -1.5, "+2E3": 2000.0, "007": 7.0}
    invalid = [
        "",
        "7d",
        "NaN",
        "Infinity",
        "1e999",
        ".5",
        "5.",
        "1,500",
        "0x10",
        "1\n",
        "\t1",
        "１",
    ]
    parsed = apply_column_function(spark, numbers.parse_number, [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_parse_integer_preserves_precision_and_rejects_fractions(spark):
    cases = {
        "9007199254740993": 9007199254740993,
        " 9007199254740993.00 ": 9007199254740993,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "1.5e1": 15,
        "1500e-2": 15,
        "0.0e999": 0,
        "1e-999999999": None,
        "1e30": None,
        "2.000000000000000000000000001": None,
    }
    parsed = apply_column_function(
        spark, lambda text: numbers.parse_integer(text, "bigint"), cases
    )
    assert parsed == list(cases.values())


def test_fixed_bins_are_right_closed(spark):
    amounts = [-5.0, 100.0, 100.01, 500.0, 2000.0, 2000.01, None]
    bins = apply_column_function(
        spark, lambda x: numbers.right_closed_bin(x, AMOUNT_EDGES), amounts, "double"
    )
    assert bins == [0, 0, 1, 1, 2, 3, None]


def test_histogram_bins_are_left_closed_and_include_maximum(spark):
    values = [0.0, 1.99, 2.0, 10.0, None]
    bins = apply_column_function(
        spark, lambda x: numbers.equal_width_bin(x, 0.0, 10.0, 5), values, "double"
    )
    assert bins == [0, 0, 1, 4, None]


def test_equivalent_timestamp_formats_parse_to_same_instant(spark):
    timestamps = [
        "2024-03-01",
        "2024-03-01 00:00:00",
        "2024-03-01T00:00:00Z",
        "2024-03-01T14:00:00+14:00",
        "2024-02-29 19:30:00-04:30",
    ]
    assert (
        apply_column_function(spark, times.parse_time, timestamps)
        == [datetime(2024, 3, 1)] * 5
    )


def test_parse_time_rejects_out_of_range_years(spark):
    texts = ["1677-12-31", "1678-01-01", "2261-12-31", "2262-01-01"]
    parsed = apply_column_function(spark, times.parse_time, texts)
    assert parsed == [None, datetime(1678, 1, 1), datetime(2261, 12, 31), None]


def test_zero_padded_dates_are_parsed(spark):
    texts = ["002019-02-02", "1969-12-31 23:59:59", "00", " 2019-02-02"]
    days = apply_column_function(
        spark, lambda text: times.epoch_day(times.parse_padded_time(text)), texts
    )
    assert days == [17929, -1, None, None]


def test_csv_cells_use_strict_quoting_without_backslash_escapes(spark):
    lines = ['a,"b,""c""",,"",\\', "plain,", 'a,b"c', '"open', '"a"b']
    expected = [["a", 'b,"c"', "", "", "\\"], ["plain", ""], None, None, None]
    assert apply_column_function(spark, text_formats.csv_cells, lines) == expected


def test_json_tokens_preserve_their_type(spark):
    def parse_member(text):
        token = text_formats.parse_json_members(
            text_formats.tag_json_strings(text), ["a"]
        )[0]
        return F.array(
            text_formats.json_string(token), text_formats.untag_json_token(token)
        )

    bodies = [
        '{"a": "1"}',
        '{"a": 1}',
        r'{"a": "\" x"}',
        '{"a": {"b": [" c"]}}',
        '{"a": 1}}',
    ]
    expected = [
        ["1", "1"],
        [None, "1"],
        ['" x', '" x'],
        [None, '{"b":[" c"]}'],
        [None, None],
    ]
    assert apply_column_function(spark, parse_member, bodies) == expected


def test_risk_band_and_high_risk_flag_at_thresholds(spark):
    policy = credit.STANDARD_POLICY
    probabilities = [0.29, 0.3, 0.5, 0.7, None]
    bands = apply_column_function(spark, policy.band, probabilities, "double")
    flags = apply_column_function(spark, policy.is_high_risk, probabilities, "double")
    assert bands == ["Low", "Medium", "Medium", "High", None]
    assert flags == [False, False, True, True, None]


@pytest.mark.parametrize(
    "probability, avg_amount, expected",
    [
        (0.2, 150_000, [2_250_000, 11.4, 225_000]),
        (0.35, 75_000, [750_000, 13.95, 131_250]),
        (0.8, 25_000, [125_000, 21.6, 50_000]),
        (0.2, -1_000, [50_000, 11.4, 5_000]),
        (0.2, 1_000_000, [5_000_000, 11.4, 500_000]),
    ],
)
def test_credit_limit_interest_rate_and_expected_loss(
    spark, probability, avg_amount, expected
):
    policy = credit.STANDARD_POLICY

    def build_offer(p):
        limit = policy.credit_limit(p, F.lit(avg_amount))
        return F.array(limit, policy.interest_rate(p), policy.expected_loss(p, limit))

    assert apply_column_function(spark, build_offer, [probability], "double") == [
        pytest.approx(expected)
    ]


def test_money_and_percent_formatting_rounds_half_to_even(spark):
    money = apply_column_function(
        spark, credit.money_text, [750_000.0, 1234.5, 1235.5, 0.2], "double"
    )
    assert money == ["UGX 750,000", "UGX 1,234", "UGX 1,236", "UGX 0"]
    percents = apply_column_function(
        spark, credit.percent_text, [35.0, 12.25, 0.04], "double"
    )
    assert percents == ["35.0%", "12.2%", "0.0%"]
