from datetime import date, datetime
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from pacelake.functions import dates, formats, rounding, rules, zones
from pacelake.operators.series import scan_array
from tests.builders import make_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts a single-column function maps each input to its expected output."""

    def assert_outputs(column_fn, input_type, expected):
        input_df = make_df(
            spark, f"value {input_type}", [(value,) for value in expected]
        )
        results = input_df.select(column_fn(F.col("value"))).toArrow()[0].to_pylist()
        assert dict(zip(expected, results)) == expected

    return assert_outputs


def test_round_half_up_matches_decimal_arithmetic(check):
    check(
        lambda x: rounding.round_half_up(x, 2),
        "double",
        {1.005: 1.01, 2.675: 2.68, 1.0049: 1.0, -1.005: -1.01, None: None},
    )


def test_round_half_even_ignores_floating_point_error(check):
    expected = {
        0.15: 0.2,
        0.25: 0.2,
        0.25000000000000006: 0.2,
        0.34999999999999992: 0.4,
        0.2501: 0.3,
    }
    check(lambda x: rounding.round_half_even(x, 1), "double", expected)


def test_parses_only_valid_iso_dates(check):
    invalid = [
        "2025-02-29",
        "2025-3-1",
        "2025",
        " 2025-03-01",
        "2025-03-01\n",
        "2025-03-01T07",
        "0000-01-01",
        "",
        None,
    ]
    check(
        dates.parse_date,
        "string",
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )
    check(
        dates.leading_date,
        "string",
        {"2025-03-01 99:00:00": date(2025, 3, 1), "0000-00-00 00:00:00": None},
    )


def test_parses_only_valid_timestamps(check):
    valid = {
        "2025-03-01T07:08:09.5": datetime(2025, 3, 1, 7, 8, 9, 500000),
        "2025-03-01T00:00:00": datetime(2025, 3, 1),
    }
    invalid = [
        "2025-03-01T24:00:00",
        "2025-03-01T07:08:60",
        "2025-03-01 07:08:09",
        "2025-03-01T07:08:09Z",
        "--:--",
    ]
    check(dates.parse_timestamp, "string", valid | dict.fromkeys(invalid))


def test_weeks_start_on_monday(check):
    expected = {
        datetime(2025, 3, 9, 23, 59, 59): date(2025, 3, 3),
        datetime(2025, 3, 10): date(2025, 3, 10),
    }
    check(lambda _: dates.week_start("value"), "timestamp_ntz", expected)


def test_trailing_days_include_both_bounds_and_exclude_future_dates(check):
    expected = {
        date(2025, 3, 6): False,
        date(2025, 3, 7): True,
        date(2025, 3, 14): True,
        date(2025, 3, 15): False,
    }
    check(
        lambda day: dates.in_trailing_days(day, date(2025, 3, 14), 7), "date", expected
    )


def test_pace_is_truncated_not_rounded(check):
    expected = {
        2.78: "5:59 min/km",
        2.5000000000000004: "6:40 min/km",
        0.1: "166:40 min/km",
    }
    check(
        formats.pace_text, "double", expected | dict.fromkeys([0.0, -1.0, None], "N/A")
    )


def test_clock_and_gap_formatting(check):
    check(
        formats.clock_text,
        "bigint",
        {3600: "1:00:00", 3599: "59:59", 1265: "21:05", 0: None, -5: None, None: None},
    )
    check(
        formats.gap_text,
        "bigint",
        {61: "+1:01", 0: "-0:00", -3725: "-62:05", None: None},
    )


def test_zone_bounds_round_half_to_even(check):
    expected = {
        lthr: [round(Fraction(lthr * pct, 100)) for pct in (85, 90, 95, 100)]
        for lthr in range(1, 256)
    }
    assert expected[165] == [140, 148, 157, 165] and expected[170] == [
        144,
        153,
        162,
        170,
    ]
    expected |= dict.fromkeys([None, 0, -1], [125, 145, 160, 175])
    check(
        lambda lthr: F.array(
            *(zones.zone_lower_bound(lthr, zone) for zone in (2, 3, 4, 5))
        ),
        "bigint",
        expected,
    )


def test_zone_lower_bound_is_inclusive(check):
    expected = {
        139.9: 1,
        140.0: 2,
        147.5: 2,
        148.0: 3,
        157.0: 4,
        164.9: 4,
        165.0: 5,
        None: None,
    }
    check(
        lambda heart_rate: zones.heart_rate_zone(heart_rate, F.lit(165)),
        "double",
        expected,
    )


def test_only_highest_bucket_has_exclusive_lower_bound(check):
    expected = {4.9: 1, 5.0: 2, 10.0: 3, 15.0: 3, 15.1: 4, None: None}
    check(lambda value: rules.bucketize(value, (5, 10, 15)), "double", expected)


def test_scan_array_carries_state_across_block_boundaries(spark):
    def update_state(state, item):
        return (3 * state + item) % 1009

    lengths_df = make_df(
        spark,
        "length int",
        [(length,) for length in (1, 2, 31, 32, 33, 34, 64, 65, 200)],
    )
    states = scan_array(F.sequence(F.lit(1), "length"), lambda item: item, update_state)
    for length, actual in lengths_df.select("length", states).collect():
        assert actual == list(accumulate(range(1, length + 1), update_state))
