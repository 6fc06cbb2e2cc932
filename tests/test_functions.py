"""Tests for column expressions against Python's datetime and hand-calculated values."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, struct, unix_seconds

from tallymart.functions import calendar, labels, measures
from tallymart.functions.calendar import Period
from tallymart.functions.conversion import cast_string
from tallymart.schemas import AMOUNT_DECIMAL, INT, TIMESTAMP_NTZ
from tallymart.session import session_settings
from tallymart.warehouse.dimensions import calendar_columns
from tests.support import frame, lines

# The calendar repeats every 28 years, so this range covers every year-boundary case.
DAYS = [date(2000, 1, 1) + timedelta(n) for n in range(28 * 366)]


def evaluate(spark, data_type, values, build_expr):
    df = frame(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(build_expr(col("x"))).collect()]


def reference_four_day_rule_week(day):
    iso_year, iso_week, _ = day.isocalendar()
    return iso_week if iso_year == day.year else 0 if iso_year < day.year else 53


def test_calendar_columns_match_python_datetime(spark):
    actual = evaluate(
        spark, "date", DAYS, lambda day: struct(*calendar_columns(day).values())
    )
    for day, row in zip(DAYS, actual, strict=True):
        date_key, month_name, week, yyyymm, weekday = day.strftime(
            "%Y%m%d %B %W %Y%m %A"
        ).split()
        assert row[:6] == (
            int(date_key),
            day,
            day.year,
            f"Q{(day.month - 1) // 3 + 1}",
            day.month,
            month_name,
        )
        assert row[6:] == (
            day.day,
            int(week),
            yyyymm,
            True,
            weekday,
            weekday in ("Saturday", "Sunday"),
        )


@pytest.mark.parametrize(
    "mode, expected",
    [
        ("iso", lambda day: day.isocalendar()[:2]),
        ("four_day", lambda d: (d.year, reference_four_day_rule_week(d))),
    ],
)
def test_iso_and_four_day_week_numbering(spark, mode, expected):
    def build_year_week(day):
        return struct(calendar.week_year(day, mode), calendar.week_number(day, mode))

    assert evaluate(spark, "date", DAYS, build_year_week) == [
        expected(day) for day in DAYS
    ]


def test_unknown_week_mode_is_rejected():
    with pytest.raises(ValueError, match="sunday"):
        calendar.week_number("day", "sunday")


def test_date_keys_round_trip(spark):
    days = [*DAYS, None]
    assert (
        evaluate(
            spark,
            "date",
            days,
            lambda day: calendar.date_from_key(calendar.date_key(day)),
        )
        == days
    )


def test_timestamp_functions_ignore_session_time_zone(spark):
    dst_gap_timestamp = datetime(2017, 10, 15, 0, 30)
    assert evaluate(
        spark, "timestamp_ntz", [dst_gap_timestamp], calendar.hour_start
    ) == [datetime(2017, 10, 15)]
    seconds = evaluate(
        spark,
        "timestamp_ntz",
        [datetime(1970, 1, 2)],
        lambda ts: unix_seconds(calendar.to_utc_instant(ts)),
    )
    assert seconds == [86400]


def test_period_bounds_are_inclusive(spark):
    boundaries = [datetime(2018, 4, 24), datetime(2018, 5, 2)]
    timestamps = [
        boundary + timedelta(microseconds=offset)
        for boundary in boundaries
        for offset in (-1, 0)
    ]
    period = Period.trailing(date(2018, 5, 1), 7)
    assert evaluate(spark, "timestamp_ntz", [*timestamps, None], period.contains) == [
        False,
        True,
        True,
        False,
        False,
    ]


@pytest.mark.parametrize(
    "data_type, good, bad",
    [
        (
            INT,
            {"4": 4, "4.00": 4, "+007": 7, "-2147483648": -(2**31)},
            ["4.5", "4.", " 4", "4\n", "2147483648", "٤"],
        ),
        (
            AMOUNT_DECIMAL,
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "0." + "3" * 60: Decimal("0.33"),
            },
            ["12,90", "$15.00", ".5", "1e3", "NaN", "99999999.995", "9" * 60],
        ),
        (
            TIMESTAMP_NTZ,
            {"2017-10-15 00:30:00": datetime(2017, 10, 15, 0, 30)},
            [
                "2018-02-30 00:00:00",
                "2018-01-01 24:00:00",
                "2018-01-01",
                "2018-01-01T00:00:00",
                "2018-1-1 0:00:00",
            ],
        ),
    ],
)
def test_cast_string_is_strict_and_returns_null_for_invalid_input(
    spark, data_type, good, bad
):
    actual = evaluate(
        spark, "string", [*good, *bad], lambda column: cast_string(column, data_type)
    )
    assert actual == [*good.values()] + [None] * len(bad)


def test_growth_rounds_half_away_from_zero_and_requires_nonzero_baseline(spark):
    df = frame(
        spark,
        "now decimal(20,2), base decimal(20,2)",
        "200.01,200\n199.99,200\n9,8\n5,0\n5,\n,5",
    )
    current, baseline = col("now"), col("base")
    label = labels.format_percent(measures.growth_percent(current, baseline), 2)
    assert lines(
        df.select(label, measures.growth_percent_or_zero(current, baseline))
    ) == [
        "0.01%,0.005",
        "-0.01%,-0.005",
        "12.50%,12.5",
        ",0.0",
        ",0.0",
        ",0.0",
    ]


def test_labels_round_half_to_even(spark):
    amounts = [Decimal("1234.50"), Decimal("1235.50"), Decimal("-1234567.51"), None]
    assert evaluate(spark, "decimal(20,2)", amounts, labels.dollar_label) == [
        "$1,234",
        "$1,236",
        "$-1,234,568",
        None,
    ]
    percent_labels = evaluate(
        spark,
        "double",
        [-3.45, 0.75, 12345678.0],
        lambda value: labels.format_percent(value, 1),
    )
    assert percent_labels == ["-3.4%", "0.8%", "12345678.0%"]
    assert evaluate(spark, "int", [11, None], labels.days_label) == ["11 days", None]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_checked_amount_raises_on_decimal_overflow(spark, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(PySparkException, match="100000000.00 does not fit"):
            evaluate(spark, "decimal(11,2)", [Decimal(10**8)], measures.checked_amount)
