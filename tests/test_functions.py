"""Test column expressions against plain Python equivalents. All malformed inputs are synthetic."""

import csv
import math
import random
from collections import Counter
from datetime import date, datetime, timedelta
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rxtide.domain import SEASON_MONTHS, SEASONS, SERVING_PROFILE, TRAINING_PROFILE
from rxtide.functions import dates, demand, seasons, stats, text
from rxtide.functions.exact import Ratio, to_exact_decimal, round_double, round_quotient
from tests.helpers import values


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates a column expression on rows of arguments."""

    def apply(expression, rows):
        columns = zip(*[row if isinstance(row, tuple) else (row,) for row in rows])
        df = spark.createDataFrame(
            pa.table({f"c{index}": column for index, column in enumerate(columns)})
        )
        return values(
            df.select(expression(*map(F.col, df.columns)).alias("result")), "result"
        )

    return apply


def test_parse_number_accepts_only_finite_decimals(evaluate):
    cases = {" 12\t": 12.0, "-1.5e2": -150.0, "+.5": 0.5, "7.": 7.0}
    cases |= dict.fromkeys(
        ["", "NaN", "Infinity", "1e999", "1d", "0x1p3", "1,5", "1 2", " 1", "٣", None]
    )
    assert evaluate(text.parse_number, cases) == list(cases.values())


def test_integer_parsing_preserves_precision(evaluate):
    cases = {
        "12.0": 12,
        "1e3": 1000,
        "-0.0": 0,
        "9007199254740993.0": 2**53 + 1,
        str(2**63 - 1): 2**63 - 1,
    }
    cases |= dict.fromkeys(
        ["12.5", "1e-30", str(2**63), "1e300", "1e999999999", "twelve"]
    )
    assert evaluate(text.parse_whole, cases) == list(cases.values())
    assert evaluate(
        lambda value: text.parse_whole(value, "int"), [str(2**31 - 1), str(2**31)]
    ) == [2**31 - 1, None]


def test_timestamp_parsing_rejects_invalid_dates_and_formats(evaluate):
    cases = {
        " 2024-02-29 ": datetime(2024, 2, 29),
        "2024-03-01T23:59:59": datetime(2024, 3, 1, 23, 59, 59),
    }
    cases |= dict.fromkeys(["2023-02-29", "2024-3-1", "2024", "0000-01-01"])
    cases |= dict.fromkeys(["2024-03-01 24:00:00", "2024-03-01 10:00:60"])
    assert evaluate(text.parse_moment, cases) == list(cases.values())


def test_split_csv_matches_python_csv_reader(evaluate):
    rng = random.Random(1)
    lines = [
        "".join(rng.choices('ab ,,""', k=rng.randrange(1, 12))) for _ in range(2000)
    ]

    def parse_with_csv_reader(line):
        # An unclosed quote makes csv.reader consume the next line, yielding one record instead of two.
        records = list(csv.reader([line, "next"]))
        return records[0] if len(records) == 2 else None

    assert evaluate(text.split_csv, lines) == [
        parse_with_csv_reader(line) for line in lines
    ]


def test_ratios_round_half_to_even_exactly(evaluate):
    pairs = [
        (numerator, denominator)
        for numerator in range(-45, 46)
        for denominator in (-20, -4, -3, 1, 2, 4, 7, 20)
    ] + [(2**63 - 1, 2)]
    assert evaluate(
        lambda a, b: Ratio(to_exact_decimal(a), to_exact_decimal(b)).whole(), pairs
    ) == [round(Fraction(*pair)) for pair in pairs]
    one_decimal_cases = {
        pair: float(round(Fraction(*pair), 1)) for pair in pairs[:-1]
    } | {(1, 0): None}
    assert evaluate(
        lambda a, b: Ratio(to_exact_decimal(a), to_exact_decimal(b)).rounded(1),
        one_decimal_cases,
    ) == list(one_decimal_cases.values())
    assert evaluate(lambda a, b: round_quotient(a, b, 1), one_decimal_cases) == list(
        one_decimal_cases.values()
    )


def test_round_double_matches_python_round(evaluate):
    numbers = [0.125, 0.175, 0.005, 2.675, -0.375, 1234567.891, 1e300, math.inf]
    assert evaluate(lambda value: round_double(value, 2), numbers) == [
        round(number, 2) for number in numbers
    ]


def test_elapsed_days_are_floored(evaluate):
    start = datetime(2024, 9, 8)
    deltas = [
        timedelta(hours=hours, microseconds=micros)
        for hours in (-48, -6, 0, 23, 24)
        for micros in (-1, 0, 1)
    ]
    assert evaluate(dates.whole_days, [(start, start + delta) for delta in deltas]) == [
        delta.days for delta in deltas
    ]


def test_days_per_season_matches_brute_force_count(evaluate):
    rng = random.Random(2)
    starts = [
        date(rng.choice([1999, 2023, 2099]), 12, 1) + timedelta(days=rng.randrange(400))
        for _ in range(300)
    ]
    periods = [
        (start, start + timedelta(days=rng.choice([0, 3, 183, rng.randrange(1096)])))
        for start in starts
    ]
    periods.append((date(2024, 2, 28), date(2024, 3, 2)))
    season_by_month = {
        month: season for season, months in SEASON_MONTHS.items() for month in months
    }
    counts = [
        Counter(
            season_by_month[(start + timedelta(days=day)).month]
            for day in range((end - start).days + 1)
        )
        for start, end in periods
    ]
    assert evaluate(seasons.days_per_season, periods) == [
        [count[season] for season in SEASONS] for count in counts
    ]
    primary_seasons = evaluate(
        lambda start, end: seasons.primary_season(
            seasons.days_per_season(start, end), start
        ),
        periods,
    )
    assert primary_seasons == [count.most_common(1)[0][0] for count in counts]
    assert primary_seasons[-1] == "Urugaryi"


def test_seasonal_multiplier_depends_on_profile_and_defaults_to_one(evaluate):
    rows = [("M01AE", "Umuhindo"), ("M01AE", "umuhindo"), ("X", "Icyi"), (None, None)]
    assert evaluate(
        lambda code, season: seasons.seasonal_multiplier(
            code, season, TRAINING_PROFILE
        ),
        rows,
    ) == [1.4, 1, 1, 1]
    assert evaluate(
        lambda code, season: seasons.seasonal_multiplier(code, season, SERVING_PROFILE),
        rows,
    ) == [1.2, 1, 1, 1]


def test_seasonal_adjustment_truncates_floating_point_product(evaluate):
    assert evaluate(demand.seasonally_adjusted, [(170, 0.7), (100, 1.1)]) == [118, 110]


def test_scores_round_to_non_negative_integers(evaluate):
    assert evaluate(demand.whole_units, [2.5, 3.5, -4.0, None]) == [2, 4, 0, None]


def test_f_upper_tail_matches_closed_forms():
    cases = {
        (f, 2, dof_within): math.exp(-dof_within / 2 * math.log1p(2 * f / dof_within))
        for f in (0.2, 3.0, 40.0)
        for dof_within in (1, 9, 10**12)
    }
    cases |= {
        (f, 1, 1): 1 - 2 / math.pi * math.atan(math.sqrt(f))
        for f in (0.0, 0.001, 1.0, 161.4)
    }
    cases |= {
        (3.84, 1, 10**12): math.erfc(math.sqrt(3.84 / 2)),
        (1.0, 10**9, 10**9): 0.5,
        (1e6, 500, 10**6): 0.0,
    }
    assert [stats.f_upper_tail(*case) for case in cases] == pytest.approx(
        list(cases.values()), abs=1e-7
    )
