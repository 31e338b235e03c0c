"""Test column expressions against plain Python reference results."""

import hashlib
import math
import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, corr

from stayline.functions import dates, numbers, text
from stayline.functions.draws import HashRandom, portable_uniform
from stayline.operators.calendars import expand_monthly
from stayline.sources.inline import create_arrow_dataframe
from tests.support import to_sorted_tuples


def evaluate(spark, expression, ddl, *rows):
    return [
        row[0]
        for row in create_arrow_dataframe(spark, rows, ddl).select(expression).collect()
    ]


def iter_months(start, stop):
    while start <= stop:
        yield start
        start = dates.shift_months(start, 1)


def test_expand_monthly_matches_iterative_month_addition(spark):
    # Cover a full leap year cycle and the year 2100, which is not a leap year.
    days = [
        date(year, 1, 1) + timedelta(n) for year in (2021, 2097) for n in range(4 * 366)
    ]
    periods = [
        (start, start + timedelta(length))
        for start in days
        if start.day in (1, 28, 29, 30, 31)
        for length in (-1, 0, 28, 29, 30, 59, 800)
    ]
    periods_df = create_arrow_dataframe(spark, periods, "start date, stop date")
    expanded_df = expand_monthly(periods_df, col("start"), col("stop"), "day")
    assert to_sorted_tuples(expanded_df) == sorted(
        (*period, step, day)
        for period in periods
        for step, day in enumerate(iter_months(*period))
    )


def test_whole_months_between_counts_only_completed_months(spark):
    cases = {
        (date(2023, 1, 31), date(2023, 2, 28)): 0,
        (date(2023, 1, 31), date(2023, 3, 1)): 1,
        (date(2023, 6, 30), date(2024, 6, 30)): 12,
        (date(2024, 6, 30), date(2023, 1, 1)): 0,
    }
    months = dates.whole_months(col("a"), col("b"))
    assert evaluate(spark, months, "a date, b date", *cases) == list(cases.values())


def test_month_number_round_trips_to_month_start(spark):
    days = [date(1969, 12, 31), date(2000, 1, 1), date(2024, 2, 29)]
    month = dates.month_number_to_date(dates.month_number("day"))
    assert evaluate(spark, month, "day date", *zip(days)) == [
        day.replace(day=1) for day in days
    ]


def test_recent_month_ends_excludes_partial_month():
    assert dates.recent_month_ends(date(2024, 3, 31), 2) == [
        date(2024, 2, 29),
        date(2024, 3, 31),
    ]
    assert dates.recent_month_ends(date(2024, 3, 30), 2) == [
        date(2024, 1, 31),
        date(2024, 2, 29),
    ]


@pytest.mark.parametrize("places", [0, 1, 2])
def test_rounded_ratio_avoids_double_rounding(spark, places):
    randrange = random.Random(places).randrange
    cases = [
        (Decimal(randrange(-9_999, 9_999)) / 100, randrange(1, 41)) for _ in range(500)
    ]
    cases += [
        (Decimal(100), 20_001),
        (Decimal(5), 2),
        (Decimal(-5), 2),
        (Decimal(10**24 + 1), 7),
    ]
    ratio = numbers.rounded_ratio(col("total"), col("n"), places)
    with localcontext(prec=60, rounding=ROUND_HALF_UP):
        expected = [round(total / n, places) for total, n in cases]
    ddl = "total decimal(38,2), n bigint"
    assert evaluate(spark, ratio, ddl, *cases, (Decimal(1), 0)) == [*expected, None]


def test_hundredths_round_trip_is_exact_across_decimal_range(spark):
    max_cents = 10**10 - 1
    cents = [
        0,
        1,
        -1,
        max_cents,
        -max_cents,
        *random.Random(0).sample(range(-max_cents, max_cents), 5_000),
    ]
    amounts = [(Decimal(n) / 100,) for n in cents]
    amounts_df = create_arrow_dataframe(spark, amounts, "amount decimal(10,2)")
    hundredths = numbers.to_hundredths("amount")
    round_trip_df = amounts_df.select(
        hundredths.alias("there"), numbers.from_hundredths(hundredths).alias("back")
    )
    assert to_sorted_tuples(round_trip_df) == [
        (n, Decimal(n) / 100) for n in sorted(cents)
    ]


def test_round_to_int_rounds_half_to_even_and_returns_null_when_out_of_range(spark):
    values = [2.5, 2.7, 3.5, -2.5, 2147483647.5, math.nan, math.inf, None]
    rounded = evaluate(spark, numbers.round_to_int(col("x")), "x double", *zip(values))
    assert rounded == [2, 3, 4, -2, None, None, None, None]


@pytest.mark.parametrize(
    ("normal_form", "cases"),
    [
        # These email addresses and phone numbers are synthetic.
        (
            text.email_key,
            {" Ann@Example.COM ": "ann@example.com", "É@x": "É@x", " ": None},
        ),
        (
            text.phone_key,
            {"(555) 010-0": "5550100", "000": None, "n/a": None, "٤٢": None},
        ),
        (
            text.plain_phrase,
            {" Too  DEAR ": "too dear", "A\tB": "a\tb", "É": "é", "": None},
        ),
    ],
)
def test_text_normalization(spark, normal_form, cases):
    assert evaluate(spark, normal_form("x"), "x string", *zip(cases)) == list(
        cases.values()
    )


def test_portable_uniform_is_reproducible_outside_spark(spark):
    keys = [1, -7, 2**62]
    digests = (hashlib.md5(f"42:offer:{key}".encode()).hexdigest() for key in keys)
    actual = evaluate(
        spark, portable_uniform("id", 42, "offer"), "id bigint", *zip(keys)
    )
    assert actual == [int(digest[:13], 16) / 2**52 for digest in digests]


def test_hash_random_is_uniform_and_independent_across_tags_and_seeds(spark):
    random_col = HashRandom(["id"]).unit("a")
    other_cols = (
        HashRandom(["id"]).unit("b"),
        HashRandom(["id"], seed=7).unit("a"),
        col("id"),
    )
    summary_df = spark.range(100_000).agg(
        F.min(random_col),
        avg(random_col),
        F.max(random_col),
        *(corr(random_col, other) for other in other_cols),
    )
    assert tuple(summary_df.first()) == pytest.approx((0, 0.5, 1, 0, 0, 0), abs=0.01)
