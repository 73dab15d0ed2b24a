"""Check string, date and numeric column expressions against Python equivalents."""

import csv
import random
import re
import statistics
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext
from itertools import combinations, product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quayside.functions.csv_text import split_raw_fields, unquote
from quayside.functions.dates import (
    iso_date,
    parse_trimmed_date,
    utc_date,
    year_month,
    year_quarter,
)
from quayside.functions.numbers import (
    population_stdev,
    rounded_mean,
    rounded_ratio,
    square,
)
from quayside.functions.text import WHITE_SPACE, format_fixed_point, strip, title_case
from quayside.session import session_options
from tests.support import utc


def apply(spark, func, *columns):
    df = spark.createDataFrame(
        pa.table({f"c{i}": values for i, values in enumerate(columns)})
    )
    return df.select(func(*map(F.col, df.columns))).toArrow().column(0).to_pylist()


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    zero_width_text = "\N{ZERO WIDTH SPACE}x"
    values = [f"{WHITE_SPACE}a \tb{WHITE_SPACE}", WHITE_SPACE, zero_width_text, None]
    assert len(WHITE_SPACE) == 25 and WHITE_SPACE.isspace()
    assert apply(spark, strip, values) == ["a \tb", "", zero_width_text, None]


def test_title_case_matches_python(spark):
    values = ["sea-AIR", "ro/ro ferry", "AÉREO", "o'neil  4x4", " a b ", "in\ttransit"]
    values += ["", "ßeta", "x_y"]
    assert apply(spark, title_case, values) == [value.title() for value in values]


def test_iso_date_parses_only_valid_iso_dates(spark):
    invalid = [
        "2025-02-29",
        "2025-1-05",
        "2025",
        "2025-01-05\n",
        "0000-01-01",
        "2025-01-05 x",
    ]
    invalid += ["", None]
    valid = ["2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31"]
    expected = [*map(date.fromisoformat, valid), *[None] * len(invalid)]
    assert apply(spark, iso_date, valid + invalid) == expected


def parse_day(text):
    text = text.strip(WHITE_SPACE)
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return date.fromisoformat(text)
    except ValueError:
        return None


def test_date_parsing_matches_python_for_two_character_mutations(spark):
    # Inputs are synthetic: edge cases plus a valid date with two characters overwritten.
    values = ["0000-01-01", "0001-01-01", " 2024-02-29\t", "2024-1-2é", "2024-01-é", ""]
    for i, j in combinations(range(10), 2):
        for a, b in product("09-+ T:/\t\0\x7f٣", repeat=2):
            valid_date = "2024-02-19"
            values.append(
                valid_date[:i] + a + valid_date[i + 1 : j] + b + valid_date[j + 1 :]
            )
    assert apply(spark, lambda _: parse_trimmed_date("c0"), values) == list(
        map(parse_day, values)
    )


def test_calendar_keys_ignore_session_time_zone(spark):
    timestamps = [utc(2025, 9, 30, 23, 59), utc(1969, 12, 31, 23, 59, 59, 500_000)]
    with session_options(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert apply(spark, lambda ts: year_month(utc_date(ts)), timestamps) == [
            "2025-09",
            "1969-12",
        ]
        quarters = apply(spark, lambda ts: year_quarter(utc_date(ts)), timestamps)
        assert quarters == ["2025-Q3", "1969-Q4"]


@pytest.mark.parametrize("places", [1, 2, 4])
def test_rounded_ratio_is_exact_without_double_rounding(spark, places):
    randint = random.Random(places).randint
    pairs = [
        (12344996, 10**8),
        (12345, 10**5),
        (-1, 8),
        (1, -4),
        (10**24 - 1, 2 * 10**25),
    ]
    pairs += [
        (Decimal(randint(-(10**12), 10**12)).scaleb(-6), randint(1, 400))
        for _ in range(200)
    ]
    columns = [
        pa.array(map(Decimal, values), pa.decimal128(38, 6))
        for values in zip(*pairs, (1, 0))
    ]
    with localcontext(prec=60, rounding=ROUND_HALF_UP):
        expected = [
            round(Decimal(numerator) / denominator, places)
            for numerator, denominator in pairs
        ]
    assert apply(spark, lambda a, b: rounded_ratio(a, b, places), *columns) == [
        *expected,
        None,
    ]


@pytest.mark.parametrize("places", [1, 4])
def test_rounded_mean_of_integers_is_exact_without_double_rounding(spark, places):
    pairs = [
        (12344996, 10**8),
        (12345, 10**5),
        (-12345, 10**5),
        (10**13 - 1, 2 * 10**14),
    ]
    pairs += product(range(-40, 41), (1, 3, 4, 20, 32, 160))
    with localcontext(prec=60, rounding=ROUND_HALF_UP):
        expected = [round(Decimal(total) / count, places) for total, count in pairs]
    actual = apply(spark, lambda a, b: rounded_mean(a, b, places), *zip(*pairs, (0, 0)))
    assert actual == [*expected, None]


def test_format_fixed_point_rounds_half_away_from_zero_without_negative_zero(spark):
    values = [Decimal(text) for text in ("84.25", "-84.25", "-0.04", "1234567.00")]
    formatted = apply(spark, lambda number: format_fixed_point(number, 1), values)
    assert formatted == ["84.3", "-84.3", "0.0", "1234567.0"]


def test_population_stdev_is_numerically_stable_with_large_mean(spark):
    days = (2_900_000 + F.col("id") % 2).cast("int")
    stdev = population_stdev(F.count("*"), F.sum(days), F.sum(square(days)))
    assert spark.range(2_000_000).agg(stdev).first()[0] == statistics.pstdev([0, 1])


def test_csv_split_matches_stdlib_and_returns_null_for_malformed_lines(spark):
    valid = ["a,b", ",", '"a,b","c""d",', '""', "é, x ", '"' + 'ab""' * 50_000 + '",z']
    malformed = ['a"b', '"a"b', '"open', ' "a"', "a\nb"]
    actual = apply(
        spark,
        lambda line: F.transform(split_raw_fields(line), unquote),
        valid + malformed,
    )
    csv.field_size_limit(1_000_000)
    assert actual == [*csv.reader(valid), *[None] * len(malformed)]
