"""Test column expressions against Python's exact arithmetic and standard library."""

import csv
import io
import math
import random
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from railhouse.functions.numbers import plain_decimal, rounded_ratio
from railhouse.functions.text import parse_csv_fields, parse_as, stripped
from railhouse.functions.times import parse_instant, seconds_of, epoch_to_timestamp_ntz
from railhouse.operators.rows import report_frame


def evaluate(spark, column_fn, data_type, values):
    """Apply a column function to the values and return the results in input order."""
    df = report_frame(
        spark, enumerate(values), f"position int, value {data_type}"
    ).repartition(2)
    results = df.select("position", column_fn(F.col("value"))).collect()
    return [result for _, result in sorted(results)]


@pytest.mark.parametrize(("decimals", "factor"), [(0, 1), (2, 1), (2, 100)])
def test_ratio_rounds_half_away_from_zero_at_any_magnitude(spark, decimals, factor):
    rng = random.Random(1)
    pairs = [
        (201, 200),
        (-201, 200),
        (201, -200),
        (1, 2),
        (-1, 2),
        (-1, 10**6),
        (2**63 - 1, 2**62),
    ]
    for bits in (8, 30, 50, 62):
        pairs += [
            (rng.randint(-(2**bits), 2**bits), rng.randint(1, 2**bits))
            for _ in range(50)
        ]
    df = report_frame(spark, pairs, "top bigint, bottom bigint").repartition(2)

    ratio = rounded_ratio("top", "bottom", decimals, factor)
    for numerator, denominator, result in df.select("*", ratio).collect():
        exact = Fraction(numerator * factor * 10**decimals, denominator)
        rounded_abs = math.floor(abs(exact) + Fraction(1, 2))
        assert repr(result) == repr(
            (rounded_abs if exact > 0 else -rounded_abs) / 10**decimals
        )


def test_ratio_is_null_for_zero_denominator_or_null_operand(spark):
    df = report_frame(
        spark, [(1, 0), (1, None), (None, 1)], "top bigint, bottom bigint"
    )
    assert df.select(rounded_ratio("top", "bottom")).collect() == [(None,)] * 3


def test_plain_decimal_uses_shortest_form_without_exponent(spark):
    rng = random.Random(2)
    values = [
        500.0,
        0.0,
        -0.0,
        -7.25,
        1e7,
        12345678.5,
        1e-4,
        0.1 + 0.2,
        2e23,
        2.0**53,
        1e300,
    ]
    values += [rng.random() * 10 ** rng.randint(-12, 15) for _ in range(200)]
    expected = [np.format_float_positional(value, trim="0") for value in values]
    assert evaluate(spark, plain_decimal, "double", values) == expected


def test_plain_decimal_is_null_for_non_finite_values(spark):
    values = [None, math.nan, math.inf, -math.inf]
    assert evaluate(spark, plain_decimal, "double", values) == [None] * 4


def test_strips_only_leading_and_trailing_unicode_whitespace(spark):
    texts = ["\tA B\u00a0", "\u2003A\n", " ", "\u200bC", None]
    assert evaluate(spark, stripped, "string", texts) == [
        "A B",
        "A",
        "",
        "\u200bC",
        None,
    ]


@pytest.mark.parametrize(
    ("data_type", "accepted", "refused"),
    [
        (
            "bigint",
            {"007": 7, str(-(2**63)): -(2**63)},
            ["+1", " 1", "1\n", "1.0", "9" * 19],
        ),
        ("boolean", {"T": True, "True": True, "f": False}, ["yes", "1", "t ", ""]),
    ],
)
def test_parse_as_accepts_only_strict_formats(spark, data_type, accepted, refused):
    texts = [*accepted, *refused]
    parsed = evaluate(spark, lambda text: parse_as(text, data_type), "string", texts)
    assert parsed == [*accepted.values(), *[None] * len(refused)]


def test_parse_csv_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(3)
    records = [["", "", ""], ['"' * 20_000, "x" * 100_000, "\\"]]
    records += [
        ["".join(rng.choices('a ,"\\\r\né', k=rng.randint(0, 5))) for _ in range(3)]
        for _ in range(300)
    ]

    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    lines = [to_csv_line(fields) for fields in records]
    assert (
        evaluate(spark, lambda line: parse_csv_fields(line, 3), "string", lines)
        == records
    )


def test_parse_csv_fields_returns_null_for_malformed_records(spark):
    # Synthetic records: too few and too many fields, then misplaced quotes and line breaks.
    lines = [
        "",
        "a,b",
        "a,b,c,d",
        'a,"b,c',
        'a,b"b,c',
        'a,"b"b,c',
        'a, "b",c',
        "a,b,c\n",
    ]
    assert (
        evaluate(spark, lambda line: parse_csv_fields(line, 3), "string", lines)
        == [None] * 8
    )


def test_parse_instant_accepts_only_valid_timestamps_in_feed_format(spark):
    invalid = [
        "2026-02-29T00:00:00Z",
        "2026-06-01T24:00:00Z",
        "2026-06-01T08:15:60Z",
        "2026-06-01T08:15:00",
        "2026-06-01T08:15:00.5Z",
        "2026-6-1T08:15:00Z",
        "2026-06-01T08:15:00Z\n",
        None,
    ]
    parsed = evaluate(
        spark, parse_instant, "string", ["1970-01-02T00:00:01Z", *invalid]
    )
    assert parsed == [86_401, *[None] * len(invalid)]


def test_timestamps_in_session_time_zone_dst_gap_are_preserved(spark):
    def parse_timestamp_ntz(text):
        return epoch_to_timestamp_ntz(parse_instant(text))

    timestamps = evaluate(
        spark, parse_timestamp_ntz, "string", ["2026-03-08T02:30:00Z"]
    )
    assert timestamps == [datetime(2026, 3, 8, 2, 30)]
    with_micros = timestamps[0].replace(microsecond=7)
    seconds = evaluate(spark, seconds_of, "timestamp_ntz", [with_micros])
    assert seconds == [Decimal("1772937000.000007")]
