"""Arithmetic that avoids binary floating-point rounding errors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_BIGINT = 2**63 - 1
_MAX_EXACT_DOUBLE = 2**53


def rounded_ratio(
    numerator: str, denominator: str, decimals: int = 0, factor: int = 1
) -> Column:
    """Return ``factor * numerator / denominator``, rounded half away from zero.

    Both operands are integer SQL expressions. Uses integer division because a double cannot
    represent a value such as 1.005 exactly and may round it incorrectly. Returns null if the
    denominator is 0.
    """
    scale_factor = 10**decimals
    multiplier = 2 * factor * scale_factor

    def build_quotient_sql(sql_type: str) -> str:
        dividend = f"abs(cast({numerator} AS {sql_type}))"
        divisor = f"abs(cast({denominator} AS {sql_type}))"
        return f"({multiplier} * {dividend} + {divisor}) div (2 * {divisor})"

    max_operand = _MAX_BIGINT // (2 * multiplier)
    fits_bigint = " AND ".join(
        f"({operand}) BETWEEN -{max_operand} AND {max_operand}"
        for operand in (numerator, denominator)
    )
    sign = f"if((({numerator}) < 0) = (({denominator}) < 0), 1, -1)"
    magnitude = f"if({fits_bigint}, {build_quotient_sql('bigint')}, {build_quotient_sql('decimal(20,0)')})"
    return F.expr(
        f"if(({denominator}) = 0, NULL, {sign} * {magnitude} / {scale_factor})"
    )


def percentage(part: str, total: str) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded exactly to two decimal places."""
    return rounded_ratio(part, total, decimals=2, factor=100)


def percentage_change(previous: str, current: str) -> Column:
    """Return the percentage change from ``previous``, rounded exactly to two decimal places."""
    return percentage(f"{current} - {previous}", previous)


def plain_decimal(number: Column) -> Column:
    """Format a double as the shortest decimal string that round-trips, e.g. ``500.0``.

    Unlike a cast to string, this never uses scientific notation. Non-finite values become null.
    """
    magnitude = F.abs(number)
    is_exact_integer = (magnitude < _MAX_EXACT_DOUBLE) & (
        magnitude == F.rint(magnitude)
    )
    formatted = F.when(
        is_exact_integer,
        F.concat(magnitude.try_cast("bigint").cast("string"), F.lit(".0")),
    )
    formatted = formatted.when(
        magnitude < float("inf"),
        _scientific_to_decimal(_format_shortest_scientific(magnitude)),
    )
    return F.concat(
        F.when(number.cast("string").startswith("-"), "-").otherwise(""), formatted
    )


def _format_shortest_scientific(magnitude: Column) -> Column:
    """Format a double in scientific notation with the fewest digits (15 to 17) that round-trip."""
    candidates = [
        F.format_string(f"%.{decimals}e", magnitude) for decimals in (14, 15, 16)
    ]
    return F.coalesce(
        *(F.when(text.try_cast("double") == magnitude, text) for text in candidates)
    )


def _scientific_to_decimal(scientific: Column) -> Column:
    """Expand scientific notation: zero-pad, shift the decimal point and strip excess zeros."""
    digits = F.translate(F.substring_index(scientific, "e", 1), ".", "")
    exponent = F.substring_index(scientific, "e", -1).try_cast("int")
    zeros = F.repeat(F.lit("0"), F.abs(exponent))
    point_position = F.abs(exponent) + exponent + 2
    padded = F.overlay(F.concat(zeros, digits, zeros), F.lit("."), point_position, 0)
    return F.regexp_extract(padded, r"^0*(\d+\.\d+?)0*$", 1)
