"""Strict JSON parsing built on ``from_json`` that preserves the original number formatting.

``from_json`` stops after the first value and ignores the rest. To detect trailing content, the
input is parsed as the first element of a two-element array whose second element is a sentinel.

It also parses decimals as doubles, so ``1.10`` becomes ``1.1``. Such numbers are therefore wrapped
in sentinel-delimited strings before parsing and unwrapped afterwards.

Both kinds of sentinel are random and never appear in the output, so input cannot spoof them.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railhouse.operators.rows import with_columns_once

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = f"end_{secrets.token_hex(12)}"
_OPEN, _CLOSE = (f"<{secrets.token_hex(12)}>" for _ in range(2))

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(0|[1-9][0-9]*+)(?:\.([0-9]++))?(?:[eE]([+-]?[0-9]++))?"
# Matches from the end of the previous match to the next numeric value, skipping string literals.
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:[^"0-9-]++|{_STRING_PATTERN})*+)({_NUMBER_PATTERN})(?=\s*+[,\]}}])'
)
# Prefilter for numbers the parser would reformat: no false negatives and few false positives.
_REFORMATTABLE_NUMBER_PATTERN = r"[:,\[]\s*+(?:-0|-?[0-9]++[.eE])"

# A quote followed by an opening brace. In well-formed JSON this can only be part of a string.
_QUOTED_BRACE_PATTERN = r'"(?:\{|\\u007[bB])'


def with_json_object(
    df: DataFrame, json_col: str, field_names: Sequence[str], output_col: str
) -> DataFrame:
    """Add the given top-level fields of a JSON object as a struct of strings.

    The struct is null unless the input is exactly one well-formed object. Names are case-sensitive.
    Missing and null fields are null, and other non-string values are returned as JSON text.
    """
    names = (*field_names, _END_SENTINEL)
    fields_ddl = ", ".join(f"`{name}`: string" for name in names)
    wrapped = F.concat(
        F.lit("["), _wrap_numbers(F.col(json_col)), F.lit(f',{{"{_END_SENTINEL}":""}}]')
    )
    items = F.from_json(wrapped, f"array<struct<{fields_ddl}>>", _STANDARD_JSON)

    def unwrap_fields(item: Column) -> Column:
        values = (_unwrap_numbers(item[name]).alias(name) for name in names)
        return F.when(item.isNotNull(), F.struct(*values))

    # Unwrap in the same projection that parses. Otherwise codegen emits one method for all fields,
    # and a dozen fields make it too large for the JVM to compile.
    parsed = df.withColumn("_items", F.transform(items, unwrap_fields))
    payload = F.get("_items", 0)
    sentinel = F.get("_items", 1)
    is_valid = (
        (F.size("_items") == 2)
        & payload.isNotNull()
        & sentinel[_END_SENTINEL].isNotNull()
    )
    extracted = F.when(
        is_valid, F.struct(*(payload[name].alias(name) for name in field_names))
    )
    return with_columns_once(parsed, {output_col: extracted}).drop("_items")


def explode_json_objects(
    df: DataFrame, json_col: str, position_col: str, output_col: str
) -> DataFrame:
    """Explode a JSON array into one row per object element, as JSON text.

    ``position_col`` is the 1-based index among all elements, including non-objects. Input that is
    not exactly one well-formed array produces no rows.
    """
    source = F.col(json_col)
    # A string element containing JSON would look like an object once unquoted. Where that could
    # happen, detect element types from a copy with the leading braces of such strings masked.
    masked = F.when(
        source.rlike(_QUOTED_BRACE_PATTERN),
        F.regexp_replace(source, _QUOTED_BRACE_PATTERN, '"_'),
    )
    parsed = df.withColumns(
        {
            "_items": _parse_array_with_sentinel(_wrap_numbers(source)),
            "_kinds": _parse_array_with_sentinel(masked),
        }
    )
    is_valid = (F.size("_items") == 2) & (
        F.get("_items", 1) == F.array(F.lit(_END_SENTINEL))
    )
    other_cols = [name for name in df.columns if name != json_col]
    array = F.when(is_valid, F.get("_items", 0))
    elements = parsed.select(
        *other_cols, "_kinds", F.posexplode(array).alias("_index", output_col)
    )
    masked_element = F.coalesce(F.get(F.get("_kinds", 0), "_index"), F.col(output_col))
    return elements.filter(masked_element.startswith("{")).select(
        *other_cols,
        (F.col("_index") + 1).alias(position_col),
        _unwrap_numbers(F.col(output_col)).alias(output_col),
    )


def is_json_number(json_col: str, field_name: str) -> Column:
    """Check whether a field of a well-formed object is a JSON number, excluding numeric strings."""
    return F.from_json(json_col, f"`{field_name}` double", _STANDARD_JSON)[
        field_name
    ].isNotNull()


def is_whole_number(number: Column) -> Column:
    """Check whether a JSON number literal has an integer value, such as ``30.0`` or ``1e2``."""
    integer, fraction, exponent = (
        F.regexp_extract(number, _NUMBER_PATTERN, group) for group in (1, 2, 3)
    )
    significant_digits = F.length(F.rtrim(F.concat(integer, fraction), F.lit("0")))
    integer_digits = F.length(integer) + F.coalesce(
        exponent.try_cast("double"), F.lit(0)
    )
    return (
        number.rlike(r"\A-?[0-9]+\z")
        | (significant_digits == 0)
        | (significant_digits <= integer_digits)
    )


def build_json_object(fields: dict[str, Column], numbers: Sequence[str] = ()) -> Column:
    """Build a compact JSON object from non-null string fields, unquoting those in ``numbers``."""

    def encode_field(name: str, text: Column) -> Column:
        value = F.concat(F.lit(_OPEN), text, F.lit(_CLOSE)) if name in numbers else text
        return value.alias(name)

    payload = F.struct(*(encode_field(name, text) for name, text in fields.items()))
    return _strip_wrappers(F.to_json(payload, {"ignoreNullFields": "true"}))


def _wrap_numbers(text: Column) -> Column:
    wrapped = F.regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_OPEN}$2{_CLOSE}"')
    return F.when(text.rlike(_REFORMATTABLE_NUMBER_PATTERN), wrapped).otherwise(text)


def _unwrap_numbers(text: Column) -> Column:
    return F.when(text.contains(_OPEN), _strip_wrappers(text)).otherwise(text)


def _strip_wrappers(text: Column) -> Column:
    return F.regexp_replace(text, f'"?{_OPEN}|{_CLOSE}"?', "")


def _parse_array_with_sentinel(text: Column) -> Column:
    wrapped = F.concat(F.lit("["), text, F.lit(f',["{_END_SENTINEL}"]]'))
    return F.from_json(wrapped, "array<array<string>>", _STANDARD_JSON)
