"""Column expressions for splitting strings and parsing typed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null markers written by exporters. "NA" and "null" are excluded because they may be real names.
NULL_MARKERS = ("", "nan", "NaN")

_OUTER_WHITE_SPACE = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"

# Matches one RFC 4180 field. Possessive quantifiers avoid a regex stack overflow on long fields.
_CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'

# Restrict input to these formats, since Spark's casts also accept "yes", "1.5" and padded strings.
_TYPE_PATTERNS = {
    "bigint": r"\A-?[0-9]+\z",
    "int": r"\A-?[0-9]+\z",
    "boolean": r"(?i)\A(?:true|t|false|f)\z",
}


def null_if_missing(text: Column) -> Column:
    """Replace values in ``NULL_MARKERS`` with null."""
    return F.when(~text.isin(*NULL_MARKERS), text)


def stripped(text: Column | str) -> Column:
    """Strip surrounding Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return F.regexp_replace(text, _OUTER_WHITE_SPACE, "")


def parse_as(text: Column, data_type: str) -> Column:
    """Parse ``text`` as the given Spark type, returning null for invalid input."""
    if data_type in _TYPE_PATTERNS:
        text = F.when(text.rlike(_TYPE_PATTERNS[data_type]), text)
    return text.try_cast(data_type)


def parse_csv_fields(record: Column, field_count: int) -> Column:
    """Split a CSV record into unquoted fields.

    Returns null unless the record has exactly ``field_count`` well-formed fields. Avoids
    ``from_csv``, which silently repairs stray and unclosed quotes.
    """
    is_well_formed = record.rlike(
        rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD}){{{field_count - 1}}}\z"
    )
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_CSV_FIELD}),"), 1
    )
    return F.when(is_well_formed, F.transform(fields, _unquote))


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
