"""Arrival message encoding and decoding. All functions are stateless and work on batches and streams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railhouse.operators.json_rows import (
    explode_json_objects,
    is_json_number,
    is_whole_number,
    build_json_object,
    with_json_object,
)

# Maps the JSON fields of an arrival prediction, in order, to their column names.
ARRIVAL_FIELDS = {
    "id": "arrival_id",
    "stationName": "station_name",
    "lineName": "line_name",
    "towards": "towards",
    "expectedArrival": "expected_arrival",
    "vehicleId": "vehicle_id",
    "platformName": "platform_name",
    "direction": "direction",
    "destinationName": "destination_name",
    "timestamp": "predicted_at",
    "timeToStation": "time_to_station",
    "currentLocation": "current_location",
    "timeToLive": "time_to_live",
}
ARRIVAL_COLUMNS = list(ARRIVAL_FIELDS.values())

_TIME_TO_STATION_FIELD = "timeToStation"
_MIN_HTTP_ERROR_STATUS = 400


def encode_arrivals(responses: DataFrame) -> DataFrame:
    """Encode each prediction as a message keyed by its id, with only the thirteen declared fields.

    Null fields are omitted, as is a ``timeToStation`` that is not an integer-valued JSON number.
    A valid one keeps its original notation, such as ``30``, ``30.0`` or ``3e1``.
    """
    parsed_df = with_json_object(
        _explode_responses(responses), "element", list(ARRIVAL_FIELDS), "arrival"
    )
    fields = {field: F.col("arrival")[field] for field in ARRIVAL_FIELDS}
    seconds = fields[_TIME_TO_STATION_FIELD]
    fields[_TIME_TO_STATION_FIELD] = F.when(
        is_whole_number(seconds) & is_json_number("element", _TIME_TO_STATION_FIELD),
        seconds,
    )
    return _build_messages(
        parsed_df,
        fields["id"],
        build_json_object(fields, numbers=[_TIME_TO_STATION_FIELD]),
    )


def envelope_raw_arrivals(
    responses: DataFrame, missing_key: str | None = "unknown"
) -> DataFrame:
    """Wrap each prediction, with all its fields, in a message keyed by its id or ``missing_key``."""
    parsed_df = with_json_object(
        _explode_responses(responses), "element", ["id"], "arrival"
    )
    return _build_messages(
        parsed_df, F.coalesce("arrival.id", F.lit(missing_key)), F.col("element")
    )


def _explode_responses(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per JSON object, skipping failed and unparseable responses."""
    successful_df = responses.filter(F.col("http_status") < _MIN_HTTP_ERROR_STATUS)
    return explode_json_objects(successful_df, "body", "element_no", "element")


def _build_messages(elements: DataFrame, key: Column, value: Column) -> DataFrame:
    return elements.select(
        F.col("poll_id").alias("message_seq"),
        F.col("element_no").cast("bigint"),
        F.col("polled_at").alias("received_at"),
        key.alias("message_key"),
        value.alias("message_value"),
    )


def decode_arrivals(messages: DataFrame) -> DataFrame:
    """Add the thirteen arrival columns as strings, plus a ``readable`` flag.

    A value that is not a single well-formed JSON object is unreadable and has null arrival columns.
    """
    parsed_df = with_json_object(
        messages, "message_value", list(ARRIVAL_FIELDS), "arrival"
    )
    return parsed_df.selectExpr(
        *messages.columns,
        "arrival IS NOT NULL AS readable",
        *(f"arrival.{field} AS {column}" for field, column in ARRIVAL_FIELDS.items()),
    )


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the raw unreadable messages with a ``reason`` of ``empty`` or ``malformed``."""
    has_content = F.col("message_value").rlike(r"[^ \t\r\n]")
    return decoded.filter("NOT readable").select(
        "message_seq",
        "message_key",
        "message_value",
        F.when(has_content, "malformed").otherwise("empty").alias("reason"),
    )
