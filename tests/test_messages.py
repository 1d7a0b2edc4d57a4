"""Tests for the arrival message format and its mapping to Kafka records."""

import json
import re

from railhouse.operators.rows import report_frame
from railhouse.plans.feed import forward_raw_arrivals
from railhouse.sources.tables import read_table
from railhouse.streaming.inputs import RESPONSE_SCHEMA, stream_response_files
from railhouse.streaming.messages import (
    ARRIVAL_COLUMNS,
    ARRIVAL_FIELDS,
    decode_arrivals,
    encode_arrivals,
    envelope_raw_arrivals,
)
from railhouse.streaming.producers import publish_arrivals
from railhouse.streaming.runner import monitor_queries, create_scratch_run
from railhouse.streaming.topics import FolderTopic, KafkaTopic, from_kafka, to_kafka
from tests.support import assert_same_rows, datetime_from_seconds


def make_response(spark, *elements):
    return responses(spark, json.dumps(elements))


def responses(spark, *bodies):
    return report_frame(
        spark,
        [(7, datetime_from_seconds(0), 200, body) for body in bodies],
        RESPONSE_SCHEMA,
    )


def decoded(spark, *values):
    return decode_arrivals(
        report_frame(spark, zip(values), "message_value string")
    ).collect()


def test_numeric_literals_are_decoded_and_forwarded_verbatim(spark):
    numbers = [
        "1.10",
        "1e2",
        "-0",
        "1E+400",
        "12345678901234567.5",
        "7",
        '[1.0,{"a":2.50},"3.0"]',
    ]
    values = [f'{{"towards":"\\\\\\":1.50,","id":{number}}}' for number in numbers]

    assert [(row.arrival_id, row.towards) for row in decoded(spark, *values)] == [
        (number, '\\":1.50,') for number in numbers
    ]
    forwarded_df = envelope_raw_arrivals(
        responses(spark, f"[{', '.join(values)}, 2.5]")
    )
    assert forwarded_df.select("message_key", "message_value").collect() == list(
        zip(numbers, values)
    )


def test_large_message_with_many_escapes_preserves_numeric_literals(spark):
    large_json = json.dumps(
        {"currentLocation": '"\n' * 50_000, "other": ["a"] * 50_000}
    )
    value = large_json[:-1] + ',"id":1.0}'
    assert decoded(spark, value)[0].arrival_id == "1.0"


def test_rejects_trailing_content_and_invalid_numbers(spark):
    # Deliberately malformed for the test.
    malformed = ['{"id":"a"},{"_end_of_text":""}] junk', '{"id":1.5,2.5:1}']
    malformed += ['{"id":01.5}', '{"id":1.5.5}']
    assert not any(
        row.readable for row in decoded(spark, *malformed, '{"id":1.}', "1.5", "null")
    )
    fake_sentinel_df = responses(spark, '[{"id":"a"}],["_end_of_text"]] junk')
    assert (
        envelope_raw_arrivals(fake_sentinel_df).isEmpty()
        and encode_arrivals(fake_sentinel_df).isEmpty()
    )


def test_decode_returns_one_row_per_null_empty_or_duplicate_value(spark):
    # Synthetic message values that are not JSON objects.
    non_objects = [None, "", " ", "null", "[]", '[{"id":1.0}]']
    rows = decoded(
        spark,
        *non_objects,
        "{}",
        '{"id":null}',
        '{"id":""}',
        '{"id":1.0}',
        '{"id":1.0}',
    )
    assert [row.readable for row in rows] == [False] * 6 + [True] * 5
    assert [row.arrival_id for row in rows] == [None] * 8 + ["", "1.0", "1.0"]


def test_decode_codegen_stays_within_jit_method_size_limit(spark, capsys):
    messages_df = spark.range(3).selectExpr("to_json(struct(id)) AS message_value")
    decode_arrivals(messages_df).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    # HotSpot does not JIT-compile methods larger than 8,000 bytes.
    assert max(map(int, method_sizes)) <= 8_000


def test_time_to_station_is_published_only_when_integral(spark):
    integral = [
        "30",
        "30.0",
        "1e2",
        "1.5E1",
        "100e-2",
        "0.0e-9",
        "12345678901234567890",
    ]
    invalid = [
        "1.5",
        "15e-1",
        "1.00000000000000000001",
        '"30"',
        '"NaN"',
        "true",
        "[30]",
    ]
    body = ",".join(f'{{"timeToStation":{seconds}}}' for seconds in integral + invalid)
    messages_df = encode_arrivals(responses(spark, f"[{body}]"))
    published = [row.message_value for row in messages_df.collect()]
    assert published == [f'{{"timeToStation":{s}}}' for s in integral] + ["{}"] * len(
        invalid
    )


def test_encoded_message_contains_only_declared_fields_in_order(spark):
    prediction = {
        "timeToStation": 30,
        "extra": 1,
        "towards": 'é🚆"\\/\n',
        "lineName": None,
        "id": 5,
    }
    messages_df = encode_arrivals(
        make_response(spark, prediction, {"ID": "x", "timeToStation": "30"})
    )
    assert_same_rows(
        messages_df.select("message_key", "message_value"),
        [("5", r'{"id":"5","towards":"é🚆\"\\/\n","timeToStation":30}'), (None, "{}")],
    )


def test_prediction_round_trips_through_encode_and_decode(spark):
    prediction = {field: f" {field},\n" for field in ARRIVAL_FIELDS} | {
        "timeToStation": -4
    }
    arrivals_df = decode_arrivals(encode_arrivals(make_response(spark, prediction)))
    assert arrivals_df.select(*ARRIVAL_COLUMNS).collect() == [
        tuple(map(str, prediction.values()))
    ]


def test_fallback_key_for_missing_id_is_configurable(spark):
    response_df = make_response(spark, {"signal": {"id": 1}})
    assert envelope_raw_arrivals(response_df).first().message_key == "unknown"
    assert (
        envelope_raw_arrivals(response_df, missing_key=None).first().message_key is None
    )


def test_forwarded_messages_match_response_elements(spark, awkward_dir):
    def parse_elements(response):
        try:
            body = json.loads(response.body)
        except (TypeError, ValueError):
            return []
        return (
            body
            if isinstance(body, list) and (response.http_status or 500) < 400
            else []
        )

    expected = [
        (
            response.poll_id,
            element_no,
            str(element.get("id", "unknown")),
            element,
            len(element),
        )
        for response in sorted(
            read_table(spark, awkward_dir, "arrival_snapshots").collect()
        )
        for element_no, element in enumerate(parse_elements(response), start=1)
        if isinstance(element, dict)
    ]
    forwarded = sorted(forward_raw_arrivals(spark, awkward_dir).collect())
    assert expected
    assert [
        (*row[:3], json.loads(row.message_value), row[4]) for row in forwarded
    ] == expected


def test_streams_responses_from_one_json_file_per_poll(spark, tmp_path):
    (tmp_path / "polls").mkdir()
    (tmp_path / "polls" / "1.json").write_text(
        json.dumps([{"id": "a"}, {"id": "b"}], indent=2)
    )
    (tmp_path / "polls" / "2.json").write_text("<html>")
    topic = FolderTopic(str(tmp_path / "topic"))

    responses_df = stream_response_files(spark, str(tmp_path / "polls"))
    assert monitor_queries(
        publish_arrivals(responses_df, topic, create_scratch_run(spark))
    ) == [(0, 2, 0)]
    assert_same_rows(
        topic.read(spark).select("element_no", "message_key"), [(1, "a"), (2, "b")]
    )


def test_kafka_records_preserve_poll_id_and_element_number(spark):
    messages_df = encode_arrivals(make_response(spark, None, {"id": "é"}))
    kafka_df = to_kafka(messages_df).selectExpr(
        "binary(key) AS key",
        "binary(value) AS value",
        "headers",
        "timestamp_millis(1500) AS timestamp",
        "42L AS offset",
    )
    expected_fields = (datetime_from_seconds(1.5), "é", '{"id":"é"}')

    assert from_kafka(kafka_df).collect() == [(7, 2, *expected_fields)]
    no_headers_df = kafka_df.selectExpr(
        "* EXCEPT (headers)", "if(false, headers, NULL) AS headers"
    )
    assert from_kafka(no_headers_df).collect() == [(1500 - 2**62, 42, *expected_fields)]


def test_kafka_options_include_caller_settings():
    topic = KafkaTopic(
        "broker.invalid:9092", "arrivals", "latest", {"kafka.client.id": "test"}
    )
    common_options = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.client.id": "test",
    }

    assert topic.write_options() == common_options | {"topic": "arrivals"}
    assert topic.read_options() == common_options | {
        "subscribe": "arrivals",
        "startingOffsets": "latest",
        "includeHeaders": "true",
        "maxOffsetsPerTrigger": "5000000",
    }
