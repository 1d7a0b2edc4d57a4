"""Tests comparing the distributed operators with simple single-node reference implementations."""

import json
import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from railhouse.functions.times import DAY
from railhouse.operators.joins import skew_join
from railhouse.operators.json_rows import explode_json_objects, with_json_object
from railhouse.operators.numbering import RowOrder, rank_descending
from railhouse.operators.rows import latest_per_key, report_frame, split_hot_keys
from railhouse.operators.sequences import (
    with_previous_value,
    with_previous_event,
    with_session_start,
)
from tests.support import assert_same_rows, get_physical_plan


@pytest.mark.parametrize("partitions", [1, 7])
def test_ids_follow_code_point_order_under_any_partitioning(spark, partitions):
    rng = random.Random(1)
    names = {"".join(rng.choices("aZ é￮🚆", k=5)) for _ in range(3000)} | {""}
    df = report_frame(spark, [(name,) for name in names], "name string").repartition(
        partitions
    )

    expected = [(name, row_id) for row_id, name in enumerate(sorted(names), start=1)]
    assert_same_rows(RowOrder(df, "name").with_ids("id"), expected)


def test_with_ids_reserves_id_range_of_requested_size_per_row(spark):
    rng = random.Random(2)
    keys = sorted({rng.randint(-(2**62), 2**62) for _ in range(500)} | set(range(500)))
    sizes = [rng.randint(0, 3) for _ in keys]
    df = report_frame(spark, zip(keys, sizes), "key bigint, size int").repartition(5)

    numbered_df = RowOrder(df, "key").with_ids("id", first=F.col("size")).drop("id")
    assert_same_rows(numbered_df, zip(keys, sizes, accumulate(sizes, initial=1)))


def test_with_ids_handles_empty_input(spark):
    assert (
        RowOrder(report_frame(spark, [], "name string"), "name")
        .with_ids("id")
        .isEmpty()
    )


def test_rank_keeps_ties_leaves_gaps_and_sorts_nulls_last(spark):
    rng = random.Random(3)
    values = [None, 0, 1, -1, 2**63 - 1, 2**63 - 2, -(2**63), *range(10**9, 10**9 + 20)]
    values += [rng.randint(-(10**6), 10**6) for _ in range(200)]
    rows = [(rng.choice([1, 2, None]), rng.choice(values)) for _ in range(900)]

    def get_expected_rank(group, value):
        group_values = [v for g, v in rows if g == group and v is not None]
        return 1 + sum(value is None or other > value for other in group_values)

    ranked_df = rank_descending(
        report_frame(spark, rows, "g int, v bigint"), "g", "v", "rank"
    )
    assert_same_rows(ranked_df, [(*row, get_expected_rank(*row)) for row in rows])
    assert "SinglePartition" not in get_physical_plan(ranked_df)


@pytest.fixture
def scaled_down(spark):
    """Return a session with auto-broadcast disabled and a 4 KB skewed partition threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    return session


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(scaled_down):
    df = scaled_down.range(20_000).selectExpr(
        "if(id < 50, id, -1) AS k", "hash(id) AS v"
    )
    max_df = df.groupBy("k").agg(F.max("v").alias("highest"))

    def count_below_max(joined_df):
        return joined_df.groupBy("k").agg(F.expr("count_if(v < highest)"))

    result_df = count_below_max(skew_join(df, max_df, "k"))
    assert_same_rows(result_df, count_below_max(df.join(max_df, "k")))
    assert "skew=true" in get_physical_plan(result_df)


def test_latest_per_key_returns_whole_row_and_treats_null_as_oldest(spark):
    rows = [("kept", 1, None), (None, 2, 5), ("old", 2, 4), ("undated", 2, None)]
    latest_df = latest_per_key(
        report_frame(spark, rows, "note string, k int, t int"), ["k"], ["t"]
    )
    assert_same_rows(latest_df, rows[:2])


def test_sessions_merge_intervals_within_inclusive_max_gap(spark):
    spans = [
        ("a", 0, 100),
        ("a", 5, 6),
        ("a", 110, 110),
        ("a", 121, 130),
        ("b", 105, 106),
    ]
    df = report_frame(spark, spans, "k string, first bigint, last bigint")

    sessions_df = with_session_start(df, ["k"], "first", "last", max_gap=10)
    assert_same_rows(
        sessions_df, [(*span, s) for span, s in zip(spans, [0, 0, 0, 121, 105])]
    )


def test_previous_event_crosses_midnight_and_respects_lookback(spark):
    times = [-1, 0, DAY - 100, DAY, DAY + 101, 2 * DAY - 1, 2 * DAY + 99, 2 * DAY + 100]
    df = report_frame(
        spark, [("a", time) for time in times] + [("b", 1)], "k string, t bigint"
    )

    result_df = with_previous_event(df, ["k"], "t", reach=100).selectExpr(
        "t", "previous.t"
    )
    previous_times = [None, -1, None, DAY - 100, None, None, 2 * DAY - 1, 2 * DAY + 99]
    assert_same_rows(result_df, [*zip(times, previous_times), (1, None)])


def test_previous_value_matches_lag_across_blocks_periods_and_duplicates(spark):
    rng = random.Random(4)
    rows = [(1, 2019, 5, 77)] * 20_001
    for row_id in rng.sample(range(-(2**22), 2**22, 2), 300):
        value = rng.choice([None, row_id % 1000])
        row = (rng.randint(1, 2), rng.randint(2018, 2020), row_id, value)
        rows += [row] * rng.choice([1, 1, 3])
    expected = []
    for _, group_rows in groupby(
        sorted(rows, key=lambda row: row[:3]), key=lambda row: row[0]
    ):
        previous = None
        for row in group_rows:
            expected.append((*row, previous))
            previous = row[3]

    df = report_frame(spark, rows, "k int, year int, id bigint, v bigint")
    assert_same_rows(
        with_previous_value(df, "k", "year", "id", "v", "before"), expected
    )


# Synthetic test data: inputs that are not exactly one valid JSON object.
INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "12",
    '""',
    "[]",
    '[{"a": 1}]',
    '{"a": "cut',
    '{"a": 1, "b": {"c":}}',
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": 1,}',
    '{"a": "raw\nbreak"}',
    '{"a": 1} trailing',
    '{"a": 1}]',
    '{"a": 1}{"a": 2}',
    '{"a": 1},{"a": 2}',
    '{"a": 1},{"a": 2}]',
]


def test_parses_only_single_well_formed_json_object(spark):
    valid_cases = {
        "{}": None,
        ' {"a": "\\u00e9", "z": 1}\n': "é",
        '{"A": 1}': None,
        '{"a": null}': None,
        '{"a": -12}': "-12",
        '{"a": true}': "true",
        '{"a": {"b": [1]}}': '{"b":[1]}',
    }
    df = report_frame(
        spark,
        [(text,) for text in [*valid_cases, *INVALID_JSON_OBJECTS]],
        "text string",
    )

    parsed_df = with_json_object(df, "text", ["a"], "found")
    expected = [(text, True, a) for text, a in valid_cases.items()]
    expected += [(text, False, None) for text in INVALID_JSON_OBJECTS]
    assert_same_rows(
        parsed_df.selectExpr("text", "found IS NOT NULL", "found.a"), expected
    )


def test_json_is_parsed_once_when_filtering_on_multiple_fields(spark):
    df = spark.range(3).selectExpr("to_json(struct(id AS a, id AS b)) AS text")
    parsed_df = with_json_object(df, "text", ["a", "b"], "found")
    filtered_df = parsed_df.select("found.*").filter("a <> '1' AND b IS NOT NULL")
    assert get_physical_plan(filtered_df).count("from_json") == 1


def test_explodes_only_object_elements_of_well_formed_json_arrays(spark):
    nested = {"n": None, "x": [1.5, {"é": 1}]}
    elements = [{"a": '"{'}, None, 3, '{"a": 2}', [{"a": 3}], {}, nested]
    # Synthetic test data: only the first two bodies are valid arrays containing objects.
    bodies = [json.dumps(elements), json.dumps(elements, indent=2)]
    bodies += ["[]", '["\\u007b}"]', '{"a": 1}', "[{}] x", "[{}],[{}]", "[{}, {"]
    bodies += ["<html>", "", None]
    df = report_frame(spark, enumerate(bodies), "poll int, body string")

    actual = explode_json_objects(df, "body", "position", "element").collect()
    assert [
        (poll, position, json.loads(text)) for poll, position, text in sorted(actual)
    ] == [
        (poll, position, elements[position - 1])
        for poll in (0, 1)
        for position in (1, 6, 7)
    ]


def test_split_hot_keys_isolates_most_frequent_keys_without_losing_rows(spark):
    keys = [None] * 5 + ["a"] * 4 + ["b"] * 3 + ["c"] * 3 + ["d"]
    df = report_frame(spark, zip(keys), "key string").repartition(3)

    def get_hot_keys(**limits) -> set:
        normal_rows, hot_rows = (
            part.collect() for part in split_hot_keys(df, ["key"], **limits)
        )
        assert_same_rows(normal_rows + hot_rows, zip(keys))
        assert not set(normal_rows) & set(hot_rows)
        return {row.key for row in hot_rows}

    assert get_hot_keys() == set()
    assert get_hot_keys(min_rows=4) == {None, "a"}
    assert get_hot_keys(min_rows=1, max_keys=3) in ({None, "a", "b"}, {None, "a", "c"})
