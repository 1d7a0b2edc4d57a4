"""Tests for incremental loads and the versioned table used as the merge target."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from railhouse.jobs.incremental import (
    append_new_rows,
    create_merge_target,
    merge_changed_rows,
    read_merged,
)
from railhouse.operators.rows import report_frame
from railhouse.sources.filesystem import Journal
from railhouse.sources.versioned import BatchId, MergeRule, VersionedTable
from tests.support import assert_same_rows

FACTS_SCHEMA = "entry_exit_id bigint, total bigint"
CHANGES_SCHEMA = f"{FACTS_SCHEMA}, updated_at timestamp_ntz"
BEFORE, MARK, AFTER = (datetime(2026, 5, day) for day in (29, 30, 31))


def test_append_inserts_latest_version_of_each_new_id_once(spark, tmp_path):
    target = str(tmp_path / "facts")
    report_frame(spark, [(5, 50), (5, 50)], FACTS_SCHEMA).write.parquet(target)
    original_files = set(spark.read.parquet(target).inputFiles())
    versions = [
        (4, 1, AFTER),
        (5, 1, AFTER),
        (6, 1, None),
        (6, 60, MARK),
        (7, 70, None),
    ]
    changes_df = report_frame(spark, versions * 2, CHANGES_SCHEMA)

    for _ in range(2):
        assert append_new_rows(changes_df, target, version_column="updated_at") == 7
        assert_same_rows(
            spark.read.parquet(target), [(5, 50), (5, 50), (6, 60), (7, 70)]
        )
    assert original_files < set(spark.read.parquet(target).inputFiles())


def test_append_recovers_from_partial_commit(spark, tmp_path):
    target = str(tmp_path / "facts")
    source_df = report_frame(
        spark, [(row_id, 0) for row_id in range(-1, 5)], FACTS_SCHEMA
    )
    assert append_new_rows(source_df.filter("entry_exit_id < 1"), target) == 0
    Journal(spark, f"{target}/_journal").add({"mark": 0, "finished": False})
    source_df.filter("entry_exit_id = 4").write.mode("append").parquet(target)

    assert append_new_rows(source_df, target) == 4
    assert_same_rows(spark.read.parquet(target), source_df)


def test_merge_upserts_whole_rows_and_is_idempotent(spark, tmp_path):
    target = str(tmp_path)
    create_merge_target(
        report_frame(spark, [(1, 10), (1, 10), (2, 20), (3, 30)], FACTS_SCHEMA), target
    )
    ignored = [(1, 0, BEFORE), (1, 0, None), (3, 0, MARK)]
    upserted = [(2, 21, MARK), (3, None, AFTER), (4, 40, MARK)]
    changes_df = report_frame(spark, ignored + upserted * 2, CHANGES_SCHEMA)

    for watermark in (MARK, MARK, str(AFTER)):
        assert merge_changed_rows(changes_df, target, watermark) == str(AFTER)
        assert_same_rows(read_merged(spark, target), [(1, 10, None), *upserted])


def test_merge_interrupted_before_commit_leaves_table_unchanged(
    spark, tmp_path, monkeypatch
):
    target = str(tmp_path)
    changes_df = report_frame(spark, [(1, 11, AFTER)], CHANGES_SCHEMA)
    create_merge_target(report_frame(spark, [(1, 10)], FACTS_SCHEMA), target)

    def interrupt_commit(journal, entry):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Journal, "add", interrupt_commit)
        merge_changed_rows(changes_df, target, MARK)
    assert read_merged(spark, target).collect() == [(1, 10, None)]

    merge_changed_rows(changes_df, target, MARK)
    assert read_merged(spark, target).collect() == [(1, 11, AFTER)]


def test_merge_ignores_older_rows_and_overwrites_on_timestamp_tie(spark, tmp_path):
    for total, updated_at, expected in [
        (5, AFTER, 5),
        (4, MARK, 5),
        (3, BEFORE, 5),
        (2, AFTER, 2),
    ]:
        merge_changed_rows(
            report_frame(spark, [(1, total, updated_at)], CHANGES_SCHEMA),
            str(tmp_path),
            BEFORE,
        )
        assert read_merged(spark, str(tmp_path)).collect() == [(1, expected, AFTER)]
    with pytest.raises(ValueError, match="merged by"):
        merge_changed_rows(
            report_frame(spark, [], CHANGES_SCHEMA),
            str(tmp_path),
            MARK,
            merge_key="total",
        )


def test_merge_bytes_written_are_independent_of_table_size(spark, tmp_path):
    def get_parquet_bytes(folder):
        return sum(file.stat().st_size for file in folder.rglob("*.parquet"))

    changes_df = report_frame(
        spark, [(n * 30, 0, AFTER) for n in range(60)], CHANGES_SCHEMA
    )
    bytes_added = []
    for row_count in (2_000, 200_000):
        target = tmp_path / str(row_count)
        facts_df = spark.range(row_count).selectExpr(
            "id AS entry_exit_id", "xxhash64(id) AS total"
        )
        create_merge_target(facts_df, str(target))
        initial_bytes = get_parquet_bytes(target)
        merge_changed_rows(changes_df, str(target), MARK)
        bytes_added.append(get_parquet_bytes(target) - initial_bytes)
    assert bytes_added[0] == bytes_added[1]

    for _ in range(9):
        merge_changed_rows(changes_df, str(target), MARK)
    assert get_parquet_bytes(target) < 1.02 * initial_bytes
    counts_df = read_merged(spark, str(target)).selectExpr(
        "count(*)", "count_if(total = 0)"
    )
    assert counts_df.first() == (200_000, 60)


class VersionedSumTable:
    """A versioned table that merges rows by summing the amount for each key."""

    RULE = MergeRule(
        ["key"], lambda df: df.groupBy("key").agg(F.sum("amount").alias("amount"))
    )

    def __init__(self, spark, folder):
        self.spark = spark
        self.table = VersionedTable(spark, str(folder), self.RULE).create(
            self.frame([]).schema
        )

    def frame(self, rows):
        return report_frame(self.spark, rows, "key int, amount bigint")

    def add(self, *rows, batch=None):
        self.table.merge(self.frame(rows), batch)


def test_merge_preserves_existing_files_and_groups_null_keys(spark, tmp_path):
    sum_table = VersionedSumTable(spark, tmp_path)
    sum_table.add((1, 10), (2, 20), (None, 30))
    original_files = set(sum_table.table.read().inputFiles())

    sum_table.add((2, 1), (None, 1))
    assert original_files < set(sum_table.table.read().inputFiles())
    assert_same_rows(
        VersionedSumTable(spark, tmp_path).table.read(), [(1, 10), (2, 21), (None, 31)]
    )


def test_merge_skips_replayed_batch_but_applies_batch_from_new_stream(spark, tmp_path):
    for batch in (BatchId("first", 0), BatchId("first", 0), BatchId("second", 0)):
        VersionedSumTable(spark, tmp_path).add((1, 10), batch=batch)
    assert VersionedSumTable(spark, tmp_path).table.read().collect() == [(1, 20)]


def test_writer_compacts_and_deletes_only_its_own_superseded_layers(spark, tmp_path):
    VersionedSumTable(spark, tmp_path).add((1, 1))
    (preexisting_layer,) = tmp_path.glob("layer_*")
    sum_table = VersionedSumTable(spark, tmp_path)
    for _ in range(7):
        reader = VersionedSumTable(spark, tmp_path).table
        sum_table.add((1, 1))
    assert len(sum_table.table.read().inputFiles()) == 1
    assert reader.read().collect() == [(1, 7)]

    sum_table.add((1, 1))
    assert len(list(tmp_path.glob("layer_*"))) == 3
    assert sum_table.table.unreferenced() == [str(preexisting_layer)]
    assert sum_table.table.read().collect() == [(1, 9)]


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first = VersionedSumTable(spark, tmp_path)
    second = VersionedSumTable(spark, tmp_path)
    first.add((1, 1))
    with pytest.raises(FileExistsError):
        second.add((2, 2))


def test_journal_prunes_old_entries_and_still_rejects_stale_writers(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    early_writer = Journal(spark, str(tmp_path))
    for number in range(30):
        journal.add({"number": number})
        if number == 3:
            late_writer = Journal(spark, str(tmp_path))

    assert len(list(tmp_path.glob("*.json"))) == 11
    assert Journal(spark, str(tmp_path)).latest == {"number": 29}
    for stale_writer in (early_writer, late_writer):
        with pytest.raises(FileExistsError):
            stale_writer.add({})
