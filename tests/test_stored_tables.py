"""Check that published and dated tables stay consistent when jobs are retried or interrupted."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import Stopped, assert_rows, day, make_df
from wordtide.sources.dated_table import PERIODS, DatedTable
from wordtide.sources.tables import publish_version, read_published

COUNT_SCHEMA = "day date, term string, n bigint"


def make_counts_df(spark, *rows):
    return make_df(
        spark,
        COUNT_SCHEMA,
        [(day(day_offset), term, n) for day_offset, term, n in rows],
    )


def make_sum_table(spark, folder, period="day"):
    return DatedTable(spark, str(folder), COUNT_SCHEMA, ["day", "term"], "sum", period)


def count_rows_per_file(folder):
    """Return the row count of each Parquet part file under a folder, keyed by path."""
    return {
        path: pq.read_metadata(path).num_rows for path in folder.rglob("part-*.parquet")
    }


def test_readers_see_previous_version_until_publish_completes(
    spark, tmp_path, stop_before
):
    folder = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_published(spark, folder, "id bigint")
    publish_version(spark.range(2), folder)
    stop_before("_PUBLISHED")
    with pytest.raises(Stopped):
        publish_version(spark.range(5), folder)
    assert read_published(spark, folder, "id bigint").count() == 2
    publish_version(spark.range(3), folder)
    assert read_published(spark, folder, "id bigint").count() == 3


@pytest.mark.parametrize("period", [*PERIODS, None])
def test_late_row_is_appended_without_rewriting_files(spark, tmp_path, period):
    table = make_sum_table(spark, tmp_path, period)
    history = [
        (day_offset, f"term{i}", 1) for day_offset in (0, 40, 41) for i in range(100)
    ]
    table.apply(0, make_counts_df(spark, *history))
    row_counts_before = count_rows_per_file(tmp_path)

    table.apply(1, make_counts_df(spark, (0, "term0", 10)))

    assert row_counts_before.items() < count_rows_per_file(tmp_path).items()
    assert (
        sum(row_counts_before.values()),
        sum(count_rows_per_file(tmp_path).values()),
    ) == (300, 301)
    expected_df = make_counts_df(spark, (0, "term0", 11), *history[1:])
    assert_rows(DatedTable.open(spark, str(tmp_path)).read(), expected_df)


def test_apply_is_atomic_and_idempotent(spark, tmp_path, stop_before):
    table = make_sum_table(spark, tmp_path)
    updates_df = make_counts_df(spark, (0, "a", 10), (1, "a", 5))
    table.apply(0, make_counts_df(spark, (0, "a", 1)))
    snapshot_df = table.read()
    stop_before("1.json")
    with pytest.raises(Stopped):
        table.apply(1, updates_df)
    assert_rows(table.read(), [(day(0), "a", 1)])
    assert table.unused_folders() == []

    for _ in range(2):
        table.apply(1, updates_df)
    assert_rows(table.read(), [(day(0), "a", 11), (day(1), "a", 5)])
    assert_rows(snapshot_df, [(day(0), "a", 1)])
    assert table.next_change() == 2


def test_compaction_limits_active_files_and_reports_unused_folders(spark, tmp_path):
    table = make_sum_table(spark, tmp_path)
    for change_id in range(12):
        table.apply(change_id, make_counts_df(spark, (0, f"term{change_id % 10}", 1)))
    assert_rows(table.read(), [(day(0), f"term{i}", 1 + (i < 2)) for i in range(10)])
    assert_rows(table.changed_by(11).select("term"), [("term1",)])
    active_files = table.read().inputFiles()
    unused_folders = table.unused_folders()
    assert len(active_files) <= 3 and len(active_files) + len(unused_folders) == 12
    assert not any(
        folder.split("_parts")[1] in file
        for folder in unused_folders
        for file in active_files
    )


def test_truncated_commit_marker_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "_commits").mkdir()
    # Simulate a partially written commit marker.
    (tmp_path / "_commits" / "000000000000.json").write_text('{"folder": "_par')
    table = make_sum_table(spark, tmp_path)
    assert table.next_change() == 0
    table.apply(0, make_counts_df(spark, (0, "a", 1)))
    assert_rows(table.read(), [(day(0), "a", 1)])


@pytest.mark.parametrize("period", ["day", "month"])
def test_apply_upserts_and_deletes_by_key(spark, tmp_path, period):
    table = DatedTable(spark, str(tmp_path), COUNT_SCHEMA, ["day"], period=period)
    unchanged_rows = [(day_offset, "old", 1) for day_offset in range(3, 20)]
    changes = [
        [(0, "old", 1), (1, "old", 2), *unchanged_rows],
        [(0, "gone", 0), (1, None, 3)],
        [],
    ]
    changes += [[(2, "new", 4)], [(40, "gone", 0)]]
    for change_id, rows in enumerate(changes):
        table.apply(
            change_id, make_counts_df(spark, *rows), deleted=F.col("term") == "gone"
        )
    assert_rows(
        table.read(),
        make_counts_df(spark, (1, None, 3), (2, "new", 4), *unchanged_rows),
    )


def test_table_rejects_mismatched_settings(spark, tmp_path):
    make_sum_table(spark, tmp_path).apply(0, make_counts_df(spark, (0, "a", 1)))
    with pytest.raises(ValueError, match="other settings"):
        make_sum_table(spark, tmp_path, "month").read()


def test_table_rejects_existing_parquet_without_commit_log(spark, tmp_path):
    make_counts_df(spark, (0, "a", 1)).write.mode("append").partitionBy("day").parquet(
        str(tmp_path)
    )
    with pytest.raises(FileExistsError, match="no commit lists"):
        make_sum_table(spark, tmp_path).apply(0, make_counts_df(spark, (0, "a", 1)))
