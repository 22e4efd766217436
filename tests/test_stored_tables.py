"""Tests for atomic writes to versioned tables, file helpers and scratch folders."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from gatecast.functions.ranges import TimeRange
from gatecast.sources import files, versioned, workspace
from gatecast.sources.versioned import DailyTable
from tests.rows import at_hour, collect_sorted

SCHEMA = "ts_h timestamp, label string"


@pytest.fixture
def labelled(spark):
    return lambda label, *hours: spark.createDataFrame(
        [(at_hour(h), label) for h in hours], SCHEMA
    )


@pytest.fixture
def table(spark, tmp_path, labelled):
    table = DailyTable(spark, str(tmp_path), SCHEMA)
    table.append(labelled("old", 1, 6, 12, 30, 54, 60, 80))
    return table


def hours_with_label(table, label):
    return [
        hour for hour, row_label in collect_sorted(table.read()) if row_label == label
    ]


def test_new_table_is_empty_with_declared_schema(spark, tmp_path):
    df = DailyTable(spark, str(tmp_path), SCHEMA).read()
    assert (df.count(), df.dtypes) == (0, [("ts_h", "timestamp"), ("label", "string")])


def test_replace_range_clears_partitions_without_new_rows(table, labelled):
    for _ in range(2):
        table.replace_range(TimeRange(at_hour(6), at_hour(54)), labelled("new", 6, 7))
    assert (hours_with_label(table, "old"), hours_with_label(table, "new")) == (
        [1, 60, 80],
        [6, 7],
    )


def test_replace_exclusive_range_preserves_boundary_rows(table, labelled):
    for _ in range(2):
        table.replace_range(
            TimeRange(at_hour(6), at_hour(54)).interior(), labelled("new", 6, 7)
        )
    assert (hours_with_label(table, "old"), hours_with_label(table, "new")) == (
        [1, 6, 54, 60, 80],
        [6, 6, 7],
    )


@pytest.mark.parametrize("start, end", [(12, 1), (60, 1)])
def test_replace_reversed_range_deletes_no_rows(table, labelled, start, end):
    table.replace_range(TimeRange(at_hour(start), at_hour(end)), labelled("new"))
    assert table.read().count() == 7


def test_failed_replace_leaves_table_unchanged(table, labelled):
    original_rows = collect_sorted(table.read())
    label = F.when(
        F.col("ts_h") > at_hour(24), F.raise_error("made-up failure")
    ).otherwise("new")
    failing_df = labelled("", 1, 30).withColumn("label", label)
    with pytest.raises(Exception, match="made-up failure"):
        table.replace_range(TimeRange(at_hour(0), at_hour(99)), failing_df)
    assert collect_sorted(table.read()) == original_rows


def test_append_enforces_table_schema(table, labelled):
    table.append(labelled("", 2).withColumns({"label": F.lit(7), "surplus": F.lit(1)}))
    assert hours_with_label(table, "7") == [2]
    with pytest.raises(AnalysisException):
        table.append(labelled("", 3).drop("label"))


def test_reads_are_snapshot_isolated(table, labelled):
    snapshot_df = table.read()
    table.replace_range(TimeRange(at_hour(0), at_hour(99)), labelled("new"))
    assert (snapshot_df.count(), table.read().count()) == (7, 0)


def test_table_reads_commits_from_other_writers(spark, table, labelled):
    for hour in (2, 3):
        DailyTable(spark, table.path, SCHEMA).append(labelled("new", hour))
    assert hours_with_label(table, "new") == [2, 3]


def test_append_skips_already_committed_batches(table, labelled):
    for batch_id in (0, 0, 1, 0):
        table.append(labelled("new", batch_id), batch_id)
    assert hours_with_label(table, "new") == [0, 1]


def test_repeated_appends_trigger_partition_compaction(table, labelled, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_FOLDERS", 2)
    for hour in (2, 3):
        table.append(labelled("new", hour))
    first_day_df = table.read(["2024-03-25"])
    assert (first_day_df.count(), len(first_day_df.inputFiles())) == (5, 1)


def test_expire_removes_only_superseded_folders_from_current_run(
    spark, table, labelled
):
    run_table = DailyTable(spark, table.path, SCHEMA)
    for label in ("first", "second", "third"):
        run_table.replace_range(
            TimeRange(at_hour(24), at_hour(47)), labelled(label, 30)
        )
    assert [Path(folder).name for folder in run_table.superseded_folders()] == [
        "part=2024-03-26"
    ] * 3
    run_table.expire(retained_versions=1)
    remaining_df = spark.read.parquet(*run_table.superseded_folders())
    assert collect_sorted(remaining_df) == [(30, "old"), (30, "second")]
    run_table.expire(retained_versions=0)
    assert collect_sorted(spark.read.parquet(*run_table.superseded_folders())) == [
        (30, "old")
    ]
    assert (hours_with_label(table, "third"), table.count()) == ([30], 7)


def test_count_does_not_reread_files(spark, table, labelled):
    assert table.count() == 7
    for file in table.read().inputFiles():
        # Deliberately corrupt the file so that reading it again would fail.
        Path(file.removeprefix("file://")).write_text("damaged")
    table.append(labelled("new", 2, 200))
    assert DailyTable(spark, table.path, SCHEMA).count() == 9


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    files.create_text(spark, f"{tmp_path}/note", "first")
    with pytest.raises(FileExistsError):
        files.create_text(spark, f"{tmp_path}/note", "second")
    assert files.read_text(spark, f"{tmp_path}/note") == "first"
    assert files.list_names(spark, str(tmp_path)) == ["note"]


def test_remove_owned_folder_rejects_unowned_path(spark, tmp_path):
    (tmp_path / "kept").mkdir()
    with pytest.raises(ValueError, match="did not make"):
        files.remove_owned_folder(
            spark, f"{tmp_path}/{files.new_owned_folder_name()}/../kept"
        )
    assert files.list_names(spark, str(tmp_path)) == ["kept"]


def make_fake_session(master, **conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_folder_is_under_configured_checkpoint_dir():
    session = make_fake_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"})
    assert workspace.new_scratch_folder(session, "job").startswith(
        "hdfs:///shared/gatecast/job-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_scratch_folder(make_fake_session(master), "job")
