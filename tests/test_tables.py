"""Tests for stored tables and scratch space, including interrupted writes."""

import shutil
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, lit, raise_error

from factorloom.sources.folders import Folder, ManagedFolder
from factorloom.sources.schemas import DATE, DOUBLE, STRING, schema_of
from factorloom.sources.scratch import (
    IterationScratch,
    materialize,
    materialize_with_metrics,
    scratch_scope,
    get_shared_root,
)
from factorloom.sources.tables import Partitioning, Table, read_or_build
from tests.support import assert_same_rows, column, day, frame, to_sorted_tuples

SCHEMA = schema_of(ticker=STRING, date=DATE, close=DOUBLE)
ROWS = [("A", day(1), 1.0), ("A", day(40), 2.0), ("B", None, 3.0)]


@pytest.fixture
def rows(spark):
    return frame(spark, ROWS, SCHEMA)


@pytest.fixture(params=[None, Partitioning("date")], ids=["flat", "by_month"])
def table(folder, request):
    return Table(folder / "table", SCHEMA, request.param)


def test_create_writes_once_and_reads_back(table, rows):
    assert table.create(rows)
    assert not table.create(rows.limit(1))
    assert to_sorted_tuples(table.read()) == ROWS


def test_empty_table_has_schema_and_accepts_appends(table, rows):
    table.create()
    assert table.read().schema == SCHEMA and table.read().isEmpty()
    table.append(rows)
    table.append(rows.select("close", "date", "ticker"))
    assert_same_rows(table.read(), rows.union(rows))


def test_append_rejects_missing_table_and_schema_mismatch(table, rows):
    with pytest.raises(FileNotFoundError):
        table.append(rows)
    table.create(rows)
    wrong_type_df = rows.withColumn("close", lit(1))
    for invalid_df in (
        rows.drop("close"),
        rows.withColumn("extra", lit(1)),
        wrong_type_df,
    ):
        with pytest.raises(ValueError, match="holds"):
            table.append(invalid_df)
    assert to_sorted_tuples(table.read()) == ROWS


def test_append_ignores_orphaned_files_from_aborted_write(folder, rows, tmp_path):
    table = Table(folder / "table", SCHEMA)
    table.create(rows)
    shutil.copytree(
        next((tmp_path / "table").iterdir()), tmp_path / "table/.draft-abandoned"
    )
    table.append(rows)
    assert table.read().count() == 2 * len(ROWS)


def test_overwrite_can_read_from_target_table(table, rows):
    table.create(rows)
    table.overwrite(table.read().filter("close = 2"))
    assert to_sorted_tuples(table.read()) == [ROWS[1]]


def test_upsert_rewrites_only_affected_partitions(spark, folder, rows):
    table = Table(folder / "table", SCHEMA, Partitioning("date"))
    table.create(rows)
    files_before = set(table.read().inputFiles())
    february_df = frame(spark, [("A", day(40), None), ("C", day(41), 5.0)], SCHEMA)
    table.upsert(february_df, ["ticker", "date"])
    assert column(table.read(), "close") == [1.0, None, 3.0, 5.0]
    assert [
        Path(file).parent.name for file in files_before - set(table.read().inputFiles())
    ] == ["period=2024-02-01"]


def test_reads_by_date_range_and_by_matching_partitions(folder, rows):
    table = Table(folder / "table", SCHEMA, Partitioning("date"))
    table.create(rows)
    assert column(table.read(day(2), day(40)), "close") == [2.0]
    assert column(table.read_around(rows.filter("close <> 2")), "close") == [1.0, 3.0]


def test_read_after_many_appends_lists_only_commits_for_requested_dates(
    folder, rows, tmp_path, listed
):
    def reopen_table() -> Table:
        listed.clear()
        return Table(folder / "table", SCHEMA, Partitioning("date"))

    def get_listed_commits() -> list[str]:
        return [Path(path).name[:10] for path in listed if Path(path).name[0].isdigit()]

    def make_batch(condition: str, *extra_days: int):
        extra_rows = [("C", day(n), 0.0) for n in extra_days]
        return rows.filter(condition).union(
            frame(rows.sparkSession, extra_rows, SCHEMA)
        )

    reopen_table().create(make_batch("close = 3", -200, -100))
    reopen_table().append(make_batch("close = 1", -50))
    january_commit = max((tmp_path / "table").iterdir())
    for version in range(2, 1000):
        shutil.copytree(
            january_commit,
            january_commit.with_name(f"{version:010d}{january_commit.name[10:]}"),
        )
    reopen_table().append(make_batch("close = 2", 100))
    assert get_listed_commits() == []

    assert to_sorted_tuples(reopen_table().read(day(32), day(60))) == [ROWS[1]]
    assert get_listed_commits() == ["0000001000"]
    assert (
        to_sorted_tuples(reopen_table().read_around(rows.filter("close > 1")))
        == ROWS[1:]
    )
    assert get_listed_commits() == ["0000001000", "0000000000"]


def test_single_partition_commits_are_resolved_by_name_without_listing(
    folder, rows, listed
):
    writer = Table(folder / "table", SCHEMA, Partitioning("date"))
    writer.create(rows.filter("close <> 2"))
    writer.append(rows.filter("close = 2"))
    writer.append(rows.filter("close = 3"))
    writer.replace_partitions(rows.filter("close = 3"))
    listed.clear()
    assert (
        to_sorted_tuples(Table(writer.folder, SCHEMA, writer.partitioning).read())
        == ROWS
    )
    assert listed == [writer.folder.path]


def test_commit_without_partition_range_in_name_is_not_pruned(folder, rows, tmp_path):
    Table(folder / "table", SCHEMA, Partitioning("date")).create(rows)
    (commit_dir,) = (tmp_path / "table").iterdir()
    assert commit_dir.name == "0000000000-all_2024-01-01_2024-02-01_undated"
    shutil.copytree(commit_dir, tmp_path / "older/0000000000-all")
    assert to_sorted_tuples(
        Table(folder / "older", SCHEMA, Partitioning("date")).read(day(2))
    ) == [ROWS[1]]


def test_append_counts_rows_without_extra_spark_job(spark, folder, rows):
    table = Table(folder / "table", SCHEMA)
    table.create()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "append")
    appended = table.append(rows)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("append")) == 1
    assert appended.count == 3 and to_sorted_tuples(appended.rows) == ROWS


def test_empty_append_creates_no_commit(table, rows):
    table.create(rows)
    appended = table.append(rows.repartition(2).filter("rand() > 1"))
    assert (
        appended.count == 0
        and appended.rows.isEmpty()
        and len(table.folder.names()) == 1
    )


def test_materialize_collects_metrics_even_for_empty_input(rows):
    aggregates = count("*"), F.max("date"), collect_set("ticker")
    assert materialize_with_metrics(
        rows.filter("ticker = 'A'").distinct(), *aggregates
    )[1] == [2, day(40), ["A"]]
    assert materialize_with_metrics(
        rows.exceptAll(rows).join(rows, rows.columns), *aggregates
    )[1] == [0, None, []]


def test_failed_write_leaves_table_unchanged(table, rows):
    failing_df = rows.repartition(2).withColumn(
        "close", raise_error("stop").cast("double")
    )
    with pytest.raises(Exception, match="stop"):
        table.create(failing_df)
    assert not table.exists()
    table.create(rows)
    with pytest.raises(Exception, match="stop"):
        table.overwrite(failing_df)
    assert to_sorted_tuples(table.read()) == ROWS


@pytest.mark.parametrize(
    "change", [Table.overwrite, Table.replace_partitions, Table.append]
)
@pytest.mark.parametrize("stage", ["__init__", "rename", "discard"])
def test_write_is_atomic_when_interrupted_at_any_stage(
    table, rows, monkeypatch, change, stage
):
    def raise_interrupt(*args):
        raise KeyboardInterrupt

    table.create(rows.limit(1))
    table.overwrite(rows)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ManagedFolder, stage, raise_interrupt)
        change(table, rows if change is Table.append else rows.union(rows))
    reader = Table(table.folder, SCHEMA, table.partitioning)
    assert Counter(to_sorted_tuples(reader.read())) == Counter(
        ROWS * (2 if stage == "discard" else 1)
    )


def test_read_snapshot_remains_valid_after_overwrite(table, rows):
    table.create(rows)
    snapshot_df = table.read()
    table.overwrite(rows.limit(0))
    assert to_sorted_tuples(snapshot_df) == ROWS and table.read().isEmpty()


def test_writer_removes_only_its_own_superseded_files(table, rows):
    Table(table.folder, SCHEMA, table.partitioning).create(rows)
    table.overwrite(rows.limit(0))
    for _ in range(4):
        table.replace_partitions(rows.limit(1))
    superseded = [commit.name.partition("_")[0] for commit in table.superseded()]
    assert superseded == ["0000000000-all", "0000000004-replace"]
    assert to_sorted_tuples(table.read()) == ROWS[:1]


def test_read_or_build_reuses_existing_table(folder, rows):
    read_or_build(folder / "table", lambda: rows)
    assert to_sorted_tuples(read_or_build(folder / "table", pytest.fail)) == ROWS


def test_folder_move_fails_if_destination_exists(folder, tmp_path):
    for name in "ab":
        (tmp_path / name).mkdir()
    with pytest.raises(FileExistsError):
        (folder / "a").move_to(folder / "b")


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark, rows):
    unscoped_file = materialize(rows).inputFiles()[0]
    with scratch_scope(spark):
        scoped_file = materialize(rows).inputFiles()[0]
    assert spark.conf.get("spark.checkpoint.dir") in scoped_file
    assert (
        Folder(spark, unscoped_file).exists()
        and not Folder(spark, scoped_file).exists()
    )


def test_iteration_deletes_scratch_tables_of_previous_iteration(spark, rows):
    scratch, files = IterationScratch(spark), []
    for _ in range(3):
        with scratch.next():
            rows = materialize(rows)
        files.append(rows.inputFiles()[0])
    assert [Folder(spark, file).exists() for file in files] == [False, False, True]


def test_scratch_root_requires_shared_warehouse_without_checkpoint_dir():
    def make_stub_session(master: str, warehouse_dir: str) -> SimpleNamespace:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf={"spark.sql.warehouse.dir": warehouse_dir}, sparkContext=context
        )

    assert (
        get_shared_root(make_stub_session("local[2]", "file:/tables"))
        == "file:/tables/_scratch"
    )
    assert (
        get_shared_root(make_stub_session("yarn", "hdfs:/tables"))
        == "hdfs:/tables/_scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(make_stub_session("yarn", "file:/tables"))
