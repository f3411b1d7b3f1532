"""Tests for the output and idempotency of the warehouse ingestion jobs."""

import os
import shutil
from collections import Counter
from datetime import UTC, date, datetime, time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from factorloom.nightly import ingest_and_backtest
from factorloom.operators.prices import stack_prices
from factorloom.sources.folders import Folder
from factorloom.sources.schemas import ASSET_RECORDS, BAR_FEED, BAR_KEY, BARS
from factorloom.strategies import reversal
from factorloom.warehouse.ingest import (
    BarIngest,
    backfill,
    ingest_bars,
    ingest_batch,
    ingest_new_files,
    stage_request,
)
from factorloom.warehouse.landing import RawArchive, validate_and_quarantine
from factorloom.warehouse.ledger import FileLedger
from factorloom.warehouse.merge import upsert_bars, compact, compact_recent
from factorloom.warehouse.store import Warehouse
from tests.support import (
    assert_same_rows,
    column,
    day,
    frame,
    settings,
    to_sorted_tuples,
)

JANUARY_BATCH = "DAILY_2024-01-01_2024-01-31"


def create_bar_feed_df(spark, *bars: tuple):
    """Create a January batch from (bar_id, symbol, bar day, close, arrival day) tuples."""
    rows = [
        {
            "bar_id": bar_id,
            "symbol": symbol,
            "timestamp": bar_day and datetime.combine(day(bar_day), time(5), UTC),
            "close": close,
            "frequency": "daily",
            "start_date": day(1),
            "end_date": day(31),
            "received_at": datetime.combine(day(arrival_day), time(), UTC),
        }
        for bar_id, symbol, bar_day, close, arrival_day in bars
    ]
    return frame(spark, rows, BAR_FEED)


def create_asset_records_df(spark, **symbols: str):
    defaults = {"asset_class": "us_equity", "status": "active", "snapshot_date": day(1)}
    defaults |= dict.fromkeys(["tradable", "fractionable", "shortable"], True)
    rows = [
        {"id": asset_id, "symbol": symbol, **defaults}
        for asset_id, symbol in symbols.items()
    ]
    return frame(spark, rows, ASSET_RECORDS)


def list_parquet_files(warehouse: Warehouse) -> set[Path]:
    return set(Path(warehouse.folder.path).rglob("*.parquet"))


@pytest.fixture
def warehouse(folder):
    return Warehouse(folder)


@pytest.fixture
def records(spark):
    return create_asset_records_df(spark, one="A", two="A", three="B")


@pytest.fixture
def feed(spark):
    valid_bars = [(5, "A", 2, 1.0, 32), (6, "A", 2, 2.0, 32), (1, "A", 2, 3.0, 33)]
    valid_bars += [(7, "B", 3, 4.0, 32)]
    invalid_bars = [(2, "a", 2, 0.0, 32), (3, None, 2, 0.0, 32)]
    invalid_bars += [(4, "A", None, 0.0, 32), (8, "A", 32, 0.0, 32)]
    return create_bar_feed_df(spark, *valid_bars, *invalid_bars)


def test_universe_is_unchanged_until_refreshed(spark, warehouse, records):
    new_records_df = create_asset_records_df(spark, one="A", two="a", four="C")
    warehouse.universe(records)
    assert column(warehouse.universe(new_records_df), "ticker") == ["A", "A", "B"]

    changes = dict(
        to_sorted_tuples(warehouse.refresh_universe(new_records_df), "id", "change")
    )
    assert changes == {
        "one": "kept",
        "two": "renamed",
        "three": "removed",
        "four": "added",
    }
    assert column(warehouse.universe(records), "ticker") == ["A", "C", "a"]


def test_ingest_keeps_earliest_arrivals_and_is_idempotent(warehouse, feed, records):
    report = ingest_bars(warehouse, feed, records, "daily")
    assert report.inserted == 2 and to_sorted_tuples(report.by_batch) == [
        (JANUARY_BATCH, 2)
    ]
    assert column(warehouse.bars("daily"), "close") == [1.0, 4.0]
    files_before = list_parquet_files(warehouse)
    assert ingest_bars(warehouse, feed, records, "daily").inserted == 0
    assert list_parquet_files(warehouse) == files_before


def test_restarted_ingest_reuses_staged_rows_and_archives_once(
    spark, warehouse, feed, records
):
    ingest = BarIngest(warehouse, "daily")
    request = (records, "daily", day(1), day(31))
    ingest_batch(warehouse, feed, *request, stop_after="stage")
    assert ingest.staged().count() == 4 and not warehouse.core_table("daily").exists()

    changed_feed_df = create_bar_feed_df(spark, (99, "A", 9, 0.0, 32))
    assert (
        ingest_batch(warehouse, changed_feed_df, *request, stop_after="insert").inserted
        == 2
    )
    assert ingest.archived().isEmpty()

    assert ingest_batch(warehouse, feed, *request).inserted == 0
    assert column(warehouse.bars("daily"), "close") == [1.0, 4.0]
    assert to_sorted_tuples(ingest.archived(), "batch", "bar_id") == [
        (JANUARY_BATCH, n) for n in (1, 5, 6, 7)
    ]
    assert ingest.staged().isEmpty()


def test_ingest_merges_late_arriving_rows_for_archived_batch(
    spark, warehouse, feed, records
):
    ingest_bars(warehouse, feed, records, "daily")
    extended_df = feed.union(
        create_bar_feed_df(spark, (20, "A", 2, 9.0, 70), (21, "B", 4, 5.0, 70))
    )
    assert ingest_bars(warehouse, extended_df, records, "daily").inserted == 1
    assert column(warehouse.bars("daily"), "close") == [1.0, 4.0, 5.0]
    archived_df = BarIngest(warehouse, "daily").archived()
    assert column(archived_df, "bar_id", "bar_id") == [1, 5, 6, 7, 20, 21]


def test_rerun_does_not_read_archived_bars(warehouse, feed, records):
    ingest_bars(warehouse, feed, records, "daily")
    for file in Path(warehouse.folder.path, "archive").rglob("*.parquet"):
        file.write_text("deliberately unreadable")
    report = ingest_bars(warehouse, feed, records, "daily")
    assert (report.selected, report.inserted, report.is_empty) == (4, 0, False)


def test_ingest_merges_date_range_across_and_within_batches(
    spark, warehouse, feed, records
):
    february_df = create_bar_feed_df(
        spark, (30, "B", 40, 6.0, 41), (31, "B", 41, 7.0, 42)
    )
    combined_df = feed.union(
        february_df.withColumns({"start_date": lit(day(32)), "end_date": lit(day(60))})
    )
    assert (
        ingest_bars(warehouse, combined_df, records, "daily", day(3), day(40)).inserted
        == 3
    )
    assert column(warehouse.bars("daily"), "date") == [day(32), day(3), day(40)]
    assert to_sorted_tuples(
        ingest_bars(warehouse, combined_df, records, "daily", day(40)).bars, "close"
    ) == [(7.0,)]
    assert (
        ingest_bars(warehouse, combined_df, records, "daily", day(3), day(40)).inserted
        == 0
    )
    assert to_sorted_tuples(
        BarIngest(warehouse, "daily").archived().groupBy("batch").count()
    ) == [
        ("DAILY_FROM_2024-01-03_TO_2024-02-09", 3),
        ("DAILY_FROM_2024-02-09_TO_LAST", 2),
    ]


def test_ingest_batch_merges_only_requested_batch(spark, warehouse, feed, records):
    overlapping_df = create_bar_feed_df(spark, (30, "B", 9, 6.0, 41)).withColumn(
        "end_date", lit(day(10))
    )
    ingest_batch(
        warehouse, feed.union(overlapping_df), records, "daily", day(1), day(31)
    )
    assert column(warehouse.bars("daily"), "close") == [1.0, 4.0]


def test_empty_request_is_reported_and_logged(warehouse, feed, records, caplog):
    report = ingest_bars(warehouse, feed, records, "daily", day(100), day(200))
    assert (
        report.is_empty and report.inserted == 0 and "request is empty" in caplog.text
    )


def test_incremental_ingest_reads_each_file_once(
    spark, folder, warehouse, feed, records
):
    def run_ingest() -> tuple[int, int]:
        report = ingest_new_files(warehouse, folder / "landing", records, "daily")
        return report.selected, report.inserted

    feed.write.parquet((folder / "landing").path)
    assert [run_ingest(), run_ingest()] == [(4, 2), (0, 0)]
    page_df = create_bar_feed_df(spark, (7, "B", 3, 4.0, 32), (21, "B", 4, 5.0, 70))
    page_df.write.mode("append").parquet((folder / "landing").path)
    assert run_ingest() == (2, 1)
    assert column(BarIngest(warehouse, "daily").archived(), "bar_id", "bar_id") == [
        1,
        5,
        6,
        7,
        21,
    ]


@pytest.mark.parametrize("name", ["page[1]", "{a,b} 100%20*?", "2024/02/01/page"])
def test_ingest_handles_special_characters_and_nested_paths(
    folder, warehouse, feed, records, tmp_path, name
):
    file = tmp_path / f"landing/{name}.parquet"
    file.parent.mkdir(parents=True)
    pq.write_table(feed.toArrow(), file)
    reports = [
        ingest_new_files(warehouse, folder / "landing", records, "daily")
        for _ in range(2)
    ]
    assert [(report.selected, report.inserted) for report in reports] == [
        (4, 2),
        (0, 0),
    ]


def test_files_at_different_depths_are_loaded_together(
    folder, warehouse, feed, records, tmp_path
):
    for bar_id, subdir in [(1, "."), (5, "2024/02"), (7, "resent")]:
        (tmp_path / "landing" / subdir).mkdir(parents=True, exist_ok=True)
        table = feed.where(f"bar_id = {bar_id}").toArrow()
        pq.write_table(table, tmp_path / "landing" / subdir / "page.parquet")
    assert (
        ingest_new_files(warehouse, folder / "landing", records, "daily").selected == 3
    )


def test_ingest_supports_partitioned_landing_folder(folder, warehouse, feed, records):
    feed.write.partitionBy("frequency", "end_date").parquet((folder / "landing").path)
    reports = [
        ingest_new_files(warehouse, folder / "landing", records, "daily")
        for _ in range(2)
    ]
    assert [to_sorted_tuples(report.by_batch) for report in reports] == [
        [(JANUARY_BATCH, 2)],
        [],
    ]


def test_ingest_rewrites_only_affected_ledger_month(
    spark, folder, warehouse, records, tmp_path
):
    def run_ingest(run_id: int, month: int) -> int:
        file = tmp_path / f"landing/{run_id}.parquet"
        file.parent.mkdir(exist_ok=True)
        pq.write_table(
            create_bar_feed_df(spark, (run_id, "A", run_id, 1.0, 40)).toArrow(), file
        )
        os.utime(file, 2 * (datetime(2024, month, 1, tzinfo=UTC).timestamp(),))
        assert (
            ingest_new_files(warehouse, folder / "landing", records, "daily").selected
            == 1
        )
        return len(pq.read_table(max(tmp_path.glob("read_files/daily/[0-9]*"))))

    months = [2, 2, 3, 2]
    assert [run_ingest(run_id, month) for run_id, month in enumerate(months, 1)] == [
        1,
        2,
        1,
        3,
    ]


@pytest.fixture
def newly_read(folder, feed, tmp_path):
    """Provide a helper that writes files, records unread ones in the ledger and returns them."""
    ledger = FileLedger(folder / "ledger")
    table = feed.toArrow()

    def write_and_record_files(*names: str, in_order: bool = True) -> list[str]:
        for name in names:
            (tmp_path / "dépôt [1]" / name).parent.mkdir(parents=True, exist_ok=True)
            pq.write_table(table, tmp_path / "dépôt [1]" / name)
        unread = ledger.unread(folder / "dépôt [1]", in_order)
        ledger.record(unread)
        return sorted(
            path.partition("[1]/")[2] for path in unread.files["path"].to_pylist()
        )

    return write_and_record_files


def test_listing_resumes_from_last_two_processed_date_folders(newly_read, listed):
    initial_files = ["2023/05/01/a", "2024/11/30/a", "2024/12/30/a", "2024/12/31/a"]
    assert newly_read(*initial_files) == initial_files
    late = ["2023/05/01/b", "2024/12/29/b"]
    on_time = ["2024/12/30/b", "2024/12/31/b", "2025/01/02/a"]
    listed.clear()
    assert newly_read(*late, *on_time, "_temporary/a", "2024/12/a._COPYING_") == on_time
    listed_dirs = [path.partition("[1]")[2] for path in listed if "[1]" in path]
    assert listed_dirs == ["", "/2024", "/2024/12"]
    assert newly_read() == [] and newly_read(in_order=False) == late


def test_flat_or_new_landing_folder_is_fully_listed(newly_read):
    for name in ["b", "a", "day=2/a", "day=1/a"]:
        assert newly_read(name) == [name]


def test_ledger_tolerates_deletion_of_processed_folders(newly_read, tmp_path):
    newly_read("1/a", "1-resent/a")
    assert newly_read() == []
    for expired_dir in list((tmp_path / "dépôt [1]").iterdir()):
        shutil.rmtree(expired_dir)
    assert newly_read() == [] and newly_read("2/a") == ["2/a"]


def test_ordered_ingest_loads_each_daily_partition_once(
    spark, folder, warehouse, records
):
    landing = folder / "landing"
    for day_number in (1, 2, 3):
        page_df = create_bar_feed_df(
            spark, (day_number, "A", day_number, float(day_number), 40)
        )
        page_df.write.parquet((landing / f"landed_on={day(day_number)}").path)
        report = ingest_new_files(warehouse, landing, records, "daily", in_order=True)
        assert (report.selected, report.inserted) == (1, 1)
    assert column(warehouse.bars("daily"), "close") == [1.0, 2.0, 3.0]


def test_resumed_ingest_loads_files_added_while_stopped(
    spark, folder, warehouse, feed, records
):
    ingest_bars(warehouse, feed, records, "daily", stop_after="stage")
    feed.union(create_bar_feed_df(spark, (21, "B", 4, 5.0, 70))).write.parquet(
        (folder / "landing").path
    )
    report = ingest_new_files(warehouse, folder / "landing", records, "daily")
    assert report.inserted == report.bars.count() == 3
    assert column(warehouse.bars("daily"), "close") == [1.0, 4.0, 5.0]


def test_py4j_calls_and_listings_stay_bounded_as_load_history_grows(
    spark, folder, warehouse, records, tmp_path, monkeypatch, listed
):
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send = client.send_command

    def send_and_count(command: str, *args, **kwargs) -> str:
        calls.append(command.startswith("c"))
        return original_send(command, *args, **kwargs)

    def measure_ingest(day_number: int) -> tuple[int, int]:
        page_df = create_bar_feed_df(spark, (day_number, "A", day_number, 1.0, 40))
        page_df = page_df.withColumn("start_date", lit(day(day_number)))
        page_df.write.mode("append").parquet((folder / "landing").path)
        calls.clear()
        listed.clear()
        assert (
            ingest_new_files(warehouse, folder / "landing", records, "daily").inserted
            == 1
        )
        return sum(calls), len(listed)

    monkeypatch.setattr(client, "send_command", send_and_count)
    measure_ingest(1)
    baseline_calls, baseline_listings = measure_ingest(2)
    batch = min(tmp_path.glob("archive/daily/*"))
    commit = max(tmp_path.glob("daily_bars/*"))
    ledger_entry = max(tmp_path.glob("read_files/daily/*"))
    for version in range(3, 300):
        shutil.copytree(
            ledger_entry,
            ledger_entry.with_name(f"{version:010d}{ledger_entry.name[10:]}"),
        )
        shutil.copytree(batch, batch.with_name(f"batch=DAILY_{version}"))
        historical_commit = commit.with_name(
            f"{version:010d}-add_2001-01-01_2001-01-01"
        )
        shutil.copytree(
            commit / "period=2024-01-01", historical_commit / "period=2001-01-01"
        )
    final_calls, final_listings = measure_ingest(3)
    assert final_listings == baseline_listings and final_calls < baseline_calls + 50


def test_staged_rows_are_read_once(spark, warehouse, feed, records, monkeypatch):
    ingest_bars(warehouse, feed, records, "daily", stop_after="stage")
    ingest = BarIngest(warehouse, "daily")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    staged_df = ingest.staged()
    monkeypatch.setattr(
        ingest, "staged", lambda: staged_df.mapInArrow(count_rows, staged_df.schema)
    )
    assert ingest.insert().count == 2 and rows_read.value == 4


@pytest.mark.parametrize("renames", [1, 3], ids=["staging", "archiving"])
def test_ingest_recovers_from_interruption_between_batches(
    spark, warehouse, feed, records, monkeypatch, renames
):
    earlier_df = create_bar_feed_df(spark, (40, "B", 3, 8.0, 20)).withColumn(
        "start_date", lit(day(3))
    )
    original_move_to, moved = Folder.move_to, []

    def move_or_interrupt(source: Folder, target: Folder) -> None:
        if "offer=" in source.name + target.name:
            if len(moved) == renames:
                raise KeyboardInterrupt
            moved.append(target)
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "move_to", move_or_interrupt)
        ingest_bars(warehouse, feed.union(earlier_df), records, "daily")
    ingest_bars(warehouse, feed.union(earlier_df), records, "daily")
    ingest = BarIngest(warehouse, "daily")
    assert (
        column(warehouse.bars("daily"), "close") == [1.0, 8.0]
        and not ingest.is_unfinished()
    )
    assert column(ingest.archived(), "bar_id", "bar_id") == [1, 5, 6, 7, 40]
    assert column(
        ingest.archived("DAILY_2024-01-03_2024-01-31"), "bar_id", "bar_id"
    ) == [40]


def test_ingest_rejects_invalid_arguments_before_writing(warehouse, feed, records):
    with pytest.raises(ValueError, match="hourly"):
        ingest_bars(warehouse, feed, records, "hourly")
    with pytest.raises(ValueError, match="stop_after"):
        ingest_bars(warehouse, feed, records, "daily", stop_after="lunch")
    assert not list_parquet_files(warehouse)


def test_backfill_creates_both_tables_and_is_idempotent(warehouse, feed, records):
    assert to_sorted_tuples(backfill(warehouse, feed, records)) == [
        (JANUARY_BATCH, 8, 4, 2)
    ]
    assert (
        warehouse.bars("monthly").schema == BARS and warehouse.bars("monthly").isEmpty()
    )
    assert to_sorted_tuples(backfill(warehouse, feed, records)) == [
        (JANUARY_BATCH, 8, 4, 0)
    ]


def test_ingest_and_backtest_is_idempotent(warehouse, market):
    inputs = (
        warehouse,
        market.feed(),
        market.asset_records(),
        "monthly",
        reversal("monthly"),
    )
    first_pnl = ingest_and_backtest(*inputs).pnl().toArrow()
    files_before = list_parquet_files(warehouse)
    assert_same_rows(ingest_and_backtest(*inputs).pnl(), first_pnl)
    assert len(first_pnl) > 0 and list_parquet_files(warehouse) == files_before


def test_stage_request_creates_named_folder_and_reuses_it(warehouse, feed, records):
    stage_request(warehouse, feed.union(feed), records, "daily", day(3), day(40))
    rerun_df = stage_request(
        warehouse, feed.limit(0), records, "daily", day(3), day(40)
    )
    assert column(rerun_df, "bar_id", "bar_id") == [7, 8]
    assert (warehouse.folder / "requests" / "DAILY_2024-01-03_2024-02-09").exists()


def test_rearchiving_replaces_only_matching_batch(folder, feed):
    other_batch_df = feed.withColumn("end_date", lit(date(2024, 2, 29)))
    archive = RawArchive(folder / "raw")
    archive.store(feed.union(other_batch_df))
    archive.store(other_batch_df.where("bar_id = 1"))
    expected = [(JANUARY_BATCH, 8), ("DAILY_2024-01-01_2024-02-29", 1)]
    assert to_sorted_tuples(archive.listing(), "batch", "n_rows") == expected
    (replaced,) = archive.superseded()
    assert replaced.path.endswith("batch=DAILY_2024-01-01_2024-02-29/part=0000000000")


def test_archive_stores_and_reads_batch_without_listing_others(folder, feed, listed):
    # Use a synthetic frequency with characters that must be escaped in a path.
    special_df = feed.withColumn("frequency", lit("1/2 é=%"))
    batch_name = "1/2 É=%_2024-01-01_2024-01-31"
    archive = RawArchive(folder / "raw")
    archive.store(feed.union(special_df))
    listed.clear()
    archive.store(special_df.where("bar_id < 3"))
    archived_df = archive.read(batch_name, "NEVER_STORED")
    assert to_sorted_tuples(archived_df, "batch", "bar_id") == [
        (batch_name, 1),
        (batch_name, 2),
    ]
    assert all("batch=" in path or ".draft" in path for path in listed)
    assert not any(
        JANUARY_BATCH in path for path in [*listed, *archived_df.inputFiles()]
    )
    assert to_sorted_tuples(archive.listing(), "batch", "n_rows") == [
        (batch_name, 2),
        (JANUARY_BATCH, 8),
    ]


def test_interrupted_archive_write_leaves_batches_intact(folder, feed, monkeypatch):
    def raise_interrupt(*args):
        raise KeyboardInterrupt

    archive = RawArchive(folder / "raw")
    assert archive.listing().isEmpty()
    archive.store(feed.limit(0))
    assert archive.listing().isEmpty()
    archive.store(feed)
    snapshot_df = archive.read()
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "move_to", raise_interrupt)
        archive.store(feed.where("bar_id = 1"))
    assert_same_rows(archive.read().select(*feed.columns), feed)

    archive.store(feed.where("bar_id = 1"))
    assert (snapshot_df.count(), archive.read().count()) == (8, 1)


def test_upsert_applies_corrections_idempotently(spark, warehouse):
    def create_bars_df(**closes):
        rows = [
            {"ticker": name, "date": day(1), "close": close}
            for name, close in closes.items()
        ]
        return frame(spark, rows, BARS)

    core = warehouse.core_table("daily")
    core.create(create_bars_df(A=1.0, B=float("nan"), C=3.0))
    updates_df = create_bars_df(A=None, B=float("nan"), D=None)
    changes_df = upsert_bars(core, updates_df)
    assert to_sorted_tuples(changes_df, "ticker", "action") == [
        ("A", "updated"),
        ("D", "inserted"),
    ]
    files_before = list_parquet_files(warehouse)
    assert (
        upsert_bars(core, updates_df).isEmpty()
        and list_parquet_files(warehouse) == files_before
    )
    assert_same_rows(core.read(), updates_df.union(create_bars_df(C=3.0)))


def test_compaction_orders_and_numbers_rows_across_files(
    spark, market, folder, tmp_path
):
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": 400}):
        compacted_df = compact(market.bars("monthly"), folder / "once")
    pdfs = [
        pq.read_table(path).to_pandas()
        for path in sorted(tmp_path.glob("once/*.parquet"))
    ]
    keys = [key for pdf in pdfs for key in zip(pdf["ticker"], pdf["date"])]
    assert len(pdfs) > 1 and keys == sorted(set(keys))
    assert column(compacted_df, "position") == list(range(1, len(keys) + 1))
    assert_same_rows(
        compact(compacted_df.drop("position"), folder / "twice"), compacted_df
    )


def test_compact_recent_fully_rewrites_only_recent_partitions(warehouse, market):
    core = warehouse.core_table("monthly")
    bars_df = market.bars("monthly").dropDuplicates(BAR_KEY)
    core.create(bars_df)
    older_files = {
        file for file in core.read().inputFiles() if "period=2024" not in file
    }
    core.append(bars_df.where("date >= '2024-06-01'"))
    compact_recent(core, since=date(2024, 9, 1))
    assert_same_rows(core.read(), bars_df)
    current_files = set(core.read().inputFiles())
    assert len(current_files - older_files) == 1 and older_files < current_files


def test_validation_accepts_or_quarantines_every_bar(market, folder):
    result = validate_and_quarantine(
        market.feed(), market.asset_records(), folder / "screened"
    )
    combined_df = result.accepted.unionByName(result.quarantined.drop("reason"))
    assert_same_rows(combined_df, market.feed().dropDuplicates(["bar_id"]))
    assert result.rejections == Counter(column(result.quarantined, "reason", "bar_id"))
    assert len(result.rejections) == 7


def test_clean_prices_are_stored_once_per_frequency(warehouse, market):
    prices = market.stacked_prices()
    daily, monthly = (
        warehouse.clean_prices(prices, freq) for freq in ("daily", "monthly")
    )
    assert daily.count() > monthly.count() > 0
    assert_same_rows(warehouse.clean_prices(prices.limit(0), "daily"), daily)


def test_stack_prices_fills_missing_fields_with_null_and_rejects_unknown_fields(market):
    wide_df = market.wide_prices()
    assert set(column(stack_prices(wide_df.select("Date", "Close_x_y")), "open")) == {
        None
    }
    with pytest.raises(ValueError, match="Dividend_X"):
        stack_prices(wide_df.withColumn("Dividend_X", lit(0.0)))
