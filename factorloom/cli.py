"""Command-line interface for built-in jobs, ingestion, backtests and streaming jobs."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from factorloom.backtest import run_backtest
from factorloom.catalog import jobs
from factorloom.frequency import FREQUENCY_NAMES
from factorloom.session import build_session
from factorloom.sources.dataset import Dataset
from factorloom.sources.folders import Folder
from factorloom.sources.scratch import new_scratch_folder
from factorloom.strategies import STANDARD_STRATEGIES, momentum, reversal
from factorloom.streaming.bars import LatestBars, MonthEndCloses
from factorloom.streaming.monitor import FeedMonitor
from factorloom.streaming.signals import LivePortfolio, ReversalSignal
from factorloom.warehouse.ingest import ingest_bars, ingest_new_files
from factorloom.warehouse.merge import restate_splits
from factorloom.warehouse.store import Warehouse

LIVE_JOBS = {
    "latest-bars": LatestBars,
    "month-ends": MonthEndCloses,
    "reversal-signal": ReversalSignal,
    "reversal-portfolio": partial(LivePortfolio, strategy=reversal("daily")),
    "momentum-portfolio": partial(LivePortfolio, strategy=momentum("daily")),
    "feed-monitor": FeedMonitor,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("factorloom").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "factorloom", description="Equity factor research on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    data_help = "folder of input tables"

    range_parser = argparse.ArgumentParser(add_help=False)
    range_parser.add_argument("--frequency", choices=FREQUENCY_NAMES, default="daily")
    range_parser.add_argument(
        "--start", type=date.fromisoformat, help="first date, as YYYY-MM-DD"
    )
    range_parser.add_argument(
        "--end", type=date.fromisoformat, help="last date, as YYYY-MM-DD"
    )

    subparsers.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )

    run = subparsers.add_parser("run", help="run a ready-made job")
    run.add_argument("job", choices=jobs(), metavar="job")
    run.add_argument("--data", required=True, help=data_help)
    run.add_argument(
        "--output", help="new folder for the result; without it, rows are shown"
    )
    run.set_defaults(command=_run_job)

    ingest = subparsers.add_parser(
        "ingest", parents=[range_parser], help="merge new files or a date range"
    )
    ingest.add_argument("--data", required=True, help=data_help)
    ingest.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    ingest.add_argument(
        "--refresh-universe", action="store_true", help="renew the universe first"
    )
    ingest.add_argument(
        "--in-order",
        action="store_true",
        help="files land in dated folders; list only the newest",
    )
    ingest.set_defaults(command=_ingest)

    restate = subparsers.add_parser(
        "restate", help="merge the feed on the newest split basis"
    )
    restate.add_argument("--frequency", choices=FREQUENCY_NAMES, default="daily")
    restate.add_argument("--data", required=True, help=data_help)
    restate.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    restate.set_defaults(command=_restate)

    backtest = subparsers.add_parser(
        "backtest", parents=[range_parser], help="backtest a strategy"
    )
    backtest.add_argument("strategy", choices=STANDARD_STRATEGIES)
    source_group = backtest.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help=data_help)
    source_group.add_argument("--warehouse", help="folder of the stored tables")
    backtest.add_argument(
        "--history-start", type=date.fromisoformat, help="first date for signals"
    )
    backtest.add_argument(
        "--output", help="new folder for the P&L and the last portfolio"
    )
    backtest.set_defaults(command=_backtest)

    live = subparsers.add_parser(
        "live", help="keep a table current from a folder of landing files"
    )
    live.add_argument("job", choices=LIVE_JOBS)
    live.add_argument(
        "--landing", required=True, help="folder in which the feed's files land"
    )
    live.add_argument(
        "--state", required=True, help="folder for the job's tables and checkpoint"
    )
    live.add_argument(
        "--every", help="interval, such as '5 minutes'; else catch up and stop"
    )
    live.set_defaults(command=_run_live)
    return parser


def _list_jobs(options: argparse.Namespace) -> None:
    lines = []
    for area, area_jobs in groupby(jobs().values(), key=lambda job: job.area):
        lines += [
            f"{area}\n",
            *(f"  {job.name:31}{job.summary}\n" for job in area_jobs),
        ]
    print("".join(lines), end="")


def _run_job(options: argparse.Namespace) -> None:
    result = jobs()[options.job].run(build_session(), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _ingest(options: argparse.Namespace) -> None:
    dataset = Dataset(build_session(), options.data)
    warehouse = Warehouse(Folder(dataset.spark, options.warehouse))
    assets = dataset.asset_records()
    if options.refresh_universe:
        _show(
            "Universe changes",
            warehouse.refresh_universe(assets).groupBy("change").count(),
        )
    if options.start or options.end:
        ingest_bars(
            warehouse,
            dataset.feed(),
            assets,
            options.frequency,
            options.start,
            options.end,
        )
    else:
        ingest_new_files(
            warehouse, dataset.landing(), assets, options.frequency, options.in_order
        )


def _restate(options: argparse.Namespace) -> None:
    dataset = Dataset(build_session(), options.data)
    core_table = Warehouse(Folder(dataset.spark, options.warehouse)).core_table(
        options.frequency
    )
    factors = restate_splits(core_table, dataset.feed(), options.frequency)
    _show(
        "Rescaled bars",
        factors.groupBy("ticker", "factor").count().orderBy("ticker", "factor"),
    )


def _backtest(options: argparse.Namespace) -> None:
    spark = build_session()
    if options.data:
        source = Dataset(spark, options.data)
    else:
        source = Warehouse(Folder(spark, options.warehouse))
    strategy = STANDARD_STRATEGIES[options.strategy](options.frequency)
    backtest = run_backtest(
        source,
        options.start,
        options.end,
        options.frequency,
        strategy,
        options.history_start,
    )
    folder = (
        Folder(spark, options.output)
        if options.output
        else new_scratch_folder(spark, "backtest")
    )
    saved = backtest.save(folder)
    _show("Last portfolio", saved.last_portfolio.orderBy(desc("weight"), "ticker"))
    _show("Profit and loss, newest first", saved.pnl.orderBy(desc("date")))


def _run_live(options: argparse.Namespace) -> None:
    spark = build_session()
    job = LIVE_JOBS[options.job](Folder(spark, options.state))
    job.start(Folder(spark, options.landing), options.every).awaitTermination()
    _show("Result", job.result())


def _show(title: str, df: DataFrame) -> None:
    print(title)
    df.show(truncate=False)
