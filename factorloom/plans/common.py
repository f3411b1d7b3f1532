"""Shared parameters and setup helpers for jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from factorloom.operators.calendar import Calendar
from factorloom.operators.returns import distinct_bars, return_panel
from factorloom.operators.rows import resolve_duplicates
from factorloom.operators.signals import complete_signals, standard_lookbacks
from factorloom.sources.dataset import Dataset
from factorloom.sources.schemas import BAR_KEY
from factorloom.sources.scratch import new_scratch_folder
from factorloom.warehouse.merge import restate_splits, join_annotations
from factorloom.warehouse.store import Warehouse

# Inclusive date ranges for the standard studies.
FIVE_YEARS = (date(2020, 1, 1), date(2024, 12, 31))
FINAL_YEAR = (date(2024, 1, 1), date(2024, 12, 31))
FINAL_MONTH = (date(2024, 12, 1), date(2024, 12, 31))


def load_full_panel(
    spark: SparkSession, data_dir: str, frequency: str, read_once: bool = False
) -> DataFrame:
    """Load the return panel for all stored bars of the given frequency."""
    return return_panel(Dataset(spark, data_dir).bars(frequency), read_once)


def load_standard_signals(
    spark: SparkSession, data_dir: str, frequency: str, *names: str
) -> DataFrame:
    """Load the full panel's rows that have all requested signals (``mom``, ``rev`` or both)."""
    return load_signals_and_breadth(spark, data_dir, frequency, *names)[0]


def load_signals_and_breadth(
    spark: SparkSession, data_dir: str, frequency: str, *names: str
) -> tuple[DataFrame, int]:
    """Return the ``load_standard_signals`` rows and an upper bound on the row count per date."""
    bars = Dataset(spark, data_dir).bars(frequency)
    lookbacks = standard_lookbacks(frequency)
    calendar = Calendar.of(bars)
    panel = calendar.index(return_panel(bars, read_once=True))
    signals = complete_signals(panel, **{name: lookbacks[name] for name in names})
    return signals.select("ticker", "date", "ret", *names), calendar.breadth


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create a temporary warehouse that lasts for the lifetime of the Spark application."""
    return Warehouse(new_scratch_folder(spark, "warehouse"))


def create_warehouse_with_bars(dataset: Dataset, frequency: str) -> Warehouse:
    """Create a warehouse seeded with a deduplicated copy of one core table."""
    warehouse = create_empty_warehouse(dataset.spark)
    bars = resolve_duplicates(dataset.bars(frequency), BAR_KEY, distinct_bars)
    warehouse.core_table(frequency).create(bars)
    return warehouse


def restated_bars(dataset: Dataset, frequency: str) -> DataFrame:
    """Apply ``restate_splits`` to a copy of a core table and return its bars with ``factor``."""
    core = create_warehouse_with_bars(dataset, frequency).core_table(frequency)
    factors = restate_splits(core, dataset.feed(), frequency)
    return join_annotations(core.read(), factors).fillna({"factor": 1.0})


def check_idempotent(rerun_inserts: int) -> None:
    """Raise if a rerun inserted any rows, since that means the job's result is incomplete."""
    if rerun_inserts:
        raise RuntimeError(
            f"a second run added {rerun_inserts} rows; the input is still changing"
        )
