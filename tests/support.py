"""Test helpers for building DataFrames, comparing results and measuring shuffles."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from factorloom.settings import LimitSetting
from factorloom.sources.local import create_local_dataframe
from factorloom.sources.schemas import MEASURES

TABLES = (
    "bar_feed",
    "daily_bars",
    "monthly_bars",
    "asset_records",
    "stacked_prices",
    "wide_prices",
    "books",
    "book_positions",
)


def get_sample_folder(name: str) -> str:
    """Return the path of the named sample dataset under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def day(number: int) -> date:
    """Return the date for a 1-based day of the year in 2024."""
    return date(2024, 1, 1) + timedelta(days=number - 1)


def frame(spark: SparkSession, rows: list, schema: str | StructType) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = [
        tuple(map(row.get, schema.names)) if isinstance(row, dict) else row
        for row in rows
    ]
    return create_local_dataframe(spark, rows, schema)


def closes(spark: SparkSession, **tickers: list) -> DataFrame:
    """Create bars from each ticker's daily closes, starting on day 1. Use ``...`` to omit a bar."""
    rows = [
        (ticker, day(day_number), close)
        for ticker, prices in tickers.items()
        for day_number, close in enumerate(prices, 1)
        if close is not ...
    ]
    return frame(spark, rows, "ticker string, date date, close double")


def column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect a column as a list, ordered by ticker and date by default."""
    order_by = order_by or [key for key in ("ticker", "date") if key in df.columns]
    return [value for (value,) in df.orderBy(*order_by).select(name).collect()]


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples, sorted ascending with nulls first."""
    columns = columns or df.columns
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def run_sql(query: str, folder: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in a folder and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.sql("SET timezone = 'UTC'")
        for table in TABLES:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Null and NaN are distinct."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)

    double_cols = [field.name for field in actual.schema if field.type == pa.float64()]
    exact_cols = [name for name in actual.column_names if name not in double_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + double_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols:
        assert actual[name].equals(expected[name]), name
    for name in double_cols:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        # atol allows two rounding steps for values rounded to ten decimal places.
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=2e-10, err_msg=name
        )


def measure_shuffle_row_counts(df: DataFrame, least_doubles: int = 0) -> list[int]:
    """Execute a DataFrame and return the row count written by each shuffle, last shuffle first.

    Shuffles with fewer than ``least_doubles`` double fields in their schema are excluded.
    """
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    counts = []
    while stack:
        node = stack.pop()
        kind = node.getClass().getSimpleName()
        if (
            kind == "ShuffleExchangeExec"
            and node.schema().json().count("double") >= least_doubles
        ):
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        if kind == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            stack.append(node.plan())
        else:
            stack += map(node.children().apply, range(node.children().size()))
    return counts


@contextmanager
def bars_shuffled(
    monkeypatch, least_doubles: int = len(MEASURES)
) -> Iterator[list[int]]:
    """Record the row count of each shuffle of full bar rows for Parquet writes in this context.

    Lower ``least_doubles`` to also include shuffles of narrower rows.
    """
    counts = []
    original_parquet = DataFrameWriter.parquet

    def write_and_record_shuffles(writer: DataFrameWriter, *args, **kwargs) -> None:
        original_parquet(writer, *args, **kwargs)
        counts.extend(measure_shuffle_row_counts(writer._df, least_doubles))

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_and_record_shuffles)
        yield counts


@contextmanager
def settings(
    spark: SparkSession, values: dict[LimitSetting | str, object]
) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    overrides = {
        getattr(setting, "key", setting): str(value)
        for setting, value in values.items()
    }
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
