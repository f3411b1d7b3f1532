"""The trading calendar, derived from the dates in the data without an external holiday list.

A century has fewer than 40,000 days regardless of the number of tickers, and even corrupt dates
spanning every four-digit year would total fewer than four million. This bound makes it safe to
sort these tables in a single task and broadcast them.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lag, lead, row_number

from factorloom.sources.local import create_local_dataframe
from factorloom.sources.schemas import DATE, INT, schema_of


@dataclass(frozen=True)
class Calendar:
    """A table's ``dates`` in ascending order and its maximum row count per date (``breadth``)."""

    dates: list[date]
    breadth: int

    @classmethod
    def of(cls, rows: DataFrame) -> Calendar:
        """Build a calendar from row counts per date, reading only the ``date`` column."""
        row_counts = dict(
            rows.filter("date IS NOT NULL").groupBy("date").count().collect()
        )
        return cls(sorted(row_counts), max(row_counts.values(), default=0))

    def index(self, rows: DataFrame, index_col: str = "date_idx") -> DataFrame:
        """Add the 1-based calendar index of each row's date."""
        date_index = create_local_dataframe(
            rows.sparkSession, enumerate(self.dates, 1), schema_of(n=INT, date=DATE)
        )
        return rows.join(broadcast(date_index.toDF(index_col, "date")), "date")


def build_calendar(rows: DataFrame, date_col: str = "date") -> DataFrame:
    """Return the distinct dates in ``date_col``, indexed by ``number_dates``."""
    return number_dates(rows.select(date_col).distinct(), date_col)


def number_dates(dates: DataFrame, date_col: str = "date") -> DataFrame:
    """Add a 1-based ``date_idx``, ``previous_date`` and ``next_date`` to distinct dates."""
    date_window = Window.orderBy(date_col)
    return dates.withColumns(
        {
            "date_idx": row_number().over(date_window),
            "previous_date": lag(date_col).over(date_window),
            "next_date": lead(date_col).over(date_window),
        }
    )


def collect_dates(rows: DataFrame) -> list[date]:
    """Collect the distinct dates in ascending order, for planning which part of a table to read."""
    return sorted(row.date for row in rows.select("date").distinct().collect())


def with_date_index(panel: DataFrame) -> DataFrame:
    """Add ``date_idx`` from the panel's own calendar, unless the column already exists."""
    if "date_idx" in panel.columns:
        return panel
    return panel.join(
        broadcast(build_calendar(panel).select("date", "date_idx")), "date"
    )


def with_date_aggregates(
    rows: DataFrame, date_col: str = "date", **aggregates: Column
) -> DataFrame:
    """Add per-date aggregates to each row without shuffling a date's rows into one task."""
    totals = rows.groupBy(date_col).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return rows.join(broadcast(totals), date_col)


def filter_latest_date(rows: DataFrame) -> DataFrame:
    """Return the rows for the latest date."""
    latest_date = rows.agg(F.max("date").alias("date"))
    return rows.join(broadcast(latest_date), "date", "left_semi")
