"""Resample daily bars to calendar months."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, to_date, when

from factorloom.functions.dates import month_start
from factorloom.functions.numeric import finite
from factorloom.operators.returns import distinct_bars
from factorloom.sources.schemas import MEASURES


def month_end_closes(bars: DataFrame) -> DataFrame:
    """Return the last ``date`` and its ``close``, even if null, per ``ticker`` and ``month``."""
    return bars.groupBy("ticker", month_start(to_date("date")).alias("month")).agg(
        to_date(F.max("date")).alias("date"), max_by("close", "date").alias("close")
    )


def monthly_closes(bars: DataFrame) -> DataFrame:
    """Return month-end closes dated the first of the month, so all tickers share one calendar."""
    return month_end_closes(bars).select("ticker", col("month").alias("date"), "close")


def monthly_bars(bars: DataFrame) -> DataFrame:
    """Aggregate daily bars into monthly bars, adding ``last_date`` and a ``days`` count.

    Non-finite measures are treated as null. ``vwap`` is volume-weighted over the days on which it
    is present.
    """
    daily_df = distinct_bars(bars).withColumns(
        {name: finite(name) for name in MEASURES}
    )
    vwap_volume = when(col("vwap").isNotNull() & (col("volume") > 0), col("volume"))
    monthly_df = daily_df.groupBy("ticker", month_start("date").alias("month")).agg(
        min_by("open", "date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "date").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("trade_count").alias("trade_count"),
        (F.sum(col("vwap") * vwap_volume) / F.sum(vwap_volume)).alias("vwap"),
        F.max("date").alias("last_date"),
        count("*").alias("days"),
    )
    return monthly_df.withColumnRenamed("month", "date")
