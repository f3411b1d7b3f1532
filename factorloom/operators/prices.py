"""Unpivot the second vendor's price downloads and clean them into return panels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, to_date

from factorloom.frequency import Frequency
from factorloom.operators.resample import month_end_closes
from factorloom.operators.returns import with_returns
from factorloom.operators.rows import last_per_key, lowercased, without_nulls
from factorloom.sources.schemas import BAR_KEY, PRICE_FIELDS


def stack_prices(wide_df: DataFrame) -> DataFrame:
    """Unpivot a table of ``Date`` and ``<Field>_<TICKER>`` columns to one row per date and ticker.

    All-null rows are kept. Fields missing from the download for a ticker are filled with null.
    """
    columns_by_ticker: dict[str, dict[str, Column]] = {}
    for name in wide_df.columns:
        if name == "Date":
            continue
        field, _, ticker = name.partition("_")
        if field not in PRICE_FIELDS or not ticker:
            raise ValueError(
                f"{name!r} is not <Field>_<TICKER> with a field of {PRICE_FIELDS}"
            )
        # Quote the name so the dot in a share-class ticker is not parsed as nested field access.
        columns_by_ticker.setdefault(ticker, {})[field] = col(
            "`" + name.replace("`", "``") + "`"
        )
    if not columns_by_ticker:
        raise ValueError("the download has no price columns")

    ticker_structs = [
        struct(
            lit(ticker).alias("ticker"),
            *(
                columns.get(f, lit(None)).cast("double").alias(f.lower())
                for f in PRICE_FIELDS
            ),
        )
        for ticker, columns in columns_by_ticker.items()
    ]
    return wide_df.select(col("Date").alias("date"), inline(array(*ticker_structs)))


def daily_prices(stacked_df: DataFrame) -> DataFrame:
    """Keep the latest row per ticker and day, lowercase column names and cast ``date`` to a date."""
    prices = lowercased(stacked_df).withColumns(
        {"time": col("date"), "date": to_date("date")}
    )
    return last_per_key(prices, BAR_KEY, ["time"]).drop("time")


def clean_prices(stacked_df: DataFrame, frequency: Frequency | str) -> DataFrame:
    """Build a daily or month-end return panel without nulls.

    Incomplete rows are dropped last, so they still provide the base close for the next return.
    """
    if Frequency(frequency) is Frequency.DAILY:
        prices = daily_prices(stacked_df)
    else:
        prices = month_end_closes(lowercased(stacked_df)).select(
            "date", "ticker", "close"
        )
    return without_nulls(with_returns(prices).drop("base_date"))
