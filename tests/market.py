"""Synthetic market data for tests, covering edge cases, duplicates and skew."""

import math
import random
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from factorloom.sources import schemas

EDGE_CASE_TICKERS = ["QQX.B", "t01", " T02", "", "Ünï", "Ａ", "\U0001d400"]
TICKERS = [f"T{i:02}" for i in range(33)] + EDGE_CASE_TICKERS
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -5.0]

DAYS = list(pd.bdate_range("2023-10-02", "2025-01-31").date)
MONTHS = list(pd.date_range("2021-06-01", "2025-02-01", freq="MS").date)
SENTINEL_DATES = [date.min, date.max]
LAST_STORED_DATE = date(2024, 12, 18)

BATCHES = [
    ("daily", date(2024, 11, 1), date(2024, 12, 6)),
    ("daily", date(2024, 12, 1), date(2024, 12, 31)),
    ("daily", date(2024, 12, 23), date(2025, 1, 31)),
    ("monthly", date(2024, 11, 1), date(2025, 1, 31)),
    ("monthly", date(2025, 1, 1), date(2025, 2, 28)),
    ("Daily", date(2024, 12, 1), date(2024, 12, 31)),
    ("1/2 day", date(2025, 1, 6), date(2025, 1, 6)),
]

_WIDE_COLUMNS = [
    f"{field}_{ticker}" for ticker in ("A.B", "x_y") for field in schemas.PRICE_FIELDS
]

SCHEMAS = {
    "daily_bars": schemas.BARS,
    "monthly_bars": schemas.BARS,
    "bar_feed": schemas.BAR_FEED,
    "asset_records": schemas.ASSET_RECORDS,
    "stacked_prices": schemas.STACKED_PRICES,
    "wide_prices": schemas.schema_of(
        Date=schemas.TIMESTAMP_NTZ, **dict.fromkeys(_WIDE_COLUMNS, schemas.DOUBLE)
    ),
    "books": schemas.BOOKS,
    "book_positions": schemas.BOOK_POSITIONS,
}


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet and return the folder path. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_market(folder: Path, seed: int = 1) -> str:
    """Generate and write the full synthetic market dataset, and return the folder path."""
    rng = random.Random(seed)
    daily = _bars(rng, DAYS, 0.015)
    monthly = _bars(rng, MONTHS, 0.07)
    base_tables = {
        "daily_bars": [
            b for b in daily if b["date"] <= LAST_STORED_DATE and b["ticker"] != "T09"
        ],
        "monthly_bars": [bar for bar in monthly if bar["date"] <= LAST_STORED_DATE],
        "bar_feed": _generate_bar_feed(rng, daily, monthly),
        "asset_records": _generate_asset_records(rng),
        "stacked_prices": _generate_stacked_prices(rng, daily),
        "book_positions": _generate_positions(rng),
    }
    tables = {
        name: _add_duplicates_and_skew(rng, rows) for name, rows in base_tables.items()
    }
    return write_tables(
        folder, **tables, wide_prices=_generate_wide_prices(rng), books=_books()
    )


def _maybe_corrupt(
    rng: random.Random, value: float, probability: float
) -> float | None:
    return rng.choice(EDGE_CASE_NUMBERS) if rng.random() < probability else value


def _add_duplicates_and_skew(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Duplicate 5% of the rows, and add skew by repeating one to about a third of the table."""
    rows = (
        rows + rng.sample(rows, len(rows) // 20) + [rng.choice(rows)] * (len(rows) // 2)
    )
    rng.shuffle(rows)
    return rows


def _bars(rng: random.Random, dates: list[date], volatility: float) -> list[dict]:
    market_returns = [rng.gauss(0, volatility / 2) for _ in dates]
    sector_returns = [
        [ret + rng.gauss(0, volatility) for ret in market_returns] for _ in range(4)
    ]
    closes = {}
    for i, ticker in enumerate(TICKERS):
        price, closes[ticker] = rng.uniform(20, 200), []
        for ret in sector_returns[i % 4]:
            price *= math.exp(ret + rng.gauss(0, volatility))
            spike = 3 if rng.random() < 0.002 else 1
            closes[ticker].append(
                _maybe_corrupt(rng, round(price * spike, 2), 0.03 * (i % 5 == 0))
            )
    closes["T02"] = closes["T03"] = closes["T01"]
    closes["T04"] = [10.0] * len(dates)

    missing_dates = {
        "T06": dates[: len(dates) * 7 // 8],
        "T07": dates[len(dates) // 2 :],
        "T08": rng.sample(dates, len(dates) // 4),
        "T11": dates[-12:-11],
    }
    return [
        _generate_bar(rng, ticker, day, close)
        for ticker, ticker_closes in closes.items()
        for day, close in zip(dates, ticker_closes)
        if day not in missing_dates.get(ticker, ())
    ]


def _generate_bar(
    rng: random.Random, ticker: str, day: date, close: float | None
) -> dict:
    price = close if close and math.isfinite(close) else 10.0
    volume = float(round(rng.lognormvariate(8, 2)))
    measures = {"open": price, "high": price + 1, "low": price - 1, "vwap": price + 0.1}
    measures |= {"volume": volume, "trade_count": volume // 10}
    corrupted = {
        name: _maybe_corrupt(rng, value, 0.01) for name, value in measures.items()
    }
    return {"ticker": ticker, "date": day, "close": close, **corrupted}


def _generate_bar_feed(
    rng: random.Random, daily: list[dict], monthly: list[dict]
) -> list[dict]:
    bad_values = [{"symbol": None}, {"timestamp": None}, {"symbol": "NOPE"}]
    bad_values += [{"high": 0.5}, {"vwap": 1.0}]
    rows = []
    for frequency, start, end in BATCHES:
        for bar in monthly if frequency == "monthly" else daily:
            if not start - timedelta(days=1) <= bar["date"] <= end:
                continue
            event_ts = datetime.combine(
                bar["date"], rng.choice([time(0), time(5), time.max]), UTC
            )
            row = {
                **bar,
                "symbol": bar["ticker"],
                "timestamp": event_ts,
                "frequency": frequency,
            }
            row |= {"start_date": start, "end_date": end}
            if bar["ticker"] == "T13" and bar["volume"]:
                row |= {"close": bar["close"] / 2, "volume": bar["volume"] * 2}
            rows += [row] + [row | rng.choice(bad_values)] * (rng.random() < 0.2)
    hot_row = next(
        row for row in rows if row["symbol"] == "T12" and row["date"] > LAST_STORED_DATE
    )
    rows += [
        hot_row | {"timestamp": datetime.combine(d, time(12), UTC)}
        for d in SENTINEL_DATES
    ]
    rows += [
        hot_row | {"volume": rng.choice([1.0, 2.0, None, math.nan])} for _ in range(800)
    ]

    bar_ids = rng.sample(range(10 * len(rows)), len(rows))
    lag_days = [-2, 0, 1, 5, 6, 40]
    delays = [
        timedelta(days=rng.choice(lag_days), hours=rng.randrange(3)) for _ in bar_ids
    ]
    return [
        row
        | {
            "bar_id": bar_id,
            "received_at": datetime.combine(row["end_date"], time(), UTC) + delay,
        }
        for row, bar_id, delay in zip(rows, bar_ids, delays)
    ]


def _generate_asset_records(rng: random.Random) -> list[dict]:
    snapshot_dates = [
        date(2022, 9, 1),
        date(2023, 6, 15),
        date(2024, 3, 1),
        date(2025, 1, 31),
    ]
    ineligible_values = [{"status": "ACTIVE"}, {"shortable": None}]
    ineligible_values += [{"tradable": False}, {"asset_class": "crypto"}]
    attrs = [None, [], [None], [""], ["a", None, "a", ""]]
    symbol_histories = [[ticker] * 4 for ticker in TICKERS]
    symbol_histories += [["OLD", "OLD", "MID", "MID"], ["MID", "MID", "NEW", "T12"]]
    symbol_histories += [[None, "X", None, "X"]]
    rows = []
    for i, symbols in enumerate(symbol_histories):
        for snapshot_date, symbol in zip(snapshot_dates, symbols):
            row = {"id": f"id-{i}", "symbol": symbol, "snapshot_date": snapshot_date}
            row |= {
                "asset_class": "us_equity",
                "status": "active",
                "attributes": rng.choice(attrs),
            }
            row |= {"exchange": "OTC" if i > 36 else ("EAST", "WEST")[i % 2]}
            row |= dict.fromkeys(["tradable", "fractionable", "shortable"], True)
            if symbol not in ("T09", "T12") and rng.random() < 0.12:
                row |= rng.choice(ineligible_values)
            rows += [row] * (symbol is not None)
    return rows


def _generate_stacked_prices(rng: random.Random, daily: list[dict]) -> list[dict]:
    rows = []
    for bar in daily:
        if bar["ticker"] in TICKERS[3:9] and bar["date"].year == 2024:
            for hour in [0] + [16] * (rng.random() < 0.1):
                values = {field: bar[field.lower()] for field in schemas.PRICE_FIELDS}
                values["Close"] = _maybe_corrupt(
                    rng, (bar["close"] or 1) * rng.gauss(0.98, 0.004), 0.1
                )
                timestamp = datetime.combine(bar["date"], time(hour))
                rows.append({"Date": timestamp, "Ticker": bar["ticker"], **values})
    return rows


def _generate_wide_prices(rng: random.Random) -> list[dict]:
    return [
        {"Date": datetime.combine(day, time(16))}
        | {
            name: _maybe_corrupt(rng, rng.random(), 0.3)
            for name in _WIDE_COLUMNS
            if day != DAYS[3]
        }
        for day in DAYS[:10]
    ]


def _books() -> list[dict]:
    book_specs = [
        ("daily", date(2024, 1, 1), None),
        ("daily", date(2024, 10, 15), date(2024, 11, 29)),
        ("daily", date(2024, 12, 2), date(2024, 12, 10)),
        ("daily", date(2024, 12, 2), date(2024, 10, 1)),
        ("Daily", date(2024, 1, 1), None),
        ("monthly", date(2022, 3, 1), None),
        ("monthly", date(2023, 1, 15), date(2024, 6, 1)),
        ("weekly", date(2022, 1, 1), None),
    ]
    return [
        {
            "book_id": book_id,
            "frequency": frequency,
            "start_date": start,
            "end_date": end,
        }
        for book_id, (frequency, start, end) in enumerate(book_specs)
    ]


def _generate_positions(rng: random.Random) -> list[dict]:
    rows = []
    for book_id in range(len(_books()) + 1):
        tickers = (
            TICKERS if book_id == 1 else [*rng.sample(TICKERS, 6), "T05", None, "NOPE"]
        )
        for day in DAYS[-100:-20] if book_id < 5 else MONTHS:
            for ticker in rng.sample(
                tickers, rng.choice([0, 1, len(tickers) - 1, len(tickers)])
            ):
                weight = round(rng.uniform(-0.4, 0.5), 4) * (
                    100 if rng.random() < 0.01 else 1
                )
                lots = rng.choice([[weight]] * 7 + [[weight] * 2, [0.1, 0.2, -0.3]])
                position = {"book_id": book_id, "date": day, "ticker": ticker}
                rows += [
                    position | {"weight": _maybe_corrupt(rng, lot, 0.04)}
                    for lot in lots
                ]
    return rows
