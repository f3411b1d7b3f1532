"""Builders for synthetic test tables that are small enough to verify results by hand."""

from collections.abc import Callable, Iterable, Mapping
from datetime import UTC, date, datetime, time
from itertools import accumulate

import pytest

from tests.support import day


def month(number: int) -> date:
    """Return the first day of the given month, where month 1 is January 2024."""
    return date(2024 + (number - 1) // 12, (number - 1) % 12 + 1, 1)


def make_bars(
    closes: Mapping[str, Iterable], period_to_date: Callable[[int], date] = day
) -> list[dict]:
    """Build duplicated bars from each ticker's closes, starting at period 1. ``...`` is a gap."""
    return 2 * [
        {"ticker": ticker, "date": period_to_date(period), "close": close}
        for ticker, values in closes.items()
        for period, close in enumerate(values, 1)
        if close is not ...
    ]


def closes_from_returns(returns: Iterable[float]) -> list[float]:
    """Compound returns into closing prices, starting at 100."""
    return list(
        accumulate(returns, lambda close, ret: close * (1 + ret), initial=100.0)
    )


def make_ranked_closes(
    multipliers: list[float], n_tickers: int = 11
) -> dict[str, list]:
    """Build closes where ticker ``k`` returns ``k`` percent times each period's multiplier.

    With eleven tickers, ``T00`` and ``T01`` share the bottom bin and the rest get one bin each. The
    top-minus-bottom spread is then 9.5% times the multiplier.
    """
    return {
        f"T{k:02}": closes_from_returns(m * k / 100 for m in multipliers)
        for k in range(n_tickers)
    }


def record(symbol: str, snapshot: date, **overrides: object) -> dict:
    """Build an asset record that is investable by default, then apply ``overrides``."""
    flags = dict.fromkeys(["tradable", "fractionable", "shortable"], True)
    defaults = {
        "asset_class": "us_equity",
        "status": "active",
        "exchange": "EAST",
        **flags,
    }
    return {
        "id": symbol,
        "symbol": symbol,
        "snapshot_date": snapshot,
        **defaults,
        **overrides,
    }


def at(utc_date: date, hour: int = 0) -> datetime:
    """Return the UTC timestamp for the given date and hour."""
    return datetime.combine(utc_date, time(hour), UTC)


def make_daily_feed(bars: Iterable[dict]) -> list[dict]:
    """Build a daily feed from bars. By default, they share one batch and have increasing ids."""
    batch = {
        "frequency": "daily",
        "start_date": day(1),
        "end_date": day(31),
        "received_at": at(day(40)),
    }
    return [
        {
            "bar_id": bar_id,
            "symbol": bar["ticker"],
            "timestamp": at(bar["date"], 5),
            **batch,
            **bar,
        }
        for bar_id, bar in enumerate(bars)
    ]


def near(rows: Iterable[tuple]) -> list:
    """Wrap each row's numeric values in ``pytest.approx`` to tolerate rounding errors."""

    def approx_if_numeric(value: object) -> object:
        is_number = isinstance(value, int | float) and not isinstance(value, bool)
        return (
            pytest.approx(value, rel=1e-9, abs=1e-10, nan_ok=True)
            if is_number
            else value
        )

    return [tuple(map(approx_if_numeric, row)) for row in rows]
