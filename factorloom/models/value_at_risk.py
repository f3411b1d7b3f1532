"""Value at risk (VaR) by historical simulation, applying past returns to each day's holdings.

Joining every holding to each of its scenarios would multiply the row count by the lookback length.
Instead, the calendar is split into blocks of that length (the ``stretch`` column). Each book and
ticker is joined to one array of that ticker's returns per block, sliced to the lookback range its
dates need. Each task simulates a bounded number of these holdings. A very large book is sharded
across several tasks, and Spark sums the partial losses.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    floor,
    least,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from factorloom.functions.arrays import to_dense_array
from factorloom.functions.numeric import null_to_zero, round_half_up
from factorloom.models.matrices import array_sum, as_lists
from factorloom.operators.calendar import build_calendar
from factorloom.operators.joins import join_lookup, join_salted
from factorloom.settings import MAX_MATRIX_CELLS
from factorloom.sources.scratch import materialize

_LOSSES_SCHEMA = "book_id long, date_idx int, losses array<double>"


def value_at_risk(
    holdings: DataFrame,
    panel: DataFrame,
    history: int = 252,
    least_history: int = 60,
    one_in: int = 20,
) -> DataFrame:
    """Compute VaR per book and panel date from the ``n`` preceding dates, up to ``history``.

    ``holdings`` has one ``weight`` per ``book_id``, ``date`` and ``ticker``. ``value_at_risk`` and
    ``expected_shortfall`` are the minimum and mean loss in the worst ``1 / one_in`` of scenarios.
    ``loss`` is the date's realized loss, and ``breach`` flags a loss above the VaR. Missing weights
    and returns count as zero. Dates with fewer than ``least_history`` prior dates are omitted.
    """
    if not 1 <= least_history <= history:
        raise ValueError(
            f"least_history must be from 1 to {history}, not {least_history}"
        )
    calendar = broadcast(materialize(build_calendar(panel).select("date", "date_idx")))
    eligible_holdings = holdings.join(calendar, "date").filter(
        col("date_idx") > least_history
    )
    losses = _scenario_losses(eligible_holdings, panel.join(calendar, "date"), history)

    n, tail = col("n"), col("tail")
    sorted_losses = sort_array(F.slice("losses", history - n + 1, n), asc=False)
    worst_losses = F.slice(sorted_losses, 1, ceil(n / one_in).cast("int"))
    shortfall = aggregate(tail, lit(0.0), lambda acc, loss: acc + loss) / size(tail)
    return (
        losses.join(calendar, "date_idx")
        .withColumn("n", least(col("date_idx") - 1, lit(history)))
        .withColumn("tail", transform(worst_losses, lambda loss: round_half_up(loss)))
        .select(
            "book_id",
            "date",
            n.cast("long").alias("n"),
            array_min(tail).alias("value_at_risk"),
            shortfall.alias("expected_shortfall"),
            round_half_up(element_at("losses", -1)).alias("loss"),
        )
        .withColumn("breach", col("loss") > col("value_at_risk"))
    )


def _scenario_losses(holdings: DataFrame, panel: DataFrame, history: int) -> DataFrame:
    """Compute ``losses`` per book and date: the historical scenarios, then the realized loss."""
    date_idx = col("date_idx")
    block_idx = floor(date_idx / history)

    def collect_with_date_idx(col_name: str) -> Column:
        return collect_list(struct(date_idx, null_to_zero(col_name).alias(col_name)))

    rows_per_shard = max(1, MAX_MATRIX_CELLS.of(panel.sparkSession) // (4 * history))
    replicated = panel.withColumn("stretch", explode(array(block_idx, block_idx + 1)))
    returns = (
        replicated.groupBy("ticker", "stretch")
        .agg(sort_array(collect_with_date_idx("ret")).alias("known"))
        .withColumn(
            "ret", to_dense_array("known", "ret", (col("stretch") - 1) * history, 0.0)
        )
        .drop("known")
    )
    block_holdings = materialize(
        holdings.groupBy("book_id", "ticker", block_idx.alias("stretch")).agg(
            collect_with_date_idx("weight").alias("weight"),
            (F.min(date_idx) % history).alias("offset"),
            (F.max(date_idx) - F.min(date_idx) + history + 1).alias("length"),
        )
    )

    block_key = ["book_id", "stretch"]
    num_shards = ceil(count("*") / rows_per_shard).alias("shards")
    large_blocks = (
        block_holdings.groupBy(*block_key).agg(num_shards).filter("shards > 1")
    )
    shard = pmod(xxhash64("ticker"), coalesce("shards", lit(1)))
    sharded = join_lookup(block_holdings, large_blocks, block_key, "left").withColumn(
        "shard", shard
    )
    joined = join_salted(
        sharded, returns, ["ticker", "stretch"], rows_per_shard, "left"
    )
    joined = joined.withColumn("ret", F.slice("ret", col("offset") + 1, col("length")))

    def simulate_shard(shard_holdings: pa.Table) -> pa.Table:
        return _simulate_historical_losses(shard_holdings, history)

    unsharded_losses, partial_losses = (
        joined.filter(condition)
        .groupBy(*block_key, "shard")
        .applyInArrow(simulate_shard, _LOSSES_SCHEMA)
        for condition in ("shards IS NULL", "shards IS NOT NULL")
    )
    summed_losses = partial_losses.groupBy("book_id", date_idx).agg(
        array_sum("losses").alias("losses")
    )
    return unsharded_losses.unionByName(summed_losses)


def _simulate_historical_losses(holdings: pa.Table, history: int) -> pa.Table:
    start_idx = holdings["stretch"][0].as_py() * history
    weights, days = _sparse_to_dense_matrix(holdings["weight"], start_idx, history)
    returns = _offset_lists_to_matrix(
        holdings["ret"], holdings["offset"].to_numpy(), 2 * history
    )
    losses = np.zeros((len(days), history + 1))
    with np.errstate(over="ignore", invalid="ignore"):
        for row, day in enumerate(days):
            contributions = weights[:, day, None] * returns[:, day : day + history + 1]
            losses[row] = -contributions.sum(axis=0, where=np.isfinite(contributions))
    book_ids = pa.repeat(holdings["book_id"][0], len(days))
    return pa.table(
        {"book_id": book_ids, "date_idx": days + start_idx, "losses": as_lists(losses)}
    )


def _sparse_to_dense_matrix(
    lists: pa.ChunkedArray, start_idx: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Densify (period, value) lists from ``start_idx``; return the matrix and its used columns."""
    lists = lists.combine_chunks()
    periods, values = (field.to_numpy() for field in lists.flatten().flatten())
    matrix = np.zeros((len(lists), width))
    matrix[lists.value_parent_indices().to_numpy(), periods - start_idx] = values
    return matrix, np.unique(periods - start_idx)


def _offset_lists_to_matrix(
    lists: pa.ChunkedArray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Build a zero-padded matrix with one row per list, each starting at its column offset."""
    lists = lists.combine_chunks()
    ends = offsets + lists.value_lengths().fill_null(0).to_numpy()
    columns = np.arange(width)
    matrix = np.zeros((len(lists), width))
    matrix[(columns >= offsets[:, None]) & (columns < ends[:, None])] = (
        lists.flatten().to_numpy()
    )
    return matrix
