"""Time series stored as dense arrays indexed by period."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    transform,
    when,
)


def to_dense_array(
    entries: str, field: str, start_idx: Column, fill_value: float | None
) -> Column:
    """Extract a double ``field`` into an array with one value per period from ``start_idx`` on.

    ``entries`` must be an array of structs sorted by ascending ``date_idx``. Missing periods are
    filled with ``fill_value``. The result ends at the last entry.
    """

    def fill_gap_before(entry: Column, idx: Column) -> Column:
        expected_idx = coalesce(get(entries, idx - 1)["date_idx"] + 1, start_idx)
        gap = (entry["date_idx"] - expected_idx).cast("int")
        value = array(entry[field])
        padding = array_repeat(lit(fill_value).cast("double"), gap)
        return (
            when(gap == 0, value)
            .when(gap > 0, concat(padding, value))
            .otherwise(array())
        )

    return flatten(transform(entries, fill_gap_before))
