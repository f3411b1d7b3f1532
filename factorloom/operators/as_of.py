"""As-of joins for looking up a ticker's last known value on a given date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, explode, last, lit

from factorloom.operators.joins import materialize_lookup


def join_as_of(
    rows: DataFrame,
    observations: DataFrame,
    key: Sequence[str],
    value_col: str,
    **days: Column
) -> DataFrame:
    """Add a column per entry in ``days`` with the last ``value_col`` as of that date, or null.

    The lookup includes the date itself. ``observations`` must have one row per key and ``date``.
    ``rows`` is read twice. Only its distinct (key, date) pairs are sorted with the observations, so
    any number of rows can share a key without skewing the window.
    """
    lookup_keys = rows.select(
        *key, explode(array(*days.values())).alias("date")
    ).distinct()
    timeline = observations.select(*key, "date", value_col).unionByName(
        lookup_keys.withColumn("is_asked", lit(True)), allowMissingColumns=True
    )
    latest = last(value_col, ignorenulls=True).over(
        Window.partitionBy(*key).orderBy("date")
    )
    lookup = timeline.withColumn(value_col, latest).filter("is_asked").drop("is_asked")
    lookup = materialize_lookup(lookup)
    for name, day in days.items():
        renamed = lookup.toDF(*key, "_day", name)
        rows = (
            rows.withColumn("_day", day)
            .join(renamed, [*key, "_day"], "left")
            .drop("_day")
        )
    return rows
