"""Walk-forward stock ranking with a random forest that is retrained at the start of every year."""

import logging
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lag, sqrt, try_divide

from factorloom.functions.numeric import finite, null_to_zero
from factorloom.operators.calendar import Calendar
from factorloom.operators.returns import distinct_bars, ticker_window, with_returns
from factorloom.operators.rows import (
    resolve_duplicates,
    repartition_deterministically,
    estimate_num_partitions,
)
from factorloom.operators.signals import with_signals, with_trailing_sums, with_z_scores
from factorloom.sources.local import create_local_dataframe
from factorloom.sources.schemas import BAR_KEY, DATE, DOUBLE, STRING, schema_of
from factorloom.sources.scratch import materialize, new_scratch_folder
from factorloom.sources.tables import Partitioning, Table, several_open_files

log = logging.getLogger(__name__)

# Lookback window of each trailing return feature, in trading days.
RETURN_FEATURES = {"day": 1, "week": 5, "month": 22, "quarter": 63}
FEATURES = [*RETURN_FEATURES, "volatility", "liquidity", "volume_surge"]

_SCORES_SCHEMA = schema_of(date=DATE, ticker=STRING, ret=DOUBLE, score=DOUBLE)
_ROWS_PER_PARTITION = 1_000_000

# MLlib caches the training data, so concurrent fits are limited to this many partitions per core.
_PARTITIONS_PER_CORE = 4

# Without this metadata, MLlib would run an extra shuffle just to determine the vector size.
_FEATURE_VECTOR_METADATA = {"ml_attr": {"num_attrs": len(FEATURES)}}


def ranking_examples(bars: DataFrame) -> DataFrame:
    """Build ``ret`` and lagged features for each daily bar with at least a quarter of history.

    Features and return are z-scored within each date as ``<column>_z``, so a model trained on them
    learns relative performance rather than market direction.
    """
    calendar = Calendar.of(bars)
    deduplicated = resolve_duplicates(
        bars.select(*BAR_KEY, "close", "volume"), BAR_KEY, distinct_bars
    )
    num_partitions = estimate_num_partitions(
        bars, len(calendar.dates) * calendar.breadth
    )
    panel = calendar.index(
        with_returns(deduplicated.repartition(num_partitions, "ticker"))
    )
    log_traded_value = col("last_traded")
    month_days = RETURN_FEATURES["month"]
    signals = with_signals(panel, RETURN_FEATURES).withColumn(
        "last_traded",
        lag(finite(F.log(col("close") * col("volume")))).over(ticker_window()),
    )
    trailing_terms = {
        "squares": col("day") * col("day"),
        "traded": null_to_zero(log_traded_value),
        "traded_days": log_traded_value.isNotNull().cast("double"),
    }
    features = (
        with_trailing_sums(signals, month_days, **trailing_terms)
        .withColumn("volatility", sqrt(col("squares") / month_days))
        .withColumn("liquidity", try_divide("traded", "traded_days"))
        .withColumn("volume_surge", log_traded_value - col("liquidity"))
        .filter(col("quarter").isNotNull())
        .select("date", "ticker", "ret", *FEATURES)
    )
    return with_z_scores(materialize(features), ["ret", *FEATURES]).drop("n", *FEATURES)


def walk_forward_scores(
    examples: DataFrame,
    training_years: int = 3,
    trees: int = 20,
    depth: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Score each year's examples with a random forest trained on the previous ``training_years``.

    A year is skipped, and the skip logged, only if its training window is empty.
    """
    features = array_to_vector(array(*(f"{name}_z" for name in FEATURES)))
    regressor = RandomForestRegressor(
        labelCol="ret_z",
        predictionCol="score",
        numTrees=trees,
        maxDepth=depth,
        minInstancesPerNode=20,
        seed=seed,
    )
    spark = examples.sparkSession
    by_year = Partitioning("date", "year", gather=False)
    examples_table = Table(
        new_scratch_folder(spark, "examples"), examples.schema, by_year
    )
    with several_open_files(spark):
        examples_table.create(examples)
    yearly_counts = dict(
        examples_table.read().groupBy(F.year("date")).count().collect()
    )
    partitions_by_year = {}
    for year in sorted(yearly_counts):
        if num_rows := sum(
            yearly_counts.get(y, 0) for y in range(year - training_years, year)
        ):
            partitions_by_year[year] = math.ceil(num_rows / _ROWS_PER_PARTITION)
            log.info("%d is scored by a forest trained on %d examples", year, num_rows)
        else:
            log.info("%d is not scored: the years before it have no examples", year)
    if not partitions_by_year:
        return create_local_dataframe(spark, [], _SCORES_SCHEMA)

    def read_years(start_year: int, end_year: int) -> DataFrame:
        df = examples_table.read(date(start_year, 1, 1), date(end_year, 12, 31))
        return df.select(
            "*", features.alias("features", metadata=_FEATURE_VECTOR_METADATA)
        )

    def fit_and_score(year: int) -> DataFrame:
        train_df = read_years(max(year - training_years, date.min.year), year - 1)
        model = regressor.copy().fit(
            repartition_deterministically(train_df, BAR_KEY, partitions_by_year[year])
        )
        return model.transform(read_years(year, year)).select(*_SCORES_SCHEMA.names)

    # Each tree level waits for its slowest task, so fit years concurrently to use the idle cores.
    max_partitions = _PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    with ThreadPoolExecutor(
        max(max_partitions // max(partitions_by_year.values()), 1)
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit_and_score), year)
            for year in partitions_by_year
        ]
    return materialize(
        reduce(DataFrame.unionByName, (future.result() for future in futures))
    )
