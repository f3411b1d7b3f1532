"""Text corpus tables, and the id and text conventions shared by corpus operators.

Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Operators select only the
columns they need, so extra columns never collide with internal ones. Row-wise operators return one
row per input row. Operators that compare documents apply ``deduplicate_by_doc_id`` first. Texts are
never truncated, and an empty input produces an empty result with the usual schema.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, max_by, struct

from factorloom.operators.joins import broadcast_if_small, join_lookup
from factorloom.sources.scratch import materialize


@dataclass(frozen=True)
class Corpus:
    """Read-only access to a folder with one ``<name>.parquet`` file or directory per table."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the training documents: ``doc_id``, ``text`` and any additional columns."""
        return self._read("documents")

    def labels(self) -> DataFrame:
        """Read the labels for a subset of documents: ``doc_id`` and ``toxic`` (0 or 1)."""
        return self._read("labels")

    def pages(self) -> DataFrame:
        """Read the crawled web pages: ``page_id``, ``url`` and ``html``."""
        return self._read("pages")

    def benchmark(self) -> DataFrame:
        """Read the benchmark items to exclude from training data: ``item_id`` and ``text``."""
        return self._read("benchmark")

    def conversations(self) -> DataFrame:
        """Read the chat turns: ``conv_id``, ``turn``, ``role`` and ``text``."""
        return self._read("conversations")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text`` column."""
    return docs.select(col("doc_id").cast("long"), null_to_empty("text").alias("text"))


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns.

    Rows with a null id are dropped because results could not reference them. For duplicate ids,
    one row with the lexicographically greatest text is kept.
    """

    def keep_max_text(df: DataFrame) -> DataFrame:
        max_row = max_by(struct("*"), null_to_empty("text")).alias("row")
        return df.groupBy("doc_id").agg(max_row).select("row.*")

    return merge_duplicate_keys(
        docs.filter(col("doc_id").isNotNull()), "doc_id", keep_max_text
    )


def merge_duplicate_keys(
    df: DataFrame, key: str, merge: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``merge`` to rows with duplicate keys. Rows with unique keys are not shuffled."""
    duplicate_keys = materialize(
        df.groupBy(key).count().filter("count > 1").select(key)
    )
    if duplicate_keys.isEmpty():
        return df
    duplicate_keys = broadcast_if_small(duplicate_keys)
    merged = merge(df.join(duplicate_keys, key, "left_semi"))
    return _match_column_order(
        df, df.join(duplicate_keys, key, "left_anti").unionByName(merged)
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``rejected``."""
    return _match_column_order(
        docs, join_lookup(docs, rejected.select("doc_id"), ["doc_id"], "left_anti")
    )


def _match_column_order(reference_df: DataFrame, df: DataFrame) -> DataFrame:
    return df.select(*(f"`{name.replace('`', '``')}`" for name in reference_df.columns))
