"""Test texts and helpers. All texts, including any insults and credentials, are synthetic."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CLASHING_COLUMNS = """count n score predicted ids spans found length prefix digest keep_id kept group_size
    bits fingerprint component_id node root cuts routes start end shard host path rule verdict probe
    salt salts leaks row word key a.b""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  WORDS",
    "it's  I'll\n\n they've 12345 ,,, x ",
    "no\u00a0break \u2003 wide\u3000 \x85 next\x1c\x1f \u2028 line",
    "Straße İstanbul ÀÉ e\u0301 日本語のテキスト \U0001f642\U0001f469\u200d\U0001f52c \x00 \ufffd",
    "<|endoftext|> is only text here",
    "a" * 3001,
]


def generate_text(seed: object, n_words: int) -> str:
    """Generate synthetic text with a few frequent words and many rare ones."""
    rng = random.Random(seed)
    syllables = "ba de fi go ku la me ni po ru sa te vi wo zu ñé".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition DataFrame of texts with ids from 0 and clashing extra columns."""
    return with_clashing_columns(
        frame(spark, list(enumerate(texts)), DOCUMENTS_SCHEMA)
    ).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns named like the operators' internal columns to expose name collisions."""
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS))


def collect_by_id(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, ordered by the first column of ``df``."""
    rows = df.orderBy(df.columns[0]).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def query_documents(query: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the ``documents`` table in ``folder``."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        return connection.sql(query).to_arrow_table()


def get_tokenizer_path(name: str) -> str:
    """Return the path to a public tokenizer vocabulary."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)
