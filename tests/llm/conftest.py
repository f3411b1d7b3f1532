"""Fixtures for the sample corpus and for tables with edge-case ids."""

import pytest
from pyspark.sql import DataFrame

from factorloom.llm.corpus import Corpus
from tests.llm.support import DOCUMENTS_SCHEMA, documents, with_clashing_columns
from tests.support import frame, get_sample_folder


@pytest.fixture(scope="session")
def corpus(spark) -> Corpus:
    return Corpus(spark, get_sample_folder("sf0.01"))


@pytest.fixture(scope="session")
def sample_texts(corpus) -> dict[int, str]:
    return dict(sorted(corpus.documents().select("doc_id", "text").collect()))


@pytest.fixture
def no_documents(spark) -> DataFrame:
    return documents(spark, [])


@pytest.fixture
def odd_ids(spark) -> DataFrame:
    """Documents with a null id, a duplicate row, an id with two texts, and the int64 limits."""
    rows = [(None, "lost"), (1, "same"), (1, "same"), (2, None), (2, "same")]
    rows += [(-(2**63), "least"), (2**63 - 1, "least")]
    return with_clashing_columns(frame(spark, rows, DOCUMENTS_SCHEMA))
