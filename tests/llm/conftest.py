import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import EDGE_CASE_ROWS, create_corpus_df, with_conflicting_columns


@pytest.fixture
def odd_docs(spark) -> DataFrame:
    """Edge-case corpus: nulls in every column, empty and very long texts, duplicate IDs and rows, and conflicting column names."""
    return with_conflicting_columns(create_corpus_df(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark) -> DataFrame:
    return create_corpus_df(spark, [])
