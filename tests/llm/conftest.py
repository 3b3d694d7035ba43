import random

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import CLASHING_NAMES, EDGE_CASE_ROWS, make_df


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.fixture
def odd_docs(spark):
    """Return the edge-case documents, with extra columns to test for name collisions."""
    return make_df(spark, EDGE_CASE_ROWS).select(
        "*", *[lit("x").alias(name) for name in CLASHING_NAMES]
    )


@pytest.fixture
def no_docs(spark):
    return make_df(spark, [])
