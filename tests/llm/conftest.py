"""Enable the query plan scalability check for every Spark test in this package."""

import pytest


@pytest.fixture
def spark(spark, scalable_plans):
    return spark
