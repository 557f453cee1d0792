import pytest


@pytest.fixture
def frame(spark):
    """Build a DataFrame from rows and a schema text, over several partitions."""
    return lambda rows, schema: spark.createDataFrame(rows, schema).repartition(3)
