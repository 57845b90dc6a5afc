import pytest

from tests.support import settings

# Use tiny Arrow batches and disable coalescing so small data hits batch and partition boundaries.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 3,
}


@pytest.fixture(scope="package", autouse=True)
def fragmented(spark):
    with settings(spark, SMALL_BATCH_CONF):
        yield
