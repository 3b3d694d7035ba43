"""Force Spark to plan queries on small test inputs as it would on large inputs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def large_input_plans(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable automatic broadcast joins and AQE shuffle partition coalescing."""
    for key, value in _SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in _SETTINGS:
            spark.conf.unset(key)
