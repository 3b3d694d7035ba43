"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.storage.paths import StoragePath

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder accessible to all executors and return its path.

    It is deleted when the enclosing `temporary_scratch` block exits, or otherwise on application exit.
    """
    folder = f"{_get_checkpoint_dir(spark).rstrip('/')}/tallyhouse-{uuid.uuid4().hex}"
    delete_folder = StoragePath(spark, folder).make_temporary_folder()
    if cleanup := _cleanup.get():
        cleanup.callback(delete_folder)
    return folder


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """Delete this block's scratch folders on exit. DataFrames that read them must not outlive it."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to temporary Parquet files and read it back, so it is computed only once.

    This truncates lineage like a checkpoint, and also enables column pruning downstream and gives
    the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )
