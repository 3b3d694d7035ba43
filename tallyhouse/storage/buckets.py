"""Read and write bucketed Parquet folders without a permanent catalog entry.

Spark only supports bucketing for catalog tables. These helpers register external tables and drop
them immediately, which leaves the data files and any plan that already references them intact.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, regexp_extract


def write_buckets(
    spark: SparkSession,
    writer: DataFrameWriter,
    path: str,
    key: Sequence[str],
    num_buckets: int,
) -> None:
    """Write Parquet files bucketed and sorted by `key`."""
    with _temp_table_name(spark) as table_name:
        writer.bucketBy(num_buckets, *key).sortBy(*key).saveAsTable(
            table_name, "parquet", path=path
        )


def read_bucketed(
    scan_df: DataFrame, path: str, key: Sequence[str], num_buckets: int
) -> DataFrame:
    """Read `path` as a bucketed table with `scan_df`'s schema, so joins on `key` need not shuffle it."""
    spark = scan_df.sparkSession
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({scan_df.schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({', '.join(key)}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


def bucket_id(key: Sequence[str], num_buckets: int) -> Column:
    """Return the bucket ID that Spark assigns to a row."""
    return pmod(F.hash(*key), lit(num_buckets))


def prune_buckets(scan_df: DataFrame, bucket_ids: Sequence[int]) -> DataFrame:
    """Filter a plain Parquet scan of a bucketed folder so it opens only the given buckets' files."""
    file_bucket_id = regexp_extract("_metadata.file_name", r"_(\d+)\.", 1).cast("int")
    return scan_df.filter(file_bucket_id.isin(bucket_ids))


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"tallyhouse_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
