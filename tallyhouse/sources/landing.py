"""Read the landing area as a DataFrame with one row per pending file.

The landing area is either the ``landing`` directory tree or equivalent tables, which scale to
millions of small files. Each row has the relative ``file_path``, ``modified_at`` and
``size_bytes``, plus either ``file_bytes`` (tables) or ``location`` (directory tree).
"""

from collections.abc import Iterable
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.operators.frames import create_small_df, union_all
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.sources import landing_tree
from tallyhouse.storage.paths import StoragePath
from tallyhouse.storage.scratch import materialize

TABLE_SCHEMA = "file_path string, modified_at timestamp_ntz, file_bytes binary"
LANDING_SCHEMA = f"{TABLE_SCHEMA}, size_bytes bigint, location string"

LANDING_FILES = "landing_files"
LANDING_WORKBOOKS = "landing_workbooks"
LANDING_FOLDER = "landing"

cloudpickle.register_pickle_by_value(landing_tree)


def read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all files from ``landing_files`` in `data_dir`, falling back to the directory tree."""
    if path := resolve_table_path(spark, data_dir, LANDING_FILES):
        return read_table(spark, path)
    return list_tree(spark, data_dir, [""], with_subfolders=True)


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return the path of the named landing table, falling back to ``landing_files``.

    Returns None if neither exists, meaning the directory tree should be used.
    """
    paths = (f"{data_dir}/{table}.parquet" for table in (name, LANDING_FILES))
    return next((path for path in paths if StoragePath(spark, path).exists()), None)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the files stored in a landing table."""
    return with_landing_columns(spark.read.schema(TABLE_SCHEMA).parquet(path))


def with_landing_columns(df: DataFrame) -> DataFrame:
    """Add ``size_bytes`` and a null ``location`` to a batch or streaming landing table read."""
    size = octet_length("file_bytes").cast("bigint")
    return df.withColumns({"size_bytes": size, "location": lit(None).cast("string")})


def list_tree(
    spark: SparkSession,
    data_dir: str,
    folders: Iterable[str],
    with_subfolders: bool = False,
) -> DataFrame:
    """Eagerly list the files in the given landing folders on executors, without reading them."""
    root = StoragePath(spark, f"{data_dir}/{LANDING_FOLDER}")
    if not root.exists():
        raise FileNotFoundError(f"{data_dir} has no landing area")
    list_folders = partial(landing_tree.list_folders, root.uri())
    schema = from_arrow_schema(landing_tree.ENTRY_SCHEMA, prefer_timestamp_ntz=True)
    pending_df = create_small_df(
        spark, [{"folder": folder} for folder in folders], "folder string"
    )
    level_dfs = []
    while not level_dfs or with_subfolders and not pending_df.isEmpty():
        level_dfs.append(materialize(pending_df.mapInArrow(list_folders, schema)))
        subfolders_df = (
            level_dfs[-1].where("NOT is_file").select(col("file_path").alias("folder"))
        )
        pending_df = subfolders_df.repartition(
            spark.sparkContext.defaultParallelism, "folder"
        )
    return (
        union_all(level_dfs)
        .where("is_file")
        .select(
            "file_path",
            "modified_at",
            lit(None).cast("binary").alias("file_bytes"),
            "size_bytes",
            concat(lit(f"{root.uri()}/"), "file_path").alias("location"),
        )
    )


def select_latest_files(files_df: DataFrame, group_keys: list[str]) -> DataFrame:
    """Return the most recently modified ``file_path`` per group, breaking ties by smallest path."""
    min_paths_df = files_df.groupBy(*group_keys, "modified_at").agg(
        F.min("file_path").alias("file_path")
    )
    return latest_per_key(min_paths_df, group_keys, ["modified_at"]).select("file_path")


def repartition_files(files_df: DataFrame, landing_df: DataFrame) -> DataFrame:
    """Repartition files across all cores unless `landing_df` already has enough partitions."""
    cores = landing_df.sparkSession.sparkContext.defaultParallelism
    splits = landing_df.rdd.getNumPartitions()
    return (
        files_df
        if splits >= 4 * cores
        else files_df.repartition(max(cores, splits), "file_path")
    )
