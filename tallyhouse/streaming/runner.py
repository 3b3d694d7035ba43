"""Shared source readers, checkpointing and micro-batch execution for streaming jobs."""

import math
import posixpath
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallyhouse.operators.frames import create_small_df, union_all
from tallyhouse.operators.numbering import add_prefix_sum
from tallyhouse.sources import landing
from tallyhouse.sources.feeds import Feed
from tallyhouse.sources.specs import Source
from tallyhouse.storage.paths import StoragePath
from tallyhouse.storage.scratch import temporary_scratch
from tallyhouse.storage.table import Table
from tallyhouse.storage.warehouse import STREAMS, Warehouse

# Default size limit per source for a micro-batch. A single larger file is still read whole.
MAX_BATCH_BYTES = 64 * 2**30

# Maximum fraction of a table per micro-batch, so a restart replays only part of even a small backlog.
BATCH_SHARE = 0.4


class StreamJob:
    """A named streaming job whose checkpoint and state are stored in the warehouse.

    Each run processes the data that has arrived since the previous run, then terminates.
    """

    def __init__(self, warehouse: Warehouse, name: str, batch_bytes: int):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.name = name
        self.batch_bytes = batch_bytes

    def state(
        self, name: str, key: Sequence[str] = (), order: Sequence[str] = ()
    ) -> Table:
        """Return a state table private to this stream."""
        layer = f"{STREAMS}/{self.name}"
        return self.warehouse.table(
            layer, name, key=key, order=order, bucketed=bool(key)
        )

    def bronze_rows(self, source: Source) -> DataFrame:
        """Stream the committed rows of a Bronze table, starting with its historical export."""
        name, schema = source.name, source.bronze_schema
        self.warehouse.bronze_table(source).create()
        export_path = self.warehouse.export_path(name)
        history_streams = (
            [self._export(name, export_path, schema, lit(True))] if export_path else []
        )
        load_streams = [
            self._files(
                _committed_folders_glob(table), schema, **self._limit(table.path)
            )
            for table in self.warehouse.raw_tables(name, schema)
        ]
        return union_all([*history_streams, *load_streams])

    def landing_files(self, feed: Feed) -> DataFrame:
        """Stream new files from a feed's folder. A modified file is only reread under a new name."""
        table_path = landing.resolve_table_path(
            self.spark, self.warehouse.data_dir, feed.table
        )
        if table_path is None:
            arrivals_glob = _committed_folders_glob(self._note_arrivals(feed))
            return self._files(
                arrivals_glob, landing.LANDING_SCHEMA, maxFilesPerTrigger=1
            )
        in_folder = col("file_path").startswith(f"{feed.folder}/")
        return landing.with_landing_columns(
            self._export(feed.table, table_path, landing.TABLE_SCHEMA, in_folder)
        )

    def run(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, str], None]
    ) -> None:
        """Call `process_batch` with each micro-batch and its ID.

        A batch replayed after a restart keeps its ID. Tables skip writes whose label is already
        committed, so labelling writes with the batch ID gives exactly-once semantics.
        """

        def process_with_batch_id(batch_df: DataFrame, epoch_id: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with temporary_scratch():
                process_batch(
                    batch_df, str(uuid.uuid5(uuid.UUID(query_id), str(epoch_id)))
                )

        checkpoint = f"{self.warehouse.root}/{STREAMS}/{self.name}/checkpoint"
        writer = stream_df.writeStream.foreachBatch(process_with_batch_id).option(
            "checkpointLocation", checkpoint
        )
        writer.trigger(availableNow=True).start().awaitTermination()
        if not StoragePath(self.spark, f"{checkpoint}/commits").names():
            # No data has arrived yet. An empty batch creates the tables so they can be read.
            process_batch(create_small_df(self.spark, [], stream_df.schema), "empty")

    def _note_arrivals(self, feed: Feed) -> Table:
        """Record the feed's new files in the ``arrivals`` table, one partition per micro-batch."""
        arrivals_table = self.state("arrivals")
        files_df = landing.list_tree(self.spark, self.warehouse.data_dir, [feed.folder])
        if arrivals_table.is_written():
            files_df = files_df.join(arrivals_table.read(), "file_path", "left_anti")
        pending_df = add_prefix_sum(
            files_df, ["modified_at", "file_path"], "size_bytes", "before"
        )
        batch_index = expr(f"int(before div {self.batch_bytes})")
        if (
            max_batch_index := pending_df.agg(F.max(batch_index)).first()[0]
        ) is not None:
            arrivals_table.append(
                pending_df.repartitionById(max_batch_index + 1, batch_index).drop(
                    "before"
                )
            )
        return arrivals_table

    def _export(
        self, name: str, path: str, schema: str, predicate: Column
    ) -> DataFrame:
        if StoragePath(self.spark, path).is_file():
            export_df = self.spark.read.schema(schema).parquet(path).filter(predicate)
            path = self._cut_up(
                name, export_df, StoragePath(self.spark, path).size_bytes()
            )
        return self._files(path, schema, **self._limit(path)).filter(predicate)

    def _cut_up(self, name: str, export_df: DataFrame, size_bytes: int) -> str:
        """Split a single-file export into smaller files once, because Spark streams whole files."""
        split_table = self.state(f"{name}_pieces")
        if not split_table.is_written():
            num_batches = max(1 / BATCH_SHARE, size_bytes / self.batch_bytes)
            target_file_count = num_batches * self.spark.sparkContext.defaultParallelism
            split_table.replace(
                export_df,
                maxRecordsPerFile=math.ceil(export_df.count() / target_file_count),
            )
        return split_table.newest_folder()

    def _limit(self, folder: str) -> dict[str, int]:
        share_bytes = int(StoragePath(self.spark, folder).size_bytes() * BATCH_SHARE)
        return {"maxBytesPerTrigger": max(1, min(self.batch_bytes, share_bytes))}

    def _files(self, path: str, schema: str, **rate_limits: int) -> DataFrame:
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        reader = self.spark.readStream.options(maxFileAge="36500d", **rate_limits)
        return reader.load(path, "parquet", schema, recursiveFileLookup=True)


def _committed_folders_glob(table: Table) -> str:
    """Return a glob matching the writes committed so far. The next run picks up later commits."""
    folder_names = ",".join(map(posixpath.basename, table.live_folders()))
    return f"{table.path}/{{{folder_names or 'none'}}}"
