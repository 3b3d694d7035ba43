"""A merge-on-read Parquet table with atomic writes.

Overwriting a Parquet folder in place loses data if the job fails midway. Instead, every write goes
to a new numbered subfolder and is committed once Spark adds the ``_SUCCESS`` marker::

    000001-full-<label>       a full snapshot, which supersedes all earlier folders
    000002-added-<label>      appended rows
    000003-changed-<label>    upserted rows, which replace existing rows with the same key

The cost of an upsert therefore depends on its input size rather than the table size. This module
never deletes files; `Table.obsolete_folders` lists what a retention job can remove. Only one
application may write to a table at a time.
"""

import math
import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, month, struct, when, year
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from tallyhouse.operators.frames import create_small_df, union_all
from tallyhouse.operators.latest import trim_order_columns, latest_per_key
from tallyhouse.operators.sieve import split_by_keys, split_duplicate_candidates
from tallyhouse.storage.buckets import (
    read_bucketed,
    bucket_id,
    prune_buckets,
    write_buckets,
)
from tallyhouse.storage.paths import StoragePath

_FULL = "full"
_ADDED = "added"
_CHANGED = "changed"
_FOLDER_NAME = re.compile(
    rf"(\d+)-({_FULL}|{_ADDED}|{_CHANGED})-(.+?)(?:\.(\d+)-buckets)?"
)
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
_CHANGE_COLUMNS = [
    StructField("_deleted", BooleanType()),
    StructField("_revision", IntegerType()),
]
_MONTH_COLUMN = "year_month"

# Compact at the first threshold if the change writes total at least 10% of the base size, and always
# at the second. This bounds both read and write amplification.
_COMPACT_AFTER_CHANGES = 8
_MAX_CHANGE_WRITES = 32

# Target maximum rows per bucket. A single task sorts each bucket, so larger tables get more buckets.
BUCKET_ROWS = 500_000


class _Write(NamedTuple):
    number: int
    kind: str
    label: str
    buckets: int
    folder: str


class Table:
    """A table stored as a folder of versioned Parquet writes.

    Args:
        schema: DDL schema, which allows the table to be read before its first write.
        key: Non-null primary key columns. Required for upserts.
        order: Ordering columns for deduplication: the row with the greatest values is kept for
            each key. If omitted, or on a tie, the most recently written row is kept.
        bucketed: Bucket full snapshots by the key, so that reads shuffle only the changes.
        by_month_of: Partition full snapshots by the month of this date column instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        key: Sequence[str] = (),
        order: Sequence[str] = (),
        bucketed: bool = False,
        by_month_of: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.order = list(order)
        self.bucketed = bucketed
        self.by_month_of = by_month_of
        self._schema = StructType.fromDDL(schema) if schema else None

    def create(self) -> None:
        """Create the table folder if it does not exist."""
        StoragePath(self.spark, self.path).make_folder()

    def is_written(self) -> bool:
        return bool(self._live_writes())

    def read(
        self, columns: Sequence[str] = (), months: tuple[int, int] | None = None
    ) -> DataFrame:
        """Return the current rows. Later writes do not affect the returned DataFrame.

        Args:
            columns: Columns to select. Avoids reading unneeded columns when merging changes.
            months: Inclusive range of months to read, such as ``(202401, 202403)``.
        """
        base_writes, change_writes = _split_base_and_changes(self._live_writes())
        df = self._scan(base_writes or change_writes, months)
        if base_writes and change_writes:
            changes_df = self._scan(change_writes)
            if len(base_writes) == 1 and base_writes[0].buckets:
                df = read_bucketed(
                    df, base_writes[0].folder, self.key, base_writes[0].buckets
                )
                df = self._apply(df, changes_df, columns or df.columns)
            else:
                candidates_df, unchanged_df = split_by_keys(
                    df, changes_df.select(*self.key)
                )
                df = self._apply(candidates_df, changes_df, columns or df.columns)
                df = df.unionByName(unchanged_df.select(*df.columns))
        elif change_writes:
            candidates_df, unique_df = split_duplicate_candidates(df, self.key)
            df = self._resolve(candidates_df, columns or df.columns).unionByName(
                _drop_tombstones(unique_df)
            )
        if months:
            df = df.filter(self._month().between(*months))
        return df.select(*columns) if columns else df

    def read_matching(
        self, lookup_df: DataFrame, ignoring: str | None = None
    ) -> DataFrame:
        """Return the current rows that match a row of `lookup_df` on all of its columns.

        The lookup columns must be immutable for a given key. Pass the label of the last upsert as
        `ignoring` to read the state before that upsert. The scan is pruned to the buckets of the
        lookup keys and, within files, to the min/max range of the first lookup column.
        """
        base_writes, change_writes = _split_base_and_changes(
            [w for w in self._live_writes() if w.label != ignoring]
        )
        num_buckets = (
            base_writes[0].buckets
            if len(base_writes) == 1 and lookup_df.columns == self.key
            else 0
        )
        first_col = col(lookup_df.columns[0])
        buckets_agg = collect_set(bucket_id(lookup_df.columns, num_buckets or 1))
        min_value, max_value, bucket_ids = lookup_df.agg(
            F.min(first_col), F.max(first_col), buckets_agg
        ).first()

        scans = [self._scan(change_writes)] if change_writes else []
        if base_writes or not change_writes:
            base_df = self._scan(base_writes)
            scans.append(prune_buckets(base_df, bucket_ids) if num_buckets else base_df)
        candidates_df = split_by_keys(
            union_all(scans).filter(first_col.between(min_value, max_value)), lookup_df
        ).caught
        matched_df = candidates_df.join(
            lookup_df, lookup_df.columns, "left_semi"
        ).select(*candidates_df.columns)
        return (
            self._resolve(matched_df, matched_df.columns)
            if change_writes
            else matched_df
        )

    def replace(
        self,
        rows: DataFrame,
        label: str | None = None,
        in_buckets: bool = True,
        **writer_options,
    ) -> DataFrame:
        """Replace the table contents with a new full snapshot and return the written rows.

        If `in_buckets` is false, bucketing and its shuffle are deferred until the next compaction.
        """
        has_layout = bool(self.by_month_of) or (self.bucketed and in_buckets)
        return self._write(rows, _FULL, label, has_layout, **writer_options)

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append rows and return them as written. Skips the write if `label` is already committed."""
        return self._write(rows, _ADDED, label)

    def upsert(
        self, rows: DataFrame, label: str | None = None, delete_if: str | None = None
    ) -> DataFrame:
        """Insert or update rows, which must be unique by key, and return them as written.

        Skips the write if `label` is already committed. `delete_if` names an extra Boolean column
        that flags the keys to delete.
        """
        if not self.key:
            raise ValueError(f"{self.path} has no key to upsert by")
        if not self._finished_write(label) and self._needs_compaction():
            self.compact()
        is_deleted = col(delete_if) if delete_if else lit(False)
        columns = [name for name in rows.columns if name != delete_if]
        return self._write(
            rows.select(*columns, is_deleted.alias("_deleted")), _CHANGED, label
        )

    def compact(self) -> None:
        """Merge all changes into a new full snapshot."""
        self.replace(self.read())

    def live_folders(self) -> list[str]:
        """Return the folders of committed writes that have not been superseded, newest first."""
        return [write.folder for write in self._live_writes()]

    def newest_folder(self) -> str:
        return self.live_folders()[0]

    def newest_label(self) -> str:
        """Return the label of the latest committed write, or an empty string if there is none."""
        return next((write.label for write in self._live_writes()), "")

    def obsolete_folders(self) -> list[str]:
        """Return the folders of superseded and aborted writes, which new readers do not need."""
        live_writes = self._live_writes()
        latest_revision = max((write.number for write in live_writes), default=0)
        return [
            w.folder
            for w in self._all_writes()
            if w.number < latest_revision and w not in live_writes
        ]

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        label: str | None,
        has_layout: bool = False,
        **options,
    ) -> DataFrame:
        self._schema = rows.drop("_deleted").schema
        write = self._finished_write(label)
        if not write:
            write = self._save(rows, kind, label, has_layout, options)
            if (
                has_layout
                and not StoragePath(self.spark, write.folder).has_visible_entries()
            ):
                # An empty bucketed or partitioned write produces no data file to infer the schema from.
                write = self._save(rows.limit(0), kind, label, False, options)
        return self._scan([write]).drop("_deleted", "_revision")

    def _save(
        self,
        rows: DataFrame,
        kind: str,
        label: str | None,
        has_layout: bool,
        options: dict,
    ) -> _Write:
        revision = 1 + max((write.number for write in self._all_writes()), default=0)
        name = f"{revision:06d}-{kind}-{label or uuid.uuid4()}"
        options = {**options, **_SUCCESS_MARKER_OPTIONS}
        if kind == _CHANGED:
            rows = rows.withColumn("_revision", lit(revision))
        if not has_layout:
            rows.write.options(**options).parquet(f"{self.path}/{name}")
        elif self.by_month_of:
            rebalanced_df = rows.withColumn(_MONTH_COLUMN, self._month()).hint(
                "rebalance", _MONTH_COLUMN
            )
            writer = rebalanced_df.sortWithinPartitions(
                _MONTH_COLUMN, self.by_month_of
            ).write.options(**options)
            writer.partitionBy(_MONTH_COLUMN).parquet(f"{self.path}/{name}")
        else:
            num_buckets = self._bucket_count(rows)
            name += f".{num_buckets}-buckets"
            writer = rows.repartition(num_buckets, *self.key).write.options(**options)
            write_buckets(
                self.spark, writer, f"{self.path}/{name}", self.key, num_buckets
            )
        return self._named([name])[0]

    def _bucket_count(self, rows: DataFrame) -> int:
        min_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        max_buckets = int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        return min(max_buckets, max(min_buckets, math.ceil(rows.count() / BUCKET_ROWS)))

    def _month(self) -> Column:
        return year(self.by_month_of) * 100 + month(self.by_month_of)

    def _apply(
        self, base_df: DataFrame, changes: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """Merge the latest change for each key into the base rows in a single pass."""
        order_cols = trim_order_columns(self.order, columns)
        required_cols = {*columns, *order_cols, self.by_month_of} - set(self.key)
        value_cols = [name for name in base_df.columns if name in required_cols]
        latest_df = latest_per_key(changes, self.key, [*order_cols, "_revision"])
        old_row = struct(lit(False).alias("_deleted"), *value_cols).alias("old")
        new_row = struct("_deleted", *value_cols).alias("new")
        joined_df = base_df.select(*self.key, old_row).join(
            latest_df.select(*self.key, new_row), self.key, "full"
        )
        keep_old = col("new").isNull()
        if order_cols:
            sort_keys = [
                struct(*[f"{side}.{name}" for name in order_cols])
                for side in ("old", "new")
            ]
            keep_old |= sort_keys[0] > sort_keys[1]
        merged_row = when(keep_old, col("old")).otherwise(col("new"))
        merged_cols = [merged_row[name].alias(name) for name in value_cols]
        merged_df = joined_df.filter(~merged_row["_deleted"]).select(
            *self.key, *merged_cols
        )
        return merged_df.select(
            *[name for name in base_df.columns if name in merged_df.columns]
        )

    def _resolve(self, candidates_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        order_cols = [*trim_order_columns(self.order, columns), "_revision"]
        return _drop_tombstones(latest_per_key(candidates_df, self.key, order_cols))

    def _scan(
        self, writes: list[_Write], months: tuple[int, int] | None = None
    ) -> DataFrame:
        if not writes and self._schema is None:
            raise FileNotFoundError(f"{self.path} has not been written yet")
        if not writes:
            return create_small_df(self.spark, [], self._schema)
        reader = self.spark.read
        if self._schema is not None:
            change_fields = _CHANGE_COLUMNS if writes[0].kind == _CHANGED else []
            reader = reader.schema(StructType([*self._schema, *change_fields]))
        df = reader.parquet(*[write.folder for write in writes])
        if _MONTH_COLUMN not in df.columns:
            return df
        return (df.filter(col(_MONTH_COLUMN).between(*months)) if months else df).drop(
            _MONTH_COLUMN
        )

    def _needs_compaction(self) -> bool:
        base_writes, change_writes = _split_base_and_changes(self._live_writes())
        if not _COMPACT_AFTER_CHANGES <= len(change_writes) < _MAX_CHANGE_WRITES:
            return len(change_writes) >= _MAX_CHANGE_WRITES
        return 10 * self._size_bytes(change_writes) >= self._size_bytes(base_writes)

    def _size_bytes(self, writes: list[_Write]) -> int:
        return sum(
            StoragePath(self.spark, write.folder).size_bytes() for write in writes
        )

    def _live_writes(self) -> list[_Write]:
        live_writes = []
        for write in self._finished_writes():
            live_writes.append(write)
            if write.kind == _FULL:
                break
        return live_writes

    def _finished_write(self, label: str | None) -> _Write | None:
        return label and next(
            (w for w in self._finished_writes() if w.label == label), None
        )

    def _finished_writes(self) -> list[_Write]:
        return self._named(
            StoragePath(self.spark, self.path).names_holding("_SUCCESS")
        )[::-1]

    def _all_writes(self) -> list[_Write]:
        return self._named(StoragePath(self.spark, self.path).names())

    def _named(self, names: list[str]) -> list[_Write]:
        return sorted(
            _Write(
                int(match[1]),
                match[2],
                match[3],
                int(match[4] or 0),
                f"{self.path}/{match[0]}",
            )
            for match in filter(None, map(_FOLDER_NAME.fullmatch, names))
        )


def _drop_tombstones(changes: DataFrame) -> DataFrame:
    return changes.filter(~col("_deleted").eqNullSafe(True)).drop(
        "_revision", "_deleted"
    )


def _split_base_and_changes(writes: list[_Write]) -> tuple[list[_Write], list[_Write]]:
    return [w for w in writes if w.kind != _CHANGED], [
        w for w in writes if w.kind == _CHANGED
    ]
