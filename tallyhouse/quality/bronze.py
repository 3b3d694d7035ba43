"""Profile Bronze tables and identify data that Silver will set to null or drop."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_estimate,
    lit,
    map_from_arrays,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.casts import is_filled, is_missing
from tallyhouse.functions.dates import timestamp_literal
from tallyhouse.functions.logic import all_of, any_of
from tallyhouse.functions.money import coalesce_zero
from tallyhouse.functions.sketches import distinct_sketch
from tallyhouse.operators.frames import create_small_df, union_all
from tallyhouse.operators.sieve import KeyBloomFilter
from tallyhouse.plans.models import Models
from tallyhouse.plans.silver import TARGET_KEY, is_unparseable, parse_valid_rows
from tallyhouse.sources.specs import EMPLOYEES, SALES, SOURCES, TARGETS, Source
from tallyhouse.storage.warehouse import AUDIT, Warehouse

# Keys to profile: each table's first column, plus three composite keys.
CANDIDATE_KEYS = (
    *((source, tuple(source.columns)[:1]) for source in SOURCES),
    (SALES, SALES.key),
    (EMPLOYEES, ("employee_id", "version")),
    (TARGETS, TARGET_KEY),
)


def bronze_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, file and batch counts and the ingestion time range for each Bronze table."""
    models = Models.open(spark, data_dir)

    def summarize_source(source: Source) -> DataFrame:
        load_counts_df = (
            models.bronze(source)
            .groupBy("_source_file", "_batch_id", "_ingested_at")
            .agg(count("*").alias("rows"))
        )
        return load_counts_df.agg(
            lit(source.name).alias("table_name"),
            coalesce_zero(F.sum("rows")).alias("row_count"),
            count_distinct("_source_file").alias("file_count"),
            count_distinct("_batch_id").alias("batch_count"),
            F.min("_ingested_at").alias("first_ingested_at"),
            F.max("_ingested_at").alias("last_ingested_at"),
        )

    return union_all(map(summarize_source, SOURCES))


def profile_bronze_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and uniqueness of candidate keys to identify each table's grain."""
    models = Models.open(spark, data_dir)

    def profile_key(source: Source, key: Sequence[str]) -> DataFrame:
        has_key = all_of(is_filled(col(name)) for name in key)
        row_count = col("count")
        key_counts_df = models.bronze(source).groupBy(*key).count()
        return key_counts_df.agg(
            lit(source.name).alias("table_name"),
            lit(",".join(key)).alias("key_columns"),
            coalesce_zero(F.sum(row_count)).alias("row_count"),
            coalesce_zero(F.sum(when(~has_key, row_count))).alias("blank_rows"),
            count_if(has_key).alias("distinct_keys"),
            count_if(has_key & (row_count > 1)).alias("repeated_keys"),
            coalesce_zero(F.max(when(has_key, row_count))).alias("max_rows_per_key"),
        )

    return union_all(profile_key(source, key) for source, key in CANDIDATE_KEYS)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact missing and approximate distinct counts per payload column in one scan."""
    models = Models.open(spark, data_dir)
    unpivoted_df = union_all(
        models.bronze(source)
        .select(posexplode(array(*source.columns)).alias("place", "cell"))
        .withColumn("table", lit(table_idx))
        for table_idx, source in enumerate(SOURCES)
    )
    profiles_df = (
        unpivoted_df.withColumn(
            "value", when(~is_missing(col("cell")), xxhash64("cell"))
        )
        .groupBy("table", "place")
        .agg(
            count("*").alias("row_count"),
            (count("*") - count("value")).alias("missing_rows"),
            hll_sketch_estimate(distinct_sketch("value")).alias("distinct_values"),
        )
    )
    column_metadata = [
        {
            "table": table_idx,
            "place": column_idx,
            "table_name": source.name,
            "column_name": name,
        }
        for table_idx, source in enumerate(SOURCES)
        for column_idx, name in enumerate(source.columns)
    ]
    metadata_df = create_small_df(
        spark,
        column_metadata,
        "table int, place int, table_name string, column_name string",
    )
    return (
        metadata_df.join(profiles_df, ["table", "place"], "left")
        .drop("table", "place")
        .fillna(0)
    )


def quarantine_bad_values(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Copy Bronze rows with unparseable values to ``audit/quarantine``.

    Returns the occurrence count of each unparseable value by table, column and file.
    """
    warehouse = Warehouse(spark, warehouse_dir, data_dir)

    def find_unparseable_rows(source: Source) -> DataFrame:
        bronze_df = warehouse.bronze(source)
        unparseable = {
            name: is_unparseable(source, name) for name in source.typed_columns
        }
        bad_columns = array_compact(
            array(*[when(is_bad, name) for name, is_bad in unparseable.items()])
        )
        payload = map_from_arrays(lit(list(source.columns)), array(*source.columns))
        return bronze_df.filter(any_of(unparseable.values())).select(
            lit(source.name).alias("table_name"),
            bad_columns.alias("unreadable_columns"),
            payload.alias("payload"),
            *[name for name in bronze_df.columns if name not in source.columns],
        )

    quarantined_df = warehouse.table(AUDIT, "quarantine").replace(
        union_all(map(find_unparseable_rows, SOURCES))
    )
    return (
        quarantined_df.withColumn("column_name", explode("unreadable_columns"))
        .groupBy(
            "table_name",
            "column_name",
            col("_source_file").alias("source_file"),
            col("payload")[col("column_name")].alias("raw_value"),
        )
        .agg(count("*").alias("occurrences"))
    )


def sales_reload_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order lines loaded with conflicting values and how deduplication resolved them.

    ``tied`` flags lines with multiple variants at the latest ingestion time, where the file name
    and payload values break the tie.
    """
    bronze_df = Models.open(spark, data_dir).bronze(SALES)
    # Reloads are rare, so prefilter on the key and compare full rows only for possible duplicates.
    duplicate_filter = KeyBloomFilter(bronze_df.select(*SALES.key), only_repeated=True)
    candidates_df = parse_valid_rows(duplicate_filter.split(bronze_df).caught, SALES)

    load_order = struct("_ingested_at", "_source_file")
    variants_df = candidates_df.groupBy(
        *SALES.key, struct(*SALES.columns).alias("payload")
    ).agg(
        count("*").alias("rows"),
        F.min(load_order).alias("first"),
        F.max(load_order).alias("last"),
    )
    # There is a tie if and only if the max and min payloads at the latest ingestion time differ.
    last_ingested_at = col("last._ingested_at")
    reverse_timestamp = timestamp_literal(datetime.max) - last_ingested_at
    max_latest_payload = F.max(struct(last_ingested_at, "payload"))["payload"]
    min_latest_payload = F.min(struct(reverse_timestamp, "payload"))["payload"]
    return (
        variants_df.groupBy(*SALES.key)
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("variant_count"),
            F.min(struct("first", "payload"))["payload"]["net_amount"].alias(
                "first_net_amount"
            ),
            F.max(struct("last", "payload"))["payload"]["net_amount"].alias(
                "final_net_amount"
            ),
            (max_latest_payload != min_latest_payload).alias("tied"),
        )
        .filter("variant_count > 1")
    )
