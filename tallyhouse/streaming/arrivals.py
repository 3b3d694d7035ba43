"""Ingest files as they arrive, with exactly-once semantics."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.frames import create_small_df
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.plans.bronze import Batch, load_feeds
from tallyhouse.plans.facts import returns_fact
from tallyhouse.plans.models import Models
from tallyhouse.plans.rebuild import next_load_time
from tallyhouse.plans.silver import parse_valid_rows
from tallyhouse.sources import feeds
from tallyhouse.sources.specs import RETURNS, SALES
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.runner import MAX_BATCH_BYTES, StreamJob


def stream_load_sales_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Load and log the sales files added since the last run, and return all rows loaded so far."""
    warehouse = Warehouse(spark, warehouse_dir, data_dir)
    job = StreamJob(warehouse, "load_sales_files", batch_bytes)

    def process_batch(files_df: DataFrame, batch_id: str) -> None:
        load_feeds(warehouse, files_df, [feeds.SALES], Batch(batch_id))

    job.run(job.landing_files(feeds.SALES), process_batch)
    return warehouse.bronze_table(SALES).read().drop("_ingested_at", "_batch_id")


def stream_returns_to_fact(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Load new returns files into Bronze, upsert them into the fact table, and return its rows.

    Files can arrive out of order, but their names contain their date. All files in the stream
    therefore share one load time, later than any in the history, so the greatest file name takes
    precedence during deduplication. A rebuild from Bronze produces the same fact table.
    """
    models = Models.for_update(spark, data_dir, warehouse_dir)
    job = StreamJob(models.warehouse, "returns_to_fact", batch_bytes)
    if not models.is_stored("fact_returns"):
        models.build("fact_returns")
    load_time_state = job.state("load_time")
    if not load_time_state.is_written():
        initial_state = {"loaded_at": next_load_time(models, [RETURNS])}
        load_time_state.replace(
            create_small_df(spark, [initial_state], "loaded_at timestamp_ntz")
        )
    loaded_at = load_time_state.read().first().loaded_at
    returns_state = job.state("returns", RETURNS.key, RETURNS.load_order)
    fact_table = models.table("fact_returns")

    def process_batch(files_df: DataFrame, batch_id: str) -> None:
        bronze_dfs = load_feeds(
            models.warehouse, files_df, [feeds.RETURNS], Batch(batch_id, loaded_at)
        )
        valid_df = parse_valid_rows(bronze_dfs[RETURNS.name], RETURNS)
        upserted_df = returns_state.upsert(
            latest_per_key(valid_df, returns_state.key, returns_state.order), batch_id
        )
        fact_table.upsert(
            returns_fact(returns_state.read_matching(upserted_df.select(*RETURNS.key))),
            batch_id,
        )

    job.run(job.landing_files(feeds.RETURNS), process_batch)
    return fact_table.read()
