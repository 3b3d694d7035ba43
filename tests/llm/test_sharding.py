import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, spark_partition_id

from tallyhouse.llm import jobs
from tallyhouse.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import make_df, read_rows
from tests.support.compare import assert_same_rows, to_multiset


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert len(slots_by_shard) == num_shards and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_job_shards_every_document_and_preserves_text(spark, sample_dir):
    rows = jobs.stratified_shards(spark, sample_dir).collect()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert_balanced_and_contiguous(rows, 40)


def test_shards_are_stratified_by_source(spark, as_on_a_cluster):
    sizes = {"hot": 1500, "b": 333, None: 100, "c": 3}
    docs_df = make_df(
        spark, [(i, "", source) for i, source in enumerate(Counter(sizes).elements())]
    )
    rows = assign_shards(docs_df, 7).collect()
    assert_balanced_and_contiguous(rows, 7)
    counts = Counter((row.shard, row.source) for row in rows)
    assert all(
        abs(counts[shard, source] - sizes[source] / 7) < 2
        for shard in range(7)
        for source in sizes
    )
    assert_same_rows(assign_shards(docs_df.repartition(3, "doc_id"), 7), rows)
    assert (
        to_multiset(assign_shards(docs_df, 7, seed=1)) & to_multiset(rows)
    ).total() < 20


def test_skewed_ids_are_distributed_across_tasks_and_shards(spark, as_on_a_cluster):
    rows = [(i, "", "a") for i in range(400)] + [
        (None, str(i), "a") for i in range(400)
    ]
    docs_df = make_df(spark, rows + [(-1, "again", "a")] * 400)
    sharded_df = assign_shards(
        docs_df.withColumn("tags", create_map("source", "text")), 4
    ).drop("tags")
    sharded_rows = sharded_df.withColumn("task", spark_partition_id()).collect()
    assert_same_rows([row[:3] for row in sharded_rows], docs_df)
    assert_balanced_and_contiguous(sharded_rows, 4)
    assert max(Counter(row.task for row in sharded_rows).values()) < 300
    for doc_id in (None, -1):
        assert (
            max(
                Counter(
                    row.shard for row in sharded_rows if row.doc_id == doc_id
                ).values()
            )
            < 150
        )


def test_assigns_shard_and_slot_to_every_edge_case_row(odd_docs, no_docs):
    sharded_df = assign_shards(odd_docs, 15)
    assert_same_rows(sharded_df.drop("shard", "slot"), odd_docs)
    assert_balanced_and_contiguous(sharded_df.select("shard", "slot").collect(), 15)
    assert assign_shards(no_docs, 3).isEmpty()


def test_writes_shard_files_in_slot_order(spark, as_on_a_cluster, tmp_path):
    docs_df = make_df(spark, [(i, f"text {i}", "ab"[i % 2]) for i in range(300)])
    write_shards(assign_shards(docs_df, 3), str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(100))
