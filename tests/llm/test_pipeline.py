import hashlib
from collections import Counter

import pyarrow as pa

import corpus_pipeline
from tallyhouse.storage.scratch import materialize
from tests.llm.corpora import mutate_words, make_df, prose, write_table
from tests.support.compare import assert_same_rows


def run_stages(spark, docs_df, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert not results or docs_df.columns == next(iter(results.values())).columns
        docs_df = results[name] = materialize(stage(spark, docs_df, data_dir))
    return results


def test_each_stage_produces_expected_output(spark, chance, data_dir):
    clean = [prose(chance, 100) for _ in range(240)]
    # "blorg" is a made-up insult.
    toxic = [
        [*prose(chance, 50), "blorg", *prose(chance, 48), "blorg"] for _ in range(60)
    ]
    near_duplicates = [mutate_words(chance, words, 1) for words in clean[10:20]]
    texts = [
        " ".join(words) for words in [*toxic, *clean[:10], *near_duplicates, *clean]
    ]
    write_table(data_dir, "labels", doc_id=range(20, 300), toxic=[1] * 40 + [0] * 240)
    docs_df = make_df(spark, [(i, text, "abc"[i % 3]) for i, text in enumerate(texts)])

    results = run_stages(spark, docs_df, data_dir)
    for name, min_doc_id in (
        ("toxicity", 60),
        ("exact_dedup", 70),
        ("jaccard_join", 80),
    ):
        assert_same_rows(results[name], docs_df.filter(f"doc_id >= {min_doc_id}"))
    mixed_rows = results["source_mix"].collect()
    assert Counter(row.source for row in mixed_rows) == {"a": 150, "b": 60, "c": 30}
    digests = [
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest())
        for row in mixed_rows
    ]
    assert_same_rows(results["bpe"].select("doc_id", "decoded_sha256"), digests)


def test_every_stage_handles_edge_cases(spark, odd_docs, data_dir):
    write_table(data_dir, "labels", doc_id=[1, 2, 7, None], toxic=[0, None, 0, 1])
    results = run_stages(spark, odd_docs, data_dir)
    assert results["toxicity"].columns == odd_docs.columns
    counts = [df.count() for df in results.values()]
    assert counts[:3] == [11, 7, 6] and counts[3] == counts[4] >= 10


def test_empty_corpus_returns_no_rows(spark, data_dir):
    ids = pa.array([], pa.int64())
    texts = pa.array([], pa.string())
    write_table(data_dir, "documents", doc_id=ids, text=texts, source=texts)
    write_table(data_dir, "labels", doc_id=ids, toxic=ids)
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
