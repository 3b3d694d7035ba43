"""Corpus jobs that each apply an operator to a whole table with its production settings.

`data_dir` holds Parquet tables: ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic),
``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html). When an operator produces
texts or token lists, its job returns their digests, which are cheap to store and compare.
"""

import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    size,
    to_json,
    transform,
    when,
)

from tallyhouse.llm import bpe
from tallyhouse.llm.bpe_vocabulary import load_vocabulary
from tallyhouse.llm.columns import text_or_empty
from tallyhouse.llm.exact_dedup import find_duplicate_groups
from tallyhouse.llm.extraction.main_text import (
    generate_synthetic_pages,
    extract_main_text,
    fit_extractor,
)
from tallyhouse.llm.jaccard_join import find_near_duplicate_clusters
from tallyhouse.llm.license_scan import scan_licenses
from tallyhouse.llm.mixing import MixConfig, build_mix_report
from tallyhouse.llm.search import quantize, find_top_matches
from tallyhouse.llm.secret_rules import GENERIC_RULES
from tallyhouse.llm.secret_scan import scan_secrets
from tallyhouse.llm.sharding import assign_shards
from tallyhouse.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)

TOKENIZER_FILE = "byte_bpe_50k.json"

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)

# Per-record overhead in a shard: an id and a length.
RECORD_BYTES = 16


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    groups = find_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for license phrases and notices.

    The base columns cover exact phrase matches only. The score is the best match: 1 for a phrase,
    otherwise the highest notice containment, or 0 if neither is found.
    """
    n_phrases = size("phrases").cast("bigint")
    max_containment = coalesce(array_max("notices.containment"), lit(0.0))
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        n_phrases.alias("n_base"),
        array_min("phrases.word").alias("first_word"),
        array_max("phrases.word").alias("last_word"),
        _concat_distinct(col("phrases.label")).alias("base_labels"),
        _concat_distinct(concat("phrases.label", "notices.label")).alias("labels"),
        when(n_phrases > 0, 1.0).otherwise(max_containment).alias("score"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(docs, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def top_k_search(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    query_every: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Find the top `k` inner-product matches for embeddings with ids divisible by `query_every`."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale)
    queries = vectors.filter(col("id") % query_every == 0)
    return find_top_matches(queries, vectors, k).withColumnRenamed("id", "vec_id")


def stratified_shards(
    spark: SparkSession, data_dir: str, shards: int = 40
) -> DataFrame:
    """Return each document's shard and slot, with its record size and checksum.

    Shards are balanced by row count. Adding one rebalances them all, so ``grown_shard`` is null.
    """
    content = text_or_empty("text")
    return assign_shards(read_table(spark, data_dir, "documents"), shards).select(
        "doc_id",
        (octet_length(content).cast("bigint") + RECORD_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    model = fit_extractor(generate_synthetic_pages(spark))
    return extract_main_text(read_table(spark, data_dir, "pages"), model).select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's target."""
    quota = col("quotas")[0]
    return build_mix_report(
        read_table(spark, data_dir, "documents"), MixConfig(source_weights)
    ).select(
        "doc_id",
        "size",
        quota["source_size"].alias("source_size"),
        quota["target"].alias("target"),
        (col("copies") * col("size")).alias("taken"),
        "copies",
    )


def secret_scan(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Find the spans containing secrets in each document. With a ledger, scan only new texts.

    The counts and the digest cover only the generic rules.
    """

    def filter_spans(kinds: list[str]) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(kinds))

    def format_spans(spans: Column) -> Column:
        texts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(texts, ",")

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return scan_secrets(read_table(spark, data_dir, "documents"), ledger_dir).select(
        "doc_id",
        *[
            size(filter_spans([kind])).cast("bigint").alias(f"n_{kind}")
            for kind in generic_kinds
        ],
        sha2(format_spans(filter_spans(generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return find_near_duplicate_clusters(read_table(spark, data_dir, "documents"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return tokenize_documents(read_table(spark, data_dir, "documents"), tokenizer).drop(
        "token_ids"
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit the model on two thirds of the labels, holding out the rest for evaluation."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(~_is_held_out()))


def source_weights(sources: Sequence[str | None]) -> dict[str | None, int]:
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def tokenize_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Return each row's token ids and digests. The default tokenizer is in ``TOKENIZER_DIR``."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    ids = col("token_ids")
    return bpe.encode_and_decode(docs, load_vocabulary(path)).select(
        "doc_id",
        size(ids).cast("bigint").alias("n_tokens"),
        sha2(btrim(to_json(ids), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        ids,
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1


def _concat_distinct(labels: Column) -> Column:
    return array_join(array_sort(array_distinct(labels)), ",")
