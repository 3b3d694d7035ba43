"""Convert raw documents to training tokens: filter, deduplicate, mix and tokenize.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage
except the last returns rows of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.exact_dedup import drop_exact_duplicates
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.jobs import (
    read_table,
    source_weights,
    tokenize_documents,
    train_toxicity_model,
)
from tallyhouse.llm.mixing import MixConfig, mix_documents
from tallyhouse.llm.toxicity import drop_toxic
from tallyhouse.storage.scratch import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the ``labels`` table in `sf_dir`."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the highest id."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates by shingle similarity, keeping the highest id in each cluster."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated rows share an id."""
    return mix_documents(docs, MixConfig(source_weights))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each row and a digest of the decoded text."""
    return tokenize_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("jaccard_join", without_near_copies),
    ("source_mix", mixed),
    ("bpe", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
