"""Score toxicity by comparing a text's likelihood under toxic and non-toxic language models.

Spark counts the bigrams in the labelled documents. Both models are built from a capped number of
the most frequent ones and serialized with the tasks, so scoring is a single pass with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    broadcast,
    col,
    exp,
    greatest,
    lit,
    log1p,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import (
    map_texts,
    slice_by_bytes,
    get_start_offsets,
    sanitize_text,
)
from tallyhouse.llm.columns import named, unique_column_name, text_or_empty
from tallyhouse.llm.kneser_ney import (
    CLASSES,
    TOKEN_BITS,
    TOKEN_MASK,
    ClassLanguageModels,
    extract_bigrams,
    estimate_language_models,
)
from tallyhouse.llm.minhash import compute_minhashes
from tallyhouse.storage.scratch import materialize

TOXICITY_THRESHOLD = 0.7

# The per-token log-likelihood ratio scales linearly up to about this value, logarithmically above.
_EVIDENCE_SCALE = 0.01

# MinHash count and shingle size in words. Examples that share any MinHash value are duplicates.
_COPY_MARKS, _COPY_SHINGLE_WORDS = 4, 5

_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class language models and the logistic calibration of their log-likelihood ratio."""

    models: ClassLanguageModels
    slope: float
    intercept: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    max_ngrams: int = 250_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model on the documents whose `label_col` in `labels` is 0 or 1.

    Null ids and labels are ignored, and an id with both labels is toxic. Unless both classes are
    present, every text gets the same score: the smoothed toxic fraction, or 0.5 with no examples.

    Args:
        max_examples: Maximum number of labels to use. They are sampled by a hash of the id and
            broadcast to avoid shuffling the corpus.
        max_ngrams: Maximum vocabulary size, applied separately to tokens and bigrams.
    """
    sampled_labels = (
        labels.select(
            named(id_col).alias("id"), named(label_col).cast("int").alias("label")
        )
        .where(col("id").isNotNull() & col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )
    texts = docs.select(
        named(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    examples = materialize(
        texts.join(broadcast(sampled_labels), "id")
        .withColumn("marks", map_texts(_compute_fingerprints, "text", "array<bigint>"))
        .withColumn("row", monotonically_increasing_id())
    )
    models = _fit_models(_deduplicate_examples(examples), max_ngrams)
    log_ratio = _scaled_log_likelihood_ratio(_log_likelihoods(models, "text"))
    scored = examples.select("id", "label", log_ratio.alias("evidence"))
    per_label = (
        scored.groupBy("id", "label").agg(F.max("evidence").alias("evidence")).toArrow()
    )
    return ToxicityModel(models, *_fit_platt_scaling(per_label.sort_by("id")))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 that depends only on each row's full text.

    Also adds ``log_likelihoods``, the text's mean per-token log-probability under the ``ordinary``
    and ``toxic`` models. Null texts and texts with no letters or digits score 0.
    """
    temp_col = unique_column_name(docs, "both")
    logit = model.slope * _scaled_log_likelihood_ratio(col(temp_col)) + model.intercept
    has_words = text_or_empty(text_col).rlike(r"[\p{L}\p{N}]")
    score = when(has_words, 1 / (1 + exp(-logit))).otherwise(0.0)
    scored = docs.withColumn(temp_col, _log_likelihoods(model.models, text_col))
    return scored.withColumns({"log_likelihoods": col(temp_col), "score": score}).drop(
        temp_col
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = TOXICITY_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    wrapped = docs.select(struct("*").alias("row"), named(text_col).alias("text"))
    return (
        score_toxicity(wrapped, model).where(col("score") < threshold).select("row.*")
    )


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    minhashes, _ = compute_minhashes(texts, _COPY_SHINGLE_WORDS, _COPY_MARKS)
    return pa.array(minhashes.tolist(), pa.list_(pa.int64()))


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Remove exact and near duplicates so that a heavily duplicated text cannot bias the models.

    At most one row is kept per labelled id, which bounds the broadcast size.
    """
    canonical_rows = (
        examples.select("id", "row", "label", posexplode("marks"))
        .groupBy("label", "pos", "col")
        .agg(F.min(struct("id", "row")).alias("first"))
        .groupBy("first")
        .count()
        .where(col("count") == _COPY_MARKS)
        .groupBy("first.id")
        .agg(F.min("first.row").alias("row"))
    )
    return examples.join(broadcast(canonical_rows), "row", "left_semi").select(
        "text", "label"
    )


def _count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each bigram's document frequency by class within each batch."""

    def extract_distinct_per_text(texts: pa.Array) -> np.ndarray:
        bigrams, counts = extract_bigrams(texts)
        return np.concatenate(
            [pd.unique(doc) for doc in np.split(bigrams, get_start_offsets(counts)[1:])]
        )

    for batch in batches:
        labels = batch["label"].to_numpy()
        for label in np.unique(labels):
            texts = batch["text"].filter(labels == label)
            doc_bigrams = np.concatenate(
                [
                    extract_distinct_per_text(texts[chunk])
                    for chunk in slice_by_bytes(texts)
                ]
            )
            bigrams, counts = np.unique(doc_bigrams, return_counts=True)
            class_counts = [
                (counts * (label == class_id)).astype(np.int32) for class_id in (0, 1)
            ]
            table = pa.table([bigrams, *class_counts], ["bigram", *CLASSES])
            yield from table.to_batches(max_chunksize=2**16)


def _fit_models(examples: DataFrame, max_ngrams: int) -> ClassLanguageModels:
    sums = [F.sum(name).alias(name) for name in CLASSES]
    partial_counts = examples.mapInArrow(
        _count_bigrams, "bigram bigint, ordinary int, toxic int"
    )
    bigrams = materialize(
        partial_counts.repartition("bigram").groupBy("bigram").agg(*sums)
    )
    n_ordinary, n_toxic, n_types = (
        total or 0 for total in bigrams.agg(*sums, F.count("*")).first()
    )
    toxic_fraction = (n_toxic + 1) / (n_ordinary + n_toxic + 2)

    # Each distinct bigram adds 1 to its token's continuation count, split by its class frequencies.
    total_count = col("ordinary") + col("toxic")
    token = col("bigram").bitwiseAND(TOKEN_MASK)
    continuation_counts = bigrams.select(
        token, *(col(name) / total_count for name in CLASSES), lit(0)
    )
    context_counts = bigrams.select(
        shiftright("bigram", TOKEN_BITS), lit(0.0), lit(0.0), total_count
    )
    token_counts = continuation_counts.union(context_counts).toDF(
        "token", *CLASSES, "uses"
    )
    tokens = materialize(
        token_counts.groupBy("token").agg(*sums, F.sum("uses").alias("uses"))
    )
    # Balance the class weights so that rare toxic n-grams are not pruned from the vocabulary.
    weight = col("ordinary") + col("toxic") * (1 - toxic_fraction) / toxic_fraction
    return estimate_language_models(
        _collect_top_by_weight(tokens, greatest(weight, "uses"), max_ngrams).sort_by(
            "token"
        ),
        _collect_top_by_weight(bigrams, weight, max_ngrams).sort_by("bigram"),
        toxic_fraction,
        n_types,
    )


def _collect_top_by_weight(df: DataFrame, weight: Column, max_rows: int) -> pa.Table:
    """Collect the top rows by weight, using the lowest threshold that keeps at most `max_rows`."""
    weight_bucket = F.round(8 * log1p(weight))
    threshold, cumulative_count = float("inf"), 0
    for bucket, count in sorted(
        df.groupBy(weight_bucket).count().collect(), reverse=True
    ):
        cumulative_count += count
        if cumulative_count <= max_rows:
            threshold = bucket
    return df.where(weight_bucket >= threshold).toArrow()


def _log_likelihoods(models: ClassLanguageModels, text_col: str) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(models.mean_log_likelihoods(texts)), CLASSES
        )

    return map_texts(score_batch, text_col, "ordinary double, toxic double")


def _scaled_log_likelihood_ratio(likelihoods: Column) -> Column:
    return asinh((likelihoods["toxic"] - likelihoods["ordinary"]) / _EVIDENCE_SCALE)


def _fit_platt_scaling(examples: pa.Table) -> list[float]:
    """Fit the slope and intercept by Platt scaling. Label smoothing keeps both finite."""
    labels = examples["label"].to_numpy()
    n_toxic = labels.sum()
    n_ordinary = (1 - labels).sum()
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_ordinary + 2))
    features = np.stack([examples["evidence"].to_numpy(), np.ones(len(labels))])
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        scores = 1 / (1 + np.exp(-(coefficients @ features).clip(-30, 30)))
        hessian = features * scores * (1 - scores) @ features.T + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, features @ (targets - scores))
    return coefficients.tolist()
