"""Predict late delivery probability for distributor orders from features known at order time."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    ln,
    log1p,
    month,
    pmod,
    posexplode,
    when,
)

from tallyhouse.functions.dates import date_literal
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.models import Models
from tallyhouse.sources.specs import DISTRIBUTOR_ORDERS
from tallyhouse.storage.scratch import materialize

DEFAULT_CUTOFF = date(2025, 7, 1)

_CATEGORIES = ["region", "channel", "product_category", "month"]
_NUM_HASH_FEATURES = 1024

_NUM_FOLDS = 5

# Target encoding smoothing: each distributor gets this many pseudo-orders at the global late rate.
_PRIOR_ORDERS = 15

# L2 penalty. It is divided by the training set size, so it weakens as orders accumulate.
_REGULARIZATION_STRENGTH = 30


def late_delivery_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on delivered orders placed before `cutoff` and score those placed on or after it.

    The model is a logistic regression on promised lead time, order size, region, channel, category,
    month and the target-encoded distributor. ``is_late`` is the ground-truth label.
    """
    orders = materialize(_get_delivered_orders(Models.open(spark, data_dir), cutoff))
    is_train = col("fold") < _NUM_FOLDS
    num_train, num_late = (
        orders.filter(is_train).agg(count("*"), count_if("is_late")).first()
    )
    late_rate = (num_late + 1) / (num_train + 2)
    if num_late in (0, num_train):
        scored = orders.filter(~is_train)
        p_late = lit(late_rate)
    else:
        encodings = materialize(
            _target_encode_distributors(orders.filter(is_train), late_rate)
        )
        examples = _with_features(
            lookup_join(orders, encodings, ["distributor_id", "fold"])
        )
        lr = LogisticRegression(
            regParam=_REGULARIZATION_STRENGTH / num_train, maxIter=30, tol=1e-5
        )
        scored = lr.fit(examples.filter(is_train)).transform(examples.filter(~is_train))
        p_late = vector_to_array("probability")[1]
    return scored.select("order_id", "is_late", p_late.alias("p_late"))


def _get_delivered_orders(models: Models, cutoff: date) -> DataFrame:
    """Return delivered orders, with training rows hashed into folds and the rest in a holdout."""
    date_cols = ["order_date", "expected_delivery_date", "actual_delivery_date"]
    order_date, expected_date, actual_date = map(col, date_cols)
    lead_days = greatest(datediff(expected_date, order_date), lit(0))
    fold = pmod(F.hash("order_id"), _NUM_FOLDS)
    return (
        models.silver(DISTRIBUTOR_ORDERS)
        .dropna(subset=date_cols)
        .withColumn("month", month(order_date))
        .select(
            "order_id",
            "distributor_id",
            *_CATEGORIES,
            log1p(lead_days).alias("log_lead"),
            ln("qty_ordered").alias("log_size"),
            (actual_date > expected_date).alias("is_late"),
            when(order_date < date_literal(cutoff), fold)
            .otherwise(_NUM_FOLDS)
            .alias("fold"),
        )
    )


def _target_encode_distributors(train_orders: DataFrame, late_rate: float) -> DataFrame:
    """Compute the out-of-fold log odds ratio of late delivery per distributor and fold.

    Excluding an order's own fold prevents target leakage.
    """

    def log_odds_ratio(fold: int) -> Column:
        is_out_of_fold = col("fold") != fold
        scaled_late = count_if(is_out_of_fold & col("is_late")) / late_rate
        scaled_on_time = count_if(is_out_of_fold & ~col("is_late")) / (1 - late_rate)
        return ln((scaled_late + _PRIOR_ORDERS) / (scaled_on_time + _PRIOR_ORDERS))

    encodings = array(*map(log_odds_ratio, range(_NUM_FOLDS + 1))).alias("records")
    per_distributor = train_orders.groupBy("distributor_id").agg(encodings)
    return per_distributor.select(
        "distributor_id", posexplode("records").alias("fold", "record")
    )


def _with_features(orders: DataFrame) -> DataFrame:
    imputed = orders.withColumns(
        {"no_size": col("log_size").isNull(), "label": col("is_late").cast("double")}
    ).fillna(0.0, ["log_size", "record"])
    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES,
        inputCols=_CATEGORIES,
        categoricalCols=_CATEGORIES,
        outputCol="categories",
    )
    feature_cols = ["log_lead", "log_size", "no_size", "record", "categories"]
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    return assembler.transform(hasher.transform(imputed))
