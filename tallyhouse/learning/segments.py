"""Segment customers by recency, frequency and monetary value (RFM)."""

from datetime import date

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count_distinct,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tallyhouse.functions.dates import date_literal
from tallyhouse.functions.money import coalesce_zero, total
from tallyhouse.plans.models import Models
from tallyhouse.reports.lines import repartition_by_order
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.specs import CUSTOMERS, SALES
from tallyhouse.storage.scratch import materialize

DEFAULT_HISTORY_START = date(2023, 1, 1)
DEFAULT_CUTOFF = date(2026, 1, 1)

# Grid cell width, in standard deviations.
_GRID_CELL_SIZE = 0.1

# A poor initialization can waste a cluster on a few outliers, so keep the best of several runs.
_NUM_KMEANS_RUNS = 4


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    history_start: date = DEFAULT_HISTORY_START,
    cutoff: date = DEFAULT_CUTOFF,
    segments: int = 5,
) -> DataFrame:
    """Cluster known customers with purchases on or after `history_start` and before `cutoff`.

    K-means runs on log-transformed, standardized recency, order count and net amount. Segments are
    numbered from 0 in ascending order of amount.
    """
    customers = materialize(
        _aggregate_purchases(Models.open(spark, data_dir), history_start, cutoff)
    )
    features = _standardise_features(customers)
    centers = _fit_centroids(customers, features, segments)
    distances = [
        sum((x - float(c)) ** 2 for x, c in zip(features, center)) for center in centers
    ]
    nearest = array_min(
        array(
            *[struct(d.alias("d"), lit(n).alias("n")) for n, d in enumerate(distances)]
        )
    )
    return customers.withColumn("segment", nearest["n"])


def _aggregate_purchases(models: Models, start: date, cutoff: date) -> DataFrame:
    order_date = col("order_date")
    lines = models.silver(SALES, "customer_id", "order_id", "order_date", "net_amount")
    return (
        repartition_by_order(models, lines)
        .filter(
            (order_date >= date_literal(start)) & (order_date < date_literal(cutoff))
        )
        .groupBy("customer_id")
        .agg(
            datediff(date_literal(cutoff), F.max(order_date)).alias("recency_days"),
            count_distinct("order_id").alias("order_count"),
            coalesce_zero(total("net_amount")).alias("net_amount"),
        )
        .join(models.silver(CUSTOMERS, "customer_id"), "customer_id")
    )


def _standardise_features(customers: DataFrame) -> list[Column]:
    log_features = [log1p(greatest(name, lit(0))) for name in customers.columns[1:]]
    stats = customers.agg(*[array(avg(x), stddev_pop(x)) for x in log_features]).first()
    return [
        (x - mean) / stddev if stddev else lit(0.0)
        for x, (mean, stddev) in zip(log_features, stats)
    ]


def _fit_centroids(
    customers: DataFrame, features: list[Column], segments: int
) -> list[np.ndarray]:
    """Bin the features into a fine grid and fit k-means on the cells, weighted by customer count.

    The number of cells is bounded regardless of the number of customers, so k-means iterations
    stay cheap while every customer still contributes to the fit.
    """
    cell = array(*[F.round(x / _GRID_CELL_SIZE) * _GRID_CELL_SIZE for x in features])
    cells = materialize(customers.groupBy(cell.alias("cell")).count().orderBy("cell"))
    if cells.isEmpty():
        return [np.zeros(len(features))]
    examples = cells.withColumn("features", array_to_vector("cell"))

    def fit_kmeans(seed: int) -> KMeansModel:
        params = {
            "weightCol": "count",
            "solver": "row",
            "maxIter": 30,
            "tol": _GRID_CELL_SIZE / 5,
        }
        return KMeans(k=segments, seed=seed, **params).fit(examples)

    candidates = run_in_parallel(
        customers.sparkSession, fit_kmeans, range(_NUM_KMEANS_RUNS)
    )
    best_model = min(candidates, key=lambda model: model.summary.trainingCost)
    return sorted(best_model.clusterCenters(), key=lambda center: center[-1])
