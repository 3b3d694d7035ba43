"""Gold fact tables. Each has exactly one row per row of its Silver table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.operators.history import END, START
from tallyhouse.operators.joins import HotKeyCache, lookup_join
from tallyhouse.operators.periods import point_in_time_join
from tallyhouse.sources.specs import RETURNS, TARGETS

# Maps each dimension of the sales fact to its (natural key, surrogate key).
SALES_DIMENSIONS = {
    "dim_customers": ("customer_id", "customer_sk"),
    "dim_products": ("product_id", "product_sk"),
    "dim_employees": ("employee_id", "employee_sk"),
}

_SALES_IDS = ("order_id", "product_id", "customer_id", "employee_id")
_SALES_KEYS = ("customer_sk", "product_sk", "employee_sk")
_SALES_VALUE_COLUMNS = (
    "quantity",
    "unit_price",
    "discount_pct",
    "discount_amount",
    "gross_amount",
    "net_amount",
    "region",
    "province",
    "channel",
    "delivery_status",
    "payment_method",
    "payment_status",
)


def sales_fact(
    lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    employees: DataFrame,
    hot_key_source: DataFrame | None = None,
    value_columns: Sequence[str] = (),
) -> DataFrame:
    """Add customer, product and point-in-time employee surrogate keys to order lines.

    The employee version is the one valid on the order date. Unmatched lines are kept with a null
    key. Hot keys are detected in `hot_key_source`, which defaults to `lines`. If `value_columns`
    is given, only those columns follow the ids, the date and the surrogate keys.
    """
    value_columns = value_columns or _SALES_VALUE_COLUMNS
    natural_keys = [natural_key for natural_key, _ in SALES_DIMENSIONS.values()]
    hot_keys = HotKeyCache(
        lines if hot_key_source is None else hot_key_source, natural_keys
    )
    product_keys = products.select("product_id", "product_sk")
    customer_keys = customers.select("customer_id", "customer_sk")
    versions = employees.select("employee_id", "employee_sk", START, END)
    # Prune first: a salted lookup hashes every column, keeping unused ones in earlier shuffles.
    projected = lines.select(*_SALES_IDS, "order_date", *value_columns)
    keyed = lookup_join(projected, product_keys, ["product_id"], traffic=hot_keys)
    keyed = lookup_join(keyed, customer_keys, ["customer_id"], traffic=hot_keys)
    keyed = point_in_time_join(
        keyed, versions, "employee_id", "order_date", traffic=hot_keys
    )
    date_key = col("order_date").alias("date_key")
    return keyed.select(*_SALES_IDS, date_key, *_SALES_KEYS, *value_columns)


def to_sales_lines(fact: DataFrame) -> DataFrame:
    """Convert sales fact rows back to `sales_fact` input, dropping their surrogate keys."""
    return fact.drop(*_SALES_KEYS).withColumnRenamed("date_key", "order_date")


def targets_fact(targets: DataFrame) -> DataFrame:
    """Return all plan versions, with the latest flagged."""
    return targets.drop("version_date", *TARGETS.lineage)


def returns_fact(returns: DataFrame) -> DataFrame:
    """Build the returns fact for all statuses, using natural keys and the return date."""
    payload = returns.select(*RETURNS.columns).drop("return_month")
    return payload.withColumnRenamed("return_date", "date_key")
