"""Helpers for reading and repartitioning sales lines in fiscal reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.operators.spread import spread
from tallyhouse.plans.models import Models
from tallyhouse.sources.specs import SALES


def read_lines_in_calendar(models: Models, *columns: str) -> DataFrame:
    """Read ``columns``, order date and fiscal year for sales lines within the calendar range."""
    order_date = col("order_date")
    calendar = models.calendar
    lines = models.silver(SALES, "order_date", *columns)
    return lines.filter(calendar.holds(order_date)).withColumn(
        "fiscal_year", calendar.fiscal_year(order_date)
    )


def repartition_by_order(models: Models, lines: DataFrame) -> DataFrame:
    """Repartition sales lines by order id, scaling the partition count with sales volume.

    An order has at most one line per product, so there are no hot keys.
    """
    return spread(lines, ["order_id"], models.traffic(SALES).count())
