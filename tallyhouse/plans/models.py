"""Registry of Silver and Gold tables, defining how each is stored and derived."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import Calendar
from tallyhouse.operators.frames import create_small_df
from tallyhouse.plans import dimensions, facts, marts, silver
from tallyhouse.session import run_in_parallel
from tallyhouse.sources import specs
from tallyhouse.storage.table import Table
from tallyhouse.storage.warehouse import GOLD, SILVER, Warehouse

_CALENDAR_SETTING = "calendar_setting"
_CALENDAR_SCHEMA = "start date, end date, fiscal_start_month int"


class Models:
    """Reads tables from storage, deriving them from Bronze when they are not stored.

    Args:
        reuse_stored: Whether to reuse tables written by earlier runs. Rebuilds disable this to
            avoid reading stale inputs.
    """

    def __init__(self, warehouse: Warehouse, reuse_stored: bool = True):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self._reuse_stored = reuse_stored
        self._built: dict[str, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> Models:
        """Open `data_dir` for reading. It may hold a built warehouse or only Bronze tables."""
        return cls(Warehouse(spark, data_dir, data_dir))

    @classmethod
    def for_rebuild(
        cls, spark: SparkSession, data_dir: str, warehouse_dir: str | None
    ) -> Models:
        """Open `warehouse_dir` to rebuild tables from its own Bronze data and `data_dir`'s."""
        return cls(Warehouse(spark, warehouse_dir, data_dir), reuse_stored=False)

    @classmethod
    def for_update(
        cls, spark: SparkSession, data_dir: str, warehouse_dir: str | None
    ) -> Models:
        """Like `for_rebuild`, but reuse the tables already stored in `warehouse_dir`."""
        return cls(Warehouse(spark, warehouse_dir, data_dir))

    @cached_property
    def calendar(self) -> Calendar:
        """The most recently saved calendar, or the default if none has been saved."""
        setting_table = self.warehouse.table(GOLD, _CALENDAR_SETTING)
        return (
            Calendar(*setting_table.read().first())
            if setting_table.is_written()
            else Calendar()
        )

    def set_calendar(self, calendar: Calendar) -> DataFrame:
        """Save the calendar for all later jobs and return the rebuilt date dimension."""
        setting_df = create_small_df(self.spark, [asdict(calendar)], _CALENDAR_SCHEMA)
        self.warehouse.table(GOLD, _CALENDAR_SETTING).replace(setting_df)
        self.calendar = calendar
        return self.build("dim_date")

    def bronze(self, source: specs.Source) -> DataFrame:
        return self.warehouse.bronze(source)

    def loads(self, source: specs.Source) -> DataFrame:
        """Return a source's parsed, valid Bronze rows, including superseded ones."""
        return silver.parse_valid_rows(self.bronze(source), source)

    def silver(self, source: specs.Source, *columns: str) -> DataFrame:
        """Return a Silver table. Passing only the needed columns makes it cheaper to derive."""
        if self.is_stored(source.silver_name):
            return self.read(source.silver_name, *columns)
        return silver.build_silver_table(self.bronze(source), source, columns)

    def traffic(self, source: specs.Source) -> DataFrame:
        """Return the cheapest table to scan for a source's key distribution."""
        return (
            self.silver(source)
            if self.is_stored(source.silver_name)
            else self.bronze(source)
        )

    def latest_targets(self, *columns: str) -> DataFrame:
        """Return the key and `columns` of the latest target for each employee and month."""
        if self.is_stored(specs.TARGETS.silver_name):
            latest_df = self.silver(specs.TARGETS).filter("is_latest")
            return latest_df.select(*silver.TARGET_KEY, *columns)
        return silver.latest_targets(self.bronze(specs.TARGETS), columns)

    def sales_fact(self, *values: str) -> DataFrame:
        """Return the sales fact with at least its IDs, date, keys and the `values` columns."""
        if self.is_stored("fact_sales"):
            return self.read("fact_sales")
        return _fact_sales(self, values)

    def read(self, name: str, *columns: str) -> DataFrame:
        """Read or derive a table, optionally selecting only `columns`."""
        if name not in self._built and self.is_stored(name):
            return self.table(name).read(columns)
        df = self._built[name] if name in self._built else MODELS[name].derive(self)
        return df.select(*columns) if columns else df

    def build(self, name: str) -> DataFrame:
        """Derive a table, overwrite it in storage and return the stored result."""
        # Silver is derived without shuffling most rows; bucketing would force a full shuffle.
        use_buckets = MODELS[name].layer != SILVER
        df = MODELS[name].derive(self)
        self._built[name] = self.table(name).replace(df, in_buckets=use_buckets)
        return self._built[name]

    def is_stored(self, name: str) -> bool:
        return name in self._built or (
            self._reuse_stored and self.table(name).is_written()
        )

    def table(self, name: str) -> Table:
        model = MODELS[name]
        return self.warehouse.table(
            model.layer,
            name,
            key=model.key,
            order=model.order,
            bucketed=model.bucketed,
            by_month_of=model.by_month_of,
        )

    def register_views(self) -> None:
        """Register Bronze tables, the ingest log and all stored tables as temporary views."""
        self.warehouse.ingest_log().createOrReplaceTempView("ingest_log")
        for source in specs.SOURCES:
            self.bronze(source).createOrReplaceTempView(source.name)
        for name in filter(self.is_stored, MODELS):
            self.read(name).createOrReplaceTempView(name)


@dataclass(frozen=True)
class Model:
    """A table definition. The fields after `derive` are passed through to `Table`."""

    layer: str
    derive: Callable[[Models], DataFrame]
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    bucketed: bool = False
    by_month_of: str | None = None


def _silver_model(source: specs.Source) -> Model:
    # A table that retains all its load-order columns can handle out-of-order upserts.
    order = (
        tuple(source.load_order)
        if source.key and "_source_file" in source.lineage
        else ()
    )

    def derive(models: Models) -> DataFrame:
        return silver.build_silver_table(models.bronze(source), source)

    return Model(SILVER, derive, source.key, order, bucketed=bool(order))


def _fact_sales(models: Models, values: Sequence[str] = ()) -> DataFrame:
    dimension_dfs = run_in_parallel(models.spark, models.read, facts.SALES_DIMENSIONS)
    sales_df = models.silver(specs.SALES)
    key_distribution_df = models.traffic(specs.SALES)
    return facts.sales_fact(sales_df, *dimension_dfs, key_distribution_df, values)


def _mart_sales_vs_target(models: Models) -> DataFrame:
    sales_df = models.silver(specs.SALES, "employee_id", "order_date", "net_amount")
    return marts.compare_sales_to_target(
        sales_df, models.latest_targets("target_revenue")
    )


def _derive_from_silver(
    transform: Callable[..., DataFrame], *sources: specs.Source
) -> Callable[[Models], DataFrame]:
    return lambda models: transform(*map(models.silver, sources))


MODELS: dict[str, Model] = {
    **{source.silver_name: _silver_model(source) for source in specs.SOURCES},
    "dim_date": Model(
        GOLD, lambda m: dimensions.build_date_dimension(m.spark, m.calendar)
    ),
    "dim_employees": Model(
        GOLD,
        _derive_from_silver(dimensions.employee_dimension, specs.EMPLOYEES),
        ("employee_sk",),
    ),
    "dim_customers": Model(
        GOLD,
        _derive_from_silver(dimensions.customer_dimension, specs.CUSTOMERS),
        specs.CUSTOMERS.key,
    ),
    "dim_products": Model(
        GOLD,
        _derive_from_silver(dimensions.product_dimension, specs.PRODUCTS),
        specs.PRODUCTS.key,
    ),
    "dim_distributors": Model(
        GOLD, _derive_from_silver(dimensions.distributor_dimension, specs.DISTRIBUTORS)
    ),
    "distributor_history": Model(
        GOLD,
        lambda models: dimensions.build_distributor_versions(
            models.loads(specs.DISTRIBUTORS)
        ),
    ),
    "fact_sales": Model(GOLD, _fact_sales, specs.SALES.key, by_month_of="date_key"),
    "fact_targets": Model(GOLD, _derive_from_silver(facts.targets_fact, specs.TARGETS)),
    "fact_returns": Model(
        GOLD,
        _derive_from_silver(facts.returns_fact, specs.RETURNS),
        specs.RETURNS.key,
        bucketed=True,
    ),
    "mart_sales_vs_target": Model(GOLD, _mart_sales_vs_target, silver.TARGET_KEY),
    "mart_distributor_performance": Model(
        GOLD,
        _derive_from_silver(
            marts.distributor_performance, specs.DISTRIBUTOR_ORDERS, specs.DISTRIBUTORS
        ),
        specs.DISTRIBUTORS.key,
    ),
}
