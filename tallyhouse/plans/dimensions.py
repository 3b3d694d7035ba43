"""Gold dimensions.

Surrogate keys are assigned from 1 in code point order of the natural key. They are deterministic
for a given input, but a new member can shift them, so facts are rebuilt with their dimensions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.dates import Calendar
from tallyhouse.operators.history import (
    CURRENT,
    END,
    START,
    close_periods,
    history_from_snapshots,
    history_from_versions,
    snapshot_as_history,
)
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.operators.numbering import number_rows
from tallyhouse.sources.specs import (
    CUSTOMERS,
    DISTRIBUTORS,
    EMPLOYEES,
    PRODUCTS,
    Source,
)

# Tie-breakers for an employee's versions that have the same effective date.
SAME_DAY_ORDER = (
    "version",
    "_ingested_at",
    *(
        c
        for c in EMPLOYEES.columns
        if c not in ("employee_id", "effective_date", "version")
    ),
)

EMPLOYEE_HISTORY_COLUMNS = (
    *(
        c
        for c in EMPLOYEES.columns
        if c not in ("effective_date", "resign_date", "transfer_note")
    ),
    START,
    END,
    CURRENT,
)

# A change in any of these columns starts a new version of a distributor.
TRACKED_DISTRIBUTOR_COLUMNS = (
    "tier",
    "channel",
    "region",
    "credit_limit",
    "status",
    "assigned_supervisor_id",
)


def build_date_dimension(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Build one row per date with its calendar and fiscal attributes."""
    dates = spark.range(1, numPartitions=1).select(calendar.days().alias("date_key"))
    return dates.select("*", *calendar.attributes(col("date_key")))


def customer_dimension(customers: DataFrame) -> DataFrame:
    """Build an SCD Type 1 dimension with the current values of each customer."""
    return _with_surrogate_key(customers, CUSTOMERS, "customer_sk")


def product_dimension(products: DataFrame) -> DataFrame:
    """Build an SCD Type 1 dimension with the current values of each product."""
    return _with_surrogate_key(products, PRODUCTS, "product_sk")


def distributor_dimension(distributors: DataFrame) -> DataFrame:
    """Return the current values of each distributor with an SCD Type 2 schema."""
    keyed = _with_surrogate_key(distributors, DISTRIBUTORS, "distributor_sk")
    return snapshot_as_history(keyed, "join_date")


def build_distributor_versions(snapshots: DataFrame) -> DataFrame:
    """Build full SCD Type 2 history from all typed distributor snapshots, dated by load time."""
    dated_snapshots = snapshots.withColumn(START, col("_ingested_at").cast("date"))
    return history_from_snapshots(
        dated_snapshots,
        DISTRIBUTORS.key,
        DISTRIBUTORS.load_order,
        TRACKED_DISTRIBUTOR_COLUMNS,
    )


def employee_dimension(employees: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension with one row and surrogate key per dated employee version.

    The latest version ends on its resignation date but remains flagged as current.
    """
    history = build_employee_history(filter_dated_versions(employees))
    keyed = number_rows(
        history, ["employee_id", START, *SAME_DAY_ORDER, "stands"], "employee_sk"
    )
    return keyed.select("employee_sk", *EMPLOYEE_HISTORY_COLUMNS)


def build_employee_periods(employees: DataFrame) -> DataFrame:
    """Return the latest version per employee and effective date, skipping costly key generation."""
    latest = latest_per_key(
        filter_dated_versions(employees), ["employee_id", START], SAME_DAY_ORDER
    )
    return close_periods(latest, ["employee_id"], "resign_date").select(
        *EMPLOYEE_HISTORY_COLUMNS
    )


def filter_dated_versions(employees: DataFrame) -> DataFrame:
    """Return the Silver employee rows that have an effective date to order by."""
    return employees.withColumnRenamed("effective_date", START).filter(
        col(START).isNotNull()
    )


def build_employee_history(
    versions: DataFrame, last_resort: tuple[str, ...] = ()
) -> DataFrame:
    """Add validity periods to dated versions. `last_resort` columns break any remaining ties."""
    order_by = [*SAME_DAY_ORDER, *last_resort]
    return history_from_versions(versions, ["employee_id"], order_by, "resign_date")


def _with_surrogate_key(df: DataFrame, source: Source, key_column: str) -> DataFrame:
    return number_rows(df.select(*source.columns), source.key, key_column)
