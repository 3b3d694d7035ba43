"""Specs for the ten sources. Each spec configures the source's loader, Silver table and audits."""

from dataclasses import dataclass
from enum import Enum, auto


class Kind(Enum):
    """Logical data type of a raw string column."""

    TEXT = auto()
    LABEL = auto()
    DATE = auto()
    INT = auto()
    DECIMAL = auto()


TEXT, LABEL, DATE, INT, DECIMAL = Kind

LINEAGE_SCHEMA = "_source_file string, _source_platform string, _ingested_at timestamp_ntz, _batch_id string"


@dataclass(frozen=True, eq=False)
class Source:
    """A Bronze table and the rules for transforming it into a Silver table.

    Attributes:
        name: Bronze table name.
        silver_name: Silver table name.
        columns: Payload columns and types, in source order. LABEL is text where empty means null.
        required: Required columns. Silver drops rows that are missing any of them.
        key: Deduplication key. Silver keeps the latest record per key, or all rows if unset.
        lineage: Lineage columns retained in Silver.
    """

    name: str
    silver_name: str
    columns: dict[str, Kind]
    required: tuple[str, ...]
    key: tuple[str, ...] = ()
    lineage: tuple[str, ...] = ("_ingested_at",)

    @property
    def bronze_schema(self) -> str:
        return ", ".join([*(f"{name} string" for name in self.columns), LINEAGE_SCHEMA])

    @property
    def typed_columns(self) -> list[str]:
        """Date and numeric columns, whose values can fail to parse."""
        return [
            name for name, kind in self.columns.items() if kind in (DATE, INT, DECIMAL)
        ]

    @property
    def load_order(self) -> list[str]:
        """Sort columns for finding the latest record per key; payload columns break ties."""
        return [
            "_ingested_at",
            "_source_file",
            *(c for c in self.columns if c not in self.key),
        ]


SALES = Source(
    name="sales_transactions",
    silver_name="stg_sales_transactions",
    columns={
        "order_id": TEXT,
        "order_date": DATE,
        "order_month": INT,
        "order_quarter": INT,
        "order_year": INT,
        "customer_id": TEXT,
        "region": TEXT,
        "province": TEXT,
        "channel": TEXT,
        "employee_id": TEXT,
        "product_id": TEXT,
        "product_category": TEXT,
        "quantity": DECIMAL,
        "unit_price": DECIMAL,
        "discount_pct": DECIMAL,
        "discount_amount": DECIMAL,
        "gross_amount": DECIMAL,
        "net_amount": DECIMAL,
        "delivery_status": TEXT,
        "payment_method": TEXT,
        "payment_status": TEXT,
    },
    required=("order_id", "order_date", "product_id"),
    key=("order_id", "product_id"),
    lineage=("_source_file", "_ingested_at"),
)

TARGETS = Source(
    name="sales_target_plan_raw",
    silver_name="stg_sales_targets_versioned",
    columns={
        "plan_version": LABEL,
        "version_date": DATE,
        "effective_from": DATE,
        "effective_to": DATE,
        "employee_id": TEXT,
        "employee_name": TEXT,
        "region": TEXT,
        "team": TEXT,
        "year": INT,
        "month": INT,
        "target_revenue": DECIMAL,
        "target_quantity": DECIMAL,
        "target_new_customers": DECIMAL,
    },
    required=("employee_id", "year", "month"),
    lineage=("_source_file", "_ingested_at"),
)

CUSTOMERS = Source(
    name="customer_master",
    silver_name="stg_customers",
    columns={
        "customer_id": TEXT,
        "customer_name": TEXT,
        "customer_type": TEXT,
        "channel": TEXT,
        "province": TEXT,
        "region": TEXT,
        "address": TEXT,
        "phone": TEXT,
        "tax_code": TEXT,
        "join_date": DATE,
        "credit_limit": DECIMAL,
        "status": TEXT,
    },
    required=("customer_id",),
    key=("customer_id",),
)

PRODUCTS = Source(
    name="product_master",
    silver_name="stg_products",
    columns={
        "product_id": TEXT,
        "product_name": TEXT,
        "category": TEXT,
        "sub_category": TEXT,
        "unit": TEXT,
        "unit_price": DECIMAL,
        "cost_price": DECIMAL,
        "weight_gram": DECIMAL,
        "status": TEXT,
        "launch_date": DATE,
    },
    required=("product_id",),
    key=("product_id",),
)

DISTRIBUTOR_ORDERS = Source(
    name="distributor_orders",
    silver_name="stg_distributor_orders",
    columns={
        "order_id": TEXT,
        "order_date": DATE,
        "order_month": INT,
        "order_quarter": INT,
        "distributor_id": TEXT,
        "region": TEXT,
        "channel": TEXT,
        "product_id": TEXT,
        "product_category": TEXT,
        "qty_ordered": DECIMAL,
        "qty_delivered": DECIMAL,
        "fill_rate_pct": DECIMAL,
        "unit_price_list": DECIMAL,
        "distributor_price": DECIMAL,
        "gross_amount": DECIMAL,
        "delivered_amount": DECIMAL,
        "expected_delivery_date": DATE,
        "actual_delivery_date": DATE,
        "ontime_delivery": TEXT,
        "delivery_status": TEXT,
        "payment_terms": TEXT,
    },
    required=("order_id",),
    key=("order_id",),
)

DISTRIBUTORS = Source(
    name="distributor_master",
    silver_name="stg_distributor_master",
    columns={
        "distributor_id": TEXT,
        "distributor_name": TEXT,
        "tier": TEXT,
        "channel": TEXT,
        "province": TEXT,
        "region": TEXT,
        "contact_person": TEXT,
        "phone": TEXT,
        "email": TEXT,
        "tax_code": TEXT,
        "join_date": DATE,
        "credit_limit": DECIMAL,
        "status": TEXT,
        "assigned_supervisor_id": TEXT,
    },
    required=("distributor_id",),
    key=("distributor_id",),
)

EMPLOYEES = Source(
    name="employee_master",
    silver_name="stg_employees",
    columns={
        "employee_id": TEXT,
        "full_name": TEXT,
        "gender": TEXT,
        "date_of_birth": DATE,
        "join_date": DATE,
        "position": TEXT,
        "region": TEXT,
        "team": TEXT,
        "email": TEXT,
        "phone": TEXT,
        "status": TEXT,
        "version": LABEL,
        "effective_date": DATE,
        "resign_date": DATE,
        "transfer_note": TEXT,
    },
    required=("employee_id",),
)

TERRITORIES = Source(
    name="territory_mapping",
    silver_name="stg_territory_mapping",
    columns={
        "territory_id": TEXT,
        "employee_id": TEXT,
        "customer_id": TEXT,
        "region": TEXT,
        "team": TEXT,
        "effective_date": DATE,
        "expiry_date": DATE,
        "version": LABEL,
    },
    required=("territory_id",),
)

RETURNS = Source(
    name="return_transactions",
    silver_name="stg_return_transactions",
    columns={
        "return_id": TEXT,
        "original_order_id": TEXT,
        "return_date": DATE,
        "return_month": INT,
        "customer_id": TEXT,
        "employee_id": TEXT,
        "product_id": TEXT,
        "region": TEXT,
        "province": TEXT,
        "return_quantity": DECIMAL,
        "unit_price": DECIMAL,
        "return_amount": DECIMAL,
        "return_reason": TEXT,
        "status": TEXT,
    },
    required=("return_id",),
    key=("return_id",),
)

PROMOTIONS = Source(
    name="promotion_program",
    silver_name="stg_promotion_program",
    columns={
        "promotion_id": TEXT,
        "promotion_name": TEXT,
        "promotion_type": TEXT,
        "target_channel": TEXT,
        "target_region": TEXT,
        "start_date": DATE,
        "end_date": DATE,
        "applicable_products": TEXT,
        "discount_pct": DECIMAL,
        "min_order_quantity": DECIMAL,
        "budget_vnd": DECIMAL,
        "actual_cost_vnd": DECIMAL,
        "status": TEXT,
        "created_by": TEXT,
        "program_name": TEXT,
    },
    required=("promotion_id",),
    key=("promotion_id",),
)

SOURCES = (
    SALES,
    TARGETS,
    CUSTOMERS,
    PRODUCTS,
    DISTRIBUTOR_ORDERS,
    DISTRIBUTORS,
    EMPLOYEES,
    TERRITORIES,
    RETURNS,
    PROMOTIONS,
)
