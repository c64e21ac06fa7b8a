"""The retail configuration: sources, their keys, rule sets per tier and table constraints.

A ``SourceSpec`` is everything the generic jobs need to process one source: which columns are
trimmed, lower-cased and parsed, the business key and the ordering that picks the latest
version, and the ordered rules of each tier.
"""

from __future__ import annotations

from dataclasses import dataclass

from tidelake.operators.rules import ERROR, WARNING, Constraint, Rule

# Order statuses the platform knows.
KNOWN_STATUSES = ("pending", "processing", "shipped", "delivered", "cancelled")

_STATUS_LIST = ", ".join(f"'{s}'" for s in KNOWN_STATUSES)

# Open end of a type 2 dimension version.
OPEN_END = "9999-12-31 00:00:00"

SALES_RECORD_DDL = (
    "order_id string, customer_id string, product_id string, quantity bigint, "
    "unit_price double, amount double, status string, order_date string, ingested_at string"
)
INVENTORY_RECORD_DDL = (
    "product_id string, sku string, name string, category string, stock_qty bigint, "
    "reorder_level bigint, unit_cost double, last_updated string, ingested_at string"
)
CUSTOMER_CSV_COLUMNS = (
    "customer_id", "first_name", "last_name", "email", "tier", "region", "signup_date", "ingested_at",
)


@dataclass(frozen=True)
class SourceSpec:
    """Everything the generic jobs need to process one source."""

    name: str
    bronze_table: str
    record_ddl: str
    key: tuple[str, ...]
    trim_cols: tuple[str, ...]
    lower_cols: tuple[str, ...]
    time_cols: tuple[str, ...]
    silver_cols: tuple[str, ...]
    bronze_rules: tuple[Rule, ...]
    silver_rules: tuple[Rule, ...]
    gold_rules: tuple[Rule, ...]
    records_key: str  # key of the record list in API response pages
    ties: tuple[str, ...] = ("record_id",)  # pick the latest version when ingested_at does not; greatest first

    @property
    def record_cols(self) -> tuple[str, ...]:
        """Column names of the raw record schema, in order."""
        return tuple(part.strip().split(" ")[0] for part in self.record_ddl.split(","))


NO_CORRUPT_RECORD = Rule("no_corrupt_record", ERROR, "corrupt_record IS NOT NULL",
                         "The landed text could not be read with the source schema")

SALES_BRONZE_RULES = (
    NO_CORRUPT_RECORD,
    Rule("no_null_order_id", ERROR, "order_id IS NULL", "Every order needs its business key"),
    Rule("positive_unit_price", ERROR, "unit_price IS NULL OR unit_price <= 0",
         "A price must be present and positive"),
    Rule("valid_status", WARNING, f"status NOT IN ({_STATUS_LIST})",
         "Raw status outside the known set"),
)
SALES_SILVER_RULES = (
    Rule("no_null_order_date", ERROR, "order_date IS NULL", "Business time missing or unreadable"),
    Rule("positive_amount", ERROR, "amount IS NULL OR amount <= 0", "Amount must be positive"),
    Rule("quantity_at_least_one", WARNING, "quantity IS NULL OR quantity < 1",
         "Quantity below one"),
)
SALES_GOLD_RULES = (
    Rule("non_negative_amount", ERROR, "amount IS NULL OR amount < 0", "No negative revenue"),
    Rule("valid_order_date", ERROR, "order_date IS NULL", "Facts need a date"),
    Rule("known_status", WARNING, f"status NOT IN ({_STATUS_LIST})", "Status outside the known set"),
)

INVENTORY_BRONZE_RULES = (
    NO_CORRUPT_RECORD,
    Rule("no_null_product_id", ERROR, "product_id IS NULL", "Every snapshot needs a product"),
    Rule("non_negative_stock_qty", ERROR, "stock_qty < 0", "Stock cannot be negative"),
    Rule("valid_category", WARNING, "category IS NULL OR trim(' ' FROM category) = 'UNKNOWN'",
         "Category missing or unknown"),
)
INVENTORY_SILVER_RULES = (
    Rule("no_null_sku", ERROR, "sku IS NULL OR trim(' ' FROM sku) = ''", "SKU missing or blank"),
    Rule("positive_unit_cost", ERROR, "unit_cost IS NULL OR unit_cost <= 0",
         "Cost must be present and positive"),
    Rule("reorder_level_positive", WARNING, "reorder_level IS NULL OR reorder_level < 0",
         "Reorder level missing or negative"),
)
INVENTORY_GOLD_RULES = (
    Rule("non_negative_unit_cost", ERROR, "unit_cost IS NULL OR unit_cost < 0", "No negative cost"),
    Rule("non_null_sku_gold", ERROR, "sku IS NULL OR trim(' ' FROM sku) = ''", "SKU missing or blank"),
)

SALES = SourceSpec(
    name="sales",
    bronze_table="order_records",
    record_ddl=SALES_RECORD_DDL,
    key=("order_id",),
    trim_cols=("order_id", "customer_id", "product_id", "status"),
    lower_cols=("status",),
    time_cols=("order_date", "ingested_at"),
    silver_cols=("record_id", "order_id", "customer_id", "product_id", "quantity", "unit_price",
                 "amount", "status", "order_date", "ingested_at", "batch_date"),
    bronze_rules=SALES_BRONZE_RULES,
    silver_rules=SALES_SILVER_RULES,
    gold_rules=SALES_GOLD_RULES,
    records_key="orders",
)

INVENTORY = SourceSpec(
    name="inventory",
    bronze_table="stock_records",
    record_ddl=INVENTORY_RECORD_DDL,
    key=("product_id", "sku"),
    trim_cols=("product_id", "sku", "name", "category"),
    lower_cols=(),
    time_cols=("last_updated", "ingested_at"),
    silver_cols=("record_id", "product_id", "sku", "name", "category", "stock_qty", "reorder_level",
                 "unit_cost", "last_updated", "ingested_at", "batch_date"),
    bronze_rules=INVENTORY_BRONZE_RULES,
    silver_rules=INVENTORY_SILVER_RULES,
    gold_rules=INVENTORY_GOLD_RULES,
    records_key="snapshots",
)

CUSTOMERS = SourceSpec(
    name="customers",
    bronze_table="landed_lines",
    record_ddl=", ".join(f"{c} string" for c in CUSTOMER_CSV_COLUMNS),
    key=("customer_id",),
    trim_cols=CUSTOMER_CSV_COLUMNS[:6],
    lower_cols=(),
    time_cols=("signup_date", "ingested_at"),
    silver_cols=("record_id", *CUSTOMER_CSV_COLUMNS, "batch_date"),
    bronze_rules=(NO_CORRUPT_RECORD,
                  Rule("no_null_customer_id", ERROR, "customer_id IS NULL OR trim(' ' FROM customer_id) = ''",
                       "Every customer needs an id")),
    silver_rules=(),
    gold_rules=(),
    records_key="customers",
)

SOURCES = {s.name: s for s in (SALES, INVENTORY)}


def source_spec(name: str) -> SourceSpec:
    """The configuration of a source; an unknown source is an error."""
    try:
        return SOURCES[name]
    except KeyError:
        raise ValueError(f"unknown source {name!r}; known: {sorted(SOURCES)}") from None


# Gold table constraints: each must hold (be TRUE) for every stored row.
FACT_ORDERS_CONSTRAINTS = (
    Constraint("fact_orders_order_id_not_null", "fact_orders", "order_id IS NOT NULL"),
    Constraint("fact_orders_amount_non_negative", "fact_orders", "amount >= 0"),
    Constraint("fact_orders_quantity_positive", "fact_orders", "quantity >= 1"),
    Constraint("fact_orders_order_date_not_null", "fact_orders", "order_date IS NOT NULL"),
)
DIM_PRODUCT_CONSTRAINTS = (
    Constraint("dim_product_id_not_null", "dim_product", "product_id IS NOT NULL"),
    Constraint("dim_product_sku_not_null", "dim_product",
               "sku IS NOT NULL AND length(trim(' ' FROM sku)) > 0"),
    Constraint("dim_product_unit_cost_non_negative", "dim_product", "unit_cost >= 0"),
)
DIM_CUSTOMER_CONSTRAINTS = (
    Constraint("dim_customer_id_not_null", "dim_customer", "customer_id IS NOT NULL"),
    Constraint("dim_customer_valid_to_after_from", "dim_customer", "valid_to >= valid_from"),
)
DAILY_REVENUE_CONSTRAINTS = (
    Constraint("daily_revenue_total_non_negative", "daily_revenue_summary", "total_revenue >= 0"),
    Constraint("daily_revenue_order_count_positive", "daily_revenue_summary", "order_count >= 0"),
)
CUSTOMER_FEATURES_CONSTRAINTS = (
    Constraint("customer_features_id_not_null", "customer_features", "customer_id IS NOT NULL"),
    Constraint("customer_features_total_orders_non_negative", "customer_features",
               "total_orders >= 0"),
)

# Default status mapping applied during normalization when a caller asks for it.
DEFAULT_STATUS_MAPPING = {"confirmed": "processing", "on-hold": "pending"}
