"""Declarative specs of the six operational tables and the shipment change feed.

Each spec lists the source columns in file order with their typed form, the
columns that are lower-cased during cleaning, and the primary key. Quality
checks, cleaning and typed loading are all driven from these specs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    source: str  # file/table name of the raw export
    columns: tuple[tuple[str, str], ...]  # (column, spark type) in source order
    key: str
    lower_case: tuple[str, ...] = ()
    nullable: tuple[str, ...] = field(default=())  # columns allowed to be NULL in the typed table

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def type_of(self, column: str) -> str:
        return dict(self.columns)[column]

    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c, spark_type(t), True) for c, t in self.columns])


def spark_type(name: str) -> T.DataType:
    """The Spark type for the short type names used in the specs."""
    simple = {"string": T.StringType(), "int": T.IntegerType(), "boolean": T.BooleanType(), "date": T.DateType()}
    if name in simple:
        return simple[name]
    precision, scale = name[len("decimal(") : -1].split(",")
    return T.DecimalType(int(precision), int(scale))


SUPPLIERS = TableSpec(
    name="suppliers",
    source="suppliers",
    columns=(
        ("supplier_id", "string"),
        ("supplier_name", "string"),
        ("country", "string"),
        ("reliability_score", "decimal(5,3)"),
        ("reliability_band", "string"),
        ("standard_lead_time_days", "int"),
        ("active_flag", "boolean"),
    ),
    key="supplier_id",
    lower_case=("reliability_band",),
)

WAREHOUSES = TableSpec(
    name="warehouses",
    source="warehouses",
    columns=(
        ("warehouse_id", "string"),
        ("warehouse_name", "string"),
        ("city", "string"),
        ("state", "string"),
        ("daily_capacity_units", "int"),
        ("storage_capacity_units", "int"),
        ("overload_risk_band", "string"),
    ),
    key="warehouse_id",
    lower_case=("overload_risk_band",),
)

PRODUCTS = TableSpec(
    name="products",
    source="products",
    columns=(
        ("product_id", "string"),
        ("product_name", "string"),
        ("category", "string"),
        ("primary_supplier_id", "string"),
        ("unit_cost_eur", "decimal(12,2)"),
        ("reorder_point", "int"),
        ("hazmat_flag", "boolean"),
    ),
    key="product_id",
)

INVENTORY = TableSpec(
    name="inventory",
    source="inventory",
    columns=(
        ("inventory_id", "string"),
        ("product_id", "string"),
        ("warehouse_id", "string"),
        ("on_hand_units", "int"),
        ("reserved_units", "int"),
        ("reorder_point", "int"),
        ("last_stock_count_date", "date"),
    ),
    key="inventory_id",
)

ORDERS = TableSpec(
    name="orders",
    source="purchase_orders",
    columns=(
        ("order_id", "string"),
        ("customer_region", "string"),
        ("product_id", "string"),
        ("supplier_id", "string"),
        ("warehouse_id", "string"),
        ("order_date", "date"),
        ("order_quantity", "int"),
        ("order_value_eur", "decimal(14,2)"),
        ("priority", "string"),
        ("order_status", "string"),
    ),
    key="order_id",
    lower_case=("priority", "order_status"),
)

SHIPMENTS = TableSpec(
    name="shipments",
    source="shipments",
    columns=(
        ("shipment_id", "string"),
        ("order_id", "string"),
        ("supplier_id", "string"),
        ("warehouse_id", "string"),
        ("product_id", "string"),
        ("ship_date", "date"),
        ("promised_delivery_date", "date"),
        ("actual_delivery_date", "date"),
        ("delay_days", "int"),
        ("is_delayed", "boolean"),
        ("delay_reason", "string"),
        ("carrier", "string"),
        ("shipment_status", "string"),
        ("stockout_flag", "boolean"),
        ("warehouse_overload_flag", "boolean"),
    ),
    key="shipment_id",
    lower_case=("shipment_status", "delay_reason"),
    nullable=("promised_delivery_date", "actual_delivery_date", "delay_days", "is_delayed", "delay_reason"),
)

TABLES: dict[str, TableSpec] = {t.name: t for t in (SUPPLIERS, WAREHOUSES, PRODUCTS, INVENTORY, ORDERS, SHIPMENTS)}

# Foreign keys as (child table, child column, parent table, parent column), in check order.
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("products", "primary_supplier_id", "suppliers", "supplier_id"),
    ("inventory", "product_id", "products", "product_id"),
    ("inventory", "warehouse_id", "warehouses", "warehouse_id"),
    ("orders", "product_id", "products", "product_id"),
    ("orders", "supplier_id", "suppliers", "supplier_id"),
    ("orders", "warehouse_id", "warehouses", "warehouse_id"),
    ("shipments", "order_id", "orders", "order_id"),
    ("shipments", "supplier_id", "suppliers", "supplier_id"),
    ("shipments", "warehouse_id", "warehouses", "warehouse_id"),
    ("shipments", "product_id", "products", "product_id"),
)

# The post-load orphan checks, named <child>_missing_<parent>.
ORPHAN_CHECKS: tuple[tuple[str, str, str, str, str], ...] = (
    ("products_missing_supplier", "products", "primary_supplier_id", "suppliers", "supplier_id"),
    ("inventory_missing_product", "inventory", "product_id", "products", "product_id"),
    ("inventory_missing_warehouse", "inventory", "warehouse_id", "warehouses", "warehouse_id"),
    ("orders_missing_product", "orders", "product_id", "products", "product_id"),
    ("orders_missing_supplier", "orders", "supplier_id", "suppliers", "supplier_id"),
    ("orders_missing_warehouse", "orders", "warehouse_id", "warehouses", "warehouse_id"),
    ("shipments_missing_order", "shipments", "order_id", "orders", "order_id"),
)

# Numeric columns that must never be negative (delay_days may be).
NON_NEGATIVE: tuple[tuple[str, str], ...] = (
    ("suppliers", "reliability_score"),
    ("suppliers", "standard_lead_time_days"),
    ("warehouses", "daily_capacity_units"),
    ("warehouses", "storage_capacity_units"),
    ("products", "unit_cost_eur"),
    ("products", "reorder_point"),
    ("inventory", "on_hand_units"),
    ("inventory", "reserved_units"),
    ("inventory", "reorder_point"),
    ("orders", "order_quantity"),
    ("orders", "order_value_eur"),
)

# Allowed codes of the enum columns.
ALLOWED_VALUES: dict[tuple[str, str], tuple[str, ...]] = {
    ("suppliers", "reliability_band"): ("high", "medium", "low"),
    ("warehouses", "overload_risk_band"): ("low", "medium", "high"),
    ("orders", "priority"): ("standard", "expedited", "critical"),
    ("orders", "order_status"): ("fulfilled", "open"),
    ("shipments", "shipment_status"): ("delivered", "in_transit"),
}

# Range rules: (table, column) -> (lower bound, lower inclusive, upper bound or None).
RANGES: dict[tuple[str, str], tuple[float, bool, float | None]] = {
    ("suppliers", "reliability_score"): (0, True, 1),
    ("suppliers", "standard_lead_time_days"): (0, False, None),
    ("warehouses", "daily_capacity_units"): (0, False, None),
    ("warehouses", "storage_capacity_units"): (0, False, None),
    ("products", "unit_cost_eur"): (0, True, None),
    ("products", "reorder_point"): (0, True, None),
    ("inventory", "on_hand_units"): (0, True, None),
    ("inventory", "reserved_units"): (0, True, None),
    ("inventory", "reorder_point"): (0, True, None),
    ("orders", "order_quantity"): (0, False, None),
    ("orders", "order_value_eur"): (0, True, None),
}

# Maximum text length, in characters, of the warehouse schema's string columns.
MAX_LENGTH: dict[tuple[str, str], int] = {
    ("suppliers", "supplier_id"): 20,
    ("suppliers", "supplier_name"): 120,
    ("suppliers", "country"): 80,
    ("suppliers", "reliability_band"): 20,
    ("warehouses", "warehouse_id"): 20,
    ("warehouses", "warehouse_name"): 120,
    ("warehouses", "city"): 80,
    ("warehouses", "state"): 20,
    ("warehouses", "overload_risk_band"): 20,
    ("products", "product_id"): 20,
    ("products", "product_name"): 120,
    ("products", "category"): 80,
    ("products", "primary_supplier_id"): 20,
    ("inventory", "inventory_id"): 60,
    ("inventory", "product_id"): 20,
    ("inventory", "warehouse_id"): 20,
    ("orders", "order_id"): 30,
    ("orders", "customer_region"): 40,
    ("orders", "product_id"): 20,
    ("orders", "supplier_id"): 20,
    ("orders", "warehouse_id"): 20,
    ("orders", "priority"): 20,
    ("orders", "order_status"): 20,
    ("shipments", "shipment_id"): 30,
    ("shipments", "order_id"): 30,
    ("shipments", "supplier_id"): 20,
    ("shipments", "warehouse_id"): 20,
    ("shipments", "product_id"): 20,
    ("shipments", "delay_reason"): 80,
    ("shipments", "carrier"): 80,
    ("shipments", "shipment_status"): 20,
}

# The shipment change feed, already typed.
SHIPMENT_UPDATES = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("shipment_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("warehouse_id", T.StringType()),
        T.StructField("supplier_id", T.StringType()),
        T.StructField("change_type", T.StringType()),
        T.StructField("shipment_status", T.StringType()),
        T.StructField("promised_delivery_date", T.DateType()),
        T.StructField("actual_delivery_date", T.DateType()),
        T.StructField("delay_days", T.IntegerType()),
        T.StructField("is_delayed", T.BooleanType()),
        T.StructField("delay_reason", T.StringType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("extracted_at", T.TimestampType()),
    ]
)
