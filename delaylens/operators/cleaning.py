"""Cleaning and repair of the operational tables.

Cleaning is one narrow projection per table (strip, null tokens, case,
lenient typing) followed by a whole-row dedupe. The dedupe is the only shuffle;
callers that join a cleaned fact on a key can ask for the dedupe to be
hash-partitioned on that key, so the join reuses the partitioning instead of
shuffling the fact a second time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylens.functions.measures import DELIVERED, IN_TRANSIT
from delaylens.functions.parsing import clean_text, missing_as_null, parse_bool, parse_date, parse_decimal, parse_int, strip_text
from delaylens.schemas import TABLES, TableSpec


def _typed(text: Column, spark_type: str) -> Column:
    if spark_type == "string":
        return text
    if spark_type == "int":
        return parse_int(text)
    if spark_type == "date":
        return parse_date(text)
    if spark_type == "boolean":
        return parse_bool(text)
    if spark_type.startswith("decimal("):
        precision, scale = spark_type[len("decimal(") : -1].split(",")
        return parse_decimal(text, int(precision), int(scale))
    raise ValueError(f"unsupported type {spark_type}")


def _clean_text_of(spec: TableSpec, name: str) -> Column:
    text = clean_text(F.col(name).cast("string"))
    return F.lower(text) if name in spec.lower_case else text


def cleaned_text(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """The source columns as trimmed text, missing values as NULL and codes in lower case.

    Trimming is the dearest step. It has a projection of its own, as the test for missing values reads its result twice.
    """
    trimmed = raw.select(*[strip_text(F.col(name).cast("string")).alias(name) for name, _ in spec.columns])
    known = {name: missing_as_null(F.col(name)) for name, _ in spec.columns}
    return trimmed.select(*[(F.lower(c) if name in spec.lower_case else c).alias(name) for name, c in known.items()])


def typed_columns(spec: TableSpec) -> dict[str, Column]:
    """How each column of cleaned text is parsed; text that cannot be read gives NULL."""
    return {name: _typed(F.col(name), spark_type) for name, spark_type in spec.columns}


def normalize_columns(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Strip, null tokens, lower-case enums and parse types, keeping source column order.

    Text is cleaned in one projection and parsed in the next, so each value is
    trimmed once even though the parsers read it several times.
    """
    return cleaned_text(raw, spec).select(*[value.alias(name) for name, value in typed_columns(spec).items()])


def clean_table(raw: DataFrame, name: str, cluster_by: list[str] | None = None) -> DataFrame:
    """Typed, trimmed, deduplicated rows of one raw table.

    The rows are hash-partitioned on the cleaned `cluster_by` columns (the
    primary key by default) before they are parsed. That one shuffle serves
    three purposes: parsing runs in parallel even when an export arrives as one
    unsplittable file, the whole-row dedupe needs no second shuffle (equal rows
    share their key), and a later join or aggregate on the same key reuses the
    partitioning. A table whose key is hot on the other side of a join should
    not be clustered (an empty `cluster_by`): Spark splits a hot key only where
    the join itself asks for the shuffle.
    """
    spec = TABLES[name]
    keys = [spec.key] if cluster_by is None else cluster_by
    clustered = raw.repartition(*[_clean_text_of(spec, k) for k in keys]) if keys else raw
    return normalize_columns(clustered, spec).dropDuplicates()


def clean_suppliers(raw: DataFrame) -> DataFrame:
    return clean_table(raw, "suppliers")


def clean_warehouses(raw: DataFrame) -> DataFrame:
    return clean_table(raw, "warehouses")


def clean_products(raw: DataFrame, cluster_by: list[str] | None = None) -> DataFrame:
    return clean_table(raw, "products", cluster_by)


def clean_inventory(raw: DataFrame, cluster_by: list[str] | None = None) -> DataFrame:
    return clean_table(raw, "inventory", cluster_by)


def clean_orders(raw: DataFrame, cluster_by: list[str] | None = None) -> DataFrame:
    return clean_table(raw, "orders", cluster_by)


def clean_shipments(raw: DataFrame, cluster_by: list[str] | None = None) -> DataFrame:
    return clean_table(raw, "shipments", cluster_by)


def clean_tables(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: clean_table(df, name) for name, df in raw.items()}


def repair_delay_labels(shipments: DataFrame) -> DataFrame:
    """Make delivered rows' delay, label and reason agree with their dates; strip in-transit outcomes.

    Steps, in order: delivered rows with both dates get delay = actual - promised;
    delivered rows with a delay get label = delay > 0; delivered rows labelled on
    time lose their reason; in-transit rows lose actual date, delay, label and reason.
    """
    delivered = F.col("shipment_status") == F.lit(DELIVERED)
    in_transit = F.col("shipment_status") == F.lit(IN_TRANSIT)
    both_dates = F.col("promised_delivery_date").isNotNull() & F.col("actual_delivery_date").isNotNull()

    delay = F.when(delivered & both_dates, F.datediff("actual_delivery_date", "promised_delivery_date")).otherwise(
        F.col("delay_days")
    )
    label = F.when(delivered & delay.isNotNull(), delay > 0).otherwise(F.col("is_delayed"))
    reason = F.when(delivered & (label == F.lit(False)), F.lit(None).cast("string")).otherwise(F.col("delay_reason"))

    def strip_in_transit(value: Column, dtype: str) -> Column:
        return F.when(in_transit, F.lit(None).cast(dtype)).otherwise(value)

    return shipments.withColumns(
        {
            "actual_delivery_date": strip_in_transit(F.col("actual_delivery_date"), "date"),
            "delay_days": strip_in_transit(delay.cast("int"), "int"),
            "is_delayed": strip_in_transit(label, "boolean"),
            "delay_reason": strip_in_transit(reason, "string"),
        }
    )


def impute_promised_dates(shipments: DataFrame, days: int = 5) -> DataFrame:
    """Fill a missing promised date with ship_date + days, then recompute outcomes from dates alone.

    With an actual date: delay = actual - promised, label = delay > 0 and the
    reason is cleared when delay <= 0. Without one, delay, label and reason are
    cleared. The status is ignored.
    """
    promised = F.coalesce(F.col("promised_delivery_date"), F.date_add(F.col("ship_date"), days))
    has_actual = F.col("actual_delivery_date").isNotNull()
    delay = F.datediff(F.col("actual_delivery_date"), promised)
    return shipments.withColumns(
        {
            "promised_delivery_date": promised,
            "delay_days": F.when(has_actual, delay).cast("int"),
            "is_delayed": F.when(has_actual, delay > 0),
            "delay_reason": F.when(~has_actual | (delay <= 0), F.lit(None).cast("string")).otherwise(
                F.col("delay_reason")
            ),
        }
    )


class UnreadableOrdersError(ValueError):
    """Raised when orders lack a quantity or value."""


def normalize_orders(orders: DataFrame) -> DataFrame:
    """Whole quantities and values rounded to cents (half to even); fails if any order lacks either."""
    bad = orders.where(F.col("order_quantity").isNull() | F.col("order_value_eur").isNull()).limit(1).count()
    if bad:
        raise UnreadableOrdersError("orders without a readable quantity or value")
    return orders.withColumn("order_value_eur", F.bround("order_value_eur", 2).cast("decimal(14,2)"))
