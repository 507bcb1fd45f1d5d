"""Data-quality checks that return report DataFrames, and gates that raise on them.

Checks evaluate all rules of a table in one scan (a single conditional
aggregate) and return long-form reports. Keys and relationships are checked
together: every key value, with how often each table uses it, is grouped once.
The examples of a failing check are at most five distinct values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delaylens.functions.measures import count_where, is_delivered, is_late
from delaylens.schemas import (
    ALLOWED_VALUES,
    FOREIGN_KEYS,
    MAX_LENGTH,
    NON_NEGATIVE,
    ORPHAN_CHECKS,
    RANGES,
    TABLES,
)

EXAMPLES = 5


class SourceValidationError(ValueError):
    """Raised by a gate when a check fails."""


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# ---------------------------------------------------------------- shape, keys


def check_table_shape(spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
    """Per table: present, row count, missing source columns, passed."""
    rows = []
    for name, spec in TABLES.items():
        df = tables.get(name)
        if df is None:
            rows.append(spark.createDataFrame([(name, False, 0, sorted(spec.names))], _SHAPE_SCHEMA))
            continue
        missing = sorted(set(spec.names) - set(df.columns))
        rows.append(
            df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.lit(True).alias("present"),
                "row_count",
                F.array(*[F.lit(m) for m in missing]).cast("array<string>").alias("missing_columns"),
            )
        )
    out = _union(rows)
    return out.withColumn(
        "passed", F.col("present") & (F.col("row_count") > 0) & (F.size("missing_columns") == 0)
    )


_SHAPE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("present", T.BooleanType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("missing_columns", T.ArrayType(T.StringType())),
    ]
)


def _one_row(left: DataFrame, right: DataFrame) -> DataFrame:
    """Put two single-row reports side by side: a union of the two rows folded by one tiny aggregate."""
    stacked = left.unionByName(right, allowMissingColumns=True)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in left.columns + right.columns])


def key_violations(tables: dict[str, DataFrame], keys: list[str], relationships: list[tuple]) -> list[dict]:
    """What is wrong with the keys of the tables in `keys`, then with each relationship: values, rows and examples.

    A key value is wrong when it occurs more than once, a child's value when it is NULL or no parent has it. Each table
    is scanned once: its key and foreign-key columns are stacked as (key column, value, role), grouped with a partial
    count before the shuffle, and only the wrong values are kept for the totals and the (at most five) examples.
    """
    uses: dict[str, list[Column]] = {}

    def use(table: str, column: str, parent: str, role: int) -> None:
        uses.setdefault(table, []).append(F.struct(F.lit(parent).alias("key"), F.col(column).alias("value"), F.lit(role).alias("role")))

    for name in dict.fromkeys([*keys, *(parent for _, _, parent, _ in relationships)]):
        use(name, TABLES[name].key, name, 0)
    for role, (child, column, parent, _) in enumerate(relationships, 1):
        use(child, column, parent, role)
    if not uses:
        return []
    stacked = _union([tables[name].select(F.inline(F.array(*columns))) for name, columns in uses.items()])
    counts = stacked.groupBy("key", "value").agg(*[count_where(F.col("role") == r).alias(f"n{r}") for r in range(len(relationships) + 1)])
    repeated = F.when(F.col("key").isin(*keys) & F.col("value").isNotNull() & (F.col("n0") > 1), F.col("n0")) if keys else F.lit(None).cast("bigint")
    unknown = F.col("value").isNull() | (F.col("n0") == 0)
    checks = [F.struct(F.concat(F.lit("key "), "key").alias("check"), repeated.alias("rows"))]
    checks += [F.struct(F.lit(f"relationship {r}").alias("check"), F.when(unknown & (F.col(f"n{r}") > 0), F.col(f"n{r}")).alias("rows"))
               for r in range(1, len(relationships) + 1)]
    wrong = counts.select("value", F.inline(F.array(*checks))).where("rows is not null").checkpoint()
    totals = {r.check: r for r in wrong.groupBy("check").agg(F.count("value").alias("values"), F.sum("rows").alias("rows")).collect()}
    first = F.row_number().over(Window.partitionBy("check").orderBy("value"))
    examples: dict[str, list[str]] = {}
    for r in wrong.where("value is not null").withColumn("place", first).where(F.col("place") <= EXAMPLES).orderBy("check", "place").collect():
        examples.setdefault(r.check, []).append(r.value)
    names = [f"key {name}" for name in keys] + [f"relationship {r}" for r in range(1, len(relationships) + 1)]
    return [{"values": totals[n]["values"] if n in totals else 0, "rows": totals[n]["rows"] if n in totals else 0,
             "examples": examples.get(n, [])} for n in names]


_KEY_SCHEMA = "table_name string, key_column string, duplicate_values bigint, examples array<string>, passed boolean"
_RELATIONSHIP_SCHEMA = ("child_table string, child_column string, parent_table string, parent_column string, violating_rows bigint, "
                        "examples array<string>, passed boolean")


def _check_keys_and_relationships(tables: dict[str, DataFrame], keys: list[str], relationships: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    found = key_violations(tables, keys, relationships)
    key_rows = [(n, TABLES[n].key, v["values"], v["examples"], not v["values"]) for n, v in zip(keys, found, strict=False)]
    return key_rows, [(*fk, v["rows"], v["examples"], not v["rows"]) for fk, v in zip(relationships, found[len(keys):], strict=True)]


def check_unique_keys(tables: dict[str, DataFrame], names: list[str] | None = None) -> DataFrame:
    """Repeated primary-key values per table (exact text comparison; NULL keys ignored)."""
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(_check_keys_and_relationships(tables, list(TABLES) if names is None else names, [])[0], _KEY_SCHEMA)


def check_foreign_keys(tables: dict[str, DataFrame], relationships: list[tuple] | None = None) -> DataFrame:
    """Child rows with a NULL or unknown parent key, with up to five examples; by default for all ten relationships."""
    spark = next(iter(tables.values())).sparkSession
    chosen = list(FOREIGN_KEYS if relationships is None else relationships)
    return spark.createDataFrame(_check_keys_and_relationships(tables, [], chosen)[1], _RELATIONSHIP_SCHEMA)


def validate_sources(spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
    """The source gate's 22-row report: shape, unique keys and foreign keys of the raw tables."""
    shape = check_table_shape(spark, tables).select(
        F.lit("shape").alias("check_name"),
        "table_name",
        F.lit(None).cast("string").alias("column_name"),
        F.when(F.col("passed"), F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("violations"),
        "passed",
        F.col("missing_columns").alias("examples"),
    )
    have = {(n, c) for n, df in tables.items() if df is not None for c in df.columns}
    checked = [n for n, spec in TABLES.items() if (n, spec.key) in have]
    related = [fk for fk in FOREIGN_KEYS if {fk[:2], fk[2:]} <= have]
    keys, links = _check_keys_and_relationships(tables, checked, related)
    rows = [("unique_key", table, column, values, passed, examples) for table, column, values, examples, passed in keys]
    rows += [("foreign_key", child, column, n, passed, examples) for child, column, _, _, n, examples, passed in links]
    rows += [("unique_key", n, spec.key, 1, False, []) for n, spec in TABLES.items() if n not in checked]
    rows += [("foreign_key", *fk[:2], 1, False, []) for fk in FOREIGN_KEYS if fk not in related]
    return shape.unionByName(spark.createDataFrame(rows, shape.schema))


def gate(report: DataFrame, what: str) -> DataFrame:
    """Raise SourceValidationError naming every failed row of a check report; else return the report.

    The report (a few dozen rows) is evaluated once and returned as it was read.
    """
    rows = report.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        raise SourceValidationError(f"{what} failed: " + "; ".join(str(r.asDict()) for r in failed))
    return report.sparkSession.createDataFrame(rows, report.schema)


# ---------------------------------------------------------------- typed tables


def check_non_negative(tables: dict[str, DataFrame]) -> DataFrame:
    """Negative values in the eleven numeric columns that must not be negative (absent columns give 0)."""
    frames = []
    for name in TABLES:
        cols = [c for t, c in NON_NEGATIVE if t == name]
        if not cols:
            continue
        df = tables[name]
        aggs = [
            (count_where(F.col(c) < 0) if c in df.columns else F.lit(0).cast("bigint")).alias(c) for c in cols
        ]
        wide = df.agg(*aggs)
        frames.append(
            wide.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("negative_values"))
                            for c in cols
                        ]
                    )
                ).alias("r")
            ).select(F.lit(name).alias("table_name"), "r.column_name", "r.negative_values")
        )
    return _union(frames).withColumn("passed", F.col("negative_values") == 0)


def column_rules(name: str) -> list[tuple[str, str, Column]]:
    """(column, rule, violation predicate) for one typed table."""
    spec = TABLES[name]
    rules: list[tuple[str, str, Column]] = []
    for col in spec.names:
        if col not in spec.nullable:
            rules.append((col, "not_null", F.col(col).isNull()))
    for (table, col), allowed in ALLOWED_VALUES.items():
        if table == name:
            rules.append((col, "allowed_values", ~F.col(col).isin(*allowed)))
    for (table, col), (low, inclusive, high) in RANGES.items():
        if table == name:
            bad = (F.col(col) < low) if inclusive else (F.col(col) <= low)
            if high is not None:
                bad = bad | (F.col(col) > high)
            rules.append((col, "range", bad))
    for (table, col), limit in MAX_LENGTH.items():
        if table == name:
            rules.append((col, "max_length", F.length(col) > limit))
    return rules


def check_column_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per (table, column, rule), zeros included; a rule on NULL passes except not_null."""
    frames = []
    for name in TABLES:
        rules = column_rules(name)
        aggs = [count_where(pred).alias(f"_r{i}") for i, (_, _, pred) in enumerate(rules)]
        wide = tables[name].agg(*aggs)
        frames.append(
            wide.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(
                                F.lit(col).alias("column_name"),
                                F.lit(rule).alias("rule"),
                                F.col(f"_r{i}").alias("violations"),
                            )
                            for i, (col, rule, _) in enumerate(rules)
                        ]
                    )
                ).alias("r")
            ).select(F.lit(name).alias("table_name"), "r.column_name", "r.rule", "r.violations")
        )
    return _union(frames)


def row_invariants(name: str) -> dict[str, Column]:
    """Rules between the columns of one typed table, each with the predicate that a broken row meets."""
    outcome = F.col("actual_delivery_date").isNotNull() | F.col("delay_days").isNotNull() | F.col("is_delayed").isNotNull()
    return {
        "inventory": {"reserved_exceeds_on_hand": F.col("reserved_units") > F.col("on_hand_units")},
        "shipments": {
            "delivered_without_actual_date": is_delivered() & F.col("actual_delivery_date").isNull(),
            "in_transit_with_outcome": (F.col("shipment_status") == "in_transit") & outcome,
        },
    }.get(name, {})


def check_row_invariants(inventory: DataFrame, shipments: DataFrame) -> DataFrame:
    """Rows that break each rule between columns: reserved_exceeds_on_hand and the two on shipment outcomes."""
    frames = []
    for name, rows in (("inventory", inventory), ("shipments", shipments)):
        rules = row_invariants(name)
        counts = rows.agg(*[count_where(broken).alias(rule) for rule, broken in rules.items()])
        frames.append(counts.select(F.inline(F.array(*[F.struct(F.lit(r).alias("rule_name"), F.col(r).alias("violations")) for r in rules]))))
    return _union(frames)


def _duplicate_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return (
        df.where(present)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where("_n > 1")
        .agg(F.count(F.lit(1)).cast("bigint").alias("duplicate_keys"))
    )


def check_alternate_keys(inventory: DataFrame, shipments: DataFrame) -> DataFrame:
    """One stock row per (product, warehouse); at most one shipment per order."""
    inv = _duplicate_keys(inventory, ["product_id", "warehouse_id"]).select(
        F.lit("inventory").alias("table_name"), F.lit("product_id,warehouse_id").alias("key_columns"), "duplicate_keys"
    )
    ship = _duplicate_keys(shipments, ["order_id"]).select(
        F.lit("shipments").alias("table_name"), F.lit("order_id").alias("key_columns"), "duplicate_keys"
    )
    return inv.unionByName(ship)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    frames = [
        tables[name].agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in sorted(TABLES)
    ]
    return _union(frames)


def orphan_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows without a parent for each of the checks that follow a load, zeros included."""
    found = key_violations(tables, [], [check[1:] for check in ORPHAN_CHECKS])
    rows = [(check[0], v["rows"]) for check, v in zip(ORPHAN_CHECKS, found, strict=True)]
    return next(iter(tables.values())).sparkSession.createDataFrame(rows, "check_name string, invalid_rows bigint")


# ---------------------------------------------------------------- labels and base


def audit_delay_labels(shipments: DataFrame) -> DataFrame:
    """Delivered rows whose label contradicts delay = coalesce(actual - promised, stored delay)."""
    delay = F.coalesce(F.datediff("actual_delivery_date", "promised_delivery_date"), F.col("delay_days"))
    bad = is_delivered() & delay.isNotNull() & F.col("is_delayed").isNotNull() & (F.col("is_delayed") != (delay > 0))
    return shipments.agg(count_where(bad).alias("inconsistent_delay_labels"))


def audit_stored_labels(shipments: DataFrame) -> DataFrame:
    """Delivered rows with a stored delay whose label IS DISTINCT FROM (delay > 0); NULL labels count."""
    bad = is_delivered() & F.col("delay_days").isNotNull() & ~F.col("is_delayed").eqNullSafe(F.col("delay_days") > 0)
    return shipments.agg(count_where(bad).alias("inconsistent_delay_labels"))


def reconcile_base_rows(shipments: DataFrame, base: DataFrame) -> DataFrame:
    left = shipments.agg(F.count(F.lit(1)).cast("bigint").alias("shipment_table_rows"))
    right = base.agg(F.count(F.lit(1)).cast("bigint").alias("analytics_base_rows"))
    return _one_row(left, right)


def duplicate_base_shipments(base: DataFrame) -> DataFrame:
    return (
        base.groupBy("shipment_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where("_n > 1")
        .agg(F.count(F.lit(1)).cast("bigint").alias("duplicate_shipment_ids"))
    )


class OperationalSanityError(ValueError):
    """Raised when imputed shipments fail the operational sanity bounds."""


def operational_sanity(
    shipments: DataFrame,
    min_rows: int = 10000,
    min_rate: float = 0.15,
    max_rate: float = 0.55,
    top: int = 5,
) -> DataFrame:
    """Row count, deliveries and delay rate of imputed shipments, with the top late reasons; raises on failure."""
    stats = shipments.agg(
        F.count(F.lit(1)).cast("bigint").alias("shipment_rows"),
        count_where(is_delivered()).alias("delivered_rows"),
        count_where(is_late()).alias("_late"),
    )
    reasons = (
        shipments.where(is_late() & F.col("delay_reason").isNotNull())
        .groupBy("delay_reason")
        .agg(F.count(F.lit(1)).cast("bigint").alias("delayed_shipments"))
        .orderBy(F.col("delayed_shipments").desc(), F.col("delay_reason").asc())
        .limit(top)
        .agg(
            F.sort_array(
                F.collect_list(F.struct((-F.col("delayed_shipments")).alias("_o"), "delay_reason", "delayed_shipments"))
            ).alias("_r")
        )
        .select(
            F.transform(
                "_r", lambda r: F.struct(r["delay_reason"].alias("delay_reason"), r["delayed_shipments"].alias("delayed_shipments"))
            ).alias("top_delay_reasons")
        )
    )
    report = _one_row(stats, reasons).select(
        "shipment_rows",
        "delivered_rows",
        F.when(
            F.col("delivered_rows") > 0,
            F.round(F.col("_late").cast("double") / F.col("delivered_rows").cast("double"), 4),
        ).alias("delay_rate"),
        "top_delay_reasons",
        "_late",
    )
    row = report.first()
    rows, delivered, late = row["shipment_rows"], row["delivered_rows"], row["_late"]
    if rows < min_rows:
        raise OperationalSanityError(f"only {rows} shipments, need at least {min_rows}")
    if delivered == 0:
        raise OperationalSanityError("no delivered shipments")
    rate = late / delivered
    if not (min_rate <= rate <= max_rate):
        raise OperationalSanityError(f"delay rate {rate:.4f} outside [{min_rate}, {max_rate}]")
    return shipments.sparkSession.createDataFrame([row], report.schema).drop("_late")
