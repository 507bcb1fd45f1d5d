"""Loading under the schema's rules: rows that break one are set aside with their reasons, all others are loaded.

A rejected parent takes its children along: products are judged against the suppliers that were loaded, orders and stock
against the loaded products, and shipments against the loaded orders. Tables are therefore judged parents first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylens.operators.cleaning import cleaned_text, typed_columns
from delaylens.operators.quality import column_rules, row_invariants
from delaylens.schemas import FOREIGN_KEYS, TABLES

# Besides its primary key, what must be unique in a table.
ALTERNATE_KEYS = {"shipments": (("order_id",),), "inventory": (("product_id", "warehouse_id"),)}


def clean_with_unreadable(raw: DataFrame, name: str) -> DataFrame:
    """The cleaned rows of one raw table, each once, with `unreadable`: columns whose text could not be read in any copy.

    Copies are merged by one aggregate on the typed row, which notes the columns as bits.
    """
    spec = TABLES[name]
    text = cleaned_text(raw, spec)
    typed = typed_columns(spec)
    bits = [F.when(F.col(c).isNotNull() & value.isNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, (c, value) in enumerate(typed.items())]
    rows = text.select(*[value.alias(c) for c, value in typed.items()], reduce(lambda a, b: a + b, bits).alias("_bits"))
    merged = rows.groupBy(*typed).agg(F.bit_or("_bits").alias("_bits"))
    names = [F.when(F.col("_bits").bitwiseAND(1 << i) != 0, F.lit(c)) for i, c in enumerate(typed)]
    return merged.select(*typed, F.array_compact(F.array(*names)).alias("unreadable"))


def _mark_repeated(rows: DataFrame, columns: tuple[str, ...], flag: str) -> DataFrame:
    """`rows` with `flag`: whether another row has the same values in `columns`; NULL repeats nothing.

    Only repeated keys are joined back, so neither side of the join holds the many keys that occur once.
    """
    repeated = rows.groupBy(*columns).agg(F.count("*").alias("_n")).where("_n > 1").select(*columns, F.lit(True).alias(flag))
    return rows.join(repeated, list(columns), "left")


def judge(rows: DataFrame, name: str, loaded: dict[str, DataFrame]) -> DataFrame:
    """The cleaned rows of one table with `reasons`, the sorted rules that each breaks; `loaded` holds its parents' rows."""
    columns = TABLES[name].names
    reasons: list[Column] = [F.when(broken, F.lit(f"{column}:{rule}")) for column, rule, broken in column_rules(name)]
    reasons += [F.when(broken, F.lit(rule)) for rule, broken in row_invariants(name).items()]
    for i, key in enumerate(((TABLES[name].key,), *ALTERNATE_KEYS.get(name, ()))):
        rows = _mark_repeated(rows, key, f"_repeated{i}")
        reasons.append(F.when(F.col(f"_repeated{i}"), F.lit(f"{','.join(key)}:duplicate")))
    for i, (child, column, parent, parent_key) in enumerate(FOREIGN_KEYS):
        if child == name:
            known = loaded[parent].select(F.col(parent_key).alias(column), F.lit(True).alias(f"_parent{i}"))
            rows = rows.join(known, column, "left")
            reasons.append(F.when(F.col(column).isNotNull() & F.col(f"_parent{i}").isNull(), F.lit(f"{column}:orphan")))
    unreadable = F.transform("unreadable", lambda c: F.concat(c, F.lit(":unreadable")))
    return rows.select(*columns, F.array_sort(F.concat(unreadable, F.array_compact(F.array(*reasons)))).alias("reasons"))


def set_aside_report(rejected: dict[str, DataFrame]) -> DataFrame:
    """table_name, row_id and reasons: one row per primary key with a row set aside, with the reasons of all its rows."""
    frames = [rows.select(F.lit(name).alias("table_name"), F.col(TABLES[name].key).alias("row_id"), F.explode("reasons").alias("reason"))
              for name, rows in rejected.items()]
    return reduce(DataFrame.unionByName, frames).groupBy("table_name", "row_id").agg(F.array_sort(F.collect_set("reason")).alias("reasons"))
