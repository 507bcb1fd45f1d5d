"""The cleaned tables and the wide shipment tables that every job starts from.

Raw exports are cleaned once: the typed tables, the shipment base and the mart are
kept as Parquet in the job folder, under a digest of the files they came from, so
new or replaced exports are cleaned again and everything else is one scan of the
columns a report needs. Cleaning dedupes both facts hash-partitioned on order_id,
the key they are joined on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.operators.cleaning import clean_table, repair_delay_labels
from delaylens.operators.enrich import shipment_base, shipment_mart
from delaylens.schemas import TABLES
from delaylens.sources.tables import (
    RAW_TABLE_NAMES, read_raw_table, read_shipment_updates, read_table, table_path, work_dir, write_table,
)
from delaylens.sources.versions import current_version

FACT_KEY = ["order_id"]


@dataclass
class CleanTables:
    suppliers: DataFrame
    warehouses: DataFrame
    products: DataFrame
    inventory: DataFrame
    orders: DataFrame
    shipments: DataFrame  # cleaned, labels as loaded

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in RAW_TABLE_NAMES}


def raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_raw_table(spark, folder, name) for name in RAW_TABLE_NAMES}


def clean_inputs(spark: SparkSession, folder: str) -> CleanTables:
    raw = raw_tables(spark, folder)
    return CleanTables(
        suppliers=clean_table(raw["suppliers"], "suppliers"),
        warehouses=clean_table(raw["warehouses"], "warehouses"),
        products=clean_table(raw["products"], "products", []),
        inventory=clean_table(raw["inventory"], "inventory"),
        orders=clean_table(raw["orders"], "orders", FACT_KEY),
        shipments=clean_table(raw["shipments"], "shipments", FACT_KEY),
    )


def source_state(spark: SparkSession, folder: str) -> str:
    """A digest of the path, size and modification time of every raw file; the files themselves are not read."""
    paths = [table_path(folder, TABLES[name].source) for name in RAW_TABLE_NAMES]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    one = F.xxhash64("path", "length", "modificationTime")
    found = files.agg(F.count("*"), F.sum("length"), F.bit_xor(one), F.sum(one.cast("decimal(38,0)"))).first()
    return hashlib.sha1(f"{folder.rstrip('/')}|{tuple(found)}".encode()).hexdigest()[:16]


def kept(spark: SparkSession, folder: str, tables: dict[str, Callable[[], DataFrame]]) -> list[DataFrame]:
    """The named tables derived from the raw exports in `folder`; those not kept yet for these files are built first."""
    home = f"{work_dir(spark, 'tables')}/{source_state(spark, folder)}"
    for name, build in tables.items():
        if current_version(spark, table_path(home, name)) is None:
            write_table(build(), table_path(home, name))
    return [read_table(spark, table_path(home, name)) for name in tables]


def typed_inputs(spark: SparkSession, folder: str, *names: str) -> CleanTables:
    """The kept typed tables, labels as loaded; with `names`, only those, and None for the others."""
    clean = clean_inputs(spark, folder)
    wanted = names or RAW_TABLE_NAMES
    found = kept(spark, folder, {name: lambda name=name: getattr(clean, name) for name in wanted})
    return CleanTables(**{**dict.fromkeys(RAW_TABLE_NAMES), **dict(zip(wanted, found, strict=True))})


def cleaned_once(spark: SparkSession, folder: str) -> CleanTables:
    """The typed tables for a single reader: kept ones where there are any, the others cleaned on the way.

    Facts that are cleaned on the way reach the join on order_id already partitioned for it, and are not written in between.
    """
    home = f"{work_dir(spark, 'tables')}/{source_state(spark, folder)}"
    found = clean_inputs(spark, folder).as_dict()
    for name in found:
        if current_version(spark, table_path(home, name)):
            found[name] = read_table(spark, table_path(home, name))
    return CleanTables(**found)


def clean_shipments_only(spark: SparkSession, folder: str) -> DataFrame:
    return typed_inputs(spark, folder, "shipments").shipments


def base_from(tables: CleanTables, shipments: DataFrame, with_inventory: bool = True) -> DataFrame:
    return shipment_base(
        shipments,
        tables.orders,
        tables.suppliers,
        tables.warehouses,
        tables.products,
        tables.inventory if with_inventory else None,
    )


def base_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The kept shipment base: cleaned tables with repaired labels, joined once for all reports."""
    def build() -> DataFrame:
        tables = cleaned_once(spark, folder)
        return base_from(tables, repair_delay_labels(tables.shipments))

    return kept(spark, folder, {"shipment_base": build})[0]


def mart_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The kept shipment mart, from which the model learns."""
    def build() -> DataFrame:
        t = cleaned_once(spark, folder)
        return shipment_mart(repair_delay_labels(t.shipments), t.orders, t.suppliers, t.warehouses, t.products)

    return kept(spark, folder, {"shipment_mart": build})[0]


def feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_shipment_updates(spark, folder)
