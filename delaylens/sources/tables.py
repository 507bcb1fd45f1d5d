"""Readers and writers for the raw exports, the typed star tables and job reports.

Raw exports are read as text and bound by column name, so a reordered or
widened export still lines up. Tables are replaced in one step: readers see the
old version until the new one is whole (see sources.versions).
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens import __version__
from delaylens.schemas import SHIPMENT_UPDATES, TABLES, TableSpec
from delaylens.sources.versions import add_version, current_version

log = logging.getLogger(__name__)

RAW_TABLE_NAMES = ("suppliers", "warehouses", "products", "inventory", "orders", "shipments")


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_raw_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One raw export as all-text columns. `name` is a logical table name (e.g. 'orders')."""
    spec = TABLES[name]
    path = table_path(folder, spec.source, fmt)
    path = current_version(spark, path) or path
    if fmt == "csv":
        df = spark.read.option("header", True).option("escape", '"').csv(path)
    else:
        df = spark.read.parquet(path)
    return df.select([F.col(c).cast("string").alias(c) for c in df.columns])


def read_raw_tables(spark: SparkSession, folder: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The six raw exports keyed by logical name; a missing table raises."""
    return {name: read_raw_table(spark, folder, name, fmt) for name in RAW_TABLE_NAMES}


def read_raw_tables_if_present(spark: SparkSession, folder: str, fmt: str = "parquet") -> dict[str, DataFrame | None]:
    """Like read_raw_tables, but an absent table maps to None (for shape reports)."""
    out: dict[str, DataFrame | None] = {}
    for name in RAW_TABLE_NAMES:
        try:
            out[name] = read_raw_table(spark, folder, name, fmt)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            out[name] = None
    return out


def read_shipment_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The typed shipment change feed."""
    df = spark.read.parquet(table_path(folder, "shipment_updates"))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in SHIPMENT_UPDATES.fields])


def load_typed_csv(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Strict typed read of one CSV export: columns by position, empty is NULL, a bad value fails the read."""
    return (
        spark.read.schema(spec.struct())
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .option("dateFormat", "yyyy-MM-dd")
        .csv(current_version(spark, path) or path)
    )


def write_table(df: DataFrame, path: str, fmt: str = "parquet", columns: list[str] | None = None) -> None:
    """Make df the current version of the table at `path` (CSV gets a header row and is compressed with gzip)."""
    writer = (df.select(*columns) if columns else df).write.format(fmt)
    writer = writer.options(header=True, compression="gzip") if fmt == "csv" else writer
    add_version(df.sparkSession, path, writer.save)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a table that write_table wrote, or a plain Parquet table at `path`."""
    return spark.read.parquet(current_version(spark, path) or path)


def write_tables(tables: dict[str, DataFrame], folder: str, fmt: str = "parquet") -> None:
    for name, df in tables.items():
        write_table(df, table_path(folder, name, fmt), fmt)


def write_preview(df: DataFrame, path: str, order_by: list[str], limit: int = 100) -> None:
    """The first `limit` rows by the given order, as one small CSV file."""
    df.orderBy(*order_by).limit(limit).coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def write_summary_json(df: DataFrame, path: str) -> None:
    """A one-row report as a single JSON document."""
    df.coalesce(1).write.mode("overwrite").json(path)


def read_optional_outputs(spark: SparkSession, folder: str, names: list[str]) -> dict[str, DataFrame]:
    """Earlier job outputs that exist under `folder`, keyed as '<name>_previous'; absent ones are logged."""
    found: dict[str, DataFrame] = {}
    for name in names:
        try:
            found[f"{name}_previous"] = read_table(spark, table_path(folder, name))
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            log.warning("no earlier output %s under %s", name, folder)
    log.info("found %d earlier outputs under %s", len(found), folder)
    return found


def work_dir(spark: SparkSession, job: str) -> str:
    """A folder for a job's outputs under the cluster's shared checkpoint directory.

    The configured spark.checkpoint.dir is preferred: it is stable across
    applications, so a restarted streaming job finds its own checkpoint again.
    The context's checkpoint folder (one per application) is the fallback.
    Outputs are kept per library version, so a newer release never resumes
    from state written by an older one.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("spark.checkpoint.dir is not set; jobs write their outputs under it")
    return f"{base.rstrip('/')}/delaylens-{__version__}/{job}"
