"""The job that keeps the monthly delay figures current, run after run.

Each run adds a version with what it applied: the sums that changed and the records that now stand for their shipments.
Earlier versions are never rewritten, so a stopped run leaves no trace and the next one applies the same records once.
The feed's last day may still be incomplete: it is shown, but applied again by the next run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delaylens.operators import restatement as rs
from delaylens.sources.versions import add_version, all_versions

CHANGES = "capture_date date, delivery_month date, total bigint, delivered bigint, delayed bigint, delay_sum bigint, delay_n bigint, value decimal(24,2), value_n bigint"


def _parts(spark: SparkSession, versions: list[str], name: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [spark.read.parquet(f"{v}/{name}") for v in versions])


def restate_monthly_kpis(spark: SparkSession, base: DataFrame, feed: DataFrame, state_dir: str) -> DataFrame:
    """Apply the feed's new days to the figures of `base`, and return every day's changes since the export.

    capture_date, delivery_month, the new figures and the previous delay rate; a month without changes has no row.
    """
    if not all_versions(spark, state_dir):
        start = rs.month_sums(base).withColumn("capture_date", F.lit(None).cast("date"))
        none = rs.newest_records(feed.limit(0)).withColumn("capture_date", F.lit(None).cast("date"))

        def begin(folder: str) -> None:
            start.select("capture_date", "delivery_month", *rs.SUMS).write.parquet(f"{folder}/changes")
            none.write.parquet(f"{folder}/records")
            spark.createDataFrame([], CHANGES).write.parquet(f"{folder}/open")
            rs.current_figures(start).write.parquet(f"{folder}/figures")

        add_version(spark, state_dir, begin)
    versions = all_versions(spark, state_dir)
    applied, records = _parts(spark, versions, "changes"), _parts(spark, versions, "records")
    through = records.agg(F.max("capture_date")).first()[0]
    new = feed.withColumn("capture_date", rs.capture_date())
    new = new if through is None else new.where(F.col("capture_date") > F.lit(through))
    last = new.agg(F.max("capture_date")).first()[0]
    if last is not None:
        known = records.groupBy("shipment_id").agg(F.max("record").alias("record"))
        changes = rs.month_changes(base, known, new).checkpoint()
        before, now = applied.unionByName(_parts(spark, versions[-1:], "open")), applied.unionByName(changes)
        moved = rs.current_figures(now).exceptAll(rs.current_figures(before))

        def add(folder: str) -> None:
            changes.where(F.col("capture_date") < F.lit(last)).write.parquet(f"{folder}/changes")
            rs.newest_records(new.where(F.col("capture_date") < F.lit(last)), "capture_date").write.parquet(f"{folder}/records")
            changes.where(F.col("capture_date") == F.lit(last)).write.parquet(f"{folder}/open")
            moved.write.parquet(f"{folder}/figures")

        add_version(spark, state_dir, add)
        versions = all_versions(spark, state_dir)
    return rs.restate_months(_parts(spark, versions, "changes").unionByName(_parts(spark, versions[-1:], "open")))


def current_monthly_figures(spark: SparkSession, state_dir: str) -> DataFrame:
    """The figures of every month after the last run; each run wrote only the months that it changed."""
    parts = [spark.read.parquet(f"{v}/figures").withColumn("_run", F.lit(i)) for i, v in enumerate(all_versions(spark, state_dir))]
    newest = F.row_number().over(Window.partitionBy("delivery_month").orderBy(F.desc("_run")))
    return reduce(DataFrame.unionByName, parts).withColumn("_place", newest).where("_place = 1").drop("_run", "_place")
