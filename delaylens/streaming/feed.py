"""Structured Streaming jobs over the shipment change feed.

The feed is read as a file stream with its fixed schema. Each job keeps its
progress and state in a checkpoint folder, so a restarted query resumes where
it stopped without emitting or counting a record twice.

Records may arrive any time after they happened or were captured, so nothing is
expired by a watermark: the ids already seen are state that grows with the
feed. That state is kept in RocksDB, on the executors' disks and in the
checkpoint, and each job filters the feed before it removes copies, so it
remembers only the ids that it reports on.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.functions.measures import mean_rounded
from delaylens.schemas import SHIPMENT_UPDATES

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
FEED_COLUMNS = [f.name for f in SHIPMENT_UPDATES.fields]


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SHIPMENT_UPDATES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def dedupe_feed(stream: DataFrame) -> DataFrame:
    """Each change record once, however late a copy or the record itself arrives."""
    return stream.dropDuplicates(["update_id"])


def feed_generation(spark: SparkSession, feed_path: str, folder: str) -> int:
    """How often files of the feed were replaced; a job starts afresh, with new state and output, for each generation.

    A file stream never reads a path twice, so a replaced file would go unnoticed. The path, size and modification time
    of every file seen are kept under `folder`. Added files continue the generation; a changed one begins the next.
    """
    files = spark.read.format("binaryFile").load(feed_path).select("path", "length", "modificationTime")
    try:
        known = spark.read.parquet(f"{folder}/generation=*").select("path", "length", "modificationTime", F.col("number"))
        number = known.agg(F.max("number")).first()[0]
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        files.withColumn("number", F.lit(0)).write.parquet(f"{folder}/generation=0")
        return 0
    latest = known.where(F.col("number") == number).drop("number")
    same_path = files.join(latest.select("path").distinct(), "path", "left_semi")
    if not same_path.join(latest, ["path", "length", "modificationTime"], "left_anti").isEmpty():
        number += 1
        latest = latest.limit(0)
    added = files.join(latest, "path", "left_anti")
    added.withColumn("number", F.lit(number)).write.mode("append").parquet(f"{folder}/generation={number}")
    return number


def _run(query_builder, checkpoint: str, trigger_once: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    conf = SparkSession.active().conf
    before = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, ROCKSDB)  # read when the query starts
    try:
        q = writer.start()
    finally:
        conf.unset(STATE_STORE) if before is None else conf.set(STATE_STORE, before)
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return q


def stream_dedupe_updates(spark: SparkSession, feed_path: str, output: str, checkpoint: str) -> DataFrame:
    """Append every distinct change record to `output` (Parquet) exactly once; returns the output table."""
    deduped = dedupe_feed(read_feed_stream(spark, feed_path)).select(*FEED_COLUMNS)
    _run(deduped.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint)
    return spark.read.schema(SHIPMENT_UPDATES).parquet(output)


def stream_late_arrivals(
    spark: SparkSession, feed_path: str, output: str, checkpoint: str, max_lag_hours: int = 48
) -> DataFrame:
    """Append records captured more than `max_lag_hours` after their event to a separate folder."""
    lag_micros = F.unix_micros("extracted_at") - F.unix_micros("event_time")
    late = (
        dedupe_feed(read_feed_stream(spark, feed_path).where(lag_micros > F.lit(max_lag_hours * 3600 * 1_000_000)))
        .select(
            "update_id",
            "shipment_id",
            "warehouse_id",
            "event_time",
            "extracted_at",
            (lag_micros.cast("double") / F.lit(3600.0 * 1_000_000)).alias("lag_hours"),
        )
    )
    _run(late.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint)
    return spark.read.parquet(output)


def stream_daily_delivery_counts(spark: SparkSession, feed_path: str, output: str, checkpoint: str) -> DataFrame:
    """Running per (UTC event day, warehouse) delivered/late counts; late-captured records included.

    The aggregate state (one row per day and warehouse) lives in the checkpoint.
    Each micro-batch's updated groups are written to their own batch folder,
    which a replayed batch overwrites, and the newest version of each group is
    read back, so restarts never double count.
    """
    delivered = dedupe_feed(
        read_feed_stream(spark, feed_path).where(
            (F.col("change_type") == "upsert") & (F.col("shipment_status") == "delivered")
        )
    )
    event_date = F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / F.lit(86400)).cast("int"))
    counts = delivered.groupBy(event_date.alias("event_date"), "warehouse_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("delivered_updates"),
        F.count_if(F.col("is_delayed") == F.lit(True)).cast("bigint").alias("late_updates"),
        F.sum(F.col("delay_days").cast("bigint")).alias("delay_sum"),
        F.count("delay_days").cast("bigint").alias("delay_n"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{output}/batch_id={batch_id}"
        )

    _run(counts.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)
    versions = spark.read.parquet(output)
    latest = versions.groupBy("event_date", "warehouse_id").agg(
        F.max(F.struct("batch_id", "delivered_updates", "late_updates", "delay_sum", "delay_n")).alias("v")
    )
    return latest.select(
        "event_date",
        "warehouse_id",
        F.col("v.delivered_updates").alias("delivered_updates"),
        F.col("v.late_updates").alias("late_updates"),
        mean_rounded(F.col("v.delay_sum"), F.col("v.delay_n")).alias("avg_delay_days"),
    )


def stream_latest_status_by_warehouse(spark: SparkSession, feed_path: str, output: str, checkpoint: str) -> DataFrame:
    """Per-warehouse count of shipments by their latest state, with per-shipment state kept by the stream.

    The streaming aggregate keeps each shipment's newest record (greatest
    event_time, then update_id) as state; every micro-batch writes the
    shipments whose newest record changed to its own batch folder. The final
    counts take each shipment's newest version across batches.
    """
    stream = read_feed_stream(spark, feed_path)  # a repeated record doesn't change the newest one
    record = F.struct(
        F.col("event_time"), F.col("update_id"), F.col("warehouse_id"), F.col("change_type"), F.col("shipment_status")
    )
    latest = stream.groupBy("shipment_id").agg(F.max(record).alias("r"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            "shipment_id",
            F.col("r.event_time").alias("event_time"),
            F.col("r.update_id").alias("update_id"),
            F.col("r.warehouse_id").alias("warehouse_id"),
            F.when(F.col("r.change_type") == "delete", F.lit("cancelled"))
            .otherwise(F.col("r.shipment_status"))
            .alias("latest_state"),
        ).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    _run(latest.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint)
    versions = spark.read.parquet(output)
    newest = versions.groupBy("shipment_id").agg(
        F.max(F.struct("event_time", "update_id", "warehouse_id", "latest_state")).alias("v")
    )
    return newest.groupBy(F.col("v.warehouse_id").alias("warehouse_id"), F.col("v.latest_state").alias("latest_state")).agg(
        F.count(F.lit(1)).cast("bigint").alias("shipments")
    )
