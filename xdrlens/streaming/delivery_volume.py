"""Sessions, subscribers and traffic landed per hour, kept current as records stream in.

Exact distinct counts cannot be kept by a streaming aggregation, so each
micro-batch writes its partial counts per (hour, subscriber) into a log
partitioned by delivery day and batch.  The days a batch touched are then
recomputed from their log partitions only (the few day keys are written into
the filter, so the scan prunes to those partitions) and replace those days in the hourly
table.  Late records simply add to an older hour; nothing is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xdrlens.functions.measures import missing_as_null
from xdrlens.plans.outputs import output_dir
from xdrlens.schema import KEY
from xdrlens.sources.tables import SESSIONS, table_path
from xdrlens.streaming.runner import is_directory, parquet_stream, run_until_caught_up, write_batch

HOURLY_SCHEMA = "delivery_hour timestamp_ntz, sessions bigint, subscribers bigint, total_traffic double"


def _day_key(col) -> F.Column:
    return F.date_format(col, "yyyyMMdd")


def hourly_partials(batch: DataFrame) -> DataFrame:
    """Rows, traffic and day key per (delivery hour, subscriber) of one batch."""
    traffic = missing_as_null("total_dl_bytes") + missing_as_null("total_ul_bytes")
    hour = F.make_timestamp_ntz(*[f("delivered_at") for f in (F.year, F.month, F.day, F.hour)], F.lit(0), F.lit(0))
    return batch.groupBy(hour.alias("delivery_hour"), F.col(KEY)).agg(
        F.count(F.lit(1)).alias("n"), F.sum(traffic).alias("traffic")
    ).withColumn("day_key", _day_key(F.col("delivery_hour")))


def hourly_from_partials(partials: DataFrame) -> DataFrame:
    """Hourly totals from partial counts: subscribers counts distinct non-null keys."""
    per_key = partials.groupBy("day_key", "delivery_hour", KEY).agg(F.sum("n").alias("n"), F.sum("traffic").alias("traffic"))
    return per_key.groupBy("day_key", "delivery_hour").agg(
        F.sum("n").cast("bigint").alias("sessions"),
        F.count(KEY).cast("bigint").alias("subscribers"),
        F.coalesce(F.sum("traffic"), F.lit(0.0)).alias("total_traffic"),
    )


def log_of_days(spark: SparkSession, log_path: str, days: list[str]) -> DataFrame:
    """Partial counts of the given days (yyyyMMdd); other days' partitions are not read."""
    return spark.read.parquet(log_path).where(F.col("day_key").isin([int(d) for d in days]))


def _update(batch: DataFrame, log_path: str, hourly_path: str, batch_id: int) -> None:
    spark = batch.sparkSession
    partials = hourly_partials(batch).persist()
    try:
        write_batch(partials, log_path, batch_id, partition_by=["day_key"])
        touched = [r.day_key for r in partials.where("day_key is not null").select("day_key").distinct().collect()]
        if not touched:
            return
        log = log_of_days(spark, log_path, touched)
        (
            hourly_from_partials(log)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day_key")
            .parquet(hourly_path)
        )
    finally:
        partials.unpersist()


def update_hourly_volume(spark: SparkSession, source: str, target: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Fold newly arrived session files into the hourly table under ``target``; return it."""
    log_path, hourly_path = f"{target}/hourly_log", f"{target}/hourly"
    stream = parquet_stream(spark, source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda df, i: _update(df, log_path, hourly_path, i))
    run_until_caught_up(writer, f"{target}/checkpoint")
    if not is_directory(spark, hourly_path):
        return spark.createDataFrame([], HOURLY_SCHEMA)
    return spark.read.parquet(hourly_path).select("delivery_hour", "sessions", "subscribers", "total_traffic")


def streaming_hourly_delivery_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly delivery volume over the whole session table, kept by a resumable stream."""
    target = output_dir(spark, folder, "streaming_hourly_delivery_volume")
    return update_hourly_volume(spark, table_path(folder, SESSIONS), target)
