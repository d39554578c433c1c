"""Continuous landing of portal page replies.

Each micro-batch extracts the records of its good replies, drops records
already landed for the same pull (earlier batches), and appends the rest
to the raw-zone store under a ``batch_id`` partition; a replayed batch
overwrites only its own partition, so nothing lands twice.
"""

from __future__ import annotations

from geoevents.functions.schema import flat_schema
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from geoevents.sinks.fs import exists
from geoevents.sources import portal as P

STORE_SCHEMA = flat_schema(
    "pull_id bigint, record_id bigint, resource_id string, category string, event_text string, "
    "lat double, lon double, request_offset bigint, batch_id bigint")


def land_batch(batch: DataFrame, batch_id: int, resources: DataFrame, store: str) -> None:
    spark = batch.sparkSession
    rows = P.ingest_rows(batch, resources).select(
        "pull_id", "record_id", "resource_id", "category", "event_text", "lat", "lon",
        "request_offset")
    if exists(spark, store):
        # replies come in order of time, so a batch holds few of all pulls
        first, last = batch.agg(F.min("pull_id"), F.max("pull_id")).first()
        landed = (spark.read.schema(STORE_SCHEMA).parquet(store)
                  .where((F.col("batch_id") != batch_id) & F.col("pull_id").between(first, last))
                  .select("pull_id", "record_id"))
        rows = rows.join(landed, ["pull_id", "record_id"], "left_anti")
    (rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(store))


def start_portal_stream(spark: SparkSession, source: str, reply_schema: T.StructType,
                        resources: DataFrame, store: str, checkpoint: str,
                        max_files: int | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(reply_schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)

    def each(batch, batch_id):
        land_batch(batch, batch_id, resources, store)

    return (reader.parquet(source).writeStream.foreachBatch(each)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_landed(spark: SparkSession, store: str, resources: DataFrame) -> DataFrame:
    rows = spark.read.schema(STORE_SCHEMA).parquet(store)
    return (rows.join(resources.select("resource_id", "dataset_name"), "resource_id", "left")
            .select("pull_id", "resource_id", "dataset_name", "record_id", "category",
                    "event_text", "lat", "lon"))
