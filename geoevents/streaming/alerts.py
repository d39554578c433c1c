"""Late-landing alerts: one alert per record first landed over a year after its event.

A streaming aggregation keyed by record id keeps, in the state store, the
record's earliest landing and the time of the first and latest micro-batch
that held it (``current_timestamp()`` is fixed per micro-batch and replayed
unchanged after a restart).  In update mode each batch emits the ids it
touched; those whose first and latest batch times are equal were first seen
in this batch, and only they can raise an alert, so a later landing of the
same id never alerts again.  Alerts are written per batch id, so a replayed
batch replaces its own output.  Everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from geoevents.functions.parsing import parse_event_date

ALERT_COLUMNS = ["_id", "event_date", "first_landed_at", "lag_days"]


def alert_rows(touched: DataFrame, max_lag_days: int = 365) -> DataFrame:
    """Alerts among the ids a micro-batch touched."""
    d = parse_event_date(F.col("first.DATE"))
    lag = F.datediff(F.to_date("first.landed_at"), d)
    return (touched.where(F.col("first_batch") == F.col("last_batch"))
            .select("_id", d.alias("event_date"), F.col("first.landed_at").alias("first_landed_at"),
                    lag.cast("int").alias("lag_days"))
            .where(F.col("event_date").isNotNull() & (F.col("lag_days") > max_lag_days)))


def start_alert_stream(spark: SparkSession, source: str, raw_schema: T.StructType, sink: str,
                       checkpoint: str, max_files: int | None = None,
                       max_lag_days: int = 365) -> StreamingQuery:
    """Stream landed crime snapshots from ``source`` and write alerts under ``sink``."""
    reader = spark.readStream.schema(raw_schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    rows = reader.parquet(source).withColumn("__batch", F.current_timestamp())
    state = rows.groupBy("_id").agg(
        F.min(F.struct("landed_at", "DATE")).alias("first"),
        F.min("__batch").alias("first_batch"), F.max("__batch").alias("last_batch"))

    def each(touched, batch_id):
        (alert_rows(touched, max_lag_days).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(sink))

    return (state.writeStream.outputMode("update").foreachBatch(each)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    schema = T.StructType([T.StructField("_id", T.LongType()), T.StructField("event_date", T.DateType()),
                           T.StructField("first_landed_at", T.TimestampType()),
                           T.StructField("lag_days", T.IntegerType()),
                           T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(sink).select(*ALERT_COLUMNS)
