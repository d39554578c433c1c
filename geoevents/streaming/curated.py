"""Continuous cleaning of landed snapshots into month-partitioned stores.

Each micro-batch is cleaned with the batch operators, then merged into the
store: only the (year, month) partitions the batch touches are read,
re-deduplicated with the batch rows (smallest value per key, so arrival
order and repeats do not matter) and replaced with dynamic partition
overwrite.  The merged months of a batch are first written beside the
streaming checkpoint.  A stop while the store's months are being replaced
can leave some of them missing; the replayed batch then takes the merged
months as they were written and replaces them again.  Area-month counts are
recomputed for the touched months from the store, so a duplicate landing
never changes a count and late events update their own month.  For that, the
store keeps each row's area, so only rows new to it are located.
"""

from __future__ import annotations

from dataclasses import replace

from geoevents.functions.schema import flat_schema
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from geoevents.functions.parsing import year_month
from geoevents.operators import clean as C
from geoevents.operators import spatial as S
from geoevents.sinks.fs import committed, exists, remove

#: Columns of a store that counts are taken from: a row's area and the boundaries that it was located in.
AREA = ("borough_code", "located_in")


def with_area(spec: C.DatasetSpec) -> C.DatasetSpec:
    """The dataset with the columns ``AREA`` in its stored rows."""
    return replace(spec, rest=spec.rest + AREA, output=AREA + spec.output)


def locate(rows: DataFrame, index: S.AreaIndex, boundaries: str) -> DataFrame:
    """Fill the columns ``AREA`` of the rows that were not yet located in these boundaries."""
    code, located_in = AREA
    known = F.col(located_in).eqNullSafe(boundaries)
    points = rows.withColumns({"__known": F.when(known, F.col(code)), "__lat": F.when(~known, F.col("lat"))}).drop(*AREA)
    return (S.tag_first_area(points, index, lat="__lat")
            .withColumns({code: F.coalesce("__known", code), located_in: F.lit(boundaries)}).select(*rows.columns))


def _months(rows: DataFrame) -> list[tuple[str, str]]:
    return [(r.year, r.month) for r in rows.select("year", "month").distinct().collect()]


def _month_filter(months):
    cond = F.lit(False)
    for y, m in months:
        cond = cond | ((F.col("year") == y) & (F.col("month") == m))
    return cond


def merge_batch(batch: DataFrame, batch_id: int, spec: C.DatasetSpec, store: str, staging: str,
                quarantine: str | None = None, raw_columns: list[str] | None = None,
                counts: str | None = None, index: S.AreaIndex | None = None, boundaries: str | None = None) -> None:
    """Merge one micro-batch of landed rows into the curated store.

    ``staging`` is a folder of this batch alone, the same when it is replayed.
    ``boundaries`` is the fingerprint of ``index``, taken here if not given.
    """
    spark = batch.sparkSession
    counted = counts is not None and index is not None
    if counted:
        spec, boundaries = with_area(spec), boundaries or S.fingerprint(index)
    schema = C.curated_schema(spec)
    merged_path = f"{staging}/merged"
    if quarantine is not None:
        rejected = C.quarantine(batch, spec, raw_columns or batch.columns)
        (rejected.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(quarantine))
    if not committed(spark, merged_path):
        merge_months(batch, spec, store, staging, merged_path, index if counted else None, boundaries)
    merged = spark.read.schema(schema).parquet(merged_path)
    months = _months(merged)
    if not months:
        return
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month").parquet(store))
    if counted:
        c = (merged.where(F.col("borough_code").isNotNull())
             .groupBy(F.col("borough_code").alias("area_id"),
                      year_month(F.col("event_date")).alias("period"))
             .agg(F.count(F.lit(1)).alias("n"))
             .withColumn("dataset", F.lit(spec.name)))
        (c.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("dataset", "period").parquet(counts))


def merge_months(batch: DataFrame, spec: C.DatasetSpec, store: str, staging: str, target: str,
                 index: S.AreaIndex | None = None, boundaries: str | None = None) -> None:
    """Write the months that a batch touches as they are after it; with an index, its new rows are located."""
    spark, schema = batch.sparkSession, C.curated_schema(spec)
    kept = C.kept_rows(C.parse_rows(batch, spec), spec)
    if index is not None:
        kept = kept.withColumns({c: F.lit(None).cast("string") for c in AREA})
    rows = C.with_year_month(C.dedup(kept.select(*spec.key, *spec.rest), spec)).select(*spec.output)
    staged = f"{staging}/rows"
    rows.write.mode("overwrite").parquet(staged)
    rows = spark.read.schema(schema).parquet(staged)
    current = (spark.read.schema(schema).parquet(store).where(_month_filter(_months(rows)))
               if exists(spark, store) else spark.createDataFrame([], schema))
    merged = C.with_year_month(C.dedup(current.unionByName(rows).select(*spec.key, *spec.rest),
                                       spec)).select(*spec.output)
    if index is not None:
        merged = locate(merged, index, boundaries)
    merged.write.mode("overwrite").parquet(target)


def start_clean_stream(spark: SparkSession, source: str, raw_schema: T.StructType,
                       spec: C.DatasetSpec, store: str, checkpoint: str,
                       quarantine: str | None = None, counts: str | None = None,
                       index: S.AreaIndex | None = None, max_files: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start cleaning the Parquet snapshots landing in ``source`` into ``store``."""
    reader = spark.readStream.schema(raw_schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(source)
    cols = [f.name for f in raw_schema.fields]
    boundaries = S.fingerprint(index) if counts is not None and index is not None else None
    done: list[str] = []  # folders that this run has made for finished batches

    def each(batch, batch_id):
        # a new batch starts only once the one before is in the checkpoint
        while done:
            remove(spark, done.pop())
        staging = f"{checkpoint.rstrip('/')}/merges/batch={batch_id}"
        made = not exists(spark, staging)
        # the batch is read once and used for the merge and the quarantine
        batch = batch.persist()
        try:
            merge_batch(batch, batch_id, spec, store, staging, quarantine, cols, counts, index, boundaries)
        finally:
            batch.unpersist()
        if made:
            done.append(staging)

    w = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_store(spark: SparkSession, store: str, spec: C.DatasetSpec) -> DataFrame:
    schema = C.curated_schema(spec)
    if not exists(spark, store):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(store).select(*schema.fieldNames())


def read_counts(spark: SparkSession, counts: str) -> DataFrame:
    """Area-month counts of both datasets, rows with any event only."""
    schema = flat_schema("area_id string, n bigint, dataset string, period string")
    c = spark.read.schema(schema).parquet(counts)
    return (c.groupBy("area_id", "period").agg(
        F.sum(F.when(F.col("dataset") == "crime", F.col("n")).otherwise(0)).cast("bigint")
        .alias("crimes"),
        F.sum(F.when(F.col("dataset") == "accidents", F.col("n")).otherwise(0)).cast("bigint")
        .alias("accidents"))
        .where((F.col("crimes") + F.col("accidents")) > 0))
