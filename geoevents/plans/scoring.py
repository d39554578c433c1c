"""The scoring job: score, record the run, upsert into the served table, export.

A run stamps ``run_id`` and ``updated_at`` on every score row, writes the
merged served table as a new version (never overwriting the version it
reads), and appends one row to the run table whatever the outcome.  Scores
come from the lake's stored counts, so no run reads the events again.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from geoevents.functions.schema import flat_schema
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoevents.operators import clean as C
from geoevents.operators import scores as SC
from geoevents.operators import spatial as S
from geoevents.plans.lake import Lake, RAW_TABLES, SPECS
from geoevents.sinks.tables import current_version_path, utc_now, write_version

RUN_SCHEMA = ("run_id string, started_at timestamp, ended_at timestamp, inputs string, "
              "outputs string, status string, crime_rows bigint, accident_rows bigint, "
              "score_rows bigint")
SERVED_SCHEMA = flat_schema(
    "area_id string, period string, crimes bigint, accidents bigint, safety_score double, "
    "color string, updated_at timestamp, run_id string")


@dataclass
class ScoreRun:
    run_id: str
    rows: DataFrame
    path: str


def new_run_id() -> str:
    return f"run-{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def _runs_path(lake: Lake) -> str:
    return lake.served_path("score_runs")


def record_run(lake: Lake, row: dict) -> None:
    lake.spark.createDataFrame([row], RUN_SCHEMA).coalesce(1).write.mode("append").parquet(
        _runs_path(lake))


def run_scoring(lake: Lake) -> ScoreRun:
    """Score all tagged rows and merge them into the served score table."""
    spark = lake.spark
    run_id, started = new_run_id(), utc_now()
    root = lake.served_path("area_scores")
    status, path, counts = "failed", None, (None, None, None)
    try:
        origin = lake.events_state()
        scores = SC.stamp_run(SC.score(lake.counts()), run_id, started)
        prev = current_version_path(spark, root)
        current = (spark.read.schema(SERVED_SCHEMA).parquet(prev) if prev
                   else spark.createDataFrame([], SERVED_SCHEMA))
        path = write_version(SC.upsert(current, scores).drop("from_update"), root)
        rows = spark.read.schema(SERVED_SCHEMA).parquet(path).where(F.col("run_id") == run_id)
        counts = (*event_rows(lake), rows.count())
        status = "succeeded"
    finally:
        record_run(lake, {
            "run_id": run_id, "started_at": started, "ended_at": utc_now(),
            "inputs": ",".join(f"{lake.root}/{lake.tagged_zone(d)}" for d in SPECS),
            "outputs": path or root, "status": status, "crime_rows": counts[0],
            "accident_rows": counts[1], "score_rows": counts[2]})
    export_json(lake, rows)
    lake.scored_from = origin
    return ScoreRun(run_id, rows, path)


def event_rows(lake: Lake) -> tuple[int, int]:
    """Tagged crimes and collisions, as counted when they were written."""
    return tuple(lake.row_counts[lake.tagged_zone(d)] for d in ("crime", "accidents"))


def served_scores(lake: Lake) -> DataFrame:
    """The current served score table, scored first if events or areas have changed since."""
    if lake.scored_from != lake.events_state():
        run_scoring(lake)
    path = current_version_path(lake.spark, lake.served_path("area_scores"))
    return lake.spark.read.schema(SERVED_SCHEMA).parquet(path)


def run_table(lake: Lake) -> DataFrame:
    """The run record of the run whose rows the served table holds."""
    served = served_scores(lake).select("run_id").distinct()
    runs = lake.spark.read.schema(RUN_SCHEMA).parquet(_runs_path(lake))
    return runs.join(served, "run_id", "left_semi")


def scores_from_raw(lake: Lake, landed_before: str | None = None) -> DataFrame:
    """Scores recomputed from the landed rows (optionally only those landed earlier)."""
    tagged = {}
    for ds in ("crime", "accidents"):
        raw = lake.raw(RAW_TABLES[ds])
        if landed_before:
            raw = raw.where(F.col("landed_at") < F.lit(landed_before).cast("timestamp"))
        tagged[ds] = S.tag_areas(C.clean(raw, SPECS[ds], lake.box), lake.index(), None)
    return SC.score(SC.area_month_counts(tagged["crime"], tagged["accidents"], lake.areas()))


def upsert_scores_job(lake: Lake, cutoff: str, from_period: str) -> DataFrame:
    """Merge a full rescoring (periods from ``from_period``) into an earlier table."""
    spark = lake.spark
    root = lake.served_path(f"area_scores_upsert_{uuid.uuid4().hex[:8]}")
    base = write_version(scores_from_raw(lake, cutoff), root)
    current = spark.read.parquet(base)
    updates = SC.score(lake.counts()).where(F.col("period") >= from_period)
    merged_path = write_version(SC.upsert(current, updates), root)
    return spark.read.parquet(merged_path)


def backfill_job(lake: Lake, first: str, last: str, landed_before: str) -> DataFrame:
    """Recompute the periods of a range in a served table, leaving other periods."""
    spark = lake.spark
    run_id, started = new_run_id(), utc_now()
    root = lake.served_path(f"area_scores_backfill_{uuid.uuid4().hex[:8]}")
    status, path, counts = "failed", None, (None, None, None)
    try:
        before = write_version(scores_from_raw(lake, landed_before), root)
        current = spark.read.parquet(before)
        path = write_version(SC.replace_periods(current, SC.score(lake.counts()), first, last), root)
        replaced = spark.read.parquet(path).where(F.col("period").between(first, last))
        counts = (*event_rows(lake), replaced.count())
        status = "succeeded"
    finally:
        record_run(lake, {"run_id": run_id, "started_at": started, "ended_at": utc_now(),
                          "inputs": f"backfill {first}..{last}", "outputs": path or root,
                          "status": status, "crime_rows": counts[0], "accident_rows": counts[1],
                          "score_rows": counts[2]})
    return spark.read.parquet(path).select(*SC.SCORE_COLUMNS)


EXPORT_SCHEMA = flat_schema(
    "areaId string, period string, safetyScore double, color string, crimes bigint, "
    "accidents bigint, updatedAt timestamp, runId string")
_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def export_json(lake: Lake, scores: DataFrame) -> str:
    """Write served JSON lines, one folder per period; reruns replace only their periods."""
    path = lake.served_path("json/area_scores")
    out = SC.served_json_columns(scores).withColumn("p", F.col("period"))
    (out.repartition("p").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("ignoreNullFields", "false").option("timestampFormat", _TS_FORMAT)
     .partitionBy("p").json(path))
    return path


def read_export(spark, path: str) -> DataFrame:
    df = spark.read.schema(EXPORT_SCHEMA).option("timestampFormat", _TS_FORMAT).json(path)
    return df.select(*EXPORT_SCHEMA.fieldNames())
