"""Published scores as they stood on any past day, and how later landings revised them.

An event counts from the day on which it first landed.  Stored events carry
that day and their area; only snapshots landed since are cleaned, located and
merged into them.  The history follows from counts per area, month and day.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoevents.functions.parsing import year_month
from geoevents.operators import clean as C
from geoevents.operators import scores as SC
from geoevents.operators import spatial as S
from geoevents.plans.lake import RAW_TABLES, SPECS, Lake
from geoevents.plans.records import merge_landed
from geoevents.sinks.tables import write_version

HISTORY_COLUMNS = ["area_id", "period", "run_date", "superseded_on", "crimes", "accidents", "safety_score", "color"]


def first_landings(lake: Lake, dataset: str) -> DataFrame:
    """Every curated event with its borough and ``landed_on``, the first day that brought it.

    Events are stored apart for each state of the boundary files, since
    their boroughs depend on it.
    """
    spec = SPECS[dataset]
    key = [*spec.key, "borough_code"]

    def merge(stored: DataFrame | None, landed: DataFrame) -> DataFrame:
        rows = C.kept_rows(C.parse_rows(C.spread(landed), spec), spec, lake.box)
        rows = rows.groupBy(*spec.key).agg(F.min(F.to_date("landed_at")).alias("landed_on"))
        rows = S.tag_areas(rows, lake.index(), None).select(*key, "landed_on")
        return rows if stored is None else stored.unionByName(rows).groupBy(*key).agg(F.min("landed_on").alias("landed_on"))

    areas = hashlib.sha256(str((lake.boundary_file, lake.landed_state("boundary_files"))).encode()).hexdigest()[:12]
    return merge_landed(lake, RAW_TABLES[dataset], f"records/{dataset}-landings-{areas}", merge)


def daily_counts(lake: Lake) -> DataFrame:
    """Crimes and collisions that each day brought to an area and month."""
    columns = [F.col("borough_code").alias("area_id"), year_month(F.col("event_date")).alias("period"), "landed_on"]
    crime, accidents = (first_landings(lake, d).select(*columns, F.lit(int(d == "crime")).alias("c")) for d in SPECS)
    return (crime.unionByName(accidents).where("area_id is not null").groupBy("area_id", "period", "landed_on")
            .agg(F.sum("c").alias("crimes"), F.sum(1 - F.col("c")).alias("accidents")))


def revisions(counts: DataFrame, areas: DataFrame) -> DataFrame:
    """The score of every area and month after each day that changed it.

    Days on which a month gained events are few, so rows are bounded by
    areas, months and days, not by events.
    """
    counts = counts.checkpoint()
    codes = areas.where("borough_code is not null").agg(F.sort_array(F.collect_set("borough_code")).alias("codes")).scalar()
    days = counts.select("period", "landed_on").distinct().withColumn("area_id", F.explode(codes))
    so_far = Window.partitionBy("area_id", "period").orderBy("landed_on").rowsBetween(Window.unboundedPreceding, 0)
    grown = days.join(counts, ["area_id", "period", "landed_on"], "left").select(
        # A month as seen on one day is scored by itself.
        "area_id", F.concat_ws(" ", "period", "landed_on").alias("period"),
        *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("crimes", "accidents")])
    scored = SC.score(grown).withColumn("run_date", F.split_part("period", F.lit(" "), F.lit(2)).cast("date")).withColumn(
        "period", F.split_part("period", F.lit(" "), F.lit(1)))
    order = Window.partitionBy("area_id", "period").orderBy("run_date")
    state = F.struct("crimes", "accidents", "safety_score")
    return (scored.withColumn("before", F.lag(state).over(order)).where(~state.eqNullSafe(F.col("before")))
            .withColumn("superseded_on", F.lead("run_date").over(order)).select(*HISTORY_COLUMNS))


def score_history(lake: Lake) -> DataFrame:
    """The stored history, brought up to date once events or areas have changed."""
    def build():
        write_version(revisions(daily_counts(lake), lake.areas()).coalesce(1), f"{lake.root}/served/score_history")

    return lake.spark.read.parquet(lake.zone_path("served/score_history", lake.events_state(), build))


def scores_as_of(lake: Lake, day: dt.date) -> DataFrame:
    """The whole score table as a run at the end of ``day`` published it."""
    return score_history(lake).where((F.col("run_date") <= day) & (F.col("superseded_on").isNull() | (F.col("superseded_on") > day))
                                     ).select(*SC.SCORE_COLUMNS)
