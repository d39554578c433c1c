"""Area-month counts, safety scores and the served score table.

Counts come from one union of the two tagged tables and a single grouped
aggregation (partial aggregation map-side, one shuffle).  Zero fill crosses
the observed periods with the bounded list of area codes of the boundary
file; that list is one small aggregated value, so the fill is an explode,
not a join.  Window functions partition by period or by area, each a
bounded group (areas of a boundary file, months of the data).

The score is ours: ``load`` is a weighted event count and the score is its
distance below the month's worst area, ``floor(10000*(peak-load)/peak)/100``
or 100 when every area is at zero.  It makes no allowance for population or
surface; weights and colour bands are parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoevents.functions.parsing import year_month

# Colour bands: green from 67, yellow from 34, red below.
GREEN_FROM = 67
YELLOW_FROM = 34

SCORE_COLUMNS = ["area_id", "period", "crimes", "accidents", "safety_score", "color"]


def area_month_counts(crime: DataFrame, accidents: DataFrame, areas: DataFrame) -> DataFrame:
    """Crimes and collisions per area and period, zero-filled.

    ``areas`` is the area table of the scoring boundary file; its non-null
    codes times every period holding a tagged event form the rows.
    """
    events = (crime.select(F.col("borough_code").alias("area_id"),
                           year_month(F.col("event_date")).alias("period"),
                           F.lit(1).alias("c"), F.lit(0).alias("a"))
              .unionByName(accidents.select(F.col("borough_code").alias("area_id"),
                                            year_month(F.col("event_date")).alias("period"),
                                            F.lit(0).alias("c"), F.lit(1).alias("a")))
              .where(F.col("area_id").isNotNull()))
    counts = events.groupBy("area_id", "period").agg(
        F.sum("c").cast("bigint").alias("crimes"), F.sum("a").cast("bigint").alias("accidents"))
    counts = counts.checkpoint()  # areas times periods; events are read once for counts and periods
    codes = (areas.where(F.col("borough_code").isNotNull())
             .agg(F.sort_array(F.collect_set("borough_code")).alias("codes")).scalar())
    cells = counts.select("period").distinct().select("period", F.explode(codes).alias("area_id"))
    return (cells.join(counts, ["area_id", "period"], "left")
            .select("area_id", "period",
                    F.coalesce("crimes", F.lit(0)).cast("bigint").alias("crimes"),
                    F.coalesce("accidents", F.lit(0)).cast("bigint").alias("accidents")))


def score(counts: DataFrame, crime_weight: int = 1, accident_weight: int = 1) -> DataFrame:
    """Safety score and colour per area and period."""
    load = F.col("crimes") * crime_weight + F.col("accidents") * accident_weight
    peak = F.max(load).over(Window.partitionBy("period"))
    scored = counts.withColumn("__load", load).withColumn("__peak", peak)
    s = F.when(F.col("__peak") == 0, F.lit(100.0)).otherwise(
        F.expr("(10000 * (__peak - __load)) div __peak") / F.lit(100.0))
    color = (F.when(F.col("safety_score") >= GREEN_FROM, "green")
             .when(F.col("safety_score") >= YELLOW_FROM, "yellow").otherwise("red"))
    return (scored.withColumn("safety_score", s.cast("double"))
            .withColumn("color", color).select(*SCORE_COLUMNS))


def stamp_run(scores: DataFrame, run_id: str, updated_at) -> DataFrame:
    """Point every score row to the run that wrote it."""
    return scores.withColumns({"updated_at": F.lit(updated_at).cast("timestamp"),
                               "run_id": F.lit(run_id)})


def latest_per_area(scores: DataFrame) -> DataFrame:
    """Each area's row with the greatest period."""
    latest = scores.groupBy("area_id").agg(F.max_by(
        F.struct("period", "safety_score", "color", "crimes", "accidents"), "period").alias("s"))
    return latest.select("area_id", "s.period", "s.safety_score", "s.color", "s.crimes",
                         "s.accidents")


def history(scores: DataFrame, area_id: str, first: str, last: str) -> DataFrame:
    """One row: the area's scores between two periods inclusive, in period order."""
    rows = scores.where((F.col("area_id") == area_id) & F.col("period").between(first, last))
    item = F.struct("period", "safety_score", "color", "crimes", "accidents")
    return rows.agg(F.array_sort(F.collect_list(item)).alias("items")).select(
        F.lit(area_id).alias("area_id"), "items")


def upsert(current: DataFrame, updates: DataFrame, key=("area_id", "period")) -> DataFrame:
    """Every update row plus the current rows whose key the updates lack."""
    key = list(key)
    kept = current.join(updates.select(*key), key, "left_anti")
    return (updates.withColumn("from_update", F.lit(True))
            .unionByName(kept.withColumn("from_update", F.lit(False))))


def replace_periods(current: DataFrame, recomputed: DataFrame, first: str, last: str) -> DataFrame:
    """The served table with the periods of an inclusive range replaced."""
    in_range = F.col("period").between(first, last)
    return current.where(~in_range).unionByName(recomputed.where(in_range))


def colour_changes(scores: DataFrame) -> DataFrame:
    """Periods whose colour differs from the area's previous present period."""
    w = Window.partitionBy("area_id").orderBy("period")
    prev = scores.select(
        "area_id", "period", "color", F.col("safety_score").alias("score"),
        F.lag("period").over(w).alias("prev_period"), F.lag("color").over(w).alias("prev_color"),
        F.lag("safety_score").over(w).alias("prev_score"))
    return (prev.where(F.col("prev_period").isNotNull() & (F.col("color") != F.col("prev_color")))
            .select("area_id", "period", "prev_period", "prev_color", "color", "prev_score",
                    "score"))


def _month_index(period):
    return (F.substring(period, 1, 4).cast("int") * 12 + F.substring(period, 6, 2).cast("int") - 1)


def rolling_12_month(counts: DataFrame) -> DataFrame:
    """Sums over the twelve calendar months ending at each period."""
    w = Window.partitionBy("area_id").orderBy("__m").rangeBetween(-11, 0)
    return (counts.withColumn("__m", _month_index(F.col("period")))
            .select("area_id", "period",
                    F.sum("crimes").over(w).cast("bigint").alias("crimes_12m"),
                    F.sum("accidents").over(w).cast("bigint").alias("accidents_12m")))


def year_over_year(counts: DataFrame) -> DataFrame:
    """Yearly crimes per area against the year before."""
    yearly = (counts.withColumn("year", F.substring("period", 1, 4))
              .groupBy("area_id", "year").agg(F.sum("crimes").cast("bigint").alias("crimes")))
    w = Window.partitionBy("area_id").orderBy("__y").rangeBetween(-1, -1)
    out = (yearly.withColumn("__y", F.col("year").cast("int"))
           .withColumn("prev_crimes", F.sum("crimes").over(w).cast("bigint")))
    change = F.when(F.col("prev_crimes").isNotNull() & (F.col("prev_crimes") != 0),
                    (F.col("crimes") - F.col("prev_crimes")) / F.col("prev_crimes"))
    return out.select("area_id", "year", "crimes", "prev_crimes", change.cast("double").alias("change"))


def monthly_rank(counts: DataFrame) -> DataFrame:
    """Areas ranked within each period by load, ties sharing a rank."""
    load = (F.col("crimes") + F.col("accidents")).cast("bigint")
    w = Window.partitionBy("period").orderBy(F.col("load").desc())
    return (counts.select("period", "area_id", load.alias("load"))
            .withColumn("rank", F.rank().over(w).cast("int")))


def served_json_columns(scores: DataFrame) -> DataFrame:
    """Score rows under the served camelCase field names."""
    return scores.select(
        F.col("area_id").alias("areaId"), "period", F.col("safety_score").alias("safetyScore"),
        "color", "crimes", "accidents", F.col("updated_at").alias("updatedAt"),
        F.col("run_id").alias("runId"))
