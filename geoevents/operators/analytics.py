"""Reports over the curated and area-tagged tables.

Each report aggregates first (partial aggregation before the shuffle) and
only then ranks or windows over the aggregated rows, whose number is
bounded by cells, areas, districts or categories rather than by events.
Top-k lists use ``orderBy().limit()``, which Spark runs as a bounded
take-ordered per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoevents.functions.geometry import grid_index, multipolygon_area
from geoevents.functions.parsing import parse_event_date, parse_whole, year_month
from geoevents.operators.clean import COUNTY_PATTERN

SEVERE = ("Grave", "Mortel")
INJURY = ("Léger", "Grave", "Mortel")


def _strip(c):
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def grid_cell_month_counts(crime: DataFrame, accidents: DataFrame) -> DataFrame:
    ev = (crime.select("bin_id", "bin_x", "bin_y", year_month(F.col("event_date")).alias("period"),
                       F.lit(1).alias("c"), F.lit(0).alias("a"))
          .unionByName(accidents.select("bin_id", "bin_x", "bin_y",
                                        year_month(F.col("event_date")).alias("period"),
                                        F.lit(0).alias("c"), F.lit(1).alias("a"))))
    return ev.groupBy("bin_id", "bin_x", "bin_y", "period").agg(
        F.sum("c").cast("bigint").alias("crimes"), F.sum("a").cast("bigint").alias("accidents"))


def top_cells_per_area(crime: DataFrame, k: int = 5) -> DataFrame:
    counts = (crime.where(F.col("borough_code").isNotNull())
              .groupBy("borough_code", "bin_id").agg(F.count(F.lit(1)).alias("crimes")))
    w = Window.partitionBy("borough_code").orderBy(F.col("crimes").desc(), F.col("bin_id"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).select("borough_code", "rank", "bin_id", "crimes"))


def share_within(df: DataFrame, group: str, item: str, count_name: str) -> DataFrame:
    counts = df.groupBy(group, item).agg(F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy(group))
    return counts.withColumn("share", F.col(count_name) / total)


def area_category_mix(crime: DataFrame) -> DataFrame:
    return share_within(crime.where(F.col("borough_code").isNotNull()), "borough_code",
                        "categorie", "crimes")


def district_shift_profile(crime: DataFrame) -> DataFrame:
    return share_within(crime, "pdq", "quart", "crimes")


def severity_by_area_year(accidents: DataFrame) -> DataFrame:
    return accidents.groupBy("borough_code", "year", "gravite").agg(
        F.count(F.lit(1)).alias("collisions"))


def district_area_crosswalk(crime: DataFrame) -> DataFrame:
    counts = (crime.where(F.col("pdq").isNotNull() & F.col("borough_code").isNotNull())
              .groupBy("pdq", "borough_code").agg(F.count(F.lit(1)).alias("crimes")))
    w = Window.partitionBy("pdq").orderBy(F.col("crimes").desc(), F.col("borough_code"))
    return counts.withColumn("is_main", F.row_number().over(w) == 1)


def allocate_unlocated(crime: DataFrame, unlocated: DataFrame) -> DataFrame:
    """Located crimes per area and month, and unlocated ones (pdq, event_date) split by their district's located crimes.

    Crimes of an unknown district go whole to the null area.
    """
    crosswalk = district_area_crosswalk(crime).withColumn(
        "share", F.col("crimes") / F.sum("crimes").over(Window.partitionBy("pdq")))
    keys = ["area_id", year_month(F.col("event_date")).alias("period")]
    located = crime.withColumnRenamed("borough_code", "area_id").groupBy(*keys).agg(F.count("*").alias("located"))
    hidden = unlocated.groupBy("pdq", keys[1]).agg(F.count("*").alias("n"))
    parts = hidden.join(crosswalk, "pdq", "left").select(
        F.col("borough_code").alias("area_id"), "period", (F.col("n") * F.coalesce("share", F.lit(1.0))).alias("allocated"))
    return located.unionByName(parts, allowMissingColumns=True).groupBy("area_id", "period").agg(
        F.coalesce(F.sum("located"), F.lit(0)).alias("located"), F.coalesce(F.sum("allocated"), F.lit(0.0)).alias("allocated"))


def unassigned_by_cell(crime: DataFrame, accidents: DataFrame) -> DataFrame:
    ev = (crime.where(F.col("borough_code").isNull())
          .select("bin_id", "event_date", F.lit(1).alias("c"), F.lit(0).alias("a"))
          .unionByName(accidents.where(F.col("borough_code").isNull())
                       .select("bin_id", "event_date", F.lit(0).alias("c"), F.lit(1).alias("a"))))
    return ev.groupBy("bin_id").agg(
        F.sum("c").cast("bigint").alias("crimes"), F.sum("a").cast("bigint").alias("accidents"),
        F.min("event_date").alias("first_date"), F.max("event_date").alias("last_date"))


def grid_pyramid(crime: DataFrame, sizes=(0.0025, 0.01, 0.04)) -> DataFrame:
    """Counts on nested grids with a total row per size, in one rollup."""
    levels = F.array(*[F.struct(F.lit(s).alias("s"),
                                grid_index(F.col("lon"), 180.0, s).alias("x"),
                                grid_index(F.col("lat"), 90.0, s).alias("y")) for s in sizes])
    cells = crime.select(F.explode(levels).alias("c")).select("c.*")
    agg = cells.rollup("s", "x", "y").agg(F.count(F.lit(1)).alias("crimes"),
                                          F.grouping_id().alias("g"))
    # keep full cells (g = 0) and per-size totals (x and y rolled up, g = 3)
    return (agg.where((F.col("g") == 0) | ((F.col("g") == 3) & F.col("s").isNotNull()))
            .select(F.col("s").alias("cell_size"), F.col("x").alias("cell_x"),
                    F.col("y").alias("cell_y"), "crimes"))


def severe_cells(accidents: DataFrame, k: int = 50) -> DataFrame:
    sev = accidents.withColumn("__g", _strip(F.col("gravite"))).where(F.col("__g").isin(*SEVERE))
    per_cell = sev.groupBy("bin_id").agg(F.count(F.lit(1)).alias("severe"),
                                         F.count_if(F.col("__g") == "Mortel").alias("fatal"))
    per_area = (sev.where(F.col("borough_code").isNotNull())
                .groupBy("bin_id", "borough_code").agg(F.count(F.lit(1)).alias("n"))
                .groupBy("bin_id").agg(F.min(F.struct((-F.col("n")).alias("m"),
                                                      F.col("borough_code").alias("b"))).alias("t"))
                .select("bin_id", F.col("t.b").alias("borough_code")))
    top = per_cell.orderBy(F.col("severe").desc(), F.col("fatal").desc(), "bin_id").limit(k)
    w = Window.orderBy(F.col("severe").desc(), F.col("fatal").desc(), "bin_id")
    return (top.join(per_area, "bin_id", "left")
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .select("rank", "bin_id", "severe", "fatal", "borough_code"))


def area_density(areas: DataFrame, crime: DataFrame) -> DataFrame:
    counts = (crime.where(F.col("borough_code").isNotNull())
              .groupBy("borough_code").agg(F.count(F.lit(1)).alias("crimes")))
    a = (areas.where(F.col("borough_code").isNotNull())
         .select("ordinal", "borough_code", multipolygon_area(F.col("geom")).alias("area_sq_deg")))
    return (a.join(counts, "borough_code", "left")
            .select("ordinal", "borough_code", "area_sq_deg",
                    F.coalesce("crimes", F.lit(0)).cast("bigint").alias("crimes"))
            .withColumn("density", F.col("crimes") / F.nullif("area_sq_deg", F.lit(0.0))))


def street_ranking(current: DataFrame, k: int = 20) -> DataFrame:
    rows = (current.where(F.coalesce(F.col("MRC").rlike(COUNTY_PATTERN), F.lit(False)))
            .select(F.lower(_strip(F.col("RUE_ACCDN"))).alias("street"),
                    _strip(F.col("GRAVITE")).alias("g"))
            .where(F.col("street").isNotNull() & (F.col("street") != "")))
    agg = rows.groupBy("street").agg(F.count(F.lit(1)).alias("collisions"),
                                     F.count_if(F.col("g").isin(*SEVERE)).alias("severe"))
    top = agg.orderBy(F.col("collisions").desc(), "street").limit(k)
    w = Window.orderBy(F.col("collisions").desc(), "street")
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", "street", "collisions", "severe")


def hour_weekday_profile(current: DataFrame) -> DataFrame:
    d = parse_event_date(F.col("DT_ACCDN"))
    band = F.col("HEURE_ACCDN")
    ok = band.rlike(r"^(\d{2}):00:00-\1:59:00$")
    injured = (F.coalesce(parse_whole(F.col("NB_BLESSES_GRAVES")), F.lit(0))
               + F.coalesce(parse_whole(F.col("NB_BLESSES_LEGERS")), F.lit(0)))
    rows = (current.select(d.alias("d"), band, injured.alias("inj"), ok.alias("ok"))
            .where(F.col("d").isNotNull() & F.col("ok")))
    return (rows.groupBy((F.weekday("d") + 1).cast("int").alias("weekday"),
                         F.substring("HEURE_ACCDN", 1, 2).cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("collisions"), F.sum("inj").cast("bigint").alias("injured")))


def conform_events(crime: DataFrame, accidents: DataFrame) -> DataFrame:
    """One served event table; ids are hashes of the source and dedup key."""
    def part(df, source, kind, key):
        rid = F.sha2(F.concat(F.lit(source + "|"), F.to_json(F.struct(*key))), 256)
        return df.select(
            rid.alias("id"), F.lit(source).alias("source"),
            F.to_timestamp(F.col("event_date")).alias("occurred_at"), F.col(kind).alias("kind"),
            "lon", "lat", "year", "month", "borough_code", "borough_name", "bin_id")
    return part(crime, "crime", "categorie", ["event_date", "pdq", "lat", "lon", "categorie"]
                ).unionByName(part(accidents, "accidents", "gravite",
                                   ["event_date", "cd_muncp", "lat", "lon", "gravite"]))


def code_changes(tagged: DataFrame, new_index, dataset: str) -> DataFrame:
    """Tagged rows whose first-area code differs under another boundary release.

    ``tagged`` already carries the current release's ``borough_code`` (one
    row per curated row), so only the new release is located, in the same
    map pass; no join of two taggings (and no row id) is needed.
    """
    from geoevents.operators.spatial import tag_first_area
    rows = tagged.select("lat", "lon", F.col("borough_code").alias("old_code"))
    both = (tag_first_area(rows, new_index)
            .select("old_code", F.col("borough_code").alias("new_code")))
    return (both.where(~F.col("old_code").eqNullSafe(F.col("new_code")))
            .groupBy("old_code", "new_code").agg(F.count(F.lit(1)).alias("events"))
            .select(F.lit(dataset).alias("dataset"), "old_code", "new_code", "events"))


def neighbourhood_month_counts(matches: DataFrame) -> DataFrame:
    return (matches.groupBy("ordinal", F.col("borough_code").alias("code"),
                            F.col("borough_name").alias("name"),
                            year_month(F.col("event_date")).alias("period"))
            .agg(F.count(F.lit(1)).alias("crimes")))
