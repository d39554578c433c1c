"""Sketch-based estimates, reproducible sampling and models.

Estimates use Spark's mergeable aggregates (HyperLogLog++ for distinct
counts, the Greenwald-Khanna summary behind ``percentile_approx``), which
combine partial results per partition and never hold a group in memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoevents.functions.geometry import finite
from geoevents.functions.parsing import parse_event_date, parse_number, parse_whole
from geoevents.session import fresh_dir, work_dir


def approx_distinct_per_month(raw: DataFrame, id_col: str, dataset: str,
                              rsd: float = 0.01) -> DataFrame:
    return (raw.groupBy(F.date_format("landed_at", "yyyy-MM").alias("landed_month"))
            .agg(F.approx_count_distinct(id_col, rsd).cast("double").alias("approx_records"))
            .select(F.lit(dataset).alias("dataset"), "landed_month", "approx_records"))


def lag_quantiles(first: DataFrame, dataset: str, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx("lag_days", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), accuracy)
    return (first.where(F.col("lag_days").isNotNull()).agg(q.alias("q"))
            .select(F.lit(dataset).alias("dataset"), F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90"),
                    F.col("q")[2].cast("double").alias("p99")))


def top_cells(tagged: DataFrame, k: int = 50) -> DataFrame:
    """The k cells with the most rows.

    The count per cell is a grouped aggregation with map-side combine, so
    each task keeps one counter per cell it has seen (cells are bounded by
    the grid over the city, not by events); the top k is a bounded
    take-ordered.  Counts are therefore exact, well inside any error bound.
    """
    counts = tagged.groupBy("bin_id").agg(F.count(F.lit(1)).cast("double").alias("approx_crimes"))
    return counts.orderBy(F.col("approx_crimes").desc(), "bin_id").limit(k)


def stratified_sample(df: DataFrame, strata: list[str], key: list[str], rate: float = 0.1,
                      seed: int = 42, buckets: int = 1 << 16) -> DataFrame:
    """Reproducible sample of ``rate`` of each stratum, within one row of rate * n.

    Rows are ordered inside their stratum by a seeded hash of their key.
    Per-stratum targets are rounded so that the running total over strata
    stays within one row of rate * N.  The cut is found from hash-bucket
    counts (at most ``buckets`` rows per stratum), so no stratum is sorted
    whole; only the rows of one boundary bucket are ranked.
    """
    h = F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(1 << 40))
    sid = F.to_json(F.struct(*strata))
    keyed = df.withColumns({"__s": sid, "__h": h, "__b": F.floor(h / F.lit((1 << 40) // buckets))})
    per_bucket = keyed.groupBy("__s", "__b").agg(F.count(F.lit(1)).alias("n"))
    per_stratum = per_bucket.groupBy("__s").agg(F.sum("n").alias("n"))
    ws = Window.orderBy("__s").rowsBetween(Window.unboundedPreceding, 0)
    targets = (per_stratum.withColumn("__cum", F.sum("n").over(ws))
               .withColumn("k", (F.round(F.col("__cum") * rate) - F.round((F.col("__cum") - F.col("n"))
                                                                             * rate)).cast("bigint"))
               .select("__s", "k"))
    wb = Window.partitionBy("__s").orderBy("__b").rowsBetween(Window.unboundedPreceding, 0)
    cum = (per_bucket.join(targets, "__s")
           .withColumn("cum", F.sum("n").over(wb)).where(F.col("cum") >= F.col("k"))
           .where(F.col("k") > 0)
           .groupBy("__s").agg(F.min_by(F.struct("__b", (F.col("k") - F.col("cum") + F.col("n"))
                                                  .alias("need")), "__b").alias("t"))
           .select("__s", F.col("t.__b").alias("__t"), F.col("t.need").alias("__need")))
    j = keyed.join(cum, "__s")
    below = j.where(F.col("__b") < F.col("__t"))
    edge = j.where(F.col("__b") == F.col("__t"))
    rn = F.row_number().over(Window.partitionBy("__s").orderBy("__h", *key))
    edge = edge.withColumn("__rn", rn).where(F.col("__rn") <= F.col("__need")).drop("__rn")
    return below.unionByName(edge).drop("__s", "__h", "__b", "__t", "__need")


def kmeans_centres(points: DataFrame, k: int = 20, seed: int = 7) -> DataFrame:
    """k-means over (lon, lat) refined until every point sits with its nearest centre.

    Spark ML's k-means|| over the means of small grid cells gives the starting
    centres; Lloyd rounds over the positions themselves then run until the
    centres stop moving, so the final centres are the means of their nearest
    points.  Identical positions are merged with a weight first.

    While no centre moves farther than some reach, only points near a border
    between two centres can change sides.  The sums of all others are kept,
    and rounds read the points near borders alone; as the centres slow down,
    fewer are left.  Only sums per centre reach the driver.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    pts = _stored(points.groupBy("lon", "lat").agg(F.count(F.lit(1)).alias("w")), "positions")
    cells = _stored(pts.groupBy(*[F.floor(F.col(c) / START_CELL).alias("__" + c) for c in ("lon", "lat")]).agg(
        *[(F.sum(F.col(c) * F.col("w")) / F.sum("w")).alias(c) for c in ("lon", "lat")], F.sum("w").alias("w")), "cells")
    start = cells if cells.count() > 50 * k else pts
    vec = VectorAssembler(inputCols=["lon", "lat"], outputCol="features").transform(start)
    model = KMeans(k=k, seed=seed, maxIter=50, weightCol="w").fit(vec)
    centres = np.array([(c[0], c[1]) for c in model.clusterCenters()], float)

    def moved(a: np.ndarray, b: np.ndarray) -> float:
        return float(np.hypot(*(a - b).T).max())

    near, kept, origin, reach = pts, np.zeros((k, 3)), centres, math.inf
    while True:
        sums = kept + _collected(near, centres)
        full = sums[:, 2] > 0
        nxt = centres.copy()
        nxt[full] = sums[full, :2] / sums[full, 2:]
        if not full.all():
            # an empty centre restarts at the point farthest from its own centre
            own = F.least(*[(F.col("lon") - float(x)) ** 2 + (F.col("lat") - float(y)) ** 2 for x, y in nxt])
            far = pts.orderBy(own.desc(), "lon", "lat").first()
            nxt[np.flatnonzero(~full)[0]] = far.lon, far.lat
        step = moved(centres, nxt)
        # Sums arrive in any order, so equal means may differ in their last digits.
        if step < 1e-11:
            break
        centres, ahead = nxt, 16 * step
        if moved(centres, origin) > reach:
            near, kept, reach = pts, np.zeros((k, 3)), math.inf
        if ahead < reach / 4 and moved(centres, origin) + ahead <= reach:
            kept = kept + _collected(near, centres, beyond=2 * ahead)
            near = _stored(near.mapInArrow(_near_borders(centres, 2 * ahead), near.schema).hint("rebalance"), "borders")
            origin, reach = centres, ahead
    return (pts.mapInArrow(_centre_sums(centres), CENTRE_SUMS).groupBy("cid").agg(
        (F.sum("x") / F.sum("w")).alias("lon"), (F.sum("y") / F.sum("w")).alias("lat"),
        F.sum("w").cast("bigint").alias("events"))
        .select("cid", "lon", "lat", "events").withColumnRenamed("cid", "centre_id"))


#: Side in degrees of the cells whose means the starting centres are fitted on.
START_CELL = 0.001
CENTRE_SUMS = "cid int, x double, y double, w double"


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _distances(batch: pa.RecordBatch, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Columns lon, lat and w; each point's nearest centre, and how much farther the second nearest is."""
    rows = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("lon", "lat", "w")]).astype(float)
    d = (rows[:, :1] - centres[:, 0]) ** 2 + (rows[:, 1:2] - centres[:, 1]) ** 2
    first, second = np.sqrt(np.partition(d, 1, axis=1)[:, :2]).T
    return rows, d.argmin(axis=1), second - first


def _centre_sums(centres: np.ndarray, beyond: float = -1.0) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Weighted sums of the points nearest to each centre, of those with a margin over ``beyond``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centres), 3))
        for batch in batches:
            rows, cid, margin = _distances(batch, centres)
            weight = np.where(margin > beyond, rows[:, 2], 0.0)
            for i, part in enumerate((rows[:, 0] * weight, rows[:, 1] * weight, weight)):
                sums[:, i] += np.bincount(cid, part, len(centres))
        held = np.flatnonzero(sums[:, 2])
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), *map(pa.array, sums[held].T.copy())],
                                         names=["cid", "x", "y", "w"])
    return run


def _near_borders(centres: np.ndarray, within: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_distances(batch, centres)[2] <= within))
    return run


def _collected(points: DataFrame, centres: np.ndarray, beyond: float = -1.0) -> np.ndarray:
    """Sums per centre: lon, lat and weight; each task sends one row per centre."""
    out = np.zeros((len(centres), 3))
    for r in points.mapInArrow(_centre_sums(centres, beyond), CENTRE_SUMS).collect():
        out[r.cid] += r.x, r.y, r.w
    return out


INJURY = ("Léger", "Grave", "Mortel")


def collision_features(current: DataFrame) -> DataFrame:
    """Model rows: label, event year and condition features of each collision."""
    d = parse_event_date(F.col("DT_ACCDN"))
    g = F.regexp_replace(F.col("GRAVITE"), r"^\s+|\s+$", "")
    return (current.where(F.col("GRAVITE").isNotNull())
            .select("NO_SEQ_COLL", d.alias("d"), g.isin(*INJURY).alias("injured"),
                    F.coalesce(F.substring("HEURE_ACCDN", 1, 2).try_cast("double"), F.lit(-1.0))
                    .alias("hour"),
                    F.coalesce(parse_whole(F.col("VITESSE_AUTOR")).cast("double"), F.lit(-1.0))
                    .alias("speed"),
                    F.coalesce(parse_whole(F.col("NB_VEH_IMPLIQUES")).cast("double"), F.lit(-1.0))
                    .alias("vehicles"),
                    _finite_or_zero(parse_number(F.col("LOC_LAT"))).alias("lat"),
                    _finite_or_zero(parse_number(F.col("LOC_LONG"))).alias("lon"),
                    *[F.coalesce(F.col(c), F.lit("?")).alias(c.lower())
                      for c in ("CD_ECLRM", "CD_COND_METEO", "CD_ETAT_SURFC", "CD_GENRE_ACCDN",
                                "CD_MUNCP")])
            .where(F.col("d").isNotNull())
            .withColumn("year", F.year("d")))


def _finite_or_zero(c):
    return F.when(finite(c), c).otherwise(F.lit(0.0))


def severity_classifier(rows: DataFrame, train_until: int = 2022, score_years=(2023, 2024),
                        seed: int = 11) -> DataFrame:
    """Gradient-boosted trees on collision conditions; probability of an injury."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    cats = ["cd_eclrm", "cd_cond_meteo", "cd_etat_surfc", "cd_genre_accdn", "cd_muncp"]
    idx = StringIndexer(inputCols=cats, outputCols=[c + "_i" for c in cats], handleInvalid="keep")
    work_dir(rows.sparkSession)  # names the folder of checkpoints
    rows = rows.checkpoint()  # read by every step of the fit
    asm = VectorAssembler(inputCols=["hour", "speed", "vehicles", "lat", "lon"]
                          + [c + "_i" for c in cats], outputCol="features")
    # Trees need a bin for every category, one more for unseen ones.
    bins = max(rows.agg(*[F.count_distinct(c) for c in cats]).first()) + 2
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=5,
                        maxBins=max(128, bins), seed=seed)
    data = rows.withColumn("label", F.col("injured").cast("double"))
    model = Pipeline(stages=[idx, asm, gbt]).fit(data.where(F.col("year") <= train_until))
    scored = model.transform(data.where(F.col("year").isin(*score_years)))
    return scored.select("NO_SEQ_COLL", vector_to_array("probability")[1].alias("probability"),
                         "injured")


def forecast_counts(counts: DataFrame, horizon: int = 3) -> DataFrame:
    """Next months' crimes and collisions per area.

    Each forecast blends the same calendar month a year earlier with the
    mean of the last twelve months (equal weights), a seasonal-naive model
    that needs no per-area fitting and runs as window aggregations.
    """
    m = (F.substring("period", 1, 4).cast("int") * 12 + F.substring("period", 6, 2).cast("int") - 1)
    c = counts.withColumn("__m", m)
    last = c.agg(F.max("__m")).scalar()
    recent = c.where(F.col("__m") > last - 12)
    means = recent.groupBy("area_id").agg((F.sum("crimes") / 12.0).alias("mc"),
                                          (F.sum("accidents") / 12.0).alias("ma"))
    steps = c.select("area_id").distinct().select(
        "area_id", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    target = steps.withColumn("__t", last + F.col("h"))
    season = c.select("area_id", (F.col("__m") + 12).alias("__t"),
                      F.col("crimes").alias("sc"), F.col("accidents").alias("sa"))
    out = (target.join(means, "area_id", "left").join(season, ["area_id", "__t"], "left")
           .withColumn("period", F.format_string(
               "%04d-%02d", (F.col("__t") / 12).cast("int"), (F.col("__t") % 12 + 1).cast("int"))))
    blend = lambda s, mm: (F.coalesce(F.col(s), F.col(mm)) + F.coalesce(F.col(mm), F.lit(0.0))) / 2.0
    return out.select("area_id", "period", F.col("h").alias("horizon"),
                      blend("sc", "mc").alias("crimes_forecast"),
                      blend("sa", "ma").alias("accidents_forecast"))
