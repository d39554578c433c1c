"""Moves a lake to a new boundary release without locating every event again.

Both releases are compared band by band: latitude bands whose edges bound the
same areas in the same order give every point the same area.  Only events in
the other bands are located anew.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoevents.functions.parsing import year_month
from geoevents.operators import scores as SC
from geoevents.operators import spatial as S
from geoevents.plans.lake import SPECS, Lake
from geoevents.plans.scoring import run_scoring
from geoevents.session import fresh_dir


def band_prints(index: S.AreaIndex) -> DataFrame:
    """One row per band with a fingerprint of its edges, their areas and the order of these."""
    edges = index.bands.select("band", F.explode("edges").alias("e")).select("band", "e.*")
    # Ordinals differ between files; within a band only their order counts.
    rank = F.dense_rank().over(Window.partitionBy("band").orderBy("o"))
    named = edges.withColumn("rank", rank).join(index.areas.withColumnRenamed("ordinal", "o"), "o")
    name = F.to_json(F.struct("borough_code", "borough_name"))
    prints = [F.sum(F.xxhash64(F.lit(k), "rank", name, "p", "r", "x1", "y1", "x2", "y2").cast("decimal(20,0)"))
              for k in range(2)]
    return named.groupBy("band").agg(F.struct(F.count("*"), *prints).alias("print"))


def changed_bands(old: S.AreaIndex, new: S.AreaIndex) -> DataFrame:
    """Bands in which a point may get another area."""
    after = band_prints(new).withColumnRenamed("print", "after")
    return band_prints(old).join(after, "band", "full").where(~F.col("print").eqNullSafe(F.col("after"))).select("band")


class ReleasedLake(Lake):
    """A lake with the areas of another boundary file, built from the tagged events of ``base``.

    It has zones and served tables of its own, so those of ``base`` stay
    readable.
    """

    def __init__(self, base: Lake, boundary_file: str):
        name = hashlib.sha256(boundary_file.encode()).hexdigest()[:12]
        super().__init__(base.spark, base.tables_dir, f"{base.root}/releases/{name}", base.box, boundary_file, base.cell)
        self.base = base
        self.relocated: dict[str, str] = {}

    def curated_path(self, dataset: str) -> str:
        return self.base.curated_path(dataset)

    def located(self, dataset: str) -> DataFrame:
        events, index = self.base.tagged(dataset), self.index()
        changed = changed_bands(self.base.index(), index).withColumn("changed", F.lit(True))
        marked = events.withColumn("band", S.band_of(F.col("lat"), index.band)).join(changed, "band", "left")
        again = marked.where("changed").select(*SPECS[dataset].output, F.col("borough_code").alias("old_code"))
        self.relocated[dataset] = fresh_dir(self.spark, "relocated")
        S.tag_areas(again, index, self.cell).write.parquet(self.relocated[dataset])
        moved = self.spark.read.parquet(self.relocated[dataset])
        return marked.where("changed is null").select(events.columns).unionByName(moved.select(events.columns))

    def moves(self) -> DataFrame:
        """Events per old code, new code and period, of those whose code changed."""
        for dataset in SPECS:
            self.tagged_path(dataset)
        kinds = [self.spark.read.parquet(path).select("old_code", F.col("borough_code").alias("new_code"),
                                                      year_month(F.col("event_date")).alias("period"))
                 for path in self.relocated.values()]
        return (kinds[0].unionByName(kinds[1]).where(~F.col("old_code").eqNullSafe(F.col("new_code")))
                .groupBy("old_code", "new_code", "period").agg(F.count("*").alias("n")))


def apply_release(lake: Lake, boundary_file: str) -> tuple[ReleasedLake, DataFrame]:
    """The lake moved to a boundary release, and what changed per area and month.

    Retags both kinds of events and runs the scoring on them, which records
    the run and writes the served scores of the new lake.
    """
    released = ReleasedLake(lake, boundary_file)

    def side(scores: DataFrame, name: str) -> DataFrame:
        return scores.select("area_id", "period", (F.col("crimes") + F.col("accidents")).alias(f"{name}_events"),
                             F.col("safety_score").alias(f"{name}_score"))

    def moved(code: str, name: str) -> DataFrame:
        return moves.groupBy(F.col(code).alias("area_id"), "period").agg(F.sum("n").alias(name))

    new = side(run_scoring(released).rows, "new")
    moves = released.moves().checkpoint()  # areas times areas times months
    keys = ["area_id", "period"]
    out = side(SC.score(lake.counts()), "old").join(new, keys, "full")
    out = out.join(moved("new_code", "moved_in"), keys, "left").join(moved("old_code", "moved_out"), keys, "left")
    return released, out.select(
        *keys, "old_events", "new_events", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("moved_in", "moved_out")],
        "old_score", "new_score")
