"""Point-in-area tagging as a broadcast equi-join plus array expressions.

Containment is even-odd ray casting: a ring contains (x, y) when an odd
number of its edges (closing edge included) satisfy
``min(y1, y2) <= y < max(y1, y2)`` and ``x < (x2-x1)*(y-y1)/(y2-y1)+x1``;
a part contains the point when its shell does and none of its holes do; an
area when any of its parts does.

Only edges whose latitude range holds the point's latitude can satisfy the
first condition, so every edge is filed under the horizontal bands it spans
(``band = floor((y + 90) / band_height)``).  A point joins the single row of
its own band and tests only that band's edges.  The band table is built by
Spark from the area table, one row per band, so the join never duplicates
points and needs no regrouping: a map-side broadcast hash join when the
index is small (its size is measured first), else a shuffle join on the
band.  All tests run as higher-order functions inside the JVM; there is no
Python UDF.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoevents.functions.geometry import finite, grid_columns, DEFAULT_CELL

DEFAULT_BAND = 0.0002
# Largest number of (band, edge) entries the index may hold and still be
# broadcast to every executor; each entry is about 60 bytes.
BROADCAST_MAX_ENTRIES = 2_000_000
# Largest number of areas whose (ordinal, code, name) table is broadcast.
DIMENSION_BROADCAST_MAX = 1_000_000
# Bits of a ring code for the number of a part, and for that of a ring in it.
_RING_BITS = 16


def area_edges(areas: DataFrame) -> DataFrame:
    """Every ring edge of every area: ordinal, part, ring, x1, y1, x2, y2."""
    parts = areas.select("ordinal", F.posexplode("geom").alias("part", "rings"))
    rings = (parts.select("ordinal", "part", F.posexplode("rings").alias("ring", "pts"))
             .where(F.size("pts") > 0))
    n = F.size("pts")
    edge = F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.struct(
        F.get(F.col("pts"), i)["x"].alias("x1"), F.get(F.col("pts"), i)["y"].alias("y1"),
        F.get(F.col("pts"), (i + 1) % n)["x"].alias("x2"),
        F.get(F.col("pts"), (i + 1) % n)["y"].alias("y2")))
    return (rings.select("ordinal", F.col("part").cast("int"), F.col("ring").cast("int"),
                         F.explode(edge).alias("e"))
            .select("ordinal", "part", "ring", "e.*"))


def band_of(y: Column, band: float) -> Column:
    return F.when(finite(y), F.floor((y + F.lit(90.0)) / F.lit(float(band))))


def _ring_number(name: str) -> Column:
    """Number of a part or ring; one too large for the ring codes is an error."""
    return F.when(F.col(name) < 1 << _RING_BITS, F.col(name)).otherwise(F.raise_error(
        F.concat(F.lit(f"an area has too many {name}s: "), F.col(name))).cast("int"))


def band_index(edges: DataFrame, band: float = DEFAULT_BAND) -> DataFrame:
    """One row per latitude band with the edges that span it.

    Horizontal edges never satisfy ``min(y) <= y < max(y)`` and are left out.
    """
    e = edges.where((F.col("y1") != F.col("y2")) & finite(F.col("y1")) & finite(F.col("y2")))
    lo = band_of(F.least("y1", "y2"), band)
    hi = band_of(F.greatest("y1", "y2"), band)
    filed = e.select(F.explode(F.sequence(lo, hi)).alias("band"),
                     F.struct(F.col("ordinal").alias("o"), _ring_number("part").alias("p"),
                              _ring_number("ring").alias("r"), "x1", "y1", "x2", "y2").alias("e"))
    return filed.groupBy("band").agg(F.collect_list("e").alias("edges"))


def containing_ordinals(edges: Column, x: Column, y: Column) -> Column:
    """Sorted ordinals of the areas containing (x, y), given its band's edges.

    Each expression below is referenced once, so every step runs once per
    point: crossing edges become sorted ring codes (ordinal, part, ring);
    equal codes cancel in pairs, leaving the rings crossed an odd number of
    times; one more fold keeps the parts whose shell is odd and no hole is.
    """
    crossings = F.filter(edges, lambda e: ((e["y1"] <= y) != (e["y2"] <= y)) & (
        x < (e["x2"] - e["x1"]) * (y - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"]))
    shift = F.lit(1 << _RING_BITS).cast("bigint")
    codes = F.array_sort(F.transform(
        crossings, lambda e: (e["o"] * shift + e["p"]) * shift + e["r"]))
    odd = F.aggregate(codes, F.array().cast("array<bigint>"), lambda acc, c: F.when(
        (F.size(acc) > 0) & (F.get(acc, F.size(acc) - 1) == c),
        F.slice(acc, 1, F.size(acc) - 1)).otherwise(F.concat(acc, F.array(c))))
    start = F.struct(F.array().cast("array<bigint>").alias("ords"),
                     F.lit(-1).cast("bigint").alias("part"), F.lit(False).alias("ok"))

    def step(acc, c):
        part = F.floor(c / shift)
        ring = c - part * shift
        closed = F.when(acc["ok"], F.concat(acc["ords"], F.array(F.floor(acc["part"] / shift))))
        return F.when(part != acc["part"], F.struct(
            F.coalesce(closed, acc["ords"]).alias("ords"), part.alias("part"),
            (ring == 0).alias("ok"))).otherwise(F.struct(
                acc["ords"].alias("ords"), acc["part"].alias("part"), F.lit(False).alias("ok")))

    def finish(acc):
        last = F.when(acc["ok"], F.concat(acc["ords"], F.array(F.floor(acc["part"] / shift))))
        return F.array_distinct(F.coalesce(last, acc["ords"]))

    inside = F.aggregate(odd, start, step, finish)
    return F.coalesce(inside, F.array().cast("array<bigint>"))


@dataclass
class AreaIndex:
    """Areas of one boundary file prepared for point lookups."""
    areas: DataFrame        # ordinal, borough_code, borough_name (the dimension)
    bands: DataFrame        # band, edges
    band: float
    entries: int            # (band, edge) entries, measured
    area_count: int

    @property
    def broadcastable(self) -> bool:
        return self.entries <= BROADCAST_MAX_ENTRIES


def build_index(areas: DataFrame, band: float = DEFAULT_BAND) -> AreaIndex:
    """Band index of an area table; measures its size for the join choice."""
    bands = band_index(area_edges(areas), band)
    stats = bands.agg(F.coalesce(F.sum(F.size("edges")), F.lit(0)).alias("n")).first()
    dim = areas.select("ordinal", "borough_code", "borough_name")
    return AreaIndex(dim, bands, band, int(stats.n), areas.count())


def fingerprint(index: AreaIndex) -> str:
    """Text that differs between indexes of different areas."""
    edges = index.bands.select("band", F.explode("edges").alias("e")).select(F.xxhash64("band", "e").alias("h"))
    rows = edges.unionByName(index.areas.select(F.xxhash64("ordinal", "borough_code", "borough_name").alias("h")))
    return str(rows.agg(F.sum(F.col("h").cast("decimal(38,0)"))).first()[0])


def _join_bands(points: DataFrame, index: AreaIndex, lon: str, lat: str) -> DataFrame:
    bands = index.bands.withColumnRenamed("band", "__band")
    if index.broadcastable:
        bands = F.broadcast(bands)
    keyed = points.withColumn("__band", band_of(F.col(lat), index.band))
    return keyed.join(bands, "__band", "left").drop("__band")


def with_containing(points: DataFrame, index: AreaIndex, lon: str = "lon", lat: str = "lat",
                    out: str = "ordinals") -> DataFrame:
    """Add the sorted ordinals of every area containing each point."""
    joined = _join_bands(points, index, lon, lat)
    return (joined.withColumn(out, containing_ordinals(F.col("edges"), F.col(lon), F.col(lat)))
            .drop("edges"))


def _dimension(index: AreaIndex) -> DataFrame:
    dim = index.areas
    return F.broadcast(dim) if index.area_count <= DIMENSION_BROADCAST_MAX else dim


def tag_first_area(points: DataFrame, index: AreaIndex, lon: str = "lon", lat: str = "lat"
                   ) -> DataFrame:
    """Add borough_code and borough_name of the lowest-ordinal containing area.

    One row out per row in; unmatched points keep null codes.
    """
    located = with_containing(points, index, lon, lat, "__ords")
    first = located.withColumn("__first", F.get(F.col("__ords"), 0)).drop("__ords")
    dim = _dimension(index).withColumnRenamed("ordinal", "__first")
    return first.join(dim, "__first", "left").drop("__first")


def tag_areas(curated: DataFrame, index: AreaIndex, cell: float | None = DEFAULT_CELL
              ) -> DataFrame:
    """Curated rows with their first containing borough and, optionally, grid cell."""
    cols = curated.columns
    tagged = tag_first_area(curated, index)
    out = tagged.select(*cols, "borough_code", "borough_name")
    if cell is not None:
        out = out.withColumns(grid_columns(F.col("lon"), F.col("lat"), cell))
    return out


def all_matches(points: DataFrame, index: AreaIndex, lon: str = "lon", lat: str = "lat"
                ) -> DataFrame:
    """One row per (point, containing area) with the area's match rank (1 = lowest ordinal)."""
    located = with_containing(points, index, lon, lat, "__ords")
    exploded = located.select(*points.columns, F.posexplode("__ords").alias("__rank", "ordinal"))
    dim = _dimension(index)
    return (exploded.join(dim, "ordinal", "inner")
            .withColumn("match_rank", (F.col("__rank") + 1).cast("int")).drop("__rank"))


__all__ = ["AreaIndex", "build_index", "tag_areas", "tag_first_area", "all_matches",
           "with_containing", "area_edges", "band_index", "DEFAULT_CELL"]
