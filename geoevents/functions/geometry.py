"""Geometry expressions: grid cells and planar measures on (lon, lat)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_CELL = 0.0025


def finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


def grid_index(value: Column, offset: float, cell: float) -> Column:
    """floor((value + offset) / cell) in double precision; null when not finite."""
    if cell <= 0:
        raise ValueError(f"grid cell size must be positive, got {cell}")
    return F.when(finite(value), F.floor((value + F.lit(float(offset))) / F.lit(float(cell))))


def grid_columns(lon: Column, lat: Column, cell: float = DEFAULT_CELL) -> dict[str, Column]:
    """bin_x, bin_y and bin_id ('bin_<x>_<y>') of a square degree grid."""
    bx = grid_index(lon, 180.0, cell)
    by = grid_index(lat, 90.0, cell)
    return {"bin_x": bx, "bin_y": by,
            "bin_id": F.concat(F.lit("bin_"), bx.cast("string"), F.lit("_"), by.cast("string"))}


def ring_area(ring: Column) -> Column:
    """Absolute shoelace area of a ring of (x, y) structs, closed implicitly."""
    n = F.size(ring)
    terms = F.transform(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))), lambda i: F.when(
        n > 0,
        F.get(ring, i)["x"] * F.get(ring, (i + 1) % n)["y"]
        - F.get(ring, (i + 1) % n)["x"] * F.get(ring, i)["y"]).otherwise(F.lit(0.0)))
    return F.abs(F.aggregate(terms, F.lit(0.0), lambda a, t: a + t)) / 2.0


def multipolygon_area(geom: Column) -> Column:
    """Sum over parts of the shell area minus the hole areas."""
    return F.aggregate(geom, F.lit(0.0), lambda acc, part: acc + _part_area(part))


def _part_area(part: Column) -> Column:
    areas = F.transform(part, lambda r: ring_area(r))
    shell = F.coalesce(F.get(areas, 0), F.lit(0.0))
    holes = F.aggregate(F.slice(areas, 2, F.greatest(F.size(areas) - 1, F.lit(0))),
                        F.lit(0.0), lambda a, x: a + x)
    return shell - holes


def segment_distance(px: Column, py: Column, x1: Column, y1: Column, x2: Column, y2: Column
                     ) -> Column:
    """Planar distance from point (px, py) to segment (x1, y1)-(x2, y2)."""
    dx = x2 - x1
    dy = y2 - y1
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, F.greatest(F.lit(0.0), F.least(
        F.lit(1.0), ((px - x1) * dx + (py - y1) * dy) / F.when(len2 > 0, len2)))).otherwise(0.0)
    cx = x1 + t * dx
    cy = y1 + t * dy
    return F.sqrt((px - cx) * (px - cx) + (py - cy) * (py - cy))
