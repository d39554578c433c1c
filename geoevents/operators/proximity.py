"""Distance-based operators: nearest boundary, near-repeat pairs, adjacency, clusters.

All of them join on grid cells instead of comparing every pair.  The cell
tables derived from boundary files are bounded by those files; event-side
work grows linearly with events (a fixed number of neighbour cells per
event), and only genuinely near candidates are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoevents.functions.geometry import finite, segment_distance
from geoevents.operators.spatial import area_edges, build_index, with_containing

# Search levels of the nearest-edge query: cell sizes in degrees.  Points
# that no level settles go to a final pass against every edge.
NEAREST_LEVELS = (0.004, 0.02, 0.1)
# The final pass compares each remaining point with one row holding every
# edge of the boundary file.  Up to this many edges that row is broadcast;
# above it, the row is copied into FINAL_PASS_SALTS buckets and the points
# are spread over them by a hash of their position.
ALL_EDGES_BROADCAST_MAX = 2_000_000
FINAL_PASS_SALTS = 64


def _cell(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(size))


def _edge_cells(edges: DataFrame, size: float) -> DataFrame:
    """Each edge filed under every cell of its 3x3-expanded bounding box."""
    e = edges.where(finite(F.col("x1")) & finite(F.col("y1")) & finite(F.col("x2"))
                    & finite(F.col("y2")))
    x0 = _cell(F.least("x1", "x2"), size) - 1
    x1 = _cell(F.greatest("x1", "x2"), size) + 1
    y0 = _cell(F.least("y1", "y2"), size) - 1
    y1 = _cell(F.greatest("y1", "y2"), size) + 1
    filed = e.select(
        F.explode(F.sequence(x0, x1)).alias("cx"), "y1", "y2", "x1", "x2", "ordinal",
        y0.alias("__y0"), y1.alias("__y1"))
    filed = filed.select("cx", F.explode(F.sequence("__y0", "__y1")).alias("cy"),
                         F.struct(F.col("ordinal").alias("o"), "x1", "y1", "x2", "y2").alias("e"))
    return filed.groupBy("cx", "cy").agg(F.collect_list("e").alias("edges"))


def _nearest_in(edges_col: str, lon: str, lat: str) -> Column:
    px, py = F.col(lon), F.col(lat)
    return F.array_min(F.transform(edges_col, lambda e: F.struct(
        segment_distance(px, py, e["x1"], e["y1"], e["x2"], e["y2"]).alias("d"),
        e["o"].alias("o"))))


def _all_edges_pass(pending: DataFrame, edges: DataFrame, lon: str, lat: str) -> DataFrame:
    """Nearest edge of each point against one row holding every finite edge."""
    e = edges.where(finite(F.col("x1")) & finite(F.col("y1")) & finite(F.col("x2"))
                    & finite(F.col("y2")))
    count = e.count()
    salts = 1 if count <= ALL_EDGES_BROADCAST_MAX else FINAL_PASS_SALTS
    row = e.agg(F.collect_list(F.struct(F.col("ordinal").alias("o"), "x1", "y1", "x2", "y2"))
                .alias("edges"))
    copies = row.select(F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("__s"), "edges")
    if salts == 1:
        copies = F.broadcast(copies)
    keyed = pending.withColumn("__s", F.pmod(F.xxhash64(F.col(lon), F.col(lat)), F.lit(salts)))
    best = keyed.join(copies, "__s", "left").withColumn("__best", _nearest_in("edges", lon, lat))
    return best.withColumns({"nearest_ordinal": F.col("__best.o"),
                             "distance_deg": F.col("__best.d")}).drop("__best", "__s", "edges")


def nearest_edges(points: DataFrame, areas: DataFrame, lon: str = "lon", lat: str = "lat",
                  levels=NEAREST_LEVELS) -> DataFrame:
    """Add nearest_ordinal and distance_deg: the closest ring edge of any area.

    Each level files edges under the 3x3 neighbourhood of the cells they
    touch, so a point's own cell row holds every edge within one cell of
    it.  When the best distance found is within the distance from the point
    to the edge of that neighbourhood it is exact; other points go on to a
    coarser level, and points no level settles are compared with every edge.
    Ties go to the lowest ordinal.  The search stops as soon as no point is
    pending (a cheap check on the checkpointed rows), so coarse levels cost
    nothing when fine ones suffice.  A point with no finite edge at all gets
    nulls.
    """
    edges = area_edges(areas).checkpoint()
    pending = points.checkpoint()
    done = []
    for size in levels:
        cells = _edge_cells(edges, size)
        keyed = pending.withColumns({"__cx": _cell(F.col(lon), size),
                                     "__cy": _cell(F.col(lat), size)})
        joined = keyed.join(cells.withColumnRenamed("cx", "__cx").withColumnRenamed("cy", "__cy"),
                            ["__cx", "__cy"], "left")
        px, py = F.col(lon), F.col(lat)
        bound = F.least(px - (F.col("__cx") - 1) * size, (F.col("__cx") + 2) * size - px,
                        py - (F.col("__cy") - 1) * size, (F.col("__cy") + 2) * size - py)
        scored = joined.withColumn("__best", _nearest_in("edges", lon, lat)).drop("edges")
        ok = F.col("__best").isNotNull() & (F.col("__best.d") < bound)
        scored = scored.withColumn("__ok", ok).checkpoint()
        done.append(scored.where("__ok").withColumns({
            "nearest_ordinal": F.col("__best.o"), "distance_deg": F.col("__best.d")})
            .drop("__best", "__cx", "__cy", "__ok"))
        pending = scored.where(~F.col("__ok")).drop("__best", "__cx", "__cy", "__ok")
        if pending.isEmpty():
            pending = None
            break
    if pending is not None:
        done.append(_all_edges_pass(pending, edges, lon, lat))
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    return out


def near_repeat_pairs(crime: DataFrame, days: int = 14, metres: float = 200.0,
                      m_per_deg_lon: float = 78000.0, m_per_deg_lat: float = 111000.0
                      ) -> DataFrame:
    """Pairs of same-category crimes within ``days`` and ``metres``, per category and year.

    Identical (category, date, position) rows are first merged with a
    weight, so repeated rows add w*(w-1)/2 pairs without being paired one by
    one.  On a space-time grid slightly coarser than the thresholds, every
    point probes its own cell and the 13 neighbour cells in the forward half
    of its 26 neighbours; a pair in two cells is then met exactly once, and
    a pair inside one cell once by ordering its ends.
    """
    pts = (crime.where(F.col("categorie").isNotNull())
           .groupBy("categorie", "event_date", "lat", "lon").agg(F.count(F.lit(1)).alias("w"))
           .withColumn("d", F.datediff("event_date", F.lit("1970-01-01"))))
    sx = metres * 1.05 / m_per_deg_lon
    sy = metres * 1.05 / m_per_deg_lat
    st = days + 1
    keyed = pts.withColumns({"cx": _cell(F.col("lon"), sx), "cy": _cell(F.col("lat"), sy),
                             "ct": F.floor(F.col("d") / st)})
    forward = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)
               if (k, j, i) >= (0, 0, 0)]
    offs = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(k).alias("k"),
                              F.lit((i, j, k) == (0, 0, 0)).alias("same"))
                     for i, j, k in forward])
    probe = keyed.select(
        "categorie", F.col("d").alias("da"), F.col("lat").alias("lata"),
        F.col("lon").alias("lona"), F.col("w").alias("wa"), "event_date",
        F.explode(offs).alias("o"), "cx", "cy", "ct").select(
        "*", (F.col("cx") + F.col("o.i")).alias("kx"), (F.col("cy") + F.col("o.j")).alias("ky"),
        (F.col("ct") + F.col("o.k")).alias("kt"), F.col("o.same").alias("same")
    ).drop("o", "cx", "cy", "ct")
    build = keyed.select("categorie", F.col("d").alias("db"), F.col("lat").alias("latb"),
                         F.col("lon").alias("lonb"), F.col("w").alias("wb"),
                         F.col("cx").alias("kx"), F.col("cy").alias("ky"), F.col("ct").alias("kt"))
    # Neither side is small, whatever the size of the files: broadcast, the probes would fill the driver.
    j = probe.join(build.hint("merge"), ["categorie", "kx", "ky", "kt"])
    dx = (F.col("lonb") - F.col("lona")) * m_per_deg_lon
    dy = (F.col("latb") - F.col("lata")) * m_per_deg_lat
    a_first = F.struct("da", "lata", "lona") < F.struct("db", "latb", "lonb")
    cross = j.where((~F.col("same") | a_first) & (F.abs(F.col("db") - F.col("da")) <= days)
                    & (F.sqrt(dx * dx + dy * dy) <= metres))
    cross_pairs = cross.select("categorie", F.least("da", "db").alias("dmin"),
                               (F.col("wa") * F.col("wb")).alias("n"))
    self_pairs = pts.where(F.col("w") > 1).select(
        "categorie", F.col("d").alias("dmin"), (F.col("w") * (F.col("w") - 1) / 2).cast("bigint")
        .alias("n"))
    allp = cross_pairs.unionByName(self_pairs)
    year = F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), F.col("dmin").cast("int")),
                         "yyyy")
    return allp.groupBy("categorie", year.alias("year")).agg(F.sum("n").cast("bigint").alias("pairs"))


def hotspot_clusters(cells: DataFrame, factor: float = 3.0) -> DataFrame:
    """Connected groups of hot cells by repeated minimum-label propagation.

    ``cells`` has bin_id, bin_x, bin_y, crimes.  Each round every hot cell
    takes the smallest label among itself and its eight neighbours; rounds
    repeat until no label changes.  Labels only decrease, so this ends after
    at most as many rounds as the longest path inside a cluster.  Labels are
    checkpointed each round so lineage stays short.
    """
    mean = cells.agg(F.avg("crimes")).scalar()
    hot = cells.where(F.col("crimes") >= F.lit(factor) * mean)
    offs = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"))
                     for i in (-1, 0, 1) for j in (-1, 0, 1)])
    nb = (hot.select("bin_id", "bin_x", "bin_y", F.explode(offs).alias("o"))
          .select("bin_id", (F.col("bin_x") + F.col("o.i")).alias("nx"),
                  (F.col("bin_y") + F.col("o.j")).alias("ny")))
    pairs = nb.join(hot.select(F.col("bin_id").alias("nbr"), F.col("bin_x").alias("nx"),
                               F.col("bin_y").alias("ny")), ["nx", "ny"]).select("bin_id", "nbr")
    pairs = pairs.checkpoint()
    labels = hot.select("bin_id", F.col("bin_id").alias("label")).checkpoint()
    while True:
        nxt = (pairs.join(labels.withColumnRenamed("bin_id", "nbr"), "nbr")
               .groupBy("bin_id").agg(F.min("label").alias("label"))).checkpoint()
        changed = (nxt.join(labels.withColumnRenamed("label", "old"), "bin_id")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = nxt
        if changed == 0:
            break
    out = hot.join(labels, "bin_id").withColumnRenamed("label", "cluster_id")
    w = Window.partitionBy("cluster_id")
    return out.select("bin_id", "crimes", "cluster_id",
                      F.count(F.lit(1)).over(w).alias("cluster_cells"),
                      F.sum("crimes").over(w).cast("bigint").alias("cluster_crimes"))


def _orient(ax, ay, bx, by, cx, cy):
    return F.signum((bx - ax) * (cy - ay) - (by - ay) * (cx - ax))


def adjacency(areas: DataFrame, cell: float = 0.005, index=None) -> DataFrame:
    """Pairs of areas whose boundaries cross or touch, or one holding the other's vertex.

    Edges are filed under the grid cells of their bounding boxes and only
    edges sharing a cell are tested, with exact orientation tests.  When no
    edges meet, a polygon part is either wholly inside another area or wholly
    outside it, so the first vertex of every part is also located with the
    band index (``index``, built from ``areas`` when not given); such
    overlap-only pairs have ``touching_edges`` 0.
    """
    edges = area_edges(areas)
    filed = edges.select(
        "ordinal", "x1", "y1", "x2", "y2",
        F.explode(F.sequence(_cell(F.least("x1", "x2"), cell), _cell(F.greatest("x1", "x2"), cell)))
        .alias("cx"), _cell(F.least("y1", "y2"), cell).alias("__y0"),
        _cell(F.greatest("y1", "y2"), cell).alias("__y1"))
    filed = filed.select("ordinal", "x1", "y1", "x2", "y2", "cx",
                         F.explode(F.sequence("__y0", "__y1")).alias("cy"))
    a = filed.select(*[F.col(c).alias(c + "a") for c in ["ordinal", "x1", "y1", "x2", "y2"]],
                     "cx", "cy")
    b = filed.select(*[F.col(c).alias(c + "b") for c in ["ordinal", "x1", "y1", "x2", "y2"]],
                     "cx", "cy")
    j = a.join(b, ["cx", "cy"]).where(F.col("ordinala") < F.col("ordinalb"))
    o1 = _orient(F.col("x1a"), F.col("y1a"), F.col("x2a"), F.col("y2a"), F.col("x1b"), F.col("y1b"))
    o2 = _orient(F.col("x1a"), F.col("y1a"), F.col("x2a"), F.col("y2a"), F.col("x2b"), F.col("y2b"))
    o3 = _orient(F.col("x1b"), F.col("y1b"), F.col("x2b"), F.col("y2b"), F.col("x1a"), F.col("y1a"))
    o4 = _orient(F.col("x1b"), F.col("y1b"), F.col("x2b"), F.col("y2b"), F.col("x2a"), F.col("y2a"))
    boxes = ((F.greatest("x1a", "x2a") >= F.least("x1b", "x2b"))
             & (F.greatest("x1b", "x2b") >= F.least("x1a", "x2a"))
             & (F.greatest("y1a", "y2a") >= F.least("y1b", "y2b"))
             & (F.greatest("y1b", "y2b") >= F.least("y1a", "y2a")))
    meet = boxes & (o1 * o2 <= 0) & (o3 * o4 <= 0)
    touching = (j.where(meet).select("ordinala", "ordinalb", "x1a", "y1a", "x1b", "y1b")
                .distinct().groupBy("ordinala", "ordinalb")
                .agg(F.count(F.lit(1)).alias("touching_edges")))
    if index is None:
        index = build_index(areas)
    vertices = areas.select(F.col("ordinal").alias("__own"), F.explode(F.transform(
        F.filter("geom", lambda rings: F.size(F.get(rings, 0)) > 0),
        lambda rings: F.get(F.get(rings, 0), 0))).alias("v")).select(
        "__own", F.col("v.x").alias("lon"), F.col("v.y").alias("lat"))
    holders = (with_containing(vertices, index, out="__o")
               .select("__own", F.explode("__o").alias("__other"))
               .where(F.col("__other") != F.col("__own")))
    overlaps = holders.select(F.least("__own", "__other").alias("ordinala"),
                              F.greatest("__own", "__other").alias("ordinalb"),
                              F.lit(0).cast("bigint").alias("touching_edges"))
    hits = (touching.unionByName(overlaps).groupBy("ordinala", "ordinalb")
            .agg(F.sum("touching_edges").alias("touching_edges")))
    dim = areas.select("ordinal", "borough_code")
    return (hits.join(dim.withColumnRenamed("ordinal", "ordinala")
                      .withColumnRenamed("borough_code", "code_a"), "ordinala")
            .join(dim.withColumnRenamed("ordinal", "ordinalb")
                  .withColumnRenamed("borough_code", "code_b"), "ordinalb")
            .select(F.col("ordinala").alias("ordinal_a"), "code_a",
                    F.col("ordinalb").alias("ordinal_b"), "code_b", "touching_edges"))
