"""Edge cases of parsing, name cleaning, containment and grid cells on small built rows."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from geoevents.functions.geometry import grid_columns
from geoevents.functions.names import normalize_columns, normalize_name
from geoevents.functions.parsing import parse_event_date, parse_number
from geoevents.operators import clean as C
from geoevents.operators import proximity as X
from geoevents.operators import spatial as S
from geoevents.sources import boundaries as B


def test_name_normalisation():
    assert [normalize_name(n) for n in [" Loc Lat ", "Catégorie", "_id", "a - b", "x(m)"]] == [
        "loc_lat", "cat_gorie", "_id", "a_b", "x_m_"]


def test_name_collision_is_an_error(spark):
    df = spark.createDataFrame([(1, 2)], "`a b` int, `a-b` int")
    with pytest.raises(ValueError, match="a_b"):
        normalize_columns(df)


def test_missing_required_column_is_named(spark):
    df = spark.createDataFrame([("x", "2021-01-01", "jour", "1", "1")],
                               "CATEGORIE string, DATE string, QUART string, LONGITUDE string, LATITUDE string")
    with pytest.raises(ValueError, match="pdq"):
        C.clean(df, C.CRIME)


@pytest.mark.parametrize("text,want", [
    ("2021-03-04", dt.date(2021, 3, 4)), ("2021-3-4", dt.date(2021, 3, 4)),
    ("2021-03-04T23:30:00", dt.date(2021, 3, 4)), (" 2021-03-04 00:00:00", dt.date(2021, 3, 4)),
    ("2021-03", dt.date(2021, 3, 1)), ("2021", dt.date(2021, 1, 1)),
    ("2021/03/04", None), ("2021-02-30", None), ("", None), ("n/a", None), (None, None),
    ("20210-01-01", None)])
def test_event_dates(spark, text, want):
    got = spark.createDataFrame([(text,)], "t string").select(parse_event_date(F.col("t"))).first()[0]
    assert got == want


@pytest.mark.parametrize("text,want", [
    (" 45.5 ", 45.5), ("4.55e1", 45.5), ("45,5", None), ("", None), (None, None), ("1", 1.0),
    ("45.5d", None)])
def test_numbers(spark, text, want):
    got = spark.createDataFrame([(text,)], "t string").select(parse_number(F.col("t"))).first()[0]
    assert got == want


def test_nan_reads_as_number_and_fails_the_box(spark):
    df = spark.createDataFrame([("NaN",)], "t string").select(parse_number(F.col("t")).alias("v"))
    v = df.first()[0]
    assert v != v


def _crime(spark, rows):
    return spark.createDataFrame(rows, "CATEGORIE string, DATE string, QUART string, PDQ string, "
                                       "LONGITUDE string, LATITUDE string")


def test_box_is_inclusive(spark):
    rows = [("a", "2021-01-01", "jour", "1", "-74.2", "45.0"), ("b", "2021-01-01", "jour", "1", "-73.2", "46.1"),
            ("c", "2021-01-01", "jour", "1", "-73.5", "44.9999"), ("d", "2021-01-01", "jour", "1", "-73.1999", "45.5")]
    got = sorted(r.categorie for r in C.clean(_crime(spark, rows), C.CRIME).collect())
    assert got == ["a", "b"]


def test_crime_trims_and_keeps_smallest_shift(spark):
    rows = [(" Vol ", "2021-01-01", "nuit", "013", "-73.5", "45.5"),
            ("Vol", "2021-01-01", "jour", "013", "-73.5", "45.5")]
    out = C.clean(_crime(spark, rows), C.CRIME).collect()
    assert [(r.categorie, r.quart, r.pdq, r.month) for r in out] == [("Vol", "jour", "013", "01")]


def test_accidents_are_not_trimmed_and_county_is_matched(spark):
    schema = ("GRAVITE string, CD_MUNCP string, LOC_LONG string, LOC_LAT string, DT_ACCDN string, "
              "MRC string")
    labels = ["Montréal (66 )", "Montreal(66)", "x Montréal (660)", "MONTRÉAL (66)", "Laval (65 )",
              None, "Montréal (66)"]
    rows = [("Léger", str(66000 + i), "-73.5", "45.5", "2021-01-01", m) for i, m in enumerate(labels)]
    rows.append(("Léger ", "66000", "-73.5", "45.5", "2021-01-01", "Montréal (66 )"))
    out = C.clean(spark.createDataFrame(rows, schema), C.ACCIDENTS).collect()
    assert sorted((r.gravite, r.mrc) for r in out) == sorted([
        ("Léger", "Montréal (66 )"), ("Léger", "Montreal(66)"), ("Léger", "x Montréal (660)"),
        ("Léger ", "Montréal (66 )")])


def _rect(x0, y0, x1, y1, close=True):
    ring = [[x0, y0], [x1, y0], [x1, y1], [x0, y1]]
    return ring + [[x0, y0]] if close else ring


# Made-up boundary file for the containment rules: a square with a hole, an
# overlapping square with an unclosed ring, a multipolygon whose island sits in
# the hole, a point feature and a feature without geometry.
FEATURES = [
    {"properties": {"code": "A", "name": "Alpha"},
     "geometry": {"type": "Polygon", "coordinates": [_rect(0, 0, 4, 4), _rect(1, 1, 2, 2)]}},
    {"properties": {"ID": 0, "id": 7, "name": "", "NOM": "Beta"},
     "geometry": {"type": "Polygon", "coordinates": [_rect(3, 0, 6, 4, close=False)]}},
    {"properties": {"nom": "Gamma"},
     "geometry": {"type": "MultiPolygon", "coordinates": [[_rect(10, 0, 11, 1)],
                                                          [_rect(1.25, 1.25, 1.75, 1.75)]]}},
    {"properties": {"name": "Pin"}, "geometry": {"type": "Point", "coordinates": [1, 1]}},
    {"properties": None, "geometry": None},
]

POINTS = [(0.5, 0.5, "A"), (1.1, 1.1, None), (1.5, 1.5, "Gamma"), (10.5, 0.5, "Gamma"),
          (3.5, 2.0, "A"), (0.0, 2.0, "A"), (2.0, 0.0, "A"), (0.0, 0.0, "A"), (4.0, 2.0, "7"),
          (6.0, 2.0, None), (2.0, 4.0, None), (1.0, 1.5, None), (2.0, 1.5, "A"), (20.0, 20.0, None)]


@pytest.fixture(scope="module")
def toy_areas(spark):
    body = json.dumps({"type": "FeatureCollection", "features": FEATURES})
    files = spark.createDataFrame([("toy.geojson", dt.datetime(2024, 1, 1), body)],
                                  "file_name string, fetched_at timestamp, body string")
    return B.load_area_boundaries(files), files


def test_area_attributes(toy_areas):
    areas, _ = toy_areas
    got = [(r.ordinal, r.borough_code, r.borough_name) for r in areas.orderBy("ordinal").collect()]
    assert got == [(0, "A", "Alpha"), (1, "7", "Beta"), (2, "Gamma", "Gamma")]


@pytest.mark.parametrize("band", [0.3, 1.0, 7.0])
def test_containment_rules(spark, toy_areas, band):
    areas, _ = toy_areas
    idx = S.build_index(areas, band)
    pts = spark.createDataFrame([(x, y) for x, y, _ in POINTS], "lon double, lat double")
    got = {(r.lon, r.lat): r.borough_code for r in S.tag_first_area(pts, idx).collect()}
    assert got == {(x, y): c for x, y, c in POINTS}


def _brute_nearest(x, y):
    """Distance from (x, y) to every ring edge of FEATURES, closing edges included."""
    best = None
    ordinal = 0
    for pos, feat in enumerate(FEATURES):
        geom = feat["geometry"]
        if not geom or geom["type"] not in ("Polygon", "MultiPolygon"):
            continue
        polys = [geom["coordinates"]] if geom["type"] == "Polygon" else geom["coordinates"]
        for rings in polys:
            for ring in rings:
                for i, (x1, y1) in enumerate(ring):
                    x2, y2 = ring[(i + 1) % len(ring)]
                    dx, dy = x2 - x1, y2 - y1
                    n = dx * dx + dy * dy
                    t = 0.0 if n == 0 else max(0.0, min(1.0, ((x - x1) * dx + (y - y1) * dy) / n))
                    d = math.hypot(x - (x1 + t * dx), y - (y1 + t * dy))
                    if best is None or (d, pos) < best:
                        best = (d, pos)
        ordinal += 1
    return best


# Points near an edge, inside a hole, far from every area, and one at equal
# distance from two areas (8.0, 0.5), which goes to the lower ordinal.
NEAR_POINTS = [(-0.1, 2.0), (1.5, 1.1), (8.0, 0.5), (20.0, 20.0), (-70.0, 60.0), (3.5, 2.0),
               (10.5, 0.5), (5.9, -0.05)]


@pytest.mark.parametrize("levels", [X.NEAREST_LEVELS, (0.5, 2.0, 30.0), (100.0,), ()])
def test_nearest_edges_match_brute_force(spark, toy_areas, levels):
    areas, _ = toy_areas
    pts = spark.createDataFrame(NEAR_POINTS, "lon double, lat double")
    got = {(r.lon, r.lat): (r.nearest_ordinal, r.distance_deg)
           for r in X.nearest_edges(pts, areas, levels=levels).collect()}
    assert len(got) == len(NEAR_POINTS)
    for x, y in NEAR_POINTS:
        d, o = _brute_nearest(x, y)
        assert got[(x, y)][0] == o
        assert got[(x, y)][1] == pytest.approx(d, abs=1e-9)


def test_file_without_polygons_raises(spark):
    body = json.dumps({"type": "FeatureCollection", "features": FEATURES[3:]})
    files = spark.createDataFrame([("pins.geojson", dt.datetime(2024, 1, 1), body)],
                                  "file_name string, fetched_at timestamp, body string")
    with pytest.raises(ValueError, match="pins.geojson"):
        B.check_polygons(B.load_area_boundaries(files), files)


@pytest.mark.parametrize("lon,lat,want", [
    (-73.5673, 45.5017, "bin_42573_54200"), (-74.2, 45.0, "bin_42320_54000"),
    (-73.2, 46.1, "bin_42720_54440"), (-73.5, 45.0075, "bin_42600_54002")])
def test_grid_cells(spark, lon, lat, want):
    df = spark.createDataFrame([(lon, lat)], "lon double, lat double")
    assert df.select(grid_columns(F.col("lon"), F.col("lat"))["bin_id"]).first()[0] == want


def test_nearest_edges_final_pass_without_broadcast(spark, toy_areas, monkeypatch):
    areas, _ = toy_areas
    monkeypatch.setattr(X, "ALL_EDGES_BROADCAST_MAX", 0)
    pts = spark.createDataFrame(NEAR_POINTS, "lon double, lat double")
    got = {(r.lon, r.lat): (r.nearest_ordinal, r.distance_deg)
           for r in X.nearest_edges(pts, areas, levels=(0.5,)).collect()}
    assert len(got) == len(NEAR_POINTS)
    for x, y in NEAR_POINTS:
        d, o = _brute_nearest(x, y)
        assert got[(x, y)][0] == o and got[(x, y)][1] == pytest.approx(d, abs=1e-9)


# Made-up boundary file for adjacency: a large square, one square inside it
# without touching, one sharing its right edge, a far square, a square with a
# hole and a square inside that hole, and a multipolygon with one part inside
# the large square.
ADJACENT = [
    [[_rect(0, 0, 10, 10)]],
    [[_rect(2, 2, 3, 3)]],
    [[_rect(10, 0, 12, 10)]],
    [[_rect(20, 0, 21, 1)]],
    [[_rect(30, 0, 40, 10), _rect(32, 2, 38, 8)]],
    [[_rect(34, 4, 35, 5)]],
    [[_rect(50, 0, 51, 1)], [_rect(5, 5, 6, 6)]],
]


def test_adjacency_pairs(spark):
    from geoevents.operators import proximity as X
    feats = [{"properties": {"code": f"P{i}"},
              "geometry": {"type": "MultiPolygon", "coordinates": parts}}
             for i, parts in enumerate(ADJACENT)]
    body = json.dumps({"type": "FeatureCollection", "features": feats})
    files = spark.createDataFrame([("adj.geojson", dt.datetime(2024, 1, 1), body)],
                                  "file_name string, fetched_at timestamp, body string")
    areas = B.load_area_boundaries(files)
    got = {(r.ordinal_a, r.ordinal_b): (r.code_a, r.code_b, r.touching_edges)
           for r in X.adjacency(areas).collect()}
    assert set(got) == {(0, 1), (0, 2), (0, 6)}
    assert got[(0, 1)] == ("P0", "P1", 0)
    assert got[(0, 6)] == ("P0", "P6", 0)
    assert got[(0, 2)][:2] == ("P0", "P2") and got[(0, 2)][2] > 0


def test_near_repeat_probes_are_not_broadcast(spark):
    from geoevents.operators.proximity import near_repeat_pairs
    rows = spark.sql("SELECT 'a' AS categorie, date'2020-01-01' AS event_date, 45.5D AS lat, -73.6D + id / 1e5D AS lon FROM range(4)")
    pairs = near_repeat_pairs(rows)
    assert [tuple(r) for r in pairs.collect()] == [("a", "2020", 6)]
    assert "BroadcastHashJoin" not in pairs._jdf.queryExecution().executedPlan().toString()
