"""Boundary FeatureCollections to area tables.

Each boundary file is one row holding the whole GeoJSON text.  It is parsed
into Spark's VARIANT type on an executor, features are exploded with their
position, and properties and coordinates are read with typed variant
lookups.  VARIANT keeps property keys case-sensitive and lets Polygon and
MultiPolygon coordinates, which differ in nesting depth, be read side by
side without schema inference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POINT = "struct<x:double,y:double>"
GEOM_TYPE = f"array<array<array<{POINT}>>>"
# Property keys holding the area name, then the area code, in priority order.
NAME_KEYS = ("name", "NOM", "nom", "borough")
CODE_KEYS = ("code", "ID", "id")
_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def features(boundaries: DataFrame) -> DataFrame:
    """One row per feature: file, fetch time, position, properties, geometry.

    ``coords`` holds Polygon and MultiPolygon coordinates in one shape,
    parts → rings → positions → ordinates, a Polygon being one part.
    Each file is parsed in one task, then its features are spread over all
    task slots (their file position is kept), so a file of many features is
    not converted in a single task.
    """
    from geoevents.operators.clean import spread
    files = spread(boundaries).select("file_name", "fetched_at", F.parse_json("body").alias("doc"))
    slots = boundaries.sparkSession.sparkContext.defaultParallelism
    feats = files.select(
        "file_name", "fetched_at",
        F.posexplode(F.try_variant_get("doc", "$.features", "array<variant>")).alias("position", "f")
    ).repartition(slots)
    gtype = F.try_variant_get("f", "$.geometry.type", "string")
    poly = F.try_variant_get("f", "$.geometry.coordinates", "array<array<array<double>>>")
    multi = F.try_variant_get("f", "$.geometry.coordinates", "array<array<array<array<double>>>>")
    coords = (F.when(gtype == "Polygon", F.when(poly.isNotNull(), F.array(poly)))
              .when(gtype == "MultiPolygon", multi))
    return feats.select(
        "file_name", "fetched_at", F.col("position").cast("bigint").alias("position"),
        F.try_variant_get("f", "$.properties", "variant").alias("props"),
        F.try_variant_get("f", "$.geometry", "variant").alias("geometry"),
        gtype.alias("geometry_type"), coords.alias("coords"))


def _prop(props: Column, key: str) -> Column:
    return F.try_variant_get(props, f"$['{key}']", "variant")


def truthy_text(value: Column) -> Column:
    """Text of a property value when it is truthy, else null.

    Falsy values are null, empty text, zero, false and empty arrays or
    objects; numbers become text without added decimals.
    """
    t = F.schema_of_variant(value)
    s = F.try_variant_get(value, "$", "string")
    num = F.try_variant_get(value, "$", "double")
    falsy = ((t == "VOID")
             | ((t == "STRING") & (s == ""))
             | ((t == "BOOLEAN") & (s == "false"))
             | (t.rlike(_NUMERIC) & (num == 0))
             | (t.startswith("ARRAY") & (F.to_json(value) == "[]"))
             | (t.startswith("OBJECT") & (F.to_json(value) == "{}")))
    text = F.coalesce(s, F.to_json(value))
    return F.when(value.isNotNull() & ~falsy, text)


def first_truthy(props: Column, keys: tuple[str, ...]) -> Column:
    return F.coalesce(*[truthy_text(_prop(props, k)) for k in keys])


def _points(coords: Column) -> Column:
    """Nested ordinate arrays to (x, y) structs; extra ordinates are dropped."""
    return F.transform(coords, lambda part: F.transform(part, lambda ring: F.transform(
        ring, lambda p: F.struct(F.get(p, 0).alias("x"), F.get(p, 1).alias("y")))))


def load_area_boundaries(boundaries: DataFrame) -> DataFrame:
    """Ordered area table of every Polygon or MultiPolygon feature.

    ``ordinal`` is the feature's position in its file, skipped features
    counted.  Columns: file_name, ordinal, borough_code, borough_name, geom,
    plus parent, fetched_at and the raw ordinate arrays for catalogues.
    """
    f = features(boundaries).where(F.col("coords").isNotNull())
    name = first_truthy(F.col("props"), NAME_KEYS)
    code = F.coalesce(first_truthy(F.col("props"), CODE_KEYS), name)
    return f.select(
        "file_name", F.col("position").alias("ordinal"),
        code.alias("borough_code"), name.alias("borough_name"),
        _points(F.col("coords")).cast(GEOM_TYPE).alias("geom"),
        F.try_variant_get(_prop(F.col("props"), "borough"), "$", "string").alias("parent"),
        "fetched_at", F.col("coords").alias("coords"))


def area_columns(areas: DataFrame) -> DataFrame:
    """The public columns of the area table."""
    return areas.select("file_name", "ordinal", "borough_code", "borough_name", "geom")


def check_polygons(areas: DataFrame, boundaries: DataFrame) -> None:
    """Raise when some boundary file holds no Polygon or MultiPolygon feature.

    Runs one small aggregation over the (fixed-size) boundary table.
    """
    counts = areas.groupBy("file_name").count()
    empty = (boundaries.select("file_name").join(counts, "file_name", "left_anti")
             .select("file_name").collect())
    if empty:
        names = sorted(r.file_name for r in empty)
        raise ValueError(f"no Polygon or MultiPolygon feature in boundary file(s) {names}")


def geometry_profile(boundaries: DataFrame) -> DataFrame:
    """Per-feature validation: type, part and ring counts, unclosed rings, ordinates."""
    f = features(boundaries)
    gtype = F.col("geometry_type")
    c = F.col("coords")
    rings = F.flatten(c)
    positions = F.flatten(rings)
    generic = F.try_variant_get("geometry", "$.coordinates", "variant")
    # positions of non-polygon geometries: a Point is one position
    other_pos = F.coalesce(
        F.when(gtype == "Point", F.array(F.try_variant_get(generic, "$", "array<double>"))),
        F.try_variant_get(generic, "$", "array<array<double>>"),
        F.flatten(F.try_variant_get(generic, "$", "array<array<array<double>>>")))
    all_pos = F.when(c.isNotNull(), positions).otherwise(other_pos)
    unclosed = F.size(F.filter(rings, lambda r: F.get(r, 0) != F.get(r, F.size(r) - 1)))
    status = (F.when(gtype.isin("Polygon", "MultiPolygon"), F.lit("ok"))
              .when(F.col("geometry").isNull() | gtype.isNull(), F.lit("no_geometry"))
              .otherwise(F.lit("unsupported_type")))
    return f.select(
        "file_name", "position",
        gtype.alias("geometry_type"),
        F.coalesce(F.size(c), F.lit(0)).cast("int").alias("parts"),
        F.coalesce(F.size(rings), F.lit(0)).cast("int").alias("rings"),
        F.coalesce(unclosed, F.lit(0)).cast("int").alias("unclosed_rings"),
        F.coalesce(F.array_max(F.transform(all_pos, lambda p: F.size(p))), F.lit(0))
        .cast("int").alias("max_ordinates"),
        status.alias("status"))


def area_catalog(areas: DataFrame, parent_files: tuple[str, ...] = ("ref/neighbourhoods.geojson",)
                 ) -> DataFrame:
    """Every area with id, name, parent, source and size counts."""
    c = F.col("coords")
    parent = F.when(F.col("file_name").isin(*parent_files), F.col("parent"))
    return areas.select(
        F.col("file_name").alias("source"), "ordinal",
        F.col("borough_code").alias("area_id"), F.col("borough_name").alias("name"),
        parent.alias("parent"),
        F.size(c).cast("int").alias("parts"),
        F.aggregate(c, F.lit(0), lambda acc, part: acc + F.size(part) - 1).cast("int").alias("holes"),
        F.size(F.flatten(F.flatten(c))).cast("bigint").alias("vertices"),
        "fetched_at")
