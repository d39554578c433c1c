"""The served GeoJSON map layer: borough geometry with its latest score."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def geojson_features(areas: DataFrame, latest: DataFrame) -> DataFrame:
    """One GeoJSON Feature text per scored area (lowest ordinal per code)."""
    w = Window.partitionBy("borough_code").orderBy("ordinal")
    first = (areas.where(F.col("borough_code").isNotNull())
             .withColumn("__rn", F.row_number().over(w)).where("__rn = 1"))
    j = first.join(latest, first["borough_code"] == latest["area_id"])
    coords = F.transform("geom", lambda part: F.transform(part, lambda ring: F.transform(
        ring, lambda p: F.array(p["x"], p["y"]))))
    feature = F.to_json(F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("MultiPolygon").alias("type"), coords.alias("coordinates")).alias("geometry"),
        F.struct(F.col("area_id").alias("areaId"), F.col("borough_name").alias("name"),
                 "period", F.col("safety_score").alias("safetyScore"), "color").alias("properties")))
    return j.select("area_id", F.col("borough_name").alias("name"), "period", "safety_score",
                    "color", feature.alias("feature"))


def write_feature_collection(features: DataFrame, path: str) -> None:
    """Write all features as one FeatureCollection file.

    The layer has one feature per area of a boundary file, so it is bounded
    by that file; it is assembled in a single task because it is one file.
    """
    doc = features.agg(F.concat(
        F.lit('{"type":"FeatureCollection","features":['),
        F.concat_ws(",", F.array_sort(F.collect_list(F.struct("area_id", "feature")))
                    .getField("feature")),
        F.lit("]}")).alias("value"))
    doc.coalesce(1).write.mode("overwrite").text(path)
