"""Raw landed files: CSV, NDJSON, whole-file JSON and GeoJSON features.

Readers take explicit schemas so raw values stay text exactly as landed
('013' stays '013') and no inference pass runs.  Single large files of CSV,
NDJSON and GeoJSON are split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoevents.session import fresh_dir
from geoevents.sources.splits import csv_records, json_elements

# Timestamps in landed files: ISO-8601 with microseconds and a zone offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def raw_schema(columns: list[str], typed: dict[str, T.DataType] | None = None) -> T.StructType:
    """All-text schema for landed columns, with a few typed exceptions."""
    typed = typed or {}
    return T.StructType([T.StructField(c, typed.get(c, T.StringType()), True) for c in columns])


def scan_csv(spark: SparkSession, path: str | list[str], schema: T.StructType, sep: str = ",") -> DataFrame:
    """CSV with a header, quoted embedded newlines and doubled quotes; a large file is read by many tasks.

    An empty unquoted field reads as null and a quoted empty field as ''.
    """
    return csv_rows(spark, path, schema, sep).drop("path")


def csv_rows(spark: SparkSession, path: str | list[str], schema: T.StructType, sep: str = ",") -> DataFrame:
    """Rows of CSV files, after the ``path`` of their file; a record that does not fit the schema is an error.

    The null marker is a control character no landed value holds, so only
    an empty unquoted field (which the parser reports as the marker) reads
    as null while a quoted empty field stays ''.  White space is kept.
    """
    options = {"multiLine": "true", "quote": '"', "escape": '"', "sep": sep, "nullValue": "\u0000",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "timestampFormat": TIMESTAMP_FORMAT, "mode": "FAILFAST"}
    row = F.from_csv("value", schema.toDDL(), options)
    return csv_records(spark, path).where("at > 0").select("path", row.alias("row")).select("path", "row.*")


def scan_ndjson(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """One JSON object per line; splittable."""
    return (spark.read.schema(schema).option("timestampFormat", TIMESTAMP_FORMAT)
            .option("mode", "FAILFAST").json(path))


def scan_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Whole-file JSON: one object or a top-level array per file."""
    r = (spark.read.option("multiLine", True).option("primitivesAsString", True)
         .option("recursiveFileLookup", True))
    return (r.schema(schema) if schema else r).json(path)


def scan_geojson_properties(spark: SparkSession, path: str, columns: list[str], member: str = "features") -> DataFrame:
    """One row per feature of GeoJSON FeatureCollections, with the given properties as text.

    A property that a feature lacks is null.  Geometries are skipped while
    reading, so positions must be properties to be used.  A file without the
    array ``member`` is an error.
    """
    feature = T.StructType([T.StructField("properties", raw_schema(columns))])
    # Stored a feature to a line, as only the file reader keeps numbers as they are written.
    lines = fresh_dir(spark, "features")
    (json_elements(spark, path, member)
     .select(F.concat(F.lit('{"f":'), F.translate("value", "\r\n", "  "), F.lit("}"))).write.text(lines))
    features = scan_ndjson(spark, lines, T.StructType([T.StructField("f", feature)]))
    return features.select([F.col("f.properties")[c].alias(c) for c in columns])


def scan_raw_snapshots(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Every landed snapshot under ``root``, each file read by its own suffix.

    ``.ndjson`` and ``.json`` files are line-delimited JSON, everything
    else CSV; suffixes may be in any case.  ``source_file`` is the file path
    relative to ``root``.  A line that cannot be read is an error.
    """
    root = root.rstrip("/")
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
             .select("path").collect())
    lines = [r.path for r in found if r.path.lower().endswith((".ndjson", ".json"))]
    tables = [r.path for r in found if r.path not in set(lines)]
    marker = root.split("://")[-1] + "/"
    out = spark.createDataFrame([], T.StructType(schema.fields + [T.StructField("source_file", T.StringType())]))
    # Paths of line-delimited files come percent-encoded; a plus sign in them is itself.
    decoded = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    found = []
    if lines:
        found.append(scan_ndjson(spark, lines, schema).withColumn("path", decoded))
    if tables:
        found.append(csv_rows(spark, tables, schema))
    for rows in found:
        out = out.unionByName(rows.withColumn("source_file", F.substring_index("path", marker, -1)).drop("path"))
    return out
