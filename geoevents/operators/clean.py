"""Raw-to-curated cleaning for crime and collision reports.

One cleaner is driven by a frozen :class:`DatasetSpec`; crime and accidents
are two presets.  The plan is a single projection and filter over the raw
scan followed by one aggregation on the deduplication key, so Spark runs it
as one map stage (with partial aggregation) and one shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoevents.functions.names import normalize_columns, require_columns
from geoevents.functions.parsing import in_box, parse_event_date, parse_number

# City bounding box: (min_lat, max_lat, min_lon, max_lon), inclusive.
DEFAULT_BOX = (45.0, 46.1, -74.2, -73.2)
# County filter for collisions: Montréal (66), with the é as U+00E9 only and
# ASCII white space (Java's \s) before the parenthesis; unanchored and
# case-sensitive.
COUNTY_PATTERN = r"Montr[eé]al\s*\(66"


@dataclass(frozen=True)
class DatasetSpec:
    """How one landed dataset becomes a curated table."""
    name: str
    required: tuple[str, ...]
    date_col: str
    lat_col: str
    lon_col: str
    key: tuple[str, ...]
    # non-key columns kept; each takes its smallest value over duplicates
    rest: tuple[str, ...]
    output: tuple[str, ...]
    trim_strings: bool = False
    # optional (column, Java regex) a kept row must contain a match of
    must_match: tuple[str, str] | None = None
    text_columns: tuple[str, ...] = field(default=())


CRIME = DatasetSpec(
    name="crime",
    required=("categorie", "date", "quart", "pdq", "longitude", "latitude"),
    date_col="date", lat_col="latitude", lon_col="longitude",
    key=("event_date", "pdq", "lat", "lon", "categorie"),
    rest=("quart",),
    output=("categorie", "quart", "pdq", "event_date", "lat", "lon", "year", "month"),
    trim_strings=True,
    text_columns=("categorie", "quart", "pdq"),
)

ACCIDENTS = DatasetSpec(
    name="accidents",
    required=("gravite", "cd_muncp", "loc_long", "loc_lat", "dt_accdn", "mrc"),
    date_col="dt_accdn", lat_col="loc_lat", lon_col="loc_long",
    key=("event_date", "cd_muncp", "lat", "lon", "gravite"),
    rest=("mrc",),
    output=("gravite", "cd_muncp", "event_date", "lat", "lon", "mrc", "year", "month"),
    must_match=("mrc", COUNTY_PATTERN),
    text_columns=("gravite", "cd_muncp", "mrc"),
)


def curated_schema(spec: DatasetSpec) -> T.StructType:
    """Schema of the curated table, used to read it back without inference."""
    types = {"event_date": T.DateType(), "lat": T.DoubleType(), "lon": T.DoubleType()}
    return T.StructType([T.StructField(c, types.get(c, T.StringType()), True) for c in spec.output])


def parse_rows(raw: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Normalise names, check the required columns and add typed fields.

    Adds ``event_date``, ``lat`` and ``lon`` and (for trimmed datasets)
    replaces the text columns by their trimmed values; other columns pass
    through so rejected rows can still be shown raw.  The fields are parsed
    once for each row: as plain columns, every rule that names one would
    parse its text again.
    """
    df = normalize_columns(raw)
    require_columns(df, list(spec.required), spec.name)
    cols: dict[str, Column] = {}
    for c in spec.text_columns:
        v = F.col(c).cast("string")
        cols[c] = F.trim(v) if spec.trim_strings else v
    cols["event_date"] = parse_event_date(F.col(spec.date_col).cast("string"))
    cols["lat"] = parse_number(F.col(spec.lat_col).cast("string"))
    cols["lon"] = parse_number(F.col(spec.lon_col).cast("string"))
    others = [F.col(c) for c in df.columns if c not in cols]
    return df.select(*others, F.inline(F.array(F.struct(*[v.alias(c) for c, v in cols.items()]))))


def rejection_reason(spec: DatasetSpec, box=DEFAULT_BOX) -> Column:
    """The first cleaning rule a parsed row fails, or null when it is kept."""
    reason = (F.when(F.col("event_date").isNull(), F.lit("bad_date"))
              .when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit("bad_coordinates"))
              .when(~in_box(F.col("lat"), F.col("lon"), box), F.lit("outside_box")))
    if spec.must_match:
        c, pattern = spec.must_match
        reason = reason.when(~F.coalesce(F.col(c).rlike(pattern), F.lit(False)),
                             F.lit("other_jurisdiction"))
    return reason


def kept_rows(parsed: DataFrame, spec: DatasetSpec, box=DEFAULT_BOX) -> DataFrame:
    """Parsed rows that pass every row rule."""
    return parsed.where(rejection_reason(spec, box).isNull())


def dedup(rows: DataFrame, spec: DatasetSpec) -> DataFrame:
    """One row per key, each other column its smallest non-null value.

    ``groupBy`` compares nulls as equal and doubles exactly.  The smallest
    value is repeatable and independent of partitioning and arrival order,
    which also makes the merge of overlapping snapshots idempotent.
    """
    aggs = [F.min(c).alias(c) for c in spec.rest]
    return rows.groupBy(*spec.key).agg(*aggs)


def with_year_month(df: DataFrame) -> DataFrame:
    """Add text partition columns ``year`` (yyyy) and ``month`` (MM)."""
    return df.withColumns({"year": F.date_format("event_date", "yyyy"),
                           "month": F.date_format("event_date", "MM")})


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan of few, large splits over all task slots before heavy parsing.

    A landed table of many files already has many splits and is left
    alone; only when the scan has fewer splits than the cluster has slots
    are rows redistributed round-robin.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() < slots else df


def clean(raw: DataFrame, spec: DatasetSpec, box=DEFAULT_BOX) -> DataFrame:
    """Raw landed rows to curated rows: typed, filtered, deduplicated."""
    parsed = parse_rows(spread(raw), spec)
    rows = kept_rows(parsed, spec, box).select(*spec.key, *spec.rest)
    return with_year_month(dedup(rows, spec)).select(*spec.output)


def quarantine(raw: DataFrame, spec: DatasetSpec, raw_columns: list[str],
               box=DEFAULT_BOX) -> DataFrame:
    """Raw rows that cleaning drops, unchanged, each with the first rule it fails.

    Rows merged by deduplication are not rejections and do not appear.
    """
    held = [f"__raw_{i}" for i in range(len(raw_columns))]
    aliased = raw.select(*[F.col(c).alias(h) for c, h in zip(raw_columns, held)], *raw.columns)
    parsed = parse_rows(aliased, spec)
    out = parsed.withColumn("reason", rejection_reason(spec, box)).where(F.col("reason").isNotNull())
    return out.select(*[F.col(h).alias(c) for c, h in zip(raw_columns, held)], "reason")
