"""Jobs over a folder of landed tables, one function per served dataset.

Every job takes a SparkSession and the folder holding the landed tables
(``crime_reports``, ``accident_reports``, ``boundary_files``,
``portal_resources``, ``portal_replies`` as Parquet) and returns a
DataFrame.  Jobs that produce a table write it into the lake and return it
as read back.
"""

from __future__ import annotations

import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoevents.operators import clean as C
from geoevents.operators import scores as SC
from geoevents.operators import spatial as S
from geoevents.plans.lake import BOROUGHS_NEXT, NEIGHBOURHOODS, Lake
from geoevents.sources import boundaries as B

_LAKES: dict[tuple[int, str], Lake] = {}
_LAKES_LOCK = threading.Lock()


def lake(spark: SparkSession, tables_dir: str) -> Lake:
    """The lake of a landed folder, shared by the jobs of one session."""
    key = (id(spark), tables_dir.rstrip("/"))
    with _LAKES_LOCK:
        if key not in _LAKES:
            _LAKES[key] = Lake(spark, tables_dir)
        return _LAKES[key]


# cleaning -------------------------------------------------------------------

def clean_crime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed crime reports to the curated crime table (rewritten on every run)."""
    lk = lake(spark, tables_dir)
    lk.build_curated("crime")
    return lk.curated("crime")


def clean_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed collision reports to the curated accidents table (rewritten on every run)."""
    lk = lake(spark, tables_dir)
    lk.build_curated("accidents")
    return lk.curated("accidents")


# areas ----------------------------------------------------------------------

def load_area_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered area table of every boundary file."""
    return B.area_columns(lake(spark, tables_dir).all_areas())


def tag_crime_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated crime with first containing borough and grid cell (rewritten)."""
    lk = lake(spark, tables_dir)
    lk.build_tagged("crime")
    return lk.tagged("crime")


def tag_accident_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated collisions with first containing borough and grid cell (rewritten)."""
    lk = lake(spark, tables_dir)
    lk.build_tagged("accidents")
    return lk.tagged("accidents")


def area_month_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crimes and collisions per borough and month, zero-filled."""
    return lake(spark, tables_dir).counts()


# scores ---------------------------------------------------------------------

def score_areas_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run one scoring job: score, record the run, upsert and export; return its rows."""
    from geoevents.plans.scoring import run_scoring
    return run_scoring(lake(spark, tables_dir)).rows


def _scores(spark, tables_dir) -> DataFrame:
    from geoevents.plans.scoring import served_scores
    return served_scores(lake(spark, tables_dir))


def latest_score_per_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each borough's most recent monthly score, as the served list of areas shows it."""
    return SC.latest_per_area(_scores(spark, tables_dir))


def area_score_history(spark: SparkSession, tables_dir: str, area_id: str = "1",
                       first: str = "2019-01", last: str = "2020-12") -> DataFrame:
    """One borough's scores between two months, in month order, as one served object."""
    return SC.history(_scores(spark, tables_dir), area_id, first, last)


def upsert_area_scores(spark: SparkSession, tables_dir: str,
                       cutoff: str = "2024-01-01", from_period: str = "2023-01") -> DataFrame:
    """Merge a rescoring of recent months into an older served score table, keyed by area and month."""
    from geoevents.plans.scoring import upsert_scores_job
    return upsert_scores_job(lake(spark, tables_dir), cutoff, from_period)


def score_run_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lineage record of the scoring run whose rows the served table holds."""
    from geoevents.plans.scoring import run_table
    return run_table(lake(spark, tables_dir))


def export_served_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served scores written as JSON lines per month for maps and dashboards, read back."""
    from geoevents.plans.scoring import export_json, read_export
    lk = lake(spark, tables_dir)
    path = export_json(lk, _scores(spark, tables_dir))
    return read_export(spark, path)


def score_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each borough's monthly score, with the days between which it held."""
    from geoevents.plans.revisions import score_history
    return score_history(lake(spark, tables_dir))


def area_score_colour_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which a borough's safety colour changed from its previous month, for alerts."""
    return SC.colour_changes(_scores(spark, tables_dir))


def rescore_period_backfill(spark: SparkSession, tables_dir: str, first: str = "2020-01",
                            last: str = "2020-12", before: str = "2022-01-01") -> DataFrame:
    """Recompute one range of months after late data or a boundary change, keeping other months."""
    from geoevents.plans.scoring import backfill_job
    return backfill_job(lake(spark, tables_dir), first, last, before)


def area_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each borough's yearly crimes against the year before."""
    return SC.year_over_year(area_month_counts(spark, tables_dir))


def area_rolling_12_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crimes and collisions over the twelve months ending at each month, smoothing seasons."""
    return SC.rolling_12_month(area_month_counts(spark, tables_dir))


def area_monthly_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boroughs ranked within each month by combined crime and collision load."""
    return SC.monthly_rank(area_month_counts(spark, tables_dir))


# area tables ----------------------------------------------------------------

def area_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every area of every boundary file with id, name, parent, source and size, for lookups."""
    return B.area_catalog(lake(spark, tables_dir).all_areas())


def area_geometry_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation of every boundary feature: type, rings, unclosed rings, ordinates, loader status."""
    return B.geometry_profile(lake(spark, tables_dir).raw("boundary_files"))


def point_area_all_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every borough containing each curated crime, exposing overlaps that first-match tagging hides."""
    lk = lake(spark, tables_dir)
    pts = lk.curated("crime").select("event_date", "pdq", "lat", "lon", "categorie")
    return S.all_matches(pts, lk.index()).select(
        "event_date", "pdq", "lat", "lon", "categorie", "ordinal", "borough_code",
        "borough_name", "match_rank")


def neighbourhood_month_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crimes per neighbourhood and month, counting a point in every neighbourhood holding it."""
    from geoevents.operators import analytics as A
    lk = lake(spark, tables_dir)
    pts = lk.curated("crime").select("event_date", "lat", "lon")
    return A.neighbourhood_month_counts(S.all_matches(pts, lk.index(NEIGHBOURHOODS)))


def boundary_change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated events whose borough differs between the current and the next boundary release."""
    from geoevents.operators import analytics as A
    lk = lake(spark, tables_dir)
    new = lk.index(BOROUGHS_NEXT)
    return (A.code_changes(lk.tagged("crime"), new, "crime")
            .unionByName(A.code_changes(lk.tagged("accidents"), new, "accidents")))


def apply_boundary_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next boundary release applied to the lake: events and scores per borough and month before and after."""
    from geoevents.plans.releases import apply_release
    return apply_release(lake(spark, tables_dir), BOROUGHS_NEXT)[1]


def area_event_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crimes per square degree of each borough, to compare areas of different size."""
    from geoevents.operators import analytics as A
    lk = lake(spark, tables_dir)
    return A.area_density(lk.areas(), lk.tagged("crime"))


# reports over tagged tables ---------------------------------------------------

def grid_cell_month_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crimes and collisions per 0.0025-degree grid cell and month, the hotspot map layer."""
    from geoevents.operators import analytics as A
    lk = lake(spark, tables_dir)
    return A.grid_cell_month_counts(lk.tagged("crime"), lk.tagged("accidents"))


def top_hotspot_cells_per_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each borough's five grid cells with the most crimes, for patrol targeting."""
    from geoevents.operators import analytics as A
    return A.top_cells_per_area(lake(spark, tables_dir).tagged("crime"))


def area_category_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each borough's crimes by offence category with the category's share."""
    from geoevents.operators import analytics as A
    return A.area_category_mix(lake(spark, tables_dir).tagged("crime"))


def accident_severity_by_area_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collisions per borough, year and severity, for yearly road-safety reporting."""
    from geoevents.operators import analytics as A
    return A.severity_by_area_year(lake(spark, tables_dir).tagged("accidents"))


def district_shift_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each police district's crimes by shift with the shift's share."""
    from geoevents.operators import analytics as A
    return A.district_shift_profile(lake(spark, tables_dir).curated("crime"))


def district_area_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crimes per (police district, borough) and the borough holding most of a district's crimes."""
    from geoevents.operators import analytics as A
    return A.district_area_crosswalk(lake(spark, tables_dir).tagged("crime"))


def unlocated_crime_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crimes per borough and month, with those of hidden or wrong position shared out by police district."""
    from geoevents.operators import analytics as A
    lk, spec = lake(spark, tables_dir), C.CRIME
    hidden = C.parse_rows(current_crime_records(spark, tables_dir), spec).where(
        C.rejection_reason(spec, lk.box).isin("bad_coordinates", "outside_box"))
    # An earlier version of the record may hold a usable position.
    usable = C.kept_rows(C.parse_rows(C.spread(lk.raw("crime_reports")), spec), spec, lk.box).select("_id")
    return A.allocate_unlocated(lk.tagged("crime"), hidden.join(usable, "_id", "left_anti"))


def unassigned_events_by_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events outside every borough per grid cell, to find gaps in the boundary file."""
    from geoevents.operators import analytics as A
    lk = lake(spark, tables_dir)
    return A.unassigned_by_cell(lk.tagged("crime"), lk.tagged("accidents"))


def grid_pyramid_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crime counts on three nested grid sizes with per-size totals, for map zoom levels."""
    from geoevents.operators import analytics as A
    return A.grid_pyramid(lake(spark, tables_dir).tagged("crime"))


def crime_surge_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's strongest local crime surge: where, how wide and for how many months."""
    from geoevents.operators.surges import surge_scan
    return surge_scan(lake(spark, tables_dir).tagged("crime"))


def severe_collision_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty grid cells with the most serious or fatal collisions, for road-safety works."""
    from geoevents.operators import analytics as A
    return A.severe_cells(lake(spark, tables_dir).tagged("accidents"))


def conform_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tagged crimes and collisions conformed into one served event table with stable ids."""
    from geoevents.operators import analytics as A
    lk = lake(spark, tables_dir)
    return A.conform_events(lk.tagged("crime"), lk.tagged("accidents"))


# landed-record views ----------------------------------------------------------

def current_crime_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every crime record: its latest landed version and version count.

    Snapshots landed since the last call are merged into the stored table.
    """
    from geoevents.plans.records import merged_records
    return merged_records(lake(spark, tables_dir), "crime_reports", "_id")


def crime_record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each crime record with the time span in which the lake held it."""
    from geoevents.plans.records import merged_history
    return merged_history(lake(spark, tables_dir))


def current_accident_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every collision: its latest landed version and version count."""
    from geoevents.plans.records import merged_records
    return merged_records(lake(spark, tables_dir), "accident_reports", "NO_SEQ_COLL")


def snapshot_delta_crime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each landed crime snapshot changes: new, re-sent unchanged and changed records."""
    from geoevents.operators import records as R
    return R.snapshot_delta(lake(spark, tables_dir).raw("crime_reports"), "_id", R.CRIME_CONTENT)


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late records land after the event, per dataset and event month, to size reprocessing."""
    from geoevents.operators import records as R
    lk = lake(spark, tables_dir)
    return (R.late_arrival_profile(R.first_landings(lk.raw("crime_reports"), "_id", "DATE"), "crime")
            .unionByName(R.late_arrival_profile(
                R.first_landings(lk.raw("accident_reports"), "NO_SEQ_COLL", "DT_ACCDN"),
                "accidents")))


def coordinate_quality_by_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinate quality classes of every landed row per dataset and snapshot."""
    from geoevents.operators import records as R
    lk = lake(spark, tables_dir)
    return (R.coordinate_quality(lk.raw("crime_reports"), "LATITUDE", "LONGITUDE", "crime")
            .unionByName(R.coordinate_quality(lk.raw("accident_reports"), "LOC_LAT", "LOC_LONG",
                                              "accidents")))


def jurisdiction_label_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every county label in collision reports with its row count and whether cleaning keeps it."""
    from geoevents.operators import records as R
    return R.jurisdiction_labels(lake(spark, tables_dir).raw("accident_reports"))


def victim_count_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collision snapshot, whether total victims equal killed plus hurt."""
    from geoevents.operators import records as R
    return R.victim_consistency(lake(spark, tables_dir).raw("accident_reports"))


def dedup_collision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dedup keys of curated crime that merged rows with different shifts."""
    from geoevents.operators import records as R
    parsed = C.parse_rows(lake(spark, tables_dir).raw("crime_reports"), C.CRIME)
    return R.dedup_collisions(C.kept_rows(parsed, C.CRIME), list(C.CRIME.key), "quart")


def quarantine_rejected_crime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw crime rows that cleaning rejects, each with the first rule it fails (written beside the table)."""
    from geoevents.plans.quarantine import quarantine_job
    return quarantine_job(lake(spark, tables_dir), "crime")


def quarantine_rejected_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw collision rows that cleaning rejects, each with the first rule it fails."""
    from geoevents.plans.quarantine import quarantine_job
    return quarantine_job(lake(spark, tables_dir), "accidents")


def street_collision_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty streets with the most collisions in the county, with their injury collisions."""
    from geoevents.operators import analytics as A
    return A.street_ranking(current_accident_records(spark, tables_dir))


def hour_weekday_collision_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collisions and injuries by weekday and hour, for enforcement and signal timing."""
    from geoevents.operators import analytics as A
    return A.hour_weekday_profile(current_accident_records(spark, tables_dir))


# portal -----------------------------------------------------------------------

def portal_repair_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record ranges that each portal pull never received, for a repair pull to fetch."""
    from geoevents.sources import portal as P
    return P.missing_ranges(_replies(spark, tables_dir))


def _replies(spark, tables_dir):
    return lake(spark, tables_dir).raw("portal_replies")


def ingest_portal_pull(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every recorded portal pull as raw NDJSON snapshots; one row per pull and record."""
    from geoevents.plans.ingest import land_pulls
    return land_pulls(lake(spark, tables_dir))


def curate_landed_files(spark: SparkSession, tables_dir: str, filters: Sequence[str] = (), **settings) -> DataFrame:
    """Land pulls and downloads as files, clean and tag them all, and return one event table.

    ``filters`` are texts FIELD=VALUE for paged pulls; ``settings`` are the
    lake's ``box``, ``boundary_file`` and ``cell``.
    """
    from geoevents.plans.landed import LandedLake, curated_events
    return curated_events(LandedLake(lake(spark, tables_dir), filters, **settings))


def resolve_fallback_downloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each portal resource, paging or file download, and the landed file name."""
    from geoevents.sources import portal as P
    lk = lake(spark, tables_dir)
    return P.resolve_downloads(lk.raw("portal_resources"), lk.raw("portal_replies"))


def fetch_resource_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files landed per month for resources that cannot be paged, and the resources that failed."""
    from geoevents.plans.pulls import land_recorded_files
    return land_recorded_files(lake(spark, tables_dir))


def portal_pull_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per portal pull: requests, failures, repeated and short pages, skipped rows, completion."""
    from geoevents.sources import portal as P
    return P.pull_audit(_replies(spark, tables_dir))


def scan_reply_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope of every recorded portal reply, marking bodies that are not one JSON object."""
    from geoevents.sources import portal as P
    return P.reply_documents(_replies(spark, tables_dir))


def portal_filtered_pull_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether filtered pulls returned only records matching their filters."""
    from geoevents.sources import portal as P
    return P.filtered_pull_check(_replies(spark, tables_dir))


def normalize_field_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw record field names with their normalised names and collisions after normalisation."""
    from geoevents.sources import portal as P
    return P.field_names(_replies(spark, tables_dir))


def resume_portal_pull(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each stopped portal pull should resume and how many records it already landed."""
    from geoevents.sources import portal as P
    return P.resume_points(_replies(spark, tables_dir))


# curated table maintenance ----------------------------------------------------

def read_curated_month_range(spark: SparkSession, tables_dir: str, first: str = "2019-03",
                             last: str = "2020-06") -> DataFrame:
    """The curated crime table read back for an inclusive month range, reading only those folders."""
    return lake(spark, tables_dir).curated("crime", first, last)


def curated_partition_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated crime table rewritten into few files per month as a new version."""
    from geoevents.plans.compaction import compact_curated
    return compact_curated(lake(spark, tables_dir), "crime")


# proximity, clusters and the map layer ------------------------------------------

def nearest_area_for_unassigned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For crimes in no borough, the nearest borough boundary and its distance.

    Only rows the tagged zone left without a borough code can be outside
    every borough; containment is re-checked for those alone, since an area
    without a code also leaves the code null.
    """
    from geoevents.operators import proximity as X
    lk = lake(spark, tables_dir)
    key = ["event_date", "pdq", "lat", "lon", "categorie"]
    candidates = lk.tagged("crime").where(F.col("borough_code").isNull()).select(*key)
    pts = S.with_containing(candidates, lk.index(), out="__o")
    outside = pts.where(F.size("__o") == 0).drop("__o")
    near = X.nearest_edges(outside, lk.areas())
    idx = lk.index()
    dim = idx.areas.select(F.col("ordinal").alias("nearest_ordinal"),
                           F.col("borough_code").alias("nearest_code"))
    if idx.area_count <= S.DIMENSION_BROADCAST_MAX:
        dim = F.broadcast(dim)
    return near.join(dim, "nearest_ordinal", "left").select(
        *key, "nearest_ordinal", "nearest_code", "distance_deg")


def near_repeat_crime_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-offence crime pairs close in space and time, per category and year."""
    from geoevents.operators import proximity as X
    return X.near_repeat_pairs(lake(spark, tables_dir).curated("crime"))


def hotspot_cell_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot grid cells grouped into connected hotspot regions."""
    from geoevents.operators import proximity as X
    cells = (lake(spark, tables_dir).tagged("crime")
             .groupBy("bin_id", "bin_x", "bin_y").agg(F.count(F.lit(1)).alias("crimes")))
    return X.hotspot_clusters(cells)


def area_adjacency_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of boroughs whose boundaries cross, touch or overlap, with the touching edge count."""
    from geoevents.operators import proximity as X
    lk = lake(spark, tables_dir)
    return X.adjacency(lk.areas(), index=lk.index())


def served_area_geojson_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Borough geometry with latest score and colour as GeoJSON features; writes the layer file."""
    from geoevents.operators import served as V
    lk = lake(spark, tables_dir)
    feats = V.geojson_features(lk.areas(), SC.latest_per_area(_scores(spark, tables_dir)))
    V.write_feature_collection(feats, lk.served_path("geojson/area_scores"))
    return feats


# estimates, samples and models ------------------------------------------------------

def approx_distinct_records_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct records landed per dataset and landing month."""
    from geoevents.operators import estimates as E
    lk = lake(spark, tables_dir)
    return (E.approx_distinct_per_month(lk.raw("crime_reports"), "_id", "crime")
            .unionByName(E.approx_distinct_per_month(lk.raw("accident_reports"), "NO_SEQ_COLL",
                                                     "accidents")))


def approx_landing_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile landing delay per dataset."""
    from geoevents.operators import estimates as E
    from geoevents.operators import records as R
    lk = lake(spark, tables_dir)
    return (E.lag_quantiles(R.first_landings(lk.raw("crime_reports"), "_id", "DATE"), "crime")
            .unionByName(E.lag_quantiles(
                R.first_landings(lk.raw("accident_reports"), "NO_SEQ_COLL", "DT_ACCDN"),
                "accidents")))


def approx_top_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty grid cells with the most crimes."""
    from geoevents.operators import estimates as E
    return E.top_cells(lake(spark, tables_dir).tagged("crime"))


def stratified_event_sample(spark: SparkSession, tables_dir: str, rate: float = 0.1,
                            seed: int = 42) -> DataFrame:
    """Reproducible tenth of tagged crimes per borough and month, for review and quick dashboards."""
    from geoevents.operators import estimates as E
    t = lake(spark, tables_dir).tagged("crime").withColumn(
        "period", F.date_format("event_date", "yyyy-MM"))
    s = E.stratified_sample(t, ["borough_code", "period"], list(C.CRIME.key), rate, seed)
    return s.select("categorie", "quart", "pdq", "event_date", "lat", "lon", "year", "month",
                    "borough_code", "borough_name", "bin_id")


def kmeans_hotspot_centres(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Twenty k-means hotspot centres over curated crime positions."""
    from geoevents.operators import estimates as E
    return E.kmeans_centres(lake(spark, tables_dir).curated("crime").select("lon", "lat"), k)


def collision_severity_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that a collision injures someone, learned on years to 2022, scored on 2023-2024."""
    from geoevents.operators import estimates as E
    rows = E.collision_features(current_accident_records(spark, tables_dir))
    return E.severity_classifier(rows)


def monthly_count_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next three months of crimes and collisions per borough."""
    from geoevents.operators import estimates as E
    return E.forecast_counts(area_month_counts(spark, tables_dir))
