"""The lake: zones of derived tables built from one folder of landed tables.

Each stage (curated, areas, tagged, scores) is written once as Parquet under
the shared working folder and read back, which cuts lineage and lets later
jobs reuse it instead of recomputing from raw.  Stage folders are keyed by
the landed folder and the Spark application, so a new application always
rebuilds from the landed data.
"""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Callable

from geoevents.functions.schema import flat_schema
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoevents.operators import clean as C
from geoevents.operators import scores as SC
from geoevents.operators import spatial as S
from geoevents.session import fresh_dir, prepare, work_dir
from geoevents.sinks.fs import state_of
from geoevents.sinks.tables import (append_metrics, current_version_path, next_version_path, read_monthly,
                                    write_monthly, write_version)
from geoevents.sources import boundaries as B
from geoevents.sources.tables import read_table, table_path

BOROUGHS = "ref/boroughs.geojson"
BOROUGHS_NEXT = "ref/boroughs-2025.geojson"
NEIGHBOURHOODS = "ref/neighbourhoods.geojson"

SPECS = {"crime": C.CRIME, "accidents": C.ACCIDENTS}
RAW_TABLES = {"crime": "crime_reports", "accidents": "accident_reports"}

TAGGED_EXTRA = "borough_code string, borough_name string, bin_x bigint, bin_y bigint, bin_id string"


def tagged_schema(spec: C.DatasetSpec, grid: bool = True) -> T.StructType:
    extra = flat_schema(TAGGED_EXTRA).fields
    return T.StructType(C.curated_schema(spec).fields + extra[:None if grid else 2])


class Lake:
    """Derived zones of one landed-table folder.

    Each build of a zone is a new version, so readers of the one before keep
    their files.  A zone is built anew once the data that it comes from has
    changed: rows that land in a running session reach every later result.
    Events are kept inside ``box`` (latitudes, then longitudes) and tagged
    with the areas of ``boundary_file`` and grid cells of ``cell`` degrees, or
    none.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, root: str | None = None,
                 box: tuple[float, float, float, float] = C.DEFAULT_BOX, boundary_file: str = BOROUGHS,
                 cell: float | None = S.DEFAULT_CELL):
        prepare(spark)
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")
        if root is None:
            app = spark.sparkContext.applicationId
            tag = hashlib.sha1(f"{self.tables_dir}|{app}".encode()).hexdigest()[:16]
            root = f"{work_dir(spark)}/lake-{tag}"
        self.root = root
        self.box, self.boundary_file, self.cell = box, boundary_file, cell
        self._indexes: dict[tuple[str, float, tuple], S.AreaIndex] = {}
        # what each zone's current version was built from, and its rows
        self._origins: dict[str, tuple] = {}
        self.row_counts: dict[str, int] = {}
        self.scored_from: tuple | None = None
        # stages are built one at a time when jobs run from several threads
        self._lock = threading.RLock()

    # landed tables
    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def landed_state(self, *names: str) -> tuple:
        """Changes once rows land in one of the tables."""
        return tuple(state_of(self.spark, table_path(self.tables_dir, n)) for n in names)

    # zones
    def zone_path(self, zone: str, origin: tuple, build: Callable[[], object]) -> str:
        """Newest version of a zone, built first if there is none from this origin."""
        with self._lock:
            if self._origins.get(zone) != origin:
                build()
                self._origins[zone] = origin
            return current_version_path(self.spark, f"{self.root}/{zone}")

    def _write_monthly(self, zone: str, df: DataFrame) -> int:
        rows = write_monthly(df, next_version_path(self.spark, f"{self.root}/{zone}"))
        self.row_counts[zone] = rows
        return rows

    def _metrics(self, name: str, row: dict, schema: str) -> None:
        append_metrics(self.spark, f"{self.root}/curated/_metrics/{name}", row, schema)

    # curated zone
    def curated_zone(self, dataset: str) -> str:
        return f"curated/{dataset}"

    def build_curated(self, dataset: str) -> int:
        """Clean one landed dataset into the curated zone; returns rows written."""
        zone = self.curated_zone(dataset)
        with self._lock:
            origin = self.landed_state(RAW_TABLES[dataset])
            rows = self._write_monthly(zone, C.clean(self.raw(RAW_TABLES[dataset]), SPECS[dataset], self.box))
            self._origins[zone] = origin
            self._metrics(dataset, {"dataset": dataset, "row_count": rows}, "dataset string, row_count bigint")
        return rows

    def curated_path(self, dataset: str) -> str:
        return self.zone_path(self.curated_zone(dataset), self.landed_state(RAW_TABLES[dataset]),
                              lambda: self.build_curated(dataset))

    def curated(self, dataset: str, first_month=None, last_month=None) -> DataFrame:
        schema = C.curated_schema(SPECS[dataset])
        return read_monthly(self.spark, self.curated_path(dataset), schema, first_month, last_month).select(
            *schema.fieldNames())

    # areas
    def all_areas(self) -> DataFrame:
        """Area table of every boundary file, checked to hold polygons."""
        def build():
            boundaries = self.raw("boundary_files")
            draft = fresh_dir(self.spark, "areas")
            B.load_area_boundaries(boundaries).write.parquet(draft)
            areas = self.spark.read.parquet(draft)
            B.check_polygons(areas, boundaries)
            write_version(areas, f"{self.root}/ref/areas")

        return self.spark.read.parquet(self.zone_path("ref/areas", self.landed_state("boundary_files"), build))

    def areas(self, file_name: str | None = None) -> DataFrame:
        return self.all_areas().where(F.col("file_name") == (file_name or self.boundary_file))

    def index(self, file_name: str | None = None, band: float = S.DEFAULT_BAND) -> S.AreaIndex:
        """Band index of one boundary file, by default the one that events are tagged with."""
        file_name = file_name or self.boundary_file
        key = (file_name, band, self.landed_state("boundary_files"))
        with self._lock:
            if key not in self._indexes:
                areas = self.areas(file_name)
                name = hashlib.sha1(file_name.encode()).hexdigest()[:10]
                bands = self.spark.read.parquet(write_version(
                    S.band_index(S.area_edges(areas), band), f"{self.root}/ref/index/{name}-{band}"))
                entries = bands.agg(F.coalesce(F.sum(F.size("edges")), F.lit(0))).first()[0]
                dim = areas.select("ordinal", "borough_code", "borough_name")
                self._indexes[key] = S.AreaIndex(dim, bands, band, int(entries), dim.count())
            return self._indexes[key]

    # tagged zone
    def tagged_zone(self, dataset: str) -> str:
        return f"curated/{dataset}_areas"

    def located(self, dataset: str) -> DataFrame:
        """Curated events with their area and grid cell."""
        return S.tag_areas(self.curated(dataset), self.index(), self.cell)

    def build_tagged(self, dataset: str) -> int:
        """Tag one curated dataset with areas and grid cells; returns rows written."""
        zone = self.tagged_zone(dataset)
        with self._lock:
            origin = self.landed_state(RAW_TABLES[dataset], "boundary_files")
            source = self.curated_path(dataset)
            rows = self._write_monthly(zone, self.located(dataset))
            self._origins[zone] = origin
            self._metrics(f"{dataset}_areas", {"source": source, "rows_joined": rows},
                          "source string, rows_joined bigint")
        return rows

    def tagged_path(self, dataset: str) -> str:
        return self.zone_path(self.tagged_zone(dataset), self.landed_state(RAW_TABLES[dataset], "boundary_files"),
                              lambda: self.build_tagged(dataset))

    def tagged(self, dataset: str) -> DataFrame:
        schema = tagged_schema(SPECS[dataset], self.cell is not None)
        return read_monthly(self.spark, self.tagged_path(dataset), schema).select(*schema.fieldNames())

    # area-month counts
    def events_state(self) -> tuple:
        return self.landed_state(*RAW_TABLES.values(), "boundary_files")

    def counts(self) -> DataFrame:
        """Crimes and collisions per area and month, zero-filled; counted once and stored."""
        def build():
            write_version(SC.area_month_counts(self.tagged("crime"), self.tagged("accidents"), self.areas())
                          .coalesce(1), f"{self.root}/curated/area_month_counts")  # areas times months

        return self.spark.read.parquet(self.zone_path("curated/area_month_counts", self.events_state(), build))

    # served zone
    def served_path(self, name: str) -> str:
        return f"{self.root}/served/{name}"
