"""Tables that change while a session runs: landings, merges, compaction and stopped commits."""

import datetime as dt
import json
import shutil
import tempfile
from collections import defaultdict

from pyspark.sql import functions as F

from geoevents.operators import clean as C
from geoevents.operators.spatial import build_index
from geoevents.plans import jobs as J
from geoevents.plans.compaction import compact_curated
from geoevents.plans.lake import Lake
from geoevents.sinks.tables import current_version_path
from geoevents.streaming import curated as ST

SCHEMA = ("_id long, CATEGORIE string, DATE string, QUART string, PDQ string, X string, Y string, "
          "LONGITUDE string, LATITUDE string, snapshot_file string, landed_at timestamp")


def crime(spark, rows):
    """Invented reports: (id, category, date, shift, month of landing)."""
    return spark.createDataFrame(
        [(i, c, d, q, "38", None, None, "-73.57", "45.51", f"raw/crime/{m:02d}.csv", dt.datetime(2021, m, 1))
         for i, c, d, q, m in rows], SCHEMA)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def landed_copy(spark, source):
    folder = tempfile.mkdtemp()
    for name in ("crime_reports", "accident_reports", "boundary_files"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_landing_reaches_counts_and_scores_of_a_running_session(spark, small):
    folder = landed_copy(spark, small)
    before = J.area_month_counts(spark, folder).agg(F.sum("crimes")).first()[0]
    J.latest_score_per_area(spark, folder).count()
    assert J.lake(spark, folder).counts().inputFiles() == J.area_month_counts(spark, folder).inputFiles()
    point = J.lake(spark, folder).tagged("crime").where("borough_code is not null").first()
    new = crime(spark, [(10**9, "Vol", "2031-05-06", "jour", 1)]).withColumns(
        {"LATITUDE": F.lit(str(point.lat)), "LONGITUDE": F.lit(str(point.lon))})
    new.write.mode("append").parquet(f"{folder}/crime_reports.parquet")
    assert J.area_month_counts(spark, folder).agg(F.sum("crimes")).first()[0] == before + 1
    latest = J.latest_score_per_area(spark, folder)
    assert latest.agg(F.max("period")).first()[0] == "2031-05"
    runs = J.score_run_record(spark, folder).first()
    assert runs.status == "succeeded" and runs.crime_rows == J.lake(spark, folder).tagged("crime").count()


def test_readers_follow_a_compaction_and_old_readers_keep_their_files(spark, small):
    lake = Lake(spark, small, root=tempfile.mkdtemp() + "/lake")
    old = lake.curated("crime")
    before = rows_of(old)
    compact_curated(lake, "crime")
    newest = current_version_path(spark, f"{lake.root}/curated/crime")
    assert all(newest in f for f in lake.curated("crime").inputFiles())
    assert rows_of(lake.curated("crime")) == before == rows_of(old)


def test_a_stop_while_months_are_replaced_loses_nothing(spark):
    work = tempfile.mkdtemp()
    first = crime(spark, [(1, "Vol", "2021-03-04", "jour", 1), (2, "Vol", "2021-03-05", "soir", 1)])
    second = crime(spark, [(3, "Vol", "2021-03-06", "nuit", 2), (2, "Vol", "2021-03-05", "jour", 2)])
    store = f"{work}/store"
    ST.merge_batch(first, 0, C.CRIME, store, f"{work}/batch=0")
    ST.merge_batch(second, 1, C.CRIME, store, f"{work}/batch=1")
    want = rows_of(C.clean(first.unionByName(second), C.CRIME))
    assert rows_of(ST.read_store(spark, store, C.CRIME)) == want
    shutil.rmtree(f"{store}/year=2021/month=03")  # deleted, and the new one not yet in place
    ST.merge_batch(second, 1, C.CRIME, store, f"{work}/batch=1")
    assert rows_of(ST.read_store(spark, store, C.CRIME)) == want


def square(spark, code, west):
    """Index of one area, a square of a degree."""
    ring = [(west, 45.0), (west + 1, 45.0), (west + 1, 46.0), (west, 46.0)]
    return build_index(spark.createDataFrame([(0, code, code, [[ring]])], (
        "ordinal long, borough_code string, borough_name string, geom array<array<array<struct<x: double, y: double>>>>")))


def test_counts_of_a_stream_locate_each_row_once(spark, monkeypatch):
    work, located = tempfile.mkdtemp(), []
    tag = ST.S.tag_first_area

    def noted(points, index, lon="lon", lat="lat"):
        located.append(points.where(F.col(lat).isNotNull()).count())
        return tag(points, index, lon, lat)

    monkeypatch.setattr(ST.S, "tag_first_area", noted)
    batches = [crime(spark, [(1, "Vol", "2021-03-04", "jour", 1), (2, "Vol", "2021-03-05", "soir", 1)]),
               crime(spark, [(2, "Vol", "2021-03-05", "jour", 2), (3, "Vol", "2021-03-06", "nuit", 2)]),
               crime(spark, [(4, "Vol", "2021-03-07", "nuit", 3)])]
    # the last batch comes with other boundaries, so the month is located again
    areas = [square(spark, "A", -74.0), square(spark, "A", -74.0), square(spark, "B", -74.0)]
    found = []
    for i, (batch, index) in enumerate(zip(batches, areas)):
        ST.merge_batch(batch, i, C.CRIME, f"{work}/store", f"{work}/batch={i}", counts=f"{work}/counts", index=index)
        found += rows_of(ST.read_counts(spark, f"{work}/counts"))
    assert found == [("A", "2021-03", 2, 0), ("A", "2021-03", 3, 0), ("B", "2021-03", 4, 0)]
    assert located == [2, 1, 4]
    assert rows_of(ST.read_store(spark, f"{work}/store", C.CRIME)) == rows_of(
        C.clean(batches[0].unionByName(batches[1]).unionByName(batches[2]), C.CRIME))


HISTORY = [(1, "Vol", "2021-03-04", "jour", 1), (1, "Vol", "2021-03-04", "jour", 2), (1, "Vol ", "2021-03-04", "jour", 3),
           (1, "Vol", "2021-03-04", "jour", 5), (2, None, None, None, 2), (2, None, None, None, 2),
           (2, None, None, None, 4), (3, "Vol", "2021-01-01", None, 4)]


def versions_by_hand(rows):
    """Versions of each record, one snapshot after another."""
    seen = defaultdict(dict)
    for i, *content, month in rows:
        seen[i][month] = tuple(content)
    out = []
    for i, snapshots in seen.items():
        made = []
        for month, content in sorted(snapshots.items()):
            if made and made[-1][2] == content:
                made[-1][1] += 1
            else:
                made.append([month, 1, content])
        ends = [m[0] for m in made[1:]] + [None]
        out += [(i, k + 1, m, end, n, *c) for k, ((m, n, c), end) in enumerate(zip(made, ends))]
    return sorted(out, key=str)
