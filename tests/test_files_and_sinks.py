"""Landed-file readers and table writers on small files the tests write."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoevents.operators import clean as C
from geoevents.plans.lake import Lake
from geoevents.sinks.tables import read_monthly, versions, write_monthly, write_version
from geoevents.sources import files as FS

SCHEMA = FS.raw_schema(["_id", "CATEGORIE", "PDQ"], {"_id": T.LongType()})


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_ndjson_is_line_delimited(spark):
    d = tempfile.mkdtemp()
    _write(f"{d}/a.ndjson", "\n".join(json.dumps({"_id": i, "CATEGORIE": "x", "PDQ": "013"})
                                      for i in range(3)) + "\n")
    df = FS.scan_ndjson(spark, f"{d}/a.ndjson", SCHEMA)
    assert df.count() == 3 and {r.PDQ for r in df.collect()} == {"013"}


def test_mixed_snapshots_under_one_prefix(spark):
    d = tempfile.mkdtemp()
    _write(f"{d}/raw/2021-01/a.ndjson", json.dumps({"_id": 1, "CATEGORIE": "x", "PDQ": "013"}) + "\n")
    _write(f"{d}/raw/2021-02/b.csv", '"_id","CATEGORIE","PDQ"\n"2","y;z","066"\n"3",,""\n')
    df = FS.scan_raw_snapshots(spark, d, SCHEMA)
    got = sorted((r._id, r.CATEGORIE, r.PDQ, r.source_file) for r in df.collect())
    assert got == [(1, "x", "013", "raw/2021-01/a.ndjson"), (2, "y;z", "066", "raw/2021-02/b.csv"),
                   (3, None, "", "raw/2021-02/b.csv")]


def test_semicolon_csv_keeps_newlines_and_quotes(spark):
    d = tempfile.mkdtemp()
    _write(f"{d}/a.csv", '"_id";"CATEGORIE";"PDQ"\n"1";"a\nb ""q""";" 7 "\n')
    r = FS.scan_csv(spark, d, SCHEMA, sep=";").first()
    assert (r._id, r.CATEGORIE, r.PDQ) == (1, 'a\nb "q"', " 7 ")


def test_whole_file_json_array(spark):
    d = tempfile.mkdtemp()
    _write(f"{d}/a.json", json.dumps([{"_id": 1, "PDQ": "1"}, {"_id": 2, "PDQ": "2"}], indent=1))
    assert FS.scan_json(spark, d).count() == 2


def test_geojson_properties_become_columns(spark):
    d = tempfile.mkdtemp()
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"GRAVITE": "Léger", "CD_MUNCP": "066"},
         "geometry": {"type": "Point", "coordinates": [-73.5, 45.5]}},
        {"type": "Feature", "properties": {"GRAVITE": None, "CD_MUNCP": "66023"}, "geometry": None}]}
    _write(f"{d}/a.geojson", json.dumps(doc))
    rows = sorted((r.CD_MUNCP, r.GRAVITE) for r in FS.scan_geojson_properties(spark, d, ["CD_MUNCP", "GRAVITE"]).collect())
    assert rows == [("066", "Léger"), ("66023", None)]


def test_a_file_without_features_is_an_error(spark, tmp_path):
    _write(f"{tmp_path}/a.geojson", '{"type": "FeatureCollection", "Features": [{"properties": {"X": 45.50, "y": [1]}}]}')
    assert [r.X for r in FS.scan_geojson_properties(spark, str(tmp_path), ["X"], "Features").collect()] == ["45.50"]
    with pytest.raises(Exception, match="no array 'features' in .*a.geojson"):
        FS.scan_geojson_properties(spark, str(tmp_path), ["X"]).collect()


def test_month_folders_keep_two_digits(spark):
    d = tempfile.mkdtemp() + "/t"
    df = spark.createDataFrame([("Vol", "jour", "1", "2021-03-04", 45.5, -73.5)],
                               "categorie string, quart string, pdq string, event_date string, "
                               "lat double, lon double").withColumn("event_date", F.to_date("event_date"))
    write_monthly(C.with_year_month(df).select(*C.CRIME.output), d)
    back = read_monthly(spark, d, C.curated_schema(C.CRIME))
    write_monthly(back, d + "2")
    again = read_monthly(spark, d + "2", C.curated_schema(C.CRIME)).first()
    assert again.month == "03" and os.path.isdir(f"{d}2/year=2021/month=03")


def test_two_clean_runs_keep_two_metrics_rows(spark, small):
    lake = Lake(spark, small, root=tempfile.mkdtemp() + "/lake")
    lake.build_curated("crime")
    lake.build_curated("crime")
    m = spark.read.json(f"{lake.root}/curated/_metrics/crime")
    assert m.count() == 2 and m.select("dataset").distinct().first()[0] == "crime"


def test_versions_are_never_overwritten(spark):
    root = tempfile.mkdtemp() + "/v"
    df = spark.range(3)
    p0 = write_version(df, root)
    p1 = write_version(spark.read.parquet(p0).where("id > 0"), root)
    assert versions(spark, root) == [0, 1] and spark.read.parquet(p0).count() == 3
    assert spark.read.parquet(p1).count() == 2


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    master = "spark://cluster:7077"

    def getCheckpointDir(self):
        return None


class _ClusterSession:
    conf = _Conf()
    sparkContext = _Context()


def test_cluster_session_needs_a_shared_folder():
    import pytest

    from geoevents.session import work_dir
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_dir(_ClusterSession())


def test_a_csv_record_of_another_width_is_an_error(spark, tmp_path):
    _write(f"{tmp_path}/a.csv", '﻿_id,CATEGORIE,PDQ\r\n1,"a\r\nb",é\r\n2,,""\r\n')
    rows = FS.scan_csv(spark, str(tmp_path), SCHEMA).orderBy("_id").collect()
    assert [tuple(r) for r in rows] == [(1, "a\r\nb", "é"), (2, None, "")]
    _write(f"{tmp_path}/a.csv", "_id,CATEGORIE,PDQ\n1,a,b\n2,a\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        FS.scan_csv(spark, str(tmp_path), SCHEMA).collect()
