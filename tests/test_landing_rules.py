"""Hand-written expected values for parsing, landing and file reading."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoevents.functions.names import normalize_name, normalize_name_col
from geoevents.functions.parsing import parse_event_date
from geoevents.operators import clean as C
from geoevents.sinks.tables import write_files_by_path
from geoevents.sources.files import scan_raw_snapshots

REPLY = '{"success": true, "result": {"offset": 0, "limit": 1, "total": 0, "records": []}}'


def test_white_space_around_dates_and_names(spark):
    # Made-up values with tabs, line breaks and no-break spaces.
    dates = {"2021-03-04\t": dt.date(2021, 3, 4), " 2021-03\n": dt.date(2021, 3, 1), "2021-02-30": None, "2021/03/04": None}
    rows = spark.createDataFrame([(d,) for d in dates], "d string").select("d", parse_event_date(F.col("d")).alias("v"))
    assert {r.d: r.v for r in rows.collect()} == dates
    name = " Latitude  "
    row = spark.createDataFrame([(name,)], "n string").select(normalize_name_col(F.col("n"))).first()
    assert row[0] == normalize_name(name) == "latitude"


def test_landed_files_keep_all_rows_and_are_all_read(spark, tmp_path):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 10)
    try:
        rows = spark.range(35).select(F.col("id").cast("string").alias("a"), F.lit("x y/p.ndjson").alias("path"))
        assert write_files_by_path(rows, "path", str(tmp_path), "json") == ["x y/p.ndjson"]
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    for name in ("q.CSV", "z.txt", "plain+1"):
        (tmp_path / name).write_text("a\n1\n")
    schema = T.StructType([T.StructField("a", T.StringType())])
    found = scan_raw_snapshots(spark, str(tmp_path), schema).groupBy("source_file").count().collect()
    assert dict(map(tuple, found)) == {"x y/p.ndjson": 35, "q.CSV": 1, "z.txt": 1, "plain+1": 1}
    with open(os.path.join(tmp_path, "cut.ndjson"), "w") as f:
        f.write('{"a": "1"}\n{"a": "2')  # cut off on purpose
    with pytest.raises(Exception, match="(?i)malformed"):
        scan_raw_snapshots(spark, str(tmp_path), schema).collect()


def test_each_position_is_parsed_once(spark):
    raw = spark.range(3).select(F.col("id").alias("_id"), *[F.concat(F.lit(c), F.col("id").cast("string")).alias(c)
                                                           for c in C.CRIME.required])
    kept = C.kept_rows(C.parse_rows(raw, C.CRIME), C.CRIME).select(*C.CRIME.key)
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Infinity") == 2  # latitude and longitude


def test_dates_of_the_usual_and_other_forms(spark):
    texts = {"2020-06-18": "2020-06-18", "2020-06-18\n": "2020-06-18", "2020-6": "2020-06-01", "2020 12:00": "2020-01-01",
             "2020-02-30": None, "2020-06-18x": None, " 2020-06-18T01": "2020-06-18"}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_event_date(F.col("t")).cast("string").alias("d"))
    assert {r.t: r.d for r in rows.collect()} == texts
