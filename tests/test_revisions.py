"""The score history against scores computed anew from what had landed by a day."""

import datetime as dt

from pyspark.sql import functions as F

from geoevents.operators import scores as SC
from geoevents.plans.lake import Lake
from geoevents.plans.revisions import score_history, scores_as_of
from geoevents.plans.scoring import scores_from_raw
from geoevents.sources.tables import read_table, table_path

TABLES = ("crime_reports", "accident_reports", "boundary_files")


def same(a, b):
    a, b = a.select(*SC.SCORE_COLUMNS), b.select(*SC.SCORE_COLUMNS)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_history_grows_with_landings_and_gives_every_past_day(spark, small, tmp_path):
    source = {t: read_table(spark, small, t) for t in TABLES}
    source["boundary_files"].write.parquet(table_path(str(tmp_path), "boundary_files"))

    def land(first: str, last: str) -> None:
        for t in TABLES[:2]:
            rows = source[t].where((F.col("landed_at") >= first) & (F.col("landed_at") < last))
            rows.write.mode("append").parquet(table_path(str(tmp_path), t))

    land("2000-01-01", "2021-06-15")
    lake = Lake(spark, str(tmp_path), root=str(tmp_path / "lake"))
    early = score_history(lake)
    assert same(early.where("superseded_on is null"), scores_from_raw(lake))
    land("2021-06-15", "2100-01-01")
    grown, whole = score_history(lake), score_history(Lake(spark, small, root=str(tmp_path / "whole")))
    assert grown.exceptAll(whole).isEmpty() and whole.exceptAll(grown).isEmpty()
    assert grown.select("area_id", "period", "run_date").distinct().count() == grown.count()
    for day in (dt.date(2019, 3, 1), dt.date(2021, 6, 14), dt.date(2023, 2, 1)):
        assert same(scores_as_of(lake, day), scores_from_raw(lake, str(day + dt.timedelta(1))))
    assert grown.join(grown.select("area_id", "period", F.col("run_date").alias("superseded_on"), F.col("crimes").alias("later")),
                      ["area_id", "period", "superseded_on"]).where("later < crimes").isEmpty()
