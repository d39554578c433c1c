"""A lake moved to the next boundary release against one built with it."""

import json

from pyspark.sql import functions as F

from geoevents.operators import scores as SC
from geoevents.plans import jobs as J
from geoevents.plans.lake import BOROUGHS, BOROUGHS_NEXT, Lake
from geoevents.plans.releases import ReleasedLake, apply_release, changed_bands
from geoevents.plans.scoring import run_table
from geoevents.sources.tables import read_table, table_path


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_a_release_equals_tagging_anew(spark, small, tmp_path):
    base, fresh = J.lake(spark, small), Lake(spark, small, root=str(tmp_path), boundary_file=BOROUGHS_NEXT)
    released, changes = apply_release(base, BOROUGHS_NEXT)
    for kind in ("crime", "accidents"):
        assert same(released.tagged(kind), fresh.tagged(kind))
    old, new = SC.score(base.counts()), SC.score(fresh.counts())
    for scores, side in ((old, "old"), (new, "new")):
        want = scores.selectExpr("area_id", "period", f"crimes + accidents as {side}_events", f"safety_score as {side}_score")
        assert same(changes.where(f"{side}_events is not null").select(want.columns), want)
    assert changes.where("coalesce(new_events, 0) != coalesce(old_events, 0) + moved_in - moved_out").isEmpty()
    codes = [lake.tagged(k).select("lat", "lon", "event_date", F.col("borough_code").alias(name), *keys)
             for k, keys in (("crime", ["pdq", "categorie"]), ("accidents", ["cd_muncp", "gravite"]))
             for lake, name in ((base, "old_code"), (fresh, "new_code"))]
    moved = 0
    for a, b in (codes[:2], codes[2:]):
        on = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in a.columns if c != "old_code"]
        moved += a.alias("a").join(b.alias("b"), on).where("not old_code <=> new_code and new_code is not null").count()
    assert changes.agg(F.sum("moved_in")).first()[0] == moved
    assert run_table(released).first().status == "succeeded"
    assert same(apply_release(base, BOROUGHS_NEXT)[1], changes)


def test_only_events_in_changed_bands_are_located_again(spark, small, tmp_path):
    """The next release merely drops one borough, so that all later ones move up."""
    (row,) = read_table(spark, small, "boundary_files").where(F.col("file_name") == BOROUGHS).collect()
    files = json.loads(row.body)
    dropped = files["features"].pop(7)["geometry"]["coordinates"]
    rows = [row, (BOROUGHS_NEXT, row.fetched_at, json.dumps(files))]
    spark.createDataFrame(rows, "file_name string, fetched_at timestamp, body string").write.parquet(
        table_path(str(tmp_path), "boundary_files"))
    read_table(spark, small, "crime_reports").write.parquet(table_path(str(tmp_path), "crime_reports"))
    base, fresh = (Lake(spark, str(tmp_path), root=f"{tmp_path}/{name}", boundary_file=name) for name in (BOROUGHS, BOROUGHS_NEXT))
    released = ReleasedLake(base, BOROUGHS_NEXT)
    assert same(released.tagged("crime"), fresh.tagged("crime"))
    again = spark.read.parquet(released.relocated["crime"])
    north, south = (pick(y for x in flat(dropped) for y in [x[1]]) for pick in (max, min))
    assert 0 < again.count() < released.tagged("crime").count() / 2
    assert again.where((F.col("lat") < south - 0.001) | (F.col("lat") > north + 0.001)).isEmpty()
    assert changed_bands(base.index(), base.index()).isEmpty()


def flat(points):
    """Positions of nested coordinates."""
    return [points] if not isinstance(points[0], list) else [p for x in points for p in flat(x)]
