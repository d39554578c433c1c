"""Jobs whose result is open or approximate, checked by their laws."""

import math

import pytest
from pyspark.sql import functions as F

from geoevents.operators import estimates as E
from geoevents.operators import scores as SC
from geoevents.plans import jobs as J
from geoevents.plans import statements as Q

from .compare import assert_same_rows
from .conftest import duck


@pytest.mark.parametrize("name,sql", [
    ("nearest_area_for_unassigned", Q.NEAREST_AREA_FOR_UNASSIGNED),
    ("current_accident_records", Q.CURRENT_ACCIDENT_RECORDS),
    ("snapshot_delta_crime", Q.SNAPSHOT_DELTA_CRIME),
    ("read_curated_month_range", Q.READ_CURATED_MONTH_RANGE),
    ("curated_partition_compaction", Q.CURATED_CRIME),
])
def test_job_matches_statement(spark, medium, name, sql):
    assert_same_rows(getattr(J, name)(spark, medium), duck(medium), sql, name)


def test_scores_match_statement_and_laws(spark, medium):
    rows = J.score_areas_monthly(spark, medium)
    assert_same_rows(rows.select(*SC.SCORE_COLUMNS), duck(medium), Q.AREA_SCORES, "scores")
    assert rows.select("run_id").distinct().count() == 1
    per = rows.groupBy("period").agg(F.min("safety_score").alias("lo"),
                                     F.max(F.col("crimes") + F.col("accidents")).alias("peak"))
    assert per.where((F.col("peak") > 0) & (F.col("lo") != 0)).count() == 0
    run = J.score_run_record(spark, medium).collect()
    assert len(run) == 1 and run[0].status == "succeeded"
    assert run[0].run_id == rows.first().run_id and run[0].score_rows == rows.count()


def test_export_round_trip(spark, medium):
    exported = J.export_served_json(spark, medium)
    served = J._scores(spark, medium)
    assert exported.count() == served.count()
    assert exported.select("areaId", "period").distinct().count() == served.count()


def test_upsert_laws(spark, medium):
    out = J.upsert_area_scores(spark, medium)
    assert out.count() == out.select("area_id", "period").distinct().count()
    upd = out.where("from_update")
    assert upd.where(F.col("period") < "2023-01").count() == 0
    again = SC.upsert(out.drop("from_update"), upd.drop("from_update"))
    assert again.drop("from_update").exceptAll(out.drop("from_update")).count() == 0


def test_backfill_replaces_only_its_range(spark, medium):
    out = J.rescore_period_backfill(spark, medium)
    full = J.area_month_counts(spark, medium)
    inside = out.where(F.col("period").between("2020-01", "2020-12"))
    want = SC.score(full).where(F.col("period").between("2020-01", "2020-12"))
    assert inside.exceptAll(want.select(*inside.columns)).count() == 0


def test_approx_distinct_within_five_percent(spark, medium):
    got = {(r.dataset, r.landed_month): r.approx_records
           for r in J.approx_distinct_records_per_month(spark, medium).collect()}
    lk = J.lake(spark, medium)
    exact = (lk.raw("crime_reports").groupBy(F.date_format("landed_at", "yyyy-MM").alias("m"))
             .agg(F.count_distinct("_id").alias("n")).collect())
    for r in exact:
        assert abs(got[("crime", r.m)] - r.n) <= 0.05 * r.n


def test_top_cells_exact(spark, medium):
    got = J.approx_top_cells(spark, medium).collect()
    counts = {r.bin_id: r.n for r in J.lake(spark, medium).tagged("crime").groupBy("bin_id")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    c50 = sorted(counts.values(), reverse=True)[49]
    assert len(got) == 50 and len({r.bin_id for r in got}) == 50
    for r in got:
        assert abs(r.approx_crimes - counts[r.bin_id]) <= 0.01 * counts[r.bin_id]
    names = {r.bin_id for r in got}
    assert all(b in names for b, c in counts.items() if c > 1.02 * c50)


def test_stratified_sample_bounds_and_repeatability(spark, medium):
    s1 = J.stratified_event_sample(spark, medium)
    s2 = J.stratified_event_sample(spark, medium)
    assert s1.exceptAll(s2).count() == 0 and s1.count() == s2.count()
    tagged = J.lake(spark, medium).tagged("crime").select(*s1.columns)
    assert s1.exceptAll(tagged).count() == 0
    assert s1.count() == s1.distinct().count()
    key = [F.col("borough_code"), F.date_format("event_date", "yyyy-MM").alias("p")]
    n = {(r.borough_code, r.p): r["count"] for r in tagged.groupBy(*key).count().collect()}
    k = {(r.borough_code, r.p): r["count"] for r in s1.groupBy(*key).count().collect()}
    for s, ns in n.items():
        assert abs(k.get(s, 0) - 0.1 * ns) <= 3 * math.sqrt(0.1 * 0.9 * ns) + 1
    total = sum(n.values())
    assert abs(s1.count() - 0.1 * total) <= 0.01 * 0.1 * total + 1


def test_kmeans_laws(spark, small):
    centres = J.kmeans_hotspot_centres(spark, small).collect()
    pts = J.lake(spark, small).curated("crime").select("lon", "lat").collect()
    assert len(centres) == 20 and sum(c.events for c in centres) == len(pts)
    assert all(c.events > 0 for c in centres)
    members = {c.centre_id: [] for c in centres}
    for p in pts:
        d = [(p.lon - c.lon) ** 2 + (p.lat - c.lat) ** 2 for c in centres]
        best = min(d)
        mine = [c.centre_id for c, x in zip(centres, d) if x <= best + 1e-15]
        members[mine[0]].append(p)
    for c in centres:
        m = members[c.centre_id]
        if len(m) == c.events:
            assert abs(sum(p.lon for p in m) / len(m) - c.lon) <= 1e-6 * abs(c.lon)


def test_kmeans_rounds_read_few_points(spark, monkeypatch):
    read, collected = [], E._collected
    monkeypatch.setattr(E, "_collected", lambda points, *args, **kw: (read.append(points.count()), collected(points, *args, **kw))[1])
    points = spark.range(20_000).select(F.rand(3).alias("lon"), F.rand(4).alias("lat")).checkpoint()
    centres = E.kmeans_centres(points, 5).collect()
    assert sum(c.events for c in centres) == 20_000 and sum(n < 5_000 for n in read) > len(read) / 2
    own = F.array_min(F.array(*[F.struct((F.col("lon") - c.lon) ** 2 + (F.col("lat") - c.lat) ** 2, F.lit(c.centre_id).alias("i"))
                                for c in centres]))["i"]
    means = {r.i: r for r in points.groupBy(own.alias("i")).agg(F.avg("lon").alias("x"), F.avg("lat").alias("y"), F.count("*").alias("n")).collect()}
    for c in centres:
        m = means[c.centre_id]
        assert m.n == c.events and abs(m.x - c.lon) < 1e-9 and abs(m.y - c.lat) < 1e-9


def test_classifier_auc(spark, medium):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    out = J.collision_severity_classifier(spark, medium)
    assert out.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(
        out.withColumn("label", F.col("injured").cast("double")))
    assert auc >= 0.57
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan  # the collisions are merged once, not for every step of the fit


def test_hotspot_components(spark, medium):
    out = J.hotspot_cell_clusters(spark, medium).collect()
    cells = {r.bin_id: r for r in out}
    xy = {}
    tagged = J.lake(spark, medium).tagged("crime").select("bin_id", "bin_x", "bin_y").distinct()
    for r in tagged.collect():
        if r.bin_id in cells:
            xy[r.bin_id] = (r.bin_x, r.bin_y)
    parent = {b: b for b in xy}

    def find(b):
        while parent[b] != b:
            b = parent[b]
        return b
    for a, (ax, ay) in xy.items():
        for b, (bx, by) in xy.items():
            if abs(ax - bx) <= 1 and abs(ay - by) <= 1:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    for b in xy:
        assert cells[b].cluster_id == min(x for x in xy if find(x) == find(b))


def test_forecast_shape(spark, small):
    out = J.monthly_count_forecast(spark, small)
    assert out.groupBy("area_id").count().where("count != 3").count() == 0
    assert out.where("crimes_forecast < 0 OR accidents_forecast < 0").count() == 0
