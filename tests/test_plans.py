"""Physical plans: the spatial join stays in the JVM and month reads prune folders."""

from geoevents.operators import spatial as S
from geoevents.plans import jobs as J


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tagging_is_a_broadcast_join_without_python(spark, small):
    lk = J.lake(spark, small)
    df = S.tag_areas(lk.curated("crime"), lk.index())
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_month_range_prunes_partitions(spark, small):
    df = J.read_curated_month_range(spark, small)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan.split("PartitionFilters")[1][:300]


def test_cleaning_reads_only_needed_columns(spark, small):
    from geoevents.operators import clean as C
    raw = J.lake(spark, small).raw("crime_reports")
    plan = _plan(C.clean(raw, C.CRIME))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "snapshot_file" not in read_schema and "X:" not in read_schema


def test_boundary_change_reads_the_tagged_zone(spark, small):
    df = J.boundary_change_impact(spark, small)
    data = [f for f in df.inputFiles() if "/curated/" in f]
    assert data and all("/curated/crime_areas/" in f or "/curated/accidents_areas/" in f
                        for f in data)
    plan = _plan(df)
    assert "Python" not in plan and "ArrowEval" not in plan
