"""Core jobs against DuckDB statements of the same results."""

import pytest

from geoevents.plans import jobs as J
from geoevents.plans import statements as Q

from .compare import assert_same_rows
from .conftest import duck

CASES = [
    ("clean_crime", Q.CURATED_CRIME),
    ("clean_accidents", Q.CURATED_ACCIDENTS),
    ("load_area_boundaries", Q.AREA_BOUNDARIES),
    ("tag_crime_areas", Q.CRIME_WITH_AREAS),
    ("tag_accident_areas", Q.ACCIDENTS_WITH_AREAS),
    ("area_month_counts", Q.AREA_MONTH_COUNTS),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_core_job_matches_statement(spark, medium, name, sql):
    df = getattr(J, name)(spark, medium)
    assert_same_rows(df, duck(medium), sql, name)


@pytest.mark.parametrize("name,sql", CASES[:2], ids=[c[0] for c in CASES[:2]])
def test_cleaning_on_odd_rows(spark, odd, name, sql):
    df = getattr(J, name)(spark, odd)
    assert_same_rows(df, duck(odd), sql, name)
