"""Reports, audits and record views against DuckDB statements of the same results."""

import pytest

from geoevents.plans import jobs as J
from geoevents.plans import statements as Q

from .compare import assert_same_rows
from .conftest import duck

CASES = [
    ("area_monthly_rank", Q.AREA_MONTHLY_RANK),
    ("latest_score_per_area", Q.LATEST_SCORE_PER_AREA),
    ("area_score_colour_changes", Q.AREA_SCORE_COLOUR_CHANGES),
    ("area_year_over_year", Q.AREA_YEAR_OVER_YEAR),
    ("area_rolling_12_month", Q.AREA_ROLLING_12_MONTH),
    ("grid_cell_month_counts", Q.GRID_CELL_MONTH_COUNTS),
    ("top_hotspot_cells_per_area", Q.TOP_HOTSPOT_CELLS_PER_AREA),
    ("area_category_mix", Q.AREA_CATEGORY_MIX),
    ("accident_severity_by_area_year", Q.ACCIDENT_SEVERITY_BY_AREA_YEAR),
    ("district_shift_profile", Q.DISTRICT_SHIFT_PROFILE),
    ("district_area_crosswalk", Q.DISTRICT_AREA_CROSSWALK),
    ("unassigned_events_by_cell", Q.UNASSIGNED_EVENTS_BY_CELL),
    ("grid_pyramid_counts", Q.GRID_PYRAMID_COUNTS),
    ("severe_collision_cells", Q.SEVERE_COLLISION_CELLS),
    ("current_crime_records", Q.CURRENT_CRIME_RECORDS),
    ("late_arrival_profile", Q.LATE_ARRIVAL_PROFILE),
    ("coordinate_quality_by_snapshot", Q.COORDINATE_QUALITY_BY_SNAPSHOT),
    ("jurisdiction_label_audit", Q.JURISDICTION_LABEL_AUDIT),
    ("victim_count_consistency", Q.VICTIM_COUNT_CONSISTENCY),
    ("dedup_collision_report", Q.DEDUP_COLLISION_REPORT),
    ("quarantine_rejected_crime", Q.QUARANTINE_REJECTED_CRIME),
    ("quarantine_rejected_accidents", Q.QUARANTINE_REJECTED_ACCIDENTS),
    ("street_collision_ranking", Q.STREET_COLLISION_RANKING),
    ("hour_weekday_collision_profile", Q.HOUR_WEEKDAY_COLLISION_PROFILE),
    ("point_area_all_matches", Q.POINT_AREA_ALL_MATCHES),
    ("neighbourhood_month_counts", Q.NEIGHBOURHOOD_MONTH_COUNTS),
    ("boundary_change_impact", Q.BOUNDARY_CHANGE_IMPACT),
    ("area_catalog", Q.AREA_CATALOG),
    ("near_repeat_crime_pairs", Q.NEAR_REPEAT_CRIME_PAIRS),
    ("area_geometry_profile", Q.AREA_GEOMETRY_PROFILE),
    ("area_event_density", Q.AREA_EVENT_DENSITY),
    ("unlocated_crime_allocation", Q.UNLOCATED_CRIME_ALLOCATION),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_statement(spark, medium, name, sql):
    df = getattr(J, name)(spark, medium)
    assert_same_rows(df, duck(medium), sql, name)


@pytest.mark.parametrize("name,sql", CASES[14:24], ids=[c[0] for c in CASES[14:24]])
def test_report_on_odd_rows(spark, odd, name, sql):
    df = getattr(J, name)(spark, odd)
    assert_same_rows(df, duck(odd), sql, name)
