"""Portal reply jobs against DuckDB statements."""

import pytest

from geoevents.plans import jobs as J
from geoevents.plans import statements as Q

from .compare import assert_same_rows
from .conftest import duck

CASES = [
    ("scan_reply_documents", Q.SCAN_REPLY_DOCUMENTS),
    ("portal_pull_audit", Q.PORTAL_PULL_AUDIT),
    ("ingest_portal_pull", Q.INGEST_PORTAL_PULL),
    ("resume_portal_pull", Q.RESUME_PORTAL_PULL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_portal_job_matches_statement(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(getattr(J, name)(spark, folder), duck(folder), sql, name)


def test_fallback_file_names(spark, medium):
    rows = {r.resource_id: r for r in J.resolve_fallback_downloads(spark, medium).collect()}
    names = {r.file_name for r in rows.values() if r.mode == "file"}
    assert "a b+c.geojson" in names and "downloaded_resource" in names
    assert all(r.file_name is None for r in rows.values() if r.mode != "file")
