"""Pulls and file transfers over stand-ins; records and files are made up for the tests."""

import datetime as dt
import json
import os
import tempfile

import pytest

from geoevents.plans import jobs as J


def portal(n: int, **more) -> str:
    path = os.path.join(tempfile.mkdtemp(prefix="portal-"), "portal.json")
    records = [{"_id": i, "PDQ": str(i % 3), "X": None, "LATITUDE": 45.5, "é": " a\n"} for i in range(1, n + 1)]
    with open(path, "w") as f:
        json.dump({"records": records, **more}, f)
    return path


def landed(path: str) -> list[dict]:
    return [json.loads(line) for name in sorted(os.listdir(path)) for line in open(f"{path}/{name}", encoding="utf-8")]


def asked(path: str) -> list[dict]:
    with open(path + ".log") as f:
        return [r for r in map(json.loads, f) if r.get("limit")]


def test_recorded_files(spark, medium):
    from hashlib import sha256
    lake = J.lake(spark, medium)
    modes = {r.resource_id: r for r in J.resolve_fallback_downloads(spark, medium).collect() if r.mode != "datastore"}
    want = {}
    for r in lake.raw("portal_resources").collect():
        if r.resource_id not in modes:
            continue
        tries = [d for d in lake.raw("portal_downloads").collect() if d.url == r.url and r.url]
        for month in sorted({d.fetched_at.strftime("%Y-%m") for d in tries}) or [None]:
            own = [d for d in tries if d.fetched_at.strftime("%Y-%m") == month]
            whole = [d for d in own if d.http_status == 200 and len(d.body.encode()) == d.content_length]
            last = max(whole, key=lambda d: (d.fetched_at, d.download_id), default=None)
            name = f"raw/{r.dataset_name}/{month}/{modes[r.resource_id].file_name}"
            want[r.resource_id, month] = (len(own), "landed", last.download_id, name, last.content_length, sha256(
                last.body.encode()).hexdigest()) if last else (len(own), "failed", None, None, None, None)
    got = J.fetch_resource_files(spark, medium).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == want and len(got) == len(want)
    for r in (r for r in got if r.path):
        with open(f"{lake.root.removeprefix('file://')}/fetched/{r.path}", "rb") as f:
            assert sha256(f.read()).hexdigest() == r.sha256
