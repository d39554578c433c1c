"""The lake run from landed files, against a plain reading of the same replies and downloads."""

import csv
import datetime as dt
import io
import json
import re
import tempfile

import pytest

from geoevents.plans import jobs as J

KINDS = {"crime_events": "crime", "crime_events_archive": "crime", "collisions": "accident"}


def records_of(name: str, body: str):
    if name.lower().endswith(".geojson"):
        return [f["properties"] for f in json.loads(body)["features"]]
    if name.lower().endswith(".json"):
        return json.loads(body)
    return list(csv.DictReader(io.StringIO(body.lstrip("\ufeff"), newline="")))


def event(kind: str, record: dict):
    """The event's key, or None if a cleaning rule drops the record."""
    r = {re.sub(r"[^a-z0-9_]+", "_", k.strip().lower()): None if v in (None, "") else str(v) for k, v in record.items()}
    day, lat, lon, what, where = [r.get(k) for k in (
        ("date", "latitude", "longitude", "categorie", "pdq") if kind == "crime"
        else ("dt_accdn", "loc_lat", "loc_long", "gravite", "cd_muncp"))]
    parts = re.fullmatch(r"\s*(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?\s*", day or "")
    try:
        date = dt.date(*[int(x or 1) for x in parts.groups()])
        lat, lon = float(lat), float(lon)
    except (AttributeError, TypeError, ValueError):
        return None
    if not (45.0 <= lat <= 46.1 and -74.2 <= lon <= -73.2):
        return None
    if kind == "crime":
        return kind, what and what.strip(" "), where and where.strip(" "), date, lat, lon
    return (kind, what, where, date, lat, lon) if re.search(r"Montr[eé]al\s*\(66", r.get("mrc") or "") else None


def test_all_formats_give_one_event_table(spark, small):
    lake = J.lake(spark, small)
    names = {r.resource_id: r.dataset_name for r in lake.raw("portal_resources").collect()}
    want = set()
    for r in lake.raw("portal_replies").collect():
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        kind = KINDS.get(names[r.resource_id])
        if r.http_status == 200 and body["success"] and kind:
            want |= {event(kind, x) for x in body["result"]["records"]}
    modes = {r.resource_id: r for r in J.resolve_fallback_downloads(spark, small).collect()}
    files = {r.url: modes[r.resource_id] for r in lake.raw("portal_resources").collect()
             if modes[r.resource_id].mode == "file"}
    for r in lake.raw("portal_downloads").collect():
        kind = r.url in files and KINDS.get(files[r.url].dataset_name)
        if kind and r.http_status == 200 and len(r.body.encode()) == r.content_length:
            want |= {event(kind, x) for x in records_of(files[r.url].file_name, r.body)}
    got = [tuple(r)[:6] for r in J.curate_landed_files(spark, small).collect()]
    assert len(got) == len(set(got)) and set(got) == want - {None}
