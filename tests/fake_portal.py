"""A file-backed stand-in for the portal API, used by the paging-source tests.

The transport argument is a JSON file holding made-up records and an
optional per-reply row limit that imitates servers returning short pages.
Replies to offsets in one of the ``broken`` ranges are cut off.
Every request is also appended to a log file next to it.
"""

from __future__ import annotations

import json


def transport(request: dict, path: str) -> str:
    with open(path) as f:
        data = json.load(f)
    with open(path + ".log", "a") as log:
        log.write(json.dumps(request) + "\n")
    if request["action"] == "resource_show":
        return json.dumps({"success": True, "result": {"url": data.get("url")}})
    if any(a <= int(request["offset"]) < b and int(request["limit"]) for a, b in data.get("broken", [])):
        return '{"success": true, "result": {"records": [{"_id": '
    if request["action"] != "datastore_search":
        return json.dumps({"success": False, "error": {"message": "unknown action"}})
    rows = sorted(data["records"], key=lambda r: r["_id"])
    for k, v in (request.get("filters") or {}).items():
        rows = [r for r in rows if str(r.get(k)) == v]
    limit = min(int(request["limit"]), data.get("server_cap") or 10 ** 9)
    off = int(request["offset"])
    page = rows[off: off + limit] if limit > 0 else []
    return json.dumps({"success": True, "result": {"total": len(rows), "offset": off,
                                                    "limit": request["limit"], "records": page}})
