"""Compaction of a month-partitioned curated table into a new version.

Rows are rebalanced per month into few large files and written as the next
version of the same table.  Readers pick the newest committed version, so
they see the old or the new layout, never a mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from geoevents.plans.lake import Lake
from geoevents.sinks.tables import write_version


def compact_curated(lake: Lake, dataset: str) -> DataFrame:
    # rebalance keeps each month in few files while letting an oversized month
    # be split into advisory-size pieces instead of landing in one task
    rows = lake.curated(dataset).hint("rebalance", "year", "month")
    write_version(rows, f"{lake.root}/{lake.curated_zone(dataset)}", ["year", "month"])
    return lake.curated(dataset)
