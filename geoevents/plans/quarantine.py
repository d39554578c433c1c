"""Quarantine tables: every landed row that cleaning drops, with the reason."""

from __future__ import annotations

from pyspark.sql import DataFrame

from geoevents.operators import clean as C
from geoevents.plans.lake import Lake, RAW_TABLES, SPECS

# Raw columns kept in the accidents quarantine, in order.
ACCIDENT_QUARANTINE_COLUMNS = ["NO_SEQ_COLL", "GRAVITE", "CD_MUNCP", "MRC", "DT_ACCDN",
                               "LOC_LAT", "LOC_LONG", "snapshot_file", "landed_at"]


def quarantine_job(lake: Lake, dataset: str) -> DataFrame:
    """Write the rejected rows beside the curated table and return them."""
    raw = lake.raw(RAW_TABLES[dataset])
    cols = raw.columns if dataset == "crime" else ACCIDENT_QUARANTINE_COLUMNS
    rejected = C.quarantine(raw, SPECS[dataset], cols)
    path = f"{lake.root}/curated/{dataset}_quarantine"
    rejected.write.mode("overwrite").parquet(path)
    return lake.spark.read.parquet(path)
