"""geoevents: a PySpark engine for dated, geolocated public-safety events.

The package turns landed crime and road-collision reports into curated,
area-tagged tables and monthly area safety scores.  Every operator is a
function from DataFrame to DataFrame built from Spark's own expressions, so
Catalyst plans the work and executors run it; Python only orchestrates.

Layout:
    functions/  column expressions (name cleaning, parsing, geometry, grid)
    sources/    readers: landed tables, raw files, boundary files, portal replies
    sinks/      writers: month-partitioned Parquet, versioned tables, JSON exports
    operators/  cleaning, spatial tagging, scores, audits, analytics, models
    plans/      end-to-end jobs over a folder of landed tables
    streaming/  Structured Streaming versions of the cleaning and counting jobs
"""

__version__ = "0.1.0"
