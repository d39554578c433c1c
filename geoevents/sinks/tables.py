"""Table writers.

``write_monthly`` replaces a table laid out in ``year=yyyy/month=MM``
folders.  Rows are rebalanced on (year, month) so each month lands in few
files while adaptive execution may split an oversized month; the row count
for the metrics row is taken with ``observe`` during the same pass, so
nothing is scanned twice or cached.

Versioned tables keep each write in its own ``v=<n>`` folder.  A version
counts once Spark's commit marker is there, so readers see the old or the
new version, never a mix, and a writer never overwrites the version it
reads.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoevents.sinks.fs import committed, list_dirs

#: Files that are moved into place at once.
MOVES = 16


def write_monthly(df: DataFrame, path: str) -> int:
    """Replace the table at ``path`` with ``df`` partitioned by year and month.

    Returns the number of rows written.
    """
    obs = Observation("written")
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    (counted.hint("rebalance", "year", "month")
     .write.mode("overwrite").partitionBy("year", "month").parquet(path))
    return int(obs.get["rows"])


def read_monthly(spark: SparkSession, path: str, schema: T.StructType,
                 first_month: str | None = None, last_month: str | None = None) -> DataFrame:
    """Read a month-partitioned table with its written schema.

    An explicit schema keeps ``month`` as text ('03'); an inclusive
    ``yyyy-MM`` range becomes a partition filter, so only those month
    folders are listed and read.
    """
    df = spark.read.schema(schema).parquet(path)
    period = F.concat(F.col("year"), F.lit("-"), F.col("month"))
    if first_month:
        df = df.where(period >= first_month)
    if last_month:
        df = df.where(period <= last_month)
    return df


def append_metrics(spark: SparkSession, path: str, row: dict, schema: str) -> None:
    """Append one metrics row as JSON to ``path``."""
    spark.createDataFrame([row], schema).coalesce(1).write.mode("append").json(path)


def versions(spark: SparkSession, root: str) -> list[int]:
    """Committed version numbers of a versioned table, ascending."""
    out = []
    for name in list_dirs(spark, root):
        if name.startswith("v=") and name[2:].isdigit() and committed(spark, f"{root}/{name}"):
            out.append(int(name[2:]))
    return sorted(out)


def current_version_path(spark: SparkSession, root: str) -> str | None:
    v = versions(spark, root)
    return f"{root}/v={v[-1]}" if v else None


def next_version_path(spark: SparkSession, root: str) -> str:
    """Folder of the version after all others of the table at ``root``, failed ones included."""
    existing = [int(n[2:]) for n in list_dirs(spark, root) if n.startswith("v=") and n[2:].isdigit()]
    return f"{root}/v={max(existing, default=-1) + 1}"


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of the table at ``root``; returns its path."""
    path = next_version_path(df.sparkSession, root)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def utc_now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def write_files_by_path(df: DataFrame, path_col: str, root: str, fmt: str,
                        options: dict | None = None, repartition: bool = True,
                        replace: bool = False) -> list[str]:
    """Write the rows of each ``path_col`` value as one file at ``root/<value>``.

    One Spark job writes all groups (each group in one task, so one file per
    group), then each file is renamed into place.  This is how a pull or a
    snapshot lands under its dated raw-zone name.  With ``replace``, a file
    already there gives way.  Returns the written relative paths.
    """
    import uuid as _uuid

    from geoevents.sinks.fs import _fs, list_dirs
    spark = df.sparkSession
    staging = f"{root.rstrip('/')}/_staging-{_uuid.uuid4().hex[:8]}"
    w = (df.repartition(path_col) if repartition else df).write.partitionBy(path_col)
    w = w.option("maxRecordsPerFile", 0)  # a group is one file, whatever the session says
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w.format(fmt).save(staging)
    jvm = spark.sparkContext._jvm
    unescape = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    prefix = f"{path_col}="

    def place(d: str) -> str | None:
        rel = unescape(d[len(prefix):])
        fs, src_dir = _fs(spark, f"{staging}/{d}")
        parts = [p for p in (s.getPath() for s in fs.listStatus(src_dir)) if p.getName().startswith("part-")]
        if not parts:
            return None
        dest = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{rel}")
        fs.mkdirs(dest.getParent())
        if replace and fs.exists(dest):
            fs.delete(dest, False)
        if len(parts) > 1 or not fs.rename(parts[0], dest):
            raise OSError(f"cannot land {rel}: {len(parts)} part file(s) in {staging}/{d}")
        return rel

    # Each file waits for the file system several times, so many are moved at once.
    with ThreadPoolExecutor(MOVES) as pool:
        written = [rel for rel in pool.map(place, [d for d in list_dirs(spark, staging) if d.startswith(prefix)]) if rel]
    fs, st = _fs(spark, staging)
    fs.delete(st, True)
    return written
