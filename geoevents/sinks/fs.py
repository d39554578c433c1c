"""Small file-system queries through Hadoop's FileSystem API.

Used only for metadata (does a committed table exist, which versions are
there); data always moves through Spark readers and writers, so any URI
scheme the cluster supports works.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` has committed (``_SUCCESS`` marker)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str, recursive: bool = True) -> list[str]:
    """Full paths of the data files under ``path``, hidden files excluded."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    it = fs.listFiles(p, recursive)
    out = []
    while it.hasNext():
        f = it.next().getPath()
        name = f.getName()
        if not name.startswith(("_", ".")):
            out.append(f.toString())
    return sorted(out)


def state_of(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Bytes, number of files and time of last change of a file or folder; differs once data lands."""
    fs, p = _fs(spark, path)
    held = fs.getContentSummary(p)
    return held.getLength(), held.getFileCount(), fs.getFileStatus(p).getModificationTime()


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made itself."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
