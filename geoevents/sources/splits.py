"""Large CSV and JSON files read by many tasks, although lines do not bound their records.

Whether a byte is data or structure depends on the quotes and brackets before
it.  Tasks first count these in chunks of each file; running totals over the
chunks then tell every chunk in which state it begins, and tasks cut it into
records.  A record belongs to the chunk in which the one before it ends, so
each is read once, and memory holds a chunk and one record beyond it.

Files are uncompressed UTF-8, on any file system that Arrow reaches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs as afs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoevents.session import work_dir

CHUNK = 4 << 20
#: Bytes of records that a task hands to Spark at once.  Spark keeps them outside its heap, in buffers
#: that it holds on to, so many large ones add up.
BATCH = 1 << 20
#: Bytes first read beyond a chunk for the end of its last record.
BEYOND = 1 << 16
QUOTE, BACKSLASH, NEWLINE, COMMA = b'"\\\n,'
#: Change of depth at each byte of JSON outside strings.
STEP = np.zeros(256, np.int8)
STEP[list(b"[{")], STEP[list(b"]}")] = 1, -1
STRUCTURE = STEP != 0
STRUCTURE[COMMA] = True

STATE = "path string, size long, start long, end long, "
RECORDS = "path string, at long, value string"


class File:
    """Reads of any part of one file."""

    def __init__(self, path: str, size: int):
        local = path.removeprefix("file:") if path.startswith("file:") else None
        system, name = afs.FileSystem.from_uri("/" + local.lstrip("/") if local else quote(path, safe="/:@"))
        self.handle, self.size = system.open_input_file(name), size

    def __enter__(self) -> File:
        return self

    def __exit__(self, *_) -> None:
        self.handle.close()

    def read(self, start: int, end: int) -> bytes:
        self.handle.seek(start)
        return self.handle.read(min(end, self.size) - start)

    def before(self, at: int, skipped: bytes, more: int = 0) -> bytes:
        """The bytes before a place, back to ``more`` bytes before the last one that is not ``skipped``."""
        back = 64
        while True:
            text = self.read(max(0, at - back), at)
            if len(text.rstrip(skipped)) > more or back >= at:
                return text
            back *= 8


def string_quotes(file: File, at: int, codes: np.ndarray) -> np.ndarray:
    """Places of the quotes that begin or end a JSON string: those after an even number of backslashes."""
    quotes = np.flatnonzero(codes == QUOTE)
    slashes = np.flatnonzero(codes == BACKSLASH)
    earlier = file.before(at, b"\\")
    pending = len(earlier) - len(earlier.rstrip(b"\\"))
    if pending:  # a run of backslashes goes on from the chunk before
        slashes = np.append(-1, slashes)
    if not len(slashes):
        return quotes
    order = np.arange(len(slashes))
    begins = np.maximum.accumulate(np.where(np.diff(slashes, prepend=-9) != 1, order, 0))
    length = order - begins + 1 + np.where((begins == 0) & bool(pending), pending - 1, 0)
    last = np.searchsorted(slashes, quotes) - 1
    escaped = (last >= 0) & (slashes[last] == quotes - 1) & (length[last] % 2 == 1)
    return quotes[~escaped]


def outside(places: np.ndarray, quotes: np.ndarray, quoted: int) -> np.ndarray:
    """Those places that do not lie between quotes."""
    return places[(np.searchsorted(quotes, places) + quoted) % 2 == 0]


def structure(file: File, at: int, codes: np.ndarray, quoted: int, depth: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Places of brackets and commas outside JSON strings, the depth after each, and whether a string is open at the end."""
    quotes = string_quotes(file, at, codes)
    places = outside(np.flatnonzero(STRUCTURE[codes]), quotes, quoted)
    return places, depth + np.cumsum(STEP[codes[places]], dtype=np.int64), (quoted + len(quotes)) % 2


def slices(rows: pa.RecordBatch, size: int = BATCH) -> Iterator[pa.RecordBatch]:
    """The rows in batches of about ``size`` bytes, at least a row each."""
    step = max(1, rows.num_rows * size // max(rows.nbytes, 1))
    for at in range(0, rows.num_rows, step):
        yield rows.slice(at, step)


def in_chunks(chunks: DataFrame, schema: str, work: Callable[[File, dict], Iterator[dict[str, list | pa.Array]]]) -> DataFrame:
    """What ``work`` yields for each chunk, columns of rows; chunks are dealt out to all task slots."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with File(row["path"], row["size"]) as file:
                    for found in work(file, row):
                        yield from slices(pa.RecordBatch.from_arrays([pa.array(found[n]) for n in names], names=names))

    slots = chunks.sparkSession.sparkContext.defaultParallelism
    return chunks.repartition(4 * slots).mapInArrow(run, schema)


def files_of(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Path and size of every file that holds something; a compressed one is an error."""
    refused = F.raise_error(F.concat(F.lit("compressed files cannot be split: "), F.col("path")))
    path = F.when(F.col("path").rlike(r"(?i)\.(gz|bz2|zst|lz4|snappy|deflate|xz|zip)$"), refused).otherwise(F.col("path"))
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
            .where("length > 0").select(path.alias("path"), F.col("length").alias("size")))


def chunks_of(files: DataFrame, chunk: int) -> DataFrame:
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(chunk).cast("long")))
    return files.select("path", "size", start.alias("start")).withColumn("end", F.least(F.col("start") + chunk, "size"))


def running(column: str) -> F.Column:
    """Total over the chunks of the file before this one."""
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column).over(before), F.lit(0))


def cut(file: File, row: dict, first: int, last: int,
        ends_in: Callable[[int, np.ndarray, tuple], tuple[np.ndarray, tuple]], state: tuple) -> Iterator[dict]:
    """The records of a chunk that lie between the bytes ``first`` and ``last`` of the file.

    ``ends_in`` finds the bytes between records in a part of the file, given
    the state in which it begins, and returns the state at its end.
    """
    start, end = row["start"], row["end"]

    def ends(at: int, data: bytes) -> np.ndarray:
        nonlocal state
        found, state = ends_in(at, np.frombuffer(data, np.uint8), state)
        found = found + at
        stop = [last] if at <= last < at + len(data) else []
        return np.append(found[(found > first) & (found < last)], stop).astype(np.int64)

    parts = [file.read(start, end)]
    cuts = ends(start, parts[0])
    if start <= first < end or first < 0 == start:
        cuts = np.append(first, cuts)
    if not len(cuts) or cuts[0] == last:
        return
    at, step = end, BEYOND
    while cuts[-1] != last:
        if at >= file.size:
            cuts = np.append(cuts, last)
            break
        parts.append(file.read(at, at + step))
        if len(found := ends(at, parts[-1])):
            cuts = np.append(cuts, found[0])
            break
        at, step = at + len(parts[-1]), 2 * step
    # Records and the bytes between them take turns.
    bounds = np.column_stack([cuts[:-1] + 1, cuts[1:]]).ravel()
    text = pa.Array.from_buffers(pa.string(), len(bounds) - 1, [
        None, pa.py_buffer((bounds - start).astype(np.int32)), pa.py_buffer(b"".join(parts))])
    values = text.take(pa.array(np.arange(0, len(bounds) - 1, 2)))
    yield {"path": [row["path"]] * len(values), "at": cuts[:-1] + 1, "value": values}


def csv_cuts(file: File, row: dict) -> Iterator[dict]:
    def ends_in(at: int, codes: np.ndarray, state: tuple) -> tuple[np.ndarray, tuple]:
        quotes = np.flatnonzero(codes == QUOTE)
        return outside(np.flatnonzero(codes == NEWLINE), quotes, state[0]), ((state[0] + len(quotes)) % 2,)

    return cut(file, row, -1, file.size, ends_in, (row["quoted"],))


def csv_records(spark: SparkSession, paths: str | list[str], chunk: int = CHUNK) -> DataFrame:
    """Text of every record of CSV files, with its file and byte offset; the header is the one at 0.

    Fields that hold a quote or a line break are quoted, and quotes in them
    doubled.  Empty lines are no records.
    """
    def count(file: File, row: dict) -> Iterator[dict]:
        odd = np.count_nonzero(np.frombuffer(file.read(row["start"], row["end"]), np.uint8) == QUOTE) % 2
        yield {k: [v] for k, v in row.items()} | {"odd": [odd]}

    counted = in_chunks(chunks_of(files_of(spark, paths), chunk), STATE + "odd long", count)
    begun = counted.withColumn("quoted", running("odd") % 2)
    return whole_lines(in_chunks(begun, RECORDS, csv_cuts))


def whole_lines(records: DataFrame) -> DataFrame:
    """Records without the carriage return of their line end; empty ones go."""
    return records.withColumn("value", F.regexp_replace("value", r"\r\z", "")).where("value != ''")


def csv_headers(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The first record of every CSV file; no more than it is read."""
    first = files_of(spark, paths).selectExpr("path", "size", "0L AS start", "1L AS end", "0L AS quoted")
    return whole_lines(in_chunks(first, RECORDS, csv_cuts)).where("at = 0")


def json_elements(spark: SparkSession, paths: str | list[str], member: str | None = None, chunk: int = CHUNK) -> DataFrame:
    """Text of every element of one array in each JSON file, with its file and byte offset.

    The array is the whole file or, if ``member`` is given, that member of
    the object which the file holds.  A file without it is an error.
    """
    level = 0 if member is None else 1
    work_dir(spark)  # names the folder of checkpoints
    files = files_of(spark, paths)

    def count(file: File, row: dict) -> Iterator[dict]:
        codes = np.frombuffer(file.read(row["start"], row["end"]), np.uint8)
        quotes = string_quotes(file, row["start"], codes)
        places = np.flatnonzero(STEP[codes])
        steps = [np.cumsum(STEP[codes[outside(places, quotes, quoted)]], dtype=np.int64) for quoted in (0, 1)]
        yield {k: [v] for k, v in row.items()} | {
            "odd": [len(quotes) % 2], "change": [[int(s[-1]) if len(s) else 0 for s in steps]],
            "low": [[int(min(s.min(initial=0), 0)) for s in steps]]}

    counted = in_chunks(chunks_of(files, chunk), STATE + "odd long, change array<long>, low array<long>", count)
    begun = (counted.withColumn("quoted", running("odd") % 2)
             .withColumn("change", F.get("change", F.col("quoted"))).withColumn("depth", running("change"))
             .withColumn("low", F.col("depth") + F.get("low", F.col("quoted")))
             .select("path", "size", "start", "end", "quoted", "depth", "low").checkpoint())

    def bounds(file: File, row: dict) -> Iterator[dict]:
        """Where arrays of the wanted depth begin (those of the wanted name) and end."""
        codes = np.frombuffer(file.read(row["start"], row["end"]), np.uint8)
        places, depths, _ = structure(file, row["start"], codes, row["quoted"], row["depth"])
        steps = STEP[codes[places]]
        found = [(int(p) + row["start"], int(s)) for p, s in zip(
            *(x[(steps != 0) & (depths - (steps > 0) == level)] for x in (places, steps)))]
        named = [(p, s) for p, s in found if s < 0 or codes[p - row["start"]] == ord("[") and called(file, p)]
        if named:
            yield {"path": [row["path"]] * len(named), "at": [p for p, _ in named], "step": [s for _, s in named]}

    def called(file: File, at: int) -> bool:
        if member is None:
            return True
        key = f'"{member}"'.encode()
        text = file.before(at, b" \t\r\n:", len(key)).rstrip(b" \t\r\n")
        return text.endswith(b":") and text[:-1].rstrip(b" \t\r\n").endswith(key)

    # Few chunks of a large file reach out of its array.
    edges = in_chunks(begun.where(F.col("low") <= level), "path string, at long, step long", bounds)
    close = F.lead("at").over(Window.partitionBy("path").orderBy("at"))
    arrays = (edges.withColumn("close", close).where("step = 1").groupBy("path")
              .agg(F.max(F.struct("at", "close")).alias("array")))
    what = "no array" if member is None else f"no array '{member}'"
    missing = F.raise_error(F.concat(F.lit(f"{what} in "), F.col("path")))
    chosen = begun.join(arrays, "path", "left").withColumn(
        "first", F.coalesce("array.at", missing)).withColumn(
        "last", F.coalesce("array.close", F.raise_error(F.concat(F.lit("the array has no end in "), F.col("path")))))

    def elements(file: File, row: dict) -> Iterator[dict]:
        def ends_in(at: int, codes: np.ndarray, state: tuple) -> tuple[np.ndarray, tuple]:
            places, depths, quoted = structure(file, at, codes, *state)
            commas = places[(codes[places] == COMMA) & (depths == level + 1)]
            return commas, (quoted, int(depths[-1]) if len(depths) else state[1])

        return cut(file, row, row["first"], row["last"], ends_in, (row["quoted"], row["depth"]))

    return in_chunks(chosen.drop("array"), RECORDS, elements).where(~F.col("value").rlike(r"^\s*$"))
