"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from geoevents.session import fresh_dir

#: Text that one step of a Python operator works on at a time.
STEP_BYTES = 4 << 20
BATCH_BYTES = 32 << 20


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The rows, stored once in the shared working folder and read back.

    Cuts lineage: a lost executor costs a new read, not a new computation.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about STEP_BYTES of text, so that memory stays bounded."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // STEP_BYTES)) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
        if b > a:
            yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of an array in a row, and where each text starts and ends; null is empty."""
    flat = pc.fill_null(texts.cast(pa.large_binary()), b"")
    at = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset:flat.offset + len(flat) + 1]
    data = flat.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def annotate(docs: DataFrame, column: str, fields: list[T.StructField],
             start: Callable[[], Callable[[pa.Array], list[pa.Array]]]) -> DataFrame:
    """The rows with columns that Python computes from one text column.

    ``start`` runs once in each task and returns the function from an array
    of texts to one array per field.  A field replaces a column of the same
    name, upper and lower case alike; all other columns pass through.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    source = [c.lower() for c in docs.columns].index(column.lower())
    made = {f.name.lower(): k for k, f in enumerate(fields)}
    layout = [(made.pop(f.name.lower(), None), i, f) for i, f in enumerate(docs.schema.fields)]
    layout += [(k, None, fields[k]) for k in made.values()]
    schema = T.StructType([f if k is None else fields[k] for k, _, f in layout])
    origin = [(k, i) for k, i, _ in layout]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part in slices(batch, source):
                new = compute(part.column(source))
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) if k is None else new[k] for k, i in origin], names=schema.names)

    return docs.mapInArrow(run, schema)
