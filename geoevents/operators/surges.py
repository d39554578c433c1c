"""Local surges of crime: places and recent months with far more crimes than both explain.

Each task scans the blocks that end in one month.  It holds that month's grid
and those of the months before, whose size the city box and the cell size
bound, and reads the crimes of any block from running sums in four steps.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RADII = range(11)
MONTHS = 6
RESULT = "period string, bin_id string, radius int, months int, crimes long, expected double, llr double"


def running(grid: np.ndarray, margin: int) -> np.ndarray:
    """Sums of all cells before each corner, with a margin for blocks that reach over the edge."""
    out = np.pad(grid, margin).cumsum(axis=0).cumsum(axis=1)
    return np.pad(out, ((1, 0), (1, 0)))


def block_sums(sums: np.ndarray, x: np.ndarray, y: np.ndarray, r: int, margin: int) -> np.ndarray:
    """Sum of the cells at most r from each centre in both directions."""
    x0, x1, y0, y1 = x + margin - r, x + margin + r + 1, y + margin - r, y + margin + r + 1
    return sums[x1, y1] - sums[x0, y1] - sums[x1, y0] + sums[x0, y0]


def likelihood_ratio(c: np.ndarray, e: np.ndarray, n: int) -> np.ndarray:
    """Log likelihood ratio of c crimes where e are expected, of n in all."""
    rest = np.maximum(n - c, 1)  # the second term vanishes where a block holds every crime
    return c * np.log(c / e) + np.where(c < n, (n - c) * np.log(rest / np.maximum(n - e, 1e-300)), 0.0)


def strongest(months: list[np.ndarray], total: np.ndarray) -> tuple | None:
    """Greatest ratio among all blocks: x, y, radius, months, crimes, expected and the ratio; the smallest of equal ones.

    ``months`` are the grids of the end month and of those before it.
    """
    margin, n, best = max(RADII), int(total.sum()), None
    x, y = np.nonzero(total)  # by x, then y
    whole = running(total, margin)
    recent = [running(g, margin) for g in np.cumsum(months, axis=0)]
    for r in RADII:
        place = block_sums(whole, x, y, r, margin)
        for k, sums in enumerate(recent, 1):
            c, e = block_sums(sums, x, y, r, margin), place * int(sums[-1, -1]) / n
            at = np.flatnonzero(c > e)
            if len(at):
                ratio = likelihood_ratio(c[at], e[at], n)
                i = int(ratio.argmax())
                if best is None or ratio[i] > best[-1]:
                    best = (int(x[at[i]]), int(y[at[i]]), r, k, int(c[at[i]]), float(e[at[i]]), float(ratio[i]))
    return best


def surge_scan(crime: DataFrame) -> DataFrame:
    """The strongest surge that ends in each month with crimes; months without any surge have no row."""
    month = F.year("event_date") * 12 + F.month("event_date") - 1
    cells = crime.groupBy("bin_x", "bin_y", month.alias("month")).agg(F.count("*").alias("n")).checkpoint()
    # One row per grid cell of the city box.
    total = cells.groupBy("bin_x", "bin_y").agg(F.sum("n").alias("n")).toPandas()
    if total.empty:
        return crime.sparkSession.createDataFrame([], RESULT)
    west, south = int(total.bin_x.min()), int(total.bin_y.min())
    shape = int(total.bin_x.max()) - west + 1, int(total.bin_y.max()) - south + 1

    def grid(rows: pd.DataFrame) -> np.ndarray:
        out = np.zeros(shape, np.int64)
        out[rows.bin_x - west, rows.bin_y - south] = rows.n
        return out

    sent = crime.sparkSession.sparkContext.broadcast(grid(total))

    def scan(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        end = int(key[0])
        found = strongest([grid(rows[rows.back == k]) for k in range(MONTHS)], sent.value)
        names = [part.split()[0] for part in RESULT.split(", ")]
        if found is None:
            return pd.DataFrame(columns=names)
        x, y, *rest = found
        return pd.DataFrame([(f"{end // 12:04d}-{end % 12 + 1:02d}", f"bin_{x + west}_{y + south}", *rest)], columns=names)

    ends = cells.select(F.col("month").alias("end")).distinct()
    return (cells.withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(MONTHS - 1))))
            .withColumn("end", F.col("month") + F.col("back")).join(ends, "end", "left_semi")
            .groupBy("end").applyInPandas(scan, RESULT))
