"""Field-name normalisation.

A landed field name is stripped of surrounding white space, lower-cased, and
every run of characters outside ``a-z``, ``0-9`` and ``_`` becomes one ``_``.
Accents are not folded: ``Catégorie`` becomes ``cat_gorie``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OUTSIDE = re.compile(r"[^a-z0-9_]+")
# The same rule as a Java regular expression, for use inside Spark.
OUTSIDE_PATTERN = "[^a-z0-9_]+"


def normalize_name(name: str) -> str:
    """Normalised form of one field name."""
    return _OUTSIDE.sub("_", name.strip().lower())


def normalize_name_col(name: Column) -> Column:
    """The same normalisation as a Spark expression over a string column."""
    stripped = F.regexp_replace(name, r"(?U)^\s+|\s+$", "")
    return F.regexp_replace(F.lower(stripped), OUTSIDE_PATTERN, "_")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised name in one projection.

    Two columns whose names normalise to the same text are an error that
    names both, since keeping either would silently drop data.
    """
    seen: dict[str, str] = {}
    for c in df.columns:
        n = normalize_name(c)
        if n in seen:
            raise ValueError(f"columns {seen[n]!r} and {c!r} both normalise to {n!r}")
        seen[n] = c
    return df.toDF(*[normalize_name(c) for c in df.columns])


def require_columns(df: DataFrame, required: list[str], dataset: str) -> None:
    """Raise ValueError naming every required column that is missing."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(
            f"{dataset}: missing required column(s) {missing}; present: {sorted(df.columns)}")
