"""Flat schemas from short "name type, ..." strings, without a Spark session."""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {"string": T.StringType, "bigint": T.LongType, "long": T.LongType, "int": T.IntegerType,
          "double": T.DoubleType, "boolean": T.BooleanType, "timestamp": T.TimestampType,
          "date": T.DateType}


def flat_schema(spec: str) -> T.StructType:
    """``"a string, b bigint"`` as a StructType of nullable fields."""
    fields = []
    for part in spec.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _TYPES[typ.lower()](), True))
    return T.StructType(fields)
