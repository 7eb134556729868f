"""Null-safe access to nested fields by a dotted path such as ``address[0].country``."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

_STEP = re.compile(r"([^.\[\]]+)|\[(\d+)\]")


def _steps(path: str) -> list[str | int]:
    out: list[str | int] = []
    for name, index in _STEP.findall(path):
        out.append(int(index) if index else name)
    return out


def extract_path(schema: StructType, path: str, cast: DataType | str | None = None) -> Column:
    """Column reading ``path`` from a DataFrame with ``schema``.

    Indexes are zero-based.  A missing element, a NULL struct and a path absent
    from the schema all give NULL instead of an analysis or runtime error.
    """
    steps = _steps(path)
    dtype: DataType = schema
    col: Column | None = None
    for step in steps:
        if isinstance(step, int):
            if not isinstance(dtype, ArrayType):
                return F.lit(None).cast(cast or StringType())
            col = F.try_element_at(col, F.lit(step + 1))
            dtype = dtype.elementType
        else:
            if not isinstance(dtype, StructType) or step not in dtype.fieldNames():
                return F.lit(None).cast(cast or StringType())
            col = F.col(step) if col is None else col.getField(step)
            dtype = dtype[step].dataType
    if cast is not None:
        col = col.cast(cast)
    return col
