"""Order-insensitive content fingerprints of whole tables.

Each row is serialised canonically (struct fields sorted by name at every
depth, NULLs kept) and hashed; the row digests are folded into sums, which
are commutative, so the fingerprint does not depend on row order, file
split or partition count, and Spark computes it with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, TimestampType

# The row digest is cut into this many 60-bit lanes; each lane is summed
# separately, so the multiset hash carries 240 bits.
LANES = 4
LANE_HEX = 15


def sorted_fields(c: Column, dtype: DataType) -> Column:
    """Rebuild ``c`` with struct fields in name order at every depth, and instants as microseconds.

    JSON text keeps only milliseconds of a timestamp.
    """
    if isinstance(dtype, TimestampType):
        return F.unix_micros(c)
    if isinstance(dtype, StructType):
        names = sorted(dtype.fieldNames())
        inner = F.struct(*[sorted_fields(c.getField(n), dtype[n].dataType).alias(n) for n in names])
        return F.when(c.isNotNull(), inner)
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, (StructType, ArrayType, MapType, TimestampType)):
        return F.transform(c, lambda x: sorted_fields(x, dtype.elementType))
    if isinstance(dtype, MapType):
        return F.transform_values(c, lambda _, v: sorted_fields(v, dtype.valueType))
    return c


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a row's canonical JSON, with columns and fields in name order."""
    cols = sorted(df.schema.fieldNames())
    record = F.struct(*[sorted_fields(F.col(f"`{n}`"), df.schema[n].dataType).alias(n) for n in cols])
    return F.sha2(F.to_json(record, {"ignoreNullFields": "false"}), 256)


def fingerprint_aggs(digest: Column) -> list[Column]:
    """Aggregate expressions whose values together fingerprint a multiset of digests."""
    lanes = []
    for i in range(LANES):
        lane = F.conv(F.substring(digest, i * LANE_HEX + 1, LANE_HEX), 16, 10).cast("decimal(38,0)")
        lanes.append(F.sum(lane).alias(f"lane{i}"))
    return lanes


def fingerprint_text(rows: Column, lanes: list[Column]) -> Column:
    """Lowercase hex fingerprint from a row count and the summed lanes."""
    return F.sha2(F.concat_ws(":", rows.cast("string"), *[l.cast("string") for l in lanes]), 256)
