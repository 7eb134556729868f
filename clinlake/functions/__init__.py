"""Column-level building blocks: cleaning, parsing, hashing and naming.

Every function takes and returns ``pyspark.sql.Column`` objects built from
Spark's own expressions, so they stay inside whole-stage code generation.
"""

from clinlake.functions.text import (
    blank_to_null,
    clean_trim,
    coerce_boolean,
    fill_zero,
    reference_to_id,
    standardize_gender,
)
from clinlake.functions.time import parse_date, parse_instant
from clinlake.functions.paths import extract_path

__all__ = [
    "blank_to_null",
    "extract_path",
    "fill_zero",
    "parse_instant",
]
