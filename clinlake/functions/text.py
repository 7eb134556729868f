"""Text cleaning rules used by the silver and gold layers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard gender values keyed by their trimmed lower-case spelling; anything
# else (other, unknown, blank, NULL) maps to UNKNOWN_GENDER.
GENDER_VALUES = {"male": "Male", "female": "Female"}
UNKNOWN_GENDER = "Unknown"

# The type prefix stripped from subject references to obtain a patient id.
PATIENT_PREFIX = "Patient/"


def clean_trim(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and no-break spaces stay."""
    return F.trim(c)


def blank_to_null(c: Column) -> Column:
    """Trim, then turn the empty string into NULL."""
    return F.nullif(F.trim(c), F.lit(""))


def standardize_gender(c: Column) -> Column:
    """Case- and space-insensitive Male / Female; everything else is Unknown."""
    key = F.lower(F.trim(c))
    out = None
    for raw, standard in GENDER_VALUES.items():
        out = (F.when(key == raw, F.lit(standard)) if out is None
               else out.when(key == raw, F.lit(standard)))
    return out.otherwise(F.lit(UNKNOWN_GENDER))


def coerce_boolean(c: Column) -> Column:
    """True only when the untrimmed lower-case text is ``true``; never NULL."""
    return F.lower(c.cast("string")).eqNullSafe(F.lit("true"))


def reference_to_id(c: Column, prefix: str = PATIENT_PREFIX) -> Column:
    """Remove every occurrence of ``prefix`` (case-sensitive, unanchored)."""
    return F.replace(c, F.lit(prefix), F.lit(""))


def fill_zero(c: Column) -> Column:
    """A missing count becomes 0."""
    return F.coalesce(c, F.lit(0).cast("bigint"))
