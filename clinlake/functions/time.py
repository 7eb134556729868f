"""Date and instant parsing that never fails and never depends on the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY, YYYY-MM or YYYY-MM-DD; any text after a full date (a time, an offset) is ignored.
DATE_TEXT = r"(?s)^[0-9]{4}(-[0-9]{2}(-[0-9]{2}.*)?)?$"

# An ISO date, or date-time with optional fraction and optional Z / +hh:mm offset.
INSTANT_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$"
)
BARE_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
HAS_OFFSET = r"(Z|[+-][0-9]{2}:[0-9]{2})$"


def parse_date(c: Column) -> Column:
    """Calendar date written at the start of ``c``.

    ``YYYY`` and ``YYYY-MM`` pad to the first day; text after a full date (a
    time and offset) is ignored, with no conversion to UTC; anything else,
    impossible dates included, is NULL.
    """
    padded = F.substring(F.concat(c, F.lit("-01-01")), 1, 10)
    return F.when(c.rlike(DATE_TEXT), F.try_to_date(padded, "yyyy-MM-dd"))


def parse_instant(c: Column) -> Column:
    """UTC instant of an ISO date-time; a stated offset is applied.

    Text without an offset is read as UTC and a bare date is midnight UTC, so
    the result does not depend on the session time zone.  Invalid text is NULL.
    """
    explicit = (
        F.when(c.rlike(BARE_DATE), F.concat(c, F.lit("T00:00:00Z")))
        .when(c.rlike(HAS_OFFSET), c)
        .otherwise(F.concat(c, F.lit("Z")))
    )
    return F.when(c.rlike(INSTANT_TEXT), F.try_to_timestamp(explicit))
