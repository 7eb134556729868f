"""Archive folder and file names derived from page metadata."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw page files and bronze batch files carry the page number in five digits.
RAW_FILE_FORMAT = "page_%05d.json"
BATCH_FILE_FORMAT = "batch_%05d.parquet"


def utc_date_text(ts: Column) -> Column:
    """YYYY-MM-DD of an instant in UTC, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd")


def iso_utc_text(ts: Column) -> Column:
    """An instant written as ISO text in UTC, e.g. 2026-07-01T07:15:00.958224+00:00."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")


def raw_file_name(page_number: Column) -> Column:
    return F.format_string(RAW_FILE_FORMAT, page_number)


def batch_file_name(page_number: Column) -> Column:
    return F.format_string(BATCH_FILE_FORMAT, page_number)


def text_before_t(iso_text: Column) -> Column:
    return F.substring_index(iso_text, "T", 1)
