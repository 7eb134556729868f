"""Runnable jobs over a folder of input tables, one function per report or step.

Each job takes a ``SparkSession`` and the folder holding the input tables
and returns a lazy DataFrame.  Jobs that take a run time default to
``DEFAULT_RUN_TS`` so reports are repeatable; pass ``run_ts`` to stamp a
real run.
"""

from datetime import datetime, timezone

# Nominal run time used when a job is not given one: the day after the last
# daily extraction held in the archive.
DEFAULT_RUN_TS = datetime(2026, 8, 6, tzinfo=timezone.utc)
