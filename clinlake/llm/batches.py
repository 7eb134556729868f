"""Arrow-batch plumbing shared by the operators that run Python inside tasks."""

from __future__ import annotations

import gc
from collections.abc import Callable, Hashable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Text bytes that an operator works on at once; longer texts get a slice of their own.
SLICE_BYTES = 2 << 20
#: Bytes of a batch that Spark hands to Python; each task holds a few at a time, in both processes.
BATCH_BYTES = 8 << 20

_SEPARATORS = bytes(range(0x30)) + bytes(range(0x3A, 0x41)) + bytes(range(0x5B, 0x61)) + bytes(range(0x7B, 0x80))
_UPPER, _LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
#: Folds A-Z and turns every ASCII character that is neither letter nor digit into a space.
TO_WORDS = bytes.maketrans(_SEPARATORS + _UPPER, b" " * len(_SEPARATORS) + _LOWER)
#: Folds A-Z only.
TO_LOWER = bytes.maketrans(_UPPER, _LOWER)


def plain_words(text: bytes) -> list[bytes]:
    """Lower-case runs of ASCII letters, digits and non-ASCII characters of a UTF-8 text."""
    return text.translate(TO_WORDS).split()


def texts(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """A string column as UTF-8 bytes, null as empty."""
    return pc.fill_null(batch.column(column).cast(pa.binary()), b"").to_pylist()


_SHARED: dict[Hashable, object] = {}


def shared(key: Hashable, make: Callable[[], object]) -> object:
    """An object that tasks in one Python process share, until a task with another key or none cuts its first slice."""
    if key not in _SHARED:
        _SHARED[key] = make()
    return _SHARED[key]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES, key: Hashable = None) -> Iterator[pa.RecordBatch]:
    """The batches cut so that a slice holds about ``limit`` bytes of ``column``, and one row at least.

    Python processes outlive their tasks. What earlier ones shared under other keys than ``key`` is freed here.
    """
    if others := _SHARED.keys() - {key}:
        for other in others:
            del _SHARED[other]
        gc.collect()
    pa.default_memory_pool().release_unused()
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column).cast(pa.binary())), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(sizes)], strict=True):
            if end > start:
                yield batch.slice(start, end - start)


def append_columns(df: DataFrame, text: str, results: T.StructType,
                   compute: Callable[[pa.RecordBatch], list[pa.Array]], slice_bytes: int = SLICE_BYTES,
                   key: Hashable = None) -> DataFrame:
    """``df`` with the columns of ``results``, which ``compute`` derives from slices of about ``slice_bytes`` of text.

    Runs where the rows are, without a shuffle. A column of ``df`` that has the
    name of a result, in any case, is replaced by it. ``key`` is that of the
    object that ``compute`` shares between tasks, if any. The session's Arrow
    batches are limited to ``BATCH_BYTES``.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    taken = {f.name.lower() for f in results}
    kept = [f for f in df.schema if f.name.lower() not in taken]
    names = [f.name for f in kept] + results.names

    def run(batches):
        for part in slices(batches, text, slice_bytes, key):
            yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), *compute(part)], names=names)

    return df.mapInArrow(run, T.StructType([*kept, *results]))
