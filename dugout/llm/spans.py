"""Vectorised text scanning inside tasks: words, lines and 64-bit hashes of any span.

Spark hands tasks Arrow batches. These helpers view a slice of a string column as one
byte array, find runs of word bytes with a lookup table, and hash any span from prefix
sums, so a whole slice is scanned by a few NumPy passes instead of a loop over words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(2 * n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0], _powers[1]


class SpanHash:
    """Hashes of spans ``[start, end)`` of one array of symbol values."""

    def __init__(self, values: np.ndarray):
        up, self._down = _power_tables(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


class TextSlice:
    """The texts of a few rows as one byte array; row ``i`` is ``bytes[cuts[i]:cuts[i+1]]``."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column, "") if column.null_count else column
        wide = pa.types.is_large_string(column.type)
        offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
        cuts = offsets[column.offset: column.offset + len(column) + 1].astype(np.int64)
        data = column.buffers()[2]
        self.bytes = (np.frombuffer(data, np.uint8)[cuts[0]: cuts[-1]] if data is not None and cuts[-1] > cuts[0]
                      else np.zeros(0, np.uint8))
        self.cuts = cuts - cuts[0]
        self.rows = len(column)

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.cuts, positions, "right") - 1

    def per_row(self, flags: np.ndarray) -> np.ndarray:
        """How many of the flagged bytes each row holds."""
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[self.cuts[1:]] - sums[self.cuts[:-1]]

    def runs(self, flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of flagged bytes; a run never crosses rows."""
        n = len(flags)
        if not n:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        first = np.zeros(n + 1, bool)
        first[self.cuts] = True
        starts = flags.copy()
        starts[1:] &= ~flags[:-1] | first[1:n]
        ends = flags.copy()
        ends[:-1] &= ~flags[1:] | first[1:n]
        return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, TextSlice]]:
    """Cut a string column into slices of whole rows with about ``limit`` bytes each (one
    longer text makes a slice of its own). Yields the first row's number with each."""
    lengths = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < len(column):
        done = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, done + limit, "right")))
        yield start, TextSlice(column.slice(start, stop - start))
        start = stop


def annotate(docs: DataFrame, scan: Callable[[TextSlice], dict[str, np.ndarray]], made: dict[str, str],
             id_col: str, text_col: str) -> DataFrame:
    """``id_col`` and what ``scan`` finds in each text, one row for each row of ``docs``.

    ``made`` names the new columns with their types (long, double, boolean or string).
    """
    types = {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string()}
    ddl = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}" + "".join(f", {c} {t}" for c, t in made.items())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in slices(batch.column(1)):
                found = scan(part)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, part.rows), *[pa.array(found[c], type=types[t]) for c, t in made.items()]],
                    names=[id_col, *made])

    return docs.select(id_col, text_col).mapInArrow(run, ddl)


def filter_texts(docs: DataFrame, keep: Callable[[TextSlice], np.ndarray], text_col: str) -> DataFrame:
    """The rows whose text ``keep`` flags, with all their columns unchanged."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text_col))
            flags = [keep(part) for _, part in slices(column)]
            if flags:
                yield batch.filter(pa.array(np.concatenate(flags)))

    return docs.mapInArrow(run, docs.schema)
