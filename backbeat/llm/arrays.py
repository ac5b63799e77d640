"""Helpers that operators share: free column names, and texts of Arrow batches as numpy
arrays for those that run in Python tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Text handled at a time. A longer text is handled alone, so memory follows it.
CHUNK_BYTES = 1 << 20

_FACTOR = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
_BYTES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def unused_names(table: DataFrame, *names: str) -> list[str]:
    """The names, with underscores in front until the table has no such column."""
    taken = {column.lower() for column in table.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        found.append(name)
    return found


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each starts and the last
    ends. Null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[ends[0] : ends[-1]], ends - ends[0]


def chunks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about CHUNK_BYTES of text."""
    for batch in batches:
        _, ends = text_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(ends, ends[first] + CHUNK_BYTES, "right")) - 1
            last = max(last, first + 1)
            yield batch.slice(first, last - first)
            first = last


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class SpanHasher:
    """64-bit hashes of any spans of a byte array, in constant time each.

    A prefix sum of ``byte value x factor^place`` gives a span's sum by one
    subtraction; the factor is odd, so its power can be divided out.
    """

    def __init__(self, data: np.ndarray):
        powers = np.full(len(data) + 1, _FACTOR)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * powers[:-1], out=self.sums[1:])
        self.back = np.full(len(data) + 1, _INVERSE)
        self.back[0] = 1
        self.back = np.multiply.accumulate(self.back)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.back[starts])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lower-cased; other letters stay as they are."""
    return data + (((data >= 65) & (data <= 90)) * np.uint8(32))


def word_spans(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of bytes other than ASCII white space, and the
    number of such words before each text (and in all)."""
    inside = np.ones(len(data) + 2, bool)
    inside[0] = inside[-1] = False
    inside[1:-1] = ~((data == 32) | ((data >= 9) & (data <= 13)))
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    # neighbouring texts have no space between them
    edges = ends[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[1:-1][edges]
    stops[edges - 1] = inside[1:-1][edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, ends)
