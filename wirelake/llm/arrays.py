"""NumPy helpers that hash the words of a batch of texts at once.

A word is a maximal run of bytes other than the six ASCII blanks.  Words get
64-bit hashes from their bytes; runs of words get hashes from those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANK = np.zeros(256, bool)
BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one (splitmix64 finaliser)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(n: int, start: int = 0) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers."""
    return mix(np.arange(start + 1, start + n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) << np.uint64(20))
LOWER_VALUE = BYTE_VALUE.copy()
LOWER_VALUE[65:91] = BYTE_VALUE[97:123]
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``max_bytes``."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(sizes) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and each row's offsets; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, at, data = texts.buffers()
    at = np.frombuffer(at, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def word_spans(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each row's offsets into them."""
    inside = np.concatenate(([False], ~BLANK[data], [False]))
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    edge = rows[inside[rows] & inside[rows + 1]]  # a word ends one row, another starts the next
    begins[edge] = ends[edge] = True
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends), np.searchsorted(starts, rows)


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word and each row's offsets into them.

    ``lower`` makes A-Z equal to a-z.
    """
    data, rows = text_bytes(texts)
    starts, ends, at = word_spans(data, rows)
    if not len(starts):
        return np.zeros(0, np.uint64), at
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    longest = int((ends - starts).max())
    factor = np.append(seeds(longest), np.uint64(0))
    values = (LOWER_VALUE if lower else BYTE_VALUE)[data[starts[0] :]]
    values *= factor[np.minimum(place, longest)]
    values[BLANK[data[starts[0] :]]] = 0
    return mix(np.add.reduceat(values, starts - starts[0])), at


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words, by the run's first word.

    Runs that cross rows are included; callers leave them out.
    """
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    power = np.full(len(words), BASE, np.uint64)
    power[0] = 1
    np.cumprod(power, out=power)
    back = np.full(n, BASE_INVERSE, np.uint64)
    back[0] = 1
    np.cumprod(back, out=back)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * power)))
    return mix((total[size:] - total[:-size]) * back)


def windows_of_rows(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all runs of ``size`` words inside one row, and their rows."""
    counts = np.maximum(np.diff(at) - size + 1, 0)
    row = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    return np.arange(counts.sum()) - first[row] + at[:-1][row], row


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Least value of each window of ``size`` neighbours."""
    width = 1
    while width * 2 <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def binaries(data: np.ndarray, at: np.ndarray) -> pa.Array:
    """A binary column whose row i holds the bytes of ``data[at[i]:at[i + 1]]``."""
    offsets = (np.asarray(at) * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(np.ascontiguousarray(data))])


def numbers(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """The reverse of :func:`binaries`."""
    data, at = text_bytes(column)
    size = np.dtype(dtype).itemsize
    return np.frombuffer(data.tobytes(), dtype), at // size
