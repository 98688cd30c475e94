"""Texts in Arrow batches as numpy arrays: slices of bounded size, words, and hashes of runs of words."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

SLICE_BYTES = 2 << 20


def text_slices(batch, column: str = "body", size: int = SLICE_BYTES) -> Iterator:
    """Parts of a record batch or table with about `size` bytes of text each; a longer text stands alone."""
    import numpy as np
    import pyarrow.compute as pc

    if not batch.num_rows:
        return
    sizes = pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        before = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(start, stop - start)
        start = stop


WHITE_SPACE = b" \t\n\x0b\x0c\r"


@cache
def _tables():
    """Per byte: is it white space, its A-Z lower-cased form, and a random weight."""
    import numpy as np

    space, lower = np.zeros(256, bool), np.arange(256, dtype=np.uint8)
    space[list(WHITE_SPACE)] = True
    lower[65:91] += 32
    return space, lower, np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


_BASE = 0x5851F42D4C957F2D
_powers: list = []


def _powers_of_base(count: int):
    """Powers of an odd number and of its inverse modulo 2**64."""
    import numpy as np

    if not _powers or len(_powers[0]) < count:
        _powers.clear()
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            factors = np.full(count, base, np.uint64)
            factors[0] = 1
            _powers.append(np.multiply.accumulate(factors))
    return _powers[0][:count], _powers[1][:count]


def mix(values):
    """Spread the bits of 64-bit hashes."""
    import numpy as np

    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def range_hashes(values, starts, ends):
    """A hash of values[start:end] for each range, equal for equal content wherever it stands."""
    import numpy as np

    powers, inverse = _powers_of_base(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def text_bytes(column):
    """The bytes of a string column without copying, and the offset of each text in them (one more than texts)."""
    import numpy as np
    import pyarrow as pa

    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


class Words:
    """The words (runs without white space) of a column of texts: places, hashes and owners."""

    def __init__(self, column, lower_case: bool = False):
        import numpy as np

        space, lower, weights = _tables()
        self.data, self.offsets = text_bytes(column)
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~space[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        self.starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
        self.ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
        data = lower[self.data] if lower_case else self.data
        self.hashes = range_hashes(weights[data], self.starts, self.ends)
        self.bounds = np.searchsorted(self.starts, self.offsets)  # first word of each text, and one more
        self.counts = np.diff(self.bounds)

    def windows(self, length: int):
        """First word and hash of every run of `length` words within one text."""
        import numpy as np

        last = np.repeat(self.bounds[1:], self.counts)  # behind the last word of the same text
        first = np.arange(len(self.starts))
        first = first[first + length <= last]
        return first, range_hashes(self.hashes, first, first + length)


def byte_weights():
    """A random odd number for each byte, from which hashes are made."""
    return _tables()[2]
