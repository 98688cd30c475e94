"""Which hashes occur in more than one place of a corpus, found without moving a row per hash.

Documents are dealt to blocks of bounded size. Each block sends its distinct
hashes to buckets as packed arrays, so a hash that a third of all documents hold
costs one entry per block; a bucket answers each block with those that others
hold too. Blocks and buckets grow in number with the corpus, not in size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.columns import whole_text

BLOCK_BYTES = 16 << 20
BUCKET_BYTES = 48 << 20
LAST = np.iinfo(np.int64).max
PACKED = "bucket int, block int, hashes binary, again binary"
SHARED = "block int, bucket int, hashes binary"
LOW = np.uint64(0xFFFFFFFF)
HIGH = np.uint64(32)


def text_blocks(
    docs: DataFrame, id_col: str, text_col: str, bucket_bytes: int = BUCKET_BYTES, block_bytes: int = BLOCK_BYTES
) -> tuple[DataFrame, int]:
    """`block`, `id` and `body` of each document, and how many buckets suit the corpus; rows without an id rank last."""
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = F.lit(-(-size // block_bytes) or 1)
    number = F.coalesce(F.col(id_col).cast("long"), F.lit(int(LAST)))
    texts = docs.select(number.alias("id"), whole_text(text_col).alias("body"))
    return texts.select(F.pmod(F.xxhash64("id", "body"), blocks).cast("int").alias("block"), "id", "body"), -(-size // bucket_bytes) or 1


def to_bytes(values: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on: those that are mostly zero lie together and compress away."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_bytes(data: bytes, kind) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def sorted_to_bytes(values: np.ndarray) -> bytes:
    """Ascending numbers as the steps between them, which are short where numbers are many."""
    return to_bytes(np.diff(values, prepend=values.dtype.type(0)))


def sorted_from_bytes(data: bytes, kind) -> np.ndarray:
    return np.cumsum(from_bytes(data, kind), dtype=kind)


def bucket_keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket and low half of each hash in one number; within a bucket 32 bits tell hashes apart well enough to filter."""
    return (hashes >> HIGH) % np.uint64(buckets) << HIGH | hashes & LOW


def runs_of(values: np.ndarray) -> np.ndarray:
    """Where each run of equal numbers starts in a sorted array, and its end."""
    return np.concatenate([[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]) if len(values) else np.zeros(1, int)


def packed(block: int, keys: np.ndarray):
    """One row per bucket: the block's distinct keys, and those that it holds more than once."""
    import pyarrow as pa

    keys = np.sort(keys)
    bounds = runs_of(keys)
    distinct, again = keys[bounds[:-1]], keys[bounds[:-1][np.diff(bounds) > 1]]
    groups = runs_of(distinct >> HIGH)
    rows = []
    for start, end in zip(groups[:-1], groups[1:]):
        bucket = int(distinct[start] >> HIGH)
        low, high = np.searchsorted(again, [np.uint64(bucket) << HIGH, np.uint64(bucket + 1) << HIGH])
        rows.append((bucket, block, *(sorted_to_bytes(k.astype(np.uint32)) for k in (distinct[start:end], again[low:high]))))
    columns = zip(*rows) if rows else [[]] * 4
    types = [pa.int32(), pa.int32(), pa.binary(), pa.binary()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["bucket", "block", "hashes", "again"])


def _answer(table):
    import pyarrow as pa

    sent, again = ([sorted_from_bytes(h, np.uint32) for h in table.column(c).to_pylist()] for c in ("hashes", "again"))
    every = np.sort(np.concatenate(sent + again))  # a hash that one block holds twice comes in both lists
    shared = np.unique(every[1:][every[1:] == every[:-1]])
    held = [sorted_to_bytes(own[np.isin(own, shared, assume_unique=True)]) for own in sent]
    return pa.table([table.column("block"), table.column("bucket"), pa.array(held, pa.binary())], ["block", "bucket", "hashes"])


def find_shared(sent: DataFrame) -> DataFrame:
    """For each block and bucket of `packed` rows, the hashes that occur elsewhere or again."""
    return sent.groupBy("bucket").applyInArrow(_answer, SHARED).where(F.length("hashes") > 0)


def shared_keys(table) -> np.ndarray:
    """The sorted keys of one block's answers."""
    keys = [
        sorted_from_bytes(h, np.uint32).astype(np.uint64) | np.uint64(b) << HIGH
        for b, h in zip(table.column("bucket").to_pylist(), table.column("hashes").to_pylist())
    ]
    return np.sort(np.concatenate(keys)) if keys else np.zeros(0, np.uint64)


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array `known`."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values
