"""Repeated passages of words: anchors at difference-cover positions find them, whole windows confirm them.

Of any two equal runs of words, some pair of equal anchors starts at a cover
position in both, wherever the runs stand: the cover's differences give every
number modulo the period. So only anchors at cover positions are compared across
the corpus, and windows are looked at where an anchor is shared.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.arrow_text import Words, text_slices
from kestrel.llm.shared_hashes import among, bucket_keys, find_shared, packed, runs_of, shared_keys, text_blocks

PERIOD, COVER = 7, (0, 1, 3)
WINDOWS = "bucket int, block int, hashes binary, first binary, last binary"
FIRSTS = "block int, hashes binary, first binary"
KEPT = "id bigint, n_words bigint, n_removed bigint, body string"


def _anchors(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of each anchor at a cover position of its text."""
    first, hashes = words.windows(length - PERIOD + 1)
    place = first - np.repeat(words.bounds[:-1], words.counts)[first]
    covered = np.isin(place % PERIOD, COVER)
    return first[covered], hashes[covered]


def _covered(marks: np.ndarray, length: int) -> np.ndarray:
    """Words within `length` words from any marked one on."""
    steps = np.zeros(len(marks) + length, np.int32)
    steps[: len(marks)] += marks
    steps[length:] -= marks
    return np.cumsum(steps)[: len(marks)] > 0


def _without(words: Words, removed: np.ndarray):
    """Each text's remaining words, joined by one space."""
    import pyarrow as pa

    owner = np.repeat(np.arange(len(words.counts)), words.counts)
    kept = np.flatnonzero(~removed)
    follows = np.zeros(len(kept), bool)  # has a kept word before it in its text
    follows[1:] = owner[kept][1:] == owner[kept][:-1]
    steps = np.zeros(len(words.data) + 1, np.int8)
    begin = words.starts[kept] - follows
    np.add.at(steps, begin, 1)
    np.add.at(steps, words.ends[kept], -1)
    data = words.data.copy()
    data[words.starts[kept][follows] - 1] = 32
    chosen = np.cumsum(steps[:-1], dtype=np.int8) > 0
    sizes = np.bincount(owner[kept], words.ends[kept] - begin, len(words.counts)).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(data[chosen]))


def _first_holders(table):
    """Answer each block with the smallest id that holds a window, where that is not the block's only one."""
    import pyarrow as pa

    parts = [[np.frombuffer(b, t) for b in table.column(c).to_pylist()] for c, t in (("hashes", np.uint64), ("first", np.int64), ("last", np.int64))]
    sizes = np.array([len(p) for p in parts[0]])
    hashes, first, last = (np.concatenate(p) for p in parts)
    order = np.argsort(hashes, kind="stable")
    bounds = runs_of(hashes[order])
    smallest = np.empty(len(hashes), np.int64)
    smallest[order] = np.repeat(np.minimum.reduceat(first[order], bounds[:-1]), np.diff(bounds))
    rows = []
    for block, end, size in zip(table.column("block").to_pylist(), np.cumsum(sizes), sizes):
        own = slice(end - size, end)
        later = last[own] > smallest[own]
        if later.any():
            rows.append((block, hashes[own][later].tobytes(), smallest[own][later].tobytes()))
    columns = zip(*rows) if rows else [[]] * 3
    return pa.table([pa.array(c, t) for c, t in zip(columns, [pa.int32(), pa.binary(), pa.binary()])], ["block", "hashes", "first"])


def drop_repeated_passages(docs: DataFrame, length: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove words covered by a run of `length` words that also starts in a document with a smaller id.

    Words are runs without white space, compared as they are. Returns one row
    per input row: the id, `n_words`, `n_removed` and the remaining words, joined
    by one space, under the name of the text column. Null and empty texts have no
    words. Rows without an id rank behind all others; rows that share an id never
    remove each other's words.
    """
    if length < PERIOD:
        raise ValueError(f"a run needs at least {PERIOD} words")
    blocks, buckets = text_blocks(docs, id_col, text_col)

    def send_anchors(table):
        keys = [bucket_keys(_anchors(Words(p.column("body")), length)[1], buckets) for p in text_slices(table)]
        return packed(table.column("block")[0].as_py(), np.concatenate(keys))

    def send_windows(texts, answers):
        """The windows around shared anchors, with the smallest and largest id that holds each."""
        import pyarrow as pa

        known = shared_keys(answers)
        hashes, ids = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for part in text_slices(texts) if len(known) else ():
            words = Words(part.column("body"))
            first, anchors = _anchors(words, length)
            marks = np.zeros(len(words.starts) + PERIOD, bool)
            marks[first[among(bucket_keys(anchors, buckets), known)]] = True
            near = _covered(marks[::-1], PERIOD)[::-1]  # windows that start up to a period before a shared anchor
            start, windows = words.windows(length)
            chosen = near[start]
            hashes.append(windows[chosen])
            ids.append(np.repeat(part.column("id").to_numpy(), words.counts)[start[chosen]])
        hashes, ids = np.concatenate(hashes), np.concatenate(ids)
        bucket = hashes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
        order = np.lexsort((ids, hashes, bucket % np.uint64(buckets)))
        hashes, ids, bucket = hashes[order], ids[order], (bucket % np.uint64(buckets))[order]
        bounds = runs_of(hashes)
        distinct, first, last = hashes[bounds[:-1]], ids[bounds[:-1]], ids[bounds[1:] - 1]
        groups = runs_of(bucket[bounds[:-1]])
        block = texts.column("block")[0].as_py() if texts.num_rows else 0
        rows = [
            (int(bucket[bounds[a]]), block, distinct[a:b].tobytes(), first[a:b].tobytes(), last[a:b].tobytes())
            for a, b in zip(groups[:-1], groups[1:])
        ]
        columns = zip(*rows) if rows else [[]] * 5
        types = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["bucket", "block", "hashes", "first", "last"])

    def remove(texts, answers):
        import pyarrow as pa

        hashes = np.concatenate([np.zeros(0, np.uint64)] + [np.frombuffer(b, np.uint64) for b in answers.column("hashes").to_pylist()])
        holder = np.concatenate([np.zeros(0, np.int64)] + [np.frombuffer(b, np.int64) for b in answers.column("first").to_pylist()])
        order = np.argsort(hashes)
        hashes, holder = hashes[order], holder[order]
        out = []
        for part in text_slices(texts):
            words = Words(part.column("body"))
            start, windows = words.windows(length)
            known = np.flatnonzero(among(windows, hashes))
            ids = np.repeat(part.column("id").to_numpy(), words.counts)[start[known]]
            later = holder[np.searchsorted(hashes, windows[known])] < ids
            marks = np.zeros(len(words.starts), bool)
            marks[start[known[later]]] = True
            removed = _covered(marks, length)
            lost = np.bincount(np.repeat(np.arange(len(words.counts)), words.counts)[removed], minlength=len(words.counts))
            columns = [part.column("id").combine_chunks(), pa.array(words.counts.astype(np.int64)), pa.array(lost.astype(np.int64))]
            out.append(pa.table([*columns, _without(words, removed)], ["id", "n_words", "n_removed", "body"]))
        empty = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("body", pa.string())])
        return pa.concat_tables(out) if out else empty.empty_table()

    by_block = blocks.groupBy("block")
    anchors = find_shared(by_block.applyInArrow(send_anchors, "bucket int, block int, hashes binary, again binary"))
    windows = by_block.cogroup(anchors.groupBy("block")).applyInArrow(send_windows, WINDOWS)
    holders = windows.groupBy("bucket").applyInArrow(_first_holders, FIRSTS)
    kept = by_block.cogroup(holders.groupBy("block")).applyInArrow(remove, KEPT)
    number = F.when(F.col("id") != F.lit(2**63 - 1), F.col("id"))
    return kept.select(number.alias(id_col), "n_words", "n_removed", F.col("body").alias(text_col))
