"""Repeated byte strings: every byte covered by a long string that stands earlier in the corpus goes.

A window is `length` consecutive bytes of one text; its first holder is the
smallest (id, position) where it starts. Three rounds find the windows that are
not their own first holder, and each looks only at what the one before left:

1. Texts are cut into chunks where their own content says so, so equal passages
   are cut alike. A chunk with the bytes its last window needs is compared as a
   whole; if it stands earlier, so do all its windows.
2. Of the other windows, anchors at difference-cover positions are compared.
   Equal windows share one, so windows without a shared anchor stay.
3. The few windows left are compared one by one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.arrow_text import byte_weights, range_hashes, text_bytes, text_slices
from kestrel.llm.shared_hashes import (
    LAST,
    among,
    bucket_keys,
    find_shared,
    from_bytes,
    packed,
    runs_of,
    shared_keys,
    sorted_from_bytes,
    sorted_to_bytes,
    text_blocks,
    to_bytes,
)

# The differences of these eight positions give every number modulo 57 once.
PERIOD, COVER = 57, (1, 2, 4, 14, 33, 37, 44, 53)
CUT_BYTES, CUT_MASK = 8, np.uint64(63)
TEXT_PER_BUCKET = 16 << 20  # windows come with their holders, so a bucket serves less text than one of plain keys
SENT = "bucket int, block int, hashes binary, ids binary, places binary, several binary"
FIRSTS = "block int, round int, hashes binary, ids binary, places binary"
KEPT = "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, body binary"


class Bytes:
    """The bytes of a slice of texts, with the owner and place of each."""

    def __init__(self, part):
        self.data, self.offsets = text_bytes(part.column("body"))
        self.values = byte_weights()[self.data]
        self.sizes = np.diff(self.offsets)
        self.place = np.arange(len(self.data)) - np.repeat(self.offsets[:-1], self.sizes)
        self.left = np.repeat(self.offsets[1:], self.sizes) - np.arange(len(self.data))
        self.id = np.repeat(part.column("id").to_numpy(), self.sizes)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return range_hashes(self.values, starts, ends)

    def chunks(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First window, end of windows and hash of each chunk whose last window is whole."""
        starts = np.flatnonzero(self.left >= CUT_BYTES)
        cuts = starts[self.hashes(starts, starts + CUT_BYTES) & CUT_MASK == 0]
        first, end = cuts[:-1], cuts[1:]
        fits = (self.place[end] - self.place[first] == end - first) & (self.left[end] >= length - 1)
        first, end = first[fits], end[fits]
        return first, end, self.hashes(first, end + length - 1)


def _send(block: int, hashes: np.ndarray, ids: np.ndarray, places: np.ndarray, buckets: int):
    """One row per bucket: each hash once with its first holder in this block, and whether there are several."""
    import pyarrow as pa

    order = np.lexsort((places, ids, hashes))
    hashes, ids, places = hashes[order], ids[order], places[order]
    bucket = (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)  # ranges of hashes, so that steps stay short
    bounds = runs_of(hashes)
    first, several = bounds[:-1], np.diff(bounds) > 1
    groups = runs_of(bucket[first])
    rows = [
        (int(bucket[first[a]]), block, sorted_to_bytes(hashes[first[a:b]]), *map(to_bytes, (ids[first[a:b]], places[first[a:b]], several[a:b])))
        for a, b in zip(groups[:-1], groups[1:])
    ]
    columns = zip(*rows) if rows else [[]] * 6
    types = [pa.int32()] * 2 + [pa.binary()] * 4
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["bucket", "block", "hashes", "ids", "places", "several"])


def _joined(table, column: str, kind) -> np.ndarray:
    read = sorted_from_bytes if column == "hashes" else from_bytes
    return np.concatenate([np.zeros(0, kind)] + [read(b, kind) for b in table.column(column).to_pylist()])


def _first_holders(number: int):
    """Answers each block with the first holder of those of its hashes that stand in several places; place -1 is any earlier one."""

    def answer(table):
        import pyarrow as pa

        hashes, ids = _joined(table, "hashes", np.uint64), _joined(table, "ids", np.int64)
        places, several = _joined(table, "places", np.int32), _joined(table, "several", bool)
        order = np.lexsort((places, ids, hashes))
        bounds = runs_of(hashes[order])
        holder = np.empty(len(order), np.int64)
        holder[order] = np.repeat(order[bounds[:-1]], np.diff(bounds))
        earlier = (ids[holder] != ids) | (places[holder] != places)
        wanted = several | earlier
        ids, places = np.where(earlier, 0, ids), np.where(earlier, np.int32(-1), places)
        rows, start = [], 0
        for block, sent in zip(table.column("block").to_pylist(), table.column("hashes").to_pylist()):
            own = np.arange(start, start := start + len(sent) // 8)
            own = own[wanted[own]]
            if len(own):
                rows.append((block, number, sorted_to_bytes(hashes[own]), to_bytes(ids[own]), to_bytes(places[own])))
        columns = zip(*rows) if rows else [[]] * 5
        types = [pa.int32()] * 2 + [pa.binary()] * 3
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["block", "round", "hashes", "ids", "places"])

    return answer


class Firsts:
    """First holders that one round found for a block."""

    def __init__(self, answers, number: int):
        import pyarrow.compute as pc

        own = answers.filter(pc.equal(answers.column("round"), number))
        hashes, ids, places = (_joined(own, c, t) for c, t in (("hashes", np.uint64), ("ids", np.int64), ("places", np.int32)))
        order = np.argsort(hashes)
        self.hashes, self.ids, self.places = hashes[order], ids[order], places[order]

    def stands_earlier(self, hashes: np.ndarray, ids: np.ndarray, places: np.ndarray) -> np.ndarray:
        found = among(hashes, self.hashes)
        at = np.searchsorted(self.hashes, hashes[found])
        found[found] = (self.ids[at] != ids[found]) | (self.places[at] != places[found])
        return found


def _marked(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of `size` positions some range covers."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0


def drop_repeated_bytes(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each byte covered by a string of `length` bytes that also starts earlier.

    Earlier means in a document with a smaller id, or before it in the same one.
    Returns one row per input row: the id, `n_bytes`, `n_removed`, `n_spans`
    (removed runs) and the remaining bytes, as binary since a cut may split a
    character, under the name of the text column. Null and empty texts have no
    bytes. Rows without an id rank last. Of rows that share an id, none loses a
    string to another that holds it at the same place.
    """
    if length < PERIOD + CUT_BYTES:
        raise ValueError(f"a string needs at least {PERIOD + CUT_BYTES} bytes")
    blocks, buckets = text_blocks(docs, id_col, text_col, TEXT_PER_BUCKET)
    anchor = length - PERIOD + 1

    def number_of(table) -> int:
        return table.column("block")[0].as_py() if table.num_rows else 0

    def send(block: int, parts: list):
        hashes, ids, places = (np.concatenate([np.zeros(0, t), *c]) for c, t in zip(zip(*parts) if parts else [[]] * 3, (np.uint64, np.int64, np.int32)))
        return _send(block, hashes, ids, places.astype(np.int32), buckets)

    def send_chunks(texts):
        parts = []
        for text in map(Bytes, text_slices(texts)):
            first, _, hashes = text.chunks(length)
            parts.append((hashes, text.id[first], text.place[first]))
        return send(number_of(texts), parts)

    def open_windows(text: Bytes, chunks: Firsts) -> np.ndarray:
        """Which positions start a window that no repeated chunk has settled."""
        first, end, hashes = text.chunks(length)
        settled = chunks.stands_earlier(hashes, text.id[first], text.place[first])
        return (text.left >= length) & ~_marked(first[settled], end[settled], len(text.data))

    def anchors(text: Bytes, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cover positions inside open windows, and their anchors' keys."""
        starts = np.flatnonzero(windows)
        near = _marked(starts, np.minimum(starts + PERIOD, len(windows)), len(windows))
        at = np.flatnonzero(near & (text.left >= anchor) & np.isin(text.place % PERIOD, COVER))
        return at, bucket_keys(text.hashes(at, at + anchor), buckets)

    def send_anchors(texts, answers):
        chunks = Firsts(answers, 1)
        keys = [anchors(text, open_windows(text, chunks))[1] for text in map(Bytes, text_slices(texts))]
        return packed(number_of(texts), np.concatenate([np.zeros(0, np.uint64), *keys]))

    def left_windows(text: Bytes, chunks: Firsts, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        windows = open_windows(text, chunks)
        at, keys = anchors(text, windows)
        at = at[among(keys, known)]
        starts = np.flatnonzero(windows & _marked(np.maximum(at - PERIOD + 1, 0), at + 1, len(windows)))
        return starts, text.hashes(starts, starts + length)

    def send_windows(texts, answers):
        chunks, known, parts = Firsts(answers, 1), shared_of(answers), []
        for text in map(Bytes, text_slices(texts)):
            starts, hashes = left_windows(text, chunks, known)
            parts.append((hashes, text.id[starts], text.place[starts]))
        return send(number_of(texts), parts)

    def shared_of(answers) -> np.ndarray:
        import pyarrow.compute as pc

        return shared_keys(answers.filter(pc.equal(answers.column("round"), 2)))

    def remove(texts, answers):
        import pyarrow as pa

        chunks, known, windows, out = Firsts(answers, 1), shared_of(answers), Firsts(answers, 3), []
        for part in text_slices(texts):
            text = Bytes(part)
            starts, hashes = left_windows(text, chunks, known)
            later = starts[windows.stands_earlier(hashes, text.id[starts], text.place[starts])]
            whole = (text.left >= length) & ~open_windows(text, chunks)
            later = np.concatenate([later, np.flatnonzero(whole)])
            gone = _marked(later, later + length, len(text.data))
            opens = gone.copy()
            opens[1:] &= ~gone[:-1] | (text.place[1:] == 0)
            lost, spans = (np.diff(np.concatenate([[0], np.cumsum(marks)])[text.offsets]) for marks in (gone, opens))
            offsets = np.concatenate([[0], np.cumsum(text.sizes - lost)]).astype(np.int32)
            body = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(text.data[~gone])])
            columns = [part.column("id").combine_chunks(), pa.array(text.sizes), pa.array(lost), pa.array(spans), body]
            out.append(pa.table(columns, ["id", "n_bytes", "n_removed", "n_spans", "body"]))
        empty = pa.schema([(c, pa.int64()) for c in ("id", "n_bytes", "n_removed", "n_spans")] + [("body", pa.binary())])
        return pa.concat_tables(out) if out else empty.empty_table()

    texts = blocks.groupBy("block")
    first = texts.applyInArrow(send_chunks, SENT).groupBy("bucket").applyInArrow(_first_holders(1), FIRSTS)
    shared = find_shared(texts.cogroup(first.groupBy("block")).applyInArrow(send_anchors, "bucket int, block int, hashes binary, again binary"))
    answers = first.unionByName(shared.withColumn("round", F.lit(2)), allowMissingColumns=True)
    last = texts.cogroup(answers.groupBy("block")).applyInArrow(send_windows, SENT).groupBy("bucket").applyInArrow(_first_holders(3), FIRSTS)
    answers = answers.unionByName(last, allowMissingColumns=True)
    kept = texts.cogroup(answers.groupBy("block")).applyInArrow(remove, KEPT)
    return kept.select(F.nullif("id", F.lit(int(LAST))).alias(id_col), "n_bytes", "n_removed", "n_spans", F.col("body").alias(text_col))
