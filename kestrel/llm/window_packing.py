"""Packing by least squares: documents fill training windows exactly, and few of them are cut."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.arrow_text import text_slices
from kestrel.llm.columns import whole_text
from kestrel.llm.length_plan import fit_repeats, whole_repeats, window_patterns
from kestrel.llm.tokens import ENCODED_BYTES, text_encoder
from kestrel.operators.layout import with_position
from kestrel.session import new_work_dir

PIECES = "id bigint, start bigint, length bigint, doc_tokens bigint, ids_crc32 bigint, ids binary"
PLACES = "piece bigint, id bigint, start bigint, length bigint, doc_tokens bigint, ids_crc32 bigint, sequence_id bigint, offset bigint, skipped bigint"
MOST_BROADCAST = 500_000  # rows of two numbers


class WindowPlan:
    """Where the pieces go, when all of them are ordered by length.

    Pieces of one length fill the slots that patterns have for it, run by run.
    What no pattern can use flows through further windows without a gap and is
    cut where one ends; the last of it fills windows of powers of two.
    """

    def __init__(self, histogram):
        import numpy as np

        self.window = len(histogram) - 1
        patterns = window_patterns(histogram)
        repeats, left = whole_repeats(patterns, fit_repeats(patterns, histogram), histogram)
        used = np.flatnonzero(repeats)
        first_window = np.cumsum(repeats[used]) - repeats[used]
        slots: list[list] = [[] for _ in histogram]
        for pattern, count, window in zip(patterns[used].tolist(), repeats[used].tolist(), first_window.tolist()):
            offset = 0
            for length in filter(None, pattern):
                slots[length].append((count, window, offset))
                offset += length
        runs, position, flow = [], 0, 0
        for length in range(self.window, 0, -1):
            for count, window, offset in slots[length]:
                runs.append((position, window, offset, 0))
                position += count
            if left[length]:
                runs.append((position, -1, flow, length))
                position += int(left[length])
                flow += int(left[length]) * length
        self.runs = np.array(runs, np.int64).reshape(-1, 4)
        self.flowing = int(left[1:].sum())
        self.planned = int(repeats.sum())
        self.full = flow // self.window
        rest, ends = flow % self.window, [self.full * self.window]
        while rest:
            ends.append(ends[-1] + (1 << rest.bit_length() - 1))
            rest -= 1 << rest.bit_length() - 1
        self.last_ends = np.array(ends, np.int64)

    def cuts(self, place: int, length: int) -> Iterator[tuple[int, int, int, int]]:
        """The parts of a piece at a place of the flow: ids skipped, length, window, and offset there."""
        import numpy as np

        skipped = 0
        while skipped < length:
            at = place + skipped
            number, offset = divmod(at, self.window)
            end = (number + 1) * self.window
            if number >= self.full:
                last = int(np.searchsorted(self.last_ends, at, "right"))
                number, offset, end = self.full + last - 1, at - int(self.last_ends[last - 1]), int(self.last_ends[last])
            taken = min(length - skipped, end - at)
            yield skipped, taken, self.planned + number, offset
            skipped += taken


def _window_pieces(docs: DataFrame, tokenizer: str, end_id: int, window: int, id_col: str, text_col: str) -> DataFrame:
    """Each document's ids, cut into full windows and a rest."""
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator) -> Iterator:
        import pyarrow as pa

        encoder = text_encoder(tokenizer)
        schema = pa.schema([(n, pa.int64()) for n in ("id", "start", "length", "doc_tokens", "ids_crc32")] + [("ids", pa.binary())])
        for batch in batches:
            for part in text_slices(batch, size=ENCODED_BYTES):
                rows = []
                for doc, ids in zip(part.column("id").to_pylist(), encoder.encode(part.column("body").to_pylist())):
                    ids += end
                    for start in range(0, len(ids), 4 * window):
                        own = ids[start : start + 4 * window]
                        rows.append((doc, start // 4, len(own) // 4, len(ids) // 4, crc32(own), own))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select(F.col(id_col).cast("long").alias("id"), whole_text(text_col).alias("body")).mapInArrow(cut, PIECES)


def pack_windows(
    docs: DataFrame, tokenizer: str, end_id: int = 0, window: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Place every document's ids in windows of `window` ids, without padding and with few cuts.

    Returns one row per piece: the id, `start` (the document's ids before it),
    `length`, `ids_crc32` (of its little-endian 32-bit ids), `doc_tokens` (all
    ids of the document, `end_id` included), `sequence_id` and `offset` there.
    Null and empty texts are one end id; rows that share an id or have none are
    packed one by one. Only the last few windows are shorter, each a power of two.

    Documents are cut into full windows and a rest. One count per length goes to
    the driver, which plans how rests combine. A piece's place among all pieces,
    ordered by length, then says where it goes: no task packs for others, and a
    length that a third of all documents have is spread like any other.
    """
    import numpy as np

    spark = docs.sparkSession
    path = new_work_dir(spark, "windows")
    pieces = _window_pieces(docs, tokenizer, end_id, window, id_col, text_col)
    pieces = pieces.withColumn("piece", F.monotonically_increasing_id())
    pieces.write.option("compression", "zstd").parquet(path)
    pieces = spark.read.schema(pieces.schema).parquet(path)

    histogram = np.zeros(window + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    plan = WindowPlan(histogram)

    def place(batches: Iterator) -> Iterator:
        import pyarrow as pa

        names = [field.split()[0] for field in PLACES.split(", ")]
        for batch in batches:
            position = batch.column("pos").to_numpy()
            run = plan.runs[np.searchsorted(plan.runs[:, 0], position, "right") - 1]
            nth, flows = position - run[:, 0], run[:, 1] < 0
            table = pa.Table.from_batches([batch]).drop_columns(["pos"])
            whole = table.filter(pa.array(~flows))
            columns = [*whole.columns, *(pa.array(c[~flows]) for c in (run[:, 1] + nth, run[:, 2], np.zeros_like(nth)))]
            yield from pa.Table.from_arrays(columns, names).to_batches()
            rows = []
            for row, at in zip(table.filter(pa.array(flows)).to_pylist(), (run[:, 2] + nth * run[:, 3])[flows].tolist()):
                for skipped, length, sequence, offset in plan.cuts(at, row["length"]):
                    crc = row["ids_crc32"] if length == row["length"] else None
                    start = row["start"] + skipped
                    rows.append((row["piece"], row["id"], start, length, row["doc_tokens"], crc, sequence, offset, skipped))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    sizes = pieces.select("piece", "id", "start", "length", "doc_tokens", "ids_crc32")
    placed = with_position(sizes, [F.desc("length"), F.col("piece")]).select(*sizes.columns, F.col("pos").cast("long"))
    placed = placed.mapInArrow(place, PLACES)
    cut = placed.where("ids_crc32 IS NULL").drop("ids_crc32")
    if plan.flowing <= MOST_BROADCAST:  # at most two rows a piece, and ten for the last windows
        cut = F.broadcast(cut)
    own_ids = F.expr("substring(ids, 4 * int(skipped) + 1, 4 * int(length))")
    cut = pieces.select("piece", "ids").join(cut, "piece").withColumn("ids_crc32", F.crc32(own_ids))
    columns = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return placed.where("ids_crc32 IS NOT NULL").select(columns).unionByName(cut.select(columns)).withColumnRenamed("id", id_col)
