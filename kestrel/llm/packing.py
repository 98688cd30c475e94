"""Best-fit packing: documents become training sequences of a fixed length with little padding."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.arrow_text import text_slices
from kestrel.llm.columns import whole_text
from kestrel.llm.tokens import ENCODED_BYTES, text_encoder
from kestrel.session import new_work_dir

OPEN_BINS = 16_384
SEQUENCES_PER_PACKER = 10_000
PIECES = "id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


class OpenBins:
    """A fixed number of open bins, found through a bitset of their free spaces.

    An item goes to the open bin that it fills best, else to a new one. When all
    bins are open, the fullest closes to make room.
    """

    def __init__(self, size: int, most: int = OPEN_BINS):
        self.size, self.most = size, most
        self.by_free: list[list[int]] = [[] for _ in range(size + 1)]
        self.free_spaces = 0
        self.open = self.made = 0

    def _take(self, free: int) -> int:
        bins = self.by_free[free]
        found = bins.pop()
        if not bins:
            self.free_spaces ^= 1 << free
        self.open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """Put an item into a bin; returns the bin and the item's offset in it."""
        fitting = self.free_spaces >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            found = self._take(free)
        else:
            if self.open == self.most:
                self._take((self.free_spaces & -self.free_spaces).bit_length() - 1)
            found, free = self.made, self.size
            self.made += 1
        left = free - length
        if left:
            self.by_free[left].append(found)
            self.free_spaces |= 1 << left
            self.open += 1
        return found, self.size - free


def token_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, length: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pieces of at most `length` ids; each document's ids end with `end_id` and only longer ones are cut."""
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator) -> Iterator:
        import pyarrow as pa

        encoder = text_encoder(tokenizer)
        for batch in batches:
            for part in text_slices(batch, size=ENCODED_BYTES):
                rows = []
                for doc, ids in zip(part.column("id").to_pylist(), encoder.encode(part.column("body").to_pylist())):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * length)):
                        own = ids[start : start + 4 * length]
                        rows.append((doc, piece, start // 4, len(own) // 4, crc32(own)))
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                names = ["id", "piece", "start", "length", "ids_crc32"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.select(F.col(id_col).cast("long").alias("id"), whole_text(text_col).alias("body")).mapInArrow(cut, PIECES)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 1,
    length: int = 4096,
    open_bins: int = OPEN_BINS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Place every document's ids into as few sequences of `length` ids as best fit finds.

    Returns one row per piece: the id, `piece` (from 0), `start` (the document's
    ids before it), `length`, `ids_crc32` (of its little-endian 32-bit ids),
    `sequence_id` and `offset` in that sequence. Null and empty texts are one
    end id. Rows that share an id are packed one by one.

    Texts are encoded once, into a table of piece lengths in the shared folder.
    Pieces are then dealt by hash to packers of about 10,000 sequences, which
    take the longest first and work alone: their number grows with the corpus,
    and each leaves at most a sequence or so that another could have filled.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "pieces")
    token_pieces(docs, tokenizer, end_id, length, id_col, text_col).write.parquet(path)
    pieces = spark.read.schema(PIECES).parquet(path)
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    packers = max(1, -(-tokens // (length * SEQUENCES_PER_PACKER)))

    def pack(batches: Iterator) -> Iterator:
        import pyarrow as pa

        packer, bins = None, None
        for batch in batches:
            placed = []
            for own, size in zip(batch.column("packer").to_pylist(), batch.column("length").to_pylist()):
                if own != packer:
                    packer, bins = own, OpenBins(length, open_bins)
                found, offset = bins.place(size)
                placed.append(((packer << 32) + found, offset))
            sequence, offset = zip(*placed) if placed else ((), ())
            columns = [batch.column(n) for n in ("id", "piece", "start", "length", "ids_crc32")]
            columns += [pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    dealt = pieces.withColumn("packer", F.pmod(F.xxhash64("id", "piece"), F.lit(packers)))
    ordered = dealt.repartition(packers, "packer").sortWithinPartitions("packer", F.desc("length"), "id", "piece")
    packed = ordered.mapInArrow(pack, PIECES + ", sequence_id bigint, offset bigint")
    return packed.withColumnRenamed("id", id_col)
