"""Token-id files: a corpus as compressed ids in document order, and back.

A file is a Parquet file whose rows are groups of about GROUP_IDS ids: the
documents' ids and lengths, how frequent each token id is, how much guesses
weigh, the coded blocks (see `id_coder`), each block's size, and each block's
CRC-32 of its ids. Spark's own writer commits the files,
so a lost executor leaves none half written.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.arrow_text import text_slices
from kestrel.llm.columns import whole_text
from kestrel.llm.tokens import ENCODED_BYTES, text_encoder

GROUP_IDS = 8 << 20
GROUPS = (
    "file int, group int, ids bigint, documents array<bigint>, lengths array<bigint>, "
    "known array<bigint>, shares array<bigint>, weights array<bigint>, sizes array<bigint>, checksums array<bigint>, words binary"
)
DOCUMENTS = "file int, group int, id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Write all documents' ids to `path` in ascending order of the id column, `end_id` after each document.

    Null and empty texts are one end id; rows without an id come first.
    """
    end = end_id.to_bytes(4, "little")

    def write(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        from kestrel.llm.id_coder import BLOCK, encode_blocks

        encoder, file = text_encoder(tokenizer), TaskContext.get().partitionId()
        schema = pa.schema(
            [("file", pa.int32()), ("group", pa.int32()), ("ids", pa.int64()), ("documents", pa.list_(pa.int64()))]
            + [(name, pa.list_(pa.int64())) for name in ("lengths", "known", "shares", "weights", "sizes", "checksums")]
            + [("words", pa.binary())]
        )

        def group(number: int, documents: list, parts: list[bytes]):
            raw = b"".join(parts)
            *tables, words = encode_blocks(np.frombuffer(raw, "<u4"))
            checksums = [crc32(raw[i : i + 4 * BLOCK]) for i in range(0, len(raw), 4 * BLOCK)]
            lengths = [len(p) // 4 for p in parts]
            row = [file, number, len(raw) // 4, documents, lengths, *tables, checksums, words.tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)

        number, held, documents, parts = 0, 0, [], []
        for batch in batches:
            for part in text_slices(batch, size=ENCODED_BYTES):
                documents += part.column("id").to_pylist()
                new = [ids + end for ids in encoder.encode(part.column("body").to_pylist())]
                parts += new
                held += sum(map(len, new)) // 4
                if held >= GROUP_IDS:
                    yield group(number, documents, parts)
                    number, held, documents, parts = number + 1, 0, [], []
        if documents:
            yield group(number, documents, parts)

    texts = docs.select(F.col(id_col).cast("long").alias("id"), whole_text(text_col).alias("body"))
    texts.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(write, GROUPS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Decode the files: for each document `id`, `start` (ids before it), `n_tokens`, `ids_crc32`, and `ids` if wanted.

    A block whose ids don't match its checksum fails the job.
    """

    def read(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        from kestrel.llm.id_coder import BLOCK, decode_blocks

        for batch in batches:
            for row in batch.to_pylist():
                table = (np.array(row[name], np.int64) for name in ("known", "shares", "weights", "sizes"))
                raw = decode_blocks(*table, np.frombuffer(row["words"], np.uint16), row["ids"]).astype("<u4").tobytes()
                for i, expected in enumerate(row["checksums"]):
                    if crc32(raw[4 * BLOCK * i : 4 * BLOCK * (i + 1)]) != expected:
                        raise ValueError(f"damaged block {i} in file {row['file']}, group {row['group']}")
                lengths = np.array(row["lengths"], np.int64)
                starts = np.cumsum(lengths) - lengths
                own = [raw[4 * s : 4 * (s + n)] for s, n in zip(starts.tolist(), lengths.tolist())]
                count = len(own)
                columns = [pa.array([row["file"]] * count, pa.int32()), pa.array([row["group"]] * count, pa.int32())]
                columns += [pa.array(row["documents"], pa.int64()), pa.array(starts), pa.array(lengths)]
                columns += [pa.array([crc32(ids) for ids in own], pa.int64())]
                names = ["file", "group", "id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array([np.frombuffer(ids, "<u4") for ids in own], pa.list_(pa.int64())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    stored = spark.read.schema(GROUPS).parquet(path)
    documents = stored.mapInArrow(read, DOCUMENTS + (", ids array<bigint>" if with_ids else ""))
    # One row of three numbers per group of millions of ids: a single ordered window holds them.
    before = F.sum("ids").over(Window.orderBy("file", "group")) - F.col("ids")
    groups = stored.select("file", "group", before.alias("before"))
    placed = documents.join(groups, ["file", "group"])
    return placed.select("id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)
