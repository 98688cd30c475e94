"""Near duplicates: bottom-k sketches find candidates, exact Jaccard similarity of shingle sets links them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.arrow_text import Words, range_hashes, text_slices
from kestrel.llm.components import smallest_reachable
from kestrel.llm.shared_hashes import LAST, among, bucket_keys, find_shared, packed, runs_of, shared_keys, text_blocks
from kestrel.session import new_work_dir

# A block's texts come back with all their shingles, several times their size, so blocks are small.
BLOCK_BYTES = 4 << 20
SKETCH = 64
LEAST_OVERLAP = 26
SAMPLE = 256
# How far an estimate may fall short: six standard deviations or more where SAMPLE cuts the union, else only chance collisions.
MARGIN, WHOLE_MARGIN = 0.15, 0.01
SETS = "block int, id bigint, n bigint, sum1 bigint, sum2 bigint"
CANDIDATES = "id bigint, n bigint, rare bigint, sketch array<bigint>, sample array<int>, shingles array<bigint>"


def _shingles(column, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each distinct run of `length` words, in order; a shorter text is one run."""
    words = Words(column, lower_case=True)
    first, hashes = words.windows(length)
    owner = np.searchsorted(words.bounds, first, "right") - 1
    short = np.flatnonzero((words.counts > 0) & (words.counts < length))
    owner = np.concatenate([owner, short])
    hashes = np.concatenate([hashes, range_hashes(words.hashes, words.bounds[short], words.bounds[short + 1])])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return owner[new], hashes[new]


def _measure(length: int):
    def measure(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for part in text_slices(batch):
                owner, hashes = _shingles(part.column("body"), length)
                bounds = np.searchsorted(owner, np.arange(part.num_rows + 1))
                sums = []
                for values in (hashes, (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(3)):
                    total = np.concatenate([[np.uint64(0)], np.cumsum(values)])
                    sums.append(pa.array((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)))
                columns = [part.column("block"), part.column("id"), pa.array(np.diff(bounds)), *sums]
                yield pa.RecordBatch.from_arrays(columns, ["block", "id", "n", "sum1", "sum2"])

    return measure


def _linked(both: Column, left: Column, right: Column, percent: int) -> Column:
    return 100 * both >= percent * (left + right - both)


def _can_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and shingles that no other document holds leave room for a link."""
    most = F.least(*(F.col(f"n_{x}") - F.col(f"rare_{x}") for x in (a, b)))
    return _linked(most, F.col(f"n_{a}"), F.col(f"n_{b}"), percent)


def _look_alike(a: str, b: str, percent: int) -> Column:
    """Whether the similarity estimated from the smallest values of the union is near enough to compare whole sets."""
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, SAMPLE)
    shared = F.size(F.array_intersect(union, F.array_intersect(a, b)))
    margin = F.when(F.size(union) < SAMPLE, WHOLE_MARGIN).otherwise(MARGIN)
    return shared >= (percent / 100 - margin) * F.size(union)


def _promising(pairs: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """Of the pairs (`a`, `b`), those whose samples look alike, with the sizes of their sets."""
    light = documents.select("id", "n", "sample")
    left = light.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("sample").alias("s_a"))
    right = light.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("sample").alias("s_b"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .where(_look_alike("s_a", "s_b", percent))
        .select("a", "b", "n_a", "n_b")
    )


def _confirm(near: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """Of pairs with the sizes of their sets, those whose whole sets are similar enough."""
    whole = documents.select("id", "shingles")
    both = F.size(F.array_intersect("x", "y"))
    return (
        near.join(whole.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
        .join(whole.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
        .where(_linked(both, F.col("n_a"), F.col("n_b"), percent))
        .select("a", "b")
    )


def _candidates(docs: DataFrame, percent: int, length: int, id_col: str, text_col: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Size and class of every document, and sketch and shingles of those class heads that can have a partner.

    A document with more shingles of its own than the similarity allows has none.
    """
    spark = docs.sparkSession
    blocks, buckets = text_blocks(docs, id_col, text_col, block_bytes=BLOCK_BYTES)
    blocks.mapInArrow(_measure(length), SETS).write.parquet(f"{path}/sets")
    sets = spark.read.schema(SETS).parquet(f"{path}/sets")
    heads = sets.where("n > 0").groupBy("n", "sum1", "sum2").agg(F.min(F.struct("id", "block")).alias("head"))
    heads.select("n", "sum1", "sum2", "head.id", "head.block").write.parquet(f"{path}/heads")
    heads = spark.read.schema("n bigint, sum1 bigint, sum2 bigint, id bigint, block int").parquet(f"{path}/heads")

    def head_shingles(texts, ids):
        """Slices of the block's class heads with their shingles."""
        chosen = np.sort(ids)
        for part in text_slices(texts):
            part = part.filter(among(part.column("id").to_numpy(), chosen))
            if part.num_rows:
                yield part.column("id").to_numpy(), *_shingles(part.column("body"), length)

    def send(texts, own):
        keys = [bucket_keys(h, buckets) for _, _, h in head_shingles(texts, own.column("id").to_numpy())]
        return packed(own.column("block")[0].as_py() if own.num_rows else 0, np.concatenate([np.zeros(0, np.uint64), *keys]))

    def choose(texts, answers):
        import pyarrow as pa
        import pyarrow.compute as pc

        known = shared_keys(answers.filter(pc.is_null(answers.column("id"))))
        rows = []
        for ids, owner, hashes in head_shingles(texts, pc.drop_null(answers.column("id")).to_numpy()):
            alone = ~among(bucket_keys(hashes, buckets), known)
            bounds = runs_of(owner)
            for start, end, lonely in zip(bounds[:-1], bounds[1:], np.add.reduceat(alone, bounds[:-1], dtype=np.int64)):
                if 100 * (end - start - lonely) >= percent * (end - start):
                    own = hashes[start:end].view(np.int64)
                    sample = (hashes[start : min(end, start + SAMPLE)] >> np.uint64(33)).astype(np.int32)
                    rows.append((ids[owner[start]], end - start, lonely, own[:SKETCH], sample, own))
        columns = zip(*rows) if rows else [[]] * 6
        types = [pa.int64()] * 3 + [pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int64())]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["id", "n", "rare", "sketch", "sample", "shingles"])

    by_block, members = blocks.groupBy("block"), heads.select("block", "id")
    sent = by_block.cogroup(members.groupBy("block")).applyInArrow(send, "bucket int, block int, hashes binary, again binary")
    answers = find_shared(sent).unionByName(members, allowMissingColumns=True)
    by_block.cogroup(answers.groupBy("block")).applyInArrow(choose, CANDIDATES).write.parquet(f"{path}/candidates")
    return sets.join(heads.select("n", "sum1", "sum2", F.col("id").alias("head")), ["n", "sum1", "sum2"], "left"), (
        spark.read.schema(CANDIDATES).parquet(f"{path}/candidates")
    )


def _links(documents: DataFrame, percent: int, path: str) -> DataFrame:
    """Links that connect all similar documents.

    Similar sets share at least LEAST_OVERLAP retained values but for odds of
    about one in ten million, so their rarest ones, all but LEAST_OVERLAP - 1 of
    each sketch, have one in common. Every document is compared with the most
    typical one of each of these values' lists. Only a document that is not like it is then compared
    with the others of that list, unless they are connected already.
    """
    spark = documents.sparkSession
    postings = documents.select("id", "rare", "n", F.explode("sketch").alias("value"))
    lists = postings.groupBy("value").agg(F.count(F.lit(1)).alias("size"), F.min(F.struct("rare", "id")).alias("hub"))
    ranked = (
        postings.join(lists.where("size > 1"), "value", "left")
        .groupBy("id", "n", "rare")
        .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("size", F.lit(1)).alias("size"), "value", F.col("hub.id").alias("hub")))).alias("all"))
    )
    needed = F.least(F.lit(LEAST_OVERLAP), F.ceil(F.col("n") * percent / 100)).cast("int")
    rarest = F.slice("all", 1, F.size("all") - needed + 1)
    posted = ranked.select("id", "n", "rare", rarest.alias("keys")).withColumn("p", F.explode("keys")).where("p.size > 1")
    posted.select("id", "n", "rare", "p.value", "p.hub", F.col("keys.value").alias("keys")).write.parquet(f"{path}/postings")
    schema = "id bigint, n bigint, rare bigint, value bigint, hub bigint, keys array<bigint>"
    postings = spark.read.schema(schema).parquet(f"{path}/postings")

    pairs = postings.where("id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    _confirm(_promising(pairs, documents, percent), documents, percent).write.parquet(f"{path}/first")
    first = spark.read.schema("a bigint, b bigint").parquet(f"{path}/first")
    names = smallest_reachable(first)
    named = postings.join(names, "id", "left").withColumn("component", F.coalesce("component", "id"))
    unlike = named.join(first.select(F.col("a").alias("id"), F.col("b").alias("hub")), ["id", "hub"], "left_anti").where("id <> hub")
    others = named.join(unlike.select("value").distinct(), "value", "left_semi")
    left, right = (
        rows.join(documents.select("id", "sample"), "id").select(
            "value", "hub", *(F.col(c).alias(f"{c}_{x}") for c in ("id", "n", "rare", "component", "keys", "sample"))
        )
        for rows, x in ((unlike, "a"), (others, "b"))
    )
    rest = (
        left.join(right.drop("hub"), "value")
        .where("component_a <> component_b and id_b <> hub")
        .where(_can_link("a", "b", percent))
        .where(F.array_intersect("keys_a", "keys_b")[0] == F.col("value"))  # once for each pair
        .where(_look_alike("sample_a", "sample_b", percent))
        .select(F.col("id_a").alias("a"), F.col("id_b").alias("b"), "n_a", "n_b")
        .select(*(f(F.col(f"{c}a"), F.col(f"{c}b")).alias(c + x) for c in ("", "n_") for f, x in ((F.least, "a"), (F.greatest, "b"))))
        .distinct()
    )
    _confirm(rest, documents, percent).write.parquet(f"{path}/second")
    return first.unionAll(spark.read.schema("a bigint, b bigint").parquet(f"{path}/second"))


def near_duplicates(
    docs: DataFrame, percent: int = 80, length: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose sets of `length`-word shingles have a Jaccard similarity of `percent` or more.

    A-Z count as lower case. A text with fewer words is one shingle; one without
    words, null or empty, is like no other. Returns one row per input row: the
    id, `n_shingles`, `component_id` (the smallest id reachable over links) and
    `kept` (is it that one?). Rows without an id rank last and count as one
    document.

    Documents with equal sets are handled as one. No pair is made within a group
    whose members are known to be connected.
    """
    path = new_work_dir(docs.sparkSession, "near")
    sets, documents = _candidates(docs, percent, length, id_col, text_col, path)
    names = smallest_reachable(_links(documents, percent, path)).withColumnRenamed("id", "head")
    found = F.coalesce("component", "head", "id")
    return sets.join(names, "head", "left").select(
        F.nullif("id", F.lit(int(LAST))).alias(id_col),
        F.col("n").alias("n_shingles"),
        F.nullif(found, F.lit(int(LAST))).alias("component_id"),
        (F.col("id") == found).alias("kept"),
    )
