"""Benchmark decontamination: rare word triples find candidates, local alignment scores them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.arrow_text import Words, range_hashes, text_slices
from kestrel.llm.columns import whole_text
from kestrel.session import new_work_dir

SEED = 3
MATCH, MISMATCH, GAP = 2, -1, -1
LEAKS = "id bigint, item bigint, score double, start bigint, length bigint"


def _seeds(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of SEED words; a shorter text is one run."""
    first, seeds = words.windows(SEED)
    short = np.flatnonzero((words.counts > 0) & (words.counts < SEED))
    starts = words.bounds[short]
    return np.append(first, starts), np.append(seeds, range_hashes(words.hashes, starts, starts + words.counts[short]))


class Items:
    """Word hashes of test items and the places of their seeds (runs of SEED words)."""

    def __init__(self, ids: list[int | None], texts: list[str]):
        import pyarrow as pa

        words = Words(pa.array(texts, pa.string()), lower_case=True)
        bounds = list(zip(words.bounds[:-1], words.bounds[1:]))
        kept = [i for i, (a, b) in enumerate(bounds) if b > a]
        self.ids = [ids[i] for i in kept]
        self.words = [words.hashes[slice(*bounds[i])] for i in kept]
        first, seeds = _seeds(words)
        item = np.searchsorted(words.bounds, first, "right") - 1
        place = first - words.bounds[item]
        number = np.full(len(ids), -1)
        number[kept] = np.arange(len(kept))
        used = number[item] >= 0
        order = np.argsort(seeds[used], kind="stable")
        self.seeds, self.item, self.place = seeds[used][order], number[item][used][order], place[used][order]
        self.distinct = np.unique(self.seeds)

    def keep_rare(self, frequency: np.ndarray, share: float) -> None:
        """Keep each item's rarest seeds: the given share of them, and those that occur as rarely."""
        often = frequency[np.searchsorted(self.distinct, self.seeds)]
        rare = np.zeros(len(self.seeds), bool)
        for item in range(len(self.words)):
            own = np.flatnonzero(self.item == item)
            rare[own] = often[own] <= np.quantile(often[own], share, method="higher")
        self.seeds, self.item, self.place = self.seeds[rare], self.item[rare], self.place[rare]

    def hits(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (position in `hashes`, position in the seeds) of equal values."""
        left, right = np.searchsorted(self.seeds, hashes, "left"), np.searchsorted(self.seeds, hashes, "right")
        found = np.flatnonzero(right > left)
        times = (right - left)[found]
        steps = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        return np.repeat(found, times), np.repeat(left[found], times) + steps


def align(item: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman scores of an item with each row of `passages`, and where the best alignment ends.

    The best gap to the left of a cell is a running maximum, so all cells of a
    row, and all passages, are computed at once.
    """
    slope = np.arange(passages.shape[1] + 1) * -GAP
    above = np.zeros((len(passages), passages.shape[1] + 1), np.int32)
    best, end = np.zeros(len(passages), np.int32), np.zeros(len(passages), np.int64)
    for word in item:
        row = np.zeros_like(above)
        row[:, 1:] = np.maximum(above[:, :-1] + np.where(passages == word, MATCH, MISMATCH), above[:, 1:] + GAP)
        np.maximum(row, 0, out=row)
        above = np.maximum.accumulate(row + slope, axis=1) - slope
        at = above.argmax(axis=1)
        top = above[np.arange(len(above)), at]
        end = np.where(top > best, at, end)
        best = np.maximum(best, top)
    return best, end


def _leaks(words: Words, items: Items, min_score: float, min_words: int) -> list[tuple[int, int, float, int, int]]:
    """(text, item, score, first word, words) for each text and item that align well enough."""
    first, seeds = _seeds(words)
    at, seed = items.hits(seeds)
    if not len(at):
        return []
    text = np.searchsorted(words.bounds, first[at], "right") - 1
    item = items.item[seed]
    lengths = np.array([len(w) for w in items.words])[item]
    begin = first[at] - words.bounds[text] - items.place[seed]  # where the item would start in the text
    spots = np.unique(np.stack([item, text, begin // lengths]), axis=1)
    out = {}
    for number in np.unique(spots[0]):
        own = items.words[number]
        least = min_score if len(own) >= min_words else 1
        _, texts, stretch = spots[:, spots[0] == number]
        start = stretch * len(own) - len(own) // 2
        places = start[:, None] + np.arange(3 * len(own))
        inside = (places >= 0) & (places < words.counts[texts][:, None])
        passages = np.where(inside, words.hashes[np.where(inside, places + words.bounds[texts][:, None], 0)], 0)
        scores, ends = align(own, passages)
        for text, score, end in zip(texts, scores / (MATCH * len(own)), start + ends):
            if score >= least and score > out.get((text, number), (0,))[0]:
                length = int(min(end, len(own)))
                out[text, number] = (float(score), int(end) - length, length)
    return [(int(t), int(i), *found) for (t, i), found in out.items()]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_score: float = 0.5,
    rare_share: float = 0.6,
    min_words: int = 8,
    block: int = 5000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Documents that hold a test item or an edited copy of it: one row per document and item.

    An item is a pair of id and text: texts may share an id or have none, and
    repeated rows count once.

    Words are compared with A-Z lower-cased. An item's seeds are its runs of
    three words that are rarest in the whole corpus. Where a document holds one,
    the item is aligned with the words around it; `score` is the alignment's
    share of a perfect copy's score, `start` and `length` say about where the
    passage stands, in words. Items of fewer than `min_words` words resemble many
    texts by chance, so only word-for-word copies of them count; items of one or
    two words count only where they are the whole document. Null texts match nothing.

    Items are handled in blocks of `block`, so what tasks receive stays bounded
    however long the benchmark is; each block reads the corpus twice.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), whole_text(text_col).alias("body"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item"), whole_text("text").alias("body"))
    path = new_work_dir(spark, "test-items")
    items.distinct().withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    items = spark.read.schema("item bigint, body string, row bigint").parquet(path)
    found = spark.createDataFrame([], LEAKS)
    last = -1
    while True:
        rows = items.where(F.col("row") > last).orderBy("row").limit(block).collect()
        if not rows:
            return found.withColumnRenamed("id", id_col).withColumnRenamed("item", "item_id")
        last = rows[-1].row
        found = found.unionAll(_find_block(texts, Items([r.item for r in rows], [r.body for r in rows]), min_score, min_words, rare_share))


def _find_block(texts: DataFrame, items: Items, min_score: float, min_words: int, rare_share: float) -> DataFrame:
    context = texts.sparkSession.sparkContext
    every = context.broadcast(items.distinct)

    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa

        seeds = every.value
        total = np.zeros(len(seeds) + 1, np.int64)
        for batch in batches:
            for part in text_slices(batch):
                _, hashes = _seeds(Words(part.column("body"), lower_case=True))
                place = np.searchsorted(seeds, hashes)
                known = np.flatnonzero(np.append(seeds, 0)[place] == hashes)
                total += np.bincount(place[known], minlength=len(total))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["seed", "times"])

    counted = texts.select("body").mapInArrow(count, "seed bigint, times bigint").groupBy("seed").agg(F.sum("times").alias("times"))
    frequency = np.zeros(len(items.distinct), np.int64)
    for row in counted.collect():  # one number per seed of the block
        frequency[row.seed] = row.times
    items.keep_rare(frequency, rare_share)
    shared = context.broadcast(items)

    def find(batches: Iterator) -> Iterator:
        import pyarrow as pa

        own = shared.value
        for batch in batches:
            for part in text_slices(batch):
                rows = _leaks(Words(part.column("body"), lower_case=True), own, min_score, min_words)
                if rows:
                    text, item, score, start, length = zip(*rows)
                    columns = [part.column("id").take(pa.array(text)), pa.array([own.ids[i] for i in item], pa.int64())]
                    columns += [pa.array(score, pa.float64()), pa.array(start, pa.int64()), pa.array(length, pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, ["id", "item", "score", "start", "length"])

    return texts.mapInArrow(find, LEAKS)
