"""Toxicity scores from the nearest labelled examples by TF-IDF cosine.

The index holds every word of a bounded sample of labelled documents. Terms
that toxic examples hold more often than clean ones weigh more, by how sure that
is, so a few telling words outweigh a long text around them. All examples are
compared with every document, so the neighbours are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.arrow_text import Words, byte_weights, mix, range_hashes, text_slices
from kestrel.llm.columns import whole_text
from kestrel.session import new_work_dir

NOT_IN_WORDS = r"[^\pL\pM\pN_\s]+"
PREFIX = 4
SIGNATURES, SIGNED = 8, 6
COMMON_TERMS = 500
TOGETHER = 64
BLOCK = 128
# Evidence at which a term counts half as telling, how steeply that rises, and how much more a telling term weighs.
SURE, POWER, TELLING = 20, 4, 20
EXAMPLES = "id bigint, toxic int, terms array<bigint>, counts array<int>, signatures array<bigint>"
SCORES = "id bigint, score double, evidence array<struct<id: bigint, similarity: double, toxic: int>>"


def term_counts(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms of a column of texts, and (text, position in these terms, count) in order of text.

    Terms are hashes of words (even) and of the first letters of words (odd), by
    which inflected and compound words share a term.
    """
    import pyarrow.compute as pc

    words = Words(pc.replace_substring_regex(pc.utf8_lower(texts), pattern=NOT_IN_WORDS, replacement=" "))
    letters = np.flatnonzero((words.data & 0xC0) != 0x80)  # the first byte of each character
    stops = np.append(letters, [len(words.data)] * PREFIX)[np.searchsorted(letters, words.starts) + PREFIX]
    long = np.flatnonzero(stops <= words.ends)
    prefixes = range_hashes(byte_weights()[words.data], words.starts[long], stops[long])
    owner = np.repeat(np.arange(len(words.counts)), words.counts)
    terms, place = np.unique(np.concatenate([words.hashes & ~np.uint64(1), prefixes | np.uint64(1)]), return_inverse=True)
    held, counts = np.unique(np.concatenate([owner, owner[long]]) * len(terms) + place, return_counts=True)
    text, place = np.divmod(held, max(1, len(terms)))
    return terms, text, place, counts


def _signatures(terms: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """SIGNATURES hashes per text, each of SIGNED min-hashes of its terms; near copies agree in one at least."""
    signed = np.zeros((len(sizes), SIGNATURES), np.uint64)
    filled = np.flatnonzero(sizes)
    starts = (np.cumsum(sizes) - sizes)[filled]
    for n in range(SIGNATURES * SIGNED if len(filled) else 0):
        smallest = np.minimum.reduceat(mix(terms + np.uint64(n)), starts)
        signed[filled, n // SIGNED] = mix(signed[filled, n // SIGNED] + smallest)
    return signed


def _list_terms(batches: Iterator) -> Iterator:
    """The terms, counts and signatures of labelled texts."""
    import pyarrow as pa

    for batch in batches:
        for part in text_slices(batch):
            terms, text, place, counts = term_counts(part.column("body"))
            sizes = np.bincount(text, minlength=len(part))
            ends = pa.array(np.cumsum(np.append(0, sizes)), pa.int32())
            signatures = pa.array(_signatures(terms[place], sizes).view(np.int64).ravel())
            every = pa.array(np.arange(len(part) + 1) * SIGNATURES, pa.int32())
            columns = [part.column("id"), part.column("toxic"), pa.ListArray.from_arrays(ends, pa.array(terms[place].view(np.int64)))]
            columns += [pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32())), pa.ListArray.from_arrays(every, signatures)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "toxic", "terms", "counts", "signatures"])


def toxic_evidence(toxic: np.ndarray, clean: np.ndarray, toxic_examples: int, clean_examples: int) -> np.ndarray:
    """Log-likelihood ratio of each term for being more frequent in toxic examples; 0 where it is not."""
    held, share = toxic + clean, toxic_examples / max(1, toxic_examples + clean_examples)

    def gain(seen, expected):
        return seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9))

    ratio = 2 * (gain(toxic, held * share) + gain(clean, held * (1 - share)))
    return np.where(toxic > held * share, ratio, 0)


class ExampleIndex:
    """Unit TF-IDF vectors of labelled examples: the commonest terms as a dense matrix, the others as postings."""

    def __init__(self, examples):
        """`examples` is an Arrow table with the columns of EXAMPLES."""
        ids, toxic = (examples.column(name).to_numpy() for name in ("id", "toxic"))
        order = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), np.int32)
        place[order] = np.arange(len(ids))
        self.ids, self.toxic = ids[order], toxic[order]
        self.base = float(toxic.mean()) if len(ids) else 0.0
        # Chunk by chunk, as all terms of all examples are many times the size of the vocabulary.
        terms = [c.flatten().to_numpy().view(np.uint64) for c in examples.column("terms").chunks]
        none = [np.zeros(0, np.int32)]
        self.terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *map(np.unique, terms)]))
        number = np.concatenate(none + [np.searchsorted(self.terms, t).astype(np.int32) for t in terms])
        counts = np.concatenate(none + [c.flatten().to_numpy() for c in examples.column("counts").chunks])
        sizes = np.concatenate(none + [np.diff(c.offsets.to_numpy()) for c in examples.column("terms").chunks])
        signatures = np.concatenate(none + [c.flatten().to_numpy() for c in examples.column("signatures").chunks])
        del terms, examples
        example, toxic = np.repeat(place, sizes), self.toxic
        # Near copies count once: else every word of a text that was copied often would look telling.
        distinct = order
        for signature in signatures.reshape(-1, SIGNATURES).T:
            distinct = distinct[np.unique(signature[distinct], return_index=True)[1]]
        first = np.zeros(len(ids), bool)
        first[place[distinct]] = True
        groups = [first & (toxic == c) for c in (1, 0)]
        held = [np.bincount(number[g[example]], minlength=len(self.terms)) for g in groups]
        evidence = toxic_evidence(*held, *(int(g.sum()) for g in groups))
        sure = evidence**POWER / (evidence**POWER + SURE**POWER)
        frequency = np.bincount(number, minlength=len(self.terms))
        self.factor = ((np.log((1 + len(ids)) / (1 + frequency)) + 0.1) * (1 + TELLING * sure)).astype(np.float32)
        self.factor[(self.terms & np.uint64(1) == 1) & (sure < 0.5)] = 0  # first letters count only where they tell
        used = self.factor[number] > 0
        number, example, counts = number[used], example[used], counts[used]
        weights = self.unit(example, number, counts, len(ids))
        del counts, used
        common = np.argsort(-frequency * (self.factor > 0), kind="stable")[:COMMON_TERMS]
        self.row = np.full(len(self.terms), -1, np.int32)
        self.row[common] = np.arange(len(common))
        row = self.row[number]
        self.dense = np.zeros((len(common), -(-max(1, len(ids)) // BLOCK) * BLOCK), np.float32)
        self.dense[row[row >= 0], example[row >= 0]] = weights[row >= 0]
        order = np.flatnonzero(row < 0)
        order = order[np.argsort(number[order], kind="stable")]
        self.places, self.weights = example[order], weights[order]
        self.bounds = np.searchsorted(number[order], np.arange(len(self.terms) + 1))

    def unit(self, text: np.ndarray, number: np.ndarray, counts: np.ndarray, texts: int, unknown: np.ndarray | float = 0) -> np.ndarray:
        """Weights of terms in vectors of length 1; `unknown` is the squared length of each text's words outside the index."""
        weights = (1 + np.log(counts.astype(np.float32))) * self.factor[number]
        return weights / np.sqrt(np.bincount(text, weights**2, texts) + unknown).astype(np.float32)[text]

    def nearest(self, texts, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text, cosines and positions of the k nearest examples, best first; those without a common term never count."""
        terms, text, place, counts = term_counts(texts)
        number = np.searchsorted(self.terms, terms)
        known = np.append(self.terms, np.uint64(0))[number] == terms
        # Words that no example has weigh as the rarest ones do, and make a text less like any example.
        other = (~known & (terms & np.uint64(1) == 0))[place]
        strange = (1 + np.log(counts[other])) * (np.log(1 + len(self.ids)) + 0.1)
        strange = np.bincount(text[other], strange**2, len(texts))
        known[known] = self.factor[number[known]] > 0
        used = known[place]
        text, number, counts = text[used], number[place[used]], counts[used]
        weights = self.unit(text, number, counts, len(texts), strange)
        starts = np.searchsorted(text, np.arange(0, len(texts) + TOGETHER, TOGETHER))
        for group, (start, end) in enumerate(zip(starts[:-1], starts[1:])):
            size = min(TOGETHER, len(texts) - group * TOGETHER)
            yield from self._best(text[start:end] - group * TOGETHER, number[start:end], weights[start:end], size, k)

    def _best(self, text, number, weights, size: int, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        width = self.dense.shape[1]
        row = self.row[number]
        query = np.zeros((size, len(self.dense)), np.float32)
        query[text[row >= 0], row[row >= 0]] = weights[row >= 0]
        scores = query @ self.dense
        text, number, weights = text[row < 0], number[row < 0], weights[row < 0]
        first, times = self.bounds[number], self.bounds[number + 1] - self.bounds[number]
        edges = np.searchsorted(text, np.arange(size + 1)).tolist()
        for one, (a, b) in enumerate(zip(edges[:-1], edges[1:])):  # small arrays stay in the processor's cache
            own = times[a:b]
            ends = np.cumsum(own)
            steps = np.repeat(first[a:b] - ends + own, own)
            steps += np.arange(len(steps))
            scores[one] += np.bincount(self.places[steps], self.weights[steps] * np.repeat(weights[a:b], own), width)
        # The k best lie in the k blocks with the largest maxima.
        blocks = scores.reshape(size, -1, BLOCK)
        top = np.argsort(-blocks.max(axis=2), axis=1, kind="stable")[:, :k]
        found = np.take_along_axis(blocks, top[:, :, None], axis=1).reshape(size, -1)
        order = np.sort(np.argpartition(-found, min(k, found.shape[1]) - 1, axis=1)[:, :k], axis=1)
        order = np.take_along_axis(order, np.argsort(-np.take_along_axis(found, order, axis=1), axis=1, kind="stable"), axis=1)
        similar = np.take_along_axis(found, order, axis=1)
        example = np.take_along_axis(top, order // BLOCK, axis=1) * BLOCK + order % BLOCK
        for s, e in zip(similar, example):
            yield np.minimum(s[s > 0], 1), e[s > 0]


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    examples: int = 20_000,
    neighbours: int = 15,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score every document from 0 to 1 by the labelled examples nearest to it.

    `labels` holds the id column and `toxic` (0 or 1; rows with a null are left
    out). At most `examples` of them, chosen by a hash of their id, are compared
    with. The score is the share of toxic neighbours, each weighted by its
    similarity, so that a copy of an example outweighs all others. It is drawn
    towards the share of toxic examples; documents that share no word with any
    example, empty ones too, get that share. Returns one row per document: the
    id, `score`, and `evidence`, its nearest examples with similarity and label.
    Without any usable label every score is 0.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), whole_text(text_col).alias("body"))
    usable = labels.select(F.col(id_col).cast("long").alias("id"), F.col("toxic").cast("int").alias("toxic"))
    sample = usable.dropna().where(F.col("toxic").isin(0, 1)).dropDuplicates(["id"])
    path = new_work_dir(spark, "toxicity")
    sample.orderBy(F.xxhash64("id"), "id").limit(examples).write.parquet(f"{path}/sample")
    sample = F.broadcast(spark.read.parquet(f"{path}/sample"))  # at most `examples` pairs of numbers
    labelled = texts.join(sample, "id").select("id", "toxic", "body").mapInArrow(_list_terms, EXAMPLES)
    index = spark.sparkContext.broadcast(ExampleIndex(labelled.toArrow()))

    def score(batches: Iterator) -> Iterator:
        import pyarrow as pa

        found = index.value
        for batch in batches:
            for part in text_slices(batch):
                scores, near = [], list(found.nearest(part.column("body"), neighbours))
                for similar, example in near:
                    weights = similar**2 / (1.05 - similar)
                    scores.append((weights @ found.toxic[example] + 0.2 * found.base) / (weights.sum() + 0.2))
                similar, example = (np.concatenate(c) for c in zip(*near))
                columns = [pa.array(found.ids[example]), pa.array(similar, pa.float64()), pa.array(found.toxic[example])]
                evidence = pa.StructArray.from_arrays(columns, ["id", "similarity", "toxic"])
                ends = pa.array(np.cumsum([0] + [len(s) for s, _ in near]), pa.int32())
                columns = [part.column("id"), pa.array(scores, pa.float64()), pa.ListArray.from_arrays(ends, evidence)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "score", "evidence"])

    return texts.mapInArrow(score, SCORES).withColumnRenamed("id", id_col)
