"""Target-like sampling against a plain recomputation in Python."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from kestrel.llm.target_sampling import cutoff_row, sample_like_target

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
UPPER = str.maketrans({c: chr(c + 32) for c in range(65, 91)})


def _features(text, longest):
    words = WORD.findall((text or "").translate(UPPER))
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def _expected(docs, target, longest=1, buckets=10_000, percent=10):
    bucket = lambda feature: crc32(feature.encode()) % buckets
    s = Counter(bucket(f) for _, t in docs for f in _features(t, longest)[1])
    t = Counter(bucket(f) for _, x in target for f in _features(x, longest)[1])
    ratio = lambda b: (t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))
    rows = []
    for i, text in docs:
        words, found = _features(text, longest)
        weight = math.floor(sum(math.floor(1000 * math.log(ratio(bucket(f)))) for f in found) / len(found)) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    long = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: n for n, r in enumerate(long[: percent * len(long) // 100], 1)}
    return sorted((i, n, w, score, ranks.get(i)) for i, _, n, w, score in rows)


@pytest.mark.parametrize("longest", [1, 2])
def test_equals_plain_recomputation(spark, longest):
    texts = [f"{'apple Pie' if i % 3 else 'été x9_y'} " * (i % 40) + f"tail{i % 7}" for i in range(600)] + [None, "", "--- !", "é" * 9000]
    docs, target = list(enumerate(texts)), [(0, "Apple pie, apple PIE"), (1, None), (2, "tail3 pie")]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id bigint, text string, row int, weight string")
    found = sample_like_target(table, spark.createDataFrame(target, "item_id bigint, text string"), longest=longest)
    assert sorted(tuple(r) for r in found.collect()) == _expected(docs, target, longest)


def test_given_documents(spark, sf_small):
    read = lambda name: spark.read.parquet(f"{sf_small}/{name}.parquet")
    found = sample_like_target(read("documents"), read("benchmark"))
    docs = [tuple(r) for r in read("documents").select("doc_id", "text").collect()]
    assert sorted(tuple(r) for r in found.collect()) == _expected(docs, [tuple(r) for r in read("benchmark").select("item_id", "text").collect()])


def test_rows_without_or_with_the_same_id_are_drawn_one_by_one(spark):
    docs = spark.createDataFrame([(None, "a " * 30)] * 50 + [(5, "a " * 30)] * 50, "doc_id bigint, text string")
    ranks = [r.rank for r in sample_like_target(docs, docs).collect() if r.rank]
    assert sorted(ranks) == list(range(1, 11))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    one = spark.createDataFrame([(1, "a " * 30)], "doc_id bigint, text string")
    assert sample_like_target(empty, one).count() == 0
    assert sample_like_target(one, empty).first().rank is None


def test_cutoff_among_ties(spark):
    """Four of five rows share one score, so the id decides inside the bracket."""
    scored = [(100 if i % 5 else i, 5000 - i, i) for i in range(5000)]
    rows = spark.createDataFrame(scored, "score bigint, id bigint, row bigint").cache()
    ordered = sorted(scored, key=lambda r: (-r[0], r[1], r[2]))
    for count in (1, 900, 2500, 5000):
        assert tuple(cutoff_row(rows, count, 5000))[:3] == ordered[count - 1]
