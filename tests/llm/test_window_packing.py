"""Window packing against its own ids: every id in one place, no gaps, no padding, few cuts."""

from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from kestrel.llm.length_plan import fit_repeats, whole_repeats, window_patterns
from kestrel.llm.tokens import tokenizer_path
from kestrel.llm.window_packing import pack_windows

TOKENIZER = tokenizer_path("byte_bpe_50k.json")


def _check(texts, pieces, window):
    """Pieces tile each document and each sequence; checksums hold; only powers of two fall short."""
    encoder = Tokenizer.from_file(TOKENIZER)
    ids = {i: np.array([*encoder.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t in texts}
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
        assert p.ids_crc32 == crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes())
        assert p.doc_tokens == len(ids[p.doc_id])
    assert documents.keys() == ids.keys()
    for groups, place in ((documents, "start"), (sequences, "offset")):
        for own in groups.values():
            own.sort(key=lambda p: p[place])
            assert [p[place] for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
    assert all(sum(p.length for p in documents[i]) == len(own) for i, own in ids.items())
    totals = [sum(p.length for p in own) for own in sequences.values()]
    assert all(n <= window and n & (n - 1) == 0 or n == window for n in totals)
    assert sum(n < window for n in totals) <= window.bit_length()


@pytest.mark.parametrize("window", [64, 100])
def test_every_id_has_one_place(spark, window):
    random = np.random.default_rng(3)
    texts = [(i, " ".join(["word"] * int(n))) for i, n in enumerate(random.integers(1, 300, 400))]
    texts += [(1000, None), (1001, ""), (1002, " \n "), (1003, "é" * 500)] + [(2000 + i, "same text " * 20) for i in range(200)]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in texts], "doc_id bigint, text string, id int, start string")
    _check(texts, pack_windows(docs, TOKENIZER, window=window).collect(), window)


def test_lengths_that_never_fill_a_window_are_cut(spark):
    texts = [(i, "word " * 59 + "end") for i in range(50)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    _check(texts, pack_windows(docs, TOKENIZER, window=100).collect(), 100)


def test_rows_without_or_with_the_same_id(spark):
    docs = spark.createDataFrame([(None, "one two")] * 30 + [(7, "three")] * 30, "doc_id bigint, text string")
    pieces = pack_windows(docs, TOKENIZER, window=16).collect()
    assert sum(p.length for p in pieces) == 30 * 3 + 30 * 2
    assert len({(p.sequence_id, p.offset) for p in pieces}) == len(pieces)


def test_empty_table(spark):
    assert pack_windows(spark.createDataFrame([], "doc_id bigint, text string"), TOKENIZER).count() == 0


def test_plan_uses_nearly_all_pieces():
    random = np.random.default_rng(1)
    histogram = np.bincount(random.integers(1, 257, 50_000), minlength=257)
    patterns = window_patterns(histogram)
    repeats, left = whole_repeats(patterns, fit_repeats(patterns, histogram), histogram)
    used = np.bincount(patterns.ravel(), np.repeat(repeats, 3), 257)
    assert (patterns.sum(axis=1) == 256).all()
    assert (used[1:] + left[1:] == histogram[1:]).all() and (left >= 0).all()
    # Two of three pieces must be long here, so a part can't be matched; greedy choice alone leaves far more.
    greedy = whole_repeats(patterns, np.zeros(len(patterns)), histogram)[1]
    assert left[1:].sum() < 0.1 * histogram.sum() and left[1:].sum() < greedy[1:].sum()
