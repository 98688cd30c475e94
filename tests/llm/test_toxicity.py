"""Toxicity: cosines and neighbours against comparing every pair of texts term by term."""

import math

import numpy as np
import pyarrow as pa

from kestrel.llm.toxicity import ExampleIndex, _list_terms, score_toxicity, term_counts


def _texts(count: int, seed: int) -> list[str]:
    """Made-up texts of frequent and rare words; every fifth has a word that stands for an insult."""
    random = np.random.default_rng(seed)
    return [" ".join(f"w{n}" for n in random.zipf(1.3, 60) % 3000) + " vilest" * (i % 5 == 0) for i in range(count)]


def _vector(text: str, index: ExampleIndex) -> dict[int, float]:
    terms, _, place, counts = term_counts(pa.array([text]))
    factors = dict(zip(index.terms.tolist(), index.factor.tolist()))
    new = math.log(1 + len(index.ids)) + 0.1
    weigh = lambda term, n: (1 + math.log(n)) * factors.get(term, 0 if term & 1 else new)
    vector = {t: weigh(t, n) for t, n in zip(terms[place].tolist(), counts.tolist())}
    length = math.sqrt(sum(w * w for w in vector.values())) or 1.0
    return {t: w / length for t, w in vector.items()}


def test_neighbours_equal_comparing_all_pairs():
    examples, texts = _texts(700, 1), [*_texts(40, 2), "", "w1", "never seen words"]
    batch = pa.record_batch([pa.array(range(700)), pa.array([int(i % 5 == 0) for i in range(700)], pa.int32()), pa.array(examples)], ["id", "toxic", "body"])
    index = ExampleIndex(pa.Table.from_batches(_list_terms(iter([batch]))))
    vectors = [_vector(e, index) for e in examples]
    for text, (similar, found) in zip(texts, index.nearest(pa.array(texts), 15), strict=True):
        own = _vector(text, index)
        every = np.array([sum(w * v.get(t, 0.0) for t, w in own.items()) for v in vectors])
        best = np.sort(every)[::-1][:15]
        assert np.allclose(similar, best[best > 0][: len(similar)], atol=1e-4) and (best[len(similar) :] < 1e-4).all()
        assert np.allclose(every[found], similar, atol=1e-4)


def test_a_shared_word_does_not_make_a_long_text_toxic(spark):
    """One toxic example is a single word that a harmless text of 501 words happens to hold."""
    harmless = "plain " + " ".join(f"other{n}" for n in range(500))
    rows = [(0, "plain"), *((i, f"good{i} text{i}") for i in range(1, 30)), (99, harmless)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i == 0)) for i in range(30)], "doc_id bigint, toxic int")
    assert {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}[99] < 0.5
