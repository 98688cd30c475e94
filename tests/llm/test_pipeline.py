"""What each stage of the corpus pipeline keeps and drops, on made-up documents."""

import numpy as np
import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _text(seed: int, words: int = 80) -> str:
    return " ".join(f"w{n}" for n in np.random.default_rng(seed).integers(0, 4000, words))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Labels and a benchmark of one item, as the stages read them."""
    folder = tmp_path_factory.mktemp("tables")
    labels = [(i, int(i < 20)) for i in range(40)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, _text(900, 40))], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts], COLUMNS)


def test_toxic_documents_go_and_clean_ones_stay(spark, tables):
    texts = [(i, _text(i) + " vilest insults" * (i < 20)) for i in range(40)]
    texts += [(100, _text(100) + " vilest insults"), (101, _text(101)), (102, None), (103, "")]
    kept = pipeline.drop_toxic(spark, _docs(spark, texts), tables)
    assert kept.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    assert {r.doc_id for r in kept.collect()} == {*range(20, 40), 101, 102, 103}


def test_repeated_lines_stay_in_the_first_document(spark, tables):
    kept = pipeline.drop_lines(spark, _docs(spark, [(2, "own line two\nshared line here"), (1, "Shared line here \nown line one")]), tables)
    assert {r.doc_id: (r.text, r.n_chars) for r in kept.collect()} == {1: ("Shared line here \nown line one", 30), 2: ("own line two", 12)}


def test_one_of_each_group_of_near_copies_stays(spark, tables):
    base = _text(5, 200)
    edited = base.replace(base.split()[100], "edited", 1)
    kept = pipeline.drop_near_copies(spark, _docs(spark, [(7, base), (3, edited), (9, base), (4, _text(6, 200))]), tables)
    assert {r.doc_id for r in kept.collect()} == {3, 4}


def test_benchmark_passages_go(spark, tables):
    texts = [(1, f"{_text(30)} {_text(900, 40)} {_text(31)}"), (2, _text(32)), (3, None)]
    assert {r.doc_id for r in pipeline.drop_benchmark_leaks(spark, _docs(spark, texts), tables).collect()} == {2, 3}


def test_all_stages_run_in_order(spark, tables):
    names = [name for name, _ in pipeline.STAGES]
    assert names == ["toxicity", "line dedup", "near dedup", "decontamination", "packing"]
    texts = [(i, _text(i) + " vilest insults" * (i < 20)) for i in range(40)]
    texts += [(50, texts[30][1]), (51, _text(900, 40)), (52, "last document")]
    _docs(spark, texts).write.parquet(f"{tables}/documents.parquet")
    packed = pipeline.run(spark, tables).collect()
    # The copy loses its only line and stays as an empty document.
    assert {r.doc_id for r in packed} == {*range(20, 40), 50, 52}
    assert len({(r.sequence_id, r.offset) for r in packed}) == len(packed)
