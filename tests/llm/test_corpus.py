"""Corpus operators against brute force on small made-up tables with odd rows."""

import re
import zlib
from time import process_time

import numpy as np
import pytest
from tokenizers import Tokenizer

from kestrel.llm import tokens
from kestrel.llm.byte_dedup import drop_repeated_bytes
from kestrel.llm.decontamination import find_leaks
from kestrel.llm.exact_dedup import EXACT_COPIES_SQL, exact_copies
from kestrel.llm.id_coder import _add_carries, decode_blocks, encode_blocks
from kestrel.llm.line_dedup import LINE_DEDUP_SQL, drop_repeated_lines
from kestrel.llm.near_dedup import near_duplicates
from kestrel.llm.packing import OpenBins, pack_documents
from kestrel.llm.passage_dedup import drop_repeated_passages
from kestrel.llm.queries import exact_duplicates, repeated_lines, url_verdicts
from kestrel.llm.token_files import read_token_files, write_token_files
from kestrel.llm.tokens import tokenizer_path
from kestrel.llm.toxicity import score_toxicity
from kestrel.llm.url_rules import URL_STATED_RULES_SQL
from oracle import assert_matches

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, id string, body string"


def _text(seed: int, words: int) -> str:
    return " ".join(f"w{n}" for n in np.random.default_rng(seed).integers(0, 5000, words))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, edited copies, shared passages, null, empty, blank, accents and one long text."""
    base, passage = _text(1, 120), _text(2, 40)
    texts = [base, base, base.upper(), base.replace(base.split()[60], "edited"), None, "", "  \n ", "é è  ü", "one two"]
    texts += [f"{_text(3, 30)}\n{passage}\n{_text(4, 30)}", f"{_text(5, 20)} {passage} {_text(6, 9)}", passage, _text(7, 30_000)]
    return [(i, t, "x", "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_reference_sql(spark, odd_dir):
    assert_matches(exact_duplicates(spark, odd_dir), EXACT_COPIES_SQL, odd_dir)
    assert_matches(repeated_lines(spark, odd_dir), LINE_DEDUP_SQL, odd_dir)
    assert_matches(url_verdicts(spark, odd_dir).drop("verdict", "confidence"), URL_STATED_RULES_SQL, odd_dir)


def _removed(units, length, first_only_across):
    """Marks of the units that an equal window starting earlier covers."""
    first, marks = {}, {i: [False] * len(u) for i, u in units}
    for i, own in units:
        for j in range(len(own) - length + 1):
            if first.setdefault(tuple(own[j : j + length]), (i, j)) != (i, j):
                if not first_only_across or first[tuple(own[j : j + length])][0] != i:
                    marks[i][j : j + length] = [True] * length
    return marks


def test_repeated_passages(docs, rows):
    units = [(i, WORD.findall(t or "")) for i, t, *_ in rows]
    marks = _removed(units, 13, True)
    want = {i: (len(u), sum(marks[i]), " ".join(w for w, m in zip(u, marks[i]) if not m)) for i, u in units}
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in drop_repeated_passages(docs).collect()} == want


def test_repeated_bytes(docs, rows):
    units = [(i, (t or "").encode()) for i, t, *_ in rows]
    marks = _removed(units, 100, False)
    want = {i: (sum(marks[i]), bytes(b for b, m in zip(u, marks[i]) if not m)) for i, u in units}
    assert {r.doc_id: (r.n_removed, bytes(r.text)) for r in drop_repeated_bytes(docs).collect()} == want


def test_near_duplicates(docs):
    found = {r.doc_id: r.component_id for r in near_duplicates(docs, 85).collect()}
    assert found == {i: 0 if i < 4 else i for i in range(13)}


def test_leaks_of_edited_items(spark, docs):
    item = _text(2, 40).split()
    item[5], item[20] = "other", "words"
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id bigint, text string")
    assert sorted(tuple(r)[:2] for r in find_leaks(docs, items).collect()) == [(9, 7), (10, 7), (11, 7)]


def test_leaks_of_items_that_share_an_id_or_have_none(spark, docs):
    other, passage = _text(3, 30), _text(2, 40)
    rows = [(7, _text(90, 20)), (7, other), (7, passage), (7, passage), (None, passage)]
    items = spark.createDataFrame(rows, "item_id bigint, text string")
    found = {tuple(r)[:2] for r in find_leaks(docs, items, block=1).where("score = 1").collect()}
    assert found == {(9, 7), (10, 7), (11, 7), (9, None), (10, None), (11, None)}
    assert find_leaks(docs, items, block=2).where("doc_id = 9 and score = 1").count() == 3


def test_leaks_of_short_items(spark, docs):
    words = _text(2, 40).split()
    edited = [*words[20:23], "other", *words[24:26]]
    rows = [(1, " ".join(words[10:15])), (2, " ".join(edited)), (3, " ".join(words[:3])), (4, "One two"), (5, words[0])]
    items = spark.createDataFrame(rows, "item_id bigint, text string")
    found = sorted(tuple(r)[:3] for r in find_leaks(docs, items).collect())
    assert found == sorted([(d, i, 1.0) for d in (9, 10, 11) for i in (1, 3)] + [(8, 4, 1.0)])


def test_toxicity_tells_held_out_texts_apart(spark):
    # Made-up labels: texts with the word "nasty" are toxic.
    texts = [(i, _text(i, 40) + (" nasty" if i % 4 == 0 else "")) for i in range(200)] + [(200, None)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100)] + [(150, None)], "doc_id bigint, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    assert len(scores) == 201 and all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(200)) and scores[200] < 0.5


def test_toxicity_compares_whole_texts(spark):
    # Made-up labels: two toxic texts, one of them copied often, share no word that clean texts lack.
    texts = [(i, _text(i, 400)) for i in range(60)] + [(i, _text(0, 400)) for i in range(60, 100)]
    docs = spark.createDataFrame(texts + [(100, _text(1, 400)), (101, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i < 2 or i >= 60)) for i in range(70)], "doc_id bigint, toxic int")
    found = {r.doc_id: r for r in score_toxicity(docs, labels).collect()}
    assert [i for i in found if found[i].score >= 0.5] == [0, 1, *range(60, 101)]
    assert found[100].evidence[0].id == 1 and found[100].evidence[0].similarity > 0.999
    assert all(len(found[i].evidence) == 15 for i in range(101)) and not found[101].evidence


def test_packing_and_token_files(spark, docs, tmp_path):
    pieces = pack_documents(docs, tokenizer_path("word_bpe_49k.json")).collect()
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 4096 and {p.doc_id for p in pieces} == set(range(13))
    write_token_files(docs, f"{tmp_path}/ids", tokenizer_path("byte_bpe_50k.json"))
    stored = sorted(read_token_files(spark, f"{tmp_path}/ids", with_ids=True).collect())
    from tokenizers import Tokenizer

    plain, start = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")), 0
    for row, (_, text, *_) in zip(stored, sorted(docs.collect()), strict=True):
        assert row.start == start and row.ids == plain.encode(text or "", add_special_tokens=False).ids + [0]
        start += row.n_tokens


@pytest.mark.parametrize("ids", [[], [5], [50256] * 9000, list(range(5000)) * 2])
def test_id_coder_round_trip(ids):
    *coded, words = encode_blocks(np.array(ids, np.uint32))
    assert decode_blocks(*coded, words, len(ids)).tolist() == ids


def test_id_coder_beats_the_frequencies_of_single_ids():
    """Ids of a skewed vocabulary beyond 17 bits, in runs that come back."""
    random = np.random.default_rng(0)
    runs = (random.zipf(1.3, (2000, 8)) % 50_000 + 4_000_000_000).astype(np.uint32)
    ids = runs[random.zipf(1.5, 20_000) % 2000].ravel()
    *coded, words = encode_blocks(ids)
    share = np.unique(ids, return_counts=True)[1] / len(ids)
    assert 16 * len(words) < len(ids) * -(share * np.log2(share)).sum()
    assert (decode_blocks(*coded, words, len(ids)) == ids).all()


def test_id_coder_costs_less_than_five_runs_of_zlib():
    """Both directions together, on two million ids in runs that come back."""
    random = np.random.default_rng(0)
    runs = (random.zipf(1.3, (20_000, 8)) % 50_000).astype(np.uint32)
    ids = runs[random.zipf(1.2, 1 << 18) % 20_000].ravel()
    plain, coder = [], []
    for _ in range(3):
        start = process_time()
        zlib.compress(ids.tobytes())
        middle = process_time()
        *coded, words = encode_blocks(ids)
        assert (decode_blocks(*coded, words, len(ids)) == ids).all()
        plain.append(middle - start)
        coder.append(process_time() - middle)
    assert min(coder) < 5 * min(plain)


def test_carries_run_through_full_words():
    full = (1 << 32) - 1
    words, carries = np.array([7, full, full, 3, 0], np.uint32), np.array([False, False, True, True, False])
    assert _add_carries(words, carries).tolist() == [8, 0, 0, 4, 0]


def test_full_bins_close_first():
    bins = OpenBins(10, most=2)
    assert [bins.place(n) for n in (6, 7, 3, 9, 8, 4)] == [(0, 0), (1, 0), (1, 7), (2, 0), (3, 0), (0, 6)]


def test_empty_tables(spark, empty):
    items = spark.createDataFrame([], "item_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    tokenizer = tokenizer_path("word_bpe_49k.json")
    results = [exact_copies(empty), drop_repeated_lines(empty), drop_repeated_passages(empty), drop_repeated_bytes(empty)]
    results += [near_duplicates(empty), find_leaks(empty, items), score_toxicity(empty, labels), pack_documents(empty, tokenizer)]
    assert [r.count() for r in results] == [0] * 8


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_is_exact_while_its_cache_turns_over(monkeypatch, name):
    monkeypatch.setattr(tokens, "MAX_CACHED_WORDS", 3)
    path = tokenizer_path(name)
    encoder, plain = tokens.TextEncoder(path), Tokenizer.from_file(path)
    texts = ["the cat sat, the cat ran", "a  gap", "", "the dog ran\nhome!", "Über the " + "x" * 60, "the cat sat again"]
    texts += ["one.\nTwo\n three\n\nfour \nfive\t\n", "a\xa0 \xa0b", "\r\n \r\nc"]
    for text in texts * 2:
        expected = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode([text])[0], np.uint32).tolist() == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_knows_words_and_numbers_behind_which_other_marks_stand(name):
    encoder, plain = tokens.TextEncoder(tokenizer_path(name)), Tokenizer.from_file(tokenizer_path(name))
    encoder.encode(["It was 1999, or 2000. Wasn't it?"])
    encoder.tokenizer = encoder.model = None  # nothing is left to encode
    text = "It was 2000, or 1999."
    expected = plain.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode([text])[0], np.uint32).tolist() == expected
