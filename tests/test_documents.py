"""Listing extraction, index upserts, BM25 search and highlighting."""

from __future__ import annotations

import math
import re

import pandas as pd

from kestrel.functions.html_items import extract_items
from kestrel.operators import documents as dx

# Made-up listing markup for the tests.
PAGE = (
    "<html><head><script>var t = '<li><div class=\"p-name\">fake</div></li>';</script></head><body>"
    "<ul><li>nav</ul>"
    "<div id='J_goodsList'><ul>"
    "<li><div class='p-img'><img data-lazy-img='//i/1.jpg'><img data-lazy-img='//i/2.jpg'></div>"
    "<div class='p-price'><em>¥</em><i>1.50</i></div><div class='p-name x'><em>Big</em>  <font>Tent</font> &amp; co</div>"
    "<li><div class='p-name-type'>not a name</div><div class='p-price'>n/a</div>"
    "<li><div class='p-name'>Cut"
)


def test_extract_items_follows_browser_rules():
    items = extract_items(PAGE)
    assert items == [("Big Tent & co", "//i/1.jpg", "¥1.50"), ("", "", "n/a"), ("Cut", "", "")]
    assert extract_items("<p>no list</p>") == []


def test_listing_items_on_pages(spark, sf_small):
    pages = spark.read.parquet(f"{sf_small}/listing_pages.parquet")
    got = dx.listing_items(pages).collect()
    local = pd.read_parquet(f"{sf_small}/listing_pages.parquet")
    expected = sum(len(extract_items(h)) for h in local.html)
    assert len(got) == expected and all(r.item_no >= 1 for r in got)


BATCH = "batch_id bigint, item_no int, doc_id string, title string, img string, price string"


def test_upsert_last_write_wins_and_new_ids(spark):
    rows = [(1, 1, "d1", "one", "", "1"), (1, 2, "d1", "uno", "", "1"), (1, 3, None, "new", "", ""), (2, 1, "d1", "eins", "", "2"),
            (2, 2, None, "new", "", "")]
    index = dx.apply_batches(spark.createDataFrame(rows, BATCH))
    docs = {r.doc_id: (r.title, r.batch_id, r.item_no) for r in index.collect()}
    assert docs["d1"] == ("eins", 2, 1) and len(docs) == 3
    assert [r.doc_id for r in dx.get_by_ids(index, ["d1", "d1", "zz"]).collect()] == ["d1"]


def bm25_by_hand(titles: dict, term: str):
    toks = {k: [t.lower() for t in re.findall(r"[^\W_]+", v)] for k, v in titles.items()}
    n, avgdl = len(toks), sum(len(t) for t in toks.values()) / len(toks)
    df = sum(1 for t in toks.values() if term in t)
    idf = math.log(1 + (n - df + 0.5) / (df + 0.5))
    scores = {}
    for k, t in toks.items():
        tf = t.count(term)
        if tf:
            scores[k] = idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(t) / avgdl))
    return sorted(scores.items(), key=lambda kv: (-round(kv[1], 9), kv[0]))


def test_term_search_matches_hand_scoring(spark, sf_mid, tmp_path):
    batches = spark.read.parquet(f"{sf_mid}/doc_batches.parquet")
    index = dx.apply_batches(batches)
    titles = {(r.batch_id, r.item_no): r.title for r in index.collect()}
    expected = bm25_by_hand(titles, "vopalo")
    dx.write_search_index(index, str(tmp_path / "index"))
    page = dx.term_search(spark, str(tmp_path / "index"), "Vopalo", offset=2, size=5)
    assert "PushedFilters: [IsNotNull(token), EqualTo(token,vopalo)]" in page._jdf.queryExecution().executedPlan().toString()
    assert dx.term_search(spark, str(tmp_path / "index"), "absent term").count() == 0
    got = page.orderBy("rank").collect()
    assert [((r.batch_id, r.item_no), r.rank) for r in got] == [(k, i + 3) for i, (k, _) in enumerate(expected[2:7])]
    assert all(abs(r.score - dict(expected)[(r.batch_id, r.item_no)]) < 1e-9 for r in got)


def test_highlight_whole_tokens_only(spark):
    hits = spark.createDataFrame([(1, 1, 1, "Tent tent-tents TENT")], "batch_id bigint, item_no int, rank int, title string")
    got = dx.highlight(hits, "tent").first().highlighted
    assert got == "<h2>Tent</h2> <h2>tent</h2>-tents <h2>TENT</h2>"


def test_generated_ids_avoid_given_ones(spark):
    rows = [(1, 1, "gen-1-2", "given", "", ""), (1, 2, None, "new", "", "")]
    ids = sorted(r.doc_id for r in dx.apply_batches(spark.createDataFrame(rows, BATCH)).collect())
    assert ids == ["gen-1-2", "ggen-1-2"]


def test_markup_cut_off_by_the_end_is_dropped():
    # Made-up truncated page: the last tag is cut off mid-way.
    assert extract_items('<div id="J_goodsList"><ul><li><div class="p-name">ab<em class="x') == [("ab", "", "")]
    assert extract_items('<div id="J_goodsList"><ul><li><div class="p-name">a < b') == [("a < b", "", "")]


def test_attributes_read_as_browsers_do():
    # Made-up page: a repeated attribute, and query strings that look like character references.
    page = '<ul id="J_goodsList" id="x"><li><img data-lazy-img="a?b=1&copy=2&copyx&amp;c&copy;&lt" data-lazy-img="z"></li></ul>'
    assert extract_items(page) == [("", "a?b=1&copy=2&copyx&c\u00a9<", "")]
