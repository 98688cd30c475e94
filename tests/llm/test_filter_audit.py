"""The filter audit against applying every order of the filters one by one."""

import re
from collections import Counter, defaultdict
from itertools import permutations

from kestrel.llm.filter_audit import audit_quality_filters

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id bigint, text string, source string, row int, part string, good string"


def _fails(docs):
    first, out = {}, {}
    for i, text, *_ in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    for number, (i, text, *_) in enumerate(docs):
        text = text or ""
        words = WORD.findall(text)
        checks = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": i is not None and first[text] < i,
        }
        out[number] = {f for f, failed in checks.items() if failed}
    return out


def _expected(docs, labels):
    fails, parts, good, toxic = _fails(docs), defaultdict(list), defaultdict(bool), defaultdict(bool)
    for i, quality, is_toxic in labels:
        good[i] |= quality == 1
        toxic[i] |= is_toxic == 1
    for number, row in enumerate(docs):
        parts[row[2] or ""].append(number)
    rows, shapley = [], Counter()
    for part, members in parts.items():
        for order in permutations("ABCDE"):
            left = members
            for step, f in enumerate(order, 1):
                gone = [n for n in left if f in fails[n]]
                left = [n for n in left if f not in fails[n]]
                failing = sum(f in fails[n] for n in members)
                only = sum(fails[n] == {f} for n in members)
                lost = [sum(marks[docs[n][0]] for n in gone if docs[n][0] is not None) for marks in (good, toxic)]
                rows.append((part, "".join(order), step, len(left), len(gone), failing - len(gone), only, *lost, f))
                shapley[part, f] += len(gone)
    return sorted((*r[:-1], shapley[r[0], r[-1]]) for r in rows)


def test_equals_applying_each_order(spark):
    long = " ".join(f"w{n}" for n in range(250))
    texts = [long, long, long + " #", "Same " * 300, "Same " * 300, "short", "", None, "SHORT &", long + "\x0b" + "Ü" * 40, "a b " * 210]
    docs = [(i, t, ["web", None, "books"][i % 3], 0, "x", "y") for i, t in enumerate(texts * 3)]
    docs += [(None, long, "web", 0, "x", "y")] * 2 + [(3, long, "", 0, "x", "y")] * 2
    labels = [(0, 1, 0), (1, 1, 1), (1, 0, 0), (4, None, 1), (5, 1, None), (99, 1, 1), (None, 1, 1)]
    found = audit_quality_filters(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))
    assert sorted(tuple(r) for r in found.collect()) == _expected(docs, labels)


def test_given_documents(spark, odd_dir):
    docs, labels = (spark.read.parquet(f"{odd_dir}/{name}.parquet") for name in ("documents", "labels"))
    rows = [tuple(r) for r in docs.select("doc_id", "text", "source").collect()]
    marks = [tuple(r) for r in labels.select("doc_id", "quality", "toxic").collect()]
    assert sorted(tuple(r) for r in audit_quality_filters(docs, labels).collect()) == _expected(rows, marks)


def test_empty_table(spark):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert audit_quality_filters(spark.createDataFrame([], SCHEMA), labels).count() == 0
