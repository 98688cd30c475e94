"""Text jobs over whole tables, checked against plain-Python versions of the rules."""

from __future__ import annotations

import json

import pandas as pd
import pytest

from kestrel.operators import textlogs as tx
from kestrel.plans import text_jobs
from oracle import rows_of, same_multiset
from test_text import java_split


def _lines(d, kind):
    tl = pd.read_parquet(f"{d}/text_lines.parquet")
    return tl[tl.path.str.startswith(f"landing/{kind}/")]


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_video_clean_table(spark, request, which):
    d = request.getfixturevalue(which)
    expected = []
    for r in _lines(d, "video").itertuples():
        f = java_split(r.line, "\t")
        if len(f) < 9:
            continue
        f[3] = f[3].replace(" ", "")
        out = "\t".join(f[:9]) + ("\t" + "&".join(f[9:]) if len(f) > 9 else "")
        expected.append((r.path, r.line_no, out))
    got = rows_of(tx.video_records_clean(spark.read.parquet(f"{d}/text_lines.parquet").where("path like 'landing/video/%'")))
    assert same_multiset(got, expected)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_regex_split_table(spark, request, which):
    d = request.getfixturevalue(which)
    expected = [(r.path, r.line_no, i, t) for r in _lines(d, "words").itertuples() for i, t in enumerate(java_split(r.line, " "))]
    assert same_multiset(rows_of(text_jobs.udtf_regex_split(spark, d)), expected)


def test_access_log_on_a_present_day(spark, sf_mid):
    lines = spark.read.parquet(f"{sf_mid}/text_lines.parquet").where("path like 'landing/access/%'")
    expected = []
    for r in _lines(sf_mid, "access").itertuples():
        f = java_split(r.line, " ")
        if len(f) >= 7 and f[3].startswith("01/03/2024"):
            expected.append((r.path, r.line_no, f[3], f[6]))
    assert expected and same_multiset(rows_of(tx.access_log_on_day(lines, "01/03/2024")), expected)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_partition_by_rule_counts(spark, request, which):
    d = request.getfixturevalue(which)
    va = pd.read_parquet(f"{d}/visit_actions.parquet")
    counts = va.groupby("user_id").size()
    top = counts[counts == counts.max()].index.min()
    expected = [(0, int((va.user_id == top).sum())), (1, int((va.user_id != top).sum()))]
    from kestrel.plans import layout_jobs

    assert same_multiset(rows_of(layout_jobs.partition_by_rule(spark, d)), expected)
