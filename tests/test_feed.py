"""Follower feed: edges, inboxes and incremental upkeep against recomputation."""

from __future__ import annotations

import datetime

import pandas as pd
import pytest

from kestrel.operators import feed
from oracle import rows_of, same_multiset


def inbox_by_hand(d: str) -> list[tuple]:
    fe = pd.read_parquet(f"{d}/follow_events.parquet")
    posts = pd.read_parquet(f"{d}/posts.parquet").drop_duplicates("post_id")
    fe["later"] = fe.action == "unfollow"
    last = fe.sort_values(["ts", "later"]).groupby(["follower", "followee"]).tail(1)
    edges = last[last.action == "follow"][["follower", "followee"]]
    top = posts.sort_values(["ts", "post_id"], ascending=False).groupby("author").head(2)
    rows = edges.merge(top, left_on="followee", right_on="author")
    return [(int(r.follower), int(r.author), int(r.post_id), r.ts.to_pydatetime().replace(tzinfo=None)) for r in rows.itertuples()]


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_inbox_matches_model(spark, request, which):
    d = request.getfixturevalue(which)
    edges = feed.current_edges(spark.read.parquet(f"{d}/follow_events.parquet"))
    got = rows_of(feed.inbox(edges, spark.read.parquet(f"{d}/posts.parquet")))
    assert same_multiset(got, inbox_by_hand(d))


@pytest.mark.parametrize("batches", [1, 5])
def test_maintained_inbox_equals_recomputed(spark, odd_dir, tmp_path, batches):
    fe = spark.read.parquet(f"{odd_dir}/follow_events.parquet")
    posts = spark.read.parquet(f"{odd_dir}/posts.parquet")
    got = rows_of(feed.maintain_inbox(spark, fe, posts, str(tmp_path / "inbox"), batches, snapshot_every=2))
    assert same_multiset(got, rows_of(feed.inbox(feed.current_edges(fe), posts)))


def test_edge_rules(spark):
    t = datetime.datetime(2024, 3, 1)
    ev = spark.createDataFrame(
        [(1, 2, "follow", t), (1, 2, "unfollow", t),  # same time: the unfollow comes last
         (1, 3, "follow", t), (1, 3, "follow", t),  # repeated follow is idempotent
         (4, 5, "unfollow", t)],  # unfollow of an absent edge does nothing
        "follower bigint, followee bigint, action string, ts timestamp",
    )
    assert rows_of(feed.current_edges(ev)) == [(1, 3)]


def test_user_posts_exact_match(spark):
    t = datetime.datetime(2024, 3, 1)
    posts = spark.createDataFrame(
        [(1, 1, t, "a"), (1, 1, t, "a"), (2, 11, t, None)], "post_id bigint, author bigint, ts timestamp, content string"
    )
    assert rows_of(feed.user_posts(posts, [1])) == [(1, 1, t, "a")]
