"""Influence of accounts against an exact solution of its equations."""

from __future__ import annotations

import numpy as np
import pytest

from kestrel.operators.influence import influence_rank
from kestrel.plans import store_jobs


def exact_influence(edges: list[tuple[int, int]], damping: float = 0.85) -> dict[int, tuple[int, float]]:
    """Followers and influence per account, by solving the linear equations."""
    edges = [(a, b) for a, b in edges if a != b]
    accounts = sorted({account for edge in edges for account in edge})
    place, n = {account: i for i, account in enumerate(accounts)}, len(accounts)
    follows = np.zeros((n, n))
    for follower, followee in edges:
        follows[place[followee], place[follower]] = 1
    degree = follows.sum(axis=0)
    spread = np.where(degree > 0, follows / np.maximum(degree, 1), 1 / n)
    values = np.linalg.solve(np.eye(n) - damping * spread, np.full(n, (1 - damping) / n))
    return {account: (int(follows[i].sum()), values[i]) for account, i in place.items()}


def check(found, expected):
    rows = {r["account"]: (r["followers"], r["influence"]) for r in found.collect()}
    assert rows.keys() == expected.keys()
    assert sum(influence for _, influence in rows.values()) == pytest.approx(1, abs=1e-9)
    for account, (followers, influence) in expected.items():
        assert rows[account][0] == followers
        assert rows[account][1] == pytest.approx(influence, rel=1e-3)


@pytest.mark.parametrize("tables", ["sf_small", "odd_dir"])
def test_current_graph_equals_exact_solution(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    edges = [tuple(r) for r in store_jobs.follow_edges_current(spark, tables_dir).collect()]
    check(store_jobs.user_influence_rank(spark, tables_dir), exact_influence(edges))


def test_slices_chains_idle_accounts_and_own_follows(spark):
    """A chain, a pair that follow each other (slow to settle), a star, and an account that follows many."""
    edges = [(i, i + 1) for i in range(10)] + [(20, 21), (21, 20)] + [(i, 40) for i in range(41, 50)] + [(30, i) for i in range(41, 50)] + [(7, 7), (99, 99)]
    check(influence_rank(spark.createDataFrame(edges, "follower bigint, followee bigint"), follows_per_slice=2), exact_influence(edges))


def test_no_edges_give_no_rows(spark):
    assert influence_rank(spark.createDataFrame([(1, 1)], "follower bigint, followee bigint")).collect() == []
