"""Versioned cell store: replay against a brute-force step-by-step model."""

from __future__ import annotations

import pandas as pd
import pytest

from kestrel.operators import cells
from oracle import rows_of, same_multiset

WRITES = "seq bigint, row_key string, family string, qualifier string, ts bigint, op string, value string"


def replay_by_hand(writes: pd.DataFrame, n: int) -> list[tuple]:
    out = []
    for key, group in writes.sort_values("seq").groupby(["row_key", "family", "qualifier"]):
        versions: dict = {}
        for op, ts, value in group[["op", "ts", "value"]].itertuples(index=False):
            if op == "put":
                versions[int(ts)] = value
                while len(versions) > n:
                    del versions[min(versions)]
            elif op == "delete_latest":
                if versions:
                    del versions[max(versions)]
            else:
                versions.clear()
        out += [(*key, t, v) for t, v in versions.items()]
    return out


@pytest.mark.parametrize("n", [1, 2, 3])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_replay_matches_step_by_step_model(spark, request, which, n):
    d = request.getfixturevalue(which)
    writes = spark.read.parquet(f"{d}/cell_writes.parquet")
    expected = replay_by_hand(pd.read_parquet(f"{d}/cell_writes.parquet"), n)
    assert same_multiset(rows_of(cells.apply_writes(writes, n)), expected)


def test_dropped_versions_never_return(spark):
    rows = [
        (1, "r", "f", "q", 10, "put", "a"),
        (2, "r", "f", "q", 20, "put", "b"),
        (3, "r", "f", "q", 5, "put", "old"),  # below the kept version: added and dropped at once
        (4, "r", "f", "q", 20, "put", "b2"),  # same version: value replaced
        (5, "r", "f", "q", 30, "put", "c"),
        (6, "r", "f", "q", 0, "delete_latest", None),
        (7, "x", "f", "q", 1, "delete_column", None),  # delete of a cell that does not exist
    ]
    df = spark.createDataFrame(rows, WRITES)
    assert rows_of(cells.apply_writes(df, 2)) == [("r", "f", "q", 20, "b2")]
    assert rows_of(cells.apply_writes(df, 1)) == []
    with pytest.raises(ValueError):
        cells.apply_writes(df, 0)


def test_get_scan_and_copy(spark):
    store = spark.createDataFrame(
        [("u1", "info", "name", 3, "c"), ("u1", "info", "name", 2, "b"), ("u11", "info", "name", 1, "z"),
         ("u2", "stats", "name", 5, "s"), ("u2", "info", "age", 4, "40")],
        "row_key string, family string, qualifier string, ts bigint, value string",
    )
    assert sorted(r.ts for r in cells.get_cells(store, ["u1"], versions=0).collect()) == [2, 3]
    assert [r.value for r in cells.get_cells(store, ["u1"]).collect()] == ["c"]
    assert sorted(r.row_key for r in cells.get_cells(store, ["u2"], qualifier="age").collect()) == ["u2", "u2"]
    assert [r.qualifier for r in cells.get_cells(store, ["u2"], family="info", qualifier="age").collect()] == ["age"]
    assert sorted(r.row_key for r in cells.scan_latest(store, contains="u1").collect()) == ["u1", "u11"]
    assert sorted(r.row_key for r in cells.scan_latest(store, start="u1", stop="u2").collect()) == ["u1", "u11"]
    copied = sorted((r.row_key, r.family, r.ts) for r in cells.copy_columns(store, ["name"]).collect())
    assert copied == [("u1", "info", 3), ("u11", "info", 1), ("u2", "stats", 5)]


def test_load_rows_last_line_wins(spark):
    lines = spark.createDataFrame(
        [("a", 1, "k1\tapple\tred"), ("a", 2, "k1\tpear\tgreen"), ("a", 3, "short\tline")], "path string, line_no bigint, line string"
    )
    got = sorted((r.qualifier, r.value, r.ts) for r in cells.load_rows(lines, 99).collect())
    assert got == [("color", "green", 99), ("name", "pear", 99)]


def history_by_hand(writes: pd.DataFrame, n: int) -> list[tuple]:
    """Every cell's shown value after each write, from a list of versions; then runs of equal values."""
    out = []
    for key, group in writes.sort_values("seq").groupby(["row_key", "family", "qualifier"]):
        versions, shown = [], []
        for seq, op, ts, value in group[["seq", "op", "ts", "value"]].itertuples(index=False):
            if op == "put":
                versions = sorted([v for v in versions if v[0] != ts] + [(ts, value)], key=lambda v: v[0])[-n:]
            else:
                versions = versions[:-1] if op == "delete_latest" else []
            shown.append((seq, versions[-1][1:] if versions else "nothing"))
        starts = [s for before, s in zip([(0, "nothing"), *shown], shown) if before[1] != s[1]]
        ends = [seq for seq, _ in starts[1:]] + [None]
        out += [(*key, *value, seq, end) for (seq, value), end in zip(starts, ends) if value != "nothing"]
    return out


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_history_matches_values_shown_after_each_write(spark, request, which):
    d = request.getfixturevalue(which)
    writes = spark.read.parquet(f"{d}/cell_writes.parquet")
    history = cells.value_history(writes, 3)
    table = pd.read_parquet(f"{d}/cell_writes.parquet").astype({"value": object})
    table["value"] = table["value"].where(table["value"].notna(), None)
    assert same_multiset(rows_of(history), history_by_hand(table, 3))
    newest = cells.scan_latest(cells.apply_writes(writes, 3)).select(*cells.CELL, "value")
    assert same_multiset(rows_of(history.where("to_seq IS NULL").select(*cells.CELL, "value")), rows_of(newest))


def test_history_keeps_null_apart_from_nothing(spark):
    rows = [
        (1, "r", "f", "q", 10, "put", None),
        (2, "r", "f", "q", 20, "put", None),  # still NULL: the period goes on
        (3, "r", "f", "q", 5, "put", "old"),  # older version: not shown
        (4, "r", "f", "q", 30, "put", ""),
        (5, "r", "f", "q", 0, "delete_latest", None),
        (6, "r", "f", "q", 0, "delete_column", None),
        (7, "r", "f", "q", 0, "delete_latest", None),  # nothing left to delete
        (8, "r", "f", "q", 1, "put", "new"),
    ]
    found = [tuple(r)[3:] for r in cells.value_history(spark.createDataFrame(rows, WRITES)).orderBy("from_seq").collect()]
    assert found == [(None, 1, 4), ("", 4, 5), (None, 5, 6), ("new", 8, None)]
    assert cells.value_history(spark.createDataFrame([], WRITES)).collect() == []
