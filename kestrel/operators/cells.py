"""A versioned wide-column store kept as an ordinary table of cell versions.

The store is a table ``(row_key, family, qualifier, ts, value)``, one row per
kept version of a cell. A mutation log of puts and deletes is replayed per
cell in write order (``seq``):

* ``put`` adds version ``ts`` (replacing the value of an existing version with
  the same ``ts``), then only the ``max_versions`` greatest ``ts`` are kept;
  dropped versions never return;
* ``delete_column`` removes every current version of the cell;
* ``delete_latest`` removes the current version with the greatest ``ts``.

Most of the replay is declarative. A ``delete_column`` resets a cell, so only
writes after a cell's last one matter. When no ``delete_latest`` follows that
reset, the result is simply the ``max_versions`` greatest distinct ``ts`` among
the remaining puts, each with the value of its last put; with one kept
version, ``delete_latest`` is a reset too. Only cells that still have a
``delete_latest`` after their last reset are replayed step by step, and
only from that reset on: their writes are partitioned by cell, sorted by
``seq`` within partitions, and streamed through ``mapInPandas`` holding one
cell's kept versions at a time.

Stores are written as new versions in new folders, range-partitioned and
sorted by ``row_key`` so that key-range scans skip row groups.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL = ["row_key", "family", "qualifier"]
STORE_COLUMNS = ["row_key", "family", "qualifier", "ts", "value"]
HISTORY_SCHEMA = "row_key string, family string, qualifier string, value string, from_seq bigint, to_seq bigint"
STORE_SCHEMA = "row_key string, family string, qualifier string, ts bigint, value string"


def _apply(versions: dict, op: str, ts, value, max_versions: int) -> None:
    """Apply one write to a cell's kept ``versions``, a value per ``ts``."""
    if op == "put":
        versions[int(ts)] = value
        while len(versions) > max_versions:
            del versions[min(versions)]
    elif op == "delete_latest":
        if versions:
            del versions[max(versions)]
    elif op == "delete_column":
        versions.clear()


def _replay_sorted(max_versions: int):
    """Replay writes arriving sorted by (cell, seq), one partition at a time.

    Only the current cell's kept versions (at most ``max_versions``) are held
    in memory, so a cell with a very long history streams through without
    being gathered into one group.
    """

    def emit(cell, versions, out):
        for ts, value in versions.items():
            out.append((*cell, ts, value))

    def replay(batches):
        cell, versions = None, {}
        for pdf in batches:
            out: list = []
            for row_key, family, qualifier, op, ts, value in pdf[["row_key", "family", "qualifier", "op", "ts", "value"]].itertuples(index=False):
                key = (row_key, family, qualifier)
                if key != cell:
                    if cell is not None:
                        emit(cell, versions, out)
                    cell, versions = key, {}
                _apply(versions, op, ts, value, max_versions)
            yield _frame(out)
        if cell is not None:
            tail: list = []
            emit(cell, versions, tail)
            yield _frame(tail)

    return replay


def _frame(rows: list) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=STORE_COLUMNS)
    return frame.astype({"row_key": object, "family": object, "qualifier": object, "ts": "int64", "value": object})


def apply_writes(writes: DataFrame, max_versions: int = 1) -> DataFrame:
    """The store after replaying ``writes`` per cell in ``seq`` order."""
    if max_versions <= 0:
        raise ValueError("max_versions must be positive")
    resets = ["delete_column", "delete_latest"] if max_versions == 1 else ["delete_column"]
    marks = writes.groupBy(*CELL).agg(
        F.max(F.when(F.col("op").isin(resets), F.col("seq"))).alias("_reset"),
        F.max(F.when(F.col("op") == "delete_latest", F.col("seq"))).alias("_last_dl"),
    )
    live = (
        writes.join(marks, CELL)
        .where(F.col("_reset").isNull() | (F.col("seq") > F.col("_reset")))
        .withColumn("_stepwise", F.coalesce(F.col("_last_dl") > F.coalesce(F.col("_reset"), F.lit(-1)), F.lit(False)))
    )
    puts = live.where(~F.col("_stepwise") & (F.col("op") == "put"))
    if max_versions > 1:
        per_version = puts.groupBy(*CELL, "ts").agg(F.max_by("value", "seq").alias("value"))
        newest = Window.partitionBy(*CELL).orderBy(F.desc("ts"))
        simple = per_version.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") <= max_versions).drop("_n")
    else:
        # One kept version: the put with the greatest ts, and of those the last written.
        simple = puts.groupBy(*CELL).agg(F.max_by(F.struct("ts", "value"), F.struct("ts", "seq")).alias("_v")).select(
            *CELL, "_v.ts", "_v.value"
        )
    if max_versions == 1:
        # Every delete is a reset here, so no cell needs the step-by-step pass.
        return simple.select(*STORE_COLUMNS)
    stepwise = (
        live.where(F.col("_stepwise"))
        .select(*CELL, "seq", "ts", "op", "value")
        .repartition(*CELL)
        .sortWithinPartitions(*CELL, "seq")
        .mapInPandas(_replay_sorted(max_versions), STORE_SCHEMA)
    )
    return simple.select(*STORE_COLUMNS).unionByName(stepwise)


def _periods_sorted(max_versions: int):
    """Periods of shown values from writes arriving sorted by (cell, seq), one cell's versions in memory at a time."""

    def periods(batches):
        cell, versions, shown, since = None, {}, (), None
        for pdf in batches:
            out: list = []
            for *key, seq, op, ts, value in pdf[[*CELL, "seq", "op", "ts", "value"]].itertuples(index=False):
                if key != cell:
                    if shown:
                        out.append((*cell, *shown, since, None))
                    cell, versions, shown = key, {}, ()
                _apply(versions, op, ts, value, max_versions)
                # An empty tuple stands for a cell that shows nothing, which differs from one that shows NULL.
                now = (versions[max(versions)],) if versions else ()
                if now != shown:
                    if shown:
                        out.append((*cell, *shown, since, seq))
                    shown, since = now, seq
            yield _history_frame(out)
        if shown:
            yield _history_frame([(*cell, *shown, since, None)])

    return periods


def _history_frame(rows: list) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[*CELL, "value", "from_seq", "to_seq"], dtype=object)
    return frame.astype({"from_seq": "int64", "to_seq": "Int64"})


def value_history(writes: DataFrame, max_versions: int = 3) -> DataFrame:
    """One row per period in which a cell shows the same value: the writes that began and ended it.

    A cell shows its version with the greatest ``ts``. ``to_seq`` is NULL while the
    period lasts, so those rows are the newest values of the store. Every write can
    depend on all before it, so a cell's writes are read in order by one task; they
    stream through it sorted, and only the kept versions are held.
    """
    if max_versions <= 0:
        raise ValueError("max_versions must be positive")
    ordered = writes.select(*CELL, "seq", "op", "ts", "value").repartition(*CELL).sortWithinPartitions(*CELL, "seq")
    return ordered.mapInPandas(_periods_sorted(max_versions), HISTORY_SCHEMA)


def write_store(cells: DataFrame, out_dir: str, partitions: int | None = None) -> None:
    """Write a store version, range-partitioned and sorted by row key."""
    n = partitions or int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        cells.repartitionByRange(n, "row_key")
        .sortWithinPartitions(*CELL, F.desc("ts"))
        .write.mode("errorifexists")
        .parquet(out_dir)
    )


def get_cells(
    store: DataFrame,
    keys: list[str],
    family: str | None = None,
    qualifier: str | None = None,
    versions: int | None = None,
) -> DataFrame:
    """Versions of the cells of the given rows.

    ``versions``: None gives the newest version of each cell, 0 all kept
    versions, n the newest n. A qualifier without a family is ignored.
    """
    rows = store.where(F.col("row_key").isin(list(keys)))
    if family is not None:
        rows = rows.where(F.col("family") == family)
        if qualifier is not None:
            rows = rows.where(F.col("qualifier") == qualifier)
    if versions == 0:
        return rows.select(*STORE_COLUMNS)
    n = 1 if versions is None else versions
    newest = Window.partitionBy(*CELL).orderBy(F.desc("ts"))
    return rows.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") <= n).select(*STORE_COLUMNS)


def scan_latest(store: DataFrame, start: str | None = None, stop: str | None = None, contains: str | None = None) -> DataFrame:
    """Newest version of every cell, optionally of keys in [start, stop) or containing a substring.

    Range predicates reach the Parquet scan as pushed filters.
    """
    rows = store
    if start is not None:
        rows = rows.where(F.col("row_key") >= start)
    if stop is not None:
        rows = rows.where(F.col("row_key") < stop)
    if contains is not None:
        rows = rows.where(F.col("row_key").contains(contains))
    return rows.groupBy(*CELL).agg(F.max_by(F.struct("ts", "value"), "ts").alias("_v")).select(*CELL, "_v.ts", "_v.value")


def copy_columns(store: DataFrame, qualifiers: list[str]) -> DataFrame:
    """Newest version of every cell, of any family, whose qualifier is listed; once each."""
    return scan_latest(store.where(F.col("qualifier").isin(list(qualifiers))))


def load_rows(lines: DataFrame, load_ms: int, family: str = "info", qualifiers: tuple[str, str] = ("name", "color")) -> DataFrame:
    """Cells from tab-separated ``row_key, name, color`` lines, one cell per field.

    Lines with fewer than three fields are skipped; of repeated row keys the
    later line (by path, then line number) wins. Every cell gets the same
    load time ``load_ms``.
    """
    from kestrel.functions.text import split_fields

    f = split_fields("line", "\t")
    rows = (
        lines.select("path", "line_no", f.alias("f"))
        .where(F.size("f") >= 3)
        .groupBy(F.col("f")[0].alias("row_key"))
        .agg(F.max_by(F.struct(F.col("f")[1].alias("a"), F.col("f")[2].alias("b")), F.struct("path", "line_no")).alias("v"))
    )
    q1, q2 = qualifiers
    return rows.select(
        "row_key",
        F.lit(family).alias("family"),
        F.explode(F.array(
            F.struct(F.lit(q1).alias("qualifier"), F.col("v.a").alias("value")),
            F.struct(F.lit(q2).alias("qualifier"), F.col("v.b").alias("value")),
        )).alias("c"),
    ).select("row_key", "family", "c.qualifier", F.lit(load_ms).cast("bigint").alias("ts"), "c.value")
