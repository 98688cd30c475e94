"""What each filter of a cleaning chain removes, and what it would remove in any other order.

Every filter has a stored table with the row numbers of the documents that fail
it. Anti joins with these tables give the survivors of every set of filters;
orders that apply the same set first share its survivors, so the joins grow with
the number of sets (2 to the number of filters), not of orders.
"""

from __future__ import annotations

import json
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.columns import whole_text
from kestrel.session import new_work_dir

WHITE_SPACE = r"[ \t-\r]+"
STEPS = "array<struct<filter_order: string, step: int, filter: string, before: int, after: int, others: int, every: int>>"


def quality_filters(text: Column) -> dict[str, Column]:
    """Filters that judge a text alone; true means that the document fails.

    A: under 200 words. B: under half of the words are distinct. C: over 2 % of
    the characters are A to Z. D: holds one of # $ % & * |.
    """
    words = F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")
    count = F.size(words)
    return {
        "A": count < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * count,
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def copies_of_earlier(rows: DataFrame) -> DataFrame:
    """Rows whose text (by `digest`) also stands under a smaller id; rows without an id are never copies."""
    known = rows.where("id IS NOT NULL")
    first = known.groupBy("digest").agg(F.min("id").alias("id"))
    return known.join(first, ["id", "digest"], "left_anti")


def _steps(filters: str) -> list[dict]:
    """Every step of every order, with the sets of filters (as bits) before it, after it, and apart from it."""
    bit, every = {f: 1 << i for i, f in enumerate(filters)}, (1 << len(filters)) - 1
    steps = []
    for order in permutations(filters):
        before = 0
        for number, f in enumerate(order, 1):
            after = before | bit[f]
            own = {"step": number, "filter": f, "before": before, "after": after, "others": every ^ bit[f], "every": every}
            steps.append({"filter_order": "".join(order), **own})
            before = after
    return steps


def audit_filters(rows: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """Counts for every part, order of the filters and step.

    `rows` has `row` (unique), `part`, `good` and `toxic` (booleans); `failing`
    has a table of `row` for each filter, named by one letter. Returns `part`,
    `filter_order`, `step`, and for the filter at that step: `kept` (after it),
    `removed`, `redundant` (fails it but was removed earlier), `unique_fails`
    (fails no other), `good_lost`, `toxic_lost` (marked rows removed here) and
    `shapley` (removed by this filter, summed over all orders). A part that
    loses nothing has its rows too.

    The survivors of every set without the last filter are written as a table of
    their own, so that no join is done twice and no plan holds more than one join
    for each set with the last filter.
    """
    path = new_work_dir(rows.sparkSession, "survivors")

    def stored(left: DataFrame, passed: int) -> DataFrame:
        left.write.parquet(f"{path}/{passed}")
        return rows.sparkSession.read.schema(left.schema).parquet(f"{path}/{passed}")

    counts = [F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")]
    rows = stored(rows, 0)
    survivors, counted = {0: rows}, []
    for number, (_, fails) in enumerate(failing.items()):
        for passed in range(1 << number):
            both = passed | 1 << number
            left = survivors[passed].join(fails, "row", "left_anti")
            survivors[both] = left if number == len(failing) - 1 else stored(left, both)
        counted.append(rows.join(fails, "row", "left_semi").groupBy("part").agg(*counts).withColumn("key", F.lit(-1 - number)))
    for passed, left in survivors.items():
        counted.append(left.groupBy("part").agg(*counts).withColumn("key", F.lit(passed)))
    found = counted[0]
    for more in counted[1:]:
        found = found.unionByName(more)

    # One small map a part: the counts of each set's survivors, and under -1, -2, ... of those that fail each filter.
    by_part = found.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("key", F.struct("n", "good", "toxic")))).alias("of"))
    filters = "".join(failing)
    steps = F.explode(F.from_json(F.lit(json.dumps(_steps(filters))), STEPS)).alias("s")

    def count(key: Column | str, what: str = "n") -> Column:
        return F.coalesce(F.try_element_at("of", F.col(key) if isinstance(key, str) else key)[what], F.lit(0))

    removed = count("s.before") - count("s.after")
    report = by_part.select("part", "of", steps).select(
        "part",
        "s.filter_order",
        "s.step",
        "s.filter",
        count("s.after").alias("kept"),
        removed.alias("removed"),
        (count(-F.instr(F.lit(filters), F.col("s.filter"))) - removed).alias("redundant"),
        (count("s.others") - count("s.every")).alias("unique_fails"),
        (count("s.before", "good") - count("s.after", "good")).alias("good_lost"),
        (count("s.before", "toxic") - count("s.after", "toxic")).alias("toxic_lost"),
    )
    return report.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")


def audit_quality_filters(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source"
) -> DataFrame:
    """Audit filters A to D of `quality_filters`, and E: the text also stands under a smaller id.

    `labels` has `quality` and `toxic` (1 marks good and toxic documents) by id;
    of repeated labels, any 1 counts. Null texts count as empty, a null part as
    the empty string. Rows are judged one by one, also where they share an id or
    have none. See `audit_filters` for the result.

    Texts are read once, into a narrow table of row numbers, flags and digests.
    """
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "filter-audit")
    texts = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"), whole_text(text_col).alias("body")
    )
    filters = quality_filters(F.col("body"))
    judged = texts.select("id", "part", F.sha2("body", 256).alias("digest"), *(fails.alias(f) for f, fails in filters.items()))
    judged = judged.withColumn("row", F.monotonically_increasing_id())
    judged.write.parquet(f"{path}/rows")
    judged = spark.read.schema(judged.schema).parquet(f"{path}/rows")

    failing = {f: judged.where(f) for f in filters} | {"E": copies_of_earlier(judged)}
    for name, fails in failing.items():
        fails.select("row").write.parquet(f"{path}/{name}")
        failing[name] = spark.read.schema("row bigint").parquet(f"{path}/{name}")
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    return audit_filters(judged.join(marks, "id", "left").select("row", "part", "good", "toxic"), failing)
