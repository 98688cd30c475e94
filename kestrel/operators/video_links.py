"""Where video recommendations lead, as links between categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.textlogs import VIDEO_FIELDS, video_fields


def latest_videos(lines: DataFrame) -> DataFrame:
    """One row per video id, from its last line by path and number: distinct categories and related ids."""
    f = F.col("fields")
    rows = video_fields(lines).select(
        f[0].alias("video"),
        F.struct("path", "line_no").alias("place"),
        F.array_remove(F.array_distinct(F.split(f[3], "&")), "").alias("categories"),
        F.array_distinct(F.slice(f, VIDEO_FIELDS + 1, F.size(f))).alias("related"),
    )
    return rows.groupBy("video").agg(F.max_by(F.struct("categories", "related"), "place").alias("v")).select("video", "v.categories", "v.related")


def video_category_links(lines: DataFrame) -> DataFrame:
    """Links from the categories of videos to those of their related videos, and each one's share of its source.

    A link counts once for each pair of a category on either side; ids that are no
    video of the input are left out. Links are counted per source category and
    related video before the related video's categories are looked up, so a video
    that everything links to takes one row per category into that join.
    """
    videos = latest_videos(lines)
    links = videos.select(F.explode("categories").alias("from_category"), "related").select("from_category", F.explode("related").alias("video"))
    counted = links.groupBy("from_category", "video").agg(F.count(F.lit(1)).alias("n"))
    to = videos.select("video", F.explode("categories").alias("to_category"))
    pairs = counted.join(to, "video").groupBy("from_category", "to_category").agg(F.sum("n").alias("links"))
    return pairs.withColumn("share", F.col("links") / F.sum("links").over(Window.partitionBy("from_category")))


# Reference SQL (DuckDB) over a view named text_lines.
VIDEO_CATEGORY_LINKS_SQL = r"""
WITH f AS (SELECT path, line_no, string_split(rtrim(line, chr(9)), chr(9)) AS f FROM text_lines WHERE starts_with(path, 'landing/video/')),
v AS (SELECT f[1] AS id, arg_max(f, (path, line_no)) AS f FROM f WHERE len(f) >= 9 GROUP BY 1),
c AS (SELECT DISTINCT id, unnest(string_split(replace(f[4], ' ', ''), '&')) AS category FROM v),
l AS (SELECT DISTINCT id, unnest(f[10:]) AS related FROM v),
p AS (SELECT a.category AS from_category, b.category AS to_category, count(*) AS links
      FROM l JOIN c a ON a.id = l.id JOIN c b ON b.id = l.related WHERE a.category <> '' AND b.category <> '' GROUP BY 1, 2)
SELECT *, links / sum(links) OVER (PARTITION BY from_category) AS share FROM p
"""
