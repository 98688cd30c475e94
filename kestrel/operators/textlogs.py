"""Line-oriented log and record jobs: video records, traffic, words, access and ad logs.

Input is a table of text lines (path, line_no, line). Every job splits lines
with ``split_fields`` (classic Java split rules) and stays in built-in
expressions, so each job is one scan plus at most one partially aggregated
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.numeric import JAVA_LONG_TEXT, strict_bigint
from kestrel.functions.text import field, from_end, split_fields


def lines_under(text_lines: DataFrame, prefix: str) -> DataFrame:
    """Lines whose path starts with ``prefix`` (for example ``landing/video/``)."""
    return text_lines.where(F.col("path").startswith(prefix))


# ---- video records -------------------------------------------------------

VIDEO_FIELDS = 9


def video_fields(lines: DataFrame) -> DataFrame:
    """Kept video rows as (path, line_no, fields): 9 fixed fields, then related ids.

    Rows under 9 fields are dropped; field 3 loses every space.
    """
    f = split_fields("line", "\t")
    rows = lines.select("path", "line_no", f.alias("f")).where(F.size("f") >= VIDEO_FIELDS)
    cleaned = F.concat(
        F.slice("f", 1, 3), F.array(F.replace(F.col("f")[3], F.lit(" "), F.lit(""))), F.slice("f", 5, F.size("f"))
    )
    return rows.select("path", "line_no", cleaned.alias("fields"))


def video_records_clean(lines: DataFrame) -> DataFrame:
    """Cleaned line: fixed fields joined by tab, then a tab and related ids joined by '&'."""
    fixed = F.array_join(F.slice("fields", 1, VIDEO_FIELDS), "\t")
    related = F.slice("fields", VIDEO_FIELDS + 1, F.size("fields"))
    line = F.when(F.size("fields") > VIDEO_FIELDS, F.concat(fixed, F.lit("\t"), F.array_join(related, "&"))).otherwise(fixed)
    return video_fields(lines).select("path", "line_no", line.alias("line"))


def video_table(lines: DataFrame) -> DataFrame:
    """Typed video table; a number that does not parse gives NULL and the row stays."""
    f = F.col("fields")
    return video_fields(lines).select(
        f[0].alias("video_id"),
        f[1].alias("uploader"),
        f[2].try_cast("int").alias("age"),
        split_fields(f[3], "&").alias("categories"),
        f[4].try_cast("int").alias("length"),
        f[5].try_cast("bigint").alias("views"),
        f[6].try_cast("double").alias("rate"),
        f[7].try_cast("bigint").alias("ratings"),
        f[8].try_cast("bigint").alias("comments"),
        F.slice(f, VIDEO_FIELDS + 1, F.size(f)).alias("related_ids"),
    )


# ---- traffic records -----------------------------------------------------

def traffic_parse(lines: DataFrame) -> DataFrame:
    """(path, line_no, line, phone, up, down, good): phone is field 1, up and down count from the end."""
    f = split_fields("line", "\t")
    parsed = lines.select("path", "line_no", "line", f.alias("f")).select(
        "path", "line_no", "line",
        field(F.col("f"), 1).alias("phone"),
        strict_bigint(from_end(F.col("f"), 3), JAVA_LONG_TEXT).alias("up"),
        strict_bigint(from_end(F.col("f"), 2), JAVA_LONG_TEXT).alias("down"),
        (F.size("f") >= 4).alias("long_enough"),
    )
    good = F.col("long_enough") & F.col("up").isNotNull() & F.col("down").isNotNull()
    return parsed.withColumn("good", good).drop("long_enough")


def traffic_totals(parsed: DataFrame) -> DataFrame:
    """Sums of up and down bytes per phone over good lines, and their total."""
    return (
        parsed.where("good")
        .groupBy("phone")
        .agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
        .select("phone", "up", "down", (F.col("up") + F.col("down")).alias("total"))
    )


def traffic_quarantine(parsed: DataFrame) -> DataFrame:
    """Lines that cannot be parsed, with where they came from."""
    return parsed.where(~F.col("good")).select("path", "line_no", "line")


# ---- words and regex tokens ----------------------------------------------

def word_count(lines: DataFrame, sep: str = " ") -> DataFrame:
    """Occurrences of each word; every field is a word, the empty one included."""
    return (
        lines.select(F.explode(split_fields("line", sep)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def regex_split_rows(lines: DataFrame, regex: str = " ") -> DataFrame:
    """One row per field of each line, split by a regular expression, with its 0-based place."""
    return lines.select("path", "line_no", F.posexplode(split_fields("line", regex)).alias("pos", "token"))


# ---- web access log ------------------------------------------------------

ACCESS_MIN_FIELDS = 7


def access_fields(lines: DataFrame) -> DataFrame:
    """(path, line_no, time, url) of lines with at least 7 space-separated fields."""
    f = split_fields("line", " ")
    return (
        lines.select("path", "line_no", f.alias("f"))
        .where(F.size("f") >= ACCESS_MIN_FIELDS)
        .select("path", "line_no", F.col("f")[3].alias("time"), F.col("f")[6].alias("url"))
    )


def access_log_urls(lines: DataFrame) -> DataFrame:
    """The requested URL of every access log line, repeats kept."""
    return access_fields(lines).select("path", "line_no", "url")


def access_log_on_day(lines: DataFrame, day: str = "17/05/2015") -> DataFrame:
    """Lines whose time field starts with ``day`` (dd/MM/yyyy), with time and URL."""
    return access_fields(lines).where(F.col("time").startswith(day))


def access_log_daily_url_hits(lines: DataFrame) -> DataFrame:
    """Hits per (day, url); the day is the first ten characters of the time field."""
    day = F.try_to_timestamp(F.substring("time", 1, 10), F.lit("dd/MM/yyyy")).cast("date")
    return (
        access_fields(lines)
        .select(day.alias("day"), "url")
        .where(F.col("day").isNotNull())
        .groupBy("day", "url")
        .agg(F.count(F.lit(1)).alias("hits"))
    )


# ---- ad clicks -----------------------------------------------------------

def top_ads_per_province(lines: DataFrame, k: int = 3) -> DataFrame:
    """The k most clicked ads per province, ties by ad text ascending.

    Counts are partially aggregated before the shuffle and the per-province
    limit runs before the window's exchange, so a hot province costs little.
    """
    f = split_fields("line", " ")
    counts = (
        lines.select(f.alias("f"))
        .where(F.size("f") >= 5)
        .select(F.col("f")[1].alias("province"), F.col("f")[4].alias("ad"))
        .groupBy("province", "ad")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("province").orderBy(F.desc("n"), F.asc("ad"))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


# ---- routing -------------------------------------------------------------

def route_lines(lines: DataFrame, needle: str) -> DataFrame:
    """(route, line): 'match' when the line contains ``needle``, else 'other'."""
    if not needle:
        raise ValueError("needle must be a non-empty string")
    route = F.when(F.col("line").contains(needle), F.lit("match")).otherwise(F.lit("other"))
    return lines.select(route.alias("route"), "line")


def write_routed(routed: DataFrame, out_dir: str) -> None:
    """Write one text folder per route (``route=match``, ``route=other``)."""
    routed.write.mode("errorifexists").option("lineSep", "\n").partitionBy("route").text(out_dir)


def read_routed(spark, out_dir: str) -> DataFrame:
    """Read routed text folders back as (route, line)."""
    return spark.read.option("lineSep", "\n").text(out_dir).select("route", F.col("value").alias("line"))


# Reference SQL (DuckDB) over a view named text_lines. DuckDB's string_split
# keeps trailing empty fields, so the lists are trimmed the same way first.
def _java_fields_sql(col: str, sep: str) -> str:
    return (
        f"(CASE WHEN {col} = '' THEN [''] "
        f"WHEN rtrim({col}, '{sep}') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({col}, '{sep}'), '{sep}') END)"
    )


WORD_COUNT_SQL = f"""
SELECT w AS word, count(*) AS n FROM (
  SELECT unnest({_java_fields_sql('line', ' ')}) AS w FROM text_lines WHERE starts_with(path, 'landing/words/')
) GROUP BY 1
"""

_ACCESS_SQL = f"""
SELECT path, line_no, f[4] AS time, f[7] AS url FROM (
  SELECT path, line_no, {_java_fields_sql('line', ' ')} AS f FROM text_lines WHERE starts_with(path, 'landing/access/')
) WHERE len(f) >= 7
"""

ACCESS_LOG_URLS_SQL = f"SELECT path, line_no, url FROM ({_ACCESS_SQL})"

ACCESS_LOG_DAILY_URL_HITS_SQL = f"""
SELECT CAST(try_strptime(substr(time, 1, 10), '%d/%m/%Y') AS DATE) AS day, url, count(*) AS hits
FROM ({_ACCESS_SQL}) WHERE try_strptime(substr(time, 1, 10), '%d/%m/%Y') IS NOT NULL GROUP BY 1, 2
"""

TOP_ADS_PER_PROVINCE_SQL = f"""
WITH f AS (SELECT {_java_fields_sql('line', ' ')} AS f FROM text_lines WHERE starts_with(path, 'landing/adclick/')),
c AS (SELECT f[2] AS province, f[5] AS ad, count(*) AS n FROM f WHERE len(f) >= 5 GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY province ORDER BY n DESC, ad) AS INTEGER) AS rank FROM c)
SELECT province, ad, n, rank FROM r WHERE rank <= 3
"""

TRAFFIC_TOTALS_BY_PHONE_SQL = f"""
WITH f AS (SELECT {_java_fields_sql('line', chr(9))} AS f FROM text_lines WHERE starts_with(path, 'landing/traffic/')),
g AS (
  SELECT f[2] AS phone, TRY_CAST(f[len(f) - 2] AS BIGINT) AS up, TRY_CAST(f[len(f) - 1] AS BIGINT) AS down
  FROM f WHERE len(f) >= 4 AND regexp_full_match(f[len(f) - 2], '[+-]?[0-9]+')
    AND regexp_full_match(f[len(f) - 1], '[+-]?[0-9]+')
)
SELECT phone, CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down,
       CAST(sum(up) + sum(down) AS BIGINT) AS total
FROM g GROUP BY 1
"""
