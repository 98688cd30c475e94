"""URL filter: stated host and path rules first, then token combinations mined from labelled pages."""

from __future__ import annotations

import re

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.columns import lower_ascii

BAD = "label=bad"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

URL_STATED_RULES_SQL = r"""
WITH p AS (
  SELECT page_id, CASE WHEN strpos(url, '://') > 0 THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest FROM pages),
h AS (
  SELECT page_id, translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path FROM p)
SELECT page_id, host, path,
  CASE WHEN ('.' || host) LIKE '%.example.com' AND path LIKE '/de/%' THEN 'example.com/de/'
       WHEN ('.' || host) LIKE '%.example.net' AND path LIKE '/en/%' THEN 'example.net/en/'
       WHEN ('.' || host) LIKE '%.org' AND path LIKE '/fr/%' THEN 'org/fr/'
       WHEN ('.' || host) LIKE '%.net' AND path LIKE '/%' THEN 'net/' END AS rule
FROM h
"""


def url_host(url: Column) -> Column:
    """After the first `://` up to `/`, `?`, `#` or the end, A-Z lower-cased; empty without `://`."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest of `rules` (like `example.net/en/`) that fits, and its verdict; null where none does.

    A rule fits its host and all subdomains, where the path starts with the rule's path.
    """
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=len):
        name, slash, start = text.partition("/")
        fits = F.concat(F.lit("."), host).endswith("." + name) & path.startswith(slash + start)
        rule = F.when(fits, F.lit(text)).otherwise(rule)
        verdict = F.when(fits, F.lit(rules[text])).otherwise(verdict)
    return rule, verdict


def url_tokens(url: Column) -> Column:
    """Distinct words of host, path and query; numbers say nothing about the next page and are left out."""
    words = F.split(lower_ascii(F.coalesce(url, F.lit(""))), "[^a-z0-9-]+")
    return F.array_distinct(F.filter(words, lambda w: (w != "") & ~w.rlike("^[0-9]+$")))


def judged_by_rules(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """The pages that a stated rule decides, as examples for mining: `url` and `bad`."""
    _, verdict = longest_rule(url_host(F.col("url")), url_path(F.col("url")), rules)
    return pages.select("url", (verdict == "block").alias("bad")).where("bad IS NOT NULL")


def mine_rules(
    labelled: DataFrame, ignored: tuple[str, ...] = (), min_support: float = 0.002, min_pages: int = 20, min_confidence: float = 0.9
) -> DataFrame:
    """Token combinations that mark bad pages: `antecedent`, `confidence` and the rarest token as `key`.

    `labelled` has `url` and boolean `bad`. A combination needs a share
    `min_support` of the pages and at least `min_pages` of them. Tokens in
    `ignored` take no part.
    """
    baskets = labelled.where(F.col("url").isNotNull()).select(
        F.concat(F.array_except(url_tokens(F.col("url")), F.array(*map(F.lit, ignored)).cast("array<string>")), F.when(F.col("bad"), F.array(F.lit(BAD))).otherwise(F.array())).alias("items")
    )
    support = min(1.0, max(min_support, min_pages / max(1, baskets.count())))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    rules = model.associationRules.where(F.col("consequent")[0] == BAD).select(
        F.array_sort("antecedent").alias("antecedent"), "confidence"
    )
    return (
        rules.withColumn("token", F.explode("antecedent"))
        .join(single, "token")
        .groupBy("antecedent", "confidence")
        .agg(F.min(F.struct("freq", "token")).alias("rarest"))
        .select("antecedent", "confidence", F.col("rarest.token").alias("key"))
    )


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: dict[str, str], id_col: str = "page_id") -> DataFrame:
    """Judge every page by the longest stated rule that fits it, else by the mined combinations.

    Returns one row per page: the id, `host`, `path`, `rule` (null where none
    fits), `verdict` (allow or block) and `confidence` of the strongest mined
    combination that its URL holds, else null. Null URLs and those without `://`
    have an empty host and path. Each distinct URL is matched once: a mined rule
    is indexed under its rarest token, and a URL that has it must hold the rest.
    Mined rules never use the stated rules' own words: where those decide, they
    have decided already, and elsewhere they would only repeat their bias.
    """
    stated = tuple(sorted({word for rule in rules for word in re.split("[^a-z0-9-]+", rule.lower()) if word}))
    mined = mine_rules(labelled, stated)
    urls = pages.select("url").where(F.col("url").isNotNull()).distinct().withColumn("tokens", url_tokens(F.col("url")))
    hits = (
        urls.select("url", "tokens", F.explode("tokens").alias("key"))
        .join(mined, "key")
        .where(F.size(F.array_except("antecedent", "tokens")) == 0)
        .groupBy("url")
        .agg(F.max("confidence").alias("confidence"))
    )
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    judged = pages.select(F.col(id_col), "url").join(hits, "url", "left")
    by_rules = F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")
    return judged.select(id_col, host.alias("host"), path.alias("path"), "confidence").select(
        id_col, "host", "path", rule.alias("rule"), F.coalesce(verdict, by_rules).alias("verdict"), "confidence"
    )
