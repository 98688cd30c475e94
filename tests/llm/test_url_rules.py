"""Mined URL rules against counting every token combination by hand."""

from itertools import combinations

from kestrel.llm.url_rules import judge_urls, judged_by_rules, mine_rules

RULES = {"net/": "block", "org/": "allow"}


def _urls():
    """Made-up addresses: the host `pills` is only known from blocked pages, `news` from both kinds."""
    hosts = ["pills.shop.net", "news.shop.net", "news.shop.org", "maps.shop.org", "pills.shop.com", "news.shop.com", "maps.shop.com"]
    return [f"https://{host}/{'buy' if n % 3 else 'read'}/{n}" for host in hosts for n in range(30)]


def test_mined_rules_equal_counting_by_hand(spark):
    pages = spark.createDataFrame([(u,) for u in _urls()], "url string")
    found = {(frozenset(r.antecedent), round(r.confidence, 9)) for r in mine_rules(judged_by_rules(pages, RULES), ("net", "org")).collect()}
    baskets = [(set(u.split("/")[2].split(".")[:2]) | {"https", u.split("/")[3]}, ".net/" in u) for u in _urls() if ".com/" not in u]
    expected = set()
    for size in range(1, 5):
        for tokens in combinations(["pills", "news", "maps", "shop", "https", "buy", "read"], size):
            bad = [b for held, b in baskets if held.issuperset(tokens)]
            if sum(bad) >= 20 and sum(bad) / len(bad) >= 0.9:
                expected.add((frozenset(tokens), sum(bad) / len(bad)))
    assert found == expected and expected


def test_mined_rules_decide_pages_without_a_stated_rule(spark):
    pages = spark.createDataFrame(list(enumerate([*_urls(), None, "no scheme"])), "page_id bigint, url string")
    verdicts = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, judged_by_rules(pages, RULES), RULES).collect()}
    for number, url in enumerate(_urls()):
        rule = next((r for r in RULES if f".{r}" in url), None)
        assert verdicts[number] == (rule, RULES[rule] if rule else "block" if "pills" in url else "allow")
    assert verdicts[210] == verdicts[211] == (None, "allow")


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id bigint, url string")
    assert judge_urls(pages, judged_by_rules(pages, RULES), RULES).count() == 0
