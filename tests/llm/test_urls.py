import re

from odflow.llm.examples import labelled_addresses
from odflow.llm.urls import RULES, judge_addresses, judged_pages

UPPER_TO_LOWER = {c: c + 32 for c in range(65, 91)}


def by_hand(url):
    """(host, path, rule), read from the rules' description."""
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m.group(1).translate(UPPER_TO_LOWER), m.group(2)) if m else ("", "")
    fitting = [r for _, r in RULES if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
    return host, path, max(fitting, key=len, default=None)


def check(rows):
    verdicts = {r: v for v, r in RULES}
    for r in rows:
        assert (r.host, r.path, r.rule) == by_hand(r.url)
        assert r.verdict in ("allow", "block")
        assert r.rule is None or r.verdict == verdicts[r.rule]


def test_stored_pages(spark, sf_small):
    pages = spark.read.parquet(f"{sf_small}/pages.parquet")
    found = judged_pages(spark, sf_small).join(pages.select("page_id", "url"), "page_id").collect()
    assert len(found) == pages.count()
    check(found)


def test_odd_addresses(spark):
    urls = [None, "", "no scheme", "http://", "HTTP://Sub.Example.NET/en/1?x=1#y", "http://example.net/en", "http://example.net", "http://notexample.com/de/1", "http://example.com/de/?a=b",
            "a://b://example.net/x", "http://x.org/fr/1\n2", "http://org/fr/", "http://.net/", "http://É.net/é", "http://h.com/" + "a/" * 5000, "http://x.net:80/"]
    pages = spark.createDataFrame([*enumerate(urls), (None, urls[4]), (3, urls[3])], "page_id int, url string").selectExpr("*", "'x' as host", "'y' as rule")
    rows = judge_addresses(pages).collect()
    assert len(rows) == len(urls) + 2
    for r in rows:
        assert (r.host, r.path, r.rule) == by_hand(urls[4 if r.page_id is None else r.page_id])
    assert judge_addresses(pages.limit(0)).count() == 0
    assert {r.verdict for r in judge_addresses(pages.where("url like 'http://h.com%'")).collect()} == {"allow"}


def test_trees_learn_from_labelled_addresses(spark):
    """Addresses made up for this test: blocked ones have long numbers and many parameters."""
    def address(i):
        return f"http://s{i % 7}.shop.example/p/{i}{i}{i}?a=1&b=2&c={i}" if i % 2 else f"http://s{i % 7}.shop.example/about/us"

    known = spark.createDataFrame([(address(i), i % 2) for i in range(400)], "url string, blocked int")
    pages = spark.createDataFrame([(i, address(i)) for i in range(500, 600)], "page_id long, url string")
    assert all((r.verdict == "block") == bool(r.page_id % 2) for r in judge_addresses(pages, labelled=known).collect())


def test_one_domain_gets_both_verdicts(spark):
    """A rule about one part of a domain says nothing of its other pages. Addresses are made up for this test."""
    ruled = [f"http://www.lake{i}.example.com/de/{i}" for i in range(300)] + [f"http://lake{i}.example.org/fr/{i}" for i in range(300)]
    ordinary = [f"https://www.lakeside.example.{top}/en/{i}" for top in ("com", "org") for i in range(20)]
    unwanted = [f"http://m.poker-bonus.example.{top}/en/{i}.html" for top in ("com", "org") for i in range(20)]
    pages = spark.createDataFrame(list(enumerate(ruled + ordinary + unwanted)), "page_id long, url string")
    found = {r.page_id: r.verdict for r in judge_addresses(pages).where("rule is null").collect()}
    assert [found[i] for i in range(600, 680)] == ["allow"] * 40 + ["block"] * 40


def test_addresses_held_out_from_training(spark):
    known = labelled_addresses(spark)
    held_out = known.selectExpr("*", "pmod(xxhash64(url), 5) = 0 as held_out").selectExpr("*", "cast(monotonically_increasing_id() as long) as page_id").collect()
    train = spark.createDataFrame([(r.url, r.blocked) for r in held_out if not r.held_out], "url string, blocked int")
    pages = spark.createDataFrame([(r.page_id, r.url) for r in held_out if r.held_out], "page_id long, url string")
    blocked = {r.page_id: r.blocked for r in held_out}
    verdicts = judge_addresses(pages, rules=[], labelled=train).collect()
    assert sum((r.verdict == "block") == blocked[r.page_id] for r in verdicts) > 0.93 * len(verdicts) > 500
