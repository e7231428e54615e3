import random
import re

from cardiolens.llm.url_rules import filter_urls


def judged_by_hand(url, rules):
    """(host, path, rule, verdict) with every rule tried on every url."""
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h, p, v) for h, p, v in rules if None not in (h, p, v)
            for h in [h.lower()] if (h == "" or host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=None)
    return (host, path, best[1] + best[2], best[3]) if best else (host, path, None, "allow")


def check(spark, urls, rules):
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, host string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = filter_urls(pages, table)
    assert got.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    assert sorted(map(tuple, got.collect())) == [(i, u, *judged_by_hand(u, rules)) for i, u in enumerate(urls)]


def test_random_rules_and_urls_match_brute_force(spark):
    rng = random.Random(3)

    def host():
        return ".".join(rng.choices(["a", "b", "ab", "com", "co"], k=rng.randint(1, 4)))

    def path():
        return "".join(rng.choices(["/", "/a", "/ab", "/b/"], k=rng.randint(0, 4)))

    rules = list({(host(), path()): None for _ in range(150)})
    rules = [(h, p, rng.choice(["allow", "block"])) for h, p in rules]
    urls = ["http://" + host() + path() + rng.choice(["", "?q=/a", "#/a", "?a#b"]) for _ in range(3000)]
    check(spark, urls, rules)


def test_odd_rows(spark):
    rules = [("Example.com", "/", "block"), ("example.com", "/", "allow"), ("com", "", "allow"), ("com", "/é", "block"),
             ("com", "/é/\U0010ffff", "allow"), (None, "/", "block"), ("com", None, "block"), ("org", "/", None), ("net", "/a", "block")]
    urls = [None, "", "no address", "example.com/x", "://", "http://", "HTTP://EXAMPLE.COM", "http://EXAMPLE.COM/A?x", "x://com", "x://com#a",
            "x://a.com/é", "x://a.com/é/\U0010ffff!", "x://acom/é", "x://example.com.", "x://com:80/é", "x://ÀB.com/", "a://b://com/x", "x://org/",
            "x://y\n.net/a\nb", "x://net/a" + "/long" * 20_000, "x://" + "sub." * 300 + "net/a"] + ["http://hot.com/same"] * 2000
    check(spark, urls, rules)


def test_rule_for_every_host(spark):
    check(spark, [None, "http://a.b/x", "http://a.b/y"], [("", "/x", "block")])


def test_empty_tables(spark):
    check(spark, [], [("com", "/", "block")])
    check(spark, ["http://a.com/"], [])
