import random
import re

from ferry.llm.hosts import RULES, host_links, judge_pages, propagate

PAGES = [
    (1, "http://a.com/x", None, "a.com", "/x", "com/", "allow"),
    (2, "http://Sub.EXAMPLE.com/en/1?q", "", "sub.example.com", "/en/1", "example.com/en/", "block"),
    (3, "https://www.example.com/en/1#t", "", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
    (4, "http://x.net/es/1", "", "x.net", "/es/1", "net/es/", "block"),
    (5, "http://x.net", "", "x.net", "", None, "allow"),
    (6, None, None, "", "", None, "allow"),
    (7, "no scheme", "", "", "", None, "allow"),
    (8, "http://notexample.com/en/1", "", "notexample.com", "/en/1", "com/", "allow"),
    # Its page links to blocked hosts only.
    (9, "http://spam.org/", '<a href="http://only.net/">', "spam.org", "/", None, "block"),
    (10, "http://only.net/fr/2", "", "only.net", "/fr/2", "net/fr/", "block"),
    (11, "http://only.net/de/2", "", "only.net", "/de/2", None, "block"),
    (11, "http://only.net/fr/2", "", "only.net", "/fr/2", "net/fr/", "block"),
]


def test_rules_and_links_decide(spark):
    pages = spark.createDataFrame([p[:3] for p in PAGES], "page_id long, url string, html string")
    found = sorted(map(tuple, judge_pages(pages).collect()), key=str)
    assert found == sorted([(p[0], *p[3:]) for p in PAGES], key=str)
    assert judge_pages(pages.limit(0)).count() == 0


def test_links_need_no_scheme(spark):
    html = '<a href="//B.org/x"> <a href=//c.org> <a href="/d.org//e"> <a href="https://f.org">'
    pages = spark.createDataFrame([("http://a.org/", html), ("http://g.org/", "<a href='//b.org'>")], "url string, html string")
    assert sorted(map(tuple, host_links(pages).collect())) == [("a.org", "b.org"), ("a.org", "c.org"), ("a.org", "f.org"), ("g.org", "b.org")]


def test_propagation_matches_plain_sums(spark):
    links = [("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("d", "c")]
    seeds = {"a": (1.0, 0.0), "c": (0.0, 1.0)}
    scores = dict(seeds)
    for _ in range(5):
        step = {h: list(seeds.get(h, (0.0, 0.0))) for h in "abcd"}
        for source, target in links:
            step[target][0] += 0.85 * scores.get(source, (0, 0))[0] / sum(s == source for s, _ in links)
            step[source][1] += 0.85 * scores.get(target, (0, 0))[1] / sum(s == source for s, _ in links)
        scores = {h: tuple(v) for h, v in step.items()}
    found = propagate(
        spark.createDataFrame([(h, *v) for h, v in seeds.items()], "host string, trust double, distrust double"),
        spark.createDataFrame(links, "source string, target string"),
        rounds=5,
    )
    assert {r["host"]: (round(r["trust"], 9), round(r["distrust"], 9)) for r in found.collect()} == {h: (round(t, 9), round(d, 9)) for h, (t, d) in scores.items()}


def test_propagation_goes_on_until_scores_settle(spark):
    chain = [(f"h{i}", f"h{i + 1}") for i in range(14)]
    seeds = spark.createDataFrame([("h0", 1.0, 0.0), ("x", 1.0, 0.0)], "host string, trust double, distrust double")
    found = {r["host"]: r["trust"] for r in propagate(seeds, spark.createDataFrame([*chain, ("x", "y"), ("y", "x")], "source string, target string"), 0.6, tolerance=1e-6).collect()}
    assert abs(found["h14"] - 0.6**14) < 1e-5
    assert abs(found["x"] - 1 / (1 - 0.6**2)) < 1e-5


def test_one_bad_link_among_many_does_not_block(spark):
    linking = lambda *hosts: "".join(f'<a href="http://{host}/">' for host in hosts)
    pages = [
        ("http://good.org/", linking("bad.net", *(f"h{i}.org" for i in range(50)))),
        ("http://spam.org/", linking("bad.net")),
        ("http://bad.net/es/", None),
    ]
    found = judge_pages(spark.createDataFrame([(i, *page) for i, page in enumerate(pages)], "page_id long, url string, html string"))
    assert {r["host"]: r["verdict"] for r in found.collect()} == {"good.org": "allow", "spam.org": "block", "bad.net": "block"}


def test_verdicts_match_plain_sums(spark):
    rng = random.Random(7)
    hosts = [f"{name}.{top}" for name in ("a", "b", "www.example", "example", "c", "d.e") for top in ("com", "net", "org")]
    pages = []
    for i in range(300):
        own = int(len(hosts) * rng.random() ** 2)
        # Links go one way, so that scores settle soon.
        html = "text " * rng.choice([0, 0, 20_000]) + "".join(f"<a href='//{rng.choice(hosts[own:])}/'>" for _ in range(rng.choice([0, 1, 2])))
        pages.append((i, f"http://{hosts[own]}{rng.choice(['', '/', '/en/x', '/es/y', '/fr/'])}", html))
    # Extra columns with clashing names.
    stored = spark.createDataFrame([(*page, "x", 1, "y") for page in pages], "page_id long, url string, html string, host string, trust int, verdict string")

    located = [(i, *re.fullmatch("http://([^/]*)(.*)", url).groups(), html) for i, url, html in pages]
    fits = lambda rule, host, path: f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    rule_of = {i: max((r for r in RULES if fits(r, host, path)), key=lambda r: len(r.host + r.path), default=None) for i, host, path, _ in located}
    seeds = {host: [0.0, 0.0] for host in hosts}
    for host in seeds:
        of_host = [rule_of[i] for i, h, _, _ in located if h == host]
        seeds[host] = [sum(r is not None and r.verdict == verdict for r in of_host) / max(len(of_host), 1) for verdict in ("allow", "block")]
    links = {(host, target) for _, host, _, html in located for target in re.findall("//([^/]*)/", html) if target != host}
    scores = seeds
    for _ in range(300):
        step = {host: list(seed) for host, seed in seeds.items()}
        for source, target in links:
            n_out = sum(s == source for s, _ in links)
            step[target][0] += 0.85 * scores[source][0] / n_out
            step[source][1] += 0.85 * scores[target][1] / n_out
        scores = step
    blocked = {host for host, (trust, distrust) in scores.items() if distrust - trust > 0.5}
    expected = {(i, rule_of[i].verdict if rule_of[i] else "block" if host in blocked else "allow") for i, host, _, _ in located}
    assert {(r["page_id"], r["verdict"]) for r in judge_pages(stored).collect()} == expected
    assert len({verdict for i, verdict in expected if rule_of[i] is None}) == 2
