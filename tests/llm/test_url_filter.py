"""URL verdicts against direct string tests, and globs against regular expressions."""

import random
import re

import numpy as np

from starmart.llm.tables import read_table
from starmart.llm.url_filter import SITE_RULES, Automaton, judge_urls, page_verdicts


def expected(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match("[^/?#]*", rest)[0]
    path = re.match("[^?#]*", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in SITE_RULES if f".{host}".endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
    rule = max(fits, key=len, default=None)
    return host, path, rule, SITE_RULES.get(rule, "block" if any(w in host for w in ("ads-", "adult", "bets", "casino", "pills", "spam")) else "allow")


def test_pages(spark, data_dir):
    rows = read_table(spark, f"{data_dir}/sf0.01", "pages").select("page_id", "url").collect()
    got = page_verdicts(spark, f"{data_dir}/sf0.01").collect()
    assert sorted(map(tuple, got)) == sorted((i, *expected(u)) for i, u in rows)


def test_odd_urls(spark):
    urls = [None, "", "example.com/en/", "http://example.com", "http://EXAMPLE.com/en/É?a", "x://example.com/en", "http://notexample.com/en/", "http://a.www.example.com/en/1#b"]
    urls += ["http://evil.org/x.com/en/", "http://com/", "http://a.net/fr/?q=http://b.com/", "http://?x", "http:///com/", "http://b.net:80/es/", "http://b.net/es/" + "é" * 9000, "http://.net/es/", "http://a\nb.com/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, SITE_RULES, {}).collect()}
    assert got == {i: expected(u) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), SITE_RULES, {}).collect() == []
    assert judge_urls(pages.where("page_id = 9"), {}, {"*.com/**": "block"}).first().verdict == "block"


def test_globs_match_like_regular_expressions():
    rng = random.Random(4)
    globs = ["".join(rng.choice(["a", "b", "/", "*", "**"]) for _ in range(rng.randrange(9))) for _ in range(80)]
    texts = ["".join(rng.choice("ab/") for _ in range(rng.randrange(12))) for _ in range(300)]
    data = [t.encode() for t in texts]
    got = Automaton(globs).match(np.frombuffer(b"".join(data), dtype=np.uint8), np.concatenate([[0], np.cumsum([len(d) for d in data])]))
    forms = [re.compile("".join({"*": "[^/]*"}.get(p, ".*" if p.startswith("**") else p) for p in re.findall(r"\*+|.", g))) for g in globs]
    assert got.tolist() == [[bool(f.fullmatch(t)) for f in forms] for t in texts]
