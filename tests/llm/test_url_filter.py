import re

import pytest

from txlab.llm.url_filter import RULES, judge_urls, markov_ratios, page_url_verdicts


def ruled(url):
    match = re.match(r"(?s)(.*?)://([^/?#]*)([^?#]*)", url or "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), match[2]) if match else ""
    path = match[3] if match else ""
    fits = [r for r in RULES if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
    return host, path, max(fits, key=len, default=None)


def test_rules_for_all_pages(spark, tables):
    urls = {p.page_id: p.url for p in spark.read.parquet(f"{tables}/pages.parquet").collect()}
    found = page_url_verdicts(spark, tables).collect()
    assert len(found) == len(urls)
    for r in found:
        assert (r.host, r.path, r.rule) == ruled(urls[r.page_id])
        assert r.verdict == RULES.get(r.rule, r.verdict) and r.verdict in ("allow", "block")


def test_characters_decide_where_no_rule_fits(spark):
    good, bad = "https://news{}.example.org/story/{}", "http://casino-win{}.example.org/bonus/{}"
    rows = [(i, good.format(i % 7, i)) for i in range(150)] + [(1000 + i, bad.format(i % 7, i)) for i in range(150)]
    rules = {f"news{k}.example.org/": "allow" for k in range(5)} | {f"casino-win{k}.example.org/": "block" for k in range(5)}
    odd = [(5000, None), (5001, ""), (5002, "no scheme"), (5003, "HTTP://EXAMPLE.COM?q=/x"), (5003, "HTTP://EXAMPLE.COM?q=/x")]
    urls = spark.createDataFrame([(i, u, "x", 1) for i, u in rows + odd], "page_id long, url string, verdict string, score int")
    found = judge_urls(urls, rules).collect()
    assert len(found) == len(rows) + len(odd)
    for r in found:
        if r.page_id < 5000:
            assert r.verdict == ("allow" if r.page_id < 1000 else "block")
    assert {(r.host, r.path) for r in found if r.page_id == 5003} == {("example.com", "")}
    assert {r.verdict for r in found if r.page_id in (5000, 5001)} == {"allow"}
    assert judge_urls(urls.where("false"), rules).count() == 0
    assert {r.verdict for r in judge_urls(urls, {"none.example/": "block"}).collect()} == {"allow"}


def test_blended_estimates(spark):
    """After "a": b twice and c once in accepted URLs; nothing is known of rejected ones."""
    counts = spark.createDataFrame([("ab", 2, 0), ("ac", 1, 0), ("bb", 1, 0), ("zz", 0, 0)], "gram string, allow long, block long")
    ratios = {r.gram: 2.718281828459045**r.ratio / 256 for r in markov_ratios(counts, 1).collect()}
    b = (3 + 2 / 256) / (4 + 2)  # of four characters three are b; two kinds
    assert ratios["ab"] == pytest.approx((2 + 2 * b) / (3 + 2))
    assert ratios["zz"] == pytest.approx(2 / 256 / 6)
