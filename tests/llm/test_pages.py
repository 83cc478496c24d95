"""Page and vector operators on small, made-up rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from questline.llm import neighbours, page_text, url_rules


def test_article_without_furniture(spark):
    page = """<title>T</title><nav>menu</nav><div class="ad">buy</div><main><h1>Head &amp; line</h1><p>One
      <b>two</b><p>three<script>x("</p>")</script><form>mail</form><section class="comments"><p>first!</section></main><footer>end"""
    rows = [(1, "http://a/1", page), (2, None, None), (3, "http://a/3", ""), (4, "http://a/4", "<p>" + "long " * 50_000)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in page_text.extract_text(pages).collect()}
    assert found == {1: ("Head & line\nOne two\nthree", 25), 2: ("", 0), 3: ("", 0), 4: (" ".join(["long"] * 50_000), 249_999)}


def test_names_around_the_article_do_not_hide_it(spark):
    article = "<article><h2 class='promo-title'>Head</h2><p>Text<p class=advert>buy<p class='cookie-notice'>ok?</article>"
    pages = [
        f'<body class="no-sidebar"><nav>menu</nav>{article}</body>', f"<body class=has-sidebar>{article}<div class=sidebar>more</div>", f"<form>{article}<select>a</select></form>",
        "<article id=social><h2>Head</h2>Text</article>", f"<main>{article}<div class=comments><article>first!</article></div></main>",
    ]
    rows = [(None if i else 7, f"http://h/{i}", p) for i, p in enumerate(pages)]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert sorted((r.url, r.text) for r in found) == [(f"http://h/{i}", "Head\nText") for i in range(5)]
    assert page_text.extract_text(spark.createDataFrame([], "page_id bigint, url string, html string")).collect() == []


def test_repeated_text_outside_articles_goes(spark):
    common = "call us any day between nine and five for help"
    rows = [(i, f"http://h/{i}", f"<div>own{i} words{i}</div><div>{common}</div><article>{common}</article>") for i in range(5)]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: f"own{i} words{i}\n{common}" for i in range(5)}


def test_large_hosts_lose_the_same_boilerplate(spark, monkeypatch):
    monkeypatch.setattr(page_text, "GROUP_WORDS", 60)
    notice, rare = "our office is closed on the first of may", "this text is on two pages only so it stays"
    rows = [(i, f"http://h/{i}", f"<div>own{i} words{i}</div><div>{notice if i < 4 else rare if i < 6 else ''}</div>") for i in range(40)]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: f"own{i} words{i}" + (f"\n{rare}" if i in (4, 5) else "") for i in range(40)}


def test_url_verdicts(spark):
    want = {
        "https://EXAMPLE.org/en/1?x": ("example.org", "/en/1", "example.org/en/1", "block"),
        "http://a.example.org/es/#t": ("a.example.org", "/es/", "example.org/es/", "block"),
        "http://b.org/": ("b.org", "/", "org/", "allow"),
        "http://b.org?/": ("b.org", "", None, "allow"),
        "http://x.net/a.org/": ("x.net", "/a.org/", None, "allow"),
        "http://best-casino.net/p": ("best-casino.net", "/p", None, "block"),
        "http://shop.com/fr/" + "a" * 3000: ("shop.com", "/fr/" + "a" * 3000, "com/fr/", "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = spark.createDataFrame([(u,) for u in want], "url string")
    parts = rows.select("url", url_rules.host_of(F.col("url")).alias("host"), url_rules.path_of(F.col("url")).alias("path"))
    found = parts.withColumn("j", url_rules.judge(F.col("host"), F.col("path"))).collect()
    assert {r["url"]: (r["host"], r["path"], r["j"]["rule"], r["j"]["verdict"]) for r in found} == want


def test_wildcards():
    globs = ["a*c", "a**c", "?b", "**", "x"]
    automaton = url_rules.WildcardAutomaton([url_rules.parse_glob(g) for g in globs])
    assert automaton.first_match(["abc", "a/c", "ab", "/b", "", "x"]).tolist() == [0, 1, 2, 3, 3, 3]


def test_neighbours_against_all_products(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 300)
    data = np.random.default_rng(2).standard_normal((900, 16)).round(3)
    data[40:80] = data[40]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 20 == 0).collect()
    got = {}
    for r in found:
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert set(got) == set(range(0, 900, 20))
    hits = 0
    for q, near in got.items():
        scores = data @ data[q]
        best = [i for i in np.lexsort((np.arange(900), -scores.round(9))) if i != q][:20]
        hits += len(set(best) & {v for v, _ in near.values()})
        assert sorted(near) == list(range(1, 21)) and all(abs(scores[v] - s) < 1e-9 for v, s in near.values())
    assert hits >= 0.9 * 20 * len(got)
