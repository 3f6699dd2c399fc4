import numpy as np
import pytest

from tickermood.llm import url_trust

RULES = [("bad.example/", "block"), ("bad.example/good/", "allow"), ("fine.example/", "allow")]


def judged(spark, urls, links, rules=RULES, **options):
    rows = url_trust.judge(spark.createDataFrame(urls, "page_id long, url string, host string, kind string"), spark.createDataFrame(links, "url string, link string"),
                           spark.createDataFrame(rules, "rule string, verdict string"), **options).collect()
    return {r["page_id"]: r for r in rows}


def test_longest_rule_of_a_host_or_its_parents_decides(spark):
    urls = ["http://A.BAD.example/x?q=/good/", "https://bad.example/good/1#x", "http://notbad.example/", "http://bad.example", "bad.example/", None, "", "x://fine.example:80/", "http://fine.example/a\nb?c"]
    rows = judged(spark, [(i, u, "clashing", None) for i, u in enumerate(urls)], [])
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for _, r in sorted(rows.items())] == [
        ("a.bad.example", "/x", "bad.example/", "block"), ("bad.example", "/good/1", "bad.example/good/", "allow"),
        ("notbad.example", "/", None, "allow"), ("bad.example", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("fine.example:80", "/", None, "allow"), ("fine.example", "/a\nb", "fine.example/", "allow")]


def test_links_spread_trust_onwards_and_distrust_backwards(spark):
    at = "http://{}.example/".format
    links = [("fine", "friend"), ("friend", "friendly"), ("lurer", "bad"), ("far", "lurer"), ("bad", "victim"), ("lurer", "lurer")]
    hosts = ["friend", "friendly", "lurer", "far", "victim", "alone"]
    rows = judged(spark, [(i, at(h), None, None) for i, h in enumerate(hosts)], [(at(a), at(b)) for a, b in links] + [(None, at("bad")), (at("friend"), None), (at("friend"), "/bad")])
    assert [rows[i]["verdict"] for i in range(6)] == ["allow", "allow", "block", "block", "allow", "allow"]
    assert rows[5]["distrust"] is None


@pytest.mark.parametrize("neighbours", [2, 100_000])
def test_equal_to_the_matrix_form(spark, monkeypatch, neighbours):
    monkeypatch.setattr(url_trust, "NEIGHBOURS", neighbours)
    pick, n = np.random.default_rng(2), 12
    count = pick.integers(0, 3, (n, n)) * (1 - np.eye(n, dtype=int))
    names = ["bad", "fine"] + [f"h{i}" for i in range(2, n)]
    links = [(f"http://{names[a]}.example/", f"http://{names[b]}.example/") for a in range(n) for b in range(n) for _ in range(count[a, b])]
    rows = judged(spark, [(i, f"http://{h}.example/", None, None) for i, h in enumerate(names)], links, rounds=40)

    def rank(matrix, seed):
        step = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        return 0.15 * np.linalg.solve(np.eye(n) - 0.85 * step.T, np.eye(n)[seed])

    trust, distrust = rank(count, 1), rank(count.T, 0)
    assert np.allclose([rows[i]["distrust"] for i in range(n)], distrust / (trust + distrust), atol=1e-3)


def test_links_of_pages(spark):
    html = """<a href="http://x.example/1">1</a> <A class=b HREF='//y.example'>2</a> <a href=/here>3</a> <link href="http://no.example">"""
    rows = url_trust.page_links(spark.createDataFrame([("u", html), ("v", None), (None, "")], "url string, html string")).collect()
    assert [tuple(r) for r in rows] == [("u", "http://x.example/1"), ("u", "http://y.example")]
