"""The web archive, page texts, vector links and components on small made-up rows."""

import hashlib
import os
import random
import time

import numpy as np
import pytest

from tickermood.llm import html_extract, page_examples, pivot_index, warc_archive
from tickermood.llm.components import components


def test_archive_gives_back_every_page(spark, tmp_path):
    long, short = "<p>" + "é" * 80, "<p>x"
    pages = [(5, "http://a.example/ b", long), (2, None, long), (9, "http://c.example", long), (3, "u", short), (4, "u", short), (6, "u", None), (7, "u", ""), (8, "u", "<b>" * 9000)]
    folder = os.path.join(tmp_path, "archive")
    warc_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, captured="2020-01-01T00:00:00Z")
    records = warc_archive.read_archive(spark, folder)
    payload = {r["record"]: bytes(r["payload"]) for r in records.collect()}
    assert payload == {i: (html or "").encode() for i, _, html in pages}
    report = {r["page_id"]: r for r in warc_archive.capture_report(records).collect()}
    for i, _, html in pages:
        raw = (html or "").encode()
        assert (report[i]["payload_bytes"], report[i]["payload_digest"]) == (len(raw), hashlib.sha256(raw).hexdigest())
        first = min(j for j, _, other in pages if other == html)
        assert (report[i]["record_type"], report[i]["refers_to"]) == (("revisit", first) if len(raw) >= 100 and i != first else ("response", None))
    for r in records.collect():
        head, _, block = bytes(r["content"]).partition(b"\r\n\r\n")
        assert head.startswith(b"WARC/1.1\r\n")
        size = int(dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])[b"Content-Length"])
        assert len(block) == size + 4 and block.endswith(b"\r\n\r\n")
    assert spark.read.parquet(folder + "/payloads").count() == len({html or "" for *_, html in pages})


@pytest.fixture(scope="module")
def field():
    return html_extract.fit(page_examples.labelled_pages())


def test_labels_of_unseen_pages(field):
    blocks = [html_extract.read_blocks(p) for p in page_examples.labelled_pages(150, seed=77)]
    right = [(b.label == "main") == main for page in blocks for b, main in zip(page, field.main_blocks(page), strict=True)]
    assert np.mean(right) > 0.98


def test_main_text_of_broken_and_odd_pages(spark, field):
    page = (
        "<title>T</title><nav><ul><li><a href=/>Home</a></ul></nav><article><h1>Fish &amp; chips</h1><p><b>One\n  two.<br><p>Three&nbsp;four."
        "<script>var t='</p>'</script><div class=ad>Buy this now</div></article><div class=comments><p>First!</p></div><footer>&copy; me</footer>"
    )
    rows = [(1, page), (2, None), (3, ""), (4, "<nav>only a menu</nav>"), (5, "<<>&#xZ;</p></article>"), (6, "<article>" + "<p>word" * 20_000)]
    got = {r["page_id"]: r["text"] for r in html_extract.with_main_text(spark.createDataFrame(rows, "page_id long, html string"), field).collect()}
    assert got[1] == "Fish & chips\nOne two.\nThree four."
    assert got[2] == got[3] == got[4] == ""
    assert got[6] == "\n".join(["word"] * 20_000)


def test_head_without_end_tag():
    texts = lambda html: [b.text for b in html_extract.read_blocks(html)]
    head = "<html><head><meta charset=utf-8><title>T</title><style>p {}</style><noscript><img src=x>pixel</noscript>"
    for end in ("</head><body>", "<body>", "", "<title>open<body>", "<template><div>hidden</div><body>"):
        assert texts(f"{head}{end}<article><p>One.<p>Two.</article>") == ["One.", "Two."]
    assert texts(f"{head}Bare text<p>One.") == ["Bare text", "One."]


def test_vector_links_equal_comparing_all(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(150, 16))
    near = np.concatenate([base[:40] + rng.normal(scale=s, size=(40, 16)) for s in (0.02, 0.2, 0.3)])
    crowd = base[0] + rng.normal(scale=0.15, size=(700, 16))  # more than a tile holds
    vectors = np.concatenate([base, near, crowd, base[:30], base[:30] * 3]).tolist()
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [None] + [1.0] * 15, [1.0, 2.0]]
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>, component long")
    got = pivot_index.near_duplicates(table).orderBy("vec_id").collect()
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    group = np.arange(len(vectors))
    for _ in range(20):
        group = np.where(linked, group, len(group)).min(axis=1)
    links = np.array([r["n_links"] for r in got])
    assert links[: len(vectors)].sum() >= 0.99 * (linked.sum() - len(vectors))
    assert np.mean([r["component_id"] for r in got[: len(vectors)]] == group) > 0.99
    assert not links[len(vectors) :].any() and all(r["kept"] for r in got[len(vectors) :])
    assert pivot_index.near_duplicates(table.where("vec_id < 0")).count() == 0
    assert pivot_index.near_duplicates(table.where("vec_id < 1")).first()["n_links"] == 0


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    names = rng.sample(range(10_000), 300)
    links = [(a, b) for a, b in zip(names[:100], names[1:100], strict=False)] + [(names[150], n) for n in names[151:250]] + [(names[260], names[260]), (None, 3)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    chain, star = names[:100], names[150:250]
    assert found == {n: min(g) for g in (chain, star) for n in g if n != min(g)}


PARAGRAPH = "The river rose slowly in the night, and by the morning the lower fields were under water."


@pytest.mark.parametrize("name", ["has-sidebar", "comments-open widgets-on", "page-with-menu footer-dark"])
def test_names_of_the_whole_page_do_not_matter(field, name):
    page = f'<body class="{name}"><nav><a href="/">Home</a></nav><article><h1>The river rose</h1><p>{PARAGRAPH}</p><p>{PARAGRAPH}</p></article></body>'
    assert html_extract.main_text(page, field) == f"The river rose\n{PARAGRAPH}\n{PARAGRAPH}"


def test_forms_asides_and_hidden_text_within_an_article(field):
    inside = ["<form><label>Your mail</label><button>Send it</button></form>", "<aside><p>More from this author</p></aside>", "<noscript><p>Turn scripts on</p></noscript>",
              "<template><li>item</li></template>", "<p>See <svg><title>icon</title></svg> it.</p>"]
    page = f"<body><article><h1>The river rose</h1><p>{PARAGRAPH}</p>{''.join(inside)}<p>{PARAGRAPH}</p></article></body>"
    assert html_extract.main_text(page, field) == f"The river rose\n{PARAGRAPH}\nSee it.\n{PARAGRAPH}"


def test_deeply_nested_pages_take_no_longer():
    start = time.perf_counter()
    assert len(html_extract.read_blocks("<div class=x>a" * 20_000)) == 20_000
    assert time.perf_counter() - start < 5


def test_vectors_of_every_length_are_linked(spark):
    rows = [(i, [1.0, float(i % 2), 0.5]) for i in range(6)] + [(10, [1.0, 2.0]), (11, [2.0, 4.0]), (12, [1.0, 0.0]), (13, [3.0])]
    found = pivot_index.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r["vec_id"]: r["component_id"] for r in found} == {0: 0, 2: 0, 4: 0, 1: 1, 3: 1, 5: 1, 10: 10, 11: 10, 12: 12, 13: 13}
