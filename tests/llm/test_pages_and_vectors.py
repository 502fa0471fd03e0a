"""Operators on web pages and embeddings, checked on small made-up rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
import tempfile
import time
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabmeter.llm import components, cover_tree, html_text, topk, warc

VECTORS = "vec_id long, embedding array<float>, label int, score string, cell int"


def odd_vectors(spark):
    """Made-up vectors: clusters, scaled copies, ragged, null and non-finite ones, and repeated rows."""
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(12, 20))
    rows = [(int(i), (centres[i % 12] + rng.normal(scale=0.05 * (i % 5), size=20)).tolist()) for i in rng.permutation(300)]
    rows += [(400, rows[0][1]), (401, [2 * x for x in rows[0][1]]), (402, [1.0, 2.0]), (403, [1.0, 2.0, 0.0])]
    good = rows[:]
    rows += [(500, None), (550, [1.0, None]), (600, [float("nan"), 1.0]), (650, [float("inf")]), (700, []), (None, [1.0] * 20), rows[5]]
    zero = [(750, [0.0] * 20)]
    frame = spark.createDataFrame([(i, v, 1, "x", 3) for i, v in rows + zero], VECTORS)
    pad = lambda v: np.pad(np.array(v, np.float32).astype(float), (0, 20 - len(v)))
    return frame, [(i, pad(v)) for i, v in good], [(i, pad(v)) for i, v in zero]


@pytest.mark.parametrize("shard", [10_000, 40])
def test_top_matches_equal_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(topk, "SHARD_ROWS", shard)
    monkeypatch.setattr(topk, "QUERY_ROWS", 5)
    frame, good, zero = odd_vectors(spark)
    whole = {i: np.floor(256 * v).astype(int) for i, v in good + zero}
    want = []
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, r + 1, i, -s) for r, (s, i) in enumerate(best)]
    got = topk.top_matches(frame, F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert topk.top_matches(frame.limit(0), F.col("vec_id") % 50 == 0).count() == 0


@pytest.mark.parametrize("shard", [10_000, 40])
def test_near_duplicate_vectors_equal_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(cover_tree, "SHARD_ROWS", shard)
    frame, good, _ = odd_vectors(spark)
    ids = [i for i, _ in good]
    unit = np.array([v / np.linalg.norm(v) for _, v in good])
    near = unit @ unit.T >= 0.95
    component = {i: i for i in ids}
    while True:
        new = {i: min(component[j] for j, n in zip(ids, row) if n) for i, row in zip(ids, near)}
        if new == component:
            break
        component = new
    got = cover_tree.near_duplicate_vectors(frame, 0.95).collect()
    assert len(got) == frame.count()
    for r in got:
        if r.vec_id in component:
            assert (r.n_links, r.component_id) == (near[ids.index(r.vec_id)].sum() - 1, component[r.vec_id])
        else:
            assert (r.n_links, r.component_id, r.kept) == (0, r.vec_id, True)
    assert cover_tree.near_duplicate_vectors(frame.limit(0), 0.95).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, j) for j in range(101, 140)] + [(7, 7), (None, 3), (139, 140), (140, 139)]
    got = {r.node: r.root for r in components.component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 51)} | {i: 100 for i in range(101, 141)}


def test_hub_rows_are_dealt_over_many_seats(spark):
    # Two hubs, a pair, and a key whose lowest value is null.
    rows = [(1, i + 10, i) for i in range(500)] + [(2, i, i + 1000) for i in range(500)] + [(3, 5, 3000), (3, 4, 3001), (4, None, 1)]
    frame = spark.createDataFrame(rows, "k long, v long, s long")
    got = components.with_lowest(frame, frame, "k", "v", "s", size=100_000).collect()
    assert sorted((r.k, r.s, r.lowest) for r in got) == sorted((k, s, {1: 10, 2: 0, 3: 4, 4: None}[k]) for k, _, s in rows)


PAGES = "page_id long, url string, html string, digest string, shard int"


def test_archive_round_trip(spark):
    texts = ["<p>é</p>", "same", "same", None, "", "x" * 3000, "same", "solo"]
    rows = [(i, None if i == 2 else f"http://a.example/{i} b", t, "x", 9) for i, t in enumerate(texts)] + [(6, "u", "same", "x", 9), (None, "u", "same", "x", 9)]
    pages = spark.createDataFrame(rows, PAGES)
    for floor in (0, 5):
        path = f"{tempfile.mkdtemp(prefix='archive-')}/a"
        manifest = warc.write_archive(pages, path, floor, shard_bytes=2000, file_bytes=300).collect()
        got = warc.read_archive(spark, path).collect()
        assert sum(m.records for m in manifest) == len(got) == len(rows) and len(manifest) > 2
        assert {p.name for p in Path(path).glob("*.gz")} == {m.name for m in manifest}
        assert all((Path(path) / m.name).stat().st_size == m.bytes for m in manifest)
        for r in got:
            text = "same" if r.page_id is None else (texts[r.page_id] or "")
            digest = base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
            assert (r.payload_bytes, r.payload_digest) == (len(text.encode()), digest)
            assert r.payload == (text.encode() if r.record_type == "response" else None)
        kinds = sorted((str(r.page_id), r.record_type, r.refers_to) for r in got)
        revisits = [("1", "revisit", 6), ("2", "revisit", 6), ("3", "revisit", 4), ("6", "revisit", 6), ("None", "revisit", 6)]
        assert [k for k in kinds if k[1] == "revisit"] == (revisits if not floor else [])
    files = [b"".join(sorted(p.read_bytes() for p in Path(warc_path).glob("*.gz"))) for warc_path in _twice(spark, pages)]
    assert files[0] == files[1] and gzip.decompress(files[0]).startswith(b"WARC/1.1\r\n")


def _twice(spark, pages):
    for frame in (pages, pages.repartition(3)):
        path = f"{tempfile.mkdtemp(prefix='archive-')}/a"
        warc.write_archive(frame, path, shard_bytes=2000)
        yield path


def test_shards_hold_about_equal_bytes(spark):
    # Ids far apart, one huge page, and an id that many rows repeat.
    sizes = [(i**3, 10) for i in range(-50, 150)] + [(10**12, 5000)] + [(7, 1)] * 300 + [(None, 40)]
    keys = spark.createDataFrame(sizes, "page_id long, size long")
    bounds = warc.shard_bounds(keys, 500, 1000)
    assert bounds == warc.shard_bounds(keys.repartition(5), 500, 1000) == sorted(set(bounds))
    held = np.bincount(np.searchsorted(bounds, [i for i, _ in sizes[:-1]], side="right"), [n for _, n in sizes[:-1]])
    assert len(held) == len(bounds) + 1 and max(held[:-1]) < 500 + 300 + 10 and held[-1] < 5600
    assert len(warc.shard_bounds(keys, 500, 3)) <= 2 and warc.shard_bounds(keys.limit(0), 500, 3) == []


def test_archives_lie_in_any_store_that_spark_names():
    for scheme in ("s3", "s3a", "s3n"):
        store, inside = warc.open_store(f"{scheme}://bucket/a/b", {"region": "eu-west-1", "endpoint_override": "store.example"})
        assert (store.type_name, store.region, inside) == ("s3", "eu-west-1", "bucket/a/b")
    assert warc.open_store("file:///a/b", {})[1] == warc.open_store("/a/b", {})[1] == "/a/b"


ARTICLE = "<h1>Title &amp; more</h1><p>First <b>bo</b>ld\n  line.<br>Next<p>Second &nbsp;one. " + "Some more prose. " * 20
PROSE = "Title & more First bold line. Next Second one. " + " ".join(["Some more prose."] * 20)


@pytest.mark.parametrize("wrap", [
    "<article>{}</article>", "<main><div class='post-12'>{}</div></main>", "<div id=content><div class='entry'>{}</div></div>",
    "<article><section>{}</section><div class='comments'><p>Nice read!</p></div></article>",
])
def test_main_text_without_surroundings(wrap):
    html = (
        "<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a='</p><p>no';</script></head><body class='has-sidebar'>"
        "<header>Site</header><nav><ul><li><a href='/'>Home</a></ul></nav><div class='cookie-notice'>We use cookies</div>"
        "<!-- <p>hidden</p> --><div class=ad>Buy now</div>" + wrap.replace("{}", ARTICLE)
        + "<aside>Popular</aside><form><p>Subscribe</p></form><div id='comments'><article>Reader says</article></div><footer>&copy; me</footer>"
    )
    assert html_text.main_text(html, None) == PROSE


@pytest.mark.parametrize("wrap", ["<div class=page>{}</div>", "<main>{}</main>"])
def test_main_text_of_an_article_in_several_containers(wrap):
    intro, story = "The intro tells in one long sentence what the whole story is about. " * 4, "The story goes on for a while and then it ends well for all. " * 7
    parts = f"<div class=intro><p>{intro}</p></div><div class=story><p>{story}</p></div>"
    menu = "<div class=links>" + "<p><a href=/>Another page</a></p>" * 30 + "</div>"
    assert html_text.main_text(f"<body><div class=outer>{wrap.format(parts)}{menu}</div></body>", None) == (intro + story).strip()


@pytest.mark.parametrize("html, want", [
    ("<a " * 350_000, None), ("<div>" * 200_000 + "deep", "deep"), ("<div>" * 100_000 + "</p></b>" * 50_000 + "deep", "deep"),
    ("<a title=\"" * 100_000 + "'>" * 100_000, None), ("<p class='" + "<i \">x</i>" * 100_000, None), ("<!-" * 300_000 + "text", None),
    ("<div class=a1>" * 50_000 + "<p>in" + "</div>" * 50_000 + "<p>out", "in"), ("<", "<"), ("a<b", "a<b"), ("1 < 2 > 0", "1 < 2 > 0"),
])
def test_long_broken_pages_take_seconds(html, want):
    start = time.process_time()
    path = html_text.article_path(html)
    text = html_text.main_text(html, path)
    assert time.process_time() - start < 10
    assert want is None or text == want


def test_hosts_agree_on_a_path(spark):
    page = "<body><div class='story{}'><p>{}</p></div><div class='box'><p>{}</p></div></body>"
    rows = [(i, f"http://Site.example/{i}", page.format(i, f"Story {i} " * 30, "Teaser"), "x", 1) for i in range(9)]
    rows += [(9, "http://site.example/short", page.format(9, "Brief.", "A teaser that is longer than the story"), "x", 1)]
    rows += [(10, None, None, "x", 1), (11, "not a url", "plain &lt;text&gt;", "x", 1), (None, "http://[bad", "<p>a<p>b", "x", 1), (12, "http://site.example/", "<td>else", "x", 1)]
    got = {r.page_id: r for r in html_text.extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert len(got) == len(rows)
    assert got[9].text == "Brief." and got[9].n_chars == 6
    assert got[10].text == "" and got[11].text == "plain <text>" and got[None].text == "a b" and got[12].text == "else"
