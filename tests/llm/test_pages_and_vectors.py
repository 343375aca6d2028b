"""Operators on web pages and vectors, against plain versions on small made-up tables."""

from __future__ import annotations

import hashlib
import time

import numpy as np
import pytest

from keelstream.llm import archives, embedding_dups, main_text, vector_search

FRAME = '<html><head><title>T</title></head><body><nav><ul><li><a href="/">Home page</a></li></ul></nav>{}<footer>All about us</footer></body></html>'
WORDS = "these are several words of running text that tell a story"


def learned(labelled):
    """Weights from pages, counted here rather than by Spark."""
    counts = [main_text.count_tokens(page) for page in labelled]
    return main_text.learn_weights({t: (sum(i[t] for i, _ in counts), sum(o[t] for _, o in counts)) for t in set().union(*[{*i, *o} for i, o in counts])})


def pages(spark, rows):
    return spark.createDataFrame([(k, u, h, "clash") for k, u, h in rows], "page_id long, url string, html string, text string")


def test_main_text_without_what_surrounds_it(spark):
    labelled = [FRAME.format(f"<article><h1>Head {k}</h1><p>{WORDS}</p><p>{WORDS}</p></article>") for k in range(20)]
    article = f"<h1>A &amp; B</h1><p>{WORDS}<br>next\n line</p><div class='ad banner'>Buy this now</div><p>with <a href=x>a li</a>nk</p><script>var t='</p>'</script><p>{WORDS}</p>"
    comments = f"<div id=comments><p>{WORDS}</p><p>{WORDS}</p></div><form>Your name <input></form>"
    rows = [(k, "u", h) for k, h in enumerate(labelled)]
    rows += [(100, None, FRAME.format(f"<div class=main>{article}</div>{comments}")), (101, "u", None), (102, "u", ""), (103, "u", "<p>" + "word " * 200_000), (100, None, "<b>only</b> bold")]
    table = pages(spark, rows)
    weights = main_text.train_page_weights(table)
    got = [(r.page_id, r.text, r.n_chars) for r in main_text.extract_main_text(table, weights).collect()]
    texts = dict(r[:2] for r in got[:-1])
    assert texts[100] == f"A & B\n{WORDS} next line\nwith a link\n{WORDS}"
    assert texts[3] == f"Head 3\n{WORDS}\n{WORDS}"
    assert texts[101] == texts[102] == "" and len(texts[103]) == 999_999 and got[-1][1] == "only bold"
    assert all(len(t) == n for _, t, n in got)
    none = pages(spark, [])
    assert main_text.extract_main_text(none, main_text.train_page_weights(none)).count() == 0


@pytest.mark.parametrize("body", ["<article>{}</article>", "<main>{}</main>", "<div>{}</div>"])
@pytest.mark.parametrize("wrapper", ["form id=page", "div class='content has-sidebar'", "div class='row no-sidebar'", "div class='layout sidebar-right'"])
def test_main_text_inside_a_marked_wrapper(wrapper, body):
    text = f"<p>{WORDS}</p><p>{WORDS}</p>"
    side = "<div class=sidebar><p>Other things to read</p></div>"
    page = FRAME.format(f"<{wrapper}>{body.format(text)}{side}</{wrapper.split()[0]}>")
    weights = learned([FRAME.format(f"<article>{text}</article>")] * 5)
    assert main_text.extract(page, weights) == f"{WORDS}\n{WORDS}"


def test_long_comments_stay_out_of_the_main_text():
    weights = learned([FRAME.format(f"<article><p>{WORDS}</p></article>")] * 5)
    comments = f"<p>{WORDS}</p>" * 5
    for each in (comments, f"<article class=comment-body>{comments}</article>"):
        assert main_text.extract(FRAME.format(f"<div><p>{WORDS}</p></div><div id=comments>{each}</div>"), weights) == WORDS


def test_archives_round_trip(spark, tmp_path):
    same, other = "é" * 600, "x" * 999
    rows = [(1, "http://a/1 2", same), (2, None, same), (3, "u", same), (4, "u", other), (5, "u", other), (6, "u", None), (7, "u", ""), (8, "u", "a\r\n\r\nb" * 300_000), (9, "u", "q" * 1500), (9, "u", "q" * 1500)]
    folder = f"file://{tmp_path}/bundles"
    index = archives.write_archives(pages(spark, rows), folder, frame_bytes=2000, bundle_bytes=3000)
    got = {r.key: r for r in archives.read_archives(index, folder, with_payload=True).collect()}
    assert index.count() == len(rows)
    for key, _, html in rows:
        payload, r = (html or "").encode(), got[key]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 3) if key in (1, 2) else ("response", None))
        assert bytes(r.payload) == (b"" if key in (1, 2) else payload)
    assert archives.write_archives(pages(spark, []), folder).count() == 0


def vectors(spark, rows):
    return spark.createDataFrame([(k, v, 0, "clash") for k, v in rows], "vec_id long, embedding array<float>, label int, score string")


ODD = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [float("inf")] + [0.0] * 15), (904, [None] + [1.0] * 15), (905, [])]


@pytest.mark.parametrize("tile", [1024, 20])
def test_near_duplicate_vectors_against_all_pairs(spark, tile):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 16))
    x = np.vstack([base, base[rng.integers(0, 8, 120)] + rng.normal(size=(120, 16)) * 0.12, base[:5] * 3, base[:5]]).astype(np.float32)
    rows = [(k + 1, v.tolist()) for k, v in enumerate(x)]
    got = {r.vec_id: r for r in embedding_dups.near_duplicate_vectors(vectors(spark, rows + ODD), pivots=32, tile=tile).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.95) & ~np.eye(len(x), dtype=bool)
    found = np.array([got[k + 1].n_links for k in range(len(x))])
    assert (found <= near.sum(1)).all() and found.sum() >= 0.95 * near.sum()
    root = np.arange(len(x))
    for _ in range(len(x)):
        root = np.minimum(root, np.where(near, root, len(x)).min(1))
    assert np.mean([got[k + 1].component_id == root[k] + 1 for k in range(len(x))]) > 0.95
    assert all((got[k].n_links, got[k].component_id, got[k].kept) == (0, k, True) for k, _ in ODD)
    assert embedding_dups.near_duplicate_vectors(vectors(spark, [])).count() == 0


def test_links_inside_a_group_with_a_third_of_the_rows(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, 64))
    x[:1000] = x[0] + rng.normal(size=(1000, 64)) * 0.2
    got = embedding_dups.near_duplicate_vectors(vectors(spark, [(k, v.tolist()) for k, v in enumerate(x)])).where("vec_id < 1000").collect()
    unit = x[:1000] / np.linalg.norm(x[:1000], axis=1, keepdims=True)
    assert sum(r.n_links for r in got) >= 0.95 * ((unit @ unit.T >= 0.95).sum() - 1000)
    assert np.mean([r.component_id == 0 for r in got]) > 0.99


def test_nearest_neighbours_against_all_products(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(1200, 16)).astype(np.float32) * rng.uniform(0.5, 2, (1200, 1)).astype(np.float32)
    x[600:900] = x[599]
    rows = vectors(spark, [(k, v.tolist()) for k, v in enumerate(x)] + ODD + [(40, x[40].tolist())])
    got = vector_search.nearest_neighbours(rows, rows.where("vec_id % 20 = 0"), k=10, shard_rows=300, query_rows=16).collect()
    products, hits = x.astype(float) @ x.astype(float).T, []
    for q in range(0, 1200, 20):
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 11))
        assert all(r.score == pytest.approx(products[q, r.vec_id], abs=1e-12) and r.vec_id != q for r in mine)
        order = [k for k in np.lexsort((np.arange(1200), -products[q])) if k != q][:10]
        hits.append(len({r.vec_id for r in mine} & set(order)) / 10)
    assert np.mean(hits) > 0.95 and len(got) == 600
    few = vectors(spark, [(0, [1.0, 0.0]), (20, [0.5, 2.0]), (3, [1.0, 0.0])])
    assert [(r.query_id, r.vec_id) for r in vector_search.nearest_neighbours(few, few.where("vec_id = 0")).orderBy("rank").collect()] == [(0, 3), (0, 20)]
    assert vector_search.nearest_neighbours(vectors(spark, []), vectors(spark, [])).count() == 0


@pytest.mark.parametrize("spread", [0, 0.3, 1])
def test_nearest_neighbours_of_unstructured_vectors_of_any_length(spark, spread):
    rng = np.random.default_rng(5)
    x = (rng.normal(size=(4000, 48)) * np.exp(rng.normal(0, spread, (4000, 1)))).astype(np.float32)
    rows = vectors(spark, [(k, v.tolist()) for k, v in enumerate(x)])
    got = vector_search.nearest_neighbours(rows, rows.where("vec_id % 20 = 0"), beam=128).collect()
    products = x[::20].astype(float) @ x.astype(float).T
    products[np.arange(200), np.arange(0, 4000, 20)] = -np.inf
    best = np.argsort(-products, axis=1)[:, :20]
    assert len(got) == 4000 and np.mean([r.vec_id in best[r.query_id // 20] for r in got]) > 0.95


@pytest.mark.parametrize("part", [
    "<h2 id='discussion'>Kept</h2>", "<h2 id=search>Kept</h2>", "<p id='menu-planning'>Kept</p>", "<section id='related-work'><h3>Kept</h3></section>",
    "<div id='social-impact'>Kept</div>", "<section id='discussion'><p>Kept</p></section>"])
def test_main_text_keeps_parts_named_after_their_heading(part):
    weights = learned([FRAME.format(f"<article><h2>Head</h2><p>{WORDS}</p></article>")] * 5)
    page = FRAME.format(f"<article><p>{WORDS}</p>{part}<div id=comments>Nice one</div><div class='share-buttons'>Share</div><p>{WORDS}</p></article>")
    assert main_text.extract(page, weights) == f"{WORDS}\nKept\n{WORDS}"


@pytest.mark.parametrize("broken", ["<li>x ", "<a '", "<a \"'", "<!", "<script ", "<p><b>", "</div>", "<div><span class='", "< a <b"])
def test_broken_pages_take_time_in_proportion(broken):
    weights = learned([FRAME.format(f"<article><p>{WORDS}</p></article>")] * 5)
    start = time.process_time()
    main_text.extract(broken * (1_000_000 // len(broken)) + "\">", weights)
    assert time.process_time() - start < 30


def test_text_in_broken_tags():
    weights = learned([FRAME.format(f"<article><p>{WORDS}</p></article>")] * 5)
    assert main_text.extract(f"<p>{WORDS} where a <b", weights) == f"{WORDS} where a <b"
    assert main_text.extract(f"<p title=\"5' tall\">{WORDS}</p><p title='x>next</p>", weights) == f"{WORDS}\nnext"
