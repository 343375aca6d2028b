"""Quality rules, whitening and vector codes against plain versions on small made-up tables."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelstream.llm import quality_rules, vector_codes, whitening

SHARES = ("symbols", "capitals", "repeated lines", "repeated words")


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    found = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def texts(spark, rows, extra=True):
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return df.selectExpr("*", "'clash' as kept", "1 as stratum", "2 as n_words") if extra else df


def test_measures_of_odd_texts(spark):
    odd = [None, "", " \n\t ", "one", "a b c a b c a b c", "a b\x0bc\x0c a b c\r\n\n\nx\nx\r\nx\n x", "a a a a", "x y   z", "\U0001F600 | # <b>é</b>",
           "A b C b C b C", "word " * 40_000, "\n".join(["same line here"] * 60), "1 2 3 4 5 6 1 2 3 9 4 5 6"]
    rows = [(k, t, None) for k, t in enumerate(odd)] + [(4, odd[4], None)]
    labels = spark.createDataFrame([], "doc_id long, quality int")
    got = quality_rules.apply_quality_rules(texts(spark, rows), labels).collect()
    assert Counter(tuple(r)[:6] for r in got) == Counter((k, *plain_measures(t)) for k, t, _ in rows)
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) and r.kept == (not r.base_failed) for r in got)
    assert quality_rules.apply_quality_rules(texts(spark, []), labels).count() == 0


def test_most_rejections_that_prove_a_rate(spark):
    cases = [(n, limit, risk) for n in (0, 1, 90, 500, 3000) for limit in (0.0125, 0.05) for risk in (0.003, 0.05)]
    for n, limit, risk in cases:
        below, most = 0.0, -1
        for k in range(int(n * limit) + 1):
            below += math.comb(n, k) * limit**k * (1 - limit) ** (n - k)
            most = k if below <= risk else most
        row = spark.range(1).select(quality_rules.allowed_rejections(F.lit(n).cast("long"), limit, F.lit(risk)).alias("k")).first()
        assert row.k == most, (n, limit, risk)


def test_cutoffs_reject_junk_where_labels_prove_them(spark):
    rng = np.random.default_rng(3)
    prose = lambda: " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(60))
    junk = lambda: " ".join(w + "$$" for w in prose().split())
    rows, labels = [], []
    for lang, n in (("aa", 700), ("bb", 60), (None, 700)):
        for bad in (False, True):
            for _ in range(n if not bad else 40):
                rows.append((len(rows), junk() if bad else prose(), lang))
                labels.append((len(labels), int(not bad)))
    labels += [(0, 0), (1, None), (10**6, 1)]
    got = quality_rules.apply_quality_rules(texts(spark, rows, False), spark.createDataFrame(labels, "doc_id long, quality int"), keep=["doc_id", "lang"]).collect()
    kept = defaultdict(Counter)
    for r in got:
        kept[r.lang][("$$" in rows[r.doc_id][1], r.kept, r.failed_rules)] += 1
    assert kept["aa"] == kept[None] == {(False, True, ""): 700, (True, False, "symbols"): 40}
    assert kept["bb"] == {(False, True, ""): 60, (True, True, ""): 40}, "too few labels prove nothing"


def vectors(spark, rows):
    return spark.createDataFrame([(k, v, label, "clash", 1) for k, v, label in rows], "vec_id long, embedding array<float>, label int, code string, x int")


ODD = [None, [], [None, 1.0], [float("nan")] * 2, [float("inf"), 0.0]]


def as_integers(rows, length):
    whole = [(k, v, label) for k, v, label in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    x = np.array([[math.floor(float(np.float32(c)) * 256) for c in v] + [0] * (length - len(v)) for _, v, _ in whole], dtype=np.int64)
    return [(k, label) for k, _, label in whole], x


@pytest.mark.parametrize("values", ["spread", "one direction", "equal variances"])
def test_leading_components(values):
    rng = np.random.default_rng(1)
    a = rng.standard_normal((400, 24)) * {"spread": 1.3 ** np.arange(24), "one direction": np.eye(24)[0], "equal variances": 1}[values]
    a = np.eye(24) if values == "equal variances" else np.cov(a.T)
    found, directions = whitening.leading_components(a, 5)
    wanted = np.sort(np.linalg.eigvalsh(a))[::-1][:5]
    assert np.allclose(found, wanted, rtol=1e-12, atol=1e-12 * wanted[0])
    assert np.abs(a @ directions - directions * found).max() < 1e-13 * 24 * wanted[0]
    assert np.abs(directions.T @ directions - np.eye(5)).max() < 1e-13


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(k, (rng.standard_normal(8) * [9, 7, 5, 3, 1, 1, 1, 1]).tolist(), None) for k in range(300)]
    rows += [(300 + k, rows[0][1], 1) for k in range(100)] + [(500, [1.0, 2.0], None)] + [(600 + k, v, None) for k, v in enumerate(ODD)] + [rows[5]]
    ids, x = as_integers(rows, 8)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    wanted = np.abs((x - sums / n) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]))
    got = whitening.whiten(vectors(spark, rows)).collect()
    assert Counter((r.vec_id, r.component) for r in got) == Counter((k, c) for k, _ in ids for c in range(1, 5))
    by = {(r.vec_id, r.component): r for r in got}
    for (k, _), row, white in zip(ids, x, wanted, strict=True):
        assert all(by[k, 1][c] == v for c, v in (("n", n), ("deviation", int(((n * row - sums) ** 2).sum()))))
        assert np.allclose([abs(by[k, c].whitened) for c in range(1, 5)], white, atol=1e-11)
    assert np.allclose([by[0, c].explained for c in range(1, 5)], values[::-1][:4] / values.sum()) and got[0].identity_error < 1e-12
    assert whitening.whiten(vectors(spark, [(1, [1.0, 2.0], None), (2, [1.0, 2.0], None)])).count() == 0
    assert whitening.whiten(vectors(spark, [(1, None, None)])).count() == whitening.whiten(vectors(spark, [])).count() == 0


def test_deviations_beyond_64_bits():
    x, sums = np.array([[3, 4], [2**26, 1]]), np.array([0, 0])
    assert whitening.deviations(x, 2**20, sums) == [25 * 2**40, None]


def nearest(codebook, part):
    apart = [(int(((entry - part) ** 2).sum()), k) for k, entry in enumerate(codebook)]
    return min(apart)


def plain_codes(ids, x, parts, entries, rounds):
    width = x.shape[1] // parts
    start = sorted(range(len(ids)), key=lambda k: (ids[k][0], x[k].tolist()))[:entries]
    books = [[x[k, p * width:(p + 1) * width] for k in start] for p in range(parts)]
    for step in range(rounds + 1):
        found = [[nearest(books[p], row[p * width:(p + 1) * width]) for p in range(parts)] for row in x]
        for p in range(parts) if step < rounds else []:
            for e in range(len(books[p])):
                members = [row[p * width:(p + 1) * width] for row, f in zip(x, found, strict=True) if f[p][1] == e]
                if members:
                    books[p][e] = np.array([int(s) // len(members) for s in np.sum(members, axis=0)])
    digest = hashlib.sha256(",".join(str(v) for book in books for entry in book for v in entry).encode()).hexdigest()
    errors = [sum(d for d, _ in f) for f in found]
    by_label = Counter()
    for (_, label), e in zip(ids, errors, strict=True):
        by_label[label] += e
    return Counter((k, "".join(f"{c:02x}" for _, c in f), e, by_label[label], digest) for (k, label), f, e in zip(ids, found, errors, strict=True))


@pytest.mark.parametrize("spread", [0.02, 3.0])
def test_vector_codes(spark, spread):
    rng = np.random.default_rng(4)
    rows = [(k, (rng.standard_normal(13) * spread).tolist(), [None, 1, 2][k % 3]) for k in range(250)]
    rows += [(k, rows[0][1], 1) for k in range(250, 320)] + [(-5, [spread], 7)] + [(600 + k, v, 1) for k, v in enumerate(ODD)] + [rows[3], (3, rows[4][1], 2)]
    ids, x = as_integers(rows, 16)
    got = vector_codes.compress_vectors(vectors(spark, rows), parts=4)
    assert Counter(map(tuple, got.collect())) == plain_codes(ids, x, 4, 64, 2)


def test_vector_codes_of_small_tables(spark):
    rows = [(1, [1.0, 2.0], None), (2, [-1.0, 2.0], None)]
    assert Counter(map(tuple, vector_codes.compress_vectors(vectors(spark, rows), parts=2).collect())) == plain_codes(*as_integers(rows, 2), 2, 64, 2)
    assert vector_codes.compress_vectors(vectors(spark, [(1, None, 3)])).count() == 0


def test_tree_finds_the_nearest_entry_of_any_codebook():
    rng = np.random.default_rng(5)
    for size, width, spread in [(1, 3, 9), (8, 1, 4), (64, 4, 3), (200, 2, 50), (256, 4, 10**6), (40, 2, 1)]:
        codebook, points = rng.integers(-spread, spread, (size, width)), rng.integers(-2 * spread, 2 * spread, (500, width))
        codes, errors = vector_codes.encode(codebook[None], [vector_codes.grow(codebook, np.arange(size))], points)
        apart = vector_codes.squared(points, codebook)
        assert (codes[:, 0] == apart.argmin(axis=1)).all() and (errors[:, 0] == apart.min(axis=1)).all()
