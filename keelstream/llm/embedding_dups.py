"""Near-duplicate vectors through an index of pivot permutations."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelstream.llm.components import connected_components, cut_lineage
from keelstream.llm.vectors import distinct_vectors, is_usable


def unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spread_points(points: np.ndarray, most: int, apart: float = 0.8) -> np.ndarray:
    """The first ``most`` unit vectors whose cosine to every one chosen before is below ``apart``.

    A large group of near copies so gives one reference point. With many of them, noise would decide which are
    nearest, and its members would share few.
    """
    free, chosen = np.ones(len(points), bool), []
    while free.any() and len(chosen) < most:
        chosen.append(int(free.argmax()))
        free &= points @ points[chosen[-1]] < apart
        free[chosen[-1]] = False
    return points[chosen]


def shared_pivot_pairs(left: np.ndarray, right: np.ndarray, pivot: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows (i, j) of ``left`` and ``right`` that share ``pivot`` and at least ``least`` pivots in all.

    Both hold sorted nearest pivots. The pairs come from inverted lists: for each other pivot, the rows on the
    left and on the right that have it meet, and a pair's meetings are counted. A pair whose smallest shared
    pivot is another one is left to that pivot's list.
    """
    sides = []
    for nearest in (left, right):
        row = np.repeat(np.arange(len(nearest)), nearest.shape[1])
        order = np.argsort(nearest, axis=None, kind="stable")
        sides.append((nearest.ravel()[order], row[order]))
    (lp, li), (rp, rj) = sides
    first, last = np.searchsorted(rp, lp, "left"), np.searchsorted(rp, lp, "right")
    meetings = np.where(lp == pivot, 0, last - first)
    i = np.repeat(li, meetings)
    steps = np.arange(meetings.sum()) - np.repeat(np.cumsum(meetings) - meetings, meetings)
    j, shared = rj[np.repeat(first, meetings) + steps], np.repeat(lp, meetings)
    pair = i * len(right) + j
    counts = np.bincount(pair, minlength=len(left) * len(right))
    counts[pair[shared < pivot]] = 0
    return np.divmod(np.flatnonzero(counts >= least - 1), len(right))


def near_duplicate_vectors(rows: DataFrame, threshold: float = 0.95, pivots: int = 512, nearest: int = 8, shared: int = 3,
                           tile: int = 1024, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """Links by cosine: (vec_id, n_links, component_id, kept), one row per row of ``rows``.

    A vector is described by its ``nearest`` reference points. The reference points are up to ``pivots``
    vectors that keep apart from each other, from a bounded sample, while every vector is indexed. Vectors
    that share at least ``shared`` of them are compared by cosine in double precision and linked at ``threshold``
    or more. ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest id that links
    reach, and ``kept`` marks it.

    Equal vectors are indexed once. A pivot's inverted list is cut into blocks of about ``tile`` vectors, and
    each pair of blocks is a task's work of bounded size, however popular the pivot. A task returns its
    vectors' link counts and one link to each group's smallest, not all pairs.

    A null, zero or non-finite vector links with nothing, nor do vectors of different lengths. A null id never
    becomes a component's. Further columns aren't read.
    """
    rows = rows.select(F.col(f"`{vec_id}`").alias("vec_id"), F.col(f"`{embedding}`").alias("embedding"))
    single = cut_lineage(distinct_vectors(rows, "vec_id", "embedding").withColumn("node", F.monotonically_increasing_id()))
    sample = single.select("vector").orderBy(F.xxhash64("vector"), "node").limit(16 * pivots).toPandas()["vector"]
    by_size = {n: spread_points(unit_rows(part), pivots) for n, part in sample.groupby(sample.map(len))} if len(sample) else {}
    keys = max(1, nearest - shared + 1)

    def describe(batches):
        for batch in batches:
            for n, part in batch.groupby(batch["vector"].map(len)):
                points = by_size.get(n, np.eye(1, n))
                close = np.argsort(-(unit_rows(part["vector"]) @ points.T), axis=1, kind="stable")[:, :nearest]
                yield part.assign(pivots=list(np.sort(close, axis=1).astype(np.int32)), size=n)

    described = cut_lineage(single.select("node", "copies", "vector").mapInPandas(describe, "node long, copies long, vector array<float>, pivots array<int>, size int"))
    # Two sorted lists with enough in common have one of it among their first few, so only those are posted.
    posted = described.select("*", F.explode(F.slice("pivots", 1, keys)).alias("pivot"))
    lists = posted.groupBy("size", "pivot").agg(F.ceil(F.count("*") / tile).cast("int").alias("blocks"))
    blocked = posted.join(lists, ["size", "pivot"]).withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    dealt = blocked.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("size", "pivot", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "copies", "vector", "pivots")

    def link(part: pd.DataFrame) -> pd.DataFrame:
        pivot, low, high = (int(part[c].iloc[0]) for c in ("pivot", "low", "high"))
        a, b = part[part["block"] == low], part[part["block"] == high]
        out = pd.DataFrame({"node": [], "root": [], "links": []}).astype("int64")
        if a.empty or b.empty:
            return out
        near = [np.stack(x["pivots"].to_numpy()) for x in (a, b)]
        need = min(shared, near[0].shape[1])
        i, j = shared_pivot_pairs(*near, pivot, need)
        if low == high:
            i, j = i[i < j], j[i < j]
        x, y = unit_rows(a["vector"]), unit_rows(b["vector"])
        good = np.concatenate([np.einsum("nd,nd->n", x[i[k : k + 65536]], y[j[k : k + 65536]]) >= threshold for k in range(0, len(i), 65536)] or [np.zeros(0, bool)])
        nodes, copies = np.concatenate([a["node"], b["node"]]), np.concatenate([a["copies"], b["copies"]])
        i, j = i[good], j[good] + len(a)
        links = np.bincount(i, copies[j], len(nodes)) + np.bincount(j, copies[i], len(nodes))
        root = np.arange(len(nodes))
        while True:
            before = root.copy()
            np.minimum.at(root, i, root[j])
            np.minimum.at(root, j, root[i])
            if (before == root).all():
                break
        some = links > 0
        return pd.DataFrame({"node": nodes[some], "root": nodes[root[some]], "links": links[some].astype(np.int64)})

    found = cut_lineage(dealt.groupBy("size", "pivot", "low", "high").applyInPandas(link, "node long, root long, links long"))
    groups = connected_components(found.select(F.col("node").alias("src"), F.col("root").alias("dst")))
    counted = single.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(groups, "node", "left")
    counted = counted.withColumn("component", F.coalesce("component", "node"))
    firsts = counted.groupBy("component").agg(F.min("rep").alias("component_id"))
    linked = counted.join(firsts, "component").select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    usable = is_usable(F.col("embedding"))
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    every = rows.where(usable).join(linked, F.col("embedding") == F.col("vector")).select("vec_id", "n_links", "component_id").unionByName(alone)
    return every.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
