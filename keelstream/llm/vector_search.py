"""Approximate nearest neighbours by inner product, with a pruned neighbour graph for each shard."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelstream.llm.components import cut_lineage
from keelstream.llm.vectors import is_usable


def with_lengths(vectors: np.ndarray, lengths: np.ndarray | None = None) -> np.ndarray:
    """The vectors' directions, times ``lengths`` if given. The row added at the end stands for "no neighbour"."""
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scaled = units if lengths is None else units * lengths[:, None]
    return np.vstack([scaled, np.zeros((1, vectors.shape[1]))]).astype(np.float32)


def beam_search(points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam: int, expand: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` best points met on a greedy walk for each query, best first, and their inner products.

    All queries walk together from point 0. Each step opens the ``expand`` best points not opened so far and
    looks at their neighbours; a query is done when its whole beam is open.
    """
    none, count = len(points) - 1, len(queries)
    ids, products = np.full((count, beam), none), np.full((count, beam), -np.inf, np.float32)
    ids[:, 0], products[:, 0] = 0, queries @ points[0]
    opened, seen = np.zeros((count, beam), bool), np.zeros((count, none + 1), bool)
    seen[:, [0, none]] = True
    active = np.arange(count)
    while len(active):
        row = active[:, None]
        waiting = np.where(opened[active], -np.inf, products[active])
        best = np.argpartition(-waiting, expand - 1, axis=1)[:, :expand]
        opened[row, best] = True
        current = np.where(np.isfinite(np.take_along_axis(waiting, best, 1)), ids[row, best], none)
        near = np.sort(graph[current].reshape(len(active), -1), axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = none
        near[seen[row, near]] = none
        seen[row, near] = True
        found = np.matmul(points[near], queries[active][:, :, None])[:, :, 0]
        found[near == none] = -np.inf
        every = np.hstack([products[active], found])
        top = np.argpartition(-every, beam - 1, axis=1)[:, :beam]
        products[active] = np.take_along_axis(every, top, 1)
        ids[active] = np.take_along_axis(np.hstack([ids[active], near]), top, 1)
        opened[active] = np.take_along_axis(np.hstack([opened[active], np.zeros(near.shape, bool)]), top, 1)
        active = active[(~opened[active] & np.isfinite(products[active])).any(1)]
    order = np.argsort(-products, axis=1, kind="stable")
    return np.take_along_axis(ids, order, 1), np.take_along_axis(products, order, 1)


def prune(points: np.ndarray, own: np.ndarray, candidates: np.ndarray, degree: int, slack: float) -> np.ndarray:
    """Up to ``degree`` diverse neighbours for each point in ``own``.

    The nearest candidate stays and rules out all that are ``slack`` times nearer to it than to the point itself.
    """
    none, row = len(points) - 1, np.arange(len(own))
    products = np.matmul(points[candidates], points[own][:, :, None])[:, :, 0]
    products[(candidates == none) | (candidates == own[:, None])] = -np.inf
    order = np.argsort(-products, axis=1, kind="stable")
    candidates, products = np.take_along_axis(candidates, order, 1), np.take_along_axis(products, order, 1)
    vectors = points[candidates]
    between = np.sqrt(np.maximum(0, 1 - np.matmul(vectors, vectors.transpose(0, 2, 1)))) * slack
    away = np.sqrt(np.maximum(0, 1 - products, where=np.isfinite(products), out=np.full(products.shape, np.inf, np.float32)))
    alive, kept = np.isfinite(products), np.full((len(own), degree), none)
    for k in range(degree):
        first = alive.argmax(1)
        some = alive[row, first]
        if not some.any():
            break
        kept[some, k] = candidates[row, first][some]
        alive &= between[row, first] > away
        alive[row, first] = False
    return kept


def build_graph(points: np.ndarray, degree: int = 32, beam: int = 64, slack: float = 1.2, batch: int = 1024) -> np.ndarray:
    """Neighbours of each point by direction, a row of ``degree`` for each; the last point stands for "no neighbour".

    Points enter in batches that double up to ``batch``. A greedy search in the graph so far proposes each one's
    neighbours, pruning keeps the diverse ones, and those get a link back and are pruned in turn.
    """
    none = len(points) - 1
    graph = np.full((none + 1, degree), none)
    done = 1
    while done < none:
        own = np.arange(done, min(none, done + min(done, batch)))
        proposed, _ = beam_search(points, graph, points[own], beam)
        graph[own] = prune(points, own, proposed, degree, slack)
        back, source = graph[own].ravel(), np.repeat(own, degree)
        order = np.argsort(back, kind="stable")
        back, source = back[order], source[order]
        back, source = back[back < none], source[back < none]
        targets, first, counts = np.unique(back, return_index=True, return_counts=True)
        place = np.arange(len(back)) - np.repeat(first, counts)
        # One target in many gets hundreds of links at once; they come in rounds of ``degree``.
        for low in range(0, int(counts.max(initial=0)), degree):
            chosen = (place >= low) & (place < low + degree)
            some = counts > low
            incoming = np.full((int(some.sum()), degree), none)
            incoming[np.repeat(np.cumsum(some) - 1, counts)[chosen], place[chosen] - low] = source[chosen]
            graph[targets[some]] = prune(points, targets[some], np.hstack([graph[targets[some]], incoming]), degree, slack)
        done += len(own)
    return graph


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int = 20, beam: int = 256, shard_rows: int = 20_000, query_rows: int = 8192,
                       vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest inner product for each query: (query_id, rank, vec_id, score).

    Distinct vectors are dealt at random into shards of about ``shard_rows``, and every block of ``query_rows``
    queries searches every shard. ``beam`` trades time for recall. Scores are inner products of the original vectors in
    double precision. Nearest come first, ties go to the smaller id, and a query never finds rows with its own id.

    Within a shard, each doubling of the vectors' length has a graph of its own, linked by direction and walked by inner
    product. Queries start with the longest vectors and leave out those too short to get among their best.

    Equal vectors are one point of a graph, with the ids that a result can hold: their k + 1 smallest. Null, zero
    and non-finite vectors take no part, vectors only meet those with as many components, and a repeated query row counts once.
    """
    kind = dict(rows.dtypes)[vec_id]
    single = dict(rows.dtypes)[embedding] == dict(queries.dtypes)[embedding] == "array<float>"
    number = np.float32 if single else np.float64
    vector = F.col(f"`{embedding}`").cast("array<float>" if single else "array<double>").alias("vector")
    table = lambda df: df.select(F.col(f"`{vec_id}`").alias("id"), vector).where(is_usable(F.col("vector")) & F.col("id").isNotNull())
    smallest = Window.partitionBy("vector").orderBy("id")
    few = table(rows).distinct().withColumn("n", F.row_number().over(smallest)).where(F.col("n") <= k + 1)
    points = cut_lineage(few.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).withColumn("size", F.size("vector")))
    asked = cut_lineage(table(queries).distinct().withColumn("size", F.size("vector")))
    shards, blocks = max(1, -(-points.count() // shard_rows)), max(1, -(-asked.count() // query_rows))

    def index(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("ids", key=lambda ids: ids.map(lambda x: x[0]))
        every, ids = np.stack(part["vector"].to_numpy()).astype(float), part["ids"].to_numpy()
        lengths, graphs = np.linalg.norm(every, axis=1), []
        doubling = np.frexp(lengths)[1]
        for d in np.unique(doubling):
            own = np.flatnonzero(doubling == d)
            middle = int((every[own] @ every[own].mean(0)).argmax())
            own = np.r_[own[middle], np.delete(own, middle)]
            graphs.append((part["size"].iloc[0], part["shard"].iloc[0], lengths[own].max(), np.concatenate(ids[own]), np.array([len(i) for i in ids[own]]),
                           every[own].astype(number).tobytes(), build_graph(with_lengths(every[own])).astype(np.int32).tobytes()))
        return pd.DataFrame(graphs, columns=["size", "shard", "longest", "ids", "copies", "vectors", "graph"])

    # Building and walking a graph takes long for its few bytes, so shards aren't merged into fewer tasks by size.
    dealt = points.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int")).repartition(4 * shards, "size", "shard")
    indexed = cut_lineage(dealt.groupBy("size", "shard").applyInPandas(
        index, f"size int, shard int, longest double, ids array<{kind}>, copies array<int>, vectors binary, graph binary"))

    def search(part: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if part.empty or shard.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        asked = np.stack(part["vector"].to_numpy()).astype(float)
        own, norms = part["id"].to_numpy(), np.linalg.norm(asked, axis=1)
        units, kth = (asked / norms[:, None]).astype(np.float32), np.full(len(part), -np.inf)
        best = [(np.empty(0), own[:0])] * len(part)
        for graph in shard.sort_values("longest", ascending=False).itertuples():
            vectors = np.frombuffer(graph.vectors, number).reshape(-1, asked.shape[1]).astype(float)
            links, ends = np.frombuffer(graph.graph, np.int32).reshape(len(vectors) + 1, -1), np.cumsum(graph.copies)
            points = with_lengths(vectors, np.linalg.norm(vectors, axis=1) / graph.longest)
            waiting = np.flatnonzero(kth <= norms * graph.longest * (1 + 1e-9))
            for some in np.array_split(waiting, -(-len(waiting) // 512) or 1):
                near, _ = beam_search(points, links, units[some], max(beam, k + 1))
                for q, met in zip(some, near[:, : k + 8], strict=True):
                    met = met[met < len(vectors)]
                    scores = np.r_[best[q][0], np.repeat((vectors[met] * asked[q]).sum(1), graph.copies[met])]
                    members = np.concatenate([best[q][1], *[graph.ids[ends[m] - graph.copies[m] : ends[m]] for m in met]])
                    scores, members = scores[members != own[q]], members[members != own[q]]
                    top = np.lexsort((members, -scores))[:k]
                    best[q] = scores[top], members[top]
                    kth[q] = scores[top[-1]] if len(top) == k else -np.inf
        return pd.DataFrame({"query_id": np.repeat(own, [len(s) for s, _ in best]), "vec_id": np.concatenate([m for _, m in best]),
                             "score": np.concatenate([s for s, _ in best])})

    keys, tasks = ["size", "shard", "block"], 2 * shards * blocks
    sent = asked.withColumns({"block": F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"), "shard": F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))})
    met = indexed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = sent.repartition(tasks, *keys).groupBy(*keys).cogroup(met.repartition(tasks, *keys).groupBy(*keys)).applyInPandas(
        search, f"query_id {kind}, vec_id {kind}, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
