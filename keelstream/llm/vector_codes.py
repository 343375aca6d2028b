"""Compressed vectors: a code of one byte per part, from codebooks that are searched as trees."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelstream.llm.components import cut_lineage
from keelstream.llm.vectors import as_matrix, integer_vectors
from keelstream.session import work_path

#: Split points of a tree node; a group of no more entries becomes a node without groups.
SPLITS = 8
#: Relative rounding error allowed in distances, far above that of a double.
SLACK = 1e-12


@dataclass
class Node:
    """Entries to compare with, and the others in a group per split point, with their distances from every split point.

    ``nearest[i, j]`` and ``farthest[i, j]`` bound the distances from split point ``i`` to the entries of group ``j``.
    """

    splits: np.ndarray
    groups: list[Node | None]
    nearest: np.ndarray
    farthest: np.ndarray


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of the integer vectors ``a`` from the integer vectors ``b``."""
    return ((a[:, None, :] - b[None, :, :]) ** 2).sum(axis=2)


def grow(entries: np.ndarray, members: np.ndarray) -> Node:
    """A tree over the ``members`` of a codebook. Split points are far apart: each is the farthest from those before it."""
    splits, away = [0], squared(entries[members], entries[members[:1]])[:, 0]
    while len(splits) < min(SPLITS, len(members)):
        splits.append(int(np.argmax(np.where(np.isin(np.arange(len(members)), splits), -1, away))))
        away = np.minimum(away, squared(entries[members], entries[members[splits[-1:]]])[:, 0])
    chosen, rest = members[splits], np.delete(members, splits)
    apart = squared(entries[rest], entries[chosen])
    groups = [np.flatnonzero(apart.argmin(axis=1) == j) for j in range(len(chosen))] if len(rest) else [[]] * len(chosen)
    edge = lambda pick: np.sqrt(np.array([[pick(apart[g, i]) if len(g) else 0 for g in groups] for i in range(len(chosen))], dtype=float))
    return Node(chosen, [grow(entries, rest[g]) if len(g) else None for g in groups], edge(np.min), edge(np.max))


def search(node: Node, entries: np.ndarray, points: np.ndarray, best: np.ndarray, index: np.ndarray) -> None:
    """Lower ``best`` (squared distances) and ``index`` to each point's nearest entry below ``node``; ties go to the lower index.

    By the triangle inequality, a group can't hold an entry as near as the best one if a split point's distances from
    the point and from the group differ by more than that. Groups are left out only if that holds beyond any rounding;
    the entries of the others are compared in integers.
    """
    found = squared(points, entries[node.splits])
    for column, entry in enumerate(node.splits):
        d = found[:, column]
        better = (d < best) | ((d == best) & (entry < index))
        best[better], index[better] = d[better], entry
    away = np.sqrt(found.astype(float))
    for j, group in enumerate(node.groups):
        if group is None:
            continue
        reach, near, far = np.sqrt(best.astype(float))[:, None], node.nearest[:, j], node.farthest[:, j]
        slack = SLACK * (away + reach + far)
        rows = np.flatnonzero(((away - far <= reach + slack) & (near - away <= reach + slack)).all(axis=1))
        if rows.size:
            b, i = best[rows], index[rows]
            search(group, entries, points[rows], b, i)
            best[rows], index[rows] = b, i


def encode(codebooks: np.ndarray, trees: list[Node], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest entry in each part's codebook, and the squared distances."""
    parts, _, width = codebooks.shape
    codes, errors = np.full((len(x), parts), len(codebooks[0])), np.full((len(x), parts), np.iinfo(np.int64).max)
    for p in range(parts):
        search(trees[p], codebooks[p], x[:, p * width:(p + 1) * width], errors[:, p], codes[:, p])
    return codes, errors


def _trees(codebooks: np.ndarray) -> list[Node]:
    return [grow(c, np.arange(len(c))) for c in codebooks]


def improve_codebooks(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means, rounded down, of the parts nearest to them; unused entries stay.

    Each task sums its own vectors by entry, so the driver gets two numbers for each number in the codebooks.
    """
    parts, size, width = codebooks.shape
    trees = _trees(codebooks)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros_like(codebooks), np.zeros_like(codebooks)
        for batch in batches:
            x = as_matrix(batch.column("x"))
            codes, _ = encode(codebooks, trees, x)
            for p in range(parts):
                np.add.at(totals[p], codes[:, p], x[:, p * width:(p + 1) * width])
                counts[p] += np.bincount(codes[:, p], minlength=size)[:, None]
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals.ravel()[used]), pa.array(counts.ravel()[used])], ["place", "total", "count"])

    sums = vectors.select("x").mapInArrow(add, "place long, total long, count long").groupBy("place").agg(F.sum("total"), F.sum("count"))
    better = codebooks.copy().ravel()
    for place, total, count in sums.collect():
        better[place] = total // count
    return better.reshape(codebooks.shape)


def compress_vectors(rows: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, vec_id: str = "vec_id",
                     embedding: str = "embedding", label: str = "label") -> DataFrame:
    """Each vector's code: vec_id, code, error, label_error and codebooks_sha256.

    Vectors are taken as integers, each component times 256 and rounded down, and cut into ``parts`` of equal length.
    A part's codebook starts as that part of the vectors with the smallest ids, ``entries`` of them (at most 256), and is improved in
    ``rounds``. ``code`` has two hexadecimal digits for each part: the number of its nearest entry. ``error`` is the
    squared distance from what the code stands for, ``label_error`` its sum over all vectors with the same label, null
    being one. ``codebooks_sha256`` identifies the codebooks: a digest of all their numbers.

    Vectors that are null or hold null or non-finite components are left out. Shorter ones end in zeros. Repeated rows
    count and give results each; of rows with the same id, the one with the smaller vector is first.
    """
    spark, id_type = rows.sparkSession, rows.schema[vec_id].dataType.simpleString()
    label_type = rows.schema[label].dataType.simpleString()
    vectors, length = integer_vectors(rows, embedding, [F.col(f"`{vec_id}`").alias("vec_id"), F.col(f"`{label}`").alias("label")], multiple=parts)
    vectors = cut_lineage(vectors)
    first = [r.x for r in vectors.orderBy("vec_id", "x").limit(entries).select("x").collect()]
    if not first:
        return spark.createDataFrame([], f"vec_id {id_type}, code string, error long, label_error long, codebooks_sha256 string")
    codebooks = np.array(first, dtype=np.int64).reshape(len(first), parts, length // parts).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        codebooks = improve_codebooks(vectors, codebooks)
    trees = _trees(codebooks)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = encode(codebooks, trees, as_matrix(batch.column("x")))
            digits = [row.tobytes().hex() for row in codes.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(digits, pa.string()), pa.array(errors.sum(axis=1))],
                                             ["vec_id", "label", "code", "error"])

    coded = cut_lineage(vectors.mapInArrow(assign, f"vec_id {id_type}, label {label_type}, code string, error long"))
    folder = work_path(spark, "label_errors", unique=True)
    coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")).write.parquet(folder)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return (coded.join(spark.read.parquet(folder), F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
