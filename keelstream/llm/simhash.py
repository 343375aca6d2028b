"""Near-duplicate texts by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelstream.llm.components import connected_components, cut_lineage

#: Seed of the shingle hash.
SEED = 42


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """64-bit SimHash of a text's word shingles; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A bit is 1 if it is set in
    over half of the shingle hashes, repeated shingles included. A text of fewer words is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    count, digest, join = max(1, len(words) - shingle + 1), xxhash.xxh64_intdigest, b" ".join
    runs = zip(*(words[k:] for k in range(shingle)), strict=False) if len(words) >= shingle else [words]
    hashes = np.fromiter((digest(join(run), SEED) for run in runs), np.dtype("<u8"), count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 65536):
        ones += np.unpackbits(hashes[start : start + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", keep: list[str] | None = None, shingle: int = 4) -> DataFrame:
    """The ``keep`` columns (all by default) and ``fingerprint`` as a signed 64-bit number."""
    names = [c for c in (docs.columns if keep is None else keep) if c != "fingerprint"]
    source = docs.select(*[F.col(f"`{c}`") for c in names], F.col(f"`{text}`").alias("_text"))

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            bits = np.array([fingerprint(t, shingle) for t in rows["_text"]], np.uint64).view(np.int64)
            yield rows.drop(columns="_text").assign(fingerprint=bits)

    return source.mapInPandas(add, type(source.schema)(source.schema.fields[:-1]).add("fingerprint", "long"))


def block_masks(distance: int, spare: int) -> list[int]:
    """Bit masks of every choice of ``spare`` among ``distance + spare`` blocks of a fingerprint.

    Two fingerprints that differ in at most ``distance`` bits differ in at most that many blocks, so all
    bits under at least one of the masks are equal.
    """
    blocks = distance + spare
    edges = [round(64 * k / blocks) for k in range(blocks + 1)]
    each = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(each, spare)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def close_links(prints: DataFrame, distance: int = 4, spare: int = 3, crowded: int = 1500) -> DataFrame:
    """Links (src, dst) that connect all distinct ``fingerprint`` values at most ``distance`` bits apart.

    Each fingerprint is dealt to one bucket per mask of ``block_masks``, and pairs that share a bucket are
    verified by their differing bits; the first mask under which a pair agrees reports it. With three spare
    blocks of seven, a bucket stands for 27 equal bits, so buckets stay small over billions of texts.

    A bucket of more than ``crowded`` fingerprints, as thousands of copies with small changes make, is linked
    without comparing pairs: between two values at most ``distance`` bits apart lies one that is within half of
    that from both. So each is tied to all values that near, and those who meet at one are linked to the
    smallest of them (for an odd distance, one of each pair comes the shorter way). This costs a fixed number
    of rows for each fingerprint and finds the same components.
    """
    masks = [_signed(m) for m in block_masks(distance, spare)]
    dealt = prints.select("fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("mask", "bucket"))
    sized = dealt.withColumn("n", F.count("*").over(Window.partitionBy("mask", "bucket")))

    few = sized.where(F.col("n").between(2, crowded)).select("mask", "bucket", "fingerprint")
    other = few.withColumnRenamed("fingerprint", "other")
    differing = F.col("fingerprint").bitwiseXOR(F.col("other"))
    met_before: Column = F.lit(False)
    for k, m in enumerate(masks):
        met_before = met_before | ((F.col("mask") > k) & (differing.bitwiseAND(F.lit(m)) == 0))
    near = few.join(other, ["mask", "bucket"]).where((F.col("fingerprint") < F.col("other")) & (F.bit_count(differing) <= distance) & ~met_before)
    links = near.select(F.col("fingerprint").alias("src"), F.col("other").alias("dst"))

    half = distance // 2
    flips = [(n, sum(1 << b for b in bits)) for n in range(distance - half + 1) for bits in combinations(range(64), n)]
    allowed = [(k, n, _signed(flip)) for k, m in enumerate(block_masks(distance, spare)) for n, flip in flips if not flip & m]
    changes = prints.sparkSession.createDataFrame(pd.DataFrame(allowed, columns=["mask", "bits", "flip"]), "mask int, bits int, flip long")
    around = sized.where(F.col("n") > crowded).join(F.broadcast(changes), "mask")
    around = around.select("mask", "bits", "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle"))
    lowest = around.where(F.col("bits") <= half).groupBy("mask", "middle").agg(F.min("fingerprint").alias("dst"))
    met = around.join(lowest, ["mask", "middle"]).where("fingerprint <> dst")
    return links.unionByName(met.select(F.col("fingerprint").alias("src"), "dst"))


def simhash_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4, crowded: int = 1500) -> DataFrame:
    """Every document's fingerprint and group: (doc_id, fingerprint, component_id).

    Documents are linked if their fingerprints differ in at most ``distance`` bits, and a group is all that
    links reach; its id is its smallest doc_id. Equal fingerprints are compared once, whatever their number.
    Null and empty texts have fingerprint 0 and are linked like any other. Repeated rows stay, and an empty
    table gives an empty result. Further columns of ``docs`` aren't read.
    """
    marked = with_fingerprint(docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text")), keep=["doc_id"], shingle=shingle)
    marked = cut_lineage(marked)
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(close_links(prints, distance, crowded=crowded))
    grouped = prints.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "fingerprint"))
    ids = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(ids, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
