"""Mixing sources of text to target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelstream.llm.components import cut_lineage

#: A run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def _place(doc_id: str) -> Column:
    """Where a document stands in its source's random order: a hash of its id, from 0 to 2^63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.col(f"`{doc_id}`"), F.lit(17)), 1)


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Target of each source in ``sizes(source, source_size, rows)``, one row per source.

    Sources by code point, null last, take the weights in turn and share the total size by them. No target
    exceeds ``most`` times its source's size; the excess is shared by weight among the others until none does.
    That ends where every source gets the same amount per weight or its own limit, whichever is less, so
    sources are sorted by limit per weight, and running sums show which of them are at their limit.
    """
    order = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source")))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(order - 1, F.lit(len(weights))) + 1).cast("int"))
    shares = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(most))
    lower = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    before, everything = lower.rowsBetween(Window.unboundedPreceding, -1), lower.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = shares.withColumn("level", left / open_weight).withColumn("below", F.col("level") < F.col("limit") / F.col("weight"))
    shared = F.min(F.when(F.col("below"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)["level"]
    return level.withColumn("target", F.least("limit", F.coalesce(shared * F.col("weight"), F.col("limit")))).select("source", "source_size", "rows", "target")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0, keep: list[str] | None = None,
                doc_id: str = "doc_id", text: str = "text", source: str = "source", rows_per_range: int = 100_000) -> DataFrame:
    """How much of each document a mix takes: ``keep`` (doc_id by default), size, source_size, target, taken.

    Every document gets a key from a hash, which orders its source at random yet alike on every run. The mix
    walks a source in that order until its target is met, going round again where the target exceeds the
    source, so ``taken`` counts words with repeats and sums exactly to the rounded target. The last document
    is taken in part. Each source is cut into ranges of the key of about ``rows_per_range`` documents. Words
    are summed along each range and over the ranges, so a source with most of the rows is spread like any other.

    A null text has size 0 and nothing taken; a null source is a source of its own; repeated rows count each.
    Columns in ``keep`` with the names of the results are replaced.
    """
    results = ["size", "source_size", "target", "taken"]
    names = [c for c in ([doc_id] if keep is None else keep) if c not in results]
    kept = F.struct(*[F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(names)]).alias("kept")
    sized = cut_lineage(docs.select(kept, F.col(f"`{source}`").alias("source"), word_count(F.col(f"`{text}`")).alias("size"), _place(doc_id).alias("key")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = source_targets(totals, weights, most).withColumn("ranges", F.ceil(F.col("rows") / rows_per_range))
    targets = cut_lineage(targets.withColumn("source_no", F.monotonically_increasing_id()))

    unit = F.least(F.col("key") / F.lit(2.0**63), F.lit(1 - 2.0**-53))
    known = sized.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
    dealt = known.select("kept", "size", "key", "source_no", "source_size", "target", F.floor(unit * F.col("ranges")).alias("range"))
    ranges = dealt.groupBy("source_no", "range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source_no").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("source_no", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy("source_no", "range").orderBy("key", "size", "kept").rowsBetween(Window.unboundedPreceding, -1)
    summed = dealt.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(starts, ["source_no", "range"])

    budget = F.round("target").cast("long")
    rounds = F.coalesce(F.floor(budget / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0)).cast("long")
    rest = budget - rounds * F.col("source_size") - F.col("start") - F.col("before")
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    return summed.select(*[F.col(f"kept.c{k}").alias(c) for k, c in enumerate(names)], "size", "source_size", "target", taken.alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0,
                    doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself: whole documents, each as often as the mix takes it, with the columns of ``docs``.

    A document taken in part counts as taken whole if at least half of its words are, so a source is off its
    target by half a document at most. All documents of a source up to its last one taken come once more than
    the later ones, so one row per source tells every document's number of copies, and texts aren't shuffled.
    A source without any words costs no budget and is kept as it is.
    """
    mixed = mix_sources(docs, weights, most, keep=[doc_id, source], doc_id=doc_id, text=text, source=source)
    rounds = F.coalesce(F.floor(F.round("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(1)).cast("int")
    more = F.round(F.col("taken") / F.nullif(F.col("size"), F.lit(0))) > rounds
    ends = mixed.groupBy(F.col(f"`{source}`").alias("_source")).agg(
        F.max(rounds).alias("_rounds"), F.coalesce(F.max(F.when(more, _place(doc_id))), F.lit(-1)).alias("_last"))
    times = F.col("_rounds") + (_place(doc_id) <= F.col("_last")).cast("int")
    copies = docs.join(ends, F.col(f"`{source}`").eqNullSafe(F.col("_source")))
    return copies.withColumn("_copy", F.explode(F.sequence(F.lit(0), times))).where(F.col("_copy") > 0).select(*[F.col(f"`{c}`") for c in docs.columns])
