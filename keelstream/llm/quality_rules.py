"""Quality rules for texts, with cutoffs that are proven on labelled documents to reject few good ones."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelstream.llm.components import cut_lineage
from keelstream.llm.mixing import WORD
from keelstream.session import work_path

SPACE = r"[\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"
#: Words in a window that counts as repeated.
WINDOW = 3
#: Each rule's share of a text: what it counts, of how many. A text fails a rule if its share reaches the cutoff.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "repeated lines": ("n_dup_lines", "n_lines"),
    "repeated words": ("n_repeat_words", "n_words"),
}
#: Cutoffs are multiples of 1 / STEPS.
STEPS = 1000
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), then), 1)


def repeated_words(words: Column) -> Column:
    """Number of ``words`` that lie in a window of three found twice or more.

    Windows are compared by a 64-bit hash. Where one repeats, they are sorted by it, so that equal ones are neighbours.
    """
    first = F.slice(words, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))
    hashes = F.transform(first, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, WINDOW)]))
    placed = lambda h: F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
    same = lambda s, x, k: F.get(s, k)["h"] == x["h"]
    repeated = lambda s: F.filter(s, lambda x, k: same(s, x, k + 1) | ((k > 0) & same(s, x, F.greatest(k - 1, F.lit(0)))))
    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n"))
    covered = lambda places: F.aggregate(places, start, lambda a, i: F.struct(
        i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")), lambda a: a["n"])
    count = lambda h: covered(F.sort_array(F.transform(_let(placed(h), repeated), lambda x: x["i"])))
    return _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), count(h)).otherwise(F.lit(0).cast("long")))


def text_measures(text: Column) -> Column:
    """What the rules count in a text, as a struct; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit("\x20\t\n\x0b\x0c\r"))
    words = _let(trimmed, lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, SPACE)))
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(WORD)))
    counted = {"n_words": F.size, "word_chars": lambda w: F.length(F.array_join(w, "")), "n_repeat_words": repeated_words}
    lined = {"n_lines": F.size, "n_dup_lines": lambda x: F.size(x) - F.size(F.array_distinct(x))}
    whole = {"n_symbols": SYMBOL, "n_capitals": r"\p{Lu}"}
    all_of = lambda parts: lambda x: F.struct(*[then(x).cast("long").alias(name) for name, then in parts.items()])
    return _let(_let(words, all_of(counted)), lambda w: _let(_let(lines, all_of(lined)), lambda x: F.struct(
        *[w[name].alias(name) for name in counted], *[x[name].alias(name) for name in lined],
        *[F.regexp_count(text, F.lit(pattern)).cast("long").alias(name) for name, pattern in whole.items()])))


def allowed_rejections(n: Column, limit: float, risk: Column) -> Column:
    """The most of ``n`` good texts that a rule may reject so that its true rate is at most ``limit``; -1 if none prove it.

    It is the largest k for which a rate of ``limit`` would give k or fewer rejections with a probability of ``risk``
    at most: the exact binomial bound. Probabilities are summed from their logarithms, as they may be tiny.
    """
    odds = F.lit(limit) / F.lit(1 - limit)
    start = F.struct((n * F.log1p(F.lit(-limit))).alias("log"), F.lit(0.0).alias("sum"), F.lit(-1).cast("long").alias("most"))

    def add(a: Column, k: Column) -> Column:
        total = a["sum"] + F.exp(a["log"])
        step = F.coalesce(F.ln((n - k) / (k + 1) * odds), F.lit(0.0))
        return F.struct((a["log"] + step).alias("log"), total.alias("sum"), F.when(total <= risk, k).otherwise(a["most"]).alias("most"))

    return F.aggregate(F.sequence(F.lit(0).cast("long"), F.floor(n * F.lit(limit))), start, add, lambda a: a["most"])


def proven_cutoffs(measured: DataFrame, labelled: DataFrame, limit: float = 0.05, risk: float = 0.05, gain: float = 0.02) -> DataFrame:
    """Per ``stratum``, each rule's cutoff in steps, or null where none is proven.

    ``measured`` has doc_id, stratum and a step of each rule; ``labelled`` has doc_id and ``good``. With a
    probability of at least ``1 - risk``, the rules together reject at most ``limit`` of the good texts of every
    stratum. The limit is shared among the rules and the risk among all rules and strata. Within one of these,
    cutoffs get stricter step by step and reject ever more, so the first one that isn't proven ends the sequence
    and no further correction is needed. Of the proven cutoffs, a rule takes that which tells bad texts from good
    ones best, and of equals the most lenient. It is left out unless it rejects a larger share of the bad ones, by ``gain`` at least.
    """
    rules = range(len(RULES))
    known = measured.join(labelled, "doc_id").select("stratum", "good", *[f"step_{r}" for r in rules])
    by_step = (known.select("stratum", "good", F.posexplode(F.array(*[f"step_{r}" for r in rules])).alias("rule", "step"))
               .groupBy("stratum", "rule", "step").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")))
    each = Window.partitionBy("stratum", "rule")
    stricter = each.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = by_step.select("stratum", "rule", "step", *[F.sum(c).over(w).alias(c + name) for c in ("good", "bad") for w, name in ((stricter, ""), (each, "_all"))])
    strata = known.groupBy("stratum").agg(F.count_if("good").alias("n")).withColumn("strata", F.count("*").over(Window.partitionBy()))
    allowed = strata.select(F.col("stratum").alias("_s"), allowed_rejections(F.col("n"), limit / len(RULES), F.lit(risk) / (F.col("strata") * len(RULES))).alias("allowed"))
    share = lambda c: F.coalesce(F.try_divide(c, f"{c}_all"), F.lit(0.0))
    proven = (counted.join(allowed, F.col("stratum").eqNullSafe(F.col("_s"))).where("good <= allowed and step > 0")
              .withColumn("told", F.round(share("bad") - share("good"), 9)).where(F.col("told") >= gain))
    best = lambda r: F.max(F.when(F.col("rule") == r, F.struct("told", "step")))["step"].alias(f"cutoff_{r}")
    return proven.groupBy("stratum").agg(*map(best, rules))


def apply_quality_rules(docs: DataFrame, labels: DataFrame, limit: float = 0.05, risk: float = 0.05, keep: list[str] | None = None,
                        doc_id: str = "doc_id", text: str = "text", stratum: str = "lang", quality: str = "quality") -> DataFrame:
    """Which documents to keep: ``keep`` (doc_id by default), the measures, base_failed, kept and failed_rules.

    A text fails the base rules if it has fewer than 50 words, or if over half of them lie in windows of three words
    found twice or more. Otherwise the rules of ``RULES`` decide, with the cutoffs that ``labels`` (doc_id and a
    ``quality`` of 1 for good, 0 for bad) prove for its stratum, on texts that pass the base rules; see ``proven_cutoffs``. A stratum with too few good
    labels has no cutoffs, so only the base rules apply there.

    Every row gives one row, repeated ones too. A null text is empty; null strata are one of their own; documents
    with a null or contradictory label teach nothing, nor do labels without a document. Columns in ``keep`` with the
    names of the results are replaced.
    """
    results = [*MEASURES, "base_failed", "kept", "failed_rules"]
    names = [c for c in ([doc_id] if keep is None else keep) if c not in results]
    kept = F.struct(*[F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(names)]).alias("passed")
    measures = docs.select(kept, F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{stratum}`").alias("stratum"), F.inline(F.array(text_measures(F.col(f"`{text}`")))))
    step = lambda part, whole: F.coalesce(F.floor(F.try_divide(F.col(part) * STEPS, F.col(whole))), F.lit(0)).cast("int")
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = cut_lineage(measures.withColumns({"base_failed": base, **{f"step_{r}": step(*parts) for r, parts in enumerate(RULES.values())}}))

    labelled = labels.groupBy(F.col(f"`{doc_id}`").alias("doc_id")).agg(F.min(f"`{quality}`").alias("low"), F.max(f"`{quality}`").alias("high"))
    labelled = labelled.where("low = high and low in (0, 1)").select("doc_id", (F.col("low") == 1).alias("good"))
    folder = work_path(docs.sparkSession, "cutoffs", unique=True)
    proven_cutoffs(measured.where("not base_failed"), labelled, limit, risk).withColumnRenamed("stratum", "_s").write.parquet(folder)
    cutoffs = docs.sparkSession.read.parquet(folder)

    judged = measured.join(cutoffs, F.col("stratum").eqNullSafe(F.col("_s")), "left")
    failed = F.array_compact(F.array(*[F.when(F.col(f"step_{r}") >= F.col(f"cutoff_{r}"), F.lit(name)) for r, name in enumerate(RULES)]))
    return (judged.withColumn("_failed", failed)
            .select(*[F.col(f"passed.c{k}").alias(c) for k, c in enumerate(names)], *MEASURES, "base_failed",
                    (~F.col("base_failed") & (F.size("_failed") == 0)).alias("kept"), F.array_join("_failed", ", ").alias("failed_rules")))
