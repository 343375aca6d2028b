"""Personal data in texts: four fixed patterns, and a span classifier trained by weak supervision."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelstream.llm.components import cut_lineage

KINDS = ["email", "ip", "card", "phone", "secret"]
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What the labelers vote on: an unbroken value of six characters or more with a digit in it, groups of digits and
#: capitals one space apart, and any value right after an announcing word.
VALUE = re.compile(r"(?<![A-Za-z0-9_+/~-])(?=[A-Za-z_+/~-]*+[0-9])[A-Za-z0-9_+/~-]{6,}+")
GROUPS = re.compile(r"(?<![A-Za-z0-9_+/~-])[A-Z]*+[0-9][A-Z0-9]*+(?: [A-Z0-9]+)* [A-Z]*+[0-9][A-Z0-9]*+(?![A-Za-z0-9_+/~-])")
KEY_SHAPE = re.compile(r"(?=.*[0-9])(?:[0-9a-f]{16,}|[0-9A-F]{16,}|[A-Z0-9]{16,}|[A-Za-z0-9_+/-]{24,})|[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")
GROUPS_SHAPE = re.compile(r"[0-9]{3} [0-9]{2} [0-9]{4}|[A-Z]{2}[0-9]{2}(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?")
PLAIN_SHAPE = re.compile(r"[0-9]{1,4}[-/][0-9]{1,2}[-/][0-9]{1,4}|[0-9]{1,11}[a-z]{0,3}|[A-Za-z]+-?[0-9]{1,4}")
#: Words that announce a credential or an identity number, and beginnings of well-known access keys.
ANNOUNCING = r"(?i)(?:pass(?:word|wd|phrase|port)|pwd|token|secret|credential|api.?key|access.?key|ssn|iban|account)"
ANNOUNCED = re.compile(ANNOUNCING + r"[^A-Za-z0-9]{0,6}$")
#: The value ends at a quote, a blank or the next assignment, without the punctuation of its sentence.
AFTER = re.compile(ANNOUNCING + r"[\s\"'=:]{1,6}((?:[^\s\"'<>,;&]|[,;&](?![\w.-]*=))+(?<![.,;:!?)\]}]))")
#: What stands after such a word without being one: short or joined plain words, names of constants, variables and
#: attributes, calls, and placeholders.
HARMLESS = re.compile(
    r"[^\W\d_]{1,11}|[^\W\d_]+(?:[_-][^\W\d_]+)+|[A-Z][A-Z0-9_]*_[A-Z0-9_]+|[A-Za-z_]\w*(?:\.[A-Za-z_]\w*)+|[A-Za-z_][\w.]*[(\[].*|[$%]?[{(\[].*|\$[A-Za-z_]\w*|[*.x_-]+")
KNOWN_START = re.compile(r"AKIA|ASIA|gh[pousr]_|xox[abp]-|sk-|eyJ")
#: Words that announce a harmless number.
COUNTED = re.compile(r"(?i)(?:page|version|chapter|figure|section|year|room|model|article)\W{0,3}$")
ASSIGNED = re.compile(r"[=:]\s?[\"']?$")
LABELERS, FEATURES = 4, 8


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    double = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(double)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of every email, ip, card and phone, leftmost first and without overlaps in a kind."""
    found, after = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > after and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            after = domain.end()
            found.append((0, start, after))
        at = text.find("@", max(at + 1, after))
    found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.group().split("."))]
    for kind, pattern, low, high in ((2, CARD, 13, 19), (3, PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m.group())
            if low <= len(digits) <= high and (kind == 3 or luhn(digits)):
                found.append((kind, *m.span()))
    return found


def value_signals(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """(start, end, votes, features) of every value outside the spans already ``taken``.

    Votes are those of the labelers for shape, word lists, context and randomness: 0 against, 1 none, 2 for,
    as digits to base 3. Features are bits for the classifier.
    """
    found, done = [], 0
    proposed = {m.span() for p in (VALUE, GROUPS) for m in p.finditer(text)} | {m.span(1) for m in AFTER.finditer(text)}
    for start, end in sorted(proposed, key=lambda s: (s[0], -s[1])):
        if start < done or any(a < end and start < b for _, a, b in taken):
            continue
        done = end
        value, before = text[start:end], text[max(0, start - 24) : start]
        harmless = bool(HARMLESS.fullmatch(value))
        named, assigned = not harmless and bool(ANNOUNCED.search(before)), bool(ASSIGNED.search(before))
        turns = len(re.findall(r"[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])", value))
        grouped = " " in value
        shaped, started = bool((GROUPS_SHAPE if grouped else KEY_SHAPE).fullmatch(value)), bool(KNOWN_START.match(value))
        announced = named and (assigned or shaped)
        votes = (
            2 if shaped else 0 if grouped or harmless or PLAIN_SHAPE.fullmatch(value) else 1,
            2 if named or started else 0 if COUNTED.search(before) else 1,
            2 if announced else 1 if assigned or started else 0,
            2 if turns >= 3 and len(value) >= 12 else 0 if turns <= 1 else 1,
        )
        bits = (shaped, named, started, assigned, turns >= 3, len(value) >= 12, len(value) >= 18, announced)
        found.append((start, end, sum(v * 3**k for k, v in enumerate(votes)), sum(b << k for k, b in enumerate(bits))))
    return found


def labeler_posteriors(votes: np.ndarray, weight: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each row of ``votes`` (0, 1 or 2 per labeler) marks private data.

    Expectation-maximisation over how often each labeler gives each vote for private and for harmless values.
    It starts from the mean vote, and half a made-up vote of each sort keeps rare votes from being certain.
    """
    truth = np.clip(votes.mean(1) / 2, 0.05, 0.95)
    for _ in range(rounds):
        log = np.zeros((len(votes), 2))
        for side, share in enumerate((1 - truth, truth)):
            log[:, side] = np.log((share * weight).sum() + 1)
            for k in range(votes.shape[1]):
                counts = np.bincount(votes[:, k], share * weight, 3) + np.array([[1.0, 0.5, 0.2], [0.2, 0.5, 1.0]])[side]
                log[:, side] += np.log(counts / counts.sum())[votes[:, k]]
        truth = 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -50, 50)))
    return truth


def accepted_features(signals: DataFrame) -> list[int]:
    """Feature sets that the trained classifier takes for private data, from ``signals(votes, features)``.

    Votes and features are counted over the whole table. There are few different ones whatever its size, and
    they suffice to estimate the labelers' reliabilities and to fit a logistic regression to the results.
    """
    rows = signals.groupBy("votes", "features").count().orderBy("votes", "features").toPandas()
    votes = rows["votes"].to_numpy()[:, None] // 3 ** np.arange(LABELERS) % 3
    every = np.arange(1 << FEATURES)
    bits = lambda masks: (masks[:, None] >> np.arange(FEATURES) & 1).astype(float)
    weight = rows["count"].to_numpy(float)
    # A value without any feature is harmless: this anchors tables where all values are private.
    x = np.vstack([bits(rows["features"].to_numpy(np.int64)), np.zeros((1, FEATURES))])
    y = np.append(labeler_posteriors(votes, weight) if len(rows) else [], 0.0)
    w = np.append(weight, max(1.0, weight.sum()))
    w, x = w / w.sum(), np.hstack([x, np.ones((len(x), 1))])
    beta = np.zeros(FEATURES + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        slope = x.T @ (w * (y - p)) - 1e-3 * beta
        beta += np.linalg.solve((x * (w * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(beta)), slope)
    return every[np.hstack([bits(every), np.ones((len(every), 1))]) @ beta > 0].tolist()


def span_signals(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, base, extra): spans of the fixed patterns, and all values with their votes and features."""
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            base = [pattern_spans(t or "") for t in rows["text"]]
            extra = [value_signals(t or "", b) for t, b in zip(rows["text"], base, strict=True)]
            named = lambda names, found: [[dict(zip(names, s, strict=True)) for s in spans] for spans in found]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "base": named(("kind", "start", "end"), base), "extra": named(("start", "end", "votes", "features"), extra)})

    span = "start: long, end: long"
    return source.mapInPandas(scan, f"doc_id {dict(source.dtypes)['doc_id']}, base array<struct<kind: int, {span}>>, extra array<struct<{span}, votes: int, features: int>>")


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All spans of each document: (doc_id, base, spans), arrays of (kind, start, end) sorted by kind and start.

    ``base`` holds what the fixed patterns find, by code points with the end exclusive; kinds are places in KINDS.
    ``spans`` adds the values that the classifier takes for credentials or identity numbers. A null or empty
    text has none; repeated rows stay; an empty table gives an empty result.
    """
    found = cut_lineage(span_signals(docs, doc_id, text))
    accepted = accepted_features(found.select(F.explode("extra").alias("s")).select("s.votes", "s.features"))
    chosen = F.filter("extra", lambda s: s["features"].isin(accepted))
    added = F.transform(chosen, lambda s: F.struct(F.lit(KINDS.index("secret")).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select("doc_id", F.array_sort("base").alias("base"), F.array_sort(F.concat("base", added)).alias("spans"))


def redact(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with each span in its text replaced by its kind in brackets, as in ``[email]``.

    Overlapping spans become one, named for the first. Texts without a span, null ones included, stay as they are.
    """
    signals = cut_lineage(span_signals(docs, doc_id, text).select(F.explode("extra").alias("s")).select("s.votes", "s.features"))
    accepted = set(accepted_features(signals))

    def clean(value: str | None) -> str | None:
        base = pattern_spans(value or "")
        spans = base + [(KINDS.index("secret"), a, b) for a, b, _, f in value_signals(value or "", base) if f in accepted]
        if not spans:
            return value
        parts, done = [], 0
        for kind, start, end in sorted(spans, key=lambda s: (s[1], s[0])):
            if start >= done:
                parts += [value[done:start], f"[{KINDS[kind]}]"]
            done = max(done, end)
        return "".join([*parts, value[done:]])

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows.assign(**{text: [clean(t) for t in rows[text]]})

    return docs.mapInPandas(rewrite, docs.schema)
