"""Language identification with a bidirectional gated recurrent network over bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Bytes of a text that the network reads in one go; it starts afresh for the next ones.
STEPS = 64
#: Text pieces that pass through the network together, which bounds a task's memory.
BLOCK = 2048


def segments(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of the texts in rows of STEPS: bytes (STEPS, n), bytes filled per row, and the text each row is of."""
    raw = [t.lower().encode("utf-8", "replace") for t in texts]
    size = np.array([len(r) for r in raw])
    rows = -(-size // STEPS)
    joined = b"".join(r.ljust(k * STEPS, b"\0") for r, k in zip(raw, rows.tolist(), strict=True))
    owner = np.repeat(np.arange(len(raw)), rows)
    first = np.cumsum(rows) - rows
    filled = np.minimum(STEPS, size[owner] - (np.arange(len(owner)) - first[owner]) * STEPS)
    return np.ascontiguousarray(np.frombuffer(joined, np.uint8).reshape(-1, STEPS).T), filled, owner


class ByteGRU:
    """One recurrent layer in each direction, a softmax over languages at every byte.

    Each direction keeps ``hidden`` values h, and at each byte x a gate z decides how much of them to
    renew: h += z * (tanh(E[x] + U h) - h). Arrays run (values, texts), so every step is a small matrix
    product over all texts at once.
    """

    def __init__(self, languages: list[str], hidden: int = 8, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden
        self.params = {}
        for way in ("f", "b"):
            self.params[f"E{way}"] = rng.normal(0, 0.3, (2 * hidden, 256)).astype(np.float32)
            self.params[f"U{way}"] = rng.normal(0, 0.3, (2 * hidden, hidden)).astype(np.float32)
        self.params["W"] = rng.normal(0, 0.3, (len(languages), 2 * hidden)).astype(np.float32)
        self.params["c"] = np.zeros((len(languages), 1), np.float32)

    def _states(self, x: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """h after each byte (STEPS, hidden, n); ``keep`` collects what backpropagation needs."""
        e, u, n = self.params[f"E{way}"], self.params[f"U{way}"], self.hidden
        out = np.empty((len(x), n, x.shape[1]), np.float32)
        h = np.zeros((n, x.shape[1]), np.float32)
        for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
            a = u @ h
            a += np.take(e, x[t], axis=1)
            np.tanh(a, out=a)
            z, new = a[:n], a[n:]
            if keep is not None:
                keep.append((t, h, a.copy()))
            z *= 0.5
            z += 0.5
            step = np.subtract(new, h)
            step *= z
            h = np.add(h, step, out=out[t])
        return out

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Probability of each language at each byte: (STEPS, languages, n)."""
        n = self.hidden
        scores = self.params["W"][:, :n] @ self._states(x, "f")
        scores += self.params["W"][:, n:] @ self._states(x, "b")
        scores += self.params["c"]
        np.exp(scores, out=scores)
        scores /= scores.sum(1, keepdims=True)
        return scores

    def gradients(self, x: np.ndarray, filled: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross-entropy over all filled positions, by backpropagation through time."""
        n, kept = self.hidden, {"f": [], "b": []}
        states = {way: self._states(x, way, kept[way]) for way in kept}
        both = np.concatenate([states["f"], states["b"]], axis=1)
        scores = self.params["W"] @ both + self.params["c"]
        scores = np.exp(scores - scores.max(1, keepdims=True))
        delta = scores / scores.sum(1, keepdims=True)
        delta[:, label, np.arange(x.shape[1])] -= 1
        delta *= (np.arange(len(x))[:, None] < filled)[:, None, :] / filled.sum()
        out = {"W": np.einsum("tkn,thn->kh", delta, both), "c": delta.sum((0, 2))[:, None]}
        above = self.params["W"].T @ delta
        for way, part in (("f", above[:, :n]), ("b", above[:, n:])):
            u = self.params[f"U{way}"]
            de, du, dh = np.zeros((256, 2 * n), np.float32), np.zeros_like(u), np.zeros_like(part[0])
            for t, h, a in reversed(kept[way]):
                dh = dh + part[t]
                gate, new = 0.5 * a[:n] + 0.5, a[n:]
                da = np.concatenate([dh * (new - h) * 0.5 * (1 - a[:n] ** 2), dh * gate * (1 - new**2)])
                du += da @ h.T
                np.add.at(de, x[t], da.T)
                dh = dh * (1 - gate) + u.T @ da
            out[f"E{way}"], out[f"U{way}"] = de.T, du
        return out

    def fit(self, texts: list[str], labels: list[str], passes: int = 6, batch: int = 256, rate: float = 0.02) -> ByteGRU:
        """Train with Adam. Texts are cut as in prediction; the same input gives the same network."""
        x, filled, owner = segments(texts)
        label = np.array([self.languages.index(v) for v in labels])[owner]
        rng, step = np.random.default_rng(1), 0
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.params.items()}
        for done in range(passes):
            order = rng.permutation(len(owner))
            for start in range(0, len(order), batch):
                rows, step = order[start : start + batch], step + 1
                for k, g in self.gradients(x[:, rows], filled[rows], label[rows]).items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    size = rate / (1 + done) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                    self.params[k] -= (size * m / (np.sqrt(v) + 1e-8)).astype(np.float32)
        return self

    def classify(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and pooled probability of each text: the mean over all of its bytes."""
        total = np.zeros((len(texts), len(self.languages)))
        x, filled, owner = segments(texts)
        for start in range(0, len(owner), BLOCK):
            part = slice(start, start + BLOCK)
            p = self.probabilities(x[:, part])
            p *= (np.arange(STEPS)[:, None] < filled[part])[:, None, :]
            np.add.at(total, owner[part], p.sum(0).T)
        share = total / np.maximum(total.sum(1, keepdims=True), 1e-12)
        best = share.argmax(1)
        return [self.languages[k] for k in best], np.clip(share[np.arange(len(texts)), best], 0, 1)


def train_language_model(labelled: DataFrame, rows_per_language: int = 400, window: int = 512) -> ByteGRU | None:
    """Network for the languages of ``labelled(text, lang)``; None where no text has a language.

    Training takes a random window of ``window`` characters of at most ``rows_per_language`` different texts of each
    language, those with the smallest hashes, so the sample is bounded, the same on every run, and drawn
    from the whole table. Copies of a text count once. Prediction reads every text in full.
    """
    key = F.shiftrightunsigned(F.xxhash64("text", F.lit(1)), 1)
    usable = labelled.where("lang is not null and length(trim(text)) > 0")
    counts = usable.groupBy("lang").agg(F.approx_count_distinct(key)).collect()
    if not counts:
        return None
    # Different texts have evenly spread hashes: this share of them holds about four times the texts wanted, or all
    # texts of a language with fewer, so few go to the sort.
    share = F.create_map(*[F.lit(v) for lang, texts in counts for v in (lang, 4.0 * rows_per_language / max(1, texts))])
    usable = usable.where(key / F.lit(2.0**63) <= share[F.col("lang")])
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - window, F.lit(1))).cast("int") + 1
    cut = usable.select("lang", F.substring("text", start, F.lit(window)).alias("text"), key.alias("key"))
    cut = cut.groupBy("lang", "key").agg(F.min("text").alias("text"))
    first = Window.partitionBy("lang").orderBy("key")
    sample = cut.withColumn("n", F.row_number().over(first)).where(F.col("n") <= rows_per_language)
    rows = sorted(sample.select("lang", "key", "text").collect())
    if not rows:
        return None
    return ByteGRU(sorted({r.lang for r in rows})).fit([r.text for r in rows], [r.lang for r in rows])


def identify_language(docs: DataFrame, model: ByteGRU | None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns of every row (all by default), with ``lang_pred`` and ``score``.

    A null text, or one without any letter, gets ``und`` and score 0, as does every text where there is
    no model. Equal probabilities go to the language that sorts first. Columns of ``docs`` with the names of
    the results are replaced.
    """
    names = [c for c in (docs.columns if keep is None else keep) if c not in ("lang_pred", "score")]
    source = docs.select(*[F.col(f"`{c}`") for c in names], F.col(f"`{text}`").alias("_text"))
    fields = source.schema.fields[:-1]

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in (batch.iloc[k : k + 1000] for batch in batches for k in range(0, len(batch), 1000)):
            known = np.array([bool(model) and isinstance(t, str) and any(map(str.isalpha, t)) for t in rows["_text"]], bool)
            lang, score = np.full(len(rows), UNDETERMINED, object), np.zeros(len(rows))
            if known.any():
                lang[known], score[known] = model.classify(rows["_text"][known].tolist())
            yield rows.drop(columns="_text").assign(lang_pred=lang, score=score)

    result = type(source.schema)(list(fields)).add("lang_pred", "string").add("score", "double")
    return source.mapInPandas(label, result)
