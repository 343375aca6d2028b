"""Packing tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import os
import sys
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keelstream.llm.components import cut_lineage

#: Words whose ids a Python process remembers, and pieces that a task packs: both bound its memory.
REMEMBERED = 600_000
PACKED_AT_ONCE = 200_000
#: Characters of text that are encoded at once.
ENCODED_AT_ONCE = 16_000_000
#: Signs that may follow a word's letters without changing how those are encoded.
CLOSING = ".,;:!?)*#%&$-"


class Memory(dict):
    """A dictionary for about ``size`` entries: when half as many are new, those not used since the last time go."""

    def __init__(self, size: int):
        self.size, self.older = size, {}

    def missing(self, keys: set) -> set:
        """The ``keys`` that aren't known; those that are stay."""
        if len(self) > self.size // 2:
            self.older = dict(self)
            self.clear()
        new = keys - self.keys()
        known = new & self.older.keys()
        self.update(zip(known, map(self.older.__getitem__, known), strict=True))
        return new - known


class WordEncoder:
    """Ids of texts by a tokenizer that lowers case and never joins across white space, letters and other signs.

    The ids of a text are those of its words in turn. Columns of words are split, told apart and put together
    again by Arrow; only what is new among their letters and signs goes to the tokenizer, many at a time. The ids
    of what came lately are remembered as bytes.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        vocab = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocab.values()) + 1, bool)
        self.ends[[i for token, i in vocab.items() if token.endswith("</w>")]] = True
        # Letters that tokenizers take for a letter and a mark, which belongs to the signs after it.
        marked = (c for c in map(chr, range(0x80, sys.maxunicode)) if c.isalpha() and not normalize("NFC", c).lower().isalpha())
        self.marked = f"[{''.join(marked)}]"
        self.known = Memory(REMEMBERED)

    def _encode_each(self, words: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """Ids of words of letters alone, encoded as one text and told apart by the tokens that end a word."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        stops = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
        if len(stops) != len(words):
            return self._encode_each(words)
        raw = ids.tobytes()
        return [raw[a:b] for a, b in zip([0, *stops], stops, strict=False)]

    def _ids(self, strings: pa.Array) -> pa.Array:
        """Ids of each string by itself."""
        found = strings.dictionary_encode()
        listed = found.dictionary.to_pylist()
        new = self.known.missing(set(listed))
        letters = [w for w in new if w.isalpha()]
        for encode, words in ((self._encode_letters, letters), (self._encode_each, [*new.difference(letters)])):
            for start in range(0, len(words), 200):
                part = words[start : start + 200]
                self.known.update(zip(part, encode(part), strict=True))
        return pa.array([self.known[w] for w in listed], pa.large_binary()).take(found.indices)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text, without special ones."""
        split = pc.ascii_split_whitespace(pa.array([(t or "").encode("utf-8", "replace") for t in texts], pa.binary()).cast(pa.string()))
        words = split.flatten().dictionary_encode()
        lower = pc.ascii_lower(words.dictionary)
        letters, signs = pc.utf8_rtrim(lower, CLOSING), pc.struct_field(pc.extract_regex(lower, f"(?P<signs>[{CLOSING}]*)$"), "signs")
        apart = pc.and_(pc.utf8_is_alpha(letters), pc.invert(pc.match_substring_regex(lower, self.marked)))
        parts = pc.if_else(apart, letters, words.dictionary), pc.if_else(apart, signs, "")
        each = pc.binary_join_element_wise(*map(self._ids, parts), pa.scalar(b"", pa.large_binary()))
        ids = each.take(words.indices)
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(ids).to_numpy())])[split.offsets.to_numpy()].tolist()
        raw = b"".join([ids.buffers()[2] or b""])
        return [raw[a:b] for a, b in zip(ends, ends[1:], strict=False)]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this Python process: later tasks go on with the words that earlier ones learned."""
    return WordEncoder(path)


def best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int], list[int]]:
    """Each item's bin and offset there, and the room each bin has used.

    Larger items go first, each to the fullest bin that still has room for it, else to a new one.
    """
    bins, offsets, used = [0] * len(sizes), [0] * len(sizes), []
    open_bins: dict[int, list[int]] = {}
    rooms: list[int] = []
    for item in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        size = sizes[item]
        at = bisect_left(rooms, size)
        if at == len(rooms):
            target, room = len(used), capacity
            used.append(0)
        else:
            room = rooms[at]
            target = open_bins[room].pop()
            if not open_bins[room]:
                del open_bins[room], rooms[at]
        bins[item], offsets[item] = target, used[target]
        used[target] += size
        if left := room - size:
            if left not in open_bins:
                open_bins[left] = []
                insort(rooms, left)
            open_bins[left].append(target)
    return bins, offsets, used


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of all documents: (doc_id, piece, start, length, ids_crc32)."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = word_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for rows in batches:
            for _, part in rows.groupby(rows["text"].str.len().fillna(0).cumsum() // ENCODED_AT_ONCE):
                found = []
                for key, ids in zip(part["doc_id"], encoder.encode(part["text"].tolist()), strict=True):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        cut = ids[at : at + 4 * capacity]
                        found.append((key, piece, at // 4, len(cut) // 4, zlib.crc32(cut)))
                yield pd.DataFrame(found, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    schema = f"doc_id {docs.schema[doc_id].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text")).mapInPandas(encode, schema)


def packed_by_group(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` dealt at random to groups of about ``PACKED_AT_ONCE`` and packed there: also bin, offset, used.

    ``bin`` is the group's sequence that holds the piece at ``offset``, and ``used`` the number of ids in it. Texts
    of like length often lie together in the input; dealing gives every group a mix that fills its sequences.
    """
    groups = -(-pieces.count() // PACKED_AT_ONCE)

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        bins, offsets, used = best_fit(rows["length"].tolist(), capacity)
        bins = np.array(bins, np.int64)
        return rows.assign(bin=(int(rows["team"].iat[0]) << 33) + bins, offset=np.array(offsets, np.int64), used=np.array(used, np.int64)[bins]).drop(columns="team")

    team = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(max(groups, 1))).cast("int")
    schema = ", ".join([*[f"{c} {t}" for c, t in pieces.dtypes], "bin long, offset long, used long"])
    return pieces.withColumn("team", team).groupBy("team").applyInPandas(pack, schema)


def merge_bins(bins: DataFrame, capacity: int, full: float = 0.97, fan_in: int = 16) -> DataFrame:
    """Where underfull bins go: (bin, sequence_id, shift), from ``bins(bin, used)``.

    Bins are the items now. Those that are not nearly full meet the ones of ``fan_in`` groups of pieces,
    and best fit joins them. What is still at most half full goes on to the next round with the results of
    ``fan_in`` neighbouring groups, until one group is left. A group passes on one such bin at most, since two
    of them would have been joined, so no task gets more than its neighbours' leftovers.
    """

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("root")
        places, shift, used = best_fit(rows["used"].tolist(), capacity)
        roots = rows["root"].to_numpy()
        head = np.zeros(len(used), np.int64)
        head[np.array(places)[::-1]] = roots[::-1]
        return pd.DataFrame({"old": roots, "root": head[places], "moved": shift, "used": np.array(used, np.int64)[places], "team": rows["team"]})

    going = bins.where(F.col("used") < full * capacity).select(F.col("bin").alias("root"), "used", F.shiftright("bin", 33).alias("team"))
    moved = bins.select("bin", F.col("bin").alias("sequence_id"), F.lit(0).cast("long").alias("shift"))
    teams = (going.agg(F.max("team")).first()[0] or 0) + 1
    while True:
        going = going.withColumn("team", F.floor(F.col("team") / fan_in))
        joined = cut_lineage(going.groupBy("team").applyInPandas(join, "old long, root long, moved long, used long, team long"))
        moved = moved.join(joined.select(F.col("old").alias("sequence_id"), "root", "moved"), "sequence_id", "left").select(
            "bin", F.coalesce("root", "sequence_id").alias("sequence_id"), (F.col("shift") + F.coalesce("moved", F.lit(0))).alias("shift"))
        teams = -(-teams // fan_in)
        if teams <= 1:
            return moved
        going = joined.where((F.col("used") <= capacity // 2) & (F.col("old") == F.col("root"))).select("root", "used", "team")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 4096, end_id: int = 1, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every piece's place: (doc_id, piece, start, length, ids_crc32, sequence_id, offset).

    A document is its ids by the tokenizer file (``word_bpe_49k.json`` in $TOKENIZER_DIR unless given), then
    ``end_id``. Only one of more than ``capacity`` ids is cut. Sequences have no gaps. A null or empty text is
    the end id alone, repeated rows are packed each by itself, and an empty table gives an empty result.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = cut_lineage(packed_by_group(cut_lineage(tokenized_pieces(docs, tokenizer, capacity, end_id, doc_id, text)), capacity))
    places = merge_bins(pieces.select("bin", "used").distinct(), capacity)
    return pieces.join(places, "bin").select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", (F.col("offset") + F.col("shift")).alias("offset"))
