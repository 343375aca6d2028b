"""Stateless row transforms: filters, labels, branches, unions and lateral splits.

None of these shuffles.  A branch is a label column plus one filter per
label, so one scan feeds every branch and each output is a projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelstream.sources.words import split_keep_inner


def line_lengths(df: DataFrame, line_col: str = "line", out: str = "length") -> DataFrame:
    """Replace the line with its length in code points (null stays null)."""
    rest = [c for c in df.columns if c != line_col]
    return df.select(*rest, F.char_length(F.col(line_col)).cast("int").alias(out))


def contains_text(df: DataFrame, text: str, line_col: str = "line") -> DataFrame:
    """Rows whose line contains ``text``, case-sensitive."""
    return df.where(F.col(line_col).contains(text))


def above(df: DataFrame, threshold: float = 30.0, value: str = "temp") -> DataFrame:
    """Rows with ``value`` strictly above ``threshold``."""
    return df.where(F.col(value) > F.lit(threshold))


def label_high_low(df: DataFrame, threshold: float = 30.0, value: str = "temp", out: str = "label") -> DataFrame:
    """``out`` = 'high' above ``threshold``, else 'low' (the threshold itself is low)."""
    return df.withColumn(out, F.when(F.col(value) > F.lit(threshold), F.lit("high")).otherwise(F.lit("low")))


def select_branch(labelled: DataFrame, label: str, col: str = "label") -> DataFrame:
    """The rows of one branch."""
    return labelled.where(F.col(col) == label)


def side_output_split(df: DataFrame, threshold: float = 30.0, value: str = "temp",
                      identity: tuple[str, ...] = ("slot", "msg_offset")) -> DataFrame:
    """Hot rows keep their raw line on branch 'main'; others keep (id, temp) on branch 'side'."""
    hot = F.col(value) > F.lit(threshold)
    return df.select(
        *identity,
        F.when(hot, F.lit("main")).otherwise(F.lit("side")).alias("branch"),
        F.when(hot, F.col("line")).alias("line"),
        F.when(~hot, F.col("id")).alias("id"),
        F.when(~hot, F.col(value)).alias(value),
    )


def connect_map(high: DataFrame, low: DataFrame, identity: tuple[str, ...] = ("slot", "msg_offset")) -> DataFrame:
    """Two differently shaped streams in one: (id, temp) from ``high``, whole rows from ``low``."""
    a = high.select(*identity, "id", "temp", F.lit("high").alias("stream"))
    b = low.select(*identity, "id", "ts", "temp", F.lit("low").alias("stream"))
    return a.unionByName(b, allowMissingColumns=True).select(*identity, "id", "ts", "temp", "stream")


def union_all(*frames: DataFrame) -> DataFrame:
    """All rows of every input, duplicates kept, columns matched by name."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def lateral_parts(df: DataFrame, col: str = "id", sep: str = "_") -> DataFrame:
    """One row per ``sep``-separated part of ``col``, with ``pos``, ``word`` and ``len``.

    Trailing empty parts are dropped; a row with no part gives no row.
    """
    exploded = df.select("*", F.posexplode(split_keep_inner(F.col(col), sep)).alias("pos", "word"))
    return exploded.withColumns({"pos": F.col("pos").cast("int"), "len": F.char_length("word").cast("int")})
