"""Tokens of word lines.

A line splits at every separator and only the empty tokens at its end are
dropped, the way Java's ``String.split`` does: ``a,,b,,`` gives ``a, '', b``,
``,,`` gives nothing and an empty line gives one empty token.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The separator of each word topic.
TOPIC_SEPARATORS = {"words": " ", "words_csv": ","}


def split_keep_inner(col: Column, sep: str) -> Column:
    """Split at a literal separator, dropping trailing empty tokens only."""
    pattern = re.escape(sep)
    stripped = F.regexp_replace(col, f"(?:{pattern})+\\z", "")
    return (
        F.when(col == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def tokens(df: DataFrame, sep: str | None = None, line_col: str = "line", topic_col: str = "topic") -> DataFrame:
    """One row per token with ``pos`` (0-based) and ``word``; the line is dropped.

    With ``sep`` every line splits on it; otherwise the separator follows the
    row's topic (space for ``words``, comma for ``words_csv``).
    """
    line = F.col(line_col)
    if sep is not None:
        parts = split_keep_inner(line, sep)
    else:
        parts = F.when(F.col(topic_col) == "words_csv", split_keep_inner(line, ",")).otherwise(
            split_keep_inner(line, " "))
    rest = [c for c in df.columns if c != line_col]
    return df.select(*rest, F.posexplode(parts).alias("pos", "word"))


def word_tokens(messages_df: DataFrame) -> DataFrame:
    """Tokens of space-separated word lines: topic, slot, msg_offset, arrival, pos, word."""
    return tokens(messages_df, sep=" ")
