"""Jobs over the word-line topics (``word_feed``).

Tokens follow the token order ``(arrival, slot, msg_offset, pos)``.  Counts
per word are grouped aggregates, combined map-side, so ``hello`` (a tenth of
all words) costs no more than a rare word; per-token running results use the
bucketed scan over arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelstream.operators import aggregates, alerts, rolling, routing, windows
from keelstream.plans.inputs import TOKEN_ORDER, arrival_bucket, micros_bucket, word_topic_tokens
from keelstream.sources.tables import word_messages
from keelstream.sources.words import tokens

MESSAGE = ["topic", "slot", "msg_offset"]


def _bucket(spark: SparkSession, base_dir: str):
    return arrival_bucket(spark, base_dir, "word_feed")


def line_lengths_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length in code points of every word line, both topics."""
    return routing.line_lengths(word_messages(spark, base_dir).select(*MESSAGE, "line"))


def flat_map_tokens_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per token of both topics, split on each topic's separator."""
    t = tokens(word_messages(spark, base_dir).select(*MESSAGE, "line"))
    return t.select(*MESSAGE, F.col("pos").cast("int").alias("pos"), "word")


def filter_contains_job(spark: SparkSession, base_dir: str, text: str = "hello") -> DataFrame:
    """Word lines containing ``text``, case-sensitive."""
    return routing.contains_text(word_messages(spark, base_dir).select(*MESSAGE, "line"), text)


def batch_word_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final count per space-separated word."""
    return aggregates.count_per_key(word_topic_tokens(spark, base_dir), ["word"], "count")


def running_word_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every token with the running count of its word."""
    t = word_topic_tokens(spark, base_dir)
    out = rolling.occurrence_number(t, ["word"], TOKEN_ORDER, _bucket(spark, base_dir), "count")
    return out.select("slot", "msg_offset", "pos", "word", "count")


def keyed_counter_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every token with its occurrence number ``n``."""
    t = word_topic_tokens(spark, base_dir)
    out = rolling.occurrence_number(t, ["word"], TOKEN_ORDER, _bucket(spark, base_dir), "n")
    return out.select("slot", "msg_offset", "pos", "word", "n")


def first_seen_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each word once, with the position of its first occurrence."""
    return aggregates.first_per_key(word_topic_tokens(spark, base_dir), ["word"], TOKEN_ORDER,
                                    ["slot", "msg_offset", "pos"])


def delayed_timer_job(spark: SparkSession, base_dir: str, delay: int = 5) -> DataFrame:
    """Each line passed through, plus one timer per distinct (line, arrival + ``delay`` s)."""
    return alerts.delayed_timers(word_messages(spark, base_dir, topic="words"), "line", "arrival", delay)


def tumble_arrival_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens per word per 5 s processing-time window."""
    return windows.arrival_window_counts(word_topic_tokens(spark, base_dir), ["word"], 5)


def slide_arrival_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens per word per 5 s processing-time window every 2 s."""
    return windows.arrival_window_counts(word_topic_tokens(spark, base_dir), ["word"], 5, 2)


def session_arrival_job(spark: SparkSession, base_dir: str, gap: int = 5) -> DataFrame:
    """Tokens per word per burst, a burst ending after ``gap`` s without the word."""
    t = word_topic_tokens(spark, base_dir)
    bucket = micros_bucket(spark, base_dir, "word_feed", "_t")
    return windows.sessions(t, ["word"], F.unix_micros("arrival"), gap, bucket, tiebreak=["slot", "msg_offset", "pos"])


def _numbered(spark: SparkSession, base_dir: str) -> DataFrame:
    t = word_topic_tokens(spark, base_dir)
    return rolling.occurrence_number(t, ["word"], TOKEN_ORDER, _bucket(spark, base_dir), "n")


def count_tumble_job(spark: SparkSession, base_dir: str, size: int = 5) -> DataFrame:
    """Each full run of ``size`` occurrences of a word, counted."""
    return windows.count_windows(_numbered(spark, base_dir), ["word"], size).select("word", "window_no", "count")


def count_slide_job(spark: SparkSession, base_dir: str, size: int = 5, slide: int = 2) -> DataFrame:
    """On every ``slide``-th occurrence of a word, the count of its last up to ``size``."""
    return windows.count_windows(_numbered(spark, base_dir), ["word"], size, slide).select("word", "k", "count")
