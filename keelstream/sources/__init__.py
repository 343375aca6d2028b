"""Sources: topic tables, landed files and the parsers that type their rows."""

from keelstream.sources.tables import read_table, messages, sensor_messages, json_messages, word_messages, file_lines
from keelstream.sources.readings import (
    Parsed,
    parse_reading_lines,
    parse_readings,
    parse_json_readings,
    read_reading_files,
    readings_from_feed,
)
from keelstream.sources.words import tokens, word_tokens, split_keep_inner

__all__ = [
    "read_table",
    "messages",
    "sensor_messages",
    "json_messages",
    "word_messages",
    "file_lines",
    "Parsed",
    "parse_reading_lines",
    "parse_readings",
    "parse_json_readings",
    "read_reading_files",
    "readings_from_feed",
    "tokens",
    "word_tokens",
    "split_keep_inner",
]
