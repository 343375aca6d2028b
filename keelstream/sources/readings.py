"""Typed sensor readings from lines, JSON messages and landed CSV files.

Every parser returns the input rows with ``id string, ts bigint, temp double``
and an ``error`` column that is null exactly when the row is valid.  The
validity rules are plain column expressions, so they run inside whole-stage
codegen and push nothing through Python.

``on_error`` chooses what happens to bad input:

- ``"fail"`` (the default): the first bad row stops the job with its identity.
- ``"quarantine"``: bad rows go to a separate DataFrame, with their identity,
  raw text and the reason, and every input row is in exactly one of the two.
- ``"tag"``: all rows stay together, with the raw text and ``error``, for jobs
  that write both kinds from one parse.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters stripped from both ends of a line: space, tab, line feed, vertical tab, form feed, carriage return.
EDGE_CHARS = " \t\n\x0b\f\r"
# A whole number with an optional sign.  \z anchors at the very end (Java's $ also matches before a line break).
# A decimal number with an optional sign: 30, 30.5, 30. or .5; no exponent.
DECIMAL = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)"
JSON_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A whole valid line in one pattern, so each line is matched once: a non-empty id, a whole-number ts and a
# decimal temp, then optionally more fields.  Comma-separated, or space-separated when the line has no comma.
COMMA_LINE = rf"(?s)^[^,]+,[+-]?[0-9]+,{DECIMAL}(?:,.*)?\z"
SENSOR_LINE = rf"(?s)^(?:[^,]+,[+-]?[0-9]+,{DECIMAL}(?:,.*)?|[^ ,]+ [+-]?[0-9]+ {DECIMAL}(?: [^,]*)?)\z"
BYTE_ORDER_MARK = "\ufeff"

READING_COLUMNS = ["id", "ts", "temp"]


class Parsed(NamedTuple):
    """Valid readings and, in quarantine mode, the rows set aside."""

    readings: DataFrame
    quarantine: DataFrame | None


def strip_space(col: Column) -> Column:
    return F.btrim(col, F.lit(EDGE_CHARS))


def _typed_fields(s: Column, sep: Column | str, pattern: str) -> tuple[Column, Column, Column, Column]:
    """(id, ts, temp, error) from a stripped line.

    Only ``error`` matches ``pattern``, the whole-line shape; the typed values
    are plain casts, right for every row whose error is null.  So a line is
    matched once however many columns a query keeps.
    """
    fields = F.split(s, sep if isinstance(sep, Column) else F.lit(sep), 4)
    id_s, ts_s, temp_s = F.get(fields, 0), F.get(fields, 1), F.get(fields, 2)
    ts = ts_s.try_cast("bigint")
    temp_d = temp_s.try_cast("double")
    temp = F.when(F.abs(temp_d) < F.lit(float("inf")), temp_d)
    error = (
        F.when(~s.rlike(pattern), F.lit("not id, whole-number ts and decimal temp"))
        .when(ts.isNull(), F.lit("ts out of range"))
        .when(temp.isNull(), F.lit("temp is not finite"))
    )
    return id_s, ts, temp, error


def _finish(tagged: DataFrame, identity: list[str], raw_col: str, on_error: str, drop_raw: bool) -> Parsed:
    if on_error not in ("fail", "quarantine", "tag"):
        raise ValueError("on_error must be 'fail', 'quarantine' or 'tag'")
    if on_error == "tag":
        return Parsed(tagged, None)
    extra = [raw_col] if drop_raw else []
    if on_error == "fail":
        reason = F.concat(
            F.lit("bad input at "),
            F.concat_ws(":", *[F.col(c).cast("string") for c in identity]),
            F.lit(": "),
            F.col("error"),
        )
        checked = tagged.where(F.when(F.col("error").isNull(), F.lit(True)).otherwise(F.raise_error(reason)))
        return Parsed(checked.drop("error", *extra), None)
    valid = tagged.where(F.col("error").isNull()).drop("error", *extra)
    bad = tagged.where(F.col("error").isNotNull()).select(*identity, raw_col, "error")
    return Parsed(valid, bad)


def parse_reading_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``id, ts, temp, error`` to rows holding ``id,ts,temp`` text lines.

    The line is stripped of surrounding white space and split on commas, or on
    single spaces when it has no comma.  Fields past the third are ignored; the
    id is kept exactly as written.  One pattern match per line decides validity.
    """
    line = F.col(line_col)
    s = strip_space(line)
    sep = F.when(s.contains(","), F.lit(",")).otherwise(F.lit(" "))
    id_s, ts, temp, error = _typed_fields(s, sep, SENSOR_LINE)
    error = F.when(line.isNull(), F.lit("null line")).otherwise(error)
    return df.withColumns({"id": id_s, "ts": ts, "temp": temp, "error": error})


def parse_readings(
    df: DataFrame,
    on_error: str = "fail",
    line_col: str = "line",
    identity: tuple[str, ...] = ("slot", "msg_offset"),
    keep_line: bool = False,
) -> Parsed:
    """Typed readings from sensor lines; bad lines fail the job or are quarantined."""
    return _finish(parse_reading_lines(df, line_col), list(identity), line_col, on_error, drop_raw=not keep_line)


def readings_from_feed(topic_df: DataFrame, keep_line: bool = False) -> DataFrame:
    """The valid readings of a sensor line topic, each message once, bad lines set aside.

    Lines are parsed where they are read and only valid, typed rows are
    deduplicated: parsing is deterministic, so a message's copies still give
    equal rows, and the shuffle carries typed columns instead of raw text.
    """
    cols = ["slot", "msg_offset", "arrival", "line"]
    valid = parse_readings(topic_df.select(*cols), on_error="quarantine", keep_line=keep_line).readings
    return valid.distinct()


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def parse_json_readings(df: DataFrame, on_error: str = "quarantine", payload_col: str = "payload",
                        identity: tuple[str, ...] = ("slot", "msg_offset")) -> Parsed:
    """Typed readings from JSON objects with fields ``id``, ``ts`` and ``temp``.

    Field names match exactly; order, other fields and white space between
    tokens do not matter.  ``ts`` and ``temp`` may be JSON numbers or strings,
    and white space around a string value is ignored.  A payload that is not
    one complete JSON object, or whose fields are missing, null or malformed,
    is bad.
    """
    # The parser ignores what follows a value.  In brackets, a second object or trailing text breaks the array or
    # adds to it.  One parse per payload: the fields as a struct of JSON values.  ``inline`` makes them columns of a
    # generator, which later expressions read without parsing the payload again.
    payload = strip_space(F.col(payload_col))
    listed = F.try_parse_json(F.when(payload.endswith("}"), F.concat(F.lit("["), payload, F.lit("]"))))
    kind = "struct<id variant, ts variant, temp variant>"
    alone = F.size(F.try_variant_get(listed, "$", "array<variant>")) == 1
    df = df.select("*", F.inline(F.array(F.struct(F.when(alone, F.try_variant_get(listed, "$[0]", kind)).alias("_json")))))
    is_object = F.col("_json").isNotNull()

    def text(name: str) -> Column:
        return strip_space(F.try_variant_get(F.col(f"_json.{name}"), "$", "string"))

    def number(name: str) -> Column:
        """A number's text, quoted or not, so that both follow one rule."""
        usual = ~_json_type(F.col(f"_json.{name}")).isin("BOOLEAN", "VOID") & text(name).rlike(JSON_NUMBER)
        return F.when(usual, text(name))

    id_s = F.when(_json_type(F.col("_json.id")) == "STRING", F.try_variant_get(F.col("_json.id"), "$", "string"))
    exact = number("ts").try_cast("decimal(38,9)")
    ts = F.when(exact == F.floor(exact), exact.try_cast("bigint"))
    temp_any = number("temp").try_cast("double")
    temp = F.when(F.abs(temp_any) < F.lit(float("inf")), temp_any)
    error = (
        F.when(F.col(payload_col).isNull(), F.lit("null payload"))
        .when(~is_object, F.lit("not one JSON object"))
        .when(id_s.isNull() | (id_s == ""), F.lit("id missing or not a non-empty string"))
        .when(ts.isNull(), F.lit("ts missing or not a whole number"))
        .when(temp.isNull(), F.lit("temp missing or not a finite number"))
    )
    tagged = df.withColumns({"id": id_s, "ts": ts, "temp": temp, "error": error}).drop("_json")
    return _finish(tagged, list(identity), payload_col, on_error, drop_raw=True)


def parse_file_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``id, ts, temp, error`` to CSV file lines, without the blank ones.

    A leading byte-order mark, a trailing carriage return and surrounding white
    space are removed; lines left empty are skipped.  The rest splits on commas.
    """
    line = F.col(line_col)
    no_mark = F.when(line.startswith(BYTE_ORDER_MARK), F.substring(line, 2, 1 << 30)).otherwise(line)
    s = strip_space(no_mark)
    id_s, ts, temp, error = _typed_fields(s, ",", COMMA_LINE)
    return df.where(s != "").withColumns({"id": id_s, "ts": ts, "temp": temp, "error": error})


def read_reading_files(df: DataFrame, on_error: str = "quarantine", line_col: str = "line") -> Parsed:
    """Typed readings from landed headerless CSV lines (file, line_no, line)."""
    return _finish(parse_file_lines(df, line_col), ["file", "line_no"], line_col, on_error, drop_raw=True)
