"""User-defined functions registered for SQL and the DataFrame API.

- Scalar: a SQL function (``CREATE TEMPORARY FUNCTION ... RETURN``) is
  inlined by the optimizer and runs in generated code; nothing leaves the JVM.
- Table function: a SQL function that returns a table, inlined as well, for
  SQL ``LATERAL`` and ``DataFrame.lateralJoin``.
- Aggregate: a mergeable accumulator of built-in aggregates (combined
  map-side) and a finish step, so a group is never gathered whole.
  For SQL, the finish step is registered as an aggregate over partial sums.
- Table aggregate: a partial result per task, merged in levels, all in pandas
  over bounded inputs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from keelstream.sources.words import split_keep_inner


def register_id_length(spark: SparkSession, name: str = "id_length") -> Callable[[Column], Column]:
    """Register ``name(s)`` = number of code points of ``s``, for SQL and the DataFrame API."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT RETURN char_length(s)")
    return lambda col: F.call_function(name, col)


#: The '_'-separated parts of ``s`` with place and length, without empty parts at the end.
SPLIT_PARTS = r"""
CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS TABLE (pos INT, word STRING, len INT)
RETURN SELECT pos, col, char_length(col) FROM posexplode(
  CASE WHEN s = '' THEN array('')
       WHEN regexp_replace(s, r'_+\z', '') <> '' THEN split(regexp_replace(s, r'_+\z', ''), '_') END)
"""


def register_split_parts(spark: SparkSession, name: str = "split_parts") -> Callable[[Column], DataFrame]:
    """Register the part splitter as a SQL table function; returns it for ``lateralJoin``."""
    spark.sql(SPLIT_PARTS.format(name=name))
    return lambda col: spark.tvf.posexplode(split_keep_inner(col, "_")).select(
        "pos", F.col("col").alias("word"), F.char_length("col").alias("len"))


@dataclass(frozen=True)
class UserAggregate:
    """An aggregate given as accumulators and a finish step.

    ``accumulators`` are built-in aggregate expressions of the input (they
    merge across tasks); ``finish`` turns their values into the result, as an
    expression or a pandas UDF.
    """

    accumulators: Callable[[Column], list[Column]]
    finish: Callable[..., Column]

    def apply(self, df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
        accs = self.accumulators(F.col(value))
        names = [f"_acc{i}" for i in range(len(accs))]
        partial = df.groupBy(*keys).agg(*[a.alias(n) for a, n in zip(accs, names)])
        return partial.select(*keys, self.finish(*[F.col(n) for n in names]).alias(name))


# Mean from a sum and a count.
MEAN = UserAggregate(lambda v: [F.sum(v), F.count(v)], F.try_divide)


def register_mean(spark: SparkSession, name: str = "mean_of") -> None:
    """Register the SQL aggregate ``name(total, n)``: the mean from partial sums and counts.

    Spark gathers what a user aggregate gets per group, so a query first adds up its rows, by key and a few salts.
    """

    @pandas_udf(DoubleType())
    def mean_of(total: pd.Series, n: pd.Series) -> float:
        return float(total.sum() / n.sum())

    spark.udf.register(name, mean_of)


def _top_rows(pdf: pd.DataFrame, keys: list[str], value: str, n: int) -> pd.DataFrame:
    ranked = pdf.sort_values(value, ascending=False, kind="mergesort")
    return ranked.groupby(keys, sort=False, dropna=False).head(n)


def top_n_table_aggregate(df: DataFrame, keys: list[str], value: str = "temp", n: int = 2, fan_in: int = 1000) -> DataFrame:
    """The ``n`` highest values per key with ranks, as a table aggregate merged in levels.

    Each task keeps its top ``n`` per key. Those of ``fan_in`` tasks are merged per key, then the results, so no
    call gets more than ``n * fan_in`` rows for up to ``fan_in`` squared tasks, however frequent a key is.
    """
    key_types = dict(df.dtypes)
    cols = [*keys, value]
    schema = ", ".join(f"{c} {key_types[c]}" for c in cols)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        top = None
        for pdf in batches:
            top = _top_rows(pdf if top is None else pd.concat([top, pdf]), keys, value, n)
        if top is not None:
            yield top.assign(_task=TaskContext.get().partitionId() // fan_in)

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        return _top_rows(pdf, keys, value, n)[cols]

    def final(pdf: pd.DataFrame) -> pd.DataFrame:
        top = _top_rows(pdf, keys, value, n).copy()
        top["rank"] = range(1, len(top) + 1)
        return top

    tops = df.select(*cols).mapInPandas(partial, f"{schema}, _task int")
    return tops.groupBy(*keys, "_task").applyInPandas(merge, schema).groupBy(*keys).applyInPandas(final, schema + ", rank int")


def with_task_index(df: DataFrame, columns: list[str], setup: Callable[[int], object] | None = None,
                    teardown: Callable[[object], None] | None = None) -> DataFrame:
    """``task`` (the partition index of the task) beside ``columns``, with per-task setup and teardown.

    ``setup(task)`` runs once before the task's first row and its result goes
    to ``teardown``, which runs once after the last row, even on failure.
    """
    key_types = dict(df.dtypes)
    schema = ", ".join(["task int", *[f"{c} {key_types[c]}" for c in columns]])

    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get().partitionId()
        resource = setup(task) if setup else None
        try:
            for pdf in batches:
                out = pdf[columns].copy()
                out.insert(0, "task", task)
                yield out
        finally:
            if teardown:
                teardown(resource)

    return df.select(*columns).mapInPandas(step, schema)
