"""What the vector operators share: which vectors take part, and each distinct one once."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, only finite components, and not all of them zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def distinct_vectors(rows: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """(vector, rep, copies) for each distinct usable vector: its smallest id and number of rows."""
    usable = rows.where(is_usable(F.col(f"`{embedding}`")))
    return usable.groupBy(F.col(f"`{embedding}`").alias("vector")).agg(F.min(F.col(f"`{vec_id}`")).alias("rep"), F.count("*").alias("copies"))


def integer_vectors(rows: DataFrame, embedding: str, keep: list[Column], multiple: int = 1, scale: int = 256) -> tuple[DataFrame, int]:
    """``keep`` and ``x``, each component times ``scale`` rounded down, for rows whose vector is whole; and the length of ``x``.

    A vector is whole if neither it nor a component is null, and all are finite. Shorter vectors end in zeros, up
    to the longest length and a ``multiple``. Products beyond 2^27 either way count as 2^27, so that sums of squares stay exact.
    """
    vector, most = F.col(f"`{embedding}`"), float(2**27)
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
    whole = rows.where(F.coalesce(F.forall(vector, finite), F.lit(False)))
    length = -(-(whole.agg(F.max(F.size(vector))).first()[0] or 0) // multiple) * multiple
    floors = F.transform(vector, lambda c: F.floor(F.greatest(F.lit(-most), F.least(F.lit(most), c.cast("double") * scale))).cast("int"))
    return whole.select(*keep, F.concat(floors, F.array_repeat(F.lit(0), F.lit(length) - F.size(vector))).alias("x")), length


def as_matrix(column) -> np.ndarray:
    """An Arrow column of equally long integer vectors as rows of 64-bit integers."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)
