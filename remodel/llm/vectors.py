"""Vector tables cut into blocks of bounded size along one sorted value."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 4096


def usable(vector: str) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.coalesce(F.forall(vector, finite) & (F.size(vector) > 0), F.lit(False))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list column as an array of doubles; shorter vectors end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    size = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(size), width))
    row = np.repeat(np.arange(len(size)), size)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)] = column.flatten().to_numpy(
        zero_copy_only=False)
    return out


@dataclass
class Blocks:
    """Rows with a ``block`` number that ascends with ``key``; ``edges`` are the blocks' limits."""

    rows: DataFrame
    edges: np.ndarray


def cut_blocks(rows: DataFrame, size: int = BLOCK_ROWS) -> Blocks:
    """Number rows by ranges of the double column ``key`` that hold about ``size`` rows each.

    The edges, one number for each block, are the only thing brought together.
    Keys must be nearly distinct: add a small random part where many are equal.
    """
    count = rows.count()
    parts = max(1, -(-count // size))
    shares = [k / parts for k in range(1, parts)]
    inner = rows.agg(F.percentile_approx("key", shares, max(10_000, 20 * parts))).first()[0] if shares else []
    edges = np.array([-np.inf, *sorted(set(inner or [])), np.inf])
    if len(edges) == 2:
        return Blocks(rows.withColumn("block", F.lit(0)), edges)
    cut = Bucketizer(splits=edges.tolist(), inputCol="key", outputCol="block").transform(rows)
    return Blocks(cut.withColumn("block", F.col("block").cast("int")), edges)


def spread(row: Column) -> Column:
    """A number in [0, 1) that depends on a row's number only."""
    return F.pmod(F.xxhash64(row), F.lit(1 << 30)) / float(1 << 30)
