"""Near-duplicate vectors by counting collisions on random projections.

Two vectors that point the same way fall close together on any line. Each block
of vectors is sorted along many random lines; on each, a vector collides with
all vectors in a window around it. A pair that collides on enough lines is
checked by its cosine. Window and count are set so that a pair just at the
wanted cosine is missed with a probability below ``MISS``.

Collisions are counted for 64 candidates at a time: a window is a bit set, and
adding bit sets in binary gives every candidate's count.
"""

from __future__ import annotations

from math import comb, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remodel.llm import vectors
from remodel.llm.components import components
from remodel.session import cut_lineage

COSINE = 0.95
LINES = 31
MISS = 1e-5
STRIDE = 16
QUERIES = 256


def calibrate(cosine: float, lines: int = LINES, miss: float = MISS) -> tuple[float, int]:
    """Half the window's width, and the collisions that a pair at ``cosine`` reaches but for a ``miss`` share."""
    distance = sqrt(2 - 2 * cosine)
    half = 1.1 * distance
    hit = erf(half / distance / sqrt(2))
    below, count = 0.0, 0
    while True:
        below += comb(lines, count) * hit ** count * (1 - hit) ** (lines - count)
        if below > miss:
            return half, count
        count += 1


def _prefixes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values in order, and bit sets of the first 0, STRIDE, 2 * STRIDE, ... of them."""
    n = len(values)
    order = np.argsort(values)
    steps = -(-n // STRIDE)
    marks = np.zeros((steps + 1, -(-n // 64) * 64), bool)
    marks[np.arange(n) // STRIDE + 1, order] = True
    bits = np.packbits(marks, axis=1, bitorder="little").view(np.uint64)
    return values[order], np.bitwise_or.accumulate(bits, 0)


def _at_least(sets: list[np.ndarray], count: int) -> np.ndarray:
    """Bits that are set in at least ``count`` of the bit sets."""
    digits, level = [], sets
    while level:
        carried = []
        while len(level) > 1:
            a, b = level.pop(), level.pop()
            c = level.pop() if level else np.uint64(0)
            both = a ^ b
            level.insert(0, both ^ c)
            carried.append(a & b | both & c)
        digits.append(level[0])
        level = carried
    more, equal = np.zeros_like(digits[0]), ~np.zeros_like(digits[0])
    for k in reversed(range(max(len(digits), count.bit_length()))):
        digit = digits[k] if k < len(digits) else np.zeros_like(more)
        if count >> k & 1:
            equal &= digit
        else:
            more |= equal & digit
            equal &= ~digit
    return more | equal


def close_pairs(left: np.ndarray, right: np.ndarray, lines: np.ndarray, cosine: float):
    """Yield (rows of ``left``, rows of ``right``) of unit vectors with at least that cosine."""
    half, count = calibrate(cosine, lines.shape[1])
    here, there = left @ lines, right @ lines
    sorted_lines = [_prefixes(there[:, k]) for k in range(lines.shape[1])]
    for at in range(0, len(left), QUERIES):
        windows = []
        for k, (values, bits) in enumerate(sorted_lines):
            centre = here[at:at + QUERIES, k]
            low = np.searchsorted(values, centre - half) // STRIDE
            high = -(-np.searchsorted(values, centre + half, "right") // STRIDE)
            windows.append(bits[high] ^ bits[low])
        chosen = np.unpackbits(_at_least(windows, count).view(np.uint8), axis=1, bitorder="little")[:, :len(right)]
        part = left[at:at + QUERIES]
        if chosen.mean() > 0.02:
            i, j = np.nonzero((part @ right.T >= cosine) & (chosen == 1))
        else:
            i, j = np.nonzero(chosen)
            close = np.einsum("ij,ij->i", part[i], right[j]) >= cosine
            i, j = i[close], j[close]
        yield at + i, j


def _pair_links(width: int, cosine: float):
    lines = np.random.default_rng(5).normal(size=(width, LINES))

    def link(pair: pa.Table) -> pa.Table:
        """Links of each vector within a pair of blocks, and enough of them to connect all that are linked."""
        block, row = pair.column("block").to_numpy(), pair.column("row").to_numpy()
        unit = vectors.matrix(pair.column("unit"), width)
        one = block.min() == block.max()
        same = pair.column("low")[0].as_py() == pair.column("high")[0].as_py()
        if one and not same:
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64()),
                             "links": pa.array([], pa.int64())})
        left = np.arange(len(row)) if same else np.flatnonzero(block == block.min())
        right = left if same else np.flatnonzero(block != block.min())
        links, first = np.zeros(len(row), np.int64), np.arange(len(row))
        found = []
        for i, j in close_pairs(unit[left], unit[right], lines, cosine):
            i, j = left[i], right[j]
            i, j = i[i != j], j[i != j]
            links += np.bincount(i, minlength=len(row))
            if not same:
                links += np.bincount(j, minlength=len(row))
            # the links of one vector all lead to it, so one of them for each end is enough
            found.append(np.unique(np.stack([i, j]), axis=1) if len(i) < 50_000 else _spanning(i, j, first))
        i, j = np.concatenate(found, 1) if found else (np.zeros(0, np.int64),) * 2
        i, j = _spanning(i, j, first)
        some = np.flatnonzero(links)
        return pa.table({"a": np.concatenate([row[some], row[i]]),
                         "b": np.concatenate([np.full(len(some), -1), row[j]]),
                         "links": np.concatenate([links[some], np.zeros(len(i), np.int64)])})

    return link


def _spanning(i: np.ndarray, j: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Replace links by one from each node to the smallest node it is connected with."""
    root = nodes.copy()
    while True:
        least = root.copy()
        np.minimum.at(least, i, root[j])
        np.minimum.at(least, j, root[i])
        least = least[least]
        if (least == root).all():
            break
        root = least
    moved = np.flatnonzero(root != nodes)
    return np.stack([moved, root[moved]])


def near_duplicate_vectors(table: DataFrame, cosine: float = COSINE, vec_id: str = "vec_id",
                           vector: str = "embedding") -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Rows are linked when the cosine of their vectors, in double precision, is
    at least ``cosine``. ``component_id`` is the smallest id that links lead to, the row's own included.
    Null, empty and zero vectors and those with null or non-finite components
    have no links. Rows that repeat an id are vectors of their own.

    Blocks whose ranges on a first line lie farther apart than any link can be are not compared.
    """
    rows = cut_lineage(table.select(F.monotonically_increasing_id().alias("row"), F.col(vec_id).alias("vec_id"),
                                    F.col(vector).cast("array<double>").alias("v")))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    solid = rows.where(vectors.usable("v")).withColumn("norm", norm).where("norm > 0")
    width = solid.agg(F.max(F.size("v"))).first()[0] or 1
    line = np.random.default_rng(3).normal(size=width)
    line = F.lit((line / np.linalg.norm(line)).tolist())
    # a millionth of random width keeps equal vectors apart
    key = F.aggregate(F.zip_with("unit", F.slice(line, F.lit(1), F.size("unit")), lambda x, y: x * y),
                      F.lit(0.0), lambda a, x: a + x) + vectors.spread(F.col("row")) * 1e-6
    units = cut_lineage(solid.select("row", F.transform("v", lambda x: x / F.col("norm")).alias("unit"))
                        .withColumn("key", key))
    cut = vectors.cut_blocks(units)
    reach = sqrt(2 - 2 * cosine) + 2e-6
    blocks = len(cut.edges) - 1
    last = np.searchsorted(cut.edges[:-1], cut.edges[1:] + reach, "right") - 1
    last = np.minimum(last, blocks - 1)
    first = np.searchsorted(last, np.arange(blocks))
    partners = table.sparkSession.createDataFrame(
        [(k, int(first[k]), int(last[k])) for k in range(blocks)], "number int, first int, last int")
    other = F.explode(F.sequence("first", "last"))
    pairs = cut.rows.join(F.broadcast(partners), F.col("block") == F.col("number")).withColumn("other", other).select(
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "row", "unit")
    found = cut_lineage(pairs.groupBy("low", "high").applyInArrow(_pair_links(width, cosine), "a long, b long, links long"))
    counts = found.where("b < 0").groupBy("a").agg(F.sum("links").alias("n_links"))
    groups = components(found.where("b >= 0").select("a", "b"))
    joined = rows.select("row", "vec_id").join(counts, F.col("row") == F.col("a"), "left").join(
        groups, F.col("row") == F.col("node"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component")
    joined = cut_lineage(joined)
    least = joined.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("least"))
    component = F.when(F.col("component").isNull(), F.col("vec_id")).otherwise(F.col("least"))
    return joined.join(least, "component", "left").select("vec_id", "n_links", component.alias("component_id")) \
        .withColumn("kept", F.col("component_id").eqNullSafe(F.col("vec_id")))
