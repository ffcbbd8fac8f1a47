"""Near-duplicate texts by weighted MinHash over five-word shingles.

A text is a multiset of shingles. Each shingle sends out points at random
times, more of them the more often it occurs, and every register of the
signature keeps the earliest point that fell on it. Two texts agree in a
register with a probability equal to their weighted Jaccard similarity, the
overlap of their multisets. Texts that agree in all registers of a band are
compared, and linked when their exact overlap is high enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remodel.llm import textbuf
from remodel.llm.components import components
from remodel.session import bound_batches, cut_lineage

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 25, 5
REGISTERS = BANDS * ROWS
HASH_BITS = 44
BLOCK = 512
COLUMNS = 4096

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(s: textbuf.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``text << HASH_BITS | shingle`` numbers of a slice, ascending, and how often each occurs.

    A text of fewer than five words is one shingle of all its words.
    """
    starts, ends, before = textbuf.words(s)
    word = textbuf.span_hashes(textbuf.prefix_sums(s.data), starts, ends)
    count = np.diff(before)
    length = np.minimum(count, WORDS)
    first = textbuf.ranges(before[:-1], np.where(count, count - length + 1, 0))
    doc = np.searchsorted(before, first, "right") - 1
    key = np.zeros(len(first), np.uint64)
    for k in range(WORDS):
        inside = k < length[doc]
        part = word[np.minimum(first + k, len(word) - 1)] if len(word) else key
        key = np.where(inside, key * _STEP + part, key)
    key = textbuf.mix(key) >> np.uint64(64 - HASH_BITS)
    return np.unique(doc << HASH_BITS | key.astype(np.int64), return_counts=True)


def signatures(s: textbuf.Slice) -> np.ndarray:
    """The registers of each text; texts without words have only infinite ones.

    A shingle that occurs w times owns the weight levels 0 to w - 1. Levels
    are grouped in ranges that double in size, and each range is a Poisson
    process of its own: its points come at a rate equal to its size, each with a random
    register and level, and those at a level of w or more do not count. So a
    text shares every point with a text in which the shingle is more frequent.
    """
    item, weight = shingles(s)
    doc, key = item >> HASH_BITS, (item & (1 << HASH_BITS) - 1).astype(np.uint64)
    # range k > 0 holds the levels from 2 ** (k - 1) to 2 ** k - 1, range 0 the level 0
    ranges = np.ceil(np.log2(weight)).astype(np.int64) + 1
    at = np.repeat(np.arange(len(item)), ranges)
    number = textbuf.ranges(np.zeros(len(item), np.int64), ranges)
    doc, weight = doc[at], weight[at]
    low = np.where(number > 0, 1 << np.maximum(number - 1, 0), 0)
    size = np.maximum(low, 1)
    seed = textbuf.mix(key[at] * np.uint64(64) + number.astype(np.uint64))
    registers = np.full((len(s), REGISTERS), np.inf)
    flat, last = registers.reshape(-1), np.full(len(s), np.inf)
    time, step = np.zeros(len(doc)), 0
    while len(doc):
        step += 1
        bits = textbuf.mix(seed + np.uint64(step * int(_STEP) & 0xFFFFFFFFFFFFFFFF))
        chance = ((bits >> np.uint64(24)).astype(np.float64) + 0.5) / 2.0 ** 40
        time = time - np.log(chance) / size
        rest = (bits & np.uint64(0xFFFFFF)).astype(np.int64)
        register, level = rest % REGISTERS, low + (rest // REGISTERS) % size
        counts = level < weight
        np.minimum.at(flat, doc[counts] * REGISTERS + register[counts], time[counts])
        if step < 4 or step % 4 == 0:
            last = registers.max(1)
        going = time < last[doc]
        doc, weight, low, size, seed, time = (x[going] for x in (doc, weight, low, size, seed, time))
    return registers


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One key for each band of each text; equal only where all registers of the band are equal."""
    bits = registers.view(np.uint64).reshape(len(registers), BANDS, ROWS)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bits.shape[:2]).copy()
    for k in range(ROWS):
        key = textbuf.mix(key * _STEP + bits[:, :, k])
    return key.view(np.int64)


def _band_table(texts: DataFrame) -> DataFrame:
    """``copy`` and ``keys`` for each different text that has words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in textbuf.text_slices(batch.column(1)):
                registers = signatures(s)
                solid = np.flatnonzero(np.isfinite(registers[:, 0]))
                keys = band_keys(registers[solid])
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(solid) + 1, dtype=np.int32) * BANDS), pa.array(keys.reshape(-1)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(s.first + solid)), lists], ["copy", "keys"])

    return texts.select("copy", "text").mapInArrow(sign, "copy long, keys array<long>").dropDuplicates(["copy"])


@F.arrow_udf(T.DoubleType())
def overlap(left: pa.Array, right: pa.Array) -> pa.Array:
    """Weighted Jaccard similarity of two text columns' shingle multisets."""
    out = [np.zeros(0)]
    for s in textbuf.text_slices(left):
        other = next(textbuf.text_slices(right.slice(s.first, len(s)), 1 << 62))
        a, in_a = shingles(s)
        b, in_b = shingles(other)
        _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
        shared = np.bincount(a[i] >> HASH_BITS, np.minimum(in_a[i], in_b[j]), len(s))
        total = np.bincount(a >> HASH_BITS, in_a, len(s)) + np.bincount(b >> HASH_BITS, in_b, len(s))
        out.append(shared / np.maximum(total - shared, 1))
    return pa.array(np.concatenate(out))


def _star_links(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between each bucket's first member and its others, checked on the texts."""
    pairs = members.where("copy <> pivot").select("copy", "pivot").distinct()
    return (pairs.join(texts, "copy")
            .join(texts.select(F.col("copy").alias("pivot"), F.col("text").alias("other")), "pivot")
            .withColumn("similarity", overlap.asNondeterministic()("text", "other"))
            .where(F.col("similarity") >= SIMILARITY)
            .select(F.col("copy").alias("a"), F.col("pivot").alias("b")))


def _block_links(block: pa.Table) -> pa.Table:
    """Compare all texts of a block; each text is linked to the first text it is connected with."""
    copies = block.column("copy").to_numpy()
    s = next(textbuf.text_slices(block.column("text"), 1 << 62))
    item, count = shingles(s)
    # the n-th occurrence of a shingle is an element of its own, so shared elements are the multisets' overlap
    nth = textbuf.ranges(np.zeros(len(item), np.int64), count).astype(np.uint64)
    doc = np.repeat(item >> HASH_BITS, count)
    element = np.repeat(item & (1 << HASH_BITS) - 1, count).astype(np.uint64)
    _, column, owners = np.unique(textbuf.mix(element + nth * _STEP), return_inverse=True, return_counts=True)
    size, n = np.bincount(doc, minlength=len(s)), len(s)
    often = owners[column] > 1
    order = np.argsort(column[often], kind="stable")
    doc, column = doc[often][order], column[often][order]
    shared = np.zeros((n, n), np.float32)
    at = 0
    while at < len(column):
        end = int(np.searchsorted(column, column[at] + COLUMNS))
        part = np.zeros((n, COLUMNS), np.float32)
        part[doc[at:end], column[at:end] - column[at]] = 1
        shared += part @ part.T
        at = end
    linked = shared >= SIMILARITY * (size[:, None] + size[None] - shared) - 1e-3
    first = np.arange(n)
    while True:
        nearer = np.where(linked, first[None], n).min(1)
        nearer = np.minimum(first, nearer)
        if (nearer == first).all():
            break
        first = nearer
    at = np.flatnonzero(first != np.arange(n))
    return pa.table({"a": copies[at], "b": copies[first[at]]})


def _mixed_buckets(grouped: DataFrame) -> DataFrame:
    """Buckets whose members are in several groups: their size ``n``, largest group and its ``bulk_n`` members."""
    parts = grouped.groupBy("key", "component").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("copy").cast("decimal(38,0)")).alias("members"))
    largest = F.max(F.struct("n", "component"))
    buckets = parts.groupBy("key").agg(
        F.count("*").alias("groups"), F.sum("n").alias("n"), largest["component"].alias("bulk"),
        largest["n"].alias("bulk_n"), F.sum("members").alias("members")).where("groups > 1 and n > 2")
    # buckets with the same members are compared once
    return buckets.groupBy("members", "n").agg(F.min(F.struct("key", "bulk", "bulk_n")).alias("b")).select("b.*", "n")


def _leftover_links(members: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Links inside buckets whose members are still in different groups after the first comparison.

    A bucket of up to ``BLOCK`` texts is compared whole. A larger one is dealt
    over blocks of half that size, and blocks meet in pairs. Texts of its largest
    group are connected already, so blocks of them only meet the blocks of the
    other texts: every two texts of different groups are compared.
    """
    grouped = members.join(groups, members["copy"] == groups["node"], "left").select(
        "key", "copy", F.coalesce("component", "copy").alias("component"))
    half = BLOCK // 2
    rest, bulk = F.ceil((F.col("n") - F.col("bulk_n")) / half), F.ceil(F.col("bulk_n") / half)
    hashed, in_bulk = F.xxhash64("copy", "key"), F.col("component") == F.col("bulk")
    dealt = grouped.join(_mixed_buckets(grouped), "key").select(
        "key", "copy", "n", rest.alias("rest"), (rest + bulk).alias("blocks"),
        F.when(in_bulk, rest + F.pmod(hashed, bulk)).otherwise(F.pmod(hashed, rest)).alias("own"))
    partners = F.sequence(F.lit(0), F.when(F.col("own") < F.col("rest"), F.col("blocks")).otherwise(F.col("rest")) - 1)
    whole = F.col("n") <= BLOCK
    met = F.when(whole, F.array("own")).otherwise(F.array_remove(partners, F.col("own")))
    cells = dealt.select("key", "copy", "n", "own", F.explode(met).alias("other")).select(
        "key", "copy", F.when(whole, 0).otherwise(F.least("own", "other")).alias("low"),
        F.when(whole, 0).otherwise(F.greatest("own", "other")).alias("high"))
    return cells.join(texts, "copy").groupBy("key", "low", "high").applyInArrow(
        _block_links, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``copy``, ``class_id`` and ``kept`` for every row.

    Texts are in one class when a chain of near or exact copies connects them.
    ``class_id`` is the smallest document id of the class, null only where no
    row has one, and ``kept`` marks its row; ``copy`` identifies the text. Of
    several texts under that id, one is kept. Null texts and texts without words
    are classes of their own. Rows that agree in id and text are kept or left together.
    """
    bound_batches(docs.sparkSession)
    words = F.col(text).rlike("[^\\x20\\x09-\\x0D]")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.when(words, F.xxhash64(text)).alias("copy"),
                       F.col(text).alias("text"))
    bands = _band_table(rows.where("copy is not null")).select("copy", F.explode("keys").alias("key"))
    bands = cut_lineage(bands)
    shared = bands.groupBy("key").agg(F.min("copy").alias("pivot"), F.max("copy").alias("last")) \
        .where("pivot <> last").select("key", "pivot")
    members = cut_lineage(bands.join(shared, "key"))
    texts = cut_lineage(rows.select("copy", "text").join(members.select("copy").distinct(), "copy", "left_semi")
                        .dropDuplicates(["copy"]))
    links = cut_lineage(_star_links(members, texts))
    more = cut_lineage(_leftover_links(members, components(links), texts))
    groups = components(links.union(more))
    ids = cut_lineage(rows.select("doc_id", "copy").join(groups, F.col("copy") == F.col("node"), "left").select(
        "doc_id", "copy", F.coalesce("component", "copy").alias("component")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "copy")).alias("first")
    least = ids.where("component is not null").groupBy("component").agg(first)
    alone = F.col("component").isNull()
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("copy") == F.col("first.copy"))
    return ids.join(least, "component", "left").select(
        "doc_id", "copy", F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("class_id"),
        (alone | is_first).alias("kept"))
