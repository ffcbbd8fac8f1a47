"""Finding passages of benchmark items in documents.

Every window of an item (ten consecutive words) that stands in a document is
found. A window can only occur where its rarest shingle (three words) occurs,
so that shingle is the one prefix that the join needs. Where it matches, its
place in the window tells where the window would begin, and the document's
bounds whether it fits. What is left is compared as a whole, first by hash and
then byte by byte.

The items are a table that does not grow with the documents. They are indexed
in blocks of bounded size; tasks map each block's file into memory, one after
the other, and documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remodel.llm import textbuf
from remodel.llm.shared import share_file
from remodel.session import bound_batches, cut_lineage

WINDOW = 10
SHINGLE = 3
BLOCK_BYTES = 1 << 23  # item text in one index file
PAIRS = 1 << 18  # candidates compared at once

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[97:123] = _WORD[128:] = True

OVERLAP = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("items", T.ArrayType(T.LongType())),
    T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField("begin", T.LongType()), T.StructField("end", T.LongType())])))])


class Words:
    """The words of a slice of texts, in lower case and with one blank after each."""

    def __init__(self, s: textbuf.Slice):
        data = _LOWER[s.data]
        solid = _WORD[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[s.bounds] = True
        opens = solid.copy()
        opens[1:] &= ~solid[:-1] | edge[1:-1]
        starts = np.flatnonzero(opens)
        closes = solid.copy()
        closes[:-1] &= ~solid[1:] | edge[1:-1]
        size = np.flatnonzero(closes) + 1 - starts
        self.before = np.searchsorted(starts, s.bounds)  # words before each text
        self.starts = np.cumsum(size + 1) - size - 1
        self.ends = self.starts + size
        self.data = np.full(int((size + 1).sum()), 32, np.uint8)
        self.data[textbuf.ranges(self.starts, size)] = data[solid]
        self.sums = textbuf.prefix_sums(self.data)

    def keys(self, first: np.ndarray, count: np.ndarray | int) -> np.ndarray:
        """Hash of the ``count`` words from word ``first`` on."""
        return textbuf.span_hashes(self.sums, self.starts[first], self.ends[first + count - 1])

    def runs(self, length: int, shorter: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """First word and length of every run of ``length`` words within a text.

        With ``shorter``, a text of fewer words is one run.
        """
        n = np.diff(self.before)
        size = np.where(n >= length, length, n if shorter else 0)
        count = np.where(size > 0, n - size + 1, 0)
        return textbuf.ranges(self.before[:-1], count), np.repeat(size, count)


def _write_arrays(arrays: list[np.ndarray]) -> bytes:
    """Arrays one after the other, each as 64-bit numbers, after their lengths."""
    header = np.array([len(arrays), *map(len, arrays)], np.int64)
    return b"".join([header.tobytes(), *(np.ascontiguousarray(a).view(np.int64).tobytes() for a in arrays)])


def _read_arrays(path: str) -> list[np.ndarray]:
    data = np.memmap(path, np.int64, "r")
    ends = 1 + data[0] + np.cumsum(data[1:1 + data[0]])
    return np.split(data[1 + data[0]:ends[-1]], ends[:-1] - 1 - data[0])


@lru_cache(maxsize=16)
def _shingle_file(name: str) -> np.ndarray:
    return _read_arrays(SparkFiles.get(name))[0].view(np.uint64)


def _count_shingles(docs: DataFrame, text: str, names: list[str], lengths: list[int]) -> DataFrame:
    """How often the shingles of each file occur in all documents: ``file``, ``at`` (place in the file), ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in textbuf.text_slices(batch.column(0)):
                words = Words(s)
                keys = [words.keys(*words.runs(length)) for length in lengths]
                for file, name in enumerate(names):
                    wanted = _shingle_file(name)
                    places = [np.minimum(np.searchsorted(wanted, key), len(wanted) - 1) for key in keys]
                    met = np.concatenate([at[wanted[at] == key] for at, key in zip(places, keys)])
                    at, n = np.unique(met, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), file)), pa.array(at), pa.array(n)], ["file", "at", "n"])

    return docs.select(text).mapInArrow(count, "file long, at long, n long").groupBy("file", "at").agg(
        F.sum("n").alias("n"))


class _Block:
    """The different windows of one block of items, and the shingles of each."""

    def __init__(self, items: pa.Table):
        self.words = words = Words(next(textbuf.text_slices(items.column("text"), 1 << 62)))
        first, size = words.runs(WINDOW, shorter=True)
        code, place = textbuf.distinct_spans(words.data, words.starts[first], words.ends[first + size - 1])
        owner = items.column("item").to_numpy()[np.searchsorted(words.before, first, "right") - 1]
        self.owned = np.unique(np.stack([code, owner], 1), axis=0)  # the items of each different window
        self.first, self.size = first[place], size[place]
        self.length = np.minimum(self.size, SHINGLE)
        count = self.size - self.length + 1
        self.window = np.repeat(np.arange(len(self.first)), count)
        self.offset = textbuf.ranges(np.zeros(len(self.first), np.int64), count)
        self.key = words.keys(self.first[self.window] + self.offset, self.length[self.window])
        self.shingles, self.at = np.unique(self.key, return_inverse=True)

    def index(self, found: np.ndarray) -> list[np.ndarray]:
        """Every window under its rarest shingle; ``found`` tells how often documents hold each shingle."""
        order = np.lexsort((self.offset, self.key, found[self.at], self.window))
        rarest = order[np.searchsorted(self.window[order], np.arange(len(self.first)))]
        prefix, offset = self.key[rarest], self.offset[rarest]
        order = np.argsort(prefix, kind="stable")
        order = order[found[self.at[rarest[order]]] > 0]  # no document can hold the others
        words, first, size = self.words, self.first[order], self.size[order]
        return [prefix[order], offset[order], size, self.length[order], words.keys(first, size), words.starts[first],
                words.ends[first + size - 1], order, np.searchsorted(self.owned[:, 0], np.arange(len(self.first) + 1)),
                self.owned[:, 1], np.concatenate([words.data, np.zeros(-len(words.data) % 8, np.uint8)])]


def _index_items(docs: DataFrame, text: str, items: DataFrame, blocks: int) -> list[str]:
    """Index all items, one shared file for each block. The driver holds one block at a time."""
    spark = docs.sparkSession

    def load(block: int) -> _Block | None:
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).orderBy("item", "text").toArrow()
        return _Block(part) if part.num_rows else None

    names, lengths, sizes = {}, set(), {}
    for k in range(blocks):
        block = load(k)
        if block and len(block.shingles):
            names[k] = share_file(spark, "shingles", _write_arrays([block.shingles]))
            sizes[k] = len(block.shingles)
            lengths |= set(block.length.tolist())
    if not names:
        return []
    counts = cut_lineage(_count_shingles(docs, text, list(names.values()), sorted(lengths)))
    files = []
    for file, k in enumerate(names):
        got = counts.where(F.col("file") == file).toArrow()  # one row a shingle of the block at most
        found = np.zeros(sizes[k], np.int64)
        found[got.column("at").to_numpy()] = got.column("n").to_numpy()
        if found.any():
            files.append(share_file(spark, "windows", _write_arrays(load(k).index(found))))
    return files


@lru_cache(maxsize=16)
def _window_file(name: str) -> list[np.ndarray]:
    return _read_arrays(SparkFiles.get(name))


def _matches(words: Words, name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and length of every window of the file found in the texts, and the window's number."""
    prefix, offset, size, length, whole, begin, end, number, _, _, chars = _window_file(name)
    prefix, whole, chars = prefix.view(np.uint64), whole.view(np.uint64), chars.view(np.uint8)
    found = [np.zeros((3, 0), np.int64)]
    for k in np.unique(length):
        at, run = words.runs(int(k))
        key = words.keys(at, run)
        low = np.searchsorted(prefix, key)
        hit = np.flatnonzero(prefix[np.minimum(low, len(prefix) - 1)] == key)
        at, low, high = at[hit], low[hit], np.searchsorted(prefix, key[hit], "right")
        ahead = np.concatenate([[0], np.cumsum(high - low)])
        done = 0
        while done < len(at):
            # a hot shingle may lead to many windows: they are compared in parts
            stop = max(done + 1, int(np.searchsorted(ahead, ahead[done] + PAIRS, "right")) - 1)
            w = textbuf.ranges(low[done:stop], (high - low)[done:stop])
            p = np.repeat(at[done:stop], (high - low)[done:stop]) - offset[w]
            done = stop
            text = np.searchsorted(words.before, p + offset[w], "right") - 1
            fits = (length[w] == k) & (p >= words.before[text]) & (p + size[w] <= words.before[text + 1])
            w, p = w[fits], p[fits]
            same = words.keys(p, size[w]) == whole[w]
            w, p = w[same], p[same]
            if not len(w):
                continue
            a, b = words.starts[p], words.ends[p + size[w] - 1]
            same = b - a == end[w] - begin[w]
            w, p, a, b = w[same], p[same], a[same], b[same]
            equal = words.data[textbuf.ranges(a, b - a)] == chars[textbuf.ranges(begin[w], b - a)]
            same = np.logical_and.reduceat(equal, np.cumsum(b - a) - (b - a)) if len(w) else np.zeros(0, bool)
            found.append(np.stack([p[same], size[w[same]], number[w[same]]]))
    return tuple(np.concatenate(found, axis=1))


def _finder(files: list[str]):
    """A column function: text to its words, the items found in it, and the words they cover."""

    @F.arrow_udf(OVERLAP)
    def find(texts: pa.Array) -> pa.Array:
        counts, items, item_sizes, spans, span_sizes = [], [], [], [], []
        for s in textbuf.text_slices(texts):
            words = Words(s)
            cover = np.zeros(len(words.starts) + 1, np.int64)
            held = [np.zeros((2, 0), np.int64)]
            for name in files:
                first, size, window = _matches(words, name)
                np.add.at(cover, first, 1)
                np.add.at(cover, first + size, -1)
                _, _, _, _, _, _, _, _, items_from, owner, _ = _window_file(name)
                text = np.searchsorted(words.before, first, "right") - 1
                pairs = np.unique(np.stack([text, window], 1), axis=0)
                n = items_from[pairs[:, 1] + 1] - items_from[pairs[:, 1]]
                held.append(np.stack([np.repeat(pairs[:, 0], n), owner[textbuf.ranges(items_from[pairs[:, 1]], n)]]))
            held = np.unique(np.concatenate(held, axis=1), axis=1)
            # a covered stretch ends with its text, even if the next text begins covered
            covered = np.cumsum(cover)[:-1] > 0
            edge = np.zeros(len(covered) + 1, bool)
            edge[words.before] = True
            opens, closes = covered.copy(), covered.copy()
            opens[1:] &= ~covered[:-1] | edge[1:-1]
            closes[:-1] &= ~covered[1:] | edge[1:-1]
            opens, closes = np.flatnonzero(opens), np.flatnonzero(closes) + 1
            text = np.searchsorted(words.before, opens, "right") - 1
            counts.append(np.diff(words.before))
            items.append(held[1])
            item_sizes.append(np.bincount(held[0], minlength=len(s)))
            spans.append(np.stack([opens, closes]) - words.before[text])
            span_sizes.append(np.bincount(text, minlength=len(s)))
        if not counts:
            return pa.array([], _ARROW_OVERLAP)
        spans = np.concatenate(spans, axis=1)
        return pa.StructArray.from_arrays([
            pa.array(np.concatenate(counts)), _lists(item_sizes, pa.array(np.concatenate(items))),
            _lists(span_sizes, pa.StructArray.from_arrays(list(map(pa.array, spans)), ["begin", "end"]))],
            ["n_words", "items", "spans"])

    return find.asNondeterministic()


_ARROW_OVERLAP = pa.struct([("n_words", pa.int64()), ("items", pa.list_(pa.int64())),
                            ("spans", pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))])


def _lists(sizes: list[np.ndarray], values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate([[0], *sizes])).astype(np.int32)), values)


def find_benchmark_overlap(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                           item_text: str = "text", overlap: str = "overlap") -> DataFrame:
    """Add the struct ``overlap``: the benchmark items whose windows stand in each whole text, and where.

    It has ``n_words``, ``items`` (the ids, as long numbers, ascending) and
    ``spans`` (covered words, ``begin`` counted from 0 and ``end`` exclusive,
    overlapping windows merged). Words are runs of ASCII letters and digits,
    in any case, and of all other characters beyond ASCII. An item of fewer
    than ten words counts as one window. Null and empty texts have no words,
    items without words or id are never found, and items that share an id are
    one item. All other columns stay; one named like ``overlap`` is replaced.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    items = benchmark.where(F.col(item_id).isNotNull()).select(
        F.col(item_id).cast("long").alias("item"), F.col(item_text).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = _index_items(docs, text, items, size // BLOCK_BYTES + 1)
    return docs.withColumn(overlap, _finder(files)(F.col(text)))


def covered_words(overlap: str = "overlap") -> Column:
    """How many words of a text stand in windows of items."""
    return F.aggregate(F.col(overlap)["spans"], F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["begin"])
