"""Tokenising with a lexicon of frequent words.

The words that a collection uses most are compiled, with their ids, into a
minimal acyclic transducer: an automaton that shares prefixes and suffixes and
whose arcs carry numbers that add up to the word's place in a table of id
lists. Tasks memory-map that one file. Words outside the lexicon are merged
from the tokenizer's own merge list, so the ids are the same with any lexicon.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remodel.llm import bpe, textbuf
from remodel.llm.shared import share_file
from remodel.session import bound_batches, cut_lineage

LEXICON_WORDS = 1 << 16
LONGEST_WORD = 100


def word_counts(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """How often each word occurs in all texts: ``word`` (bytes) and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = bpe.load(tokenizer)
        for batch in batches:
            for s in textbuf.text_slices(batch.column(0)):
                s, _, special = pairs.segments(s)
                starts, ends = bpe.split_words(s, pairs.keep_blanks)
                code, place = textbuf.distinct_spans(s.data, starts, ends)
                at, size = starts[place], (ends - starts)[place]
                offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
                chars = s.data[textbuf.ranges(at, size)]
                words = pa.Array.from_buffers(pa.binary(), len(at), [
                    None, pa.py_buffer(offsets), pa.py_buffer(chars)])
                yield pa.RecordBatch.from_arrays(
                    [words, pa.array(np.bincount(code, minlength=len(place)))], ["word", "n"])

    found = docs.select(F.col(text)).mapInArrow(count, "word binary, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def compile_lexicon(words: Iterable[bytes], pairs: bpe.BytePairs) -> bytes:
    """The transducer file for a set of words."""
    words = sorted(set(words) - {b""})
    known: dict[tuple, int] = {}
    arcs: list[tuple] = []
    below: list[int] = []

    def freeze(node: list) -> int:
        key = (node[0], tuple(node[1]))
        if key not in known:
            known[key] = len(arcs)
            arcs.append(key)
            below.append(node[0] + sum(below[child] for _, child in node[1]))
        return known[key]

    path: list[list] = [[0, []]]
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            node = path.pop()
            path[-1][1].append((last[len(path) - 1], freeze(node)))

    for word in words:
        same = 0
        while same < len(last) and same < len(word) and last[same] == word[same]:
            same += 1
        close(same)
        path.extend([0, []] for _ in word[same:])
        path[-1][0] = 1
        last = word
    close(0)
    root = freeze(path[0])

    key, target, output = [], [], []
    for state, (final, steps) in enumerate(arcs):
        skipped = final
        for byte, child in steps:
            key.append(state << 8 | byte)
            target.append(child)
            output.append(skipped)
            skipped += below[child]
    data = np.frombuffer(b"".join(words), np.uint8)
    size = np.array([len(w) for w in words], np.int64)
    flat, at, count = pairs.merge(data, np.cumsum(size) - size, size)
    ids = flat[textbuf.ranges(at, count)]
    parts = [key, target, output, [final for final, _ in arcs],
             np.concatenate([[0], np.cumsum(count)]), ids]
    header = [root, *map(len, parts)]
    return np.concatenate([np.asarray(x, np.int32) for x in (header, *parts)]).tobytes()


class Lexicon:
    """A memory-mapped transducer file."""

    def __init__(self, path: str):
        data = np.memmap(path, np.int32, "r")
        self.root = int(data[0])
        ends = 7 + np.cumsum(data[1:7])
        self.key, self.target, self.output, self.final, self.offset, self.ids = np.split(
            data[7:ends[-1]], ends[:-1] - 7)

    def find(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        """Ids of many words, as flat array, start and length; length 0 for unknown words."""
        state = np.full(len(starts), self.root, np.int64)
        place = np.zeros(len(starts), np.int64)
        known = np.zeros(len(starts), bool)
        going, step = np.arange(len(starts)), 0
        while len(going) and len(self.key):
            ended = lengths[going] == step
            known[going[ended]] = self.final[state[going[ended]]] == 1
            going = going[~ended]
            wanted = state[going] << 8 | data[starts[going] + step]
            at = np.minimum(np.searchsorted(self.key, wanted.astype(np.int32)), len(self.key) - 1)
            hit = self.key[at] == wanted
            going, at = going[hit], at[hit]
            place[going] += self.output[at]
            state[going] = self.target[at]
            step += 1
        place[~known] = 0
        first = self.offset[place].astype(np.int64)
        count = np.where(known, self.offset[np.minimum(place + 1, len(self.offset) - 1)] - first, 0)
        return np.asarray(self.ids, np.int64), first, count


@lru_cache(maxsize=4)
def _open(name: str) -> Lexicon:
    return Lexicon(SparkFiles.get(name))


def encoder(tokenizer: str, lexicon: str | None = None):
    """A column function: text to its ids, as little-endian unsigned 32-bit integers.

    A null text counts as empty. ``tokenizer`` is a file every executor can
    read; ``lexicon`` names a transducer shared by :func:`share_lexicon`.
    """

    @F.arrow_udf(T.BinaryType())
    def encode(texts: pa.Array) -> pa.Array:
        pairs = bpe.load(tokenizer)
        lookup = _open(lexicon).find if lexicon else None
        chunks, sizes = [], [np.zeros(1, np.int64)]
        for s in textbuf.text_slices(texts):
            ids, edges = pairs.encode(s, lookup)
            chunks.append(ids.tobytes())
            sizes.append(np.diff(edges) * 4)
        return pa.Array.from_buffers(pa.binary(), len(texts), [
            None, pa.py_buffer(np.cumsum(np.concatenate(sizes)).astype(np.int32)),
            pa.py_buffer(b"".join(chunks))])

    return encode.asNondeterministic()


def decoder(tokenizer: str):
    """A column function: ids, as :func:`encoder` gives them, to text."""

    @F.arrow_udf(T.StringType())
    def decode(ids: pa.Array) -> pa.Array:
        pairs = bpe.load(tokenizer)
        return pa.array([pairs.decode(np.frombuffer(x.as_buffer(), "<u4")).decode("utf-8", "replace")
                         for x in ids], pa.string())

    return decode


def frequent_words(counts: DataFrame, words: int) -> DataFrame:
    """The ``words`` most frequent words of a count table; words that occur once are never frequent.

    Words of more than ``LONGEST_WORD`` bytes are left out, which bounds the lexicon in bytes.
    Words are first cut at a power of two that leaves enough of them, so only
    about as many rows as are wanted come together to be sorted.
    """
    counts = counts.where(F.octet_length("word") <= LONGEST_WORD)
    level = F.floor(F.log2("n")).cast("int")
    levels = counts.where("n > 1").groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    least, found = 2, 0
    for r in levels:  # one row for each power of two
        least, found = 2 ** r["level"], found + r["count"]
        if found >= words:
            break
    return counts.where(F.col("n") >= least).orderBy(F.desc("n"), "word").limit(words)


def share_lexicon(docs: DataFrame, tokenizer: str, text: str = "text",
                  words: int = LEXICON_WORDS) -> str:
    """Compile the ``words`` most frequent words of all texts and give the file to every task."""
    bound_batches(docs.sparkSession)
    top = frequent_words(cut_lineage(word_counts(docs, tokenizer, text)), words)
    data = compile_lexicon((bytes(r.word) for r in top.collect()), bpe.load(tokenizer))
    return share_file(docs.sparkSession, "lexicon", data)


def encode_documents(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids",
                     words: int = LEXICON_WORDS) -> DataFrame:
    """Add the column ``ids`` with each whole text's token ids.

    Every other column stays; an existing column of that name is replaced.
    Null and empty texts get no ids. An empty table gives an empty table.
    """
    lexicon = share_lexicon(docs, tokenizer, text, words)
    return docs.withColumn(ids, encoder(tokenizer, lexicon)(F.col(text)))


def decode_documents(docs: DataFrame, tokenizer: str, ids: str = "ids",
                     text: str = "decoded") -> DataFrame:
    """Add the text that the token ids stand for."""
    return docs.withColumn(text, decoder(tokenizer)(F.col(ids)))


def token_count(ids: str = "ids") -> Column:
    return (F.octet_length(ids) / 4).cast("long")
