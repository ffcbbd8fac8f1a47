"""Removing passages that repeat across documents.

A passage is three consecutive lines, or consecutive sentences of at least
``LONG`` bytes, on one line or several. The shortest passages that begin or end
at each sentence are its windows, and together they cover every longer passage.
A text too short to hold one is a window of its own. A window found more than
once in the collection keeps its first occurrence, by document id and place;
the sentences covered by its later occurrences are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remodel.llm import textbuf
from remodel.llm.shared import frequent_keys
from remodel.session import bound_batches, cut_lineage_counted

WINDOW = 3
LONG = 240  # about 40 to 50 words

_MARK = np.isin(np.arange(256), list(b".!?"))
_CLOSING = np.isin(np.arange(256), list(b"\"')]"))
_WIDE_MARKS = [tuple(mark.encode()) for mark in "。！？"]


def sentences(s: textbuf.Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every sentence, the sentences before each document, and the first one of each line.

    Every line begins a sentence, and so does a word after a full stop,
    question or exclamation mark; wide marks need no blank. The blanks between
    two sentences of a line belong to neither.
    """
    line, line_ends, lines_before = textbuf.lines(s)
    begin, end, _ = textbuf.words(s)
    last = s.data[end - 1]
    stops = _MARK[last] | _CLOSING[last] & _MARK[s.data[np.maximum(end - 2, 0)]]
    same_line = np.diff(np.searchsorted(line, begin, "right")) == 0
    at = np.flatnonzero(stops[:-1] & same_line)
    wide = np.zeros(max(len(s.data) - 3, 0), bool)
    for x, y, z in _WIDE_MARKS:
        wide |= (s.data[:-3] == x) & (s.data[1:-2] == y) & (s.data[2:-1] == z)
    wide = np.flatnonzero(wide) + 3
    inside = np.searchsorted(begin, wide) - 1
    wide = wide[wide < end[inside]] if len(begin) else wide[:0]
    inner = np.sort(np.concatenate([begin[at + 1], wide]))
    starts = np.sort(np.concatenate([line, inner]), kind="stable")
    ends = np.sort(np.concatenate([line_ends, end[at], wide]), kind="stable")
    opens = np.arange(len(line)) + np.searchsorted(inner, line)
    before = lines_before + np.searchsorted(inner, s.bounds)
    return starts, ends, before, opens


def _spans(s: textbuf.Slice, size: int) -> tuple[np.ndarray, ...]:
    """First and last sentence and document of every window, and all sentences' bounds."""
    starts, ends, before, opens = sentences(s)
    doc = np.repeat(np.arange(len(s)), np.diff(before))
    every = np.arange(len(starts))
    # the shortest long passages from and up to each sentence
    onward = np.searchsorted(ends, starts + LONG)
    back = np.searchsorted(starts, ends - LONG, "right") - 1
    fits, reaches = onward < before[doc + 1], back >= before[doc]
    first, last = [every[fits], back[reaches]], [onward[fits], every[reaches]]
    # short runs of whole lines
    closes = np.append(opens[1:], len(starts)) - 1
    a, b = opens[:max(len(opens) - size + 1, 0)], closes[size - 1:]
    short = (doc[a] == doc[b]) & (ends[b] - starts[a] < LONG)
    # texts without any passage
    lines = np.bincount(doc[opens], minlength=len(s))
    whole = np.flatnonzero((lines < size) & (np.diff(s.bounds) < LONG))
    first += [a[short], before[whole]]
    last += [b[short], before[whole + 1] - 1]
    pairs = np.unique(np.concatenate(first) << 32 | np.concatenate(last))
    first, last = pairs >> 32, pairs & (1 << 32) - 1
    begin, end, _ = textbuf.words(s)
    solid = np.searchsorted(begin, ends[last]) > np.searchsorted(end, starts[first], "right")
    first, last = first[solid], last[solid]
    return first, last, doc[first], starts, ends, before


def passage_windows(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """``(key, doc, copy, at, n)`` for each window of each text: ``n`` sentences from ``at``, counted from 0.

    ``docs`` has ``doc`` (long), ``copy`` (long) and ``text``. Windows of blank lines only are left out.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in textbuf.text_slices(batch.column(2)):
                first, last, doc, starts, ends, before = _spans(s, size)
                # the breaks between sentences are part of a window, so its bytes are one span
                keys = textbuf.span_hashes(textbuf.prefix_sums(s.data), starts[first], ends[last])
                rows = pa.array(s.first + doc)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), batch.column(0).take(rows), batch.column(1).take(rows),
                     pa.array((first - before[doc]).astype(np.int32)), pa.array((last - first + 1).astype(np.int32))],
                    ["key", "doc", "copy", "at", "n"])

    return docs.select("doc", "copy", "text").mapInArrow(
        cut, "key long, doc long, copy long, at int, n int")


def _shorten(s: textbuf.Slice, spans: list[dict]) -> tuple[str, int]:
    """One text without the sentences in ``spans``, and how many of its lines lost any."""
    starts, ends, _, opens = sentences(s)
    steps = np.zeros(len(starts) + 1, np.int64)
    for span in spans:
        steps[span["begin"]] += 1
        steps[span["end"]] -= 1
    gone = (np.cumsum(steps)[:-1] > 0).tolist()
    data, out, changed = s.data.tobytes(), [], 0
    starts, ends, opens = starts.tolist(), ends.tolist(), [*opens.tolist(), len(starts)]
    for a, b in zip(opens, opens[1:]):
        if not any(gone[a:b]):
            out.append(data[starts[a]:ends[b - 1]])
            continue
        changed += 1
        if not all(gone[a:b]):
            left = b"".join(data[starts[k]:starts[k + 1] if k + 1 < b else ends[k]] for k in range(a, b) if not gone[k])
            out.append(left.rstrip(b" \t") if gone[b - 1] else left)
    return b"\n".join(out).decode("utf-8", "replace"), changed


@F.arrow_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("lines", T.LongType())]))
def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without the sentences of their repeated windows."""
    out, changed = [], []
    for text, found in zip(texts, spans):
        short, lines = text.as_py(), 0
        if found.is_valid:
            data = np.frombuffer(short.encode(), np.uint8)
            short, lines = _shorten(textbuf.Slice(0, data, np.array([0, len(data)])), found.as_py())
        out.append(short)
        changed.append(lines)
    return pa.StructArray.from_arrays([pa.array(out, pa.string()), pa.array(changed, pa.int64())], ["text", "lines"])


def _repeated(windows: DataFrame) -> DataFrame:
    """``key`` and ``first``, the place of its first occurrence, of each window that occurs more than once."""
    place = F.struct("doc", "copy", "at", "n")
    return windows.groupBy("key").agg(F.min(place).alias("first"), F.max(place).alias("last")) \
        .where(~F.col("first").eqNullSafe(F.col("last"))).select("key", "first")


def _with_first(windows: DataFrame, count: int) -> DataFrame:
    """All windows that occur more than once, with the place of their first occurrence.

    Very common windows stay where they are and meet a broadcast table of their
    first places; only the others are dealt by key, so no task gets all
    occurrences of a common passage.
    """
    common = frequent_keys(windows, "key", count)
    often = windows.where(common)
    # Spark deals these once for both uses below if these read the same columns with the same filters, so
    # the filters that it would add to one of them stand here
    rest = windows.where(~common).where("key is not null and copy is not null").repartition("key")
    return often.join(F.broadcast(_repeated(often)), "key").unionByName(rest.join(_repeated(rest), "key"))


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          size: int = WINDOW) -> DataFrame:
    """Remove every later occurrence of repeated passages: ``size`` lines, or ``LONG`` bytes of sentences.

    Returns all rows and columns with the shortened text and ``lines_removed``
    (long; a column of that name is replaced), the number of lines removed
    whole or in part. A text that holds no passage is only compared as a whole
    with others; empty texts and nulls stay as they are. A later occurrence
    that overlaps the first one in the same text loses only what lies beyond
    it. Rows that agree in id and text are one document and are treated alike;
    rows without an id come first.
    """
    bound_batches(docs.sparkSession)
    kept = docs.drop("lines_removed")
    marked = kept.withColumns({
        "_doc": F.col(doc_id).cast("long"), "_copy": F.xxhash64(doc_id, text)})
    windows, count = cut_lineage_counted(passage_windows(marked.select(
        F.col("_doc").alias("doc"), F.col("_copy").alias("copy"), F.col(text).alias("text")), size))
    same = F.col("doc").eqNullSafe(F.col("first.doc")) & (F.col("copy") == F.col("first.copy"))
    begin = F.when(same, F.greatest("at", F.col("first.at") + F.col("n"))).otherwise(F.col("at"))
    later = _with_first(windows, count).where(~(same & (F.col("at") == F.col("first.at"))))
    spans = later.select("copy", "doc", F.struct(begin.alias("begin"), (F.col("at") + F.col("n")).alias("end"))
                         .alias("span")) \
        .groupBy("copy", "doc").agg(F.collect_set("span").alias("_spans")) \
        .select(F.col("copy").alias("_copy"), F.col("doc").alias("_found"), "_spans")
    joined = marked.join(spans, (marked["_copy"] == spans["_copy"])
                         & marked["_doc"].eqNullSafe(spans["_found"]), "left").drop(spans["_copy"])
    return joined.withColumn("_cut", _cut.asNondeterministic()(F.col(text), F.col("_spans"))).withColumns(
        {text: F.col("_cut.text"), "lines_removed": F.col("_cut.lines")}).select(*kept.columns, "lines_removed")
