"""Toxicity scores from character n-grams.

A linear classifier over the n-grams a text contains. Each n-gram counts with
its naive Bayes log-count ratio, how much likelier it is in toxic texts than
in clean ones, and logistic regression on those scaled features learns how far
to trust each. The model is fitted on a bounded number of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remodel.llm import textbuf
from remodel.session import bound_batches, cut_lineage

SIZES = (4, 5, 6)
BUCKET_BITS = 18
SAMPLE_ROWS = 20_000
LEAST_RATIO = 1.0

_STEP = np.uint64(0xD6E8FEB86659FD93)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _characters(s: textbuf.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts in lower case, and where each text begins and ends among them."""
    texts = [s.text(k).lower() for k in range(len(s))]
    points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return points, np.cumsum([0, *map(len, texts)])


def _grams(points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each n-gram size, the bucket of the n-gram that begins at each character.

    N-grams that would run into the next document are for the caller to leave out.
    """
    points = points.astype(np.uint64) + np.uint64(1)
    gram = points
    for size in range(2, max(SIZES) + 1):
        gram = gram[:-1] * _STEP + points[size - 1:]
        if size in SIZES:
            yield size, (gram * _SPREAD >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def gram_buckets(s: textbuf.Slice, wanted: np.ndarray) -> np.ndarray:
    """Distinct ``document << BUCKET_BITS | bucket`` numbers, ascending, of the wanted buckets' n-grams."""
    points, bounds = _characters(s)
    found = [np.zeros(0, np.int64)]
    for size, bucket in _grams(points):
        at = np.flatnonzero(wanted[bucket])
        doc = np.searchsorted(bounds, at, "right") - 1
        inside = at + size <= bounds[doc + 1]
        found.append(doc[inside] << BUCKET_BITS | bucket[at[inside]])
    return np.unique(np.concatenate(found))


def gram_counts(labelled: DataFrame) -> DataFrame:
    """In how many texts of each label a bucket occurs: ``bucket``, ``clean``, ``toxic``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            label = batch.column(1).to_numpy(zero_copy_only=False)
            for s in textbuf.text_slices(batch.column(0)):
                points, bounds = _characters(s)
                grams = list(_grams(points))
                for k in range(len(s)):
                    present = np.zeros(1 << BUCKET_BITS, bool)
                    for size, bucket in grams:
                        present[bucket[bounds[k]:max(bounds[k], bounds[k + 1] - size + 1)]] = True
                    counts[int(label[s.first + k])][np.flatnonzero(present)] += 1
        at = np.flatnonzero(counts.any(0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(at), pa.array(counts[0, at]), pa.array(counts[1, at])], ["bucket", "clean", "toxic"])

    parts = labelled.select("text", "label").mapInArrow(count, "bucket long, clean long, toxic long")
    return parts.groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


@dataclass
class Model:
    """One weight per bucket and a constant; unused buckets weigh nothing."""

    weights: np.ndarray
    constant: float

    def scores(self, s: textbuf.Slice) -> np.ndarray:
        pairs = gram_buckets(s, self.weights != 0)
        total = np.bincount(pairs >> BUCKET_BITS, self.weights[pairs & (1 << BUCKET_BITS) - 1], len(s))
        return 1 / (1 + np.exp(-np.clip(total + self.constant, -30, 30)))


def _ratios(clean: np.ndarray, toxic: np.ndarray, all_clean: int, all_toxic: int) -> np.ndarray:
    """Log-count ratios, 0 where they are below ``LEAST_RATIO`` or may be due to chance.

    A likelihood-ratio test tells chance apart.
    """
    ratio = np.log((toxic + 0.5) / (all_toxic + 1)) - np.log((clean + 0.5) / (all_clean + 1))
    share = all_toxic / (all_toxic + all_clean)
    expected = (clean + toxic) * share, (clean + toxic) * (1 - share)
    surprise = 2 * sum(n * np.log(np.maximum(n, 1e-9) / e) for n, e in zip((toxic, clean), expected))
    return np.where((surprise >= 2 * np.log(len(ratio))) & (abs(ratio) >= LEAST_RATIO), ratio, 0.0)


def _regress(doc: np.ndarray, column: np.ndarray, value: np.ndarray, label: np.ndarray, columns: int,
             penalty: float = 1e-3, steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression by accelerated gradient steps over (document, column, value) entries."""
    n, w, b = len(label), np.zeros(columns), 0.0
    ahead, ahead_b = w.copy(), b
    size = np.bincount(doc, value ** 2, n).max(initial=0) + 1
    rate = 1 / (size / 4 + penalty)
    for k in range(steps):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(doc, value * ahead[column], n) + ahead_b, -30, 30)))
        error = (p - label) / n
        new = ahead - rate * n ** 0.5 * (np.bincount(column, value * error[doc], columns) + penalty * ahead / n)
        new_b = ahead_b - rate * n ** 0.5 * error.sum()
        ahead, ahead_b = new + k / (k + 3) * (new - w), new_b + k / (k + 3) * (new_b - b)
        w, b = new, new_b
    return w, b


def labelled_texts(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``text`` and ``label`` of up to ``rows`` labelled documents, picked by a hash of ``doc_id``.

    The bound lets the labels go to every task, so no text is shuffled.
    """
    chosen = labels.where("label is not null and doc_id is not null").select("doc_id", "label") \
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def fit(labelled: DataFrame) -> Model:
    """Learn from rows of ``text`` and ``label`` (0 or 1), as :func:`labelled_texts` gives them.

    Rows without a label are left out. When all labels are alike every text
    scores that label, and without any label every text counts as clean.
    """
    bound_batches(labelled.sparkSession)
    labelled = cut_lineage(labelled.where(F.col("label").isNotNull()).select("text", F.col("label").cast("int")))
    totals = labelled.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    rows, toxic = int(totals[0]), int(totals[1])
    weights = np.zeros(1 << BUCKET_BITS)
    if toxic in (0, rows):
        return Model(weights, 30.0 if toxic else -30.0)
    # at most 2 ** BUCKET_BITS rows
    counts = gram_counts(labelled).toPandas()
    scale = np.zeros(1 << BUCKET_BITS)
    scale[counts.bucket.to_numpy()] = _ratios(
        counts.clean.to_numpy(float), counts.toxic.to_numpy(float), rows - toxic, toxic)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in textbuf.text_slices(batch.column(0)):
                pairs = gram_buckets(s, scale != 0)
                edge = np.searchsorted(pairs, np.arange(len(s) + 1) << BUCKET_BITS)
                buckets = pa.py_buffer((pairs & (1 << BUCKET_BITS) - 1).astype("<i4"))
                lists = pa.Array.from_buffers(pa.binary(), len(s), [
                    None, pa.py_buffer((4 * edge).astype(np.int32)), buckets])
                yield pa.RecordBatch.from_arrays([lists, batch.column(1).slice(s.first, len(s))],
                                                 ["buckets", "label"])

    sample = labelled.mapInArrow(entries, "buckets binary, label int").toPandas()
    size = sample.buckets.map(len).to_numpy(int) // 4
    bucket = np.frombuffer(b"".join(sample.buckets), "<i4")
    doc = np.repeat(np.arange(len(sample)), size)
    used, column = np.unique(bucket, return_inverse=True)
    w, constant = _regress(doc, column, scale[bucket], sample.label.to_numpy(float), len(used))
    weights[used] = w * scale[used]
    return Model(weights, constant)


def score_documents(docs: DataFrame, model: Model, text: str = "text", score: str = "score") -> DataFrame:
    """Add ``score``, from 0 (clean) to 1 (toxic), for every whole text.

    All other columns stay; null and empty texts score as texts without any n-gram.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(T.DoubleType())
    def scores(texts: pa.Array) -> pa.Array:
        parts = [shared.value.scores(s) for s in textbuf.text_slices(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn(score, scores(F.col(text)))
