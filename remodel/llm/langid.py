"""Language identification with a small convolutional network over bytes.

Each text is cut into windows of fixed length. Filters of several widths slide
over a window's byte embeddings, each keeps its strongest response, and a
softmax layer turns the responses into language probabilities; a text's
probabilities are the mean over all of its windows. The network is trained in
numpy on whole texts, up to a number of windows for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remodel.llm import textbuf
from remodel.session import bound_batches, cut_lineage

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
DIMENSIONS = 8
PADDING = 256
WINDOWS_PER_LANGUAGE = 4500
BATCH = 64
PIECE = 4096


def windows(s: textbuf.Slice, most: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every text as rows of ``WINDOW`` bytes, padded at its end, and the text of each row.

    Rows come in pieces, so a text of any length takes little memory. A text of
    more than ``most`` windows gives that many, evenly spread.
    """
    count = -(-np.diff(s.bounds) // WINDOW)
    taken = count if most is None else np.minimum(count, most)
    doc = np.repeat(np.arange(len(s)), taken)
    nth = textbuf.ranges(np.zeros(len(s), np.int64), taken) * count[doc] // taken[doc]
    for k in range(0, len(doc), PIECE):
        part = doc[k:k + PIECE]
        at = (s.bounds[part] + nth[k:k + PIECE] * WINDOW)[:, None] + np.arange(WINDOW)
        inside = at < s.bounds[part + 1][:, None]
        yield np.where(inside, s.data[np.minimum(at, len(s.data) - 1)].astype(np.int64), PADDING), part


@dataclass
class ByteNetwork:
    """Byte embeddings, filters of several widths, and an output layer."""

    languages: list[str]
    embed: np.ndarray = field(init=False)
    filters: np.ndarray = field(init=False)
    offset: np.ndarray = field(init=False)
    output: np.ndarray = field(init=False)
    constant: np.ndarray = field(init=False)

    def __post_init__(self):
        rng = np.random.default_rng(7)
        width, total = max(WIDTHS), FILTERS * len(WIDTHS)
        # a filter of width k ignores the bytes after its k-th
        self.reach = np.repeat(np.arange(width)[:, None] < np.repeat(WIDTHS, FILTERS), DIMENSIONS, 0)
        draw = lambda *shape: rng.normal(0, 1, shape).astype(np.float32)
        self.embed = draw(PADDING + 1, DIMENSIONS)
        self.embed[PADDING] = 0
        self.filters = draw(width * DIMENSIONS, total) * self.reach / np.float32(4)
        self.offset = np.zeros(total, np.float32)
        self.output = draw(total, len(self.languages)) / np.float32(total ** 0.5)
        self.constant = np.zeros(len(self.languages), np.float32)

    def _columns(self, rows: np.ndarray) -> np.ndarray:
        steps = rows.shape[1] - max(WIDTHS) + 1
        embedded = self.embed[rows]
        return np.concatenate([embedded[:, k:k + steps] for k in range(max(WIDTHS))], 2)

    def _forward(self, rows: np.ndarray):
        columns = self._columns(rows)
        response = columns.reshape(-1, columns.shape[2]) @ self.filters
        response = response.reshape(*columns.shape[:2], -1)
        best = response.max(1) + self.offset
        odds = np.maximum(best, 0) @ self.output + self.constant
        odds = np.exp(odds - odds.max(1, keepdims=True))
        return columns, response, best, odds / odds.sum(1, keepdims=True)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Language probabilities of each window."""
        parts = [self._forward(rows[k:k + BATCH])[3] for k in range(0, len(rows), BATCH)]
        return np.concatenate(parts) if parts else np.zeros((0, len(self.languages)), np.float32)

    def _gradients(self, rows: np.ndarray, label: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        columns, response, best, odds = self._forward(rows)
        error = odds.copy()
        error[np.arange(len(rows)), label] -= 1
        error *= weight[:, None] / len(rows)
        active = np.maximum(best, 0)
        pooled = (error @ self.output.T) * (best > 0)
        where = response.argmax(1)
        seen = columns[np.arange(len(rows))[:, None], where]
        filters = np.einsum("nf,nfk->kf", pooled, seen) * self.reach
        embed = np.zeros_like(self.embed)
        back = (pooled[:, :, None] * self.filters.T[None]).reshape(*pooled.shape, max(WIDTHS), DIMENSIONS)
        for k in range(max(WIDTHS)):
            np.add.at(embed, np.take_along_axis(rows, where + k, 1), back[:, :, k])
        embed[PADDING] = 0
        return [embed, filters, pooled.sum(0), active.T @ error, error.sum(0)]

    def train(self, rows: np.ndarray, label: np.ndarray, passes: int = 8, rate: float = 3e-3) -> None:
        """Fit by Adam steps; languages count alike however many windows they have."""
        rng = np.random.default_rng(11)
        share = np.bincount(label, minlength=len(self.languages))
        weight = (len(label) / (len(self.languages) * np.maximum(share, 1)))[label].astype(np.float32)
        parts = [self.embed, self.filters, self.offset, self.output, self.constant]
        mean, spread = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
        step, total = 0, max(400, passes * -(-len(rows) // BATCH))
        while step < total:
            order = rng.permutation(len(rows))
            for k in range(0, len(rows), BATCH):
                step += 1
                at = order[k:k + BATCH]
                slow = rate * (1 - min(1, step / total)) + 1e-5
                for p, g, m, v in zip(parts, self._gradients(rows[at], label[at], weight[at]), mean, spread):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= (slow * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)


def training_texts(labelled: DataFrame, windows_per_language: int = WINDOWS_PER_LANGUAGE) -> DataFrame:
    """Distinct texts of each language, first by a hash of the text, until they fill ``windows_per_language``."""
    size = F.least(F.ceil(F.octet_length("text") / WINDOW), F.lit(windows_per_language))
    labelled = labelled.select("text", "lang", F.shiftrightunsigned(F.xxhash64("text"), 1).alias("place"))
    places = cut_lineage(labelled.select("lang", "place", size.alias("size")).distinct())
    counts = {r["lang"]: r["count"] for r in places.groupBy("lang").count().collect()}
    if not counts:
        return labelled.select("text", "lang")
    # twice as many as may be wanted, so that only a bounded number of rows is sorted
    limit = F.create_map(*(F.lit(x) for lang, n in counts.items()
                           for x in (lang, 2.0 ** 63 * min(1, (2 * windows_per_language + 100) / n))))
    before = F.sum("size").over(Window.partitionBy("lang").orderBy("place").rowsBetween(Window.unboundedPreceding, -1))
    first = places.where(F.col("place") <= limit[F.col("lang")]).withColumn("before", F.coalesce(before, F.lit(0))) \
        .where(F.col("before") < windows_per_language).select("lang", "place")
    return labelled.join(F.broadcast(first), ["lang", "place"]).select("text", "lang").distinct()


def fit(labelled: DataFrame, windows_per_language: int = WINDOWS_PER_LANGUAGE) -> ByteNetwork | None:
    """Learn from rows of ``text`` and ``lang``; None when no row has both.

    Distinct texts of each language, picked by a hash of the text, are learned
    whole until they fill ``windows_per_language``, so a language gives less than
    twice that number. Only a text longer than the whole allowance gives a part,
    spread evenly over it.
    """
    bound_batches(labelled.sparkSession)
    labelled = labelled.where("text is not null and lang is not null and length(text) > 0").select("text", "lang")
    chosen = training_texts(labelled, windows_per_language)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in textbuf.text_slices(batch.column(0)):
                for rows, doc in windows(s, windows_per_language):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([r.astype("<u2").tobytes() for r in rows], pa.binary()),
                         batch.column(1).take(pa.array(s.first + doc))], ["row", "lang"])

    sample = chosen.mapInArrow(cut, "row binary, lang string").toPandas().sort_values(["lang", "row"])
    if sample.empty:
        return None
    network = ByteNetwork(sorted(set(sample["lang"])))
    rows = np.stack([np.frombuffer(r, "<u2") for r in sample["row"]]).astype(np.int64)
    network.train(rows, np.searchsorted(network.languages, sample["lang"].to_numpy(str)))
    return network


def identify(docs: DataFrame, network: ByteNetwork | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, its probability, for every whole text.

    Texts that are null or hold no letter are ``und`` with score 0, and so is
    every text when there is no network. Other columns stay, but for earlier
    ones named ``lang_pred`` or ``score``, which are replaced.
    """
    unknown = F.lit("und"), F.lit(0.0)
    if network is None:
        return docs.withColumns(dict(zip(("lang_pred", "score"), unknown)))
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.arrow_udf(T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())]))
    def predict(texts: pa.Array) -> pa.Array:
        net = shared.value
        lang, score = [], []
        for s in textbuf.text_slices(texts):
            total = np.zeros((len(s), len(net.languages)))
            for rows, doc in windows(s):
                odds = net.predict(rows)
                total += np.stack([np.bincount(doc, odds[:, k], len(s)) for k in range(odds.shape[1])], 1)
            total /= np.maximum(total.sum(1), 1e-9)[:, None]
            lang.append(np.array(net.languages, object)[total.argmax(1)])
            score.append(np.clip(total.max(1), 0, 1))
        flat = lambda parts: np.concatenate(parts) if parts else np.zeros(0)
        return pa.StructArray.from_arrays([pa.array(flat(lang), pa.string()), pa.array(flat(score), pa.float64())],
                                          ["lang", "score"])

    found = docs.withColumn("_found", predict.asNondeterministic()(F.col(text)))
    lettered = F.col(text).rlike(r"\p{L}")
    return found.withColumns({
        "lang_pred": F.when(lettered, F.col("_found.lang")).otherwise(unknown[0]),
        "score": F.when(lettered, F.col("_found.score")).otherwise(unknown[1])}).drop("_found")
