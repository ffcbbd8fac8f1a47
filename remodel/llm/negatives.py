"""Hard negatives: for each anchor, rows of other labels that score close to its positives.

Anchors that point in similar directions form a cluster and share one list of
candidates, sorted once by an upper bound: no member's inner product with a
candidate exceeds the product of their lengths and the cosine of the angle that
remains between the candidate and the cluster. Every member walks the list from
the top and stops where the bound falls below what it still needs.

The lists are walked in stretches that grow. A stretch is the candidates within
a range of bounds, found by scanning the table, and only clusters with a member
that still needs them take part. Anchors and candidates meet in cells of
bounded size, so no cluster, label or group of copies has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remodel.llm import vectors
from remodel.session import cut_lineage

CLUSTERS = 64  # at most; every list is as long as the table
ANCHORS = 256  # a cluster's least average of members
SAMPLE = 8192  # anchors that the clusters are fitted on
MEMBERS = 1024  # wants in a cell
CANDIDATES = 4096  # candidates in a cell, and in the first stretch
GROWTH = 8
STEP = 512
EXACT = float(1 << 53)


def _directions(x: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(x, axis=1, keepdims=True)
    return np.divide(x, length, out=np.zeros_like(x), where=length > 0)


def fit_clusters(sample: np.ndarray, clusters: int, rounds: int = 8) -> np.ndarray:
    """Directions of up to ``clusters`` groups of vectors (k-means on the sphere)."""
    points = np.unique(_directions(sample), axis=0)
    centres = points[np.random.default_rng(0).permutation(len(points))[:clusters]]
    for _ in range(rounds):
        nearest = (points @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        moved = _directions(sums)
        centres = np.where(np.abs(moved).sum(1, keepdims=True) > 0, moved, centres)
    return centres


def _angles(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(_directions(x) @ centres.T, -1, 1))


def _assign(anchors: DataFrame, centres: np.ndarray) -> DataFrame:
    """``row``, ``cluster`` and the ``angle`` to its centre for each anchor."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angle = _angles(vectors.matrix(batch.column(1), centres.shape[1]), centres)
            nearest = angle.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(nearest.astype(np.int32)), pa.array(angle[np.arange(len(nearest)), nearest])],
                ["row", "cluster", "angle"])
    return anchors.select("row", "v").mapInArrow(assign, "row long, cluster int, angle double")


def _bounds(v: pa.Array, centres: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Upper bound of each vector's inner product with any member of each cluster, for members of length 1."""
    x = vectors.matrix(v, centres.shape[1])
    angle = np.maximum(0, _angles(x, centres) - widths)
    # rounding in the angles is far below this margin
    return np.linalg.norm(x, axis=1)[:, None] * np.minimum(1, np.cos(angle) + 1e-6)


def _first_in_order(score: np.ndarray, item: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((item, -score))[:k]


def _walk(width: int):
    """A function for one cell: its members walk its candidates, highest bound first."""
    def walk(members: pa.Table, candidates: pa.Table) -> pa.Table:
        out = {name: [np.zeros(0, np.int64)] for name in ("want", "row", "vec_id", "score")}
        if members.num_rows and candidates.num_rows:
            bound = candidates.column("bound").to_numpy()
            order = np.argsort(-bound, kind="stable")
            bound = bound[order]
            row, item, label = (candidates.column(c).to_numpy()[order] for c in ("row", "vec_id", "label"))
            x = vectors.matrix(candidates.column("v"), width)[order]
            a = vectors.matrix(members.column("v"), width)
            length = np.linalg.norm(a, axis=1)
            want, own, own_label, k = (members.column(c).to_numpy() for c in ("want", "row", "label", "k"))
            other = members.column("other").to_numpy(zero_copy_only=False)
            low, high, need = (members.column(c).to_numpy() for c in ("low", "high", "need"))
            need = need.copy()
            best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in want]  # score and place of each member's finds
            exact = length.max() * np.linalg.norm(x, axis=1).max() < EXACT
            for at in range(0, len(order), STEP):
                going = np.flatnonzero(length * bound[at] * (1 + 1e-9) + 0.5 >= need)
                if not len(going):
                    break
                part = slice(at, at + STEP)
                if exact:
                    scores = (a[going] @ x[part].T).astype(np.int64)
                else:
                    scores = a[going].astype(np.int64) @ x[part].T.astype(np.int64)
                fits = (scores >= low[going][:, None]) & (scores <= high[going][:, None]) \
                    & (row[part] != own[going][:, None]) \
                    & ((label[part] != own_label[going][:, None]) == other[going][:, None]) & (scores >= need[going][:, None])
                for g in np.flatnonzero(fits.any(1)):
                    m = going[g]
                    new = np.flatnonzero(fits[g])
                    score = np.concatenate([best[m][0], scores[g][new]])
                    place = np.concatenate([best[m][1], at + new])
                    kept = _first_in_order(score, item[place], k[m])
                    best[m] = score[kept], place[kept]
                    if len(kept) == k[m]:
                        need[m] = max(need[m], score[kept[-1]])
            for m, (score, place) in enumerate(best):
                out["want"].append(np.full(len(place), want[m]))
                out["row"].append(row[place])
                out["vec_id"].append(item[place])
                out["score"].append(score)
        return pa.table({name: np.concatenate(parts) for name, parts in out.items()})
    return walk


def best_in_range(rows: DataFrame, wants: DataFrame, centres: np.ndarray) -> DataFrame:
    """For each want, the first ``k`` rows by score whose score lies from ``low`` to ``high``.

    ``rows`` has ``row``, ``vec_id``, ``label`` and ``v``. A want names the anchor
    (``row``) and its ``label``; ``other`` asks for rows of other labels instead of
    the same one. Returns ``want``, ``rank``, ``row``, ``vec_id``, ``score``.
    """
    spark, width = rows.sparkSession, centres.shape[1]
    near = _assign(rows.join(wants.select("row").distinct(), "row", "left_semi"), centres)
    wants = cut_lineage(wants.join(near, "row").join(rows.select("row", "v"), "row"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    widths = np.zeros(len(centres))
    sizes = np.zeros(len(centres), np.int64)
    for r in wants.groupBy("cluster").agg(F.max("angle").alias("angle"), F.count("*").alias("n")).collect():
        widths[r.cluster], sizes[r.cluster] = r.angle, r.n
    total = rows.count()

    def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(_bounds(batch.column(0), centres, widths)), pa.list_(pa.float64()))], ["bound"])

    # the lists are sorted once: a sample of about SAMPLE bounds tells where each cluster's stretches end
    some = rows.where(F.pmod(F.xxhash64("row"), F.lit(max(1, total // SAMPLE))) == 0).select("v")
    sampled = np.array([*some.mapInArrow(bounds, "bound array<double>").toPandas()["bound"]]).reshape(-1, len(centres))
    found, high_edge, reach = None, np.full(len(centres), np.inf), CANDIDATES
    while True:
        last = reach >= total or not len(sampled)
        low_edge = np.full(len(centres), -np.inf) if last else np.minimum(
            np.quantile(sampled, 1 - reach / total, axis=0), high_edge)
        # what each want still needs: its last find's score once it has k, else the end of its range
        state = wants.withColumn("need", F.col("low"))
        if found is not None:
            full = found.groupBy("want").agg(F.count("*").alias("n"), F.min("score").alias("least"))
            state = wants.join(full, "want", "left").withColumn("need", F.when(
                F.col("n") >= F.col("k"), F.greatest("low", F.col("least").cast("double"))).otherwise(F.col("low"))) \
                .drop("n", "least")
        state = cut_lineage(state)
        need = np.full(len(centres), np.inf)
        for r in state.groupBy("cluster").agg(F.min((F.col("need") - 0.5) / F.greatest(length, F.lit(1e-300))).alias(
                "need"), F.min("need").alias("least")).collect():
            need[r.cluster] = r.need if r.least > 0 else -np.inf
        open_ = (sizes > 0) & (need <= high_edge * (1 + 1e-9))
        if not open_.any():
            break
        floor = np.maximum(low_edge, need * (1 - 1e-9))
        parts = -(-sizes // MEMBERS)

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bound = _bounds(batch.column(batch.schema.get_field_index("v")), centres, widths)
                at, cluster = np.nonzero(open_ & (bound >= floor) & (bound < high_edge))
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(pa.array(at)) for c in batch.columns), pa.array(cluster.astype(np.int32)),
                     pa.array(bound[at, cluster])], [*batch.schema.names, "cluster", "bound"])

        columns = "row long, vec_id long, label long, v array<double>"
        stretch = cut_lineage(rows.select("row", "vec_id", "label", "v").mapInArrow(deal, f"{columns}, cluster int, bound double"))
        dealt = {r.cluster: -(-r.n // CANDIDATES) for r in stretch.groupBy("cluster").agg(F.count("*").alias("n")).collect()}
        if dealt:
            cells = F.create_map(*[F.lit(x) for pair in dealt.items() for x in pair])[F.col("cluster")]
            groups = F.create_map(*[F.lit(int(x)) for c in dealt for x in (c, parts[c])])[F.col("cluster")]
            upto = lambda n: F.explode(F.sequence(F.lit(0), (n - 1).cast("int")))
            members = state.where(F.col("cluster").isin(list(dealt))).withColumn(
                "part", F.pmod(F.xxhash64("want"), groups).cast("int")).withColumn("cell", upto(cells))
            candidates = stretch.withColumn("cell", F.pmod(F.xxhash64("row"), cells).cast("int")).withColumn(
                "part", upto(groups))
            by = ["cluster", "part", "cell"]
            new = members.groupBy(*by).cogroup(candidates.groupBy(*by)).applyInArrow(
                _walk(width), "want long, row long, vec_id long, score long")
            new = new if found is None else found.drop("rank").union(new)
            order = Window.partitionBy("want").orderBy(F.desc("score"), "vec_id", "row")
            ranked = new.withColumn("rank", F.row_number().over(order)).join(wants.select("want", "k"), "want")
            found = cut_lineage(ranked.where("rank <= k").select("want", "row", "vec_id", "score", "rank"))
        if last:
            break
        high_edge, reach = low_edge, reach * GROWTH
    if found is None:
        found = spark.createDataFrame([], "want long, row long, vec_id long, score long, rank int")
    return found


def mine_negatives(table: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, least: int = 30,
                   most: int = 90, vec_id: str = "vec_id", vector: str = "v", label: str = "label") -> DataFrame:
    """For each anchor and each of its positives, the highest-scoring rows of other labels in a band below.

    ``vector`` holds whole numbers and a score is an inner product with the
    anchor. An anchor's positives are its first ``positives`` other rows of the
    same label; a negative scores from ``least`` to ``most`` percent of the
    positive. Higher scores come first, ties go to the smaller id. Returns
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``; a positive with no row in its
    band gives none. Rows without id or label, and null, empty or non-finite
    vectors, take no part. A shorter vector counts as ending in zeros. Rows
    that repeat an id are rows of their own.
    """
    rows = cut_lineage(table.where(
        F.col(vec_id).isNotNull() & F.col(label).isNotNull() & vectors.usable(vector)).select(
        F.monotonically_increasing_id().alias("row"), F.col(vec_id).cast("long").alias("vec_id"),
        F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("v"),
        F.coalesce(anchors, F.lit(False)).alias("anchor")))
    asked = rows.where("anchor")
    width, count = rows.agg(F.coalesce(F.max(F.size("v")), F.lit(1)), F.count_if("anchor")).first()
    sample = asked.where(F.pmod(F.xxhash64("row"), F.lit(max(1, count // SAMPLE))) == 0).select("v").toArrow()
    clusters = min(CLUSTERS, count // ANCHORS + 1)
    centres = fit_clusters(vectors.matrix(sample.column("v"), width), clusters) if sample.num_rows else np.zeros((1, width))

    own = asked.select(F.col("row").alias("want"), "row", "label", F.lit(False).alias("other"),
                       F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"), F.lit(positives).alias("k"))
    close = best_in_range(rows, own, centres).select(
        (F.col("want") * positives + F.col("rank") - 1).alias("want"), F.col("want").alias("row"),
        F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    # a band below a negative score would end before it begins
    close = close.where("positive_score >= 0").join(
        asked.select("row", "label", F.col("vec_id").alias("anchor_id")), "row")
    band = close.select("want", "row", "label", F.lit(True).alias("other"),
                        F.expr(f"cast(({least} * positive_score + 99) div 100 as double)").alias("low"),
                        F.expr(f"cast({most} * positive_score div 100 as double)").alias("high"), F.lit(negatives).alias("k"))
    found = best_in_range(rows, band, centres)
    return found.select("want", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")).join(
        close, "want").select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
