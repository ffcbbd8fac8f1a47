"""From raw documents to token ids: the stages of preparing a training corpus.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, root)``, where
``root`` is the export folder with the labels, and returns a DataFrame that is
written as Parquet before the next stage reads it. :func:`run` applies them all.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remodel.llm import lexicon, mixing, neardup, repeats, toxicity
from remodel.session import cut_lineage

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MOST_REPEATS = 2
HAS_WORDS = "[^\\x20\\x09-\\x0D]"


def reject_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that a classifier trained on the labelled ones finds toxic."""
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.fit(toxicity.labelled_texts(docs, labels))
    return toxicity.score_documents(docs, model, score="_score").where("_score < 0.5").drop("_score")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove passages seen in earlier documents, and documents that were nothing else."""
    shorter = repeats.remove_repeated_lines(docs)
    emptied = (F.col("lines_removed") > 0) & ~F.col("text").rlike(HAS_WORDS)
    changed = F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return shorter.where(~emptied).withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType)) \
        .select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class of near or exact copies; rows that agree in id and text count as copies."""
    kept = neardup.near_duplicates(docs).where("kept").groupBy(
        F.col("doc_id").alias("_id"), F.col("copy").alias("_copy")).agg(F.count("*").alias("_rows"))
    kept = cut_lineage(kept)
    copy = F.when(F.col("text").rlike(HAS_WORDS), F.xxhash64("text"))
    same = docs["doc_id"].eqNullSafe(kept["_id"]) & copy.eqNullSafe(kept["_copy"])
    repeated = (F.col("_rows") > 1) & F.col("_copy").isNotNull()
    once = docs.join(kept.where(~repeated), same, "left_semi")
    if kept.where(repeated).isEmpty():
        return once
    return once.unionByName(docs.join(kept.where(repeated), same, "left_semi").dropDuplicates(["doc_id", "text"]))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put the documents in training order, each source at its share."""
    return mixing.mix_documents(docs, SOURCE_WEIGHTS, MIX_SHARE, MOST_REPEATS)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every text, and a digest of the text that they decode to.

    ``position`` ascends in training order, in which the stage before wrote the documents.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    placed = docs.select(mixing.written_position(docs), "doc_id", "lang", "source", "text")
    coded = lexicon.encode_documents(placed, tokenizer)
    return lexicon.decode_documents(coded, tokenizer).select(
        "position", "doc_id", "lang", "source", lexicon.token_count().alias("n_tokens"), "ids",
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", remove_repeated_lines),
    ("near dedup", remove_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of an export folder."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, root))
    return docs
