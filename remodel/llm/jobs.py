"""Ready-made jobs over an export folder: each takes ``(spark, root)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remodel.llm import (identifiers, langid, lexicon, mixing, neardup, overlap, repeats, tokenfiles, topk,
                         toxicity, veclinks, vectors)
from remodel.session import new_run_dir

END_OF_DOCUMENT = 1
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MOST_REPEATS = 2


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenize_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level ids of every text, and the text they decode to, as digests."""
    tokenizer = _tokenizer("byte_bpe_50k.json")
    coded = lexicon.encode_documents(_documents(spark, root).select("doc_id", "text"), tokenizer)
    return lexicon.decode_documents(coded, tokenizer).select(
        "doc_id", lexicon.token_count().alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def write_token_shards(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as seekable token files and describe what is read back."""
    folder = new_run_dir(spark, "tokens")
    tokenfiles.write_token_files(_documents(spark, root), _tokenizer("word_bpe_49k.json"),
                                 folder, END_OF_DOCUMENT)
    return tokenfiles.read_token_files(spark, folder).select(
        "doc_id", "start", lexicon.token_count().alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every text, learned from the labels of four fifths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _documents(spark, root).select("doc_id", "text", held_out.alias("held_out"))
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.fit(toxicity.labelled_texts(docs, labels.where(~held_out)))
    return toxicity.score_documents(docs, model).select(
        "doc_id", F.coalesce("held_out", F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def predict_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every text, learned from three quarters of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = _documents(spark, root).select("doc_id", "text", "lang", held_out.alias("held_out"))
    network = langid.fit(docs.where(~F.col("held_out")).select("text", "lang"))
    return langid.identify(docs.drop("lang"), network).select(
        "doc_id", F.coalesce("held_out", F.lit(False)).alias("held_out"), "lang_pred", "score")


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words the training mix takes from each document, in the order it first reaches them."""
    plan = mixing.plan_mix(_documents(spark, root), SOURCE_WEIGHTS, MIX_SHARE, MOST_REPEATS)
    first = F.get("moments", F.lit(0))
    return plan.orderBy(first.asc_nulls_last(), "place").select(
        "doc_id", "size", "source_size", "target", "taken", "source", first.alias("first_moment"))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines and sentences that repeat an earlier passage."""
    return repeats.remove_repeated_lines(_documents(spark, root))


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Spans of personal data in every text: those with a known form, and those found by context."""
    found = identifiers.find_identifiers(_documents(spark, root))
    count = lambda rank: F.size(F.filter("seeds", lambda s: s["rank"] == rank)).cast("long")
    return found.select(
        "doc_id", *(count(k).alias(f"n_{kind}") for k, kind in enumerate(identifiers.KINDS, 1)),
        F.sha2(identifiers.spans_text(F.col("seeds")).cast("binary"), 256).alias("base_sha256"),
        identifiers.spans_text(F.sort_array(F.concat("seeds", "found"))).alias("spans"))


def search_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest whole-number inner products of every hundredth vector with all others."""
    whole = F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")).cast("double"))
    # floor would turn a value that is not a number into one
    table = spark.read.parquet(f"{root}/embeddings.parquet").where(vectors.usable("embedding"))
    return topk.top_products(table.withColumn("v", whole), F.col("vec_id") % 100 == 0)


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The class of near or exact copies that each document belongs to."""
    return neardup.near_duplicates(_documents(spark, root)).select("doc_id", "class_id", "kept")


def link_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of vectors that point nearly the same way."""
    return veclinks.near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document stand in ten-word windows of benchmark items, and of which."""
    found = overlap.find_benchmark_overlap(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
    names = F.array_join(F.array_sort(F.transform("overlap.items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "overlap.n_words", overlap.covered_words().alias("n_hit"),
        F.size("overlap.items").cast("long").alias("n_items"), F.sha2(names.cast("binary"), 256).alias("items_sha256"),
        (F.size("overlap.spans") > 0).alias("contaminated"))
