"""Corpus jobs: each runs one operator over the tables of a corpus folder.

Every function takes ``(spark, location)``, where ``location`` holds ``documents``, ``labels``,
``benchmark``, ``embeddings`` and ``conversations`` as Parquet, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    bit_slices,
    bpe,
    contamination,
    embeddings,
    infilling,
    language,
    lexical_search,
    lines,
    passages,
    quality,
    simhash,
    toxicity,
)
from shoplens.llm.frames import read_table, stored


def word_vocabulary() -> str:
    """The word vocabulary file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fold(key: str, folds: int) -> Column:
    """A fixed fold of each row by the checksum of its id; null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds, F.lit(0))


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Language and score of every document, from profiles of two thirds of the corpus."""
    documents = read_table(spark, location, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 3) == 1
    profiles = language.learn_profiles(documents.where(~held_out))
    found = language.identify(documents.drop("lang"), profiles, keep_text=False)
    return found.select("doc_id", held_out.alias("held_out"), "language.lang_pred", "language.score")


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Quality score of every document, from preferences within three quarters of the labels."""
    documents = read_table(spark, location, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 4) == 2
    labels = read_table(spark, location, "labels").where(~held_out)
    model = quality.learn_quality(documents, labels)
    scored = quality.score_quality(documents, model, keep_text=False)
    good = (F.col("quality.score") >= quality.GOOD_SCORE).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("quality.score").alias("score"), good.alias("predicted")
    )


def encoded_documents(spark: SparkSession, location: str) -> DataFrame:
    """Token count and checksums of every document's token ids and decoded text."""
    documents = read_table(spark, location, "documents").select("doc_id", "text")
    return bpe.encoding_digests(bpe.encode(documents, word_vocabulary(), keep_text=False))


def toxic_documents(spark: SparkSession, location: str) -> DataFrame:
    """Probability that each document is toxic, and whether it is high enough to act on.

    Junk is judged first, as abuse and junk seldom meet in one text.
    """
    documents = read_table(spark, location, "documents").select("doc_id", "text")
    labels = read_table(spark, location, "labels").withColumn("junk", 1 - F.col("quality"))
    chain = toxicity.learn_chain(documents, labels, ("junk", "toxic"))
    scored = toxicity.score_toxicity(documents, chain, keep_text=False)
    score = F.col("toxicity.toxic")
    return scored.select("doc_id", score.alias("toxic_score"), (score >= toxicity.TOXIC_SCORE).alias("toxic"))


def leaked_benchmark_items(spark: SparkSession, location: str) -> DataFrame:
    """Which benchmark items each document contains."""
    documents = read_table(spark, location, "documents").select("doc_id", "text")
    found = contamination.find_leaks(documents, read_table(spark, location, "benchmark"))
    return found.select(
        "doc_id", (F.size("leaks.items") > 0).alias("contaminated"), "leaks.coverage", "leaks.items"
    )


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, location, "documents"))


def near_duplicate_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Links and near-duplicate group of every embedding within its label."""
    return embeddings.link_embeddings(read_table(spark, location, "embeddings"))


def documents_without_repeated_lines(spark: SparkSession, location: str) -> DataFrame:
    """Every document without the lines that an earlier one has, and how many were taken out."""
    documents = read_table(spark, location, "documents").select("doc_id", "text")
    return lines.remove_repeated_lines(documents).select("doc_id", "lines.*", "text")


def documents_without_repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """How much of every document earlier ones already have, and a checksum of the rest."""
    documents = read_table(spark, location, "documents")
    return passages.remove_repeated_passages(documents, keep_text=False).drop("kept")


def infilling_documents(spark: SparkSession, location: str) -> DataFrame:
    """How every document was rearranged for infilling, with checksums of the output and the text back."""
    documents = read_table(spark, location, "documents").select("doc_id", "text")
    made = infilling.rearrange_documents(documents, keep_text=False).select("doc_id", "infilling.*")
    restored = infilling.restored_text(F.col("output"), F.col("form"))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )


def nearest_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth embedding."""
    vectors = read_table(spark, location, "embeddings").select("vec_id", "embedding")
    index = stored(bit_slices.build_index(vectors))
    return bit_slices.search_index(index, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def benchmark_search(spark: SparkSession, location: str) -> DataFrame:
    """The ten documents that come closest to each benchmark item by their terms."""
    documents = read_table(spark, location, "documents").select("doc_id", "text")
    return lexical_search.rank_documents(documents, read_table(spark, location, "benchmark"))
