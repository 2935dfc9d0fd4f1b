"""Turns raw documents into tokens ready for training, stage by stage.

Every stage takes ``(spark, documents, location)`` and works on all that the stage before it
kept. All but the last return the columns of ``documents``. :func:`run` stores each result as
Parquet in the session's shared checkpoint folder, so a lost executor or a failed stage does not
repeat earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import bpe, contamination, language, lines, simhash
from shoplens.llm.frames import read_table, stored, unused_name
from shoplens.llm.jobs import word_vocabulary


def keep_identified_languages(spark: SparkSession, documents: DataFrame, location: str) -> DataFrame:
    """Drops documents without a recognisable language and fills in missing languages.

    Profiles are learned from the documents that name their language; those keep their entry. If
    there is nothing to learn from, only null texts and texts without a letter are dropped, and
    missing languages stay null.
    """
    profiles = language.learn_profiles(documents)
    if not profiles:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    found = unused_name(documents, "language")
    named = language.identify(documents, profiles, into=found)
    predicted = F.col(f"{found}.lang_pred")
    kept = named.where(predicted != language.UNDETERMINED)
    return kept.withColumn("lang", F.coalesce("lang", predicted)).select(documents.columns)


def drop_repeated_lines(spark: SparkSession, documents: DataFrame, location: str) -> DataFrame:
    """Takes out lines that earlier documents have, and documents of which nothing is left."""
    found = unused_name(documents, "lines")
    cleaned = lines.remove_repeated_lines(documents, into=found)
    emptied = (F.col(f"{found}.n_removed") > 0) & (F.trim(F.replace("text", F.lit("\n"))) == "")
    left = cleaned.where(~F.coalesce(emptied, F.lit(False)))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(documents.columns)


def keep_one_of_near_duplicates(spark: SparkSession, documents: DataFrame, location: str) -> DataFrame:
    """Keeps of each near-duplicate group the document with the smallest id.

    Null ids come last. Documents that share an id are told apart by a hash of their other columns.
    """
    row = unused_name(documents, "row")
    numbered = stored(documents.withColumn(row, F.monotonically_increasing_id()))
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64(*documents.columns), row)
    groups = simhash.near_duplicates(numbered, key=row, shingle=3, most=3).select(row, "component_id")
    ranked = groups.join(numbered.select(row, rank.alias("rank")), row)
    first = ranked.groupBy("component_id").agg(F.min("rank").alias("rank")).select(f"rank.{row}")
    return numbered.join(first, row, "left_semi").select(documents.columns)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, location: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    found = unused_name(documents, "leaks")
    searched = contamination.find_leaks(documents, read_table(spark, location, "benchmark"), into=found)
    return searched.where(F.size(f"{found}.items") == 0).select(documents.columns)


def encode_tokens(spark: SparkSession, documents: DataFrame, location: str) -> DataFrame:
    """The token ids of every document, as numbers joined by spaces, in place of its text."""
    found = unused_name(documents, "encoded")
    encoded = bpe.encode(documents, word_vocabulary(), into=found, keep_text=False)
    return encoded.select(
        "doc_id", "lang", "source", f"{found}.n_tokens", F.col(f"{found}.ids").alias("token_ids")
    )


STAGES = [
    ("language identification", keep_identified_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """All stages over the ``documents`` of a corpus folder."""
    documents = read_table(spark, location, "documents")
    for _, stage in STAGES:
        documents = stored(stage(spark, documents, location))
    return documents
