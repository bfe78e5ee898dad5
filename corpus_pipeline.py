"""Prepare a corpus of documents for training: filter, clean, deduplicate, mix and pack.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame.  ``folder`` holds the
input tables; ``docs`` has the columns of its ``documents`` table, and so has the result
of every stage but the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xdrlens.llm.line_dedup import remove_widespread_lines
from xdrlens.llm.mixing import mixed_documents
from xdrlens.llm.packing import pack_documents
from xdrlens.llm.shingle_join import join_similar
from xdrlens.llm.tables import discard, read_documents, row_key, stored
from xdrlens.llm.toxicity import fit_from_tables, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not likely toxic."""
    scored = score_toxicity(docs, fit_from_tables(spark, docs, folder))
    return scored.where("score < 0.5").select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that stand on many sources."""
    cut = remove_widespread_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares most shingles; repeated rows and null ids are documents like any other."""
    keyed = docs.withColumn("__key", row_key("doc_id", "text"))
    copies = join_similar(keyed.select(F.col("__key").alias("doc_id"), "text")).where("doc_id != component_id")
    # Merged at every size: the number of copies grows with the corpus.
    kept = keyed.join(copies.select(F.col("doc_id").alias("__key")).hint("merge"), "__key", "left_anti")
    return kept.dropDuplicates(["__key"]).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the source weights ask for."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their token ids and places in sequences of at most 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the documents in ``folder``; each reads what the one before it wrote."""
    docs, before = read_documents(spark, folder), []
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
        discard(*before)
        before = [docs]
    return docs
