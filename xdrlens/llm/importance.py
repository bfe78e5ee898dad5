"""Draw documents that resemble a target text collection, by importance resampling.

A document's features are its words and its pairs of neighbouring words, hashed to a fixed
number of buckets.  A bucket's gain is the logarithm of how much more often the target
holds it than the documents do, and a document's weight is the mean gain of its features.
Gumbel noise, which depends on the id alone, turns the highest scores into a random draw in
which likelier documents come first.

Texts are handled a batch at a time by Arrow kernels: lower case, split, and dictionary.
Pairs are formed from shifted dictionary indices, so each distinct pair is hashed once.

Defined cases: a text that is null or has no word has no features and weight 0.  A null id
draws its noise as an empty id.  Repeated rows are counted and drawn one by one.  An empty
table gives an empty result, and an empty target gives every bucket a gain by the documents alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xdrlens.llm.tables import read_documents, stored
from xdrlens.llm.words import row_slices
from xdrlens.operators.ordering import global_position
from xdrlens.sources.tables import table_path

BUCKETS = 10_000
# All ASCII characters but digits and lower-case letters separate words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def feature_buckets(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word and pair of neighbouring words, and the row of the text that holds it."""
    own = texts.cast(pa.large_string()).take(pa.array(np.arange(len(texts))))  # ascii_lower misreads slices of longer arrays
    split = pc.split_pattern_regex(pc.ascii_lower(own), BETWEEN_WORDS)
    words, rows = pc.list_flatten(split), pc.list_parent_indices(split)
    filled = pc.greater(pc.binary_length(words), 0)
    coded, rows = words.filter(filled).dictionary_encode(), rows.filter(filled).to_numpy()
    index, names = coded.indices.to_numpy().astype(np.int64), [w.encode() for w in coded.dictionary.to_pylist()]
    hashes = np.array([crc32(name) for name in names], np.int64)
    # A pair's hash goes on from that of its first word and the blank behind it.
    begun = [crc32(b" ", h) for h in hashes.tolist()]
    beside = rows[1:] == rows[:-1]
    pairs = pa.array((index[:-1] * len(names) + index[1:])[beside]).dictionary_encode()
    first, second = np.divmod(pairs.dictionary.to_numpy(), max(len(names), 1))
    pair_hashes = np.array([crc32(names[b], begun[a]) for a, b in zip(first.tolist(), second.tolist(), strict=True)], np.int64)
    found = np.concatenate([hashes[index], pair_hashes[pairs.indices.to_numpy()]]) % buckets
    return found, np.concatenate([rows, rows[1:][beside]])


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall in each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in row_slices(batch, 0):
                held += np.bincount(feature_buckets(part.column(0), buckets)[0], minlength=buckets)
        filled = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(held[filled])], ["bucket", "found"])

    counts = np.zeros(buckets, np.int64)
    for r in texts.select("text").mapInArrow(run, "bucket bigint, found bigint").groupBy("bucket").agg(F.sum("found").alias("found")).collect():
        counts[r["bucket"]] = r["found"]
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the logarithm of each bucket's share in the target over that in the documents, floored."""
    buckets, of_documents, of_target = len(documents), float(documents.sum()), float(target.sum())
    shares = zip(documents.astype(float).tolist(), target.astype(float).tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((t + 1) * (of_documents + buckets) / ((s + 1) * (of_target + buckets)))) for s, t in shares], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """Rows (doc_id, n_words, n_features, weight) for rows (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, 1):
                found, rows = feature_buckets(part.column(1), len(gains))
                order = np.argsort(rows, kind="stable")
                features = np.bincount(rows, minlength=part.num_rows)
                ends = np.cumsum(features)
                sums = np.concatenate([[0], np.cumsum(gains[found[order]])])
                weight = (sums[ends] - sums[ends - features]) // np.maximum(features, 1)
                # n words have n - 1 pairs.
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c.astype(np.int64)) for c in ((features + 1) // 2, features, weight))], ["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7, buckets: int = BUCKETS) -> DataFrame:
    """Rows (doc_id, n_features, weight, score, rank); ``rank`` is null for documents that are not drawn.

    ``percent`` of the documents with at least ``least_words`` words are drawn.  ``docs`` has
    doc_id and text, ``target`` has text.
    """
    weighed = weigh_documents(docs, bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets)))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = (F.conv(F.substr(digest, F.lit(1), F.lit(8)), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = stored(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(draw)))))
    able = scored.where(F.col("n_words") >= least_words)
    drawn = able.count() * percent // 100
    ranked = global_position(able.select("doc_id", "n_features", "weight", "score"), [F.desc("score"), F.asc("doc_id"), F.asc("n_features")], "rank", start=1)
    rest = scored.where(F.col("n_words") < least_words).select("doc_id", "n_features", "weight", "score", F.lit(None).cast("bigint").alias("rank"))
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(rest)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of the documents so that they resemble the benchmark texts."""
    return resample(read_documents(spark, folder), spark.read.parquet(table_path(folder, "benchmark")))
