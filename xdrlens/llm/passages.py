"""Remove passages that already stand in an earlier document.

A passage is a window of consecutive words.  Every window has an anchor: the
smallest hash among the short runs of words inside it.  Equal windows have equal
anchors, and neighbouring windows mostly share theirs, so a document has few.  A
count-min sketch, merged from the partitions' sketches, bounds from above how many
documents hold a window's anchor and with it the window.  A second pass over the
texts groups exactly the windows that may repeat; none that does is lost.  Of
equal windows, the one in the document with the smallest id stays.

Neighbouring windows with the same anchor form a segment.  Segments are grouped first,
so a passage that stands in thousands of documents is taken apart into windows once.

The sketch has a fixed size, whatever the input.  Where anchors outnumber its
cells, more unique windows reach the exact grouping; the result is the same.

Defined cases: a null text has no words and gives an empty text.  A document
shorter than a window stays whole.  Rows that share an id don't remove each
other's words.  A null id counts as larger than all others.  An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xdrlens.llm.sketches import sketch_keys
from xdrlens.llm.tables import read_documents, row_key, stored
from xdrlens.llm.words import mix, row_slices, run_hashes, word_hashes

WINDOW = 50
ANCHOR = 8
SKETCH_LOG_CELLS = 25
SEGMENT_WINDOWS = 40


def window_anchors(words: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the windows that lie within one text, and the smallest hash of a short run in each."""
    short = min(ANCHOR, window)
    least, reach, span = run_hashes(words, short), 1, window - short + 1
    while 2 * reach <= span:
        least, reach = np.minimum(least[: len(least) - reach], least[reach:]), 2 * reach
    if span > reach:
        least = np.minimum(least[: len(least) - span + reach], least[span - reach :])
    ends = np.repeat(bounds[1:], np.diff(bounds))
    places = np.flatnonzero(np.arange(len(words)) + window <= ends)
    return places, least[places]


def find_repeats(docs: DataFrame, window: int = WINDOW, log_cells: int = SKETCH_LOG_CELLS) -> DataFrame:
    """Windows that also start in a document with a smaller id: rows (doc_id, key, starts, counts).

    ``key`` tells rows apart that share an id; ``starts`` are word places from 0, each
    that of as many consecutive windows as ``counts`` says.
    """
    keyed = docs.select("doc_id", row_key("doc_id", "text").alias("key"), "text").where("text is not null")

    def anchors(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for part in row_slices(batch, 0):
            words, bounds = word_hashes(part.column(0))
            places, least = window_anchors(words, bounds, window)
            text = np.searchsorted(bounds, places, "right")
            new = np.ones(len(places), bool)
            new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
            yield least[new]

    sketch = docs.sparkSession.sparkContext.broadcast(sketch_keys(docs.select("text"), anchors, log_cells, rows=2))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, 2):
                words, bounds = word_hashes(part.column(2))
                places, least = window_anchors(words, bounds, window)
                likely = sketch.value.read(least)
                places, least = places[likely], least[likely]
                if not len(places):
                    continue
                rows = np.searchsorted(bounds, places, "right") - 1
                new = np.ones(len(places), bool)
                new[1:] = (least[1:] != least[:-1]) | (np.diff(places) != 1) | (rows[1:] != rows[:-1])
                run = np.flatnonzero(new)
                since = np.arange(len(places)) - np.repeat(run, np.diff(np.append(run, len(places))))
                starts = np.flatnonzero(since % min(SEGMENT_WINDOWS, window) == 0)
                ends = np.append(starts[1:], len(places))
                hashes = run_hashes(words, window)[places]
                # The first and the last window of a segment overlap or touch, so together they fix all of it.
                whole = mix(hashes[starts] * np.uint64(3) + mix(hashes[ends - 1]) + (ends - starts).astype(np.uint64))
                row = pa.array(rows[starts])
                listed = pa.ListArray.from_arrays(pa.array(np.append(starts, len(places)), pa.int32()), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(row), part.column(1).take(row), pa.array((places - bounds[rows])[starts].astype(np.int32)), pa.array(whole.view(np.int64)), listed],
                    ["doc_id", "key", "start", "segment", "hashes"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    likely = stored(keyed.mapInArrow(segments, f"doc_id {kind}, key bigint, start int, segment bigint, hashes array<bigint>"))
    later = F.expr("doc_id > first or (doc_id is null and first is not null)")
    first = likely.groupBy("segment").agg(F.min("doc_id").alias("first"))
    judged = stored(likely.join(first, "segment").withColumn("later", F.coalesce(later, F.lit(False))).select("doc_id", "key", "start", "later", F.size("hashes").alias("count"), F.when(~F.col("later"), F.col("hashes")).alias("hashes")))
    windows = judged.where("not later").select("doc_id", "key", "start", F.posexplode("hashes").alias("place", "hash")).select("doc_id", "key", (F.col("start") + F.col("place")).alias("start"), "hash")
    first = windows.groupBy("hash").agg(F.min("doc_id").alias("first"))
    single = windows.join(first, "hash").where(later).select("doc_id", "key", "start", F.lit(1).alias("count"))
    found = judged.where("later").select("doc_id", "key", "start", "count").unionByName(single)
    return found.groupBy("doc_id", "key").agg(F.collect_list("start").alias("starts"), F.collect_list("count").alias("counts"))


def remove_repeats(docs: DataFrame, window: int = WINDOW, log_cells: int = SKETCH_LOG_CELLS) -> DataFrame:
    """Cut passages out of ``text`` that an earlier document holds; add ``n_words`` and ``n_removed``.

    The words left are joined by single spaces.  Columns of these names are replaced; others stay.
    """
    docs = docs.drop("n_words", "n_removed")
    repeats = find_repeats(docs, window, log_cells).select(F.col("doc_id").alias("__id"), F.col("key").alias("__key"), F.col("starts").alias("__starts"), F.col("counts").alias("__counts"))
    key = row_key("doc_id", "text")
    joined = docs.join(repeats, docs["doc_id"].eqNullSafe(F.col("__id")) & (key == F.col("__key")), "left")
    others = [c for c in docs.columns if c != "text"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, len(others)):
                texts, counts, removed = [], [], []
                for text, starts, runs in zip(part.column(len(others)).cast(pa.large_binary()).to_pylist(), *part.columns[-2:], strict=True):
                    words = (text or b"").split()
                    counts.append(len(words))
                    if starts.is_valid:
                        edges = np.zeros(len(words) + 1, np.int32)
                        at = starts.values.to_numpy()
                        np.add.at(edges, at, 1)
                        np.add.at(edges, at + runs.values.to_numpy() - 1 + window, -1)
                        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                    removed.append(counts[-1] - len(words))
                    texts.append(b" ".join(words).decode("utf-8", "replace"))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[: len(others)], pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], [*others, "text", "n_words", "n_removed"]
                )

    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in [*others, "text"]) + ", n_words bigint, n_removed bigint"
    return joined.select(*[docs[c] for c in others], docs["text"], "__starts", "__counts").mapInArrow(cut, schema)


def passage_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and a digest of what is left of every document without passages of earlier ones."""
    cut = remove_repeats(read_documents(spark, folder).select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
