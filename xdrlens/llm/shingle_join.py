"""Link documents whose word shingles are nearly the same, exactly and without comparing all pairs.

A document's set holds the hashes of its distinct runs of a few words.  Two
documents link when their sets' intersection is at least a share of their union.

1. A count-min sketch over all shingles bounds how many of a document's shingles
   occur elsewhere.  Where too few do, no link is possible, and the set is dropped.
   A second sketch, over the sets left, repeats this more sharply.
   Equal sets are joined into one, named by the smallest id.
2. Documents are partitioned into groups of similar ones: those that share a rare
   shingle.  Large groups are split into parts of bounded size, twice by different
   hashes, and linked inside the parts, which already joins most copies.
3. The token-group matrix lists the groups that hold each rare shingle.  Two linked
   documents share one of their rarest shingles, so a lookup of these names every
   group that a document can link to.  Groups in which all is joined to the document
   already are left out.  In the others the overlap with the union of the group's
   shingles bounds the overlap with any member, and only a group that passes is opened.

The links join documents into components, named by their smallest id.

Defined cases: a text without words has an empty set and links with nothing; one with
fewer words than a shingle is one shingle as a whole; rows that share an id are one
document of a component; a null id links with nothing; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from xdrlens.llm.components import connected_components
from xdrlens.llm.sketches import sketch_keys
from xdrlens.llm.tables import discard, read_documents, stored
from xdrlens.llm.words import row_slices, run_hashes, word_hashes

PART_TOKENS = 1 << 17
LEAST_LOG_CELLS = 27
BYTES_PER_CELL = 8


def all_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-case word shingles, repeats included, and where each text's begin."""
    words, bounds = word_hashes(texts, lower=True)
    runs = run_hashes(words, size)
    ends = np.repeat(bounds[1:], np.diff(bounds))
    places = np.flatnonzero(np.arange(len(words)) + size <= ends)
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    out = runs[places]
    short = np.flatnonzero((counts == 0) & (np.diff(bounds) > 0))
    if len(short):
        whole = np.array([run_hashes(words[bounds[i] : bounds[i + 1]], int(bounds[i + 1] - bounds[i]))[0] ^ np.uint64(bounds[i + 1] - bounds[i]) for i in short], np.uint64)
        out = np.insert(out, np.concatenate([[0], np.cumsum(counts)])[short], whole)
        counts[short] = 1
    return out, np.concatenate([[0], np.cumsum(counts)])


def least_overlap(size: int, percent: int) -> int:
    """The shingles that a set of ``size`` must share with any set it links to."""
    return -(-percent * size // 100)


def fitting_log_cells(docs: DataFrame) -> int:
    """Size of a sketch, as a power of two, that the shingles of ``docs`` leave about half empty.

    In a full sketch every shingle seems to occur elsewhere, and no set could be dropped.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(LEAST_LOG_CELLS, (size // BYTES_PER_CELL).bit_length())


def _read_set(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint64)


def candidate_sets(docs: DataFrame, size: int, percent: int, log_cells: int) -> DataFrame:
    """Rows (doc_id, n_shingles, digest, tokens); the last two are null where no link is possible."""

    def shingles(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for part in row_slices(batch, 0):
            yield all_shingles(part.column(0), size)[0]

    seen = docs.sparkSession.sparkContext.broadcast(sketch_keys(docs.select("text"), shingles, log_cells))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, 1):
                found, bounds = all_shingles(part.column(1), size)
                shared = seen.value.read(found)
                counts, digests, sets = [], [], []
                for low, high, named in zip(bounds, bounds[1:], part.column(0).is_valid().to_pylist()):
                    own, first = np.unique(found[low:high], return_index=True)
                    open_ = named and len(own) > 0 and np.count_nonzero(shared[low:high][first]) >= least_overlap(len(own), percent)
                    counts.append(len(own))
                    digests.append(hashlib.blake2b(own, digest_size=16).digest() if open_ else None)
                    sets.append(own.tobytes() if open_ else None)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(sets, pa.binary())], ["doc_id", "n_shingles", "digest", "tokens"])

    listed = stored(docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles bigint, digest binary, tokens binary"))
    seen.destroy()
    return listed


def _set_tokens(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    return _joined(_read_set(packed) for packed in batch.column(0).to_pylist())


def still_possible(sets: DataFrame, percent: int, log_cells: int) -> DataFrame:
    """Rows (doc_id, digest, tokens) that can link to another of these rows, by a sketch over their shingles alone."""
    seen = sets.sparkSession.sparkContext.broadcast(sketch_keys(sets.select("tokens"), _set_tokens, log_cells))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (_read_set(packed) for packed in batch.column(2).to_pylist())
            yield batch.filter(pa.array([np.count_nonzero(seen.value.read(own)) >= least_overlap(len(own), percent) for own in found], pa.bool_()))

    likely = stored(sets.mapInArrow(run, sets.schema))
    seen.destroy()
    return likely


def rare_tokens(sets: DataFrame, percent: int, log_cells: int) -> DataFrame:
    """Rows (id, token): each set's rarest shingles, as many as make sure that linked sets have one in common."""

    order = sets.sparkSession.sparkContext.broadcast(sketch_keys(sets.select("tokens"), _set_tokens, log_cells, bits=False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, chosen = [], []
            for row, packed in enumerate(batch.column(1).to_pylist()):
                own = _read_set(packed)
                count = order.value.read(own)
                first = np.lexsort((own, count))[: len(own) - least_overlap(len(own), percent) + 1]
                first = first[count[first] > 1]  # one that no other set holds finds nothing
                rows.append(np.full(len(first), row))
                chosen.append(own[first])
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(chosen).view(np.int64))], ["id", "token"])

    rare = stored(sets.select("id", "tokens").mapInArrow(run, f"id {sets.schema['id'].dataType.simpleString()}, token bigint"))
    order.destroy()
    return rare


def _joined(arrays: Iterator[np.ndarray], most: int = 1 << 20) -> Iterator[np.ndarray]:
    """The same numbers in fewer, longer arrays."""
    held, size = [], 0
    for array in arrays:
        held.append(array)
        size += len(array)
        if size >= most:
            yield np.concatenate(held)
            held, size = [], 0
    if held:
        yield np.concatenate(held)


def _open_group(percent: int):
    """Links between a group's members and the queries sent to it; as few as join what is linked."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        sets = [_read_set(t) for t in frame["tokens"]]
        sizes = np.array([len(s) for s in sets])
        members = np.flatnonzero(frame["member"].to_numpy())
        ids, labels = frame["id"].to_numpy(), pd.factorize(frame["joined"])[0]
        tokens, holders = np.concatenate([sets[i] for i in members]), np.repeat(members, sizes[members])
        order = np.argsort(tokens, kind="stable")
        holders = holders[order]
        union, starts = np.unique(tokens[order], return_index=True)
        starts = np.append(starts, len(tokens))
        links = []
        for row in np.flatnonzero(frame["query"].to_numpy()):
            own = sets[row]
            at = np.searchsorted(union, own)
            at = at[union[np.minimum(at, len(union) - 1)] == own]
            if len(at) < least_overlap(len(own), percent):
                continue
            lengths = starts[at + 1] - starts[at]
            places = np.arange(lengths.sum()) + np.repeat(starts[at] - np.cumsum(lengths) + lengths, lengths)
            shared = np.bincount(holders[places], minlength=len(sets))
            linked = np.flatnonzero((100 * shared >= percent * (sizes + len(own) - shared)) & (labels != labels[row]))
            for label, other in dict(zip(labels[linked], linked)).items():
                links.append((ids[row], ids[other]))
                labels[labels == label] = labels[row]
        return pd.DataFrame(links, columns=["a", "b"])

    return run


def _parts(total: str, most: int) -> Column:
    return F.ceil(F.col(total) / F.lit(float(most))).cast("int")


def link_sets(sets: DataFrame, percent: int, part_tokens: int, log_cells: int) -> DataFrame:
    """Components of distinct sets (id, n, tokens): rows (node, component) for sets with a link."""
    rare = rare_tokens(sets, percent, log_cells)
    smallest = rare.groupBy("token").agg(F.min("id").alias("group"))
    grouped = rare.join(smallest, "token").groupBy("id").agg(F.min("group").alias("group"))
    sized = stored(grouped.join(sets.select("id", "n"), "id"))
    parts = sized.groupBy("group").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("rows")).where("rows > 1").select("group", _parts("total", part_tokens).alias("parts"))
    placed = stored(sized.join(parts, "group", "left"))
    kind = sets.schema["id"].dataType.simpleString()
    opened, part = _open_group(percent), lambda salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.col("parts"))
    inside = placed.where("parts is not null").select("id", "group", part(1).alias("part"))
    inside = inside.unionByName(placed.where("parts > 1").select("id", "group", (-1 - part(2)).alias("part")))
    # Merged at every size: the ids to compare grow with the corpus, like the sets.
    rows = sets.join(inside.hint("merge"), "id").select("group", "part", "id", "tokens", F.col("id").alias("joined"), F.lit(True).alias("member"), F.lit(True).alias("query"))
    near = stored(rows.groupBy("group", "part").applyInPandas(opened, f"a {kind}, b {kind}"))
    joined = connected_components(near)

    known = stored(placed.join(joined, F.col("id") == F.col("node"), "left").select("id", "n", "group", F.when(F.col("parts").isNull(), 0).otherwise(part(1)).alias("part"), F.coalesce("component", "id").alias("joined")))
    held = rare.join(known, "id")
    matrix = held.groupBy("token", "group", "part").agg(F.min("joined").alias("low"), F.max("joined").alias("high"))
    own = held.select("token", "id", "n", "joined", F.col("group").alias("own_group"), F.col("part").alias("own_part"))
    elsewhere = (F.col("group") != F.col("own_group")) | (F.col("part") != F.col("own_part"))
    open_ = elsewhere & ((F.col("low") != F.col("joined")) | (F.col("high") != F.col("joined")))
    wanted = own.join(matrix, "token").where(open_).select("id", "n", "joined", "group", "part").distinct()
    wanted = stored(wanted)
    slices = wanted.groupBy("group", "part").agg(F.sum("n").alias("total")).select("group", "part", _parts("total", 8 * part_tokens).alias("slices"))
    queries = wanted.join(slices, ["group", "part"]).withColumn("slice", F.pmod(F.xxhash64("id"), F.col("slices")))
    members = known.join(slices, ["group", "part"]).withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    both = [
        side.select("group", "part", F.col("slice").cast("int").alias("slice"), "id", "joined", F.lit(member).alias("member"), F.lit(not member).alias("query")) for side, member in ((members, True), (queries, False))
    ]
    far = sets.select("id", "tokens").join(both[0].unionByName(both[1]).hint("merge"), "id").select(*both[0].columns, "tokens").groupBy("group", "part", "slice").applyInPandas(opened, f"a {kind}, b {kind}")
    far = stored(far)  # tasks that chain two Python steps need two workers each
    linked = connected_components(near.unionByName(far))
    discard(far, rare, sized, placed, near, known, wanted)
    return linked


def join_similar(docs: DataFrame, size: int = 5, percent: int = 80, log_cells: int | None = None, part_tokens: int = PART_TOKENS) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id) for documents (doc_id, text).

    Documents link when ``percent`` of the union of their shingles of ``size`` words is shared.
    The sketches have 2**``log_cells`` cells, by default as many as the texts need.
    """
    log_cells = log_cells or fitting_log_cells(docs)
    listed = candidate_sets(docs, size, percent, log_cells)
    likely = still_possible(listed.where("digest is not null").select("doc_id", "digest", "tokens"), percent, log_cells)
    sets = likely.groupBy("digest").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.min_by("tokens", "doc_id").alias("tokens"))
    sets = stored(sets.withColumn("n", F.length("tokens") / 8))
    joined = link_sets(sets.select("id", "n", "tokens"), percent, part_tokens, max(log_cells - 3, 16))
    moved = stored(sets.join(joined, F.col("id") == F.col("node"), "left").where("copies > 1 or component is not null").select("digest", F.coalesce("component", "id").alias("component")))
    discard(likely, sets)
    return listed.join(moved, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their shingles of four words."""
    return join_similar(read_documents(spark, folder), size=4, percent=85)
