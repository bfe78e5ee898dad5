"""Link vectors with a high cosine, by an epsilon grid order join.

Unit vectors with a cosine of at least ``t`` lie at most ``sqrt(2 - 2t)`` apart, also
after projection on any axes.  The vectors are sorted by the grid cells in which their
leading principal dimensions fall, and the sequence is cut into intervals.  Starting from
the whole sequence, intervals are joined level by level: of a pair, only those parts go on
whose bounding boxes in the leading dimensions are near enough.  The pairs of intervals that
remain are compared by matrix products, again part by part.

Equal vectors are joined into one beforehand.  A pair of intervals returns link counts and a
spanning set of links, never all pairs, so a dense group of copies stays small.

Defined cases: a vector that is null, zero, or holds a null or a number that is not finite
links with nothing.  A shorter vector counts as padded with zeros.  Rows that share an id are
one vector of a component, and each has its own links.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xdrlens.llm.components import connected_components, unite
from xdrlens.llm.tables import stored
from xdrlens.sources.tables import table_path

INTERVAL_ROWS = 4096
LEAF_ROWS = 512
AXES = 8
CELLS_PER_REACH = 4
# An interval's number holds its range partition and, in the last SEQUENCE_BITS, its place there.
SEQUENCE_BITS = 18
FANOUT_BITS = 6


def _units(packed: list[bytes], size: int) -> np.ndarray:
    values = np.frombuffer(b"".join(packed), np.float64).reshape(-1, size)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def pack_vectors(vectors: DataFrame, size: int) -> DataFrame:
    """Rows (vec_id, digest, packed): the numbers as doubles; digest and packed are null for a vector that can't link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed, digests = [], []
            for named, value in zip(batch.column(0).is_valid().to_pylist(), batch.column(1), strict=True):
                own = np.zeros(size)
                usable = named and value.is_valid and value.values.null_count == 0
                if usable:
                    own[: len(value.values)] = value.values.to_numpy(zero_copy_only=False)
                    usable = bool(np.isfinite(own).all() and own.any())
                own += 0.0  # one zero only
                packed.append(own.tobytes() if usable else None)
                digests.append(hashlib.blake2b(own, digest_size=16).digest() if usable else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.binary()), pa.array(packed, pa.binary())], ["vec_id", "digest", "packed"])

    return vectors.select("vec_id", F.col("embedding").cast("array<double>")).mapInArrow(run, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, digest binary, packed binary")


def principal_axes(vectors: DataFrame, size: int, count: int = AXES) -> np.ndarray:
    """The leading principal axes of packed vectors, from second moments added up on the executors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                units = _units(batch.column(0).to_pylist(), size)
                total += units.T @ units
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array([r.tobytes() for r in total], pa.binary())], ["line", "sums"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, sums in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                lines[line] = lines.get(line, 0) + np.frombuffer(sums)
        yield pa.RecordBatch.from_arrays([pa.array(list(lines), pa.int32()), pa.array([v.tobytes() for v in lines.values()], pa.binary())], ["line", "sums"])

    moments = np.zeros((size, size))
    for row in vectors.select("packed").mapInArrow(add, "line int, sums binary").repartition("line").mapInArrow(merge, "line int, sums binary").collect():
        moments[row.line] = np.frombuffer(row.sums)
    return np.linalg.eigh(moments)[1][:, ::-1][:, :count]


def grid_intervals(vectors: DataFrame, axes: np.ndarray, reach: float, rows: int = INTERVAL_ROWS) -> DataFrame:
    """Sort rows (id, digest, copies, packed) in epsilon grid order and cut them into intervals, one row each.

    Returns interval, ids, digests, copies, packed and the bounding box (low, high) on the leading axes.
    """
    size, kind = len(axes), vectors.schema["id"].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = np.floor(_units(batch.column(3).to_pylist(), size) @ axes * (CELLS_PER_REACH / reach)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(cells), pa.list_(pa.int32()))], [*batch.schema.names, "cell"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held = TaskContext.get().partitionId() << SEQUENCE_BITS, []

        def interval(table: pa.Table) -> pa.RecordBatch:
            nonlocal number
            packed = table.column("packed").to_pylist()
            at = _units(packed, size) @ axes
            fields = [[number], *[[table.column(c).to_pylist()] for c in ("id", "digest", "copies")], [b"".join(packed)], [at.min(0).tolist()], [at.max(0).tolist()]]
            number += 1
            return pa.RecordBatch.from_arrays([pa.array(f, t) for f, t in zip(fields, types, strict=True)], names)

        types = None
        for batch in batches:
            types = types or [pa.int64(), pa.list_(batch.schema.field("id").type), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.binary(), *[pa.list_(pa.float64())] * 2]
            held.append(batch)
            while sum(b.num_rows for b in held) >= rows:
                table = pa.Table.from_batches(held)
                yield interval(table.slice(0, rows))
                held = table.slice(rows).to_batches()
        if sum(b.num_rows for b in held):
            yield interval(pa.Table.from_batches(held))

    names = ["interval", "ids", "digests", "copies", "packed", "low", "high"]
    listed = vectors.select("id", "digest", "copies", "packed").mapInArrow(place, f"id {kind}, digest binary, copies bigint, packed binary, cell array<int>")
    ordered = listed.repartitionByRange("cell", "digest").sortWithinPartitions("cell", "digest")
    return ordered.mapInArrow(cut, f"interval bigint, ids array<{kind}>, digests array<binary>, copies array<bigint>, packed binary, low array<double>, high array<double>")


def near_intervals(intervals: DataFrame, reach: float) -> DataFrame:
    """Pairs (a, b), a <= b, of intervals whose boxes are at most ``reach`` apart, found from the whole sequence downwards."""
    boxes = intervals.select(F.col("interval").alias("part"), "low", "high")
    levels = [boxes]
    while (levels[-1].agg(F.max("part")).first()[0] or 0) > 0:
        ends = [F.array(*[f(F.col(c)[i]) for i in range(AXES)]).alias(c) for f, c in ((F.min, "low"), (F.max, "high"))]
        levels.append(stored(levels[-1].groupBy(F.shiftright("part", FANOUT_BITS).alias("part")).agg(*ends)))
    gaps = F.zip_with(F.zip_with("low", "high_b", lambda x, y: x - y), F.zip_with("low_b", "high", lambda x, y: x - y), lambda x, y: F.greatest(x, y, F.lit(0.0)))
    apart = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
    pairs = levels[-1].select(F.col("part").alias("a"), F.col("part").alias("b"))
    for level in reversed(levels[:-1]):
        parts = level.withColumn("up", F.shiftright("part", FANOUT_BITS))
        left = parts.select(F.col("up").alias("a"), F.col("part").alias("next_a"), "low", "high")
        right = parts.select(F.col("up").alias("b"), F.col("part").alias("next_b"), F.col("low").alias("low_b"), F.col("high").alias("high_b"))
        near = pairs.join(left, "a").join(right, "b").where("next_a <= next_b").where(apart <= reach * reach)
        pairs = stored(near.select(F.col("next_a").alias("a"), F.col("next_b").alias("b")))
    return pairs


def compare_intervals(left: np.ndarray, right: np.ndarray | None, weights: np.ndarray, axes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Link counts and common labels of the rows of two intervals of unit vectors, or of one with itself.

    Rows of ``right`` follow those of ``left``.  Links within an interval count only where ``right`` is None.
    """
    rows = left if right is None else np.vstack([left, right])
    at, reach = rows @ axes, 2 - 2 * threshold + 1e-9
    counts, labels = np.zeros(len(rows), np.int64), np.arange(len(rows))
    whole = (0, len(left))
    todo = [(whole, whole if right is None else (len(left), len(rows)))]
    while todo:
        a, b = todo.pop()
        one, two = at[slice(*a)], at[slice(*b)]
        gap = np.maximum(np.maximum(one.min(0) - two.max(0), two.min(0) - one.max(0)), 0)
        if gap @ gap > reach:
            continue
        if max(a[1] - a[0], b[1] - b[0]) > LEAF_ROWS:
            halves = [[(s, (s + e) // 2), ((s + e) // 2, e)] if e - s > LEAF_ROWS else [(s, e)] for s, e in (a, b)]
            todo += [(x, y) for x in halves[0] for y in halves[1] if a != b or x <= y]
            continue
        linked = rows[slice(*a)] @ rows[slice(*b)].T >= threshold
        if a == b:
            np.fill_diagonal(linked, False)
        if linked.any():
            counts[slice(*a)] += linked @ weights[slice(*b)]
            if a != b:
                counts[slice(*b)] += weights[slice(*a)] @ linked
            i, j = np.nonzero(linked)
            unite(labels, i + a[0], j + b[0])
    return counts, labels


def join_vectors(vectors: DataFrame, threshold: float = 0.9, interval_rows: int = INTERVAL_ROWS) -> DataFrame:
    """Rows (vec_id, n_links, component_id) for vectors (vec_id, embedding) that link from a cosine of ``threshold``."""
    spark, kind = vectors.sparkSession, vectors.schema["vec_id"].dataType.simpleString()
    size = max(vectors.agg(F.max(F.size("embedding"))).first()[0] or 0, AXES)
    packed = stored(pack_vectors(vectors, size))
    distinct = stored(
        packed.where("digest is not null").groupBy("digest").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("packed").alias("packed"))
    )
    axes, reach = principal_axes(distinct, size), float(np.sqrt(2 - 2 * threshold)) + 1e-9
    intervals = stored(grid_intervals(distinct, axes, reach, interval_rows))
    pairs = near_intervals(intervals, reach)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                a, b, ids, digests, copies, units, ids_b, digests_b, copies_b, units_b = (c[row].as_py() for c in batch.columns)
                left, right = _units([units], size), None
                if a != b:
                    ids, digests, copies, right = ids + ids_b, digests + digests_b, copies + copies_b, _units([units_b], size)
                counts, labels = compare_intervals(left, right, np.array(copies), axes, threshold)
                found = np.flatnonzero(counts)
                columns = [pa.array([values[i] for i in at], t) for values, at, t in ((digests, found, pa.binary()), (ids, found, batch.schema.field("ids").type.value_type), (ids, labels[found], batch.schema.field("ids").type.value_type))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(counts[found])], ["digest", "a", "b", "links"])

    sides = [intervals.select(F.col("interval").alias(s), *[F.col(c).alias(c + end) for c in ("ids", "digests", "copies", "packed")]) for s, end in (("a", ""), ("b", "_b"))]
    columns = ["a", "b", "ids", "digests", "copies", "packed", "ids_b", "digests_b", "copies_b", "packed_b"]
    found = stored(pairs.join(sides[0], "a").join(sides[1], "b").select(*columns).mapInArrow(compare, f"digest binary, a {kind}, b {kind}, links bigint"))
    counts = found.groupBy("digest").agg(F.sum("links").alias("links"))
    joined = distinct.select("digest", "id", "copies").join(counts, "digest", "left").join(connected_components(found.select("a", "b")), F.col("id") == F.col("node"), "left")
    result = joined.where("copies > 1 or links > 0 or component is not null").select("digest", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("component", "id").alias("component"))
    return packed.select("vec_id", "digest").join(result, "digest", "left").select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more; the smallest id of each group is kept."""
    joined = join_vectors(spark.read.parquet(table_path(folder, "embeddings")))
    return joined.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
