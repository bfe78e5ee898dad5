"""Mix document sources to target weights by choosing how often each document is taken.

A source whose target is 1.4 times its size takes every document once and a
further 40% of its words from documents taken twice.  Which documents get the
extra copy is decided by pivotal rounding: two documents with fractional copies
meet, and one gives words to the other at random until one of the two has a
whole number of copies.  The expected copies of every document stay what they
were, and the words taken from a source miss its target by at most half a document.

Documents meet in blocks of a few hundred, spread by hash, so a source that
holds a third of all rows is many blocks.  The one undecided document of each
block goes on to the next round, until every source has one left, which takes
the nearest whole number.  A source's largest documents are decided first, and the
others make up for the words by which those miss their share.

Defined cases: a null source is a source of its own, ordered last.  A document
without words takes no part and gives no words.  Repeated rows are drawn one by
one.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from xdrlens.llm.tables import WORD_PATTERN, read_documents, row_key, stored
from xdrlens.operators.ordering import global_position

BLOCK_ROWS = 256
# Documents of more than so many times their source's mean size are decided first.
LARGE = 4


def source_targets(sources: DataFrame, total: float | None = None, max_repeats: float = 3.0) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size, weight).

    The targets share ``total`` (default: all sizes) in proportion to the weights.
    None exceeds ``max_repeats`` times its source's size; what it leaves goes to
    the others by weight.  Each round is one aggregate over the source table.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    if total is None:
        total = float(sources.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        at_limit = (limit <= F.lit(level) * F.col("weight")) if full >= 0 else F.lit(False)
        held, weight, count = sources.agg(
            F.sum(F.when(at_limit, limit).otherwise(0.0)), F.sum(F.when(~at_limit, F.col("weight")).otherwise(0.0)), F.count_if(at_limit)
        ).first()
        if count == full or not weight:
            break
        level, full = (total - held) / weight, count
    return sources.withColumn("target", F.least(limit, F.lit(level) * F.col("weight")))


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _meet(a: Column, b: Column, seed: int) -> Column:
    """Move words between two fractional documents until one is whole: (settled, carried on)."""
    words_a, words_b = a["size"] * a["part"], b["size"] * b["part"]
    room_a, room_b = a["size"] - words_a, b["size"] - words_b
    moves = F.struct(
        words_a.alias("words_a"), words_b.alias("words_b"), room_a.alias("room_a"), room_b.alias("room_b"),
        F.least(words_a, room_b).alias("a_gives"), F.least(words_b, room_a).alias("b_gives"),
        (F.pmod(F.xxhash64(a["key"], b["key"], F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))).alias("draw"),
    )

    def whole(row: Column, extra: int) -> Column:
        return row.withField("part", F.lit(float(extra)))

    def rest(row: Column, words: Column) -> Column:
        return row.withField("part", F.greatest(F.lit(0.0), F.least(F.lit(1.0), words / row["size"])))

    def outcome(m: Column) -> Column:
        pair = lambda settled, carried: F.struct(settled.alias("settled"), carried.alias("carried"))
        gives = m["draw"] * (m["a_gives"] + m["b_gives"]) < m["b_gives"]
        return (
            F.when(gives & (m["words_a"] <= m["room_b"]), pair(whole(a, 0), rest(b, m["words_b"] + m["words_a"])))
            .when(gives, pair(whole(b, 1), rest(a, m["words_a"] - m["room_b"])))
            .when(m["words_b"] <= m["room_a"], pair(whole(b, 0), rest(a, m["words_a"] + m["words_b"])))
            .otherwise(pair(whole(a, 1), rest(b, m["words_b"] - m["room_a"])))
        )

    return _let(moves, outcome)


def _settle_block(rows: Column, seed: int) -> Column:
    """Fold a block's rows, largest first, into (settled rows, one row carried on)."""

    def step(state: Column, row: Column) -> Column:
        return _let(
            _meet(state["carried"], row, seed),
            lambda m: F.struct(F.concat(state["settled"], F.array(m["settled"])).alias("settled"), m["carried"].alias("carried")),
        )

    start = F.struct(F.slice(rows, 1, 0).alias("settled"), rows[0].alias("carried"))
    return F.aggregate(F.slice(rows, F.lit(2), F.size(rows)), start, step)


def round_copies(docs: DataFrame, seed: int = 17) -> DataFrame:
    """Turn fractional ``copies`` into whole numbers per row of (doc_id, source, size, copies).

    Returns the rows with ``copies`` long, one of the two whole numbers around
    the fraction.  The choice depends on ids and sizes only, so reruns agree.
    """
    base = docs.withColumn("base", F.floor("copies")).withColumn("part", F.col("copies") - F.col("base"))
    drawn = (F.col("part") > 0) & (F.col("size") > 0)
    kept = [c for c in docs.columns if c != "copies"]
    done = base.where(~drawn).select(*kept, F.col("base").alias("copies"))
    row = F.struct(
        F.col("size").cast("double").alias("size"), F.col("part"), row_key("doc_id", "size").alias("key"), F.struct(*kept, "base").alias("row")
    )
    open_rows = base.where(drawn).select("source", row.alias("r"))
    count = open_rows.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    blocks, level = 1, 0
    while blocks * BLOCK_ROWS < 2 * count:
        blocks *= 2
    results = [done]
    while True:
        slot = F.pmod(F.xxhash64(F.col("r.key"), F.lit(level)), F.lit(blocks))
        folded = open_rows.groupBy("source", slot.alias("slot")).agg(F.sort_array(F.collect_list("r"), asc=False).alias("rows"))
        folded = stored(folded.select("source", _settle_block(F.col("rows"), seed).alias("f")))
        results.append(folded.select(F.explode("f.settled").alias("r")).select("r.row.*", "r.part"))
        open_rows = folded.select("source", F.col("f.carried").alias("r"))
        if blocks == 1:
            break
        blocks, level = max(1, 2 * blocks // BLOCK_ROWS), level + 1
    results.append(open_rows.select("r.row.*", F.round("r.part").alias("part")))
    out = results[0]
    for part in results[1:]:
        out = out.unionByName(part.select(*kept, (F.col("base") + F.col("part").cast("long")).alias("copies")))
    return out


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, max_repeats: float = 3.0, seed: int = 17) -> DataFrame:
    """How often to take each document so that the sources reach their target weights.

    ``docs`` has doc_id, source and text; ``weights`` has source and weight.
    Without weights, the sources in code point order weigh 1, 2, 3, repeating.
    Returns doc_id, source, size (words), source_size, target (words wanted of
    the source), copies, and taken (words taken, copies counted).
    """
    sizes = stored(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size")))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean_size"))
    if weights is None:
        placed = global_position(sources, [F.col("source").asc_nulls_last()], "place")
        sources = placed.withColumn("weight", (F.col("place") % 3 + 1).cast("double")).drop("place")
    else:
        given = weights.select(F.col("source").alias("given"), F.col("weight").cast("double"))
        sources = sources.join(given, F.col("source").eqNullSafe(F.col("given")), "left").drop("given").fillna(0.0, ["weight"])
    targets = source_targets(stored(sources), max_repeats=max_repeats).drop("weight").withColumnRenamed("source", "of_source")
    fraction = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    wanted = sizes.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source").withColumn("copies", fraction)
    large = F.col("size") > LARGE * F.col("mean_size")
    first = stored(round_copies(wanted.where(large), seed))
    missed = F.sum((fraction - F.col("copies")) * F.col("size"))
    misses = first.groupBy(F.col("source").alias("of_source")).agg(missed.alias("missed"), F.sum("size").alias("large_size"))
    rest = wanted.where(~large).join(misses, F.col("source").eqNullSafe(F.col("of_source")), "left")
    made_up = F.coalesce(F.col("missed") / F.nullif(F.col("source_size") - F.col("large_size"), F.lit(0)), F.lit(0.0))
    copies = F.greatest(F.lit(0.0), F.least(F.lit(float(max_repeats)), F.col("copies") + made_up))
    rest = rest.withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(F.col("copies"))).select(*wanted.columns)
    taken = first.unionByName(round_copies(rest, seed))
    return taken.drop("mean_size").withColumn("taken", F.col("copies") * F.col("size"))


def mixed_documents(docs: DataFrame, weights: DataFrame | None = None, max_repeats: float = 3.0, seed: int = 17) -> DataFrame:
    """The mixed corpus itself: every document as often as the mix takes it, with its own columns."""
    keyed = docs.withColumn("__key", row_key("doc_id", "source", "text"))
    copies = mix_sources(docs.select(F.struct("doc_id", row_key("doc_id", "source", "text").alias("k")).alias("doc_id"), "source", "text"), weights, max_repeats, seed)
    copies = copies.groupBy(F.col("doc_id.k").alias("__key")).agg(F.max("copies").alias("__copies"))
    out = keyed.join(copies, "__key").where("__copies > 0")
    return out.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int")))).select(*[F.col(f"`{c}`") for c in docs.columns])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents to source weights 1, 2, 3, repeating."""
    return mix_sources(read_documents(spark, folder)).select("doc_id", "size", "source_size", "target", "taken", "copies")
