"""Remove boilerplate lines: lines that stand on many distinct sites.

The spread of a line is its number of distinct sites.  HyperLogLog sketches of
the sites, one per line hash, merge by aggregation, so a line that fills a third
of the corpus is one small row per task.  Lines whose estimate lies near the
threshold are counted exactly before the decision.

A document that consists of such lines and hardly any words of its own is mostly a
copy of another document, not a page with boilerplate around its own content.  Its lines
stay, for near-duplicate removal to decide on, except those that are boilerplate elsewhere:
lines on enough sites and for the greater part in documents with words of their own.  Words
are compared in pairs, so that a copied line with a changed word does not pass for new content.

Defined cases: a null site counts as no site, a null text stays null, blank lines
are never removed, repeated rows are treated alike, an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from xdrlens.llm.tables import WORD_PATTERN, discard, read_documents, row_key, stored

MIN_SITES = 10
SKETCH_LG_K = 10
# Documents that share all but this part each are 85% alike: 0.92 / 1.08.
COPY_OWN_SHARE = 0.08


def _line_hashes(text: Column) -> Column:
    """A hash per line without its outer blanks; null for a blank line."""
    return F.transform(F.split(text, "\n"), lambda line: F.when(line.rlike(WORD_PATTERN), F.xxhash64(F.trim(F.regexp_replace(line, r"[\t\r]", " ")))))


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Hashes of lines on at least ``min_sites`` distinct sites, from rows (line, site)."""
    lines = lines.where(F.col("site").isNotNull())
    margin = 3 * 1.04 / 2 ** (lg_k / 2)
    spread = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(lg_k))).alias("sites"))
    likely = stored(spread.where(F.col("sites") >= min_sites * (1 - margin) - 1))
    near = F.col("sites") <= min_sites * (1 + margin) + 1
    exact = lines.join(likely.where(near).select("line"), "line", "left_semi").distinct().groupBy("line").count()
    return likely.where(~near).select("line").unionByName(exact.where(F.col("count") >= min_sites).select("line"))


def _word_pairs(line: Column) -> Column:
    """Hashes of a line's neighbouring words; of the word itself if there is only one."""

    def hashes(words: Column) -> Column:
        pairs = F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda word, following: F.xxhash64(word, following))
        return F.slice(pairs, F.lit(1), F.greatest(F.size(words) - 1, F.lit(1)))

    # The line is split once, not once a pair: some texts are a single line of many thousand words.
    return F.transform(F.array(F.regexp_extract_all(line, F.lit(WORD_PATTERN), F.lit(0))), hashes)[0]


def shared_places(hits: DataFrame) -> DataFrame:
    """Documents that are for the greater part widespread lines, from rows (__key, chars, place, line, length) of such lines.

    ``shared`` has the places of all these lines, ``first`` the places of those that no other document stands for.
    """
    mostly = hits.groupBy("__key").agg(F.max("chars").alias("chars"), F.sum("length").alias("shared")).where("2 * shared > chars").select("__key")
    own = hits.join(mostly.hint("merge"), "__key", "left_semi").select("__key", "place", "line")
    # A widespread line stands in many documents; its words are taken from one of them.
    first = own.groupBy("line").agg(F.min(F.struct("__key", "place")).alias("at")).select("at.*", F.col("at.place").alias("first"))
    every = own.select("__key", "place", F.lit(None).cast("int").alias("first")).unionByName(first)
    return every.groupBy("__key").agg(F.collect_set("place").alias("shared"), F.collect_set("first").alias("first"))


def copied_documents(docs: DataFrame, own_share: float = COPY_OWN_SHARE) -> DataFrame:
    """Keys of rows (__key, text, shared, first) with at most ``own_share`` of their word pairs outside the shared lines' pairs.

    ``shared`` and ``first`` are those of ``shared_places``.
    """
    lines = docs.select("__key", "shared", "first", F.transform(F.split("text", "\n"), _word_pairs).alias("pairs"))
    at = lambda places: F.flatten(F.transform(places, lambda place: F.col("pairs")[place]))
    others = F.array_except(F.sequence(F.lit(0), F.size("pairs") - 1), "shared")
    counted = lines.select("__key", F.size(F.array_distinct(F.flatten("pairs"))).alias("total"), F.array_distinct(at(others)).alias("others"), at(F.col("first")).alias("known"))
    counted = stored(counted)
    known = counted.select(F.explode("known").alias("pair")).distinct()
    own = counted.select("__key", F.explode("others").alias("pair")).join(known, "pair", "left_anti").groupBy("__key").agg(F.count(F.lit(1)).alias("own"))
    return counted.select("__key", "total").join(own, "__key", "left").where(F.coalesce("own", F.lit(0)) <= own_share * F.col("total")).select("__key")


def lines_to_cut(hits: DataFrame, copies: DataFrame, min_sites: int) -> DataFrame:
    """Rows (__key, __hits): the lines that each document loses, from rows (__key, site, line) of widespread lines.

    Documents in ``copies`` lose only lines that are boilerplate in others.
    """
    marked = hits.join(copies.withColumn("copy", F.lit(True)), "__key", "left")
    others = marked.where("copy is null")
    shares = marked.groupBy("line").agg((2 * F.count_if(F.col("copy").isNull()) >= F.count(F.lit(1))).alias("mostly")).where("mostly").select("line")
    boilerplate = widespread_lines(others.select("line", "site"), min_sites).join(shares, "line").withColumn("everywhere", F.lit(True)).select("line", "everywhere")
    lost = marked.join(boilerplate, "line", "left").where("copy is null or everywhere")
    return lost.groupBy("__key").agg(F.collect_set("line").alias("__hits"))


def remove_widespread_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """Cut widespread lines from ``text``; add ``n_lines`` and ``n_removed``.

    Copies of other documents, see ``copied_documents``, keep the lines that they share with these alone.
    """
    own = row_key("doc_id", "text").alias("__key")
    keyed = docs.withColumn("__key", own)
    found = F.arrays_zip(_line_hashes(F.col("text")).alias("line"), F.transform(F.split("text", "\n"), F.length).alias("length"))
    # Hashed and measured before lines are made rows of their own, so each text is read once.
    measured = docs.where(F.col("text").isNotNull()).select(own, F.col(site).alias("site"), F.length("text").alias("chars"), found.alias("lines"))
    placed = measured.select("__key", "site", "chars", F.posexplode("lines").alias("place", "of"))
    lines = stored(placed.select("__key", "site", "chars", "place", "of.*").where("line is not null"))
    found = stored(widespread_lines(lines.select("line", "site"), min_sites))
    hits = stored(lines.join(found, "line"))
    # Texts are merged with keys at every size: how many documents hold such lines grows with the corpus.
    texts = stored(keyed.select("__key", "text").join(shared_places(hits).hint("merge"), "__key").dropDuplicates(["__key"]))
    lost = stored(lines_to_cut(hits.select("__key", "site", "line").distinct(), copied_documents(texts), min_sites))
    discard(lines, hits, found, texts)

    parts = F.arrays_zip(F.split("text", "\n").alias("line"), _line_hashes(F.col("text")).alias("hash"))
    kept = F.filter(parts, lambda part: ~F.coalesce(F.array_contains(F.col("__hits"), part["hash"]), F.lit(False)))
    left = F.when(F.col("__hits").isNotNull(), F.transform(kept, lambda part: part["line"]))
    n_lines = F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long")
    cut = keyed.join(lost.hint("merge"), "__key", "left").withColumns({"n_lines": n_lines, "__left": left})
    return cut.withColumns(
        {"n_removed": F.coalesce(F.col("n_lines") - F.size("__left"), F.lit(0)).cast("long"), "text": F.coalesce(F.array_join("__left", "\n"), "text")}
    ).drop("__key", "__hits", "__left")


def boilerplate_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that stand on ten or more sources."""
    return remove_widespread_lines(read_documents(spark, folder).select("doc_id", "source", "text"))
