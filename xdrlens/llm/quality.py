"""Rule-based quality filter: measures of a text and a table of thresholds, as one Spark projection.

Every measure is a built-in Spark expression and every rule is a row of
:data:`RULES`, so a change of thresholds is a change of data, and the whole
filter runs in the scan's own stage without a shuffle.

Defined cases: a null text counts as empty and fails.  Repeated rows are judged
one by one.  An empty table gives an empty result.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from xdrlens.llm.tables import WORD_PATTERN, read_documents

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it with as was on are be this by from or have not at "
    "der die und das von mit sich des auf für ist im dem nicht ein eine als auch "
    "le la les de du et un une est que qui dans pour par sur au pas avec ce "
    "el los las en y del se por con una su para al lo como más"
).split()

SYMBOLS = r"#*$%&|<>"
REPEAT_WINDOW = 5


class Rule(NamedTuple):
    """Keep a text while ``low <= measure <= high``; None leaves an end open."""

    measure: str
    low: float | None
    high: float | None


# Texts outside these limits are tables, listings, markup or generated filler.
RULES = (
    Rule("n_words", 10, None),
    Rule("mean_word_chars", 2, 15),
    Rule("symbol_ratio", None, 0.08),
    Rule("stop_word_ratio", 0.02, None),
    Rule("dup_line_ratio", None, 0.30),
    Rule("bullet_line_ratio", None, 0.90),
)


def _without(text: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, pattern, ""))


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Words that lie in a run of ``window`` words occurring twice or more, all occurrences counted."""
    last = F.size(words) - window
    hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(window)]))

    def covered(found: Column) -> Column:
        """Sort windows by content, keep those equal to a neighbour, and add up the words they cover."""
        placed = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(s: Column) -> Column:
            same = F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]).eqNullSafe(True) | (x["h"] == F.get(s, k + 1)["h"]).eqNullSafe(True))
            return F.array_sort(F.transform(same, lambda x: x["i"]))

        starts = F.transform(F.array(placed), repeats)[0]
        gaps = lambda at: F.aggregate(
            F.transform(at, lambda i, k: F.least(F.lit(window), F.coalesce(F.get(at, k + 1) - i, F.lit(window)))), F.lit(0), lambda a, b: a + b
        )
        return F.transform(F.array(starts), gaps)[0]

    count = F.transform(F.array(hashes), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))[0]
    return F.when(last < 1, F.lit(0)).otherwise(count)


def measure_texts(docs: DataFrame) -> DataFrame:
    """Add the measures that :data:`RULES` and reports refer to."""
    text = F.coalesce(F.col("text"), F.lit(""))
    with_words = docs.withColumns({
        "__words": F.regexp_extract_all(text, F.lit(f"({WORD_PATTERN})"), F.lit(1)),
        "__lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    })
    per = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    counted = with_words.withColumns({
        "n_words": F.size("__words").cast("long"),
        "n_lines": F.size("__lines").cast("long"),
        "word_chars": _without(text, r"[\x20\x09-\x0D]+").cast("long"),
        "n_symbols": _without(text, f"[^{SYMBOLS}]+").cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "n_repeat_words": repeated_words(F.col("__words")).cast("long"),
        "n_stop_words": F.regexp_count(F.lower(text), F.lit(r"(?<![^\x20\x09-\x0D])(?:" + "|".join(STOP_WORDS) + r")(?![^\x20\x09-\x0D.,;:!?])")).cast("long"),
        "n_bullet_lines": F.size(F.filter("__lines", lambda line: line.rlike(r"^\s*[-*•]\s"))).cast("long"),
    })
    return counted.withColumns({
        "mean_word_chars": per("word_chars", "n_words"),
        "symbol_ratio": per("n_symbols", "word_chars"),
        "stop_word_ratio": per("n_stop_words", "n_words"),
        "dup_line_ratio": per("n_dup_lines", "n_lines"),
        "bullet_line_ratio": per("n_bullet_lines", "n_lines"),
    }).drop("__words", "__lines")


def passes(rules=RULES) -> Column:
    """The rule table as one boolean expression over the measures."""
    keep = F.lit(True)
    for rule in rules:
        if rule.low is not None:
            keep = keep & (F.col(rule.measure) >= rule.low)
        if rule.high is not None:
            keep = keep & (F.col(rule.measure) <= rule.high)
    return keep


def judge_quality(docs: DataFrame, rules=RULES, min_words: int = 10, max_repeat_share: float = 0.2) -> DataFrame:
    """Add measures, ``base_failed`` (too short or too repetitive) and ``kept`` to documents with a text column."""
    too_repetitive = 100 * F.col("n_repeat_words") > F.lit(round(100 * max_repeat_share)) * F.col("n_words")
    judged = measure_texts(docs).withColumn("base_failed", (F.col("n_words") < min_words) | too_repetitive)
    return judged.withColumn("kept", ~F.col("base_failed") & passes(rules))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge_quality(read_documents(spark, folder).select("doc_id", "text")).drop("text")
