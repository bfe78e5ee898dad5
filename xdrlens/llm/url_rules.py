"""Judge web addresses by many pattern rules, of which each address tries only a few.

Rules are written as in public filter lists: ``*`` stands for anything, ``^`` for one
character that is no ASCII letter or digit or for the end, and ``||`` at the start for the beginning
of the host or of one of its parent domains.  Letters behind ``||`` match in their own
case (hosts are in lower case), those of other patterns in any.  Every rule is indexed by the literal word of its pattern that is
rarest among the addresses.  The words of an address fetch the rules to try, and only
these run as regular expressions.

An address is judged in place, in one projection.  The index is a constant of the plan:
a hash table whose size follows the number of rules, which is limited to ``MOST_RULES``.

Defined cases: an address that is null or has no ``://`` has an empty host and path and
fits no rule.  Repeated rows are judged alike.  An empty table gives an empty result.
Columns named host, path or rules are replaced, all others stay.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from xdrlens.sources.tables import table_path

MOST_RULES = 200_000


class UrlRule(NamedTuple):
    """A pattern and its verdict; ``name`` says which rule decided."""

    name: str
    pattern: str
    verdict: str


# Which sites a crawl takes, as host and start of the path.
SITE_RULES = [
    UrlRule("net/", "||net/", "block"),
    UrlRule("example.net/en/", "||example.net/en/", "allow"),
    UrlRule("example.com/de/", "||example.com/de/", "block"),
    UrlRule("org/fr/", "||org/fr/", "allow"),
]

# Words of hosts and paths that tell gambling, adult, drug, advertising and link farm pages.
UNWANTED_RULES = [
    UrlRule(pattern, pattern, "block")
    for pattern in (
        "^casino^", "^poker^", "^bets^", "^betting^", "^jackpot^", "^slots^", "^lottery^",
        "^adult^", "^porn^", "^xxx^", "^sex^", "^escort^",
        "^pills^", "^viagra^", "^cialis^",
        "^ads^", "^adserver^", "^doubleclick^", "^track^*.gif",
        "^spam^", "^linkfarm^", "^warez^", "^payday^loan",
    )
]

_WORD = "[a-z0-9]+"


def pattern_regex(pattern: str) -> str:
    """The regular expression of a rule, for an address as ``_address`` writes it."""
    body = "".join({"*": ".*", "^": r"(?:[^a-zA-Z0-9]|\z)"}.get(c, re.escape(c)) for c in pattern.removeprefix("||"))
    return f"(?s)^/(?:[^/?#]*[.])?{body}" if pattern.startswith("||") else f"(?is){body}"


def literal_words(pattern: str) -> list[str]:
    """Words that every address with the pattern holds whole: those between two other literal characters or separators."""
    body = "." + pattern[2:] if pattern.startswith("||") else "*" + pattern
    return re.findall(f"(?<=[^a-z0-9*]){_WORD}(?=[^a-z0-9*])", body.lower())


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(address: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(_lower(address), F.lit(_WORD), F.lit(0)))


def _part(url: str, group: int) -> Column:
    """Host, path or rest of an address, as group 1, 2 or 3; empty if it has no ``://``."""
    return F.regexp_extract(url, "(?s)^.*?://([^/?#]*)([^?#]*)(.*)", group)


def _address(url: str) -> Column:
    """All from the host on behind a slash, the host in lower case; null if it has no ``://``."""
    return F.when(F.col(url).contains("://"), F.concat(F.lit("/"), _lower(_part(url, 1)), _part(url, 2), _part(url, 3)))


def word_counts(pages: DataFrame, words: Sequence[str], url: str = "url") -> dict[str, int]:
    """In how many addresses each of ``words`` stands."""
    known = F.from_json(F.lit(json.dumps(sorted(set(words)))), "array<string>")
    found = pages.select(F.explode(F.array_intersect(_words(_address(url)), known)).alias("word"))
    return {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}


def fitting_rules(pages: DataFrame, rules: Sequence[UrlRule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path`` and ``rules``: names and verdicts of all rules that fit, in the order given."""
    if len(rules) > MOST_RULES:
        raise ValueError(f"at most {MOST_RULES} rules fit in the index, found {len(rules)}")
    words = [literal_words(rule.pattern) for rule in rules]
    counts = word_counts(pages, [w for own in words for w in own], url)
    # A rule without a whole literal word is indexed by the empty word, which every address tries.
    keys = [min(own, key=lambda w: (counts.get(w, 0), w), default="") for own in words]
    spark = pages.sparkSession
    rows = [(key, place, rule.name, rule.verdict, pattern_regex(rule.pattern)) for place, (key, rule) in enumerate(zip(keys, rules, strict=True))]
    slots = 1 << max(len(rows), 1).bit_length()
    slot = lambda word: F.pmod(F.xxhash64(word), F.lit(slots)).cast("int")
    placed = spark.createDataFrame(rows, "word string, place int, name string, verdict string, regex string").select(slot(F.col("word")).alias("slot"), "*") if rows else None
    table: list[list[dict]] = [[] for _ in range(slots)]
    for r in placed.collect() if placed is not None else []:
        table[r["slot"]].append({k: r[k] for k in ("word", "place", "name", "verdict", "regex")})
    index = F.from_json(F.lit(json.dumps(table)), "array<array<struct<word:string,place:int,name:string,verdict:string,regex:string>>>")
    tried = F.flatten(F.transform(F.array_append(_words(_address(url)), F.lit("")), lambda word: F.filter(F.get(index, slot(word)), lambda rule: rule["word"] == word)))
    fitting = F.filter(tried, lambda rule: F.regexp_like(_address(url), rule["regex"]))
    rows_of_rules = F.array_sort(F.transform(fitting, lambda rule: F.struct(rule["place"].alias("place"), rule["name"].alias("name"), rule["verdict"].alias("verdict"))))
    part = lambda group: F.coalesce(_part(url, group), F.lit(""))
    return pages.withColumns({"host": _lower(part(1)), "path": part(2), "rules": F.coalesce(rows_of_rules, F.array().cast("array<struct<place:int,name:string,verdict:string>>"))})


def judge_urls(pages: DataFrame, site_rules: Sequence[UrlRule] = SITE_RULES, unwanted: Sequence[UrlRule] = UNWANTED_RULES, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict``.

    The longest site rule that fits decides and is named in ``rule``.  Elsewhere an address is
    blocked if an unwanted pattern fits and allowed otherwise.
    """
    ranked = sorted(site_rules, key=lambda rule: -len(rule.name))
    judged = fitting_rules(pages, [*ranked, *unwanted], url)
    first = F.get("rules", 0)
    of_site = F.coalesce(first["place"] < len(ranked), F.lit(False))
    return judged.withColumns({"rule": F.when(of_site, first["name"]), "verdict": F.coalesce(first["verdict"], F.lit("allow"))}).drop("rules")


# The same verdicts without an index, for DuckDB.
PAGE_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT page_id, url LIKE '%://%' AS whole, regexp_extract(url, '^(?s:.*?)://([^/?#]*)([^?#]*)((?s:.*))', ['host', 'path', 'rest']) AS p FROM pages
), addresses AS (
    SELECT page_id, translate(coalesce(p.host, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(p.path, '') AS path, CASE WHEN whole THEN lower('/' || p.host || p.path || p.rest) END AS address FROM parts
), judged AS (
    SELECT *, '.' || host || '/' AS site,
           CASE WHEN site LIKE '%.example.net/' AND path LIKE '/en/%' THEN 'example.net/en/'
                WHEN site LIKE '%.example.com/' AND path LIKE '/de/%' THEN 'example.com/de/'
                WHEN site LIKE '%.org/' AND path LIKE '/fr/%' THEN 'org/fr/'
                WHEN site LIKE '%.net/' AND path LIKE '/%' THEN 'net/' END AS rule,
           regexp_matches(address, '[^a-z0-9](casino|poker|bets|betting|jackpot|slots|lottery|adult|porn|xxx|sex|escort|pills|viagra|cialis|ads|adserver|doubleclick|spam|linkfarm|warez)([^a-z0-9]|$)')
           OR regexp_matches(address, '[^a-z0-9]track[^a-z0-9](?s:.*)[.]gif') OR regexp_matches(address, '[^a-z0-9]payday[^a-z0-9]loan') AS unwanted
    FROM addresses
)
SELECT page_id, host, path, rule,
       CASE WHEN rule IN ('net/', 'example.com/de/') THEN 'block' WHEN rule IS NOT NULL THEN 'allow' WHEN unwanted THEN 'block' ELSE 'allow' END AS verdict
FROM judged
"""


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to take each page, by its address."""
    pages = spark.read.parquet(table_path(folder, "pages"))
    return judge_urls(pages.select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict")
