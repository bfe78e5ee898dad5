"""Find credentials in texts and tell live-looking ones from widely copied examples.

Pattern matches (assignments, access keys, long hexadecimal runs) always count as
secrets.  Other long mixed tokens are only candidates: the corpus decides.  The
hashes of all candidates are aggregated by distinct repositories and owners.  A
token that few owners hold looks like a credential and is added; one that many
owners hold in different texts is a copied example or a public identifier.  Copies
of one text speak for one owner only, as a leaked credential is copied with its text.

A document stands for a repository and its source for the owner, unless other
columns are named.  Texts are read once; only candidate hashes are shuffled.

Defined cases: a null text is empty; a null owner is an owner of its own;
repeated rows keep their own spans and count as one repository; an empty table
gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from xdrlens.llm.tables import read_documents, stored

ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""")
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
# Every match of the three patterns below lies inside one such run.
LONG_RUN = re.compile(r"[A-Za-z0-9+/_-]{16,}")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
MIXED = re.compile(r"(?=[^0-9]*[0-9])(?=[^A-Za-z]*[A-Za-z])[A-Za-z0-9+/_-]{16,}")
BASE_KINDS = ("assign", "access", "hex")
EXAMPLE_OWNERS = 5
FOUND = "array<struct<kind:string,start:int,end:int,hash:bigint>>"


def candidates(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, secret) of every candidate, in code points; kind ``token`` for unproven ones."""
    out = []
    lowered = text.lower()
    if any(name in lowered for name in ASSIGN_NAMES):
        out += [("assign", m.start(), m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    for run in LONG_RUN.finditer(text):
        if run[0].isalpha() and "AKIA" not in run[0] and len(run[0]) < 24:
            continue
        inner = [("access", m) for m in ACCESS.finditer(text, *run.span())] + [("hex", m) for m in HEX.finditer(text, *run.span())]
        out += [(kind, m.start(), m.end(), m[0]) for kind, m in inner]
        if not inner and MIXED.fullmatch(run[0]) and not any(k == "assign" and s < run.end() and run.start() < e for k, s, e, _ in out):
            out.append(("token", run.start(), run.end(), run[0]))
    return out


def _hash(value: str) -> int:
    return int.from_bytes(hashlib.blake2b(value.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = batch.schema.get_field_index("text")
        found = [
            [{"kind": k, "start": s, "end": e, "hash": _hash(v)} for k, s, e, v in candidates(text)] if text else []
            for text in (v.as_py() for v in batch.column(at))
        ]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("hash", pa.int64())]))
        columns = [c for i, c in enumerate(batch.columns) if i != at] + [pa.array(found, kind)]
        yield pa.RecordBatch.from_arrays(columns, [n for n in batch.schema.names if n != "text"] + ["found"])


def find_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source", max_owners: int = 1, example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """Rows of (doc_id, secrets): an array of kind, start, end, repositories, owners, live.

    ``live`` is true while at most ``max_owners`` owners hold the secret.  Unproven
    tokens are listed unless ``example_owners`` owners hold them in different texts;
    pattern matches always.
    """
    scanned = docs.select("doc_id", F.col(repository).alias("repository"), F.col(owner).alias("owner"), F.xxhash64("text").alias("content"), "text")
    kinds = {f.name: f.dataType.simpleString() for f in scanned.schema}
    schema = ", ".join(f"{c} {kinds[c]}" for c in ("doc_id", "repository", "owner", "content")) + f", found {FOUND}"
    found = stored(scanned.mapInArrow(_scan, schema).withColumn("row", F.expr("uuid()")))
    one = found.where(F.size("found") > 0).select("row", "repository", "owner", "content", F.explode("found").alias("s"))
    held = one.select(F.col("s.hash").alias("hash"), "owner", "repository").distinct().groupBy("hash", "owner").count()
    spread = held.groupBy("hash").agg(F.sum("count").alias("repositories"), F.count(F.lit(1)).alias("owners"))
    per_text = one.where("s.kind = 'token'").groupBy(F.col("s.hash").alias("hash"), "content").agg(F.min_by(F.xxhash64("owner"), F.xxhash64("owner", "content")).alias("speaker"))
    examples = per_text.groupBy("hash").agg(F.count_distinct("speaker").alias("speakers")).where(F.col("speakers") >= example_owners)
    judged = one.withColumn("hash", F.col("s.hash")).join(spread, "hash").withColumn("live", F.col("owners") <= max_owners)
    judged = judged.join(examples, "hash", "left").where(F.col("speakers").isNull() | (F.col("s.kind") != "token"))
    secret = F.struct(F.col("s.start").alias("start"), F.col("s.end").alias("end"), F.col("s.kind").alias("kind"), "repositories", "owners", "live")
    per_row = judged.groupBy("row").agg(F.sort_array(F.collect_list(secret)).alias("secrets"))
    return found.select("row", "doc_id").join(per_row, "row", "left").select("doc_id", F.coalesce("secrets", F.array()).alias("secrets"))


def _listed(secrets: Column) -> Column:
    """``kind:start:end`` by start, then kind in the order of BASE_KINDS, comma-joined."""
    rank = lambda kind: F.array_position(F.array(*[F.lit(k) for k in (*BASE_KINDS, "token")]), kind)
    ordered = F.array_sort(F.transform(secrets, lambda s: F.struct(s["start"].alias("start"), rank(s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: secrets by kind, a digest of the pattern matches, and all spans."""
    found = find_secrets(read_documents(spark, folder))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] != "token")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in BASE_KINDS], F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
    )
