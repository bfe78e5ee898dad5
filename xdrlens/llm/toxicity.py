"""Score toxicity by weak supervision: many noisy voters, a label model, a linear classifier.

Voters are word beginnings.  Some come from a lexicon of insults, the others are
mined: beginnings that a bounded sample of labelled texts shows almost only in
toxic texts.  A generative model estimates, without looking at labels, how often
each voter fires in toxic and in clean texts, and how far voters depend on each
other, so that ten spellings of one stem don't count as ten witnesses.  Its
posterior labels train a linear classifier, which scores every text whole.

The sample holds about as many toxic as clean texts.  Each text weighs as much as
the texts of its class that it stands for, so the fit sees the true toxic share.

Defined cases: a null or empty text gets the score of a text without any voter.
Repeated rows are scored alike.  An empty table gives an empty result.  Without
labelled texts the lexicon alone votes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xdrlens.llm.language import held_out
from xdrlens.llm.tables import read_documents, stored
from xdrlens.sources.tables import table_path

INSULTS = ("idiot", "moron", "stupid", "scum", "trash", "loser", "worthless", "pathetic", "disgusting", "clown", "bastard", "imbecile", "vermin", "subhuman")
STEM_LENGTHS = (4, 5, 6, 8)
FIT_TEXTS = 6000
MINED = 300


def stems(text: str | None) -> set[str]:
    """Beginnings of the text's words."""
    words = set((text or "").lower().split())
    return {w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n}


def mine_voters(labelled: DataFrame, limit: int = MINED, min_texts: int = 3, min_share: float = 0.01) -> list[str]:
    """The ``limit`` most telling word beginnings in rows (text, toxic, weight), found almost only in toxic texts.

    A beginning must stand in ``min_texts`` toxic texts and in ``min_share`` of them.  Texts whose
    smallest hash of a beginning agrees are mostly copies of one another and count once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic, weight in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                found = list(stems(text))
                least = min((zlib.crc32(s.encode("utf-8", "replace")) for s in found), default=0)
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array([least] * len(found), pa.int64()), pa.array([toxic] * len(found), pa.int32()), pa.array([weight] * len(found), pa.float64())], ["stem", "origin", "toxic", "weight"])

    texts = labelled.select("text", F.col("toxic").cast("int"), "weight").mapInArrow(run, "stem string, origin bigint, toxic int, weight double").distinct()
    texts = stored(texts)
    toxic_texts = texts.where("toxic = 1").agg(F.count_distinct("origin")).first()[0]
    counts = texts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum(F.col("toxic") * F.col("weight")).alias("toxic_weight"), F.sum("weight").alias("weight"))
    telling = counts.where((F.col("toxic") >= max(min_texts, min_share * toxic_texts)) & (F.col("toxic_weight") >= 0.95 * F.col("weight")))
    return [r.stem for r in telling.orderBy(F.desc("toxic"), F.length("stem"), "stem").limit(limit).collect()]


class LabelModel:
    """Firing rates of voters in toxic and clean texts, fitted by expectation maximisation.

    ``votes`` has a row per text, ``weights`` says how much each text counts, and
    ``share`` is the known share of toxic texts.
    A voter that stays silent abstains.  Where voters that move together among toxic
    texts vote on the same text, they share one vote, which is how correlations enter.
    Texts without a vote share what the others leave of the known share.
    """

    def __init__(self, votes: np.ndarray, weights: np.ndarray, share: float, rounds: int = 50):
        votes, self.prior = votes.astype(float), float(np.clip(share, 1e-3, 0.5))
        posterior = np.where(votes.any(1), 0.9, 0.0)
        self.unseen = 0.0
        for _ in range(rounds):
            toxic, clean = weights * posterior, weights * (1 - posterior)
            self.rates = np.c_[(toxic @ votes + 0.1) / (toxic.sum() + 1), (clean @ votes + 0.01) / (clean.sum() + 1)]
            self.rates[:, 1] = np.minimum(self.rates[:, 1], self.rates[:, 0])  # a voter never speaks for clean
            centred = (votes - self.rates[:, 0]) * np.sqrt(toxic)[:, None]
            spread = np.sqrt(np.maximum((centred**2).sum(0), 1e-9))
            self.correlation = np.abs(centred.T @ centred / np.outer(spread, spread))
            fired = votes.any(1)
            left = self.prior * weights.sum() - toxic[fired].sum()
            self.unseen = float(np.clip(left / max(weights[~fired].sum(), 1), 0, self.prior))
            new = self.posterior(votes)
            if np.abs(new - posterior).max() < 1e-4:
                break
            posterior = new

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability that each text is toxic."""
        alike = np.maximum(votes @ self.correlation, 1)
        evidence = (votes * np.log(self.rates[:, 0] / self.rates[:, 1]) / alike).sum(1)
        logit = np.log(self.prior / (1 - self.prior)) + evidence
        return np.where(votes.any(1), 1 / (1 + np.exp(-np.clip(logit, -30, 30))), self.unseen)


def fit_linear(inputs: np.ndarray, targets: np.ndarray, counts: np.ndarray, rounds: int = 25, ridge: float = 0.05) -> np.ndarray:
    """Weights and, last, the offset of a logistic regression on soft targets, by Newton steps.

    ``counts`` says how much each row counts.
    """
    inputs = np.c_[inputs, np.ones(len(inputs))]
    weights, held = np.zeros(inputs.shape[1]), np.full(inputs.shape[1], ridge)
    held[-1] = 1e-6
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (counts * (targets - guess)) - held * weights
        bend = (inputs * (counts * np.maximum(guess * (1 - guess), 1e-4))[:, None]).T @ inputs + np.diag(held)
        step = np.linalg.solve(bend, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


class Voters:
    """Finds which word beginnings a text holds, all in one pass over it."""

    def __init__(self, names: list[str]):
        self.names = names
        self.automaton = ahocorasick.Automaton()
        for i, name in enumerate(names):
            for before in " \n":
                self.automaton.add_word(before + name, i)
        self.automaton.make_automaton()

    def __call__(self, text: str | None) -> set[int]:
        return {i for _, i in self.automaton.iter("\n" + (text or "").lower())}


def draw_labelled(labelled: DataFrame, most: int) -> DataFrame:
    """About ``most`` toxic and as many clean rows, chosen by hash of the id; ``weight`` is how many rows of its class each stands for."""
    total, toxic = labelled.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    toxic = int(toxic or 0)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    of_class = F.when(F.col("toxic") == 1, F.lit(toxic)).otherwise(F.lit(total - toxic))
    return labelled.where(place * of_class < most).withColumn("weight", F.greatest(F.lit(1.0), of_class / F.lit(float(most))))


def fit_toxicity(labelled: DataFrame, lexicon: tuple[str, ...] = INSULTS, max_texts: int = FIT_TEXTS) -> tuple[list[str], np.ndarray]:
    """Voter names and classifier weights, from rows (doc_id, text, toxic).

    At most about ``max_texts`` toxic and as many clean texts are read, chosen by hash of the id.
    """
    return fit_sample(draw_labelled(labelled, max_texts), lexicon)


def fit_sample(sample: DataFrame, lexicon: tuple[str, ...] = INSULTS) -> tuple[list[str], np.ndarray]:
    """Voter names and classifier weights, from a bounded sample of rows (text, toxic, weight)."""
    sample = stored(sample)
    names = list(dict.fromkeys([*lexicon, *mine_voters(sample)]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = Voters(names)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([sorted(find(t)) for t in batch.column(0).to_pylist()], pa.list_(pa.int32())), *batch.columns[1:]], ["fired", "toxic", "weight"])

    found = sample.select("text", F.col("toxic").cast("int"), "weight").mapInArrow(run, "fired array<int>, toxic int, weight double").collect()
    found = sorted((tuple(r.fired), r.weight, r.toxic) for r in found)
    votes = np.zeros((len(found) + 2, len(names)), bool)  # two more texts, so that an empty sample has one of each
    votes[-1, : len(lexicon)] = True
    for row, (own, _, _) in zip(votes, found, strict=False):
        row[list(own)] = True
    weights, toxic = np.array([r[1] for r in found], float), np.array([r[2] for r in found], float)
    total = max(weights.sum(), 1)
    counts = np.r_[weights * len(found) / total, 1, 1]  # together as many as the texts read
    labels = LabelModel(votes, counts, weights @ toxic / total).posterior(votes)
    return names, fit_linear(votes, labels, counts)


def score_toxicity(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """Add ``score`` (0 to 1), or replace it, in rows with a text column; other columns stay."""
    names, weights = model
    docs = docs.drop("score")
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = Voters(names)
        for batch in batches:
            sums = np.array([sum(weights[i] for i in find(t.as_py())) for t in batch.column(at)], float) + weights[-1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-sums)), pa.float64())], [*batch.schema.names, "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema) + ", score double"
    return docs.mapInArrow(run, schema)


def fit_from_tables(spark: SparkSession, docs: DataFrame, folder: str) -> tuple[list[str], np.ndarray]:
    """Fit on the labelled documents outside the held-out fifth."""
    labels = spark.read.parquet(table_path(folder, "labels")).where(F.col("toxic").isNotNull() & ~held_out("doc_id", 5, 0)).select("doc_id", "toxic")
    known = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = draw_labelled(known, FIT_TEXTS).distinct()  # ids and labels of a bounded sample, so texts stay where they are
    return fit_sample(F.broadcast(stored(chosen)).join(docs.select("doc_id", "text"), "doc_id"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the documents is held out of the fit."""
    docs = read_documents(spark, folder)
    scored = score_toxicity(docs.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "text"), fit_from_tables(spark, docs, folder))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
