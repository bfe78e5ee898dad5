"""Tell a text's language with a string kernel and ridge regression.

Two texts are similar when the same character runs occur in both: the blended
spectrum kernel compares runs of one to three bytes, by presence in segments of a
thousand bytes, whatever the length of the texts.  The Nystroem method expresses every text by its
kernel values to a few landmark texts, so scoring a batch is one matrix product.
One ridge regression per language separates it from the rest.

The fit uses at most ``per_language`` labelled texts of each language, chosen by
hash of the id.  Every text is scored whole.

Defined cases: a text that is null or has no letter is ``und`` with score 0.
Repeated rows are scored alike, an empty table gives an empty result, and without
any labelled text every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from xdrlens.llm.tables import read_documents

DIMENSIONS = 1 << 14
SEGMENT = 1000
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[9:14] = 32


def spectra(texts: list[str | None]) -> np.ndarray:
    """In what share of each text's segments runs of one to three bytes occur, as 0 to 255.

    Runs are hashed to DIMENSIONS columns.  Segments keep presence telling in long
    texts, which hold almost every run somewhere, and in texts that quote another language.
    """
    shares = np.zeros((len(texts), DIMENSIONS), np.uint8)
    for row, text in zip(shares, texts, strict=True):
        data = _LOWER[np.frombuffer(f" {text or ''} ".encode("utf-8", "replace"), np.uint8)]
        found = np.zeros(DIMENSIONS, np.int32)
        starts = range(0, max(len(data) - 2, 1), SEGMENT)
        for start in starts:
            one = data[start : start + SEGMENT + 2]
            two = (one[:-1] << 8) | one[1:]
            three = (two[:-1] << 8) | one[2:]
            held = np.zeros(DIMENSIONS, bool)
            held[(np.concatenate([one, two + 0x1000000, three + 0x2000000]) * np.uint32(2654435761)) >> np.uint32(18)] = True
            found += held
        row[:] = found * 255 // len(starts)
    return shares


def _unit(shares: np.ndarray) -> np.ndarray:
    values = shares.astype(np.float32)
    return values / np.maximum(np.linalg.norm(values, axis=1, keepdims=True), 1)


class KernelModel:
    """Landmark texts and, per language, weights of the kernel values to them."""

    def __init__(self, held: np.ndarray, languages: list[str], landmarks: int = 128, ridge: float = 1e-2, seed: int = 5):
        self.languages = sorted(set(languages))
        values = _unit(held)
        order = np.random.default_rng(seed).permutation(len(values))
        self.landmarks = values[order[:landmarks]]
        inner = (self.landmarks @ self.landmarks.T).astype(float)
        scale, axes = np.linalg.eigh(inner)
        keep = scale > 1e-6 * scale.max()
        root = axes[:, keep] / np.sqrt(scale[keep])
        inputs = np.c_[(values @ self.landmarks.T) @ root, np.ones(len(values))]
        wanted = np.array(languages)[:, None] == np.array(self.languages)
        share = wanted.mean(0)
        weight = (wanted / share).sum(1) / len(self.languages)  # every language counts the same
        normal = (inputs * weight[:, None]).T @ inputs + ridge * len(values) * np.diag(np.r_[np.ones(root.shape[1]), 0]) / landmarks
        fitted = np.linalg.solve(normal + 1e-9 * np.eye(len(normal)), (inputs * weight[:, None]).T @ (2.0 * wanted - 1))
        self.weights, self.offset = (root @ fitted[:-1]).astype(np.float32), fitted[-1]

    def predict(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Index of the best language and a score from 0 to 1 for each text."""
        margins = (_unit(spectra(texts)) @ self.landmarks.T) @ self.weights + self.offset
        best = margins.argmax(1)
        return best, np.clip((margins[np.arange(len(best)), best] + 1) / 2, 0, 1)


def fit_languages(labelled: DataFrame, per_language: int = 400) -> KernelModel | None:
    """Fit on rows (doc_id, text, lang), at most about ``per_language`` of each language."""
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    # There are few languages, so their counts are written into the filter and texts stay where they are.
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, per_language / n)])[F.col("lang")]
    sample = labelled.where(place < share).select("lang", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [spectra([t])[0].tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["lang", "held"])

    rows = sorted((r.lang, bytes(r.held)) for r in sample.mapInArrow(run, "lang string, held binary").collect())
    if not rows:
        return None
    held = np.frombuffer(b"".join(h for _, h in rows), np.uint8).reshape(len(rows), -1)
    return KernelModel(held, [lang for lang, _ in rows])


def predict_languages(docs: DataFrame, model: KernelModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to rows with a text column, which is dropped."""
    docs = docs.drop("lang_pred", "score")
    others = [c for c in docs.columns if c != "text"]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                texts = part.column(len(others)).to_pylist()
                names, scores = ["und"] * len(texts), [0.0] * len(texts)
                if shared.value is not None:
                    best, sure = shared.value.predict(texts)
                    for i, text in enumerate(texts):
                        if text and any(map(str.isalpha, text)):
                            names[i], scores[i] = shared.value.languages[best[i]], float(sure[i])
                yield pa.RecordBatch.from_arrays([*part.columns[: len(others)], pa.array(names, pa.string()), pa.array(scores, pa.float64())], [*others, "lang_pred", "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*others).schema) + ", lang_pred string, score double"
    return docs.select(*others, "text").mapInArrow(run, schema)


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that fitting must not see."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out of the fit."""
    docs = read_documents(spark, folder)
    model = fit_languages(docs.where(~held_out("doc_id", 3, 1) & F.col("lang").isNotNull() & F.col("text").isNotNull()))
    return predict_languages(docs.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "text"), model)
