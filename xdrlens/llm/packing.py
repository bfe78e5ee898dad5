"""Pack tokenized documents into sequences of a fixed length, with few sequences and few cuts.

Tokenizing: a word's ids do not depend on its neighbours, so each task keeps the
ids of words it has seen and tokenizes only new ones.  A document longer than a
sequence is cut into full pieces and a rest; no other document is cut.

Packing: sum of squares.  A piece goes where the sum over all gaps of the squared
number of open sequences with that gap becomes smallest, which keeps the gaps
varied, so that later pieces find one that fits exactly.  Pieces are packed in
groups spread by hash.  Sequences that a group leaves with a gap are opened again,
and their pieces are packed with those of other groups, until one group is left.
Where few sequences can be filled exactly, those with the smallest gaps stay as
they are, so that each level places at least a quarter of its pieces.

Defined cases: a null text is an empty document, which holds the end id only.
Repeated rows are packed one by one.  An empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from xdrlens.llm.tables import read_documents, stored
from xdrlens.llm.words import keep_in_worker, row_slices

GROUP_ROWS = 8192
CACHED_WORDS = 1_000_000
TEXT_BYTES = 1 << 22
_PLAIN = re.compile(rb"([a-z\xc3\xa0-\xbf]+)([.,]?)")


class WordTokens:
    """Ids of words as little-endian uint32 bytes, for a byte-level tokenizer that drops blanks and lowers case."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[bytes, bytes] = {}
        # Words of plain letters stay whole, so they need no more than the blanks between them.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.ends = {b"": b"", **{mark: self._ids(self.tokenizer, [mark.decode()])[0].tobytes() for mark in (b".", b",")}}
        self.between = self._ids(self.plain, ["|"])[0][0]

    def _ids(self, tokenizer, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: list[bytes]) -> None:
        """Tokenize new words, many to a call with a mark between them."""
        if len(self.known) > CACHED_WORDS:  # common words stand in any part of the corpus, so also in this one
            self.known = {w: self.known[w] for w in words if w in self.known}
        new = set(words).difference(self.known)
        ended = {w: m.groups() for w in new if (m := _PLAIN.fullmatch(w))}
        stems = list({stem for stem, _ in ended.values()}.difference(self.known))
        for start in range(0, len(stems), 512):
            part = stems[start : start + 512]
            ids = self._ids(self.plain, [b" | ".join(part).decode()])[0]
            marks, packed = (4 * np.flatnonzero(ids == self.between)).tolist(), ids.tobytes()
            for word, begin, end in zip(part, [0, *(m + 4 for m in marks)], [*marks, len(packed)], strict=True):
                self.known[word] = packed[begin:end]
        for word, (stem, end) in ended.items():
            if end:
                self.known[word] = self.known[stem] + self.ends[end]
        rest = list(new.difference(ended))
        for word, own in zip(rest, self._ids(self.tokenizer, [w.decode() for w in rest]), strict=True):
            self.known[word] = own.tobytes()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text."""
        whole = texts.cast(pa.large_string()).fill_null("").take(pa.array(np.arange(len(texts))))  # ascii_lower misreads slices
        split = pc.ascii_split_whitespace(pc.ascii_lower(whole))
        words = split.flatten().cast(pa.large_binary()).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        self.learn(distinct)
        ids = pa.array(list(map(self.known.__getitem__, distinct)), pa.large_binary()).take(words.indices)
        places = np.frombuffer(ids.buffers()[1], np.int64, len(ids) + 1)[np.frombuffer(split.buffers()[1], np.int32 if pa.types.is_list(split.type) else np.int64, len(split) + 1)]
        packed = memoryview(ids.buffers()[2] or b"")
        out = [bytes(packed[begin:end]) for begin, end in zip(places.tolist(), places[1:].tolist())]
        for i in np.flatnonzero(pc.match_substring(whole, "<|").to_numpy(zero_copy_only=False)):
            out[i] = self._ids(self.tokenizer, [whole[i].as_py()])[0].tobytes()  # strings of special tokens are case-sensitive
        return out


def tokenize_pieces(docs: DataFrame, tokenizer: str, max_tokens: int = 2048, end_id: int = 0) -> DataFrame:
    """Ids of each document and ``end_id``, cut into pieces of ``max_tokens``.

    ``tokenizer`` is the path of a tokenizer definition that drops blanks and
    lowers case.  Returns doc_id, piece, start, length, ids_crc32 (of the
    little-endian 32-bit ids) and ids.
    """
    definition = Path(tokenizer).read_text(encoding="utf-8")
    end, size = np.uint32(end_id).tobytes(), 4 * max_tokens

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = keep_in_worker(definition, lambda: WordTokens(definition))
        for batch in batches:
            for part in row_slices(batch, 1, TEXT_BYTES):
                rows, fields, ids = [], ([], [], [], []), []
                for row, own in enumerate(tokens.encode(part.column(1))):
                    own += end
                    for piece, start in enumerate(range(0, len(own), size)):
                        held = own[start : start + size]
                        rows.append(row)
                        for field, value in zip(fields, (piece, start // 4, len(held) // 4, zlib.crc32(held)), strict=True):
                            field.append(value)
                        ids.append(np.frombuffer(held, np.int32))
                columns = [part.column(0).take(pa.array(rows, pa.int64())), pa.array(fields[0], pa.int32()), *[pa.array(f, pa.int64()) for f in fields[1:]], pa.array(ids, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, ids array<int>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum-of-squares packing, longest first: sequence and offset of each length, and the gap of each sequence."""
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1, np.int64)
    sequence, offset, gaps = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        before, after = count[size:], count[: capacity - size + 1]
        change = 2 * (after - before) + 2
        change[0] -= 1
        change[:-1][before[:-1] == 0] = np.iinfo(np.int64).max
        change[-1] = 2 * after[-1] + 1 if size < capacity else 0
        gap = size + int(np.argmin(change))
        if gap == capacity:
            sequence[i], offset[i] = len(gaps), 0
            gaps.append(capacity)
        else:
            sequence[i], offset[i] = open_by_gap[gap].pop(), capacity - gap
            count[gap] -= 1
        left = gap - size
        gaps[sequence[i]] = left
        if left:
            open_by_gap[left].append(int(sequence[i]))
            count[left] += 1
    return sequence, offset, np.array(gaps, np.int64)


def _group_packer(capacity: int, level: int):
    """Packs one group; ``gap`` is what the piece's sequence leaves free."""

    def run(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("__id", ignore_index=True)
        sequence, offset, gaps = pack_lengths(frame["length"].to_numpy(), capacity)
        number = (level << 56) + (int(key[0]) << 20) + sequence
        return pd.DataFrame({"__id": frame["__id"], "length": frame["length"], "sequence_id": number, "offset": offset, "gap": gaps[sequence]})

    return run


def _accepted_gap(pieces_by_gap: dict[int, int]) -> int:
    """The smallest gap such that sequences with at most this gap hold a quarter of the pieces."""
    held, total = 0, sum(pieces_by_gap.values())
    for gap in sorted(pieces_by_gap):
        held += pieces_by_gap[gap]
        if 4 * held >= total:
            return gap
    return 0


def pack_pieces(pieces: DataFrame, capacity: int = 2048, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of at most ``capacity``."""
    listed = stored(pieces.withColumn("__id", F.expr("uuid()")))
    rest, placements, level = listed.select("__id", "length"), [], 0
    count = rest.count()
    while True:
        groups = max(1, -(-count // group_rows))

        slot = F.pmod(F.xxhash64("__id", F.lit(level)), F.lit(groups))
        packed = rest.withColumn("slot", slot).groupBy("slot").applyInPandas(_group_packer(capacity, level), "__id string, length bigint, sequence_id bigint, offset bigint, gap bigint")
        packed = stored(packed)
        if groups == 1:
            placements.append(packed.drop("length", "gap"))
            break
        by_gap = {r["gap"]: r["count"] for r in packed.groupBy("gap").count().collect()}
        accepted = _accepted_gap(by_gap)
        placements.append(packed.where(F.col("gap") <= accepted).drop("length", "gap"))
        rest, level = packed.where(F.col("gap") > accepted).select("__id", "length"), level + 1
        count = sum(n for gap, n in by_gap.items() if gap > accepted)
    placed = placements[0]
    for more in placements[1:]:
        placed = placed.unionByName(more)
    return listed.join(placed, "__id").drop("__id")


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents in sequences of at most 2048 tokens: one row per piece with its place.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    return pack_documents(read_documents(spark, folder), tokenizer).drop("ids")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048) -> DataFrame:
    """Tokenize and pack ``docs``: doc_id, piece, start, length, ids_crc32, ids, sequence_id, offset.

    A sequence is the ``ids`` of its pieces, by ``offset``.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(tokenize_pieces(docs, tokenizer, capacity), capacity)
