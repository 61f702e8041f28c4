"""Packing of documents into windows of several lengths, dealt into balanced training steps.

A document belongs to the shortest window that holds it. Long windows come
first, and documents of shorter ones fill their gaps. What still gapes is
filled with the beginning of one more document, so windows are full.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tradelens.llm.numbering import documents, read_documents
from tradelens.llm.tokens import BYTE_VOCABULARY, byte_encoder, vocabulary_path
from tradelens.llm.words import text_chunks

# Window lengths; each is a multiple of the one before.
TIERS = (256, 512, 1024, 2048)
# Tokens of one training step, whatever the length of its windows.
STEP_TOKENS = 16 * 2048
# Tokens packed together; a task holds this many, and the longest text.
GROUP_TOKENS = 1 << 22

ROWS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                  ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                  ("window", pa.int32()), ("step", pa.int64())])
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long, window int, step long")


class _Waiting:
    """Unpacked rests of documents, found by their length."""

    def __init__(self, longest: int):
        self._rests: list[list[tuple[int, int]]] = [[] for _ in range(longest + 1)]
        self._lengths = 0  # bit n is set if a rest of n tokens waits
        self.tokens = 0

    def put(self, length: int, document: int, start: int) -> None:
        self._rests[length].append((document, start))
        self._lengths |= 1 << length
        self.tokens += length

    def longest(self, bound: int) -> int:
        """The greatest waiting length not above ``bound``, or 0."""
        return max((self._lengths & ((2 << bound) - 1)).bit_length() - 1, 0)

    def take(self, length: int) -> tuple[int, int]:
        rest = self._rests[length].pop()
        if not self._rests[length]:
            self._lengths ^= 1 << length
        self.tokens -= length
        return rest

    def fill(self, room: int) -> list[tuple[int, int, int]]:
        """Takes the longest rests that fit until ``room`` is full, and the beginning of the
        shortest of the others for what is left. Gives document, start and length."""
        own = []
        while room and self._lengths:
            if length := self.longest(room):
                own.append((*self.take(length), length))
                room -= length
                continue
            length = (self._lengths & -self._lengths).bit_length() - 1
            document, start = self.take(length)
            own.append((document, start, room))
            self.put(length - room, document, start + room)
            room = 0
        return own


def fill_windows(sizes: list[int], tiers: tuple[int, ...] = TIERS) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Windows as their length and their pieces (document, start, length).

    All windows but one are full. That one has the greatest length and lacks
    less than the least window, unless it takes the rests of all documents.
    """
    least, greatest = tiers[0], tiers[-1]
    waiting, windows = _Waiting(greatest), []
    for document, size in enumerate(sizes):
        whole = size // greatest * greatest
        windows += [(greatest, [(document, start, greatest)]) for start in range(0, whole, greatest)]
        if size > whole:
            waiting.put(size - whole, document, whole)
    if lacking := -waiting.tokens % least:
        windows.append((greatest, waiting.fill(greatest - lacking)))
    while waiting.tokens:
        wanted = waiting.longest(greatest)
        window = next(tier for tier in tiers if tier >= wanted)
        window = max(tier for tier in tiers if tier <= min(window, waiting.tokens))
        windows.append((window, waiting.fill(window)))
    return windows


def deal_steps(windows: list[tuple[int, list[tuple[int, int, int]]]], step_tokens: int = STEP_TOKENS) -> list[int]:
    """The training step of every window.

    A step has windows of one length. The windows of a length go round its
    steps by falling attention cost (squared piece lengths), every other
    round backwards, so the steps cost about the same.
    """
    steps, first = [0] * len(windows), 0
    cost = [sum(length * length for _, _, length in own) for _, own in windows]
    for tier in sorted({window for window, _ in windows}):
        members = sorted((at for at, (window, _) in enumerate(windows) if window == tier), key=lambda at: -cost[at])
        count = -(-len(members) * tier // step_tokens)
        for place, at in enumerate(members):
            turn, step = divmod(place, count)
            steps[at] = first + (count - 1 - step if turn % 2 else step)
        first += count
    return steps


def pack_documents(docs: DataFrame, vocabulary: str | None = None, end_id: int = 1,
                   tiers: tuple[int, ...] = TIERS, group: int = GROUP_TOKENS) -> DataFrame:
    """One row per piece of a document, with its place in a window and the window's step.

    Every document's ids and ``end_id`` lie in the pieces once. A null text
    has the end id alone; repeated rows are packed once each; an empty table
    gives an empty result. Texts are neither shuffled nor read twice: each
    task packs its own documents, about ``group`` tokens at a time.
    """
    path = vocabulary_path(vocabulary, BYTE_VOCABULARY)

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(path)
        end = np.array([end_id], "<u4")
        number = step = TaskContext.get().partitionId() << 40
        names: list[int | None] = []
        texts: list[np.ndarray] = []
        tokens = 0

        def placed() -> pa.RecordBatch:
            nonlocal number, step
            windows = fill_windows([len(ids) for ids in texts], tiers)
            steps = deal_steps(windows)
            rows = []
            for (window, own), own_step in zip(windows, steps, strict=True):
                offset = 0
                for document, start, length in own:
                    ids = texts[document]
                    rows.append((names[document], start, length, zlib.crc32(ids[start:start + length]), len(ids),
                                 number, offset, window, step + own_step))
                    offset += length
                number += 1
            step += max(steps) + 1
            return pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), ROWS, strict=True)],
                schema=ROWS)

        for rows, data, offsets in text_chunks(batches):
            ids, marks = encoder.encode(data, offsets)
            names += rows.column(0).to_pylist()
            texts += [np.concatenate((ids[low:high], end)) for low, high in zip(marks[:-1], marks[1:], strict=True)]
            tokens += len(ids) + len(rows)
            if tokens >= group:
                yield placed()
                names, texts, tokens = [], [], 0
        if texts:
            yield placed()

    return documents(docs).mapInArrow(packed, SCHEMA)


def packed_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, packed into full windows of 256 to 2048 tokens."""
    return pack_documents(read_documents(spark, sf_dir))
