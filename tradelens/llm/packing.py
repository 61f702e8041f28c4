"""Best-two-fit packing of tokenized documents into sequences of bounded length."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tradelens.llm.numbering import documents, read_documents
from tradelens.llm.tokens import vocabulary_path, word_encoder
from tradelens.llm.words import text_chunks
from tradelens.sources.sinks import write_and_reload

SEQUENCE_TOKENS = 2048
# Pieces packed together; more would save less than one sequence in thousands.
GROUP_PIECES = 16_384
# The same where pieces carry their ids, which take up to 8 KB each.
GROUP_TOKEN_PIECES = 2048

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


Batches = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def cut_pieces(capacity: int, end_id: int, vocabulary: str, with_ids: bool = False) -> Batches:
    """Turns documents into pieces, with a list of their ids if asked for."""
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        end = np.array([end_id], "<u4")
        for rows, data, offsets in text_chunks(batches):
            ids, marks = encoder.encode(data, offsets)
            out, listed = [], []
            for row, doc_id in enumerate(rows.column(0).to_pylist()):
                own = np.concatenate((ids[marks[row]:marks[row + 1]], end))
                for number, start in enumerate(range(0, len(own), capacity)):
                    piece = own[start:start + capacity]
                    out.append((doc_id, number, start, len(piece), zlib.crc32(piece.tobytes())))
                    listed.append(piece)
            columns = [pa.array(column, kind) for column, kind in zip(zip(*out, strict=True), kinds, strict=True)]
            if with_ids:
                ends = np.cumsum([0, *map(len, listed)], dtype=np.int32)
                columns.append(pa.ListArray.from_arrays(ends, np.concatenate(listed).view(np.int32)))
            yield pa.RecordBatch.from_arrays(columns, [*names, "ids"][:len(columns)])

    return cut


def pieces(docs: DataFrame, capacity: int, end_id: int, vocabulary: str) -> DataFrame:
    """The token ids of every document and ``end_id``, cut only where longer than ``capacity``.

    A null text has the end id alone. Every piece but a document's last has
    ``capacity`` ids.
    """
    return documents(docs).mapInArrow(cut_pieces(capacity, end_id, vocabulary), PIECES)


class _Lengths:
    """A multiset of lengths that finds the greatest one not above a bound."""

    def __init__(self, lengths: np.ndarray):
        self.counts = np.bincount(lengths).tolist()
        self.present = sum(1 << length for length, count in enumerate(self.counts) if count)

    def at_most(self, bound: int) -> int:
        return (self.present & ((2 << bound) - 1)).bit_length() - 1 if bound > 0 else -1

    def take(self, length: int) -> None:
        self.counts[length] -= 1
        if not self.counts[length]:
            self.present ^= 1 << length

    def put(self, length: int) -> None:
        if not self.counts[length]:
            self.present ^= 1 << length
        self.counts[length] += 1


def _best_two(left: _Lengths, room: int, above: int) -> tuple[int, int] | None:
    """The two unpacked lengths with the greatest sum above ``above`` and within ``room``."""
    best, found = above, None
    first = left.at_most(room - 1)
    while first > 0 and 2 * first > best:
        left.take(first)
        second = left.at_most(min(first, room - first))
        left.put(first)
        if second > 0 and first + second > best:
            best, found = first + second, (first, second)
            if best == room:
                break
        first = left.at_most(first - 1)
    return found


def best_two_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of lengths, none above ``capacity`` in sum.

    Each bin takes the longest unpacked length that still fits until none
    does. If it has a gap, its shortest length gives way to the two unpacked
    ones that fill the widened gap best, where they leave less of it.
    """
    left, bins = _Lengths(lengths), []
    while left.present:
        own, gap = [], capacity
        while (length := left.at_most(gap)) > 0:
            left.take(length)
            own.append(length)
            gap -= length
        if gap and left.present and (pair := _best_two(left, gap + own[-1], own[-1])):
            left.put(own.pop())
            for length in pair:
                left.take(length)
            own.extend(pair)
        bins.append(own)
    return bins


def pack(pieced: DataFrame, capacity: int, group: int = GROUP_PIECES) -> DataFrame:
    """Gives every piece a sequence and its offset there.

    The pieces are dealt evenly into groups, and a task packs ``group`` of
    them at a time, so memory is bounded and no group waits for another.
    """
    groups = -(-pieced.count() // group) or 1
    return (pieced.repartition(groups)
            .mapInArrow(place_pieces(capacity, group), f"{PIECES}, sequence_id long, offset long"))


def place_pieces(capacity: int, group: int) -> Batches:
    """Adds a sequence and an offset to the pieces of a task, about ``group`` of them at a time."""
    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        waiting: list[pa.RecordBatch] = []
        for batch in (part.slice(start, group) for part in batches for start in range(0, len(part), group)):
            if waiting and sum(map(len, waiting)) + len(batch) > 2 * group:
                yield (done := placed(waiting, number))
                number, waiting = number + len(done), []
            waiting.append(batch)
        if waiting:
            yield placed(waiting, number)

    def placed(batches: list[pa.RecordBatch], number: int) -> pa.RecordBatch:
        rows = pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
        lengths = rows.column("length").to_numpy()
        sequence, offset = np.empty(len(rows), np.int64), np.empty(len(rows), np.int64)
        order = np.argsort(lengths, kind="stable")
        free = np.searchsorted(lengths[order], np.arange(capacity + 1)).tolist()
        for own in best_two_fit(lengths, capacity):
            at = 0
            for length in own:
                row = order[free[length]]
                free[length] += 1
                sequence[row], offset[row] = number, at
                at += length
            number += 1
        return pa.RecordBatch.from_arrays([*rows.columns, pa.array(sequence), pa.array(offset)],
                                          [*rows.schema.names, "sequence_id", "offset"])

    return packed


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = SEQUENCE_TOKENS,
                   end_id: int = 0) -> DataFrame:
    """Packs all documents into sequences of at most ``capacity`` tokens.

    The pieces, a few numbers each, are written to the shared folder before
    they are dealt out, so texts are read once and never shuffled. Repeated
    rows are packed once each; an empty table gives an empty result.
    """
    cut = pieces(docs, capacity, end_id, vocabulary_path(vocabulary))
    return pack(write_and_reload(docs.sparkSession, cut, "pieces"), capacity)


def write_sequences(docs: DataFrame, vocabulary: str | None = None, capacity: int = SEQUENCE_TOKENS,
                    end_id: int = 0) -> DataFrame:
    """Packs all documents as ``pack_documents`` does and lists each piece's token ids.

    A sequence to train on is the ``ids`` of its pieces in the order of their
    offsets. Every task packs the documents it reads, as ids are long.
    """
    cut = cut_pieces(capacity, end_id, vocabulary_path(vocabulary), with_ids=True)
    place = place_pieces(capacity, GROUP_TOKEN_PIECES)
    return documents(docs).mapInArrow(lambda batches: place(cut(batches)),
                                      f"{PIECES}, ids array<int>, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, packed into training sequences of 2048 tokens."""
    return pack_documents(read_documents(spark, sf_dir))
