"""Token-id files: grammar-compressed blocks of documents in ascending id order."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.grammar import Grammar, compress, expand, expand_range
from tradelens.llm.numbering import documents, read_documents, running_total
from tradelens.llm.tokens import vocabulary_path, word_encoder
from tradelens.llm.words import text_chunks
from tradelens.session import new_output_dir

# Text in one block, about one and a half million ids; a longer document has its own.
BLOCK_BYTES = 4 << 20

# A row is one block. ``part`` orders the files, ``before`` counts the ids of
# the blocks before it in the same part. ``first`` and ``sizes`` hold each
# document's first symbol and number of ids. Binary columns are little-endian
# unsigned integers of 32 bits, but ``symbols`` has ``width`` bytes each.
BLOCKS = ("part int, before long, n_ids long, doc_ids array<long>, first array<int>, sizes array<int>, "
          "terminals binary, rules binary, lengths binary, symbols binary, width int")
END_ID = 1


def write_tokens(docs: DataFrame, path: str, vocabulary: str | None = None,
                 end_id: int = END_ID) -> None:
    """Encodes every whole text, appends ``end_id`` and writes the blocks to a new folder.

    Documents are in ascending order of id, null ids first; a null text has
    the end id alone. Rows that share an id keep their input order.
    """
    vocabulary = vocabulary_path(vocabulary)

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = word_encoder(vocabulary), TaskContext.get().partitionId(), 0
        for rows, data, offsets in text_chunks(batches, limit=BLOCK_BYTES):
            ids, marks = encoder.encode(data, offsets)
            ids = np.insert(ids, marks[1:], end_id)
            marks = marks + np.arange(len(marks))
            grammar, first = compress(ids, marks[:-1])
            width = 2 if len(grammar.lengths) <= 1 << 16 else 4
            yield pa.RecordBatch.from_pylist([{
                "part": part, "before": before, "n_ids": len(ids),
                "doc_ids": rows.column("doc_id").to_pylist(), "first": first, "sizes": np.diff(marks),
                "terminals": grammar.terminals.astype("<u4").tobytes(),
                "rules": grammar.rules.astype("<u4").tobytes(),
                "lengths": grammar.lengths.astype("<u4").tobytes(),
                "symbols": grammar.symbols.astype(f"<u{width}").tobytes(), "width": width}], schema)
            before += len(ids)

    schema = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("first", pa.list_(pa.int32())),
                        ("sizes", pa.list_(pa.int32())), ("terminals", pa.binary()), ("rules", pa.binary()),
                        ("lengths", pa.binary()), ("symbols", pa.binary()), ("width", pa.int32())])
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["doc_id", "_tie"]
    (documents(docs).withColumn("_tie", F.monotonically_increasing_id())
     .repartitionByRange(tasks, *order).sortWithinPartitions(*order).drop("_tie")
     .mapInArrow(blocks, BLOCKS).write.parquet(path))


def _grammar(block: dict) -> Grammar:
    return Grammar(np.frombuffer(block["terminals"], "<u4"),
                   np.frombuffer(block["rules"], "<u4").reshape(-1, 2),
                   np.frombuffer(block["lengths"], "<u4"),
                   np.frombuffer(block["symbols"], f"<u{block['width']}"))


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row in range(len(batch)):
            block, = batch.slice(row, 1).to_pylist()
            yield block, _grammar(block)


def _placed(spark: SparkSession, path: str) -> DataFrame:
    """All blocks with ``start``, the ids in every block before them."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    starts = running_total(parts, "part", "ids", "start")  # one row per task of the write
    return (blocks.join(F.broadcast(starts), "part")
            .withColumn("start", F.col("start") + F.col("before")))


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The ids of all documents, or of those asked for: doc_id, start and ids.

    Only the symbols of the documents asked for are expanded.
    """
    wanted = None if doc_ids is None else set(doc_ids)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, grammar in _blocks(batches):
            start = block["start"]
            ends = [*block["first"][1:], len(grammar.symbols)]
            for doc_id, first, end, size in zip(block["doc_ids"], block["first"], ends, block["sizes"],
                                                strict=True):
                if wanted is None or doc_id in wanted:
                    ids = pa.array([expand(grammar, first, end).astype(np.int32)], pa.list_(pa.int32()))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([doc_id], pa.int64()), pa.array([start], pa.int64()), ids],
                        ["doc_id", "start", "ids"])
                start += size

    blocks = _placed(spark, path)
    if wanted is not None:
        asked = F.array(*map(F.lit, wanted)).cast("array<bigint>")
        blocks = blocks.where(F.arrays_overlap("doc_ids", asked))
    return blocks.mapInArrow(decode, "doc_id long, start long, ids array<int>")


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """The ids from place ``start`` to ``end`` of all ids in the files: start and ids, one row for each block.

    Only the blocks that hold them are read, and in those only the symbols
    that stand for them are expanded.
    """
    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, grammar in _blocks(batches):
            low, high = max(start - block["start"], 0), min(end - block["start"], block["n_ids"])
            ids = expand_range(grammar, low, high).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array([block["start"] + low]), pa.array([ids], pa.list_(pa.int32()))],
                                             ["start", "ids"])

    held = (F.col("start") < end) & (F.col("start") + F.col("n_ids") > start)
    return _placed(spark, path).where(held & F.lit(start < end)).mapInArrow(decode, "start long, ids array<int>")


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Place, number and checksum of every document's ids, as read from the files."""
    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, grammar in _blocks(batches):
            raw = memoryview(expand(grammar).astype("<u4").tobytes())
            ends = np.cumsum(block["sizes"])
            starts = ends - block["sizes"]
            sums = [zlib.crc32(raw[4 * start:4 * end]) for start, end in
                    zip(starts.tolist(), ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(block["doc_ids"], pa.int64()), pa.array(starts + block["start"], pa.int64()),
                 pa.array(block["sizes"], pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    return _placed(spark, path).mapInArrow(
        digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all documents as token-id files and tells what the files hold of each."""
    path = new_output_dir(spark, "token-files")
    write_tokens(read_documents(spark, sf_dir), path)
    return token_digests(spark, path)
