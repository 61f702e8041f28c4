"""A Merkle tree over all documents, with a proof and a version for every one of them.

Each source has a tree of its documents in the order of their ids, and one
more tree joins the sources. A node is the hash of up to 16 nodes below it.

The tree is kept in aligned blocks of three levels, one row for each, so any
number of documents is built and read by many tasks. A changed document makes
a version of the tree that shares all nodes but the document's ancestors:
those of its own block are copied there, and the version goes on through the
blocks above.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.numbering import numbered
from tradelens.operators.joins import broadcast_if_small
from tradelens.sources.sinks import staging, write_and_reload

FIELDS = {"doc_id": "long", "source": "string", "lang": "string", "n_chars": "long", "text": "string"}
# Nodes below one node, and levels in one block.
FAN_OUT = 16
BLOCK_LEVELS = 3
HASH_CHARS = 64

# The hashes beside a node and its ancestors, from its own level up.
PATH = "array<struct<before: string, after: string>>"
PATH_TYPE = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))

PROOFS = pa.schema([("doc_id", pa.int64()), ("source", pa.string()), ("leaf", pa.string()), ("subroot", pa.string()),
                    ("root", pa.string()), ("proof_sha256", pa.string()), ("folded_root", pa.string()),
                    ("verified", pa.bool_()), ("copied", pa.list_(pa.string()))])
PROOF_COLUMNS = ("doc_id long, source string, leaf string, subroot string, root string, proof_sha256 string, "
                 "folded_root string, verified boolean, copied array<string>")


def leaf_hash(text: Column | None = None) -> Column:
    """The hash of a row's fields, each with its size, so no two rows read alike; null is a dash.

    ``text`` stands in for the row's own text.
    """
    def field(name: str, kind: str) -> Column:
        value = (F.col(name) if name != "text" or text is None else text).cast(kind).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*(field(name, kind) for name, kind in FIELDS.items())), 256)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(nodes: list[str], least: int) -> tuple[list[list[str]], str]:
    """The runs of 16 nodes of every level, joined, and the top node.

    Ends where one node remains, after the ``least`` number of levels.
    """
    levels = []
    while len(nodes) > 1 or len(levels) < least:
        levels.append(["".join(nodes[start:start + FAN_OUT]) for start in range(0, len(nodes), FAN_OUT)])
        nodes = [_digest(run) for run in levels[-1]]
    return levels, nodes[0]


def _beside(levels: list[list[str]], place: int) -> list[dict[str, str]]:
    path = []
    for runs in levels:
        place, at = divmod(place, FAN_OUT)
        run = runs[place]
        path.append({"before": run[:HASH_CHARS * at], "after": run[HASH_CHARS * (at + 1):]})
    return path


def _ancestors(node: str, path: list[dict[str, str]]) -> list[str]:
    """The hashes above a node, up to the root, for the hashes beside it and them."""
    above = []
    for step in path:
        node = _digest(step["before"] + node + step["after"])
        above.append(node)
    return above


def _blocks(nodes: DataFrame, levels: int, *more: str) -> DataFrame:
    """One row for each block with its nodes in order, and the least levels it has.

    A tree of one block ends where one node remains; a block of a larger tree
    has all levels, however few nodes it holds. ``nodes`` has tree, place
    (from 0, without gaps) and hash.
    """
    size = FAN_OUT ** levels
    sizes = nodes.groupBy("tree").agg(F.when(F.count("*") <= size, 0).otherwise(levels).alias("least"))
    return (nodes.groupBy("tree", F.floor(F.col("place") / size).alias("block"))
            .agg(F.array_sort(F.collect_list(F.struct("place", "hash", *more))).alias("nodes"))
            .join(broadcast_if_small(sizes), "tree"))


def _tops(blocks: DataFrame) -> DataFrame:
    """The top node of every block, which has the block's number as its place one block up."""
    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tops = [_levels(batch.column("hashes")[row].as_py(), batch.column("least")[row].as_py())[1]
                    for row in range(len(batch))]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in ("tree", "block", "least")),
                                              pa.array(tops, pa.string())], ["tree", "place", "least", "hash"])

    return (blocks.select("tree", "block", "least", F.col("nodes.hash").alias("hashes"))
            .mapInArrow(build, "tree string, place long, least int, hash string"))


def _paths(stage, tops: DataFrame, levels: int) -> DataFrame:
    """For the top of every block the top of its tree and the path there: tree, place, top, path."""
    done = tops.where("least = 0").select("tree", "place", F.col("hash").alias("top"), F.array().cast(PATH).alias("path"))
    rest = tops.where("least > 0")
    if rest.isEmpty():
        return done
    blocks = stage(_blocks(rest, levels), "upper-blocks")
    return done.union(_below(blocks, _paths(stage, stage(_tops(blocks), "upper-tops"), levels)))


def _below(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Carries the paths of blocks' tops on to the nodes of the blocks."""
    def descend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block, = batch.slice(row, 1).to_pylist()
                levels, _ = _levels(block["hashes"], block["least"])
                count = len(block["places"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block["tree"]] * count), pa.array(block["places"], pa.int64()),
                     pa.array([block["top"]] * count),
                     pa.array([_beside(levels, at) + block["path"] for at in range(count)], PATH_TYPE)],
                    ["tree", "place", "top", "path"])

    return (blocks.join(above.withColumnRenamed("place", "block"), ["tree", "block"])
            .select("tree", "least", F.col("nodes.place").alias("places"), F.col("nodes.hash").alias("hashes"),
                    "top", "path")
            .mapInArrow(descend, f"tree string, place long, top string, path {PATH}"))


def _prove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each leaf of the blocks, with its proof and its version of the root."""
    for batch in batches:
        for row in range(len(batch)):
            block, = batch.slice(row, 1).to_pylist()
            leaves = [leaf["hash"] for leaf in block["nodes"]]
            levels, _ = _levels(leaves, block["least"])
            out = []
            for at, leaf in enumerate(block["nodes"]):
                path = _beside(levels, at) + block["path"]
                proof = _digest("".join(step["before"] + step["after"] for step in path))
                changed = leaf["changed"]
                above = _ancestors(changed or leaf["hash"], path)
                folded = above[-1] if above else changed or leaf["hash"]
                out.append((leaf["doc_id"], leaf["source"], leaf["hash"], block["subroot"], block["root"], proof,
                            folded, folded == block["root"], above if changed else None))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*out, strict=True), PROOFS, strict=True)],
                schema=PROOFS)


def prove_documents(docs: DataFrame, changed: Column, text: Column, levels: int = BLOCK_LEVELS) -> DataFrame:
    """The tree's hashes of every document, its proof, and the root that it leads to.

    ``changed`` tells which rows are changed and ``text`` gives their new
    text. Such a row's leaf makes a version of the tree: ``copied`` lists the
    version's new nodes from the leaf's parent to its root, ``folded_root``;
    all others are those of the original tree. For other rows ``folded_root``
    is worked out from the leaf and the hashes beside its ancestors, and
    ``copied`` is null. ``verified`` says whether it is the original root.

    Rows without a source form a tree that comes first. Rows without an id
    come first in their tree, and those that share an id are ordered by their
    hash, so the same rows always give the same root. An empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    # A key that is never null keeps the order of the sources and joins as it is.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), tree.alias("tree"),
                         leaf_hash().alias("hash"), F.when(changed, leaf_hash(text)).alias("changed"))
    with staging(spark) as stage:
        placed = numbered(leaves, [F.col("tree"), F.col("doc_id"), F.col("hash")])
        firsts = broadcast_if_small(placed.groupBy("tree").agg(F.min("number").alias("_first")))
        placed = placed.join(firsts, "tree").withColumn("place", F.col("number") - F.col("_first"))
        blocks = stage(_blocks(placed, levels, "doc_id", "source", "changed"), "blocks")
        inner = stage(_paths(stage, stage(_tops(blocks), "tops"), levels), "paths")

        # The trees' tops are the leaves of one more tree.
        subroots = inner.where("place = 0").select(F.col("tree").alias("own"), F.col("top").alias("hash"))
        subroots = stage(numbered(subroots, [F.col("own")], "place").withColumn("tree", F.lit("")), "subroots")
        outer_blocks = stage(_blocks(subroots, levels), "outer-blocks")
        outer = _below(outer_blocks, _paths(stage, stage(_tops(outer_blocks), "outer-tops"), levels))
        outer = (subroots.select("own", "place").join(outer.drop("tree"), "place")
                 .select(F.col("own").alias("tree"), F.col("top").alias("root"), F.col("path").alias("_outer")))
        above = (inner.join(outer, "tree")
                 .select("tree", F.col("place").alias("block"), F.col("top").alias("subroot"), "root",
                         F.concat("path", "_outer").alias("path")))
        proven = blocks.join(above, ["tree", "block"]).drop("tree", "block").mapInArrow(_prove, PROOF_COLUMNS)
        return write_and_reload(spark, proven, "proofs")


def document_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with their proofs; every fifth by the checksum of its id has lost its capitals.

    Such a row does not lead to the root, unless it had no capitals.
    """
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return prove_documents(docs, F.crc32(F.col("doc_id").cast("string")) % 5 == 0,
                           F.translate("text", letters, letters.lower()))
