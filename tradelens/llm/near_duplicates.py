"""Near-duplicate documents: a forest of MinHash signatures, then exact Jaccard similarity.

Every text has one signature in each of several trees. Texts that share a
prefix of a signature stand below one node of that tree and are compared in
full. The first prefixes are whole signatures. The links found then tell how
many others prefixes of that length miss, and prefixes are shortened until
that share is small enough. Only texts whose similarity was confirmed are
connected, so texts that merely share a common passage join no class.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.components import components
from tradelens.llm.numbering import documents, read_documents
from tradelens.llm.words import mixed, run_hashes, runs_inside, text_chunks, word_bounds, word_hashes
from tradelens.sources.sinks import write_and_reload

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 16
# Values of a signature, of two bytes each.
DEPTH = 8
VALUE_BYTES = 2
RECALL = 0.9995
# Links are counted by similarity in so many steps from the least one to 1.
STEPS = 20
# One side of a comparison tile: texts, and bytes of them.
TILE_TEXTS = 1024
TILE_BYTES = 16 << 20
TILE_COLUMNS = 8192


def chance(similarity: np.ndarray, length: int) -> np.ndarray:
    """How probably two texts share a prefix of this length in some tree."""
    return 1 - (1 - similarity ** length) ** TREES


def shortened(counts: np.ndarray, length: int, similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """The longest prefix, at most ``length``, that finds the wanted share of all links.

    ``counts`` are the links found with prefixes of ``length``, by similarity.
    Each stands for as many as it takes to find one, and one link of the least
    similarity is always assumed to be missing.
    """
    steps = similarity + (1 - similarity) * np.arange(STEPS) / STEPS
    true = counts / chance(steps, length)
    true[0] += 1
    while length > 1 and true @ chance(steps, length) < recall * true.sum():
        length -= 1
    return length


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all five-word runs, text after text, and the offset of each text's.

    A text with fewer words has one shingle of them all, or none without words.
    """
    starts, ends, first = word_bounds(data, offsets)
    words = word_hashes(data, starts, ends)
    places = runs_inside(first, SHINGLE_WORDS)
    found = run_hashes(words, SHINGLE_WORDS)[places]
    marks = np.searchsorted(places, first)
    counts = np.diff(first)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    own = [run_hashes(words[first[row]:first[row + 1]], int(counts[row]))[0] for row in short]
    found = np.insert(found, marks[short], np.array(own, np.uint64))
    added = np.zeros(len(marks), int)
    added[short + 1] = 1
    return found, marks + np.cumsum(added)


def signatures(docs: DataFrame) -> DataFrame:
    """For every document two hashes of its text, its size, and its signatures end to end (null without words)."""
    draw = np.random.default_rng(20_011)
    turns = draw.integers(0, 1 << 63, (TREES * DEPTH, 2), np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches):
            found, marks = shingles(data, offsets)
            filled = np.flatnonzero(np.diff(marks))
            values = np.zeros((len(filled), TREES * DEPTH), np.uint16)
            for at, (turn, factor) in enumerate(turns if len(filled) else ()):
                values[:, at] = mixed(np.minimum.reduceat((found ^ turn) * factor, marks[filled]))
            signed: list[bytes | None] = [None] * len(rows)
            for row, own in zip(filled.tolist(), values, strict=True):
                signed[row] = own.tobytes()
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(name) for name in ("doc_id", "text_a", "text_b")), pa.array(np.diff(offsets)),
                 pa.array(signed, pa.binary())],
                ["doc_id", "text_a", "text_b", "size", "signature"])

    return keyed(docs).mapInArrow(sign, "doc_id long, text_a long, text_b long, size long, signature binary")


def keyed(docs: DataFrame) -> DataFrame:
    """Adds two independent hashes of the text, which together tell texts apart; null is empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("*", F.xxhash64(text).alias("text_a"), F.xxhash64(F.lit(1), text).alias("text_b"))


def nodes(texts: DataFrame, length: int) -> DataFrame:
    """Every text below its node of each tree, where a node is a prefix of ``length`` values."""
    width = DEPTH * VALUE_BYTES
    prefixes = [F.xxhash64(F.lit(tree), F.substring("signature", tree * width + 1, length * VALUE_BYTES))
                for tree in range(TREES)]
    return (texts.where("signature is not null")
            .select("text_a", "text_b", "size", F.posexplode(F.array(*prefixes)).alias("tree", "node")))


def shared_nodes(texts: DataFrame, length: int) -> DataFrame:
    """The nodes with several texts, with their number, their bytes and a key of their set."""
    return (nodes(texts, length).groupBy("tree", "node")
            .agg(F.count("*").alias("n_texts"), F.sum("size").alias("bytes"),
                 F.bit_xor("text_a").alias("set_a"), F.bit_xor("text_b").alias("set_b"))
            .where("n_texts > 1"))


def tiles(texts: DataFrame, length: int, longer: int | None) -> DataFrame:
    """Texts by the tiles in which they are to be compared: the tree, the node and two parts of it.

    A set of texts that stands below several nodes is compared at the one of
    the first tree, and not at all if longer prefixes already brought it together.
    """
    held = ["set_a", "set_b", "n_texts"]
    first = shared_nodes(texts, length).groupBy(*held).agg(F.min(F.struct("tree", "node", "bytes")).alias("at"))
    if longer:
        first = first.join(shared_nodes(texts, longer).select(*held).distinct(), held, "left_anti")
    parts = F.greatest(F.ceil(F.col("n_texts") / TILE_TEXTS), F.ceil(F.col("at.bytes") / TILE_BYTES)).cast("int")
    part = F.pmod(F.xxhash64("text_b"), F.col("parts")).cast("int")
    return (nodes(texts, length).join(first.select("at.tree", "at.node", parts.alias("parts")), ["tree", "node"])
            .withColumn("part", part)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("text_a", "text_b", "tree", "node", "part",
                    F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
            .join(texts.drop("size"), ["text_a", "text_b"]))


def _similarities(sets: list[np.ndarray]) -> np.ndarray:
    """Jaccard similarity of all pairs of shingle sets. Shingles of one set only need no column."""
    sizes = np.array([len(own) for own in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    dense = np.cumsum(count > 1) - 1
    shared = count[column] > 1
    row, column = row[shared], dense[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(dense[-1]) + 1 if len(dense) else 0, TILE_COLUMNS):
        a, b = np.searchsorted(column, (low, low + TILE_COLUMNS))
        block = np.zeros((len(sets), min(TILE_COLUMNS, int(dense[-1]) + 1 - low)), np.float32)
        block[row[a:b], column[a:b] - low] = 1
        common += block @ block.T
    return common / np.maximum(sizes[:, None] + sizes - common, 1)


def _first_met(signed: np.ndarray, tree: int, length: int, longer: int | None) -> np.ndarray:
    """Pairs that no earlier tree brings together, and no longer prefix did in any tree."""
    weights = np.random.default_rng(7).integers(0, 1 << 63, DEPTH, np.uint64) * np.uint64(2) + np.uint64(1)
    met = np.eye(len(signed), dtype=bool)
    for other in range(TREES if longer else tree):
        depth = length if other < tree else longer
        prefix = mixed((signed[:, other, :depth] * weights[:depth]).sum(axis=1, dtype=np.uint64))
        met |= prefix[:, None] == prefix
    return ~met


def _compare(tile: pa.Table, length: int, longer: int | None, similarity: float) -> pa.Table:
    """New links within one tile: for each text how many, how similar, and a group that linked texts share.

    A tile holds two parts of a node's texts and compares across them, or
    one part and compares within it. Repeated rows count once.
    """
    rows = tile.combine_chunks().to_batches()[0]
    _, once = np.unique(np.stack([rows.column(name).to_numpy() for name in ("text_a", "text_b")]),
                        axis=1, return_index=True)
    rows = rows.take(pa.array(once))
    tree, node, low, high = (rows.column(name)[0].as_py() for name in ("tree", "node", "low", "high"))
    signed = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint16)
    wanted = _first_met(signed.reshape(-1, TREES, DEPTH).astype(np.uint64), tree, length, longer)
    if low != high:
        part = rows.column("part").to_numpy()
        wanted &= part[:, None] != part
    some = np.flatnonzero(wanted.any(axis=1))
    rows, wanted = rows.take(pa.array(some)), wanted[np.ix_(some, some)]
    sets: list[np.ndarray] = []
    for _, data, offsets in text_chunks([rows]):
        found, marks = shingles(data, offsets)
        sets += [np.unique(found[start:end]) for start, end in zip(marks[:-1], marks[1:], strict=True)]
    alike = _similarities(sets) if sets else np.zeros((0, 0))
    linked = wanted & (alike >= similarity - 2e-7)
    links = linked @ rows.column("copies").to_numpy()
    a, b = np.nonzero(linked)
    step = ((alike[a, b] - similarity) / max(1 - similarity, 1e-6) * STEPS).astype(int).clip(0, STEPS - 1)
    counts = np.zeros((len(sets), STEPS), np.int64)
    np.add.at(counts, (a, step), 1)
    # The least text number reachable over links, found by repeated lookups.
    root = np.arange(len(sets))
    while True:
        least = root.copy()
        np.minimum.at(least, a, root[b])
        least = least[least]
        if (least == root).all():
            break
        root = least
    own = np.flatnonzero(links)
    key = reduce(lambda key, value: mixed(key + np.array([value & (2 ** 64 - 1)], np.uint64)),
                 (node, length, low, high), np.zeros(1, np.uint64))
    return pa.table({"text_a": rows.column("text_a").to_numpy()[own], "text_b": rows.column("text_b").to_numpy()[own],
                     "links": links[own], "group": mixed(key + root[own].astype(np.uint64)).view(np.int64),
                     "counts": pa.array(list(counts[own]), pa.list_(pa.int64()))})


def links_at(docs: DataFrame, texts: DataFrame, length: int, longer: int | None, similarity: float) -> DataFrame:
    """The links that prefixes of ``length`` find and those of the ``longer`` length did not."""
    full, wanted = keyed(docs).withColumnRenamed("doc_id", "first_id"), tiles(texts, length, longer)
    same = (full["text_a"] == wanted["text_a"]) & (full["text_b"] == wanted["text_b"]) & \
        full["first_id"].eqNullSafe(wanted["first_id"])
    return (full.join(wanted, same).select(wanted["*"], full["text"]).groupBy("tree", "node", "low", "high")
            .applyInArrow(lambda tile: _compare(tile, length, longer, similarity),
                          "text_a long, text_b long, links long, group long, counts array<long>"))


def find_links(docs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links of every text to others, by tile. Prefixes shorten from whole signatures until few links are missed."""
    counts, found = np.zeros(STEPS), []
    length, longer = DEPTH, None
    while True:
        found.append(write_and_reload(docs.sparkSession, links_at(docs, texts, length, longer, similarity), "links"))
        # Both texts of a link count it.
        new, = found[-1].agg(F.array(*[F.sum(F.col("counts")[step]) / 2 for step in range(STEPS)])).first()
        counts += np.array([value or 0 for value in new])
        shorter = shortened(counts, length, similarity)
        if shorter == length:
            return reduce(DataFrame.unionByName, found).drop("counts")
        length, longer = shorter, length


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, class_id, n_links and whether it stands for its class.

    Two documents are linked if the Jaccard similarity of their sets of
    five-word shingles reaches ``similarity``, or their texts are equal.
    ``n_links`` counts a document's links; ``class_id`` is the least id among
    all documents connected by links (null only if all ids are null), and
    ``first`` marks that document (and rows that repeat it in full). Equal
    texts are compared once. The texts of a node are compared in tiles, so a
    large node spreads over many tasks. Null and empty texts are equal.
    """
    docs = documents(docs)
    signed = write_and_reload(docs.sparkSession, signatures(docs), "signatures")
    texts = signed.groupBy("text_a", "text_b").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"),
                                                   F.first("size").alias("size"), F.first("signature").alias("signature"))
    texts = write_and_reload(docs.sparkSession, texts, "texts")
    compared = find_links(docs, texts, similarity)

    classes = components(compared.select(F.col("text_a").alias("node"), "group"))
    links = compared.groupBy("text_a", "text_b").agg(F.sum("links").alias("links"))
    judged = (texts.join(links, ["text_a", "text_b"], "left")
              .join(classes.withColumnRenamed("node", "text_a"), "text_a", "left")
              .select("text_a", "text_b", "first_id", F.coalesce("label", "text_a").alias("label"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    # Nulls come first in a struct, so a flag puts texts without an id last.
    least = judged.groupBy("label").agg(F.min(F.struct(
        F.col("first_id").isNull().alias("unnamed"), "first_id", "text_a", "text_b")).alias("head"))
    is_head = (F.col("head.text_a") == F.col("text_a")) & (F.col("head.text_b") == F.col("text_b"))
    judged = judged.join(least, "label").select("text_a", "text_b", F.col("head.first_id").alias("class_id"),
                                                "n_links", is_head.alias("first"))
    return (signed.select("doc_id", "text_a", "text_b").join(judged, ["text_a", "text_b"])
            .withColumn("first", F.col("first") & F.col("doc_id").eqNullSafe(F.col("class_id"))))


def keep_first(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The first document of every near-duplicate class, with all its columns.

    Of rows that share id and text one stays, whatever their other columns.
    """
    key = ["_id", "_a", "_b"]
    first = (near_duplicates(docs, similarity).where("first")
             .groupBy(F.col("doc_id").alias("_id"), F.col("text_a").alias("_a"), F.col("text_b").alias("_b")).count())
    first = write_and_reload(docs.sparkSession, first, "first-documents")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    hashed = docs.withColumns({"_row_a": F.xxhash64(text), "_row_b": F.xxhash64(F.lit(1), text)})
    same = (F.col("_row_a") == F.col("_a")) & (F.col("_row_b") == F.col("_b")) & \
        F.col("doc_id").cast("long").eqNullSafe(F.col("_id"))
    kept = hashed.join(first, same).drop("_row_a", "_row_b")
    if not first.where("count > 1").isEmpty():
        kept = kept.dropDuplicates(key)
    return kept.select(*docs.columns)


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with their near-duplicate class and number of links."""
    return near_duplicates(read_documents(spark, sf_dir)).select("doc_id", "class_id", "n_links")
