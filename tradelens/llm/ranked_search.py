"""Ranked lexical search: the documents that score highest for each of a set of items.

Documents are reduced to the words that some item has. In each task their
word vectors, frequent words first, form a tree in which documents with a
common beginning share a path. Every node knows the greatest count of each
word and the least length factor below it, which bound the scores there, so
a branch that cannot enter an item's list is not visited for it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.numbering import documents, read_documents
from tradelens.llm.words import byte_classes, text_chunks, word_bounds, word_hashes
from tradelens.operators.joins import MAX_BROADCAST_ROWS
from tradelens.sources.sinks import write_and_reload

# Words are runs of ASCII letters, digits and characters beyond ASCII.
WORDS = byte_classes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

# Documents and words of one tree, and the documents below which a branch is not divided further.
TREE_DOCUMENTS = 32_768
TREE_WORDS = 4_000_000
LEAF_DOCUMENTS = 64
# Items looked up together; their lists and bounds are held as tables.
ITEMS_AT_ONCE = 1024
NO_ID = np.iinfo(np.int64).max


def counted_words(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of every text with their counts.

    Gives for every distinct word of a text the row, the word's hash and its
    count, in order of rows, and the number of words of each row.
    """
    lower = LOWER[data]
    starts, ends, first = word_bounds(lower, offsets, WORDS)
    row = np.repeat(np.arange(len(rows)), np.diff(first))
    hashes = word_hashes(lower, starts, ends)
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    at = np.flatnonzero(new)
    return row[at], hashes[at], np.diff(np.append(at, len(row))), np.diff(first)


def item_words(items: DataFrame) -> DataFrame:
    """Every item and the hashes of its distinct words: item_id, word."""
    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches):
            row, hashes, _, _ = counted_words(rows, data, offsets)
            yield pa.RecordBatch.from_arrays([rows.column("item_id").take(pa.array(row)), pa.array(hashes.view(np.int64))],
                                             ["item_id", "word"])

    return (items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(split, "item_id long, word long"))


def word_vectors(docs: DataFrame, words: np.ndarray) -> DataFrame:
    """For every document its number of words, and place and count of those in ``words``.

    ``words`` are ascending hashes; a place is that in them.
    """
    def reduce(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches):
            row, hashes, counts, totals = counted_words(rows, data, offsets)
            place = np.searchsorted(words, hashes)
            known = np.append(words, np.uint64(0))[place] == hashes
            known &= place < len(words)
            marks = np.searchsorted(row[known], np.arange(len(rows) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(totals),
                 pa.ListArray.from_arrays(marks, place[known].astype(np.int32)),
                 pa.ListArray.from_arrays(marks, counts[known])], ["doc_id", "n_words", "places", "counts"])

    return documents(docs).mapInArrow(reduce, "doc_id long, n_words long, places array<int>, counts array<long>")


@dataclass
class Vectors:
    """Word vectors of documents: those of document d are ``words[starts[d]:starts[d + 1]]`` with their counts."""

    ids: np.ndarray
    factors: np.ndarray
    starts: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    def taken(self, order: np.ndarray) -> Vectors:
        sizes = np.diff(self.starts)[order]
        starts = np.concatenate(([0], np.cumsum(sizes)))
        at = np.repeat(self.starts[order] - starts[:-1], sizes) + np.arange(starts[-1])
        return Vectors(self.ids[order], self.factors[order], starts, self.words[at], self.counts[at])


@dataclass
class Node:
    """A branch of the tree: documents ``low`` to ``high`` of the sorted vectors."""

    low: int
    high: int
    below: list[Node]
    words: np.ndarray  # ascending, with their greatest counts
    counts: np.ndarray
    factor: int  # the least one


def _greatest(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(words, kind="stable")
    words, counts = words[order], counts[order]
    if not len(words):
        return words, counts
    first = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
    return words[first], np.maximum.reduceat(counts, first)


def word_tree(vectors: Vectors) -> tuple[Vectors, Node]:
    """The vectors in the order of their paths, and the root of their tree.

    Words are numbered by falling frequency. Branches part where documents
    differ first; a branch of few documents, or of equal ones, is a leaf.
    """
    keys = vectors.words.astype(">u4").tobytes()
    paths = [keys[4 * low:4 * high] for low, high in zip(vectors.starts[:-1], vectors.starts[1:], strict=True)]
    order = np.array(sorted(range(len(paths)), key=paths.__getitem__), np.int64)
    vectors = vectors.taken(order)
    starts, sizes = vectors.starts, np.diff(vectors.starts)

    def words_at(low: int, high: int, depth: int) -> np.ndarray:
        """The word at a depth of every path, or -1 where it has ended."""
        lasts = sizes[low:high] > depth
        at = np.where(lasts, starts[low:high] + depth, 0)
        return np.where(lasts, vectors.words[at] if len(vectors.words) else 0, -1)

    def leaf(low: int, high: int) -> Node:
        part = slice(starts[low], starts[high])
        return Node(low, high, [], *_greatest(vectors.words[part], vectors.counts[part]), vectors.factors[low:high].min())

    root = Node(0, len(order), [], np.empty(0, int), np.empty(0, int), 0)
    made, todo = [], [(root, 0)]
    while todo:
        node, depth = todo.pop()
        made.append(node)
        # The paths are sorted, so those between two with a common beginning share it.
        ends = paths[order[node.low]], paths[order[node.high - 1]]
        if ends[0] == ends[1]:
            node.below = [leaf(node.low, node.high)]
            continue
        while ends[0][4 * depth:4 * depth + 4] == ends[1][4 * depth:4 * depth + 4]:
            depth += 1
        found = words_at(node.low, node.high, depth)
        cuts = [0, *(np.flatnonzero(found[1:] != found[:-1]) + 1).tolist(), len(found)]
        few = node.low  # small neighbouring branches share a leaf
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            low, high = node.low + low, node.low + high
            if high - few > LEAF_DOCUMENTS and few < low:
                node.below.append(leaf(few, low))
                few = low
            if high - low > LEAF_DOCUMENTS:
                node.below.append(Node(low, high, [], root.words, root.counts, 0))
                todo.append((node.below[-1], depth + 1))
                few = high
        if few < node.high:
            node.below.append(leaf(few, node.high))
    for node in reversed(made):
        node.words, node.counts = _greatest(np.concatenate([one.words for one in node.below]),
                                            np.concatenate([one.counts for one in node.below]))
        node.factor = min(one.factor for one in node.below)
    return vectors, root


class BestDocuments:
    """For some items, the ``k`` best documents among all trees searched so far."""

    def __init__(self, items: list[np.ndarray], weights: np.ndarray, k: int):
        """``items`` are the numbers of each item's words."""
        sizes = [len(own) for own in items]
        word, item = np.concatenate([np.empty(0, np.int64), *items]), np.repeat(np.arange(len(items)), sizes)
        order = np.argsort(word, kind="stable")
        self._items = item[order]
        self._marks = np.searchsorted(word[order], np.arange(len(weights) + 1))
        self._weights = weights
        self.scores = np.zeros((len(items), k), np.int64)
        self.ids = np.full((len(items), k), NO_ID)

    def _table(self, words: np.ndarray, alive: np.ndarray) -> np.ndarray:
        """Which of the items have which of the words, as 0 and 1."""
        sizes = self._marks[words + 1] - self._marks[words]
        ends = np.cumsum(sizes)
        at = np.repeat(self._marks[words] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        column = np.full(len(self.ids), -1)
        column[alive] = np.arange(len(alive))
        column = column[self._items[at]]
        table = np.zeros((len(words), len(alive)))
        table[np.repeat(np.arange(len(words)), sizes)[column >= 0], column[column >= 0]] = 1
        return table

    def _worth(self, words: np.ndarray, counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
        # Sums of these stay far below 2 ** 53, so they are exact as doubles too.
        return self._weights[words] * (1_000_000_000 * counts // (1000 * counts + 20 * factors))

    def _bounds(self, node: Node, alive: np.ndarray) -> np.ndarray:
        return self._worth(node.words, node.counts, node.factor) @ self._table(node.words, alive)

    def search(self, vectors: Vectors, root: Node) -> None:
        """Visits the tree depth first, the most promising branch first, for the items that it can still serve."""
        every = np.arange(len(self.ids))
        todo = [(root, every, self._bounds(root, every))]
        while todo:
            node, alive, bounds = todo.pop()
            # An equal score may still enter by its smaller id.
            open_still = (bounds >= self.scores[alive, -1]) & (bounds > 0)
            alive = alive[open_still]
            if not len(alive):
                continue
            if node.below:
                todo += sorted(((one, alive, self._bounds(one, alive)) for one in node.below),
                               key=lambda entry: entry[2].max())
            else:
                for low in range(node.low, node.high, LEAF_DOCUMENTS):
                    self._score(vectors, low, min(low + LEAF_DOCUMENTS, node.high), alive)

    def _score(self, vectors: Vectors, low: int, high: int, alive: np.ndarray) -> None:
        part = slice(vectors.starts[low], vectors.starts[high])
        row = np.repeat(np.arange(high - low), np.diff(vectors.starts[low:high + 1]))
        words, column = np.unique(vectors.words[part], return_inverse=True)
        worth = np.zeros((high - low, len(words)))
        worth[row, column] = self._worth(vectors.words[part], vectors.counts[part], vectors.factors[low:high][row])
        scores = (worth @ self._table(words, alive)).astype(np.int64).T
        better = ((scores >= self.scores[alive, -1:]) & (scores > 0)).any(axis=1)
        alive, scores = alive[better], scores[better]
        scores = np.concatenate((self.scores[alive], scores), axis=1)
        ids = np.concatenate((self.ids[alive], np.broadcast_to(vectors.ids[low:high], (len(alive), high - low))), axis=1)
        best = np.lexsort((ids, -scores), axis=-1)[:, :self.ids.shape[1]]
        self.scores[alive] = np.take_along_axis(scores, best, axis=1)
        self.ids[alive] = np.take_along_axis(ids, best, axis=1)


def _numbered(batches: list[pa.RecordBatch], ranks: np.ndarray, total: int, length: int) -> Vectors:
    """The vectors of some documents, their words numbered by falling frequency and in that order."""
    rows = pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
    places, counts = rows.column("places"), rows.column("counts")
    starts = places.offsets.to_numpy().astype(np.int64)
    words = ranks[places.flatten().to_numpy()]
    row = np.repeat(np.arange(len(rows)), np.diff(starts))
    order = np.lexsort((words, row))
    factors = 50 + 50 * rows.column("n_words").to_numpy() * total // max(length, 1)
    return Vectors(rows.column("doc_id").fill_null(NO_ID).to_numpy(), factors, starts - starts[0], words[order],
                   counts.flatten().to_numpy()[order])


def rank_documents(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The ``k`` documents that score highest for each item: item_id, rank, doc_id, score.

    A document scores for each distinct word that it shares with the item:
    more for a rare word, a repeated one and a short document. Ties go to the
    smaller id, rows without an id last; repeated rows are ranked once each.
    Null texts have no words; items that share no word with any document have
    no rows, and neither has an item without an id. Rows that share an item id
    are one item. Items with many words in all are looked up in parts, so what
    tasks are sent has a bound.
    """
    spark = docs.sparkSession
    asked = write_and_reload(spark, item_words(items.where("item_id is not null")), "item-words")
    parts = -(-asked.count() // MAX_BROADCAST_ROWS) or 1
    found = [_ranked(docs, asked.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part), k)
             for part in range(parts)]
    ranked = found[0]
    for more in found[1:]:
        ranked = ranked.union(more)
    return ranked


def _ranked(docs: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    spark = docs.sparkSession
    pairs = asked.distinct().toPandas()  # no more than the bound of a broadcast
    words, place = np.unique(pairs["word"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
    vectors = write_and_reload(spark, word_vectors(docs, words), "word-vectors")

    total, length = vectors.agg(F.count_if(F.col("n_words") > 0), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    frequency = np.zeros(len(words), np.int64)
    for one in vectors.select(F.explode("places").alias("place")).groupBy("place").count().collect():
        frequency[one["place"]] = one["count"]
    ranks = np.empty(len(words), np.int64)
    ranks[np.argsort(-frequency, kind="stable")] = np.arange(len(words))
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * count + 1)))
                        for count in -np.sort(-frequency)], np.int64)
    names, item = np.unique(pairs["item_id"].to_numpy(np.int64), return_inverse=True)
    own = [ranks[place[item == number]] for number in range(len(names))]
    shared = spark.sparkContext.broadcast((names, own, weights, ranks))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, own, weights, ranks = shared.value
        groups = [BestDocuments(own[low:low + ITEMS_AT_ONCE], weights, k) for low in range(0, len(own), ITEMS_AT_ONCE)]

        def searched(waiting: list[pa.RecordBatch]) -> None:
            tree = word_tree(_numbered(waiting, ranks, total, length))
            for group in groups:
                group.search(*tree)

        waiting: list[pa.RecordBatch] = []
        rows = held = 0
        for part in (batch.slice(low, 1024) for batch in batches for low in range(0, len(batch), 1024)):
            waiting.append(part)
            rows, held = rows + len(part), held + len(part.column("places").flatten())
            if rows >= TREE_DOCUMENTS or held >= TREE_WORDS:
                searched(waiting)
                waiting, rows, held = [], 0, 0
        if waiting:
            searched(waiting)
        for number, group in enumerate(groups):
            item, at = np.nonzero(group.scores)
            ids = group.ids[item, at]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[number * ITEMS_AT_ONCE + item]), pa.array(ids, mask=ids == NO_ID),
                 pa.array(group.scores[item, at])], ["item_id", "doc_id", "score"])

    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (vectors.mapInArrow(search, "item_id long, doc_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def best_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents nearest in words to each benchmark item."""
    return rank_documents(read_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"), 50)
