"""Exact removal of passages that already occurred earlier in the corpus.

Runs of words are compared by length: a run can only be repeated if its halves
are. So runs of half the wanted length come first, and only around those that
occur twice are longer ones looked at. Of each longer run, the half-length run
with the least hash speaks for it, which leaves about one in six to compare.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.near_duplicates import keyed
from tradelens.llm.numbering import documents, numbered, read_documents
from tradelens.llm.words import mixed, run_hashes, runs_inside, text_chunks, word_bounds, word_hashes
from tradelens.sources.sinks import write_and_reload

WINDOW_WORDS = 20
# A place is a text's number times 2**28 plus a word's number in it.
PLACE_BITS = 28


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The best of every ``width`` neighbours, built from spans that double in length."""
    span = 1
    while 2 * span <= width:
        values = best(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return best(values[:-rest], values[rest:]) if rest else values


class Runs:
    """Runs of 2 * ``half`` words in some texts, and the half-length run that speaks for each."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, half: int):
        starts, ends, self.first = word_bounds(data, offsets)
        self.words = word_hashes(data, starts, ends)
        self.places = runs_inside(self.first, 2 * half)
        self.halves = run_hashes(self.words, half)
        least = _sliding(np.minimum, self.halves, half + 1) if len(self.places) else self.halves
        self.speakers = least[self.places]
        self.texts = np.searchsorted(self.first, self.places, "right") - 1
        self.half = half

    def spoken(self) -> tuple[np.ndarray, np.ndarray]:
        """Every place where a speaker stands, as text and hash, once for all runs it speaks for."""
        if not len(self.places):
            return self.texts, self.speakers
        most = np.zeros(len(self.halves) + self.half, np.uint64)
        most[self.places + self.half] = self.speakers
        at = np.flatnonzero(_sliding(np.maximum, most, self.half + 1) == self.halves)
        return np.searchsorted(self.first, at, "right") - 1, self.halves[at]

    def marked(self, marks: pa.Array) -> np.ndarray:
        """Which runs have a speaker that is among the marks of their text."""
        sizes = pc.fill_null(pc.list_value_length(marks), 0).to_numpy()
        own = marks.flatten().to_numpy().view(np.uint64)
        texts = np.repeat(np.arange(len(marks)), sizes)
        return np.isin(mixed(self.speakers + self.texts.astype(np.uint64)), mixed(own + texts.astype(np.uint64)))


def repeated_runs(texts: DataFrame, half: int) -> DataFrame:
    """``text_a`` and ``marks``: hashes of its half-length runs that speak for a longer one and
    occur in another text or twice in this one. Texts without any are left out."""
    def speak(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches):
            runs = Runs(data, offsets, half)
            text, found = runs.spoken()
            order = np.lexsort((found, text))
            text, found = text[order], found[order]
            again = (text[1:] == text[:-1]) & (found[1:] == found[:-1])
            owner = rows.column("text_a").to_numpy()[text]
            # A second occurrence in one text counts as that of another text.
            owner[1:][again] = ~owner[1:][again]
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(owner)], ["mark", "text_a"])

    spoken = texts.select("text_a", "text").mapInArrow(speak, "mark long, text_a long")
    repeated = (spoken.groupBy("mark").agg(F.min("text_a").alias("least"), F.max("text_a").alias("most"))
                .where(F.col("least") < F.col("most")).select("mark"))
    # Written first, so that the join is free to split a mark that very many texts share.
    repeated = write_and_reload(texts.sparkSession, repeated, "repeated-marks")
    return spoken.join(repeated, "mark").groupBy("text_a").agg(F.collect_set("mark").alias("marks"))


def drop_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Every document without the words of windows that also start earlier.

    A window is ``window`` consecutive words of one document. Earlier means a
    smaller id, then an earlier start; null ids come last. Gives doc_id,
    n_words, n_removed and the kept words joined by one space. A null text has
    no words. Rows repeated in full are one document and keep the same words.
    Windows are told apart by 64-bit hashes.
    """
    half = window // 2
    if window % 2:
        raise ValueError("a window needs an even number of words")
    texts = keyed(documents(docs))
    firsts = numbered(texts.groupBy("text_a", "text_b").agg(F.min("doc_id").alias("first_id")),
                      [F.col("first_id").asc_nulls_last(), F.col("text_a"), F.col("text_b")])
    marked = write_and_reload(docs.sparkSession, firsts.join(repeated_runs(texts, half), "text_a", "left"), "marks")
    original = F.col("doc_id").eqNullSafe(F.col("first_id"))

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches):
            runs = Runs(data, offsets, half)
            chosen = runs.marked(rows.column("marks"))
            places, owners = runs.places[chosen], runs.texts[chosen]
            hashes = run_hashes(runs.words, window)[places] if len(places) else np.empty(0, np.uint64)
            number = rows.column("number").to_numpy()[owners]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array((number << PLACE_BITS) + places - runs.first[owners])],
                ["window", "place"])

    earliest = (texts.join(marked.where(F.col("marks").isNotNull()), ["text_a", "text_b"])
                .where(original).select("number", "text", "marks")
                .mapInArrow(windows, "window long, place long")
                .groupBy("window").agg(F.min("place").alias("place")))
    fresh = (earliest.groupBy(F.shiftright("place", PLACE_BITS).alias("number"))
             .agg(F.collect_list(F.col("place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))).alias("fresh")))

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches):
            runs = Runs(data, offsets, half)
            repeated = runs.marked(rows.column("marks"))
            bounds = np.searchsorted(runs.texts, np.arange(len(rows) + 1))
            for text, (starts, original) in enumerate(zip(rows.column("fresh").to_pylist(),
                                                          rows.column("original").to_pylist(), strict=True)):
                if not original:  # a copy: all its windows start earlier
                    repeated[bounds[text]:bounds[text + 1]] = True
                elif starts:
                    repeated[bounds[text] + np.array(starts)] = False
            covered = np.zeros(len(runs.words) + 1, np.int64)
            covered[runs.places[repeated]] += 1
            covered[runs.places[repeated] + window] -= 1
            kept = np.cumsum(covered)[:-1] == 0
            raw, out = data.tobytes(), []
            for text, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                words, own = raw[start:end].split(), kept[runs.first[text]:runs.first[text + 1]]
                left = int(own.sum())
                out.append(b" ".join(words if left == len(words) else compress(words, own.tolist())).decode())
            n_words = np.diff(runs.first)
            removed = n_words - np.diff(np.concatenate(([0], np.cumsum(kept)))[runs.first])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(n_words), pa.array(removed), pa.array(out, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"])

    judged = marked.join(fresh, "number", "left").drop("number")
    return (texts.join(judged, ["text_a", "text_b"])
            .select("doc_id", "text", "marks", "fresh", original.alias("original"))
            .mapInArrow(keep, "doc_id long, n_words long, n_removed long, kept string"))


def unrepeated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without its repeated passages, as a checksum."""
    kept = drop_repeats(read_documents(spark, sf_dir))
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
