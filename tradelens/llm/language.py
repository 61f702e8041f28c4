"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tradelens.llm.words import text_chunks

ORDERS = (1, 2, 3)
BUCKETS = 1 << 16
SMOOTHING = 0.5
UNKNOWN = "und"
# A text fits a language unless it lies this many times further below the median fit
# of labelled texts of its length than all but a hundredth of them.
TAIL = 0.01
MARGIN = 2.0
# Labelled texts of one length and language from which their spread is learned, at least.
LEAST_TEXTS = 100
# Lengths are told apart by powers of two.
LENGTHS = 40


class LanguageModel(NamedTuple):
    languages: list[str]
    log_probabilities: np.ndarray  # a row per language, a column per bucket
    log_priors: np.ndarray


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.array([chr(point).isalpha() for point in range(0x110000)])


def _grams(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list, np.ndarray]]:
    """Slices of rows with, for each order, the buckets of all n-grams and the row of each.

    An n-gram is a run of lower-case letters within a word. The last item
    tells which rows have a letter.
    """
    letters = _letters()
    for batch in batches:
        at = batch.schema.get_field_index("text")
        lower = pc.utf8_lower(pc.fill_null(batch.column(at), ""))
        # A line end keeps the n-grams of neighbouring texts apart.
        closed = pc.binary_join_element_wise(lower, "", "\n")
        for rows, data, offsets in text_chunks([batch.set_column(at, "text", closed)]):
            points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
            inside = letters[points]
            first = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
            found, code, run = [], points.astype(np.uint32), inside
            for order in ORDERS:
                if order > 1:
                    code = code[:-1] * np.uint32(0x01000193) ^ points[order - 1:]
                    run = run[:-1] & inside[order - 1:]
                places = np.flatnonzero(run)
                bucket = (code[places] * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.intp)
                found.append((bucket, np.searchsorted(places, first)))
            yield rows, found, np.diff(found[0][1]) > 0


def train(labelled: DataFrame) -> LanguageModel | None:
    """Learns from ``text`` and ``lang`` of every document that has a language.

    Without any such document there is no model. What reaches the driver is
    one count per language and bucket, however many documents there are.
    """
    labelled = labelled.where(F.col("lang").isNotNull()).select("text", "lang")
    totals = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not totals:
        return None
    languages = sorted(totals)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), BUCKETS), np.int64)
        for rows, found, _ in _grams(batches):
            own = np.array([languages.index(language) for language in rows.column("lang").to_pylist()])
            for buckets, first in found:
                language = np.repeat(own, np.diff(first))
                counts += np.bincount(language * BUCKETS + buckets, minlength=counts.size).reshape(counts.shape)
        language, bucket = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(language, pa.int32()), pa.array(bucket, pa.int32()),
                                          pa.array(counts[language, bucket])], ["language", "bucket", "n"])

    counts = np.full((len(languages), BUCKETS), SMOOTHING)
    summed = (labelled.mapInArrow(count, "language int, bucket int, n long")
              .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas())
    counts[summed["language"], summed["bucket"]] += summed["n"]
    seen = np.array([totals[language] for language in languages], float)
    return LanguageModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32),
                         np.log(seen / seen.sum()))


class Judgement(NamedTuple):
    """For every row whether it has a letter, the number of its best language, that one's
    probability, the power of two of its n-grams, and their mean log probability there."""

    lettered: np.ndarray
    best: np.ndarray
    scores: np.ndarray
    lengths: np.ndarray
    fits: np.ndarray


def _judge(batch: pa.RecordBatch, model: LanguageModel | None) -> Judgement:
    parts = [Judgement(np.empty(0, bool), np.empty(0, int), np.empty(0), np.empty(0, int), np.empty(0))]
    for rows, found, some in _grams([batch.select(["text"])]):
        priors = np.zeros(1) if model is None else model.log_priors
        totals = np.repeat(priors[:, None], len(rows), axis=1)
        for buckets, first in found if model else ():
            filled = np.flatnonzero(np.diff(first))
            if len(filled):
                for total, weights in zip(totals, model.log_probabilities, strict=True):
                    total[filled] += np.add.reduceat(weights[buckets], first[filled], dtype=np.float64)
        best = totals.argmax(axis=0)
        sizes = np.maximum(1, sum(np.diff(first) for _, first in found))
        parts.append(Judgement(some, best, 1 / np.exp(totals - totals.max(axis=0)).sum(axis=0),
                               np.log2(sizes).astype(int), (totals.max(axis=0) - priors[best]) / sizes))
    return Judgement(*map(np.concatenate, zip(*parts, strict=True)))


def least_fits(labelled: DataFrame, model: LanguageModel | None) -> np.ndarray | None:
    """How well a text must fit its language: a row per language, a column per length.

    Measured on every labelled document whose language the model knows.

    The probabilities of languages only compare them with each other, so one
    of them is likely for any text. What tells a text in another language is
    that its n-grams are rare in all of them. Short texts scatter more and
    are given more room. A length with few labelled texts goes by the nearest
    one with enough; a language without any such length takes every text.
    """
    if model is None:
        return None
    known = labelled.where(F.col("lang").isin(model.languages)).select("text", "lang")
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            judged = _judge(batch, shared.value)
            own = np.array([shared.value.languages.index(name) for name in batch.column("lang").to_pylist()], int)
            right = judged.lettered & (judged.best == own)
            yield pa.RecordBatch.from_arrays(
                [pa.array(own[right], pa.int32()), pa.array(judged.lengths[right], pa.int32()),
                 pa.array(judged.fits[right])], ["language", "length", "fit"])

    spread = (known.mapInArrow(measure, "language int, length int, fit double").groupBy("language", "length")
              .agg(F.count("*").alias("n"), F.percentile_approx("fit", [TAIL, 0.5]).alias("fits"))
              .where(F.col("n") >= LEAST_TEXTS).collect())
    least = np.full((len(model.languages), LENGTHS), -np.inf)
    for language in range(len(model.languages)):
        measured = {row["length"]: row["fits"] for row in spread if row["language"] == language}
        for length in range(LENGTHS if measured else 0):
            nearest = min(measured, key=lambda other: abs(other - length))
            low, middle = measured[nearest]
            wider = 2 ** (max(0, nearest - length) / 2)
            least[language, length] = middle - MARGIN * wider * (middle - low)
    return least


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Adds ``lang_pred`` and ``score``, the probability of that language, to every row.

    Reads nothing but ``text``. A text that is null or has no letter, or any
    text without a model, is ``und`` with score 0. Ties go to the language
    that comes first in the alphabet. Columns of these two names are replaced.
    """
    kept = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            lettered, best, scores, _, _ = _judge(batch, model)
            if model is None:
                lettered[:] = False
            names = [model.languages[at] if known else UNKNOWN
                     for at, known in zip(best.tolist(), lettered.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(np.where(lettered, scores, 0.0))],
                [*batch.schema.names, "lang_pred", "score"])

    schema = StructType([*kept.schema, StructField("lang_pred", StringType()),
                         StructField("score", DoubleType())])
    return kept.mapInArrow(predict, schema)


def keep_identified(docs: DataFrame, model: LanguageModel | None, least: np.ndarray | None,
                    least_score: float) -> DataFrame:
    """The rows whose text has a letter, a language at least as likely as ``least_score``, and fits it.

    ``least`` is what ``least_fits`` learned. Without a model only texts
    without letters go. All columns stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model, least))

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, least = shared.value
        for batch in batches:
            judged = _judge(batch, model)
            kept = judged.lettered & (judged.scores >= least_score)
            if least is not None:
                kept &= judged.fits >= least[judged.best, judged.lengths]
            yield batch.filter(pa.array(kept))

    return docs.mapInArrow(choose, docs.schema)


def held_out(doc_id: Column) -> Column:
    """The third of all documents that no model learns from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, by a model that learned from the other two thirds."""
    docs = (spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
            .select("doc_id", "text", "lang").withColumn("held_out", held_out(F.col("doc_id"))))
    model = train(docs.where(~F.col("held_out")))
    return identify(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")
