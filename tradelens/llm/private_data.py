"""Personal data: exact patterns, joined by a skip-chain conditional random field.

The patterns find addresses and numbers in their usual spelling. The field
then labels every number of a document at once: neighbours influence each
other, and so do distant numbers with the same closing digits. A telephone
number that is spelled in full once is so found again where its country code
or plus sign is missing.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.numbering import read_documents

KINDS = ("email", "ip", "card", "phone")
OTHER = "other"
LABELS = (OTHER, *KINDS)

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The second branch steps over a digit run that starts no address.
ADDRESS = re.compile(r"[0-9]++(?:\.[0-9]++){3}|[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Numbers that the field labels: at least seven digits with marks between them.
NUMBER = re.compile(r"[+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,}+")
DIGIT = re.compile("[0-9]")
NOT_DIGITS = re.compile("[^0-9]+")

# Closing digits that two spellings of one number share.
SHARED_DIGITS = 7
SMOOTHING = 1.0
# How a number of a shape never seen is labelled; it also counts as five numbers of every shape.
UNSEEN = np.array([0.9] + [0.1 / len(KINDS)] * len(KINDS))
# Limits to what the texts can teach, so that a link outweighs shape and neighbours
# in a corpus of any size: the least probability of a label for a shape, and the
# factor by which neighbouring labels are more or less likely than by chance.
LEAST_SHARE = 0.1 / len(KINDS)
NEIGHBOURS = 2.0
# How much less likely linked numbers are to differ than to agree. Seven closing
# digits are equal by accident once in ten million pairs.
DIFFERING = 1e-5
# Messages are passed until none changes by more than this. The number of rounds is
# bounded only in case they swing for ever.
SETTLED = 1e-3
MOST_ROUNDS = 1000
# A span is added where a number is at least this likely to be of some kind.
CERTAIN = 0.9


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class Node(NamedTuple):
    start: int
    end: int
    shape: str
    digits: str
    kind: str | None  # by a pattern


class Field(NamedTuple):
    """Log potentials: of a shape with a label, of neighbours, and of linked numbers."""

    shapes: dict[str, np.ndarray]
    unseen: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Every @ with a local part before it and a dotted domain after it.

    Looks back from each @ no further than the last one or the last address,
    so long runs of letters cost no more than others.
    """
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield Span("email", start, domain.end())
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """Spans of the exact patterns: by kind, each kind leftmost and without overlap."""
    spans = list(_emails(text))
    if not DIGIT.search(text):
        return spans
    for match in ADDRESS.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if len(parts) == 4 and all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            spans.append(Span("ip", match.start(), match.end()))
    for match in CARD.finditer(text):
        digits = NOT_DIGITS.sub("", match[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            spans.append(Span("card", match.start(), match.end()))
    for match in PHONE.finditer(text):
        if 9 <= len(NOT_DIGITS.sub("", match[0])) <= 15:
            spans.append(Span("phone", match.start(), match.end()))
    return spans


def numbers(text: str, spans: list[Span]) -> list[Node]:
    """The numbers of a text in order, each with the kind of the pattern span it overlaps.

    The shape tells how many digits a number has and which marks part them,
    but not the plus sign or check digit that decide the patterns.
    """
    known = sorted((span for span in spans if span.kind != "email"), key=lambda span: span.start)
    nodes, at = [], 0
    for match in NUMBER.finditer(text):
        while at < len(known) and known[at].end <= match.start():
            at += 1
        kind = known[at].kind if at < len(known) and known[at].start < match.end() else None
        digits = NOT_DIGITS.sub("", match[0])
        marks = "".join(sorted(set(match[0]) - set("+0123456789")))
        nodes.append(Node(match.start(), match.end(), f"{min(len(digits), 20)}{marks}", digits, kind))
    return nodes


def alike(nodes: list[Node]) -> list[list[int]]:
    """Groups of two or more numbers that close with the same digits."""
    groups: dict[str, list[int]] = {}
    for number, node in enumerate(nodes):
        groups.setdefault(node.digits[-SHARED_DIGITS:], []).append(number)
    return [group for group in groups.values() if len(group) > 1]


def _taught(nodes: list[Node]) -> list[str | None]:
    """The label that each number teaches the field.

    A number without a pattern counts as other, but teaches nothing if it
    closes with the digits of one that a pattern labels: it is likely the same.
    """
    labelled = {node.digits[-SHARED_DIGITS:] for node in nodes if node.kind}
    return [node.kind or (None if node.digits[-SHARED_DIGITS:] in labelled else OTHER) for node in nodes]


def train(docs: DataFrame) -> Field:
    """Fits the field piece by piece from what the patterns label in all texts.

    A shape has the smoothed share of each label, and neighbouring labels the
    smoothed ratio of how often they occur together and how often they would
    by chance, both within limits. What reaches the driver is one count per
    label pair and shape (at most 14 lengths with the subsets of five marks).
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[str, str, str]] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if not text or not DIGIT.search(text):
                    continue
                nodes = numbers(text, pattern_spans(text))
                labels = _taught(nodes)
                counts.update(("shape", node.shape, label) for node, label in zip(nodes, labels, strict=True) if label)
                counts.update(("chain", *pair) for pair in zip(labels, labels[1:], strict=False) if all(pair))
        rows = [(*key, n) for key, n in counts.items()]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("piece", "left", "right", "n"), row, strict=True)) for row in rows],
            pa.schema([("piece", pa.string()), ("left", pa.string()), ("right", pa.string()), ("n", pa.int64())]))

    counted = (docs.select("text").mapInArrow(count, "piece string, left string, right string, n long")
               .groupBy("piece", "left", "right").agg(F.sum("n").alias("n")).collect())
    shapes: dict[str, np.ndarray] = {}
    pairs = np.zeros((len(LABELS), len(LABELS)))
    for row in counted:
        right = LABELS.index(row["right"])
        if row["piece"] == "shape":
            shapes.setdefault(row["left"], 5 * UNSEEN)[right] += row["n"]
        else:
            pairs[LABELS.index(row["left"]), right] += row["n"]
    pairs += pairs.T
    by_chance = np.outer(pairs.sum(axis=1), pairs.sum(axis=0)) / max(1.0, pairs.sum())
    ratio = (pairs + SMOOTHING) / (by_chance + SMOOTHING)
    return Field({shape: np.log(np.maximum(row / row.sum(), LEAST_SHARE)) for shape, row in shapes.items()},
                 np.log(UNSEEN), np.log(np.clip(ratio, 1 / NEIGHBOURS, NEIGHBOURS)),
                 np.log(np.where(np.eye(len(LABELS)), 1.0, DIFFERING)))


def marginals(nodes: list[Node], field: Field) -> np.ndarray:
    """The probability of every label for every number, by loopy message passing.

    Numbers that a pattern labels keep that label. Numbers with the same
    closing digits are all linked to one further node for these digits, so a
    label reaches the last repeat as well as the first. Repeats share the
    weight of their shapes and neighbours: a number written often is no more
    evidence than one written once. Messages run both ways along the chain and
    the links, all at once, until they settle.
    """
    groups = alike(nodes)
    own = np.array([field.shapes.get(node.shape, field.unseen) for node in nodes])
    weight = np.ones(len(nodes))
    for group in groups:
        bare = [number for number in group if not nodes[number].kind]
        weight[bare] = 1 / max(1, len(bare))
    own *= weight[:, None]
    for number, node in enumerate(nodes):
        if node.kind:
            own[number] = -50.0
            own[number, LABELS.index(node.kind)] = 0.0
    own = np.concatenate((own, np.zeros((len(groups), len(LABELS)))))
    skips = [(number, len(nodes) + at) for at, group in enumerate(groups) for number in group]
    chain = [(number, number + 1) for number in range(len(nodes) - 1)]
    edges = np.array(chain + skips, int).reshape(-1, 2)
    source, target = np.concatenate((edges, edges[:, ::-1])).T
    shared = np.minimum(weight[:-1], weight[1:])
    potential = np.concatenate([shared[:, None, None] * field.chain, np.repeat(field.skip[None], len(skips), axis=0)] * 2)
    back = (np.arange(len(source)) + len(edges)) % max(1, len(source))
    messages = np.zeros((len(source), len(LABELS)))
    belief = own
    for _ in range(MOST_ROUNDS if len(source) else 0):
        sent = np.logaddexp.reduce((belief[source] - messages[back])[:, :, None] + potential, axis=1)
        sent -= sent.max(axis=1, keepdims=True)
        change = np.abs(sent - messages).max()
        # Halfway to the new message, so that circles of links do not swing.
        messages = (messages + sent) / 2
        belief = own.copy()
        np.add.at(belief, target, messages)
        if change < SETTLED:
            break
    belief = belief[:len(nodes)]
    belief = np.exp(belief - belief.max(axis=1, keepdims=True))
    return belief / belief.sum(axis=1, keepdims=True)


def added_spans(text: str, spans: list[Span], field: Field) -> list[Span]:
    """Numbers without a pattern that the field is certain about."""
    if not DIGIT.search(text):
        return []
    nodes = numbers(text, spans)
    if all(node.kind for node in nodes):
        return []
    likely = marginals(nodes, field)[:, 1:]
    best = likely.argmax(axis=1)
    return [Span(KINDS[kind], node.start, node.end) for node, kind, row in
            zip(nodes, best.tolist(), likely, strict=True)
            if not node.kind and row.sum() >= CERTAIN]


def find_spans(text: str | None, field: Field) -> tuple[list[Span], list[Span]]:
    """Pattern spans and all spans of a text, each by kind and then start."""
    if not text:
        return [], []
    base = pattern_spans(text)
    every = sorted(base + added_spans(text, base, field), key=lambda span: (KINDS.index(span.kind), span.start))
    return base, every


def mask(text: str | None, spans: list[Span]) -> str | None:
    """The text with every span replaced by its kind in angle brackets."""
    if not spans:
        return text
    out, at = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= at:
            out += [text[at:span.start], f"<{span.kind}>"]
        at = max(at, span.end)
    return "".join([*out, text[at:]])


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{span.kind}:{span.start}:{span.end}" for span in spans)


def locate(docs: DataFrame, field: Field) -> DataFrame:
    """Personal data in every text: doc_id, the pattern spans and all spans as kind:start:end.

    Places count code points; the end is exclusive. A null text has no spans.
    """
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_spans(text, field) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([_listed(base) for base, _ in found], pa.string()),
                 pa.array([_listed(every) for _, every in found], pa.string())],
                ["doc_id", "base_spans", "spans"])

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id long, base_spans string, spans string")


def redact(docs: DataFrame, field: Field) -> DataFrame:
    """All rows and columns of ``docs`` with personal data masked in ``text``."""
    def masked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [mask(text, find_spans(text, field)[1]) for text in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(masked, docs.schema)


def document_private_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in all documents, with counts of what the patterns alone find."""
    docs = read_documents(spark, sf_dir)
    found = locate(docs, train(docs))
    counts = [F.regexp_count("base_spans", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"),
                        "spans")
