"""Re-Pair grammar compression of token ids.

A block of ids becomes a sequence of symbols and a list of rules. A symbol is
a token id of the block or a rule, and a rule stands for two earlier symbols.
The number of ids behind every symbol is kept, so a reader finds and expands
the symbols of one document without expanding those before it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Rules added in one pass over a block, and the least count that earns a rule.
RULES_PER_PASS = 4096
LEAST_COUNT = 8
BUCKET_BITS = 18


class Grammar(NamedTuple):
    """Symbols below ``len(terminals)`` are token ids; the others are rules in order."""

    terminals: np.ndarray
    rules: np.ndarray  # two symbols each
    lengths: np.ndarray  # ids behind each symbol
    symbols: np.ndarray


def _bucketed(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All neighbours, the hash bucket of each, and the number in every bucket."""
    pairs = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
    bucket = (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BUCKET_BITS)).astype(np.intp)
    return pairs, bucket, np.bincount(bucket, minlength=1 << BUCKET_BITS)


def _frequent_pairs(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Frequent neighbours as (left << 32 | right), the places where they stand, and which one does.

    Pairs are counted in hash buckets, and each frequent bucket nominates the
    pair at its last place. Other pairs of that bucket wait for a later pass.
    """
    pairs, bucket, counts = _bucketed(symbols)
    top = np.flatnonzero(counts >= LEAST_COUNT)
    if len(top) > RULES_PER_PASS:
        top = top[np.argpartition(-counts[top], RULES_PER_PASS)[:RULES_PER_PASS]]
    number = np.full(1 << BUCKET_BITS, -1, np.int16)
    number[top] = np.arange(len(top))
    which = number[bucket]
    places = np.flatnonzero(which >= 0)
    which, own = which[places], pairs[places]
    nominee = np.zeros(len(top), np.uint64)
    nominee[which] = own
    same = nominee[which] == own
    return nominee, places[same], which[same]


def _all_frequent_pairs(symbols: np.ndarray, inner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same for every frequent pair, counted one by one; ``inner`` tells which neighbours share a document."""
    every, bucket, held = _bucketed(symbols)
    places = np.flatnonzero(inner & (held >= LEAST_COUNT)[bucket])  # no pair of another bucket is frequent
    pairs, which, counts = np.unique(every[places], return_inverse=True, return_counts=True)
    number = np.cumsum(counts >= LEAST_COUNT) - 1
    frequent = (counts >= LEAST_COUNT)[which]
    return pairs[counts >= LEAST_COUNT], places[frequent], number[which[frequent]]


def compress(ids: np.ndarray, starts: np.ndarray) -> tuple[Grammar, np.ndarray]:
    """The grammar of ``ids`` and the first symbol of every document.

    ``starts`` holds the first id of every document. No rule spans two
    documents. All frequent pairs of a pass are replaced at once, from left
    to right where they overlap, until none is left.
    """
    terminals = np.flatnonzero(np.bincount(ids)).astype(np.uint32)
    local = np.zeros(int(terminals[-1]) + 1 if len(terminals) else 0, np.uint32)
    local[terminals] = np.arange(len(terminals))
    symbols = local[ids]
    opens = np.zeros(len(symbols) + 1, bool)
    opens[starts] = True
    opens = opens[:-1]
    rules, known = [np.empty((0, 2), np.uint32)], len(terminals)
    bucketed = True
    while len(symbols) > 1:
        pairs, places, which = _frequent_pairs(symbols) if bucketed else _all_frequent_pairs(symbols, ~opens[1:])
        inner = ~opens[places + 1]
        places, which = places[inner], which[inner]
        order = np.arange(len(places))
        fresh = np.diff(places, prepend=-2) > 1  # not right after another match
        leftmost = (order - np.maximum.accumulate(np.where(fresh, order, 0))) % 2 == 0
        places, which = places[leftmost], which[leftmost]
        worth = np.bincount(which, minlength=len(pairs)) >= LEAST_COUNT // 2
        places, which = places[worth[which]], which[worth[which]]
        if not len(places) and not bucketed:
            break
        bucketed = bucketed and 100 * len(places) > len(symbols)  # few are left: no longer by bucket
        symbols[places] = (known + np.cumsum(worth) - 1)[which]
        kept = np.ones(len(symbols), bool)
        kept[places + 1] = False
        symbols, opens = symbols[kept], opens[kept]
        pairs = pairs[worth]
        rules.append(np.stack([pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32))
        known += len(pairs)
    rule = np.concatenate(rules)
    lengths = np.ones(known, np.uint32)
    done = len(terminals)
    for added in rules:
        lengths[done:done + len(added)] = lengths[added].sum(axis=1)
        done += len(added)
    return Grammar(terminals, rule, lengths, symbols), np.flatnonzero(opens)


def expand(grammar: Grammar, start: int = 0, end: int | None = None) -> np.ndarray:
    """The ids behind symbols ``start`` to ``end``."""
    symbols, base = grammar.symbols[start:end].astype(np.int64), len(grammar.terminals)
    while len(rules := np.flatnonzero(symbols >= base)):
        sizes = np.ones(len(symbols), np.int64)
        sizes[rules] = 2
        places = (np.cumsum(sizes) - sizes)[rules]
        pairs = grammar.rules[symbols[rules] - base]
        symbols = np.repeat(symbols, sizes)
        symbols[places], symbols[places + 1] = pairs[:, 0], pairs[:, 1]
    return grammar.terminals[symbols]


def expand_range(grammar: Grammar, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` of the block; the lengths of its symbols tell where they lie."""
    ends = np.cumsum(grammar.lengths[grammar.symbols], dtype=np.int64)
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, end) + 1
    before = ends[first - 1] if first else 0
    return expand(grammar, first, last)[start - before:end - before]
