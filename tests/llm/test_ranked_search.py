import math
import random
import re
from collections import Counter

import numpy as np

from tests.llm.samples import documents, odd_documents, with_clashing_columns
from tradelens.llm import ranked_search
from tradelens.llm.ranked_search import rank_documents


def words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda found: found[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_ranking(docs, items, k: int) -> list[tuple]:
    """Scores every document for every item."""
    counted = [(doc_id, Counter(words(text))) for doc_id, text in docs]
    total = sum(1 for _, own in counted if own)
    length = sum(own.total() for _, own in counted)
    frequency = Counter(word for _, own in counted for word in own)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, own in counted:
            m = 100 - 50 + 50 * own.total() * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * frequency[word] + 1)))
                        * (1_000_000_000 * own[word] // (1000 * own[word] + 20 * m)) for word in set(words(text)) if word in own)
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0))
        out += [(item_id, rank, None if unnamed else doc_id, -score)
                for rank, (score, unnamed, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return out


def made_up_texts(count: int, seed: int = 3) -> list[str]:
    draw = random.Random(seed)
    common = ["the", "Of", "port", "and", "è"]
    texts = [" ".join(draw.choice(common) if draw.random() < 0.6 else f"W{int(draw.paretovariate(0.6)) % 900}"
                      for _ in range(draw.randint(1, 120))) for _ in range(count)]
    return texts + texts[:count // 10] + ["the same, many times"] * 300


def test_ranking_matches_plain_scores(spark):
    docs = with_clashing_columns(odd_documents(spark).union(documents(spark, made_up_texts(2500), 100)))
    items = [(n, text) for n, text in enumerate(made_up_texts(25, 9)[:25])] + [(90, None), (91, ""), (92, "nowhere"), (93, "THE the")]
    table = spark.createDataFrame([(str(n), n, text) for n, text in items], "doc_id string, item_id long, text string")
    got = [tuple(row) for row in rank_documents(docs, table, 20).collect()]
    want = plain_ranking([(row["doc_id"], row["text"]) for row in docs.collect()], items, 20)
    assert sorted(got, key=lambda row: row[:2]) == sorted(want, key=lambda row: row[:2])


def test_branches_hold_what_lies_below_them():
    draw = np.random.default_rng(6)
    sizes = draw.integers(0, 12, 3000)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    own = np.concatenate([np.sort(draw.choice(40, size, replace=False)) for size in sizes])
    vectors, root = ranked_search.word_tree(ranked_search.Vectors(
        np.arange(3000), draw.integers(50, 900, 3000), starts, own, draw.integers(1, 9, len(own))))
    assert sorted(vectors.ids) == list(range(3000))
    todo, leaves = [root], []
    while todo:
        node = todo.pop()
        part = slice(vectors.starts[node.low], vectors.starts[node.high])
        greatest = {word: vectors.counts[part][vectors.words[part] == word].max() for word in set(vectors.words[part].tolist())}
        assert dict(zip(node.words.tolist(), node.counts.tolist(), strict=True)) == greatest
        assert node.factor == vectors.factors[node.low:node.high].min()
        todo += node.below
        if not node.below:
            leaves.append((node.low, node.high))
    leaves.sort()
    assert [low for low, _ in leaves] == [0, *(high for _, high in leaves[:-1])] and leaves[-1][1] == 3000


def test_search_skips_branches_that_cannot_enter(monkeypatch):
    """A rare word leads to its few documents without scoring the others."""
    seen = []
    score = ranked_search.BestDocuments._score
    monkeypatch.setattr(ranked_search.BestDocuments, "_score",
                        lambda self, vectors, low, high, alive: seen.append(high - low) or score(self, vectors, low, high, alive))
    count = 20_000
    own = np.where(np.arange(count) % 4000 == 7, 99, np.arange(count) % 50)
    vectors, root = ranked_search.word_tree(ranked_search.Vectors(
        np.arange(count), np.full(count, 100), np.arange(count + 1), own, np.ones(count, np.int64)))
    best = ranked_search.BestDocuments([np.array([99])], np.arange(100), 10)
    best.search(vectors, root)
    assert best.ids[0, :5].tolist() == [7, 4007, 8007, 12007, 16007] and sum(seen) < 500


def test_empty_tables(spark):
    docs, items = documents(spark, ["a b"]), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items, 5).count() == 0
    assert rank_documents(docs, items.limit(0), 5).count() == 0
    assert rank_documents(docs, items, 5).count() == 1
