import random

import numpy as np

from tests.llm.samples import documents, odd_documents, with_clashing_columns
from tradelens.llm import near_duplicates


def shingle_set(text: str | None) -> set:
    words = (text or "").replace("\x1c", "_").split()
    return {tuple(words[at:at + 5]) for at in range(max(1, len(words) - 4))} if words else set()


def plain_classes(rows) -> tuple[dict, dict]:
    """Class and number of links of every row, by comparing all pairs."""
    sets = [shingle_set(row["text"]) for row in rows]
    near: dict[int, set[int]] = {at: set() for at in range(len(rows))}
    for a in range(len(rows)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if (rows[a]["text"] or "") == (rows[b]["text"] or "") or \
                    common and 5 * common >= 4 * len(sets[a] | sets[b]):
                near[a].add(b)
                near[b].add(a)
    classes: dict[int, int | None] = {}
    for at in near:
        if at not in classes:
            group, todo = {at}, [at]
            while todo:
                new = near[todo.pop()] - group
                group |= new
                todo += new
            ids = [rows[one]["doc_id"] for one in group if rows[one]["doc_id"] is not None]
            classes |= dict.fromkeys(group, min(ids, default=None))
    return classes, {at: len(links) for at, links in near.items()}


def edited_texts(seed: int = 5) -> list[str]:
    """Groups of texts with a few words changed, some in long chains of small edits."""
    draw = random.Random(seed)
    texts = []
    for size in (1, 1, 2, 3, 40):
        words = [f"w{draw.randrange(3000)}" for _ in range(draw.randint(60, 200))]
        for _ in range(size):
            texts.append(" ".join(words))
            if draw.random() < 0.8:
                words[draw.randrange(len(words))] = f"e{draw.randrange(3000)}"
    return texts


def test_prefixes_shorten_until_the_recall_is_met():
    def links(at: int, number: int) -> np.ndarray:
        return np.bincount([at], [number], near_duplicates.STEPS)

    few = near_duplicates.shortened(links(0, 0), near_duplicates.DEPTH)
    assert near_duplicates.chance(np.array(0.8), few) >= near_duplicates.RECALL > near_duplicates.chance(np.array(0.8), few + 1)
    assert near_duplicates.shortened(links(0, 10 ** 6), near_duplicates.DEPTH) == few
    assert near_duplicates.shortened(links(19, 10 ** 6), near_duplicates.DEPTH) == near_duplicates.DEPTH
    assert near_duplicates.shortened(links(10, 10 ** 6), near_duplicates.DEPTH) > few


def test_classes_match_all_pairs(spark, monkeypatch):
    docs = with_clashing_columns(odd_documents(spark).union(documents(spark, edited_texts(), 100)))
    rows = docs.collect()
    classes, links = plain_classes(rows)
    want = sorted(((row["doc_id"] or -1, classes[at] or -1, links[at]) for at, row in enumerate(rows)))
    for tile in (1024, 7):
        monkeypatch.setattr(near_duplicates, "TILE_TEXTS", tile)
        got = near_duplicates.near_duplicates(docs).collect()
        assert sorted((row["doc_id"] or -1, row["class_id"] or -1, row["n_links"]) for row in got) == want


def test_whole_table_matches_all_pairs(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = docs.collect()
    classes, links = plain_classes(rows)
    got = near_duplicates.near_duplicates(docs).collect()
    assert sorted((row["doc_id"], row["class_id"], row["n_links"]) for row in got) == \
        sorted((row["doc_id"], classes[at], links[at]) for at, row in enumerate(rows))


def test_a_shared_passage_links_nothing(spark):
    draw = random.Random(3)
    passage = " ".join(f"s{at}" for at in range(60))
    texts = [f"{passage} " + " ".join(f"w{draw.randrange(10 ** 6)}" for _ in range(40)) for _ in range(60)]
    assert all(row["n_links"] == 0 and row["class_id"] == row["doc_id"]
               for row in near_duplicates.near_duplicates(documents(spark, texts)).collect())


def test_empty_table(spark):
    assert near_duplicates.near_duplicates(documents(spark, ["x"]).limit(0)).count() == 0
