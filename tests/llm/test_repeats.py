import random
import re

from tests.llm.samples import documents, odd_documents, with_clashing_columns
from tradelens.llm.repeats import drop_repeats

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain_kept(rows, window: int) -> list[tuple]:
    """Goes through all documents in order and remembers every window's first place."""
    order = sorted(rows, key=lambda row: (row["doc_id"] is None, row["doc_id"] or 0))
    first: dict[tuple, tuple] = {}
    out = []
    for row in order:
        words = WORD.findall(row["text"] or "")
        for start in range(len(words) - window + 1):
            first.setdefault(tuple(words[start:start + window]), (row["doc_id"], start))
    for row in order:
        words = WORD.findall(row["text"] or "")
        dropped: set[int] = set()
        for start in range(len(words) - window + 1):
            if first[tuple(words[start:start + window])] != (row["doc_id"], start):
                dropped |= set(range(start, start + window))
        kept = " ".join(word for at, word in enumerate(words) if at not in dropped)
        out.append((row["doc_id"] if row["doc_id"] is not None else -1, len(words), len(dropped), kept))
    return sorted(out)


def passages(seed: int = 11) -> list[str]:
    """Texts of made-up words that share passages, whole copies and loops."""
    draw = random.Random(seed)
    def fresh(n):
        return [f"w{draw.randrange(10 ** 6)}" for _ in range(n)]
    shared = [fresh(n) for n in (19, 20, 21, 45, 60)]
    texts = []
    for _ in range(40):
        words = fresh(draw.randint(0, 60))
        for passage in draw.sample(shared, draw.randint(0, 3)):
            low = draw.randint(0, 5)
            words += passage[low:] + fresh(draw.randint(0, 3))
        texts.append(" ".join(words))
    return [*texts, texts[3], texts[3], "a " * 70, "a b " * 30, " ".join(shared[1]), " \n".join(shared[1])]


def test_kept_words_match_a_plain_pass(spark):
    docs = with_clashing_columns(odd_documents(spark).union(documents(spark, passages(), 100)))
    got = sorted((row["doc_id"] if row["doc_id"] is not None else -1, row["n_words"], row["n_removed"], row["kept"])
                 for row in drop_repeats(docs).collect())
    assert got == plain_kept(docs.collect(), 20)


def test_whole_table_matches_a_plain_pass(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert sorted(map(tuple, drop_repeats(docs).collect())) == plain_kept(docs.collect(), 20)


def test_empty_table(spark):
    assert drop_repeats(documents(spark, ["x"]).limit(0)).count() == 0
