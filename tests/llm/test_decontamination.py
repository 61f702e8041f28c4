import random
import re
from collections import Counter

from tests.llm.samples import documents, odd_documents, with_clashing_columns
from tradelens.llm.decontamination import contaminated, drop_contaminated


def listed(text: str | None) -> list[str]:
    return [word for word in re.split(r"[\s!-/:-@\[-`{-~]+", (text or "").lower()) if word]


def runs(words: list[str]) -> Counter:
    return Counter(tuple(words[at:at + 5]) for at in range(max(min(len(words), 1), len(words) - 4)))


def plain_leaks(docs, items) -> dict[tuple, float]:
    """The best similarity of any item-sized window, for every document and item."""
    out: dict[tuple, float] = {}
    for item_id, text in items:
        item = listed(text)
        own = runs(item)
        for doc_id, words in docs:
            for start in range(max(1, len(words) - len(item) + 1)) if item else ():
                other = runs(words[start:start + len(item)])
                score = (own & other).total() / (own | other).total()
                if score >= 0.8:
                    out[doc_id, item_id] = max(score, out.get((doc_id, item_id), 0))
    return out


def test_leaks_match_all_windows(spark):
    draw = random.Random(2)
    items = [[f"q{draw.randrange(500)}" for _ in range(n)] for n in (2, 4, 5, 15, 30, 30, 45, 59)]
    items.append(["so", "it", "goes"] * 8)
    texts = []
    for item in items:
        for edits in (0, 0, 1, 1, 2, 4):
            words = item.copy()
            for _ in range(edits):
                words[draw.choice([0, -1, draw.randrange(len(words))])] = "changed"
            around = [f"f{draw.randrange(500)}" for _ in range(40)]
            at = draw.choice([0, 20, 40])
            texts.append(" ".join(around[:at] + words + around[at:]))
    texts.append("(" + ", ".join(items[4]).upper() + ")!")
    benchmark = [(number, " ".join(item) + ".") for number, item in enumerate(items)] + [(90, None), (91, "")]
    docs = with_clashing_columns(odd_documents(spark).union(documents(spark, texts, 100)))
    table = spark.createDataFrame(benchmark, "item_id long, text string")
    got = {(row["doc_id"], row["item_id"]): row["similarity"] for row in contaminated(docs, table).collect()}
    want = plain_leaks([(row["doc_id"], listed(row["text"])) for row in docs.collect()], benchmark)
    assert got.keys() == want.keys() and len(want) > 20
    assert all(abs(got[key] - want[key]) < 1e-9 for key in want)


def test_clean_rows_stay_beside_a_leak_of_the_same_id(spark):
    item = "seven grey gulls watch the slow ferry leave the quay"
    rows = [(None, f"so {item} again"), (None, "a clean text"), (None, None), (7, item), (7, "another clean text"), (8, "")]
    docs = with_clashing_columns(spark.createDataFrame(rows, "doc_id long, text string"))
    kept = drop_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert kept.columns == docs.columns
    assert {(row["doc_id"], row["text"]) for row in kept.collect()} == {rows[1], rows[2], rows[4], rows[5]}


def test_empty_tables(spark):
    docs, table = documents(spark, ["a b c d e f"]), spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert contaminated(docs.limit(0), table).count() == 0
    assert contaminated(docs, table.limit(0)).count() == 0
    assert contaminated(docs, table).count() == 1


def test_long_texts_are_searched_in_overlapping_chunks(spark):
    """An item at every place around the borders of chunks, once with its end cut off by the text's."""
    item = [f"k{n}" for n in range(40)]
    texts = [" ".join([*(f"w{n % 97}" for n in range(at)), *item, *(f"v{n}" for n in range(600))])
             for at in (0, 1, 471, 472, 500, 511, 512, 513, 1023, 1024, 1500)]
    texts.append(" ".join([*(f"w{n}" for n in range(512)), *item[:37]]))
    table = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {row["doc_id"]: (row["first_word"], row["similarity"]) for row in contaminated(documents(spark, texts), table).collect()}
    assert [found[n][0] for n in range(11)] == [0, 1, 471, 472, 500, 511, 512, 513, 1023, 1024, 1500]
    assert len(found) == 12 and all(found[n][1] == 1 for n in range(11))
