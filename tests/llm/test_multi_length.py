import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.samples import ODD_TEXTS, documents, odd_documents, with_clashing_columns
from tradelens.llm.multi_length import TIERS, deal_steps, fill_windows, pack_documents
from tradelens.llm.tokens import BYTE_VOCABULARY, byte_encoder, vocabulary_path


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary_path(None, BYTE_VOCABULARY))


def random_texts(count: int) -> list[str]:
    """Texts of letters, marks and every kind of white space, in any order."""
    draw = random.Random(4)
    parts = [" ", "  ", "\n", "\t", "\r\n", "\x0b", "\x1c", "\x7f", "\x85", "\xa0", " ", "　", " ", " ",
             "the", "Été", "don't", "it's", "'ll", "42", "«", "”", "…", "日本", "😀", "<|", "|>", "<|endoftext|>", "."]
    return ["".join(draw.choices(parts, k=draw.randint(1, 30))) for _ in range(count)]


def test_cut_texts_have_the_ids_of_whole_ones(tokenizer):
    texts = [text or "" for text in ODD_TEXTS] + random_texts(4000)
    raw = [text.encode() for text in texts]
    offsets = np.cumsum([0, *map(len, raw)])
    ids, marks = byte_encoder(vocabulary_path(None, BYTE_VOCABULARY)).encode(
        np.frombuffer(b"".join(raw), np.uint8), offsets)
    for row, text in enumerate(texts):
        assert ids[marks[row]:marks[row + 1]].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_windows_are_full():
    draw = random.Random(8)
    for sizes in ([1], [256], [300], [2048, 5000], [2100], [9] * 5000, [draw.randint(1, 3000) for _ in range(900)]):
        windows = fill_windows(sizes)
        held = defaultdict(list)
        for window, own in windows:
            assert window in TIERS and sum(length for *_, length in own) <= window
            for document, start, length in own:
                held[document].append((start, length))
        for document, size in enumerate(sizes):
            at = 0
            for start, length in sorted(held[document]):
                assert start == at and length > 0
                at += length
            assert at == size
        lacking = [window - sum(length for *_, length in own) for window, own in windows]
        assert sum(gap > 0 for gap in lacking) <= 1
        assert sum(lacking) < 256 or sum(size % 2048 for size in sizes) < 2048


def test_short_documents_get_short_windows():
    windows = fill_windows([200] * 50 + [900] * 3)
    assert Counter(window for window, _ in windows)[256] > 20
    assert sum(1 for _, own in windows for document, *_ in own if document >= 50) == 3


def test_steps_hold_one_length_and_cost_the_same():
    draw = random.Random(9)
    windows = fill_windows([draw.choice([30, 200, 700, 2000]) for _ in range(6000)])
    steps = defaultdict(list)
    for step, (window, own) in zip(deal_steps(windows), windows, strict=True):
        steps[step].append((window, sum(length ** 2 for *_, length in own)))
    costs = defaultdict(list)
    for own in steps.values():
        (window,) = {window for window, _ in own}
        assert len(own) * window <= 16 * 2048
        costs[window].append(sum(cost for _, cost in own) / len(own))
    assert all(max(each) < 1.3 * min(each) for each in costs.values())


def test_every_token_lies_in_one_piece(spark, tokenizer):
    texts = [" ".join(random.Random(seed).choices(["Ships", "wait.", "l'été", "3,000"], k=seed * 7)) for seed in range(300)]
    docs = with_clashing_columns(odd_documents(spark).union(documents(spark, texts, 100)))
    rows = pack_documents(docs, group=50_000).collect()
    windows, pieces = defaultdict(list), defaultdict(list)
    for row in rows:
        windows[row["sequence_id"]].append(row)
        pieces[row["doc_id"]].append((row["start"], row["length"], row["ids_crc32"], row["doc_tokens"]))
    for own in windows.values():
        at = 0
        for row in sorted(own, key=lambda row: row["offset"]):
            assert row["offset"] == at
            at += row["length"]
        assert at <= own[0]["window"]
    for row in docs.where("doc_id >= 100").collect():
        ids = np.array([*tokenizer.encode(row["text"], add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for start, length, crc, total in sorted(pieces[row["doc_id"]]):
            assert start == at and total == len(ids) and crc == zlib.crc32(ids[at:at + length].tobytes())
            at += length
        assert at == len(ids)
    want = sum(len(tokenizer.encode(row["text"] or "", add_special_tokens=False).ids) + 1 for row in docs.collect())
    assert sum(row["length"] for row in rows) == want


def test_empty_table(spark):
    assert pack_documents(documents(spark, ["x"]).limit(0)).count() == 0
