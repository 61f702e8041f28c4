import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.samples import ODD_TEXTS, documents, odd_documents, with_clashing_columns
from tradelens.llm.grammar import compress, expand, expand_range
from tradelens.llm.packing import best_two_fit, pack_documents, write_sequences
from tradelens.llm.token_files import read_token_range, read_tokens, token_digests, write_tokens
from tradelens.llm.tokens import vocabulary_path
from tradelens.session import new_output_dir


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary_path())


def some_texts(count: int, seed: int = 7) -> list[str]:
    draw = random.Random(seed)
    words = ["the", "Harbour", "cocoa,", "ships.", "l'été", "2,048", "ton(ne)s", "unter", "it's", "don't."]
    return [" ".join(draw.choices(words, k=draw.randint(1, 900))) for _ in range(count)]


def encoded(tokenizer, text, end_id):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


def test_grammar_round_trip():
    draw = np.random.default_rng(3)
    for ids in (draw.integers(0, 5, 20_000), np.zeros(999, int), draw.integers(0, 49_000, 3000), np.array([7])):
        starts = np.unique(np.concatenate(([0], draw.integers(0, len(ids), 9))))
        grammar, first = compress(ids.astype(np.uint32), starts)
        assert (expand(grammar) == ids).all()
        assert (np.cumsum(grammar.lengths[grammar.symbols])[first - 1][1:] == starts[1:]).all()
        for start, end, a, b in zip(starts, [*starts[1:], len(ids)], first, [*first[1:], None], strict=True):
            assert (expand(grammar, a, b) == ids[start:end]).all()
            assert (expand_range(grammar, start // 2, end) == ids[start // 2:end]).all()
        # No pair is left that is frequent within documents.
        left: dict[tuple, list[int]] = {}
        for at, pair in enumerate(zip(grammar.symbols[:-1].tolist(), grammar.symbols[1:].tolist(), strict=True)):
            if at + 1 not in set(first.tolist()) and (left.get(pair) or [-2])[-1] < at - 1:
                left.setdefault(pair, []).append(at)
        assert all(len(places) < 8 for places in left.values())
    assert len(compress(np.zeros(4096, np.uint32), np.array([0]))[0].symbols) < 100


def test_token_files_give_back_every_text(spark, tokenizer):
    docs = with_clashing_columns(odd_documents(spark).union(documents(spark, some_texts(60), 100)))
    path = new_output_dir(spark, "test-tokens")
    write_tokens(docs, path)
    rows = sorted(read_tokens(spark, path).collect(), key=lambda row: row["start"])
    ids = [row["doc_id"] for row in rows]
    assert ids[0] is None and ids[1:] == sorted(ids[1:]) and len(ids) == docs.count()
    start = 0
    for row in rows:
        assert row["start"] == start
        start += len(row["ids"])
    want = sorted(encoded(tokenizer, row["text"], 1) for row in docs.collect())
    assert sorted(row["ids"] for row in rows) == want
    digests = {(row["start"], row["n_tokens"], row["ids_crc32"]) for row in token_digests(spark, path).collect()}
    assert digests == {(row["start"], len(row["ids"]), zlib.crc32(np.array(row["ids"], "<u4").tobytes()))
                       for row in rows}
    whole = [one for row in rows for one in row["ids"]]
    for low, high in ((0, len(whole)), (len(whole) // 3, len(whole) // 3 + 70), (5, 5), (len(whole) - 9, len(whole) + 50)):
        parts = sorted(read_token_range(spark, path, low, high).collect(), key=lambda row: row["start"])
        assert [one for row in parts for one in row["ids"]] == whole[low:high]
    few = read_tokens(spark, path, [101, 2]).collect()
    assert sorted(row["doc_id"] for row in few) == [2, 101]


def test_packing_places_every_id_once(spark, tokenizer):
    docs = with_clashing_columns(odd_documents(spark).union(documents(spark, some_texts(80), 100)))
    rows = pack_documents(docs, capacity=256).collect()
    texts = {row["doc_id"]: row["text"] for row in documents(spark, some_texts(80), 100).collect()}
    for row in rows:
        if row["doc_id"] in texts:
            own = encoded(tokenizer, texts[row["doc_id"]], 0)[row["start"]:row["start"] + 256]
            assert (row["start"], row["length"]) == (256 * row["piece"], len(own))
            assert row["ids_crc32"] == zlib.crc32(np.array(own, "<u4").tobytes())
    total = sum(len(encoded(tokenizer, row["text"], 0)) for row in docs.collect())
    assert sum(row["length"] for row in rows) == total
    places: dict[int, list] = {}
    for row in rows:
        places.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 256
    assert len(places) <= 1.02 * total / 256 + 1


def test_a_gap_is_filled_by_two_for_one():
    # Greedy leaves 6 + 3 with a gap of 1; two of 2 fill the place of the 3.
    assert sorted(map(sorted, best_two_fit(np.array([6, 3, 2, 2]), 10))) == [[2, 2, 6], [3]]


def test_empty_tables(spark):
    none = documents(spark, ["x"]).limit(0)
    assert pack_documents(none).count() == 0
    path = new_output_dir(spark, "test-tokens")
    write_tokens(none, path)
    assert token_digests(spark, path).count() == 0
    assert len(ODD_TEXTS) and os.environ["TOKENIZER_DIR"]


def test_written_sequences_decode_to_their_documents(spark, tokenizer):
    docs = with_clashing_columns(odd_documents(spark).union(documents(spark, some_texts(80), 100)))
    sequences: dict[int, list] = {}
    for row in write_sequences(docs).collect():
        sequences.setdefault(row["sequence_id"], []).append(row)
    texts: dict[int, dict[int, list[int]]] = {}
    for own in sequences.values():
        own.sort(key=lambda row: row["offset"])
        ids = [one for row in own for one in row["ids"]]
        assert len(ids) <= 2048
        for row in own:
            piece = ids[row["offset"]:row["offset"] + row["length"]]
            assert zlib.crc32(np.array(piece, "<u4").tobytes()) == row["ids_crc32"]
            texts.setdefault(row["doc_id"], {})[row["start"]] = piece
    for row in docs.where("doc_id >= 100").collect():
        whole = [one for _, piece in sorted(texts[row["doc_id"]].items()) for one in piece]
        assert whole == encoded(tokenizer, row["text"], 0)
        assert tokenizer.decode(whole[:-1]) == tokenizer.decode(tokenizer.encode(row["text"]).ids)
    assert write_sequences(docs.limit(0)).count() == 0
