"""Token ids of whole texts with a public tokenizer, encoding every distinct word once."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from tradelens.llm.words import SPACED, byte_classes, word_bounds, word_hashes

VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
# Distinct words remembered by one Python worker, about 50 bytes each, and their ids.
KNOWN_WORDS = 3_000_000
KNOWN_IDS = 20_000_000

PARTS = byte_classes([0x20, 0x0A])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
LETTER = np.zeros(257, bool)
LETTER[ord("a"):ord("z") + 1] = True


def vocabulary_path(path: str | None = None, name: str = VOCABULARY) -> str:
    """The tokenizer file, by default that of the folder named by TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts with a tokenizer that lower-cases, drops white space and never joins words.

    Such a tokenizer gives a text the ids of its space-separated words, one
    after another, and a full stop or comma at a word's end ids of its own.
    So words are looked up by a hash of their bytes, and only new ones are
    encoded. Texts that may hold special tokens are encoded whole.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._mark, = self._ids("|")
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.empty(0, np.uint64)  # ascending; the next two go with them
        self._starts = np.empty(0, np.int64)
        self._sizes = np.empty(0, np.int64)
        self._pool = np.empty(0, "<u4")

    def _ids(self, text: str) -> np.ndarray:
        encoding, = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, "<u4")

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Encodes new words in one call, with a bar after each; words with a bar go alone."""
        barred = np.array(["|" in word for word in words], bool)
        ids = self._ids(" | ".join([*(word for word in words if "|" not in word), ""]))
        ends = np.flatnonzero(ids == self._mark)
        starts = np.concatenate(([0], ends + 1))[:-1]
        alone = [self._ids(word) for word in words if "|" in word]
        sizes = np.empty(len(words), np.int64)
        places = np.empty(len(words), np.int64)
        places[~barred], sizes[~barred] = starts, ends - starts
        sizes[barred] = [len(each) for each in alone]
        places[barred] = len(ids) + np.cumsum(sizes[barred]) - sizes[barred]
        at = np.searchsorted(self._hashes, hashes)
        self._starts = np.insert(self._starts, at, places + len(self._pool))
        self._sizes = np.insert(self._sizes, at, sizes)
        self._hashes = np.insert(self._hashes, at, hashes)
        self._pool = np.concatenate([self._pool, ids, *alone])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the offset of each text's ids (one more than texts)."""
        lower = LOWER[data]
        beside = np.append(lower, 0x20)
        marks = np.flatnonzero((lower == ord(".")) | (lower == ord(",")))
        final = ~PARTS[beside[marks + 1]] | np.isin(marks + 1, offsets)
        marks = marks[final & (marks > 0) & LETTER[beside[marks - 1]]]
        starts, ends, first = word_bounds(lower, offsets, PARTS, marks)
        ids, total = self._looked_up(lower, starts, ends)
        return self._with_special(data, offsets, ids, total[first])

    def _looked_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words end to end, and the offset of each word's ids (one more than words)."""
        hashes, place, word = np.unique(word_hashes(data, starts, ends),
                                        return_index=True, return_inverse=True)
        if len(self._hashes) > KNOWN_WORDS or len(self._pool) > KNOWN_IDS:
            self._forget()
        at = np.searchsorted(self._hashes, hashes)
        new = np.append(self._hashes, np.uint64(0))[at] != hashes
        new |= at == len(self._hashes)
        if new.any():
            raw = data.tobytes()
            bounds = zip(starts[place[new]].tolist(), ends[place[new]].tolist(), strict=True)
            self._learn(hashes[new], [raw[start:end].decode() for start, end in bounds])
            at = np.searchsorted(self._hashes, hashes)
        sizes = self._sizes[at][word]
        total = np.concatenate(([0], np.cumsum(sizes)))
        return self._pool[np.repeat(self._starts[at][word] - total[:-1], sizes) + np.arange(total[-1])], total

    def _with_special(self, data: np.ndarray, offsets: np.ndarray, ids: np.ndarray,
                      marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        opened = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
        if not len(opened):
            return ids, marks
        texts = np.split(ids, marks[1:-1])
        for row in np.unique(np.searchsorted(offsets, opened, "right") - 1).tolist():
            texts[row] = self._ids(data[offsets[row]:offsets[row + 1]].tobytes().decode())
        return np.concatenate(texts), np.concatenate(([0], np.cumsum([len(text) for text in texts])))


class ByteEncoder(WordEncoder):
    """Encodes texts with a byte-level tokenizer that keeps case and white space.

    Such a tokenizer starts a new part at white space that follows anything
    else. Texts are cut there, so a part is white space and the word after it.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = [each.ids for each in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.array([len(ids) for ids in found])
        at = np.searchsorted(self._hashes, hashes)
        self._starts = np.insert(self._starts, at, len(self._pool) + np.cumsum(sizes) - sizes)
        self._sizes = np.insert(self._sizes, at, sizes)
        self._hashes = np.insert(self._hashes, at, hashes)
        self._pool = np.concatenate([self._pool, np.fromiter(chain.from_iterable(found), "<u4", sizes.sum())])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        last, second, third = (np.concatenate((np.zeros(back, np.uint8), data))[:len(data)] for back in (1, 2, 3))
        # Characters beyond ASCII that start with these bytes may be white space themselves.
        doubtful = ((second == 0xC2) | (third == 0xE1) & (second == 0x9A) | (third == 0xE3) & (second == 0x80)
                    | (third == 0xE2) & ((second == 0x80) | (second == 0x81)))
        cut = np.zeros(len(data) + 1, bool)
        cut[:-1] = ~SPACED[data] & (last > 0x20) & ~doubtful
        cut[offsets] = True
        bounds = np.flatnonzero(cut)
        ids, total = self._looked_up(data, bounds[:-1], bounds[1:])
        return self._with_special(data, offsets, ids, total[np.searchsorted(bounds, offsets)])


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> ByteEncoder:
    """One encoder per Python worker and file; its words stay known between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already fill the cores
    return ByteEncoder(path)


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per Python worker and file; its words stay known between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already fill the cores
    return WordEncoder(path)
