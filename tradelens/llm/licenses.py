"""License detection: ordered signature rules behind a prefilter.

One search for all names at once picks the texts that mention a license. Only
in those are rules tried, and of the rules only those whose keyword occurs.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tradelens.llm.numbering import read_documents

# Texts are compared as words: ASCII letters in lower case, digits and all
# characters beyond ASCII belong to a word, anything else parts two words.
WORD_BYTES = bytes(byte | 0x20 if 0x41 <= byte <= 0x5A else
                   byte if 0x30 <= byte <= 0x39 or 0x61 <= byte <= 0x7A or byte >= 0x80 else 0x20
                   for byte in range(256))
# The same with an a for every byte of a word, so a word starts wherever an a follows a space.
WORD_SHAPES = bytes(0x20 if byte == 0x20 else 0x61 for byte in WORD_BYTES)
# A byte between two words, in a text as it is written.
BETWEEN_WORDS = r"[^0-9A-Za-z\x80-\xff]"

# Phrases that name a license wherever their words stand side by side.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# For each label: a word that every mention of it has, and how it is written.
LICENSES = {
    "agpl-3": ("affero", r"(?:gnu )?affero general public license(?: version)?(?: 3| v3)?"),
    "apache-1.1": ("apache", r"apache (?:software )?license version 1 1"),
    "apache-2": ("apache", r"apache (?:software )?license(?: version| v)? ?2(?: 0)?"),
    "artistic-2": ("artistic", r"artistic license(?: 2(?: 0)?)?"),
    "beerware": ("beer", r"beer ?ware license"),
    "blueoak-1": ("oak", r"blue oak model license(?: 1 0 0)?"),
    "bsd-2-clause": ("bsd", r"(?:bsd 2 clause|2 clause bsd|simplified bsd)(?: license)?"),
    "bsd-3-clause": ("bsd", r"(?:bsd 3 clause|3 clause bsd|new bsd|revised bsd|modified bsd)(?: license)?"),
    "bsl-1": ("boost", r"boost software license(?: version)?(?: 1 0)?"),
    "busl-1.1": ("business", r"business source license(?: 1 1)?"),
    "cc-by": ("cc", r"cc by(?: [1-4] 0| licen[cs]e)"),
    "cc-by-nc": ("cc", r"cc by nc(?: [1-4] 0)?"),
    "cc-by-nc-nd": ("cc", r"cc by nc nd(?: [1-4] 0)?"),
    "cc-by-nc-sa": ("cc", r"cc by nc sa(?: [1-4] 0)?"),
    "cc-by-nd": ("cc", r"cc by nd(?: [1-4] 0)?"),
    "cc-by-sa": ("cc", r"cc by sa(?: [1-4] 0)?"),
    "cc0-1": ("cc0", r"cc0(?: 1 0)?(?: universal)?"),
    "cddl-1": ("distribution", r"common development and distribution license(?: 1 [01])?"),
    "cecill-2": ("cecill", r"cecill(?: free software)? license(?: agreement)?(?: 2 [01])?"),
    "creative-commons": ("commons", r"creative commons(?: attribution)?(?: non ?commercial)?(?: share ?alike)?"),
    "ecl-2": ("educational", r"educational community license(?: version)?(?: 2 0)?"),
    "epl-1": ("eclipse", r"eclipse public license(?: version| v)? ?1(?: 0)?"),
    "epl-2": ("eclipse", r"eclipse public license(?: version| v)? ?2(?: 0)?"),
    "eupl-1.2": ("european", r"european union public licen[cs]e(?: 1 2)?"),
    "gfdl-1.3": ("documentation", r"gnu free documentation license(?: version)?(?: 1 [123])?"),
    "gpl-2": ("gnu", r"gnu general public license(?: version| v)? ?2(?: 0)?"),
    "gpl-3": ("gnu", r"gnu general public license(?: version| v)? ?3(?: 0)?"),
    "isc": ("isc", r"isc license"),
    "lgpl-2.1": ("lesser", r"gnu lesser general public license(?: version| v)? ?2(?: 1)?"),
    "lgpl-3": ("lesser", r"gnu lesser general public license(?: version| v)? ?3(?: 0)?"),
    "llama": ("llama", r"llama(?: [234])? community license(?: agreement)?"),
    "lppl-1.3": ("latex", r"latex project public license(?: 1 3c?)?"),
    "mit": ("mit", r"(?:the )?mit licen[cs]e"),
    "mit-0": ("mit", r"mit no attribution(?: license)?"),
    "mpl-1.1": ("mozilla", r"mozilla public license(?: version| v)? ?1 1"),
    "mpl-2": ("mozilla", r"mozilla public license(?: version| v)? ?2(?: 0)?"),
    "ms-pl": ("microsoft", r"microsoft public license"),
    "ncsa": ("ncsa", r"(?:university of illinois )?ncsa open source license"),
    "odbl-1": ("database", r"open database license(?: 1 0)?"),
    "odc-by-1": ("commons", r"open data commons attribution license(?: 1 0)?"),
    "ofl-1.1": ("font", r"(?:sil )?open font license(?: version)?(?: 1 1)?"),
    "openrail": ("rail", r"(?:bigscience |creativeml )?open ?rail(?: m)?(?: license)?"),
    "osl-3": ("open", r"open software license(?: version)?(?: 3 0)?"),
    "postgresql": ("postgresql", r"postgresql license"),
    "psf-2": ("python", r"python software foundation license(?: version)?(?: 2)?"),
    "public-domain": ("domain", r"(?:dedicated to|released into|placed in) the public domain"),
    "unlicense": ("unlicense", r"(?:the )?unlicense"),
    "upl-1": ("universal", r"universal permissive license(?: 1 0)?"),
    "wtfpl": ("wtfpl", r"wtfpl(?: license)?"),
    "zlib": ("zlib", r"zlib(?: libpng)? license"),
}

# Other names: short ones, long ones, and the GNU header, which tells the version further on.
PUBLISHED = r"(?: \w+)? as published by the free software foundation (?:either )?version"
FURTHER_NAMES = (
    ("agpl-3", "agpl", r"(?:gnu )?agpl ?(?:version |v ?)?3(?: 0)?"),
    ("agpl-3", "affero", rf"gnu affero general public license{PUBLISHED} 3"),
    ("apache-2", "apache", r"apache (?:v ?)?2 0(?! [0-9])(?: licen[cs]e)?"),
    ("apache-2", "apache", r"apache 2 licen[cs]e"),
    ("bsd", "bsd", r"bsd(?: style)? licen[cs]e"),
    ("bsl-1", "bsl", r"bsl 1 0"),
    ("busl-1.1", "busl", r"busl 1 1"),
    ("cc-by", "commons", r"creative commons attribution(?: [1-4] [05])?(?: international| unported| generic)?"),
    ("cc-by-nc", "commons", r"creative commons attribution non ?commercial(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "commons", r"creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?"),
    ("cc-by-nd", "commons", r"creative commons attribution no ?deriv(?:ative)?s(?: [1-4] [05])?"),
    ("cc-by-sa", "commons", r"creative commons attribution share ?alike(?: [1-4] [05])?"),
    ("cddl-1", "cddl", r"cddl(?: version| v)? ?1 [01]"),
    ("epl-1", "epl", r"epl ?(?:v ?)?1 0"),
    ("epl-2", "epl", r"epl ?(?:v ?)?2 0"),
    ("eupl-1.2", "eupl", r"eupl ?(?:v ?)?1 2"),
    ("gfdl-1.3", "gfdl", r"(?:gnu )?gfdl ?(?:v ?)?1 3"),
    ("gpl", "gnu", r"gnu (?:gpl|general public licen[cs]e)"),
    ("gpl-2", "gpl", r"(?:gnu )?gpl ?(?:version |v ?)?2(?: 0)?"),
    ("gpl-2", "gnu", rf"gnu general public license{PUBLISHED} 2"),
    ("gpl-2", "gnu", r"version 2 of the gnu general public license"),
    ("gpl-3", "gpl", r"(?:gnu )?gpl ?(?:version |v ?)?3(?: 0)?"),
    ("gpl-3", "gnu", rf"gnu general public license{PUBLISHED} 3"),
    ("gpl-3", "gnu", r"version 3 of the gnu general public license"),
    ("lgpl", "gnu", r"gnu (?:lgpl|lesser general public licen[cs]e)"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl ?(?:version |v ?)?2 1"),
    ("lgpl-2.1", "lesser", rf"gnu lesser general public license{PUBLISHED} 2 1"),
    ("lgpl-3", "lgpl", r"(?:gnu )?lgpl ?(?:version |v ?)?3(?: 0)?"),
    ("lgpl-3", "lesser", rf"gnu lesser general public license{PUBLISHED} 3"),
    ("mpl-1.1", "mpl", r"mpl ?(?:version |v ?)?1 1"),
    ("mpl-2", "mpl", r"mpl ?(?:version |v ?)?2(?: 0)?"),
    ("odbl-1", "odbl", r"odbl(?: v?1 0)?"),
    ("wtfpl", "fuck", r"do what the fuck you want to public license"),
)

# Words that name a license only where the text speaks of its license.
SHORT_NAMES = {"agpl": "agpl", "apache": "apache", "bsd": "bsd", "cc-by": "cc by", "gpl": "gpl", "isc": "isc", "lgpl": "lgpl",
               "mit": "mit", "mpl": "mpl", "zlib": "zlib"}

# Sentences that only the text of one license has.
SENTENCES = (
    ("beerware", "beer", r"you can buy me a beer in return"),
    ("blueoak-1", "contributor", r"each contributor licenses you to do everything with this software that would otherwise infringe"),
    ("bsd-2-clause", "redistributions", r"redistributions in binary form must reproduce the above copyright notice this list of"
     r" conditions and the following disclaimer in the documentation and or other materials provided with the"
     r" distribution this software is provided"),
    ("bsd-3-clause", "redistributions", r"redistributions in binary form must reproduce the above copyright notice this list of"
     r" conditions and the following disclaimer in the documentation and or other materials provided with the"
     r" distribution(?: \w+)? neither the name"),
    ("bsl-1", "accompanying", r"obtaining a copy of the software and accompanying documentation covered by this license"),
    ("isc", "hereby", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is"
     r" hereby granted provided that the above copyright notice"),
    ("mit", "substantial", r"the above copyright notice and this permission notice(?: including the next paragraph)? shall be"
     r" included in all copies or substantial portions of the software"),
    ("mit-0", "furnished", r"to permit persons to whom the software is furnished to do so the software is provided as is"),
    ("ncsa", "hereby", r"to deal with the software without restriction"),
    ("postgresql", "hereby", r"for any purpose without fee and without a written agreement is hereby granted"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("upl-1", "upl", r"at a minimum a reference to the upl must be included"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented you must not claim that you wrote the"
     r" original software"),
)

# Identifiers that follow an SPDX tag, as words.
IDENTIFIERS = {
    "agpl-3": "agpl 3 0", "apache-1.1": "apache 1 1", "apache-2": "apache 2 0", "artistic-2": "artistic 2 0",
    "beerware": "beerware", "blueoak-1": "blueoak 1 0 0", "bsd-2-clause": "bsd 2 clause",
    "bsd-3-clause": "bsd 3 clause", "bsl-1": "bsl 1 0", "busl-1.1": "busl 1 1", "cc-by": "cc by [1-4] [05]",
    "cc-by-nc": "cc by nc [1-4] [05]", "cc-by-nc-nd": "cc by nc nd [1-4] [05]",
    "cc-by-nc-sa": "cc by nc sa [1-4] [05]", "cc-by-nd": "cc by nd [1-4] [05]", "cc-by-sa": "cc by sa [1-4] [05]",
    "cc0-1": "cc0 1 0", "cddl-1": "cddl 1 [01]", "cecill-2": "cecill 2 [01]", "ecl-2": "ecl 2 0", "epl-1": "epl 1 0",
    "epl-2": "epl 2 0", "eupl-1.2": "eupl 1 2", "gfdl-1.3": "gfdl 1 3", "gpl-2": "gpl 2 0", "gpl-3": "gpl 3 0",
    "isc": "isc", "lgpl-2.1": "lgpl 2 1", "lgpl-3": "lgpl 3 0", "lppl-1.3": "lppl 1 3[ac]", "mit": "mit",
    "mit-0": "mit 0", "mpl-1.1": "mpl 1 1", "mpl-2": "mpl 2 0", "ms-pl": "ms pl", "ncsa": "ncsa", "odbl-1": "odbl 1 0",
    "odc-by-1": "odc by 1 0", "ofl-1.1": "ofl 1 1", "osl-3": "osl 3 0", "postgresql": "postgresql",
    "psf-2": "(?:psf|python) 2 0", "unlicense": "unlicense", "upl-1": "upl 1 0", "wtfpl": "wtfpl", "zlib": "zlib",
}
TAG = b" spdx license identifier "
IDENTIFIER = {label: re.compile(f"{words}(?: only| or later)?(?= )".encode()) for label, words in IDENTIFIERS.items()}
# What joins two identifiers of one tag, exceptions included.
JOINED = re.compile(rb" (?:with (?:\S+ ){1,6}?exception (?:[0-9]+ ){0,2})?(?:or|and) ")

# How a license is mentioned, from the surest to the vaguest: pattern around
# the name, and the confidence that the text is really under that license.
SETTINGS = (
    (r"spdx license identifier {}", 1.0),
    (r"(?:licensed|released|distributed|published|available|provided|redistributed) under"
     r"(?: the)?(?: terms of)?(?: the)? {}", 0.9),
    (r"(?:subject to|governed by|covered by)(?: the)?(?: terms of)?(?: the)? {}", 0.8),
    (r"(?:license|licence|copying|under)(?: is)?(?: the)? {}", 0.6),
    (r"{}", 0.4),
)
# The same for short names, each with the priority of the setting like it.
SHORT_SETTINGS = (
    (1, r"(?:licensed|released|distributed|redistributed) under(?: the)?(?: terms of)?(?: the)? {}", 0.9),
    (3, r"licen[cs]e(?: is| type)?(?: the)? {}", 0.6),
)


class Rule(NamedTuple):
    priority: int  # a lower number wins
    label: str
    keyword: bytes
    pattern: re.Pattern[bytes]  # starts with the space before a mention, which re finds faster than it looks behind
    confidence: float


class Detection(NamedTuple):
    start: int
    end: int
    priority: int
    label: str
    confidence: float


@cache
def rules() -> dict[bytes, list[Rule]]:
    """Every name in every setting and every sentence, by keyword."""
    out: dict[bytes, list[Rule]] = {}
    names = [(label, *each) for label, each in LICENSES.items()] + list(FURTHER_NAMES)
    for label, keyword, sentence in SENTENCES:
        out.setdefault(keyword.encode(), []).append(
            Rule(1, label, keyword.encode(), re.compile(f" {sentence}(?= )".encode()), 0.9))
    for priority, (setting, confidence) in enumerate(SETTINGS):
        for label, keyword, name in names:
            pattern = re.compile(f" {setting.format(f'(?:{name})')}(?= )".encode())
            out.setdefault(keyword.encode(), []).append(
                Rule(priority, label, keyword.encode(), pattern, confidence))
    for priority, setting, confidence in SHORT_SETTINGS:
        for label, name in SHORT_NAMES.items():
            keyword = name.split()[0].encode()
            out.setdefault(keyword, []).append(
                Rule(priority, label, keyword, re.compile(f" {setting.format(name)}(?= )".encode()), confidence))
    return out


@cache
def mention_pattern() -> str:
    """What a text as it is written has wherever a listed phrase, an SPDX tag or a rule matches its words.

    A name in a setting is also a name, so the settings are left out. Arrow's
    regular expressions cannot look ahead; without that they only find more.
    """
    names = [name for _, name in LICENSES.values()] + [name for _, _, name in FURTHER_NAMES + SENTENCES]
    short_names = [setting.format(name) for _, setting, _ in SHORT_SETTINGS for name in SHORT_NAMES.values()]
    words = "|".join([*PHRASES, TAG.decode().strip(), *names, *short_names])
    written = re.sub(r"\(\?![^)]*\)", "", words).replace(" ", f"(?:{BETWEEN_WORDS}+)")
    return f"(?:^|{BETWEEN_WORDS})(?:{written})(?:{BETWEEN_WORDS}|$)"


def count_words(text: bytes) -> int:
    """The number of words in a text as it is written."""
    return (b" " + text.translate(WORD_SHAPES)).count(b" a")


def with_mentions(texts: pa.Array) -> pa.Array:
    """For each text, given as bytes, whether it can mention a license; null for a null text."""
    return pc.match_substring_regex(texts, mention_pattern(), ignore_case=True)


def tagged(text: bytes) -> Iterator[Detection]:
    """The licenses that SPDX tags name, one or several joined by or and and."""
    tag = text.find(TAG)
    while tag >= 0:
        start, at = tag + 1, tag + len(TAG)
        while True:
            ends = [(match.end(), label) for label, pattern in IDENTIFIER.items() if (match := pattern.match(text, at))]
            if not ends:
                break
            end, label = max(ends)
            yield Detection(start, end, 0, label, 1.0)
            joined = JOINED.match(text, end)
            if not joined:
                break
            start = at = joined.end()
        tag = text.find(TAG, tag + 1)


def standing(found: list[Detection]) -> list[Detection]:
    """Detections that no other one suppresses, in text order.

    One within another gives way to it, equal ones to that of the rule with
    the better priority, then the earlier label. Where two overlap in part,
    the better priority stands, then the earlier one. What only a suppressed
    detection stood against is looked at again.
    """
    found = sorted(found, key=lambda each: (each.start, -each.end, each.priority, each.label))
    while True:
        kept: list[Detection] = []
        replaced: list[tuple[Detection, Detection]] = []
        for each in found:
            if kept and each.end <= kept[-1].end:
                continue
            if kept and each.start < kept[-1].end:
                if each.priority >= kept[-1].priority:
                    continue
                replaced.append((kept.pop(), each))
            kept.append(each)
        final = set(kept)
        lost = {old for old, new in replaced if new in final}
        if not lost:
            return kept
        found = [each for each in found if each not in lost]


def detect(text: bytes) -> list[Detection]:
    """Detections that stand, in text order. ``text`` is words with a space around each.

    Only rules whose keyword occurs are tried.
    """
    found = [Detection(match.start() + 1, match.end(), rule.priority, rule.label, rule.confidence)
             for keyword, group in rules().items() if keyword in text
             for rule in group for match in rule.pattern.finditer(text)]
    return standing(found + list(tagged(text)))


def phrase_places(text: bytes) -> Iterator[tuple[int, int, str]]:
    """Start, end and label of every place of a listed phrase, overlapping ones included."""
    for phrase, label in PHRASES.items():
        needle = f" {phrase} ".encode()
        at = text.find(needle)
        while at >= 0:
            yield at + 1, at + len(needle) - 1, label
            at = text.find(needle, at + 1)


SCANNED = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
           "labels string, score double, mentions array<struct<label:string,first_word:long,n_words:long>>")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """The licenses that every text mentions.

    ``base_labels`` come from the listed phrases, ``labels`` also from the
    signature rules, whose detections ``mentions`` lists with their place in
    words. ``score`` is the confidence of the surest mention, 0 without any.
    A null text has no words. One row per row of ``docs``.
    """
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            rows = zip(batch.column(0).to_pylist(), texts.to_pylist(), with_mentions(texts).to_pylist(), strict=True)
            yield pa.RecordBatch.from_pylist([scanned(*row) for row in rows], schema)

    def scanned(doc_id: int | None, text: bytes | None, mentioning: bool | None) -> dict:
        text = text or b""
        spaced = b" " + b" ".join(text.translate(WORD_BYTES).split()) + b" " if mentioning else b""
        base, mentions = (sorted(phrase_places(spaced)), detect(spaced)) if mentioning else ([], [])
        def number(at: int) -> int:
            return spaced.count(b" ", 0, at) - 1

        own = {label for _, _, label in base}
        return {"doc_id": doc_id, "n_words": count_words(text), "n_base": len(base),
                "first_word": number(base[0][0]) if base else None,
                "last_word": number(base[-1][0]) if base else None,
                "base_labels": ",".join(sorted(own)),
                "labels": ",".join(sorted(own | {each.label for each in mentions})),
                "score": max([0.9 * bool(base), *(each.confidence for each in mentions)]),
                "mentions": [{"label": each.label, "first_word": number(each.start),
                              "n_words": spaced.count(b" ", each.start, each.end) + 1} for each in mentions]}

    mention = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())])
    schema = pa.schema([("doc_id", pa.int64()), *((name, pa.int64()) for name in
                        ("n_words", "n_base", "first_word", "last_word")), ("base_labels", pa.string()),
                        ("labels", pa.string()), ("score", pa.float64()), ("mentions", pa.list_(mention))])
    return docs.select("doc_id", "text").mapInArrow(scan, SCANNED)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licenses mentioned in all documents."""
    return scan_licenses(read_documents(spark, sf_dir))
