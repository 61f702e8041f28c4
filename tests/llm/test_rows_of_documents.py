"""Sharding, language, licenses, personal data and nearest vectors against plain versions."""

import random
import re
import zlib

import numpy as np
import pyarrow as pa

from tests.llm.samples import documents, odd_documents, with_clashing_columns
from tradelens.llm import language, licenses, nearest, private_data, sharding


def test_shards(spark):
    docs = with_clashing_columns(odd_documents(spark).union(documents(spark, ["t"] * 3000, 100)))
    rows = sharding.shard_documents(docs, [1.0] * 8).collect()
    assert len(rows) == docs.count()
    slots: dict[int, list[int]] = {}
    for row in rows:
        slots.setdefault(row["shard"], []).append(row["slot"])
        assert row["grown_shard"] in (row["shard"], 8)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert all(300 < len(slots[shard]) < 460 for shard in range(8))
    moved = sum(row["grown_shard"] == 8 for row in rows)
    assert 240 < moved < 440
    sizes = {(row["doc_id"], row["size"], row["text_crc32"]) for row in rows}
    assert sizes == {(row["doc_id"], len((row["text"] or "").encode()) + 1, zlib.crc32((row["text"] or "").encode()))
                     for row in docs.collect()}


def test_weights_set_the_share(spark):
    docs = documents(spark, ["t"] * 4000)
    rows = docs.select(sharding.rendezvous(docs["doc_id"], [1.0, 3.0]).alias("shard")).collect()
    assert 0.71 < sum(row["shard"] for row in rows) / len(rows) < 0.79


def test_language_of_held_out_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    true = {row["doc_id"]: row["lang"] for row in docs.collect()}
    found = [row for row in language.document_languages(spark, small_dir).collect() if row["held_out"]]
    right = sum(row["lang_pred"] == true[row["doc_id"]] for row in found)
    assert len(found) > 50 and right / len(found) > 0.97


def test_language_of_odd_rows(spark):
    docs = with_clashing_columns(odd_documents(spark))
    labelled = documents(spark, ["the ship sails", "le navire part"]).selectExpr(
        "doc_id", "text", "if(doc_id = 0, 'en', 'fr') as lang")
    rows = language.identify(docs, language.train(labelled)).collect()
    assert len(rows) == docs.count()
    for row in rows:
        if not any(letter.isalpha() for letter in row["text"] or ""):
            assert (row["lang_pred"], row["score"]) == ("und", 0.0)
        else:
            assert row["lang_pred"] in ("en", "fr") and 0 < row["score"] <= 1
    assert language.train(labelled.limit(0)) is None
    assert {row["lang_pred"] for row in language.identify(docs, None).collect()} == {"und"}


ENGLISH = """the harbour master counts every ship that sails past old lighthouse before evening tide comes in and
    writes their names into a book which he keeps under his desk with other papers about weather trade people""".split()
FRENCH = """le capitaine du port compte chaque navire qui passe devant vieux phare avant la marée soir et note leurs noms
    dans un livre que garde sous son bureau avec autres papiers sur temps commerce les gens""".split()


def test_texts_in_a_language_without_labels_go(spark):
    # Made-up sentences: random words of two languages to learn from, then texts in others.
    draw = random.Random(5)
    known = [(number, " ".join(draw.choices(words, k=draw.choice([2, 5, 12, 40, 150]))), lang)
             for number, (words, lang) in enumerate([(ENGLISH, "en"), (FRENCH, "fr")] * 1500)]
    labelled = spark.createDataFrame(known, "doc_id long, text string, lang string")
    foreign = ["Satamakapteeni laskee jokaisen laivan joka purjehtii vanhan majakan ohi ennen iltaa ja kirjoittaa nimet",
               "Kapitan portu liczy każdy statek który mija starą latarnię przed wieczornym przypływem i zapisuje nazwy",
               "Капитан порта считает каждый корабль который проходит мимо старого маяка до вечернего прилива",
               "港長は夕方の潮が来る前に古い灯台を通り過ぎるすべての船を数えて名前を帳簿に書き込みます",
               "".join(draw.choices("abcdefghijklmnopqrstuvwxyz    ", k=200))]
    short = ["the ship", "le port", "ship", "people and weather"]
    model = language.train(labelled)
    least = language.least_fits(labelled, model)
    rows = language.keep_identified(documents(spark, foreign + short), model, least, 0.5).collect()
    assert [row["text"] for row in rows] == short
    assert language.keep_identified(labelled, model, least, 0.5).count() >= 0.999 * len(known)


def test_language_learns_from_every_labelled_document(spark):
    # Made-up texts: very many short ones, and long ones just often enough to have a measure of their own.
    labelled = spark.range(30_000).selectExpr(
        "id AS doc_id", "CASE WHEN id < 110 THEN repeat('the harbour master counts every ship ', 20) "
        "WHEN id < 25000 THEN 'ship' ELSE 'navire' END AS text", "if(id < 25000, 'en', 'fr') AS lang")
    model = language.train(labelled)
    assert [round(float(share) * 30_000) for share in np.exp(model.log_priors)] == [25_000, 5_000]
    least = language.least_fits(labelled, model)
    assert least[0, 10] != least[0, 3] and least[1, 10] == least[1, 3]


def test_license_phrases_and_rules(spark):
    texts = ["Released Under the MIT-License; under the\nMIT license.", "CC BY-NC 4.0 and CC-BY-NC-SA 4.0",
             "Apache License, Version 2.0 (the License)", "GNU General Public License v3", "a permit licensed"]
    docs = with_clashing_columns(odd_documents(spark).union(documents(spark, texts, 100)))
    rows = {row["doc_id"]: row for row in licenses.scan_licenses(docs).collect() if (row["doc_id"] or 0) >= 100}
    assert [(row["n_base"], row["base_labels"], row["labels"]) for _, row in sorted(rows.items())] == [
        (2, "mit", "mit"), (2, "cc-by-nc", "cc-by-nc,cc-by-nc-sa"), (1, "apache-2", "apache-2"), (0, "", "gpl-3"),
        (0, "", "")]
    assert (rows[100]["first_word"], rows[100]["last_word"]) == (1, 5)
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    want = sorted(len(word.findall(re.sub("[A-Z]", lambda each: each[0].lower(), row["text"] or "")))
                  for row in docs.collect())
    assert sorted(row["n_words"] for row in licenses.scan_licenses(docs).collect()) == want


def test_words_are_counted_as_rules_read_them():
    every_pair = [bytes([first, second]) for first in range(256) for second in range(256)]
    for text in [b"", b" ", b"a", b" a", b"a ", b"a-b", b"\xc3\xa9 1", *every_pair, b"".join(every_pair)]:
        assert licenses.count_words(text) == len(text.translate(licenses.WORD_BYTES).split())


def test_rules_are_tried_only_in_texts_with_a_name():
    texts = [b"permits for beer, fonts and python", b"a German text comes mit Apache and GNU", b"the cc by Friday", b"", None,
             b"the\r\nMIT -- License", b"_GPLv3_", b"\xff cc by nc"]
    assert licenses.with_mentions(pa.array(texts, pa.binary())).to_pylist() == [False] * 4 + [None] + [True] * 3


def test_scan_finds_what_the_rules_find_in_every_text(spark):
    # Made-up lines: names in odd spellings, and words that only look like names.
    texts = ["_MIT_License_", "mit\n--\t\x00license", "MIT licenseé", "éMIT license", "É GNU GPL É", "permit licenses", "GPL\u00a0v3",
             "ſpdx license identifier mit", "SPDX-License-Identifier:MIT OR Zlib", "Apache 2.0.52", "Apache 2.0", "LICENSE: mit"]
    docs = odd_documents(spark).union(documents(spark, texts * 2, 100)).union(documents(spark, texts, 100))

    def labels(text: str | None) -> str:
        words = (text or "").encode().translate(licenses.WORD_BYTES).split()
        return ",".join(sorted({each.label for each in licenses.detect(b" " + b" ".join(words) + b" ")}))

    found = [(str(row["doc_id"]), row["labels"], row["score"] > 0) for row in licenses.scan_licenses(docs).collect()]
    want = [(str(row["doc_id"]), labels(row["text"]), labels(row["text"]) != "") for row in docs.collect()]
    assert sorted(found) == sorted(want) and sum(mentioned for *_, mentioned in found) == 18


def test_overlapping_detections():
    found = licenses.detect(b" licensed under the apache license version 2 0 ")
    assert [(each.label, each.priority) for each in found] == [("apache-2", 1)]
    assert len([rule for group in licenses.rules().values() for rule in group]) >= 200


def test_mentions_side_by_side():
    text = b" gpl 3 gpl 3 mpl 2 cc0 cc0 gpl 3 "
    assert [text[each.start:each.end] for each in licenses.detect(text)] == [
        b"gpl 3", b"gpl 3", b"mpl 2", b"cc0", b"cc0", b"gpl 3"]
    assert all(rule.pattern.pattern.startswith(b" ") for group in licenses.rules().values() for rule in group)


def test_suppressed_detections_return_with_what_they_lost_to():
    def spans(*found: tuple[int, int, int, str]) -> str:
        return "".join(each.label for each in licenses.standing([licenses.Detection(*each, 0.5) for each in found]))

    assert spans((0, 10, 4, "a"), (0, 5, 4, "b"), (8, 14, 1, "c")) == "bc"
    assert spans((0, 10, 2, "a"), (0, 5, 4, "b"), (8, 14, 2, "c")) == "a"
    assert spans((0, 10, 3, "a"), (8, 14, 2, "b"), (12, 20, 1, "c")) == "ac"


def test_every_form_of_a_license():
    def labels(text: str) -> list[str]:
        words = text.encode().translate(licenses.WORD_BYTES).split()
        found = [each.label for each in licenses.detect(b" " + b" ".join(words) + b" ")]
        assert not found or licenses.with_mentions(pa.array([text.encode()])).to_pylist() == [True], text
        return found

    binary = """Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
        following disclaimer in the documentation and/or other materials provided with the distribution."""
    header = "under the terms of the GNU {}General Public License as published by\n# the Free Software Foundation, either version {}"
    for text, want in {
        "// SPDX-License-Identifier: MIT\nint main": "mit", "SPDX-License-Identifier: Apache-2.0": "apache-2",
        "SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3", "SPDX-License-Identifier: MIT-0": "mit-0",
        "SPDX-License-Identifier: (MIT OR Apache-2.0)": "mit apache-2",
        "SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0 OR BSD-3-Clause": "gpl-2 bsd-3-clause",
        header.format("", "3 of the License"): "gpl-3", header.format("", "2 of the License"): "gpl-2",
        header.format("Lesser ", "2.1 of the License"): "lgpl-2.1", header.format("Affero ", "3"): "agpl-3",
        "GPLv3": "gpl-3", "LGPL-2.1": "lgpl-2.1", "Apache 2.0": "apache-2", "Apache 2.0.52 web server": "", "MPLv2": "mpl-2",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": "cc-by-nc-sa",
        """The above copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""": "mit",
        binary + " THIS SOFTWARE IS PROVIDED BY": "bsd-2-clause",
        binary + " 3. Neither the name of the copyright holder": "bsd-3-clause",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "Licensed under MIT": "mit", "license: mit": "mit", "a BSD license": "bsd", "the GNU GPL": "gpl",
        "released under the terms of the GPL": "gpl", "GNU GPL v2": "gpl-2", "licensed under CC BY": "cc-by",
        "send a copy, cc by Friday": "", "she studied under MIT professors": "", "the CC-BY licence": "cc-by",
    }.items():
        assert labels(text) == want.split(), text
    for label, words in licenses.IDENTIFIERS.items():
        if not set(words) & set("[(?"):
            assert labels(f"SPDX-License-Identifier: {words}") == [label]


# Made-up personal data.
PRIVATE = ["Write to a.b@c.example.org, or x@y@z.com; @none.", "a@b.c_d@e.f", "at 10.0.0.1.2 or 1.2.3.4.5.6.7.8, not 300.1.1.1",
           "card 4111 1111 1111 1111 and 4111-1111-1111-1112", "call +1 (555) 010-0199 or +49 30 1234", "+1((( 5",
           "9" * 4000 + ".1.1.1", "é 192.168.001.010 é +33 1 23 45 67 89 00 00 00 00", "1.2.3", "5"]


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    def kept(kind: str, found: str) -> bool:
        digits = re.sub("[^0-9]", "", found)
        if kind == "ip":
            return all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in found.split("."))
        if kind == "card":
            total = sum(int(digit) if at % 2 == 0 else int("0246813579"[int(digit)])
                        for at, digit in enumerate(reversed(digits)))
            return 13 <= len(digits) <= 19 and total % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
                "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    return [(kind, match.start(), match.end()) for kind, pattern in patterns.items()
            for match in re.finditer(pattern, text) if kept(kind, match[0])]


def test_private_data_patterns(spark, small_dir):
    texts = PRIVATE + [row["text"] or "" for row in
                       spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    for text in texts:
        assert [tuple(span) for span in private_data.pattern_spans(text)] == plain_spans(text)


def test_a_number_is_found_again_without_its_plus(spark):
    full = "Reach us at +1 (555) 010-0199 any day."
    plain = "Lot 5550100 weighs 12 tons, order 20230100199."
    docs = with_clashing_columns(odd_documents(spark).union(documents(spark, [full, plain] * 20, 100)))
    field = private_data.train(docs)
    text = full + " That is 555 010-0199 at home."
    base, every = private_data.find_spans(text, field)
    assert [text[span.start:span.end] for span in base] == ["+1 (555) 010-0199"]
    assert [text[span.start:span.end] for span in every] == ["+1 (555) 010-0199", "555 010-0199"]
    assert private_data.find_spans(plain, field) == ([], [])
    redacted = {row["doc_id"]: row["text"] for row in private_data.redact(docs, field).collect()}
    assert redacted[100] == "Reach us at <phone> any day." and redacted[101] == plain
    assert private_data.locate(docs, field).count() == docs.count()


def test_many_bare_numbers_do_not_hide_a_repeated_one(spark):
    # Made-up numbers: most of that shape are no telephone numbers, others repeat one.
    full = "Reach us at +1 (555) 010-0199 any day."
    bare = [f"Parts {number % 900 + 100} {number % 700 + 200}-{number:04} and 555 {number % 800 + 100}-{number:04}."
            for number in range(4000)]
    text = full + " That is 555 010-0199 at home."
    field = private_data.train(documents(spark, bare + [full] * 20 + [text] * 200))
    assert [text[span.start:span.end] for span in private_data.find_spans(text, field)[1]] == [
        "+1 (555) 010-0199", "555 010-0199"]
    beside = full + " Part 300 400-0001, 555 010-0199, part 300 400-0002."
    assert [beside[span.start:span.end] for span in private_data.find_spans(beside, field)[1]] == [
        "+1 (555) 010-0199", "555 010-0199"]
    assert private_data.find_spans(bare[7], field) == ([], [])


def test_every_repeat_of_a_number_is_found(spark):
    # Made-up numbers. The shape of the repeats is that of thousands of part numbers.
    full, part = "+1 (555) 010-0199", "300 400-0001"
    bare = [f"Parts {number % 900 + 100} {number % 700 + 200}-{number:04}." for number in range(4000)]
    for texts in (bare + [full] * 20, [full] * 20):
        field = private_data.train(documents(spark, texts))
        for between in (" or ", f", part {part}, "):
            text = between.join([full] + ["555 010-0199"] * 30)
            found = [text[span.start:span.end] for span in private_data.find_spans(text, field)[1]]
            assert found == [full] + ["555 010-0199"] * 30
            assert private_data.find_spans(between.join(["555 010-0199"] * 30), field) == ([], [])


def plain_top(rows, k):
    values = {row["vec_id"]: [int(256 * x // 1) for x in row["embedding"]] for row in rows}
    for query, own in values.items():
        scored = sorted((-sum(a * b for a, b in zip(own, other, strict=True)), vec_id)
                        for vec_id, other in values.items() if vec_id != query and len(other) == len(own))
        yield from ((query, rank + 1, vec_id, -score) for rank, (score, vec_id) in enumerate(scored[:k]))


def test_nearest_vectors(spark, small_dir, monkeypatch):
    monkeypatch.setattr(nearest, "TILE_ROWS", 64)
    rows = spark.read.parquet(f"{small_dir}/embeddings.parquet").limit(300).collect()
    wide = len(rows[0]["embedding"])
    odd = [(9001, [1.0, -2.0]), (9002, [3.0, 0.5]), (9003, [0.5] * wide), (9004, [0.5] * wide),
           (9005, [1e30] + [0.0] * (wide - 1))]
    bad = [(9101, None), (9102, [float("nan")] * wide), (9103, [None] * wide), (None, [0.5] * wide), odd[0]]
    good = [(row["vec_id"], row["embedding"]) for row in rows] + odd
    vectors = spark.createDataFrame(good + bad, "vec_id long, embedding array<double>")
    got = sorted(map(tuple, nearest.top_k(vectors, vectors, 5).collect()))
    table = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in good]
    limit = nearest.LARGEST
    want = sorted((q, rank, v, max(-limit, min(limit, score))) for q, rank, v, score in plain_top(table, 5))
    plain = [row for row in want if row[0] != 9005 and row[2] != 9005]
    assert [row for row in got if row[0] != 9005 and row[2] != 9005] == plain
    assert nearest.top_k(vectors.limit(0), vectors.limit(0), 5).count() == 0
