import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import SCHEMA, documents, odd_documents, with_clashing_columns
from tradelens.llm import manifest


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row, text) -> str:
    values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
    return digest("".join("-" if value is None else f"{len(str(value).encode())}:{value}" for value in values))


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root and every node's path, with one list for a whole level."""
    paths, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(own):
            run = at // 16 * 16
            paths[leaf].append(("".join(nodes[run:at]), "".join(nodes[at + 1:run + 16])))
            own[leaf] = at // 16
        nodes = [digest("".join(nodes[run:run + 16])) for run in range(0, len(nodes), 16)]
    return nodes[0], paths


def plain_proofs(rows, changed) -> list[tuple]:
    """doc_id, leaf, subroot, root, proof hash, folded root and verdict of every row."""
    sources = sorted({row["source"] for row in rows}, key=lambda source: (source is not None, (source or "").encode()))
    trees = []
    for source in sources:
        own = sorted((row for row in rows if row["source"] == source),
                     key=lambda row: (row["doc_id"] is not None, row["doc_id"] or 0, plain_leaf(row, row["text"])))
        trees.append((own, *plain_tree([plain_leaf(row, row["text"]) for row in own])))
    root, upper = plain_tree([top for _, top, _ in trees])
    out = []
    for (own, top, paths), above in zip(trees, upper, strict=True):
        for row, path in zip(own, paths, strict=True):
            path = path + above
            text = row["text"]
            if text is not None and changed(row["doc_id"]):
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            node = plain_leaf(row, text)
            for before, after in path:
                node = digest(before + node + after)
            out.append((row["doc_id"] or -1, plain_leaf(row, row["text"]), top, root,
                        digest("".join(before + after for before, after in path)), node, node == root))
    return sorted(out)


def proofs(docs, levels=manifest.BLOCK_LEVELS):
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return manifest.prove_documents(docs, F.crc32(F.col("doc_id").cast("string")) % 5 == 0,
                                    F.translate("text", letters, letters.lower()), levels)


def fifth(doc_id) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize("levels", [3, 1])
def test_proofs_match_a_plain_tree(spark, levels):
    # With one level for each block, 700 leaves need three rounds of blocks.
    made = [(1000 + n, f"Ship {n} left Tema", "en", "harbour" if n < 700 else f"é{n % 20}", n) for n in range(800)]
    docs = with_clashing_columns(odd_documents(spark).union(
        spark.createDataFrame(made, SCHEMA)).withColumn("tree", F.lit(1)).withColumn("hash", F.lit("x")))
    got = sorted((row["doc_id"] or -1, row["leaf"], row["subroot"], row["root"], row["proof_sha256"],
                  row["folded_root"], row["verified"]) for row in proofs(docs, levels).collect())
    assert got == plain_proofs(docs.collect(), fifth)
    assert {row[-1] for row in got} == {True, False}


def test_a_version_copies_only_ancestors(spark):
    docs = documents(spark, [f"Text {n}" for n in range(40)])
    rows = proofs(docs).collect()
    for row in rows:
        if fifth(row["doc_id"]):
            assert len(row["copied"]) == 2 and row["copied"][-1] == row["folded_root"] != row["root"]
        else:
            assert row["copied"] is None and row["verified"]


def test_small_tables(spark):
    assert proofs(documents(spark, ["x"]).limit(0)).count() == 0
    row, = proofs(documents(spark, ["x"])).collect()
    assert row["leaf"] == row["subroot"] == row["root"] and row["proof_sha256"] == digest("")
