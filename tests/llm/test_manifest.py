"""The manifest against a tree that is built in plain Python."""

from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from segmint.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, Row int, node string"


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def row_hash(row):
    values = [None if v is None else str(v).encode() for v in row[:5]]
    return sha256(b"".join(b"-" if v is None else b"%d:%s" % (len(v), v) for v in values)).hexdigest()


def proofs(nodes):
    """Root of ``nodes``, and for each one the hashes to its left and right on every level."""
    paths = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(len(nodes)):
            start = i - i % 8
            for leaf in under[i]:
                paths[leaf].append((nodes[start:i], nodes[i + 1 : start + 8]))
        under = [sum(under[i : i + 8], []) for i in range(0, len(nodes), 8)]
        nodes = [digest(nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def expected(rows):
    """``{(lang, doc_id): (leaf, subroot, root, proof, folded root)}`` of rows whose text is seen in lower case."""
    langs = sorted({row[2] for row in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {}
    for lang in langs:
        members = sorted((row for row in rows if row[2] == lang), key=lambda row: row[0])
        trees[lang] = (members, *proofs([row_hash(row) for row in members]))
    root, tops = proofs([trees[lang][1] for lang in langs])
    found = {}
    for lang, top in zip(langs, tops):
        members, subroot, paths = trees[lang]
        for row, path in zip(members, paths):
            path = path + top
            node = row_hash((*row[:4], row[4] and row[4].lower()))
            for left, right in path:
                node = digest([*left, node, *right])
            proof = digest(part for left, right in path for side in (left, right) for part in side)
            found[lang, row[0]] = (row_hash(row), subroot, root, proof, node)
    return found


def documents(ids_of):
    return [(i, f"s{i % 3}" if i % 7 else None, lang, i % 50, None if i % 11 == 0 else "Ünï text" if i % 2 else "low", 1, "x")
            for lang, ids in ids_of.items() for i in ids]


@pytest.mark.parametrize("ids_of", [
    {"en": [5]},
    {"en": range(8), "fr": [100]},
    {"en": range(0, 1800, 3), None: range(-5, 4), "-": [2**62, -(2**62), 0], "é": range(64 * 5000, 64 * 5000 + 70), "zz": range(9)},
    {f"l{i}": [i] for i in range(20)},
])
def test_manifest_equals_a_plain_tree(spark, ids_of):
    rows = documents(ids_of)
    found = manifest.merkle_manifest(spark.createDataFrame(rows, SCHEMA), manifest.COLUMNS, {"text": F.lower("text")}).collect()
    assert {(r.lang, r.doc_id): (r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root) for r in found} == expected(rows)
    assert len(found) == len(rows) and not any(r.conflicting for r in found)
    texts = {(row[2], row[0]): row[4] for row in rows}
    assert all(r.verified == (texts[r.lang, r.doc_id] in (None, "low")) for r in found)


def test_repeated_rows_share_a_leaf_and_differing_ones_are_not_verified(spark):
    rows = documents({"en": range(20)})
    one = (None, "s", "en", 1, "no id", 1, "x")
    table = spark.createDataFrame([*rows, rows[3], rows[4], one, one, (5, *one[1:])], SCHEMA)
    found = manifest.merkle_manifest(table, manifest.COLUMNS).collect()
    assert len(found) == 21
    assert [r.doc_id for r in found if not r.verified] == [5] == [r.doc_id for r in found if r.conflicting]
    single = manifest.merkle_manifest(spark.createDataFrame([*rows, rows[3]], SCHEMA), manifest.COLUMNS).first()
    assert single.root == expected(rows)["en", 0][2]


def test_empty_table(spark):
    assert manifest.merkle_manifest(spark.createDataFrame([], SCHEMA), manifest.COLUMNS).count() == 0


def test_document_manifest(spark, sf0001):
    found = manifest.document_manifest(spark, sf0001)
    assert [*found.dtypes] == [("doc_id", "bigint"), *((name, "string") for name in (
        "leaf", "subroot", "root", "proof_sha256", "folded_root")), ("verified", "boolean")]
    texts = dict(spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect())
    found = found.collect()
    assert {r.doc_id for r in found} == {*texts} and len(found) == len(texts)
    for r in found:
        changed = crc32(str(r.doc_id).encode()) % 3 == 0 and any("A" <= c <= "Z" for c in texts[r.doc_id] or "")
        assert r.verified != changed and r.verified == (r.folded_root == r.root)
