"""The Merkle tree against a plain one, with trees of one and of many blocks."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tremorlake.llm import manifest, queries

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, at long, tree string"


def _hash(nodes):
    return sha256("".join(nodes).encode()).hexdigest()


def _leaf(row):
    return _hash("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)


def _tree(nodes):
    """The root of ``nodes``, and each node's siblings."""
    where, beside = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        above, spots = [], []
        for i in range(0, len(nodes), 2):
            for a, b in ((i, i + 1), (i + 1, i)):
                if max(a, b) < len(nodes):
                    for leaf in where[a]:
                        beside[leaf].append((b < a, nodes[b]))
                elif a < len(nodes):
                    for leaf in where[a]:
                        beside[leaf].append(None)
            above.append(_hash(nodes[i : i + 2]))
            spots.append([leaf for w in where[i : i + 2] for leaf in w])
        nodes, where = above, spots
    return nodes[0], beside


def _expected(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r[2], []).append((r[0], _leaf(r), r))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([x[1] for x in sorted(groups[g], key=lambda x: x[:2])]) for g in names}
    root, over = _tree([trees[g][0] for g in names])
    out = []
    for g, further in zip(names, over):
        for (_, leaf, r), own in zip(sorted(groups[g], key=lambda x: x[:2]), trees[g][1]):
            node = leaf
            if zlib.crc32(str(r[0]).encode()) % 7 == 0 and r[3] is not None:
                node = _leaf((*r[:3], r[3] + 1, r[4]))
            for other in own + further:
                node = _hash([node] if other is None else [other[1], node] if other[0] else [node, other[1]])
            proof = _hash(o[1] for o in own + further if o)
            out.append((r[0], leaf, trees[g][0], root, proof, node, node == root))
    return sorted(out)


def _rows(n):
    langs = [None, "de", "en", "en", "en", "", "é", "-"]
    rows = [(i, None if i % 9 == 4 else f"s{i % 3}", langs[i % len(langs)], None if i % 5 == 0 else i, "é" * (i % 4) or None) for i in range(n)]
    return rows + rows[3:5]  # repeated rows


@pytest.mark.parametrize("n, block_levels", [(90, 12), (90, 2), (150, 1), (1, 12)])
def test_roots_proofs_and_versions_match_a_plain_tree(spark, n, block_levels):
    rows = _rows(n) if n > 1 else [(7, "a", "en", 3, "")]
    table = [(i, text, lang, source, chars, 1, "x") for i, source, lang, chars, text in rows]
    docs = spark.createDataFrame(table, SCHEMA).repartition(5)
    hit = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    got = manifest.tampered(docs, COLUMNS, {"n_chars": F.col("n_chars") + 1}, hit, block_levels=block_levels).collect()
    made = [(r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root, r.folded_root == r.root) for r in got]
    assert sorted(made) == _expected(rows)
    changed = [r for r in got if r.copied]
    assert changed or n == 1
    assert all(r.copied[-1] == r.folded_root and len(r.copied) == len(r.siblings) + 1 for r in changed)


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert manifest.tampered(docs, COLUMNS, {}, F.lit(False)).count() == 0


def test_documents_of_the_tables_match_a_plain_tree(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select(*COLUMNS).collect()
    got = queries.tampering_audit(spark, f"{data_root}/sf0.001").collect()
    assert sorted(map(tuple, got)) == _expected(list(map(tuple, rows)))
