"""Manifests against a tree that is hashed level by level."""

import hashlib

import pytest
from pyspark.sql import functions as F

from scorebook.llm import merkle

ROWS = "doc_id long, lang string, text string, digest int, tree string"


def _h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(leaves):
    """The root of a list of digests, and the siblings of each on its way there."""
    level, proofs, under = list(leaves), [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(level) > 1:
        pairs = [(level[i:i + 2], under[i:i + 2]) for i in range(0, len(level), 2)]
        for digests, members in pairs:
            for k, some in enumerate(members):
                for i in some:
                    proofs[i] += [d for j, d in enumerate(digests) if j != k]
        level, under = [_h("".join(d)) for d, _ in pairs], [sum(m, []) for _, m in pairs]
    return level[0], proofs


def _leaf(values):
    return _h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


@pytest.mark.parametrize("levels", [2, 9])
def test_manifest_equals_trees_hashed_level_by_level(spark, levels):
    sizes = {None: 1, "": 2, "de": 37, "en": 64, "é": 5, "Z": 3}
    rows = [(1000 - i * 7 if lang == "de" else i, lang, None if i == 3 else f"text ü {i}", i, "t") for lang, n in sizes.items() for i in range(n)]
    rows.append(rows[10])
    parts = {lang: sorted((r[0], _leaf(r[:3])) for r in rows if r[1] == lang) for lang in sizes}
    order = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: _tree([leaf for _, leaf in parts[lang]]) for lang in order}
    root, above = _tree([trees[lang][0] for lang in order])
    expected = sorted((i, leaf, trees[lang][0], root, "".join(proof + above[k]), root)
                      for k, lang in enumerate(order) for (i, leaf), proof in zip(parts[lang], trees[lang][1], strict=True))
    built = merkle.manifest(spark.createDataFrame(rows, ROWS).repartition(4), ["doc_id", "lang", "text"], also={"again": F.col("digest")}, block_levels=levels)
    found = built.withColumn("folded", merkle.folded(F.col("leaf"), F.col("witness"))).collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, "".join(a + b for a, b in r.witness), r.folded) for r in found) == expected
    assert sorted(r.again for r in found) == sorted(r[3] for r in rows)


def test_a_changed_row_leads_to_another_root(spark):
    rows = spark.createDataFrame([(i, "en", "a", i, "") for i in range(9)], ROWS)
    changed = merkle.row_digest(F.col("doc_id"), F.concat("text", F.lit("b")))
    built = merkle.manifest(rows, ["doc_id", "text"], also={"changed": changed})
    assert built.where(merkle.folded(F.col("changed"), F.col("witness")) == F.col("root")).count() == 0


def test_single_row_and_empty_table(spark):
    rows = spark.createDataFrame([(1, None, None, 1, "")], ROWS)
    only = merkle.manifest(rows, ["doc_id", "text"]).first()
    assert only.leaf == only.subroot == only.root == _h("1:1-") and only.witness == []
    assert merkle.manifest(rows.where("doc_id > 1"), ["doc_id", "text"]).count() == 0
