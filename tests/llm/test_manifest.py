"""The Merkle manifest against trees built plainly in memory; all rows are made up."""

import zlib
from hashlib import sha256

import numpy as np
import pytest

from cartwright.llm import manifest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"


def h(text):
    return sha256(text.encode()).hexdigest()


def leaf_of(row, text):
    values = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The root over ``nodes`` and each node's siblings level by level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place // 16 * 16
            proofs[i].append((nodes[run:place], nodes[place + 1:run + 16]))
        nodes = [h("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
        at = [place // 16 for place in at]
    return nodes[0], proofs


def expected(rows):
    trees = {}
    for row in rows:
        trees.setdefault((row.source is not None, (row.source or "").encode()), []).append(row)
    for tree in trees.values():
        tree.sort(key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf_of(r, r.text)))
    below = {name: climb([leaf_of(r, r.text) for r in tree]) for name, tree in trees.items()}
    root, above = climb([below[name][0] for name in sorted(below)])
    out = []
    for name, more in zip(sorted(below), above):
        subroot, proofs = below[name]
        for row, proof in zip(trees[name], proofs):
            path, text = proof + more, row.text
            if row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 5 == 0 and text:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            folded = leaf_of(row, text)
            for left, right in path:
                folded = h("".join([*left, folded, *right]))
            siblings = "".join(d for left, right in path for d in left + right)
            out.append((row.doc_id, leaf_of(row, row.text), subroot, root, h(siblings), folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, "b": 17}, {None: 3, "": 1, "é": 300, "z": 40, "big": 4500}])
def test_proofs_equal_trees_built_in_memory(spark, tmp_path, sizes):
    rows, doc_id = [], 0
    for source, size in sizes.items():
        for i in range(size):
            doc_id += 7
            rows.append((doc_id, None if i % 11 == 3 else f"Text É {i % 50}" * (i % 4), "en" if i % 3 else None, source,
                         None if i % 5 else i))
    rows += [(None, "No id", None, "a", 1), rows[0], rows[0]]
    spark.createDataFrame(rows, COLUMNS).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = manifest.document_manifest(spark, str(tmp_path)).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified").collect()
    assert sorted(map(tuple, got), key=str) == expected(spark.createDataFrame(rows, COLUMNS).collect())


def test_no_rows_give_no_proofs(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    assert manifest.document_manifest(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("levels", [1, 2, 3, 4])
def test_every_node_has_its_own_place(levels):
    for leaves in {1, 2, 16 ** (levels - 1), max(1, 16 ** (levels - 1) - 5), max(1, 16 ** (levels - 1) // 3)}:
        if leaves > 16 ** (levels - 1):
            continue
        places = np.concatenate([
            manifest.addresses(levels, leaves, depth, np.arange(manifest.parents(leaves, levels - 1 - depth)))
            for depth in range(levels)])
        assert places[0] == 0 and sorted(places) == list(range(manifest.node_count(levels, leaves)))


def test_subtrees_of_half_height_lie_together():
    lower = manifest.addresses(4, 4096, 3, np.arange(16))
    assert manifest.addresses(4, 4096, 2, np.array([0])) + 1 == lower[0]
    assert list(np.diff(lower)) == [1] * 15
