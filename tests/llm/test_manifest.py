from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from emberline.llm.manifest import document_proofs, path_digest
from tests.llm.samples import ODD, documents, prose


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row, text) -> str:
    values = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in values))


def _tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root and, per leaf, its siblings from the bottom up."""
    paths, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            run = place // 3 * 3
            paths[leaf] += [nodes[i] for i in range(run, min(run + 3, len(nodes))) if i != place]
            at[leaf] = place // 3
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 3, "b": 4, "é": 1, "big": 260, "": 82}, {f"s{i}": i % 5 + 1 for i in range(90)}])
def test_proofs_equal_plain_trees(spark, sizes):
    texts = ([*ODD] + [f"{prose(i, 5)}\n{i}" for i in range(sum(sizes.values()))])[: sum(sizes.values())]
    names = [name for name, size in sizes.items() for _ in range(size)]
    lookup = F.element_at(F.array(*map(F.lit, names)), (F.col("doc_id") + 1).cast("int"))
    docs = documents(spark, texts).withColumn("source", lookup).withColumn("received", F.translate("text", "\n", ""))
    rows = docs.collect()
    subroots, proofs, leaf_of = {}, {}, {x.doc_id: _leaf(x, x.text) for x in rows}
    order = sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))
    for source in order:
        members = sorted(x.doc_id for x in rows if x.source == source)
        subroots[source], paths = _tree([leaf_of[i] for i in members])
        proofs |= dict(zip(members, paths, strict=True))
    root, upper = _tree([subroots[x] for x in order])
    found = document_proofs(docs.repartition(6), "received").withColumn("proof", path_digest(F.col("path"))).collect()
    assert len(found) == len(rows)
    source_of, text_of = {x.doc_id: x.source for x in rows}, {x.doc_id: x.text for x in rows}
    for x in found:
        source = source_of[x.doc_id]
        assert (x.leaf, x.subroot, x.root) == (leaf_of[x.doc_id], subroots[source], root)
        assert x.proof == digest(*proofs[x.doc_id], *upper[order.index(source)])
        assert x.verified == (x.folded_root == root) == ("\n" not in (text_of[x.doc_id] or ""))


def test_repeated_rows_and_no_documents(spark):
    assert document_proofs(documents(spark, [])).count() == 0
    twice = documents(spark, ["a", "b"])
    found = document_proofs(twice.unionByName(twice)).collect()
    assert len(found) == 4 and all(x.verified for x in found)
