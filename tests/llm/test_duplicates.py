from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberline.operators.graph import components
from emberline.llm.line_dedup import CuckooFilter, add_documents, drop_repeated_lines, line_references, remove_documents
from emberline.llm.near_duplicates import (
    central_pairs,
    drawn_pairs,
    keep_one_of_each,
    near_duplicate_classes,
    pairs_by_rare_shingles,
    shared_bands,
    signatures,
    signed_documents,
)
from emberline.llm.repeated_text import CROWD_ROWS, remove_repeats
from tests.llm.samples import LOWER, ODD, documents, prose, words_of


def _kept_after_repeats(texts):
    """Brute force over all 400-byte strings."""
    data = [(x or "").encode() for x in texts]
    seen = Counter(x[i : i + 400] for x in data for i in range(len(x) - 399))
    for x in data:
        gone = np.zeros(len(x), dtype=bool)
        for i in range(len(x) - 399):
            if seen[x[i : i + 400]] > 1:
                gone[i : i + 400] = True
        yield np.frombuffer(x, np.uint8)[~gone].tobytes()


@pytest.mark.parametrize(("seed", "crowd"), [(0, CROWD_ROWS), (1, CROWD_ROWS), (2, 5), (3, 1), (4, 1)])
def test_repeated_text_equals_brute_force(spark, seed, crowd):
    draw = random.Random(seed)
    passages = [prose(seed * 10 + i, 200) for i in range(3)]
    texts = list(ODD)
    for i in range(25):
        start = draw.randrange(600)
        texts.append(prose(i, 10) + draw.choice(passages)[start : start + draw.randint(300, 700)] + prose(i + 50, draw.randint(1, 90)))
    found = {x.doc_id: bytes(x.kept) for x in remove_repeats(documents(spark, texts), crowd).collect()}
    assert [found[i] for i in range(len(texts))] == list(_kept_after_repeats(texts))


def test_lines_leave_and_come_back(spark):
    shared = "This long line stands in many of the documents here"
    texts = [f"own {i}\n  {shared.upper() if i % 2 else shared} \nend" for i in range(6)] + ODD
    docs = documents(spark, texts)
    references = line_references(docs)
    cleaned = {x.doc_id: x for x in drop_repeated_lines(docs, references, report=True).collect()}
    assert [cleaned[i].text for i in range(6)] == [f"own {i}\nend" for i in range(5)] + [texts[5]]
    assert [cleaned[6 + i].text for i in range(len(ODD))] == ODD
    assert cleaned[0].n_lines == 3 and cleaned[0].n_dropped == 1 and cleaned[0].row == "own"
    gone, left = docs.where("doc_id in (1, 5)"), docs.where("doc_id not in (1, 5)")
    after = remove_documents(references, gone, left)
    assert sorted(after.collect()) == sorted(line_references(left).collect())
    assert sorted(add_documents(after, gone).collect()) == sorted(references.collect())
    assert {x.text for x in drop_repeated_lines(left, after).collect()} == {x.text for x in left.collect()}


def test_filter_forgets_what_is_deleted():
    keys = np.random.default_rng(1).integers(0, 256, (6000, 16), dtype=np.uint8)
    known = CuckooFilter(5000)
    assert known.insert(keys[:5000])
    assert known.contains(keys[:5000]).all() and known.contains(keys[5000:]).mean() < 0.01
    known.delete(keys[:2500])
    assert known.contains(keys[2500:5000]).all() and known.contains(keys[:2500]).mean() < 0.01


def test_signatures_estimate_weighted_similarity():
    draw = np.random.default_rng(3)
    errors = []
    for _ in range(80):
        elements = np.sort(draw.integers(1, 2**43, 50).astype(np.uint64))
        one, other = draw.integers(1, 12, 50), draw.integers(1, 12, 50)
        names = signatures(np.tile(elements, 2), np.concatenate([one, other]), np.array([0, 50, 100]))
        errors.append((names[0] == names[1]).mean() - np.minimum(one, other).sum() / np.maximum(one, other).sum())
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.06


def test_classes_equal_brute_force(spark):
    texts = list(ODD)
    for i in range(12):
        base = prose(i, 200).split()
        texts += [" ".join(base), " ".join(base).translate(LOWER), " ".join(base[:90] + ["changed"] + base[91:]), " ".join(base[:100])]
    bags = [Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if (w := words_of(x)) else Counter() for x in texts]
    root = list(range(len(texts)))
    for i, one in enumerate(bags):
        for j, other in enumerate(bags[:i]):
            if one and other and (one & other).total() >= 0.8 * (one | other).total():
                root = [min(root[i], root[j]) if x in (root[i], root[j]) else x for x in root]
    docs = documents(spark, texts)
    found = {x.doc_id: x.class_id for x in near_duplicate_classes(docs).collect()}
    assert [found[i] for i in range(len(texts))] == root
    assert {x.doc_id for x in keep_one_of_each(docs).collect()} == set(root)


def test_near_copies_among_documents_full_of_boilerplate(spark):
    # 442 of 500 words are common to all documents (similarity 0.78); two neighbours share 12 more (0.82).
    shared = prose(1000, 442)
    texts = [f"{shared} {prose(2000 + i // 2, 12)} {prose(3000 + i, 46)}" for i in range(400)]
    found = {x.doc_id: x.class_id for x in near_duplicate_classes(documents(spark, texts)).collect()}
    assert found == {i: i - i % 2 for i in range(400)}


def test_near_copies_whose_rare_words_many_others_share(spark):
    # Each text has one of 12 passages and one of 12 others; only the two texts that share both are similar (0.82, else 0.78).
    start, middle = prose(1000, 215), prose(1001, 215)
    texts = [f"{start} {prose(2000 + i // 24, 12)} {middle} {prose(2100 + i // 2 % 12, 12)} {prose(3000 + i, 46)}" for i in range(288)]
    found = {x.doc_id: x.class_id for x in near_duplicate_classes(documents(spark, texts)).collect()}
    assert found == {i: i - i % 2 for i in range(288)}


def _variants(count: int) -> list[str]:
    """An original of 100 words and texts that differ from it in two words: 0.81 similar to it, under 0.8 to each other."""
    draw, original = random.Random(count), prose(5000, 100).split()
    texts = [" ".join(original)]
    for i in range(count):
        one, other = draw.randrange(5, 45), draw.randrange(55, 95)
        texts.append(" ".join(f"new{i}" if at in (one, other) else word for at, word in enumerate(original)))
    return texts


def test_variants_meet_their_original(spark):
    found = near_duplicate_classes(documents(spark, _variants(600))).collect()
    assert sum(x.class_id == 0 for x in found) >= 0.99 * len(found)


def test_compared_pairs_grow_with_the_group(spark):
    counts = []
    for size in (300, 1200):
        docs = documents(spark, _variants(size)[1:])
        signed = signed_documents(docs)
        shared = shared_bands(signed.select(F.col("doc_id").alias("doc"), "bands"))
        single = docs.select(F.col("doc_id").alias("doc"), F.col("doc_id").alias("class"))
        counts.append((central_pairs(shared).count() + drawn_pairs(shared, single).count(), pairs_by_rare_shingles(single, docs).count()))
        assert shared.count() <= 32 * size
    (bands, rare), (more_bands, more_rare) = counts
    assert more_bands < 5 * bands and more_rare < 5 * rare


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100, 140)] + [(7, 9), (9, 7)], "a long, b long")
    assert {x.node: x.root for x in components(links).collect() if x.node != x.root} == {i: 100 for i in range(101, 141)} | {9: 7}


@pytest.mark.parametrize("operator", [remove_repeats, near_duplicate_classes, lambda x: drop_repeated_lines(x, line_references(x))])
def test_no_documents(spark, operator):
    assert operator(documents(spark, [])).count() == 0
