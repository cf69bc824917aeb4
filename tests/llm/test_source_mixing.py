from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from emberline.llm.source_mixing import BLOCK_WORDS, MOST, SHARE, WEIGHTS, apportion, mix_documents
from tests.llm.samples import ODD, documents, prose


def _targets(sizes: dict) -> dict:
    """Share out by weight, stop sources at their limit, and share out the rest again."""
    order = sorted(sizes, key=lambda x: (x is None, (x or "").encode()))
    weight = {x: WEIGHTS[i % len(WEIGHTS)] for i, x in enumerate(order)}
    target, left, total = {}, set(order), SHARE * sum(sizes.values())
    while True:
        rest = total - sum(target.values())
        part = {x: rest * weight[x] / sum(weight[y] for y in left) for x in left}
        over = {x for x in left if part[x] > MOST * sizes[x]}
        if not over:
            return target | part
        target |= {x: MOST * sizes[x] for x in over}
        left -= over


def _corpus(spark, repeat=1):
    texts = [prose(i, 5 + i * 13 % 400) for i in range(300)] * repeat + ODD
    names = ["news", "web", "Étude", "z", "", "web", "web"]
    docs = documents(spark, texts)
    source = F.when(F.col("doc_id") % 11 != 10, F.element_at(F.array(*map(F.lit, names)), (F.col("doc_id") % len(names) + 1).cast("int")))
    return docs.withColumn("source", source), texts


@pytest.mark.parametrize("shard_words", [1_000_000, 5000])
def test_sources_come_near_their_targets(spark, shard_words):
    docs, texts = _corpus(spark)
    rows = mix_documents(docs, shard_words=shard_words).collect()
    assert sorted(x.doc_id for x in rows) == list(range(len(texts)))
    assert all(x.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[x.doc_id] or "")) for x in rows)
    assert all(0 <= x.taken <= MOST * x.size for x in rows)
    sizes, taken = {}, {}
    for x in rows:
        sizes[x.source] = sizes.get(x.source, 0) + x.size
        taken[x.source] = taken.get(x.source, 0) + x.taken
    want = _targets(sizes)
    shards = 1 + sum(sizes.values()) // shard_words
    for x in rows:
        assert x.source_size == sizes[x.source] and x.target == pytest.approx(want[x.source])
    for source, words in taken.items():
        assert abs(words - want[source]) <= BLOCK_WORDS * (2 + shards), source
    # Few documents are cut: the others are taken whole, some times over.
    assert sum(x.taken % max(1, x.size) > 0 for x in rows) <= 2 * (len(sizes) + shards)


def test_reruns_agree_whatever_the_partitions(spark):
    docs, _ = _corpus(spark)
    first = sorted(mix_documents(docs, shard_words=5000).collect())
    assert first == sorted(mix_documents(docs.repartition(7, "text"), shard_words=5000).collect())
    other = mix_documents(docs, shard_words=5000, seed=1).collect()
    assert {(x.doc_id, x.taken) for x in other} != {(x.doc_id, x.taken) for x in first}


def test_seats_go_to_the_highest_quotients(spark):
    claims = spark.createDataFrame([("a", 53.0), ("b", 24.0), ("c", 23.0)], "party string, votes double")
    seats = claims.select("party", apportion(claims, "votes", F.lit(7), ties=["party"]).alias("n")).collect()
    won = {"a": 0, "b": 0, "c": 0}
    for _ in range(7):
        best = max(won, key=lambda x: {"a": 53, "b": 24, "c": 23}[x] / (2 * won[x] + 1))
        won[best] += 1
    assert {x.party: x.n for x in seats} == won


def test_odd_corpora(spark):
    assert mix_documents(documents(spark, [])).count() == 0
    assert [x.taken for x in mix_documents(documents(spark, [None, "", " "])).collect()] == [0, 0, 0]
    rows = mix_documents(documents(spark, ["one two three"]).unionByName(documents(spark, ["one two three"]))).collect()
    assert [(x.doc_id, x.size) for x in rows] == [(0, 3), (0, 3)]
