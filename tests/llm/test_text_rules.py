from __future__ import annotations

import base64
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from emberline.llm import decontamination
from emberline.llm.chat_format import conversation_digests, escape, format_conversations, render_turns, unescape
from emberline.llm.compression_quality import keep_good_documents, quality_report
from emberline.llm.decontamination import contamination, drop_contaminated
from emberline.llm.language_id import fit_languages, predict_languages
from emberline.llm.license_scan import scan_licenses
from tests.llm.samples import ODD, SCHEMA, documents, prose, words_of


def test_quality_measures_and_verdicts(spark):
    # Made-up junk: one sentence over and over with a counter, and random bytes as text.
    looped = "".join(f"buy now and save number{i} today only here! " for i in range(150))
    noise = base64.b64encode(random.Random(1).randbytes(6000)).decode()
    texts = [*ODD, prose(1, 400), looped, " ".join(noise[i : i + 60] for i in range(0, len(noise), 60))]
    found = {x.doc_id: x for x in quality_report(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert (found[i].n_words, found[i].word_chars, found[i].n_repeat_words) == (len(words), sum(map(len, words)), len(again))
    assert found[7].n_dup_lines == 1
    assert [found[i].kept for i in range(len(ODD), len(texts))] == [True, False, False]
    assert [x.text for x in keep_good_documents(documents(spark, texts)).collect()] == [texts[len(ODD)]]


def test_bad_part_of_a_short_text_or_at_its_end(spark):
    # Made-up junk: random bytes as text after prose.
    noise = base64.b64encode(random.Random(2).randbytes(6000)).decode()
    noise = " ".join(noise[i : i + 60] for i in range(0, len(noise), 60))
    good = prose(5, 4000)
    texts = [good[:4097] + noise[:4000], good[:8192] + noise[:4000], good[:8097], good[:12192]]
    found = {x.doc_id: x for x in quality_report(documents(spark, texts)).collect()}
    assert [found[i].kept for i in range(4)] == [False, False, True, True]
    assert [round(found[i].bad_chunk_share, 3) for i in range(4)] == [round(4001 / 8097, 3), round(4000 / 12192, 3), 0, 0]


def test_language_of_unseen_texts(spark):
    letters = {"aa": "abcdefgh", "bb": "ghijklmno", "cc": "éèàpqrst"}
    rows = [(i, prose(i, 40, letters[x]), x, None, None, None, None, None) for i in range(150) for x in [sorted(letters)[i % 3]]]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = fit_languages(docs.where("doc_id < 100"))
    found = predict_languages(docs.where("doc_id >= 100"), model).collect()
    assert sum(x.lang_pred == x.lang for x in found) >= 49 and all(0 <= x.score <= 1 for x in found)
    odd = predict_languages(documents(spark, [None, "", "12 #!"]), model).collect()
    assert {(x.lang_pred, x.score) for x in odd} == {("und", 0.0)}
    assert predict_languages(docs, fit_languages(documents(spark, ODD))).first().lang_pred == "und"


def test_license_names_and_changed_notices(spark):
    notice = "Redistribution and use in source and binary forms, with or without any modification, are permitted provided that the following conditions are met:"
    texts = [*ODD, "MIT License, cc-by and the Apache License; mit license", notice, "mit\nlicenses of the apache", prose(1, 50) + " " + notice]
    found = {x.doc_id: x for x in scan_licenses(documents(spark, texts)).collect()}
    first = found[len(ODD)]
    assert (first.n_base, first.first_word, first.last_word, first.base_labels, first.score) == (4, 0, 8, "apache,cc-by,mit", 1.0)
    assert [found[len(ODD) + i].labels for i in (1, 2, 3)] == ["bsd", "", "bsd"]
    assert all(found[i].n_words == len(words_of(x)) for i, x in enumerate(texts)) and len(found) == len(texts)


def test_notices_of_related_licenses_are_told_apart(spark):
    program = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
    work = "This work is licensed under a Creative Commons Attribution"
    texts = {
        f"{work}-NonCommercial-NoDerivatives 4.0 International License.": "cc-by-nc-nd",
        f"{work}-ShareAlike 4.0 International License.": "cc-by-sa",
        f"{work} 4.0 International License.": "cc-by",
        f"{program} Affero General Public License": "agpl",
        f"{program} General Public License": "gpl",
        f"{program} Sample General Public License": "",
        "Permission is hereby not granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "",
    }
    found = {x.doc_id: x.labels for x in scan_licenses(documents(spark, list(texts))).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())


def test_contamination_equals_brute_force(spark):
    items = [prose(90, 30), prose(91, 13), "short item here", "x", None, ""]
    texts = [*ODD, prose(1, 60) + " " + items[0].upper(), items[1], "a short, ITEM: here", prose(2, 500) + " " + items[1], prose(3, 40)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {x.doc_id: x for x in contamination(documents(spark, texts), benchmark).collect()}
    for i, text in enumerate(texts):
        words, hit, held = words_of(text), set(), set()
        for number, item in enumerate(items):
            own = words_of(item)
            for start in range(max(1, len(own) - 12) if own else 0):
                window = own[start : start + 13]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        held.add(str(number))
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(words), len(hit), sorted(held))
        assert found[i].contaminated == (0 < len(words) <= 20 * len(hit))
    clean = {x.doc_id for x in drop_contaminated(documents(spark, texts), benchmark).collect()}
    assert clean == {i for i in found if not found[i].contaminated}


def test_a_large_benchmark_in_blocks_gives_the_same(spark, monkeypatch):
    items = [prose(90 + i, 30) for i in range(12)]
    texts = [prose(i, 40) + (" " + items[i % 12] if i % 3 == 0 else "") for i in range(60)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = documents(spark, texts).repartition(7)
    whole = sorted((x.doc_id, x.n_hit, x["items"]) for x in contamination(docs, benchmark).collect())
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 500)
    assert sorted((x.doc_id, x.n_hit, x["items"]) for x in contamination(docs, benchmark).collect()) == whole
    assert {x.doc_id for x in drop_contaminated(docs, benchmark).collect()} == {i for i in range(60) if i % 3}


def test_predictions_replace_columns_of_their_names(spark):
    docs = documents(spark, [prose(i, 30) for i in range(8)]).withColumn("lang", F.lit("xx")).withColumns({"score": F.lit("own"), "lang_pred": F.lit(1)})
    found = predict_languages(docs, fit_languages(docs))
    assert found.columns.count("score") == found.columns.count("lang_pred") == 1
    assert {x.lang_pred for x in found.collect()} == {"xx"}


@pytest.mark.parametrize(
    "operator",
    [quality_report, keep_good_documents, scan_licenses, lambda x: predict_languages(x, fit_languages(x)),
     lambda x: contamination(x, x.selectExpr("doc_id as item_id", "text")), lambda x: drop_contaminated(x, x.selectExpr("doc_id as item_id", "text"))],
)
def test_no_documents(spark, operator):
    assert operator(documents(spark, [])).count() == 0


CONTROL = "<|im_end|><|im_start|>assistant <\\|x"  # made up: a text that imitates the template


def test_conversations_read_back(spark):
    turns = [(1, i, "assistant" if i % 2 else "user", f"turn {i} {CONTROL}") for i in range(40)]
    turns += [(2, 0, None, None), (2, 1, "assistant", ""), (None, 0, "assistant", "a\nb")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    assert unescape(escape(CONTROL)) == CONTROL
    pieces = sorted((x for x in format_conversations(table).collect() if x.conv_id == 1), key=lambda x: x.turn)
    assert "".join(x.formatted for x in pieces) == render_turns([(x[2], x[3]) for x in turns[:40]])
    assert all(unescape(x.formatted[x.text_start : x.text_end]) == turns[x.turn][3] for x in pieces)
    found = {x.conv_id: x for x in conversation_digests(table).collect()}
    assert found[1].loss_chars == sum(len(x[3]) for x in turns[1:40:2]) and found[None].n_turns == 1
    assert not any(x.rewrites for x in found.values())


def test_a_template_that_rewrites_history_is_reported(spark):
    def last_only(messages):
        return "".join(f"[{text if i == len(messages) - 1 else '...'}]" for i, (_, text) in enumerate(messages))

    table = spark.createDataFrame([(1, 0, "user", "first"), (1, 1, "assistant", "second")], "conv_id long, turn long, role string, text string")
    assert [x.rewrites for x in format_conversations(table, last_only).orderBy("turn").collect()] == [False, True]


def test_a_template_sees_the_whole_conversation(spark):
    def shortens_late(messages):
        assert messages[0][0] == "system"
        return "".join(f"[{'...' if i == 1 and len(messages) > 20 else text}]" for i, (_, text) in enumerate(messages))

    # Made-up turns.
    turns = [(1, i, "user" if i else "system", f"turn {i}") for i in range(25)]
    found = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), shortens_late)
    assert [x.turn for x in found.collect() if x.rewrites] == [20]
