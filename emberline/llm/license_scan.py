"""Find license names and license notices by diagonal voting.

Every pair of neighbouring words of every document is joined to the places
where the templates hold that pair. Pairs of one true copy share the same
difference between document position and template position, their diagonal, so
counting by diagonal finds copies without comparing texts. An inserted or
missing word shifts the diagonal; strong neighbouring diagonals are merged
again before a span is accepted. A few words may differ in a notice, but not
those that say which license it is or what it grants: they must stand unchanged
on one diagonal. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.sources.tables import read_table

#: Names that count wherever their words stand one after another.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening words of license notices, at most 64 each, with the label and the words that must stand unchanged: another
#: word among them makes it another license or takes the permission back.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": (
        "mit",
        "permission is hereby granted free of charge to any person",
    ),
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license": (
        "apache",
        "licensed under the apache license version 2 0",
    ),
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": (
        "gpl",
        "under the terms of the gnu general public license",
    ),
    "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license": (
        "agpl",
        "under the terms of the gnu affero general public license",
    ),
    "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license": (
        "lgpl",
        "under the terms of the gnu lesser general public license",
    ),
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": (
        "bsd",
        "are permitted provided that the following conditions are met",
    ),
    "this source code form is subject to the terms of the mozilla public license v 2 0": (
        "mpl",
        "subject to the terms of the mozilla public license v 2 0",
    ),
    "this work is licensed under a creative commons attribution 4 0 international license": (
        "cc-by",
        "licensed under a creative commons attribution 4 0",
    ),
    "this work is licensed under a creative commons attribution sharealike 4 0 international license": (
        "cc-by-sa",
        "licensed under a creative commons attribution sharealike 4 0",
    ),
    "this work is licensed under a creative commons attribution noderivatives 4 0 international license": (
        "cc-by-nd",
        "licensed under a creative commons attribution noderivatives 4 0",
    ),
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license": (
        "cc-by-nc",
        "licensed under a creative commons attribution noncommercial 4 0",
    ),
    "this work is licensed under a creative commons attribution noncommercial sharealike 4 0 international license": (
        "cc-by-nc-sa",
        "licensed under a creative commons attribution noncommercial sharealike 4 0",
    ),
    "this work is licensed under a creative commons attribution noncommercial noderivatives 4 0 international license": (
        "cc-by-nc-nd",
        "licensed under a creative commons attribution noncommercial noderivatives 4 0",
    ),
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": (
        "isc",
        "for any purpose with or without fee is hereby granted",
    ),
    "this is free and unencumbered software released into the public domain": (
        "unlicense",
        "free and unencumbered software released into the public domain",
    ),
}
#: A diagonal of a notice counts from so many pairs on; merged diagonals lie at most so many words apart.
STRONG_PAIRS = 3
MAX_SHIFT = 4
#: Share of a notice's pairs that a span must hold.
MIN_COVERAGE = 0.8

_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _pair_bits(template: str, phrase: str) -> int:
    """The word pairs of a phrase as bits at their places in the template."""
    before, _, _ = f" {template} ".partition(f" {phrase} ")
    return ((1 << phrase.count(" ")) - 1) << len(before.split())


def template_pairs(spark: SparkSession) -> DataFrame:
    """Every word pair of the templates with its position: a few hundred rows, fixed by the lists above."""
    templates = [
        F.struct(F.lit(text).alias("template"), F.lit(label).alias("label"), F.lit(kind).alias("is_phrase"), F.lit(_pair_bits(text, fixed)).cast("long").alias("fixed"))
        for kind, texts in ((True, {x: (label, x) for x, label in PHRASES.items()}), (False, NOTICES))
        for text, (label, fixed) in texts.items()
    ]
    listed = spark.range(1).select(F.inline(F.array(*templates))).withColumn("words", F.split("template", " "))
    return listed.select("*", F.posexplode("words").alias("place", "first")).where(F.col("place") < F.size("words") - 1).select(
        "template", "label", "is_phrase", "fixed", "place", "first", F.get("words", F.col("place") + 1).alias("second"),
        (F.size("words") - 1).alias("pairs"),
    ).withColumn("pair", F.xxhash64("first", "second"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License names and notices of every document, one row per input row.

    ``n_base`` counts the places of license names, ``first_word`` and
    ``last_word`` are their first and last start in words from 0 (null without
    one). ``base_labels`` come from names alone, ``labels`` also from notices
    found in full or with small changes outside the words that decide the license. ``score`` is the largest part of a
    template found, 0 without a label. A null or empty text has no words.
    Repeated rows and null ids are kept as they are; other columns are ignored.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), _NOT_WORD), "")
    pairs = (
        docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.concat(words, F.array(F.lit(""))).alias("words"))
        .select("doc_id", "row", (F.size("words") - 1).cast("long").alias("n_words"), "words", F.posexplode("words").alias("at", "word"))
        .select("doc_id", "row", "n_words", "at", "word", F.get("words", F.col("at") + 1).alias("next"))
        .withColumn("pair", F.xxhash64("word", "next"))
    )
    known = F.broadcast(template_pairs(docs.sparkSession))
    same = (pairs["pair"] == known["pair"]) & (pairs["word"] == known["first"]) & (pairs["next"] == known["second"])
    document = ["doc_id", "row", "n_words"]
    diagonals = (
        pairs.join(known, same, "left")
        .where((F.col("at") == 0) | F.col("template").isNotNull())
        .groupBy(*document, "template", "label", "is_phrase", "fixed", "pairs", (F.col("at") - F.col("place")).cast("long").alias("diagonal"))
        .agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("found"), F.min("at").alias("start"), F.max("at").alias("end"))
    )
    strong = F.when(F.col("is_phrase"), F.bit_count("found") == F.col("pairs")).otherwise(F.bit_count("found") >= STRONG_PAIRS)
    in_order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("is_phrase") | (F.col("diagonal") - F.lag("diagonal").over(in_order) > MAX_SHIFT)
    template = ["template", "label", "is_phrase", "fixed", "pairs"]
    spans = (
        # A weak diagonal loses its template but keeps its document in the result.
        diagonals.select(*document, "diagonal", "found", "start", "end", *(F.when(strong, F.col(x)).alias(x) for x in template))
        .withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("new").over(in_order))
        .groupBy(*document, *template, "span")
        .agg(F.bit_count(F.bit_or("found")).alias("found"), F.bool_or(F.col("found").bitwiseAND(F.col("fixed")) == F.col("fixed")).alias("named"), F.min("diagonal").alias("diagonal"), F.min("start").alias("start"), F.max("end").alias("end"))
        .withColumn("coverage", F.col("found") / F.col("pairs"))
    )
    whole = F.col("named") & (F.col("coverage") >= MIN_COVERAGE) & (F.col("end") - F.col("start") < 2 * F.col("pairs"))
    label, name = F.when(whole, F.col("label")), F.when(F.col("is_phrase"), F.col("label"))
    base = F.when(F.col("is_phrase"), F.col("diagonal"))
    found = spans.groupBy(*document).agg(
        F.count(base).alias("n_base"),
        F.min(base).alias("first_word"),
        F.max(base).alias("last_word"),
        F.concat_ws(",", F.array_sort(F.collect_set(name))).alias("base_labels"),
        F.concat_ws(",", F.array_sort(F.collect_set(label))).alias("labels"),
        F.coalesce(F.max(F.when(whole, F.col("coverage"))), F.lit(0.0)).alias("score"),
    )
    return found.drop("row")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License names and notices of the whole ``documents`` table."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
