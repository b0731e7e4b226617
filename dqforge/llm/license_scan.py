"""License scans by diagonal voting.

Texts are cut into lower-case words of ASCII digits and letters and all characters beyond ASCII. Every
pair of neighbouring words is hashed and joined to the word pairs of the license templates. A hit at text word t and template
word p lies on the diagonal t - p, so a passage copied from a template gives many hits on one diagonal.
Hits are gathered per diagonal, neighbouring diagonals are merged (a few words more or less shift the rest of a
passage), and the merged span is verified: it counts if it holds at least the template's
``share`` of word pairs, each in its place.

Words are compared besides their hashes, so a hash collision is no hit. The templates have a fixed, small size and are sent to
every task. Only texts with hits, and one row per text, are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """A license text and the share of its word pairs that a passage must hold."""

    label: str
    text: str
    share: float = 0.8


#: Phrases whose every occurrence counts.
PHRASES = (
    Template("mit", "mit license", share=1),
    Template("apache", "apache license", share=1),
    Template("gpl", "general public license", share=1),
)

#: Label, short and long name of the Creative Commons licenses. The version that follows tells "CC BY 4.0" from "CC BY-SA 4.0".
CREATIVE_COMMONS = (
    ("cc-by", "CC BY", "Creative Commons Attribution"),
    ("cc-by-sa", "CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    ("cc-by-nc", "CC BY-NC", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-nc-sa", "CC BY-NC-SA", "Creative Commons Attribution-NonCommercial-ShareAlike"),
    ("cc-by-nc-nd", "CC BY-NC-ND", "Creative Commons Attribution-NonCommercial-NoDerivatives"),
)

#: Notices that licenses ask for or that are in common use.
NOTICES = (
    Template("mit", "released under the MIT License"),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                    "documentation files (the \"Software\"), to deal in the Software without restriction"),
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    Template("gpl-2.0", "licensed under the GNU General Public License, version 2", share=1),
    Template("gpl-3.0", "licensed under the GNU General Public License, version 3", share=1),
    Template("lgpl", "GNU Lesser General Public License", share=1),
    Template("agpl", "GNU Affero General Public License", share=1),
    Template("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                    "that the following conditions are met"),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    Template("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    Template("mit", "The software is provided \"as is\", without warranty of any kind, express or implied, including but not limited to the "
                    "warranties of merchantability"),
    Template("apache-2.0", "distributed under the License is distributed on an \"as is\" basis, without warranties or conditions of any kind, "
                           "either express or implied"),
    Template("bsd", "This software is provided by the copyright holders and contributors \"as is\" and any express or implied warranties"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
                    "as published by the Free Software Foundation"),
    Template("proprietary", "All rights reserved. No part of this publication may be reproduced, distributed, or transmitted in any form"),
    *[Template(label, f"{name} {version}", share=1) for label, *names in CREATIVE_COMMONS for name in names for version in range(1, 5)],
)
#: Pairs of two such words are in every text and vote for nothing.
COMMON = frozenset("a an and any as at be by for from in is it of on or that the this to was with".split())
#: Diagonals this near to the one before belong to the same passage.
DRIFT = 3

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_pairs(text: str) -> list[tuple[int, str, str]]:
    """(place, word, next word) of a template's pairs that count."""
    words = [w for w in re.split(GAPS, text.lower()) if w]
    return [(p, a, b) for p, (a, b) in enumerate(zip(words, words[1:])) if not {a, b} <= COMMON]


def _names(labels: Column) -> Column:
    return F.array_join(F.array_sort(labels), ",")


def template_pairs(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    """Word pairs of the templates with their positions."""
    rows = [(number, *pair) for number, t in enumerate(templates) for pair in word_pairs(t.text)]
    pairs = spark.createDataFrame(rows, "template int, place int, first string, second string")
    return pairs.withColumn("pair", F.xxhash64("first", "second"))


def scan(docs: DataFrame, phrases: Sequence[Template] = PHRASES, notices: Sequence[Template] = NOTICES) -> DataFrame:
    """One row per row of (doc_id, text): word count, phrase places, labels and score.

    ``n_base`` counts the places of all phrases, ``first_word`` and ``last_word`` are the smallest and largest start among
    them (null without any). ``base_labels`` are the phrases' labels, ``labels`` those of phrases and notices, both sorted
    and joined by commas. ``spans`` lists label, first word, last word and share of every verified notice, and ``score`` is 1
    with a phrase, else the largest share (0 without any). Null and empty texts have no words.
    """
    spark = docs.sparkSession
    templates = [*phrases, *notices]
    words = F.array_remove(F.split(F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER), GAPS), "")
    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), words.alias("words"))
    # The row at place 0 always stays, for the count of words; texts without words have one row with a null place.
    at = texts.select("doc_id", "row", F.size("words").alias("n_words"), F.posexplode_outer("words").alias("at", "word"), "words")
    after = F.get("words", F.col("at") + 1)
    at = at.select("doc_id", "row", "n_words", "at", "word", after.alias("next"), F.xxhash64("word", after).alias("pair"))
    pairs = F.broadcast(template_pairs(spark, templates))  # a few hundred rows, fixed by the templates
    same = (at["pair"] == pairs["pair"]) & (at["word"] == pairs["first"]) & (at["next"] == pairs["second"])
    hits = (at.join(pairs, same, "left").where("template IS NOT NULL OR at = 0 OR at IS NULL")
            .select("doc_id", "row", "n_words", "at", "template", "place", (F.col("at") - F.col("place")).alias("diagonal")))

    facts = F.broadcast(spark.createDataFrame(
        [(i, t.label, len(word_pairs(t.text)), i < len(phrases), float(t.share)) for i, t in enumerate(templates)],
        "template int, label string, n_pairs int, phrase boolean, share double"))
    votes = (hits.groupBy("row", "doc_id", "n_words", "template", "diagonal")
             .agg(F.collect_set("place").alias("places"), F.min("at").alias("start"), (F.max("at") + 1).alias("end"))
             .join(facts, "template", "left"))
    by_diagonal = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > F.when(F.col("phrase"), 0).otherwise(DRIFT), F.lit(True))
    passages = (votes.withColumn("new", apart.cast("int"))
                .withColumn("passage", F.sum("new").over(by_diagonal))
                .groupBy("row", "doc_id", "n_words", "template", "label", "n_pairs", "phrase", "share", "passage")
                .agg((F.size(F.array_distinct(F.flatten(F.collect_list("places")))) / F.col("n_pairs")).alias("found"),
                     F.min("start").alias("start"), F.max("end").alias("end")))
    good = F.col("found") >= F.col("share")
    base, notice = good & F.col("phrase"), good & ~F.col("phrase")
    return (passages.groupBy("row", "doc_id", "n_words").agg(
        F.count(F.when(base, 1)).alias("n_base"), F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"),
        _names(F.collect_set(F.when(base, F.col("label")))).alias("base_labels"),
        _names(F.collect_set(F.when(good, F.col("label")))).alias("labels"),
        F.coalesce(F.max(F.when(base, F.lit(1.0)).when(notice, F.col("found"))), F.lit(0.0)).alias("score"),
        F.array_sort(F.collect_list(F.when(notice, F.struct("start", "end", "label", "found")))).alias("spans"))
        .select("doc_id", F.col("n_words").cast("long").alias("n_words"), "n_base", F.col("first_word").cast("long").alias("first_word"),
                F.col("last_word").cast("long").alias("last_word"), "base_labels", "labels", "score", "spans"))


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of all documents."""
    return scan(spark.read.parquet(f"{folder}/documents.parquet"))
