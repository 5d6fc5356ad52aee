"""License notices in documents, found by an exact set-similarity join.

Texts are cut into overlapping blocks.  A block matches a template if it holds
a given share of the template's distinct words (its containment).  The words of
all templates are put into one order, rarest in the corpus first.  A block and
a template that share enough words then also share one of the template's first
words, so blocks are joined to templates on those alone; sizes and the places of
the shared word in both orders rule out further pairs before the words are
compared in full.  Phrases are templates that must be present whole, and
their words must also stand next to each other.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word of lower-cased text: letters, digits and all characters beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases whose words must stand next to each other, with their labels.
PHRASES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)
#: Usual sentences of license notices, with their labels.
NOTICES = (
    ("agpl", "GNU Affero General Public License"),
    ("apache", "you may not use this file except in compliance with the License"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc0", "the author has waived all copyright and related or neighboring rights to this work"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted"),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
)


def words(text: Column) -> Column:
    """The words of a text in order, A-Z lower-cased; none for NULL."""
    # lower() would turn the Kelvin sign into an ASCII letter; any other sign keeps that word apart.
    plain = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212A"), F.lit("\u2117")))
    return F.array_remove(F.split(plain, BETWEEN_WORDS), "")


def _texts(values: Sequence[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def _in_order(docs: DataFrame, vocabulary: set[str]) -> list[str]:
    """The vocabulary by the number of documents that hold a word, rarest first."""
    held = docs.select(F.explode(F.array_intersect("words", _texts(sorted(vocabulary)))).alias("word"))
    often = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}
    return sorted(vocabulary, key=lambda w: (often.get(w, 0), w))


def find_licenses(docs: DataFrame, phrases: Sequence[tuple[str, str]] = PHRASES,
                  notices: Sequence[tuple[str, str]] = NOTICES, share: float = 0.9,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, places, notices): the licenses that each document names.

    ``places`` lists every place of a phrase as (start, label), with words
    counted from 0.  ``notices`` lists every block that holds at least ``share``
    of the words of a notice, as (start, label, share).  Blocks begin at every
    multiple of the longest template's length and are twice as long, so no
    notice is cut.  Templates are arguments, so they fit on the driver; the
    texts are only read, and one small row for each match is shuffled.

    Every row gives one row, whatever its id.  NULL and empty texts have no
    words and no matches.  Other columns of ``docs`` are ignored.
    """
    split = [(label, re.findall(WORD_PATTERN, text.lower()), least)
             for listed, least in ((phrases, 1.0), (notices, share)) for label, text in listed]
    step = max(len(sequence) for _, sequence, _ in split)
    docs = docs.select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("words"))
    order = _in_order(docs, {w for _, sequence, _ in split for w in sequence})
    place_of = {w: i for i, w in enumerate(order)}

    rare, templates = set(), []
    for number, (label, sequence, least) in enumerate(split):
        ranked = sorted(set(sequence), key=place_of.__getitem__)
        need = math.ceil(least * len(ranked) - 1e-9)
        # A matching block lacks at most len(ranked) - need words, so it holds one of these.
        for place, word in enumerate(ranked[:len(ranked) - need + 1]):
            rare.add(word)
            templates.append(F.struct(
                F.lit(word).alias("word"), F.lit(place).alias("t_place"), F.lit(need).alias("need"),
                F.lit(label).alias("label"), _texts(ranked).alias("t_words"),
                _texts(sequence if number < len(phrases) else []).alias("phrase")))
    template_rows = docs.sparkSession.range(1).select(F.inline(F.array(*templates)))

    # All rows of a document come from one task, so a repeated task gives consistent numbers.
    numbered = docs.withColumn("row", F.monotonically_increasing_id()).withColumn("n_words", F.size("words"))
    blocks = F.transform(F.sequence(F.lit(0), F.greatest(F.col("n_words") - 1, F.lit(0)), F.lit(step)), lambda at: F.struct(
        at.alias("at"), F.slice("words", at + 1, F.lit(2 * step)).alias("words")))
    candidates = F.when(F.arrays_overlap("words", _texts(sorted(rare))), blocks)
    cut = numbered.select("row", "id", "n_words", F.explode_outer(candidates).alias("block"))
    cut = cut.withColumn("b_words", F.array_intersect(_texts(order), "block.words"))
    sharing = cut.select("*", F.posexplode_outer("b_words").alias("b_place", "word")).join(
        F.broadcast(template_rows), "word", "left")

    common = F.array_intersect("b_words", "t_words")
    possible = F.least(F.size("t_words") - F.col("t_place"), F.size("b_words") - F.col("b_place")) >= F.col("need")
    # A pair counts once, at the rarest word that it shares.
    matches = F.when(possible, (F.size(common) >= F.col("need")) & (common[0] == F.col("word")))
    stands = F.filter(F.sequence(F.lit(0), F.least(F.lit(step), F.size("block.words")) - 1), lambda i: F.slice(
        F.col("block.words"), i + 1, F.size("phrase")) == F.col("phrase"))
    at = F.col("block.at")
    places = F.when(matches & (F.size("phrase") > 0), F.transform(stands, lambda i: F.struct(
        (at + i).cast("long").alias("start"), F.col("label").alias("label"))))
    notice = F.when(matches & (F.size("phrase") == 0), F.struct(
        at.cast("long").alias("start"), F.col("label").alias("label"),
        (F.size(common) / F.size("t_words")).alias("share")))
    found = sharing.select("row", "id", "n_words", places.alias("places"), notice.alias("notice")).groupBy("row").agg(
        F.first("id").alias("id"), F.first("n_words").cast("long").alias("n_words"),
        F.sort_array(F.flatten(F.collect_list("places"))).alias("places"),
        F.sort_array(F.collect_list("notice")).alias("notices"))
    return found.select(F.col("id").alias(id_col), "n_words", "places", "notices")
