"""Find licence notices in documents with a trained paragraph classifier.

A sparse logistic regression over word n-grams gives each paragraph a probability for each
licence family and for "no licence". A family is reported only if its probability passes a
cut-off calibrated on ordinary paragraphs and one of the family's notices confirms it by shared
words. Training and scoring are DataFrame operations throughout.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.common import let, stored

#: Customary notices of each licence family, as authors write them; 0 stands for a version number.
NOTICES = {
    "apache": (
        "Licensed under the Apache License, Version 0.0.",
        "Licensed under the Apache License, Version 0.0 (the License); you may not use this file except in compliance with the License.",
        "This project is distributed under the terms of the Apache License 0.0.",
        "Apache License Version 0.0",
    ),
    "bsd": (
        "Use of this source code is governed by a BSD-style license.",
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "BSD 0-Clause License",
    ),
    "cc": (
        "Licensed under CC BY 0.0.",
        "Licensed under CC BY-SA 0.0.",
        "Licensed under CC BY-NC 0.0.",
        "This work is licensed under a Creative Commons Attribution 0.0 International License.",
    ),
    "epl": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 0.0.",
        "Released under the Eclipse Public License.",
        "Eclipse Public License - v 0.0",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 0.",
        "Released under the GNU Lesser General Public License.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "GNU General Public License Version 0",
        "GNU Lesser General Public License Version 0",
        "GNU Affero General Public License Version 0",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
        "Released under the ISC License.",
        "ISC License",
    ),
    "mit": (
        "Released under the MIT License.",
        "This software is licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
        "The MIT License (MIT)",
        "MIT License",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 0.0.",
        "Released under the Mozilla Public License.",
        "Mozilla Public License Version 0.0",
    ),
    "reserved": (
        "All rights reserved.",
        "All rights are reserved.",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain.",
        "Released under the Unlicense.",
    ),
}
#: Short names of licences, as tags in files and package descriptions give them.
SHORT_NAMES = {
    "apache": ("Apache-0.0",),
    "bsd": ("BSD-0-Clause", "BSD"),
    "cc": ("CC-BY-0.0", "CC-BY-SA-0.0", "CC0-0.0"),
    "epl": ("EPL-0.0",),
    "gpl": ("GPL-0.0", "GPLv0", "LGPL-0.0", "AGPL-0.0"),
    "isc": ("ISC",),
    "mit": ("MIT",),
    "mpl": ("MPL-0.0",),
    "unlicense": ("Unlicense",),
}
#: Every notice has one of these words; ordinary paragraphs that train the classifier have none.
LEGAL_WORDS = (
    "license licence licensed copyright permission permitted redistribute redistribution rights reserved identifier"
    " unlicense unencumbered"
).split()
#: Names of licences and their keepers: a text agrees with a notice only if it has those in it.
NAMES = (
    "apache bsd cc cc0 creative eclipse epl gnu gpl gplv0 lgpl agpl isc mit mozilla mpl unlicense unencumbered".split()
)
UNKNOWN = "unknown"


def notices_of(family: str) -> tuple[str, ...]:
    """All notices of a family; tags read ``SPDX-License-Identifier: MIT`` or ``License: MIT``."""
    tags = (f"{kind}: {name}" for name in SHORT_NAMES.get(family, ()) for kind in ("Identifier", "License"))
    return (*NOTICES[family], *tags)


def paragraph_words(text: Column) -> Column:
    """Lower-case words; all digits are one."""
    plain = F.regexp_replace(F.lower(text), r"[0-9]+", "0")
    return F.filter(F.split(plain, r"[^\p{L}0]+"), lambda word: word != "")


def _ngrams(words: Column) -> Column:
    """Single words and pairs of neighbouring words."""

    def with_pairs(words: Column) -> Column:
        after = F.slice(words, 2, F.greatest(F.size(words), F.lit(1)))
        return F.concat(words, F.zip_with(words, after, lambda a, b: F.concat_ws(" ", a, b)))

    return let(words, with_pairs)


class LicenceModel(NamedTuple):
    """Weights of the n-grams that matter (``term``, ``weights`` by family), biases, and the calibrated cut-off."""

    families: tuple[str, ...]
    weights: dict[str, tuple[float, ...]]
    biases: tuple[float, ...]
    cutoff: float


def paragraphs_of(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``paragraph`` (from 0) and ``text`` of each line that isn't blank."""
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    return docs.select("doc_id", F.posexplode(lines).alias("paragraph", "text")).filter(r"text rlike '\\S'")


def _agreement(text: Column, notice: Column) -> Column:
    """Share of a notice's terms that a text has; none if it lacks the licence's name."""
    names = F.array_intersect(notice, F.array(*map(F.lit, NAMES)))
    share = F.size(F.array_intersect(text, notice)) / F.size(notice)
    return F.when(F.size(F.array_except(names, text)) == 0, share).otherwise(0.0)


def _words(notice: str) -> list[str]:
    """What ``paragraph_words`` gives for a notice."""
    return re.findall(r"[^\W\d_]+0?|0", notice.lower())


def _notice_terms(notice: str) -> Column:
    """Distinct words of a notice; if they are few, their order counts too."""
    words = _words(notice)
    pairs = [" ".join(pair) for pair in zip(words, words[1:])] if len(notice.split()) < 5 else []
    return F.array(*map(F.lit, dict.fromkeys(words + pairs)))


#: Words to look at from where a notice begins: more than the longest notice has.
WINDOW = 10 + max(len(_words(notice)) for family in NOTICES for notice in notices_of(family))


def _terms_of_family(family: Column) -> Column:
    """The terms of each notice of a family."""
    terms = F.array().cast("array<array<string>>")
    for name in NOTICES:
        terms = F.when(family == name, F.array(*map(_notice_terms, notices_of(name)))).otherwise(terms)
    return terms


def wrapped_passages(docs: DataFrame) -> DataFrame:
    """Each line that may begin a notice ending in a later one, as the words of a ``passage``, and those ``before`` it.

    A passage is the end of the line and what follows, across as many lines as a notice could reach;
    each further line in it begins with a line break. Lines are taken apart once and passages are short
    texts, so time and memory grow with a document's length alone.
    """
    apart = F.transform(
        F.split("text", "\n"),
        lambda line, i: let(
            paragraph_words(line),
            lambda words: F.struct(
                i.alias("paragraph"),
                line.alias("text"),
                F.array_join(F.slice(words, 1, WINDOW), " ").alias("head"),
                F.array_join(F.slice(words, F.greatest(F.size(words) - WINDOW + 1, F.lit(1)), WINDOW), " ").alias("tail"),
            ),
        ),
    )

    def passages(lines: Column, heads: Column, tails: Column) -> Column:
        def passage(line: Column, i: Column) -> Column:
            after = F.substring_index(F.array_join(F.slice(heads, i + 2, F.lit(WINDOW)), " \n"), " ", WINDOW)
            found = F.struct(
                line["paragraph"].alias("paragraph"),
                line["text"].alias("text"),
                F.when(i > 0, F.get(tails, i - 1)).otherwise("").alias("before"),
                F.concat(line["tail"], F.lit(" \n"), after).alias("passage"),
            )
            return let(found, lambda x: F.when((i + 1 < F.size(heads)) & x["passage"].rlike(rf"\b(?:{legal})\b"), x))

        return F.array_compact(F.transform(lines, passage))

    legal = "|".join(LEGAL_WORDS)
    lines = F.filter(apart, lambda line: line["head"] != "")
    rows = let(lines, lambda x: let(x["head"], lambda heads: let(x["tail"], lambda tails: passages(x, heads, tails))))
    told = F.col("text").rlike(f"(?i){legal}") & F.col("text").contains("\n")
    return docs.filter(told).select("doc_id", F.explode(rows).alias("row")).select("doc_id", "row.*")


def wrapped_notices(docs: DataFrame, reported: Callable[[Column], Column], confirmed: float) -> DataFrame:
    """Notices that begin in one line and end in a later one, at the line where they begin.

    ``reported`` gives the classifier's verdict on words, as an array of one or none.
    """

    def words(text: Column) -> Column:
        return F.filter(F.split(text, r"\s+"), lambda word: word != "")

    here = F.col("passage")
    around = F.struct(
        _ngrams(words(here)).alias("here"),
        _ngrams(words(F.concat_ws(" ", "before", here))).alias("previous"),
        _ngrams(words(F.regexp_replace(here, r"^[^\n]*", ""))).alias("next"),
        F.transform(F.split(here, "\n"), lambda line: _ngrams(words(line))).alias("lines"),
    )

    def best(around: Column) -> Column:
        def begins(notice: Column) -> Column:
            share = _agreement(around["here"], notice)
            return (
                (share >= confirmed)
                & (share > _agreement(around["next"], notice))
                & (share >= _agreement(around["previous"], notice))
                & ~F.exists(around["lines"], lambda line: _agreement(line, notice) >= confirmed)
            )

        own = _terms_of_family(F.col("verdict.family"))
        # A line that holds a notice by itself is reported already.
        alone = F.exists(own, lambda notice: _agreement(around["lines"][0], notice) >= confirmed)
        begun = F.array_max(F.transform(F.filter(own, begins), lambda notice: _agreement(around["here"], notice)))
        return F.when(~alone, begun)

    return (
        wrapped_passages(docs)
        .select("*", F.explode(reported(words(here))).alias("verdict"))
        .withColumn("agreement", let(around, best))
        .filter("agreement is not null")
        .select("doc_id", "paragraph", "verdict.family", "verdict.probability", "agreement", "text")
    )


def _templates(spark: SparkSession) -> DataFrame:
    rows = [(family, notice) for family in NOTICES for notice in notices_of(family)]
    values = F.array(*(F.struct(F.lit(family).alias("family"), F.lit(notice).alias("notice")) for family, notice in rows))
    return spark.range(1).select(F.inline(values))


def _probabilities(scores: Column) -> Column:
    def normal(powers: Column) -> Column:
        total = F.aggregate(powers, F.lit(0.0), lambda a, b: a + b)
        return let(total, lambda total: F.transform(powers, lambda x: x / total))

    def shifted(scores: Column) -> Column:
        return let(F.array_max(scores), lambda top: F.transform(scores, lambda x: F.exp(x - top)))

    return let(let(scores, shifted), normal)


def fit_licences(background: DataFrame, max_rows: int = 4_000, false_alarms: float = 0.001, penalty: float = 0.001) -> LicenceModel:
    """Learn the families from ``NOTICES`` and "no licence" from ordinary paragraphs (``text``).

    Notices are varied by leaving out words and adding others around them, so that shortened and
    wrapped ones are known too. At most
    about ``max_rows`` paragraphs serve as background, chosen by a hash of their text; those with
    words of licences are left out. Half of them train, and on the other half the cut-off
    is set so that at most the share ``false_alarms`` would be reported.
    """
    spark = background.sparkSession
    templates = _templates(spark)
    words = paragraph_words(F.col("text"))
    legal = F.array(*map(F.lit, LEGAL_WORDS))
    hashed = F.xxhash64("text")
    share = min(1.0, max_rows / max(1, background.count()))
    plain = (
        background.filter(F.pmod(hashed, F.lit(1_000_000_000)) < share * 1_000_000_000)
        .select("text")
        .distinct()  # a line that many documents repeat counts once
        .select(words.alias("words"), F.pmod(hashed, F.lit(2)).alias("half"))
        .filter(~F.arrays_overlap("words", legal))
    )
    varied = templates.select("family", F.explode(F.sequence(F.lit(0), F.lit(39))).alias("draw"), paragraph_words(F.col("notice")).alias("words"))
    left = F.filter("words", lambda word, i: (F.col("draw") == 0) | (F.pmod(F.xxhash64(word, i, "draw"), F.lit(10)) > 0))
    # Every other variant stands inside an ordinary paragraph, as wrapped notices do.
    around = plain.filter("half = 0").groupBy((F.pmod(F.xxhash64("words"), F.lit(20)) * 2 + 1).alias("draw")).agg(F.min("words").alias("around"))
    placed = F.when(
        F.col("around").isNotNull(), F.concat(F.slice("around", 1, 12), left, F.slice("around", 13, 12))
    ).otherwise(left)
    rows = stored(
        varied.join(around, "draw", "left").select("family", placed.alias("words"), F.lit(0).alias("half")).union(
            plain.select(F.lit(UNKNOWN), "words", F.col("half").cast("int"))
        ),
        "licence-sample",
    )
    families = (*sorted(NOTICES), UNKNOWN)
    label = F.array_position(F.array(*map(F.lit, families)), F.col("family")).cast("double") - 1
    featured = rows.select("half", label.alias("label"), _ngrams(F.col("words")).alias("terms")).coalesce(1)
    vocabulary = CountVectorizer(inputCol="terms", outputCol="features", minDF=2.0, binary=True, vocabSize=20_000)
    counted = vocabulary.fit(featured.filter("half = 0"))
    lasso = LogisticRegression(family="multinomial", elasticNetParam=1.0, regParam=penalty, maxIter=40, tol=1e-4, standardization=False)
    fitted = lasso.fit(counted.transform(featured.filter("half = 0")))
    found = fitted.coefficientMatrix.toArray()  # one row a label that occurs
    weights = {
        term: tuple(float(x) for x in found[:, i]) for i, term in enumerate(counted.vocabulary) if abs(found[:, i]).max() > 1e-6
    }
    chance = vector_to_array("probability")
    held = fitted.transform(counted.transform(featured.filter("half = 1"))).select(
        (1 - F.element_at(chance, len(families))).alias("any") if len(found) == len(families) else F.lit(0.0).alias("any")
    )
    highest = held.agg(F.percentile("any", 1 - false_alarms)).first()[0]
    return LicenceModel(families[: len(found)], weights, tuple(map(float, fitted.interceptVector)), max(0.5, highest or 0.0))


def find_licences(docs: DataFrame, model: LicenceModel, confirmed: float = 0.7) -> DataFrame:
    """``doc_id``, ``paragraph``, ``family``, ``probability``, ``agreement`` and ``text`` of every licence notice.

    Every non-blank line of ``docs`` (``doc_id``, ``text``) is scored. A notice wrapped over several
    lines, however many, is scored with the words around it and reported at the line where it begins.
    ``agreement`` is the share of a notice's distinct words that is found, for the best notice of
    the family; below ``confirmed`` nothing is reported. Null and empty texts have no notices, repeated
    rows are reported once each, and other columns are not read.

    A paragraph is scored where it lies: words outside the model weigh nothing, so only those in
    it are looked up. Nothing is shuffled.
    """
    schema = ("doc_id", "paragraph", "family", "probability", "agreement", "text")
    terms = list(model.weights)
    if not terms:
        return paragraphs_of(docs).select(
            "doc_id", "paragraph", F.lit("").alias("family"), *(F.lit(0.0).alias(c) for c in schema[3:5]), "text"
        ).limit(0)
    place = F.array(*map(F.lit, terms))
    weights = F.array(*(F.array(*map(F.lit, model.weights[term])) for term in terms))

    def add(total: Column, term: Column) -> Column:
        own = F.get(weights, (F.array_position(place, term) - 1).cast("int"))
        return F.zip_with(total, own, lambda a, b: a + b)

    biases, families = F.array(*map(F.lit, model.biases)), F.array(*map(F.lit, model.families))

    def verdict(chances: Column) -> Column:
        def named(probability: Column) -> Column:
            family = F.get(families, (F.array_position(chances, probability) - 1).cast("int"))
            return F.struct(family.alias("family"), probability.alias("probability"))

        return let(F.array_max(chances), named)

    def judged(known: Column) -> Column:
        return F.when(F.size(known) > 0, let(_probabilities(F.aggregate(known, biases, add)), verdict))

    def reported(words: Column) -> Column:
        # Exploding an array of one verdict or none computes it once and drops the other paragraphs.
        known = F.array_distinct(F.filter(_ngrams(words), lambda term: term.isin(terms)))
        return F.filter(
            F.array(let(known, judged)),
            lambda v: v.isNotNull() & (v["family"] != UNKNOWN) & (v["probability"] >= model.cutoff),
        )

    alone = (
        paragraphs_of(docs)
        .select("doc_id", "paragraph", "text", F.explode(reported(paragraph_words(F.col("text")))).alias("verdict"))
        .select("doc_id", "paragraph", "text", "verdict.*", _ngrams(paragraph_words(F.col("text"))).alias("terms"))
        .withColumn("agreement", F.array_max(F.transform(_terms_of_family(F.col("family")), lambda notice: _agreement(F.col("terms"), notice))))
        .filter(F.col("agreement") >= confirmed)
        .select(*schema)
    )
    return alone.union(wrapped_notices(docs, reported, confirmed))
