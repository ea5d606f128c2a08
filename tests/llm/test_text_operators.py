"""Decontamination, line de-duplication, packing, quality and licences on small made-up texts, by brute force."""

import collections
import json
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quayside.llm import decontamination, licences, line_dedup, packing, quality

ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "a"), (903, "a"), (904, "word " * 20_000)]


def _words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _marked(text, items, window):
    words, hit, found = _words(text), set(), set()
    for item_id, item in items:
        own = _words(item)
        size = min(window, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(item_id)
    return len(words), len(hit), sorted(found)


def test_benchmark_passages_match_brute_force(spark, documents):
    rng = random.Random(3)
    vocabulary = ["Zwölf", "one", "TWO", "3", "é", "four", "five"]
    make = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, make(n)) for i, n in enumerate([30, 12, 10, 9, 3, 25])] + [(6, None), (7, "?!"), (8, "one two")]
    rows = [(i, make(40).replace(" ", rng.choice([" ", ", ", "\n"]))) for i in range(40)]
    rows += [(50 + i, f"{make(5)} {text} {make(5)}") for i, text in items if text] + ODD
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    out = decontamination.benchmark_hits(documents(rows), benchmark, window=10)
    assert out.columns[-1] == "hits_"
    got = sorted((r.doc_id, r.hits_.n_words, r.hits_.n_hit, list(r.hits_["items"])) for r in out.collect())
    assert got == sorted((i, *_marked(text, items, 10)) for i, text in rows)
    for row in out.filter("hits_.n_hit > 0").collect():
        inside = sum(len(_words(row.text[s.start : s.end])) for s in row.hits_.spans)
        assert inside == row.hits_.n_hit
    clean = decontamination.without_benchmark(documents(rows), benchmark)
    assert clean.columns == documents(rows).columns
    assert sorted(r.doc_id for r in clean.collect()) == sorted(i for i, text in rows if not _marked(text, items, 10)[1])


def test_repeated_lines_match_brute_force(documents):
    rng = random.Random(4)
    common = [f"This made-up line number {i} is long enough to be counted" for i in range(6)]
    rows = []
    for i in range(30):
        lines = [rng.choice(["", "  "]) + rng.choice([str.upper, str])(rng.choice(common)) + "\t" for _ in range(3)]
        rows.append((i, "\n".join([*lines, f"line of document {i} alone, which is also long enough", "short"])))
    rows += ODD
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").lower()
    holders = collections.defaultdict(list)
    for i, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(i)
    out = line_dedup.drop_repeated_lines(documents(rows), min_chars=40, min_docs=5)
    got = collections.Counter((r.doc_id, r.text, r.lines_.total, r.lines_.dropped) for r in out.collect())
    expected = collections.Counter()
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        expected[i, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    assert got == expected and sum(r[3] for r in expected) > 20


@pytest.mark.parametrize("tokens", [1, 5, 1023, 1024, 1025, 5000])
def test_pieces_are_powers_of_two(tokens):
    lengths = packing.piece_lengths(tokens, 1024)
    assert sum(lengths) == tokens and all(n & (n - 1) == 0 and n <= 1024 for n in lengths)
    assert lengths == sorted(lengths, reverse=True) and len(set(lengths) - {1024}) == len([n for n in lengths if n < 1024])


def test_packed_sequences_give_back_every_document(documents):
    texts = ["Zwölf  spaces \n\n and it's <|endoftext|> here", "tabs\t\tand\r\nlines ", "Ünï 漢字 🙂 123,456.78", "plain words only"]
    rows = [*enumerate(texts), *ODD]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    packed = packing.pack_documents(documents(rows), path, capacity=256).collect()
    assert len({r.sequence_id for r in packed}) == len(packed)
    pieces = collections.defaultdict(list)
    for r in sorted(packed, key=lambda r: r.start):
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, dtype="<u4").tobytes())
        if r.doc_id != 903:  # two equal rows share this id
            pieces[r.doc_id] += r.ids
    for i, text in rows:
        if i != 903:
            assert pieces[i] == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    assert packing.pack_documents(documents([]), path).count() == 0


@pytest.mark.parametrize("filler", [" ", "\n", "x", "\u3000", "\t ", "\x1c"])
def test_very_long_runs_keep_their_ids(filler):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = packing.TextEncoder(file.read())
    run = filler * (1_000_000 // len(filler)) if filler in " \nx" else filler * 1000
    for text in (f"a{run}b", f"a{run}", f"{run}b c {run}\n{run}, d"):
        ids = np.frombuffer(encoder.encode(text), dtype="<u4")
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_quality_rules_separate_held_out_texts(spark, documents):
    # Invented prose against lists of repeated or decorated words.
    rng = random.Random(5)
    words = [a + b for a in ("ta", "re", "mi", "so", "lu") for b in ("n", "st", "ra", "de", "k", "m")]
    good = lambda: " ".join(rng.choice(words) for _ in range(25)).capitalize() + "."
    bad = lambda: rng.choice([lambda: "### ".join(rng.choice(words) for _ in range(25)), lambda: (rng.choice(words) + " ") * 25])()
    rows = [(i, good() if i % 3 else bad()) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(None, 1), (5, None)], "doc_id bigint, quality int")
    docs = documents(rows + ODD)
    model = quality.fit_quality(docs, labels, trees=5)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", model.score(F.col("text")).alias("score")).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and model.describe()
    right = sum((scores[i] >= 0.5) == (i % 3 > 0) for i in range(400, 600))
    assert right >= 190
    kept = quality.good_documents(docs, model)
    assert kept.columns == docs.columns and 0 < kept.count() < len(rows)
    assert quality.fit_quality(docs, labels.limit(0)).rules == ()


def test_licence_notices_are_found_and_prose_is_not(documents):
    rng = random.Random(6)
    words = "the of and a to in is it was for on this work under terms use".split() + [f"w{i}" for i in range(80)]
    prose = lambda: " ".join(rng.choice(words) for _ in range(12))
    notices = {0: "Released under the MIT License.", 7: "Licensed under the Apache License, Version 2.0.", 9: "Licensed under CC BY-NC 4.0."}
    rows = [(i, "\n".join([prose(), *([notices[i]] if i in notices else []), prose()])) for i in range(300)] + ODD[:5]
    docs = documents(rows)
    model = licences.fit_licences(licences.paragraphs_of(docs))
    found = licences.find_licences(docs, model)
    assert {(r.doc_id, r.paragraph, r.family) for r in found.collect()} == {(0, 1, "mit"), (7, 1, "apache"), (9, 1, "cc")}
    assert "Python" not in found._jdf.queryExecution().toString()


def test_wrapped_notices_and_reserved_rights_are_found(documents):
    rng = random.Random(7)
    words = "the of and a to in is it was for on this work under terms use".split() + [f"w{i}" for i in range(80)]
    prose = lambda: " ".join(rng.choice(words) for _ in range(12))
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights"""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""
    gpl = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or"""
    narrow = """Permission is hereby granted,
free of charge, to any person
obtaining a copy of this software
and associated documentation files"""
    notices = {3: mit, 5: bsd, 8: gpl, 9: narrow, 12: "All rights reserved."}
    rows = [(i, "\n".join([prose(), *([notices[i]] if i in notices else []), prose()])) for i in range(300)]
    docs = documents([*rows, (400, "They reserved all seats and had rights")])
    found = licences.find_licences(docs, licences.fit_licences(licences.paragraphs_of(docs))).collect()
    expected = [(3, 1, "mit"), (5, 1, "bsd"), (8, 1, "gpl"), (8, 2, "gpl"), (9, 1, "mit"), (12, 1, "reserved")]
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found) == expected


def test_titles_tags_and_narrow_notices_are_found_in_linear_time(documents):
    rng = random.Random(8)
    words = "the of and a to in is it was for on this work under terms use".split() + [f"w{i}" for i in range(80)]
    prose = lambda: " ".join(rng.choice(words) for _ in range(12))
    isc = "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted"
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
    notices = {
        1: ("SPDX-License-Identifier: MIT", "mit"),
        2: ("License: Apache-2.0", "apache"),
        3: ("The MIT License (MIT)", "mit"),
        4: ("GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007", "gpl"),
        5: (isc, "isc"),
        6: ("This is free and unencumbered software released into the public domain.", "unlicense"),
        7: ("Eclipse Public License - v 2.0", "epl"),
        8: (mit.replace(" ", "\n\n"), "mit"),
    }
    rows = [(i, "\n".join([prose(), *(notices[i][:1] if i in notices else []), prose()])) for i in range(300)]
    about = [
        "The committee asked which license the software should have and who holds the rights to it",
        "Drivers must show their licence and ask for permission before they enter",
        "They reserved all seats; copyright was discussed\nat length, and nobody had rights",
    ]
    docs = documents([*rows, *((400 + i, text) for i, text in enumerate(about))])
    model = licences.fit_licences(licences.paragraphs_of(docs))
    found = licences.find_licences(docs, model).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {(i, 1, family) for i, (_, family) in notices.items()}
    assert all(r.probability >= model.cutoff for r in found)
    long = "\n".join([*("a line about some rights" for _ in range(100_000)), mit.replace(" ", "\n")])
    begun = time.monotonic()
    assert [(r.paragraph, r.family) for r in licences.find_licences(documents([(1, long)]), model).collect()] == [(100_000, "mit")]
    assert time.monotonic() - begun < 60
    assert licences.find_licences(documents([]), model).count() == 0


def test_every_notice_has_a_legal_word():
    for family in licences.NOTICES:
        for notice in licences.notices_of(family):
            assert set(licences.LEGAL_WORDS) & set(re.findall(r"\w+", notice.lower()))
