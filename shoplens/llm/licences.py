"""Licence scan: find licence notices in documents.

Runs of words anywhere in a text are compared with a set of notice templates by
the Dice coefficient of their word pairs.  The best run for a template starts
and ends with one of its pairs, so only such runs are compared, and only those
whose number of word pairs lies within the bounds that the coefficient allows.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import saved
from shoplens.llm.sketches import let

# Usual notices by SPDX identifier, as projects and web pages print them.
TEMPLATES: dict[str, list[str]] = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
        "file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the "
        "LICENSE file.",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
        "International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 "
        "International License.",
    ],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the \"Software\"), to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
}


# Word pairs in a block of a text.
BLOCK = 64
# From every pair that a text shares with a template, the run of words that is
# most similar to the template.  A run has at most ``high`` pairs of the template.
# Where too few different ones follow, no run is similar enough.
RUNS = """
    transform(
        filter(
            transform(own, (hit, i) -> struct(
                hit.at as first, filter(slice(own, i + 1, option.high),
                                        next -> next.at < hit.at + 2 * option.high) as next)),
            start -> size(array_distinct(start.next.pair)) >= option.low),
        start -> array_max(transform(start.next, (hit, i) -> transform(
            array(size(array_distinct(slice(start.next.pair, 1, i + 1)))),
            same -> struct(
                2 * same / (hit.at - start.first - i + same + size(option.pairs)) as similarity,
                start.first as first, hit.at as last))[0])))"""


def word_pairs(text: str) -> list[str]:
    """Distinct pairs of neighbouring words, in lower case, without punctuation."""
    words = re.sub(r"[^a-z0-9]+", " ", text.lower()).split()
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def scan(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES,
         similarity: float = 0.8) -> DataFrame:
    """Licences found per document: rows ``(doc_id, licence, similarity,
    passage)``, the best passage for each licence, in lower case and without
    punctuation.  Where passages of several licences overlap, only the most
    similar counts; of equally similar ones, that of the last name.

    A passage may start and end anywhere in a line and run over several.  Its
    pairs that are not in the template count each time they occur.  Null, empty
    and unlicensed texts give no row.  Rows with the same doc_id are reported
    together; other columns are ignored."""
    known = [(name, pairs) for name, texts in templates.items() for pairs in map(word_pairs, texts)]
    # |A| and |B| pairs give a coefficient of at most 2 min(|A|, |B|) / (|A| + |B|).
    ratio = similarity / (2 - similarity)
    bounds = [(math.ceil(ratio * len(pairs)), math.floor(len(pairs) / ratio)) for _, pairs in known]
    # A passage that is similar enough misses at most the share 1 - ratio of a
    # template's pairs, so it has one of any larger part of them.  The longest
    # pairs serve, as they are rare in other texts.
    telling = [sorted(pairs, key=lambda p: (-len(p), p))[:math.floor((1 - ratio) * len(pairs)) + 1]
               for _, pairs in known]
    rare = {max(pair.split(), key=len) for pairs in telling for pair in pairs}
    array = lambda texts: F.array(*map(F.lit, sorted(texts)))
    options = F.array(*[
        F.struct(F.lit(name).alias("licence"), array(pairs).alias("pairs"),
                 array(signs).alias("telling"), F.lit(low).alias("low"), F.lit(high).alias("high"))
        for (name, pairs), signs, (low, high) in zip(known, telling, bounds)])
    words = F.split(F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " ")), " ")
    # Pairs that some template has, with their places in the text.
    hits = let(F.col("words"), lambda w: F.filter(
        F.transform(F.slice(w, 2, F.size(w)), lambda word, i: F.struct(
            i.alias("at"), F.concat_ws(" ", F.get(w, i), word).alias("pair"))),
        lambda hit: hit["pair"].isin(sorted({pair for _, pairs in known for pair in pairs}))))
    own = F.filter("hits", lambda hit: F.array_contains("option.pairs", hit["pair"]))
    found = (docs.select(docs["doc_id"], words.alias("words"))
             .where(F.arrays_overlap("words", array(rare)))
             .select("doc_id", "words", hits.alias("hits"))
             .where(F.exists("hits", lambda hit: hit["pair"].isin(
                 sorted({pair for pairs in telling for pair in pairs}))))
             .withColumn("row", F.monotonically_increasing_id())
             .withColumn("option", F.explode(options)).withColumn("own", own)
             .where((F.size("own") >= F.col("option.low"))
                    & F.arrays_overlap("own.pair", "option.telling"))
             .withColumn("run", F.explode(F.expr(RUNS)))
             .where(F.col("run.similarity") >= similarity)
             .select("row", "doc_id", "option.licence", "run.*", F.expr(
                 "concat_ws(' ', slice(words, run.first + 1, run.last - run.first + 2))")
                 .alias("passage")))
    runs = saved(found, "licence-passages")
    # Overlapping runs share a place, so they meet in a block that both touch.
    touched = runs.withColumn("block", F.explode(F.expr(
        f"sequence(first div {BLOCK}, last div {BLOCK})")))
    names = ("licence", "first", "last", "similarity")
    others = touched.select("row", "block", *[F.col(name).alias(f"other_{name}") for name in names])
    beaten = (touched.join(others.distinct(), ["row", "block"])
              .where("other_licence != licence and other_first <= last and other_last >= first "
                     "and struct(other_similarity, other_licence) > struct(similarity, licence)")
              .select("row", *names).distinct())
    return (runs.join(beaten, ["row", *names], "left_anti").groupBy("doc_id", "licence")
            .agg(F.max(F.struct("similarity", "passage")).alias("best"))
            .select("doc_id", "licence", "best.*"))
