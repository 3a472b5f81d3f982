"""Finding licence notices in documents.

Sentences are cut into parts at line breaks, colons and semicolons. Every run of
consecutive parts of a sentence is normalised and compared with licence templates by
the Dice coefficient of their word bigrams, so a notice is found on a line of its own
as well as wrapped over several. Runs are only compared where the whole sentence has
enough of a template's bigrams. Most documents are passed over before they are cut
into sentences: any match must contain one of a template's anchor words, which are
chosen so that no text without them shares enough bigrams.

A licence text of several sentences is listed as one template for each of them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from functools import reduce
from itertools import pairwise
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_END = r"(?<=[.!?:;])\s+|\s*\n\s*"
SENTENCE_ENDS = [".", "!", "?"]
LEAST_SIMILARITY = 0.8
SHORT_WORD = 3
# Standard notices by which texts and source files name their licence. Licences and versions whose
# notices differ by few words each have their own, so that the closest one wins.
TEMPLATES = [
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("Apache-2.0", "you may not use this file except in compliance with the License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-3.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 3 as published by the Free Software Foundation."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("LGPL-2.0", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License version 2.1 as published by the Free Software Foundation."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License version 3 as published by the Free Software Foundation."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]


def template_bigrams(text: str) -> list[str]:
    words = re.findall(r"[^\W_]+", text.lower())
    return sorted({f"{a} {b}" for a, b in pairwise(words)})


def anchor_words(bigrams: list[str], least: float = LEAST_SIMILARITY) -> list[str]:
    """Words of which every text as similar as ``least`` has one.

    Such a text shares at least ``least / (2 - least)`` of the bigrams, so it can't
    miss all bigrams of words that occur in more than the others. Short words are
    common and only chosen where the others aren't enough.
    """
    spare = len(bigrams) - ceil(least / (2 - least) * len(bigrams) - 1e-9)
    left, chosen = [set(b.split()) for b in bigrams], []
    while len(left) > 0 and len(bigrams) - len(left) <= spare:
        uses = Counter(w for words in left for w in words)
        chosen.append(max(uses, key=lambda w: (len(w) > SHORT_WORD, uses[w] * len(w), w)))
        left = [words for words in left if chosen[-1] not in words]
    return chosen


def _has_any(text: Column, words: list[str]) -> Column:
    """Whether a lower-case text contains one of the words; short ones must stand alone."""
    short = [w for w in words if len(w) <= SHORT_WORD]
    alone = [text.rlike(rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(short)})(?![\p{{L}}\p{{N}}])")] if short else []
    return reduce(lambda a, b: a | b, [text.contains(w) for w in words if len(w) > SHORT_WORD] + alone)


def _once(value: Column) -> Column:
    """The value as a generated column: filters on it then use it and don't compute it anew."""
    return F.explode(F.array(value))


def _bigrams(text: Column) -> Column:
    """The distinct word bigrams of a text; none if it has fewer than two words."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    pairs = lambda w: F.transform(F.sequence(F.lit(1), F.size(w) - 1), lambda i: F.concat_ws(" ", w[i - 1], w[i]))
    return _with(words, lambda w: F.when(F.size(w) > 1, F.array_distinct(pairs(w))).otherwise(F.array().cast("array<string>")))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def license_notices(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = LEAST_SIMILARITY) -> DataFrame:
    """``doc_id, sentence, license, similarity, notice`` for every licence notice.

    ``sentence`` counts the parts of sentences from 0 within the document and is the
    notice's first. The most similar template names the licence; ties go to the first
    name. Of runs of parts that overlap, the most similar one is the notice, and the
    shorter one of equals. Null and empty texts have no notice, and repeated rows each
    give their own. Templates of one word can't be found.
    """
    known = [(name, grams) for name, text in templates if (grams := template_bigrams(text))]
    anchors = sorted({w for _, grams in known for w in anchor_words(grams, least)})
    anchors = [w for w in anchors if not any(o != w and o in w and len(o) > SHORT_WORD for o in anchors)]
    listed = F.array(*[F.struct(F.lit(name).alias("name"), F.array(*map(F.lit, grams)).alias("bigrams")) for name, grams in known])
    reach = (2 - least) / least

    lower = docs.select("doc_id", "text", _once(F.lower("text")).alias("lower"))
    parts = lower.where(_has_any(F.col("lower"), anchors)).select("doc_id", _once(F.split("text", PART_END)).alias("parts"))
    places = F.sequence(F.lit(0), F.size("parts") - 1)
    starts = F.filter(places, lambda i: (i == 0) | F.right(F.get("parts", i - 1), F.lit(1)).isin(SENTENCE_ENDS))
    begun = parts.select("doc_id", "parts", _once(starts).alias("starts"))
    end = lambda k: F.coalesce(F.get("starts", k + 1), F.size("parts"))
    cut = F.transform("starts", lambda s, k: F.struct(s.alias("start"), F.slice("parts", s + 1, end(k) - s).alias("parts")))
    sentences = begun.select("doc_id", F.explode(cut).alias("s")).select("doc_id", "s.start", "s.parts")
    some = sentences.select("*", _once(F.lower(F.array_join("parts", " "))).alias("lower")).where(_has_any(F.col("lower"), anchors))
    sized = some.select("doc_id", "start", "parts", _once(_bigrams(F.col("lower"))).alias("bigrams"))
    size = F.size("bigrams")
    within = lambda t: F.size(F.array_intersect("bigrams", t["bigrams"])) * reach >= F.size(t["bigrams"]) - 1e-9
    fitting = lambda t: (F.size(t["bigrams"]) <= size * reach) & ((F.size("parts") > 1) | (size <= F.size(t["bigrams"]) * reach))
    near = sized.select("doc_id", "start", "parts", _once(F.filter(F.filter(listed, fitting), within)).alias("near")).where(F.size("near") > 0)

    # A run of several parts has at most as many words as the longest template can be like, counting repeated ones twice.
    most = F.ceil(F.array_max(F.transform("near", lambda t: F.size(t["bigrams"]))) * reach * 2).cast("int")
    counts = F.transform("parts", lambda p: F.size(F.split(F.trim(p), r"\s+")))
    counted = near.select("*", _once(most).alias("most"), _once(counts).alias("counts"))
    lengths = lambda i: F.sequence(F.lit(1), F.least(F.size("parts") - i, "most"))
    short = lambda i, n: (n == 1) | (F.aggregate(F.slice("counts", i + 1, n), F.lit(0), lambda a, b: a + b) <= F.col("most"))
    runs = F.transform(
        F.sequence(F.lit(0), F.size("parts") - 1),
        lambda i: F.transform(F.filter(lengths(i), lambda n: short(i, n)), lambda n: F.struct(i.alias("at"), n.alias("length"))),
    )

    def compared(run: Column) -> Column:
        unlike = lambda own, t: -2.0 * F.size(F.array_intersect(own, t["bigrams"])) / (F.size(own) + F.size(t["bigrams"]))
        named = lambda own: F.array_min(F.transform("near", lambda t: F.struct(unlike(own, t).alias("unlike"), t["name"].alias("name"))))
        best = _with(_bigrams(F.array_join(F.slice("parts", run["at"] + 1, run["length"]), " ")), named)
        return F.struct(best["unlike"].alias("unlike"), run["length"].alias("length"), run["at"].alias("at"), best["name"].alias("name"))

    alike = F.array_sort(F.filter(F.transform(F.flatten(runs), compared), lambda r: r["unlike"] <= -least))
    matches = counted.select("doc_id", "start", "parts", _once(alike).alias("alike")).where(F.size("alike") > 0)
    apart = lambda a, b: (a["at"] + a["length"] <= b["at"]) | (b["at"] + b["length"] <= a["at"])
    chosen = F.aggregate(
        "alike", F.slice("alike", 1, 0), lambda kept, r: F.when(F.forall(kept, lambda k: apart(k, r)), F.concat(kept, F.array(r))).otherwise(kept)
    )
    return matches.select("doc_id", "start", "parts", F.explode(chosen).alias("best")).select(
        "doc_id",
        (F.col("start") + F.col("best.at")).alias("sentence"),
        F.col("best.name").alias("license"),
        (-F.col("best.unlike")).alias("similarity"),
        F.array_join(F.slice("parts", F.col("best.at") + 1, F.col("best.length")), "\n").alias("notice"),
    )
