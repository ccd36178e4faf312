"""Find licence notices in documents.

A notice can be a sentence or a full licence text, share a line with other words
or run over several. So each text is normalised (lower case, words only) and any
stretch of its words can match a template: by the Dice coefficient of their
pairs of neighbouring words, where a pair that occurs more than once counts as
often as in both.

A text can only match if it has one of a few words, worked out from the
templates; others are passed over before they are split. Of the rest, only the
places of pairs that templates have go on, and a stretch is looked at only where
enough of them lie close together. All of it is Spark SQL functions.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce
from operator import or_
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Common wordings of licence notices, by licence. The full texts follow from their files.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation the rights "
        "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
        "to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "BSD-3-Clause": ["Licensed under the 3-Clause BSD License.", "Use of this source code is governed by a BSD-style license."],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0."],
    "all-rights-reserved": ["All rights reserved."],
}
for _file in sorted((Path(__file__).parent / "licence_texts").glob("*.txt")):
    TEMPLATES.setdefault(_file.stem, []).append(_file.read_text(encoding="utf-8"))


def _pairs(text: Column) -> Column:
    """The pairs of neighbouring words of a normalised text, in order."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b))


def _required(pairs: list[str], threshold: float) -> set[str]:
    """Words of which every text that matches a template with these pairs has at least one.

    A match shares at least threshold / (2 - threshold) of the pairs. So words
    that occur in all pairs but fewer than that share cannot all be absent. Long
    templates take the long words that occur most, so that few are needed.
    """
    left, words = list(pairs), set()
    while left and len(left) >= len(pairs) * threshold / (2 - threshold) - 1e-9:
        often = Counter(w for p in left for w in set(p.split(" ")))
        word = max(often, key=lambda w: (len(w) > 6, often[w], len(w), w) if len(pairs) > 100 else (len(w), w))
        words.add(word)
        left = [p for p in left if word not in p.split(" ")]
    return words


def _stretches(hits: Column, n: Column, threshold: float) -> Column:
    """The best stretch from each place where one can match a template of ``n`` pairs.

    ``hits`` are the places of the template's pairs in a text, in order, each with
    ``back`` and ``next``: a stretch that reaches from there to this place has the
    pair once more than the template. A start is passed over if the place before
    it can only add to every stretch.
    """
    need = F.ceil(n * F.lit(threshold / (2 - threshold)) - 1e-9).cast("int")
    reach = F.floor(n * F.lit((2 - threshold) / threshold) + 1e-9).cast("int")

    def start(h: Column, i: Column) -> Column:
        before = F.get(hits, i - 1)
        adds = F.coalesce((before.at == h.at - 1) & (before.next >= before.at + reach), F.lit(False))
        return F.when(~adds & (F.get(hits, i + need - 1).at - h.at < reach), F.struct(h.at.alias("at"), i.alias("i")))

    def best(s: Column) -> Column:
        inside = F.filter(F.slice(hits, s.i + 1, reach), lambda h: (h.at < s.at + reach) & (h.back < s.at))
        dice = lambda h, k: F.lit(2.0) * (k + 1) / (n + h.at - s.at + 1)
        return F.array_max(F.transform(inside, lambda h, k: F.struct(dice(h, k).alias("dice"), (k + 1).alias("shared"), s.at.alias("start"), h.at.alias("end"))))

    return F.transform(F.filter(F.transform(hits, start), lambda s: s.isNotNull()), best)


def find_licences(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.85, templates: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per key and licence found: ``licence``, the best ``dice`` and ``n_notices``, how many separate stretches match.

    Where stretches overlap, the one that shares most pairs with its template is
    the notice, then the one with the higher Dice coefficient, then the first
    name. NULL and empty texts have none; texts of one word have no word pairs
    and match nothing. Rows that repeat a key are taken together. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    wanted = [(i, name, t) for i, (name, t) in enumerate((name, t) for name, ts in (templates or TEMPLATES).items() for t in ts)]
    # Worked out once and put into the query as a small table; its size is that of the template list.
    known = [(r.i, r.licence, r.pairs) for r in spark.createDataFrame(wanted, "i int, licence string, text string").select("i", "licence", _pairs(F.col("text")).alias("pairs")).collect()]
    parts = [(pair, i, times, len(pairs), name) for i, name, pairs in known for pair, times in Counter(pairs).items()]
    table = spark.createDataFrame(parts, "pair string, template int, times int, n int, licence string")
    table = F.broadcast(table.groupBy("pair").agg(F.collect_list(F.struct("template", "times", "n", "licence")).alias("templates")))

    words = sorted(set().union(*(_required(pairs, threshold) for _, _, pairs in known)))
    words = [w for w in words if not any(other != w and other in w for other in words)]

    # Taken out of an array, a value is worked out once and not again in every condition.
    texts = docs.select(F.col(key).alias("key"), F.explode(F.array(F.lower(text))).alias("whole"))
    texts = texts.where(reduce(or_, (F.contains("whole", F.lit(w)) for w in words))).withColumn("row", F.monotonically_increasing_id())
    places = texts.select("key", "row", F.posexplode(_pairs(F.col("whole"))).alias("at", "pair")).join(table, "pair")
    # All places of a pair in a text, then for each template how far back its share of them reaches.
    places = places.groupBy("row", "pair").agg(F.first("key").alias("key"), F.first("templates").alias("templates"), F.sort_array(F.collect_list("at")).alias("at"))
    places = places.select("row", "key", "at", F.inline("templates"))
    other = lambda i, none: F.coalesce(F.get("at", i), F.lit(none))
    hit = F.transform("at", lambda a, i: F.struct(a.alias("at"), other(i - F.col("times"), -1).alias("back"), other(i + F.col("times"), 2**31 - 1).alias("next")))
    hits = places.groupBy("row", "template").agg(
        F.first("key").alias("key"), F.first("licence").alias("licence"), F.first("n").alias("n"), F.sort_array(F.flatten(F.collect_list(hit))).alias("hits")
    )
    found = hits.select("row", "key", "licence", F.explode(_stretches(F.col("hits"), F.col("n"), threshold)).alias("s")).where(F.col("s.dice") >= threshold)
    order = F.struct((-F.col("s.shared")).alias("less"), (-F.col("s.dice")).alias("off"), "licence", F.col("s.start").alias("start"), F.col("s.end").alias("end"))
    rows = found.groupBy("row").agg(F.first("key").alias("key"), F.sort_array(F.collect_set(order)).alias("all"))
    apart = F.aggregate(
        "all",
        F.slice("all", 1, 0),
        lambda kept, s: F.when(F.exists(kept, lambda k: (k.start <= s.end) & (s.start <= k.end)), kept).otherwise(F.concat(kept, F.array(s))),
    )
    notices = rows.select("key", F.inline(apart))
    return notices.groupBy(F.col("key").alias(key), "licence").agg((-F.min("off")).alias("dice"), F.count(F.lit(1)).alias("n_notices"))
