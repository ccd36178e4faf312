import re
import textwrap

from slotmart.llm.licences import TEMPLATES, find_licences


def pairs(text):
    words = re.sub(r"[^\w]+|_+", " ", text.lower()).split()
    return set(zip(words, words[1:], strict=False))


def test_dice_over_lines(spark):
    # Notices reworded for this test.
    texts = [
        "Some text here.\nLicensed under the Apache License, Version 2.0.\nMore of it.",
        "RELEASED  under the MIT license",
        "Licensed under CC BY-NC 4.0.\nLicensed under CC BY-NC 4.0!",
        "This work is now licensed under the GNU General Public License, version 3.",
        "rights", "", None, "one two three " * 9000, "All rights reserved.",
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, licence string")
    want = {}
    for i, t in enumerate(texts):
        for line in {*(t or "").split("\n"), t or ""}:
            score = lambda x, a=pairs(line): 2 * len(a & pairs(x)) / max(len(a) + len(pairs(x)), 1)
            best = max((score(x), name) for name, ts in TEMPLATES.items() for x in ts)
            if best[0] >= 0.85:
                want[i, best[1]] = max(best[0], want.get((i, best[1]), 0))
    got = {(r.doc_id, r.licence): r.dice for r in find_licences(docs).collect()}
    assert got.keys() == want.keys() and len(got) == 5
    assert all(abs(got[k] - want[k]) < 1e-9 for k in got)
    assert find_licences(docs.limit(0)).count() == 0


def test_notices_anywhere_in_a_text(spark):
    # Owners and the words around the notices are made up for this test.
    full = {name: max(ts, key=len) for name, ts in TEMPLATES.items()}
    wrapped = textwrap.fill(" ".join(full["MIT"].split()).replace("<year> <copyright holders>", "2021 Example Inc."), 40)
    texts = {
        "Copyright 2020 Example Inc. Licensed under the Apache License, Version 2.0.": {("Apache-2.0", 1)},
        "Copyright 2024 Example. All rights reserved.": {("all-rights-reserved", 1)},
        "We grew it here.\n" * 50 + wrapped + "\nMore words follow.": {("MIT", 1)},
        TEMPLATES["MIT"][3]: {("MIT", 1)},
        "Some words first. This Source Code Form is subject to\nthe terms of the Mozilla Public\nLicense, v. 2.0. And more.": {("MPL-2.0", 1)},
        "Licensed under CC BY 4.0. Text. Licensed under CC BY 4.0. And: licensed under CC BY-SA 4.0.": {("CC-BY-4.0", 2), ("CC-BY-SA-4.0", 1)},
        "The licence was reserved under all rights; version 4 0 was licensed.": set(),
    }
    docs = spark.createDataFrame(list(enumerate([*texts, *full.values()])), "doc_id long, text string")
    found = find_licences(docs).collect()
    for i, want in enumerate(texts.values()):
        assert {(r.licence, r.n_notices) for r in found if r.doc_id == i} == want
    for i, name in enumerate(full, len(texts)):
        assert [r.dice for r in found if r.doc_id == i and r.licence == name] == [1.0]
