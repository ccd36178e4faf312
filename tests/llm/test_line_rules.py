import re

import pytest

from slotmart.llm.line_rules import clean_lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    words = WORD.findall(text or "")
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(inside),
    )


def test_counts_and_verdicts(spark):
    # Texts made up for this test.
    word = iter(range(10_000))
    prose = "\n".join(" ".join(f"sail{next(word)}" for _ in range(12)) + ", at noon." for _ in range(9))
    menu = "home | news | sport | contact | about | help\n"
    texts = [
        prose,
        prose + "\n" + menu * 20,
        prose + "\nAll rights reserved.",
        None,
        "",
        " \n\n\t",
        "a b c a b c a",
        "é ü\n\nx\nx\n x\nx",
        "one two three " * 40,
        prose,
        "w" * 300_000 + " end.",
    ]
    docs = spark.createDataFrame([(i, t, True, 1) for i, t in enumerate(texts)], "doc_id long, text string, kept boolean, n_words int")
    got = {r.doc_id: r for r in clean_lines(docs).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(t), i
    assert [got[i].kept for i in range(len(texts))] == [True, False, True, False, False, False, False, False, False, True, False]
    assert got[2].cleaned == prose + "\n" and got[0].cleaned == prose
    assert got[1].n_removed_lines == 20
    assert clean_lines(docs.limit(0)).count() == 0


# Lines made up for these tests.
PROSE = "\n".join(" ".join(f"sail{i}x{k}" for k in range(9)) + ", at noon." for i in range(9))


def test_menu_with_one_entry_a_line(spark):
    menu = "Home\nAbout us\n\nProducts\nOur team\nContact\n"
    poem = "Red leaves\nWhite snow\n"
    texts = [menu + PROSE, menu * 9 + PROSE, poem + PROSE, "Home\nAbout us\nProducts", "Our team\nContact\nHelp", PROSE + "\n" + menu.strip()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r for r in clean_lines(docs).collect()}
    assert [got[i].n_removed_lines for i in range(6)] == [5, 45, 0, 0, 0, 5]
    assert [got[i].kept for i in range(6)] == [True, False, True, False, False, True]
    assert got[0].cleaned.strip() == PROSE and got[2].cleaned == texts[2]


@pytest.mark.parametrize(
    "line",
    [
        "Copyright 2024. All rights reserved.",
        "Diese Seite verwendet Cookies. Mehr in der Datenschutzerklärung.",
        "Tous droits réservés. Mentions légales.",
        "Todos los derechos reservados. Aviso legal.",
    ],
)
def test_boilerplate_by_language(spark, line):
    (row,) = clean_lines(spark.createDataFrame([(1, line + "\n" + PROSE)], "doc_id long, text string")).collect()
    assert row.n_removed_lines == 1 and row.cleaned == PROSE and row.kept
