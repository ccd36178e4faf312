"""Line-first cleaning of web text.

Rules look at each line on its own: a line is removed when it is a menu, has no
sentence punctuation, is mostly symbols, or holds a boilerplate phrase. A
document is rejected when too much of its text goes with those lines, or when
it fails the two checks on the whole text: too few words, or mostly repeated
three-word runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmart.llm.textbatch import SPACE, Words, mix, per_row, slices, windows
from slotmart.session import send_package

# Phrases of page furniture in English, German, French and Spanish, as a case-blind pattern.
BOILERPLATE = (
    r"(?i)all rights reserved|accept (all )?cookies|uses cookies|cookie policy|privacy policy|terms of (use|service)"
    r"|enable javascript|javascript is (disabled|required)|sign up for our|subscribe to our|skip to (main )?content"
    r"|click here|read more$|share (this|on) |powered by|page not found|lorem ipsum"
    r"|alle rechte vorbehalten|cookies (akzeptieren|zulassen)|verwendet cookies|datenschutzerklärung"
    r"|allgemeine geschäftsbedingungen|newsletter abonnieren|zum inhalt springen|hier klicken|weiterlesen$|seite nicht gefunden"
    r"|tous droits réservés|(accepter|utilise) (tous )?(les |des )?cookies|politique de confidentialité|mentions légales"
    r"|conditions d.utilisation|abonnez-vous à|aller au contenu|cliquez ici|lire la suite$|page introuvable"
    r"|todos los derechos reservados|(aceptar|utiliza) (todas )?(las )?cookies|política de (privacidad|cookies)|aviso legal"
    r"|términos (y condiciones|de uso)|suscríbete a|(saltar|ir) al contenido|haz clic aquí|leer más$|página no encontrada"
)

COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, "
    "n_removed_lines long, n_removed_words long, base_failed boolean, kept boolean, cleaned string"
)


def _bytes(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars.encode())] = True
    return table


SYMBOLS = _bytes("#*$%&|<>")
SEPARATORS = _bytes("|>")
STOPS = _bytes(".,;:!?")


def _in_runs(short: np.ndarray, line_row: np.ndarray, least: int) -> np.ndarray:
    """Which lines stand in a run of at least ``least`` short lines of one text."""
    starts = np.flatnonzero(np.diff(short.astype(np.int8), prepend=0) | np.diff(line_row, prepend=-1))
    sizes = np.diff(np.append(starts, len(short)))
    return short & np.repeat(sizes >= least, sizes)


def clean_lines(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    min_words: int = 50,
    max_repeated: float = 0.5,
    min_line_words: int = 8,
    max_menu: float = 0.2,
    max_symbols: float = 0.5,
    max_lost: float = 0.3,
    menu_entry_words: int = 3,
    menu_entries: int = 5,
) -> DataFrame:
    """One row per row of ``docs``: its key, counts over the whole text, the verdict and the cleaned text.

    A line of at least ``min_line_words`` words needs one of ``.,;:!?``. Menu
    separators may be ``max_menu`` of a line's words, symbols ``max_symbols``
    per word. ``menu_entries`` or more lines in a row, each of at most
    ``menu_entry_words`` words and without any of ``.,;:!?``, are a menu with one
    entry per line; lines without a word between them don't end it. ``kept`` is false when more than ``max_lost`` of the words stood
    in removed lines, or the whole text has under ``min_words`` words or more
    than ``max_repeated`` of them in repeated three-word runs.

    NULL and empty texts have no words and are not kept; repeated rows each get
    their row; other columns of ``docs`` are ignored, whatever their names. Lines
    without a word are neither removed nor counted. An empty table gives an
    empty result.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch.column("text"), lower=False)
            n_words = np.diff(words.first)
            data, at = words.data, words.rows
            owner = np.repeat(np.arange(len(n_words)), n_words)

            runs = windows(words.hashes, 3) if len(owner) >= 3 else np.zeros(0, np.uint64)
            runs = runs ^ mix(owner[: len(runs)].astype(np.uint64) + np.uint64(1))
            whole = np.flatnonzero(owner[: len(runs)] == owner[2:]) if len(runs) else np.zeros(0, np.int64)
            _, where, times = np.unique(runs[whole], return_inverse=True, return_counts=True)
            again = whole[times[where] > 1]
            covered = np.zeros(len(owner) + 2, bool)
            for k in range(3):
                covered[again + k] = True
            n_repeat = per_row(covered, words.first)

            newline = np.flatnonzero(data == 10) + 1
            starts = np.unique(np.concatenate((newline[newline < len(data)], at[:-1][np.diff(at) > 0])))
            bounds = np.append(starts, len(data))
            line_row = np.searchsorted(at, starts, side="right") - 1
            in_line = np.searchsorted(words.starts, bounds)
            line_words = np.diff(in_line)
            has_word = line_words > 0
            ends = bounds[1:] - (data[bounds[1:] - 1] == 10)
            same = words.hash_spans(starts, ends) ^ mix(line_row.astype(np.uint64) + np.uint64(1))
            _, first = np.unique(same[has_word], return_index=True)
            repeated = has_word.copy()
            repeated[np.flatnonzero(has_word)[first]] = False

            count = lambda table: per_row(table[data], bounds)
            many = np.maximum(line_words, 1)
            lines = pa.Array.from_buffers(
                pa.large_string(), len(starts), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data.tobytes())]
            )
            furniture = pc.match_substring_regex(lines, BOILERPLATE).to_numpy(zero_copy_only=False).astype(bool)
            bare = count(STOPS) == 0
            menu = np.zeros(len(starts), bool)
            menu[has_word] = _in_runs((bare & (line_words <= menu_entry_words))[has_word], line_row[has_word], menu_entries)
            removed = has_word & (
                furniture
                | menu
                | ((line_words >= min_line_words) & bare)
                | (count(SEPARATORS) > max_menu * many)
                | (count(SYMBOLS) > max_symbols * many)
            )

            by_row = np.searchsorted(line_row, np.arange(len(n_words) + 1))
            lost = per_row(np.where(removed, line_words, 0), by_row)
            stay = np.repeat(~removed, np.diff(bounds))
            left = np.concatenate(([0], np.cumsum(per_row(stay, at))))
            cleaned = pa.Array.from_buffers(
                pa.string(), len(n_words), [None, pa.py_buffer(left.astype(np.int32)), pa.py_buffer(data[stay].tobytes())]
            )
            failed = (n_words < min_words) | (n_repeat > max_repeated * n_words)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key"),
                    *map(
                        pa.array,
                        (
                            n_words.astype(np.int64),
                            per_row(~SPACE[data] & (data & 0xC0 != 0x80), at),
                            per_row(SYMBOLS[data], at),
                            per_row(repeated, by_row),
                            n_repeat,
                            per_row(has_word, by_row),
                            per_row(removed, by_row),
                            lost,
                            failed,
                            ~failed & (lost <= max_lost * n_words),
                        ),
                    ),
                    cleaned,
                ],
                names=[key, *(c.split()[0] for c in COLUMNS.split(", "))],
            )

    send_package(docs.sparkSession)
    return rows.mapInArrow(task, f"`{key}` {key_type}, {COLUMNS}")
