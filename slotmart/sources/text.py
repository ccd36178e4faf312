"""Tables as tab-separated text files, written and read without loss.

One line per row, columns in declared order: the text format that database
servers export and import by default. ``\\N`` stands for NULL, so NULL and empty
text stay apart. Backslashes, tabs, line breaks and NUL characters inside values
are written as a backslash and a letter, so a line is always a whole row and
Spark can split large files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NULL = "\\N"
# The character after the backslash, for each character that is not written as it is.
ESCAPES = {"\\": "\\", "\t": "t", "\n": "n", "\r": "r", "\0": "0"}


def _escaped(value: Column) -> Column:
    out = value.cast("string")
    for char, letter in ESCAPES.items():
        out = F.replace(out, F.lit(char), F.lit("\\" + letter))
    return F.coalesce(out, F.lit(NULL))


def _unescaped(field: Column) -> Column:
    # Fields are cut at tabs, so a tab can first stand for every backslash that was
    # written as two; each backslash left then starts another escape.
    text = F.replace(field, F.lit("\\\\"), F.lit("\t"))
    for char, letter in ESCAPES.items():
        if char not in "\\\t":
            text = F.replace(text, F.lit("\\" + letter), F.lit(char))
    text = F.regexp_replace(text, r"\\(?!t)", "")
    text = F.translate(F.replace(text, F.lit("\\t"), F.lit("\\")), "\t\\", "\\\t")
    return F.when(field != NULL, F.when(F.contains(field, F.lit("\\")), text).otherwise(field))


def write_text(table: DataFrame, path: str) -> None:
    """Write every row of ``table`` as a line of text."""
    table.select(F.concat_ws("\t", *[_escaped(F.col(c)) for c in table.columns]).alias("value")).write.text(path)


def read_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """The rows of text files, every column as text.

    Columns missing at the end of a line are NULL, further ones are ignored.
    """
    fields = spark.read.option("lineSep", "\n").text(path).select(F.split("value", "\t").alias("f"))
    # As one struct that is then unfolded, a line is split and read once, however
    # often later filters and conversions use its columns.
    values = F.struct(*[_unescaped(F.get("f", F.lit(i))).alias(c) for i, c in enumerate(columns)])
    return fields.select(F.inline(F.array(values)))
