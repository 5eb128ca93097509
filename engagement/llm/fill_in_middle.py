"""Texts rearranged so that a language model learns to fill in their middle.

A text of n units (lines, for instance) is cut at two places drawn from its id, and its parts
are written in another order, each behind its mark. The regular expression is made for each
row: counted possessive groups of units capture prefix, middle and suffix in one match and
never step back, however many units a text has.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A line with its end, or a last line without one.
LINE = r"[^\n]*+\n|[^\n]++"
#: Stand before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
SEED = 7


def drawn_numbers(seed: int, doc_id: Column) -> list[Column]:
    """Four numbers below 2^32 that only the seed and the id decide."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]


def _any_mark(marks: tuple[str, str, str]) -> str:
    return "|".join(f"\\Q{mark}\\E" for mark in marks)


def fill_in_middle(
    docs: DataFrame,
    unit: str = LINE,
    marks: tuple[str, str, str] = MARKS,
    share: int = 100,
    suffix_first: int = 50,
    seed: int = SEED,
) -> DataFrame:
    """``doc_id, text, n, form, prefix_chars, middle_chars, output`` of every row of ``docs``.

    ``unit`` is a regular expression that cuts any text into units without a rest. ``share``
    percent of the texts are rearranged: ``psm`` (prefix, suffix, middle) or, ``suffix_first``
    percent of these, ``spm`` (suffix, prefix, middle). The others, empty texts and texts that
    hold a mark are ``plain`` and stay as they are. Null texts are empty, null ids are drawn for
    as one id, and repeated rows stay.
    """
    first, second, chance, order = drawn_numbers(seed, F.col("doc_id"))
    before, after, middle_mark = marks
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("*", F.regexp_count("text", F.lit(unit)).cast("long").alias("n"))
    plain = (F.col("text") == "") | F.col("text").rlike(_any_mark(marks)) | (chance % 100 >= share)
    rows = rows.select(
        "*",
        F.when(plain, "plain").when(order % 100 < suffix_first, "spm").otherwise("psm").alias("form"),
        F.least(first % (F.col("n") + 1), second % (F.col("n") + 1)).alias("start"),
        F.greatest(first % (F.col("n") + 1), second % (F.col("n") + 1)).alias("end"),
    )
    units = [F.concat(F.lit(f"((?:{unit}){{"), count.cast("string"), F.lit("}+)")) for count in (F.col("start"), F.col("end") - F.col("start"))]
    pattern = F.concat(F.lit("\\A"), *units, F.lit("([\\s\\S]*+)"))
    # The text holds no mark, so marks can keep its parts apart.
    cut = F.regexp_replace("text", pattern, F.lit(f"$1{_literal(before)}$2{_literal(before)}$3"))
    rows = rows.select("*", F.when(F.col("form") != "plain", F.split(cut, re.escape(before), -1)).alias("parts"))
    prefix, middle, suffix = (F.col("parts")[k] for k in range(3))
    return rows.select(
        "doc_id",
        "text",
        "n",
        "form",
        F.length(prefix).cast("long").alias("prefix_chars"),
        F.length(middle).cast("long").alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(F.lit(before), prefix, F.lit(after), suffix, F.lit(middle_mark), middle))
        .when(F.col("form") == "spm", F.concat(F.lit(after), suffix, F.lit(before), prefix, F.lit(middle_mark), middle))
        .otherwise(F.col("text"))
        .alias("output"),
    )


def _literal(mark: str) -> str:
    """The mark as a replacement text."""
    return mark.replace("\\", "\\\\").replace("$", "\\$")


def restored_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    parts = F.split(output, _any_mark(marks), -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def transform_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut by lines and rearranged: its form, the lengths of its parts, and
    digests of the output and of the text restored from it."""
    rows = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet"))
    return rows.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
