"""Quality rules from lines that many documents of one host share.

Lines are normalised and hashed, the distinct documents that hold a line are counted per
host, lines above the limits are removed, and documents that lose too much are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagement.llm.native_text import WHITE_SPACE, word_array

#: A line is boilerplate when more distinct texts of its host hold it than both limits say.
MIN_DOCUMENTS = 20
MIN_SHARE = 0.01
#: A document is depleted when less than this share of its words is left.
MIN_LEFT = 0.3


def _line_hash(line: Column) -> Column:
    """Lines that differ only in letter case or white space have one hash."""
    return F.xxhash64(F.lower(F.regexp_replace(F.btrim(line, F.lit(WHITE_SPACE)), "[ \\t\\x0B\\f\\r]+", " ")))


def _lines(docs: DataFrame, host: str) -> DataFrame:
    """One row per document and distinct line: ``doc_id, text_key, host, line, words`` (of all
    places of the line in the text).

    A text's lines are sorted, so the first place of each is known; counting these tells how
    many equal rows the sum of words covers.
    """
    filled = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: x.rlike("[^ \\t\\n\\x0B\\f\\r]"))
    hashed = F.sort_array(F.transform(filled, lambda x: F.struct(_line_hash(x).alias("line"), F.size(word_array(x)).alias("words"))))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col(host).alias("host"), hashed.alias("sorted"))
    marked = F.expr("transform(sorted, (x, i) -> struct(x.line, x.words, i = 0 OR x.line != sorted[i - 1].line AS first))")
    return (
        rows.select("doc_id", "text_key", "host", F.explode(marked).alias("of"))
        .groupBy("doc_id", "text_key", "host", "of.line")
        .agg((F.sum("of.words") / F.count_if("of.first")).cast("long").alias("words"))
    )


def frequent_lines(docs: DataFrame, host: str = "source", min_documents: int = MIN_DOCUMENTS, min_share: float = MIN_SHARE) -> DataFrame:
    """``host, line, documents``: hashes of the lines that more distinct texts of a host hold
    than ``min_documents`` and than ``min_share`` of all its distinct texts.

    Exact copies count once, so that copying a page does not turn it into boilerplate. Counts
    are combined before each shuffle, so a line in a third of all documents is no hot key.
    """
    distinct = _lines(docs, host).groupBy("host", "line", "text_key").agg(F.lit(1).alias("_one"))
    held = distinct.groupBy("host", "line").agg(F.count(F.lit(1)).alias("documents"))
    texts = (
        docs.groupBy(F.col(host).alias("_host"), F.xxhash64("text").alias("text_key"))
        .agg(F.lit(1).alias("_one"))
        .groupBy("_host")
        .agg(F.count(F.lit(1)).alias("_texts"))
    )
    return (
        held.where(F.col("documents") > min_documents)
        .join(texts, F.col("host").eqNullSafe(F.col("_host")))
        .where(F.col("documents") > F.col("_texts") * min_share)
        .select("host", "line", "documents")
    )


def removed_lines(docs: DataFrame, host: str = "source", **limits: float) -> DataFrame:
    """``doc_id, text_key, host, words_removed, lines`` of the documents with frequent lines."""
    found = frequent_lines(docs, host, **limits).select(F.col("host").alias("_host"), F.col("line").alias("_frequent"))
    lines = _lines(docs, host)
    return (
        lines.join(found, lines["host"].eqNullSafe(found["_host"]) & (lines["line"] == found["_frequent"]), "left_semi")
        .groupBy("doc_id", "text_key", "host")
        .agg(F.sum("words").alias("words_removed"), F.collect_set("line").alias("lines"))
    )


def strip_frequent_lines(docs: DataFrame, host: str = "source", **limits: float) -> DataFrame:
    """``docs`` with their frequent lines cut out of ``text``; other texts stay as they are."""
    removed = removed_lines(docs, host, **limits)
    # The caller's columns stand in one struct during the join, so that no name can clash.
    rows = docs.select(F.struct("*").alias("row"))
    same = (
        F.col("row.doc_id").eqNullSafe(F.col("doc_id"))
        & (F.xxhash64("row.text") == F.col("text_key"))
        & F.col("row")[host].eqNullSafe(F.col("host"))
    )
    text = F.col("row.text")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda x: ~F.array_contains("lines", _line_hash(x))), "\n")
    stripped = F.when(F.col("lines").isNull(), text).otherwise(kept)
    return rows.join(removed, same, "left").select(F.col("row").withField("text", stripped).alias("row")).select("row.*")


def text_measures(docs: DataFrame, host: str | None = None) -> DataFrame:
    """Counts of every whole text, for rules on single documents.

    Three-word windows are sorted by their hash, then their place; equal neighbours are
    repeats, confirmed word by word. Null texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    measured = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_key"),
        (F.col(host) if host else F.lit(None)).alias("host"),
        word_array(F.col("text")).alias("_words"),
        F.length(F.translate(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "").alias("_lines"),
    )
    hashed = F.expr(
        """CASE WHEN size(_words) < 3 THEN array() ELSE sort_array(transform(sequence(0, size(_words) - 3),
            i -> struct(xxhash64(_words[i], _words[i + 1], _words[i + 2]) AS hash, i AS place))) END"""
    )
    same = """x.hash = _windows[j].hash
        AND _words[x.place] = _words[_windows[j].place]
        AND _words[x.place + 1] = _words[_windows[j].place + 1]
        AND _words[x.place + 2] = _words[_windows[j].place + 2]"""
    repeated = F.expr(
        f"""transform(filter(_windows, (x, i) -> (i > 0 AND {same.replace("[j]", "[i - 1]")})
            OR (i < size(_windows) - 1 AND {same.replace("[j]", "[i + 1]")})), x -> x.place)"""
    )
    covered = F.expr(
        "size(array_union(array_union(_starts, transform(_starts, s -> s + 1)), transform(_starts, s -> s + 2)))"
    )
    return (
        measured.withColumn("_windows", hashed)
        .withColumn("_starts", repeated)
        .select(
            "doc_id",
            "text_key",
            "host",
            F.size("_words").cast("long").alias("n_words"),
            "word_chars",
            "n_symbols",
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            covered.cast("long").alias("n_repeat_words"),
        )
    )


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document: the rules on its own text, then how much of it
    is left once its source's frequent lines are gone."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measures = text_measures(docs, "source").withColumn("base_failed", failed)
    removed = removed_lines(docs).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("host").alias("_host"), "words_removed")
    left = F.col("n_words") - F.coalesce("words_removed", F.lit(0))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")) & F.col("host").eqNullSafe(F.col("_host"))
    return measures.join(removed, same, "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (left >= MIN_LEFT * F.col("n_words"))).alias("kept"),
        F.coalesce("words_removed", F.lit(0)).cast("long").alias("words_removed"),
    )
