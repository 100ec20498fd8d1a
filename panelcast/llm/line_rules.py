"""Quality rules on words and lines, with removal of lines that a host repeats everywhere.

A line counts as boilerplate of its host when it stands in many of the host's documents:
navigation, licence and footer lines.  These lines are removed, and a document that is depleted
without them is rejected.  All steps are DataFrame functions.

Null texts have no words or lines, null sources form one host, and repeated rows of a document
count as one document, whose removed lines add up.  A document with a null doc_id is judged by its
own text alone and keeps all its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.corpus import read_table, spare_name
from panelcast.llm.storage import written

_BLANKS = " \t\n\x0b\f\r"
_BLANK_RUN = r"[\x20\x09-\x0D]+"


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, although ``body`` names it many times."""
    return F.transform(F.array(value), body)[0]


def word_list(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space."""
    bare = F.btrim(text, F.lit(_BLANKS))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, _BLANK_RUN))


def line_list(text: Column) -> Column:
    """The lines of a text that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_BLANKS)) != "")


def repeated_words(words: Column) -> Column:
    """Number of words inside a 3-word window that the list holds at least twice.

    Windows are compared by 64-bit hashes.  Sorting them with their places puts equal windows
    side by side, so the work is O(n log n) for any text.
    """

    def covered(places: Column) -> Column:
        reach = F.transform(places, lambda at, k: F.coalesce(F.least(F.get(places, k + 1) - at, F.lit(3)), F.lit(3)))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def equal_places(ranked: Column) -> Column:
        same = F.filter(
            ranked,
            lambda x, k: F.coalesce(F.get(ranked, k + 1)["hash"] == x["hash"], F.lit(False))
            | F.coalesce(F.when(k > 0, F.get(ranked, k - 1)["hash"]) == x["hash"], F.lit(False)),
        )
        return F.sort_array(F.transform(same, lambda x: x["at"]))

    def count(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda x, k: F.struct(x.alias("hash"), k.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(_let(ranked, equal_places), covered))

    def windows(own: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(own) - 3), lambda k: F.xxhash64(F.get(own, k), F.get(own, k + 1), F.get(own, k + 2)))

    return _let(words, lambda own: F.when(F.size(own) < 4, 0).otherwise(_let(windows(own), count)))


def text_measures(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (long)."""
    text = F.coalesce("text", F.lit(""))
    lines = line_list(text)
    return docs.select(
        "doc_id",
        _let(
            word_list(text),
            lambda own: F.struct(
                F.size(own).cast("long").alias("n_words"),
                F.length(F.array_join(own, "")).cast("long").alias("word_chars"),
                repeated_words(own).cast("long").alias("n_repeat_words"),
            ),
        ).alias("of_words"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
    ).select("doc_id", "of_words.n_words", "of_words.word_chars", "n_symbols", "n_dup_lines", "of_words.n_repeat_words")


def line_key(line: Column) -> Column:
    """Hash of a line without regard to case and blanks."""
    return F.xxhash64(F.replace(F.replace(F.lower(F.btrim(line, F.lit(_BLANKS))), F.lit(" ")), F.lit("\t")))


def host_lines(docs: DataFrame) -> DataFrame:
    """Every line with a word: host, doc_id, key of the line, and its length."""
    return (
        docs.where("doc_id IS NOT NULL")
        .select(F.coalesce("source", F.lit("")).alias("host"), "doc_id", F.explode(line_list(F.col("text"))).alias("line"))
        .select("host", "doc_id", line_key(F.col("line")).alias("line"), F.length("line").cast("long").alias("length"))
    )


def frequent_lines(lines: DataFrame, min_documents: int, min_share: float) -> DataFrame:
    """Host and line of the lines in at least so many, and such a share, of a host's documents."""
    sizes = lines.select("host", "doc_id").distinct().groupBy("host").agg(F.count("*").alias("documents"))
    return (
        lines.select("host", "line", "doc_id").distinct()
        .groupBy("host", "line").agg(F.count("*").alias("holders"))
        .where(F.col("holders") >= min_documents)
        .join(sizes, "host")
        .where(F.col("holders") >= min_share * F.col("documents"))
        .select("host", "line")
    )


def line_removals(docs: DataFrame, min_documents: int = 20, min_share: float = 0.02, max_removed: float = 0.5) -> DataFrame:
    """What each document with frequent lines loses with them.

    Columns: doc_id, removed (keys of its frequent lines), n_removed_lines, n_removed_chars, and
    depleted: whether these lines hold over ``max_removed`` of the text in its lines.
    """
    lines = written(host_lines(docs), "host-lines")
    frequent = frequent_lines(lines, min_documents, min_share).withColumn("frequent", F.lit(True))
    lost = F.sum(F.when(F.col("frequent"), F.col("length")))
    return (
        lines.join(frequent, ["host", "line"], "left")
        .groupBy("doc_id")
        .agg(
            F.collect_set(F.when(F.col("frequent"), F.col("line"))).alias("removed"),
            F.count("frequent").alias("n_removed_lines"),
            lost.alias("n_removed_chars"),
            (lost > max_removed * F.sum("length")).alias("depleted"),
        )
        .where("n_removed_lines > 0")
    )


def without_frequent_lines(docs: DataFrame, min_documents: int = 20, min_share: float = 0.02, max_removed: float = 0.5) -> DataFrame:
    """The rows and columns of docs, frequent lines cut from the texts, depleted documents left out."""
    names = {c: spare_name(docs, c) for c in ("removed", "depleted")}
    found = line_removals(docs, min_documents, min_share, max_removed).select("doc_id", *[F.col(c).alias(n) for c, n in names.items()])
    removed = F.col(names["removed"])
    kept = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains(removed, line_key(line)))
    text = F.when(removed.isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    joined = docs.join(found, "doc_id", "left").where(~F.coalesce(F.col(names["depleted"]), F.lit(False)))
    return joined.withColumn("text", text).select(*docs.columns)


def apply_line_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document, whether it fails the base rules, what it loses with its host's
    frequent lines, and whether it is kept.

    The base rules reject under 50 words, and over half of all words in repeated windows.
    """
    docs = read_table(spark, data_dir, "documents")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measures = text_measures(docs).withColumn("base_failed", failed)
    found = measures.join(line_removals(docs).drop("removed"), "doc_id", "left")
    return found.select(
        *measures.columns,
        (~F.col("base_failed") & ~F.coalesce("depleted", F.lit(False))).alias("kept"),
        F.coalesce("n_removed_lines", F.lit(0)).alias("n_removed_lines"),
        F.coalesce("n_removed_chars", F.lit(0)).alias("n_removed_chars"),
    )
