"""Rule-based document quality: repetition inside a text, boilerplate across a host.

The main path is built from Spark SQL functions only.  Counts inside a document are array
expressions, so no text is shuffled; the cross-document part moves 8-byte line hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime.llm.text import let, lower_ascii, read_table, row_key, strip_blanks, word_chars, words
from leadtime.session import ensure_checkpoint_dir

SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: Copies of each boilerplate line hash, so a line found in every document joins in slices.
SLICES = 32


def repeated_window_words(tokens: Column) -> Column:
    """How many words lie in a window of five that occurs twice or more in ``tokens``.

    The first occurrence counts too.  Texts without a repeated window, nearly all of them,
    stop after comparing the number of distinct windows; only the others are sorted.
    """
    def windows(hashes: Column) -> Column:
        return F.transform(
            F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))),
            lambda first, i: F.xxhash64(first, *[F.get(hashes, i + k) for k in range(1, WINDOW)]))

    def repeated_starts(ordered: Column) -> Column:
        def same(entry, other):
            return F.coalesce(entry["h"] == F.get(ordered, other)["h"], F.lit(False))
        return F.array_sort(F.transform(
            F.filter(ordered, lambda entry, i: same(entry, i - 1) | same(entry, i + 1)),
            lambda entry: entry["i"]))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def count(found: Column) -> Column:
        by_hash = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(
            let(let(by_hash, repeated_starts), covered))

    hashes = F.transform(tokens, lambda word: F.xxhash64(word))
    return let(let(hashes, windows), count).cast("long")


def document_statistics(text: Column) -> dict[str, Column]:
    """Per-document counts by name; a null text counts as an empty one."""
    text = F.coalesce(text, F.lit(""))

    def repeated_lines(lines: Column) -> Column:
        return F.size(lines) - F.size(F.array_distinct(lines))

    lines = F.filter(F.split(text, "\n"), lambda line: F.char_length(strip_blanks(line)) > 0)
    counts = let(words(text), lambda tokens: F.struct(
        F.size(tokens).cast("long").alias("n_words"),
        repeated_window_words(tokens).alias("n_repeat_words")))
    return {
        "counts": counts,
        "word_chars": word_chars(text).cast("long"),
        "n_symbols": (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": let(lines, repeated_lines).cast("long"),
    }


def boilerplate_lines(docs: DataFrame, passing: DataFrame, host: str, max_host_documents: int,
                      max_host_percent: float) -> DataFrame:
    """The lines that their host repeats too often: ``row_key``, their ``positions`` and ``chars`` in words.

    A line is compared without case and outer blanks.  Exact copies of a text count as one
    document, so a copied page doesn't turn its own lines into boilerplate.  The first occurrence
    in a document of ``passing`` (``row_key``) is spared: of many near copies one stays whole.
    """
    # Texts are parsed once; what is counted and joined afterwards are hashes.
    lines = (docs.select("doc_id", row_key("doc_id", "text").alias("row_key"), F.xxhash64("text").alias("text_key"),
                         F.xxhash64(host).alias("host_key"), F.posexplode(F.split("text", "\n")).alias("position", "line"))
             .select("doc_id", "row_key", "text_key", "host_key", "position", word_chars(F.col("line")).alias("chars"),
                     F.xxhash64("host_key", lower_ascii(strip_blanks(F.col("line")))).alias("line_key"))
             .where("chars > 0").checkpoint())
    hosts = docs.groupBy(F.xxhash64(host).alias("host_key")).agg(F.count(F.lit(1)).alias("host_documents"))
    limit = F.greatest(F.lit(max_host_documents), F.col("host_documents") * F.lit(max_host_percent / 100))
    frequent = (lines.groupBy("line_key", "text_key").agg(F.min("host_key").alias("host_key"))
                .groupBy("line_key").agg(F.count(F.lit(1)).alias("documents"), F.min("host_key").alias("host_key"))
                .where(F.col("documents") > max_host_documents)
                .join(hosts, "host_key").where(F.col("documents") > limit)
                .select("line_key", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias("slice")))
    found = (lines.withColumn("slice", F.pmod("row_key", F.lit(SLICES)).cast("int"))
             .join(frequent, ["line_key", "slice"])
             .select("line_key", "doc_id", "row_key", "position", "chars").checkpoint())
    first = (found.join(passing, "row_key", "left_semi")
             .groupBy("line_key").agg(F.min(F.struct("doc_id", "row_key", "position")).alias("first"))
             .select("first.row_key", "first.position"))
    # A repeated row has the same key: count each of its lines once.
    return (found.join(first, ["row_key", "position"], "left_anti")
            .groupBy("row_key", "position").agg(F.max("chars").alias("chars"))
            .groupBy("row_key").agg(F.collect_list("position").alias("positions"), F.sum("chars").alias("chars")))


def quality_verdicts(docs: DataFrame, host: str = "source", min_words: int = 10,
                     max_repeat_percent: int = 20, max_host_documents: int = 100, max_host_percent: float = 1,
                     min_left_percent: int = 10) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``kept``, ``row_key`` and ``frequent_lines``.

    ``base_failed`` marks texts of fewer than ``min_words`` words or with more than
    ``max_repeat_percent`` percent of words in repeated windows.  A document is kept when it
    passes and at least ``min_left_percent`` percent of its characters remain after removing
    its ``frequent_lines``: those found in more than ``max_host_documents`` different texts of its
    host, and in more than ``max_host_percent`` percent of them, so a line isn't frequent only
    because its host is large.  Such a line counts as the document's own where it comes first
    (smallest ``doc_id``, then position) among the documents that pass.

    Null and empty texts have zero counts and fail.  Rows without a host form one host.
    Repeated rows each get the same verdict.  An empty table gives an empty result.
    ``frequent_lines`` holds line numbers from 0 and is null without any.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    stats = document_statistics(F.col("text"))
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    measured = (docs.select("doc_id", row_key("doc_id", "text").alias("row_key"),
                            *[column.alias(name) for name, column in stats.items()])
                .select("doc_id", "row_key", "counts.n_words", "word_chars", "n_symbols", "n_dup_lines",
                        "counts.n_repeat_words")
                .withColumn("base_failed", failed).checkpoint())
    boilerplate = boilerplate_lines(docs, measured.where("not base_failed"), host, max_host_documents, max_host_percent)
    left = F.col("word_chars") - F.coalesce("chars", F.lit(0))
    return (measured.join(boilerplate, "row_key", "left")
            .withColumn("kept", ~F.col("base_failed") & (100 * left >= min_left_percent * F.col("word_chars")))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "row_key", F.col("positions").alias("frequent_lines")))


def keep_good_documents(docs: DataFrame, **limits) -> DataFrame:
    """``docs`` without the documents that the quality rules reject, and the others without their
    frequent lines.

    Takes the limits of :func:`quality_verdicts`.  Rows without a ``doc_id`` are treated like any
    other, and a rejected text takes no other text of its ``doc_id`` along.
    """
    changes = (quality_verdicts(docs, **limits).where("not kept or frequent_lines is not null")
               .select(F.col("row_key").alias("__row_key"), F.col("kept").alias("__kept"),
                       F.col("frequent_lines").alias("__frequent")).dropDuplicates(["__row_key"]))
    def others(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__frequent"))
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")
    text = F.when(F.col("__frequent").isNull(), F.col("text")).otherwise(let(F.split("text", "\n"), others))
    return (docs.join(changes, row_key(docs["doc_id"], docs["text"]) == F.col("__row_key"), "left")
            .where(F.coalesce("__kept", F.lit(True))).withColumn("text", text).select(docs.columns))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdicts of every document of the ``documents`` table."""
    return quality_verdicts(read_table(spark, folder, "documents")).drop("row_key", "frequent_lines")
