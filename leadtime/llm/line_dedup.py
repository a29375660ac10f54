"""Removal of lines that many documents repeat, by per-document keep bitmaps.

Line hashes are range-partitioned and sorted by document and position, so one pass over
each partition finds first occurrences and counts documents.  What goes back to a document
is a bitmap of its lines, never text.  All of it is Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadtime.llm.text import lower_ascii, read_table, row_key, strip_blanks
from leadtime.session import ensure_checkpoint_dir

#: Slices of one line's occurrences: a line found in every document spreads over as many tasks.
SLICES = 64
#: Lines per element of a bitmap.
BITS = 64


def text_lines(text: Column) -> Column:
    """The text split at line feeds; a null text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_keep_bitmaps(docs: DataFrame, min_documents: int = 10, keep_first: bool = False,
                      min_chars: int = 1) -> DataFrame:
    """Which lines each document keeps: (``row_key``, ``keep``).

    ``keep`` is an array of 64-bit words, bit ``i % 64`` of word ``i / 64`` set when line ``i``
    stays.  Lines are compared without outer blanks and without the case of A-Z.  A line of at
    least ``min_chars`` characters found in ``min_documents`` or more documents goes everywhere,
    or everywhere but at its first place (smallest document, then position) with
    ``keep_first``.  Blank lines always stay.  Repeated rows count as one document and share a
    bitmap.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    key = lower_ascii(strip_blanks(F.col("line")))
    occurrences = (docs.select("doc_id", row_key("doc_id", "text").alias("row_key"),
                               F.posexplode(text_lines(F.col("text"))).alias("position", "line"))
                   .select("doc_id", "row_key", "position", F.pmod("row_key", F.lit(SLICES)).alias("slice"),
                           F.when(F.char_length(key) >= min_chars, F.xxhash64(key)).alias("line_key"))
                   .checkpoint())

    in_order = Window.partitionBy("line_key", "slice").orderBy("doc_id", "row_key", "position")
    streamed = (occurrences.where("line_key is not null").repartitionByRange("line_key", "slice")
                .withColumn("new_document", F.when(F.lag("row_key").over(in_order) == F.col("row_key"), 0)
                            .otherwise(1)))
    repeated = (streamed.groupBy("line_key")
                .agg(F.sum("new_document").alias("documents"),
                     F.min(F.struct("doc_id", "row_key", "position")).alias("first"))
                .where(F.col("documents") >= min_documents)
                .select("line_key", "first",
                        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SLICES - 1).cast("long"))).alias("slice")))

    drops = F.col("first").isNotNull()
    if keep_first:
        drops &= ~((F.col("first.row_key") == F.col("row_key")) & (F.col("first.position") == F.col("position")))
    bit = F.expr(f"shiftleft(1L, position % {BITS})")
    return (occurrences.join(repeated, ["line_key", "slice"], "left")
            .groupBy("row_key", F.floor(F.col("position") / BITS).alias("word"))
            .agg(F.bit_or(F.when(drops, F.lit(0).cast("long")).otherwise(bit)).alias("bits"))
            .groupBy("row_key").agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("words"))
            .select("row_key", F.col("words.bits").alias("keep")))


def kept_lines(text: Column, keep: Column) -> Column:
    """The lines of ``text`` whose bit is set in ``keep``."""
    def stays(_, i):
        word = F.get(keep, F.floor(i / BITS).cast("int"))
        return F.call_function("getbit", word, (i % BITS).cast("int")) == 1
    return F.filter(text_lines(text), stays)


def dedup_lines(docs: DataFrame, **limits) -> DataFrame:
    """``docs`` with ``text`` reduced to its kept lines, and ``n_lines`` and ``n_dropped``.

    Takes the limits of :func:`line_keep_bitmaps`.  A null text becomes an empty one; a
    document whose lines all go keeps an empty text.
    """
    others = [F.col(c) for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    keyed = docs.withColumn("__row_key", row_key("doc_id", "text"))
    bitmaps = line_keep_bitmaps(docs, **limits).withColumnRenamed("row_key", "__row_key").withColumnRenamed(
        "keep", "__keep")
    return (keyed.join(bitmaps, "__row_key")
            .withColumn("__lines", kept_lines(F.col("text"), F.col("__keep")))
            .select(*others, F.array_join("__lines", "\n").alias("text"),
                    F.size(text_lines(F.col("text"))).cast("long").alias("n_lines"),
                    (F.size(text_lines(F.col("text"))) - F.size("__lines")).cast("long").alias("n_dropped")))


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more documents share, as a digest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return dedup_lines(docs, min_documents=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
