"""Column expressions over text shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime.sources.tables import source_path

#: The characters that separate words: space, tab, line feed, vertical tab, form feed, return.
BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(source_path(folder, table))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    An expression used inside a lambda is otherwise computed anew for every element.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def strip_blanks(text: Column) -> Column:
    return F.btrim(text, F.lit(BLANKS))


def word_chars(text: Column) -> Column:
    """Code points of ``text`` that belong to words."""
    return F.char_length(F.translate(text, BLANKS, ""))


def words(text: Column) -> Column:
    """The words of ``text``; an empty array when it has none."""
    trimmed = strip_blanks(text)
    return F.when(F.char_length(trimmed) > 0, F.split(trimmed, BLANK_RUN)).otherwise(
        F.array().cast("array<string>"))


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents that no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def row_key(*columns: str | Column) -> Column:
    """A 64-bit key of a row's identity that is never null."""
    return F.xxhash64(*columns)


def without_rows(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is in ``rejected.row_key``.

    Rows without a ``doc_id`` go like any other, and a rejected text takes no other text of its
    ``doc_id`` along.
    """
    keys = rejected.select(F.col("row_key").alias("__rejected"))
    return docs.join(keys, row_key(docs["doc_id"], docs["text"]) == F.col("__rejected"), "left_anti")
