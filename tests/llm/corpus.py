"""Small tables that the tests of the corpus operators build."""

from pyspark.sql import types as T

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
    # Names the operators use themselves: they must not clash.
    T.StructField("row_key", T.StringType()), T.StructField("slice", T.StringType())])


def documents(spark, texts, langs=None, sources=None, first_id=0):
    """A documents table of ``texts``, with extra columns."""
    rows = [(first_id + i, text, langs[i] if langs else "en", sources[i] if sources else "site",
             len(text or ""), "x", None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


#: Made-up odd texts: null, empty, blank, control and non-Latin characters, one word, one huge word.
ODD_TEXTS = [None, "", " ", "\n\n", "a", "one two", "\x0b\x0c\r\t x y \x1f z", "É É É É É É é é é é é é",
             "日本語 テキスト 🙂🙂 é", "w" * 5000, "\n".join(["same line here"] * 30), "a|b <c> & $5 100%\r\nA|B",
             "x y z w v " * 400]


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.select(*columns).collect()), key=repr)
