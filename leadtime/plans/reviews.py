"""What the texts of reviews say beside their scores."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadtime.sources.tables import read_source


@F.pandas_udf(T.StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Canonical composition, so that both ways to write an accented letter are one; Spark has no function for it."""
    return texts.str.normalize("NFC")


def score_complaints(reviews: DataFrame) -> DataFrame:
    """Per review with words: how much more its text is like those of bad reviews than of good ones.

    A naive Bayes estimate over distinct words, each weighed by the other reviews that hold it, so
    that no review is judged by itself.  Scores 1 and 2 are bad, 4 and 5 good.  Words are counted
    before anything is joined; the counts have one row per distinct word.
    """
    text = composed(F.concat_ws(" ", "review_comment_title", "review_comment_message"))
    found = F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(r"\p{L}+"), F.lit(0)), F.lower))
    bad, good = (F.coalesce(F.col("review_score").isin(*scores), F.lit(False)).cast("int") for scores in ((1, 2), (4, 5)))
    rows = reviews.distinct().select(
        "review_id", "order_id", "review_score", F.xxhash64(*reviews.columns).alias("row"), bad.alias("bad"),
        good.alias("good"), found.alias("found")).where(F.size("found") > 0)

    def share(weight: Column) -> Column:
        return F.try_divide(F.sum(F.col("bad") * weight), F.sum((F.col("bad") + F.col("good")) * weight))

    shares = rows.agg(F.struct(share(F.lit(1)).alias("s"), share(F.size("found")).alias("t"))).scalar()
    words = rows.withColumn("word", F.explode("found")).drop("found")
    holders = words.groupBy("word").agg(F.sum("bad").alias("all_bad"), F.sum("good").alias("all_good"))
    t = F.col("shares.t")
    evidence = (F.ln(F.try_divide(F.col("all_bad") - F.col("bad") + t, t))
                - F.ln(F.try_divide(F.col("all_good") - F.col("good") + 1 - t, 1 - t)))
    prior = F.ln(F.try_divide(F.col("shares.s"), 1 - F.col("shares.s")))
    return (words.join(holders, "word").withColumn("shares", shares)
            .groupBy("review_id", "order_id", "review_score", "row", "good").agg(
                F.count(F.lit(1)).alias("words"), (F.first(prior) + F.sum(evidence)).alias("complaint_score"))
            .select("review_id", "order_id", "review_score", "words", "complaint_score",
                    F.coalesce((F.col("good") == 1) & (F.col("complaint_score") > 0), F.lit(False))
                    .alias("hidden_complaint")))


def find_hidden_complaints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews with a complaint score from their words; ``hidden_complaint`` marks those with a
    good score whose text reads like a bad one."""
    return score_complaints(read_source(spark, source_dir, "order_reviews"))


# ------------------------------------------------------------ SQL statements of the results

HIDDEN_COMPLAINTS_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM order_reviews),
r AS (
  SELECT row_number() OVER () AS row, review_id, order_id, review_score,
         coalesce(review_score IN (1, 2), false) AS bad, coalesce(review_score IN (4, 5), false) AS good,
         list_distinct(list_transform(regexp_extract_all(nfc_normalize(
           concat_ws(' ', review_comment_title, review_comment_message)), '\p{L}+'), lambda w: lower(w))) AS found
  FROM d),
k AS (SELECT * FROM r WHERE len(found) > 0),
p AS (SELECT count(*) FILTER (bad) / count(*) FILTER (bad OR good) AS s,
             sum(len(found)) FILTER (bad) / sum(len(found)) FILTER (bad OR good) AS t FROM k),
w AS (SELECT * EXCLUDE (found), unnest(found) AS word FROM k),
h AS (SELECT word, count(*) FILTER (bad) AS b, count(*) FILTER (good) AS g FROM w GROUP BY word),
scored AS (
  SELECT row, review_id, order_id, review_score, good, count(*) AS words,
         any_value(ln(s / (1 - s))) + sum(ln((b - bad::INT + t) / t) - ln((g - good::INT + 1 - t) / (1 - t))) AS score
  FROM w JOIN h USING (word), p GROUP BY ALL)
SELECT review_id, order_id, review_score, words, score, good AND score > 0 FROM scored"""
