"""A quality classifier made of few readable rules.

Small trees grown on text statistics suggest conjunctions such as "many symbols and short
words"; a lasso-penalised logistic regression gives most of them no weight.  What remains is one
Spark column expression, so scoring a corpus needs neither Python nor a model object.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime.llm.text import held_out, let, read_table, word_chars, words

#: One condition of a rule: statistic, whether it must exceed the threshold, threshold.
Condition = tuple[str, bool, float]
Rule = tuple[Condition, ...]

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics by name, each defined for null and empty texts, which have the same ones."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(word_chars(text), F.lit(1))

    def share(characters: str) -> Column:
        return (F.char_length(text) - F.char_length(F.translate(text, characters, ""))) / chars

    counts = let(words(text), lambda found: F.struct(
        F.size(found).cast("double").alias("n_words"),
        (F.size(F.array_distinct(found)) / F.greatest(F.size(found), F.lit(1))).alias("distinct_words")))
    lines = let(F.split(text, "\n"), lambda found: F.size(F.array_distinct(found)) / F.size(found))
    return {"n_words": counts["n_words"], "distinct_words": counts["distinct_words"],
            "word_length": chars / F.greatest(counts["n_words"], F.lit(1)), "distinct_lines": lines,
            "capitals": share(CAPITALS), "symbols": share("#*$%&<>=_{}"), "bars": share("|"),
            "exclamations": share("!?"), "digits": share("0123456789")}


def with_statistics(docs: DataFrame, *others: str) -> DataFrame:
    stats = text_statistics(F.col("text"))
    return docs.select("doc_id", *others, *[column.alias(name) for name, column in stats.items()])


def tree_rules(node, path: Rule = (), names: tuple[str, ...] = ()) -> list[Rule]:
    """The path to every node below the root of a fitted tree, as rules."""
    rules = [path] if path else []
    if node.getClass().getSimpleName() == "InternalNode":
        name, threshold = names[node.split().featureIndex()], node.split().threshold()
        rules += tree_rules(node.leftChild(), (*path, (name, False, threshold)), names)
        rules += tree_rules(node.rightChild(), (*path, (name, True, threshold)), names)
    return rules


def rule_column(rule: Rule) -> Column:
    return reduce(and_, [F.col(name) > at if above else F.col(name) <= at for name, above, at in rule])


def fit_rules(labelled: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.002) -> tuple[
        float, list[tuple[Rule, float]]]:
    """Intercept and weighted rules from statistics and a 0/1 ``label``.

    Without both labels present there are no rules, and the intercept gives their share.
    """
    names = tuple(text_statistics(F.lit("")))
    rows = labelled.select("label", *names).cache()
    positive, total = rows.agg(F.sum("label"), F.count("label")).first()
    if not total or positive in (0, total):
        rows.unpersist()
        return (0.0 if not total else 4.0 if positive else -4.0), []
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="onethird").fit(
        VectorAssembler(inputCols=list(names), outputCol="features").transform(rows))
    rules = sorted({rule for tree in forest.trees for rule in tree_rules(tree._call_java("rootNode"), (), names)})
    hits = F.array(*[rule_column(rule).cast("double") for rule in rules])
    weighted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(
        rows.select("label", array_to_vector(hits).alias("features")))
    rows.unpersist()
    weights = weighted.coefficients.toArray().tolist()
    return float(weighted.intercept), [(rule, w) for rule, w in zip(rules, weights) if abs(w) > 1e-6]


def score_column(intercept: float, rules: list[tuple[Rule, float]]) -> Column:
    """The rules as one expression over the statistics, between 0 and 1."""
    total = reduce(lambda a, b: a + b, [F.when(rule_column(rule), weight).otherwise(0.0) for rule, weight in rules],
                   F.lit(intercept))
    return 1 / (1 + F.exp(-total))


def labelled_statistics(docs: DataFrame, labels: DataFrame, max_labels: int = 20_000) -> DataFrame:
    """Statistics and labels of about ``max_labels`` labelled documents, chosen by a hash.

    The chosen labels are small enough to broadcast, so no text is shuffled.
    """
    usable = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("label"))
    share = max_labels / max(usable.count(), 1)
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    return with_statistics(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "label")


def score_quality(docs: DataFrame, intercept: float, rules: list[tuple[Rule, float]]) -> DataFrame:
    """``doc_id`` and ``score`` of every row; null texts score as empty ones."""
    return with_statistics(docs).select("doc_id", score_column(intercept, rules).alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from labels that aren't held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_rules(labelled_statistics(docs, labels.where(~held_out(F.col("doc_id")))))
    return score_quality(docs, *model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
