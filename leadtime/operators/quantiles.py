"""Exact and approximate quantiles, per group, without funnelling a group into one task.

Exact quantiles use linear interpolation between order statistics (type 7 of Hyndman
and Fan): with ``n`` sorted values ``x1 <= ... <= xn`` and ``h = (n - 1) p``, the
quantile is ``x[floor(h)+1] + (h - floor(h)) (x[floor(h)+2] - x[floor(h)+1])``.

Spark's ``percentile`` aggregate is exact but keeps every distinct value of a group in
one aggregation buffer.  That is fine for a small value domain, such as whole days, and
``small_domain=True`` uses it.  For continuous values the default plan is:

1. reduce the values to ``(group, value, count)`` (map-side combined, so repeats and a
   hot group shrink before the shuffle);
2. in the same scan, ``percentile_approx`` brackets each target rank between two
   values a few ``1/accuracy`` quantiles apart;
3. one aggregate over the reduced table counts the values below and inside each
   bracket, which proves the bracket holds the target ranks.  A group whose bracket
   fails the check falls back to its whole value range, so results stay exact; with
   rank error at most n / accuracy and brackets 3 / accuracy wide, that can only
   happen for groups of fewer than about accuracy / 2 values, which are cheap to rank;
4. a bracket holds about ``6 n / accuracy`` values.  In large tables, where more than
   ``max_window`` of them are distinct, it is cut into a thousand slices of similar size, and
   counting the values of each slice tells which one or two hold the target ranks.  At a
   trillion values of one group about a million are left.  Planning this takes seconds, so
   tables of few files go without, with the same result;
5. only the values inside the brackets are ranked with a window, partitioned by
   (group, target).

The per-group brackets (one row per group) are joined back to the value counts.  Where the
caller says that the groups are few, such as the columns of a table, and in an ungrouped
call, they are broadcast: the value counts stay spread by group and value.  Otherwise the
join has no hint: adaptive execution measures the brackets and broadcasts them when small,
or runs the sort-merge join with skew splitting, but by then it may have gathered each
group's values in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_INF = float("inf")
SLICES = 1000
MANY_FILES = 100


def _value_col(df: DataFrame, value) -> Column:
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("double")


def _clean(df: DataFrame, value, by) -> DataFrame:
    v = _value_col(df, value)
    return df.select(*by, v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))


def _interpolate(n: Column, p: float, lo_val: Column, hi_val: Column) -> Column:
    h = (n - F.lit(1)).cast("double") * F.lit(p)
    frac = h - F.floor(h)
    return lo_val + frac * (hi_val - lo_val)


def _ranks(n: Column, p: float) -> tuple[Column, Column]:
    h = (n - F.lit(1)).cast("double") * F.lit(p)
    r1 = (F.floor(h) + F.lit(1)).cast("bigint")
    r2 = F.least(r1 + F.lit(1), n.cast("bigint"))
    return r1, r2


def exact_quantiles(df: DataFrame, value, probs: dict[str, float], by=(),
                    small_domain: bool = False, accuracy: int = 10_000,
                    extra_aggs: dict | None = None, max_window: int = 1_000_000,
                    large: bool | None = None, few_groups: bool = False) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per ``by`` group.

    Returns one row per group holding at least one non-NULL, non-NaN value: the ``by``
    columns, ``n`` (the value count) and one DOUBLE column per entry of ``probs``.
    ``extra_aggs`` maps output names to aggregate functions of the column ``_v`` (the
    cleaned value), computed in the same grouped pass, for example
    ``{"mean": F.avg("_v")}``.

    ``large`` says whether brackets may hold too many values for one task; by default that is
    so for input of over a hundred files.  Set it for checkpointed rows, whose files aren't known.
    ``few_groups`` promises that the number of groups doesn't grow with the rows.
    """
    by = list(by)
    names = list(probs)
    extra = [agg.alias(name) for name, agg in (extra_aggs or {}).items()]
    vals = _clean(df, value, by)
    if small_domain:
        aggs = [F.count(F.lit(1)).alias("n")] + [
            F.percentile("_v", F.lit(probs[k])).alias(k) for k in names]
        return vals.groupBy(*by).agg(*aggs, *extra)
    if large is None:
        large = len(df.inputFiles()) > MANY_FILES
    return _bracketed_quantiles(vals, probs, by, accuracy, extra, max_window if large else None,
                                few_groups or not by)


def _narrowed(counts: DataFrame, brackets: DataFrame, key: list[str], sent) -> DataFrame:
    """``brackets`` cut down to the slices of their values that hold the target ranks.

    Slices are bounded by approximate quantiles, but their values are counted exactly.
    ``sent`` marks a table of one row per target for its join with the values.
    """
    target = [*key, "t"]
    inside = counts.join(sent(brackets), key).where(F.col("_v").between(F.col("lo"), F.col("hi")))
    edges = inside.groupBy(*target).agg(F.percentile_approx(
        "_v", F.array(*[F.lit(i / SLICES) for i in range(1, SLICES)]), 10 * SLICES).alias("_edges"))
    slices = (inside.join(sent(edges), target)
              .withColumn("_slice", F.size(F.filter("_edges", lambda edge: edge < F.col("_v"))))
              .groupBy(*target, "_slice").agg(F.sum("_c").alias("_size"), F.min("_v").alias("_first"),
                                              F.max("_v").alias("_last")))
    up_to = Window.partitionBy(*target).orderBy("_slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = slices.withColumn("_end", F.sum("_size").over(up_to)).join(brackets, target)
    start, end = F.col("base") + F.col("_end") - F.col("_size"), F.col("base") + F.col("_end")
    kept = [c for c in brackets.columns if c not in (*target, "lo", "hi", "base")]
    return ends.where((end >= F.col("r1")) & (start < F.col("r2"))).groupBy(*target).agg(
        F.min("_first").alias("lo"), F.max("_last").alias("hi"), F.min(start).alias("base"),
        *[F.first(c).alias(c) for c in kept])


def _bracketed_quantiles(vals: DataFrame, probs: dict[str, float], by: list[str],
                         accuracy: int, extra: list, max_window: int | None, few_groups: bool) -> DataFrame:
    names = list(probs)
    delta = 3.0 / accuracy
    key = by if by else ["_g"]
    if not by:
        vals = vals.withColumn("_g", F.lit(0))

    counts = vals.groupBy(*key, "_v").agg(F.count(F.lit(1)).alias("_c"))

    lo_p = [max(0.0, probs[k] - delta) for k in names]
    hi_p = [min(1.0, probs[k] + delta) for k in names]
    raw_stats = vals.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", F.array(*[F.lit(p) for p in lo_p + hi_p]), accuracy).alias("_a"),
        *extra)
    # One row per group: its figures travel with the brackets, so the input isn't read again for them.
    figures = ["n", *[c for c in raw_stats.columns if c not in (*key, "n", "_a")]]
    bracket_cols = []
    for i, k in enumerate(names):
        r1, r2 = _ranks(F.col("n"), probs[k])
        bracket_cols += [F.col("_a")[i].alias(f"_lo{i}"),
                         F.col("_a")[len(names) + i].alias(f"_hi{i}"),
                         r1.alias(f"_r1_{i}"), r2.alias(f"_r2_{i}")]
    # The number of rows is fixed where groups are few, so broadcasting them is always safe.
    sent = F.broadcast if few_groups else lambda table: table
    stats = sent(raw_stats.select(*key, *figures, *bracket_cols))

    # Count the values below and up to each bracket to prove it holds both ranks.
    checked = counts.join(stats, key).groupBy(*key).agg(
        *[F.first(c).alias(c) for c in figures],
        *[F.first(c).alias(c) for i in range(len(names))
          for c in (f"_lo{i}", f"_hi{i}", f"_r1_{i}", f"_r2_{i}")],
        *[F.sum(F.when(F.col("_v") < F.col(f"_lo{i}"), F.col("_c")).otherwise(0)).alias(f"_below{i}")
          for i in range(len(names))],
        *[F.sum(F.when(F.col("_v") <= F.col(f"_hi{i}"), F.col("_c")).otherwise(0)).alias(f"_upto{i}")
          for i in range(len(names))],
        *[F.count_if(F.col("_v").between(F.col(f"_lo{i}"), F.col(f"_hi{i}"))).alias(f"_held{i}")
          for i in range(len(names))],
        F.count(F.lit(1)).alias("_distinct"))

    targets = []
    for i in range(len(names)):
        ok = (F.col(f"_below{i}") < F.col(f"_r1_{i}")) & (F.col(f"_upto{i}") >= F.col(f"_r2_{i}"))
        targets.append(F.struct(
            F.lit(i).alias("t"),
            F.when(ok, F.col(f"_lo{i}")).otherwise(F.lit(-_INF)).alias("lo"),
            F.when(ok, F.col(f"_hi{i}")).otherwise(F.lit(_INF)).alias("hi"),
            F.when(ok, F.col(f"_below{i}")).otherwise(F.lit(0)).cast("bigint").alias("base"),
            F.col(f"_r1_{i}").alias("r1"), F.col(f"_r2_{i}").alias("r2"),
            F.when(ok, F.col(f"_held{i}")).otherwise(F.col("_distinct")).alias("held")))
    brackets = checked.select(*key, *figures, F.explode(F.array(*targets)).alias("b")).select(
        *key, *figures, "b.*")
    if max_window is not None:
        fits = F.col("held") <= max_window
        brackets = brackets.where(fits).unionByName(_narrowed(counts, brackets.where(~fits), key, sent))

    cand = counts.join(sent(brackets), key).where(F.col("_v").between(F.col("lo"), F.col("hi")))
    w = (Window.partitionBy(*key, "t").orderBy("_v")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = cand.withColumn("_end", F.col("base") + F.sum("_c").over(w)).withColumn(
        "_start", F.col("_end") - F.col("_c") + F.lit(1))
    hit1 = (F.col("_start") <= F.col("r1")) & (F.col("r1") <= F.col("_end"))
    hit2 = (F.col("_start") <= F.col("r2")) & (F.col("r2") <= F.col("_end"))
    picked = ranked.groupBy(*key, "t").agg(
        *[F.first(c).alias(c) for c in figures],
        F.max(F.when(hit1, F.col("_v"))).alias("x1"),
        F.max(F.when(hit2, F.col("_v"))).alias("x2"))
    out = picked.groupBy(*key).agg(
        F.first("n").alias("n"),
        *[F.max(F.when(F.col("t") == i, _interpolate(F.col("n"), probs[k], F.col("x1"), F.col("x2"))))
          .alias(k) for i, k in enumerate(names)],
        *[F.first(c).alias(c) for c in figures[1:]])
    if not by:
        out = out.drop("_g")
    return out


def approx_quantiles(df: DataFrame, value, probs: dict[str, float], by=(),
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (values that occur in the data) per group, with exact ``n``.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial sketches,
    so it scales to any group size; rank error is at most ``n / accuracy``.
    """
    by = list(by)
    names = list(probs)
    vals = _clean(df, value, by)
    return vals.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", F.array(*[F.lit(probs[k]) for k in names]), accuracy).alias("_a")
    ).select(*by, "n", *[F.col("_a")[i].alias(k) for i, k in enumerate(names)])
