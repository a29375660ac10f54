"""Distribution summaries: Tukey fences, box-plot figures and equal-width histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtime.operators.quantiles import exact_quantiles


def _with_key(df: DataFrame, by: list[str]) -> tuple[DataFrame, list[str]]:
    if by:
        return df, by
    return df.withColumn("_g", F.lit(0)), ["_g"]


def box_stats(df: DataFrame, value: str, by=(), small_domain: bool = False,
              with_median: bool = True, few_groups: bool = False) -> DataFrame:
    """Quartiles, Tukey fences (1.5 IQR), whiskers and outside counts per group.

    Output per group holding values: ``by``, ``n``, ``q1``, [``median``,] ``q3``,
    ``lower_fence``, ``upper_fence``, ``below`` and ``above`` (values strictly outside
    each fence), ``outliers`` (their sum), ``whisker_low`` (smallest value >= the lower
    fence), ``whisker_high`` (largest value <= the upper fence) and ``mean``.

    The outside counts and whiskers come from a join of the per-group fences with the
    value counts, so the raw rows are reduced before the join.  ``few_groups`` promises that the
    number of groups doesn't grow with the rows.
    """
    by = list(by)
    probs = {"q1": 0.25, "median": 0.5, "q3": 0.75} if with_median else {"q1": 0.25, "q3": 0.75}
    src = df.select(*by, F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v"))
    q = exact_quantiles(src, "_v", probs, by, small_domain=small_domain, few_groups=few_groups)
    iqr = F.col("q3") - F.col("q1")
    q = q.withColumn("lower_fence", F.col("q1") - F.lit(1.5) * iqr).withColumn(
        "upper_fence", F.col("q3") + F.lit(1.5) * iqr)

    srck, key = _with_key(src, by)
    qk, _ = _with_key(q, by)
    counts = srck.groupBy(*key, "_v").agg(F.count(F.lit(1)).alias("_c"))
    if few_groups or not by:
        # One row of fences per group: a fixed size, safe to broadcast.
        qk = F.broadcast(qk)
    joined = counts.join(qk.select(*key, "lower_fence", "upper_fence"), key)
    inside = F.col("_v").between(F.col("lower_fence"), F.col("upper_fence"))
    extra = joined.groupBy(*key).agg(
        F.sum(F.when(F.col("_v") < F.col("lower_fence"), F.col("_c")).otherwise(0)).cast("bigint")
        .alias("below"),
        F.sum(F.when(F.col("_v") > F.col("upper_fence"), F.col("_c")).otherwise(0)).cast("bigint")
        .alias("above"),
        F.min(F.when(inside, F.col("_v"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("_v"))).alias("whisker_high"),
        (F.sum(F.col("_v") * F.col("_c")) / F.sum("_c")).alias("mean"))
    out = qk.join(extra, key).withColumn("outliers", F.col("below") + F.col("above"))
    if not by:
        out = out.drop("_g")
    return out


def tukey_fences(df: DataFrame, value: str, by=(), small_domain: bool = False,
                 few_groups: bool = False) -> DataFrame:
    """q1, q3, fences and strictly-outside counts per group."""
    return box_stats(df, value, by, small_domain=small_domain, with_median=False, few_groups=few_groups).select(
        *by, "n", "q1", "q3", "lower_fence", "upper_fence", "below", "above")


def equal_width_histogram(df: DataFrame, value: str, bins: int, by=()) -> DataFrame:
    """Counts in ``bins`` equal-width bins on edges shared by all groups.

    Bin i (1..bins) covers [min + (i-1) w, min + i w) with w = (max - min) / bins; the
    last bin also holds the maximum.  When min = max there is a single bin 1 with
    lower = upper = min.  Every group holding a value gets every bin, empty ones
    included.  Output: ``by``, ``bin``, ``lower``, ``upper``, ``rows``.

    The global min and max are one scalar subquery; counting is a map-side combined
    aggregate on (group, bin), so no group is gathered in one place.
    """
    by = list(by)
    src = df.select(*by, F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v"))
    lo = src.agg(F.min("_v")).scalar()
    hi = src.agg(F.max("_v")).scalar()
    width = (hi - lo) / F.lit(float(bins))
    n_bins = F.when(hi > lo, F.lit(bins)).otherwise(F.lit(1))
    raw = F.least(F.floor((F.col("_v") - lo) / width) + 1, F.lit(bins)).cast("int")
    raw = F.when(hi > lo, raw).otherwise(F.lit(1))
    # Move a value that floating point put one bin off back to the bin whose reported
    # edges contain it.

    def lower_of(b):
        return lo + (b - F.lit(1)).cast("double") * width

    fixed = (F.when((raw > 1) & (F.col("_v") < lower_of(raw)), raw - 1)
             .when((raw < bins) & (F.col("_v") >= lower_of(raw + 1)), raw + 1)
             .otherwise(raw))
    binned = src.withColumn("bin", F.when(hi > lo, fixed).otherwise(F.lit(1)))
    counts = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("rows"))

    if by:
        groups = src.select(*by).distinct()
    else:
        # One grid row when there is at least one value, none otherwise.
        groups = src.agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 0).select()
    grid = groups.select(*by, F.explode(F.sequence(F.lit(1), n_bins)).alias("bin"))
    out = grid.join(counts, [*by, "bin"], "left").select(
        *by, F.col("bin").cast("int").alias("bin"),
        F.when(hi > lo, lower_of(F.col("bin"))).otherwise(lo).alias("lower"),
        F.when(hi > lo, lower_of(F.col("bin") + 1)).otherwise(lo).alias("upper"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))
    return out
