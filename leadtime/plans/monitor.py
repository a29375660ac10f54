"""Monitoring jobs: drift of labels and features, weekly summaries and the weekly
drift and data-quality backfill.

The backfill scores the baseline once and the whole history once, keys every history
row by its Monday-to-Sunday week and computes every week's metrics in one grouped plan,
so the number of scans does not grow with the number of weeks.  Weeks of the calendar
without rows are kept with ``num_rows = 0`` and NULL metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime.functions.calendar import monday_of, week_calendar, week_range
from leadtime.functions.columns import date_lit, is_finite, is_missing_cell, stand_in_prediction
from leadtime.operators.drift import drift_report, to_long
from leadtime.operators.filters import between_dates
from leadtime.plans import defaults as D
from leadtime.plans.prepare import prepare_delivery_dataset, train_valid_tables
from leadtime.session import content_key, store_root
from leadtime.sources import store
from leadtime.sources.schemas import DELIVERY_COLUMNS

FEATURES = ("customer_lat", "customer_lng", "seller_zip_code_prefix")
CATEGORICAL = ("seller_zip_code_prefix",)
MONITORED = ("prediction", "customer_lat", "customer_lng", "seller_zip_code_prefix")
METRIC_NAMES = ("prediction_drift", "num_drifted_columns", "share_missing_values",
                "value_range_share_in_range", "prediction_corr_with_features")
METRICS_COLUMNS = ("timestamp", "prediction_drift", "num_drifted_columns", "share_missing_values",
                   "value_range_share_in_range", "prediction_corr_with_features",
                   "baseline_share_in_range", "drift_test", "num_rows")


# ---------------------------------------------------------------- one-off drift

def _label_samples(spark: SparkSession, source_dir: str, cut: str = D.VALID_START):
    delivery = prepare_delivery_dataset(spark, source_dir)
    d = F.col("purchase_dt")
    base = delivery.where(d < date_lit(cut))
    cur = delivery.where(d >= date_lit(cut))
    return to_long(base, ["delivery_time"]), to_long(cur, ["delivery_time"])


def label_drift_wasserstein(spark: SparkSession, source_dir: str, cut: str = D.VALID_START) -> DataFrame:
    """Normalised Wasserstein distance of delivery days bought before and from ``cut``."""
    base, cur = _label_samples(spark, source_dir, cut)
    r = drift_report(base, cur)
    return r.select(F.col("nb").cast("bigint").alias("n_baseline"),
                    F.col("nc").cast("bigint").alias("n_current"),
                    F.col("w_raw").alias("distance_raw"), F.col("w_distance").alias("distance"),
                    (F.col("w_distance") >= F.lit(D.DRIFT_DISTANCE_THRESHOLD)).alias("drifted"))


def label_drift_ks(spark: SparkSession, source_dir: str, cut: str = D.VALID_START) -> DataFrame:
    """Two-sample KS statistic and asymptotic p-value of delivery days around ``cut``."""
    base, cur = _label_samples(spark, source_dir, cut)
    r = drift_report(base, cur)
    return r.select(F.col("nb").cast("bigint").alias("n_baseline"),
                    F.col("nc").cast("bigint").alias("n_current"),
                    F.col("ks_d").alias("statistic"), F.col("ks_p").alias("p_value"),
                    (F.col("ks_p") < F.lit(D.DRIFT_P_VALUE_THRESHOLD)).alias("drifted"))


def _prefix_report(spark: SparkSession, source_dir: str) -> DataFrame:
    train, valid = train_valid_tables(spark, source_dir)
    return drift_report(to_long(train, ["seller_zip_code_prefix"]),
                        to_long(valid, ["seller_zip_code_prefix"]), categorical=CATEGORICAL)


def seller_prefix_drift_js(spark: SparkSession, source_dir: str) -> DataFrame:
    """Jensen-Shannon distance of seller-prefix shares, training against validation."""
    return _prefix_report(spark, source_dir).select(
        F.col("nb").cast("bigint").alias("n_baseline"), F.col("nc").cast("bigint").alias("n_current"),
        "k", F.col("js").alias("distance"),
        (F.col("js") >= F.lit(D.DRIFT_DISTANCE_THRESHOLD)).alias("drifted"))


def seller_prefix_drift_chi_square(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chi-square test of validation seller-prefix counts against training shares."""
    return _prefix_report(spark, source_dir).select(
        "k", F.col("chi_stat").alias("statistic"), F.col("chi_p").alias("p_value"),
        (F.col("chi_p") < F.lit(D.DRIFT_P_VALUE_THRESHOLD)).alias("drifted"))


def _backfill_rows(spark: SparkSession, source_dir: str, start=D.BACKFILL_START,
                   end=D.BACKFILL_END) -> DataFrame:
    delivery = prepare_delivery_dataset(spark, source_dir)
    return delivery.where(between_dates("purchase_dt", start, end))


def column_drift_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drift test, score and verdict per monitored feature: validation rows against the
    backfill period."""
    _, valid = train_valid_tables(spark, source_dir)
    current = _backfill_rows(spark, source_dir)
    r = drift_report(to_long(valid, FEATURES), to_long(current, FEATURES), categorical=CATEGORICAL)
    return r.select("column_name", "drift_test", "score", "drifted", "n_baseline", "n_current")


def approx_coordinate_drift(spark: SparkSession, source_dir: str, grid: float = 0.005) -> DataFrame:
    """Wasserstein drift of customer coordinates for very large samples.

    Values are snapped to the centre of a ``grid``-degree cell before the CDF walk.
    Moving every point by at most grid/2 changes the distance by at most ``grid``, while
    the number of distinct values, and so the size of every window, is bounded by the
    coordinate range divided by ``grid`` whatever the number of rows.  The baseline
    standard deviation is exact.
    """
    _, valid = train_valid_tables(spark, source_dir)
    current = _backfill_rows(spark, source_dir)
    cols = ["customer_lat", "customer_lng"]

    def snapped(df: DataFrame) -> DataFrame:
        long = to_long(df, cols)
        return long.withColumn("value", (F.floor(F.col("value") / F.lit(grid)) + F.lit(0.5)) * F.lit(grid))

    base_long = to_long(valid, cols)
    std = base_long.where(is_finite("value")).groupBy("column_name").agg(
        F.stddev_pop("value").alias("baseline_std"))
    r = drift_report(snapped(valid), snapped(current))
    dist = F.col("w_raw") / F.greatest(F.coalesce(F.col("baseline_std"), F.lit(0.0)), F.lit(0.001))
    return r.join(std, "column_name", "left").select(
        "column_name", "baseline_std", F.col("w_raw").alias("distance_raw"), dist.alias("distance"),
        (dist >= F.lit(D.DRIFT_DISTANCE_THRESHOLD)).alias("drifted"))


# ---------------------------------------------------------------- weekly jobs

def _weeks(spark: SparkSession, start: str, end: str) -> DataFrame:
    return week_calendar(spark, start, end)


def in_week_range(rows: DataFrame, start: str, end: str, date_col: str = "purchase_dt") -> DataFrame:
    """Rows from the calendar's first Monday to its last Sunday.

    The bounds are plain dates, so the Parquet scan skips row groups outside them; do this
    before scoring.
    """
    first, last = week_range(start, end)
    return rows.where(F.col(date_col).between(F.lit(first), F.lit(last)))


def in_weeks(rows: DataFrame, weeks: DataFrame, date_col: str = "purchase_dt") -> DataFrame:
    """Rows keyed by the Monday of their week, restricted to the calendar's weeks.

    The calendar has one row per week of a parameter range, so broadcasting it is safe.
    """
    keyed = rows.withColumn("week_start", monday_of(F.col(date_col)))
    return keyed.join(F.broadcast(weeks.select("week_start")), "week_start")


def weekly_delivery_summary(spark: SparkSession, source_dir: str, start=D.BACKFILL_START,
                            end=D.BACKFILL_END) -> DataFrame:
    """Rows and mean delivery days per backfill week, empty weeks included."""
    weeks = _weeks(spark, start, end)
    rows = in_weeks(in_week_range(prepare_delivery_dataset(spark, source_dir), start, end), weeks)
    agg = rows.groupBy("week_start").agg(F.count(F.lit(1)).alias("num_rows"),
                                         F.avg("delivery_time").alias("mean_delivery_time"))
    return weeks.join(agg, "week_start", "left").select(
        "week_start", "week_end", F.coalesce("num_rows", F.lit(0)).cast("bigint").alias("num_rows"),
        "mean_delivery_time")


def weekly_feature_drift(spark: SparkSession, source_dir: str, start=D.BACKFILL_START,
                         end=D.BACKFILL_END) -> DataFrame:
    """Week-by-week drift of each monitored feature against the validation baseline."""
    weeks = _weeks(spark, start, end)
    _, valid = train_valid_tables(spark, source_dir)
    rows = in_weeks(in_week_range(prepare_delivery_dataset(spark, source_dir), start, end), weeks)
    r = drift_report(to_long(valid, FEATURES), to_long(rows, FEATURES, ["week_start"]),
                     by=["week_start"], categorical=CATEGORICAL)
    grid = weeks.select("week_start", "timestamp", F.explode(F.array(*[F.lit(c) for c in FEATURES]))
                        .alias("column_name"))
    return grid.join(r, ["week_start", "column_name"], "left").select(
        "timestamp", "column_name", F.coalesce("n_current", F.lit(0)).cast("bigint").alias("num_rows"),
        "drift_test", "score", F.coalesce("drifted", F.lit(False)).alias("drifted"))


def share_in_range(lo: float, hi: float) -> "F.Column":
    """Aggregate: share of finite predictions within [lo, hi]; NULL without any."""
    ok = is_finite("prediction")
    return F.try_divide(F.count_if(ok & F.col("prediction").between(lo, hi)).cast("double"),
                        F.count_if(ok).cast("double"))


def abs_correlation(x: str, y: str) -> "F.Column":
    """Aggregate: absolute Pearson correlation over rows where both are finite; NULL
    when undefined (a constant column), never an error."""
    both = is_finite(x) & is_finite(y)
    xv = F.when(both, F.col(x).cast("double"))
    yv = F.when(both, F.col(y).cast("double"))
    return F.abs(F.try_divide(F.covar_pop(xv, yv), F.stddev_pop(xv) * F.stddev_pop(yv)))


def weekly_quality(rows: DataFrame, columns: list[str], lo: float, hi: float,
                   key: str = "week_start") -> DataFrame:
    """Per week: rows, share of missing cells over ``columns``, share of predictions in
    [lo, hi] and the mean absolute correlation of the prediction with the coordinates
    over the defined ones (0.0 when neither is defined)."""
    types = dict(rows.dtypes)
    flags = [F.when(is_missing_cell(c, types[c]), 1).otherwise(0) for c in columns]
    missing = sum(flags[1:], flags[0])
    corr_lat = abs_correlation("prediction", "customer_lat")
    corr_lng = abs_correlation("prediction", "customer_lng")
    defined = F.when(corr_lat.isNotNull(), 1).otherwise(0) + F.when(corr_lng.isNotNull(), 1).otherwise(0)
    corr = F.when(defined > 0, (F.coalesce(corr_lat, F.lit(0.0)) + F.coalesce(corr_lng, F.lit(0.0)))
                  / defined).otherwise(F.lit(0.0))
    return rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("num_rows"),
        (F.sum(missing) / (F.count(F.lit(1)) * F.lit(len(columns)))).alias("share_missing_values"),
        share_in_range(lo, hi).alias("value_range_share_in_range"),
        corr.alias("prediction_corr_with_features"))


def weekly_drift(baseline: DataFrame, rows: DataFrame, key: str = "week_start") -> DataFrame:
    """Per week: the prediction's drift test and score, and how many monitored columns
    drifted."""
    report = drift_report(to_long(baseline, MONITORED), to_long(rows, MONITORED, [key]),
                          by=[key], categorical=CATEGORICAL)
    return report.groupBy(key).agg(
        F.max(F.when(F.col("column_name") == "prediction", F.col("score"))).alias("prediction_drift"),
        F.max(F.when(F.col("column_name") == "prediction", F.col("drift_test"))).alias("drift_test"),
        F.count_if("drifted").cast("int").alias("num_drifted_columns"))


def weekly_metrics(spark: SparkSession, baseline: DataFrame, history: DataFrame, weeks: DataFrame,
                   prediction_range=D.PREDICTION_RANGE) -> DataFrame:
    """The weekly drift and data-quality metrics of scored rows.

    ``baseline`` and ``history`` carry the five delivery columns and ``prediction``.
    One row per calendar week, stamped with the week's Sunday at 00:00:00.
    """
    lo, hi = prediction_range
    rows = in_weeks(history, weeks)
    drift = weekly_drift(baseline, rows)
    quality = weekly_quality(rows, list(DELIVERY_COLUMNS) + ["prediction"], lo, hi)
    baseline_share = baseline.agg(share_in_range(lo, hi)).scalar()
    out = (weeks.join(quality, "week_start", "left").join(drift, "week_start", "left"))
    has_rows = F.coalesce(F.col("num_rows"), F.lit(0)) > 0
    return out.select(
        "timestamp",
        F.when(has_rows, F.col("prediction_drift")).alias("prediction_drift"),
        F.when(has_rows, F.col("num_drifted_columns")).alias("num_drifted_columns"),
        "share_missing_values", "value_range_share_in_range", "prediction_corr_with_features",
        F.when(has_rows, baseline_share).cast("double").alias("baseline_share_in_range"),
        F.when(has_rows, F.col("drift_test")).alias("drift_test"),
        F.coalesce(F.col("num_rows"), F.lit(0)).cast("bigint").alias("num_rows"))


def weekly_drift_dry_run(spark: SparkSession, source_dir: str, start=D.BACKFILL_START,
                         end=D.BACKFILL_END) -> DataFrame:
    """The weekly metrics on a model-free stand-in prediction, to check the backfill
    end to end without a model."""
    _, valid = train_valid_tables(spark, source_dir)
    history = in_week_range(prepare_delivery_dataset(spark, source_dir), start, end)
    base = valid.withColumn("prediction", stand_in_prediction())
    hist = history.withColumn("prediction", stand_in_prediction())
    m = weekly_metrics(spark, base, hist, _weeks(spark, start, end))
    return m.select("timestamp", "num_rows", "drift_test", "prediction_drift", "num_drifted_columns",
                    "share_missing_values", "value_range_share_in_range", "baseline_share_in_range",
                    "prediction_corr_with_features")


def metrics_table_dir(spark: SparkSession, source_dir: str, root: str | None = None) -> str:
    return f"{root or store_root(spark)}/model_metrics/{content_key(source_dir)}"


def write_metrics(metrics: DataFrame, table_dir: str, jdbc_url: str | None = None,
                  jdbc_table: str = "model_metrics", jdbc_properties: dict | None = None) -> DataFrame:
    """Replace the metrics table with one row per week.

    The stored table gets a new committed version (readers switch atomically); with a
    JDBC URL the database table is also dropped, recreated and filled in one write.
    """
    stored = store.write_table(metrics, table_dir)
    if jdbc_url:
        stored.write.jdbc(jdbc_url, jdbc_table, mode="overwrite", properties=jdbc_properties or {})
    return stored


def read_metrics(spark: SparkSession, table_dir: str) -> DataFrame | None:
    return store.read_table(spark, table_dir)


def metric_series_of(metrics: DataFrame, metric: str, time_from=None, time_to=None) -> DataFrame:
    """One stored metric as a (time, value) series in time order, both ends included."""
    if metric not in METRIC_NAMES:
        raise ValueError(f"unknown metric {metric!r}; expected one of {METRIC_NAMES}")
    ts = F.col("timestamp")
    rows = metrics
    if time_from is not None:
        rows = rows.where(ts >= F.lit(time_from).cast("timestamp_ntz"))
    if time_to is not None:
        rows = rows.where(ts <= F.lit(time_to).cast("timestamp_ntz"))
    return rows.select(ts.alias("time"), F.col(metric).cast("double").alias("value")).orderBy("time")


# ------------------------------------------------------------ SQL statements of the results
# Plain SQL statements of what some jobs above return, over the source tables
# registered as views under their own names.

def _two_sample_sql(base_where: str, cur_where: str, column: str) -> str:
    from leadtime.plans.prepare import DELIVERY_CTES_SQL
    return DELIVERY_CTES_SQL + f""",
b AS (SELECT CAST({column} AS DOUBLE) AS v FROM delivery WHERE {base_where} AND {column} IS NOT NULL),
c AS (SELECT CAST({column} AS DOUBLE) AS v FROM delivery WHERE {cur_where} AND {column} IS NOT NULL),
nb AS (SELECT count(*) AS n, stddev_pop(v) AS sd FROM b),
nc AS (SELECT count(*) AS n FROM c),
vals AS (SELECT v, sum(cb) AS cb, sum(cc) AS cc
         FROM (SELECT v, 1 AS cb, 0 AS cc FROM b UNION ALL SELECT v, 0, 1 FROM c) GROUP BY v),
cdf AS (SELECT v, sum(cb) OVER (ORDER BY v) * 1.0 / (SELECT n FROM nb) AS fb,
               sum(cc) OVER (ORDER BY v) * 1.0 / (SELECT n FROM nc) AS fc,
               lead(v) OVER (ORDER BY v) AS nv
        FROM vals),
stats AS (SELECT coalesce(sum(abs(fb - fc) * (nv - v)), 0.0) AS w_raw, max(abs(fb - fc)) AS d FROM cdf)"""


LABEL_DRIFT_WASSERSTEIN_SQL = _two_sample_sql(
    "purchase_dt < DATE '2017-05-01'", "purchase_dt >= DATE '2017-05-01'", "delivery_time") + """
SELECT (SELECT n FROM nb) AS n_baseline, (SELECT n FROM nc) AS n_current, w_raw AS distance_raw,
       w_raw / greatest(coalesce((SELECT sd FROM nb), 0.0), 0.001) AS distance,
       w_raw / greatest(coalesce((SELECT sd FROM nb), 0.0), 0.001) >= 0.1 AS drifted
FROM stats"""

LABEL_DRIFT_KS_SQL = _two_sample_sql(
    "purchase_dt < DATE '2017-05-01'", "purchase_dt >= DATE '2017-05-01'", "delivery_time") + """,
lam AS (SELECT d, sqrt((SELECT n FROM nb) * (SELECT n FROM nc) * 1.0
                       / ((SELECT n FROM nb) + (SELECT n FROM nc))) * d AS l FROM stats),
p AS (SELECT d, CASE
        WHEN l <= 0 THEN 1.0
        WHEN l < 1 THEN 1.0 - sqrt(2 * pi()) / l
             * (SELECT sum(exp(-((2 * j - 1) ^ 2) * pi() ^ 2 / (8 * l * l))) FROM range(1, 50) t(j))
        ELSE 2.0 * (SELECT sum(((-1) ^ (j - 1)) * exp(-2.0 * j * j * l * l)) FROM range(1, 101) t(j))
      END AS raw FROM lam)
SELECT (SELECT n FROM nb) AS n_baseline, (SELECT n FROM nc) AS n_current, d AS statistic,
       least(1.0, greatest(0.0, raw)) AS p_value, least(1.0, greatest(0.0, raw)) < 0.05 AS drifted
FROM p"""

SELLER_PREFIX_DRIFT_JS_SQL = _two_sample_sql(
    "purchase_dt BETWEEN DATE '2017-02-01' AND DATE '2017-04-30'",
    "purchase_dt BETWEEN DATE '2017-05-01' AND DATE '2017-05-31'", "seller_zip_code_prefix") + """,
shares AS (SELECT cb * 1.0 / (SELECT n FROM nb) AS p, cc * 1.0 / (SELECT n FROM nc) AS q FROM vals),
js AS (SELECT sqrt(greatest(0.0,
          0.5 * sum(CASE WHEN p > 0 THEN p * ln(p / ((p + q) / 2)) ELSE 0 END)
        + 0.5 * sum(CASE WHEN q > 0 THEN q * ln(q / ((p + q) / 2)) ELSE 0 END))) AS distance,
              count(*) AS k FROM shares)
SELECT (SELECT n FROM nb) AS n_baseline, (SELECT n FROM nc) AS n_current, k, distance,
       distance >= 0.1 AS drifted
FROM js"""

def _weekly_delivery_summary_sql() -> str:
    from leadtime.plans.prepare import DELIVERY_CTES_SQL
    return DELIVERY_CTES_SQL + """,
weeks AS (
  SELECT CAST(w AS DATE) AS week_start, CAST(w + INTERVAL 6 DAY AS DATE) AS week_end
  FROM generate_series(DATE '2017-06-05', DATE '2017-07-31', INTERVAL 7 DAY) t(w))
SELECT week_start, week_end, count(d.delivery_time) AS num_rows, avg(d.delivery_time) AS mean_delivery_time
FROM weeks LEFT JOIN delivery d ON d.purchase_dt BETWEEN week_start AND week_end
GROUP BY week_start, week_end"""


WEEKLY_DELIVERY_SUMMARY_SQL = _weekly_delivery_summary_sql()
