"""Default parameters of the delivery-time jobs.

Default date ranges: the preparation window (end day excluded),
the training and validation windows (both ends included) and the monitoring backfill.
"""

PREPARE_START = "2017-02-01"
PREPARE_END = "2017-07-30"
TRAIN_START = "2017-02-01"
TRAIN_END = "2017-04-30"
VALID_START = "2017-05-01"
VALID_END = "2017-05-31"
BACKFILL_START = "2017-06-01"
BACKFILL_END = "2017-07-31"

# Label cut of the delivery table: the 95th percentile of delivery days.
LABEL_QUANTILE = 0.95
# Label cut of the exploration table, in days.
EXPLORATION_MAX_DAYS = 28.5

# Drift thresholds and sizes of the monitoring tests.
DRIFT_DISTANCE_THRESHOLD = 0.1
DRIFT_P_VALUE_THRESHOLD = 0.05
LARGE_BASELINE_ROWS = 1000
NUMERIC_MIN_DISTINCT = 5  # numeric columns with at most this many values are treated as categories
PREDICTION_RANGE = (0.0, 28.0)

EXPERIMENT_NAME = "delivery-gbt"
MODEL_NAME = "delivery-time"
SEED = 42
