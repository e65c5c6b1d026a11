"""Evaluation metric and training log queries for previous model versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoopcast.models.recalibration import fit_recalibration
from hoopcast.operators import bootstrap, curves, metrics, training_logs
from hoopcast.queries.sql_parts import GRADABLE_CTE, histogram_cte, threshold_counts_cte
from hoopcast.sources.tables import read_table

_COUNTS = f"{GRADABLE_CTE}, {threshold_counts_cte('gradable')}"


def final_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's Brier score, accuracy and log loss."""
    return metrics.final_metrics(_read_scored_rows(spark, data_dir))


FINAL_METRICS_SQL = f"""
WITH {GRADABLE_CTE}
SELECT model_name, count(*) AS n_rows, avg(error) AS brier, avg(((pred >= 0.5)::INT = outcome)::INT) AS accuracy,
       -avg(ln(if(outcome = 1, p, 1 - p))) AS log_loss
FROM (SELECT *, least(greatest(pred, pow(2, -23)), 1 - pow(2, -23)) AS p FROM gradable) GROUP BY model_name"""


def threshold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert probabilities to class labels using both inclusive (>= 0.5) and strict (> 0.5) thresholds."""
    return metrics.threshold_predictions(
        _read_scored_rows(spark, data_dir).select("example_id", "model_name", "pred")
    )


THRESHOLD_PREDICTIONS_SQL = """
SELECT example_id, model_name, pred, (pred >= 0.5)::INT AS class_inclusive, (pred > 0.5)::INT AS class_strict
FROM scored_rows WHERE pred BETWEEN 0 AND 1"""


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, accuracy, precision, recall and F1."""
    return metrics.classification_metrics(
        metrics.confusion_matrix(_read_scored_rows(spark, data_dir))
    )


CONFUSION_METRICS_SQL = f"""
WITH {GRADABLE_CTE}
SELECT model_name,
       count(*) FILTER (outcome = 0 AND pred <= 0.5) AS tn, count(*) FILTER (outcome = 0 AND pred > 0.5) AS fp,
       count(*) FILTER (outcome = 1 AND pred <= 0.5) AS fn, count(*) FILTER (outcome = 1 AND pred > 0.5) AS tp,
       (tp + tn) / count(*) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score,
       coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score
FROM gradable GROUP BY model_name"""


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean prediction and observed win rate in ten probability bins."""
    return metrics.calibration_curve(_read_scored_rows(spark, data_dir))


CALIBRATION_CURVE_SQL = f"""
WITH {GRADABLE_CTE}
SELECT model_name, len(list_filter(range(1, 10), lambda edge: edge / 10 < pred))::INT AS bin_no, count(*) AS n_rows,
       avg(pred) AS mean_pred, avg(outcome) AS positive_rate
FROM gradable GROUP BY model_name, bin_no"""


def approx_equal_count_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's calibration curve using ten approximately equal-frequency bins."""
    return metrics.equal_count_calibration(_read_scored_rows(spark, data_dir))


def recalibrate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a recalibration slope and intercept for each model and report the effect on its Brier score."""
    return fit_recalibration(_read_scored_rows(spark, data_dir))


def prediction_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram over the range of each model's predictions."""
    return metrics.prediction_histogram(_read_scored_rows(spark, data_dir))


PREDICTION_HISTOGRAM_SQL = f"""
WITH probabilities AS (SELECT model_name AS label, pred AS amount FROM scored_rows WHERE pred BETWEEN 0 AND 1),
{histogram_cte("probabilities", 50)}
SELECT label AS model_name, bin_no, bin_low, bin_high, n AS n_rows FROM bars"""


def prediction_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Gaussian kernel density estimate of each model's predictions at 200 grid points."""
    return metrics.prediction_density(_read_scored_rows(spark, data_dir))


PREDICTION_DENSITY_SQL = """
WITH probabilities AS (SELECT model_name, pred FROM scored_rows WHERE pred BETWEEN 0 AND 1),
shapes AS (
    SELECT model_name, min(pred) AS lo, max(pred) AS hi, stddev_samp(pred) * pow(count(*), -0.2) AS bandwidth
    FROM probabilities GROUP BY model_name HAVING lo < hi
),
grid AS (
    SELECT *, lo + point_no * (hi - lo) / 199 AS grid_pred
    FROM (SELECT *, unnest(range(200))::INT AS point_no FROM shapes)
)
SELECT model_name, point_no, grid_pred, bandwidth,
       avg(exp(-pow((grid_pred - pred) / bandwidth, 2) / 2)) / (bandwidth * sqrt(2 * pi())) AS density,
       density * count(*) * (hi - lo) / 50 AS scaled_count
FROM grid JOIN probabilities USING (model_name) GROUP BY model_name, point_no, grid_pred, bandwidth, lo, hi"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's false and true positive rates across all thresholds."""
    return curves.roc_curve(_threshold_counts(spark, data_dir))


ROC_CURVE_SQL = f"""
WITH {_COUNTS},
points AS (
    SELECT model_name, threshold, fp, tp, n_negative, n_positive FROM counts
    WINDOW downward AS (PARTITION BY model_name ORDER BY level_no)
    QUALIFY level_no = 1 OR [negatives, positives] IS DISTINCT FROM lead([negatives, positives]) OVER downward
    UNION ALL
    SELECT DISTINCT model_name, NULL, 0, 0, n_negative, n_positive FROM counts
)
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY threshold DESC NULLS FIRST) - 1 AS point_no,
       threshold, fp, tp, fp / nullif(n_negative, 0) AS fpr, tp / nullif(n_positive, 0) AS tpr
FROM points"""


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC curve with 99 points and its AUC to within 0.002."""
    return curves.approx_roc_curve(_read_scored_rows(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under each model's ROC curve."""
    return curves.curve_summary(_threshold_counts(spark, data_dir)).select(
        "model_name", "n_positive", "n_negative", "roc_auc"
    )


ROC_AUC_SQL = f"""
WITH {GRADABLE_CTE},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY pred)
              + (count(*) OVER (PARTITION BY model_name, pred) - 1) / 2 AS mid_rank
    FROM gradable
)
SELECT model_name, count(*) FILTER (outcome = 1) AS n_positive, count(*) FILTER (outcome = 0) AS n_negative,
       (sum(mid_rank * outcome) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS roc_auc
FROM ranked GROUP BY model_name"""


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision and recall across all thresholds."""
    return curves.precision_recall_curve(_threshold_counts(spark, data_dir))


PRECISION_RECALL_CURVE_SQL = f"""
WITH {_COUNTS}
SELECT model_name, level_no AS point_no, threshold, tp / (tp + fp) AS precision_score,
       if(n_positive = 0, 1, tp / n_positive) AS recall_score
FROM counts
UNION ALL
SELECT DISTINCT model_name, 0, NULL, 1, 0 FROM counts"""


def mean_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each model's precision-recall curve as unweighted mean precision and average precision (AP)."""
    summary_df = curves.curve_summary(_threshold_counts(spark, data_dir))
    return summary_df.select(
        "model_name", "n_thresholds", "mean_precision", "average_precision"
    )


MEAN_PRECISION_SQL = f"""
WITH {_COUNTS}
SELECT model_name, count(*) AS n_thresholds, (1 + sum(tp / (tp + fp))) / (count(*) + 1) AS mean_precision,
       sum(positives * tp / (tp + fp)) / nullif(sum(positives), 0) AS average_precision
FROM counts GROUP BY model_name"""


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision threshold with the highest F1 for each model."""
    return curves.best_threshold(_threshold_counts(spark, data_dir))


BEST_THRESHOLD_SQL = f"""
WITH {_COUNTS}
SELECT model_name, threshold, tp, fp, n_positive - tp AS fn, 2 * tp / (2 * tp + fp + fn) AS f1_score FROM counts
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1_score DESC, threshold DESC) = 1"""


def compare_models_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on the examples scored by both."""
    return metrics.compare_models_paired(_read_scored_rows(spark, data_dir))


COMPARE_MODELS_PAIRED_SQL = f"""
WITH {GRADABLE_CTE},
latest AS (
    SELECT * FROM gradable
    QUALIFY row_number() OVER (PARTITION BY example_id, model_name ORDER BY scored_at DESC, pred DESC, outcome DESC) = 1
)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_examples, avg(a.error) AS brier_a,
       avg(b.error) AS brier_b, stddev_samp(a.error - b.error) / sqrt(count(*)) AS std_error,
       count(*) FILTER ((a.pred >= 0.5) = (b.pred >= 0.5)) AS n_agree
FROM latest a JOIN latest b ON a.example_id = b.example_id AND a.model_name < b.model_name GROUP BY model_a, model_b"""


def bootstrap_brier_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each model's Brier score."""
    return bootstrap.bootstrap_brier_interval(_read_scored_rows(spark, data_dir))


def epoch_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate logged batches into training and validation loss per run and epoch."""
    return training_logs.epoch_loss(read_table(spark, data_dir, "batch_scores"))


EPOCH_LOSS_SQL = """
WITH pairs AS (
    SELECT *, unnest(outcomes) AS outcome, unnest(preds)::DOUBLE AS pred FROM (SELECT DISTINCT * FROM batch_scores)
),
batches AS (
    SELECT run_id, epoch_no, phase, batch_no, count(*) AS n, avg(pow(pred - outcome, 2)) AS batch_loss
    FROM pairs WHERE outcome IN (0, 1) AND pred BETWEEN 0 AND 1 GROUP BY ALL
)
SELECT run_id, epoch_no, phase, count(*) AS n_batches, sum(n)::BIGINT AS n_examples, avg(batch_loss) AS loss,
       sum(n * batch_loss) / sum(n) AS pooled_loss
FROM batches GROUP BY run_id, epoch_no, phase"""


def loss_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's final training and validation loss with an overfitting flag."""
    return training_logs.loss_summary(read_table(spark, data_dir, "loss_history"))


LOSS_SUMMARY_SQL = """
SELECT *, val_loss - train_loss AS gap, coalesce(gap > 0.1::DOUBLE, false) AS overfit
FROM (
    SELECT run_id, model_name, count(*) OVER (PARTITION BY run_id) AS n_epochs, epoch_no AS last_epoch,
           if(isnan(train_loss), NULL, train_loss) AS train_loss, if(isnan(val_loss), NULL, val_loss) AS val_loss
    FROM (SELECT DISTINCT * FROM loss_history) QUALIFY epoch_no = max(epoch_no) OVER (PARTITION BY run_id)
)"""


def best_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the epochs that improve each run's best validation loss, up to the early stopping epoch."""
    history_df = read_table(spark, data_dir, "loss_history").select(
        "run_id", "epoch_no", "val_loss"
    )
    return training_logs.best_epochs(history_df).drop("val_loss")


_REPLAYED_EPOCHS = """
logged AS (SELECT DISTINCT * FROM loss_history),
marked AS (
    SELECT *, coalesce(isfinite(val_loss), false) AND NOT EXISTS (
                  FROM logged e
                  WHERE e.run_id = l.run_id AND e.epoch_no < l.epoch_no
                    AND isfinite(e.val_loss) AND e.val_loss <= l.val_loss
              ) AS is_best
    FROM logged l
),
streaks AS (SELECT *, count(*) FILTER (is_best) OVER (PARTITION BY run_id ORDER BY epoch_no) AS streak FROM marked),
waits AS (
    SELECT *, (count(*) FILTER (NOT is_best) OVER (PARTITION BY run_id, streak ORDER BY epoch_no))::INT
              AS epochs_since_best
    FROM streaks
),
replayed AS (
    SELECT *, epochs_since_best = 7 AS is_stop FROM waits
    QUALIFY coalesce(epoch_no <= min(epoch_no) FILTER (epochs_since_best = 7) OVER (PARTITION BY run_id), true)
)"""

BEST_EPOCHS_SQL = f"WITH {_REPLAYED_EPOCHS} SELECT run_id, epoch_no, is_best, epochs_since_best, is_stop FROM replayed"


def best_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best checkpoints of the top three runs for each model and learning rate."""
    return training_logs.best_runs(read_table(spark, data_dir, "loss_history"))


BEST_RUNS_SQL = f"""
WITH {_REPLAYED_EPOCHS},
checkpoints AS (SELECT * FROM replayed WHERE is_best QUALIFY epoch_no = max(epoch_no) OVER (PARTITION BY run_id))
SELECT run_id, model_name, learning_rate,
       (row_number() OVER (PARTITION BY model_name, learning_rate ORDER BY val_loss, run_id))::INT AS place,
       epoch_no, val_loss
FROM checkpoints QUALIFY place <= 3"""


def _read_scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_rows")


def _threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.count_by_threshold(_read_scored_rows(spark, data_dir))
