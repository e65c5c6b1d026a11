"""Training log analysis: per-epoch losses, overfitting, early stopping and best checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    floor,
    lit,
    row_number,
    when,
)

from hoopcast.functions.probabilities import is_evaluable, squared_error
from hoopcast.operators.ordering import (
    ROWS_PER_SLICE,
    SLICE_COLUMN,
    with_preceding_aggregates,
)

EARLY_STOPPING_PATIENCE = 7
OVERFIT_GAP = 0.1


def epoch_loss(batch_scores: DataFrame) -> DataFrame:
    """Compute Brier loss per run, epoch and phase from batches with `outcomes` and `preds` arrays.

    `loss` is the unweighted mean of batch means, as a training loop reports it, so a partial batch has the same weight
    as a full one. `pooled_loss` weights every example equally. Duplicate batches are counted once.
    """
    epoch_keys = ["run_id", "epoch_no", "phase"]
    predictions = batch_scores.selectExpr(
        "*", "posexplode(outcomes) AS (pos, outcome)"
    ).withColumn("pred", expr("double(preds[pos])"))
    # Each copy of a batch has one row at position 0, so dividing by that count deduplicates without shuffling arrays.
    batches = (
        predictions.withColumn("error", when(is_evaluable(), squared_error()))
        .groupBy(*epoch_keys, "batch_no")
        .agg(
            expr("count(error) DIV count_if(pos = 0) AS n"),
            expr("avg(error) AS batch_loss"),
        )
        .filter("n > 0")
    )
    return batches.groupBy(*epoch_keys).agg(
        expr("count(*) AS n_batches"),
        expr("sum(n) AS n_examples"),
        expr("avg(batch_loss) AS loss"),
        expr("sum(n * batch_loss) / sum(n) AS pooled_loss"),
    )


def loss_summary(history: DataFrame, overfit_gap: float = OVERFIT_GAP) -> DataFrame:
    """Return each run's losses at its last logged epoch, flagging `overfit` when their `gap` exceeds `overfit_gap`."""
    runs = history.groupBy("run_id").agg(
        expr("count(DISTINCT epoch_no) AS n_epochs"),
        expr("max(struct(epoch_no, model_name, train_loss, val_loss)) AS final"),
    )
    losses = runs.selectExpr(
        "run_id",
        "final.model_name",
        "n_epochs",
        "final.epoch_no AS last_epoch",
        "nanvl(final.train_loss, NULL) AS train_loss",
        "nanvl(final.val_loss, NULL) AS val_loss",
    )
    gap = expr("val_loss - train_loss")
    return losses.withColumns(
        {"gap": gap, "overfit": coalesce(gap > overfit_gap, lit(False))}
    )


def best_epochs(
    history: DataFrame,
    patience: int = EARLY_STOPPING_PATIENCE,
    epochs_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Replay early stopping over the logged epochs, adding `is_best`, `epochs_since_best` and `is_stop`.

    An epoch is a new best if its validation loss is finite and strictly below all earlier ones. A run stops after
    `patience` consecutive logged epochs without improvement, and its later epochs are dropped.
    """
    epochs = history.distinct()
    if not history.filter(
        F.abs(col("epoch_no").cast("bigint")) > epochs_per_slice
    ).isEmpty():
        epochs = epochs.withColumn(
            SLICE_COLUMN, floor(col("epoch_no") / epochs_per_slice)
        )

    def with_prior_epoch_aggregates(
        df: DataFrame, **aggregates: tuple[str, str]
    ) -> DataFrame:
        agg_specs = {
            name: (op, expr(value)) for name, (op, value) in aggregates.items()
        }
        return with_preceding_aggregates(df, ["run_id"], ["epoch_no"], agg_specs)

    epochs = epochs.selectExpr(
        "*", "if(abs(val_loss) < double('inf'), val_loss, NULL) AS finite_loss"
    )
    epochs = with_prior_epoch_aggregates(
        epochs, lowest=("min", "finite_loss"), ordinal=("sum", "1")
    )
    epochs = epochs.selectExpr(
        "*", "coalesce(finite_loss < lowest, finite_loss IS NOT NULL) AS is_best"
    )
    epochs = with_prior_epoch_aggregates(
        epochs, last_best=("max", "if(is_best, ordinal, NULL)")
    )
    epochs = epochs.selectExpr(
        "*",
        "int(if(is_best, 0, ordinal - coalesce(last_best, -1))) AS epochs_since_best",
    )
    epochs = epochs.withColumn("is_stop", col("epochs_since_best") == patience)
    epochs = with_prior_epoch_aggregates(epochs, stops=("sum", "int(is_stop)"))
    return epochs.filter("stops = 0").select(
        *history.columns, "is_best", "epochs_since_best", "is_stop"
    )


def best_runs(
    history: DataFrame, k: int = 3, patience: int = EARLY_STOPPING_PATIENCE
) -> DataFrame:
    """Return the top `k` checkpoints per model and learning rate, using each run's best epoch before it stopped."""
    recency_window = Window.partitionBy("run_id").orderBy(desc("epoch_no"))
    checkpoints = (
        best_epochs(
            history.select(
                "run_id", "model_name", "learning_rate", "epoch_no", "val_loss"
            ),
            patience,
        )
        .filter("is_best")
        .withColumn("recency", row_number().over(recency_window))
        .filter("recency = 1")
    )
    # Spark applies the row_number limit within each task before the shuffle, so large groups do not cause skew.
    loss_window = Window.partitionBy("model_name", "learning_rate").orderBy(
        "val_loss", "run_id"
    )
    top_checkpoints = checkpoints.withColumn(
        "place", row_number().over(loss_window)
    ).filter(col("place") <= k)
    return top_checkpoints.select(
        "run_id", "model_name", "learning_rate", "place", "epoch_no", "val_loss"
    )
