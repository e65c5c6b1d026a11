"""A `pyspark.ml` estimator that trains team embeddings and a prediction head by minimising the Brier score."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasMaxIter,
    HasSeed,
    HasStepSize,
    HasValidationIndicatorCol,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from hoopcast.models.fitting.run import TrainingRun, replicate
from hoopcast.models.model import (
    BINARY_CLASSIFICATION,
    DEFAULT_EMBEDDING_DIM,
    LOG_REG,
    NEURAL_NETWORK,
    WinProbabilityModel,
)
from hoopcast.operators.examples import FEATURE_COLUMNS
from hoopcast.operators.training_logs import EARLY_STOPPING_PATIENCE
from hoopcast.session import map_concurrently
from hoopcast.sources.tables import require_columns

# Embeddings are collected to the driver only if they total at most this many values across all models and epochs of a
# fit (12 MB including optimizer moments). Otherwise they stay on the executors.
MAX_EMBEDDING_VALUES = 1_000_000

# Defaults for the three standard models. The two linear models differ only in their random seed.
PRESETS = {
    NEURAL_NETWORK: {"hiddenUnits": 32, "dropout": 0.7, "minStepSize": 1e-6, "seed": 1},
    LOG_REG: {"hiddenUnits": 0, "dropout": 0.5, "minStepSize": 0.0, "seed": 2},
    BINARY_CLASSIFICATION: {
        "hiddenUnits": 0,
        "dropout": 0.5,
        "minStepSize": 0.0,
        "seed": 3,
    },
}


def _param(name: str, doc: str, converter: Any) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class WinProbabilityClassifier(
    Estimator, HasMaxIter, HasStepSize, HasSeed, HasValidationIndicatorCol
):
    """Fits a `WinProbabilityModel` to rows of `team1`, `team2`, `score_diff` and `outcome`.

    Rows where `validationIndicatorCol` is true are held out for validation. Their Brier score is used to halve the
    learning rate on a plateau, stop early and select the best epoch. Teams with no training rows get no embedding.
    `model_type` selects the defaults of one of the three standard models, and any `Param` can be passed by keyword.
    With an `initial_model`, training warm-starts from its weights and new teams are initialised to zero.
    """

    embeddingDim = _param("embeddingDim", "values per team", TypeConverters.toInt)
    hiddenUnits = _param(
        "hiddenUnits",
        "size of the hidden layer; 0 for a linear model",
        TypeConverters.toInt,
    )
    dropout = _param(
        "dropout", "share of features dropped in training", TypeConverters.toFloat
    )
    batchSize = _param(
        "batchSize",
        "examples per step; 0 lets it grow from 64 with the data",
        TypeConverters.toInt,
    )
    weightDecay = _param(
        "weightDecay", "decoupled weight decay of AdamW", TypeConverters.toFloat
    )
    maxGradientNorm = _param(
        "maxGradientNorm",
        "limit on the norm of a step's gradient",
        TypeConverters.toFloat,
    )
    minStepSize = _param(
        "minStepSize", "floor of the learning rate", TypeConverters.toFloat
    )
    plateauEpochs = _param(
        "plateauEpochs",
        "stalled epochs in a row that halve the rate",
        TypeConverters.toInt,
    )
    patience = _param(
        "patience",
        "epochs in a row without a new best that stop the run",
        TypeConverters.toInt,
    )
    restoreBest = _param(
        "restoreBest",
        "whether to keep the best epoch instead of the last",
        TypeConverters.toBoolean,
    )
    numReplicas = _param(
        "numReplicas",
        "copies trained in parallel; 0 sizes them by the data",
        TypeConverters.toInt,
    )
    stateDir = _param(
        "stateDir",
        "where each epoch's state is stored and resumed from",
        TypeConverters.toString,
    )

    def __init__(
        self,
        model_type: str = NEURAL_NETWORK,
        initial_model: WinProbabilityModel | None = None,
        **params: Any,
    ) -> None:
        super().__init__()
        if model_type not in PRESETS:
            raise ValueError(
                f"The model type must be one of {tuple(PRESETS)}, not {model_type!r}"
            )
        self.model_type = model_type
        self.initial_model = initial_model
        self._setDefault(
            embeddingDim=DEFAULT_EMBEDDING_DIM,
            maxIter=30,
            stepSize=0.001,
            batchSize=0,
            weightDecay=0.001,
            maxGradientNorm=1.0,
            plateauEpochs=4,
            patience=EARLY_STOPPING_PATIENCE,
            restoreBest=True,
            numReplicas=0,
            **PRESETS[model_type],
        )
        self._set(**params)
        if initial_model is not None:
            self._set(
                embeddingDim=initial_model.head.embedding_dim,
                hiddenUnits=initial_model.head.hidden_units,
            )

    def _fit(self, dataset: DataFrame) -> WinProbabilityModel:
        return fit_estimators([self], dataset)[0]


def fit_estimators(
    estimators: Sequence[WinProbabilityClassifier], dataset: DataFrame
) -> list[WinProbabilityModel]:
    """Fit several estimators concurrently on one dataset, which is read, shuffled and cached only once."""
    settings = [_get_settings(estimator) for estimator in estimators]
    shared_params = ("validationIndicatorCol", "numReplicas")
    shared_values = {
        tuple(config.get(name) for name in shared_params) for config in settings
    }
    if len(shared_values) != 1:
        raise ValueError(
            f"Estimators that are fitted together must agree on {', '.join(shared_params)}"
        )
    ((validation_col, n_replicas),) = shared_values
    max_teams = MAX_EMBEDDING_VALUES // sum(
        config["embeddingDim"] * max(config["maxIter"] + 1, 1) for config in settings
    )
    with replicate(
        _validate_examples(dataset, validation_col), max_teams, n_replicas
    ) as replicas:
        if len(estimators) > 1:
            replicas.shares.count()  # Populate the cache first so that concurrent fits do not race to compute it.
        runs = [
            TrainingRun(replicas, estimator.model_type, config, estimator.initial_model)
            for estimator, config in zip(estimators, settings)
        ]
        return map_concurrently(dataset.sparkSession, TrainingRun.fit, runs)


def _get_settings(estimator: WinProbabilityClassifier) -> dict[str, Any]:
    settings = {
        param.name: value for param, value in estimator.extractParamMap().items()
    }
    if not 0 <= settings["dropout"] < 1:
        raise ValueError(f"dropout must lie in [0, 1), not {settings['dropout']}")
    for name in (
        "embeddingDim",
        "stepSize",
        "maxGradientNorm",
        "plateauEpochs",
        "patience",
    ):
        if not settings[name] > 0:
            raise ValueError(f"{name} must be positive, not {settings[name]}")
    for name in ("batchSize", "numReplicas"):
        if settings[name] < 0:
            raise ValueError(f"{name} must not be negative, not {settings[name]}")
    return settings


def _validate_examples(dataset: DataFrame, validation_col: str | None) -> DataFrame:
    """Select and cast the training columns. Any invalid row fails the job, as it would turn every weight into NaN."""
    require_columns(
        dataset,
        [*FEATURE_COLUMNS, *([validation_col] if validation_col else [])],
        "The training data",
    )
    is_valid = "team1 IS NOT NULL AND team2 IS NOT NULL AND abs(score_diff) < double('inf') AND outcome IN (0, 1)"
    error_message = (
        "An example needs two teams, a finite score_diff and an outcome of 0 or 1"
    )
    return dataset.select(
        expr(f"if({is_valid}, bigint(team1), raise_error('{error_message}')) AS team1"),
        expr("bigint(team2) AS team2"),
        expr("float(score_diff) AS score_diff"),
        expr("int(outcome) AS outcome"),
        (col(validation_col).eqNullSafe(True) if validation_col else lit(False)).alias(
            "validates"
        ),
    )
