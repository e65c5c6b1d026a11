"""Fitted win-probability model, consisting of a team embedding table and a small prediction head."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit
from pyspark.sql.types import ArrayType, DoubleType

from hoopcast.models.network import LEAKY_SLOPE, fold_layers
from hoopcast.models.schedule import Epoch
from hoopcast.operators.columns import with_column_once
from hoopcast.operators.vectors import from_matrix, to_matrix

NEURAL_NETWORK = "neural_network"
LOG_REG = "log_reg"
BINARY_CLASSIFICATION = "binary_classification"
LINEAR_MODELS = (LOG_REG, BINARY_CLASSIFICATION)
MODEL_NAMES = (NEURAL_NETWORK, *LINEAR_MODELS)

DEFAULT_EMBEDDING_DIM = 16
MAX_BROADCAST_BYTES = 64 * 2**20

# Spark's subexpression elimination compiles a repeated expression into its own method, so hidden units are summed in
# groups, each written as two identical halves. A single method is too large for the JIT and runs 20 times slower.
_UNITS_PER_METHOD = 8


class Head(NamedTuple):
    """All non-embedding weights as flat float64 arrays. The two hidden-layer arrays are empty for a linear model."""

    hidden_weight: np.ndarray
    hidden_bias: np.ndarray
    bn_weight: np.ndarray
    bn_bias: np.ndarray
    bn_mean: np.ndarray
    bn_var: np.ndarray
    out_weight: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def of(cls, tensors: Mapping[str, Any]) -> Head:
        return cls(
            *(np.array(tensors[name], np.float64).ravel() for name in cls._fields)
        )

    @property
    def hidden_units(self) -> int:
        return len(self.hidden_bias)

    @property
    def embedding_dim(self) -> int:
        n_inputs = (
            len(self.hidden_weight) // self.hidden_units
            if self.hidden_units
            else len(self.out_weight)
        )
        return n_inputs // 2

    def linear_and_kinks(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return `(matrix, bias, abs_weights)` where u = matrix @ x + bias and logit = u[0] + abs_weights @ abs(u[1:]).

        Leaky ReLU decomposes into a linear term plus an absolute-value term. This makes scoring branch-free,
        and a linear model is the special case with no absolute-value terms.
        """
        matrix, bias = fold_layers(self._asdict())
        if not self.hidden_units:
            return matrix, bias, np.empty(0)
        linear = (1 + LEAKY_SLOPE) / 2 * self.out_weight
        abs_weights = (1 - LEAKY_SLOPE) / 2 * self.out_weight
        return (
            np.vstack([linear @ matrix, matrix]),
            np.append(linear @ bias + self.out_bias, bias),
            abs_weights,
        )


@dataclass(frozen=True)
class ModelMetadata:
    """Descriptive model metadata. Predictions depend only on the weights."""

    num_teams: int | None = None
    embedding_dim: int = DEFAULT_EMBEDDING_DIM
    model_type: str | None = None

    @classmethod
    def parse(cls, text: str | bytes | None) -> ModelMetadata:
        """Parse a JSON object, falling back to defaults for missing or null fields and for empty input."""
        parsed = json.loads(text) if text else {}
        return cls(
            **{
                name: parsed[name]
                for name in cls.__dataclass_fields__
                if parsed.get(name) is not None
            }
        )

    def spanning(self, id_bound: int | None) -> ModelMetadata:
        """Return the metadata with a missing `num_teams` set to `id_bound`, the upper bound of the team IDs in use."""
        return replace(self, num_teams=id_bound) if self.num_teams is None else self


class TrainingRecord(NamedTuple):
    """Training summary: epochs reflected in the weights, effective batch size and replica count, and resume epoch."""

    n_epochs: int
    batch_size: int
    n_replicas: int
    resumed_after: int


class WinProbabilityModel(Model):
    """Predicts the probability that `team1` beats `team2`, given the standardised margin `score_diff`.

    `embeddings` has one row per known `team_id`. `history` lists the epochs of the model's training run.
    """

    def __init__(
        self,
        name: str,
        head: Head,
        embeddings: DataFrame,
        metadata: ModelMetadata = ModelMetadata(),
        history: Sequence[Epoch] = (),
        training: TrainingRecord | None = None,
    ) -> None:
        super().__init__()
        self.name = name
        self.head = head
        self.embeddings = embeddings
        self.metadata = metadata
        self.history = tuple(history)
        self.training = training

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.score(dataset)

    def score(
        self,
        df: DataFrame,
        output_col: str = "pred",
        teams: tuple[str, str] = ("team1", "team2"),
        strict: bool = False,
    ) -> DataFrame:
        """Add the win probability of the first team in `teams`. Supports streaming DataFrames.

        Unknown teams get a zero embedding, or fail the job if `strict` is set. The first layer is precomputed per
        team, so each row needs only two lookup joins and a short generated expression. Spark broadcasts the lookup
        table if it is small, and otherwise uses a shuffle join and splits skewed partitions.
        """
        joined = df
        for side, (team_col, terms_col) in enumerate(zip(teams, ("_first", "_second"))):
            joined = self.with_terms(joined, team_col, side, terms_col, strict)
        return self.score_terms(joined, "_first", "_second", output_col).select(
            *dict.fromkeys([*df.columns, output_col])
        )

    def with_terms(
        self, df: DataFrame, team_col: str, side: int, name: str, strict: bool = False
    ) -> DataFrame:
        """Add column `name` with the team's contribution to each linear form of the head, for `side` 0 or 1."""
        error_sql = f"raise_error(concat('No embedding for team ', `{team_col}`))"
        fallback_sql = (
            error_sql if strict else f"array_repeat(0D, {1 + self.head.hidden_units})"
        )
        joined = df.join(self._team_terms(side).toDF(team_col, name), team_col, "left")
        return joined.withColumn(name, expr(f"coalesce({name}, {fallback_sql})"))

    def score_terms(
        self, df: DataFrame, first_col: str, second_col: str, output_col: str = "pred"
    ) -> DataFrame:
        """Add the prediction column. Requires `score_diff` and both teams' columns from `with_terms`."""
        matrix, bias, abs_weights = self.head.linear_and_kinks()
        logit, *units = (
            f"({first_col}[{j}] + {second_col}[{j}] + ({_double_literal(matrix[j, -1])} * score_diff + {_double_literal(bias[j])}))"
            for j in range(len(bias))
        )
        for j in range(0, len(units), _UNITS_PER_METHOD):
            half_sum = _dot_product_sql(
                abs_weights[j:] / 2,
                (f"abs{unit}" for unit in units[j : j + _UNITS_PER_METHOD]),
            )
            logit += f" + (({half_sum}) + ({half_sum}))"
        return with_column_once(df, output_col, expr(f"1 / (1 + exp(-({logit})))"))

    def _team_terms(self, side: int) -> DataFrame:
        matrix, _, _ = self.head.linear_and_kinks()
        weights = np.hsplit(matrix[:, :-1], 2)[side]
        if not self.head.hidden_units:
            values = [f"embedding[{k}]" for k in range(weights.shape[1])]
            return self.embeddings.selectExpr(
                "team_id", f"array({_dot_product_sql(weights[0], values)})"
            )

        def project(vectors: pa.Array) -> pa.Array:
            return from_matrix(to_matrix(vectors) @ weights.T)

        terms = self.embeddings.select(
            "team_id", arrow_udf(project, ArrayType(DoubleType(), False))("embedding")
        )
        # Size the table by row count, as Spark's estimate is based on the much smaller compressed embeddings.
        return (
            terms.hint("merge")
            if self._n_teams * len(weights) * 8 > MAX_BROADCAST_BYTES
            else terms
        )

    @cached_property
    def _n_teams(self) -> int:
        return self.embeddings.count()


def score_wide(df: DataFrame, models: Sequence[WinProbabilityModel]) -> DataFrame:
    """Add each model's prediction as a column named after the model."""
    for model in models:
        df = model.score(df, model.name)
    return df


def with_all_model_terms(
    df: DataFrame, models: Sequence[WinProbabilityModel], team_col: str, side: int
) -> DataFrame:
    """Apply `with_terms` for each model, so teams can be paired and scored without further lookup joins."""
    for model_idx, model in enumerate(models):
        df = model.with_terms(df, team_col, side, f"_terms_{side}_{model_idx}")
    return df


def score_pairs_wide(
    pairs: DataFrame, models: Sequence[WinProbabilityModel]
) -> DataFrame:
    """Score pairs like `score_wide`, using the terms precomputed by `with_all_model_terms`."""
    for model_idx, model in enumerate(models):
        terms_cols = f"_terms_0_{model_idx}", f"_terms_1_{model_idx}"
        pairs = model.score_terms(pairs, *terms_cols, model.name).drop(*terms_cols)
    return pairs


def score_long(df: DataFrame, models: Sequence[WinProbabilityModel]) -> DataFrame:
    """Return one row per input row and model, with `model_name` and `pred`, in a single pass over the input."""
    model_names = [model.name for model in models]
    return score_wide(df, models).unpivot(df.columns, model_names, "model_name", "pred")


def union_embeddings(models: Sequence[WinProbabilityModel]) -> DataFrame:
    """Union the embeddings of all models, adding a `model_name` column."""
    tables = (
        model.embeddings.select(lit(model.name).alias("model_name"), "*")
        for model in models
    )
    return reduce(DataFrame.unionByName, tables)


def _double_literal(value: float) -> str:
    return f"{float(value)!r}D"


def _dot_product_sql(weights: Iterable[float], terms: Iterable[str]) -> str:
    return " + ".join(
        f"{_double_literal(weight)} * {term}" for weight, term in zip(weights, terms)
    )
