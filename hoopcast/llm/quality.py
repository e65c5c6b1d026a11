"""A weakly supervised quality classifier that needs no labelled data.

Overlapping labelling functions each vote good or junk on a document, or abstain. Expectation-maximisation estimates
their per-class accuracies from how often they agree over the whole corpus (Dawid and Skene, 1979). The posterior labels
then train a linear scorer on hashed features, which generalises to documents on which the functions abstain. Short and
corrupted excerpts of the corpus are labelled the same way, so that the training data covers texts of every length.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from hoopcast.llm.arrays import group_sums, iter_text_chunks
from hoopcast.llm.fitting import bounded_sample, minimize
from hoopcast.llm.quality_signals import (
    FEATURE_BITS,
    GOOD,
    JUNK,
    LABELLING_FUNCTIONS,
    TextUnits,
    hashed_features,
    apply_labelling_functions,
)
from hoopcast.models.network import sigmoid

MAX_TRAINING_DOCUMENTS = 10_000
MAX_TRAINING_BYTES = 8 << 20

# Added to the unit count when averaging features, so that one unusual word is not enough to classify a text as junk.
_SMOOTHING_UNITS = 2
_L2_PENALTY = 1e-2
_N_EXCERPTS = 4_000
# Augmentations that simulate kinds of junk that may be missing from the training sample.
_TEXT_CORRUPTIONS = (
    lambda text: re.sub(r"\w", lambda match: str(ord(match[0]) % 10), text),
    lambda text: re.sub(
        r"\w", lambda match: "#$%&*+/<=>@^_|~█😀"[ord(match[0]) % 17], text
    ),
    lambda text: re.sub(r"(\S)(\S+)", lambda match: match[1] * len(match[0]), text),
    lambda text: re.sub(r"[\s.,]", "", text),
    lambda text: " ".join(text.split()[:1] * len(text.split())),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior for good documents, and each labelling function's per-class accuracy when it does not abstain."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_junk: np.ndarray

    @classmethod
    def fit(
        cls, vote_patterns: np.ndarray, counts: np.ndarray, n_iterations: int = 100
    ) -> LabelModel:
        """Fit by expectation-maximisation over the distinct vote patterns, each weighted by its document count.

        Patterns with at least two junk votes are initialised as junk. Pseudocounts preserve the meaning of the classes
        when one of them is nearly absent from the corpus.
        """
        good_votes = vote_patterns == GOOD
        junk_votes = vote_patterns == JUNK
        posterior = (junk_votes.sum(axis=1) < 2).astype(float)
        for _ in range(n_iterations):
            good_counts = counts * posterior
            junk_counts = counts * (1 - posterior)
            model = cls(
                (good_counts.sum() + 3) / (counts.sum() + 4),
                (good_counts @ good_votes + 9.5)
                / (good_counts @ (good_votes | junk_votes) + 10),
                (junk_counts @ junk_votes + 2)
                / (junk_counts @ (good_votes | junk_votes) + 4),
            )
            posterior = model.posterior(vote_patterns)
        return model

    def posterior(self, vote_patterns: np.ndarray) -> np.ndarray:
        """Return the probability that each document is good, given its vote pattern."""
        good_log_ratios = np.log(self.accuracy_on_good / (1 - self.accuracy_on_junk))
        junk_log_ratios = np.log(self.accuracy_on_junk / (1 - self.accuracy_on_good))
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + (vote_patterns == GOOD) @ good_log_ratios
            - (vote_patterns == JUNK) @ junk_log_ratios
        )


@dataclass(frozen=True)
class QualityModel:
    """A linear scorer on hashed features, with the label model that produced its training labels."""

    label_model: LabelModel
    bias: float
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_documents: int = MAX_TRAINING_DOCUMENTS,
        max_bytes: int = MAX_TRAINING_BYTES,
    ) -> QualityModel:
        """Fit the label model on all of `docs(text)`, and the scorer on at most `max_documents` and `max_bytes` of it.

        Texts are deduplicated so that a heavily repeated document does not become a class of its own.
        """

        def compute_votes(texts: pa.Array) -> pa.Array:
            flat_votes = np.concatenate(
                [
                    apply_labelling_functions(TextUnits(chunk)).ravel()
                    for chunk in iter_text_chunks(texts)
                ]
            )
            return pa.ListArray.from_arrays(
                np.arange(0, len(flat_votes) + 1, len(LABELLING_FUNCTIONS)), flat_votes
            )

        votes_df = docs.select(
            arrow_udf(compute_votes, "array<tinyint>")("text").alias("votes"), "text"
        )
        # Safe to collect: three possible votes per labelling function bound the pattern count at any corpus size.
        pattern_counts = sorted(
            votes_df.groupBy("votes")
            .agg(expr("count(DISTINCT xxhash64(text)) AS count"))
            .collect()
        )
        vote_patterns = np.array([row["votes"] for row in pattern_counts]).reshape(
            -1, len(LABELLING_FUNCTIONS)
        )
        label_model = LabelModel.fit(
            vote_patterns, np.array([row["count"] for row in pattern_counts])
        )
        sample = bounded_sample(docs.select("text"), "text", max_documents, max_bytes)
        return _fit_scorer(label_model, sample["text"])

    def score_column(self, text: Column) -> Column:
        """Return a column with the probability that each text is good, or 0 for texts without words."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [
                        self._scores(TextUnits(chunk))
                        for chunk in iter_text_chunks(texts)
                    ]
                )
            )

        return arrow_udf(score_batch, "double")(text)

    def _scores(self, units: TextUnits) -> np.ndarray:
        words = units.words
        weight_sums = group_sums(
            self.weights[hashed_features(units)].sum(axis=0), words.offsets
        )
        return sigmoid(self.bias + weight_sums / (words.counts + _SMOOTHING_UNITS)) * (
            words.counts > 0
        )


def quality_scores(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1 and a `kept` flag for each row of `docs(doc_id, text)`.

    If no `model` is given, one is fitted on `docs`. The threshold is inclusive. Null and empty texts score 0. All other
    texts are scored in full and in the same way, whatever their length and whether or not they contain spaces.
    Duplicate rows and null IDs are preserved, other columns are ignored, and empty input gives an empty result.
    """
    score = (model or QualityModel.fit(docs)).score_column(col("text"))
    return docs.select("doc_id", score.alias("score")).withColumn(
        "kept", col("score") >= threshold
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Filter to the rows that `quality_scores` marks as `kept`, preserving all columns. Filtering needs no shuffle."""
    return docs.filter(
        (model or QualityModel.fit(docs)).score_column(col("text")) >= threshold
    )


def _generate_excerpts(texts: list[str]) -> Iterator[str]:
    """Yield excerpts of up to 64 words (log-uniform) from sentence starts. Every fourth gets one or two corruptions."""
    rng = random.Random(0)
    for i, text in enumerate(rng.choices(texts, k=_N_EXCERPTS)):
        start = text.rfind(".", 0, rng.randint(0, len(text))) + 1
        n_words = int(2 ** rng.uniform(0, 6))
        excerpt = " ".join(text[start : start + 20 * n_words].split()[:n_words])
        for corrupt in (
            rng.sample(_TEXT_CORRUPTIONS, rng.randint(1, 2)) if i % 4 == 0 else ()
        ):
            excerpt = corrupt(excerpt)
        yield excerpt


def _fit_scorer(label_model: LabelModel, texts: pa.ChunkedArray) -> QualityModel:
    """Fit logistic regression on the posterior labels. The bias is fixed at the prior, so only features shift a score."""
    bias = float(np.log(label_model.good_share / (1 - label_model.good_share)))
    if not len(texts):
        return QualityModel(label_model, bias, np.zeros(1 << FEATURE_BITS))

    excerpts = pa.array(_generate_excerpts(texts.fill_null("").to_pylist()), texts.type)
    training_chunks = []
    for units in map(
        TextUnits, iter_text_chunks(pa.chunked_array([*texts.chunks, excerpts]))
    ):
        words = units.words
        packed_indices, counts = np.unique(
            words.text_numbers << FEATURE_BITS | hashed_features(units),
            return_counts=True,
        )
        text_indices, feature_indices = np.divmod(packed_indices, 1 << FEATURE_BITS)
        frequencies = counts / (words.counts[text_indices] + _SMOOTHING_UNITS)
        nnz_per_row = np.bincount(text_indices, minlength=len(words.counts))
        training_chunks.append(
            (
                feature_indices,
                frequencies,
                nnz_per_row,
                label_model.posterior(apply_labelling_functions(units)),
            )
        )
    col_indices, values, nnz_per_row, targets = (
        np.concatenate(arrays) for arrays in zip(*training_chunks)
    )
    row_indices = np.repeat(np.arange(len(targets)), nnz_per_row)

    def gradient(weights: np.ndarray) -> np.ndarray:
        errors = (
            sigmoid(
                bias
                + np.bincount(row_indices, weights[col_indices] * values, len(targets))
            )
            - targets
        )
        return (
            np.bincount(col_indices, errors[row_indices] * values, len(weights))
            + _L2_PENALTY * weights
        )

    return QualityModel(
        label_model,
        bias,
        minimize(gradient, np.zeros(1 << FEATURE_BITS), steps=80, step_size=1.0),
    )
